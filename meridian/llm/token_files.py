"""Token ids in a compact file format that numpy decodes without a loop over ids.

Ids are ranked by how often the whole corpus uses them, so that frequent
tokens get small numbers.  A number takes one to four bytes; how many is kept
apart, as two bits in a control byte for every four numbers.  Decoding looks
the four sizes of each control byte up in a 256-row table, adds them up, and
gathers all numbers at once.

A token file is a folder with ``ids`` (Parquet rows in document order, each
with the control and data bytes of one document) and ``ranks`` (the token id
of each rank).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meridian.llm.frames import written
from meridian.llm.prefix_bpe import SLICE_CHARS, parts_of
from meridian.llm.vocabulary import WORD_BPE, tokenizer_file, vocabulary
from meridian.session import run_dir
from meridian.sources.tables import load

#: Bytes of each of the four numbers of a control byte.
SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
#: Texts are encoded in parts of about this many bytes; each looks its distinct words up once.
ENCODED_BYTES = 8_000_000
#: Distinct parts of texts that a worker remembers the ids of.
REMEMBERED = 2_000_000


def pack(numbers: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Control and data bytes of several runs of numbers, and where each run's begin in both.

    The last control byte of a run is filled up with zeros, for which there is no data.
    """
    sizes = 1 + (numbers > 0xFF) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    data = numbers.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < sizes[:, None]]
    lengths = np.diff(bounds)
    controls = np.append(0, np.cumsum(-(-lengths // 4)))
    slot = np.arange(len(numbers)) + np.repeat(4 * controls[:-1] - bounds[:-1], lengths)
    codes = np.zeros(4 * controls[-1], np.uint8)
    codes[slot] = sizes - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return control, data, controls, np.append(0, np.cumsum(sizes))[bounds]


def unpack(control: np.ndarray, data: np.ndarray, controls: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several packed runs, given each run's first control byte and length."""
    real = np.arange(lengths.sum()) + np.repeat(4 * controls[:-1] - np.append(0, np.cumsum(lengths))[:-1], lengths)
    sizes = SIZES[control].ravel()[real]
    starts = np.cumsum(sizes) - sizes
    padded = np.append(data, np.zeros(4, np.uint8))
    numbers = padded[starts].astype(np.uint32)
    for k in (1, 2, 3):
        more = np.flatnonzero(sizes > k)
        numbers[more] |= padded[starts[more] + k].astype(np.uint32) << np.uint32(8 * k)
    return numbers


def _binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, 4 * column.offset).astype(np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


class LibraryEncoder:
    """Ids by the tokenizers library, which gets each distinct part between white space once.

    The parts met so far and their ids lie in arrays, so that a batch costs
    Python steps for its new parts alone.
    """

    def __init__(self, content: str):
        self.words = vocabulary(content)
        if not self.words.drops_space:
            raise ValueError("token files need a tokenizer file that drops white space")
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids, self.bounds = pa.array([], pa.string()), np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, parts: pa.Array) -> pa.Array:
        """Encode new parts, and return them in the order in which they are remembered."""
        simple = pc.match_substring_regex(parts, "^[a-z]+$" if self.words.keeps_words else "^$")
        words, others = parts.filter(simple), parts.filter(pc.invert(simple))
        tokenizer, merge = self.words.tokenizer, self.words.tokenizer.model.tokenize
        encoded = [[token.id for token in merge(x)] for x in words.to_pylist()]  # nothing to normalize or to split
        encoded += [x.ids for x in tokenizer.encode_batch_fast(others.to_pylist(), add_special_tokens=False)]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        parts = pa.concat_arrays([words, others])
        self.known = pa.concat_arrays([self.known, parts])
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(encoded), np.uint32, sizes.sum()))
        self.bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum(sizes))
        return parts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and where those of each text begin."""
        # marks behind a word are tokens of their own: set apart, they don't make the word a new one
        parts = pc.ascii_split_whitespace(pc.replace_substring_regex(texts.fill_null(""), r"([A-Za-z])([.,;:!?#$%&*]+\s)", r"\1 \2"))
        coded = parts.flatten().dictionary_encode()
        distinct = coded.dictionary
        if self.words.lowers:  # beyond ASCII, lower case can change how accents compose; special tokens keep their case
            plain = pc.and_not(pc.string_is_ascii(distinct), pc.match_substring(distinct, "<"))
            distinct = pc.if_else(plain, pc.ascii_lower(distinct), distinct)
        if len(self.known) > REMEMBERED:
            self._forget()
        place = pc.index_in(distinct, self.known)
        if place.null_count:
            before = len(self.known)
            new = self._learn(distinct.filter(place.is_null()).unique())
            place = pc.coalesce(place, pc.add(pc.index_in(distinct, new), before).cast(pa.int32()))
        which = place.to_numpy()[coded.indices.to_numpy()]
        starts, own = self.bounds[which], np.diff(self.bounds)[which]
        ends = np.append(0, np.cumsum(own))
        at = np.repeat(starts - ends[:-1], own) + np.arange(ends[-1])
        return self.ids[at], ends[parts.offsets.to_numpy() - parts.offsets[0].as_py()]


@lru_cache(maxsize=1)
def library_encoder(content: str) -> LibraryEncoder:
    """The encoder of a tokenizer file's content; a Python worker keeps it, and what it remembers, from task to task."""
    return LibraryEncoder(content)


def write_token_file(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_column: str = "doc_id") -> None:
    """Encode each whole text, close it with ``end_id``, and write the ids to the folder ``path`` in order of document id.

    A null or empty text has the end id alone.  Rows without an id come first,
    and rows repeated with one id stand side by side.  An empty table gives a
    file without ids.  The order comes from a range partitioning, so every
    task writes its own part of the file.
    """
    spark, size = docs.sparkSession, vocabulary(tokenizer).size

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer)
        for batch in batches:
            for part in parts_of(batch, "text", ENCODED_BYTES):
                ids, bounds = encoder.encode(part.column("text"))
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                control, data, controls, starts = pack(ids, bounds)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.diff(bounds)), _binary(control, controls), _binary(data, starts)],
                                                 names=["id", "n_tokens", "control", "data"])

    columns = "id long, n_tokens long, control binary, data binary"
    plain = written(docs.select(F.col(id_column).cast("long").alias("id"), "text").mapInArrow(encode, columns), "encoded-documents")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for ids, _ in _numbers(batches):
            total += np.bincount(ids, minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["token", "n"])

    used = plain.mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    tokens = [r["token"] for r in used.orderBy(F.desc("n"), "token").collect()]  # one row per entry of the vocabulary at most
    ranks = np.zeros(size, np.uint32)
    ranks[tokens] = np.arange(len(tokens))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for ids, part in _numbers(batches):
            bounds = np.append(0, np.cumsum(part.column("n_tokens").to_numpy()))
            control, data, controls, starts = pack(ranks[ids], bounds)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(bounds[:-1] + before), part.column("n_tokens"),
                                              _binary(control, controls), _binary(data, starts)], names=["id", "first", *part.schema.names[1:]])
            before += int(bounds[-1])

    spark.createDataFrame([(tokens,)], "tokens array<long>").write.parquet(f"{path}/ranks")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (plain.repartitionByRange(partitions, "id").sortWithinPartitions("id")
     .mapInArrow(rank, "id long, first long, n_tokens long, control binary, data binary")
     .withColumn("part", F.spark_partition_id()).write.parquet(f"{path}/ids"))


def _numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """The numbers of packed documents, for parts of batches of bounded size."""
    for batch in batches:
        for part in parts_of(batch, "data", SLICE_CHARS):
            control, controls = _bytes_of(part.column("control"))
            data, _ = _bytes_of(part.column("data"))
            yield unpack(control, data, controls, part.column("n_tokens").to_numpy()), part


def read_token_file(spark: SparkSession, path: str, columns: str, use: Callable[[np.ndarray, np.ndarray], tuple]) -> DataFrame:
    """``id``, ``start`` (ids of all documents before), ``n_tokens``, and what ``use`` makes of the ids.

    ``use`` gets the token ids of several documents, and where those of each
    begin, and returns a list for each of ``columns`` (a DDL string).
    """
    tokens = np.array(spark.read.parquet(f"{path}/ranks").first()["tokens"], np.uint32)
    stored = spark.read.parquet(f"{path}/ids")
    before, total = [], 0
    for row in stored.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect():  # one row for each task that wrote
        before.append((row["part"], total))
        total += row["n"]
    new = StructType.fromDDL(columns)
    kept = ["id", "first", "n_tokens", "part"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ranked, part in _numbers(batches):
            made = use(tokens[ranked], np.append(0, np.cumsum(part.column("n_tokens").to_numpy())))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *map(pa.array, made)], names=[*kept, *new.names])

    decoded = stored.mapInArrow(decode, StructType([*(stored.schema[c] for c in kept), *new.fields]))
    return (decoded.join(F.broadcast(spark.createDataFrame(before, "part int, before long")), "part")
            .select("id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", *new.names))


def _checksums(ids: np.ndarray, bounds: np.ndarray) -> tuple[list[int]]:
    content = memoryview(ids.astype("<u4").tobytes())
    return ([crc32(content[4 * a:4 * b]) for a, b in zip(bounds, bounds[1:])],)


def run_token_file(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the ids of ``documents`` to a new token file, and return a checksum of what it holds of each document."""
    path = f"{run_dir(spark, 'token-file')}/file"
    write_token_file(load(spark, folder, "documents"), path, tokenizer or tokenizer_file(WORD_BPE), end_id)
    return read_token_file(spark, path, "ids_crc32 long", _checksums).withColumnRenamed("id", "doc_id")

"""Removal of long strings that stand more than once in a collection of texts.

A string of the least length counts as repeated when it starts anywhere else,
in the same document or another.  To compare only what may be equal, each such
string gets a key: the smallest hash of the shorter strings in it.  Equal
strings have equal keys, and neighbouring strings mostly share theirs, so a
document falls into stretches of a few hundred bytes with one key each.
Stretches whose key occurs once are unique.  Equal stretches are counted, not
copied.  Different stretches with one key go to one task, where a
Burrows-Wheeler transform finds the strings that they share.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meridian.llm.frames import written
from meridian.llm.repeat_transform import BREAK, MOST_BYTES, repeated_starts
from meridian.llm.text_arrays import slices
from meridian.sources.tables import load

#: Stretches hold up to this many starts, so that those of monotonous texts stay short.
_MOST_STARTS = 4096
#: Bytes of text that are hashed together.
_CHUNK = 1 << 18
_MULTIPLIERS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def _string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes (eight at least) from each position on."""
    a, b, c = _MULTIPLIERS
    out = np.empty(len(data) - 7, np.uint64)
    for k in range(min(8, len(out))):
        out[k::8] = np.frombuffer(data, "<u8", (len(data) - k) // 8, k)[:len(out[k::8])]
    have = 8
    while have < size:
        step = min(have, size - have)
        out = out[:-step] * a ^ (out[step:] * b >> np.uint64(7))
        out ^= out >> np.uint64(29)
        out *= c
        have += step
    return out ^ out >> np.uint64(32)


def _least_of_each(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbouring values."""
    n = len(values)
    blocks = np.full(-(-n // size) * size, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, size)
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n - size + 1], np.minimum.accumulate(blocks, axis=1).ravel()[size - 1:n])


def _stretches(data: np.ndarray, bounds: np.ndarray, length: int, part: int) -> Iterator[tuple[int, int, int, int, bool]]:
    """``(start, text, number of starts, key, whether the string behind the key stands in it twice)`` of the stretches of some texts."""
    if len(data) < length:
        return
    inside = length - part + 1
    hashes = _string_hashes(data, part)
    keys = _least_of_each(hashes, inside)
    starts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    starts = np.union1d(starts, bounds[:-1][bounds[:-1] < len(keys)])
    text = np.searchsorted(bounds, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], len(keys)), bounds[text + 1] - length + 1)
    for start, end, t in zip(starts.tolist(), ends.tolist(), text.tolist()):
        for at in range(start, end, _MOST_STARTS):
            n = min(end - at, _MOST_STARTS)
            yield at, t, n, int(keys[start].view(np.int64)), np.count_nonzero(hashes[at:at + n + inside - 1] == keys[start]) > 1


def _cut(length: int, part: int):
    """Stretches of each document, with a digest of their bytes."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slices(batches):
            found: list[tuple] = []
            first = 0
            while first < len(texts):  # a few texts at a time; a long one in overlapping pieces
                last = max(first + 1, int(np.searchsorted(texts.bounds, texts.bounds[first] + _CHUNK, "right")) - 1)
                begin, end = int(texts.bounds[first]), int(texts.bounds[last])
                for at in range(begin, max(end, begin + 1), 4 * _CHUNK) if last == first + 1 else [begin]:
                    to = min(end, at + 4 * _CHUNK + length - 1) if last == first + 1 else end
                    data = np.ascontiguousarray(texts.data[at:to])
                    bounds, view = (np.array([0, to - at]) if last == first + 1 else texts.bounds[first:last + 1] - at), memoryview(data)
                    for start, t, n, key, twice in _stretches(data, bounds, length, part):
                        digest = int.from_bytes(blake2b(view[start:start + n + length - 1], digest_size=8).digest(), "little", signed=True)
                        found.append((first + t, at + start - int(texts.bounds[first + t]), n, key, digest, twice))
                first = last
            row, at, n, key, digest, twice = (np.array(c, np.int64) for c in zip(*found)) if found else [np.zeros(0, np.int64)] * 6
            row = pa.array(row)
            yield pa.RecordBatch.from_arrays([texts.rows.column("doc_id").take(row), texts.rows.column("text_key").take(row), pa.array(at.astype(np.int32)),
                                              pa.array(n.astype(np.int32)), pa.array(key), pa.array(digest), pa.array(twice > 0)], names=["doc_id", "text_key", "at", "n", "key", "digest", "twice"])
    return work


def _fetch(length: int):
    """The bytes of the stretches that are asked for."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                text = np.frombuffer(batch.column("text")[row].as_buffer(), np.uint8)
                wanted = batch.column("wanted")[row].values
                at, n = (wanted.field(c).to_pylist() for c in ("at", "n"))
                for k in range(0, len(wanted), 2000):
                    content = [text[a:a + m + length - 1].tobytes() for a, m in zip(at[k:k + 2000], n[k:k + 2000])]
                    yield pa.RecordBatch.from_arrays([*(wanted.field(c).slice(k, 2000) for c in ("key", "digest", "times", "n")), pa.array(content, pa.binary())],
                                                     names=["key", "digest", "times", "n", "content"])
    return work


def _search(length: int):
    """Repeated starts of stretches that come sorted by key; those of one key are always searched together."""
    def found(block: list[tuple]) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(x for _, _, _, content in block for x in (content, bytes([BREAK]))), np.uint8)
        repeated = repeated_starts(data, length)
        first = np.concatenate([[0], np.cumsum([len(content) + 1 for *_, content in block])])[:-1]
        n = np.array([n for _, _, n, _ in block])
        inside = np.zeros(len(data) + 1, np.int8)
        np.add.at(inside, first, 1)
        np.add.at(inside, first + n, -1)
        edges = np.diff(np.concatenate([[0], (repeated & (np.cumsum(inside[:-1]) > 0)).astype(np.int8), [0]]))
        start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        owner = np.searchsorted(first, start, "right") - 1
        key, digest = (np.array([b[k] for b in block], np.int64)[owner] for k in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(key), pa.array(digest), pa.array((start - first[owner]).astype(np.int32)), pa.array((end - first[owner]).astype(np.int32))],
                                          names=["key", "digest", "begin", "end"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, group, group_size = [], 0, [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("key", "digest", "n", "content"))):
                if group and group[-1][0] != row[0]:
                    if size + group_size > MOST_BYTES:
                        yield found(block)
                        block, size = [], 0
                    block, size, group, group_size = block + group, size + group_size, [], 0
                group.append(row)
                group_size += len(row[3]) + 1
        if size + group_size > MOST_BYTES:
            yield found(block)
            block = []
        if block + group:
            yield found(block + group)
    return work


def _single_strings(length: int):
    """Each string of the stretches by itself, as a digest."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, digest, times, n, content in zip(*(batch.column(c).to_pylist() for c in ("key", "digest", "times", "n", "content"))):
                view = memoryview(content)
                strings = [blake2b(view[k:k + length], digest_size=16).digest() for k in range(n)]
                yield pa.RecordBatch.from_arrays([pa.array([key] * n), pa.array([digest] * n), pa.array([times] * n), pa.array(np.arange(n, dtype=np.int32)),
                                                  pa.array(strings, pa.binary())], names=["key", "digest", "times", "begin", "string"])
    return work


def repeated_spans(docs: DataFrame, length: int = 400, part: int = 120, group_bytes: int = MOST_BYTES) -> DataFrame:
    """``(doc_id, text_key, begin, end)``: runs of starts, in bytes, of strings of ``length`` bytes that also start elsewhere.

    ``part`` is the length of the strings whose smallest hash is the key.
    Where different stretches of one key have more than ``group_bytes``
    together, as around a passage that very many documents share, their
    strings are counted one by one instead, over all tasks.
    """
    pieces = written(docs.mapInArrow(_cut(length, part), StructType([docs.schema["doc_id"], *StructType.fromDDL(
        "text_key long, at int, n int, key long, digest long, twice boolean").fields])), "stretches")
    often = pieces.groupBy("key").agg(F.count("*").alias("holders"), F.max("twice").alias("twice")).filter("holders > 1 or twice").select("key")
    shared = written(pieces.join(often, "key"), "shared-stretches")
    texts = shared.groupBy("key", "digest").agg(F.count("*").alias("times"), F.max("twice").alias("twice"), F.first(F.struct("doc_id", "text_key", "at", "n")).alias("place"))
    texts = written(texts, "distinct-stretches")
    sizes = texts.groupBy("key").agg(F.count("*").alias("different"), F.max("twice").alias("any_twice"), F.sum(F.col("place.n") + length).alias("bytes"))

    asked = texts.join(sizes.filter("different > 1 or any_twice"), "key")
    wanted = asked.groupBy("place.doc_id", "place.text_key").agg(F.collect_list(F.struct("key", "digest", "times", "place.at", "place.n", "bytes")).alias("wanted"))
    content = "key long, digest long, times long, n int, content binary"
    source = docs.join(wanted.withColumnsRenamed({"doc_id": "of_doc", "text_key": "of_text"}), F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_key") == F.col("of_text")))
    fetched = written(source.dropDuplicates(["doc_id", "text_key"]).select("text", "wanted").mapInArrow(_fetch(length), content), "stretch-texts")

    large = sizes.filter(F.col("bytes") > group_bytes).select("key")
    compared = (fetched.join(large, "key", "left_anti").repartition("key").sortWithinPartitions("key", "digest")
                .mapInArrow(_search(length), "key long, digest long, begin int, end int"))
    strings = fetched.join(large, "key", "left_semi").mapInArrow(_single_strings(length), "key long, digest long, times long, begin int, string binary")
    again = strings.groupBy("string").agg(F.sum("times").alias("places")).filter("places > 1").select("string")
    counted = strings.join(again, "string").select("key", "digest", "begin", (F.col("begin") + 1).alias("end"))
    whole = texts.filter("times > 1").select("key", "digest", F.lit(0).alias("begin"), F.col("place.n").alias("end"))
    runs = compared.unionByName(counted).join(texts.filter("times > 1").select("key", "digest"), ["key", "digest"], "left_anti").unionByName(whole)
    return shared.join(runs, ["key", "digest"]).select("doc_id", "text_key", (F.col("at") + F.col("begin")).alias("begin"), (F.col("at") + F.col("end")).alias("end"))


def _remove(length: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slices(batches):
            runs = texts.rows.column("runs")
            owner = np.repeat(np.arange(len(texts)), np.asarray(runs.value_lengths().fill_null(0)))
            flat = runs.flatten()
            edges = np.zeros(len(texts.data) + 1, np.int32)
            np.add.at(edges, texts.bounds[owner] + np.asarray(flat.field("begin")), 1)
            np.add.at(edges, texts.bounds[owner] + np.asarray(flat.field("end")) + length - 1, -1)
            covered = np.cumsum(edges[:-1]) > 0
            opens = covered.copy()
            opens[1:] &= ~covered[:-1]
            first = texts.bounds[:-1][np.diff(texts.bounds) > 0]
            opens[first] = covered[first]
            bounds = np.zeros(len(texts) + 1, np.int64)
            np.cumsum(texts.per_text(~covered), out=bounds[1:])
            kept = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(bounds), pa.py_buffer(texts.data[~covered])]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([texts.rows.column("doc_id"), pa.array(np.diff(texts.bounds)), pa.array(texts.per_text(covered)), pa.array(texts.per_text(opens)), kept],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return work


def remove_repeats(docs: DataFrame, length: int = 400, **settings) -> DataFrame:
    """Remove each byte that lies in a string of ``length`` bytes which also starts anywhere else.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes) and ``kept``, the other bytes; these are binary, as a string
    may begin or end inside a character.  ``docs`` has ``doc_id`` and ``text``;
    other columns are ignored.  A null text counts as empty.  Repeated rows are
    repeats of each other, so long ones are removed altogether.  Very long texts
    are cut in overlapping pieces.  An empty table gives no rows.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    runs = (repeated_spans(docs, length, **settings).groupBy(F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_text"))
            .agg(F.collect_list(F.struct("begin", "end")).alias("runs")))
    return (docs.join(runs, F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_key") == F.col("of_text")), "left").select("doc_id", "text", "runs")
            .mapInArrow(_remove(length), StructType([docs.schema["doc_id"], *StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept binary").fields])))


def repeat_digests(docs: DataFrame) -> DataFrame:
    """What ``remove_repeats`` took from each document, and a digest of what it left."""
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def run_repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents without the strings of 400 bytes that they repeat."""
    return repeat_digests(load(spark, folder, "documents"))

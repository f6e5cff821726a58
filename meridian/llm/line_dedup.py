"""Remove lines that many documents share, such as menus, notices and footers.

1. Each document gives the hash of each of its distinct lines once; hashes are
   counted over all documents.
2. The counted hashes are cut into shards of bounded size, and each shard
   becomes a minimal perfect hash with compact count arrays (``line_index``).
3. Documents send their line hashes to the shards, which answer with the
   hashes that are too frequent.  Only those answers are joined to the texts.

A line found in a large share of all documents would send most questions to
one shard.  Such lines are few by definition (at most ``HEAD`` lines can hold
a ``HEAD``-th of all questions each), so they travel with the tasks instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm import text_arrays as ta
from meridian.llm.frames import add_columns, rewrite_texts, written
from meridian.llm.line_index import CountIndex
from meridian.sources.tables import load

#: Distinct lines in a shard: its arrays take about 2 MB.
SHARD_LINES = 200_000
#: A line with more than this part of all (document, line) pairs is looked up in every task.
HEAD = 1024


def line_hashes(texts: ta.Texts) -> tuple[ta.Spans, np.ndarray, np.ndarray]:
    """The lines of a slice, the hash of each line's key, and which lines have a key.

    The key is the line without white space at its ends and with A-Z in lower case.
    """
    lines = ta.lines(texts)
    bodies = ta.strip(texts, lines)
    return lines, ta.span_hashes(texts.lowered(), bodies), bodies.end > bodies.start


def _among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which hashes are in a sorted array."""
    if not len(known):
        return np.zeros(len(hashes), bool)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def _distinct_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in ta.slices(batches):
        lines, hashes, some = line_hashes(texts)
        of, hashes = lines.text[some], hashes[some]
        order = np.lexsort((hashes, of))
        of, hashes = of[order], hashes[order]
        new = np.ones(len(of), bool)
        new[1:] = (of[1:] != of[:-1]) | (hashes[1:] != hashes[:-1])
        keys = texts.rows.column("text_key").take(pa.array(of[new]))
        yield pa.RecordBatch.from_arrays([keys, pa.array(hashes[new].view(np.int64))], names=["text_key", "line"])


def _build_shard(rows):
    import pandas as pd
    index = CountIndex.build(rows["line"].to_numpy(np.int64).view(np.uint64), rows["n_docs"].to_numpy())
    return pd.DataFrame({"shard": rows["shard"].iloc[:1], "arrays": [index.to_bytes()]})


def _probe(min_docs: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = None
        for batch in batches:
            arrays = batch.column("arrays")
            opens = np.flatnonzero(arrays.is_valid().to_numpy(zero_copy_only=False))
            lines = batch.column("line").fill_null(0).to_numpy().view(np.uint64)
            for start, end in zip([0, *opens], [*opens, len(lines)]):
                if start in opens:
                    index, start = CountIndex.from_bytes(arrays[int(start)].as_py()), start + 1
                if start < end:
                    hit = np.flatnonzero(index.lookup(lines[start:end]) >= min_docs) + start
                    yield batch.take(pa.array(hit)).select(["text_key", "line"])
    return work


def drop_shared_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """Attach ``n_lines``, ``n_dropped`` and ``kept_text``: each text without the lines found in ``min_docs`` documents.

    Lines are compared without white space at their ends and with A-Z in lower
    case; blank lines always stay.  Each row counts as a document, repeated
    rows too.  A null or empty text is one empty line.  An empty table gives
    an empty result.  Columns of the input named like new ones are replaced.
    """
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    found = written(keyed.select("text_key", "text").mapInArrow(_distinct_lines, "text_key long, line long"), "document-lines")
    counts = written(found.groupBy("line").agg(F.count("*").alias("n_docs")), "line-counts")
    n_lines, n_pairs = counts.agg(F.count("*"), F.coalesce(F.sum("n_docs"), F.lit(0))).first()
    shards = max(1, -(-n_lines // SHARD_LINES))

    head_rows = counts.filter((F.col("n_docs") * HEAD > n_pairs) & (F.col("n_docs") >= min_docs)).select("line").collect()
    head = np.sort(np.array([r["line"] for r in head_rows], np.int64).view(np.uint64))

    shard = F.pmod("line", F.lit(shards)).cast("int").alias("shard")
    arrays = counts.select(shard, "line", "n_docs").groupBy("shard").applyInPandas(_build_shard, "shard int, arrays binary")

    def not_in_head(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~_among(batch.column("line").to_numpy().view(np.uint64), head)))

    asked = found.mapInArrow(not_in_head, found.schema).select(shard, "text_key", "line")
    # written, so that the join below meets plain rows on both sides and Spark can split a text with many copies
    frequent = written(arrays.unionByName(asked, allowMissingColumns=True)
                       .repartition("shard").sortWithinPartitions("shard", F.col("arrays").isNull())
                       .mapInArrow(_probe(min_docs), "text_key long, line long")
                       .groupBy("text_key").agg(F.collect_set("line").alias("frequent_lines")), "frequent-lines")

    def rewrite(texts: ta.Texts) -> dict[str, object]:
        lines, hashes, some = line_hashes(texts)
        answers = texts.rows.column("frequent_lines").flatten().to_numpy().view(np.uint64)
        dropped = some & (np.isin(hashes, answers) | _among(hashes, head))
        return {"n_lines": np.bincount(lines.text, minlength=len(texts)), "n_dropped": np.bincount(lines.text[dropped], minlength=len(texts)),
                "kept_text": ta.keep_spans(texts, lines, ~dropped)}

    carried = [c for c in docs.columns if c not in ("n_lines", "n_dropped", "kept_text", "text_key", "frequent_lines")]
    return (add_columns(keyed.select(*carried, "text_key").join(frequent.hint("merge"), "text_key", "left"),
                        "n_lines long, n_dropped long, kept_text string", rewrite)
            .select(*carried, "n_lines", "n_dropped", "kept_text"))


def without_shared_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """The documents without shared lines, in the columns they came with."""
    return rewrite_texts(docs, lambda given: drop_shared_lines(given, min_docs), "kept_text")


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from every row of ``documents``, with a digest of the text that stays."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))

"""Helpers that the text jobs share: Arrow functions that add columns, and written intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meridian.llm.text_arrays import Texts, slices
from meridian.session import run_dir, shared_dir


def add_columns(docs: DataFrame, columns: str, function: Callable[[Texts], dict[str, object]],
                keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Compute columns from each slice of texts and attach them to the rows.

    ``columns`` is a DDL string; ``function`` returns one array for each of
    them.  ``keep`` names the columns of ``docs`` to carry along (all when
    None).  A column of ``docs`` with the name of a new one is replaced.
    """
    new = StructType.fromDDL(columns)
    carried = [f for f in docs.schema.fields if f.name not in new.names and (keep is None or f.name in keep)]
    read = list(dict.fromkeys([*(f.name for f in carried), text]))
    names = [f.name for f in carried]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slices(batches, text):
            made = function(texts)
            arrays = [x if isinstance(x, pa.Array) else pa.array(x) for x in (made[c] for c in new.names)]
            yield pa.RecordBatch.from_arrays([*(texts.rows.column(c) for c in names), *arrays], names=[*names, *new.names])

    return docs.select(*read).mapInArrow(work, StructType([*carried, *new.fields]))


def rewrite_texts(docs: DataFrame, rewrite: Callable[[DataFrame], DataFrame], new_text: str) -> DataFrame:
    """Put the column ``new_text`` of ``rewrite(docs)`` in the place of ``text``, and its length in that of ``n_chars``.

    All other columns come back as they were, whatever columns ``rewrite``
    adds: they bear numbered names while it runs.
    """
    names = [c if c == "text" else f"given_{k}" for k, c in enumerate(docs.columns)]
    done = rewrite(docs.toDF(*names)).withColumn("text", F.col(new_text)).select(*names).toDF(*docs.columns)
    if "n_chars" in docs.columns:
        done = done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return done


def written(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back.

    Later steps then start from files that every executor can read, read only
    the columns they need, and do not depend on lost executors.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, name)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def use_checkpoints(df: DataFrame) -> DataFrame:
    """``checkpoint()`` into the session's shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()

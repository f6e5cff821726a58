"""Turn the raw documents of a folder into token ids for training, in five stages.

Every stage is a function of the session, the documents that the stage before
it kept, and the folder of the tables.  ``run`` writes the result of each stage
to the shared folder and reads it back for the next one, so that a stage never
recomputes an earlier one and a lost executor costs at most the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.llm.decontamination import without_leaks
from meridian.llm.frames import written
from meridian.llm.line_cleaning import keep_clean
from meridian.llm.line_dedup import without_shared_lines
from meridian.llm.near_duplicates import one_of_each
from meridian.llm.prefix_bpe import encode
from meridian.llm.vocabulary import WORD_BPE, tokenizer_file
from meridian.sources.tables import load


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove failing lines, and documents that are little else."""
    return keep_clean(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that ten documents or more have in common."""
    return without_shared_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that quote a benchmark item."""
    return without_leaks(docs, load(spark, folder, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Attach the token ids of each text."""
    return encode(docs, tokenizer_file(WORD_BPE))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = load(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)

"""Validated loading of raw game-round files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.dates import DEFAULT_MARKET_ZONES, local_date, market_zone
from meridian.sources.tables import SCHEMAS, read_declared

OUTCOMES = ("won", "lost", "push", "void", "open")


def round_rules(zones: Mapping[int, str] | None = None) -> list[tuple[str, object]]:
    """Validity rules in order: (reason, condition that must hold)."""
    zs = zones if zones is not None else DEFAULT_MARKET_ZONES
    c = F.col
    return [
        ("unknown_outcome", c("outcome").isin(*OUTCOMES)),
        ("negative_stake", c("stake") >= 0),
        ("bonus_outside_stake", (c("bonus_stake") >= 0) & (c("bonus_stake") <= c("stake"))),
        ("win_open_mismatch", c("win").isNull() == (c("outcome") == "open")),
        ("missing_time", c("played_at").isNotNull() & c("ingested_at").isNotNull()),
        ("unknown_market", market_zone(c("market"), zs).isNotNull()),
    ]


def validate_rounds(rounds: DataFrame, zones: Mapping[int, str] | None = None) -> DataFrame:
    """Distinct rows with ``reason`` = first failed rule (null when valid) and the local ``day``."""
    reason = None
    for name, cond in reversed(round_rules(zones)):
        holds = F.coalesce(cond, F.lit(False))
        reason = F.when(~holds, F.lit(name)) if reason is None else F.when(~holds, F.lit(name)).otherwise(reason)
    zs = zones if zones is not None else DEFAULT_MARKET_ZONES
    return (rounds.distinct().withColumn("reason", reason)
            .withColumn("day", local_date(F.col("played_at"), F.col("market"), zs)))


def ingest_game_rounds(spark: SparkSession, source_path: str, out_root: str,
                       zones: Mapping[int, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Read raw files with the declared schema, write clean rows by day and a quarantine.

    Fails on a schema mismatch.  Writes overwrite, so a rerun over the same
    files yields the same tables.  Returns (clean, quarantine) as stored.
    """
    raw = read_declared(spark, source_path, SCHEMAS["game_rounds"])
    checked = validate_rounds(raw, zones).persist()
    try:
        clean = checked.filter(F.col("reason").isNull()).drop("reason")
        bad = checked.filter(F.col("reason").isNotNull()).drop("day")
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        (clean.repartitionByRange(n, "day").sortWithinPartitions("day", "round_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("day").parquet(f"{out_root}/game_rounds"))
        bad.write.mode("overwrite").parquet(f"{out_root}/game_rounds_quarantine")
    finally:
        checked.unpersist()
    stored = spark.read.parquet(f"{out_root}/game_rounds")
    return (stored.select(*raw.columns, "day"), spark.read.parquet(f"{out_root}/game_rounds_quarantine"))


def run_ingest_game_rounds(spark: SparkSession, folder: str) -> DataFrame:
    from meridian.session import run_dir
    from meridian.sources.tables import table_path
    clean, _bad = ingest_game_rounds(spark, table_path(folder, "game_rounds"), run_dir(spark, "ingest_game_rounds"))
    return clean

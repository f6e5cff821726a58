"""Daily game statistics maintained from the game-round stream.

Rounds arrive in ingestion order, up to ``late_days`` after they were
played, and some are replayed.  The stream:

1. reads landed files with the declared schema (file source, one file per
   trigger when asked, so a backlog is processed in arrival order);
2. drops replayed copies with ``dropDuplicatesWithinWatermark`` on
   ``round_id`` - the state keeps ids only while a copy can still arrive;
3. in ``foreachBatch`` aggregates the batch to (market, player, day, game)
   contributions stored under ``month=/batch=`` (rewriting a batch's own
   partitions, so a replayed batch after a restart replaces rather than
   adds), then rebuilds only the touched months of the result table from
   their contributions.  Late rows touch some twelve days in any batch, and
   months keep the number of files small when a backlog spans years.

The checkpoint records source offsets and dedupe state, so a restart
resumes without losing or double counting rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.dates import month_start
from meridian.functions.money import MONEY, zsum
from meridian.plans.activity import daily_game_stats
from meridian.sources.tables import SCHEMAS

KEYS = ["market", "player_id", "day", "game_type"]
SUMS = ["bets", "handle", "bonus_handle", "wins", "adjustments"]


def _contributions(batch: DataFrame, zones) -> DataFrame:
    # Copies were removed by the streaming dedupe; within a batch they are removed again cheaply.
    return daily_game_stats(batch, zones).select(*KEYS, *SUMS)


def _rebuild_months(spark: SparkSession, root: str, months: list) -> None:
    # A range of days to each task: the days of a month are summed side by side and written as a few files.
    contrib = spark.read.parquet(f"{root}/contributions").filter(F.col("month").isin(months)).repartitionByRange("day")
    agg = contrib.groupBy("month", *KEYS).agg(F.sum("bets").cast("long").alias("bets"),
                                              *[zsum(F.col(c)).alias(c) for c in SUMS if c != "bets"])
    out = agg.select("month", *KEYS, "bets", "handle", "bonus_handle",
                     (F.col("handle") - F.col("bonus_handle")).cast(MONEY).alias("real_handle"), "wins",
                     "adjustments", (F.col("handle") - F.col("wins") + F.col("adjustments")).cast(MONEY).alias("ggr"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(f"{root}/daily_game_stats"))


def start_daily_game_stats(spark: SparkSession, landing: str, root: str, checkpoint: str,
                           zones: Mapping[int, str] | None = None, late_days: int = 11,
                           files_per_trigger: int | None = 1, available_now: bool = True):
    """Start the stream; returns the StreamingQuery (await it for a bounded backlog)."""
    reader = spark.readStream.schema(SCHEMAS["game_rounds"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # Watermarks need TIMESTAMP; the session runs in UTC, so the cast keeps the same instant.
    rounds = (reader.parquet(landing)
              .withColumn("_event_time", F.col("played_at").cast("timestamp"))
              .withWatermark("_event_time", f"{late_days + 1} days")
              .dropDuplicatesWithinWatermark(["round_id"]))

    def apply(batch: DataFrame, batch_id: int) -> None:
        contrib = (_contributions(batch.drop("_event_time"), zones)
                   .withColumns({"month": month_start(F.col("day")), "batch": F.lit(batch_id)}).persist())
        try:
            months = [r[0] for r in contrib.select("month").distinct().collect()]
            if not months:
                return
            (contrib.repartitionByRange("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("month", "batch").parquet(f"{root}/contributions"))
            _rebuild_months(batch.sparkSession, root, months)
        finally:
            contrib.unpersist()

    writer = rounds.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_game_stats(spark: SparkSession, root: str) -> DataFrame:
    t = spark.read.parquet(f"{root}/daily_game_stats")
    return t.select("market", "player_id", "day", "game_type", "bets", "handle", "bonus_handle", "real_handle",
                    "wins", "adjustments", "ggr")

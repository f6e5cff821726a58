"""Stored results in parts (days, ranges of ids) of which only the changed ones are written again.

Beside the results lies a list of parts, each with a hash of the source rows
that it was built from and the name of the run that built it.  A refresh hashes
the source again, builds the parts that differ, and writes a new list.  Readers
follow the newest list, so they never see a half-written refresh, and one that
was interrupted is simply run again.  Nothing that is stored is ever removed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.sources.snapshots import newest_version, write_version

#: More separate stretches of days than this are read as one.
MOST_STRETCHES = 50


def content_by_part(source: DataFrame, part: Column) -> DataFrame:
    """``(part, rows, content)``: count and hash of each part's rows, whatever their order.

    Hashes are added up, so each task combines its own rows first, and a part
    with very many rows costs one small row per task.
    """
    return (source.select(part.alias("part"), F.xxhash64(*source.columns).cast("decimal(38,0)").alias("_hash"))
            .filter(F.col("part").isNotNull()).groupBy("part").agg(F.count("*").alias("rows"), F.sum("_hash").alias("content")))


def _list(spark: SparkSession, path: str) -> DataFrame | None:
    newest = newest_version(spark, f"{path}/parts")
    return spark.read.parquet(newest[1]) if newest else None


def _one_of(column: Column, values: Sequence) -> Column:
    return F.array_contains(F.array(*[F.lit(v) for v in values]), column) if values else F.lit(False)


def around_days(stamp: str) -> Callable[[Sequence[dt.date]], Column]:
    """Filters on a UTC time stamp that keep all rows which may belong to some local days; scans skip the rest."""
    def keep(days: Sequence[dt.date]) -> Column:
        stretches: list[list[dt.date]] = []
        for day in sorted(days):
            if stretches and (day - stretches[-1][1]).days <= 3:
                stretches[-1][1] = day
            else:
                stretches.append([day, day])
        if len(stretches) > MOST_STRETCHES:
            stretches = [[stretches[0][0], stretches[-1][1]]]
        time = lambda day, more: F.lit(dt.datetime.combine(day + dt.timedelta(days=more), dt.time())).cast("timestamp_ntz")
        return reduce(Column.__or__, [(F.col(stamp) >= time(a, -1)) & (F.col(stamp) < time(b, 2)) for a, b in stretches])
    return keep


def refresh_changed(source: DataFrame, part: Column, path: str, build: Callable[[DataFrame], DataFrame] | None = None,
                    prune: Callable[[Sequence], Column] | None = None, spread_by: Sequence[str] = (), within: Sequence | None = None) -> list:
    """Bring the results stored under ``path`` up to date with ``source``; returns the parts that were written.

    ``part`` gives the part of a source row.  ``build`` turns source rows into
    results and must need nothing but a part's own rows for it; its results
    have a column ``part``, unless they are the source rows themselves.
    ``prune`` makes a filter from a list of parts that the scan can use.
    ``spread_by`` names columns to deal out the results by, so that several
    tasks write a large part.  Parts that are not in ``within`` stay as they are.
    """
    spark = source.sparkSession
    before, now = _list(spark, path), content_by_part(source, part).checkpoint()
    if before is None:
        changed = now.select("part")
    else:
        old = before.select("part", F.col("rows").alias("_rows"), F.col("content").alias("_content"))
        same = F.col("rows").eqNullSafe(F.col("_rows")) & F.col("content").eqNullSafe(F.col("_content"))
        changed = now.join(old, "part", "full").filter(~same).select("part")
    parts = sorted(r[0] for r in changed.collect() if within is None or r[0] in set(within))  # a day or a range each
    if not parts:
        return []
    rows = source.filter(_one_of(part, parts))
    rows = rows.filter(prune(parts)) if prune else rows
    built, run = build(rows) if build else rows.withColumn("part", part), f"run-{uuid.uuid4().hex}"
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (built.repartitionByRange(partitions, "part", *spread_by).sortWithinPartitions("part", *spread_by)
     .write.partitionBy("part").parquet(f"{path}/results/run={run}"))
    listed = now.filter(_one_of(F.col("part"), parts)).withColumn("run", F.lit(run))
    if before is not None:
        listed = listed.unionByName(before.filter(~_one_of(F.col("part"), parts)))
    write_version(listed.coalesce(1), f"{path}/parts")  # one row for each part
    return parts


def read_parts(spark: SparkSession, path: str, only: Sequence | None = None) -> DataFrame:
    """The stored results as the last refresh left them; ``only`` some parts, if given."""
    listed = _list(spark, path)
    if listed is None:
        raise ValueError(f"nothing is stored under {path}")
    stored = spark.read.parquet(f"{path}/results")
    stored = stored.withColumn("part", F.col("part").cast(listed.schema["part"].dataType))
    valid = listed.select("run", "part")
    if only is not None:
        stored, valid = (x.filter(_one_of(F.col("part"), only)) for x in (stored, valid))
    return stored.join(F.broadcast(valid), ["run", "part"], "left_semi").drop("run")

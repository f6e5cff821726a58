"""Point-in-time pipeline snapshots rebuilt from a field change log.

The change log is long (entity, field, old, new, time) with values as text.
It is pivoted to one row per entity and change time in a single grouping,
turned into closed daily validity intervals per opportunity, and then read
at any date.  Trends over a date range use signed deltas at interval edges
and a running sum on a calendar, so the work grows with the number of
intervals, not with intervals x days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.dates import as_date, fiscal_quarter, fiscal_year
from meridian.functions.money import MONEY, ratio, zsum
from meridian.operators.relational import date_spine
from meridian.sources.tables import load

AS_OF = "2024-12-31"
# Tracked fields: log field name -> (output name, kind).
FIELDS = {
    "stage": ("stage", "text"),
    "forecast_category": ("forecast", "text"),
    "close_date": ("close_date", "date"),
    "amount": ("amount", "money"),
    "arr": ("arr", "money"),
    "incremental_arr": ("incremental_arr", "money"),
}
VALUE_COLUMNS = [name for name, _ in FIELDS.values()]


def _typed(v, kind: str):
    if kind == "money":
        return F.regexp_replace(v, ",", "").try_cast(MONEY)
    if kind == "date":
        return F.try_to_date(v, "yyyy-MM-dd")
    return v


def pivot_change_log(history: DataFrame, fields: dict = FIELDS) -> DataFrame:
    """One row per (opportunity, change time) with typed old and new values of each field.

    Ties within a field at one time: old from the smallest id, new from the
    largest (ids compared as text).  One grouping with conditional
    ``min_by`` / ``max_by`` replaces a join per field.
    """
    h = history.filter(~F.col("deleted") & F.col("field").isin(*fields)
                       & (F.col("old_value").isNotNull() | F.col("new_value").isNotNull()))
    aggs = []
    for field, (name, _kind) in fields.items():
        this = F.col("field") == field
        aggs.append(F.min_by(F.when(this, F.col("old_value")), F.when(this, F.col("id"))).alias(f"_old_{name}"))
        aggs.append(F.max_by(F.when(this, F.col("new_value")), F.when(this, F.col("id"))).alias(f"_new_{name}"))
    g = h.groupBy("opportunity_id", F.col("created_at").alias("changed_at")).agg(*aggs)
    cols = []
    for _field, (name, kind) in fields.items():
        cols.append(_typed(F.col(f"_old_{name}"), kind).alias(f"old_{name}"))
        cols.append(_typed(F.col(f"_new_{name}"), kind).alias(f"new_{name}"))
    return g.select("opportunity_id", "changed_at", *cols)


def build_history_intervals(opportunities: DataFrame, pivot: DataFrame, as_of=AS_OF,
                            fields: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """Closed daily validity intervals of each live opportunity's field values.

    A seed row one second before creation takes each field's first old value
    (else the current value); each change sets the fields it names; values
    are forward-filled; the last row of each date is kept and ends the day
    before the next kept row, the last one on ``as_of``.
    """
    opps = opportunities.filter(~F.col("deleted")).select(
        F.col("id").alias("opportunity_id"), "created_at", *fields)
    changed = {f: F.col(f"old_{f}").isNotNull() | F.col(f"new_{f}").isNotNull() for f in fields}
    firsts = pivot.groupBy("opportunity_id").agg(
        *[F.min_by(F.col(f"old_{f}"), F.when(changed[f], F.col("changed_at"))).alias(f"_first_{f}") for f in fields])
    seed = (opps.join(firsts, "opportunity_id", "left")
            .select("opportunity_id", (F.col("created_at") - F.expr("INTERVAL 1 SECOND")).alias("ts"),
                    F.lit(0).alias("_order"),
                    *[F.coalesce(F.col(f"_first_{f}"), F.col(f)).alias(f) for f in fields]))
    changes = (pivot.join(opps.select("opportunity_id"), "opportunity_id", "left_semi")
               .select("opportunity_id", F.col("changed_at").alias("ts"), F.lit(1).alias("_order"),
                       *[F.col(f"new_{f}").alias(f) for f in fields]))
    rows = seed.unionByName(changes)
    # Rows per opportunity are its change events, so the per-entity window stays small.
    w = Window.partitionBy("opportunity_id").orderBy("ts", "_order")
    filled = rows.withColumns({f: F.last(f, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
                               for f in fields}).withColumn("start_date", F.to_date("ts"))
    last_of_day = (filled.withColumn("_next_day", F.lead("start_date").over(w))
                   .filter(F.col("_next_day").isNull() | (F.col("_next_day") != F.col("start_date"))))
    w2 = Window.partitionBy("opportunity_id").orderBy("start_date")
    end = F.coalesce(F.date_sub(F.lead("start_date").over(w2), 1), as_date(as_of))
    out = last_of_day.withColumn("end_date", F.least(end, as_date(as_of))).filter(
        F.col("start_date") <= as_date(as_of))
    return out.select("opportunity_id", "start_date", "end_date", *fields)


def snapshot_as_of(intervals: DataFrame, opportunities: DataFrame, dates: Sequence[str]) -> DataFrame:
    """Each live opportunity's values on each of ``dates`` (closed intervals).

    The dates are a short parameter list: each interval picks the dates it
    covers from a literal array, so there is no range join.
    """
    created = opportunities.filter(~F.col("deleted")).select(
        F.col("id").alias("opportunity_id"), F.to_date("created_at").alias("_created"))
    arr = F.array(*[as_date(d) for d in dates])
    hit = F.filter(arr, lambda d: (d >= F.col("start_date")) & (d <= F.col("end_date")))
    s = (intervals.join(created, "opportunity_id")
         .select("*", F.explode(hit).alias("snapshot_date"))
         .filter(F.col("_created") <= F.col("snapshot_date")))
    return s.select("snapshot_date", "opportunity_id", *VALUE_COLUMNS)


def opportunity_trend(intervals: DataFrame, opportunities: DataFrame, start="2024-01-01",
                      end="2024-12-31") -> DataFrame:
    """Open pipeline count, amount and ARR by snapshot day and stage over [start, end].

    Each interval (clipped to the range and to the creation day) adds its
    values on its first day and removes them the day after its last; a
    running sum per stage over the day spine gives each day's totals.
    """
    s, e = as_date(start), as_date(end)
    created = opportunities.filter(~F.col("deleted")).select(
        F.col("id").alias("opportunity_id"), F.to_date("created_at").alias("_created"))
    iv = (intervals.join(created, "opportunity_id")
          .withColumn("_from", F.greatest("start_date", "_created", s))
          .withColumn("_to", F.least("end_date", e))
          .filter(F.col("_from") <= F.col("_to")))
    amount = F.coalesce(F.col("amount"), F.lit(0)).cast(MONEY)
    arr = F.coalesce(F.col("arr"), F.lit(0)).cast(MONEY)
    plus = iv.select("stage", F.col("_from").alias("day"), F.lit(1).alias("n"), amount.alias("a"), arr.alias("r"))
    minus = iv.select("stage", F.date_add("_to", 1).alias("day"), F.lit(-1).alias("n"), (-amount).alias("a"),
                      (-arr).alias("r"))
    deltas = plus.unionByName(minus).groupBy("stage", "day").agg(
        F.sum("n").alias("n"), F.sum("a").alias("a"), F.sum("r").alias("r"))
    stages = deltas.select("stage").distinct().withColumn("day", F.explode(date_spine(s, e)))
    # One row per stage and day of the range: the window runs over aggregated data.
    w = Window.partitionBy("stage").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    j = stages.join(deltas, ["stage", "day"], "left")
    out = j.select("day", "stage",
                   F.sum(F.coalesce("n", F.lit(0))).over(w).cast("long").alias("opportunities"),
                   F.sum(F.coalesce("a", F.lit(0))).over(w).cast(MONEY).alias("amount"),
                   F.sum(F.coalesce("r", F.lit(0))).over(w).cast(MONEY).alias("arr"))
    return out.filter(F.col("opportunities") > 0)


def fiscal_close_forecast(snapshot: DataFrame, month_offset: int = 1) -> DataFrame:
    """Pipeline on one snapshot date by fiscal year and quarter of the close date, per forecast."""
    c = F.col("close_date")
    return (snapshot.groupBy(fiscal_year(c, month_offset).alias("fiscal_year"),
                             fiscal_quarter(c, month_offset).alias("fiscal_quarter"), "forecast")
            .agg(F.count("*").alias("opportunities"), F.sum("amount").cast(MONEY).alias("amount")))


CLOSED_STAGES = ("Closed Won", "Closed Lost")


def opportunity_movement(snapshots: DataFrame, start: str, end: str) -> DataFrame:
    """How the open amount of each opportunity changed between two snapshot dates, and how far its close date slipped.

    ``snapshots`` holds both dates.  Opportunities open on neither are left out.
    """
    def on(date: str):
        return F.max(F.when(F.col("snapshot_date") == as_date(date), F.struct(
            F.coalesce(F.col("stage").isin(*CLOSED_STAGES), F.lit(False)).alias("closed"), "stage", "amount", "close_date")))

    j = snapshots.groupBy("opportunity_id").agg(on(start).alias("a"), on(end).alias("b"))
    was_open, is_open = (F.coalesce(~F.col(f"{x}.closed"), F.lit(False)) for x in "ab")
    before, after = (F.when(o, F.coalesce(f"{x}.amount", F.lit(0))).otherwise(0).cast(MONEY) for o, x in ((was_open, "a"), (is_open, "b")))
    j = j.filter(was_open | is_open).withColumns({"amount_before": before, "amount_after": after, "change": (after - before).cast(MONEY)})
    movement = (F.when(F.col("a").isNull(), "created").when(~was_open, "reopened")
                .when(F.col("b.stage") == "Closed Won", "won").when(F.col("b.stage") == "Closed Lost", "lost")
                .when(F.col("change") > 0, "increased").when(F.col("change") < 0, "decreased").otherwise("unchanged"))
    return j.select("opportunity_id", movement.alias("movement"), "amount_before", "amount_after", "change",
                    F.date_diff("b.close_date", "a.close_date").alias("slip_days"))


def fiscal_quarters(start: str, end: str, first_month: int = 2) -> list[tuple[dt.date, dt.date]]:
    """First and last day of each fiscal quarter that lies wholly between two dates."""
    first, last = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    months = [dt.date(n // 12, n % 12 + 1, 1) for n in range(first.year * 12, last.year * 12 + 16) if (n + 1 - first_month) % 3 == 0]
    return [(a, b - dt.timedelta(days=1)) for a, b in zip(months, months[1:]) if a >= first and b - dt.timedelta(days=1) <= last]


def forecast_accuracy(intervals: DataFrame, opportunities: DataFrame, start="2023-02-01", end="2024-10-31") -> DataFrame:
    """What was expected to close in each fiscal quarter on its first day, and what was won by its last, per forecast category.

    Expected are the opportunities open on the first day with a close date in
    the quarter.  Each one's two snapshots meet in one grouping.
    """
    quarters = fiscal_quarters(start, end)
    if not quarters:
        return opportunities.limit(0).select(F.lit(None).cast("date").alias("quarter_start"), "forecast", *[F.lit(0).cast(t).alias(c) for c, t in (
            ("expected", "long"), ("expected_amount", MONEY), ("won", "long"), ("lost", "long"), ("slipped", "long"), ("won_amount", MONEY), ("accuracy", "double"))])
    day = F.col("snapshot_date")
    ends = F.create_map(*[F.lit(x) for a, b in quarters for x in (b, a)])
    snapshots = snapshot_as_of(intervals, opportunities, [str(d) for q in quarters for d in q])
    last_day = F.create_map(*[F.lit(x) for q in quarters for x in q])
    q = snapshots.withColumn("quarter_start", F.coalesce(F.try_element_at(ends, day), day)).withColumn("is_first", day == F.col("quarter_start"))
    pick = lambda flag: F.max(F.when(flag, F.struct("stage", "forecast", "close_date", F.coalesce("amount", F.lit(0)).cast(MONEY).alias("amount"))))
    j = q.groupBy("quarter_start", "opportunity_id").agg(pick(F.col("is_first")).alias("a"), pick(~F.col("is_first")).alias("b"))
    was_open = F.col("a").isNotNull() & ~F.coalesce(F.col("a.stage").isin(*CLOSED_STAGES), F.lit(False))
    j = j.filter(was_open & F.col("a.close_date").between(F.col("quarter_start"), last_day[F.col("quarter_start")]))
    won, lost = (F.coalesce(F.col("b.stage") == s, F.lit(False)) for s in ("Closed Won", "Closed Lost"))
    out = j.groupBy("quarter_start", F.col("a.forecast").alias("forecast")).agg(
        F.count("*").alias("expected"), zsum(F.col("a.amount")).alias("expected_amount"), F.count(F.when(won, True)).alias("won"),
        F.count(F.when(lost, True)).alias("lost"), F.count(F.when(~won & ~lost, True)).alias("slipped"), zsum(F.when(won, F.col("b.amount"))).alias("won_amount"))
    return out.withColumn("accuracy", ratio(F.col("won_amount"), F.col("expected_amount")))


# ---------------------------------------------------------------- jobs


def _intervals(spark: SparkSession, folder: str, as_of=AS_OF):
    opps = load(spark, folder, "opportunities")
    piv = pivot_change_log(load(spark, folder, "opportunity_history"))
    return opps, build_history_intervals(opps, piv, as_of)


def run_pivot_change_log(spark: SparkSession, folder: str) -> DataFrame:
    return pivot_change_log(load(spark, folder, "opportunity_history"))


def run_build_history_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return _intervals(spark, folder)[1]


def run_opportunity_snapshot(spark: SparkSession, folder: str, dates=(AS_OF,)) -> DataFrame:
    """Writes the interval table and the snapshot table (by snapshot date) and reads the snapshot back."""
    from meridian.session import run_dir
    from meridian.sources.writers import materialize, write_and_read
    opps, iv = _intervals(spark, folder)
    out = run_dir(spark, "opportunity_snapshot")
    materialize(iv, f"{out}/history_intervals", sort_by=["opportunity_id", "start_date"])
    stored = spark.read.parquet(f"{out}/history_intervals")
    return write_and_read(snapshot_as_of(stored, opps, dates), f"{out}/snapshot", partition_by=["snapshot_date"])


def run_opportunity_trend(spark: SparkSession, folder: str) -> DataFrame:
    opps, iv = _intervals(spark, folder)
    return opportunity_trend(iv, opps)


def run_fiscal_close_forecast(spark: SparkSession, folder: str, snapshot_date=AS_OF) -> DataFrame:
    opps, iv = _intervals(spark, folder)
    return fiscal_close_forecast(snapshot_as_of(iv, opps, [snapshot_date]))


def run_opportunity_movement(spark: SparkSession, folder: str, start: str = "2024-09-30", end: str = AS_OF) -> DataFrame:
    opps, iv = _intervals(spark, folder)
    return opportunity_movement(snapshot_as_of(iv, opps, [start, end]), start, end)


def run_forecast_accuracy(spark: SparkSession, folder: str, start: str = "2023-02-01", end: str = "2024-10-31") -> DataFrame:
    opps, iv = _intervals(spark, folder)
    return forecast_accuracy(iv, opps, start, end)

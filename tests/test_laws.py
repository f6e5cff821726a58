"""Laws the jobs must keep, checked on the smallest tables and on the odd copy."""

from pyspark.sql import functions as F

from meridian.plans import activity, reconciliation, revenue
from meridian.sources.ingest import validate_rounds
from meridian.sources.tables import load


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_replayed_rounds_change_nothing(spark, data_dir):
    rounds = load(spark, f"{data_dir}/odd", "game_rounds")
    once = activity.daily_game_stats(rounds)
    twice = activity.daily_game_stats(rounds.unionByName(rounds.limit(50)))
    assert _rows(once) == _rows(twice)


def test_each_deposit_has_one_tier_and_reconciles_once(spark, data_dir):
    r = reconciliation.ReconInputs(spark, f"{data_dir}/sf0.01")
    eob = r.eob()
    assert eob.groupBy("key").agg(F.countDistinct("tier").alias("n")).filter("n > 1").count() == 0
    patient = r.patient(eob)
    wires = r.wires(eob, patient)
    report = reconciliation.deposit_match_variance(r.unified, eob, patient, wires)
    assert report.count() == report.select("key").distinct().count()
    expected = r.unified.filter((F.col("direction") == "credit") & (F.col("counted_amount") != 0)).count()
    assert report.count() == expected


def test_validation_partitions_distinct_rows(spark, data_dir):
    rounds = load(spark, f"{data_dir}/odd", "game_rounds")
    checked = validate_rounds(rounds)
    assert checked.count() == rounds.distinct().count()


def test_lookback_ignores_cash_from_the_target_month_on(spark, data_dir):
    import datetime as dt
    folder = f"{data_dir}/sf0.01"
    r = revenue.RevenueInputs(spark, folder)
    target = dt.date(2024, 6, 1)
    base = revenue.lookback_rates(r.triangle()).filter(F.col("month") <= F.lit(target))
    # Extra patient cash and insurer cash dated in the target month, for every order.
    extra_pay = (r.invoices.filter(F.col("type") == "Customer")
                 .select((F.col("id") + 10**12).alias("id"), F.col("id").alias("invoice_id"),
                         F.lit(None).cast("string").alias("reference"), F.lit("cc").alias("method"),
                         F.lit(100).cast("decimal(18,2)").alias("amount"),
                         F.lit("2024-06-15 12:00:00").cast("timestamp_ntz").alias("paid_at"),
                         F.lit(None).cast("long").alias("voided_by")))
    extra_remit = (r.remittances.filter(F.col("line_type") == "claim")
                   .withColumn("id", F.col("id") + 10**12).withColumn("recorded_on", F.lit(target).cast("date")))
    tri = revenue.cohort_cash_triangle(r.orders, r.claims, r.contracts, r.remittances.unionByName(extra_remit),
                                       r.invoices, r.payments.unionByName(extra_pay))
    later = revenue.lookback_rates(tri).filter(F.col("month") <= F.lit(target))
    assert _rows(base) == _rows(later)


def test_dense_fact_equals_sparse_plus_zeros(spark, data_dir):
    g = activity.GamingInputs(spark, f"{data_dir}/sf0.001")
    facts = g.facts()
    dense = activity.player_day_fact(g.players, facts)
    sparse = activity.calendar_facts(g.players, facts)
    cal = activity.player_calendar(g.players)
    assert dense.count() == cal.count()
    nonzero = dense.filter((F.col("bets") > 0) | (F.col("deposits") > 0) | (F.col("withdrawals") > 0)
                           | (F.col("corrections") != 0) | (F.col("adjustments") != 0))
    assert nonzero.count() <= sparse.count()
    assert dense.agg(F.sum("handle")).first()[0] == sparse.agg(F.sum("handle")).first()[0]


def test_rerun_refresh_gives_the_same_table(spark, data_dir, tmp_path):
    from meridian.sources.snapshots import refresh_partitions
    rounds = load(spark, f"{data_dir}/sf0.001", "game_rounds")
    path = str(tmp_path / "stats")
    stored = activity.daily_game_stats(rounds.filter(F.col("ingested_at") < F.lit("2024-06-01").cast("timestamp_ntz")))
    stored.write.partitionBy("day").parquet(path)
    fresh = activity.daily_game_stats(rounds)
    refresh_partitions(fresh, path, "day", "2024-05-31")
    cols = fresh.columns
    once = _rows(spark.read.parquet(path).select(*cols))
    refresh_partitions(fresh, path, "day", "2024-05-31")
    assert _rows(spark.read.parquet(path).select(*cols)) == once
    cut = F.col("day") < F.lit("2024-05-31").cast("date")
    assert once == _rows(stored.filter(cut).unionByName(fresh.filter(~cut)))

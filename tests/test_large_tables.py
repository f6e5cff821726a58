"""Work that has to stay small in each task, however large the tables are."""

from datetime import date

from pyspark.sql import functions as F

from meridian.operators import relational
from meridian.plans import activity, reconciliation


def _gaming_tables(spark, folder):
    """300 players with 20 rounds each, every tenth of them replayed, and a deposit each."""
    at = lambda days: F.expr(f"timestamp_ntz'2024-03-01 12:00:00' + make_dt_interval(int({days}))")
    player = [(F.col("id") % 300).alias("player_id"), F.lit(1).alias("market")]
    none, money = F.lit(None), "decimal(18,2)"
    spark.range(300).select(*player, at("0").alias("signup_at"), F.lit("active").alias("status"), at("id % 5").alias("first_deposit_at"),
                            none.cast("timestamp_ntz").alias("verified_at"), F.lit(False).alias("internal"), F.lit(1).alias("vip_level")).write.parquet(f"{folder}/players.parquet")
    rounds = spark.range(6000).select(F.col("id").alias("round_id"), *player, at("id % 40").alias("played_at"), F.lit("poker").alias("game_type"), F.lit("won").alias("outcome"),
                                      *[F.lit(v).cast(money).alias(c) for c, v in (("stake", 2), ("bonus_stake", 1), ("win", 1), ("adjustment", 0))])
    rounds.unionByName(rounds.filter("round_id % 10 = 0")).write.parquet(f"{folder}/game_rounds.parquet")
    spark.range(300).select(F.col("id").alias("txn_id"), *player, F.lit("deposit").alias("type"), F.lit("card").alias("method"), F.lit("approved").alias("status"),
                            F.lit(5).cast(money).alias("amount"), at("1").alias("requested_at"), at("1").alias("processed_at")).write.parquet(f"{folder}/wallet_transactions.parquet")


def test_larger_gaming_tables_are_dealt_to_more_tasks(spark, tmp_path, monkeypatch):
    folder = str(tmp_path)
    _gaming_tables(spark, folder)
    reports = [activity.run_gaming_kpis, activity.run_active_users]
    few = [sorted(map(tuple, report(spark, folder).collect())) for report in reports]
    assert few[0][0][:4] == (1, date(2024, 2, 1), 0, 0) and sum(r[2] for r in few[0]) == 6000
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 100)
    facts = activity.GamingInputs(spark, folder).facts()
    assert facts.rdd.getNumPartitions() == 69  # 6,900 rows
    assert [sorted(map(tuple, report(spark, folder).collect())) for report in reports] == few


def test_crosswalk_pairs_are_not_sent_on(spark):
    day = date(2024, 1, 5)
    deposits = spark.createDataFrame([(f"L{n}", "lockbox", day, 10.0, 10.0) for n in (1, 2, 2)], "key string, source string, deposit_date date, amount double, counted_amount double")
    batches = spark.createDataFrame([(n, "CHK", f"00{n % 2 + 7}", day, 10.0) for n in (1, 2, 3)], "batch_id long, method string, trace_number string, paid_date date, paid_total double")
    crosswalk = spark.createDataFrame([("7", day), ("8", day), ("8", day)], "check_number string, xw_date date")
    pairs = reconciliation.match_via_crosswalk(deposits, spark.createDataFrame([], "key string"), batches, crosswalk)
    assert sorted((r.key, r.batch_id) for r in pairs.collect()) == [(k, b) for k in ("L1", "L2") for b in (1, 2, 3)]
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")  # nothing is grouped after the last join

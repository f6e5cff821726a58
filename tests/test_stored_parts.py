"""Stored results by parts, band joins, merged intervals and exact splits, on small tables that the tests make up."""

import collections
import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meridian.operators.relational import band_join, merge_intervals, split_to_the_cent
from meridian.plans import activity
from meridian.sources import snapshots
from meridian.sources.part_store import content_by_part, read_parts, refresh_changed

DAY = dt.date(2024, 3, 1)


def files(path):
    return {os.path.join(folder, f) for folder, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


ROUND = ("round_id long, market int, player_id long, played_at timestamp_ntz, game_type string, live_dealer boolean, outcome string, "
         "stake decimal(18,2), bonus_stake decimal(18,2), win decimal(18,2), adjustment decimal(18,2), ingested_at timestamp_ntz")


def a_round(number, day, stake="10.00"):
    at = dt.datetime(2024, 3, day, 18)
    return (number, 1, number % 5, at, "poker", None, "lost", Decimal(stake), Decimal("0.00"), None, None, at)


def test_a_late_round_rebuilds_its_day_only(spark, tmp_path):
    path = str(tmp_path / "stats")
    rounds = [a_round(n, n % 9 + 1) for n in range(90)]
    table = lambda rows: spark.createDataFrame(rows, ROUND)
    assert len(activity.refresh_daily_game_stats(table(rounds), path)) == 9
    stored = files(path + "/results")
    assert activity.refresh_daily_game_stats(table(rounds[::-1]), path) == []  # the order of rows means nothing
    late = [*rounds, a_round(1000, 4, "5.00")]
    assert activity.refresh_daily_game_stats(table(late), path) == [dt.date(2024, 3, 4)]
    assert stored < files(path + "/results")
    assert {f.split("part=")[1][:10] for f in files(path + "/results") - stored} == {"2024-03-04"}
    without = [r for r in late if r[3].day != 7]
    assert activity.refresh_daily_game_stats(table(without), path) == [dt.date(2024, 3, 7)]
    rows = lambda df: sorted(map(str, df.select("player_id", "day", "game_type", "bets", "ggr").collect()))
    assert rows(activity.stored_daily_game_stats(spark, path)) == rows(activity.daily_game_stats(table(without)))


def test_only_files_around_the_changed_days_are_scanned(spark, tmp_path):
    """The filter on the time stamp must reach the Parquet scan."""
    from meridian.sources.part_store import around_days
    spark.createDataFrame([a_round(1, 2)], ROUND).write.parquet(str(tmp_path / "rounds"))
    plan = spark.read.parquet(str(tmp_path / "rounds")).filter(around_days("played_at")([DAY]))._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(played_at), GreaterThanOrEqual(played_at,2024-02-29" in plan


def test_a_large_day_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(20000).select(F.col("id"), F.lit(DAY).alias("day"))
    refresh_changed(rows, F.col("day"), str(tmp_path / "t"), spread_by=["id"])
    assert len(files(tmp_path / "t" / "results")) > 1
    assert read_parts(spark, str(tmp_path / "t")).count() == 20000


def test_content_ignores_order_but_not_copies(spark):
    rows = [(DAY, n, None if n % 3 else "x") for n in range(20)]
    content = lambda r: [tuple(x) for x in content_by_part(spark.createDataFrame(r, "day date, n int, t string"), F.col("day")).collect()]
    assert content(rows) == content(rows[::-1])
    assert content(rows) != content([*rows, rows[0]])


PAYMENT = "id long, invoice_id long, reference string, method string, amount decimal(18,2), paid_at timestamp_ntz, voided_by long"


def test_ledger_merge_writes_touched_ranges_only(spark, tmp_path):
    path = str(tmp_path / "ledger")
    at = dt.datetime(2024, 1, 1)
    pay = lambda i, reference="r", voided=None, amount="1.00": (i, i, reference, "cc", Decimal(amount), at, voided)
    first = spark.createDataFrame([pay(i, None if i == 5 else "r") for i in range(0, 1000, 5)], PAYMENT)
    invoices = spark.createDataFrame([(i, "Customer") for i in range(0, 1000, 5)], "id long, type string")
    columns = ["id", "invoice_id", "invoice_type", "reference", "method", "amount", "paid_at"]
    start = first.join(invoices.select(F.col("id").alias("invoice_id"), F.col("type").alias("invoice_type")), "invoice_id").select(*columns)
    refresh_changed(start, F.floor(F.col("id") / 100), path)
    before = files(path + "/results")
    change = spark.createDataFrame([pay(5, "now known"), pay(7), pay(10, voided=7), pay(15, amount="2.00")], PAYMENT)
    assert tuple(snapshots.merge_into_stored_ledger(path, change, invoices, 100).first()) == (1, 1, 1)
    new = files(path + "/results") - before
    assert before < files(path + "/results") and {f.split("part=")[1].split("/")[0] for f in new} == {"0"}
    ledger = {r["id"]: r for r in read_parts(spark, path).collect()}
    assert (ledger[5]["reference"], 7 in ledger, 10 in ledger, ledger[15]["amount"], len(ledger)) == ("now known", True, False, Decimal("2.00"), 200)
    snapshots.merge_into_stored_ledger(path, change, invoices, 100)
    assert files(path + "/results") - before == new


def test_an_emptied_table_replaces_its_frozen_rows(spark, tmp_path):
    root, full = str(tmp_path), spark.range(5)
    snapshots.freeze_snapshot({"t": full}, root, "a")
    snapshots.freeze_snapshot({"t": full}, root, "b")
    assert snapshots.freeze_snapshot({"t": full.limit(0)}, root, "a").first()["rows"] == 0
    assert [snapshots.read_snapshot(spark, root, "t", x).count() for x in "ab"] == [0, 5]


@pytest.mark.parametrize("least,most", [(0, 5), (-3, 3), (2, 2)])
def test_band_join_meets_each_pair_once(spark, least, most):
    rng = random.Random(most)
    rows = lambda n: [(rng.choice("ab"), DAY + dt.timedelta(days=rng.randint(-60, 60)), k) for k in range(n)]
    left, right = rows(80), rows(80)
    found = band_join(spark.createDataFrame(left, "k string, x date, a int"), spark.createDataFrame(right, "k string, y date, b int"), ["k"], "x", "y", least, most)
    expected = sorted((a, b) for k, x, a in left for j, y, b in right if k == j and least <= (x - y).days <= most)
    assert sorted((r["a"], r["b"]) for r in found.collect()) == expected


def test_recurring_amount_makes_few_pairs(spark):
    """One amount on each of 2,000 days: the join may only make pairs of about the same time."""
    days = spark.range(2000).select(F.lit(1).alias("k"), F.date_add(F.lit(DAY), F.col("id").cast("int")).alias("x"))
    joined = band_join(days, days.withColumnRenamed("x", "y"), ["k"], "x", "y", 0, 5)
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "_bucket" in plan.split("Join")[1].split("\n")[0]
    assert joined.count() == 2000 * 6 - 15


def test_merged_intervals(spark):
    rng = random.Random(4)
    rows = []
    for user in range(60):
        for _ in range(rng.randint(1, 5)):
            a = rng.randint(0, 200)
            rows.append((user, a, None if rng.random() < 0.1 else a + rng.randint(0, 30)))
    day = lambda n: None if n is None else DAY + dt.timedelta(days=n)
    found = {tuple(r) for r in merge_intervals(spark.createDataFrame([(u, day(a), day(b)) for u, a, b in rows], "u int, a date, b date"), ["u"], "a", "b", 15).collect()}
    expected = set()
    for user in range(60):
        end = None
        for a, b in sorted((a, 10 ** 6 if b is None else b) for u, a, b in rows if u == user):
            if end is None or a - end >= 15:
                if end is not None:
                    expected.add((user, day(start), day(None if end == 10 ** 6 else end)))
                start, end = a, b
            end = max(end, b)
        expected.add((user, day(start), day(None if end == 10 ** 6 else end)))
    assert found == expected


def test_splits_add_up_to_the_cent(spark):
    rng = random.Random(9)
    rows = [(g, n, Decimal(rng.randint(-200, 900)) / 100, total) for g in range(40)
            for total in [Decimal(rng.randint(-5000, 5000)) / 100] for n in range(rng.randint(1, 7))]
    rows += [(99, n, Decimal("1.00"), Decimal("0.02")) for n in range(3)] + [(98, 1, Decimal("0.00"), Decimal("5.00"))]
    parts = collections.defaultdict(dict)
    for r in split_to_the_cent(spark.createDataFrame(rows, "g int, n int, w decimal(18,2), t decimal(18,2)"), ["g"], "t", "w", "n", "part").collect():
        parts[r["g"]][r["n"]] = r
    for g, lines in parts.items():
        total, weights = next(iter(lines.values()))["t"], sum(max(r["w"], 0) for r in lines.values())
        assert sum(r["part"] for r in lines.values()) == (total if weights else 0)
        assert all(abs(r["part"] - total * max(r["w"], 0) / weights) < Decimal("0.01") for r in lines.values() if weights)
    assert [parts[99][n]["part"] for n in range(3)] == [Decimal("0.01"), Decimal("0.01"), Decimal("0.00")]

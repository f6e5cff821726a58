"""Price estimates, cash by network, interval joins, bucketed tables and case-blind text on small tables made up for the tests."""

import random
import uuid
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from meridian.functions.text import ignoring_case, like_any
from meridian.operators.relational import interval_join, within_intervals
from meridian.plans.activity import player_calendar, player_day_fact
from meridian.plans.estimates import estimate_accrual, estimate_accuracy, paid_share_before
from meridian.plans.revenue import cash_basis_revenue, cash_price_accrual


def money(x):
    return None if x is None else Decimal(x).quantize(Decimal("0.01"))


INVOICES = "id long, number string, type string, order_id long, amount decimal(18,2), issued_at timestamp, clinic_id long"
PAYMENTS = "id long, invoice_id long, reference string, method string, amount decimal(18,2), paid_at timestamp, voided_by long"
AT = datetime(2024, 3, 5)


def bills(spark, rows):
    return spark.createDataFrame([(i, f"n{n}", kind, order, money(amount), AT, 1) for i, n, kind, order, amount in rows], INVOICES)


def paid(spark, rows):
    return spark.createDataFrame([(i, invoice, None, method, money(amount), AT, None) for i, invoice, method, amount in rows], PAYMENTS)


def test_every_label_of_estimate_accuracy(spark):
    invoices = bills(spark, [(n, n, "Customer", n, 100) for n in range(1, 8)] + [(9, 9, "Insurer", 1, 100)])
    orders = spark.createDataFrame([(n, "self_pay" if n == 4 else "insurance") for n in range(1, 7)], "id long, bill_type string")
    claims = spark.createDataFrame([(1, 1, "paid"), (2, 1, "written_off"), (3, 2, "written_off"), (4, 2, "paid"), (5, 3, None)],
                                   "id long, order_id long, status string")
    estimates = spark.createDataFrame([(1, money(100)), (2, money(125)), (3, money("125.01")), (5, money(10)), (6, None)], "order_id long, estimate decimal(18,2)")
    payments = paid(spark, [(1, 5, "ref", -5), (2, 5, "ref", -6), (3, 6, "cc", 5)])
    got = {r["invoice_id"]: r["accuracy"] for r in estimate_accuracy(invoices, payments, orders, claims, estimates).collect()}
    assert got == {1: "chose cash", 2: "accurate", 3: "over-estimate", 4: "self pay", 5: "paid to patient", 6: None, 7: None}


def test_accrual_from_estimates(spark):
    estimates = spark.createDataFrame(
        [(1, "A", "insured", money(500), money(100), None), (2, "A", "cash", None, None, money(349)), (3, "B", "cash", None, None, money(349)),
         (4, "A", "insured", None, money(100), None)],
        "order_id long, product string, kind string, allowed decimal(18,2), patient_share decimal(18,2), list_price decimal(18,2)")
    rates = spark.createDataFrame([("A", 0.5)], "product string, rate double")
    got = {r["order_id"]: r["accrual"] for r in estimate_accrual(estimates, rates).collect()}
    assert got == {1: money(455), 2: money("174.50"), 3: None, 4: None}


def test_paid_share_looks_at_earlier_months_only(spark):
    orders = spark.createDataFrame([(1, "A"), (2, "A")], "id long, product string")
    claims = spark.createDataFrame([(1, 1, 7, date(2024, 1, 5), money(100)), (2, 2, 7, date(2024, 2, 5), money(300))],
                                   "id long, order_id long, payer_id long, service_date date, total_charges decimal(18,2)")
    remittances = spark.createDataFrame(
        [("claim", 1, date(2024, 1, 20), money(40), None), ("claim", 1, date(2024, 2, 1), money(10), None), ("claim", 1, date(2024, 1, 20), money(40), 9),
         ("adjustment", None, date(2024, 1, 20), money(40), None)], "line_type string, claim_id long, recorded_on date, paid decimal(18,2), duplicate_of long")
    asked = spark.createDataFrame([(7, "A", date(2024, m, 1)) for m in (1, 2, 2, 4)] + [(8, "A", date(2024, 2, 1))], "payer_id long, product string, month date")
    got = {(r["payer_id"], r["month"].month): r["paid_share"] for r in paid_share_before(asked, claims, orders, remittances).collect()}
    assert got == {(7, 1): None, (7, 2): 0.4, (7, 4): 0.125, (8, 2): None}


def test_cash_counts_by_network(spark):
    """Order 1 is in network, 2 out of it, 3 pays itself, 4 and 5 share a clinic invoice, 6 is canceled."""
    orders = spark.createDataFrame([(1, "completed", "insurance"), (2, "completed", "insurance"), (3, "completed", "self_pay"), (4, "completed", "clinic"),
                                    (5, "completed", "clinic"), (6, "canceled", "insurance")], "id long, status string, bill_type string")
    networks = spark.createDataFrame([(10, 1, "OON"), (11, 1, "INN"), (20, 2, "OON"), (60, 6, "OON")], "claim_id long, order_id long, network string")
    remittances = spark.createDataFrame([("claim", c, date(2024, 3, 9), money(p), None, m) for c, p, m in
                                         ((10, 5, "ACH"), (11, 7, "NON"), (20, 30, "CHK"), (20, -1, "ACH"), (60, 9, "ACH"), (None, 9, "ACH"))],
                                        "line_type string, claim_id long, recorded_on date, paid decimal(18,2), duplicate_of long, method string")
    invoices = bills(spark, [(1, 1, "Customer", 1, 10), (2, 2, "Customer", 2, 10), (3, 3, "Customer", 3, 10), (4, 4, "Physician", 4, 10), (5, 4, "Physician", 5, 20)])
    payments = paid(spark, [(1, 1, "cc", 10), (2, 2, "cc", 8), (3, 3, "cc", 6), (4, 3, "comp", 4), (5, 4, "transfer", "10.00")])
    got = {(r["order_id"], r["revenue_type"]): r["amount"] for r in cash_basis_revenue(remittances, payments, invoices, orders, networks).collect()}
    assert got == {(1, "non_cash_remittance"): money(7), (2, "insurer_cash"): money(29), (2, "patient_cash"): money(8), (3, "card"): money(6),
                   (4, "program"): money("3.33"), (5, "program"): money("6.67")}


def test_cash_price_has_a_cap_out_of_network_only(spark):
    """Four denied claims of January set February's price; both networks hold the same bills."""
    claims, networks, invoices, payments = [], [], [], []
    for shift, network in ((0, "INN"), (100, "OON")):
        for n in range(1, 7):
            i, month = shift + n, 1 if n <= 4 else 2
            claims.append((i, i, 7, None, None, "denied", date(2024, month, 3)))
            networks.append((i, i, "A" if n < 6 else "B", network))
            invoices.append((i, i, "Customer", i, 500))
            payments.append((i, i, "cc", 400))
    frame = spark.createDataFrame(claims, "id long, order_id long, payer_id long, plan_name string, plan_type string, status string, service_date date")
    nets = spark.createDataFrame(networks, "claim_id long, order_id long, product string, network string")
    got = {r["claim_id"]: (r["level"], r["accrual"]) for r in cash_price_accrual(frame, nets, bills(spark, invoices), paid(spark, payments)).collect()}
    assert got[1] == (None, None) and got[101] == (None, money(0))
    assert got[5] == (1, money(400)) and got[6] == (None, None)
    assert got[105] == (3, money(349)) and got[106] == (3, money(349))


def test_interval_join_equals_comparing_all(spark):
    rnd, first = random.Random(5), date(1969, 11, 1)
    day = lambda most: first + timedelta(days=rnd.randint(0, most))
    ranges = [(n, rnd.choice("ab"), day(900), None if n % 9 == 0 else day(20000 if n % 4 else 950)) for n in range(120)] + [(500, None, first, None), (501, "a", None, None)]
    rows = [(n, rnd.choice("abc"), day(1200)) for n in range(200)] + [(600, "a", None), (601, None, first), (602, "b", date(2099, 1, 1))]
    facts = spark.createDataFrame(rows, "id int, k string, at date")
    windows = spark.createDataFrame(ranges, "range_id int, k string, start_date date, end_date date")
    want = sorted((f[0], r[0]) for f in rows for r in ranges
                  if None not in (f[1], f[2], r[2]) and f[1] == r[1] and r[2] <= f[2] and (r[3] is None or f[2] < r[3]))
    assert sorted((r["id"], r["range_id"]) for r in interval_join(facts, windows, ["k"], "at").collect()) == want
    inside = {i for i, _ in want}
    assert {r["id"] for r in within_intervals(facts, windows, ["k"], "at").collect()} == inside
    assert {r["id"] for r in within_intervals(facts, windows, ["k"], "at", inside=False).collect()} == {f[0] for f in rows} - inside


def test_a_key_with_100000_ranges(spark):
    ranges = spark.range(100_000).select(F.lit(1).alias("k"), F.date_add(F.lit(date(1900, 1, 1)), (F.col("id") % 70_000).cast("int")).alias("start_date"))
    ranges = ranges.withColumn("end_date", F.date_add("start_date", 10))
    facts = spark.createDataFrame([(1, date(1950, 1, 1)), (1, date(2200, 1, 1))], "k int, at date")
    assert interval_join(facts, ranges, ["k"], "at").count() == 20


def test_text_without_regard_to_case(spark):
    names = spark.createDataFrame([("Gold Plan", 1), ("GOLD PLAN", 2), ("gold", 3), (None, 4)], "name string, n int")
    same = names.select(ignoring_case(F.col("name")).alias("name"), "n")
    assert {r["n"] for r in same.filter(F.col("name") == "gold plan").collect()} == {1, 2}
    assert sorted(r["count"] for r in same.groupBy("name").count().collect()) == [1, 1, 2]
    other = spark.createDataFrame([("gOLD pLAN",)], "name string").select(ignoring_case(F.col("name")).alias("name"))
    assert same.join(other, "name").count() == 2
    assert {r["n"] for r in names.filter(like_any(F.col("name"), ["%PLAN", "go_d"])).collect()} == {1, 2, 3}
    assert names.filter(~like_any(F.col("name"), [])).count() == 4


def test_days_between_facts_are_empty(spark):
    """Player 1 has facts before, in and after the calendar, player 2 none, and player 3 is listed twice."""
    at = datetime(2024, 1, 3, 12)
    players = spark.createDataFrame([(n, 1, at, "active", None, None, False, 1) for n in (1, 2, 3, 3)],
                                    "player_id long, market int, signup_at timestamp_ntz, status string, first_deposit_at timestamp_ntz, verified_at timestamp_ntz, internal boolean, vip_level int")
    names = ("deposits", "deposit_amount", "withdrawals", "withdrawal_amount", "corrections", "bets", "handle", "bonus_handle", "wins", "adjustments", "ggr")
    facts = spark.createDataFrame([(1, p, date(2024, 1, d)) for p, d in ((1, 1), (1, 4), (1, 6), (1, 9), (3, 2), (4, 4))], "market int, player_id long, day date")
    facts = facts.withColumns({c: F.lit(1).cast("long" if c in ("deposits", "withdrawals", "bets") else "decimal(18,2)") for c in names})
    out = player_day_fact(players, facts, start="2024-01-01", as_of="2024-01-07").collect()
    rows = sorted((r["player_id"], r["day"].day, r["bets"]) for r in out)
    assert rows == sorted([(1, d, int(d in (4, 6))) for d in range(2, 8)] + [(2, d, 0) for d in range(2, 8)] + [(3, d, int(d == 2)) for d in range(2, 8)] * 2)


def test_calendar_rows_of_a_day_are_together_before_they_are_stored(spark):
    players = spark.range(40).select(
        F.col("id").alias("player_id"), (F.col("id") % 2 + 1).cast("int").alias("market"),
        F.expr("timestamp_ntz'2024-01-03 12:00:00' + make_dt_interval(int(id))").alias("signup_at"), F.lit("active").alias("status"),
        F.lit(None).cast("timestamp_ntz").alias("first_deposit_at"), F.lit(None).cast("timestamp_ntz").alias("verified_at"),
        F.lit(False).alias("internal"), F.lit(1).alias("vip_level")).repartition(4)
    rows = player_calendar(players, start="2024-01-05", as_of="2024-02-01").withColumn("task", F.spark_partition_id()).collect()
    want = {(p, date(2024, 1, 1) + timedelta(days=d)) for p in range(40) for d in range(max(4, p + 1), 32)}
    assert len(rows) == len(want) and {(r.player_id, r.day) for r in rows} == want
    assert all(len({r.task for r in rows if r.day == day}) == 1 for day in {r.day for r in rows})

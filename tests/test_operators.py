"""Hand-built cases for the building blocks, including odd rows (nulls, repeats, boundaries)."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from meridian.functions.keys import memo_trace, variants
from meridian.operators.relational import allocate_pro_rata, asof_next, latest_per_key
from meridian.plans.history import build_history_intervals, pivot_change_log, snapshot_as_of
from meridian.plans.revenue import network_status
from meridian.sources.snapshots import contract_windows

D = dt.date


def test_memo_trace_rules(spark):
    # Memo texts are made up for the test.
    rows = [
        ("a", "ACH TRN*1*000123*456\\", None, "123", 1),
        ("b", "PAY ET TRN:00EF03-7 PAYER", "999", "EF03-7", 2),
        ("c", "EDI RMR*IV*19321 11742*PI*1\\", None, "1932111742", 3),
        ("d", "*0003265451436* HEALTHCARE", None, "3265451436", 4),
        ("e", "LOCKBOX ITEM", "000", "000", 5),
        ("f", None, "0 0", "0 0", 5),
        ("g", "TRN*1**", "123", None, None),
        ("h", "NOTHING", None, None, None),
        ("i", "x TRN*1*42 and ET TRN:77", None, "42andETTRN:77", 1),
    ]
    df = spark.createDataFrame([r[:3] for r in rows], "key string, memo string, reference string")
    trace, rule = memo_trace(F.col("memo"), F.col("reference"))
    got = {r.key: (r.trace, r.rule) for r in df.select("key", trace.alias("trace"), rule.alias("rule")).collect()}
    for key, _m, _r, want_trace, want_rule in rows:
        assert got[key] == (want_trace, want_rule), key


def test_reference_variants(spark):
    df = spark.createDataFrame([("0000",), ("EF12-000987654321",), ("0012 345678901234567",), ("7",)], "trace_number string")
    out = {r.trace_number: r for r in df.select("trace_number", *[c.alias(n) for n, c in variants(F.col("trace_number")).items()]).collect()}
    assert out["0000"].stripped == "0000" and out["0000"].last8 == ""
    assert out["EF12-000987654321"].after_dash == "000987654321"
    assert out["EF12-000987654321"].last8 == "87654321"
    assert out["0012 345678901234567"].nospace == "12345678901234567"
    assert out["0012 345678901234567"].first16 == "0012 34567890123"
    assert out["7"].first8 == "7" and out["7"].after_dash == "7"


def test_allocation_sums_to_amount_and_skips_zero_weights(spark):
    amounts = spark.createDataFrame([(1, 100.0), (2, 50.0), (3, 10.0), (4, 7.0)], "k long, amount double")
    lines = spark.createDataFrame([(1, 1, 1.0), (1, 2, 3.0), (1, 2, 3.0), (2, 1, 0.0), (2, 2, 0.0), (3, 1, 5.0)],
                                  "k long, line int, w double")
    out = allocate_pro_rata(amounts, lines, "k", "amount", "w")
    per = {r.k: r.total for r in out.groupBy("k").agg(F.sum("allocated").alias("total")).collect()}
    assert abs(per[1] - 100.0) < 1e-9 and abs(per[3] - 10.0) < 1e-9
    assert 2 not in per and 4 not in per
    assert out.filter(F.col("k") == 1).count() == 3


def test_latest_per_key_keeps_null_values(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, None), (2, 5, "x")], "k int, o int, v string")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], ["o"]).collect()}
    assert got == {1: None, 2: "x"}


def test_network_status_half_open_windows_and_repeats(spark):
    contracts = spark.createDataFrame(
        [(10, "P", D(2023, 1, 1), D(2023, 6, 1)), (10, "P", D(2023, 1, 1), D(2023, 6, 1)), (10, "P", D(2024, 1, 1), None)],
        "payer_id long, product string, start_date date, end_date date")
    orders = spark.createDataFrame([(1, "P"), (2, "Q")], "id long, product string")
    claims = spark.createDataFrame(
        [(100, 1, 10, D(2023, 1, 1)), (101, 1, 10, D(2023, 5, 31)), (102, 1, 10, D(2023, 6, 1)),
         (103, 1, 10, D(2030, 1, 1)), (104, 2, 10, D(2023, 2, 1)), (105, 1, 99, D(2023, 2, 1))],
        "id long, order_id long, payer_id long, service_date date")
    got = {r.claim_id: r.network for r in network_status(claims, orders, contracts).collect()}
    assert got == {100: "INN", 101: "INN", 102: "OON", 103: "INN", 104: "OON", 105: "OON"}


def test_contract_overlaps_match_all_pairs(spark):
    rnd = random.Random(7)
    rows = []
    for _ in range(60):
        s = D(2023, 1, 1) + dt.timedelta(days=rnd.randint(0, 200))
        e = None if rnd.random() < 0.2 else s + dt.timedelta(days=rnd.randint(-5, 60))
        rows.append((rnd.randint(1, 3), rnd.choice("AB"), s, e))
    df = spark.createDataFrame(rows + rows[:5], "payer_id long, product string, start_date date, end_date date")
    got = {(r.payer_id, r.product, r.start_date, r.end_date): (r.valid, r.overlaps) for r in contract_windows(df).collect()}
    far = D(9999, 12, 31)
    distinct = set(rows)
    for w in distinct:
        valid = w[3] is None or w[3] > w[2]
        over = any(o != w and o[:2] == w[:2] and max(w[2], o[2]) < min(w[3] or far, o[3] or far) for o in distinct)
        assert got[w] == (valid, over), w
    assert len(got) == len(distinct)


def test_asof_next_matches_brute_force(spark):
    rnd = random.Random(3)
    left = [(i, D(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 40))) for i in range(80)]
    right = [(f"t{j}", D(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 45))) for j in range(15)]
    l_df = spark.createDataFrame(left, "id long, d date")
    r_df = spark.createDataFrame(right, "key string, rd date")
    got = {r.id: (r.key, r.rd) for r in asof_next(l_df, r_df, "d", "rd", "key", 7).collect()}
    for i, d in left:
        cands = sorted((rd, k) for k, rd in right if d <= rd <= d + dt.timedelta(days=7))
        if cands:
            assert got[i] == (cands[0][1], cands[0][0])
        else:
            assert i not in got


def _history_case(spark):
    # Made-up opportunities and field changes for the test.
    opps = spark.createDataFrame(
        [("o1", "a", dt.datetime(2024, 1, 10, 9), Decimal("500.00"), None, None, "Proposal", "Commit", D(2024, 6, 1), False),
         ("o2", "a", dt.datetime(2024, 2, 1, 0), Decimal("10.00"), None, None, "Prospecting", "Pipeline", D(2024, 3, 1), False),
         ("o3", "b", dt.datetime(2024, 2, 1, 0), None, None, None, "Closed Lost", "Omitted", D(2024, 3, 1), True)],
        "id string, account_id string, created_at timestamp_ntz, amount decimal(18,2), arr decimal(18,2), "
        "incremental_arr decimal(18,2), stage string, forecast string, close_date date, deleted boolean")
    hist = spark.createDataFrame(
        [("h1", "o1", "stage", "Prospecting", "Discovery", dt.datetime(2024, 1, 12, 8), False),
         ("h2", "o1", "amount", None, "1,000.00", dt.datetime(2024, 1, 12, 8), False),
         ("h3", "o1", "stage", "Discovery", "Proposal", dt.datetime(2024, 2, 1, 8), False),
         ("h4", "o1", "stage", "Discovery", "Negotiation", dt.datetime(2024, 2, 1, 8), False),
         ("h5", "o1", "amount", "1000", "n/a", dt.datetime(2024, 2, 1, 9), False),
         ("h6", "o1", "amount", "1000", "500", dt.datetime(2024, 2, 1, 10), False),
         ("h7", "o1", "stage", "x", "y", dt.datetime(2024, 2, 5, 10), True),
         ("h8", "o1", "created", None, None, dt.datetime(2024, 1, 10, 9), False)],
        "id string, opportunity_id string, field string, old_value string, new_value string, "
        "created_at timestamp_ntz, deleted boolean")
    return opps, hist


def test_history_intervals_cover_without_gaps(spark):
    opps, hist = _history_case(spark)
    piv = pivot_change_log(hist)
    tie = piv.filter(F.col("changed_at") == dt.datetime(2024, 2, 1, 8)).first()
    assert (tie.old_stage, tie.new_stage) == ("Discovery", "Negotiation")
    iv = build_history_intervals(opps, piv, as_of="2024-03-31").orderBy("opportunity_id", "start_date").collect()
    o1 = [r for r in iv if r.opportunity_id == "o1"]
    assert [r.start_date for r in o1] == [D(2024, 1, 10), D(2024, 1, 12), D(2024, 2, 1)]
    assert o1[0].stage == "Prospecting" and o1[0].amount == Decimal("500.00")
    assert o1[1].stage == "Discovery" and o1[1].amount == Decimal("1000.00")
    assert o1[2].stage == "Negotiation" and o1[2].amount == Decimal("500.00")
    for a, b in zip(o1, o1[1:]):
        assert a.end_date + dt.timedelta(days=1) == b.start_date
    assert o1[-1].end_date == D(2024, 3, 31)
    o2 = [r for r in iv if r.opportunity_id == "o2"]
    assert len(o2) == 1 and o2[0].start_date == D(2024, 1, 31)
    assert not [r for r in iv if r.opportunity_id == "o3"]
    snap = snapshot_as_of(build_history_intervals(opps, piv, as_of="2024-03-31"), opps,
                          ["2024-01-31", "2024-03-31"]).collect()
    assert {(r.snapshot_date, r.opportunity_id) for r in snap} == {
        (D(2024, 1, 31), "o1"), (D(2024, 3, 31), "o1"), (D(2024, 3, 31), "o2")}

"""Card payouts and moves of the sales pipeline, against results worked out by hand."""

from datetime import date
from decimal import Decimal

import pytest

from meridian.plans.history import opportunity_movement
from meridian.plans.receivables import card_payout_reconciliation, payout_settlements
from meridian.sources.snapshots import run_table_fingerprint, store_fingerprint, table_fingerprint


def test_payouts_count_copies_once_and_find_renamed_charges(spark):
    day, money = date(2024, 1, 5), "decimal(18,2)"
    transfers = spark.createDataFrame([(1, day, day, Decimal(120)), (2, day, None, Decimal(10))],
                                      f"id long, expected_on date, deposited_on date, amount {money}")
    lines = [(1, 1, "charge", "ch_own", 97, 3, "Lab (PORTAL TRANSACTION ch_a)"), (1, 1, "charge", "ch_own", 97, 3, "Lab (PORTAL TRANSACTION ch_a)"),
             (2, 1, "charge", "ch_b", 48, 2, None), (3, 1, "refund", "ch_a", -10, 0, None), (4, 1, "refund", "ch_a", -15, 0, None),
             (5, 1, "transfer", None, -120, 0, "Payout")]
    frame = spark.createDataFrame([(*x[:4], Decimal(x[4]), Decimal(x[5]), x[6]) for x in lines],
                                  f"id long, transfer_id long, type string, charge_id string, net {money}, fee {money}, description string")
    payments = spark.createDataFrame([("ch_a", "cc", Decimal(100), None), ("ch_b", "cc", Decimal(50), 9), (None, "cc", Decimal(1), None)],
                                     f"reference string, method string, amount {money}, voided_by long")
    first, second = card_payout_reconciliation(transfers, payout_settlements(frame), payments).orderBy("transfer_id").collect()
    assert [first[c] for c in ("charged", "refunded", "other", "fees", "variance", "posted", "unposted", "status")] == [150, -25, 0, 5, 0, 100, 1, "balanced"]
    assert (second["charged"], second["variance"], second["status"]) == (0, 10, "pending")


def test_every_movement_of_an_opportunity(spark):
    a, b = date(2024, 9, 30), date(2024, 12, 31)
    stays = {"won": ("Proposal", 5, "Closed Won", 5), "lost": ("Proposal", 5, "Closed Lost", 5), "reopened": ("Closed Lost", 5, "Proposal", 5),
             "increased": ("Proposal", None, "Proposal", 5), "decreased": ("Proposal", 5, "Discovery", 4), "unchanged": ("Proposal", 5, "Discovery", 5),
             "absent": ("Closed Won", 5, "Closed Won", 5)}
    rows = [(day, name, stage, amount and Decimal(amount), close) for name, (s, m, t, n) in stays.items()
            for day, stage, amount, close in ((a, s, m, date(2025, 1, 1)), (b, t, n, date(2025, 1, 11)))]
    rows.append((b, "created", "Discovery", Decimal(7), date(2025, 1, 1)))
    frame = spark.createDataFrame(rows, "snapshot_date date, opportunity_id string, stage string, amount decimal(18,2), close_date date")
    found = {r["opportunity_id"]: r for r in opportunity_movement(frame, str(a), str(b)).collect()}
    assert {k: r["movement"] for k, r in found.items()} == {k: k for k in [*stays, "created"] if k != "absent"}
    assert found["created"]["slip_days"] is None and found["won"]["slip_days"] == 10
    assert sum(r["change"] for r in found.values()) == (5 + 5 + 4 + 5 + 7) - (5 + 5 + 5 + 5)


def test_unchanged_tables_signal_no_rebuild(spark, tmp_path):
    rows = spark.createDataFrame([(1, Decimal(5))], "id long, amount decimal(18,2)")
    path = str(tmp_path / "fingerprints")
    assert [store_fingerprint(table_fingerprint({"t": (x, "amount")}), path) for x in (rows, rows, rows.union(rows))] == [True, False, True]


def test_a_job_finds_the_fingerprint_of_its_last_run(spark, data_dir):
    from meridian.session import job_dir
    folder = f"{data_dir}/sf0.001"
    for _ in range(2):
        run_table_fingerprint(spark, folder)
    stored = spark.read.parquet(f"{job_dir(spark, 'table_fingerprint', folder)}/fingerprints")
    assert stored.select("run_time").distinct().count() == 1


def test_refunds_reach_the_ledgers(spark, data_dir):
    from meridian.plans.operations import run_ledger_postings
    payments = spark.read.parquet(f"{data_dir}/sf0.001/payments.parquet").filter("method in ('cc', 'ref') and voided_by is null")
    ledgers = {r["ledger"]: r for r in run_ledger_postings(spark, f"{data_dir}/sf0.001").collect()}
    assert ledgers["patient_ar"]["transactions"] == payments.count() > payments.filter("method = 'cc'").count()
    assert ledgers["patient_ar"]["balance"] == pytest.approx(-float(payments.groupBy().agg({"amount": "sum"}).first()[0]))


def test_true_up_is_cash_less_accrual_on_closed_months(spark):
    from meridian.plans.revenue import accrual_true_up
    money, closed = "decimal(18,2)", date(2024, 4, 1)
    accrued = spark.createDataFrame([(1, closed, "INN", Decimal(100), Decimal(20)), (2, closed, "INN", None, None), (3, date(2024, 5, 1), "INN", Decimal(9), Decimal(9))],
                                    f"order_id long, month date, network string, payer_revenue {money}, adjusted_patient_revenue {money}")
    caps = spark.createDataFrame([(1, Decimal(-30))], f"order_id long, adjustment {money}")
    cash = spark.createDataFrame([(1, Decimal(50), Decimal(25)), (2, Decimal(5), Decimal(0))], f"order_id long, insurer_cash {money}, patient_cash {money}")
    found = {r["revenue_type"]: (r["orders"], r["accrued"], r["cash"], r["true_up"]) for r in accrual_true_up(accrued, caps, cash).collect()}
    assert found == {"INN Payer True Up": (2, 70, 55, -15), "INN Patient True Up": (2, 20, 25, 5)}

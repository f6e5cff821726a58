"""Laws of the reports whose exact rows are the library's own design."""

from pyspark.sql import functions as F

from meridian.plans import operations, reconciliation, revenue
from meridian.sources.tables import load


def test_ledger_postings_balance_to_zero(spark, data_dir):
    balances = operations.run_ledger_postings(spark, f"{data_dir}/sf0.01")
    assert abs(balances.agg(F.sum("balance")).first()[0]) < 0.05
    assert balances.count() == 5


def test_revenue_ledger_pivot_and_rollup_agree(spark, data_dir):
    r = revenue.RevenueInputs(spark, f"{data_dir}/sf0.01")
    ledger = r.ledger()
    canceled = r.orders.filter(F.col("status") == "canceled").select(F.col("id").alias("order_id"))
    assert ledger.join(canceled, "order_id").count() == 0
    assert ledger.filter(F.col("month") < F.lit("2023-01-01")).count() == 0
    per_order = revenue.revenue_per_order(ledger)
    total_ledger = ledger.agg(F.sum("amount")).first()[0]
    assert per_order.agg(F.sum("total_revenue")).first()[0] == total_ledger
    parts = F.col("insurer_revenue") + F.col("customer_revenue") + F.col("clinic_revenue")
    assert per_order.filter(parts != F.col("total_revenue")).count() == 0
    clinic = ledger.filter(F.col("revenue_type") == "consignment").agg(F.sum("amount")).first()[0]
    assert clinic > 0 and clinic == per_order.agg(F.sum("clinic_revenue")).first()[0]
    last = per_order.groupBy("product").agg(F.max_by("cumulative_revenue", "first_month").alias("total"))
    assert last.agg(F.sum("total")).first()[0] == total_ledger
    rollup = revenue.booked_revenue_rollup(ledger, r.orders)
    payer = ledger.filter(F.col("revenue_type").isin("payer_accrual", "charge_cap")).agg(F.sum("amount")).first()[0]
    assert rollup.agg(F.sum("payer")).first()[0] == payer
    close = revenue.revenue_accrual_close(ledger)
    assert close.agg(F.sum("amount")).first()[0] == total_ledger


def test_matched_transactions_keep_remittance_cash(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    r = reconciliation.ReconInputs(spark, folder)
    eob = r.eob()
    patient = r.patient(eob)
    lines = reconciliation.matched_transactions(eob, patient, r.wires(eob, patient), r.remittances,
                                                load(spark, folder, "claims"), r.payments, load(spark, folder, "invoices"))
    got = lines.filter(F.col("source") == "remittance").agg(F.sum("payer_amount")).first()[0]
    claims = load(spark, folder, "claims").select(F.col("id").alias("claim_id"))
    want = (eob.select("key", "batch_id")
            .join(r.remittances.filter((F.col("line_type") == "claim") & F.col("duplicate_of").isNull()), "batch_id")
            .join(claims, "claim_id").agg(F.sum("paid")).first()[0])
    assert got == want


def test_unified_payment_file_accounts_for_every_row(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rem, pay, inv, cl = (load(spark, folder, t) for t in ("remittances", "payments", "invoices", "claims"))
    out = reconciliation.unified_payment_file(rem, pay, inv, cl)
    lines = rem.filter((F.col("line_type") == "claim") & F.col("duplicate_of").isNull()).count()
    assert out.filter(F.col("source") == "remittance").count() == lines
    posted = pay.filter(F.col("voided_by").isNull()).join(inv.select(F.col("id").alias("invoice_id"), "type"), "invoice_id")
    live = pay.filter(F.col("voided_by").isNull()).count()
    insurer = posted.filter(F.col("type") == "Insurer").count()
    assert out.filter(F.col("source").isin("patient", "clinic", "comp", "unposted")).count() == live - insurer
    assert out.filter(F.col("source") == "insurer_payment").count() <= posted.filter(F.col("type") == "Insurer").count()


def test_cash_price_accrual_follows_the_network(spark, data_dir):
    out = revenue.run_cash_price_accrual(spark, f"{data_dir}/sf0.01")
    outside, inside = out.filter(F.col("network") == "OON"), out.filter(F.col("network") == "INN")
    assert outside.filter(F.col("accrual").isNull() | (F.col("accrual") > 349)).count() == 0
    assert outside.filter(F.col("level").isNull() & (F.col("accrual") != 0)).count() == 0
    assert inside.filter(F.col("level").isNull() != F.col("accrual").isNull()).count() == 0

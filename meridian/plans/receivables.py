"""Statements over open money: clinic receivables, card payouts, and what a patient's bill is likely to be."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.dates import as_date
from meridian.functions.money import MONEY, zsum
from meridian.operators.relational import split_to_the_cent
from meridian.session import run_dir
from meridian.sources.tables import load


def clinic_receivables(invoices: DataFrame, payments: DataFrame, through="2024-12-01") -> DataFrame:
    """Opening balance, bills, cash, comps and closing balance of each clinic and month.

    A clinic's months run from its first bill or payment to ``through``
    without gaps.  Voided payments and those on other bills don't count.
    """
    last = as_date(through)
    bills = invoices.filter(F.col("type") == "Physician")
    paid = (payments.filter(F.col("voided_by").isNull())
            .join(bills.select(F.col("id").alias("invoice_id"), "clinic_id"), "invoice_id"))
    comp = F.col("method").eqNullSafe("comp")
    none = F.lit(None).cast(MONEY)
    moves = (bills.select("clinic_id", F.trunc("issued_at", "month").alias("month"), F.col("amount").alias("billed"),
                          none.alias("received"), none.alias("comps"))
             .unionByName(paid.select("clinic_id", F.trunc("paid_at", "month").alias("month"), none.alias("billed"),
                                      F.when(~comp, F.col("amount")).alias("received"), F.when(comp, F.col("amount")).alias("comps")))
             .filter(F.col("month") <= last)
             .groupBy("clinic_id", "month").agg(*[zsum(F.col(c)).alias(c) for c in ("billed", "received", "comps")]))
    months = moves.groupBy("clinic_id").agg(F.min("month").alias("first")).select(
        "clinic_id", F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("month"))
    monthly = (moves.unionByName(months, allowMissingColumns=True)
               .groupBy("clinic_id", "month").agg(*[zsum(F.col(c)).alias(c) for c in ("billed", "received", "comps")]))
    # One row per clinic and month: the window runs over aggregated data.
    so_far = Window.partitionBy("clinic_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    change = F.col("billed") - F.col("received") - F.col("comps")
    return (monthly.withColumn("closing", F.sum(change).over(so_far))
            .select("clinic_id", "month", (F.col("closing") - change).cast(MONEY).alias("opening"), "billed", "received", "comps",
                    F.col("closing").cast(MONEY).alias("closing")))


FLOWS = {"charge": "payment", "refund": "refund", "adjustment": "other"}


def payout_settlements(transactions: DataFrame) -> DataFrame:
    """Net and fee of each charge, refund and adjustment within its payout.

    Replayed copies count once, fragments of one charge are summed, and a
    charge whose description names the posted charge goes by that name.  The
    line that takes a payout's whole net out again is no settlement.
    """
    flow = F.create_map(*[F.lit(x) for pair in FLOWS.items() for x in pair])[F.col("type")]
    named = F.regexp_extract(F.coalesce("description", F.lit("")), r"(?i)\(portal transaction (ch_[^)\s]+)\)", 1)
    return (transactions.filter(F.col("type") != "transfer").dropDuplicates(["id"])
            .groupBy("transfer_id", F.coalesce(flow, F.lit("other")).alias("flow"),
                     F.when(named != "", named).otherwise(F.col("charge_id")).alias("reference"))
            .agg(zsum(F.col("net")).alias("net"), zsum(F.col("fee")).alias("fee")))


def gateway_settlements(transfers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Net, fee and refund per card charge inside each gateway payout that has reached the bank."""
    arrived = transfers.filter(F.col("deposited_on").isNotNull()).select(F.col("id").alias("transfer_id"), "deposited_on")
    return payout_settlements(transactions).join(arrived, "transfer_id").select("transfer_id", "deposited_on", "flow", "reference", "net", "fee")


def charge_root(charge_id):
    """Charge id with a fragment suffix ('_r2', '-1', ...) removed."""
    return F.regexp_replace(charge_id, r"([_-][a-z]?[0-9]+)$", "")


def match_card_payments(settlements: DataFrame, payments: DataFrame) -> DataFrame:
    """Gateway settlements matched to posted card payments by charge id and direction, with the fee as the adjustment.

    A refund is posted without a charge id, so it is found on the invoice that
    the charge had paid.  Where several payments share a charge, its amount and
    fee are split over them to the cent.  ``settled`` is the amount before the fee.
    """
    live = payments.filter(F.col("voided_by").isNull())
    cards = live.filter((F.col("method") == "cc") & F.col("reference").isNotNull()).withColumn("charge", charge_root(F.col("reference")))
    paid = cards.select("charge", F.lit("payment").alias("flow"), F.col("id").alias("payment_id"), "invoice_id", F.col("amount").alias("payment_amount"))
    back = (live.filter(F.col("method") == "ref").select(F.col("id").alias("payment_id"), "invoice_id", F.col("amount").alias("payment_amount"))
            .join(cards.select("charge", "invoice_id").distinct(), "invoice_id").withColumn("flow", F.lit("refund")))
    found = (settlements.filter(F.col("reference").isNotNull()).withColumn("charge", charge_root(F.col("reference")))
             .groupBy("transfer_id", "deposited_on", "flow", "charge").agg(zsum(F.col("net") + F.col("fee")).alias("gross"), zsum(F.col("fee")).alias("fees"))
             .join(paid.unionByName(back), ["charge", "flow"]).withColumn("_weight", F.abs("payment_amount")))
    whole = ["transfer_id", "flow", "charge"]
    split = split_to_the_cent(split_to_the_cent(found, whole, "gross", "_weight", "payment_id", "settled"), whole, "fees", "_weight", "payment_id", "adjustment")
    return split.select("transfer_id", "deposited_on", "flow", "charge", "payment_id", "invoice_id", "payment_amount", "settled", "adjustment")


def posted_card_payments(payments: DataFrame) -> DataFrame:
    return payments.filter((F.col("method") == "cc") & F.col("voided_by").isNull())


def card_payout_reconciliation(transfers: DataFrame, settlements: DataFrame, payments: DataFrame, tol: float = 5.0) -> DataFrame:
    """What each payout should hold by its settlements, what was paid out, and what was posted."""
    cards = (posted_card_payments(payments).filter(F.col("reference").isNotNull())
             .groupBy("reference").agg(F.sum("amount").alias("posted"), F.lit(True).alias("is_posted")))
    gross, pays = F.col("net") + F.col("fee"), F.col("flow") == "payment"
    sums = (settlements.join(cards, "reference", "left").groupBy("transfer_id").agg(
        F.sum(F.when(pays, gross)).alias("charged"), F.sum(F.when(F.col("flow") == "refund", gross)).alias("refunded"),
        F.sum(F.when(F.col("flow") == "other", gross)).alias("other"), F.sum("fee").alias("fees"),
        F.sum(F.when(pays, F.col("posted"))).alias("posted"), F.count(F.when(pays & F.col("is_posted").isNull(), True)).alias("unposted")))
    money = [F.coalesce(c, F.lit(0)).cast(MONEY).alias(c) for c in ("charged", "refunded", "other", "fees", "posted")]
    out = (transfers.select(F.col("id").alias("transfer_id"), "expected_on", "deposited_on", "amount").join(sums, "transfer_id", "left")
           .select("transfer_id", "expected_on", "deposited_on", "amount", *money, F.coalesce("unposted", F.lit(0)).alias("unposted"))
           .withColumn("variance", (F.col("amount") - (F.col("charged") + F.col("refunded") + F.col("other") - F.col("fees"))).cast(MONEY)))
    status = F.when(F.col("deposited_on").isNull(), "pending").when(F.abs("variance") < tol, "balanced").otherwise("variance")
    return out.select("transfer_id", "expected_on", "deposited_on", "amount", "charged", "refunded", "other", "fees", "variance",
                      "posted", "unposted", status.alias("status"))


def patient_price_estimates(orders: DataFrame, claims: DataFrame, invoices: DataFrame, days: int = 180, more_than: int = 3) -> DataFrame:
    """What an insured order will cost the patient, by the mean of earlier bills for comparable orders.

    Comparable are bills of other insured orders of the product, issued in
    the ``days`` days before the order was created; those of the same payer
    are used alone when there are ``more_than`` three.  Bills are summed per
    day first, so that the windows run over days and not over bills.
    """
    payer = claims.groupBy("order_id").agg(F.max_by("payer_id", "id").alias("payer_id"))
    insured = (orders.filter(F.col("bill_type") == "insurance")
               .select(F.col("id").alias("order_id"), "product", F.unix_date(F.to_date("created_on")).alias("day")).join(payer, "order_id"))
    bills = invoices.filter(F.col("type") == "Customer").select(
        "order_id", "amount", F.unix_date(F.to_date("issued_at")).alias("issued"))
    cents = (F.col("amount") * 100).cast("long")
    usable = F.col("amount") > 0
    per_day = (insured.drop("day").join(bills.filter(usable), "order_id").groupBy("product", "payer_id", F.col("issued").alias("day"))
               .agg(F.count("*").alias("n"), F.sum(cents).alias("cents")))

    def before(keys: list[str], name: str) -> DataFrame:
        """Bills of the window before each day on which an order was created."""
        asked = insured.select(*keys, "day").distinct().withColumn("asked", F.lit(True))
        per = per_day.groupBy(*keys, "day").agg(F.sum("n").alias("n"), F.sum("cents").alias("cents"))
        both = per.join(asked, [*keys, "day"], "full")
        window = Window.partitionBy(*keys).orderBy("day").rangeBetween(-days, -1)
        return (both.select(*keys, "day", "asked", F.sum("n").over(window).alias(f"{name}_n"), F.sum("cents").over(window).alias(f"{name}_cents"))
                .filter("asked").drop("asked"))

    own_before = usable & F.col("issued").between(F.col("day") - days, F.col("day") - 1)
    own = (insured.select("order_id", "day").join(bills, "order_id").groupBy("order_id")
           .agg(F.sum("amount").cast(MONEY).alias("billed"), F.count(F.when(own_before, True)).alias("own_n"),
                F.sum(F.when(own_before, cents)).alias("own_cents")))
    j = (insured.join(before(["product", "payer_id"], "payer"), ["product", "payer_id", "day"], "left")
         .join(before(["product"], "product"), ["product", "day"], "left").join(own, "order_id", "left"))

    def others(column: str, own_column: str):
        return F.coalesce(column, F.lit(0)) - F.coalesce(own_column, F.lit(0))

    by_payer, by_product = others("payer_n", "own_n"), others("product_n", "own_n")
    level = F.when(by_payer > more_than, "payer").when(by_product > more_than, "product")
    j = (j.withColumn("level", level)
         .withColumn("bills", F.when(F.col("level") == "payer", by_payer).when(F.col("level") == "product", by_product).otherwise(0))
         .withColumn("total", F.when(F.col("level") == "payer", others("payer_cents", "own_cents")).otherwise(others("product_cents", "own_cents"))))
    half_up = F.when(F.col("bills") > 0, F.expr("(2 * total + bills) div nullif(2 * bills, 0)"))
    return j.select("order_id", "payer_id", "product", "level", F.col("bills").cast("long").alias("bills"),
                    (half_up.cast("decimal(20,0)") / 100).cast(MONEY).alias("estimate"), "billed")


# ---------------------------------------------------------------- jobs


def run_clinic_receivables(spark: SparkSession, folder: str) -> DataFrame:
    return clinic_receivables(load(spark, folder, "invoices"), load(spark, folder, "payments"))


def run_card_payout_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Also writes the charges that have no posted payment, and the card payments that no payout settled."""
    payments = load(spark, folder, "payments")
    settlements = payout_settlements(load(spark, folder, "gateway_transactions"))
    cards, charges = posted_card_payments(payments), settlements.filter(F.col("flow") == "payment")
    out = run_dir(spark, "card_payout_reconciliation")
    charges.join(cards.select("reference"), "reference", "left_anti").write.parquet(f"{out}/charges_without_payment")
    cards.join(charges.select("reference"), "reference", "left_anti").write.parquet(f"{out}/payments_without_payout")
    return card_payout_reconciliation(load(spark, folder, "gateway_transfers"), settlements, payments)


def run_patient_price_estimates(spark: SparkSession, folder: str) -> DataFrame:
    return patient_price_estimates(load(spark, folder, "test_orders"), load(spark, folder, "claims"), load(spark, folder, "invoices"))


def run_gateway_settlements(spark: SparkSession, folder: str) -> DataFrame:
    return gateway_settlements(load(spark, folder, "gateway_transfers"), load(spark, folder, "gateway_transactions"))


def run_match_card_payments(spark: SparkSession, folder: str) -> DataFrame:
    return match_card_payments(run_gateway_settlements(spark, folder), load(spark, folder, "payments"))

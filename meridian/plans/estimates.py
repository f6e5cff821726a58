"""What an order is expected to bring before its bills are out, and how well patients were told their price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.money import MONEY, ratio, zsum
from meridian.plans.collections import customer_invoices, posted_payments
from meridian.plans.receivables import patient_price_estimates
from meridian.sources.tables import load


def paid_share_before(asked: DataFrame, claims: DataFrame, orders: DataFrame, remittances: DataFrame) -> DataFrame:
    """The share of its charges that a payer had paid for a product before each asked ``month``.

    ``asked``: (payer_id, product, month).  Charges count from the month of
    service and cash from the month in which it was recorded; both are summed
    per month first, so the running totals go over months and not over claims.
    Null where the payer had no claims for the product yet.
    """
    keys, none = ["payer_id", "product", "month"], F.lit(None).cast(MONEY)
    known = (claims.select(F.col("id").alias("claim_id"), "order_id", "payer_id", "service_date", "total_charges")
             .join(orders.select(F.col("id").alias("order_id"), "product"), "order_id"))
    lines = (remittances.filter((F.col("line_type") == "claim") & F.col("duplicate_of").isNull())
             .select("claim_id", F.trunc("recorded_on", "month").alias("month"), "paid"))
    monthly = (known.select("payer_id", "product", F.trunc("service_date", "month").alias("month"), F.col("total_charges").alias("charged"), none.alias("paid"))
               .unionByName(lines.join(known.select("claim_id", "payer_id", "product"), "claim_id").select(*keys, none.alias("charged"), "paid"))
               .groupBy(*keys).agg(zsum(F.col("charged")).alias("charged"), zsum(F.col("paid")).alias("paid")))
    spine = asked.select(*keys).distinct().withColumn("_asked", F.lit(True))
    earlier = Window.partitionBy("payer_id", "product").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    return (monthly.join(spine, keys, "full")
            .select(*keys, "_asked", ratio(F.sum("paid").over(earlier), F.sum("charged").over(earlier)).alias("paid_share"))
            .filter("_asked").drop("_asked"))


def order_price_estimates(orders: DataFrame, claims: DataFrame, remittances: DataFrame, patient_estimates: DataFrame,
                          cash_price: float = 349.0) -> DataFrame:
    """The price estimate of each order that an insurer or the patient pays for.

    Insured orders: ``patient_share`` is the patient's estimated bill, and
    ``allowed`` adds what the payer will pay, its latest claim's charges times
    the share that the payer had paid of earlier ones.  Self-pay orders have
    ``cash_price`` as their ``list_price``.
    """
    latest = claims.groupBy("order_id").agg(F.max_by("total_charges", "id").alias("charges"))
    insured = (patient_estimates.select("order_id", "payer_id", "product", F.col("estimate").alias("patient_share"))
               .join(orders.select(F.col("id").alias("order_id"), F.trunc("created_on", "month").alias("month")), "order_id")
               .join(latest, "order_id"))
    shares = paid_share_before(insured, claims, orders, remittances)
    payer_part = (F.col("charges").cast("double") * F.col("paid_share")).cast(MONEY)
    none = F.lit(None).cast(MONEY)
    by_insurer = (insured.join(shares, ["payer_id", "product", "month"], "left")
                  .select("order_id", "product", F.lit("insured").alias("kind"), (F.col("patient_share") + payer_part).cast(MONEY).alias("allowed"),
                          "patient_share", none.alias("list_price")))
    by_patient = (orders.filter(F.col("bill_type") == "self_pay")
                  .select(F.col("id").alias("order_id"), "product", F.lit("cash").alias("kind"), none.alias("allowed"), none.alias("patient_share"),
                          F.lit(cash_price).cast(MONEY).alias("list_price")))
    return by_insurer.unionByName(by_patient)


def self_pay_rates(orders: DataFrame, invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """``(product, rate)``: the share of self-pay bills that has been paid, comps aside."""
    bills = (customer_invoices(invoices).select("invoice_id", "order_id", "amount")
             .join(orders.filter(F.col("bill_type") == "self_pay").select(F.col("id").alias("order_id"), "product"), "order_id"))
    cash = posted_payments(payments).filter(F.col("method") != "comp").groupBy("invoice_id").agg(F.sum("paid").alias("cash"))
    return (bills.join(cash, "invoice_id", "left").groupBy("product")
            .agg(ratio(zsum(F.col("cash")), zsum(F.col("amount"))).alias("rate")))


def estimate_accrual(estimates: DataFrame, rates: DataFrame, collection_rate: float = 0.55) -> DataFrame:
    """Accrue each order from its price estimate.

    Insured: what the payer will pay (allowed less the patient's share) plus
    the patient's share times ``collection_rate``.  Cash: list price times the
    product's rate.  Null while a part of the estimate is unknown.
    """
    share = F.col("patient_share").cast("double")
    insured = F.col("allowed").cast("double") - share + share * collection_rate
    accrual = F.when(F.col("kind") == "insured", insured).otherwise(F.col("list_price").cast("double") * F.col("rate"))
    return (estimates.join(rates.select("product", "rate"), "product", "left")
            .select("order_id", "product", "kind", "allowed", "patient_share", "list_price", F.round(accrual, 2).cast(MONEY).alias("accrual")))


ESTIMATE_TOLERANCE = 25


def estimate_accuracy(invoices: DataFrame, payments: DataFrame, orders: DataFrame, claims: DataFrame, estimates: DataFrame,
                      tol: float = ESTIMATE_TOLERANCE) -> DataFrame:
    """Label each patient invoice by how its price estimate compared with the bill.

    ``estimates``: (order_id, estimate).  The first label that fits counts:
    'chose cash' when the order's latest claim was written off and the patient
    billed instead, 'accurate' within ``tol``, 'over-estimate' when the
    estimate was higher than that, 'self pay' for orders without insurance,
    'paid to patient' when money went back.  What is left, bills above their
    estimate or without one, has no label.
    """
    latest = claims.groupBy("order_id").agg(F.max_by("status", "id").alias("claim_status"))
    back = (posted_payments(payments).filter(F.col("method") == "ref").select("invoice_id").distinct()
            .withColumn("_back", F.lit(True)))
    j = (customer_invoices(invoices).select("invoice_id", "order_id", "amount")
         .join(orders.select(F.col("id").alias("order_id"), "bill_type"), "order_id", "left")
         .join(latest, "order_id", "left").join(estimates.select("order_id", "estimate"), "order_id", "left")
         .join(back, "invoice_id", "left"))
    over = F.col("estimate") - F.col("amount")
    label = (F.when(F.col("claim_status") == "written_off", "chose cash")
             .when(F.abs(over) <= tol, "accurate").when(over > tol, "over-estimate")
             .when(F.col("bill_type") == "self_pay", "self pay").when(F.col("_back"), "paid to patient"))
    return j.select("invoice_id", "order_id", "amount", "estimate", label.alias("accuracy"))


# ---------------------------------------------------------------- jobs


def run_estimate_accrual(spark: SparkSession, folder: str) -> DataFrame:
    orders, claims, invoices, payments = (load(spark, folder, t) for t in ("test_orders", "claims", "invoices", "payments"))
    estimates = order_price_estimates(orders, claims, load(spark, folder, "remittances"), patient_price_estimates(orders, claims, invoices))
    return estimate_accrual(estimates, self_pay_rates(orders, invoices, payments))


def run_estimate_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    orders, claims, invoices, payments = (load(spark, folder, t) for t in ("test_orders", "claims", "invoices", "payments"))
    return estimate_accuracy(invoices, payments, orders, claims, patient_price_estimates(orders, claims, invoices))

"""Patient collections: aging, collection curves, lag shares and price strategy.

All reports start from patient ('Customer') invoices and the cash posted
against them.  Payments are aggregated to the invoice before anything is
grouped by a report dimension, so every join is on the invoice key and the
final groupings are small partial aggregates.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.dates import as_date, quarter_label
from meridian.functions.money import MONEY, ratio, zsum
from meridian.sources.tables import load

AGING_HORIZONS = (30, 60, 90, 120)


def customer_invoices(invoices: DataFrame) -> DataFrame:
    return (invoices.filter(F.col("type") == "Customer")
            .select(F.col("id").alias("invoice_id"), "order_id", "amount",
                    F.to_date("issued_at").alias("issued_on"), "issued_at"))


def posted_payments(payments: DataFrame) -> DataFrame:
    """Payments that still stand: not voided and posted to an invoice."""
    return (payments.filter(F.col("voided_by").isNull() & F.col("invoice_id").isNotNull())
            .select("invoice_id", F.col("amount").alias("paid"), "method", "reference",
                    "paid_at", F.to_date("paid_at").alias("paid_on")))


def amount_tier(amount):
    """Invoice amount tiers; each label names the closed range it covers."""
    return (F.when(amount >= 750, "$750+")
            .when(amount >= 500, "$500 - $749")
            .when(amount >= 350, "$350 - $499")
            .when(amount > 0, "$1 - $349")
            .when(amount == 0, "$0")
            .otherwise("No Invoice Yet"))


def collections_aging(invoices: DataFrame, payments: DataFrame,
                      horizons=AGING_HORIZONS) -> DataFrame:
    """Cash collected within each horizon (inclusive), comps, outstanding and rates by tier."""
    inv = customer_invoices(invoices)
    pay = posted_payments(payments)
    j = inv.join(pay, "invoice_id", "left")
    lag = F.datediff("paid_on", "issued_on")
    cash = F.col("method") != "comp"
    aggs = [zsum(F.when(cash & (lag <= n), F.col("paid"))).alias(f"cash_{n}") for n in horizons]
    per_invoice = j.groupBy("invoice_id", "amount").agg(
        zsum(F.when(F.col("method") == "comp", F.col("paid"))).alias("comps"),
        *aggs,
        zsum(F.when(cash, F.col("paid"))).alias("cash"))
    horizon_cols = [f"cash_{n}" for n in horizons]
    out = (per_invoice.withColumn("tier", amount_tier(F.col("amount")))
           .groupBy("tier")
           .agg(F.count("*").alias("invoices"),
                zsum(F.col("amount")).alias("invoiced"),
                zsum(F.col("comps")).alias("comps"),
                *[zsum(F.col(c)).alias(c) for c in horizon_cols],
                zsum(F.col("cash")).alias("cash")))
    return out.select(
        "tier", "invoices", "invoiced", "comps", *horizon_cols, "cash",
        (F.col("invoiced") - F.col("cash") - F.col("comps")).cast(MONEY).alias("outstanding"),
        ratio(F.col("cash"), F.col("invoiced")).alias("rate"),
        ratio(F.col("cash"), F.col("invoiced") - F.col("comps")).alias("rate_net"))


def lag_band(lag, step: int, cap: int):
    """step x ceil(lag / step), at least one step and at most ``cap`` (upper edge inclusive)."""
    band = (F.ceil(lag / F.lit(float(step))) * step).cast("int")
    return F.least(F.greatest(band, F.lit(step)), F.lit(cap))


def collection_curve(invoices: DataFrame, payments: DataFrame, orders: DataFrame,
                     step: int = 30, cap: int = 300) -> DataFrame:
    """Cumulative share of each product's patient-invoiced money by payment-lag band."""
    inv = customer_invoices(invoices).join(
        orders.select(F.col("id").alias("order_id"), "product"), "order_id")
    pay = posted_payments(payments).filter(F.col("method") != "comp")
    paid = (inv.join(pay, "invoice_id")
            .withColumn("band", lag_band(F.datediff("paid_on", "issued_on"), step, cap))
            .groupBy("product", "band").agg(F.sum("paid").alias("paid")))
    bands = (inv.groupBy("product").agg(zsum(F.col("amount")).alias("invoiced"))
             .withColumn("band", F.explode(F.sequence(F.lit(step), F.lit(cap), F.lit(step)))))
    w = Window.partitionBy("product").orderBy("band").rowsBetween(Window.unboundedPreceding, 0)
    out = (bands.join(paid, ["product", "band"], "left")
           .withColumn("paid", F.coalesce("paid", F.lit(0)).cast(MONEY))
           .withColumn("cumulative_paid", F.sum("paid").over(w).cast(MONEY)))
    return out.select("product", "band", "paid", "cumulative_paid", "invoiced",
                      ratio(F.col("cumulative_paid"), F.col("invoiced")).alias("cumulative_share"))


def paid_share_by_lag(invoices: DataFrame, payments: DataFrame, step: int = 10,
                      cap: int = 210) -> DataFrame:
    """Mean share of a patient invoice paid in each lag band, with its running total."""
    inv = customer_invoices(invoices).filter(F.col("amount") > 0)
    pay = posted_payments(payments).filter(F.col("method") != "comp")
    shares = (inv.join(pay, "invoice_id")
              .withColumn("band", lag_band(F.datediff("paid_on", "issued_on"), step, cap))
              .groupBy("invoice_id", "amount", "band").agg(F.sum("paid").alias("paid"))
              .groupBy("band").agg(F.sum(F.col("paid").cast("double") / F.col("amount").cast("double"))
                                   .alias("share_sum")))
    bands = (inv.agg(F.count("*").alias("invoices"))
             .withColumn("band", F.explode(F.sequence(F.lit(step), F.lit(cap), F.lit(step)))))
    w = Window.orderBy("band").rowsBetween(Window.unboundedPreceding, 0)
    out = (bands.join(shares, "band", "left")
           .withColumn("mean_share", F.when(F.col("invoices") > 0,
                                            F.coalesce("share_sum", F.lit(0.0)) / F.col("invoices"))))
    # The band table holds one row per band (21 rows), so this window is over aggregated data.
    return out.select("band", "invoices", "mean_share",
                      F.sum("mean_share").over(w).alias("running_share"))


EXPECTED_SHARE = ((1000, 0.37), (500, 0.48), (350, 0.60), (100, 0.75))
AGE_UPLIFT = ((90, 120, 1.08), (60, 90, 1.15), (30, 60, 1.4))


def payment_history(invoices: DataFrame, payments: DataFrame, as_of="2025-01-01") -> DataFrame:
    """Per patient invoice: paid before 30/60/90 days, expected payment, age-uplifted payments.

    Card, check and EFT payments count, voided ones included.  Uplift applies
    for ages in (30, 60], (60, 90] and (90, 120); from 120 days no uplift.
    """
    inv = customer_invoices(invoices)
    pay = (payments.filter(F.col("method").isin("cc", "chck", "et") & F.col("invoice_id").isNotNull())
           .select("invoice_id", F.col("amount").alias("paid"), "paid_at"))
    j = inv.join(pay, "invoice_id", "left")

    def before(n):
        return zsum(F.when(F.col("paid_at") < F.col("issued_at") + F.expr(f"INTERVAL {n} DAYS"),
                           F.col("paid")))

    per = j.groupBy("invoice_id", "amount", "issued_on").agg(
        zsum(F.col("paid")).alias("paid"), before(30).alias("paid_30"),
        before(60).alias("paid_60"), before(90).alias("paid_90"))
    amount = F.col("amount")
    expected = F.lit(0.90)
    for edge, share in reversed(EXPECTED_SHARE):
        expected = F.when(amount > edge, F.lit(share)).otherwise(expected)
    age = F.datediff(as_date(as_of), F.col("issued_on"))
    factor = F.lit(1.0)
    for lo, hi, up in reversed(AGE_UPLIFT):
        upper = (age < hi) if hi == 120 else (age <= hi)
        factor = F.when((age > lo) & upper, F.lit(up)).otherwise(factor)
    return per.select("invoice_id", "amount", "paid", "paid_30", "paid_60", "paid_90",
                      (amount.cast("double") * expected).alias("expected"),
                      (F.col("paid").cast("double") * factor).alias("uplifted"))


def price_strategy_impact(invoices: DataFrame, payments: DataFrame, orders: DataFrame,
                          claims: DataFrame, as_of="2025-01-01") -> DataFrame:
    """Cash lost by honoring low estimates, and half of any gain from filing claims later.

    Per product and invoice month: ``lost`` = expected payment less the
    age-uplifted payment, where positive; ``filing_gain`` = half of the
    positive difference between the mean charges of claims filed more than 30
    days after completion and those filed sooner.
    """
    hist = payment_history(invoices, payments, as_of)
    inv = customer_invoices(invoices).select("invoice_id", "order_id", "issued_on")
    per_inv = (hist.join(inv, "invoice_id")
               .join(orders.select(F.col("id").alias("order_id"), "product", "completed_on"), "order_id"))
    lost = (per_inv.groupBy("product", F.trunc("issued_on", "month").alias("month"))
            .agg(F.count("*").alias("invoices"),
                 F.sum(F.greatest(F.col("expected") - F.col("uplifted"), F.lit(0.0))).alias("lost")))
    delay = (claims.join(orders.select(F.col("id").alias("order_id"), "product", "completed_on"), "order_id")
             .withColumn("late", F.datediff("service_date", F.to_date("completed_on")) > 30)
             .groupBy("product", F.trunc("service_date", "month").alias("month"))
             .agg(F.avg(F.when(F.col("late"), F.col("total_charges"))).alias("late_mean"),
                  F.avg(F.when(~F.col("late"), F.col("total_charges"))).alias("prompt_mean")))
    gain = F.greatest(F.col("late_mean").cast("double") - F.col("prompt_mean").cast("double"), F.lit(0.0)) / 2
    return (lost.join(delay, ["product", "month"], "left")
            .select("product", "month", "invoices", "lost",
                    F.coalesce(gain, F.lit(0.0)).alias("filing_gain")))


YIELD_HORIZONS = (15, 30, 45, 60, 90, 120, 180, 365)


def order_cash_events(remittances: DataFrame, claims: DataFrame, payments: DataFrame,
                      invoices: DataFrame, invoice_type: str | None = None) -> DataFrame:
    """Dated cash per order: insurer claim lines of live batches and non-comp payments.

    Columns: order_id, cash_on, amount, source ('insurer' or 'patient').
    """
    remit = (remittances.filter((F.col("line_type") == "claim") & F.col("claim_id").isNotNull()
                                & F.col("duplicate_of").isNull())
             .join(claims.select(F.col("id").alias("claim_id"), "order_id"), "claim_id")
             .select("order_id", F.col("recorded_on").alias("cash_on"), F.col("paid").alias("amount"),
                     F.lit("insurer").alias("source")))
    inv = invoices if invoice_type is None else invoices.filter(F.col("type") == invoice_type)
    pay = (posted_payments(payments).filter(F.col("method") != "comp")
           .join(inv.select(F.col("id").alias("invoice_id"), "order_id"), "invoice_id")
           .select("order_id", F.col("paid_on").alias("cash_on"), F.col("paid").alias("amount"),
                   F.lit("patient").alias("source")))
    return remit.unionByName(pay)


def cash_yield_curve(orders: DataFrame, claims: DataFrame, remittances: DataFrame,
                     invoices: DataFrame, payments: DataFrame, as_of="2025-01-01",
                     horizons=YIELD_HORIZONS) -> DataFrame:
    """Cash per completed insured order within each horizon of completion, by completion week.

    A week's mean for horizon N is hidden (null) until week + 5 + N days is on
    or before ``as_of``.
    """
    done = (orders.filter((F.col("status") == "completed") & (F.col("bill_type") == "insurance"))
            .select(F.col("id").alias("order_id"), F.to_date("completed_on").alias("done_on"))
            .withColumn("week", F.trunc("done_on", "week")))
    cash = order_cash_events(remittances, claims, payments, invoices)
    age = F.datediff("cash_on", "done_on")
    by_week = (cash.join(done, "order_id")
               .groupBy("week")
               .agg(*[zsum(F.when(age <= n, F.col("amount"))).alias(f"cash_{n}") for n in horizons]))
    counts = done.groupBy("week").agg(F.count("*").alias("orders"))
    out = counts.join(by_week, "week", "left")
    cutoff = as_date(as_of)
    means = [F.when(F.date_add("week", 5 + n) <= cutoff,
                    ratio(F.col(f"cash_{n}"), F.col("orders"))).alias(f"mean_{n}") for n in horizons]
    return out.select("week", "orders",
                      *[F.coalesce(F.col(f"cash_{n}"), F.lit(0)).cast(MONEY).alias(f"cash_{n}")
                        for n in horizons], *means)


def refund_activity(payments: DataFrame, invoices: DataFrame, orders: DataFrame,
                    claim_network: DataFrame) -> DataFrame:
    """Comps, refunds and transfers per order, day and method, with quarter and network.

    ``claim_network`` is the network_status output; the order's largest-id
    claim decides.  Comps on canceled orders are left out.
    """
    pay = (posted_payments(payments).filter(F.col("method").isin("comp", "ref", "transfer"))
           .join(invoices.select(F.col("id").alias("invoice_id"), "order_id"), "invoice_id")
           .join(orders.select(F.col("id").alias("order_id"), F.col("status").alias("order_status")),
                 "order_id", "left")
           .filter(~((F.col("method") == "comp") & (F.col("order_status") == "canceled"))
                   | F.col("order_status").isNull()))
    per = (pay.groupBy("order_id", F.col("paid_on").alias("day"), "method")
           .agg(F.sum("paid").cast(MONEY).alias("amount"), F.count("*").alias("payments")))
    net = (claim_network.groupBy("order_id")
           .agg(F.max_by("network", "claim_id").alias("network")))
    return (per.join(net, "order_id", "left")
            .select("order_id", "day", "method", "amount", "payments",
                    quarter_label(F.col("day")).alias("quarter"), "network"))


def patient_payments_by_method(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Total, count and mean patient payment by method and day (refunds included)."""
    pay = (posted_payments(payments).filter(F.col("method") != "comp")
           .join(invoices.filter(F.col("type") == "Customer").select(F.col("id").alias("invoice_id")),
                 "invoice_id"))
    out = pay.groupBy("method", F.col("paid_on").alias("day")).agg(
        F.count("*").alias("payments"), F.sum("paid").cast(MONEY).alias("total"))
    return out.withColumn("mean", F.round(F.col("total") / F.col("payments"), 2).cast(MONEY))


# ---------------------------------------------------------------- jobs


def run_collections_aging(spark: SparkSession, folder: str) -> DataFrame:
    return collections_aging(load(spark, folder, "invoices"), load(spark, folder, "payments"))


def run_collection_curve(spark: SparkSession, folder: str) -> DataFrame:
    return collection_curve(load(spark, folder, "invoices"), load(spark, folder, "payments"),
                            load(spark, folder, "test_orders"))


def run_paid_share_by_lag(spark: SparkSession, folder: str) -> DataFrame:
    return paid_share_by_lag(load(spark, folder, "invoices"), load(spark, folder, "payments"))


def run_payment_history(spark: SparkSession, folder: str) -> DataFrame:
    return payment_history(load(spark, folder, "invoices"), load(spark, folder, "payments"))


def run_price_strategy_impact(spark: SparkSession, folder: str) -> DataFrame:
    return price_strategy_impact(load(spark, folder, "invoices"), load(spark, folder, "payments"),
                                 load(spark, folder, "test_orders"), load(spark, folder, "claims"))


def run_cash_yield_curve(spark: SparkSession, folder: str) -> DataFrame:
    return cash_yield_curve(load(spark, folder, "test_orders"), load(spark, folder, "claims"),
                            load(spark, folder, "remittances"), load(spark, folder, "invoices"),
                            load(spark, folder, "payments"))


def run_refund_activity(spark: SparkSession, folder: str) -> DataFrame:
    from meridian.plans.revenue import network_status
    claims = load(spark, folder, "claims")
    orders = load(spark, folder, "test_orders")
    nets = network_status(claims, orders, load(spark, folder, "payer_contracts"))
    return refund_activity(load(spark, folder, "payments"), load(spark, folder, "invoices"), orders, nets)


def run_patient_payments_by_method(spark: SparkSession, folder: str) -> DataFrame:
    return patient_payments_by_method(load(spark, folder, "payments"), load(spark, folder, "invoices"))



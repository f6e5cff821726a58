"""Operations: card-gateway ledger postings, volumes against plan, field reps, costing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.money import MONEY, ratio
from meridian.operators.relational import date_spine
from meridian.sources.tables import load

# Ledgers of the card-gateway postings.
PATIENT_AR, GATEWAY, FEES, TRANSIT, BANK = "patient_ar", "gateway_clearing", "card_fees", "cash_in_transit", "operating_bank"


def ledger_postings(charges: DataFrame, fee_rate: float = 0.029, fee_fixed: float = 0.30,
                    settle_days: int = 2, as_of="2024-12-31") -> DataFrame:
    """Post card-gateway activity through six double-entry steps; balance per ledger.

    ``charges``: (txn_id, amount, charged_on, items) - one card charge (or a
    negative refund) covering ``items`` invoice lines.  Steps: (1) each item
    is relieved from receivables by its share of the amount net of the fee;
    (2) the fee is expensed; (3, 4) the gross amount moves from receivables
    into gateway clearing; (5, 6) the net amount leaves clearing into cash in
    transit, and reaches the bank only once deposited (``settle_days`` after
    the charge, on or before ``as_of``).  Each step posts a debit and a credit
    of equal size, so the ledgers balance to zero overall; all postings are
    generated with one ``inline`` over the scan, no join or union.
    """
    c = charges.withColumn("fee", F.round(F.abs(F.col("amount")) * fee_rate + fee_fixed, 2)) \
        .withColumn("net", F.col("amount") - F.col("fee")) \
        .withColumn("items", F.greatest(F.coalesce(F.col("items"), F.lit(1)), F.lit(1))) \
        .withColumn("deposited", F.date_add("charged_on", settle_days) <= F.to_date(F.lit(as_of)))

    def post(step, ledger, amount, when=F.lit(True)):
        return F.struct(F.lit(step).alias("step"), F.lit(ledger).alias("ledger"),
                        F.when(when, amount).cast("double").alias("amount"))

    per_item = F.col("net") / F.col("items")
    entries = F.array(
        post(1, PATIENT_AR, -per_item * F.col("items")), post(1, GATEWAY, per_item * F.col("items")),
        post(2, FEES, F.col("fee")), post(2, PATIENT_AR, -F.col("fee")),
        post(3, GATEWAY, -F.col("net")), post(4, TRANSIT, F.col("net")),
        post(5, TRANSIT, -F.col("net"), F.col("deposited")), post(6, BANK, F.col("net"), F.col("deposited")))
    postings = c.select("txn_id", "charged_on", F.inline(entries)).filter(F.col("amount").isNotNull())
    return postings.groupBy("ledger").agg(F.round(F.sum("amount"), 2).alias("balance"),
                                          F.count("*").alias("postings"),
                                          F.countDistinct("txn_id").alias("transactions"))


def percent_to_plan(orders: DataFrame, forecast: DataFrame) -> DataFrame:
    """Weekly completed volume per product against its forecast (weeks with a forecast only)."""
    done = (orders.filter(F.col("status") == "completed")
            .groupBy("product", F.trunc(F.to_date("completed_on"), "week").alias("week"))
            .agg(F.count("*").alias("completed")))
    j = done.join(forecast.select("product", "week", "forecast"), ["product", "week"])
    return j.select("product", "week", "completed", "forecast",
                    ratio(F.col("completed"), F.col("forecast")).alias("percent_to_plan"))


def net_created_orders(orders: DataFrame) -> DataFrame:
    """Orders created less orders completed per product and day, zero-filled over the whole range."""
    created = orders.select("product", F.to_date("created_on").alias("day"), F.lit(1).alias("c"), F.lit(0).alias("d"))
    completed = (orders.filter(F.col("completed_on").isNotNull())
                 .select("product", F.to_date("completed_on").alias("day"), F.lit(0).alias("c"), F.lit(1).alias("d")))
    counts = created.unionByName(completed).groupBy("product", "day").agg(
        F.sum("c").cast("long").alias("created"), F.sum("d").cast("long").alias("completed"))
    # One row per product: the range of all creation dates is spread over them with a window on that
    # aggregated table (a handful of rows), then each product's days are exploded.
    per_product = orders.groupBy("product").agg(F.min(F.to_date("created_on")).alias("lo"),
                                                F.max(F.to_date("created_on")).alias("hi"))
    everything = Window.partitionBy(F.lit(1))
    bounded = per_product.select("product", F.min("lo").over(everything).alias("lo"),
                                 F.max("hi").over(everything).alias("hi"))
    grid = bounded.select("product", F.explode(date_spine(F.col("lo"), F.col("hi"))).alias("day"))
    j = grid.join(counts, ["product", "day"], "left")
    created_c = F.coalesce(F.col("created"), F.lit(0)).cast("long")
    completed_c = F.coalesce(F.col("completed"), F.lit(0)).cast("long")
    return j.select("product", "day", created_c.alias("created"), completed_c.alias("completed"),
                    (created_c - completed_c).alias("net"))


def rep_expenses(expenses: DataFrame, staff: DataFrame, categories: DataFrame) -> DataFrame:
    """Expenses by field representative, month and ledger category.

    ``expenses``: (staff_id, spent_on, amount, category_code); ``staff``:
    (staff_id, rep_name); ``categories``: (category_code, ledger_category).
    """
    j = (expenses.join(staff, "staff_id", "left").join(categories, "category_code", "left"))
    return j.groupBy(F.coalesce("rep_name", F.lit("Unassigned")).alias("rep"),
                     F.trunc("spent_on", "month").alias("month"),
                     F.coalesce("ledger_category", F.lit("Other")).alias("ledger_category")).agg(
        F.sum("amount").cast(MONEY).alias("expense"), F.count("*").alias("lines"))


def rep_productivity(expenses: DataFrame, volume: DataFrame, revenue: DataFrame, months: DataFrame) -> DataFrame:
    """Per rep and month: expense, volume, revenue and their ratios.

    Each fact is aggregated on its own and joined to the (rep, month) spine,
    so a month without expenses keeps its volume and revenue.
    """
    e = expenses.groupBy("rep", "month").agg(F.sum("amount").alias("expense"))
    v = volume.groupBy("rep", "month").agg(F.sum("orders").alias("orders"))
    r = revenue.groupBy("rep", "month").agg(F.sum("amount").alias("revenue"))
    j = months.join(e, ["rep", "month"], "left").join(v, ["rep", "month"], "left").join(r, ["rep", "month"], "left")
    exp = F.coalesce(F.col("expense"), F.lit(0)).cast(MONEY)
    orders = F.coalesce(F.col("orders"), F.lit(0)).cast("long")
    rev = F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY)
    return j.select("rep", "month", exp.alias("expense"), orders.alias("orders"), rev.alias("revenue"),
                    ratio(exp, orders).alias("expense_per_order"), ratio(rev, orders).alias("revenue_per_order"),
                    ratio(rev, exp).alias("revenue_per_expense"))


def vendor_invoice_coverage(outsourced: DataFrame, vendor_invoices: DataFrame) -> DataFrame:
    """Outsourced orders flagged and counted by whether the vendor has invoiced them."""
    inv = vendor_invoices.select("order_id").distinct().withColumn("_inv", F.lit(True))
    j = outsourced.join(inv, "order_id", "left").withColumn("invoiced", F.coalesce("_inv", F.lit(False)))
    return j.groupBy("vendor", "month", "invoiced").agg(F.countDistinct("order_id").alias("orders"))


def material_requirements(bom: DataFrame, demand: DataFrame, scenarios: Sequence[tuple[str, float]]) -> DataFrame:
    """Reagent need per item and scenario.

    need = usage per batch x (batch size - controls) x yield x summed demand,
    where a scenario scales the summed demand of the item's product.  The
    scenarios are a short parameter list expanded in place (no join).
    """
    d = demand.groupBy("product").agg(F.sum("tests").alias("demand"))
    j = bom.join(d, "product", "left")
    arr = F.array(*[F.struct(F.lit(n).alias("scenario"), F.lit(float(f)).alias("factor")) for n, f in scenarios])
    x = j.select("*", F.inline(arr))
    need = (F.col("usage_per_batch") * (F.col("batch_size") - F.col("controls")) * F.col("yield_factor")
            * F.coalesce(F.col("demand"), F.lit(0)) * F.col("factor"))
    return x.groupBy("item_id", "scenario").agg(F.sum(need).alias("requirement"))


def run_net_created_orders(spark: SparkSession, folder: str) -> DataFrame:
    return net_created_orders(load(spark, folder, "test_orders"))


def run_ledger_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Card payments and refunds are the gateway charges; each covers one invoice line."""
    p = load(spark, folder, "payments")
    charges = (p.filter(F.col("method").isin("cc", "ref") & F.col("voided_by").isNull())
               .select(F.col("id").alias("txn_id"), F.col("amount").cast("double").alias("amount"),
                       F.to_date("paid_at").alias("charged_on"), F.lit(1).alias("items")))
    return ledger_postings(charges)

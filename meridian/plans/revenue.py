"""Revenue recognition: network status, cohort cash, look-back rates, accruals.

The accrual for a month M is estimated from older cohorts: orders completed
3 to 8 months earlier (3 to 5 out of network), counting only cash received
before M, grossed up by lag factors for cash still expected.  A target
segment takes its rates from the most specific pooling level that has
enough history.  All pooling levels are computed in one pass: every
contribution row is expanded once per level with the unused keys masked,
and aggregated by (level, month, keys); targets are expanded the same way
and joined once, instead of one join per level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.dates import as_date, month_index
from meridian.functions.money import MONEY, dec, ratio, z, zsum
from meridian.operators.relational import in_any_window, latest_per_key, split_to_the_cent, windows_by_key, within_intervals
from meridian.plans.collections import customer_invoices, order_cash_events, posted_payments
from meridian.sources.tables import load

SEGMENT = ("payer_id", "plan_name", "plan_type", "panel", "product")
LAG_FACTORS = (0.40, 0.25, 0.15, 0.10, 0.06, 0.04)   # share of cash still to come, ages 1..6 months
ZERO_REVENUE_STATUSES = ("denied", "written_off")

# Pooling levels, most specific first (level number -> keys that must match).
INN_LEVELS: dict[int, tuple[str, ...]] = {
    1: ("payer_id", "plan_name", "plan_type", "panel", "product"),
    2: ("payer_id", "plan_type", "panel", "product"),
    3: ("payer_id", "plan_name", "panel", "product"),
    4: ("payer_id", "panel", "product"),
    5: ("payer_id", "panel"),
    6: ("payer_id", "product"),
    7: ("product",),
}
OON_LEVELS: dict[int, tuple[str, ...]] = {
    1: ("payer_id", "plan_name", "plan_type", "panel", "product"),
    2: ("payer_id", "plan_name", "panel", "product"),
    3: ("payer_id", "plan_type", "panel", "product"),
    4: ("payer_id", "panel", "product"),
    5: ("payer_id", "panel"),
    6: ("payer_id", "product"),
    7: ("panel", "product"),
    8: ("product",),
}


# ---------------------------------------------------------------- network status


def network_status(claims: DataFrame, orders: DataFrame, contracts: DataFrame) -> DataFrame:
    """'INN' when the service date lies in one of the payer's [start, end) windows for the product.

    Contract windows are collapsed to one array per (payer, product) and
    broadcast after a size check, so each claim is tested without a shuffle
    and without fanning out over overlapping windows.
    """
    windows = windows_by_key(contracts, ["payer_id", "product"])
    c = claims.select(F.col("id").alias("claim_id"), "order_id", "payer_id", "service_date")
    c = c.join(orders.select(F.col("id").alias("order_id"), "product"), "order_id", "left")
    c = c.join(windows, ["payer_id", "product"], "left")
    network = F.when(in_any_window("_windows", F.col("service_date")), "INN").otherwise("OON")
    return c.select("claim_id", "order_id", "payer_id", "product", "service_date",
                    network.alias("network"))


def latest_claims(claims: DataFrame) -> DataFrame:
    """The largest-id claim of each order."""
    return latest_per_key(claims.withColumnRenamed("id", "claim_id"), ["order_id"], ["claim_id"])


def insured_orders(orders: DataFrame, claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """Completed insurance orders with their largest-id claim, segment and network."""
    done = orders.filter((F.col("status") == "completed") & (F.col("bill_type") == "insurance"))
    last = latest_claims(claims)
    net = network_status(claims, orders, contracts).select("claim_id", "network")
    return (done.select(F.col("id").alias("order_id"), "panel", "product", "clinic_id",
                        F.to_date("completed_on").alias("done_on"))
            .join(last.select("order_id", "claim_id", "payer_id", "plan_name", "plan_type",
                              F.col("status").alias("claim_status"), "total_charges"), "order_id")
            .join(net, "claim_id", "left")
            .withColumn("month", F.trunc("done_on", "month")))


def recognition_date(orders: DataFrame, claims: DataFrame, contracts: DataFrame,
                     remittances: DataFrame, invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """The date each completed order's revenue is recognized.

    Clinic-billed: the later of completion and the day before its first
    clinic invoice.  In network: completion.  Otherwise the later of
    completion and the first cash, null until cash arrives.  Greatest is
    guarded explicitly because Spark's ``greatest`` skips nulls.
    """
    done = (orders.filter(F.col("status") == "completed")
            .select(F.col("id").alias("order_id"), "bill_type",
                    F.to_date("completed_on").alias("completed_date")))
    net = (network_status(claims, orders, contracts).groupBy("order_id")
           .agg(F.max_by("network", "claim_id").alias("network")))
    remit = (remittances.filter((F.col("line_type") == "claim") & (F.col("paid") > 0)
                                & F.col("duplicate_of").isNull())
             .join(claims.select(F.col("id").alias("claim_id"), "order_id"), "claim_id")
             .select("order_id", F.col("recorded_on").alias("cash_on")))
    pay = (posted_payments(payments).filter((F.col("method") != "comp") & (F.col("paid") > 0))
           .join(invoices.select(F.col("id").alias("invoice_id"), "order_id"), "invoice_id")
           .select("order_id", F.col("paid_on").alias("cash_on")))
    first_cash = remit.unionByName(pay).groupBy("order_id").agg(F.min("cash_on").alias("first_cash_date"))
    clinic_inv = (invoices.filter(F.col("type") == "Physician").groupBy("order_id")
                  .agg(F.min(F.to_date("issued_at")).alias("first_clinic_invoice")))
    j = (done.join(net, "order_id", "left").join(first_cash, "order_id", "left")
         .join(clinic_inv, "order_id", "left"))
    d = F.col("completed_date")
    before_invoice = F.date_sub(F.col("first_clinic_invoice"), 1)
    recognized = (F.when(F.col("bill_type") == "clinic",
                         F.when(F.col("first_clinic_invoice").isNull(), d).otherwise(F.greatest(d, before_invoice)))
                  .when(F.col("network") == "INN", d)
                  .when(F.col("first_cash_date").isNotNull(), F.greatest(d, F.col("first_cash_date"))))
    return j.select("order_id", "bill_type", "network", "completed_date", "first_cash_date",
                    recognized.alias("recognized_on"))


# ---------------------------------------------------------------- cohort cash


def cohort_cash_triangle(orders: DataFrame, claims: DataFrame, contracts: DataFrame,
                         remittances: DataFrame, invoices: DataFrame, payments: DataFrame,
                         horizons: Sequence[int] = range(2, 8), insured: DataFrame | None = None) -> DataFrame:
    """Charges, orders and cumulative payer / patient cash through cohort + K months, per segment.

    Cash is pre-aggregated to (order, month, source) before it meets the
    orders, and cumulated per order before the segment grouping.  Pass
    ``insured`` (from :func:`insured_orders`) to reuse it.
    """
    ins = insured if insured is not None else insured_orders(orders, claims, contracts)
    cash = (order_cash_events(remittances, claims, payments, invoices, invoice_type="Customer")
            .groupBy("order_id", F.trunc("cash_on", "month").alias("cash_month"), "source")
            .agg(F.sum("amount").alias("amount")))
    j = ins.select("order_id", "month").join(cash, "order_id")

    def upto(src, k):
        return zsum(F.when((F.col("source") == src) & (F.col("cash_month") <= F.add_months("month", k)),
                           F.col("amount")))

    per_order = j.groupBy("order_id").agg(
        *[upto("insurer", k).alias(f"payer_cash_m{k}") for k in horizons],
        *[upto("patient", k).alias(f"patient_cash_m{k}") for k in horizons])
    cols = [f"payer_cash_m{k}" for k in horizons] + [f"patient_cash_m{k}" for k in horizons]
    full = ins.join(per_order, "order_id", "left")
    return (full.groupBy(F.col("month").alias("cohort"), "network", *SEGMENT)
            .agg(zsum(F.col("total_charges")).alias("charges"), F.count("*").alias("orders"),
                 *[zsum(F.col(c)).alias(c) for c in cols])
            .select("cohort", "network", *SEGMENT, "charges", "orders", *cols))


def lookback_contributions(triangle: DataFrame, network: str, ages: Sequence[int],
                           factors: Sequence[float] = LAG_FACTORS, gross_payer: bool = False) -> DataFrame:
    """Each cohort row expanded into the target months it informs.

    For target month M = cohort + k, cash counts through M - 1 (the cohort's
    K = k - 1 column) and is divided by 1 - f[k - 2].
    """
    rows = []
    for k in ages:
        f = factors[k - 3]
        patient = F.col(f"patient_cash_m{k - 1}").cast("double") / (1.0 - f)
        payer = F.col(f"payer_cash_m{k - 1}").cast("double")
        if gross_payer:
            payer = payer / (1.0 - f)
        rows.append(F.struct(F.add_months("cohort", k).alias("month"), payer.alias("payer"),
                             patient.alias("patient")))
    t = triangle.filter(F.col("network") == network)
    return (t.select(*SEGMENT, "orders", "charges", F.explode(F.array(*rows)).alias("_c"))
            .select(F.col("_c.month").alias("month"), *SEGMENT, "orders", "charges",
                    F.col("_c.payer").alias("payer"), F.col("_c.patient").alias("patient")))


def lookback_rates(triangle: DataFrame, start="2023-01-01", end="2024-12-01",
                   factors: Sequence[float] = LAG_FACTORS) -> DataFrame:
    """Pooled in-network payer rate and mean patient payment per target month and full segment."""
    c = lookback_contributions(triangle, "INN", range(3, 9), factors)
    c = c.filter((F.col("month") >= as_date(start)) & (F.col("month") <= as_date(end)))
    pooled = c.groupBy("month", *SEGMENT).agg(
        F.sum("orders").alias("orders"), F.sum(F.col("charges").cast("double")).alias("charges"),
        F.sum("payer").alias("payer"), F.sum("patient").alias("patient"))
    return pooled.select("month", *SEGMENT, "orders", ratio(F.col("payer"), F.col("charges")).alias("rate"),
                         ratio(F.col("patient"), F.col("orders")).alias("mean_patient"))


def _expand_levels(df: DataFrame, levels: dict[int, tuple[str, ...]], keep: Sequence[str],
                   drop_unusable: bool = True) -> DataFrame:
    """One row per level with unused keys masked to null.

    A level whose keys include a null never matches (plain equality); such
    rows are dropped, or kept with a null level when every input row must
    survive (targets).
    """
    structs = []
    for lvl, keys in levels.items():
        usable = F.lit(True)
        for k in keys:
            usable = usable & F.col(k).isNotNull()
        structs.append(F.struct(F.when(usable, F.lit(lvl)).alias("level"),
                                *[(F.col(k) if k in keys else F.lit(None).cast(df.schema[k].dataType)).alias(f"_k_{k}")
                                  for k in SEGMENT]))
    out = df.select(*keep, F.explode(F.array(*structs)).alias("_l"))
    if drop_unusable:
        out = out.filter(F.col("_l.level").isNotNull())
    return out.select(*keep, F.col("_l.level").alias("level"),
                      *[F.col(f"_l._k_{k}").alias(f"_k_{k}") for k in SEGMENT])


def _pool_levels(contrib: DataFrame, levels: dict[int, tuple[str, ...]]) -> DataFrame:
    e = _expand_levels(contrib, levels, ["month", "orders", "charges", "payer", "patient"])
    return e.groupBy("level", "month", *[f"_k_{k}" for k in SEGMENT]).agg(
        F.sum("orders").alias("orders"), F.sum(F.col("charges").cast("double")).alias("charges"),
        F.sum("payer").alias("payer"), F.sum("patient").alias("patient"))


def _targets(ins: DataFrame, network: str) -> DataFrame:
    return ins.filter(F.col("network") == network).select("month", *SEGMENT).distinct()


def _join_levels(targets: DataFrame, pooled: DataFrame, levels) -> DataFrame:
    t = _expand_levels(targets, levels, ["month", *SEGMENT], drop_unusable=False)
    keys = ["level", "month"] + [f"_k_{k}" for k in SEGMENT]
    p = pooled.select(*[F.col(k).alias(f"p{k}") for k in keys], "orders", "charges", "payer", "patient")
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"p{k}"))
        cond = term if cond is None else cond & term
    j = t.join(p, cond, "left")
    return j.select("month", *SEGMENT, "level", "orders", "charges", "payer", "patient")


def fallback_segment_rates(ins: DataFrame, triangle: DataFrame, min_count: int = 4,
                           factors: Sequence[float] = LAG_FACTORS) -> DataFrame:
    """In-network rate and mean patient payment from the most specific level with enough orders."""
    pooled = _pool_levels(lookback_contributions(triangle, "INN", range(3, 9), factors), INN_LEVELS)
    j = _join_levels(_targets(ins, "INN"), pooled, INN_LEVELS)
    ok = F.col("orders") >= min_count
    pick = F.min_by(F.struct(F.col("level"), ratio(F.col("payer"), F.col("charges")).alias("rate"),
                             ratio(F.col("patient"), F.col("orders")).alias("mean_patient")),
                    F.when(ok, F.col("level")))
    out = j.groupBy("month", *SEGMENT).agg(pick.alias("_p"))
    return out.select("month", *SEGMENT, F.col("_p.level").alias("level"), F.col("_p.rate").alias("rate"),
                      F.col("_p.mean_patient").alias("mean_patient"))


def fallback_rates_per_metric(ins: DataFrame, triangle: DataFrame,
                              factors: Sequence[float] = LAG_FACTORS, rate_cap: float = 1.0) -> DataFrame:
    """Out-of-network rates; payer rate and patient mean each pick their own level."""
    pooled = _pool_levels(lookback_contributions(triangle, "OON", range(3, 6), factors, gross_payer=True),
                          OON_LEVELS)
    j = _join_levels(_targets(ins, "OON"), pooled, OON_LEVELS)
    rate_ok = (F.col("orders") > 0) | (F.col("payer") != 0)
    mean_ok = F.col("orders") > 0
    raw_rate = ratio(F.col("payer"), F.col("charges"))
    rate = F.when(raw_rate.isNotNull(), F.least(raw_rate, F.lit(rate_cap)))
    out = j.groupBy("month", *SEGMENT).agg(
        F.min_by(F.struct(F.col("level"), rate.alias("v")), F.when(rate_ok, F.col("level"))).alias("_r"),
        F.min_by(F.struct(F.col("level"), ratio(F.col("patient"), F.col("orders")).alias("v")),
                 F.when(mean_ok, F.col("level"))).alias("_m"))
    return out.select("month", *SEGMENT, F.col("_r.level").alias("rate_level"), F.col("_r.v").alias("rate"),
                      F.col("_m.level").alias("mean_level"), F.col("_m.v").alias("mean_patient"))


def accrue_orders(ins: DataFrame, inn_rates: DataFrame, oon_rates: DataFrame,
                  zero_statuses: Sequence[str] = ZERO_REVENUE_STATUSES,
                  exempt_clinics: Sequence[int] = ()) -> DataFrame:
    """Payer revenue = rate x charges (OON: at most charges); patient revenue = mean payment."""
    keys = ["month", *SEGMENT]
    inn = inn_rates.select(*keys, "rate", "mean_patient").withColumn("network", F.lit("INN"))
    oon = oon_rates.select(*keys, "rate", "mean_patient").withColumn("network", F.lit("OON"))
    rates = inn.unionByName(oon).select(*[F.col(k).alias(f"r_{k}") for k in [*keys, "network"]],
                                        "rate", "mean_patient")
    cond = None
    for k in [*keys, "network"]:
        term = F.col(k).eqNullSafe(F.col(f"r_{k}"))
        cond = term if cond is None else cond & term
    j = ins.join(rates, cond, "left")
    charges = F.col("total_charges").cast("double")
    payer = F.col("rate") * charges
    # Spark's least skips nulls: a missing rate must stay null, not become the charges.
    payer = F.when((F.col("network") == "OON") & payer.isNotNull(), F.least(payer, charges)).otherwise(payer)
    zero = F.col("claim_status").isin(*zero_statuses)
    payer_rev = F.when(zero, F.lit(0.0)).otherwise(payer)
    patient_rev = F.when(zero, F.lit(0.0)).otherwise(F.col("mean_patient"))
    if exempt_clinics:
        patient_rev = F.when(F.col("clinic_id").isin(*exempt_clinics), F.lit(0.0)).otherwise(patient_rev)
    return j.select("order_id", "month", "network", "product",
                    F.round(payer_rev, 2).cast(MONEY).alias("payer_revenue"),
                    F.round(patient_rev, 2).cast(MONEY).alias("patient_revenue"))


# ---------------------------------------------------------------- patient flux


def net_invoice_amounts(invoices: DataFrame, payments: DataFrame, orders: DataFrame,
                        claims: DataFrame) -> DataFrame:
    """Mean patient invoice net of comps, per product, claim state and first-invoice month."""
    inv = customer_invoices(invoices)
    comps = (posted_payments(payments).filter(F.col("method") == "comp")
             .groupBy("invoice_id").agg(F.sum("paid").alias("comp")))
    per_order = (inv.join(comps, "invoice_id", "left").groupBy("order_id")
                 .agg(F.sum("amount").alias("invoiced"), zsum(F.col("comp")).alias("comps"),
                      F.min("issued_at").alias("first_issued")))
    status = latest_claims(claims).select("order_id", F.col("status").alias("claim_status"))
    j = (per_order.join(orders.select(F.col("id").alias("order_id"), "product"), "order_id")
         .join(status, "order_id", "left")
         .withColumn("claim_status", F.coalesce("claim_status", F.lit("none")))
         .withColumn("net", F.col("invoiced") - F.col("comps")))
    return (j.groupBy("product", "claim_status", F.trunc(F.to_date("first_issued"), "month").alias("month"))
            .agg(F.count("*").alias("orders"), F.round(F.avg("net"), 2).cast(MONEY).alias("mean_net")))


def patient_flux_factor(net_amounts: DataFrame, back: tuple[int, int] = (3, 8),
                        start="2023-01-01", end="2024-12-01", go_live="2023-01-01") -> DataFrame:
    """1 + (current - base) / base, base = unweighted mean of monthly means ``back`` months before."""
    lo, hi = back
    pooled = (net_amounts.groupBy("product", "month")
              .agg((F.sum(F.col("orders") * F.col("mean_net")).cast("double") / F.sum("orders")).alias("mean_m")))
    months = F.sequence(F.add_months(as_date(start), -hi), as_date(end), F.expr("interval 1 month"))
    spine = pooled.select("product").distinct().withColumn("month", F.explode(months))
    dense = spine.join(pooled, ["product", "month"], "left").withColumn("_mi", month_index(F.col("month")))
    # One row per product and month: the window runs over aggregated data.
    w = Window.partitionBy("product").orderBy("_mi").rangeBetween(-hi, -lo)
    out = (dense.withColumn("base_mean", F.avg("mean_m").over(w))
           .withColumn("months_used", F.count("mean_m").over(w).cast("int"))
           .filter(F.col("month") >= as_date(start)))
    factor = F.when(F.col("mean_m").isNotNull() & F.col("base_mean").isNotNull() & (F.col("base_mean") != 0)
                    & (F.col("month") >= as_date(go_live)),
                    1 + (F.col("mean_m") - F.col("base_mean")) / F.col("base_mean"))
    return out.select("product", "month", F.col("mean_m").alias("current_mean"), "base_mean",
                      "months_used", factor.alias("factor"))


def apply_flux(accrued: DataFrame, flux: DataFrame) -> DataFrame:
    """Adjust accrued patient revenue by the product-month flux factor."""
    j = accrued.join(flux.select("product", "month", "factor"), ["product", "month"], "left")
    adj = F.round(F.col("patient_revenue").cast("double") * (F.col("factor") - 1), 2).cast(MONEY)
    return j.select("order_id", "month", "patient_revenue", "factor", adj.alias("flux_adjustment"),
                    F.coalesce(F.col("patient_revenue") + adj, F.col("patient_revenue")).cast(MONEY)
                    .alias("adjusted_patient_revenue"), "network", "product", "payer_revenue")


def self_pay_accrual(orders: DataFrame, invoices: DataFrame, rate: float = 0.95,
                     internal_clinics: Sequence[int] = ()) -> DataFrame:
    """A fixed share of the patient invoice for completed self-pay orders."""
    o = orders.filter((F.col("bill_type") == "self_pay") & (F.col("status") == "completed"))
    if internal_clinics:
        o = o.filter(~F.col("clinic_id").isin(*internal_clinics))
    inv = customer_invoices(invoices).groupBy("order_id").agg(F.sum("amount").alias("invoiced"))
    j = o.select(F.col("id").alias("order_id"), "product", "completed_on").join(inv, "order_id")
    return j.select("order_id", F.trunc(F.to_date("completed_on"), "month").alias("month"),
                    F.col("invoiced").cast(MONEY).alias("invoiced"),
                    F.round(F.col("invoiced") * dec(rate), 2).cast(MONEY).alias("revenue"), "product")


# ---------------------------------------------------------------- reports over the accrual


def order_revenue(flux_applied: DataFrame) -> Column:
    return z(flux_applied["payer_revenue"]) + z(flux_applied["adjusted_patient_revenue"])


def average_selling_price(flux_applied: DataFrame, self_pay: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue recognized in a month / orders completed in it, per product."""
    rev = (flux_applied.select("product", "month", order_revenue(flux_applied).alias("revenue"))
           .unionByName(self_pay.select("product", "month", "revenue"))
           .groupBy("product", "month").agg(F.sum("revenue").alias("revenue")))
    done = (orders.filter(F.col("status") == "completed")
            .groupBy("product", F.trunc(F.to_date("completed_on"), "month").alias("month"))
            .agg(F.count("*").alias("orders")))
    j = rev.join(done, ["product", "month"], "full")
    return (j.select("product", "month", F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
                     F.coalesce("orders", F.lit(0)).alias("orders"))
            .withColumn("asp", ratio(F.col("revenue"), F.col("orders"))))


def charge_cap_adjustment(flux_applied: DataFrame, claims: DataFrame) -> DataFrame:
    """Where accrued revenue exceeds billed charges, a negative adjustment back to the charges."""
    charges = latest_claims(claims).select("order_id", F.col("total_charges").alias("charges"))
    j = flux_applied.select("order_id", "month", "network",
                            order_revenue(flux_applied).cast(MONEY).alias("revenue")).join(charges, "order_id")
    return (j.filter(F.col("revenue") > F.col("charges"))
            .select("order_id", "month", "charges", "revenue",
                    (F.col("charges") - F.col("revenue")).cast(MONEY).alias("adjustment"),
                    F.when(F.col("network") == "INN", "INN Charge Cap").otherwise("OON Charge Cap").alias("type")))


def revenue_sanity_checks(flux_applied: DataFrame, recognition: DataFrame,
                          oon_limit: float = 1500) -> DataFrame:
    """The first failing sanity rule of each accrued order; passing orders are absent."""
    j = flux_applied.join(recognition.select("order_id", "completed_date", "recognized_on"), "order_id", "left")
    total = order_revenue(flux_applied).cast(MONEY)
    check = (F.when((F.col("network") == "OON") & (total > oon_limit), ">$1.5k")
             .when((F.col("payer_revenue") < 0) | (F.col("adjusted_patient_revenue") < 0), "<$0")
             .when((F.col("network") == "INN") & (total == 0), "Completed No Revenue")
             .when((F.col("network") == "INN") & (F.col("recognized_on") != F.col("completed_date")),
                   "INN Rev Rec Date"))
    return (j.select("order_id", "network", total.alias("total"), check.alias("check"))
            .filter(F.col("check").isNotNull()))


REVENUE_TYPES = ("payer_accrual", "patient_accrual", "patient_flux", "self_pay", "charge_cap", "consignment")
INSURER_TYPES = ("payer_accrual", "charge_cap")
CUSTOMER_TYPES = ("patient_accrual", "patient_flux", "self_pay")
CLINIC_TYPES = ("consignment",)


def revenue_ledger(flux_applied: DataFrame, self_pay: DataFrame, caps: DataFrame,
                   orders: DataFrame, start="2023-01-01", consignment: DataFrame | None = None) -> DataFrame:
    """Every revenue component as one long table of order, type, class, month and amount.

    ``consignment`` has the clinic-billed items that ``consignment_revenue`` recognizes.
    Canceled orders and months before ``start`` are dropped; zero and null
    amounts are not posted.
    """
    fa = flux_applied
    parts = [
        fa.select("order_id", F.lit("payer_accrual").alias("revenue_type"), F.col("network").alias("revenue_class"),
                  "month", F.col("payer_revenue").alias("amount")),
        fa.select("order_id", F.lit("patient_accrual").alias("revenue_type"), F.col("network").alias("revenue_class"),
                  "month", F.col("patient_revenue").alias("amount")),
        fa.select("order_id", F.lit("patient_flux").alias("revenue_type"), F.col("network").alias("revenue_class"),
                  "month", F.col("flux_adjustment").alias("amount")),
        self_pay.select("order_id", F.lit("self_pay").alias("revenue_type"), F.lit("Self Pay").alias("revenue_class"),
                        "month", F.col("revenue").alias("amount")),
        caps.select("order_id", F.lit("charge_cap").alias("revenue_type"), F.col("type").alias("revenue_class"),
                    "month", F.col("adjustment").alias("amount")),
    ]
    if consignment is not None:
        parts.append(consignment.groupBy("order_id", "month").agg(F.sum("revenue").alias("amount"))
                     .select("order_id", F.lit("consignment").alias("revenue_type"), F.lit("Clinic").alias("revenue_class"), "month", "amount"))
    led = parts[0]
    for p in parts[1:]:
        led = led.unionByName(p)
    live = orders.filter(F.col("status") != "canceled").select(F.col("id").alias("order_id"), "product")
    return (led.filter(F.col("amount").isNotNull() & (F.col("amount") != 0) & (F.col("month") >= as_date(start)))
            .join(live, "order_id")
            .select("order_id", "product", "revenue_type", "revenue_class", "month",
                    F.col("amount").cast(MONEY).alias("amount")))


def revenue_per_order(ledger: DataFrame) -> DataFrame:
    """One column per revenue type per order, insurer, customer and clinic subtotals, and the total.

    ``mean_revenue`` is the mean total of the orders of the same product and
    first month, and ``cumulative_revenue`` the revenue of all the product's
    orders up to that month.  One conditional aggregate over the ledger
    replaces a join per type; means and running totals are taken from one row
    per product and month.
    """
    cols = [zsum(F.when(F.col("revenue_type") == t, F.col("amount"))).alias(t) for t in REVENUE_TYPES]
    per = ledger.groupBy("order_id", "product").agg(*cols, F.min("month").alias("first_month"))
    insurer = sum((F.col(t) for t in INSURER_TYPES), F.lit(0))
    customer = sum((F.col(t) for t in CUSTOMER_TYPES), F.lit(0))
    clinic = sum((F.col(t) for t in CLINIC_TYPES), F.lit(0))
    out = per.select("order_id", "product", "first_month", *REVENUE_TYPES,
                     insurer.cast(MONEY).alias("insurer_revenue"), customer.cast(MONEY).alias("customer_revenue"),
                     clinic.cast(MONEY).alias("clinic_revenue"), (insurer + customer + clinic).cast(MONEY).alias("total_revenue"))
    monthly = out.groupBy("product", "first_month").agg(F.sum("total_revenue").alias("_total"), F.count("*").alias("_orders"))
    so_far = Window.partitionBy("product").orderBy("first_month").rowsBetween(Window.unboundedPreceding, 0)
    monthly = monthly.select(F.col("product").alias("_product"), F.col("first_month").alias("_month"), ratio(F.col("_total"), F.col("_orders")).alias("mean_revenue"),
                             F.sum("_total").over(so_far).cast(MONEY).alias("cumulative_revenue"))
    return (out.join(monthly, F.col("product").eqNullSafe(F.col("_product")) & (F.col("first_month") == F.col("_month")))
            .drop("_product", "_month"))


def revenue_accrual_close(ledger: DataFrame) -> DataFrame:
    """Monthly close: revenue per month, type and class, orders, and the year-to-date total."""
    per = (ledger.groupBy("month", "revenue_type", "revenue_class")
           .agg(F.sum("amount").cast(MONEY).alias("amount"), F.countDistinct("order_id").alias("orders")))
    # One row per month, type and class: the window runs over aggregated data.
    w = (Window.partitionBy("revenue_type", "revenue_class", F.year("month")).orderBy("month")
         .rowsBetween(Window.unboundedPreceding, 0))
    return per.withColumn("year_to_date", F.sum("amount").over(w).cast(MONEY))


# ---------------------------------------------------------------- jobs


class RevenueInputs:
    """The finance tables of one folder, loaded once per job.

    Intermediates that several branches read (insured orders, the cohort
    triangle, the flux-adjusted accrual) are checkpointed once into the
    session's checkpoint folder: each is computed a single time, and its
    lineage is cut so a lost executor does not replay the whole chain.
    """

    def __init__(self, spark: SparkSession, folder: str):
        from meridian.session import shared_dir
        shared_dir(spark)
        self._memo: dict[str, DataFrame] = {}
        self.orders = load(spark, folder, "test_orders")
        self.claims = load(spark, folder, "claims")
        self.contracts = load(spark, folder, "payer_contracts")
        self.remittances = load(spark, folder, "remittances")
        self.invoices = load(spark, folder, "invoices")
        self.payments = load(spark, folder, "payments")

    def _once(self, name: str, build) -> DataFrame:
        if name not in self._memo:
            self._memo[name] = build().checkpoint(eager=True)
        return self._memo[name]

    def triangle(self) -> DataFrame:
        return self._once("triangle", lambda: cohort_cash_triangle(
            self.orders, self.claims, self.contracts, self.remittances, self.invoices, self.payments,
            insured=self.insured()))

    def insured(self) -> DataFrame:
        return self._once("insured", lambda: insured_orders(self.orders, self.claims, self.contracts))

    def accrued(self) -> DataFrame:
        tri, ins = self.triangle(), self.insured()
        return accrue_orders(ins, fallback_segment_rates(ins, tri), fallback_rates_per_metric(ins, tri))

    def flux(self) -> DataFrame:
        return patient_flux_factor(net_invoice_amounts(self.invoices, self.payments, self.orders, self.claims))

    def flux_applied(self) -> DataFrame:
        return self._once("flux_applied", lambda: apply_flux(self.accrued(), self.flux()))

    def self_pay(self) -> DataFrame:
        return self_pay_accrual(self.orders, self.invoices)

    def consignment(self) -> DataFrame:
        return consignment_revenue(self.orders, self.invoices, clinic_accrual_windows(self.invoices))

    def ledger(self) -> DataFrame:
        fa = self.flux_applied()
        return revenue_ledger(fa, self.self_pay(), charge_cap_adjustment(fa, self.claims), self.orders, consignment=self.consignment())


def run_network_status(spark: SparkSession, folder: str) -> DataFrame:
    r = RevenueInputs(spark, folder)
    return network_status(r.claims, r.orders, r.contracts)


def run_recognition_date(spark: SparkSession, folder: str) -> DataFrame:
    r = RevenueInputs(spark, folder)
    return recognition_date(r.orders, r.claims, r.contracts, r.remittances, r.invoices, r.payments)


def run_cohort_cash_triangle(spark: SparkSession, folder: str) -> DataFrame:
    return RevenueInputs(spark, folder).triangle()


def run_lookback_rates(spark: SparkSession, folder: str) -> DataFrame:
    return lookback_rates(RevenueInputs(spark, folder).triangle())


def run_fallback_segment_rates(spark: SparkSession, folder: str) -> DataFrame:
    r = RevenueInputs(spark, folder)
    return fallback_segment_rates(r.insured(), r.triangle())


def run_fallback_rates_per_metric(spark: SparkSession, folder: str) -> DataFrame:
    r = RevenueInputs(spark, folder)
    return fallback_rates_per_metric(r.insured(), r.triangle())


def run_accrue_orders(spark: SparkSession, folder: str) -> DataFrame:
    return RevenueInputs(spark, folder).accrued().select("order_id", "month", "network", "payer_revenue",
                                                          "patient_revenue")


def run_net_invoice_amounts(spark: SparkSession, folder: str) -> DataFrame:
    r = RevenueInputs(spark, folder)
    return net_invoice_amounts(r.invoices, r.payments, r.orders, r.claims)


def run_patient_flux_factor(spark: SparkSession, folder: str) -> DataFrame:
    return RevenueInputs(spark, folder).flux()


def run_apply_flux(spark: SparkSession, folder: str) -> DataFrame:
    return RevenueInputs(spark, folder).flux_applied().select(
        "order_id", "month", "patient_revenue", "factor", "flux_adjustment", "adjusted_patient_revenue")


def run_self_pay_accrual(spark: SparkSession, folder: str) -> DataFrame:
    return RevenueInputs(spark, folder).self_pay().drop("product")


def run_average_selling_price(spark: SparkSession, folder: str) -> DataFrame:
    r = RevenueInputs(spark, folder)
    return average_selling_price(r.flux_applied(), r.self_pay(), r.orders)


def run_charge_cap_adjustment(spark: SparkSession, folder: str) -> DataFrame:
    r = RevenueInputs(spark, folder)
    return charge_cap_adjustment(r.flux_applied(), r.claims)


def run_revenue_sanity_checks(spark: SparkSession, folder: str) -> DataFrame:
    r = RevenueInputs(spark, folder)
    rec = recognition_date(r.orders, r.claims, r.contracts, r.remittances, r.invoices, r.payments)
    return revenue_sanity_checks(r.flux_applied(), rec)


def run_revenue_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return RevenueInputs(spark, folder).ledger()


def run_revenue_per_order(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_per_order(RevenueInputs(spark, folder).ledger())


def run_revenue_accrual_close(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_accrual_close(RevenueInputs(spark, folder).ledger())


# ---------------------------------------------------------------- other accrual methods


# Pooling levels of each network, most specific first (level number -> keys that must match).
CASH_PRICE_LEVELS: dict[str, dict[int, tuple[str, ...]]] = {
    "INN": {1: ("payer_id", "product"), 2: ("product",)},
    "OON": {1: ("payer_id", "plan_name", "plan_type"), 2: ("payer_id", "plan_type"), 3: ("payer_id",), 4: ()},
}


def cash_price_accrual(claims: DataFrame, networks: DataFrame, invoices: DataFrame, payments: DataFrame,
                       fallback_statuses: Sequence[str] = ZERO_REVENUE_STATUSES, back: tuple[int, int] = (1, 6),
                       min_count: int = 4, cap: float = 349.0, default: float = 0.0) -> DataFrame:
    """Mean patient payment on claims that fell back to a cash price, by the network of the claim.

    A claim falls back when its status is in ``fallback_statuses``.  For each
    service month M the network's fallback claims of months M-6..M-1 are pooled
    at its levels; the most specific level with at least ``min_count`` claims
    gives the mean patient cash per claim.  Out of network the price defaults
    to ``default`` and is capped at ``cap``; in network it is the plain mean,
    null without enough claims.  ``networks`` is the network_status output.
    All levels of both networks are pooled in one expanded grouping.
    """
    lo, hi = back
    fb = (claims.filter(F.col("status").isin(*fallback_statuses)).withColumn("month", F.trunc("service_date", "month"))
          .join(networks.select(F.col("claim_id").alias("id"), "product", "network"), "id"))
    cash = (posted_payments(payments).filter(F.col("method") != "comp")
            .join(invoices.filter(F.col("type") == "Customer").select(F.col("id").alias("invoice_id"), "order_id"),
                  "invoice_id").groupBy("order_id").agg(F.sum("paid").alias("cash")))
    per_claim = fb.join(cash, "order_id", "left").withColumn("cash", F.coalesce(F.col("cash"), F.lit(0)))
    keys = ("payer_id", "plan_name", "plan_type", "product")

    def expand(df, keep, drop_unusable):
        structs = []
        for network, levels in CASH_PRICE_LEVELS.items():
            for lvl, ks in levels.items():
                usable = F.col("network") == network
                for k in ks:
                    usable = usable & F.col(k).isNotNull()
                structs.append(F.struct(F.when(usable, F.lit(lvl)).alias("level"),
                                        *[(F.col(k) if k in ks else F.lit(None).cast(df.schema[k].dataType)).alias(f"_k_{k}")
                                          for k in keys]))
        out = df.select(*keep, F.explode(F.array(*structs)).alias("_l"))
        if drop_unusable:
            out = out.filter(F.col("_l.level").isNotNull())
        return out.select(*keep, "_l.*")

    ahead = per_claim.select("*", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("_ahead")).withColumn(
        "target", F.add_months("month", F.col("_ahead")))
    pooled = (expand(ahead, ["network", "target", "cash"], True)
              .groupBy("network", "level", "target", *[f"_k_{k}" for k in keys])
              .agg(F.count("*").alias("claims"), F.sum("cash").alias("cash")))
    targets = expand(fb.select("id", "month", "network", *keys), ["id", "month", "network", *keys], False)
    p = pooled.select(*[F.col(c).alias(f"p_{c}") for c in pooled.columns])
    cond = (F.col("network") == F.col("p_network")) & (F.col("level") == F.col("p_level")) & (F.col("month") == F.col("p_target"))
    for k in keys:
        cond = cond & F.col(f"_k_{k}").eqNullSafe(F.col(f"p__k_{k}"))
    j = targets.join(p, cond, "left")
    pick = F.min_by(F.struct(F.col("level"), ratio(F.col("p_cash"), F.col("p_claims")).alias("mean")),
                    F.when(F.col("p_claims") >= min_count, F.col("level")))
    out = j.groupBy("id", "month", "network", *keys).agg(pick.alias("_p"))
    mean = F.col("_p.mean")
    price = F.when(F.col("network") == "OON", F.least(F.coalesce(mean, F.lit(default)), F.lit(cap))).otherwise(mean)
    return out.select(F.col("id").alias("claim_id"), "month", "network", *keys, F.col("_p.level").alias("level"),
                      mean.alias("mean_cash"), F.round(price, 2).cast(MONEY).alias("accrual"))


def clinic_accrual_windows(invoices: DataFrame) -> DataFrame:
    """Where no agreed windows are kept, a clinic accrues from the month of its first clinic invoice on."""
    return (invoices.filter(F.col("type") == "Physician").groupBy("clinic_id")
            .agg(F.trunc(F.to_date(F.min("issued_at")), "month").alias("start_date")).withColumn("end_date", F.lit(None).cast("date")))


def consignment_revenue(orders: DataFrame, invoices: DataFrame, accrual_windows: DataFrame,
                        delinquent_windows: DataFrame | None = None) -> DataFrame:
    """Clinic-billed invoice items completed inside the clinic's accrual window and outside delinquency.

    Windows are (clinic_id, start_date, end_date) half-open, null end open.
    """
    items = (invoices.filter(F.col("type") == "Physician")
             .join(orders.filter(F.col("status") == "completed")
                   .select(F.col("id").alias("order_id"), F.to_date("completed_on").alias("completed_date"), "product"),
                   "order_id")
             .select(F.col("id").alias("invoice_id"), "order_id", "clinic_id", "product", "completed_date", "amount"))
    kept = within_intervals(items, accrual_windows, ["clinic_id"], "completed_date")
    if delinquent_windows is not None:
        kept = within_intervals(kept, delinquent_windows, ["clinic_id"], "completed_date", inside=False)
    return kept.select("invoice_id", "order_id", "clinic_id", "product", "completed_date",
                       F.trunc("completed_date", "month").alias("month"), F.col("amount").alias("revenue"))


# Overlapping rollup groups of booked revenue types, and the bill type whose orders they average over.
BOOKED_GROUPS: dict[str, tuple[tuple[str, ...], str | None]] = {
    "payer": (("payer_accrual", "charge_cap"), "insurance"),
    "customer": (("patient_accrual", "patient_flux", "self_pay"), None),
    "clinic": (("consignment",), "clinic"),
    "true_up": (("patient_flux", "charge_cap"), None),
    "recurring": (("payer_accrual", "patient_accrual"), "insurance"),
    "adjustment": (("charge_cap",), "insurance"),
}


def booked_revenue_rollup(ledger: DataFrame, orders: DataFrame, groups=BOOKED_GROUPS) -> DataFrame:
    """Booked revenue per product and month in overlapping groups, averaged per order of the group's bill type.

    One conditional aggregate computes every group (a type may feed several
    groups); order counts come from a second aggregate of the orders.
    """
    led = ledger.join(orders.select(F.col("id").alias("order_id"), "bill_type"), "order_id")
    sums = [zsum(F.when(F.col("revenue_type").isin(*types), F.col("amount"))).alias(g) for g, (types, _) in groups.items()]
    rev = led.groupBy("product", "month").agg(*sums)
    done = orders.filter(F.col("status") == "completed").withColumn("month", F.trunc(F.to_date("completed_on"), "month"))
    bill_types = sorted({bt for _, bt in groups.values() if bt})
    counts = done.groupBy("product", "month").agg(
        F.count("*").alias("orders_all"),
        *[F.count(F.when(F.col("bill_type") == bt, True)).alias(f"orders_{bt}") for bt in bill_types])
    j = rev.join(counts, ["product", "month"], "left")
    means = [ratio(F.col(g), F.col(f"orders_{bt}" if bt else "orders_all")).alias(f"{g}_per_order")
             for g, (_, bt) in groups.items()]
    return j.select("product", "month", *groups.keys(), *means)


def cash_basis_revenue(remittances: DataFrame, payments: DataFrame, invoices: DataFrame, orders: DataFrame,
                       networks: DataFrame) -> DataFrame:
    """The older cash method: revenue is cash when it arrives, per order, month and type.

    Orders whose largest-id claim is in network are accrued instead, so their
    cash doesn't count.  Types: 'insurer_cash' and 'patient_cash' of orders out
    of network, 'card' for the payments of self-pay patients, non-cash
    remittances (method NON) of either network, and 'program', a clinic's
    payment split to the cent over the orders of its invoice by their amounts.
    Canceled orders are dropped.  ``networks`` is the network_status output.
    """
    by_order = networks.groupBy("order_id").agg(F.max_by("network", "claim_id").alias("network"))
    live = (orders.filter(F.col("status") != "canceled").select(F.col("id").alias("order_id"), "bill_type")
            .join(by_order, "order_id", "left"))
    rem = (remittances.filter((F.col("line_type") == "claim") & F.col("duplicate_of").isNull())
           .join(networks.select("claim_id", "order_id"), "claim_id")
           .select("order_id", F.trunc("recorded_on", "month").alias("month"),
                   F.when(F.col("method") == "NON", "non_cash_remittance").otherwise("insurer_cash").alias("revenue_type"),
                   F.col("paid").alias("amount")))
    inv = invoices.select(F.col("id").alias("invoice_id"), "order_id", F.col("type").alias("invoice_type"),
                          F.col("amount").alias("invoice_amount"), "number")
    pay = posted_payments(payments).filter(F.col("method") != "comp").join(inv, "invoice_id")
    patient = (pay.filter(F.col("invoice_type") == "Customer")
               .select("order_id", F.trunc("paid_on", "month").alias("month"), F.lit("patient_cash").alias("revenue_type"),
                       F.col("paid").alias("amount")))
    program_pay = (pay.filter(F.col("invoice_type") == "Physician")
                   .groupBy("number", F.trunc("paid_on", "month").alias("month")).agg(F.sum("paid").cast(MONEY).alias("_paid")))
    lines = inv.filter(F.col("invoice_type") == "Physician").select("number", "order_id", "invoice_id", "invoice_amount")
    program = (split_to_the_cent(lines.join(program_pay, "number"), ["number", "month"], "_paid", "invoice_amount", "invoice_id", "amount")
               .select("order_id", "month", F.lit("program").alias("revenue_type"), "amount"))
    kind = F.when((F.col("revenue_type") == "patient_cash") & (F.col("bill_type") == "self_pay"), "card").otherwise(F.col("revenue_type"))
    counts = F.col("revenue_type").isin("card", "program", "non_cash_remittance") | (F.col("network") == "OON")
    return (rem.unionByName(patient).unionByName(program).join(live, "order_id").withColumn("revenue_type", kind).filter(counts)
            .groupBy("order_id", "month", "revenue_type").agg(F.sum("amount").cast(MONEY).alias("amount")))


def run_cash_price_accrual(spark: SparkSession, folder: str) -> DataFrame:
    r = RevenueInputs(spark, folder)
    return cash_price_accrual(r.claims, network_status(r.claims, r.orders, r.contracts), r.invoices, r.payments)


def run_booked_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    r = RevenueInputs(spark, folder)
    return booked_revenue_rollup(r.ledger(), r.orders)


def run_cash_basis_revenue(spark: SparkSession, folder: str) -> DataFrame:
    r = RevenueInputs(spark, folder)
    return cash_basis_revenue(r.remittances, r.payments, r.invoices, r.orders, network_status(r.claims, r.orders, r.contracts))


def revenue_year_over_year(ledger: DataFrame) -> DataFrame:
    """Monthly revenue per product beside the same month one year earlier, and the growth.

    The prior-year value comes from a range frame of exactly 12 months back
    on a month index (a missing month gives null, never a neighbour).
    """
    from meridian.operators.relational import value_periods_back
    monthly = (ledger.groupBy("product", "month").agg(F.sum("amount").cast(MONEY).alias("revenue"))
               .withColumn("_mi", month_index(F.col("month"))))
    # One row per product and month: the window runs over aggregated data.
    out = value_periods_back(monthly, ["product"], "_mi", "revenue", 12, "revenue_prior_year")
    return out.select("product", "month", "revenue", "revenue_prior_year",
                      ratio(F.col("revenue") - F.col("revenue_prior_year"), F.col("revenue_prior_year")).alias("growth"))


def run_revenue_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_year_over_year(RevenueInputs(spark, folder).ledger())


def accrual_true_up(flux_applied: DataFrame, caps: DataFrame, order_cash: DataFrame, last_month="2024-04-01") -> DataFrame:
    """Cash collected on the orders of closed months less the revenue accrued for them, per network and payer side."""
    j = (flux_applied.filter(F.col("month") <= as_date(last_month))
         .join(caps.select("order_id", "adjustment"), "order_id", "left").join(order_cash, "order_id", "left"))
    per = j.groupBy("month", "network").agg(
        F.count("*").alias("orders"), zsum(z(F.col("payer_revenue")) + z(F.col("adjustment"))).alias("payer_accrued"),
        zsum(F.col("insurer_cash")).alias("payer_cash"), zsum(F.col("adjusted_patient_revenue")).alias("patient_accrued"),
        zsum(F.col("patient_cash")).alias("patient_cash"))
    sides = F.array(*[F.struct(F.concat("network", F.lit(f" {side} True Up")).alias("revenue_type"), "orders",
                               F.col(f"{side.lower()}_accrued").alias("accrued"), F.col(f"{side.lower()}_cash").alias("cash"))
                      for side in ("Payer", "Patient")])
    return per.select("month", F.inline(sides)).withColumn("true_up", (F.col("cash") - F.col("accrued")).cast(MONEY))


def run_accrual_true_up(spark: SparkSession, folder: str) -> DataFrame:
    from meridian.plans.reconciliation import order_level_payments
    r = RevenueInputs(spark, folder)
    fa = r.flux_applied()
    return accrual_true_up(fa, charge_cap_adjustment(fa, r.claims),
                           order_level_payments(r.orders, r.claims, r.remittances, r.invoices, r.payments))

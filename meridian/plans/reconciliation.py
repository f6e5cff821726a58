"""Bank reconciliation: unify the statement, parse traces, match deposits to cash.

Each deposit is matched to remittance batches through ordered key tiers and
keeps every match of its best tier.  The tiers are evaluated in one join:
both sides are expanded into (tier, key) rows, joined once on equality, the
per-tier amount and date bands are applied, and the lowest tier per deposit
is kept.  Since only deposits are consumed, this equals the chain of
anti-joins written tier by tier.  Keys compare as exact text, so an empty key
(the last eight characters of a trace can all be zeros) matches an empty one;
the amount and date bands are part of the join condition, and adaptive
execution splits a key that many rows share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.dates import as_date
from meridian.functions.keys import last8_stripped, memo_trace, strip_zeros, variants
from meridian.functions.money import MONEY, zero, zsum
from meridian.operators.relational import band_join
from meridian.sources.tables import load

CUTOVER = "2023-08-29"
NON_REVENUE_CODES = ("275", "501")   # internal transfer, sweep
INTEREST_CODE = "354"
WIRE_CODE = "195"
SUMMARY_PREFIX = "LOCKBOX DEPOSIT SUMMARY"
TOLERANCE = 5.00

# Remittance tiers: (tier, batch key variant, adjustment counted in the amount test, max days apart).
EOB_TIERS = (
    (1, "stripped", True, 30),
    (2, "last8", True, 60),
    (3, "nospace", False, 30),
    (4, "after_dash", False, 30),
    (5, "first16", False, 30),
    (6, "first8", False, 30),
)


# ---------------------------------------------------------------- statement


def unify_deposits(deposits: DataFrame, cutover=CUTOVER) -> DataFrame:
    """The uploaded statement before the cut-over, the bank feed from it, and all lockbox items.

    Replayed copies count once.  ``counted_amount`` zeroes internal transfers,
    sweeps and lockbox summaries (they carry no revenue).
    """
    cut = as_date(cutover)
    src, day = F.col("source"), F.col("deposit_date")
    keep = (((src == "upload") & (day < cut)) | ((src == "bank_feed") & (day >= cut)) | (src == "lockbox"))
    rows = deposits.filter(keep).dropDuplicates(["key"])
    zeroed = F.col("bank_code").isin(*NON_REVENUE_CODES) | F.coalesce(
        F.col("memo").startswith(SUMMARY_PREFIX), F.lit(False))
    return rows.withColumn("counted_amount", F.when(zeroed, zero()).otherwise(F.col("amount")).cast(MONEY))


def with_trace(deposits: DataFrame) -> DataFrame:
    trace, rule = memo_trace(F.col("memo"), F.col("reference"))
    return deposits.withColumn("trace", trace).withColumn("rule", rule)


def extract_payment_reference(deposits: DataFrame) -> DataFrame:
    """The payer trace number of each bank line, by the first memo rule that applies."""
    return with_trace(deposits.dropDuplicates(["key"])).select("key", "trace", "rule")


def classify_deposits(unified: DataFrame) -> DataFrame:
    """Category (first match) and flow of each unified deposit; lockbox summaries dropped."""
    memo = F.col("memo")
    d = with_trace(unified).filter(~F.coalesce(memo.startswith(SUMMARY_PREFIX), F.lit(False)))
    category = (F.when((F.col("counted_amount") == 0) | (F.col("bank_code") == INTEREST_CODE), "non_revenue")
                .when(F.coalesce(memo.startswith("ch_"), F.lit(False)), "card")
                .when(F.col("bank_code") == WIRE_CODE, "wire")
                .when(F.col("source") == "lockbox", "lockbox")
                .when(F.col("trace").isNotNull(), "insurer")
                .otherwise("unidentified"))
    flow = F.when(F.col("direction") == "debit", "refund").otherwise("payment")
    return d.select("key", "deposit_date", "amount", "trace", category.alias("category"), flow.alias("flow"))


def register_summary(unified: DataFrame) -> DataFrame:
    """Lines, totals and distinct accounts per feed, transaction code, direction and business date."""
    return unified.groupBy("source", "bank_code", "direction", "deposit_date").agg(
        F.count("*").alias("lines"), F.sum("amount").cast(MONEY).alias("total"),
        F.sum("counted_amount").cast(MONEY).alias("counted"), F.countDistinct("account").alias("accounts"))


# ---------------------------------------------------------------- remittances


def reference_key_variants(remittances: DataFrame) -> DataFrame:
    """One row per batch with its trace number and the variants the tiers compare."""
    b = remittances.groupBy("batch_id").agg(F.first("trace_number", ignorenulls=True).alias("trace_number"))
    v = variants(F.col("trace_number"))
    return b.select("batch_id", "trace_number", *[c.alias(n) for n, c in v.items()])


def dedupe_remittances(remittances: DataFrame, known_duplicates: Sequence[int] = ()) -> DataFrame:
    """Drop flagged and listed duplicate batches; total claim lines and adjustments per batch."""
    r = remittances.filter(F.col("duplicate_of").isNull())
    if known_duplicates:
        r = r.filter(~F.col("batch_id").isin(*known_duplicates))
    claim_line = (F.col("line_type") == "claim") & F.col("claim_id").isNotNull()
    b = r.groupBy("batch_id").agg(
        F.first("payer_id", ignorenulls=True).alias("payer_id"),
        F.first("trace_number", ignorenulls=True).alias("trace_number"),
        F.first("paid_date", ignorenulls=True).alias("paid_date"),
        F.first("method", ignorenulls=True).alias("method"),
        F.sum(F.when(claim_line, F.col("paid"))).cast(MONEY).alias("paid_total"),
        zsum(F.when(F.col("line_type") == "adjustment", F.col("paid"))).alias("adjustment_total"),
        F.count(F.when(claim_line, True)).alias("claim_lines"))
    return b.filter(F.col("claim_lines") > 0)


def batches_with_keys(batches: DataFrame) -> DataFrame:
    v = variants(F.col("trace_number"))
    return batches.select("*", *[c.alias(n) for n, c in v.items()])


# ---------------------------------------------------------------- matching


def _explode_keys(df: DataFrame, keys: Sequence[tuple[int, Column]], keep: Sequence[str]) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(t).alias("tier"), k.alias("match_key")) for t, k in keys])
    return (df.select(*keep, F.explode(arr).alias("_k"))
            .select(*keep, F.col("_k.tier").alias("tier"), F.col("_k.match_key").alias("match_key"))
            .filter(F.col("match_key").isNotNull()))


def _best_tier(matches: DataFrame) -> DataFrame:
    """Keep every candidate of each deposit's lowest tier."""
    w = Window.partitionBy("key")
    return matches.withColumn("_best", F.min("tier").over(w)).filter(F.col("tier") == F.col("_best")).drop("_best")


def match_candidates(unified: DataFrame) -> DataFrame:
    """Deposits that can carry revenue: counted amount not zero."""
    return unified.filter(F.col("counted_amount") != 0)


def eob_waterfall_match(unified: DataFrame, batches: DataFrame, tiers=EOB_TIERS,
                        tolerance: float = TOLERANCE) -> DataFrame:
    """Deposits matched to remittance batches in six key tiers; all matches of the best tier."""
    dep = with_trace(match_candidates(unified)).filter(F.col("trace").isNotNull() & (F.col("trace") != ""))
    dep_keys = [(t, last8_stripped(F.col("trace")) if var == "last8" else F.col("trace")) for t, var, _, _ in tiers]
    d = _explode_keys(dep, dep_keys, ["key", "amount", "deposit_date"])
    bk = batches_with_keys(batches)
    b = _explode_keys(bk, [(t, F.col(var)) for t, var, _, _ in tiers],
                      ["batch_id", "paid_total", "adjustment_total", "paid_date"])
    j = d.join(b, ["tier", "match_key"])
    with_adj = F.col("tier").isin(*[t for t, _, adj, _ in tiers if adj])
    gap = F.abs(F.col("amount") + F.when(with_adj, F.col("adjustment_total")).otherwise(0) - F.col("paid_total"))
    max_days = F.lit(None).cast("int")
    for t, _, _, days in tiers:
        max_days = F.when(F.col("tier") == t, F.lit(days)).otherwise(max_days)
    ok = (gap < tolerance) & (F.abs(F.datediff("deposit_date", "paid_date")) < max_days)
    m = _best_tier(j.filter(ok))
    return m.select("key", "batch_id", "tier", F.col("amount").alias("deposit_amount"), "paid_total",
                    "adjustment_total")


def match_patient_payments(unified: DataFrame, eob: DataFrame, payments: DataFrame,
                           tolerance: float = TOLERANCE) -> DataFrame:
    """Deposits the remittance tiers left over, matched to summed check and EFT payments."""
    dep = with_trace(match_candidates(unified).join(eob.select("key"), "key", "left_anti"))
    pay = (payments.filter(F.col("voided_by").isNull() & F.col("method").isin("chck", "et")
                           & F.col("reference").isNotNull())
           .groupBy("reference").agg(F.sum("amount").alias("payment_total")))
    ref = F.col("reference")
    p = _explode_keys(pay, [(1, F.when(F.instr(ref, "-") > 0, ref)), (2, ref), (3, F.substring(ref, -8, 8))],
                      ["reference", "payment_total"])
    d = _explode_keys(dep.withColumnRenamed("reference", "deposit_reference"),
                      [(1, F.col("deposit_reference")), (2, F.col("trace")), (3, F.col("trace"))],
                      ["key", "amount"])
    j = d.join(p, ["tier", "match_key"])
    close = F.abs(F.col("amount") - F.col("payment_total")) < tolerance
    ok = ((F.col("tier") == 1) | ((F.col("tier") == 2) & ((F.length("reference") >= 8) | close))
          | ((F.col("tier") == 3) & close))
    m = _best_tier(j.filter(ok))
    return m.select("key", "reference", "tier", F.col("amount").alias("deposit_amount"),
                    F.col("payment_total").cast(MONEY).alias("payment_total"))


def match_wires(unified: DataFrame, eob: DataFrame, patient: DataFrame, payments: DataFrame) -> DataFrame:
    """Wire deposits whose zero-stripped bank reference is a wire payment's id."""
    dep = (match_candidates(unified).filter(F.col("bank_code") == WIRE_CODE)
           .join(eob.select("key"), "key", "left_anti").join(patient.select("key"), "key", "left_anti")
           .withColumn("payment_ref", strip_zeros(F.col("bank_ref"))))
    pay = (payments.filter((F.col("method") == "transfer") & F.col("voided_by").isNull())
           .select(F.col("id").alias("payment_id"), F.col("id").cast("string").alias("payment_ref"),
                   F.col("amount").alias("payment_amount")))
    return dep.join(pay, "payment_ref").select("key", "payment_id", F.col("amount").alias("deposit_amount"),
                                               "payment_amount")


def _unmatched_pairs(unified: DataFrame, eob: DataFrame, batches: DataFrame):
    dep = (match_candidates(unified).filter(F.col("direction") == "credit")
           .join(eob.select("key"), "key", "left_anti")
           .select("key", "deposit_date", F.col("counted_amount").alias("amount")))
    bat = (batches.filter(F.col("method") != "NON").join(eob.select("batch_id").distinct(), "batch_id", "left_anti")
           .select("batch_id", "paid_date",
                   (F.col("paid_total") - F.col("adjustment_total")).cast(MONEY).alias("amount")))
    return dep, bat


def match_by_amount(unified: DataFrame, eob: DataFrame, batches: DataFrame, max_days: int = 5) -> DataFrame:
    """With no usable reference: batch net amount equals the deposit, paid 0 to ``max_days`` days before."""
    dep, bat = _unmatched_pairs(unified, eob, batches)
    return (band_join(dep, bat, ["amount"], "deposit_date", "paid_date", 0, max_days)
            .select("key", "batch_id", "amount", F.datediff("deposit_date", "paid_date").alias("day_gap")))


def match_by_occurrence(unified: DataFrame, eob: DataFrame, batches: DataFrame, max_days: int = 30) -> DataFrame:
    """Pair the n-th deposit of an amount with the n-th batch of that amount, in date order."""
    from meridian.session import shared_dir
    shared_dir(unified.sparkSession)
    from meridian.operators.relational import occurrence_number
    dep, bat = _unmatched_pairs(unified, eob, batches)
    # Numbering is distributed: one amount holding many rows is spread over tasks, not sorted in one.
    dn = occurrence_number(dep, ["amount"], ["deposit_date", "key"])
    bn = occurrence_number(bat, ["amount"], ["paid_date", "batch_id"])
    j = dn.join(bn, ["amount", "occurrence"])
    gap = F.datediff("deposit_date", "paid_date")
    return (j.filter((gap >= 0) & (gap <= max_days))
            .select("key", "batch_id", "amount", F.col("occurrence").cast("int").alias("occurrence")))


def match_via_crosswalk(unified: DataFrame, eob: DataFrame, batches: DataFrame, crosswalk: DataFrame,
                        max_days: int = 30) -> DataFrame:
    """Lockbox deposits matched to check batches through a check-number-to-deposit-date translator.

    ``crosswalk`` has (check_number, xw_date); a batch is found by its
    zero-stripped trace number.  The deposit date must equal the translated
    date and lie less than ``max_days`` days before or after the batch's paid date.
    Deposits and batches count once; a day gives as many pairs as it has
    deposits times batches, so these are neither sorted nor sent on.
    """
    dep = (match_candidates(unified).filter(F.col("source") == "lockbox")
           .join(eob.select("key"), "key", "left_anti").select("key", "deposit_date", "amount").dropDuplicates(["key"]))
    bat = batches_with_keys(batches.filter(F.col("method") == "CHK")).select("batch_id", "paid_date", "paid_total",
                                            F.col("stripped").alias("check_number"))
    xw = (crosswalk.select("check_number", "xw_date").join(bat, "check_number")
          .filter(F.abs(F.datediff("xw_date", "paid_date")) < max_days).dropDuplicates(["batch_id", "xw_date"]))
    return (dep.join(xw, dep["deposit_date"] == xw["xw_date"])
            .select("key", "batch_id", F.col("amount").alias("deposit_amount"), "paid_total"))


def _match_rows(eob: DataFrame, patient: DataFrame, wires: DataFrame, crosswalk: DataFrame | None) -> DataFrame:
    """All match rows as (key, source, tier, posted, adjustment), one row per matched item."""
    rows = [
        eob.select("key", F.lit("remittance").alias("source"), "tier", F.col("batch_id").cast("string").alias("item"),
                   F.col("paid_total").alias("posted"), F.col("adjustment_total").alias("adjustment")),
        patient.select("key", F.lit("payment").alias("source"), "tier", F.col("reference").alias("item"),
                       F.col("payment_total").alias("posted"), zero().alias("adjustment")),
        wires.select("key", F.lit("wire").alias("source"), F.lit(None).cast("int").alias("tier"),
                     F.col("payment_id").cast("string").alias("item"), F.col("payment_amount").alias("posted"),
                     zero().alias("adjustment")),
    ]
    if crosswalk is not None:
        rows.append(crosswalk.select("key", F.lit("crosswalk").alias("source"), F.lit(None).cast("int").alias("tier"),
                                     F.col("batch_id").cast("string").alias("item"),
                                     F.col("paid_total").alias("posted"), zero().alias("adjustment")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.dropDuplicates(["key", "source", "item"])


MATCH_ORDER = ("remittance", "crosswalk", "payment", "wire")


def _status(variance: Column, matched: Column, tolerance: float) -> Column:
    return (F.when(~matched, "unmatched").when(F.abs(variance) < tolerance, "matched")
            .otherwise("matched_with_variance"))


def reconcile(unified: DataFrame, eob: DataFrame, patient: DataFrame, wires: DataFrame,
              crosswalk: DataFrame | None = None, tolerance: float = TOLERANCE) -> DataFrame:
    """Per credit deposit: first matcher holding it, best tier, posted, adjustment, variance, status.

    Match rows are aggregated to the deposit before the join, so a deposit's
    variance is counted once however many items matched it.
    """
    rows = _match_rows(eob, patient, wires, crosswalk)
    order = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(MATCH_ORDER))):
        order = F.when(F.col("source") == name, F.lit(i)).otherwise(order)
    per = rows.groupBy("key").agg(
        F.sum("posted").alias("posted"), F.sum("adjustment").alias("adjustment"),
        F.min(order).alias("_first"), F.min(F.when(F.col("source") == "remittance", F.col("tier"))).alias("best_tier"))
    names = F.element_at(F.array(*[F.lit(n) for n in MATCH_ORDER]), F.col("_first") + 1)
    dep = match_candidates(unified).filter(F.col("direction") == "credit")
    j = dep.join(per, "key", "left")
    matched = F.col("_first").isNotNull()
    posted = F.coalesce(F.col("posted"), F.lit(0)).cast(MONEY)
    adjustment = F.coalesce(F.col("adjustment"), F.lit(0)).cast(MONEY)
    variance = F.when(matched, F.col("counted_amount") - posted + adjustment).cast(MONEY)
    return j.select("key", "deposit_date", "counted_amount", "memo", "bank_code", "source", "reference",
                    "direction", F.when(matched, names).alias("matched_by"), F.col("best_tier").cast("int"),
                    posted.alias("posted"), adjustment.alias("adjustment"), variance.alias("variance"),
                    _status(variance, matched, tolerance).alias("status"))


def deposit_match_variance(unified: DataFrame, eob: DataFrame, patient: DataFrame, wires: DataFrame,
                           tolerance: float = TOLERANCE) -> DataFrame:
    r = reconcile(unified, eob, patient, wires, None, tolerance)
    return r.select("key", "deposit_date", "counted_amount", "posted", "adjustment", "variance", "status")


def bank_reconciliation(unified: DataFrame, eob: DataFrame, patient: DataFrame, wires: DataFrame,
                        crosswalk: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """The daily reconciliation report: every credit deposit once, with category and status."""
    r = reconcile(unified, eob, patient, wires, crosswalk, tolerance)
    cat = classify_deposits(unified).select("key", "category")
    return (r.join(cat, "key", "left")
            .select("key", "deposit_date", "counted_amount", "category", "matched_by", "best_tier",
                    "posted", "adjustment", "variance", "status"))


def deposits_per_business_day(report: DataFrame) -> DataFrame:
    """Monthly deposits, matched deposits, variance and deposits per weekday with deposits."""
    weekday = F.dayofweek("deposit_date").between(2, 6)
    m = report.groupBy(F.trunc("deposit_date", "month").alias("month")).agg(
        zsum(F.col("counted_amount")).alias("deposits"),
        zsum(F.when(F.col("status") != "unmatched", F.col("counted_amount"))).alias("matched_deposits"),
        zsum(F.col("variance")).alias("variance"),
        F.count("*").alias("deposit_count"),
        F.countDistinct(F.when(weekday, F.col("deposit_date"))).alias("business_days"))
    exact = F.when(F.col("business_days") != 0, F.col("deposits") / F.col("business_days"))
    return m.withColumn("per_business_day", F.round(exact, 2).cast("double"))


# ---------------------------------------------------------------- order cash


def order_level_payments(orders: DataFrame, claims: DataFrame, remittances: DataFrame,
                         invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Patient, insurer and clinic cash and comps per lab order (0 when none)."""
    pay = (payments.filter(F.col("voided_by").isNull() & F.col("invoice_id").isNotNull())
           .join(invoices.select(F.col("id").alias("invoice_id"), "order_id", F.col("type").alias("invoice_type")),
                 "invoice_id"))
    cash = F.col("method") != "comp"
    per_pay = pay.groupBy("order_id").agg(
        F.sum(F.when(cash & (F.col("invoice_type") == "Customer"), F.col("amount"))).alias("patient_cash"),
        F.sum(F.when(cash & (F.col("invoice_type") == "Physician"), F.col("amount"))).alias("clinic_cash"),
        F.sum(F.when(~cash, F.col("amount"))).alias("comp_amount"))
    remit = (remittances.filter((F.col("line_type") == "claim") & F.col("duplicate_of").isNull())
             .join(claims.select(F.col("id").alias("claim_id"), "order_id"), "claim_id")
             .groupBy("order_id").agg(F.sum("paid").alias("insurer_cash")))
    o = orders.select(F.col("id").alias("order_id"))
    j = o.join(per_pay, "order_id", "left").join(remit, "order_id", "left")
    return j.select("order_id", *[F.coalesce(F.col(c), F.lit(0)).cast(MONEY).alias(c)
                                  for c in ("patient_cash", "insurer_cash", "clinic_cash", "comp_amount")])


# ---------------------------------------------------------------- history splice


def splice_history(frozen: DataFrame, live: DataFrame, batches: DataFrame, unified: DataFrame,
                   freeze_date) -> DataFrame:
    """Frozen matches before ``freeze_date``, live matches from it; batch attributes refreshed."""
    cut = as_date(freeze_date)
    dates = unified.select("key", "deposit_date")
    f = frozen.join(dates, "key").filter(F.col("deposit_date") < cut).withColumn("origin", F.lit("frozen"))
    lv = live.join(dates, "key").filter(F.col("deposit_date") >= cut).withColumn("origin", F.lit("live"))
    cur = batches.select("batch_id", "payer_id", "paid_date")
    return (f.unionByName(lv).join(cur, "batch_id", "left")
            .select("key", "batch_id", "tier", "deposit_date", "payer_id", "paid_date", "paid_total", "origin"))


# ---------------------------------------------------------------- jobs


class ReconInputs:
    """The reconciliation inputs of one folder.

    The remittance and patient-payment matches feed every later matcher and
    the report, so each is computed once and checkpointed into the session's
    checkpoint folder (lineage cut; a lost executor does not replay it).
    """

    def __init__(self, spark: SparkSession, folder: str):
        from meridian.session import shared_dir
        shared_dir(spark)
        self.deposits = load(spark, folder, "bank_deposits")
        self.remittances = load(spark, folder, "remittances")
        self.payments = load(spark, folder, "payments")
        self.unified = unify_deposits(self.deposits)
        self.batches = dedupe_remittances(self.remittances)
        self._memo: dict[str, DataFrame] = {}

    def eob(self) -> DataFrame:
        if "eob" not in self._memo:
            self._memo["eob"] = eob_waterfall_match(self.unified, self.batches).checkpoint(eager=True)
        return self._memo["eob"]

    def patient(self, eob: DataFrame) -> DataFrame:
        if "patient" not in self._memo:
            self._memo["patient"] = match_patient_payments(self.unified, eob, self.payments).checkpoint(eager=True)
        return self._memo["patient"]

    def wires(self, eob: DataFrame, patient: DataFrame) -> DataFrame:
        return match_wires(self.unified, eob, patient, self.payments)


def run_unify_deposits(spark: SparkSession, folder: str) -> DataFrame:
    """Write the unified deposit table (sorted by date for date-range reads) and return it."""
    from meridian.session import run_dir
    from meridian.sources.writers import write_and_read
    return write_and_read(unify_deposits(load(spark, folder, "bank_deposits")),
                          f"{run_dir(spark, 'unify_deposits')}/unified_deposits", sort_by=["deposit_date", "key"])


def run_extract_payment_reference(spark: SparkSession, folder: str) -> DataFrame:
    return extract_payment_reference(load(spark, folder, "bank_deposits"))


def run_classify_deposits(spark: SparkSession, folder: str) -> DataFrame:
    return classify_deposits(unify_deposits(load(spark, folder, "bank_deposits")))


def run_register_summary(spark: SparkSession, folder: str) -> DataFrame:
    return register_summary(unify_deposits(load(spark, folder, "bank_deposits")))


def run_reference_key_variants(spark: SparkSession, folder: str) -> DataFrame:
    return reference_key_variants(load(spark, folder, "remittances"))


def run_dedupe_remittances(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_remittances(load(spark, folder, "remittances"))


def run_eob_waterfall_match(spark: SparkSession, folder: str) -> DataFrame:
    return ReconInputs(spark, folder).eob()


def run_match_patient_payments(spark: SparkSession, folder: str) -> DataFrame:
    r = ReconInputs(spark, folder)
    return r.patient(r.eob())


def run_match_wires(spark: SparkSession, folder: str) -> DataFrame:
    r = ReconInputs(spark, folder)
    eob = r.eob()
    return r.wires(eob, r.patient(eob))


def run_match_by_amount(spark: SparkSession, folder: str) -> DataFrame:
    r = ReconInputs(spark, folder)
    return match_by_amount(r.unified, r.eob(), r.batches)


def run_match_by_occurrence(spark: SparkSession, folder: str) -> DataFrame:
    r = ReconInputs(spark, folder)
    return match_by_occurrence(r.unified, r.eob(), r.batches)


def run_deposit_match_variance(spark: SparkSession, folder: str) -> DataFrame:
    r = ReconInputs(spark, folder)
    eob = r.eob()
    patient = r.patient(eob)
    return deposit_match_variance(r.unified, eob, patient, r.wires(eob, patient))


def run_deposits_per_business_day(spark: SparkSession, folder: str) -> DataFrame:
    return deposits_per_business_day(run_deposit_match_variance(spark, folder))


def run_order_level_payments(spark: SparkSession, folder: str) -> DataFrame:
    return order_level_payments(load(spark, folder, "test_orders"), load(spark, folder, "claims"),
                                load(spark, folder, "remittances"), load(spark, folder, "invoices"),
                                load(spark, folder, "payments"))


# ---------------------------------------------------------------- manual matches and expansion


def apply_manual_matches(unified: DataFrame, matched_keys: DataFrame, overrides: DataFrame,
                         batches: DataFrame) -> DataFrame:
    """Hand-supplied (deposit key, batch id, adjustment) pairs for deposits still unmatched.

    Pairs naming a deposit that an automatic matcher already holds are
    ignored; each applied pair carries the batch's paid total.
    """
    open_deps = match_candidates(unified).join(matched_keys.select("key").distinct(), "key", "left_anti")
    o = overrides.select("key", "batch_id", F.coalesce(F.col("adjustment"), zero()).alias("adjustment"))
    j = o.join(open_deps.select("key", "deposit_date", F.col("amount").alias("deposit_amount")), "key").join(
        batches.select("batch_id", "paid_total"), "batch_id", "left")
    return j.select("key", "batch_id", "deposit_date", "deposit_amount", "paid_total", "adjustment",
                    (F.col("deposit_amount") - F.coalesce(F.col("paid_total"), zero()) + F.col("adjustment"))
                    .cast(MONEY).alias("variance"))


def matched_transactions(eob: DataFrame, patient: DataFrame, wires: DataFrame, remittances: DataFrame,
                         claims: DataFrame, payments: DataFrame, invoices: DataFrame, crosswalk: DataFrame | None = None,
                         manual: DataFrame | None = None, cards: DataFrame | None = None) -> DataFrame:
    """All match sources expanded to order and invoice lines with payer, patient and clinic amounts.

    Remittance, crosswalk and manual matches name a batch and expand to its
    claim lines (insurer cash per order).  Payment, wire and card matches
    expand to the posted payments and their invoices, by whose type the cash is
    the patient's, the clinic's or the payer's; without an invoice it counts as
    the patient's.  A card charge brings what the
    gateway settled, already split over its payments to the cent; its key names
    the payout.  Comps were never deposited and have no key.
    """
    lines = (remittances.filter((F.col("line_type") == "claim") & F.col("claim_id").isNotNull()
                                & F.col("duplicate_of").isNull())
             .join(claims.select(F.col("id").alias("claim_id"), "order_id"), "claim_id")
             .groupBy("batch_id", "order_id").agg(F.sum("paid").alias("payer_amount")))
    batches = eob.select("key", "batch_id", F.lit("remittance").alias("source"))
    for matches, source in ((crosswalk, "crosswalk"), (manual, "manual")):
        if matches is not None:
            batches = batches.unionByName(matches.select("key", "batch_id", F.lit(source).alias("source")))
    remit = (batches.join(lines, "batch_id").groupBy("key", "source", "order_id").agg(F.sum("payer_amount").alias("payer_amount"))
             .select("key", "source", "order_id", F.lit(None).cast("long").alias("invoice_id"),
                     "payer_amount", zero().alias("patient_amount"), zero().alias("clinic_amount")))
    inv = invoices.select(F.col("id").alias("invoice_id"), "order_id", F.col("type").alias("invoice_type"))
    posted = payments.filter(F.col("voided_by").isNull()).join(inv, "invoice_id", "left")
    by_ref = patient.select("key", "reference").join(posted.filter(F.col("method").isin("chck", "et")), "reference")
    by_id = wires.select("key", F.col("payment_id").alias("id")).join(posted, "id")

    def expand(df, source):
        amt = F.col("amount")
        return df.select("key", F.lit(source).alias("source"), "order_id", "invoice_id",
                         F.when(F.col("invoice_type") == "Insurer", amt).otherwise(zero()).alias("payer_amount"),
                         F.when(F.coalesce("invoice_type", F.lit("Customer")) == "Customer", amt).otherwise(zero()).alias("patient_amount"),
                         F.when(F.col("invoice_type") == "Physician", amt).otherwise(zero()).alias("clinic_amount"))

    out = (remit.unionByName(expand(by_ref, "payment")).unionByName(expand(by_id, "wire"))
           .unionByName(expand(posted.filter(F.col("method") == "comp").withColumn("key", F.lit(None).cast("string")), "comp")))
    if cards is not None:
        settled = cards.select(F.concat(F.lit("payout-"), F.col("transfer_id").cast("string")).alias("key"), "invoice_id", F.col("settled").alias("amount"))
        out = out.unionByName(expand(settled.join(inv, "invoice_id", "left"), "card"))
    return out.select("key", "source", "order_id", "invoice_id", *[F.col(c).cast(MONEY).alias(c) for c in
                                                                   ("payer_amount", "patient_amount", "clinic_amount")])


def unified_payment_file(remittances: DataFrame, payments: DataFrame, invoices: DataFrame,
                         claims: DataFrame) -> DataFrame:
    """One payment ledger: remittance claim lines, insurer payments no remittance explains, patient,
    clinic and comp payments, and payments that were posted to no known invoice.

    An insurer payment is explained when its reference equals any key
    variant of a remittance batch's trace number; the variants are exploded
    once and anti-joined, not tested one variant at a time.
    """
    rem = (remittances.filter((F.col("line_type") == "claim") & F.col("duplicate_of").isNull())
           .join(claims.select(F.col("id").alias("claim_id"), "order_id"), "claim_id", "left")
           .select(F.lit("remittance").alias("source"), F.col("id").alias("source_id"), "order_id",
                   F.lit(None).cast("long").alias("invoice_id"), F.col("trace_number").alias("reference"),
                   F.col("method"), F.col("paid").alias("amount"), F.col("recorded_on").alias("posted_on")))
    keys = reference_key_variants(remittances)
    variant_cols = [c for c in keys.columns if c not in ("batch_id",)]
    explained = keys.select(F.explode(F.array(*[F.col(c) for c in variant_cols])).alias("reference")).filter(
        F.col("reference").isNotNull() & (F.col("reference") != "")).distinct()
    inv = invoices.select(F.col("id").alias("invoice_id"), "order_id", F.col("type").alias("invoice_type"))
    posted = payments.filter(F.col("voided_by").isNull()).join(inv, "invoice_id", "left")
    insurer = posted.filter(F.col("invoice_type") == "Insurer").join(explained, "reference", "left_anti")
    others = posted.filter(~F.col("invoice_type").eqNullSafe("Insurer"))

    def as_rows(df, source):
        return df.select(source.alias("source"), F.col("id").alias("source_id"), "order_id", "invoice_id", "reference",
                         "method", "amount", F.to_date("paid_at").alias("posted_on"))

    kind = F.when(F.col("method") == "comp", "comp").when(F.col("invoice_type") == "Customer", "patient").when(
        F.col("invoice_type") == "Physician", "clinic").otherwise("unposted")
    return (rem.unionByName(as_rows(insurer, F.lit("insurer_payment"))).unionByName(as_rows(others, kind))
            .withColumn("amount", F.col("amount").cast(MONEY)))


def run_unified_payment_file(spark: SparkSession, folder: str) -> DataFrame:
    return unified_payment_file(load(spark, folder, "remittances"), load(spark, folder, "payments"),
                                load(spark, folder, "invoices"), load(spark, folder, "claims"))

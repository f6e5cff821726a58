"""Change detection, frozen period snapshots and incremental partition refresh."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.money import MONEY


def table_fingerprint(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows, money total and largest first-column value (as text) of each input, in one result.

    ``tables``: name -> (DataFrame, money column).  Each input is one
    partial aggregate; the results are stacked.
    """
    parts = []
    for name, (df, money_col) in tables.items():
        first = df.columns[0]
        parts.append(df.agg(F.count("*").alias("rows"), F.sum(money_col).cast(MONEY).alias("total"),
                            F.max(F.col(first).cast("string")).alias("max_key"))
                     .select(F.lit(name).alias("table_name"), "rows", "total", "max_key"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def store_fingerprint(fingerprint: DataFrame, path: str, run_time: dt.datetime | None = None) -> bool:
    """Append the fingerprint with its run time; True when it differs from the last stored one.

    The fingerprint holds one row per input table, so comparing it collects
    a handful of rows.
    """
    spark = fingerprint.sparkSession
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    current = sorted(tuple(r) for r in fingerprint.collect())
    previous = None
    try:
        stored = spark.read.parquet(path)
        last = stored.agg(F.max("run_time")).first()[0]
        previous = sorted(tuple(r) for r in stored.filter(F.col("run_time") == F.lit(last))
                          .select(*fingerprint.columns).collect())
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    changed = previous != current
    if changed:
        rows = spark.createDataFrame(current, fingerprint.schema).withColumn(
            "run_time", F.lit(run_time).cast("timestamp_ntz"))
        rows.write.mode("append").parquet(path)
    return changed


def freeze_snapshot(tables: Mapping[str, DataFrame], root: str, label: str) -> DataFrame:
    """Copy each table whole to ``root/<table>/snapshot=<label>``; report rows copied.

    Freezing again under a label replaces what it stands for, also when a
    table has become empty: each copy is a new version, and the newest counts.
    """
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for name, df in tables.items():
        write_version(df, f"{root}/{name}/snapshot={label}")
        counts.append(read_snapshot(spark, root, name, label).agg(F.count("*").alias("rows"))
                      .select(F.lit(label).alias("snapshot"), F.lit(name).alias("table_name"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def read_snapshot(spark: SparkSession, root: str, table: str, label: str) -> DataFrame:
    """A frozen table by label."""
    newest = newest_version(spark, f"{root}/{table}/snapshot={label}")
    if newest is None:
        raise ValueError(f"{table} was never frozen under {label}")
    return spark.read.parquet(newest[1])


def refresh_partitions(fresh: DataFrame, path: str, partition_col: str, from_value) -> None:
    """Replace the stored partitions from ``from_value`` on with ``fresh`` rows; keep earlier ones.

    Uses dynamic partition overwrite: only partitions present in the new data
    are rewritten, so an interrupted refresh can simply be rerun.
    """
    rows = fresh.filter(F.col(partition_col) >= F.lit(from_value))
    n = int(fresh.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (rows.repartitionByRange(n, partition_col).sortWithinPartitions(partition_col)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def merge_ledger(ledger: DataFrame, source: DataFrame, invoices: DataFrame | None = None) -> DataFrame:
    """Upsert source payments into a stored ledger.

    One row per id present in either; source values win; ids voided in the
    source are deleted; a ledger row with a blank reference takes the
    source's; ``invoice_type`` is refreshed from the invoices.  A full outer
    join on the id is the only shuffle.
    """
    cols = ["invoice_id", "reference", "method", "amount", "paid_at"]
    led = ledger.select("id", *[F.col(c).alias(f"l_{c}") for c in cols])
    src = source.select("id", "voided_by", *[F.col(c).alias(f"s_{c}") for c in cols])
    j = led.join(src, "id", "full")
    in_source = F.col("s_method").isNotNull() | F.col("s_amount").isNotNull() | F.col("s_paid_at").isNotNull()
    out = j.filter(F.col("voided_by").isNull()).select(
        "id", *[(F.coalesce(F.col("l_reference"), F.col("s_reference")) if c == "reference"
                 else F.when(in_source, F.col(f"s_{c}")).otherwise(F.col(f"l_{c}"))).alias(c) for c in cols])
    if invoices is not None:
        out = out.join(invoices.select(F.col("id").alias("invoice_id"), F.col("type").alias("invoice_type")),
                       "invoice_id", "left")
    else:
        out = out.withColumn("invoice_type", F.lit(None).cast("string"))
    return out.select("id", "invoice_id", "invoice_type", "reference", "method", "amount", "paid_at")


def merge_counts(ledger: DataFrame, source: DataFrame) -> DataFrame:
    """Inserted, deleted and patched counts of a merge (one small aggregate)."""
    led = ledger.select("id", F.col("reference").alias("l_ref"), F.lit(True).alias("_in_ledger"))
    src = source.select("id", "voided_by", F.col("reference").alias("s_ref"), F.lit(True).alias("_in_source"))
    j = led.join(src, "id", "full")
    return j.agg(
        F.count(F.when(F.col("_in_ledger").isNull() & F.col("voided_by").isNull(), True)).alias("inserted"),
        F.count(F.when(F.col("_in_ledger") & F.col("voided_by").isNotNull(), True)).alias("deleted"),
        F.count(F.when(F.col("_in_ledger") & F.col("voided_by").isNull() & F.col("l_ref").isNull()
                       & F.col("s_ref").isNotNull(), True)).alias("patched"))


def merge_into_stored_ledger(path: str, source: DataFrame, invoices: DataFrame, range_size: int = 100_000) -> DataFrame:
    """Merge source payments into the ledger stored under ``path``; returns inserted, deleted and patched counts.

    The ledger lies in ranges of ids.  Only the ranges that the source names
    are read, and only those whose rows change are written, so a small merge
    leaves the other files as they are and a second run of it writes nothing.
    """
    from meridian.sources.part_store import read_parts, refresh_changed
    part = F.floor(F.col("id") / range_size)
    touched = sorted(r[0] for r in source.select(part).distinct().collect())
    ledger = read_parts(source.sparkSession, path, only=touched).drop("part")
    counts = merge_counts(ledger, source).checkpoint()
    refresh_changed(merge_ledger(ledger, source, invoices), part, path, spread_by=["id"], within=touched)
    return counts


def _versions(spark: SparkSession, root: str) -> dict[int, bool]:
    """Numbers of the versions under ``root``, and whether each was written to its end."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return {}
    found = [x.getPath() for x in fs.listStatus(path) if x.getPath().getName().startswith("version=")]
    return {int(p.getName().split("=")[1]): fs.exists(spark._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")) for p in found}


def newest_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """Number and path of the last version that was written to its end, if there is any."""
    whole = [number for number, done in _versions(spark, root).items() if done]
    return (max(whole), f"{root}/version={max(whole)}") if whole else None


def write_version(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as the next numbered version under ``root``; returns its path."""
    path = f"{root}/version={max(_versions(df.sparkSession, root), default=-1) + 1}"
    df.write.mode("errorifexists").parquet(path, partitionBy=list(partition_by) or None)
    return path


def contract_windows(contracts: DataFrame, keys: Sequence[str] = ("payer_id", "product")) -> DataFrame:
    """Distinct validity windows with ``valid`` and ``overlaps`` flags.

    Overlap is found by sorting each key's windows by start: a window
    overlaps an earlier one when the running maximum end so far lies after
    its start, and a later one when the next start lies before its end (null
    end = open).  No pairs are formed.
    """
    from pyspark.sql import Window
    w = contracts.select(*keys, "start_date", "end_date").distinct()
    valid = F.col("end_date").isNull() | (F.col("end_date") > F.col("start_date"))
    w = w.withColumn("valid", valid)
    far = F.lit("9999-12-31").cast("date")
    end = F.coalesce(F.col("end_date"), far)
    nonempty = w.filter(F.col("valid"))
    # Windows per payer and product are a hand-kept handful: the window is over a tiny partition.
    order = Window.partitionBy(*keys).orderBy("start_date", F.col("end_date").asc_nulls_last())
    before = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.lead("start_date").over(order)
    flagged = nonempty.withColumn("overlaps", F.coalesce(before > F.col("start_date"), F.lit(False))
                                  | F.coalesce(after < end, F.lit(False)))
    invalid = w.filter(~F.col("valid")).withColumn("overlaps", F.lit(False))
    return flagged.unionByName(invalid).select(*keys, "start_date", "end_date", "valid", "overlaps")


# ---------------------------------------------------------------- jobs

FINGERPRINT_TABLES = {"bank_deposits": "amount", "remittances": "paid", "payments": "amount", "invoices": "amount"}
FROZEN_TABLES = ("bank_deposits", "remittances", "payments", "invoices", "claims", "test_orders")


def run_table_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint the reconciliation inputs; when it differs from the last one, store it and signal a rebuild."""
    from meridian.session import job_dir
    from meridian.sources.tables import load
    fp = table_fingerprint({n: (load(spark, folder, n), c) for n, c in FINGERPRINT_TABLES.items()})
    kept = job_dir(spark, "table_fingerprint", folder)
    changed = store_fingerprint(fp, f"{kept}/fingerprints")
    write_version(spark.createDataFrame([(changed,)], "rebuild boolean"), f"{kept}/signals")
    return fp


def rebuild_needed(spark: SparkSession, folder: str) -> bool:
    """Whether the last ``table_fingerprint`` run over ``folder`` found that stored results must be rebuilt."""
    from meridian.session import job_dir
    signal = newest_version(spark, f"{job_dir(spark, 'table_fingerprint', folder)}/signals")
    return signal is None or spark.read.parquet(signal[1]).first()["rebuild"]


def run_freeze_period_snapshot(spark: SparkSession, folder: str, label: str = "2024-12-31") -> DataFrame:
    """Freeze the finance tables of a folder; all labels of one input folder lie side by side."""
    from meridian.session import job_dir
    from meridian.sources.tables import load
    root = job_dir(spark, "freeze_period_snapshot", folder)
    return freeze_snapshot({n: load(spark, folder, n) for n in FROZEN_TABLES}, root, label)


def run_load_contract_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the contract upload with its declared schema, flag windows, publish the clean lookup."""
    from meridian.session import run_dir
    from meridian.sources.tables import SCHEMAS, read_declared, table_path
    raw = read_declared(spark, table_path(folder, "payer_contracts"), SCHEMAS["payer_contracts"])
    windows = contract_windows(raw)
    out = run_dir(spark, "load_contract_windows")
    windows.write.mode("errorifexists").parquet(f"{out}/contract_windows")
    windows.filter(~F.col("valid") | F.col("overlaps")).write.mode("errorifexists").parquet(f"{out}/window_issues")
    return spark.read.parquet(f"{out}/contract_windows")

"""Table access with declared schemas.

``load`` reads one named Parquet table of a folder.  ``read_declared`` reads
files against a declared schema and fails when the files carry a different
one, instead of silently filling missing columns with nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BooleanType, DataType, DateType, DecimalType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampNTZType)

M = DecimalType(18, 2)
TS = TimestampNTZType()


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, StructType] = {
    "players": _schema(("player_id", LongType()), ("market", IntegerType()), ("signup_at", TS),
                       ("status", StringType()), ("first_deposit_at", TS), ("verified_at", TS),
                       ("internal", BooleanType()), ("vip_level", IntegerType())),
    "game_rounds": _schema(("round_id", LongType()), ("market", IntegerType()), ("player_id", LongType()),
                           ("played_at", TS), ("game_type", StringType()), ("live_dealer", BooleanType()),
                           ("outcome", StringType()), ("stake", M), ("bonus_stake", M), ("win", M),
                           ("adjustment", M), ("ingested_at", TS)),
    "wallet_transactions": _schema(("txn_id", LongType()), ("market", IntegerType()), ("player_id", LongType()),
                                   ("type", StringType()), ("method", StringType()), ("status", StringType()),
                                   ("amount", M), ("requested_at", TS), ("processed_at", TS)),
    "test_orders": _schema(("id", LongType()), ("barcode", StringType()), ("product", StringType()),
                           ("panel", StringType()), ("bill_type", StringType()), ("status", StringType()),
                           ("clinic_id", LongType()), ("billing_clinic_id", LongType()),
                           ("created_on", TS), ("completed_on", TS)),
    "claims": _schema(("id", LongType()), ("order_id", LongType()), ("payer_id", LongType()),
                      ("plan_name", StringType()), ("plan_type", StringType()), ("status", StringType()),
                      ("service_date", DateType()), ("total_charges", M)),
    "payer_contracts": _schema(("payer_id", LongType()), ("product", StringType()),
                               ("start_date", DateType()), ("end_date", DateType())),
    "invoices": _schema(("id", LongType()), ("number", StringType()), ("type", StringType()),
                        ("order_id", LongType()), ("amount", M), ("issued_at", TS), ("clinic_id", LongType())),
    "payments": _schema(("id", LongType()), ("invoice_id", LongType()), ("reference", StringType()),
                        ("method", StringType()), ("amount", M), ("paid_at", TS), ("voided_by", LongType())),
    "remittances": _schema(("id", LongType()), ("batch_id", LongType()), ("payer_id", LongType()),
                           ("trace_number", StringType()), ("paid_date", DateType()), ("method", StringType()),
                           ("duplicate_of", LongType()), ("line_type", StringType()), ("claim_id", LongType()),
                           ("paid", M), ("recorded_on", DateType())),
    "bank_deposits": _schema(("key", StringType()), ("source", StringType()), ("account", StringType()),
                             ("bank_code", StringType()), ("bank_ref", StringType()), ("memo", StringType()),
                             ("reference", StringType()), ("amount", M), ("deposit_date", DateType()),
                             ("direction", StringType())),
    "opportunities": _schema(("id", StringType()), ("account_id", StringType()), ("created_at", TS),
                             ("amount", M), ("arr", M), ("incremental_arr", M), ("stage", StringType()),
                             ("forecast", StringType()), ("close_date", DateType()), ("deleted", BooleanType())),
    "opportunity_history": _schema(("id", StringType()), ("opportunity_id", StringType()), ("field", StringType()),
                                   ("old_value", StringType()), ("new_value", StringType()),
                                   ("created_at", TS), ("deleted", BooleanType())),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One named Parquet table of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


class SchemaMismatch(ValueError):
    """Files do not carry the declared schema."""


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def read_declared(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                  **options) -> DataFrame:
    """Read ``path`` with ``schema``; raise :class:`SchemaMismatch` if the files differ.

    For self-describing formats the file schema is compared (names, order and
    types; nullability ignored).  For CSV the header must name the columns.
    """
    reader = spark.read.options(**options)
    if fmt == "parquet":
        found = reader.parquet(path).schema
        if _shape(found) != _shape(schema):
            raise SchemaMismatch(f"{path}: expected {_shape(schema)}, found {_shape(found)}")
        return reader.schema(schema).parquet(path)
    if fmt == "csv":
        header = reader.option("header", "true").csv(path).columns
        if header != schema.names:
            raise SchemaMismatch(f"{path}: expected columns {schema.names}, found {header}")
        return (reader.schema(schema).option("header", "true").option("mode", "FAILFAST")
                .csv(path))
    return reader.schema(schema).format(fmt).load(path)

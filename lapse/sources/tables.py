"""The nine retention source tables, their declared schemas and a validating loader.

Each table is read with its declared schema. Before any work starts, the
stored schema is checked: a missing column or a column of another type stops
the run with a clear error, so nothing downstream is written from bad input.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_ID = T.LongType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(18, 2)

SCHEMAS: dict[str, T.StructType] = {
    "customers": T.StructType([
        T.StructField("customer_id", _ID, False),
        T.StructField("acquisition_channel", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("created_at", _TS),
        T.StructField("is_email_verified", T.BooleanType()),
        T.StructField("marketing_opt_in", T.BooleanType()),
    ]),
    "shop_orders": T.StructType([
        T.StructField("order_id", _ID, False),
        T.StructField("customer_id", _ID),
        T.StructField("created_at", _TS),
        T.StructField("payment_status", T.StringType()),
        T.StructField("total", _MONEY),
        T.StructField("applied_coupon_id", _ID),
    ]),
    "order_items": T.StructType([
        T.StructField("order_id", _ID, False),
        T.StructField("variant_id", _ID),
        T.StructField("qty", T.IntegerType()),
    ]),
    "product_variants": T.StructType([
        T.StructField("variant_id", _ID, False),
        T.StructField("product_id", _ID),
    ]),
    "products": T.StructType([
        T.StructField("product_id", _ID, False),
        T.StructField("category_id", T.StringType()),
        T.StructField("brand_id", T.StringType()),
    ]),
    "sessions": T.StructType([
        T.StructField("session_id", _ID, False),
        T.StructField("customer_id", _ID),
        T.StructField("device_id", _ID),
        T.StructField("started_at", _TS, False),
        T.StructField("ended_at", _TS),
    ]),
    "session_events": T.StructType([
        T.StructField("event_id", _ID, False),
        T.StructField("customer_id", _ID),
        T.StructField("event_time", _TS, False),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", _ID),
        T.StructField("received_at", _TS, False),
    ]),
    "refunds": T.StructType([
        T.StructField("order_id", _ID, False),
        T.StructField("amount", _MONEY),
        T.StructField("refunded_at", _TS),
    ]),
    "devices": T.StructType([
        T.StructField("device_id", _ID, False),
        T.StructField("device_type", T.StringType()),
    ]),
}

TABLE_NAMES = tuple(SCHEMAS)

# Narrower stored integer types that widen losslessly to the declared type.
_WIDENS = {
    T.LongType(): (T.IntegerType(), T.ShortType(), T.ByteType()),
    T.IntegerType(): (T.ShortType(), T.ByteType()),
}


class SchemaMismatch(ValueError):
    """A source lacks a required column or stores it with an incompatible type."""


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless every declared column is stored with a compatible type."""
    by_name = {f.name: f.dataType for f in stored.fields}
    problems = []
    for fld in declared.fields:
        got = by_name.get(fld.name)
        if got is None:
            problems.append(f"missing column {fld.name}")
        elif got != fld.dataType and got not in _WIDENS.get(fld.dataType, ()):
            problems.append(f"{fld.name} is {got.simpleString()}, expected {fld.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def conform(name: str, df: DataFrame) -> DataFrame:
    """Validate ``df`` against the declared schema of ``name`` and project it onto it."""
    declared = SCHEMAS[name]
    check_schema(name, df.schema, declared)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


@dataclass
class Tables:
    """The source tables of one run, read lazily from a folder of Parquet files.

    ``path`` holds one ``<table>.parquet`` file or folder per table. Tables can
    also be supplied as DataFrames (``frames``), which are validated the same way.
    """

    spark: SparkSession
    path: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self._cache: dict[str, DataFrame] = {}

    def stored(self, name: str) -> DataFrame:
        """The table as it is stored, with columns that the library does not use."""
        if name in self.frames:
            return self.frames[name]
        if self.path is None:
            raise KeyError(f"no source for table {name}")
        return self.spark.read.parquet(os.path.join(self.path, f"{name}.parquet"))

    def table(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(f"unknown source table {name}")
        if name not in self._cache:
            self._cache[name] = conform(name, self.stored(name))
        return self._cache[name]

    def validate(self, names=TABLE_NAMES) -> "Tables":
        """Check every named table up front (reads footers only, no data)."""
        for n in names:
            self.table(n)
        return self

    def register_views(self, names=TABLE_NAMES) -> None:
        """Register each table as a temporary view under its own name."""
        for n in names:
            self.table(n).createOrReplaceTempView(n)

    customers = property(lambda self: self.table("customers"))
    orders = property(lambda self: self.table("shop_orders"))
    order_items = property(lambda self: self.table("order_items"))
    variants = property(lambda self: self.table("product_variants"))
    products = property(lambda self: self.table("products"))
    sessions = property(lambda self: self.table("sessions"))
    events = property(lambda self: self.table("session_events"))
    refunds = property(lambda self: self.table("refunds"))
    devices = property(lambda self: self.table("devices"))


def load_tables(spark: SparkSession, path: str, validate: bool = True) -> Tables:
    """Open the nine source tables under ``path`` and check their schemas."""
    tables = Tables(spark, path)
    if validate:
        tables.validate()
    return tables


# Integer keys the database reads are split on, one range per table, so large tables load in parallel.
JDBC_SPLIT_KEYS = {
    "customers": "customer_id", "shop_orders": "order_id", "order_items": "order_id",
    "product_variants": "variant_id", "products": "product_id", "sessions": "session_id",
    "session_events": "event_id", "refunds": "order_id", "devices": "device_id",
}


def load_tables_jdbc(spark: SparkSession, url: str, properties: dict, schema: str | None = None,
                     partitions: int = 64, validate: bool = True) -> Tables:
    """Read the nine tables from a database over JDBC, each split into ``partitions`` key ranges.

    The key bounds come from one ``min``/``max`` query per table; every range
    is then read by its own task, so no single connection carries a whole
    table. The JDBC driver jar must be on the cluster's class path.
    """
    frames = {}
    properties = {"preferTimestampNTZ": "true", **properties}  # the tables hold wall-clock times without a zone
    for name in TABLE_NAMES:
        qualified = f"{schema}.{name}" if schema else name
        key = JDBC_SPLIT_KEYS[name]
        bounds = spark.read.jdbc(
            url, f"(SELECT min({key}) AS lo, max({key}) AS hi FROM {qualified}) AS b", properties=properties
        ).first()
        if bounds is None or bounds["lo"] is None:
            frames[name] = spark.read.jdbc(url, qualified, properties=properties)
        else:
            frames[name] = spark.read.jdbc(url, qualified, column=key, lowerBound=int(bounds["lo"]),
                                           upperBound=int(bounds["hi"]) + 1, numPartitions=partitions,
                                           properties=properties)
    tables = Tables(spark, frames=frames)
    if validate:
        tables.validate()
    return tables

"""Typed scans of the shop's tables.

Every table is read with an explicit schema, so ids such as ``007`` stay text
and a drifting file fails loudly instead of changing type.  Scans are plain
Parquet reads: Catalyst pushes filters and column pruning into them.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BooleanType, DecimalType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

MONEY = DecimalType(18, 2)
WEIGHT = DecimalType(12, 3)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


ADDRESS = _struct(*[(n, StringType()) for n in (
    "forenames", "surname", "line1", "line2", "line3", "city", "county", "postcode",
    "country", "phone")])

SCHEMAS: dict[str, StructType] = {
    "order_lines": _struct(
        ("order_id", StringType()), ("line_no", IntegerType()), ("product_id", StringType()),
        ("option_id", StringType()), ("quantity", LongType()), ("amount", MONEY),
        ("date_added", TimestampNTZType()), ("fulfilment_status", StringType()),
        ("is_approved", BooleanType()), ("is_exported", BooleanType()),
        ("is_sent", BooleanType()), ("is_dispatched", BooleanType())),
    "order_headers": _struct(
        ("order_id", StringType()), ("date_added", TimestampNTZType()), ("email", StringType()),
        ("payment_method", StringType()), ("transaction_id", StringType()),
        ("billing", ADDRESS), ("delivery", ADDRESS)),
    "field_values": _struct(
        ("entry_id", LongType()), ("field_id", IntegerType()), ("value", StringType()),
        ("relation_id", LongType())),
    "batch_documents": _struct(
        ("document_id", LongType()), ("file_name", StringType()), ("document", StringType())),
    "field_registry": _struct(
        ("field_id", IntegerType()), ("section", StringType()), ("field", StringType())),
    "variants": _struct(
        ("row_id", LongType()), ("product_id", LongType()), ("option_id", StringType()),
        ("attr1", StringType()), ("attr2", StringType()), ("stock", StringType()),
        ("sku", StringType()), ("ean", StringType())),
    "shipments": _struct(
        ("shipment_id", LongType()),
        ("to_address", _struct(*[(n, StringType()) for n in (
            "name", "street1", "street2", "city", "zip", "country", "phone")])),
        ("from_address", _struct(*[(n, StringType()) for n in (
            "company", "street1", "street2", "city", "country", "zip", "phone")])),
        ("parcel", _struct(("weight", WEIGHT))),
        ("options", _struct(("invoice_number", StringType()))),
        ("free_shipping", BooleanType())),
    "countries": _struct(
        ("country_code", StringType()), ("country_name", StringType()), ("zone", StringType())),
    "rates": _struct(
        ("rate_id", LongType()), ("zone", StringType()), ("tier_id", LongType()),
        ("max_weight", WEIGHT), ("price", MONEY), ("estimate_id", LongType())),
    "rate_labels": _struct(
        ("label_id", LongType()), ("section", StringType()), ("name", StringType())),
    "feed_lines": _struct(
        ("file_name", StringType()), ("line_no", LongType()), ("line", StringType())),
    "batch_files": _struct(
        ("path", StringType()), ("location", StringType()), ("listed_at", TimestampNTZType())),
    "contact_points": _struct(("order_id", StringType()), ("kind", StringType()), ("value", StringType())),
}
# What the shop changed in its order lines: the values after each change.
SCHEMAS["order_changes"] = StructType([StructField("change_id", LongType()), StructField("change_type", StringType()),
                                       *SCHEMAS["order_lines"]])
# The catalog as it stood at the previous export.
SCHEMAS["field_values_before"] = SCHEMAS["field_values"]


def scan_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``location`` (``<location>/<name>.parquet``)."""
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(location, f"{name}.parquet"))


def read_if_present(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """What a job has written to ``path`` so far; no rows before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, path).order_lines``.

    Tables ``given`` by name take the place of those in the folder.
    """

    def __init__(self, spark: SparkSession, location: str, **given: DataFrame):
        self.spark = spark
        self.location = location
        self.__dict__.update(given)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return scan_table(self.spark, self.location, name)

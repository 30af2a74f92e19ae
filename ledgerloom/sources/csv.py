"""Headered CSV in and out, with explicit all-string schemas.

Both CSV jobs read a header row and bind columns by position against a
schema given by the caller; nothing is inferred.  Spark's defaults then hold:
an empty cell is null, quoted commas stay inside the value, a short line is
null-filled and extra cells are dropped.  Writing replaces earlier output and
puts the header line at the top of every part file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def string_schema(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


# The customer CSV: four nullable strings.
CUSTOMER_SCHEMA = string_schema("customer_id", "name", "country", "status")

# The card transaction CSV: twelve nullable strings.
CARD_TRANSACTION_SCHEMA = string_schema(
    "id",
    "date",
    "client_id",
    "card_id",
    "amount",
    "use_chip",
    "merchant_id",
    "merchant_city",
    "merchant_state",
    "zip",
    "mcc",
    "errors",
)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headered CSV against ``schema``; header names are not checked."""
    return spark.read.option("header", "true").option("enforceSchema", "true").schema(schema).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write headered CSV, replacing whatever the target folder held."""
    df.write.mode("overwrite").option("header", "true").csv(path)

"""Warehouse tables: a folder of Parquet tables named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.session import path_exists

TABLE_SCHEMAS = {
    "feed_lines": schemas.FEED_LINES,
    "country_lines": schemas.COUNTRY_LINES,
    "brand_list": schemas.BRAND_LIST,
    "customer_store": schemas.CUSTOMERS,
    "loaded_sales": schemas.LOADED_SALES,
    "run_ledger": schemas.RUN_LEDGER,
    "processed_files": schemas.PROCESSED_FILES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema (no inference)."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty table of ``schema`` if it does not exist.

    A first load has no stored customer table yet; that is not an error.
    """
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)

"""Readers of the given lake tables, each bound by name to its declared schema.

Reading with a declared schema (instead of inferring one) makes a type change in the
stored files an error at scan time, and lets Parquet prune to the columns a query
uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chartlake.schemas import BRONZE_SCHEMA, DELIVERY_SCHEMA

LANDING_FILES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("content", T.StringType()),
])


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_typed_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema, binding columns by name; stored columns
    outside the schema are not read."""
    return spark.read.schema(schema).parquet(path)


def delivery_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed delivery log: 29 chart columns plus ``src_file`` and ``src_time``."""
    return read_typed_parquet(spark, table_path(data_dir, "chart_entries"), DELIVERY_SCHEMA)


def stored_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored bronze table before newer deliveries are applied (29 columns)."""
    return read_typed_parquet(spark, table_path(data_dir, "chart_store"), BRONZE_SCHEMA)


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory of raw landing files with their whole text."""
    return read_typed_parquet(spark, table_path(data_dir, "landing_files"), LANDING_FILES_SCHEMA)

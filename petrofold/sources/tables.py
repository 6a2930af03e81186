"""Reading the landed tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from petrofold.columns import SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table; columns are pruned and filters pushed by Catalyst.

    The landed tables have fixed schemas, which are given to the reader so
    planning does not open file footers to infer them; a stored type that
    differs fails the read instead of changing a job's output types.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))

"""Parquet tables partitioned by report year, with fixed column types."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException


def cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast to the fixed types, in schema order; a missing column becomes null."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def gathered(df: DataFrame, *columns: str) -> DataFrame:
    """Bring rows that go to one folder together, so that not every task writes a file there.

    Adaptive execution splits a folder's rows again where they are many.
    """
    return df.hint("rebalance", *[F.col(c) for c in columns])


def write_parquet_by_year(df: DataFrame, path: str, schema: T.StructType, mode: str = "errorifexists") -> None:
    """Write every row, typed by ``schema``, under ``path/report_year=<year>/``."""
    gathered(cast_to_schema(df, schema), "report_year").write.mode(mode).partitionBy("report_year").parquet(path)


def scan_parquet_by_year(
    spark: SparkSession, path: str, schema: T.StructType, years: Iterable[int] | None = None
) -> DataFrame:
    """Read a year-partitioned table into the fixed schema.

    Each year folder is read on its own and cast before the union, so years
    stored with different types (an int column in one year, double in another)
    widen instead of failing a merged read; a missing year adds nothing and a
    year missing a column gives nulls there. Without a year list all years
    with a folder are read.
    """
    if years is None:
        stored = spark.read.schema("report_year int").parquet(path).where("report_year is not null")
        years = [r.report_year for r in stored.distinct().collect()]
    parts = []
    for year in sorted({int(y) for y in years}):
        try:
            part = spark.read.parquet(f"{path.rstrip('/')}/report_year={year}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            continue
        parts.append(cast_to_schema(part.withColumn("report_year", F.lit(year)), schema))
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def parquet_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet rows under ``path``, or no rows (of ``schema``) if nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


def is_stored_by_year(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder with a subfolder for each report year."""
    try:
        spark.read.schema("report_year int").parquet(f"{path.rstrip('/')}/report_year=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def year_counts(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, report_year, rows) of a table."""
    return df.groupBy("report_year").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table_name).alias("table_name"), "report_year", "rows"
    )

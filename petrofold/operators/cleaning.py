"""Row cleaning: projection, zero fill, de-duplication and year selection."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petrofold.columns import PRODUCTION_FILL, PRODUCTION_KEEP
from petrofold.functions import sql_text
from petrofold.functions.ids import STATE_PREFIX


def with_api_number(production: DataFrame, state_prefix: str = STATE_PREFIX) -> DataFrame:
    """Add the standard well id ``API_num`` built from the three id parts."""
    return production.withColumn("API_num", F.expr(sql_text.api_number(state_prefix=state_prefix)))


def keep_columns(
    production: DataFrame,
    keep: Sequence[str] = PRODUCTION_KEEP,
    state_prefix: str = STATE_PREFIX,
) -> DataFrame:
    """Build the well key, then project to ``report_year`` and the keep-list.

    Projecting right after the scan lets Parquet read only the columns the
    report needs. The key is one SQL expression (see
    :mod:`petrofold.functions.sql_text`).
    """
    key = sql_text.api_number(state_prefix=state_prefix)
    cols = [f"{key} AS API_num" if c == "API_num" else sql_text.name(c) for c in keep]
    return production.selectExpr("report_year", *cols)


def typed_zero_sql(data_type: T.DataType) -> str:
    """SQL text of the zero that replaces a null of the given type."""
    if isinstance(data_type, T.StringType):
        return "''"
    if isinstance(data_type, T.BooleanType):
        return "false"
    if isinstance(data_type, T.NumericType):
        return f"CAST(0 AS {data_type.simpleString()})"
    raise TypeError(f"no zero for column type {data_type.simpleString()}")


def typed_zero(data_type: T.DataType) -> Column:
    """The zero that replaces a null of the given type."""
    if isinstance(data_type, T.StringType):
        return F.lit("")
    if isinstance(data_type, T.BooleanType):
        return F.lit(False)
    if isinstance(data_type, T.NumericType):
        return F.lit(0).cast(data_type)
    raise TypeError(f"no zero for column type {data_type.simpleString()}")


def fill_null_zero(df: DataFrame, fill: Iterable[str] = PRODUCTION_FILL) -> DataFrame:
    """Replace nulls with a typed zero in the listed columns.

    Only nulls change: NaN, infinities and negative values stay, unlike
    ``fillna``, which also overwrites NaN and skips text columns.
    """
    fill = list(fill)
    if not fill:
        return df
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in fill if c not in types]
    if missing:
        raise ValueError(f"fill columns not in the frame: {missing}")
    return df.withColumns({c: F.coalesce(F.col(c), typed_zero(types[c])) for c in fill})


def dedup_rows(df: DataFrame) -> DataFrame:
    """Drop rows that repeat another row in every column, report year included.

    Null equals null and NaN equals NaN; null and 0 differ. Runs before any
    filling so that a null and a 0 row both survive.
    """
    return df.distinct()


def _year_list(years: Iterable[int] | None) -> list[int] | None:
    return None if years is None else sorted({int(y) for y in years})


def select_years(df: DataFrame, years: Iterable[int] | None) -> DataFrame:
    """Keep rows of the requested report years; ``None`` keeps every year.

    On a table partitioned by ``report_year`` this prunes partitions.
    """
    wanted = _year_list(years)
    if wanted is None:
        return df
    return df.filter(F.col("report_year").isin(wanted))


def latest_snapshot(completions: DataFrame, years: Iterable[int] | None) -> DataFrame:
    """Keep the completions of the greatest requested year, repeats kept.

    Without a year list the greatest year present is used, as a scalar
    subquery. If that year has no rows the result is empty; older snapshots
    are never used in its place.
    """
    wanted = _year_list(years)
    if wanted is not None:
        if not wanted:
            raise ValueError("years must name at least one report year")
        return completions.filter(F.col("report_year") == max(wanted))
    latest = completions.agg(F.max("report_year")).scalar()
    return completions.filter(F.col("report_year") == latest)


def filter_producing(df: DataFrame) -> DataFrame:
    """Drop rows whose ``Prod_days`` is 0 or null; every other value stays."""
    return df.filter(F.col("Prod_days").isNotNull() & (F.col("Prod_days") != 0))

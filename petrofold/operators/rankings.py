"""Top-k reports per report year.

Ranks use ``rank()`` (ties share a rank, so boundary ties are all kept)
filtered to the top k. Spark turns that filter into a partial
``WindowGroupLimit`` that keeps only the top rows of each year on every
mapper before the shuffle, so a year with millions of wells sends only a
handful of rows to the ranking task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petrofold.functions.measures import ieee_divide

TOP_WELLS = 10
TOP_OPERATORS = 5


def _top(df: DataFrame, k: int, value: str) -> DataFrame:
    w = Window.partitionBy("report_year").orderBy(F.col(value).desc())
    return df.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= k)


def top_wells_by_boe(wells: DataFrame, k: int = TOP_WELLS) -> DataFrame:
    """The k highest-producing wells of each year by oil equivalent, ties kept."""
    candidates = wells.filter(F.col("API_num").isNotNull() & ~F.isnan("boe_prod"))
    return _top(candidates, k, "boe_prod").select("report_year", "rank", "API_num", "operator_num", "boe_prod")


def top_operators_by_boe(operator_totals: DataFrame, k: int = TOP_OPERATORS) -> DataFrame:
    """The k largest operators of each year, with their share of the year's total.

    The share divides by the oil equivalent of all wells of the year, those
    without an operator included. The yearly totals are one row per year and
    are joined back to the few top rows. Rows that cannot rank get a null
    volume, which sorts last, instead of a filter: so both sides of the join
    share one computation of the operator totals.
    """
    can_rank = F.col("operator_num").isNotNull() & ~F.isnan("boe_prod")
    ranked = operator_totals.select("report_year", "operator_num", F.when(can_rank, F.col("boe_prod")).alias("boe_prod"))
    top = _top(ranked, k, "boe_prod").filter(F.col("boe_prod").isNotNull())
    totals = operator_totals.groupBy(F.col("report_year").alias("_year")).agg(F.sum("boe_prod").alias("_year_boe"))
    return top.join(totals, F.col("report_year").eqNullSafe(F.col("_year"))).select(
        "report_year",
        "rank",
        "operator_num",
        "boe_prod",
        ieee_divide("boe_prod", "_year_boe").alias("share"),
    )

"""Year-to-year views of wells: changes, running totals, new and idle wells.

Windows here are partitioned by well id. A well has at most one summary row
per report year, so a partition is bounded by the number of years and no
single well can overload a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petrofold.functions.measures import gt, ieee_divide


def _keyed(wells: DataFrame) -> DataFrame:
    return wells.filter(F.col("API_num").isNotNull())


def _by_well():
    return Window.partitionBy("API_num").orderBy("report_year")


def well_year_over_year(wells: DataFrame) -> DataFrame:
    """Each well-year next to the same well's previous calendar year (gaps do not count)."""
    w = _by_well()
    prev = _keyed(wells).select(
        "report_year",
        "API_num",
        "boe_prod",
        F.lag("report_year").over(w).alias("prev_year"),
        F.lag("boe_prod").over(w).alias("prev_boe_prod"),
    )
    return prev.filter(F.col("prev_year") == F.col("report_year") - 1).select(
        "report_year",
        "API_num",
        "boe_prod",
        "prev_boe_prod",
        (F.col("boe_prod") - F.col("prev_boe_prod")).alias("change"),
        ieee_divide("boe_prod", "prev_boe_prod").alias("ratio"),
    )


def cumulative_well_production(wells: DataFrame) -> DataFrame:
    """Running oil, gas and oil-equivalent totals of each well over its years."""
    w = _by_well().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _keyed(wells).select(
        "report_year",
        "API_num",
        F.sum("oil_prod").over(w).alias("cum_oil"),
        F.sum("gas_prod").over(w).alias("cum_gas"),
        F.sum("boe_prod").over(w).alias("cum_boe"),
    )


def new_wells_by_year(wells: DataFrame) -> DataFrame:
    """Wells counted in the first year they produced (oil equivalent above zero)."""
    first = (
        _keyed(wells)
        .filter(gt("boe_prod", 0.0))
        .groupBy("API_num")
        .agg(F.min(F.struct("report_year", "boe_prod")).alias("first"))
    )
    return first.groupBy(F.col("first.report_year").alias("report_year")).agg(
        F.count(F.lit(1)).alias("new_wells"), F.sum("first.boe_prod").alias("first_year_boe")
    )


def wells_gone_idle(wells: DataFrame, last_year) -> DataFrame:
    """Wells producing in one year and idle (zero) or absent the next.

    ``last_year`` bounds the years reported as absent: an int or a scalar
    column such as the greatest report year present.
    """
    w = _by_well()
    nxt = _keyed(wells).select(
        "report_year",
        "API_num",
        "boe_prod",
        F.lead("report_year").over(w).alias("next_year"),
        F.lead("boe_prod").over(w).alias("next_boe"),
    )
    year = F.col("report_year") + 1
    present = F.coalesce(F.col("next_year") == year, F.lit(False))
    idle = present & (F.col("next_boe") == 0)
    return nxt.filter(gt("boe_prod", 0.0) & (idle | (~present & (year <= last_year)))).select(
        year.cast("int").alias("report_year"),
        "API_num",
        F.col("boe_prod").alias("prev_boe_prod"),
        (~present).alias("absent"),
    )


def operator_changes(wells: DataFrame) -> DataFrame:
    """Wells whose chosen operator differs from the one of the previous year."""
    w = _by_well()
    prev = (
        _keyed(wells)
        .filter(F.col("operator_num").isNotNull())
        .select(
            "report_year",
            "API_num",
            "operator_num",
            F.lag("report_year").over(w).alias("prev_year"),
            F.lag("operator_num").over(w).alias("prev_op"),
        )
    )
    return prev.filter(
        (F.col("prev_year") == F.col("report_year") - 1) & (F.col("prev_op") != F.col("operator_num"))
    ).select(
        "report_year",
        "API_num",
        F.col("prev_op").alias("from_operator"),
        F.col("operator_num").alias("to_operator"),
    )


def completion_snapshot_changes(completions: DataFrame) -> DataFrame:
    """Wells added to, dropped from and kept in each snapshot against the year before.

    Only years whose previous year also has a snapshot are reported.
    """
    ids = completions.filter(F.col("API_num").isNotNull()).select("report_year", "API_num").distinct()
    w = _by_well()
    marked = ids.select(
        "report_year",
        F.lag("report_year").over(w).alias("prev_year"),
        F.lead("report_year").over(w).alias("next_year"),
    )
    kept = F.coalesce(F.col("prev_year") == F.col("report_year") - 1, F.lit(False))
    gone_next = ~F.coalesce(F.col("next_year") == F.col("report_year") + 1, F.lit(False))
    here = marked.groupBy("report_year").agg(
        F.count(F.when(~kept, 1)).alias("added"),
        F.count(F.when(kept, 1)).alias("kept"),
    )
    removed = (
        marked.filter(gone_next)
        .groupBy((F.col("report_year") + 1).cast("int").alias("report_year"))
        .agg(F.count(F.lit(1)).alias("removed"))
    )
    years = completions.select("report_year").distinct()
    prev_years = years.select((F.col("report_year") + 1).cast("int").alias("report_year"))
    reported = years.join(prev_years, "report_year", "left_semi")
    out = reported.join(here, "report_year", "left").join(removed, "report_year", "left")
    return out.select(
        "report_year",
        F.coalesce("added", F.lit(0)).cast("long").alias("added"),
        F.coalesce("removed", F.lit(0)).cast("long").alias("removed"),
        F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
    )

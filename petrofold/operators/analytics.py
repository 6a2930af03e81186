"""Yearly totals and balances computed from well summaries.

All of these are grouped aggregations with partial aggregation before the
shuffle, so a dominant operator or county is pre-aggregated on every mapper.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petrofold.functions.measures import INACTIVE, ieee_divide
from petrofold.operators.rollup import sum_or_zero


def operator_annual_totals(wells: DataFrame) -> DataFrame:
    """Totals per operator and report year over the wells picked for that operator.

    A null operator forms one group; the null-key well of a year counts as one
    well.
    """
    return wells.groupBy("report_year", "operator_num").agg(
        F.count(F.lit(1)).alias("wells"),
        sum_or_zero("oil_prod"),
        sum_or_zero("gas_prod"),
        sum_or_zero("water_prod"),
        sum_or_zero("boe_prod"),
        F.count(F.when(F.col("Prod_days") > 0, 1)).alias("producing_wells"),
    )


def county_code(api_num: str = "API_num"):
    """The county part of a standard id: text between the first and second '-'."""
    return F.substring_index(F.substring_index(F.col(api_num), "-", 2), "-", -1)


def county_annual_totals(wells: DataFrame) -> DataFrame:
    """Wells, volumes and inactive wells per county code and report year."""
    keyed = wells.filter(F.col("API_num").isNotNull()).withColumn("county_code", county_code())
    return keyed.groupBy("report_year", "county_code").agg(
        F.count(F.lit(1)).alias("wells"),
        sum_or_zero("oil_prod"),
        sum_or_zero("gas_prod"),
        sum_or_zero("boe_prod"),
        F.count(F.when(F.col("well_type") == INACTIVE, 1)).alias("inactive_wells"),
    )


def formation_annual_totals(rows: DataFrame) -> DataFrame:
    """Rows, distinct wells and volumes per formation and report year."""
    return rows.groupBy("report_year", "formation").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("API_num").alias("wells"),
        sum_or_zero("oil_prod"),
        sum_or_zero("gas_prod"),
        sum_or_zero("water_prod"),
    )


def well_type_counts(wells: DataFrame) -> DataFrame:
    """Wells and summed oil equivalent per well type and report year."""
    return wells.groupBy("report_year", "well_type").agg(
        F.count(F.lit(1)).alias("wells"), sum_or_zero("boe_prod")
    )


def flaring_share_by_operator(wells: DataFrame) -> DataFrame:
    """Flared or vented share of produced gas per operator and report year."""
    agg = wells.groupBy("report_year", "operator_num").agg(
        sum_or_zero("flared_vented", "flared"), sum_or_zero("gas_prod", "gas")
    )
    return agg.withColumn("share", ieee_divide("flared", "gas"))


def gas_disposition_balance(wells: DataFrame) -> DataFrame:
    """Produced gas against sold, used, shrunk and flared gas per well-year."""
    disposed = F.col("gas_sales") + F.col("gas_used_on_lease") + F.col("gas_shrinkage") + F.col("flared_vented")
    return (
        wells.select("report_year", "API_num", "gas_prod", disposed.alias("disposed"))
        .withColumn("imbalance", F.col("gas_prod") - F.col("disposed"))
        .withColumn("imbalance_share", ieee_divide("imbalance", "gas_prod"))
    )


def water_cut_by_well(wells: DataFrame) -> DataFrame:
    """Water over water plus oil per well-year."""
    return wells.select(
        "report_year",
        "API_num",
        "water_prod",
        "oil_prod",
        ieee_divide(F.col("water_prod"), F.col("water_prod") + F.col("oil_prod")).alias("water_cut"),
    )


def well_location_grid(wells: DataFrame, completions: DataFrame, year: int) -> DataFrame:
    """Wells and oil equivalent of one year on a 0.1-degree grid.

    A well's location is the smallest (lat, long) among its completion rows of
    the same snapshot year; wells without a location are left out.
    """
    year_wells = wells.filter((F.col("report_year") == year) & F.col("API_num").isNotNull())
    located = (
        completions.filter(
            (F.col("report_year") == year)
            & F.col("API_num").isNotNull()
            & F.col("lat").isNotNull()
            & F.col("long").isNotNull()
        )
        .groupBy("API_num")
        .agg(F.min(F.struct("lat", "long")).alias("loc"))
    )
    joined = year_wells.join(located, "API_num")
    cells = joined.select(
        (F.floor(F.col("loc.lat") * 10) / 10).alias("lat_cell"),
        (F.floor(F.col("loc.long") * 10) / 10).alias("long_cell"),
        "boe_prod",
    )
    return cells.groupBy("lat_cell", "long_cell").agg(F.count(F.lit(1)).alias("wells"), sum_or_zero("boe_prod"))


def report_fanout_wells(report: DataFrame) -> DataFrame:
    """Wells appearing more than once in a year of the report, with their copies."""
    return (
        report.filter(F.col("API_num").isNotNull())
        .groupBy("report_year", "API_num")
        .agg(F.count(F.lit(1)).alias("copies"), F.max("boe_prod").alias("boe_prod"))
        .filter(F.col("copies") >= 2)
    )


# Relative difference below which two oil-equivalent totals count as equal;
# sums of the same rows in another order differ in the last bits.
SAME_VOLUME_TOLERANCE = 1e-9


def _same_volume(a, b):
    close = F.abs(a - b) <= F.lit(SAME_VOLUME_TOLERANCE) * F.greatest(F.abs(a), F.abs(b))
    same = (a.isNull() & b.isNull()) | (F.isnan(a) & F.isnan(b)) | (a == b) | close
    return F.coalesce(same, F.lit(False))


def restatement_impact(wells_all: DataFrame, wells_latest: DataFrame) -> DataFrame:
    """Per report year, how much restated rows move the well totals.

    Compares well summaries built from all rows with those built from the
    latest revision of each row: wells whose oil equivalent differs by more
    than a relative 1e-9 (or that exist on one side only), and the summed oil
    equivalent of each side. Both sides are unique per well and year, so the
    full join has no hot key.
    """
    a = wells_all.select("report_year", F.col("API_num").alias("_k"), F.col("boe_prod").alias("boe_all"))
    b = wells_latest.select(
        F.col("report_year").alias("_y"), F.col("API_num").alias("_k2"), F.col("boe_prod").alias("boe_latest")
    )
    cond = (a["report_year"] == b["_y"]) & a["_k"].eqNullSafe(b["_k2"])
    j = a.join(b, cond, "full").select(
        F.coalesce("report_year", "_y").alias("report_year"),
        "boe_all",
        "boe_latest",
        (~_same_volume(F.col("boe_all"), F.col("boe_latest"))).alias("_changed"),
    )
    return j.groupBy("report_year").agg(
        F.count(F.when(F.col("_changed"), 1)).alias("wells_changed"),
        sum_or_zero("boe_all"),
        sum_or_zero("boe_latest"),
    ).withColumn("boe_difference", F.col("boe_latest") - F.col("boe_all"))


def operator_concentration(wells: DataFrame, top: int = 5) -> DataFrame:
    """Market concentration of oil-equivalent volume among operators per year.

    Over operators with positive finite totals: operators, total_boe,
    top_share (share of the ``top`` largest) and hhi, the Herfindahl-Hirschman
    index (sum of squared percentage shares, 0 to 10,000).
    """
    finite = (F.col("boe_prod") > 0) & ~F.isnan("boe_prod") & (F.col("boe_prod") != float("inf"))
    ops = (
        wells.filter(F.col("operator_num").isNotNull())
        .groupBy("report_year", "operator_num")
        .agg(F.sum("boe_prod").alias("boe_prod"))
        .filter(finite)
    )
    w = Window.partitionBy("report_year").orderBy(F.col("boe_prod").desc(), F.col("operator_num"))
    ranked = ops.withColumn("_r", F.row_number().over(w))
    totals = ops.groupBy("report_year").agg(
        F.count(F.lit(1)).alias("operators"), F.sum("boe_prod").alias("total_boe")
    )
    topsum = ranked.filter(F.col("_r") <= top).groupBy("report_year").agg(F.sum("boe_prod").alias("_top"))
    squares = ops.join(totals, "report_year").groupBy("report_year").agg(
        F.sum(F.pow(F.col("boe_prod") / F.col("total_boe") * 100, 2)).alias("hhi")
    )
    return totals.join(topsum, "report_year").join(squares, "report_year").select(
        "report_year", "operators", "total_boe", (F.col("_top") / F.col("total_boe")).alias("top_share"), "hhi"
    )

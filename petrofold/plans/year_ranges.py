"""Distinct wells and volume quantiles over any span of report years, from stored yearly sketches.

A sketch is a small summary that can be merged: HyperLogLog for distinct
wells, KLL for quantiles. One row for each year is stored, a few ten thousand bytes
however many wells report, and every span is answered by merging rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Relative error of distinct counts: about 0.8% (2 to this power registers).
DISTINCT_BITS = 14
# Rank error of quantiles: about 0.3%.
QUANTILE_ITEMS = 1024
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def yearly_sketches(wells: DataFrame) -> DataFrame:
    """One row for each report year: well_years, and sketches of its wells and of their oil equivalent.

    Rows of the well summary without an id or with a NaN volume are left out.
    """
    counted = wells.where("API_num is not null and not isnan(boe_prod)")
    return counted.groupBy("report_year").agg(
        F.count(F.lit(1)).alias("well_years"),
        F.hll_sketch_agg("API_num", DISTINCT_BITS).alias("wells"),
        F.kll_sketch_agg_double("boe_prod", QUANTILE_ITEMS).alias("volumes"),
    )


def store_yearly_sketches(wells: DataFrame, folder: str) -> None:
    """Write the sketches to a new ``folder``; one task can hold them all."""
    yearly_sketches(wells).coalesce(1).write.parquet(folder)


def year_range_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every span between two stored years: from_year, to_year, well_years, wells_estimate, p50, p90, p99.

    Quantiles are volumes that occur, and count a well once for each year it reports.
    """
    years = spark.read.parquet(folder)
    present = years.agg(F.collect_set("report_year")).scalar()
    ends = years.withColumn("present", present).withColumn("from_year", F.explode(F.expr("filter(present, y -> y <= report_year)")))
    spans = ends.withColumn("to_year", F.explode(F.expr("filter(present, y -> y >= report_year)"))).groupBy("from_year", "to_year").agg(
        F.sum("well_years").alias("well_years"),
        F.hll_sketch_estimate(F.hll_union_agg("wells")).alias("wells_estimate"),
        F.kll_merge_agg_double("volumes", QUANTILE_ITEMS).alias("volumes"),
    )
    quantiles = [F.kll_sketch_get_quantile_double("volumes", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return spans.select("from_year", "to_year", "well_years", "wells_estimate", *quantiles)

"""The annual well report: well summaries joined to the latest completions.

Every function here is a plain DataFrame transformation over all report
years at once; the year is a column, never a loop.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from petrofold.columns import (
    COMPLETIONS_FILL,
    COMPLETIONS_KEEP,
    DEFAULT_YEARS,
    PRODUCTION_FILL,
    PRODUCTION_KEEP,
)
from petrofold.functions.ids import STATE_PREFIX
from petrofold.operators.cleaning import dedup_rows, fill_null_zero, latest_snapshot, select_years
from petrofold.operators.joins import join_completions
from petrofold.operators.rollup import dedup_rows_by_well, formation_rows, summarize_wells
from petrofold.operators.settings import check_settings
from petrofold.sources.store import gathered


def well_summary(
    production: DataFrame,
    keep: Sequence[str] = PRODUCTION_KEEP,
    fill: Sequence[str] = PRODUCTION_FILL,
    state_prefix: str = STATE_PREFIX,
) -> DataFrame:
    """One row per well and report year with totals, rates, ratio and type.

    Steps, in this order: build the id, project, drop repeated rows, fill
    nulls with zero, compute oil equivalent and daily rate per row, then sum
    per well, pick the operator, take the greatest producing days, divide
    gas by oil and classify. ``BOEd`` is the sum of per-formation rates.
    """
    return summarize_wells(formation_rows(production, keep, fill, state_prefix), fill)


def well_summary_to_store(production: DataFrame, keep: Sequence[str] = PRODUCTION_KEEP) -> DataFrame:
    """The rows of :func:`well_summary` from one shuffle and one sort, for jobs that write them all."""
    return summarize_wells(formation_rows(production, keep, dedup=dedup_rows_by_well))


def clean_completions(
    completions: DataFrame,
    keep: Sequence[str] = COMPLETIONS_KEEP,
    fill: Sequence[str] = COMPLETIONS_FILL,
) -> DataFrame:
    """Project completions to the report columns, drop repeats, fill ``gas_type``.

    Text is kept exactly as given; several rows per well and year can remain.
    """
    return fill_null_zero(dedup_rows(completions.select("report_year", *keep)), fill)


def annual_well_report(
    production: DataFrame,
    completions: DataFrame,
    years: Iterable[int] | None = DEFAULT_YEARS,
    producing_only: bool = True,
    production_keep: Sequence[str] = PRODUCTION_KEEP,
    production_fill: Sequence[str] = PRODUCTION_FILL,
    completions_keep: Sequence[str] = COMPLETIONS_KEEP,
    completions_fill: Sequence[str] = COMPLETIONS_FILL,
    state_prefix: str = STATE_PREFIX,
) -> DataFrame:
    """Each requested year's well summary joined to the latest snapshot.

    Only the snapshot of the greatest requested year is cleaned and used, and
    only the requested years of production are read. ``years=None`` requests
    every year present in production; that list is a scalar subquery (one
    row, bounded by the calendar), never collected. Repeated completion rows
    of one well multiply its report rows, so the report must not be summed
    over wells.
    """
    if years is None:
        year_col = production.agg(F.sort_array(F.collect_set("report_year"))).scalar()
        wells = well_summary(production, production_keep, production_fill, state_prefix)
        snapshot = completions.filter(F.col("report_year") == F.array_max(year_col))
        latest = clean_completions(snapshot, completions_keep, completions_fill)
        return join_completions(wells, latest, year_col, producing_only)
    year_list = sorted({int(y) for y in years})
    wells = well_summary(select_years(production, year_list), production_keep, production_fill, state_prefix)
    latest = clean_completions(latest_snapshot(completions, year_list), completions_keep, completions_fill)
    return join_completions(wells, latest, year_list, producing_only)


def checked_annual_well_report(
    production: DataFrame,
    completions: DataFrame,
    years: Iterable[int] | None = DEFAULT_YEARS,
    producing_only: bool = True,
    production_keep: Sequence[str] = PRODUCTION_KEEP,
    production_fill: Sequence[str] = PRODUCTION_FILL,
    completions_keep: Sequence[str] = COMPLETIONS_KEEP,
    completions_fill: Sequence[str] = COMPLETIONS_FILL,
) -> DataFrame:
    """:func:`annual_well_report` after checking the settings; fails on any broken rule."""
    year_list = None if years is None else [int(y) for y in years]
    check_settings(production_keep, production_fill, completions_keep, completions_fill, year_list)
    return annual_well_report(
        production, completions, year_list, producing_only,
        production_keep, production_fill, completions_keep, completions_fill,
    )


def affected_years(production: DataFrame, since) -> DataFrame:
    """Report years with a row revised after ``since`` (null times never count)."""
    # As text, the time keeps its value whatever the session's time zone.
    return production.filter(F.col("revised_at") > F.lit(str(since)).cast("timestamp_ntz")).select("report_year").distinct()


def incremental_well_summary(production: DataFrame, since) -> DataFrame:
    """Well summaries of the affected years only, from all rows of those years."""
    # At most one row per report year, so the rows of production can stay where they are read.
    years = F.broadcast(affected_years(production, since))
    return well_summary_to_store(production.join(years, "report_year", "left_semi"))


def refresh_stored_summary(production: DataFrame, store_path: str, since, version: str) -> None:
    """Add a new version of the stored summary for the affected years only.

    The store is partitioned by ``report_year`` and ``version``; the current
    rows of a year are those of its greatest version (see
    :func:`read_stored_summary`), so other years are neither read nor
    rewritten, and nothing is deleted.
    """
    (
        gathered(incremental_well_summary(production, since), "report_year")
        .withColumn("version", F.lit(version))
        .write.mode("append")
        .partitionBy("report_year", "version")
        .parquet(store_path)
    )


def read_stored_summary(spark: SparkSession, store_path: str, schema: StructType | None = None) -> DataFrame:
    """The current stored summary: per report year, the rows of its newest version.

    With the summary's ``schema`` a store that holds no rows yet can be read, too.
    """
    reader = spark.read if schema is None else spark.read.schema(StructType([*schema.fields, StructField("version", StringType())]))
    stored = reader.parquet(store_path)
    newest = stored.groupBy("report_year").agg(F.max("version").alias("version"))
    return stored.join(F.broadcast(newest), ["report_year", "version"], "left_semi").drop("version")

"""Data quality views: quarantined rows, malformed ids, repeats and coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrofold.columns import PRODUCTION_KEEP
from petrofold.functions.ids import STATE_PREFIX, is_standard_api
from petrofold.functions.text import normal_name
from petrofold.operators.cleaning import keep_columns, with_api_number

# Producing days outside this range cannot happen in one year.
MIN_DAYS, MAX_DAYS = 0, 366

ID_PARTS = ("api_county_code", "api_seq_num", "sidetrack_num")


def _bad_part(c: str) -> Column:
    trimmed = F.trim(F.col(c), F.lit(" "))
    return F.col(c).isNull() | ~trimmed.rlike(r"^[0-9]+\z")


def quarantine_reasons() -> Column:
    """Array of the rules a production row breaks: 'missing_id', 'bad_days'."""
    missing_id = _bad_part(ID_PARTS[0]) | _bad_part(ID_PARTS[1]) | _bad_part(ID_PARTS[2])
    days = F.col("Prod_days")
    bad_days = F.coalesce((days < MIN_DAYS) | (days > MAX_DAYS), F.lit(False))
    return F.filter(
        F.array(F.when(missing_id, F.lit("missing_id")), F.when(bad_days, F.lit("bad_days"))),
        lambda r: r.isNotNull(),
    )


def production_row_quarantine(production: DataFrame) -> DataFrame:
    """One row per production row and broken rule, with all production columns."""
    return production.select(*production.columns, F.explode(quarantine_reasons()).alias("reason"))


def split_quarantine(production: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows passing every rule, quarantined rows with their reason)."""
    clean = production.filter(F.size(quarantine_reasons()) == 0)
    return clean, production_row_quarantine(production)


def api_format_exceptions(completions: DataFrame) -> DataFrame:
    """Completion ids that are not exactly '05-CCC-SSSSS-TT', with counts and years."""
    return (
        completions.filter(~is_standard_api("API_num"))
        .groupBy("API_num")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("report_year").alias("first_year"),
            F.max("report_year").alias("last_year"),
        )
    )


def duplicate_completion_keys(clean: DataFrame) -> DataFrame:
    """Wells with two or more clean completion rows in a snapshot."""
    return (
        clean.filter(F.col("API_num").isNotNull())
        .groupBy("report_year", "API_num")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("first_prod_date").alias("first_prod_dates"))
        .filter(F.col("rows") >= 2)
    )


def unmatched_production_wells(wells: DataFrame, latest: DataFrame) -> DataFrame:
    """Well summaries whose id is in no row of the latest snapshot (null ids included)."""
    ids = latest.select(F.col("API_num").alias("_id")).filter(F.col("_id").isNotNull()).distinct()
    return wells.join(ids, wells["API_num"] == ids["_id"], "left_anti").select(
        "report_year", "API_num", "well_type", "boe_prod"
    )


def orphan_completions(latest_clean: DataFrame, wells: DataFrame) -> DataFrame:
    """Latest-snapshot records matching no well of the requested years (null ids included)."""
    ids = wells.select(F.col("API_num").alias("_id")).filter(F.col("_id").isNotNull()).distinct()
    return latest_clean.join(ids, latest_clean["API_num"] == ids["_id"], "left_anti").select(
        "API_num", "well_name", "well_bore_status", "first_prod_date"
    )


def year_coverage(production: DataFrame, state_prefix: str = STATE_PREFIX) -> DataFrame:
    """Rows, distinct rows, wells, operators and missing keys per report year."""
    keyed = with_api_number(production, state_prefix)
    distinct_rows = production.distinct().groupBy("report_year").agg(F.count(F.lit(1)).alias("distinct_rows"))
    stats = keyed.groupBy("report_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("API_num").alias("wells"),
        F.count_distinct("operator_num").alias("operators"),
        F.count(F.when(F.col("API_num").isNull(), 1)).alias("null_key_rows"),
        F.count(F.when(F.col("Prod_days").isNull(), 1)).alias("null_days_rows"),
    )
    return stats.join(distinct_rows, "report_year").select(
        "report_year", "rows", "distinct_rows", "wells", "operators", "null_key_rows", "null_days_rows"
    )


def collapsed_formations(
    production: DataFrame, keep: Sequence[str] = PRODUCTION_KEEP, state_prefix: str = STATE_PREFIX
) -> DataFrame:
    """Per well and year, input rows against distinct projected rows, where some collapsed.

    Counting each distinct projected row's repeats first gives both numbers
    from one grouped pass.
    """
    projected = keep_columns(production, keep, state_prefix)
    per_row = projected.groupBy(*projected.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy("report_year", "API_num")
        .agg(F.sum("_n").alias("input_rows"), F.count(F.lit(1)).alias("kept_rows"))
        .filter(F.col("input_rows") > F.col("kept_rows"))
    )


def operator_name_variants(production: DataFrame) -> DataFrame:
    """Spellings per operator number and one canonical normal-form name.

    Rows are first counted per (operator, exact name), so the name
    normalization runs once per distinct spelling, not once per row.
    """
    spellings = (
        production.filter(F.col("operator_num").isNotNull() & F.col("name").isNotNull())
        .groupBy("operator_num", "name")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_normal", normal_name("name"))
    )
    per_normal = spellings.groupBy("operator_num", "_normal").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_raw")
    )
    return per_normal.groupBy("operator_num").agg(
        F.sum("_raw").alias("raw_names"),
        F.count(F.lit(1)).alias("normal_names"),
        F.min(F.struct((-F.col("_rows")).alias("neg_rows"), F.col("_normal").alias("name")))["name"].alias(
            "canonical_name"
        ),
        F.sum("_rows").alias("rows"),
    )

"""The annual report for each saved setting, written apart from other settings' reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from petrofold.columns import COMPLETIONS_FILL, COMPLETIONS_KEEP, MEASURES, PRODUCTION_FILL, PRODUCTION_KEEP
from petrofold.operators.cleaning import latest_snapshot, select_years
from petrofold.operators.joins import join_completions
from petrofold.operators.settings import validate_settings
from petrofold.plans.report import annual_well_report, clean_completions, well_summary, well_summary_to_store
from petrofold.sources.store import gathered

_ID_PARTS = ("api_county_code", "api_seq_num", "sidetrack_num")


def _only(table: DataFrame, keep: list[str], needed: tuple[str, ...]) -> DataFrame:
    """The table with nulls in columns outside ``keep``, apart from those ``needed`` to find rows."""
    return table.select(*[F.col(c) if c in keep or c in needed else F.lit(None).cast(t).alias(c) for c, t in table.dtypes])


def _kept(production: DataFrame, setting: Row) -> tuple[str, ...]:
    """The production columns that tell a setting's rows apart; settings that agree in them share their wells."""
    return tuple(sorted({*(setting.production_keep or PRODUCTION_KEEP)} & {*production.columns, "API_num"} - {"report_year"}))


def _write_wells(production: DataFrame, kept: tuple[str, ...], years: list[int] | None, path: str) -> None:
    """Store the well summary over the ``kept`` columns for the years (null: all)."""
    rows = _only(select_years(production, years), list(kept), ("report_year", *_ID_PARTS))
    well_summary_to_store(rows, [*PRODUCTION_KEEP, *[c for c in kept if c not in PRODUCTION_KEEP]]).write.parquet(path)


def write_report_for_setting(wells: DataFrame, completions: DataFrame, setting: Row, path: str) -> None:
    """Write the annual report of one valid setting, in the default report's columns.

    ``wells`` is the well summary over the setting's columns. Null lists stand
    for the defaults and null years for all. Columns outside a keep list are
    null throughout; kept columns that the report lacks still tell rows apart.
    Measures that are not filled are null in the report. Only texts and
    numbers can be filled; a date in the fill list stays null.
    """
    fill = PRODUCTION_FILL if setting.production_fill is None else setting.production_fill
    described = list(setting.completions_keep or COMPLETIONS_KEEP)
    filled = list(COMPLETIONS_FILL if setting.completions_fill is None else setting.completions_fill)
    more = [c for c in described if c not in COMPLETIONS_KEEP and c in completions.columns and c != "report_year"]
    if setting.years is None:
        years = wells.agg(F.sort_array(F.collect_set("report_year"))).scalar()
        snapshot = completions.filter(F.col("report_year") == F.array_max(years))
    else:
        years = setting.years
        snapshot = latest_snapshot(completions, years)
    latest = clean_completions(
        _only(snapshot, described, ("report_year",)),
        [*COMPLETIONS_KEEP, *more],
        [c for c in filled if c in completions.columns and isinstance(completions.schema[c].dataType, (StringType, NumericType))],
    ).drop(*more)
    unfilled = {c: F.lit(None).cast("double") for c in MEASURES if c not in fill}
    rep = join_completions(wells, latest, years, setting.producing_only).withColumns(unfilled)
    gathered(rep, "report_year").write.partitionBy("report_year").parquet(path)


def write_saved_reports(production: DataFrame, completions: DataFrame, settings: DataFrame, folder: str) -> DataFrame:
    """Write the report of every valid setting and return them all with their ``setting_id``.

    Reports go to ``folder/reports/setting_id=<id>/report_year=<year>``,
    the rules that invalid settings break to ``folder/invalid``. Wells are
    summed once for all settings that keep the same production columns, into
    ``folder/wells``. The settings are a short list kept by hand, so they are
    read by the calling program.
    """
    spark = settings.sparkSession
    validate_settings(settings).write.parquet(f"{folder}/invalid")
    valid = settings.join(spark.read.parquet(f"{folder}/invalid"), "setting_id", "left_anti").collect()
    schema = annual_well_report(production, completions).schema
    out = spark.createDataFrame([], schema).select(F.lit(None).cast("long").alias("setting_id"), "*")
    alike: dict[tuple[str, ...], list[Row]] = {}
    for setting in valid:
        alike.setdefault(_kept(production, setting), []).append(setting)
    for i, (kept, group) in enumerate(alike.items()):
        years = None if any(s.years is None for s in group) else [y for s in group for y in s.years]
        _write_wells(production, kept, years, f"{folder}/wells/{i}")
        wells = spark.read.schema(well_summary(production).schema).parquet(f"{folder}/wells/{i}")
        for setting in group:
            path = f"{folder}/reports/setting_id={setting.setting_id}"
            write_report_for_setting(wells, completions, setting, path)
            stored = spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
            out = out.unionByName(stored.select(F.lit(setting.setting_id).cast("long").alias("setting_id"), "*"))
    return out

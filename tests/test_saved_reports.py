"""Reports of saved settings against single runs of the report."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from petrofold.plans.report import annual_well_report
from petrofold.plans.saved_reports import write_saved_reports
from petrofold.sources.tables import read_table


def test_each_valid_setting_gives_its_own_report(spark, data_root, scratch_dir):
    production, completions, settings = (read_table(spark, os.path.join(data_root, "odd"), t) for t in ("production", "completions", "transform_settings"))
    settings = settings.where(F.col("label").isin("default", "oil and gas only", "no key"))
    found = write_saved_reports(production, completions, settings, os.path.join(scratch_dir, "saved"))
    labels = {r.label: r.setting_id for r in settings.collect()}
    assert {r.setting_id for r in found.select("setting_id").distinct().collect()} == {labels["default"], labels["oil and gas only"]}

    default = found.where(F.col("setting_id") == labels["default"]).drop("setting_id")
    alone = annual_well_report(production, completions)
    keys = ["report_year", "API_num", "API_num_right", "name", "Prod_days", "county", "gas_type", "well_name"]
    assert default.columns == alone.columns
    assert default.select(keys).exceptAll(alone.select(keys)).isEmpty() and alone.select(keys).exceptAll(default.select(keys)).isEmpty()

    few = found.where(F.col("setting_id") == labels["oil and gas only"])
    few_alone = annual_well_report(
        production, completions, [2019, 2020], True, ["API_num", "name", "operator_num", "Prod_days", "oil_prod", "gas_prod"], ["oil_prod", "gas_prod"], ["API_num", "well_name", "county"], []
    )
    keys = ["report_year", "API_num", "API_num_right", "name", "Prod_days", "county", "well_name", "well_type"]
    assert few.select(keys).exceptAll(few_alone.select(keys)).isEmpty() and few_alone.select(keys).exceptAll(few.select(keys)).isEmpty()
    assert few.where("water_prod is not null or lat is not null or gas_type is not null").isEmpty()
    assert {r.setting_id for r in spark.read.parquet(os.path.join(scratch_dir, "saved", "invalid")).collect()} == {labels["no key"]}


def test_settings_with_the_same_columns_share_their_wells(spark, data_root, scratch_dir):
    production, completions, settings = (read_table(spark, os.path.join(data_root, "sf0.001"), t) for t in ("production", "completions", "transform_settings"))
    settings = settings.where(F.col("label").isin("default", "all years, keep idle wells", "recent, defaults"))
    found = write_saved_reports(production, completions, settings, os.path.join(scratch_dir, "saved"))
    assert os.listdir(os.path.join(scratch_dir, "saved", "wells")) == ["0"]
    keys = ["report_year", "API_num", "API_num_right", "name", "Prod_days", "county", "gas_type", "well_name", "well_type"]
    for setting in settings.collect():
        rows = found.where(F.col("setting_id") == setting.setting_id).select(keys)
        alone = annual_well_report(production, completions, setting.years, setting.producing_only).select(keys)
        assert not rows.isEmpty() and rows.exceptAll(alone).isEmpty() and alone.exceptAll(rows).isEmpty()


def test_completions_without_wells_are_shuffled_once_for_all_years(spark, data_root):
    production, completions = (read_table(spark, os.path.join(data_root, "sf0.001"), t) for t in ("production", "completions"))
    plan = annual_well_report(production, completions, None, False)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "Join" in plan.split("Generate explode(")[1]

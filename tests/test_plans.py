"""Physical plan checks: JVM-only report, pruned scans, bounded shuffles."""

from __future__ import annotations

import os

import pytest

from petrofold import jobs
from petrofold.columns import PRODUCTION_SCHEMA
from petrofold.plans import report
from petrofold.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _data(data_root):
    return os.path.join(data_root, "sf0.001")


def _report(spark, tables_dir):
    """The report before it is published; the job returns the rows of the published files."""
    return report.annual_well_report(*(read_table(spark, tables_dir, name) for name in ("production", "completions")))


@pytest.mark.parametrize("job", [jobs.well_summary, _report, jobs.operator_annual_totals])
def test_no_python_in_report_plans(spark, data_root, job):
    plan = _plan(job(spark, _data(data_root)))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInArrow", "MapInPandas"):
        assert node not in plan


def test_well_summary_shuffles_twice_and_prunes(spark, data_root):
    df = jobs.well_summary(spark, _data(data_root))
    plan = _plan(df)
    assert plan.count("Exchange hashpartitioning") == 2
    assert "formation" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "revised_at" not in plan


def test_incremental_summary_shuffles_production_once(spark, data_root):
    production = read_table(spark, _data(data_root), "production")
    plan = _plan(report.incremental_well_summary(production, jobs.REVISED_SINCE))
    # One shuffle finds the affected years, the other serves repeats and rollup.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "HashAggregate(keys=[gas_prod" not in plan


def test_summary_to_store_equals_well_summary(spark):
    def row(seq, name, days, oil, gas):
        return (2025, "001", seq, "00", "F", name, 7, days, *[None] * 8, gas, oil, None, None)

    nan = float("nan")
    rows = [row("1", "A", 10, 6.0, 0.0), row("1", "A", 10, 6.0, -0.0), row("1", None, 10, 6.0, None), row("2", "B", 0, nan, 1.0), row("2", "B", 0, nan, 1.0)]
    rows += [row(None, "C", None, 1.0, 2.0), row(None, "C", None, 1.0, 2.0), row(None, "D", 5, -0.0, None)]
    production = spark.createDataFrame(rows, PRODUCTION_SCHEMA)
    found, expected = (sorted(map(str, f(production).collect())) for f in (report.well_summary_to_store, report.well_summary))
    assert found == expected and len(found) == 3


def test_report_prunes_years_at_the_scan(spark, data_root):
    plan = _plan(_report(spark, _data(data_root)))
    assert "In(report_year, [2020,2021,2022,2023])" in plan.split("PushedFilters:")[1]
    assert "EqualTo(report_year,2023)" in plan


def test_top_wells_limit_before_shuffle(spark, data_root):
    plan = _plan(jobs.top_wells_by_boe(spark, _data(data_root)))
    assert plan.count("WindowGroupLimit") >= 2

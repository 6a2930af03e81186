"""Every job with a SQL statement of what it returns, compared with DuckDB."""

from __future__ import annotations

import os

import pytest

from petrofold import jobs
from petrofold.operators import analytics_sql as A
from petrofold.operators import lifecycle_sql as L
from petrofold.operators import nearby_sql as N
from petrofold.operators import quality_sql as Q
from petrofold.plans import report_sql as R
from petrofold.sources import files_sql as S
from tests.compare import assert_same

P, C = ["production"], ["completions"]
PC = ["production", "completions"]

CASES = [
    ("idle_unplugged_wells", jobs.idle_unplugged_wells, L.IDLE_UNPLUGGED_WELLS_SQL, PC),
    ("vintage_type_curves", jobs.vintage_type_curves, L.VINTAGE_TYPE_CURVES_SQL, P),
    ("completion_history", jobs.completion_history, L.COMPLETION_HISTORY_SQL, C),
    ("well_master", jobs.well_master, L.WELL_MASTER_SQL, PC),
    ("historical_well_report", jobs.historical_well_report, L.HISTORICAL_WELL_REPORT_SQL, PC),
    ("report_changes_since", jobs.report_changes_since, R.REPORT_CHANGES_SQL, P),
    ("well_spacing", jobs.well_spacing, N.WELL_SPACING_SQL, C, 7),
    ("producing_fields", jobs.producing_fields, N.PRODUCING_FIELDS_SQL, PC),
    ("stream_completion_history", jobs.stream_completion_history, L.COMPLETION_HISTORY_SQL, C),
    ("well_summary", jobs.well_summary, R.WELL_SUMMARY_SQL, P),
    ("annual_well_report", jobs.annual_well_report, R.ANNUAL_WELL_REPORT_SQL, PC),
    ("clean_completions", jobs.clean_completions, R.CLEAN_COMPLETIONS_SQL, C),
    ("join_completions", jobs.join_completions, Q.JOIN_COMPLETIONS_SQL, PC),
    ("filter_producing", jobs.filter_producing, Q.FILTER_PRODUCING_SQL, PC),
    ("keep_columns", jobs.keep_columns, Q.KEEP_COLUMNS_SQL, P),
    ("fill_null_zero", jobs.fill_null_zero, Q.FILL_NULL_ZERO_SQL, P),
    ("dedup_rows", jobs.dedup_rows, Q.DEDUP_ROWS_SQL, P),
    ("select_years", jobs.select_years, Q.SELECT_YEARS_SQL, P),
    ("latest_snapshot", jobs.latest_snapshot, Q.LATEST_SNAPSHOT_SQL, C),
    ("zero_pad", jobs.zero_pad_ids, Q.ZERO_PAD_SQL, P),
    ("api_number", jobs.api_number, Q.API_NUMBER_SQL, P),
    ("boe", jobs.boe, A.BOE_SQL, P),
    ("boe_per_day", jobs.boe_per_day, A.BOE_PER_DAY_SQL, P),
    ("gas_oil_ratio", jobs.gas_oil_ratio, A.GAS_OIL_RATIO_SQL, P),
    ("classify_wells", jobs.classify_wells, A.CLASSIFY_WELLS_SQL, P),
    ("well_totals", jobs.well_totals, A.WELL_TOTALS_SQL, P),
    ("well_operator", jobs.well_operator, A.WELL_OPERATOR_SQL, P),
    ("well_producing_days", jobs.well_producing_days, A.WELL_PRODUCING_DAYS_SQL, P),
    ("format_dates", jobs.format_dates, Q.FORMAT_DATES_SQL, C),
    ("validate_settings", jobs.validate_settings, Q.VALIDATE_SETTINGS_SQL, ["transform_settings"]),
    ("validate_years", jobs.validate_years, Q.VALIDATE_YEARS_SQL, ["transform_settings", "production"]),
    ("operator_annual_totals", jobs.operator_annual_totals, A.OPERATOR_ANNUAL_TOTALS_SQL, P),
    ("county_annual_totals", jobs.county_annual_totals, A.COUNTY_ANNUAL_TOTALS_SQL, P),
    ("formation_annual_totals", jobs.formation_annual_totals, Q.FORMATION_ANNUAL_TOTALS_SQL, P),
    ("well_type_counts", jobs.well_type_counts, A.WELL_TYPE_COUNTS_SQL, P),
    ("flaring_share_by_operator", jobs.flaring_share_by_operator, A.FLARING_SHARE_BY_OPERATOR_SQL, P),
    ("gas_disposition_balance", jobs.gas_disposition_balance, A.GAS_DISPOSITION_BALANCE_SQL, P),
    ("water_cut_by_well", jobs.water_cut_by_well, A.WATER_CUT_BY_WELL_SQL, P),
    ("well_location_grid", jobs.well_location_grid, A.WELL_LOCATION_GRID_SQL, PC),
    ("report_fanout_wells", jobs.report_fanout_wells, A.REPORT_FANOUT_WELLS_SQL, PC),
    ("top_wells_by_boe", jobs.top_wells_by_boe, A.TOP_WELLS_BY_BOE_SQL, P),
    ("top_operators_by_boe", jobs.top_operators_by_boe, A.TOP_OPERATORS_BY_BOE_SQL, P),
    ("well_year_over_year", jobs.well_year_over_year, A.WELL_YEAR_OVER_YEAR_SQL, P),
    ("cumulative_well_production", jobs.cumulative_well_production, A.CUMULATIVE_WELL_PRODUCTION_SQL, P),
    ("new_wells_by_year", jobs.new_wells_by_year, A.NEW_WELLS_BY_YEAR_SQL, P),
    ("wells_gone_idle", jobs.wells_gone_idle, A.WELLS_GONE_IDLE_SQL, P),
    ("operator_changes", jobs.operator_changes, A.OPERATOR_CHANGES_SQL, P),
    ("completion_snapshot_changes", jobs.completion_snapshot_changes, A.COMPLETION_SNAPSHOT_CHANGES_SQL, C),
    ("decline_rate_fit", jobs.decline_rate_fit, A.DECLINE_RATE_FIT_SQL, P, 7),
    ("production_row_quarantine", jobs.production_row_quarantine, Q.PRODUCTION_ROW_QUARANTINE_SQL, P),
    ("api_format_exceptions", jobs.api_format_exceptions, Q.API_FORMAT_EXCEPTIONS_SQL, C),
    ("duplicate_completion_keys", jobs.duplicate_completion_keys, Q.DUPLICATE_COMPLETION_KEYS_SQL, C),
    ("unmatched_production_wells", jobs.unmatched_production_wells, Q.UNMATCHED_PRODUCTION_WELLS_SQL, PC),
    ("orphan_completions", jobs.orphan_completions, Q.ORPHAN_COMPLETIONS_SQL, PC),
    ("restated_rows", jobs.restated_rows, Q.RESTATED_ROWS_SQL, P),
    ("expected_final_volumes", jobs.expected_final_volumes, Q.EXPECTED_FINAL_VOLUMES_SQL, P),
    ("late_revisions", jobs.late_revisions, Q.LATE_REVISIONS_SQL, P),
    ("latest_revision_upsert", jobs.latest_revision_upsert, Q.LATEST_REVISION_UPSERT_SQL, P),
    ("year_coverage", jobs.year_coverage, Q.YEAR_COVERAGE_SQL, P),
    ("collapsed_formations", jobs.collapsed_formations, Q.COLLAPSED_FORMATIONS_SQL, P),
    ("incremental_well_summary", jobs.incremental_well_summary, Q.INCREMENTAL_WELL_SUMMARY_SQL, P),
    ("scan_parquet_by_year", jobs.scan_parquet_by_year, Q.SCAN_PARQUET_BY_YEAR_SQL, P),
    ("scan_archives", jobs.scan_archives, S.SCAN_ARCHIVES_SQL, ["archives"]),
    ("content_hash", jobs.content_hash, S.CONTENT_HASH_SQL, ["archives"]),
    ("pending_archives", jobs.pending_archives, S.PENDING_ARCHIVES_SQL, ["archives", "extracted_files"]),
    ("manifest_json", jobs.manifest_json, S.MANIFEST_JSON_SQL, ["manifest_files"]),
    ("archive_manifest", jobs.archive_manifest, S.ARCHIVE_MANIFEST_SQL, ["manifest_files"]),
    ("derive_manifest", jobs.derive_manifest, S.DERIVE_MANIFEST_SQL, ["manifest_files"]),
    ("detect_changes", jobs.detect_changes, S.DETECT_CHANGES_SQL, ["manifest_files"]),
    ("refresh_if_changed", jobs.refresh_if_changed, S.REFRESH_IF_CHANGED_SQL, ["archives", "manifest_files"]),
    ("export_csv_by_year", jobs.export_csv_by_year, R.ANNUAL_WELL_REPORT_SQL, PC),
    ("stream_late_revisions", jobs.stream_late_revisions, Q.STREAM_LATE_REVISIONS_SQL, P),
    ("restatement_impact", jobs.restatement_impact, A.RESTATEMENT_IMPACT_SQL, P),
    ("operator_concentration", jobs.operator_concentration, A.OPERATOR_CONCENTRATION_SQL, P, 7),
    ("write_parquet_by_year", jobs.write_parquet_by_year, Q.WRITE_PARQUET_BY_YEAR_SQL, PC),
]

# Every job runs on the odd tables (nulls, repeats, malformed ids); the
# report path also runs on the larger sf0.01 tables.
LARGER = {"well_summary", "annual_well_report", "join_completions", "filter_producing", "export_csv_by_year",
          "operator_annual_totals", "latest_revision_upsert", "top_wells_by_boe", "manifest_json", "expected_final_volumes"}


def _check(spark, data_root, folder, case):
    name, job, sql, tables = case[:4]
    # Least-squares fits differ in the last bits between engines.
    digits = case[4] if len(case) > 4 else 9
    tables_dir = os.path.join(data_root, folder)
    assert_same(job(spark, tables_dir), sql, tables_dir, tables, digits)


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, data_root, case):
    _check(spark, data_root, "odd", case)


@pytest.mark.parametrize("case", [c for c in CASES if c[0] in LARGER], ids=lambda c: c[0])
def test_job_matches_sql_at_larger_scale(spark, data_root, case):
    _check(spark, data_root, "sf0.01", case)


@pytest.mark.parametrize("producing_only", [False, True])
def test_report_over_all_present_years(spark, data_root, producing_only):
    from petrofold.plans import report
    from petrofold.sources.tables import read_table

    tables_dir = os.path.join(data_root, "odd")
    production = read_table(spark, tables_dir, "production")
    years = sorted(r[0] for r in production.select("report_year").distinct().collect())
    got = report.annual_well_report(production, read_table(spark, tables_dir, "completions"), None, producing_only)
    assert_same(got, R.annual_well_report_sql(years, producing_only), tables_dir, PC)

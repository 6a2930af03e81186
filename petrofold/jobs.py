"""Runnable jobs: each takes a session and the folder holding the landed tables.

Every job reads the tables it needs from ``tables_dir`` (one Parquet file or
folder per table: production, completions, archives, extracted_files,
manifest_files, transform_settings) and returns a DataFrame; no data is
collected to the driver (only small gates such as "did the inputs change"). Jobs that publish files write under a new run folder of the
session's shared checkpoint directory (see :mod:`petrofold.session`) and
return what they wrote, read back.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrofold.columns import COMPLETIONS_SCHEMA, DEFAULT_YEARS, EXTRACTED_FILES_SCHEMA, PRODUCTION_SCHEMA
from petrofold.functions.dates import format_date
from petrofold.functions.ids import zero_pad
from petrofold.operators import (
    analytics,
    approx,
    cleaning,
    decline,
    forecast,
    graph,
    lifecycle,
    maturity,
    nearby,
    quality,
    rankings,
    revisions,
    rollup,
    segments,
    settings,
    similar_names,
    trends,
)
from petrofold.plans import database_history, loads, report, report_changes, saved_reports, stages, versions, year_ranges
from petrofold.session import run_dir
from petrofold.sources import archives as arch
from petrofold.sources import csv_export, manifests, store
from petrofold.sources.tables import read_table, table_path
from petrofold.streaming import completions as completion_streams
from petrofold.streaming import production as streams

# Revision cut-off of the incremental summary job: years with rows revised
# after it are recomputed.
REVISED_SINCE = datetime.datetime(2026, 1, 1)

# Time of the report version that today's is compared with.
COMPARED_WITH = datetime.datetime(2025, 1, 1)

# Year up to which late reports and revisions are known to the expected volumes.
KNOWN_UNTIL = 2026

# Report year the location grid job maps.
GRID_YEAR = 2023


def _production(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "production")


def _completions(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "completions")


def _wells(spark: SparkSession, d: str) -> DataFrame:
    return report.well_summary(_production(spark, d))


def _rows(spark: SparkSession, d: str) -> DataFrame:
    return rollup.formation_rows(_production(spark, d))


def _now() -> datetime.datetime:
    return datetime.datetime.now().replace(microsecond=0)


# Report and its steps.


def well_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well totals, rates, gas-oil ratio and type per well and report year."""
    return _wells(spark, tables_dir)


def _report(spark: SparkSession, d: str) -> DataFrame:
    return report.checked_annual_well_report(_production(spark, d), _completions(spark, d))


def annual_well_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default yearly report (2020-2023, producing wells only), settings checked.

    The report is published as a dated version of CSV folders, one for each
    year, and then its manifest; the rows are those of the files.
    """
    root, now = run_dir(spark, "annual_well_report"), _now()
    production, completions = _production(spark, tables_dir), _completions(spark, tables_dir)
    inputs = stages.table_year_hashes(cleaning.select_years(production, DEFAULT_YEARS), production.columns)
    stages.run_report(spark, production, completions, inputs, stages.stage_manifests_of(spark, root, "export"), root, now)
    return csv_export.read_csv_by_year(spark, versions.data_dir(root, versions.stamp_of(now)), _report(spark, tables_dir).schema)


def clean_completions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completions projected to the report columns, de-duplicated, gas_type filled."""
    return report.clean_completions(_completions(spark, tables_dir))


def join_completions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every requested year's wells against the latest snapshot, unmatched rows kept."""
    rep = report.annual_well_report(
        _production(spark, tables_dir), _completions(spark, tables_dir), DEFAULT_YEARS, producing_only=False
    )
    return rep.select("report_year", "API_num", "well_type", "API_num_right", "well_name", "county")


def filter_producing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unfiltered report with rows of zero or unknown producing days dropped."""
    rep = report.annual_well_report(
        _production(spark, tables_dir), _completions(spark, tables_dir), DEFAULT_YEARS, producing_only=False
    )
    return cleaning.filter_producing(rep)


def keep_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production with the well key built, projected to the default keep-list."""
    return cleaning.keep_columns(_production(spark, tables_dir))


def fill_null_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected production with null measures set to zero."""
    return cleaning.fill_null_zero(cleaning.keep_columns(_production(spark, tables_dir)))


def dedup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected production without repeated rows."""
    return cleaning.dedup_rows(cleaning.keep_columns(_production(spark, tables_dir)))


def select_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production rows of the default report years."""
    return cleaning.select_years(_production(spark, tables_dir), DEFAULT_YEARS)


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completions of the greatest default report year."""
    return cleaning.latest_snapshot(_completions(spark, tables_dir), DEFAULT_YEARS)


def zero_pad_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three id parts of every production row, zero padded."""
    return _production(spark, tables_dir).select(
        "report_year",
        zero_pad("api_county_code", 3).alias("county_padded"),
        zero_pad("api_seq_num", 5).alias("seq_padded"),
        zero_pad("sidetrack_num", 2).alias("sidetrack_padded"),
    )


def api_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard well id of every production row."""
    return cleaning.with_api_number(_production(spark, tables_dir)).select(
        "report_year", "api_county_code", "api_seq_num", "sidetrack_num", "API_num"
    )


def boe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Oil equivalent per cleaned formation row."""
    return _rows(spark, tables_dir).select("report_year", "API_num", "oil_prod", "gas_prod", "boe_prod")


def boe_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily oil-equivalent rate per cleaned formation row."""
    return _rows(spark, tables_dir).select("report_year", "API_num", "Prod_days", "boe_prod", "BOEd")


def gas_oil_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gas-oil ratio of each well-year from its totals."""
    return _wells(spark, tables_dir).select("report_year", "API_num", "gas_prod", "oil_prod", "GOR")


def classify_wells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well type of each well-year."""
    return _wells(spark, tables_dir).select(
        "report_year", "API_num", "boe_prod", "oil_prod", "gas_prod", "GOR", "well_type"
    )


def well_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed measures, oil equivalent and daily rate per well-year."""
    return rollup.well_totals(_rows(spark, tables_dir))


def well_operator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One operator name and number per well-year, from one row."""
    return rollup.well_operator(_rows(spark, tables_dir))


def well_producing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest producing days per well-year."""
    return rollup.well_producing_days(_rows(spark, tables_dir))


def format_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completion dates rendered as yyyy-MM-dd text."""
    return _completions(spark, tables_dir).select(
        "report_year",
        "API_num",
        format_date("first_prod_date").alias("first_prod_date_text"),
        format_date("spud_date").alias("spud_date_text"),
    )


def validate_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every broken rule of every saved report setting."""
    return settings.validate_settings(read_table(spark, tables_dir, "transform_settings"))


def validate_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of each requested year of each saved setting."""
    return settings.validate_years(read_table(spark, tables_dir, "transform_settings"), _production(spark, tables_dir))


# Totals, rankings and trends.


def operator_annual_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per operator and report year."""
    return analytics.operator_annual_totals(_wells(spark, tables_dir))


def county_annual_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per county code and report year."""
    return analytics.county_annual_totals(_wells(spark, tables_dir))


def formation_annual_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per formation and report year from the latest revision of each row."""
    return analytics.formation_annual_totals(revisions.latest_revisions(_production(spark, tables_dir)))


def well_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wells and oil equivalent per well type and report year."""
    return analytics.well_type_counts(_wells(spark, tables_dir))


def flaring_share_by_operator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flared share of produced gas per operator and report year."""
    return analytics.flaring_share_by_operator(_wells(spark, tables_dir))


def gas_disposition_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Produced against disposed gas per well-year."""
    return analytics.gas_disposition_balance(_wells(spark, tables_dir))


def water_cut_by_well(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Water cut per well-year."""
    return analytics.water_cut_by_well(_wells(spark, tables_dir))


def well_location_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One year's wells and oil equivalent on a 0.1-degree grid."""
    clean = report.clean_completions(_completions(spark, tables_dir))
    return analytics.well_location_grid(_wells(spark, tables_dir), clean, GRID_YEAR)


def report_fanout_wells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wells repeated within a year of the default report."""
    return analytics.report_fanout_wells(_report(spark, tables_dir))


def top_wells_by_boe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten highest-producing wells per report year, ties kept."""
    return rankings.top_wells_by_boe(_wells(spark, tables_dir))


def top_operators_by_boe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five largest operators per report year, with their share."""
    return rankings.top_operators_by_boe(analytics.operator_annual_totals(_wells(spark, tables_dir)))


def well_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each well's oil equivalent against its previous calendar year."""
    return trends.well_year_over_year(_wells(spark, tables_dir))


def cumulative_well_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running cumulative volumes per well."""
    return trends.cumulative_well_production(_wells(spark, tables_dir))


def new_wells_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wells counted by their first producing year."""
    return trends.new_wells_by_year(_wells(spark, tables_dir))


def wells_gone_idle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wells producing one year and idle or absent the next."""
    production = _production(spark, tables_dir)
    last_year = production.agg(F.max("report_year")).scalar()
    return trends.wells_gone_idle(report.well_summary(production), last_year)


def operator_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wells whose chosen operator changed from one year to the next."""
    return trends.operator_changes(_wells(spark, tables_dir))


def completion_snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wells added, removed and kept between consecutive snapshots."""
    return trends.completion_snapshot_changes(_completions(spark, tables_dir))


def operator_transfer_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operators grouped through wells that passed between them."""
    return graph.operator_transfer_groups(spark, _wells(spark, tables_dir))


def approx_distinct_wells_by_operator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct wells per operator and report year."""
    return approx.approx_distinct_wells_by_operator(cleaning.with_api_number(_production(spark, tables_dir)))


def approx_boe_quantiles_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of well oil equivalent per year."""
    return approx.approx_boe_quantiles_by_year(_wells(spark, tables_dir))


def sample_well_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible 1% sample of well summaries per year and well type."""
    return approx.sample_well_summary(_wells(spark, tables_dir))


def decline_rate_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exponential decline per well."""
    return decline.exponential_decline_fit(_wells(spark, tables_dir))


def hyperbolic_decline_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hyperbolic (Arps) decline per well."""
    return decline.hyperbolic_decline_fit(_wells(spark, tables_dir))


def forecast_next_year_boe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-year oil-equivalent forecast per well from learned yearly growth."""
    return forecast.forecast_next_year_boe(_wells(spark, tables_dir))


def volume_anomaly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-years with implausible volumes against own history and peers."""
    return forecast.volume_anomaly_flags(_wells(spark, tables_dir))


# Data quality.


def production_row_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load production, setting aside rows without a usable id or with impossible days; those rows, with reasons."""
    _, quarantine = loads.load_with_quarantine(_production(spark, tables_dir), run_dir(spark, "production_row_quarantine"), _now())
    return spark.read.parquet(quarantine)


def api_format_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completion ids not in the standard form."""
    return quality.api_format_exceptions(_completions(spark, tables_dir))


def duplicate_completion_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wells with several completion rows in one snapshot."""
    return quality.duplicate_completion_keys(report.clean_completions(_completions(spark, tables_dir)))


def unmatched_production_wells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested years' wells missing from the latest snapshot."""
    wells = report.well_summary(cleaning.select_years(_production(spark, tables_dir), DEFAULT_YEARS))
    latest = cleaning.latest_snapshot(_completions(spark, tables_dir), DEFAULT_YEARS)
    return quality.unmatched_production_wells(wells, latest)


def orphan_completions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-snapshot records matching no well of the requested years."""
    wells = report.well_summary(cleaning.select_years(_production(spark, tables_dir), DEFAULT_YEARS))
    latest = report.clean_completions(cleaning.latest_snapshot(_completions(spark, tables_dir), DEFAULT_YEARS))
    return quality.orphan_completions(latest, wells)


def restated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identities reported at more than one revision time."""
    return revisions.restated_rows(_production(spark, tables_dir))


def late_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late rows and their share per report year."""
    return revisions.late_revisions(_production(spark, tables_dir))


def latest_revision_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge production into a stored table that keeps the latest revision of restated rows; that table."""
    root = run_dir(spark, "latest_revision_upsert")
    loads.upsert_latest_revisions(spark, _production(spark, tables_dir), root, _now())
    return loads.stored_production(spark, root)


def year_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, wells, operators and gaps per report year."""
    return quality.year_coverage(_production(spark, tables_dir))


def collapsed_formations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Formation rows lost to de-duplication per well-year."""
    return quality.collapsed_formations(_production(spark, tables_dir))


def operator_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings per operator and a canonical name."""
    return quality.operator_name_variants(_production(spark, tables_dir))


def incremental_well_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store new well summaries for the years that received rows revised after the cut-off, and read them back."""
    production, out = _production(spark, tables_dir), run_dir(spark, "incremental_well_summary")
    schema = report.well_summary(production).schema
    report.refresh_stored_summary(production, out, REVISED_SINCE, versions.stamp_of(_now()))
    return report.read_stored_summary(spark, out, schema).select(*schema.names)


# Files, manifests and versions.


def scan_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed '.zip' files with base name and report year."""
    return arch.scan_archives(read_table(spark, tables_dir, "archives"))


def unpack_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member of every readable archive, with length, hash and bytes."""
    return arch.unpack_archives(read_table(spark, tables_dir, "archives"))


def corrupt_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files that cannot serve as a yearly archive, with the reason."""
    return arch.corrupt_archives(read_table(spark, tables_dir, "archives"))


def pending_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives whose database is not extracted yet."""
    return arch.pending_archives(read_table(spark, tables_dir, "archives"), read_table(spark, tables_dir, "extracted_files"))


def content_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SHA-256 of each landed file."""
    return arch.content_hash(read_table(spark, tables_dir, "archives"))


def build_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the archive-stage manifest, stamped with the run time; its entries."""
    now = _now()
    entries = stages.build_manifest(read_table(spark, tables_dir, "archives"), F.lit(str(now)))
    versions.write_manifest(entries, run_dir(spark, "build_manifest"), versions.stamp_of(now))
    return entries


def manifest_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per hash entry of every valid stored manifest; invalid files are listed in a table of their own."""
    files = read_table(spark, tables_dir, "manifest_files")
    manifests.invalid_manifests(files).write.parquet(f"{run_dir(spark, 'manifest_json')}/invalid")
    return manifests.manifest_entries(files)


def derive_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parquet and export paths derived from the newest database manifest."""
    return manifests.derive_manifest(read_table(spark, tables_dir, "manifest_files"))


def detect_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stage, whether its newest manifest's hash set differs from the previous one."""
    return manifests.stage_changes(read_table(spark, tables_dir, "manifest_files"))


def archive_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest entries re-pointed at a version folder."""
    return manifests.archive_manifest(manifests.manifest_entries(read_table(spark, tables_dir, "manifest_files")))


def refresh_if_changed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land all archives anew if their hashes differ from the newest archive-stage manifest; the comparison."""
    archives, manifest_files = read_table(spark, tables_dir, "archives"), read_table(spark, tables_dir, "manifest_files")
    root = run_dir(spark, "refresh_if_changed")
    nothing = spark.createDataFrame([], EXTRACTED_FILES_SCHEMA)
    stages.run_landing(spark, archives, nothing, manifest_files, root, _now(), database_dir=f"{root}/databases")
    return versions.archive_changes(archives, manifest_files)


def land_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land pending archives as a new database version; the extracted members."""
    root = run_dir(spark, "land_archives")
    return stages.run_landing(
        spark,
        read_table(spark, tables_dir, "archives"),
        read_table(spark, tables_dir, "extracted_files"),
        read_table(spark, tables_dir, "manifest_files"),
        root,
        _now(),
        database_dir=f"{root}/databases",
    )


def export_csv_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the default report as CSV folders per year and read them back."""
    rep = _report(spark, tables_dir)
    out = run_dir(spark, "export_csv_by_year")
    csv_export.export_csv_by_year(rep, out)
    return csv_export.read_csv_by_year(spark, out, rep.schema)


def write_parquet_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store production and completions partitioned by year; rows written per year."""
    out = run_dir(spark, "write_parquet_by_year")
    counts = []
    for name, schema in (("production", PRODUCTION_SCHEMA), ("completions", COMPLETIONS_SCHEMA)):
        path = f"{out}/{name}"
        store.write_parquet_by_year(read_table(spark, tables_dir, name), path, schema)
        counts.append(store.year_counts(spark.read.parquet(path), name))
    return counts[0].unionByName(counts[1]).select(
        "table_name", F.col("report_year").cast("int").alias("report_year"), "rows"
    )


def scan_parquet_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored production of all years in the fixed schema; years stored with other types are widened."""
    path = table_path(tables_dir, "production")
    if store.is_stored_by_year(spark, path):
        return store.scan_parquet_by_year(spark, path, PRODUCTION_SCHEMA)
    return store.cast_to_schema(_production(spark, tables_dir), PRODUCTION_SCHEMA)


# Streams.


def _landed(tables_dir: str, name: str) -> str:
    """A pattern that matches the table alone, be it one file or a folder of files (a stream cannot start from a file's plain path)."""
    return table_path(tables_dir, name)[:-1] + "[t]"


def stream_well_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well summaries kept current from a stream of production files."""
    out = run_dir(spark, "stream_well_summary")
    stream = streams.read_production_stream(spark, _landed(tables_dir, "production"), base=tables_dir)
    streams.start_well_summary_stream(spark, stream, out, f"{out}/_checkpoint").awaitTermination()
    return streams.current_wells(spark, out)


def stream_operator_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operator totals kept current from a stream of production files."""
    out = run_dir(spark, "stream_operator_totals")
    stream = streams.read_production_stream(spark, _landed(tables_dir, "production"), base=tables_dir)
    q = streams.start_well_summary_stream(spark, stream, out, f"{out}/_checkpoint", with_operator_totals=True)
    q.awaitTermination()
    return streams.current_operator_totals(spark, out)


def stream_late_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for late production rows from a stream of production files."""
    out = run_dir(spark, "stream_late_revisions")
    stream = streams.read_production_stream(spark, _landed(tables_dir, "production"), base=tables_dir)
    streams.start_late_revision_alerts(stream, f"{out}/alerts", f"{out}/_checkpoint").awaitTermination()
    return streams.read_batches(
        spark, f"{out}/alerts",
        "report_year int, API_num string, formation string, revised_at timestamp_ntz, lateness_days bigint",
        drop_replays=False,
    )


def stream_archive_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of archives hashed and listed as the archive files stream in."""
    out = run_dir(spark, "stream_archive_intake")
    schema = read_table(spark, tables_dir, "archives").schema
    stream = streams.read_parquet_stream(spark, _landed(tables_dir, "archives"), schema, max_files_per_trigger=1)
    streams.start_archive_intake(stream, out, f"{out}/_checkpoint").awaitTermination()
    return streams.read_batches(
        spark, f"{out}/members", "archive_path string, member string, length bigint, sha256 string"
    )


def convert_databases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the years whose database changed as year-partitioned Parquet.

    The databases are the members of the landed archives; their tables are
    the landed production and completions rows of those years.
    """
    archives = read_table(spark, tables_dir, "archives")
    reader = stages.tables_for_years({"production": _production(spark, tables_dir), "completions": _completions(spark, tables_dir)})
    return stages.run_conversion(
        spark,
        stages.database_inventory(archives),
        read_table(spark, tables_dir, "manifest_files"),
        reader,
        run_dir(spark, "convert_databases"),
        _now(),
    )


def publish_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the manifest entries known before the newest manifest, then all of them; every kept version.

    The second version replaces the first as current, and is written only if it
    differs. Both stay, each with its manifest. Returns (version, rows) read back from the store.
    """
    root, now = run_dir(spark, "publish_version"), _now()
    files = read_table(spark, tables_dir, "manifest_files")
    entries = manifests.manifest_entries(files)
    earlier = entries.where(F.col("written_at") < files.agg(F.max("written_at")).scalar())
    for step, known in enumerate((earlier, entries)):
        if versions.is_changed(versions.hash_changes(known, stages.stage_manifests_of(spark, root, "listing"), "listing")):
            versions.publish_version(root, versions.stamp_of(now + datetime.timedelta(seconds=step)), known, known.select("sha256", "year"))
    stored = spark.read.schema(entries.schema).parquet(*[versions.data_dir(root, v) for v in versions.committed_versions(spark, root)])
    version = F.regexp_extract("_metadata.file_path", "version=([^/]+)/", 1)
    return stored.groupBy(version.alias("version")).agg(F.count(F.lit(1)).alias("rows"))


def run_all_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing, conversion and the default report in order, each gated on changes."""
    production, completions = _production(spark, tables_dir), _completions(spark, tables_dir)
    reader = stages.tables_for_years({"production": production, "completions": completions})
    return stages.run_all_stages(
        spark,
        read_table(spark, tables_dir, "archives"),
        read_table(spark, tables_dir, "extracted_files"),
        read_table(spark, tables_dir, "manifest_files"),
        reader,
        run_dir(spark, "run_all_stages"),
        _now(),
    )


# Added views.


def restatement_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, wells and oil equivalent moved by keeping only the latest revisions."""
    production = _production(spark, tables_dir)
    latest = revisions.latest_revisions(production).drop("API_num")
    return analytics.restatement_impact(report.well_summary(production), report.well_summary(latest))


def operator_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, operator count, top-five share and Herfindahl index of oil equivalent."""
    return analytics.operator_concentration(_wells(spark, tables_dir))


def report_by_setting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The annual report of every valid saved setting, each written apart."""
    saved = read_table(spark, tables_dir, "transform_settings")
    return saved_reports.write_saved_reports(_production(spark, tables_dir), _completions(spark, tables_dir), saved, run_dir(spark, "report_by_setting"))


def idle_unplugged_wells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wells that no longer produce but are not plugged, with their last operator."""
    return lifecycle.idle_unplugged_wells(_wells(spark, tables_dir), _completions(spark, tables_dir))


def vintage_type_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How wells that started in the same year decline."""
    return lifecycle.vintage_type_curves(_wells(spark, tables_dir), _production(spark, tables_dir))


def completion_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct completion record with the years it held."""
    return lifecycle.completion_history(report.clean_completions(_completions(spark, tables_dir)))


def well_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per wellbore from production and completions."""
    return lifecycle.well_master(_production(spark, tables_dir), _completions(spark, tables_dir))


def well_spacing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per well, how many older wells are close by and how far the nearest is."""
    return nearby.well_spacing(_completions(spark, tables_dir))


def producing_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of producing wells connected by short distances, with what each has produced."""
    return nearby.producing_fields(spark, well_master(spark, tables_dir))


def historical_well_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every well and year with the completion attributes that held then."""
    return lifecycle.historical_well_report(_wells(spark, tables_dir), report.clean_completions(_completions(spark, tables_dir)))


def decline_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each well's history cut where its decline breaks, with a line for every stretch."""
    return segments.decline_segments(_wells(spark, tables_dir))


def similar_operators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operators with different numbers but nearly equal names."""
    return similar_names.similar_operators(operator_name_variants(spark, tables_dir))


def year_range_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct wells and volume quantiles of every span of report years, from stored yearly sketches."""
    folder = run_dir(spark, "year_range_statistics")
    year_ranges.store_yearly_sketches(_wells(spark, tables_dir), folder)
    return year_ranges.year_range_statistics(spark, folder)


def database_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The versions of each year's database and when they held; the databases are kept as files."""
    archives, root = read_table(spark, tables_dir, "archives"), run_dir(spark, "database_versions")
    database_history.landed_databases(archives).write.parquet(f"{root}/landed")
    databases = spark.read.parquet(f"{root}/landed")
    database_history.keep_databases(spark, archives, databases, root, _now())
    return database_history.database_versions(databases)


def stage_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and stage, whether the stage has processed the newest database."""
    databases = database_history.landed_databases(read_table(spark, tables_dir, "archives"))
    return database_history.stage_backlog(database_history.database_versions(databases), read_table(spark, tables_dir, "manifest_files"))


def report_changes_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wells whose reported figures were added or changed since an earlier version of the report."""
    return report_changes.report_changes_since(spark, _production(spark, tables_dir), run_dir(spark, "report_changes_since"), COMPARED_WITH, _now())


def stream_completion_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history of completion records, kept current from a stream of snapshots."""
    out = run_dir(spark, "stream_completion_history")
    stream = streams.read_parquet_stream(spark, _landed(tables_dir, "completions"), COMPLETIONS_SCHEMA, base=tables_dir)
    completion_streams.start_completion_history(stream, f"{out}/records", f"{out}/_checkpoint").awaitTermination()
    return completion_streams.current_completion_history(spark, f"{out}/records")


def expected_final_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each report year's volume will still move through late reports and revisions."""
    return maturity.expected_final_volumes(_production(spark, tables_dir), KNOWN_UNTIL)

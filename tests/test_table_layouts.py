"""Jobs on tables stored as one file or as a folder, and on damaged input."""

from __future__ import annotations

import datetime
import io
import os
import zipfile
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from petrofold import jobs
from petrofold.columns import PRODUCTION_SCHEMA
from petrofold.functions.ids import is_standard_api
from petrofold.plans.report import affected_years
from petrofold.sources.archives import zip_listing
from petrofold.sources.store import scan_parquet_by_year
from tests.compare import normalized


@pytest.mark.parametrize("files", [None, 3])
def test_streams_read_both_layouts(spark, data_root, scratch_dir, files):
    tables = os.path.join(data_root, "sf0.001")
    if files:
        for name in ("production", "archives"):
            spark.read.parquet(f"{tables}/{name}.parquet").repartition(files).write.parquet(f"{scratch_dir}/{name}.parquet")
        tables = scratch_dir
    wells = jobs.well_summary(spark, tables).count()
    assert jobs.stream_well_summary(spark, tables).count() == wells > 0
    assert jobs.stream_archive_intake(spark, tables).count() == jobs.unpack_archives(spark, tables).select("archive_path", "member").distinct().count() > 0


def test_tables_stored_by_year(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.001")
    for name in ("production", "completions"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.partitionBy("report_year").parquet(f"{scratch_dir}/{name}.parquet")
    for job in (jobs.stream_well_summary, jobs.stream_operator_totals, jobs.stream_late_revisions, jobs.stream_completion_history):
        expected = job(spark, tables)
        assert normalized(map(tuple, job(spark, scratch_dir).select(*expected.columns).collect())) == normalized(map(tuple, expected.collect()))


def test_years_stored_with_other_types_are_widened(spark, data_root, scratch_dir):
    production = spark.read.parquet(f"{data_root}/sf0.001/production.parquet")
    for year in (2020, 2021):
        rows = production.where(F.col("report_year") == year).drop("report_year")
        rows = rows if year == 2020 else rows.withColumns({"Prod_days": F.col("Prod_days").cast("double"), "gas_prod": F.col("gas_prod").cast("int")}).drop("water_prod")
        rows.write.parquet(f"{scratch_dir}/production.parquet/report_year={year}")
    found = jobs.scan_parquet_by_year(spark, scratch_dir)
    assert [(f.name, f.dataType) for f in found.schema] == [(f.name, f.dataType) for f in PRODUCTION_SCHEMA]
    days = {year: production.where(F.col("report_year") == year).agg(F.sum("Prod_days")).first()[0] for year in (2020, 2021)}
    assert {r.report_year: r.days for r in found.groupBy("report_year").agg(F.sum("Prod_days").alias("days")).collect()} == days


def test_damaged_zips_are_unreadable():
    # Made-up content; one byte of the packed data is flipped, then a member is marked as encrypted.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("a.mdb", b"well data " * 500)
    good = buffer.getvalue()
    flipped = bytearray(good)
    flipped[36] ^= 0xFF
    locked = bytearray(good)
    locked[6] |= 1
    locked[good.index(b"PK\x01\x02") + 8] |= 1
    assert zip_listing(pa.py_buffer(good)) == [("a.mdb", 5000, sha256(b"well data " * 500).hexdigest())]
    assert zip_listing(pa.py_buffer(bytes(flipped))) is None and zip_listing(pa.py_buffer(bytes(locked))) is None and zip_listing(None) is None


def test_ids_with_a_final_newline_are_not_standard(spark):
    rows = spark.createDataFrame([("05-001-00001-00",), ("05-001-00001-00\n",)], "id string")
    assert [r[0] for r in rows.select(is_standard_api("id")).collect()] == [True, False]


def test_revision_cut_off_ignores_the_time_zone(spark):
    since = datetime.datetime(2026, 1, 1)
    rows = spark.createDataFrame([(2024, since), (2025, since + datetime.timedelta(hours=1))], "report_year int, revised_at timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Denver")
        assert [r.report_year for r in affected_years(rows, since).collect()] == [2025]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_stored_columns_survive_a_year_without_them(spark, scratch_dir):
    path = f"{scratch_dir}/stored"
    spark.sql("select 1 as oil_prod, 2.5D as water_prod").write.parquet(f"{path}/report_year=2020")
    spark.sql("select 3.5D as oil_prod").write.parquet(f"{path}/report_year=2021")
    for years in (None, [2020, 2021, 2022]):
        found = scan_parquet_by_year(spark, path, PRODUCTION_SCHEMA, years)
        assert {(r.report_year, r.oil_prod, r.water_prod) for r in found.collect()} == {(2020, 1.0, 2.5), (2021, 3.5, None)}

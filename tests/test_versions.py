"""Versioned stages: gating on hashes, manifests written last, reruns."""

from __future__ import annotations

import datetime
import hashlib
import io
import json
import os
import zipfile

import pytest

from pyspark.sql import functions as F

from petrofold.plans import report
from petrofold.sources.tables import read_table


def _zip(name: str, data: bytes) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr(name, data)
    return buf.getvalue()


def _archives(spark):
    # Made-up archives for the test.
    rows = []
    for year in (2021, 2022):
        stem = f"co {year} Annual Production Summary-xp"
        content = _zip(stem + ".mdb", f"db {year}".encode() * 50)
        rows.append((f"/land/{stem}.zip", datetime.datetime(2024, 1, 1), len(content), content))
    return spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length bigint, content binary")


def test_refresh_stored_summary_replaces_affected_years(spark, data_root, scratch_dir):
    production = read_table(spark, os.path.join(data_root, "odd"), "production")
    store = os.path.join(scratch_dir, "summary")
    full = report.well_summary(production)
    full.withColumn("version", F.lit("20240101-000000")).write.partitionBy("report_year", "version").parquet(store)
    since = datetime.datetime(2026, 1, 1)
    affected = {r[0] for r in report.affected_years(production, since).collect()}
    marker = production.withColumn("oil_prod", F.col("oil_prod") + 1)
    report.refresh_stored_summary(marker, store, since, "20240201-000000")
    stored = report.read_stored_summary(spark, store)
    assert stored.count() == full.count()
    before = {r.report_year: r.c for r in full.groupBy("report_year").agg(F.sum("oil_prod").alias("c")).collect()}
    after = {r.report_year: r.c for r in stored.groupBy("report_year").agg(F.sum("oil_prod").alias("c")).collect()}
    assert affected and set(after) == set(before)
    for y in before:
        if y in affected:
            assert after[y] != before[y]
        else:
            assert after[y] == before[y]

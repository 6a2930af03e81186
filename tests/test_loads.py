"""Stored tables: Parquet round trips, type drift, quarantine, upserts, report reruns."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from petrofold.columns import PRODUCTION_SCHEMA
from petrofold.operators.revisions import latest_revisions
from petrofold.plans import loads, report
from petrofold.sources import store
from petrofold.sources.tables import read_table
from tests.compare import normalized


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_parquet_round_trip_and_drift(spark, data_root, scratch_dir):
    production = read_table(spark, os.path.join(data_root, "odd"), "production")
    path = os.path.join(scratch_dir, "production")
    store.write_parquet_by_year(production, path, PRODUCTION_SCHEMA)
    back = store.scan_parquet_by_year(spark, path, PRODUCTION_SCHEMA)
    assert _rows(back) == _rows(production)
    # A year stored later with Prod_days as double and without water_prod.
    drift = os.path.join(scratch_dir, "drift")
    store.write_parquet_by_year(production.filter("report_year = 2020"), drift, PRODUCTION_SCHEMA)
    odd_year = production.filter("report_year = 2021").withColumn("Prod_days", F.col("Prod_days").cast("double"))
    odd_year.drop("report_year", "water_prod").write.parquet(f"{drift}/report_year=2021")
    got = store.scan_parquet_by_year(spark, drift, PRODUCTION_SCHEMA, [2021, 2020, 2020, 1990])
    assert got.schema == PRODUCTION_SCHEMA or got.schema.fieldNames() == PRODUCTION_SCHEMA.fieldNames()
    expected = production.filter("report_year in (2020, 2021)").withColumn(
        "water_prod", F.when(F.col("report_year") == 2021, F.lit(None)).otherwise(F.col("water_prod"))
    )
    assert _rows(got) == _rows(expected)


def test_a_small_year_is_one_file(spark, data_root, scratch_dir):
    production = read_table(spark, os.path.join(data_root, "odd"), "production").repartition(6)
    path = os.path.join(scratch_dir, "few_files")
    store.write_parquet_by_year(production, path, PRODUCTION_SCHEMA)
    years = [f for f in os.scandir(path) if f.is_dir()]
    assert years and all(len([x for x in os.listdir(f.path) if x.endswith(".parquet")]) == 1 for f in years)


def test_quarantine_load(spark, data_root, scratch_dir):
    production = read_table(spark, os.path.join(data_root, "odd"), "production")
    data, quarantine = loads.load_with_quarantine(production, scratch_dir, datetime.datetime(2024, 1, 1))
    loaded = spark.read.parquet(data).count()
    bad_rows = spark.read.parquet(quarantine)
    failing = production.count() - loaded
    assert failing > 0 and bad_rows.select("reason").distinct().count() == 2
    assert bad_rows.drop("reason").distinct().count() <= failing

"""Approximate counts, quantiles and samples against exact answers."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from petrofold.operators import approx, cleaning
from petrofold.plans import report
from petrofold.sources.tables import read_table


@pytest.mark.parametrize("rsd", [None, approx.DISTINCT_RSD])
def test_distinct_wells_within_bounds(spark, data_root, rsd):
    production = read_table(spark, os.path.join(data_root, "sf0.01"), "production")
    keyed = cleaning.with_api_number(production)
    est = {(r.report_year, r.operator_num): r.wells_estimate
           for r in approx.approx_distinct_wells_by_operator(keyed, rsd).collect()}
    exact = {
        (r.report_year, r.operator_num): r.n
        for r in keyed.filter(F.col("operator_num").isNotNull() & F.col("API_num").isNotNull())
        .groupBy("report_year", "operator_num").agg(F.count_distinct("API_num").alias("n")).collect()
    }
    assert set(est) == set(exact)
    for k, n in exact.items():
        tol = 5 if n < 100 else 0.05 * n
        assert abs(est[k] - n) <= tol, (k, est[k], n)


def test_quantiles_within_rank_error(spark, data_root):
    wells = report.well_summary(read_table(spark, os.path.join(data_root, "sf0.01"), "production"))
    q = {r.report_year: r for r in approx.approx_boe_quantiles_by_year(wells).collect()}
    values = defaultdict(list)
    for r in wells.select("report_year", "boe_prod").collect():
        if r.boe_prod is not None and not math.isnan(r.boe_prod):
            values[r.report_year].append(r.boe_prod)
    for year, vals in values.items():
        vals.sort()
        n = len(vals)
        for p, got in ((0.5, q[year].p50), (0.9, q[year].p90), (0.99, q[year].p99)):
            exact_rank = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, (year, p, got)
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n), (year, p)


def test_stratified_sample(spark, data_root):
    wells = report.well_summary(read_table(spark, os.path.join(data_root, "sf0.1"), "production"))
    sample = approx.sample_well_summary(wells, 0.01, seed=7)
    rows = sample.collect()
    keys = [(r.report_year, r.API_num) for r in rows]
    assert len(keys) == len(set(keys))
    sizes = Counter((r.report_year, r.well_type) for r in wells.select("report_year", "well_type").collect())
    got = Counter((r.report_year, r.well_type) for r in rows)
    for stratum, n in sizes.items():
        lo, hi = approx.expected_sample_bounds(n, 0.01)
        assert lo <= got.get(stratum, 0) <= hi, (stratum, n, got.get(stratum, 0))
    again = approx.sample_well_summary(wells, 0.01, seed=7)
    assert sorted(keys, key=str) == sorted(((r.report_year, r.API_num) for r in again.collect()), key=str)
    other = approx.sample_well_summary(wells, 0.01, seed=8)
    assert set(keys) != {(r.report_year, r.API_num) for r in other.collect()}
    full = {tuple(r) for r in wells.collect() if (r.report_year, r.API_num) in set(keys)}
    assert len(full) == len(rows)


def test_rows_of_small_strata_can_be_drawn(spark):
    # 2000 made-up strata of 20 rows: a tenth of a row each at 0.5%.
    rows = spark.range(40_000).selectExpr("id", "id % 2000 as stratum")
    sizes = approx.stratified_sample(rows, ["stratum"], ["id"], 0.005, seed=3).groupBy("stratum").count().collect()
    assert 140 < len(sizes) < 260
    assert {r["count"] for r in sizes} == {1}

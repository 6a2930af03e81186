"""Operator groups, decline fits, forecasts and anomaly flags."""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import functions as F

from petrofold.operators import decline, graph
from petrofold.plans import report
from petrofold.sources.tables import read_table


def _wells(spark, data_root, folder="sf0.01"):
    return report.well_summary(read_table(spark, os.path.join(data_root, folder), "production"))


def test_operator_groups_match_union_find(spark, data_root):
    wells = _wells(spark, data_root, "odd")
    got = {r.operator_num: (r.group_id, r.group_size) for r in graph.operator_transfer_groups(spark, wells).collect()}
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_well = {}
    for r in wells.filter(F.col("API_num").isNotNull() & F.col("operator_num").isNotNull()).collect():
        parent.setdefault(r.operator_num, r.operator_num)
        by_well.setdefault(r.API_num, []).append(r.operator_num)
    for ops in by_well.values():
        for o in ops[1:]:
            a, b = find(ops[0]), find(o)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for o in parent:
        groups.setdefault(find(o), []).append(o)
    expected = {o: (min(m), len(m)) for m in groups.values() for o in m}
    assert got == expected
    assert any(size > 1 for _, size in got.values())


def test_exponential_fit_matches_polyfit(spark, data_root):
    wells = _wells(spark, data_root)
    fits = {r.API_num: r for r in decline.exponential_decline_fit(wells).collect()}
    pts = {}
    for r in decline.decline_points(wells).collect():
        pts.setdefault(r.API_num, []).append((r.report_year, r.boe_prod))
    checked = 0
    for api, p in pts.items():
        if len(p) < 3:
            assert api not in fits
            continue
        t = np.array([y for y, _ in p], dtype=float)
        first = t.min()
        slope, intercept = np.polyfit(t - first, np.log([v for _, v in p]), 1)
        f = fits[api]
        assert f.years_used == len(p) and f.first_year == first
        assert math.isclose(f.decline, -slope, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(f.initial_rate, math.exp(intercept), rel_tol=1e-6)
        checked += 1
    assert checked > 100


def test_hyperbolic_fit_recovers_parameters(spark):
    qi, di, b = 5000.0, 0.6, 0.8
    rows = []
    for k, (q0, d0, b0) in enumerate([(qi, di, b), (800.0, 0.3, 1.2)]):
        for t in range(12):
            rows.append((f"W{k}", 2010 + t, float(q0 / (1 + b0 * d0 * t) ** (1 / b0))))
    df = spark.createDataFrame(rows, "API_num string, report_year int, boe_prod double")
    fits = {r.API_num: r for r in decline.hyperbolic_decline_fit(df).collect()}
    w0 = fits["W0"]
    assert abs(w0.b_factor - b) < 0.06 and math.isclose(w0.initial_rate, qi, rel_tol=0.05)
    assert math.isclose(w0.initial_decline, di, rel_tol=0.1) and w0.rmse_log < 0.02
    assert abs(fits["W1"].b_factor - 1.2) < 0.06


def test_operator_groups_on_a_long_chain(spark):
    # Made-up transfers: well k passed from operator k to operator k + 1, a
    # chain far longer than the number of rounds the algorithm may take.
    n = 300
    rows = []
    for k in range(n):
        rows.append((2000, f"W{k}", 1000 + k))
        rows.append((2001, f"W{k}", 1000 + k + 1))
    rows.append((2001, "LONE", 5))
    wells = spark.createDataFrame(rows, "report_year int, API_num string, operator_num bigint")
    got = {r.operator_num: (r.group_id, r.group_size) for r in graph.operator_transfer_groups(spark, wells).collect()}
    assert got[5] == (5, 1)
    assert {got[1000 + k] for k in range(n + 1)} == {(1000, n + 1)}

"""Generated production rows: Spark's well summary against a plain-Python one."""

from __future__ import annotations

import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from petrofold.columns import MEASURES, PRODUCTION_SCHEMA
from petrofold.plans import report

ID_TEXT = st.sampled_from(["1", "01", "001", "5 ", "-1", "+2", "1234", "", None])
VOLUME = st.one_of(st.none(), st.sampled_from([0.0, -0.0, 1.5, 6.0, -3.0, 600.0, float("nan")]))
DAYS = st.one_of(st.none(), st.sampled_from([0, 10, 365, 400, -1]))
NAME = st.sampled_from(["ACME", "acme", "ZED", None])

ROW = st.tuples(
    st.sampled_from([2021, 2022]), ID_TEXT, ID_TEXT, st.sampled_from(["0", "00", None]),
    st.sampled_from(["A", "B"]), NAME, st.sampled_from([1, 2, None]), DAYS,
    *[VOLUME] * len(MEASURES),
)


def zfill(s, w):
    return None if s is None else s.zfill(w)


def brute_summary(rows):
    keyed = set()
    for r in rows:
        year, c, s, t, _f, name, op, days, *vols = r
        parts = (zfill(c, 3), zfill(s, 5), zfill(t, 2))
        api = None if None in parts else "05-" + "-".join(parts)
        # NaN never equals itself in Python; key it by a marker for the set.
        keyed.add((year, name, op, api, days, tuple("nan" if v is not None and v != v else v for v in vols)))
    groups = defaultdict(list)
    for k in keyed:
        groups[(k[0], k[3])].append(k)
    out = {}
    for key, rs in groups.items():
        sums = [0.0] * len(MEASURES)
        boe_sum, rate_sum, days_max = 0.0, 0.0, None
        for _y, _n, _o, _a, days, vols in rs:
            vals = [float("nan") if v == "nan" else (0.0 if v is None else v) for v in vols]
            sums = [a + b for a, b in zip(sums, vals)]
            boe = vals[MEASURES.index("oil_prod")] + vals[MEASURES.index("gas_prod")] / 6.0
            boe_sum += boe
            if days is not None:
                rate_sum += (boe * math.inf if boe != 0 or boe != boe else math.nan) if days == 0 else boe / days
                days_max = days if days_max is None else max(days_max, days)
        pick = min(rs, key=lambda r: (r[1] is None, r[1] or "", r[2] is None, r[2] or 0))
        out[key] = (sums, boe_sum, rate_sum, days_max, pick[1], pick[2])
    return out


def same(a, b):
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    if isinstance(a, float) and math.isinf(a):
        return a == b
    return a == b or (isinstance(a, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=25))
def test_well_summary_matches_brute_force(spark, rows):
    df = spark.createDataFrame([r + (None,) for r in rows], PRODUCTION_SCHEMA)
    got = {(r.report_year, r.API_num): r for r in report.well_summary(df).collect()}
    expected = brute_summary(rows)
    assert set(got) == set(expected)
    for key, (sums, boe, rate, days, name, op) in expected.items():
        r = got[key]
        for m, v in zip(MEASURES, sums):
            assert same(v, r[m]), (key, m, v, r[m])
        assert same(boe, r.boe_prod) and same(rate, r.BOEd), (key, boe, r.boe_prod, rate, r.BOEd)
        assert (days, name, op) == (r.Prod_days, r.name, r.operator_num)
    # Repeating every row and spreading rows over more partitions changes nothing.
    again = df.unionAll(df).repartition(7)
    regot = {(r.report_year, r.API_num): r for r in report.well_summary(again).collect()}
    assert set(regot) == set(got)
    for k, r in got.items():
        assert all(same(a, b) for a, b in zip(r, regot[k]))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet="0123456789+- a", max_size=7), min_size=1, max_size=60))
def test_zero_pad_matches_zfill(spark, texts):
    from pyspark.sql import functions as F

    from petrofold.functions import sql_text, zero_pad

    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for width in (2, 3, 5):
        rows = df.select(
            "s", zero_pad("s", width).alias("c"), F.expr(sql_text.zero_pad("s", width)).alias("q")
        ).collect()
        for r in rows:
            assert r.c == r.q == r.s.zfill(width), (r.s, width, r.c, r.q)


API = st.sampled_from(["05-001-00001-00", "05-001-00002-00", "05-001-00003-01", None])
COMPLETION = st.tuples(st.sampled_from([2021, 2022, 2023]), API, st.sampled_from(["W1", "W2", None]))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=0, max_size=15), st.lists(COMPLETION, min_size=0, max_size=10), st.booleans())
def test_report_matches_per_year_joins(spark, rows, completion_rows, producing_only):
    from collections import Counter

    from petrofold.columns import COMPLETIONS_SCHEMA

    years = [2021, 2022]
    production = spark.createDataFrame([r + (None,) for r in rows], PRODUCTION_SCHEMA)
    completions = spark.createDataFrame(
        [(y, a, None, None, w) + (None,) * 8 for y, a, w in completion_rows], COMPLETIONS_SCHEMA
    )
    got = Counter(
        (r.report_year, r.API_num, r.API_num_right, r.well_name, r.Prod_days)
        for r in report.annual_well_report(production, completions, years, producing_only).collect()
    )
    wells = [r for r in report.well_summary(production).collect() if r.report_year in years]
    latest = set((a, w) for y, a, w in completion_rows if y == max(years))
    expected = Counter()
    for y in years:
        year_wells = [w for w in wells if w.report_year == y]
        matched_right = set()
        for w in year_wells:
            partners = [c for c in latest if w.API_num is not None and c[0] == w.API_num]
            for c in partners:
                matched_right.add(c)
                expected[(y, w.API_num, c[0], c[1], w.Prod_days)] += 1
            if not partners:
                expected[(y, w.API_num, None, None, w.Prod_days)] += 1
        for c in latest - matched_right:
            expected[(y, None, c[0], c[1], None)] += 1
    if producing_only:
        expected = Counter({k: v for k, v in expected.items() if k[4] not in (None, 0)})
    assert got == expected

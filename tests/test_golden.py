"""Hand-worked well summaries and report counts on a small built table."""

from __future__ import annotations

import datetime
import math

import pytest

from petrofold.columns import COMPLETIONS_SCHEMA, PRODUCTION_SCHEMA
from petrofold.plans import report

# (year, county, seq, sidetrack, formation, name, operator, days, oil, gas); other measures null.
PRODUCTION = [
    (2022, "1", "1", "0", "A", "OLD", 30, 10, 10.0, 60.0),
    (2023, "1", "1", "0", "A", "ACME", 20, 100, 100.0, 600.0),
    (2023, "1", "1", "0", "B", "ZED", 10, 50, 50.0, 300.0),
    (2023, "1", "2", "0", "A", "ACME", 20, 10, None, 60.0),
    (2023, "1", "2", "0", "B", "ACME", 20, 10, None, 60.0),
    (2023, "1", "2", "0", "C", "ACME", 20, 10, 0.0, 60.0),
    (2023, "1", "3", "0", "A", "ACME", 20, 0, 0.0, 0.0),
    (2023, "1", "4", "0", "A", "ACME", 20, 10, 100.0, 30.0),
    (2023, "1", "5", "0", "A", "ACME", 20, 10, 6.0, 600.0),
    (2023, "1", "6", "0", "A", "ACME", 20, 10, 6.0, 6000.0),
    (2023, "1", "7", "0", "A", "ACME", 20, 10, 6.0, 6006.0),
    (2023, "1", "8", "0", "A", "ACME", 20, None, 10.0, 0.0),
    (2023, "1", "9", "0", "A", "ACME", 20, 0, 10.0, 0.0),
    (2023, "1", "9", "0", "B", None, 5, 20, 20.0, 0.0),
    (2023, "1", "10", "0", "A", "ACME", 20, 0, 0.0, 0.0),
    (2023, "1", "10", "0", "B", "ACME", 20, 20, 20.0, 0.0),
    (2023, None, "11", "0", "A", "ACME", 20, 5, 5.0, 0.0),
    (2023, "1234", "12", "0", "A", "ACME", 20, 10, 0.0, -6.0),
    (2023, "1", "13", "0", "A", "ACME", 20, 10, -10.0, 60.0),
]

INF, NAN = math.inf, math.nan

# (year, API_num, name, operator, days, oil, gas, boe, BOEd, GOR, well_type)
EXPECTED = [
    (2022, "05-001-00001-00", "OLD", 30, 10, 10, 60, 20, 2, 6, "Light Oil"),
    (2023, "05-001-00001-00", "ACME", 20, 100, 150, 900, 300, 4, 6, "Light Oil"),
    (2023, "05-001-00002-00", "ACME", 20, 10, 0, 120, 20, 2, INF, "Coal Bed Methane"),
    (2023, "05-001-00003-00", "ACME", 20, 0, 0, 0, 0, NAN, NAN, "Inactive"),
    (2023, "05-001-00004-00", "ACME", 20, 10, 100, 30, 105, 10.5, 0.3, "Heavy Oil"),
    (2023, "05-001-00005-00", "ACME", 20, 10, 6, 600, 106, 10.6, 100, "Light Oil"),
    (2023, "05-001-00006-00", "ACME", 20, 10, 6, 6000, 1006, 100.6, 1000, "Wet Gas"),
    (2023, "05-001-00007-00", "ACME", 20, 10, 6, 6006, 1007, 100.7, 1001, "Dry Gas"),
    (2023, "05-001-00008-00", "ACME", 20, None, 10, 0, 10, 0, 0, "Heavy Oil"),
    (2023, "05-001-00009-00", "ACME", 20, 20, 30, 0, 30, INF, 0, "Heavy Oil"),
    (2023, "05-001-00010-00", "ACME", 20, 20, 20, 0, 20, NAN, 0, "Heavy Oil"),
    (2023, None, "ACME", 20, 5, 5, 0, 5, 1, 0, "Heavy Oil"),
    (2023, "05-1234-00012-00", "ACME", 20, 10, 0, -6, -1, -0.1, -INF, "Heavy Oil"),
    (2023, "05-001-00013-00", "ACME", 20, 10, -10, 60, 0, 0, -6, "Inactive"),
]

# (year, API_num, well_name, first_prod_date, gas_type)
COMPLETIONS = [
    (2022, "05-001-00001-00", "W1-OLD", datetime.date(2019, 1, 1), None),
    (2022, "05-001-00004-00", "W4-OLD", datetime.date(2019, 1, 1), None),
    (2023, "05-001-00001-00", "W1", datetime.date(2019, 1, 1), None),
    (2023, "05-001-00001-00", "W1", datetime.date(2019, 1, 1), None),
    (2023, "05-001-00001-00", "W1", datetime.date(2021, 6, 1), None),
    (2023, "05-001-00002-00", "W2", datetime.date(2020, 3, 1), "CO2"),
    (2023, "05-001-00003-00", "W3", None, None),
    (2023, "05-001-00099-00", "W99", None, None),
    (2023, None, "WNULL", None, None),
]


def production_df(spark):
    rows = []
    for y, c, s, t, f, name, op, days, oil, gas in PRODUCTION:
        rows.append((y, c, s, t, f, name, op, days) + (None,) * 8 + (gas, oil, None, None))
    return spark.createDataFrame(rows, PRODUCTION_SCHEMA)


def completions_df(spark):
    rows = []
    for y, api, wn, fpd, gt in COMPLETIONS:
        rows.append((y, api, None, None, wn, None, None, None, None, fpd, gt, None, None))
    return spark.createDataFrame(rows, COMPLETIONS_SCHEMA)


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(b, float) and math.isnan(b):
        return isinstance(a, float) and math.isnan(a)
    if isinstance(b, (int, float)) and not isinstance(b, bool):
        return a == pytest.approx(b)
    return a == b


def test_golden_well_summary(spark):
    got = report.well_summary(production_df(spark)).collect()
    assert len(got) == len(EXPECTED)
    by_key = {(r.report_year, r.API_num): r for r in got}
    for exp in EXPECTED:
        r = by_key[(exp[0], exp[1])]
        actual = (r.report_year, r.API_num, r.name, r.operator_num, r.Prod_days, r.oil_prod, r.gas_prod,
                  r.boe_prod, r.BOEd, r.GOR, r.well_type)
        for a, b in zip(actual, exp):
            assert _same(a, b), (exp, actual)
        # The other nine measures were all null: they sum to zero.
        assert r.water_prod == 0.0 and r.gas_sales == 0.0


@pytest.mark.parametrize("producing_only,counts", [(False, {2022: 6, 2023: 16}), (True, {2022: 2, 2023: 12})])
def test_golden_report_counts(spark, producing_only, counts):
    rep = report.annual_well_report(production_df(spark), completions_df(spark), [2022, 2023], producing_only)
    rows = rep.collect()
    got = {}
    for r in rows:
        got[r.report_year] = got.get(r.report_year, 0) + 1
    assert got == counts
    names = {r.well_name for r in rows}
    assert "W1-OLD" not in names and "W4-OLD" not in names
    w1 = [r for r in rows if r.API_num == "05-001-00001-00"]
    assert len(w1) == 4 and {r.well_name for r in w1} == {"W1"}
    if producing_only:
        assert any(r.gas_type == "CO2" for r in rows)
        assert not any(r.well_name in ("W99", "WNULL", "W3") for r in rows)
    else:
        for y in (2022, 2023):
            assert {r.well_name for r in rows if r.report_year == y and r.API_num is None} >= {"W99", "WNULL"}
        null_key = [r for r in rows if r.report_year == 2023 and r.API_num is None and r.boe_prod is not None]
        assert len(null_key) == 1 and null_key[0].well_name is None

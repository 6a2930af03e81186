"""Volumes as known in later years, and the growth still to come, by hand."""

from __future__ import annotations

import datetime

import pytest

from petrofold.columns import PRODUCTION_SCHEMA
from petrofold.operators.maturity import expected_final_volumes, known_volumes


def _table(spark, rows):
    """Made-up production rows: report year, well, oil, year of the revision (or None), formation."""
    names = spark.createDataFrame([], PRODUCTION_SCHEMA).columns
    filled = []
    for year, well, oil, revised, formation in rows:
        row = dict.fromkeys(names) | {"report_year": year, "api_county_code": "1", "api_seq_num": well, "sidetrack_num": "0", "formation": formation, "oil_prod": oil}
        filled.append(tuple((row | {"revised_at": revised and datetime.datetime(revised, 6, 1)}).values()))
    return spark.createDataFrame(filled, PRODUCTION_SCHEMA)


ROWS = [
    (2020, "1", 100.0, None, "A"),
    (2020, "1", 150.0, 2022, "A"),
    (2020, "2", 50.0, 2021, "A"),
    (2020, "2", 50.0, 2021, "A"),
    (2020, "3", float("nan"), None, "A"),
    (2021, "1", 80.0, 2022, "A"),
    (2022, "1", 40.0, 2021, "A"),
    (2022, None, 5.0, None, "A"),
    (2022, None, 7.0, 2023, "A"),
    (2022, "9", 9.0, 2024, None),
    (2023, "1", 10.0, None, "A"),
]


def test_volumes_as_known_in_later_years(spark):
    got = {(r[0], r[1]): r[2] for r in known_volumes(_table(spark, ROWS), 2023).collect()}
    assert got == {(2020, 1): 150.0, (2020, 2): 200.0, (2020, 3): 200.0, (2021, 1): 80.0, (2021, 2): 80.0, (2022, 1): 52.0}


def test_growth_still_to_come(spark):
    got = {r[0]: tuple(r)[1:] for r in expected_final_volumes(_table(spark, ROWS), 2023).collect()}
    # From the first to the second year of knowledge: (200 + 80) / (150 + 80); then 200 / 200.
    assert got == {2020: (3, 200.0, 200.0), 2021: (2, 80.0, 80.0), 2022: (1, 52.0, pytest.approx(52 * 280 / 230))}


def test_years_without_usable_rows_and_empty_tables(spark):
    only_nan = _table(spark, [(2020, "3", float("nan"), None, "A")])
    assert [tuple(r) for r in expected_final_volumes(only_nan, 2023).collect()] == [(2020, 3, 0.0, 0.0)]
    assert expected_final_volumes(_table(spark, []), 2023).collect() == []

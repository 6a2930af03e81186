"""Column functions: padding, ids, IEEE division, classification, names."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from petrofold.functions import api_number, ieee_divide, well_type, zero_pad
from petrofold.functions.text import normal_name, normal_name_text


@pytest.mark.parametrize(
    "text,width,expected",
    [("5", 3, "005"), ("005", 3, "005"), ("1234", 3, "1234"), ("-1", 3, "-01"), ("+7", 3, "+07"),
     ("-1", 2, "-1"), ("5 ", 3, "05 "), ("", 2, "00"), (None, 3, None), ("-", 3, "-00")],
)
def test_zero_pad(spark, text, width, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(zero_pad("s", width)).first()[0] == expected
    assert expected is None or expected == text.zfill(width)


def test_api_number_null_part(spark):
    df = spark.createDataFrame([("1", "2", "0"), ("1", None, "0"), ("12", "34567", "1")], "c string, s string, t string")
    got = [r[0] for r in df.select(api_number("c", "s", "t")).collect()]
    assert got == ["05-001-00002-00", None, "05-012-34567-01"]


def test_ieee_divide(spark):
    df = spark.createDataFrame(
        [(1.0, 0.0), (-1.0, 0.0), (0.0, 0.0), (None, 0.0), (1.0, None), (6.0, 3.0), (float("nan"), 0.0)],
        "n double, d double",
    )
    got = [r[0] for r in df.select(ieee_divide("n", "d")).collect()]
    assert got[0] == math.inf and got[1] == -math.inf and math.isnan(got[2])
    assert got[3] is None and got[4] is None and got[5] == 2.0 and math.isnan(got[6])


def test_well_type_nan_gas_is_not_coal_bed(spark):
    df = spark.createDataFrame([(1.0, 0.0, float("nan"), float("nan"))], "b double, o double, g double, r double")
    assert df.select(well_type("b", "o", "g", "r")).first()[0] == "Dry Gas"


def test_normal_name(spark):
    # Made-up operator spellings for the test.
    raw = ["  Acme  Oil  co ", "ACME OIL CO", "Ácme oil", "Ａcme oil co"]
    assert normal_name_text(raw[0]) == "ACME OIL CO"
    assert normal_name_text(raw[2]) == "ÁCME OIL"
    assert normal_name_text(raw[3]) == "ACME OIL CO"
    df = spark.createDataFrame([(r,) for r in raw] + [(None,)], "n string")
    got = [r[0] for r in df.select(normal_name(F.col("n"))).collect()]
    assert got == [normal_name_text(r) for r in raw] + [None]


def test_sql_text_matches_column_functions(spark, data_root):
    import os

    from petrofold.functions import boe, sql_text
    from petrofold.sources.tables import read_table

    production = read_table(spark, os.path.join(data_root, "odd"), "production")
    both = production.select(
        api_number().alias("a1"),
        F.expr(sql_text.api_number()).alias("a2"),
        ieee_divide("gas_prod", "oil_prod").alias("d1"),
        F.expr(sql_text.ieee_divide("gas_prod", "oil_prod")).alias("d2"),
        boe("oil_prod", "gas_prod").alias("b1"),
        F.expr(sql_text.boe("oil_prod", "gas_prod")).alias("b2"),
        well_type("water_prod", "oil_prod", "gas_prod", "oil_adjustment").alias("t1"),
        F.expr(sql_text.well_type("water_prod", "oil_prod", "gas_prod", "oil_adjustment")).alias("t2"),
    )
    differ = both.filter(
        ~F.col("a1").eqNullSafe(F.col("a2"))
        | ~F.col("d1").eqNullSafe(F.col("d2"))
        | ~F.col("b1").eqNullSafe(F.col("b2"))
        | ~F.col("t1").eqNullSafe(F.col("t2"))
    )
    assert differ.count() == 0
    assert both.filter(F.col("a1").isNull()).count() > 0

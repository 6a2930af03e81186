"""Rollup of formation rows to one row per well and report year.

The sums, the operator pick and the producing days are computed in one
aggregation so that Spark plans a single partial/final aggregate pair. The
partial step runs before the shuffle, so a hot well id (all null keys of a
year form one group) is pre-aggregated on every mapper instead of landing
whole in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petrofold.columns import PRODUCTION_FILL, PRODUCTION_KEEP
from petrofold.functions.ids import STATE_PREFIX
from petrofold.functions import sql_text as S
from petrofold.operators.cleaning import dedup_rows, keep_columns, typed_zero_sql

WELL_KEY = ("report_year", "API_num")


def dedup_rows_by_well(rows: DataFrame) -> DataFrame:
    """The rows of :func:`dedup_rows`, each well's and year's together and in order.

    The rollup can follow without another shuffle or sort, and a task sorts
    its rows once, where it would otherwise hold them in a hash table and in
    a sort at the same time. All rows of a well and year go to one task, which
    sorts on disk those that exceed its memory.
    """
    repeats = Window.partitionBy(*WELL_KEY, *[c for c in rows.columns if c not in WELL_KEY]).orderBy("report_year")
    return rows.repartition(*WELL_KEY).withColumn("_copy", F.row_number().over(repeats)).where("_copy = 1").drop("_copy")


def formation_rows(
    production: DataFrame,
    keep: Sequence[str] = PRODUCTION_KEEP,
    fill: Sequence[str] = PRODUCTION_FILL,
    state_prefix: str = STATE_PREFIX,
    dedup: Callable[[DataFrame], DataFrame] = dedup_rows,
) -> DataFrame:
    """Keyed, projected, de-duplicated and zero-filled rows with per-row rates.

    Adds ``boe_prod`` (oil plus gas over six) and ``BOEd`` (that over
    ``Prod_days``, IEEE division) to each formation row. The order matters:
    repeats are dropped after projecting and before filling. Filling and the
    rates are one projection, so the plan stays short.
    """
    deduped = dedup(keep_columns(production, keep, state_prefix))
    types = dict((f.name, f.dataType) for f in deduped.schema.fields)
    missing = [c for c in fill if c not in types]
    if missing:
        raise ValueError(f"fill columns not in the frame: {missing}")
    filled = {c: f"coalesce({S.name(c)}, {typed_zero_sql(types[c])})" for c in fill}

    def value(c: str) -> str:
        return filled.get(c, S.name(c))

    row_boe = S.boe(value("oil_prod"), value("gas_prod"))
    cols = [f"{value(c)} AS {S.name(c)}" for c in deduped.columns]
    return deduped.selectExpr(*cols, f"{row_boe} AS boe_prod", f"{S.ieee_divide(row_boe, S.name('Prod_days'))} AS BOEd")


def sum_or_zero(c: str, alias: str | None = None) -> Column:
    """Sum of a column that is 0, not null, for a group without a non-null value."""
    return F.expr(f"coalesce(sum({S.name(c)}), 0D) AS {S.name(alias or c)}")


# The smallest (name, operator_num) with nulls last, both from one row.
_OPERATOR_PICK = (
    "min(named_struct('name_null', `name` IS NULL, 'name', `name`, "
    "'op_null', `operator_num` IS NULL, 'operator_num', `operator_num`))"
)


def _operator_pick() -> Column:
    return F.expr(_OPERATOR_PICK)


def well_totals(rows: DataFrame, fill: Sequence[str] = PRODUCTION_FILL) -> DataFrame:
    """Sum each filled measure, ``boe_prod`` and ``BOEd`` per well and year."""
    sums = [sum_or_zero(c) for c in (*fill, "boe_prod", "BOEd")]
    return rows.groupBy(*WELL_KEY).agg(*sums)


def well_operator(rows: DataFrame) -> DataFrame:
    """One operator name and number per well and year, taken from one row.

    The row smallest by name then number wins, nulls last, text in code-point
    order, so the pick is deterministic whatever the row order.
    """
    return (
        rows.groupBy(*WELL_KEY)
        .agg(_operator_pick().alias("_op"))
        .select(*WELL_KEY, F.col("_op.name").alias("name"), F.col("_op.operator_num").alias("operator_num"))
    )


def well_producing_days(rows: DataFrame) -> DataFrame:
    """The greatest ``Prod_days`` over a well's rows; null if all are null."""
    return rows.groupBy(*WELL_KEY).agg(F.max("Prod_days").alias("Prod_days"))


def well_aggregates(fill: Sequence[str] = PRODUCTION_FILL) -> list[Column]:
    """The rollup's aggregates: sums, the operator pick (``_op``) and the greatest days.

    Shared by the batch and the streaming summaries so both compute the same.
    """
    sums = [sum_or_zero(c) for c in (*fill, "boe_prod", "BOEd")]
    return [*sums, F.expr(f"{_OPERATOR_PICK} AS _op"), F.expr("max(`Prod_days`) AS `Prod_days`")]


def finish_wells(agg: DataFrame, fill: Sequence[str] = PRODUCTION_FILL) -> DataFrame:
    """Name, operator, gas-oil ratio and type from aggregated well rows, in output order."""
    gor = S.ieee_divide("`gas_prod`", "`oil_prod`")
    return agg.selectExpr(
        *[S.name(c) for c in (*WELL_KEY, *fill, "boe_prod", "BOEd")],
        "_op.name AS name",
        "_op.operator_num AS operator_num",
        "`Prod_days`",
        f"{gor} AS GOR",
        f"{S.well_type('`boe_prod`', '`oil_prod`', '`gas_prod`', gor)} AS well_type",
    )


def summarize_wells(rows: DataFrame, fill: Sequence[str] = PRODUCTION_FILL) -> DataFrame:
    """Roll formation rows up to wells, then add the gas-oil ratio and type.

    Output columns: report_year, API_num, the filled measures, boe_prod,
    BOEd, name, operator_num, Prod_days, GOR, well_type.
    """
    return finish_wells(rows.groupBy(*WELL_KEY).agg(*well_aggregates(fill)), fill)

"""The report's row expressions as Spark SQL text.

The well summary runs inside every report job, and building its plan from
Column objects costs thousands of py4j round trips on the driver. Written as
SQL text, each expression is one call (``F.expr`` / ``selectExpr``). The
rules are the same as the Column functions in :mod:`petrofold.functions`;
the tests hold both forms to the same results.
"""

from __future__ import annotations

from petrofold.functions.ids import COUNTY_WIDTH, SEQ_WIDTH, SIDETRACK_WIDTH, STATE_PREFIX
from petrofold.functions.measures import (
    COAL_BED_METHANE,
    DRY_GAS,
    HEAVY_OIL,
    HEAVY_OIL_MAX_GOR,
    INACTIVE,
    LIGHT_OIL,
    LIGHT_OIL_MAX_GOR,
    MCF_PER_BOE,
    WET_GAS,
    WET_GAS_MAX_GOR,
)


def name(c: str) -> str:
    """A column name quoted for SQL."""
    return "`" + c.replace("`", "``") + "`"


def text(value: str) -> str:
    """A string literal (backslash and quote escaped)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def zero_pad(e: str, width: int) -> str:
    """Zero padding to ``width`` after a leading sign, never truncating."""
    return (
        f"CASE WHEN length({e}) >= {width} THEN {e} "
        f"WHEN startswith({e}, '+') OR startswith({e}, '-') "
        f"THEN concat(substring({e}, 1, 1), lpad(substring({e}, 2, {width}), {width - 1}, '0')) "
        f"ELSE lpad({e}, {width}, '0') END"
    )


def api_number(
    county: str = "api_county_code",
    seq: str = "api_seq_num",
    sidetrack: str = "sidetrack_num",
    state_prefix: str = STATE_PREFIX,
) -> str:
    """'SS-CCC-SSSSS-TT' from three id columns; null if any part is null."""
    return (
        f"concat({text(state_prefix + '-')}, {zero_pad(name(county), COUNTY_WIDTH)}, '-', "
        f"{zero_pad(name(seq), SEQ_WIDTH)}, '-', {zero_pad(name(sidetrack), SIDETRACK_WIDTH)})"
    )


def ieee_divide(num: str, den: str) -> str:
    """IEEE division of two expressions: x/0 is +-inf by sign, 0/0 NaN, null stays null."""
    n, d = f"CAST(({num}) AS DOUBLE)", f"CAST(({den}) AS DOUBLE)"
    return f"CASE WHEN {d} = 0 THEN {n} * double('inf') ELSE {n} / {d} END"


def boe(oil: str, gas: str) -> str:
    """Oil plus gas over six, in double precision."""
    return f"(CAST(({oil}) AS DOUBLE) + CAST(({gas}) AS DOUBLE) / {MCF_PER_BOE!r})"


def well_type(boe_e: str, oil: str, gas: str, gor: str) -> str:
    """The first matching well type; NaN satisfies no comparison."""
    return (
        f"CASE WHEN ({boe_e}) = 0 THEN {text(INACTIVE)} "
        f"WHEN ({oil}) = 0 AND ({gas}) > 0 AND NOT isnan({gas}) THEN {text(COAL_BED_METHANE)} "
        f"WHEN ({gor}) <= {HEAVY_OIL_MAX_GOR!r} THEN {text(HEAVY_OIL)} "
        f"WHEN ({gor}) <= {LIGHT_OIL_MAX_GOR!r} THEN {text(LIGHT_OIL)} "
        f"WHEN ({gor}) <= {WET_GAS_MAX_GOR!r} THEN {text(WET_GAS)} "
        f"ELSE {text(DRY_GAS)} END"
    )

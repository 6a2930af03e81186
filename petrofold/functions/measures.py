"""Volume arithmetic: oil equivalent, rates, ratios and well types.

Spark runs in ANSI mode, where a division by zero raises and where NaN
compares greater than every number. Production data divides by zero all the
time (every gas-only well), so the helpers here follow IEEE rules instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thousand cubic feet of gas per barrel of oil equivalent.
MCF_PER_BOE = 6.0

# Well type labels, checked in this order; the first that holds wins.
INACTIVE = "Inactive"
COAL_BED_METHANE = "Coal Bed Methane"
HEAVY_OIL = "Heavy Oil"
LIGHT_OIL = "Light Oil"
WET_GAS = "Wet Gas"
DRY_GAS = "Dry Gas"
WELL_TYPES = (INACTIVE, COAL_BED_METHANE, HEAVY_OIL, LIGHT_OIL, WET_GAS, DRY_GAS)

# Upper gas-oil ratio bounds (inclusive) of the oil and wet gas types.
HEAVY_OIL_MAX_GOR = 0.3
LIGHT_OIL_MAX_GOR = 100.0
WET_GAS_MAX_GOR = 1000.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ieee_divide(num: Column | str, den: Column | str) -> Column:
    """``num / den`` in double precision with IEEE results and never an error.

    x/0 is +inf or -inf by the sign of x, 0/0 and NaN/0 are NaN, and a null on
    either side gives null.
    """
    n = _col(num).cast("double")
    d = _col(den).cast("double")
    return F.when(d == 0, n * F.lit(float("inf"))).otherwise(n / d)


def gt(c: Column | str, value: float) -> Column:
    """``c > value`` where NaN is not greater than anything (IEEE)."""
    x = _col(c)
    return (x > value) & ~F.isnan(x)


def boe(oil: Column | str = "oil_prod", gas: Column | str = "gas_prod") -> Column:
    """Barrels of oil equivalent: oil plus gas over six."""
    return _col(oil).cast("double") + _col(gas).cast("double") / MCF_PER_BOE


def boe_per_day(boe_col: Column | str = "boe_prod", days: Column | str = "Prod_days") -> Column:
    """Daily oil-equivalent rate of one formation row."""
    return ieee_divide(boe_col, days)


def gas_oil_ratio(gas: Column | str = "gas_prod", oil: Column | str = "oil_prod") -> Column:
    """MCF of gas per barrel of oil."""
    return ieee_divide(gas, oil)


def well_type(
    boe_col: Column | str = "boe_prod",
    oil: Column | str = "oil_prod",
    gas: Column | str = "gas_prod",
    gor: Column | str = "GOR",
) -> Column:
    """Classify a well-year from its totals; the first matching rule wins.

    A NaN ratio satisfies no bound and falls through to dry gas.
    """
    b, o, g, r = _col(boe_col), _col(oil), _col(gas), _col(gor)
    return (
        F.when(b == 0, INACTIVE)
        .when((o == 0) & gt(g, 0.0), COAL_BED_METHANE)
        .when(r <= HEAVY_OIL_MAX_GOR, HEAVY_OIL)
        .when(r <= LIGHT_OIL_MAX_GOR, LIGHT_OIL)
        .when(r <= WET_GAS_MAX_GOR, WET_GAS)
        .otherwise(DRY_GAS)
    )

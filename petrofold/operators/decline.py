"""Decline curves and next-year forecasts of well oil-equivalent volumes.

The exponential fit is ordinary least squares on ln(volume) against years,
written as grouped sums so it runs entirely in the JVM. The hyperbolic
(Arps) fit is nonlinear and runs in NumPy inside a vectorized UDF over
batches of wells; a well has at most one point per report year, so each
well's points fit in one small array.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petrofold.functions.measures import gt

MIN_POINTS = 3


def decline_points(wells: DataFrame) -> DataFrame:
    """(API_num, report_year, boe_prod) of years with finite oil equivalent above zero."""
    finite = gt("boe_prod", 0.0) & (F.col("boe_prod") != float("inf"))
    return wells.filter(F.col("API_num").isNotNull() & finite).select("API_num", "report_year", "boe_prod")


def exponential_decline_fit(wells: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """Fit ln(boe) = a - D * t per well, t counted from the well's first fitted year.

    Output: API_num, years_used, first_year, initial_rate = exp(a), decline = D
    (per year; negative means growth). Wells with fewer than ``min_points``
    years are left out.
    """
    pts = decline_points(wells).select(
        "API_num", F.col("report_year").cast("double").alias("x"), F.log("boe_prod").alias("y")
    )
    s = pts.groupBy("API_num").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("x").alias("f"),
        F.sum("x").alias("sx"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
    ).filter(F.col("n") >= min_points)
    n, f = F.col("n"), F.col("f")
    st = F.col("sx") - n * f
    stt = F.col("sxx") - 2 * f * F.col("sx") + n * f * f
    sty = F.col("sxy") - f * F.col("sy")
    slope = (n * sty - st * F.col("sy")) / (n * stt - st * st)
    intercept = (F.col("sy") - slope * st) / n
    return s.select(
        "API_num",
        F.col("n").alias("years_used"),
        F.col("f").cast("int").alias("first_year"),
        F.exp(intercept).alias("initial_rate"),
        (-slope).alias("decline"),
    )


# Arps exponent grid searched by the hyperbolic fit (b = 0 is exponential).
B_GRID = np.round(np.linspace(0.05, 2.0, 40), 4)


def _fit_hyperbolic(t: np.ndarray, logq: np.ndarray, size: np.ndarray) -> list[np.ndarray]:
    """Best (qi, Di, b, rmse of ln q) of q = qi / (1 + b Di t)^(1/b) over the b grid, for many wells at once.

    Well i has the next ``size[i]`` points. For a fixed b, q^-b is linear in
    t, so each grid point is a linear least squares fit; the grid point with
    the smallest error in ln q wins.
    """
    first = np.cumsum(size) - size

    def mean(x: np.ndarray) -> np.ndarray:
        return np.add.reduceat(x, first) / size

    def each(x: np.ndarray) -> np.ndarray:
        return np.repeat(x, size)

    level, middle = mean(logq), mean(t)
    dt = t - each(middle)
    spread = mean(dt * dt)
    best = [np.exp(level), np.zeros(len(size)), np.full(len(size), B_GRID[0]), np.sqrt(mean((logq - each(level)) ** 2))]
    # A curve that is not positive at every point of a well gives no number and never wins.
    with np.errstate(all="ignore"):
        for b in B_GRID:
            z = np.exp(-b * logq)
            c1 = mean(dt * (z - each(mean(z)))) / spread
            c0 = mean(z) - c1 * middle
            c0[c0 <= 0] = np.nan
            base = 1.0 + each(c1 / c0) * t
            base[base <= 0] = np.nan
            qi = c0 ** (-1.0 / b)
            rmse = np.sqrt(mean((logq - each(np.log(qi)) + np.log(base) / b) ** 2))
            found = [qi, c1 / (c0 * b), np.full(len(size), b), rmse]
            better = rmse < best[3]
            best = [np.where(better, new, old) for new, old in zip(found, best)]
    return best


_FIT_TYPE = T.StructType(
    [
        T.StructField("initial_rate", T.DoubleType()),
        T.StructField("initial_decline", T.DoubleType()),
        T.StructField("b_factor", T.DoubleType()),
        T.StructField("rmse_log", T.DoubleType()),
    ]
)


@F.pandas_udf(_FIT_TYPE)
def _fit_series(years: pd.Series, volumes: pd.Series) -> pd.DataFrame:
    # One Arrow batch holds many wells; each has an array of years since its first and one of volumes.
    names = _FIT_TYPE.names
    if years.empty:
        return pd.DataFrame(columns=names, dtype=float)
    size = years.map(len).to_numpy()
    t, q = (np.concatenate(x.to_list()).astype(float) for x in (years, volumes))
    return pd.DataFrame(dict(zip(names, _fit_hyperbolic(t, np.log(q), size))))


def hyperbolic_decline_fit(wells: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """Arps hyperbolic fit per well: initial rate, initial decline and b factor.

    Each well's points (at most one per report year) are gathered into one
    sorted array in the JVM; the fit then runs over all wells of an Arrow
    batch at once.
    """
    pts = decline_points(wells)
    per_well = (
        pts.groupBy("API_num")
        .agg(F.sort_array(F.collect_list(F.struct("report_year", "boe_prod"))).alias("_pts"))
        .filter(F.size("_pts") >= min_points)
    )
    since = F.expr("transform(_pts, p -> p.report_year - _pts[0].report_year)")
    fitted = per_well.select("API_num", "_pts", _fit_series(since, F.col("_pts.boe_prod")).alias("_fit"))
    return fitted.select(
        "API_num",
        F.size("_pts").cast("long").alias("years_used"),
        F.col("_pts")[0]["report_year"].alias("first_year"),
        "_fit.initial_rate",
        "_fit.initial_decline",
        "_fit.b_factor",
        "_fit.rmse_log",
    )

"""Breaks in a well's decline, found by the best cut of its history into straight stretches.

The logarithm of a declining volume falls along a line. After a
re-completion a new line begins. Every cut of a well's years into stretches is
weighed by its squared errors and a price for each break, and the cheapest wins. The search
runs over all wells of a batch at once that have the same number of years.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrofold.operators.decline import decline_points

PENALTY = 2.0
STRETCH_POINTS = 3
TIE = 1e-9

# Wells whose cuts are searched together.
SEARCHED_WELLS = 1024


def line_fits(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slope, intercept and sum of squared errors of the least-squares line of each row."""
    mean_x, mean_y = x.mean(1), y.mean(1)
    dx, dy = x - mean_x[:, None], y - mean_y[:, None]
    slope = (dx * dy).sum(1) / (dx * dx).sum(1)
    return slope, mean_y - slope * mean_x, ((dy - slope[:, None] * dx) ** 2).sum(1)


def best_cuts(x: np.ndarray, y: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """For each row of points, whether a stretch begins at each of them.

    Of cuts whose totals lie within ``TIE`` of the least, the one with the fewest breaks wins, then the
    one that breaks first.
    """
    wells, n = x.shape
    most = n // STRETCH_POINTS
    error = np.full((n, n + 1, wells), np.inf)
    for i in range(n):
        for j in range(i + STRETCH_POINTS, n + 1):
            error[i, j] = line_fits(x[:, i:j], y[:, i:j])[2]
    # rest[k, i]: the least total from point i on, with k breaks.
    rest = np.full((most, n + 1, wells), np.inf)
    rest[0, :n] = error[:, n]
    for k in range(1, most):
        for i in range(n):
            rest[k, i] = penalty + (error[i, i:n] + rest[k - 1, i:n]).min(0)
    limit = rest[:, 0].min(0) + TIE
    breaks = (rest[:, 0] <= limit).argmax(0)
    begins = np.zeros((wells, n), bool)
    begins[:, 0] = True
    for well in range(wells):
        at, spent = 0, 0.0
        for k in range(breaks[well] - 1, -1, -1):
            totals = spent + error[at, :n, well] + penalty + rest[k, :n, well]
            after = int((totals <= max(limit[well], totals.min())).argmax())
            spent += error[at, after, well] + penalty
            at = after
            begins[well, at] = True
    return begins


_COLUMNS = "API_num string, stretch int, from_year int, to_year int, points long, decline double, start_boe double, jump double"
_FIELDS = [c.split()[0] for c in _COLUMNS.split(", ")]


def _stretches(years: np.ndarray, y: np.ndarray, begins: np.ndarray) -> Iterator[tuple]:
    """The output values of one well's stretches, without its id."""
    starts = np.flatnonzero(begins)
    before = None
    for number, (a, b) in enumerate(zip(starts, np.append(starts[1:], len(years))), 1):
        x = years[a:b] - years[0]
        slope, level, _ = (float(v[0]) for v in line_fits(x[None], y[None, a:b]))
        height = level + slope * x[0]
        jump = None if before is None else float(np.exp(height - (before[1] + before[0] * x[0])))
        yield number, int(years[a]), int(years[b - 1]), int(b - a), -slope, float(np.exp(height)), jump
        before = slope, level


def decline_segments(wells: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Each well's history cut where its decline breaks, with a line for every stretch.

    ``wells`` is the well summary; years with a finite volume above 0 count, and wells with fewer than
    ``STRETCH_POINTS`` of them are left out. ``decline`` is the yearly fall of
    the volume's logarithm, ``start_boe`` the line's volume in the first year, and ``jump`` that volume against what
    the stretch before would have given. A well has one row a year, so its history is short.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, points = batch.column("API_num").to_pylist(), batch.column("points")
            size = np.diff(points.offsets.to_numpy())
            flat = points.flatten()
            years, y = flat.field("report_year").to_numpy(zero_copy_only=False).astype(float), np.log(flat.field("boe_prod").to_numpy(zero_copy_only=False))
            first = np.cumsum(size) - size
            rows = []
            groups = [np.flatnonzero(size == n) for n in np.unique(size)]
            for alike in (some for g in groups for some in np.array_split(g, -(-len(g) // SEARCHED_WELLS))):
                n = size[alike[0]]
                at = first[alike, None] + np.arange(n)
                # Years count from the first, so that large numbers don't blur the fit.
                begins = best_cuts(years[at] - years[at[:, :1]], y[at], penalty)
                rows += [(ids[w], *s) for w, places, cuts in zip(alike, at, begins) for s in _stretches(years[places], y[places], cuts)]
            types = [pa.string(), *[pa.int32()] * 3, pa.int64(), *[pa.float64()] * 3]
            columns = zip(*rows) if rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], _FIELDS)

    gathered = decline_points(wells).groupBy("API_num").agg(F.sort_array(F.collect_list(F.struct("report_year", "boe_prod"))).alias("points"))
    return gathered.where(F.size("points") >= STRETCH_POINTS).mapInArrow(cut, _COLUMNS)

"""Decline breaks against every possible cut, and similar names against all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from petrofold.operators import segments, similar_names


def _cuts(n: int, least: int = segments.STRETCH_POINTS):
    """All ways to cut n points into stretches, as lists of the stretches' first points."""
    yield [0]
    for last in range(least, n - least + 1):
        yield from ([*cut, last] for cut in _cuts(last, least))


def _error(x, y) -> float:
    return float(((np.polyval(np.polyfit(x, y, 1), x) - y) ** 2).sum())


def test_cuts_equal_a_search_of_all(spark):
    rng = random.Random(1)
    rows, expected = [], {}
    for well in range(80):
        years = sorted(rng.sample(range(1999, 2012), rng.randrange(2, 12)))
        if well % 4 == 0:
            logs = [5.0 - 0.25 * (y - 1999) + 3.0 * (i >= 4) for i, y in enumerate(years)]
        else:
            logs = [rng.uniform(0, 6) for _ in years]
        rows += [(str(well), y, math.exp(v)) for y, v in zip(years, logs)]
        if len(years) < 3:
            continue
        x, y = np.array(years, float) - years[0], np.array(logs)
        totals = [(sum(_error(x[a:b], y[a:b]) for a, b in zip(cut, [*cut[1:], len(x)])) + 2.0 * (len(cut) - 1), cut) for cut in _cuts(len(x))]
        low = min(t for t, _ in totals)
        expected[str(well)] = min((len(cut), cut) for t, cut in totals if t <= low + 1e-9)[1]
    rows += [("0", 2015, 0.0), ("0", 2016, math.inf), ("0", 2017, math.nan), (None, 2000, 5.0)]
    found: dict[str, list] = {}
    years = {w: sorted(y for i, y, v in rows if i == w and 0 < v < math.inf) for w in expected}
    result = sorted(segments.decline_segments(spark.createDataFrame(rows, "API_num string, report_year int, boe_prod double")).collect())
    for r in result:
        found.setdefault(r.API_num, []).append(years[r.API_num].index(r.from_year))
    assert found == expected


def test_a_planted_break_is_found(spark):
    rows = [("w", 2000 + i, math.exp(8 - 0.5 * i if i < 6 else 9 - 0.2 * (i - 6))) for i in range(12)]
    first, second = sorted(segments.decline_segments(spark.createDataFrame(rows, "API_num string, report_year int, boe_prod double")).collect())
    assert (first.to_year, second.from_year, second.points, first.jump) == (2005, 2006, 6, None)
    assert (first.decline, second.decline) == (pytest.approx(0.5), pytest.approx(0.2))
    assert second.jump == pytest.approx(math.exp(9 - 5))


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


@pytest.mark.parametrize("share", [0.1, 0.25])
def test_similar_names_equal_all_pairs(spark, share):
    rng = random.Random(9)
    names = ["A", "B", "", "É OIL", "E OIL", "x" * 120, "x" * 110]
    for _ in range(40):
        name = "".join(rng.choices("AB ÉZ", k=rng.randrange(5, 45)))
        names.append(name)
        for _ in range(3):
            letters = list(name)
            for _ in range(rng.randrange(1, 6)):
                at = rng.randrange(len(letters))
                letters[at : at + rng.randrange(2)] = rng.choice(["", "A", "Q", "ZZ"])
            names.append("".join(letters) or "A")
    names += names[7:12]
    order = rng.sample(range(1000), len(names))
    rows = list(zip(order, names))
    found = similar_names.similar_operators(spark.createDataFrame(rows, "operator_num long, canonical_name string"), share)
    expected = {(a, b, x, y, _edits(x, y)) for a, x in rows for b, y in rows if a < b and x and y and _edits(x, y) <= share * max(len(x), len(y))}
    listed = [tuple(r) for r in found.collect()]
    assert len(listed) == len(set(listed)) and set(listed) == expected

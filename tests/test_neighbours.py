"""Wells close to each other, against a comparison of all pairs on places made up for the test."""

from __future__ import annotations

import datetime
import math
import random

import pytest

from petrofold.operators import nearby

COMPLETIONS = "report_year int, API_num string, lat double, long double, first_prod_date date"


def _km(a, b) -> float:
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    return 2 * nearby.EARTH_KM * math.asin(min(1, math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2)))


@pytest.fixture(scope="module")
def places():
    """A crowded spot, a spread of wells, the north pole, and both sides of the 180th meridian."""
    rng = random.Random(4)
    found = [(40 + rng.random() / 300, -105 + rng.random() / 300) for _ in range(150)]
    found += [(40 + rng.random() / 5, -105 + rng.random() / 5) for _ in range(400)]
    found += [(90 - rng.random() / 50, rng.uniform(-180, 180)) for _ in range(40)]
    found += [(10 + rng.random() / 50, rng.choice([-1, 1]) * (180 - rng.random() / 50)) for _ in range(40)]
    return {f"05-001-{i // 2:05d}-{i % 2:02d}": p for i, p in enumerate(found)}


@pytest.mark.parametrize("radius, cube_wells", [(0.2, 2000), (1.6, 7)])
def test_spacing_equals_all_pairs(spark, places, radius, cube_wells):
    rng = random.Random(6)
    start = {w: datetime.date(2000, 1, 1) + datetime.timedelta(days=rng.randrange(300)) for w in places}
    rows = [(2020, w, *p, start[w]) for w, p in places.items()]
    rows += [(2020, "05-001-99999-00", 0.0, 0.0, datetime.date(2000, 1, 1)), (2020, "05-001-99998-00", 40.0, -105.0, datetime.date(1900, 1, 1)), (2020, None, 40.0, -105.0, None)]
    rows += [(2019, "05-001-99997-00", 40.0, -105.0, datetime.date(1990, 1, 1)), (2020, "05-001-00000-00", 41.0, None, None), (2020, "05-001-00000-00", float("nan"), 3.0, None)]
    found = nearby.well_spacing(spark.createDataFrame(rows, COMPLETIONS), radius, cube_wells).collect()
    assert len(found) == len(places)
    for row in found:
        near = [_km(places[row.API_num], p) for w, p in places.items() if start[w] < start[row.API_num] and w[:12] != row.API_num[:12]]
        near = [d for d in near if d <= radius]
        assert row.older_wells == len(near)
        assert row.nearest_km == (pytest.approx(min(near), rel=1e-6, abs=1e-9) if near else None)


@pytest.mark.parametrize("link", [0.1, 1.0])
def test_fields_equal_all_pairs(spark, places, link):
    master = spark.createDataFrame([(w, 2000, 2010, 1.0, 2.0, i % 3, *p) for i, (w, p) in enumerate(places.items())] + [("05-001-99999-00", None, None, 0.0, 0.0, 1, 40.0, -105.0)],
                                   "API_num string, first_year int, last_year int, cum_oil double, cum_gas double, operator_num long, lat double, long double")
    found = {r.field_id: r.wells for r in nearby.producing_fields(spark, master, link).collect()}
    left, expected = set(places), {}
    while left:
        field, edge = set(), [left.pop()]
        while edge:
            well = edge.pop()
            field.add(well)
            near = {w for w in left if _km(places[well], places[w]) <= link}
            left -= near
            edge += near
        expected[min(field)] = len(field)
    assert found == expected

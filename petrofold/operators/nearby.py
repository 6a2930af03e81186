"""Wells close to each other: spacing between neighbours, and fields of connected wells.

Places are points on a sphere, sorted into cubes of space. Two wells within
a distance of each other lie in the same cube or in cubes that touch, also
near the poles and where the longitude turns from 180 to -180, so a search is a
join on the cube. Crowded cubes are dealt out in parts of a limited size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrofold.operators.cleaning import latest_snapshot
from petrofold.operators.graph import connected_components

EARTH_KM = 6371.0088
RADIUS_KM = 1.6
LINK_KM = 1.0

# The date that stands for an unknown first production.
NO_DATE = "1900-01-01"

# Wells of one cube that one task compares with a neighbour's.
CUBE_WELLS = 2000

# Wells of the same hole share this much of their id; the rest numbers the sidetrack.
HOLE_ID_LENGTH = 12

_CUBE = ("cx", "cy", "cz")
_SPACE = ("x", "y", "z")

# Room for rounding where cubes are chosen; distances are compared exactly.
_SLACK = 1 + 1e-9


def usable_location() -> Column:
    """Whether ``lat`` and ``long`` name a place; (0, 0) stands for an unknown one."""
    return F.expr("coalesce(lat between -90 and 90 and long between -180 and 180 and not (lat = 0 and long = 0), false)")


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance between the places of two row aliases."""
    turn = f"pow(sin(radians({b}.lat - {a}.lat) / 2), 2) + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.long - {a}.long) / 2), 2)"
    return F.expr(f"{2 * EARTH_KM}D * asin(least(1D, sqrt({turn})))")


def with_cubes(places: DataFrame, side_km: float) -> DataFrame:
    """Add each place's point in space (km) and the numbers of its cube."""
    east, up = "radians(long)", "radians(lat)"
    point = {"x": f"cos({up}) * cos({east})", "y": f"cos({up}) * sin({east})", "z": f"sin({up})"}
    spaced = places.withColumns({axis: F.expr(f"{EARTH_KM}D * {value}") for axis, value in point.items()})
    return spaced.withColumns({cube: F.floor(F.col(axis) / side_km) for cube, axis in zip(_CUBE, _SPACE)})


def neighbours(wells: DataFrame, others: DataFrame, radius_km: float, condition: str = "true", cube_wells: int = CUBE_WELLS) -> DataFrame:
    """Pairs of a well and another at most ``radius_km`` away, as columns ``a``, ``b`` and ``km``.

    Both tables have lat and long. ``condition`` is SQL over rows ``a`` and
    ``b`` that pairs must meet. Pairs are made one by one and never gathered, so a
    grouping that follows adds them up where they are made.
    """
    side = radius_km * _SLACK
    placed = with_cubes(others, side)
    parts = placed.groupBy(*_CUBE).agg(F.expr(f"cast(ceil(count(*) / {cube_wells}) as int)").alias("parts"))
    dealt = placed.join(parts, [*_CUBE]).withColumn("part", F.pmod(F.xxhash64(*others.columns), "parts").cast("int"))
    # Only cubes that hold a well are joined, so most of the 27 fall away at once.
    around = F.expr("flatten(transform(sequence(-1, 1), i -> flatten(transform(sequence(-1, 1), j -> transform(sequence(-1, 1), k -> struct(i, j, k))))))")
    near = with_cubes(wells, side).withColumn("step", F.explode(around))
    near = near.withColumns({cube: F.col(cube) + F.col("step")[axis] for cube, axis in zip(_CUBE, ("i", "j", "k"))})
    near = near.join(parts, [*_CUBE]).withColumn("part", F.explode(F.expr("sequence(0, parts - 1)")))
    chord = " + ".join(f"pow(a.{axis} - b.{axis}, 2)" for axis in _SPACE)
    keys = " and ".join(f"a.{key} = b.{key}" for key in (*_CUBE, "part"))
    close = near.alias("a").join(dealt.alias("b"), F.expr(f"{keys} and {chord} <= {side * side * _SLACK}D and ({condition})"))
    pairs = close.select(F.struct("a.*").alias("a"), F.struct("b.*").alias("b"))
    return pairs.withColumn("km", distance_km("a", "b")).where(F.col("km") <= radius_km)


def started_wells(completions: DataFrame) -> DataFrame:
    """Wells of the latest snapshot that have a place and a first production: API_num, lat, long, start."""
    place = F.when(usable_location(), F.struct("lat", "long"))
    start = F.when(F.col("first_prod_date") != F.lit(NO_DATE).cast("date"), F.col("first_prod_date"))
    latest = latest_snapshot(completions, None).where("API_num is not null")
    wells = latest.groupBy("API_num").agg(F.min(place).alias("place"), F.min(start).alias("start"))
    return wells.where("place is not null and start is not null").select("API_num", "place.lat", "place.long", "start")


def well_spacing(completions: DataFrame, radius_km: float = RADIUS_KM, cube_wells: int = CUBE_WELLS) -> DataFrame:
    """Per well, the number of older wells within ``radius_km`` and the distance to the nearest of them.

    Wells come from the latest snapshot. A well is older if its first
    production is; wells of the same hole don't count for each other. Wells
    without an older neighbour have 0 and null.
    """
    wells = started_wells(completions)
    older = f"b.start < a.start and left(a.API_num, {HOLE_ID_LENGTH}) != left(b.API_num, {HOLE_ID_LENGTH})"
    found = neighbours(wells, wells, radius_km, older, cube_wells).groupBy(F.col("a.API_num").alias("API_num")).agg(
        F.count(F.lit(1)).alias("older_wells"), F.min("km").alias("nearest_km")
    )
    return wells.select("API_num").join(found, "API_num", "left").select("API_num", F.coalesce("older_wells", F.lit(0)).alias("older_wells"), "nearest_km")


def producing_fields(spark: SparkSession, master: DataFrame, link_km: float = LINK_KM) -> DataFrame:
    """Fields of producing wells that lie within ``link_km`` of each other, directly or through others.

    ``master`` has one record per wellbore. Wells of one small cube, whose
    diagonal is ``link_km``, are all linked, so each only joins the cube's first well;
    between two cubes one link is enough. A field is named by its smallest API_num.
    """
    wells = master.where(F.col("first_year").isNotNull() & usable_location())
    # Cubes a little smaller than need be, so that rounding parts no two wells of one cube.
    small = [F.col(c).alias(f"small_{c}") for c in _CUBE]
    cubes = with_cubes(wells, link_km / 3**0.5 / _SLACK).select("API_num", "lat", "long", F.struct(*small).alias("cube"))
    first = cubes.groupBy("cube").agg(F.min("API_num").alias("first"))
    named = cubes.join(first, "cube").select("API_num", "lat", "long", "first")
    between = neighbours(named, named, link_km, "a.first < b.first").select(F.col("a.first").alias("u"), F.col("b.first").alias("v")).distinct()
    labels = connected_components(spark, between).withColumnRenamed("node", "first")
    fields = named.join(labels, "first", "left").select("API_num", F.coalesce("label", "first").alias("field_id"))
    return wells.join(fields, "API_num").groupBy("field_id").agg(
        F.count(F.lit(1)).alias("wells"),
        F.countDistinct("operator_num").alias("operators"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        F.sum("cum_oil").alias("cum_oil"),
        F.sum("cum_gas").alias("cum_gas"),
    )

"""Operators whose names differ by a few characters.

A name of length n may differ from another by a share of the longer one's
length. Cut the shorter name into one piece more than the edits that are allowed:
at least one piece then stands unchanged in the longer name, shifted by no more than the
edits before and after it. So names that share such a piece are the only ones
compared. (Li, Deng, Wang and Feng, "Pass-Join: A Partition-based Method for Similarity
Joins", 2011.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_SHARE = 0.1


def _piece(size: str, at: str) -> str:
    """SQL: how many characters of a name of ``size`` stand before piece ``at`` of ``edits + 1``."""
    return f"({at}) * {size} div (edits + 1)"


def near_names(names: DataFrame, max_share: float = MAX_SHARE) -> DataFrame:
    """Pairs of different names (column name, distinct) with their edit distance: shorter, longer, distance."""
    sized = names.select("name", F.char_length("name").alias("size"))
    allowed = f"cast(floor({max_share}D * %s) as int)"
    # The longer name's length decides how many edits are allowed; a shorter name meets several such lengths.
    longest = f"cast(ceil(size / {1 - max_share}D) as int) + 1"
    fits = f"filter(transform(sequence(size, {longest}), n -> struct(n, {allowed % 'n'} as edits)), x -> x.n - x.edits <= size)"
    pieces = (
        sized.withColumn("edits", F.explode(F.expr(f"array_distinct(transform({fits}, x -> x.edits))")))
        .withColumn("at", F.explode(F.expr("sequence(0, edits)")))
        .select(F.col("name").alias("shorter"), "size", "edits", "at", F.expr(f"substring(name, {_piece('size', 'at')} + 1, {_piece('size', 'at + 1')} - {_piece('size', 'at')})").alias("piece"))
    )
    places = (
        sized.withColumn("edits", F.expr(allowed % "size"))
        .withColumn("less", F.explode(F.expr("sequence(0, least(edits, size))")))
        .withColumn("at", F.explode(F.expr("sequence(0, edits)")))
        .withColumn("low", F.expr("greatest(-at, less - (edits - at))"))
        .withColumn("high", F.expr("least(at, less + (edits - at))"))
        .where("low <= high")
        .withColumn("shift", F.explode(F.expr("sequence(low, high)")))
        .withColumn("other", F.expr("size - less"))
        .withColumn("begin", F.expr(f"{_piece('other', 'at')} + shift"))
        .where("begin >= 0")
        .select(F.col("name").alias("longer"), F.col("other").alias("size"), "edits", "at", F.expr(f"substring(name, int(begin) + 1, int({_piece('other', 'at + 1')} - {_piece('other', 'at')}))").alias("piece"))
    )
    # Names of one length meet both ways round; one of them is enough.
    met = pieces.join(places, ["size", "edits", "at", "piece"]).where("size < char_length(longer) or shorter < longer")
    compared = met.select("shorter", "longer", "edits").distinct().withColumn("distance", F.expr("levenshtein(shorter, longer)"))
    return compared.where("distance <= edits").select("shorter", "longer", "distance")


def similar_operators(variants: DataFrame, max_share: float = MAX_SHARE) -> DataFrame:
    """Pairs of operators whose canonical names are at most ``max_share`` of the longer name's length apart.

    ``variants`` has operator_num and canonical_name. Equal names count, with
    distance 0; operators without a name are left out.
    """
    named = variants.where("canonical_name != ''").select("operator_num", F.col("canonical_name").alias("name"))
    near = near_names(named.select("name").distinct(), max_share)
    same = named.groupBy("name").count().where("count > 1").select(F.col("name").alias("shorter"), F.col("name").alias("longer"), F.lit(0).alias("distance"))
    sides = [named.select(F.struct(F.col("operator_num").alias("number"), "name").alias(side), F.col("name").alias(key)) for side, key in (("a", "shorter"), ("b", "longer"))]
    pairs = near.unionByName(same).join(sides[0], "shorter").join(sides[1], "longer").where("shorter != longer or a.number < b.number")
    ordered = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "distance")
    return ordered.select(
        F.col("a.number").alias("operator_a"), F.col("b.number").alias("operator_b"), F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"), "distance"
    )

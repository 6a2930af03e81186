"""Operator groups: connected components of operators linked through wells.

Two operators are linked when one well was picked for one of them in some
year and for the other in another year. Each well contributes a star, not a
clique: every operator of the well is linked to the well's smallest
operator, so a well with many operators never expands into all pairs.

Components are found with the alternating large-star / small-star
algorithm (Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii,
"Connected Components in MapReduce and Beyond", 2014). Each step is one
grouped aggregation and one join over the edge list; the number of rounds
grows with the logarithm of the component size, not with the length of the
longest chain of transfers. Each round's edges are written to the
session's shared folder so the plan does not grow with the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrofold.session import run_dir, shared_dir

# Safety bound on rounds; the algorithm needs O(log^2 n) of them.
MAX_ROUNDS = 100


def well_operator_edges(wells: DataFrame) -> DataFrame:
    """Distinct (API_num, operator_num) pairs of well summaries, both non-null."""
    return (
        wells.filter(F.col("API_num").isNotNull() & F.col("operator_num").isNotNull())
        .select("API_num", "operator_num")
        .distinct()
    )


def operator_links(pairs: DataFrame) -> DataFrame:
    """Operator edges (u, v): each operator of a well to the well's smallest operator."""
    hub = pairs.groupBy("API_num").agg(F.min("operator_num").alias("hub"))
    return (
        pairs.join(hub, "API_num")
        .select(F.col("operator_num").alias("u"), F.col("hub").alias("v"))
        .filter(F.col("u") != F.col("v"))
        .distinct()
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    # Each node hands its larger neighbours to the smallest of its closed
    # neighbourhood.
    both = _both_ways(edges)
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        both.join(low, "u")
        .filter(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    # Each node links itself and its smaller neighbours to the smallest of them.
    oriented = edges.select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    )
    low = oriented.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    spokes = oriented.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    centers = low.select("u", F.col("m").alias("v"))
    return spokes.unionByName(centers).filter(F.col("u") != F.col("v")).distinct()


def connected_components(spark: SparkSession, edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Label every node in ``edges`` (columns u, v) with its component's smallest node: columns node, label.

    Alternates large-star and small-star until the edges form stars: every
    edge (u, v) then has v < u, no edge leaves a v and no u has two edges.
    That is the algorithm's fixed point, and v is the minimum of u's component.
    """
    folder = run_dir(spark, "components")

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    current = stored("edges", edges.select("u", "v"))
    nodes = current.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    for step in range(max_rounds):
        current = stored(f"round-{step}", _small_star(_large_star(current)))
        ends = current.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("out")), F.struct(F.col("v").alias("node"), F.lit(0).alias("out")))).alias("end"))
        degrees = ends.groupBy("end.node").agg(F.sum("end.out").alias("out"), F.min("end.out").alias("least"))
        if degrees.where("out > 1 or out = 1 and least = 0").isEmpty():
            labels = current.select(F.col("u").alias("node"), F.col("v").alias("label"))
            return nodes.join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def operator_transfer_groups(spark: SparkSession, wells: DataFrame) -> DataFrame:
    """Each operator with its group id (smallest member) and group size.

    An operator never linked to another forms its own group of one.
    """
    shared_dir(spark)
    # Materialize the well-operator pairs once; every round and the final
    # join read them instead of recomputing the well summary.
    pairs = well_operator_edges(wells).checkpoint()
    operators = pairs.select("operator_num").distinct()
    labels = connected_components(spark, operator_links(pairs)).withColumnRenamed("node", "operator_num")
    grouped = operators.join(labels, "operator_num", "left").select(
        "operator_num", F.coalesce("label", "operator_num").alias("group_id")
    )
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select("operator_num", "group_id", "group_size")

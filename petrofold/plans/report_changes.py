"""What changed in the well report between an earlier state of production and today's.

Both states are stored as versions, the earlier one under its own date, and
the comparison reads only what is stored. A version that is already there is
not computed again.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrofold.columns import DEFAULT_YEARS
from petrofold.operators.cleaning import select_years
from petrofold.plans.report import well_summary
from petrofold.plans.stages import table_year_hashes
from petrofold.plans.versions import data_dir, hash_changes, is_changed, publish_version, stage_manifests, stamp_of

KEY = ("report_year", "API_num")
TOLERANCE = 1e-9


def known_by(production: DataFrame, as_of: datetime.datetime) -> DataFrame:
    """Production rows revised no later than ``as_of``; rows without a revision time count as known."""
    return production.where(F.col("revised_at").isNull() | (F.col("revised_at") <= F.lit(str(as_of)).cast("timestamp_ntz")))


def keep_summary(spark: SparkSession, production: DataFrame, root: str, run_time: datetime.datetime) -> str:
    """Store the well summary of ``production`` under ``root``, dated ``run_time``; the version that holds it.

    If a stored version was made from the same rows, nothing is written.
    """
    inputs = table_year_hashes(production, production.columns)
    manifests = stage_manifests(spark, root, "summary")
    for version in sorted((r.version for r in manifests.select("version").collect()), reverse=True):
        if not is_changed(hash_changes(inputs, manifests.where(F.col("version") == version), "summary")):
            return version
    publish_version(root, stamp_of(run_time), well_summary(production), inputs, partition_by=["report_year"])
    return stamp_of(run_time)


def differs(old: Column, new: Column, kind: str) -> Column:
    """Whether two values differ; numbers with a fraction may be ``TOLERANCE`` of the larger one apart."""
    if kind != "double":
        return ~old.eqNullSafe(new)
    gap, size = F.abs(old - new), F.greatest(F.abs(old), F.abs(new))
    # Null, NaN and infinities equal only themselves; NaN counts as greater than infinity here.
    plain = F.coalesce((F.abs(old) < float("inf")) & (F.abs(new) < float("inf")), F.lit(False))
    return ~old.eqNullSafe(new) & (~plain | (gap > TOLERANCE * size))


def summary_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Wells of ``new`` that ``old`` lacks or shows with other figures: key, change, changed_columns, old_boe_prod, new_boe_prod."""
    before, after = old.alias("old").withColumn("known", F.lit(True)).alias("old"), new.alias("new")
    both = after.join(before, F.expr(" and ".join(f"old.{k} <=> new.{k}" for k in KEY)), "left")
    changed = F.array_compact(F.array(*[F.when(differs(F.col(f"old.{c}"), F.col(f"new.{c}"), kind), c) for c, kind in new.dtypes if c not in KEY]))
    known = F.col("old.known").isNotNull()
    rows = both.select(
        *[F.col(f"new.{k}").alias(k) for k in KEY],
        F.when(known, "changed").otherwise("added").alias("change"),
        F.when(known, changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        F.col("old.boe_prod").alias("old_boe_prod"),
        F.col("new.boe_prod").alias("new_boe_prod"),
    )
    return rows.where("change = 'added' or size(changed_columns) > 0")


def report_changes_since(
    spark: SparkSession, production: DataFrame, root: str, as_of: datetime.datetime, run_time: datetime.datetime, years: Iterable[int] = DEFAULT_YEARS
) -> DataFrame:
    """Store the summaries of ``years`` as known at ``as_of`` and now, and list the wells that were added or changed."""
    rows = select_years(production, list(years))
    schema = well_summary(production).schema
    versions = [keep_summary(spark, part, root, t) for part, t in ((known_by(rows, as_of), as_of), (rows, run_time))]
    old, new = (spark.read.schema(schema).parquet(data_dir(root, v)).select(*schema.names) for v in versions)
    return summary_changes(old, new)

"""Loading production into a stored, versioned table.

Two loads: one that sets aside rows failing the quality rules in their own
table while the rest load, and an upsert that merges restated rows so each
identity keeps its latest revision. Both publish versions (see
:mod:`petrofold.plans.versions`); an upsert whose result equals the stored
table writes nothing, so a rerun with the same input changes nothing.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrofold.columns import PRODUCTION_SCHEMA
from petrofold.operators.cleaning import with_api_number
from petrofold.operators.quality import production_row_quarantine, quarantine_reasons
from petrofold.operators.revisions import latest_revisions
from petrofold.plans.stages import table_year_hashes
from petrofold.plans.versions import data_dir, latest_version, publish_version, stamp_of
from petrofold.sources.store import cast_to_schema


def load_with_quarantine(production: DataFrame, root: str, run_time: datetime.datetime) -> tuple[str, str]:
    """Load rows passing the rules as a new version; write failing rows with reasons beside it.

    Returns (data folder, quarantine folder).
    """
    stamp = stamp_of(run_time)
    quarantine = f"{root.rstrip('/')}/quarantine/version={stamp}"
    production_row_quarantine(production).write.mode("errorifexists").parquet(quarantine)
    clean = cast_to_schema(production.filter(F.size(quarantine_reasons()) == 0), PRODUCTION_SCHEMA)
    entries = table_year_hashes(clean, clean.columns)
    target = publish_version(root, stamp, clean, entries, partition_by=["report_year"])
    return target, quarantine


def upsert_latest_revisions(
    spark: SparkSession, incoming: DataFrame, root: str, run_time: datetime.datetime
) -> str | None:
    """Merge incoming rows into the stored table, keeping each identity's latest revision.

    The stored table is the newest committed version under ``root``. The
    merge result is compared with it by per-year content hashes; only a
    different result is published as a new version. Returns the version
    written, or None when nothing changed.
    """
    current = latest_version(spark, root)
    rows = cast_to_schema(incoming, PRODUCTION_SCHEMA)
    if current is not None:
        stored = cast_to_schema(spark.read.parquet(data_dir(root, current)), PRODUCTION_SCHEMA)
        rows = stored.unionByName(rows)
    merged = latest_revisions(rows).drop("API_num")
    cols = list(PRODUCTION_SCHEMA.fieldNames())
    stamp = stamp_of(run_time)
    if current is None:
        publish_version(root, stamp, merged, lambda stored: table_year_hashes(stored, cols), partition_by=["report_year"])
        return stamp
    new_hashes = table_year_hashes(merged, cols)
    old_hashes = table_year_hashes(stored, cols)
    if new_hashes.subtract(old_hashes).isEmpty() and old_hashes.subtract(new_hashes).isEmpty():
        return None
    publish_version(root, stamp, merged, new_hashes, partition_by=["report_year"])
    return stamp


def stored_production(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed version of the production table under ``root``, with each row's well id."""
    stored = spark.read.schema(PRODUCTION_SCHEMA).parquet(data_dir(root, latest_version(spark, root)))
    return with_api_number(stored.select(*PRODUCTION_SCHEMA.fieldNames()))

"""The history of completion records, kept current from a stream of yearly snapshots.

The stream's state holds, for each distinct record, the snapshots that list it. Every batch writes the
records it touched, with all their snapshots so far, so the newest row of a record is its whole history.
Runs of snapshots are worked out when the history is read, against all snapshots that have arrived by then. So
an old snapshot that comes late, or a new one that lacks a record, changes the runs without
rewriting anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from petrofold.columns import COMPLETIONS_FILL, COMPLETIONS_KEEP, COMPLETIONS_SCHEMA
from petrofold.operators.cleaning import fill_null_zero
from petrofold.operators.lifecycle import completion_history
from petrofold.sources.store import parquet_if_present

_TYPES = {f.name: f.dataType.simpleString() for f in COMPLETIONS_SCHEMA.fields}


def _normal(column: str):
    """A number with one form of zero and of NaN, as streams compare keys by their bytes."""
    return F.expr(f"case when isnan({column}) then double('NaN') when {column} = 0 then 0D else {column} end").alias(column)


def record_snapshots(stream: DataFrame) -> DataFrame:
    """Each distinct completion record with the set of snapshots that list it, as streaming state."""
    filled = fill_null_zero(stream.select("report_year", *COMPLETIONS_KEEP), COMPLETIONS_FILL)
    columns = [_normal(c) if _TYPES[c] == "double" else F.col(c) for c in COMPLETIONS_KEEP]
    return filled.select("report_year", *columns).groupBy(*COMPLETIONS_KEEP).agg(F.collect_set("report_year").alias("years"))


def start_completion_history(stream: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Follow ``stream`` to its present end, adding changed records to ``folder``; a restart goes on from ``checkpoint``."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(folder)

    writer = record_snapshots(stream).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return writer.foreachBatch(publish).trigger(availableNow=True).start()


def current_completion_history(spark: SparkSession, folder: str) -> DataFrame:
    """The completion history after all batches so far.

    A record's snapshots only ever grow, so all of its rows together say no more than the
    newest; a batch that was written twice changes nothing.
    """
    schema = ", ".join(f"{c} {_TYPES[c]}" for c in COMPLETIONS_KEEP) + ", years array<int>"
    log = parquet_if_present(spark, folder, schema)
    return completion_history(log.select(F.explode("years").alias("report_year"), *COMPLETIONS_KEEP))

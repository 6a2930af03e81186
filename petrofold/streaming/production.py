"""Structured Streaming jobs over production rows and landed archives.

Every job checkpoints to a folder the caller names (under the shared
checkpoint directory on a cluster), so a restarted query resumes from its
last committed batch: nothing is lost and nothing counted twice. Sinks are
appended under a batch id; a batch replayed after a failure writes the same
rows again and readers drop those exact repeats, so nothing is ever
overwritten or deleted.

Well summaries are kept in a change log: each micro-batch writes the well
rows whose aggregate changed (update mode) under ``batch_id=<n>``. The
current summary is, per well and year, the row of the greatest batch id.
No watermark is set: a row arriving years late still updates its year.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from petrofold.columns import PRODUCTION_FILL, PRODUCTION_KEEP, PRODUCTION_SCHEMA, WELL_SUMMARY_COLUMNS
from petrofold.functions.ids import STATE_PREFIX
from petrofold.functions.measures import boe, boe_per_day
from petrofold.operators.analytics import operator_annual_totals
from petrofold.operators.cleaning import fill_null_zero, keep_columns
from petrofold.operators.revisions import late_rows
from petrofold.operators.rollup import finish_wells, well_aggregates
from petrofold.sources.archives import corrupt_archives, unpack_archives
from petrofold.sources.store import parquet_if_present

WELL_KEY = ("report_year", "API_num")

WELL_SUMMARY_SCHEMA = (
    "report_year int, API_num string, "
    + ", ".join(f"{m} double" for m in PRODUCTION_FILL)
    + ", boe_prod double, BOEd double, name string, operator_num bigint, Prod_days int, GOR double, well_type string"
)
OPERATOR_TOTALS_SCHEMA = (
    "report_year int, operator_num bigint, wells bigint, oil_prod double, gas_prod double, "
    "water_prod double, boe_prod double, producing_wells bigint"
)


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema,
    max_files_per_trigger: int | None = None,
    base: str | None = None,
) -> DataFrame:
    """Parquet files landing in ``folder`` (a path or pattern) as a stream.

    Where ``folder`` is a pattern, ``base`` names a folder above it, so that columns stored in folder names are found.
    """
    reader = spark.readStream.schema(schema)
    if base:
        reader = reader.option("basePath", base)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_production_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, base: str | None = None
) -> DataFrame:
    """Production Parquet files as a stream, with the fixed schema."""
    return read_parquet_stream(spark, folder, PRODUCTION_SCHEMA, max_files_per_trigger, base)


def well_state_updates(
    stream: DataFrame,
    keep: Sequence[str] = PRODUCTION_KEEP,
    fill: Sequence[str] = PRODUCTION_FILL,
    state_prefix: str = STATE_PREFIX,
) -> DataFrame:
    """Streaming well summary: repeated rows count once, then the well rollup.

    De-duplication keeps every distinct projected row in state (no watermark,
    so no row is ever dropped as late); the aggregation state holds one row
    per well and year.
    """
    projected = keep_columns(stream, keep, state_prefix)
    # Streaming de-duplication compares raw bytes, unlike batch distinct:
    # make -0.0 equal 0.0 and every NaN one NaN first.
    floats = {f.name for f in projected.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    normal = [
        F.when(F.isnan(c), F.lit(float("nan"))).when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)).alias(c)
        if c in floats
        else F.col(c)
        for c in projected.columns
    ]
    rows = fill_null_zero(projected.select(*normal).dropDuplicates(), fill)
    rows = rows.withColumn("boe_prod", boe()).withColumn("BOEd", boe_per_day())
    return rows.groupBy(*WELL_KEY).agg(*well_aggregates(fill))


def _committed_snapshot(spark: SparkSession, log_dir: str) -> tuple[int, str] | None:
    """(batch id covered, folder) of the newest committed well-log snapshot, or None."""
    try:
        marks = spark.read.text(f"{log_dir}/snapshot_marks")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = marks.orderBy(F.col("upto").desc()).select("upto", "value").first()
    return None if row is None else (int(row.upto), row.value)


def current_wells(spark: SparkSession, log_dir: str, years: DataFrame | None = None) -> DataFrame:
    """The current well summary from a change log: the newest row per well and year.

    The log is partitioned by batch and report year. When a compacted
    snapshot exists, only it and the batches after it are read. With
    ``years`` (a frame of report years) only those years' folders are read.
    """
    cols = list(WELL_SUMMARY_COLUMNS)
    snapshot = _committed_snapshot(spark, log_dir)
    log = parquet_if_present(spark, f"{log_dir}/wells", f"{WELL_SUMMARY_SCHEMA}, batch_id int")
    if snapshot is not None:
        upto, folder = snapshot
        snap = spark.read.parquet(folder).withColumn("batch_id", F.lit(upto))
        log = log.filter(F.col("batch_id") > upto).unionByName(snap.select(*log.columns))
    if years is not None:
        wanted = years.agg(F.collect_set("report_year")).scalar()
        log = log.filter(F.array_contains(wanted, F.col("report_year")))
    latest = log.groupBy(*WELL_KEY).agg(F.max_by(F.struct(*cols), "batch_id").alias("r"))
    return latest.select(*[F.col("r")[c].alias(c) for c in cols])


def compact_wells(spark: SparkSession, log_dir: str, upto: int) -> None:
    """Write the current wells as a snapshot covering batches up to ``upto``.

    Each attempt writes its own folder, and the snapshot counts only once
    its mark (naming that folder) is written, after the data; an interrupted
    compaction is ignored and readers keep using the log.
    """
    folder = f"{log_dir}/snapshots/{upto}-{uuid.uuid4().hex}"
    current_wells(spark, log_dir).write.mode("errorifexists").partitionBy("report_year").parquet(folder)
    spark.createDataFrame([(folder,)], "value string").write.mode("append").text(
        f"{log_dir}/snapshot_marks/upto={upto}"
    )


def current_operator_totals(spark: SparkSession, log_dir: str) -> DataFrame:
    """Per report year, the operator totals of the newest batch that rewrote that year."""
    log = parquet_if_present(spark, f"{log_dir}/operators", f"{OPERATOR_TOTALS_SCHEMA}, batch_id int")
    newest = log.groupBy("report_year").agg(F.max("batch_id").alias("batch_id"))
    # A replayed batch can differ in the last bits of its sums; one row stands for each operator.
    return log.join(newest, ["report_year", "batch_id"], "left_semi").dropDuplicates(["report_year", "operator_num"]).drop("batch_id")


def _write_batch(df: DataFrame, path: str, batch_id: int, by_year: bool = False) -> None:
    # Appends only: a replayed batch writes identical rows again under the
    # same batch id, and readers drop such repeats.
    parts = ["batch_id", "report_year"] if by_year else ["batch_id"]
    df.withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy(*parts).parquet(path)


def start_well_summary_stream(
    spark: SparkSession,
    stream: DataFrame,
    log_dir: str,
    checkpoint: str,
    with_operator_totals: bool = False,
    available_now: bool = True,
    compact_every: int = 20,
) -> StreamingQuery:
    """Start the streaming well summary, logging changed wells per batch.

    With ``with_operator_totals`` each batch also rewrites the operator
    totals of the years it touched, recomputed from the current wells of
    those years. Every ``compact_every`` batches the log is compacted into a
    snapshot, so reads cost the snapshot plus recent batches, not the whole
    history.
    """
    updates = well_state_updates(stream)

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The batch is used twice (log rows, touched years); keep it once.
        changed = finish_wells(batch).persist()
        try:
            _write_batch(changed, f"{log_dir}/wells", batch_id, by_year=True)
            years = changed.select("report_year").distinct()
            if with_operator_totals and not years.isEmpty():
                wells = current_wells(spark, log_dir, years)
                _write_batch(operator_annual_totals(wells), f"{log_dir}/operators", batch_id)
            if compact_every and batch_id > 0 and batch_id % compact_every == 0:
                done = _committed_snapshot(spark, log_dir)
                if done is None or done[0] != batch_id:
                    compact_wells(spark, log_dir, batch_id)
        finally:
            changed.unpersist()

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_late_revision_alerts(stream: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Append one alert row per late production row to a Parquet sink."""
    alerts = late_rows(stream)
    return (
        alerts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_archive_intake(stream: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Hash and list the members of each archive as it lands; record unreadable files.

    Members go to ``<out_dir>/members``, unreadable files with their reason to
    ``<out_dir>/corrupt``, both per batch id.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        members = unpack_archives(batch, with_content=False)
        _write_batch(members, f"{out_dir}/members", batch_id)
        _write_batch(corrupt_archives(batch), f"{out_dir}/corrupt", batch_id)

    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def read_batches(spark: SparkSession, path: str, schema: str, drop_replays: bool = True) -> DataFrame:
    """Read a sink; an empty stream gives an empty frame.

    With ``drop_replays`` exact repeats (a batch replayed after a failure)
    are dropped; sinks whose rows may repeat legitimately rely on Spark's
    file sink log instead.
    """
    df = parquet_if_present(spark, path, schema)
    return df.drop("batch_id").distinct() if drop_replays else df


__all__ = [
    "compact_wells",
    "current_operator_totals",
    "current_wells",
    "read_batches",
    "read_parquet_stream",
    "read_production_stream",
    "start_archive_intake",
    "start_late_revision_alerts",
    "start_well_summary_stream",
]

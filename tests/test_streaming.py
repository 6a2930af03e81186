"""Streaming jobs end where the batch jobs are, across restarts and late files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from petrofold import jobs
from petrofold.operators.analytics import operator_annual_totals
from petrofold.plans import report
from petrofold.sources import archives as arch
from petrofold.sources.tables import read_table
from petrofold.streaming import production as streams
from tests.compare import normalized


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_stream_well_summary_equals_batch(spark, data_root):
    d = os.path.join(data_root, "odd")
    got = jobs.stream_well_summary(spark, d)
    assert _rows(got) == _rows(report.well_summary(read_table(spark, d, "production")))


def test_restart_with_late_files(spark, data_root, scratch_dir):
    production = read_table(spark, os.path.join(data_root, "odd"), "production")
    landing = os.path.join(scratch_dir, "landing")
    # Old years land first; recent years and a repeat of some old rows arrive later.
    early = production.filter(F.col("report_year") < 2015)
    late = production.filter(F.col("report_year") >= 2015)
    repeat = production.filter(F.col("report_year") == 2010).limit(50)
    early.repartition(3).write.parquet(os.path.join(landing, "part1"))
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")

    def run():
        stream = streams.read_production_stream(spark, landing + "/*", max_files_per_trigger=2)
        q = streams.start_well_summary_stream(spark, stream, out, ckpt, with_operator_totals=True, compact_every=2)
        q.awaitTermination()

    run()
    first = streams.current_wells(spark, out)
    assert _rows(first) == _rows(report.well_summary(early))
    late.repartition(2).write.parquet(os.path.join(landing, "part2"))
    repeat.write.parquet(os.path.join(landing, "part3"))
    run()
    wells = report.well_summary(production)
    assert _rows(streams.current_wells(spark, out)) == _rows(wells)
    assert _rows(streams.current_operator_totals(spark, out)) == _rows(operator_annual_totals(wells))
    assert os.path.isdir(os.path.join(out, "snapshot_marks"))


def test_stream_operator_totals_and_alerts(spark, data_root):
    d = os.path.join(data_root, "odd")
    wells = report.well_summary(read_table(spark, d, "production"))
    assert _rows(jobs.stream_operator_totals(spark, d)) == _rows(operator_annual_totals(wells))


def test_stream_archive_intake_equals_unpack(spark, data_root):
    d = os.path.join(data_root, "odd")
    got = jobs.stream_archive_intake(spark, d)
    expected = arch.unpack_archives(read_table(spark, d, "archives"), with_content=False)
    assert _rows(got.select(*expected.columns)) == _rows(expected)


def test_stream_treats_signed_zero_like_batch(spark, scratch_dir):
    from petrofold.columns import PRODUCTION_SCHEMA

    # Two rows differing only in the sign of a zero volume are one row to batch distinct.
    base = [2023, "1", "2", "0", "A", "OP", 1, 10] + [None] * 8 + [60.0]
    rows = [tuple(base + [0.0, None, None]), tuple(base + [-0.0, None, None])]
    df = spark.createDataFrame(rows, PRODUCTION_SCHEMA)
    landing = os.path.join(scratch_dir, "land")
    df.write.parquet(landing)
    out = os.path.join(scratch_dir, "out")
    stream = streams.read_production_stream(spark, landing)
    streams.start_well_summary_stream(spark, stream, out, os.path.join(scratch_dir, "ck")).awaitTermination()
    assert _rows(streams.current_wells(spark, out)) == _rows(report.well_summary(df))


def test_archive_intake_restart_extracts_each_file_once(spark, data_root, scratch_dir):
    archives = read_table(spark, os.path.join(data_root, "odd"), "archives")
    paths = sorted(r.path for r in archives.select("path").collect())
    first, rest = paths[: len(paths) // 2], paths[len(paths) // 2:]
    landing = os.path.join(scratch_dir, "landing")
    archives.filter(F.col("path").isin(first)).write.parquet(os.path.join(landing, "part1"))
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")

    def run():
        stream = streams.read_parquet_stream(spark, landing + "/*", archives.schema, max_files_per_trigger=1)
        streams.start_archive_intake(stream, out, ckpt).awaitTermination()

    run()
    archives.filter(F.col("path").isin(rest)).write.parquet(os.path.join(landing, "part2"))
    run()
    run()
    members = spark.read.parquet(os.path.join(out, "members"))
    expected = arch.unpack_archives(archives, with_content=False)
    # Appends only: with no replayed batch every member is written exactly once.
    assert members.count() == expected.count()
    assert _rows(members.select(*expected.columns)) == _rows(expected)
    corrupt = streams.read_batches(spark, os.path.join(out, "corrupt"), "path string, reason string")
    assert _rows(corrupt.select("path", "reason")) == _rows(arch.corrupt_archives(archives))


def test_late_alerts_across_restarts(spark, data_root, scratch_dir):
    from petrofold.operators.revisions import late_rows

    production = read_table(spark, os.path.join(data_root, "odd"), "production")
    landing = os.path.join(scratch_dir, "landing")
    production.filter("report_year < 2012").write.parquet(os.path.join(landing, "part1"))
    out, ckpt = os.path.join(scratch_dir, "alerts"), os.path.join(scratch_dir, "ckpt")

    def run():
        stream = streams.read_production_stream(spark, landing + "/*")
        streams.start_late_revision_alerts(stream, out, ckpt).awaitTermination()

    run()
    production.filter("report_year >= 2012").write.parquet(os.path.join(landing, "part2"))
    run()
    run()
    alerts = streams.read_batches(spark, out, "x int", drop_replays=False)
    # Repeated production rows give repeated alerts; nothing is doubled by restarts.
    assert _rows(alerts) == _rows(late_rows(production))

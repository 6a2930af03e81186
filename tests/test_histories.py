"""Stored histories: databases, report versions, yearly sketches and streamed completion records."""

from __future__ import annotations

import datetime
import io
import json
import math
import os
import random
import zipfile
from hashlib import sha256

from pyspark.sql import functions as F

from petrofold.columns import COMPLETIONS_SCHEMA
from petrofold.operators import lifecycle
from petrofold.plans import database_history, report, report_changes, year_ranges
from petrofold.sources.tables import read_table
from petrofold.streaming import completions as streams
from petrofold.streaming.production import read_parquet_stream
from tests.compare import normalized

NOW = datetime.datetime(2026, 2, 3, 4, 5, 6)


def _zip(members: dict[str, bytes], level: int = 9) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED, compresslevel=level) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return out.getvalue()


def _landed(spark):
    """Made-up landings: one database twice in different zips, replaced, and back again; and files that don't count."""
    stem = "co 2020 Annual Production Summary-xp"
    a, b = {f"{stem}.mdb": b"first" * 99}, {f"{stem}.mdb": b"second" * 99}
    contents = [_zip(a), _zip(a | {"note.txt": b"x"}, 1), _zip(b), _zip(a), b"", b"no zip", _zip({"other.mdb": b"first" * 99})]
    rows = [(f"/in/{i}/{stem}.zip", datetime.datetime(2021, 1, 1 + i), len(c), c) for i, c in enumerate(contents)]
    rows.append(("/in/co 2021 x.zip", datetime.datetime(2021, 5, 1), 9, _zip({"co 2021 x.mdb": b"second" * 99})))
    return spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length long, content binary")


def test_stage_backlog(spark):
    databases = database_history.database_versions(database_history.landed_databases(_landed(spark)))
    first, second = (sha256(x * 99).hexdigest() for x in (b"first", b"second"))
    bodies = [
        ("database", 1, {second: {"year": 2020}, first: {"year": "2020"}}), ("parquet", 1, {first: {"year": 2020}}),
        ("parquet", 2, {second: {"year": 2020}, "0" * 64: {"year": 2021}}), ("parquet", 3, "cut off"), ("export", 1, {second: {}}),
    ]
    rows = [(f"{stage}{n}", stage, NOW + datetime.timedelta(n), b if isinstance(b, str) else json.dumps(b)) for stage, n, b in bodies]
    manifests = spark.createDataFrame(rows, "path string, stage string, written_at timestamp_ntz, body string")
    assert sorted(tuple(r) for r in database_history.stage_backlog(databases, manifests).collect()) == [
        (2020, "database", 3, 3, "current"), (2020, "export", 3, None, "missing"), (2020, "parquet", 3, 2, "outdated"),
        (2021, "database", 1, None, "missing"), (2021, "export", 1, None, "missing"), (2021, "parquet", 1, None, "outdated"),
    ]


def test_changed_values(spark):
    nan, inf = math.nan, math.inf
    pairs = [(1.0, 1.0 + 1e-12, False), (1.0, 1.1, True), (nan, nan, False), (nan, 1.0, True), (inf, inf, False), (inf, 1.0, True), (inf, -inf, True), (None, None, False), (None, 0.0, True), (0.0, -0.0, False)]
    found = spark.createDataFrame(pairs, "a double, b double, wanted boolean").select("wanted", report_changes.differs(F.col("a"), F.col("b"), "double").alias("got")).collect()
    assert [r.got for r in found] == [r.wanted for r in found]


def test_year_ranges_are_close_to_exact(spark, data_root, scratch_dir):
    for folder, least in (("odd", 300), ("sf0.01", 300)):
        wells = report.well_summary(read_table(spark, os.path.join(data_root, folder), "production"))
        rows = [r for r in wells.select("report_year", "API_num", "boe_prod").collect() if r.API_num is not None and not math.isnan(r.boe_prod)]
        path = os.path.join(scratch_dir, folder)
        year_ranges.store_yearly_sketches(wells, path)
        spans = year_ranges.year_range_statistics(spark, path).collect()
        years = sorted({r.report_year for r in rows})
        assert {(s.from_year, s.to_year) for s in spans} == {(a, b) for a in years for b in years if a <= b} and len(spans) > least
        for s in spans:
            part = [r for r in rows if s.from_year <= r.report_year <= s.to_year]
            exact = len({r.API_num for r in part})
            assert s.well_years == len(part) and abs(s.wells_estimate - exact) <= (0.05 * exact if exact >= 100 else 5)
            volumes = sorted(r.boe_prod for r in part)
            for q, value in ((50, s.p50), (90, s.p90), (99, s.p99)):
                low, high = volumes.index(value) + 1, len(volumes) - volumes[::-1].index(value)
                wanted = -(-q * len(volumes) // 100)
                assert max(low - wanted, wanted - high, 0) <= 0.01 * len(volumes)


def test_completion_history_follows_late_snapshots(spark, data_root, scratch_dir):
    completions = read_table(spark, os.path.join(data_root, "odd"), "completions")
    years = [r[0] for r in completions.select("report_year").distinct().collect()]
    random.Random(3).shuffle(years)
    landing, out, checkpoint = (os.path.join(scratch_dir, x) for x in ("landing", "out", "checkpoint"))
    seen: list[int] = []
    for part in (years[:9], years[9:10], years[10:]):
        seen += part
        # The first of the years comes again with each part, and one year in two files.
        completions.where(F.col("report_year").isin([*part, years[0]])).repartition(2).write.parquet(f"{landing}/{len(seen)}")
        stream = read_parquet_stream(spark, landing + "/*", COMPLETIONS_SCHEMA, max_files_per_trigger=1)
        streams.start_completion_history(stream, out, checkpoint).awaitTermination()
        expected = lifecycle.completion_history(report.clean_completions(completions.where(F.col("report_year").isin(seen))))
        found = streams.current_completion_history(spark, out)
        assert found.columns == expected.columns
        assert normalized(map(tuple, found.collect())) == normalized(map(tuple, expected.collect()))


def test_completion_history_of_an_empty_stream(spark, scratch_dir):
    assert streams.current_completion_history(spark, os.path.join(scratch_dir, "none")).isEmpty()

"""Jobs that return what they publish: the report, refreshed archives, the merged table and kept versions."""

from __future__ import annotations

import csv
import datetime
import json
import os
from glob import glob

import pytest
from pyspark.sql import functions as F

from petrofold import jobs
from petrofold.plans import saved_reports
from petrofold.session import shared_dir
from petrofold.sources import manifests
from petrofold.sources.tables import read_table
from tests.compare import normalized


@pytest.fixture
def run_of(spark, data_root):
    """Run a job on the odd tables; its rows and the folder of its run."""

    def run(job):
        parent = os.path.join(shared_dir(spark).removeprefix("file:"), "runs", job.__name__)
        before = set(glob(f"{parent}/*"))
        rows = [tuple(r) for r in job(spark, os.path.join(data_root, "odd")).collect()]
        (folder,) = set(glob(f"{parent}/*")) - before
        return rows, folder

    return run


def _manifests(folder: str) -> list[dict]:
    found = []
    for path in sorted(glob(f"{folder}/part-*")):
        with open(path) as f:
            found.append(json.loads(f.read()))
    return found


def test_report_is_published_by_year(run_of):
    rows, folder = run_of(jobs.annual_well_report)
    written = 0
    for year in (2020, 2021, 2022, 2023):
        for path in glob(f"{folder}/data/version=*/report_year={year}/*.csv"):
            with open(path, newline="") as f:
                header, *lines = csv.reader(f)
            assert header[0] == "API_num"
            written += len(lines)
    assert written == len(rows) > 0
    (manifest,) = _manifests(f"{folder}/manifests/*.json")
    assert {e["year"] for e in manifest.values()} == {2020, 2021, 2022, 2023}
    assert all(os.path.isdir(e["path"].removeprefix("file:")) for e in manifest.values())


def test_refresh_lands_changed_archives(run_of):
    rows, folder = run_of(jobs.refresh_if_changed)
    assert {r[3] for r in rows} == {True}
    (archives,) = _manifests(f"{folder}/archive_manifests/*.json")
    assert set(archives) == {r[0] for r in rows if r[1]}
    (databases,) = _manifests(f"{folder}/manifests/*.json")
    assert databases and all(os.path.isfile(e["path"].removeprefix("file:")) for e in databases.values())


def test_upsert_returns_the_stored_table(spark, run_of):
    rows, folder = run_of(jobs.latest_revision_upsert)
    assert sum(spark.read.parquet(p).count() for p in glob(f"{folder}/data/version=*")) == len(rows) > 0
    assert len(_manifests(f"{folder}/manifests/*.json")) == 1


def test_a_changed_output_replaces_the_older(run_of):
    rows, folder = run_of(jobs.publish_version)
    (first, few), (second, many) = sorted(rows)
    assert first < second and few < many
    assert len(_manifests(f"{folder}/manifests/*.json")) == 2


BODIES = {
    '{"a": {"year": 1}}': [("a", 1)],
    ' {"a": {"year": "2"}} \n': [("a", 2)],
    '{"a": {"year": 1}, "b": "text", "c": null, "d": 5}': [("a", 1), ("b", None), ("c", None), ("d", None)],
    '{"a": {"year": 1}, "a": {"year": 3}}': [("a", 3)],
    "{}": [],
    **dict.fromkeys(['{"a": {"year": 1}} trailing', '{"a": {"year": 1}}}', '{"a": {"year": 1}}]', '{"a": {"year": 1}', '{"a": {"year": 1},}', "{'a': {'year': 1}}", "", "[1]", "null", "5", '{"a": {}}, "end": 1}']),
}


def test_only_whole_json_objects_count(spark):
    rows = [(body, "database", datetime.datetime(2024, 1, 1), body) for body in BODIES]
    files = spark.createDataFrame(rows, "path string, stage string, written_at timestamp_ntz, body string")
    found = {body: [] for body in BODIES}
    for r in manifests.manifest_entries(files).collect():
        found[r.path].append((r.sha256, r.year))
    assert {b: sorted(e) for b, e in found.items()} == {b: e or [] for b, e in BODIES.items()}
    assert {r.path for r in manifests.invalid_manifests(files).collect()} == {b for b, e in BODIES.items() if e is None}


def test_a_date_in_the_fill_list_stays_null(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "odd")
    production, completions = (read_table(spark, tables, name) for name in ("production", "completions"))
    saved = read_table(spark, tables, "transform_settings").where("label is not null").limit(1)
    default = {c: F.lit(None).cast(t) for c, t in saved.dtypes if t.startswith("array")}
    saved = saved.withColumns(default | {"years": F.array(F.lit(2023)), "producing_only": F.lit(True)})
    dated = saved.withColumn("completions_fill", F.array(F.lit("gas_type"), F.lit("first_prod_date")))
    plain, filled = (saved_reports.write_saved_reports(production, completions, s, f"{scratch_dir}/{i}") for i, s in enumerate((saved, dated)))
    assert normalized(map(tuple, filled.collect())) == normalized(map(tuple, plain.collect())) and not plain.isEmpty()

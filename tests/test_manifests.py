"""Manifest parsing, writing and change detection."""

from __future__ import annotations

import datetime
import json

import pytest

from petrofold.sources import manifests as M

H1, H2, H3 = "a" * 64, "b" * 64, "c" * 64
T0 = datetime.datetime(2024, 1, 1)


def _files(spark, rows):
    return spark.createDataFrame(rows, "path string, stage string, written_at timestamp_ntz, body string")


def _body(entries):
    return json.dumps({h: {"year": y, "timestamp": "2024-01-01T10:00:00.123456", "path": f"C:\\data\\{h[:3]}.zip"}
                       for h, y in entries})


def test_entries_and_invalid(spark):
    rows = [
        ("/m/1.json", "archive", T0, _body([(H1, 2022), (H2, "2023")])),
        ("/m/2.json", "archive", T0, "{}"),
        ("/m/3.json", "archive", T0, ""),
        ("/m/4.json", "archive", T0, '{"' + H1 + '": {"year": 20'),
        ("/m/5.json", "parquet", T0, json.dumps({H3: {"year": 2021, "db_path": "/db/x.mdb",
                                                     "production_path": "/p/production_2021.parquet"}})),
    ]
    df = _files(spark, rows)
    got = {(r.path, r.sha256): r for r in M.manifest_entries(df).collect()}
    assert set(got) == {("/m/1.json", H1), ("/m/1.json", H2), ("/m/5.json", H3)}
    assert got[("/m/1.json", H2)].year == 2023
    assert got[("/m/1.json", H1)].timestamp == datetime.datetime(2024, 1, 1, 10, 0, 0, 123456)
    assert got[("/m/1.json", H1)].entry_path == "C:\\data\\aaa.zip"
    assert got[("/m/5.json", H3)].timestamp is None and got[("/m/5.json", H3)].db_path == "/db/x.mdb"
    invalid = {r.path for r in M.invalid_manifests(df).collect()}
    assert invalid == {"/m/3.json", "/m/4.json"}


def test_body_round_trip(spark):
    entries = spark.createDataFrame(
        [(H1, 2022, datetime.datetime(2024, 5, 6, 7, 8, 9, 123456), "/x/a.zip"),
         (H2, None, None, None)],
        "sha256 string, year int, timestamp timestamp_ntz, path string",
    )
    body = M.manifest_body(entries).first()[0]
    back = _files(spark, [("/m/x.json", "archive", T0, body)])
    got = {r.sha256: (r.year, r.timestamp, r.entry_path) for r in M.manifest_entries(back).collect()}
    assert got == {H1: (2022, datetime.datetime(2024, 5, 6, 7, 8, 9, 123456), "/x/a.zip"), H2: (None, None, None)}


def _changes(spark, prev, cur):
    rows = [("/m/cur.json", "archive", datetime.datetime(2024, 2, 1), _body(cur))]
    if prev is not None:
        rows.append(("/m/prev.json", "archive", T0, _body(prev)))
    return M.stage_changes(_files(spark, rows)).first()


@pytest.mark.parametrize(
    "prev,cur,changed",
    [
        (None, [], True),
        ([(H1, 2022), (H2, 2023)], [(H2, 2023), (H1, 2022)], False),
        ([(H1, 2022), (H2, 2023)], [(H1, 2022), (H3, 2023)], True),
        ([(H1, 2022)], [(H1, 2022), (H2, 2023)], True),
        ([(H1, 2022), (H2, 2023)], [(H1, 2022)], True),
        ([(H1, 2022), (H2, 2023)], [(H1, 2023), (H2, 2022)], False),
    ],
)
def test_change_detection(spark, prev, cur, changed):
    assert _changes(spark, prev, cur).changed is changed


def test_derive_and_archive(spark):
    rows = [
        ("/m/old.json", "database", T0, _body([(H1, 2020)])),
        ("/m/new.json", "database", datetime.datetime(2024, 3, 1), _body([(H2, 2021)])),
        ("/m/bad.json", "database", datetime.datetime(2025, 1, 1), "not json"),
    ]
    df = _files(spark, rows)
    d = M.derive_manifest(df, "/pq", "/csv").collect()
    assert [(r.sha256, r.production_path, r.export_path) for r in d] == [(H2, "/pq/production_2021.parquet", "/csv/2021.csv")]
    moved = M.archive_manifest(M.manifest_entries(df), "/v/1").collect()
    assert {r.entry_path for r in moved} == {"/v/1/aaa.zip", "/v/1/bbb.zip"}
    assert "timestamp" not in M.archive_manifest(M.manifest_entries(df)).columns


def test_repeated_key_keeps_last_entry(spark):
    # Made-up manifest body with a hash listed twice.
    body = '{"' + H1 + '": {"year": 2020}, "' + H1 + '": {"year": 2021}, "' + H2 + '": {"year": "2022"}}'
    got = {r.sha256: r.year for r in M.manifest_entries(_files(spark, [("/m/r.json", "archive", T0, body)])).collect()}
    assert got == {H1: 2021, H2: 2022}

"""Archives: listing, hashing, unpacking and checks against zipfile and hashlib."""

from __future__ import annotations

import datetime
import hashlib
import io
import os
import zipfile

from petrofold.sources import archives as arch


def _zip(members: dict[str, bytes], compress=zipfile.ZIP_DEFLATED) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", compress) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def _archives(spark):
    # Made-up archive files for the test: good, stored, extra member, wrong
    # member name, cut off, empty, an error page and a bad name.
    db = b"database bytes " * 100
    good = _zip({"co 2021 Annual Production Summary-xp.mdb": db})
    rows = [
        ("/land/a/co 2021 Annual Production Summary-xp.zip", good),
        ("/land/b/co 2000 Annual Production Summary-XP.zip",
         _zip({"co 2000 Annual Production Summary-XP.mdb": db}, zipfile.ZIP_STORED)),
        ("/land/c/co 2019 Annual Production Summary-xp.zip",
         _zip({"co 2019 Annual Production Summary-xp.mdb": db, "read me.txt": b"notes"})),
        ("/land/d/co 2018 Annual Production Summary-xp.zip", _zip({"co 2018 Annual Production Summary-xp.MDB": db})),
        ("/land/e/co 2017 Annual Production Summary-xp.zip", good[: len(good) // 2]),
        ("/land/f/co 2016 Annual Production Summary-xp.zip", b""),
        ("/land/g/co 2015 Annual Production Summary-xp.zip", b"<html>error</html>"),
        ("C:\\land\\h\\summary 2014.zip", _zip({"summary 2014.mdb": db})),
        ("/land/i/notes.txt", b"text"),
    ]
    t = datetime.datetime(2024, 1, 1)
    data = [(p, t, len(c), c) for p, c in rows]
    return spark.createDataFrame(data, "path string, modification_time timestamp_ntz, length bigint, content binary"), rows


def _brute_members(rows):
    out = set()
    for path, content in rows:
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                members = [(i.filename, zf.read(i)) for i in zf.infolist()]
        except Exception:
            continue
        for name, data in members:
            out.add((path, name, len(data), hashlib.sha256(data).hexdigest()))
    return out


def test_unpack_matches_zipfile(spark):
    df, rows = _archives(spark)
    got = {(r.archive_path, r.member, r.length, r.sha256) for r in arch.unpack_archives(df, with_content=False).collect()}
    assert got == _brute_members(rows)
    with_bytes = arch.unpack_archives(df).collect()
    assert all(hashlib.sha256(r.content).hexdigest() == r.sha256 for r in with_bytes)


def test_content_hash_matches_hashlib(spark):
    df, rows = _archives(spark)
    got = {r.path: r.sha256 for r in arch.content_hash(df).collect()}
    assert got == {p: hashlib.sha256(c).hexdigest() for p, c in rows}
    assert got["/land/f/co 2016 Annual Production Summary-xp.zip"] == hashlib.sha256(b"").hexdigest()


def test_corrupt_reasons(spark):
    df, _ = _archives(spark)
    got = {r.path: r.reason for r in arch.corrupt_archives(df).collect()}
    assert got == {
        "/land/d/co 2018 Annual Production Summary-xp.zip": "missing_member",
        "/land/e/co 2017 Annual Production Summary-xp.zip": "not_zip",
        "/land/f/co 2016 Annual Production Summary-xp.zip": "empty",
        "/land/g/co 2015 Annual Production Summary-xp.zip": "not_zip",
        "C:\\land\\h\\summary 2014.zip": "bad_name",
        "/land/i/notes.txt": "not_zip",
    }


def test_scan_and_pending(spark):
    df, _ = _archives(spark)
    scanned = {r.path: (r.file_name, r.year) for r in arch.scan_archives(df).collect()}
    assert scanned["/land/b/co 2000 Annual Production Summary-XP.zip"] == ("co 2000 Annual Production Summary-XP.zip", 2000)
    assert scanned["C:\\land\\h\\summary 2014.zip"] == ("summary 2014.zip", None)
    assert "/land/i/notes.txt" not in scanned
    extracted = spark.createDataFrame(
        [("/db/co 2021 Annual Production Summary-xp.mdb",), ("/db/co 2019 Annual Production Summary-xp.MDB",),
         ("/db/co 2000 Annual Production Summary-XP.ldb",)],
        "path string",
    )
    pending = {r.path for r in arch.pending_archives(df, extracted).collect()}
    assert "/land/a/co 2021 Annual Production Summary-xp.zip" not in pending
    assert "/land/c/co 2019 Annual Production Summary-xp.zip" in pending
    assert "/land/b/co 2000 Annual Production Summary-XP.zip" in pending


def test_binary_file_scan(spark, scratch_dir):
    _, rows = _archives(spark)
    for i, (path, content) in enumerate(rows[:3]):
        with open(os.path.join(scratch_dir, os.path.basename(path)), "wb") as f:
            f.write(content)
    landed = arch.read_landed_files(spark, scratch_dir)
    assert landed.count() == 3
    members = arch.unpack_archives(landed, with_content=False).count()
    assert members == 4


def test_archive_names():
    assert arch.archive_file_name(2021) == "co 2021 Annual Production Summary-xp.zip"
    assert arch.archive_file_name(1999) == "co 1999 Annual Production Summary-XP.zip"

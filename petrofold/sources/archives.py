"""Landed yearly archives: listing, hashing, checking and unpacking zips.

Archives arrive as files named 'co YYYY Annual Production Summary-xp.zip',
each expected to hold one database '<name without .zip>.mdb'. Listing and
hashing are JVM expressions over a binary-file scan. Zip decoding has no
Spark built-in, so it runs in Python over Arrow batches (``mapInArrow``),
one archive per row, on the executors.
"""

from __future__ import annotations

import hashlib
import lzma
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petrofold.functions.hashing import sha256_hex
from petrofold.functions.ids import base_name

ARCHIVE_SUFFIX = ".zip"
DATABASE_SUFFIX = ".mdb"

# Archive base names start with 'co ' and the report year.
YEAR_IN_NAME = r"^co ([0-9]{4})"

# Per-year archive names; 1999 and 2000 spell the suffix 'XP'.
ARCHIVE_NAME_TEMPLATE = "co {year} Annual Production Summary-xp.zip"
ARCHIVE_NAME_OVERRIDES = {
    1999: "co 1999 Annual Production Summary-XP.zip",
    2000: "co 2000 Annual Production Summary-XP.zip",
}


def archive_file_name(year: int) -> str:
    """The landed archive name of a report year, honouring the per-year overrides."""
    return ARCHIVE_NAME_OVERRIDES.get(year, ARCHIVE_NAME_TEMPLATE.format(year=year))


def read_landed_files(spark: SparkSession, folder: str, glob: str = "*" + ARCHIVE_SUFFIX) -> DataFrame:
    """Binary-file scan of a landing folder: path, modification_time, length, content.

    Content is read only when a later step selects it.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )


def year_from_name(name: Column) -> Column:
    """The four digits after a leading 'co ' of a base name, as int; null otherwise."""
    digits = F.regexp_extract(name, YEAR_IN_NAME, 1)
    return F.when(digits != "", digits.cast("int"))


def expected_database(name: Column) -> Column:
    """Base name without its final '.zip', plus '.mdb'."""
    return F.concat(F.regexp_replace(name, r"\.zip$", ""), F.lit(DATABASE_SUFFIX))


def scan_archives(archives: DataFrame) -> DataFrame:
    """List '.zip' files with their base name and report year; content is not read."""
    named = archives.select(
        "path", base_name("path").alias("file_name"), "length", "modification_time"
    ).filter(F.col("file_name").endswith(ARCHIVE_SUFFIX))
    return named.select(
        "path",
        "file_name",
        year_from_name(F.col("file_name")).alias("year"),
        "length",
        F.col("modification_time").cast("timestamp_ntz").alias("modification_time"),
    )


def content_hash(files: DataFrame) -> DataFrame:
    """SHA-256 of each file's bytes (path, sha256)."""
    return files.select("path", sha256_hex("content").alias("sha256"))


def pending_archives(archives: DataFrame, extracted: DataFrame) -> DataFrame:
    """Archives whose expected database name matches no extracted file's base name."""
    expected = archives.select("path", expected_database(base_name("path")).alias("expected_db"))
    done = extracted.select(base_name("path").alias("expected_db"))
    return expected.join(done, "expected_db", "left_anti").select("path", "expected_db")


MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("archive_path", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("sha256", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]
)

CHECK_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("readable", T.BooleanType()),
        T.StructField("members", T.ArrayType(T.StringType())),
    ]
)


_CHUNK = 1 << 20
_UNREADABLE = (zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, lzma.LZMAError, EOFError, OSError, ValueError, RuntimeError)


def zip_listing(content: pa.Buffer | None) -> list[tuple[str, int, str]] | None:
    """Name, length and SHA-256 of each member of a zip, or None unless every member checks out.

    A zip is readable when its central directory parses and every member
    decompresses with a matching CRC; an encrypted member makes it unreadable.
    Members are read piece by piece, so their size doesn't matter.
    """
    if content is None or not content.size:
        return None
    listed = []
    try:
        with zipfile.ZipFile(pa.BufferReader(content)) as archive:
            for info in archive.infolist():
                if info.is_dir():
                    continue
                digest, length = hashlib.sha256(), 0
                with archive.open(info) as member:
                    while piece := member.read(_CHUNK):
                        digest.update(piece)
                        length += len(piece)
                listed.append((info.filename, length, digest.hexdigest()))
    except _UNREADABLE:
        return None
    return listed


def _members(content: pa.Buffer) -> Iterator[bytes]:
    """The bytes of each member of a readable zip, one after the other."""
    with zipfile.ZipFile(pa.BufferReader(content)) as archive:
        for info in archive.infolist():
            if not info.is_dir():
                yield archive.read(info)


def _unpack_batches(batches: Iterator[pa.RecordBatch], with_content: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            content = content.as_buffer()
            listed = zip_listing(content) or []
            if not with_content:
                rows = [(path, *member, None) for member in listed]
                yield pa.RecordBatch.from_pylist([dict(zip(_MEMBER_ARROW.names, row)) for row in rows], schema=_MEMBER_ARROW)
                continue
            # A batch for each member, so that only one is held at a time.
            for member, data in zip(listed, _members(content) if listed else ()):
                yield pa.RecordBatch.from_pylist([dict(zip(_MEMBER_ARROW.names, (path, *member, data)))], schema=_MEMBER_ARROW)


_MEMBER_ARROW = pa.schema(
    [
        ("archive_path", pa.string()),
        ("member", pa.string()),
        ("length", pa.int64()),
        ("sha256", pa.string()),
        ("content", pa.binary()),
    ]
)


def unpack_archives(archives: DataFrame, with_content: bool = True) -> DataFrame:
    """One row per member of every readable archive, with length, hash and bytes.

    Unreadable files (empty, cut off, not a zip) give no rows and do not fail
    the job. Without ``with_content`` the member bytes are dropped on the
    executor, right after hashing.
    """
    src = archives.select("path", "content")
    out = src.mapInArrow(lambda it: _unpack_batches(it, with_content), MEMBER_SCHEMA)
    return out if with_content else out.drop("content")


def _check_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [zip_listing(content.as_buffer()) for content in batch.column("content")]
        members = [None if listed is None else [name for name, _, _ in listed] for listed in found]
        columns = [batch.column("path"), batch.column("length"), pa.array([m is not None for m in members]), pa.array(members, pa.list_(pa.string()))]
        yield pa.RecordBatch.from_arrays(columns, schema=_CHECK_ARROW)


_CHECK_ARROW = pa.schema(
    [("path", pa.string()), ("length", pa.int64()), ("readable", pa.bool_()), ("members", pa.list_(pa.string()))]
)


def archive_checks(archives: DataFrame) -> DataFrame:
    """Per archive: path, length, whether it reads as a zip, and its member names."""
    return archives.select("path", "length", "content").mapInArrow(_check_batches, CHECK_SCHEMA)


def corrupt_archives(archives: DataFrame) -> DataFrame:
    """Files that cannot serve as a yearly archive, with the first failing reason.

    Reasons in order: 'empty', 'not_zip', 'bad_name' (base name does not start
    with 'co ' and four digits), 'missing_member' (no member named exactly
    the base name without '.zip' plus '.mdb').
    """
    j = archive_checks(archives)
    name = base_name("path")
    expected = expected_database(name)
    reason = (
        F.when(F.col("length") == 0, "empty")
        .when(~F.col("readable"), "not_zip")
        .when(~name.rlike(YEAR_IN_NAME), "bad_name")
        .when(~F.array_contains(F.col("members"), expected), "missing_member")
    )
    return j.select("path", reason.alias("reason")).filter(F.col("reason").isNotNull())


def store_members(members: DataFrame, folder: str) -> DataFrame:
    """Write each member's bytes as a file and list the members with the file's ``path`` in place of ``content``.

    A file lies under its hash and keeps the member's base name, so members
    that share a name never replace each other. ``folder`` must be shared by
    all executors. A task that runs again finds its files in place.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            paths = []
            for member, sha256, content in zip(*(batch.column(c) for c in ("member", "sha256", "content"))):
                name = member.as_py().replace("\\", "/").split("/")[-1]
                place = f"{sha256}/{name}"
                paths.append(f"{folder}/{place}")
                if store.get_file_info(f"{root}/{place}").type == fs.FileType.NotFound:
                    store.create_dir(f"{root}/{sha256}")
                    partial = f"{root}/{sha256}/_{uuid.uuid4().hex}"
                    with store.open_output_stream(partial) as out:
                        out.write(content.as_buffer())
                    store.move(partial, f"{root}/{place}")
            at = batch.schema.get_field_index("content")
            yield batch.set_column(at, "path", pa.array(paths, pa.string()))

    schema = T.StructType([T.StructField("path", T.StringType()) if f.name == "content" else f for f in members.schema.fields])
    return members.mapInArrow(write, schema)

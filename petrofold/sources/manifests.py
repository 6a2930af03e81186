"""Stage manifests: JSON objects from a file's SHA-256 to its year, time and paths.

Each stage (archive, database, parquet, export) records the hashes of its
inputs in a manifest, one JSON text per file:

    {"<sha256>": {"year": 2023, "timestamp": "2024-03-01T10:00:00",
                  "path": "...", "db_path": "...", ...}, ...}

Manifests are read as whole texts. A body counts if all of it is one JSON
object; others (empty, cut off, with text after the object) are set aside.
Each entry is parsed on its own, so an odd one costs no other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petrofold.functions.ids import base_name

PATH_FIELDS = ("path", "db_path", "production_path", "completions_path")

ENTRY_TYPE = T.StructType(
    [T.StructField("year", T.StringType()), T.StructField("timestamp", T.StringType())]
    + [T.StructField(f, T.StringType()) for f in PATH_FIELDS]
)

# Timestamps are written with microseconds, ISO style, no time zone.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def parse_bodies(manifest_files: DataFrame) -> DataFrame:
    """Add ``entries``: the parsed body, or null when it is not a JSON object."""
    # The reader stops at an object's end. Inside a list and before another field, what follows it is read, too.
    strict = {"allowSingleQuotes": "false"}
    listed = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), "array<map<string, string>>", strict)
    field = F.from_json(F.concat(F.lit('{"body":'), "body", F.lit(',"end":1}')), "body map<string, string>, end int", strict)
    entries = F.transform_values(field["body"], lambda _, entry: F.from_json(entry, ENTRY_TYPE))
    return manifest_files.withColumn("entries", F.when((F.size(listed) == 1) & (field["end"] == 1), entries))


def invalid_manifests(manifest_files: DataFrame) -> DataFrame:
    """Manifest files whose body is not a JSON object: path, stage, written_at."""
    return parse_bodies(manifest_files).filter(F.col("entries").isNull()).select("path", "stage", "written_at")


def _year(text: Column) -> Column:
    return F.regexp_extract(text, r"^\s*([0-9]+)\s*$", 1).try_cast("int")


def manifest_entries(manifest_files: DataFrame) -> DataFrame:
    """One row per (manifest file, hash key) of every valid body.

    ``year`` accepts a number or digit text; ``timestamp`` is ISO local time
    to the microsecond, null when absent; paths are kept as given.
    """
    parsed = parse_bodies(manifest_files).filter(F.col("entries").isNotNull())
    ex = parsed.select(
        "path", "stage", "written_at", F.posexplode("entries").alias("pos", "sha256", "e")
    )
    # A key repeated within one body keeps its last entry, as JSON readers do.
    ex = ex.groupBy("path", "stage", "written_at", "sha256").agg(F.max_by("e", "pos").alias("e"))
    return ex.select(
        "path",
        "stage",
        F.col("written_at").cast("timestamp_ntz").alias("written_at"),
        "sha256",
        _year(F.col("e.year")).alias("year"),
        F.col("e.timestamp").try_cast("timestamp_ntz").alias("timestamp"),
        F.col("e.path").alias("entry_path"),
        F.col("e.db_path").alias("db_path"),
        F.col("e.production_path").alias("production_path"),
        F.col("e.completions_path").alias("completions_path"),
    )


def latest_valid_manifest(manifest_files: DataFrame, stage: str) -> DataFrame:
    """The newest valid manifest of a stage (greatest written_at, ties by greatest path).

    Zero or one row, with the parsed ``entries``. The pick is a scalar
    subquery over the stage's manifests.
    """
    valid = parse_bodies(manifest_files).filter((F.col("stage") == stage) & F.col("entries").isNotNull())
    newest = valid.agg(F.max(F.struct("written_at", "path"))).scalar()
    return valid.filter(F.struct("written_at", "path") == newest)


def derive_manifest(
    manifest_files: DataFrame,
    parquet_dir: str = "/out/parquet",
    export_dir: str = "/out/csv",
    stage: str = "database",
) -> DataFrame:
    """Carry the newest database manifest's entries to the Parquet and export stages.

    Paths are built from the year; a null year gives null paths.
    """
    latest = latest_valid_manifest(manifest_files, stage)
    e = manifest_entries(latest.drop("entries"))
    year = F.col("year").cast("string")
    return e.select(
        "sha256",
        "year",
        "timestamp",
        F.col("entry_path").alias("db_path"),
        F.concat(F.lit(parquet_dir + "/production_"), year, F.lit(".parquet")).alias("production_path"),
        F.concat(F.lit(parquet_dir + "/completions_"), year, F.lit(".parquet")).alias("completions_path"),
        F.concat(F.lit(export_dir + "/"), year, F.lit(".csv")).alias("export_path"),
    )


def archive_manifest(
    entries: DataFrame,
    version_dir: str = "/versions/20270101-000000",
    drop: Sequence[str] = ("timestamp",),
) -> DataFrame:
    """Re-point every path field at ``version_dir``, keeping base names, and drop fields."""
    fields = ("entry_path", "db_path", "production_path", "completions_path")
    moved = entries.withColumns(
        {f: F.when(F.col(f).isNotNull(), F.concat(F.lit(version_dir + "/"), base_name(f))) for f in fields}
    )
    cols = ["path", "sha256", "year", "timestamp", *fields]
    return moved.select(*[c for c in cols if c not in set(drop)])


def stage_changes(manifest_files: DataFrame) -> DataFrame:
    """Per stage: newest and previous valid manifest and how their hash sets differ.

    Valid manifests are ordered by written_at, ties by path. ``changed`` is
    true when there is no previous manifest or any hash was added or removed.
    """
    valid = parse_bodies(manifest_files).filter(F.col("entries").isNotNull())
    order = F.struct("written_at", "path")
    ranked = valid.groupBy("stage").agg(F.max_by(F.struct("path", "entries"), order).alias("latest"),
                                        F.count(F.lit(1)).alias("_n"))
    latest = ranked.select("stage", F.col("latest.path").alias("latest_path"),
                           F.col("latest.entries").alias("_lk"), "_n")
    older = valid.join(latest.select("stage", "latest_path"), "stage").filter(F.col("path") != F.col("latest_path"))
    prev = older.groupBy("stage").agg(F.max_by(F.struct("path", "entries"), order).alias("prev")).select(
        "stage", F.col("prev.path").alias("previous_path"), F.col("prev.entries").alias("_pk")
    )
    both = latest.join(prev, "stage", "left")
    lk, pk = F.map_keys("_lk"), F.coalesce(F.map_keys("_pk"), F.array().cast("array<string>"))
    added = F.size(F.array_except(F.array_distinct(lk), pk)).cast("long")
    removed = F.size(F.array_except(F.array_distinct(pk), lk)).cast("long")
    return both.select(
        "stage",
        "latest_path",
        "previous_path",
        F.when(F.col("previous_path").isNull(), F.size(F.array_distinct(lk))).otherwise(added).cast("long").alias("added"),
        F.when(F.col("previous_path").isNull(), F.lit(0)).otherwise(removed).cast("long").alias("removed"),
        (F.col("previous_path").isNull() | (added + removed > 0)).alias("changed"),
    )


def manifest_body(entries: DataFrame) -> DataFrame:
    """One row with ``body``: a JSON object from hash to entry.

    ``entries`` has sha256, year, optionally timestamp, and any of the path
    fields; the timestamp is written to the microsecond. A hash listed more
    than once keeps its smallest entry, since JSON object keys are unique. A
    manifest lists one entry per landed file, so the object stays small.
    """
    fields = [F.col("year")]
    if "timestamp" in entries.columns:
        fields.append(F.date_format("timestamp", ISO_MICROS).alias("timestamp"))
    fields += [F.col(f) for f in PATH_FIELDS if f in entries.columns]
    per_hash = entries.groupBy("sha256").agg(F.min(F.struct(*fields)).alias("e"))
    pairs = F.collect_list(F.struct(F.col("sha256"), F.col("e")))
    return per_hash.agg(F.to_json(F.map_from_entries(F.array_sort(pairs))).alias("body"))

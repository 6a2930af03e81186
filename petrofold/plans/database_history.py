"""The history of each report year's database, and how far each stage has come with it.

One database often lands several times, in zips that differ. Landings that follow each other
with equal databases are one version. The databases themselves are kept as files, named in a
manifest that is written after them.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petrofold.functions.ids import base_name
from petrofold.plans.versions import data_dir, hash_changes, is_changed, stage_manifests, stamp_of, write_manifest
from petrofold.sources.archives import YEAR_IN_NAME, expected_database, store_members, unpack_archives, year_from_name
from petrofold.sources.manifests import latest_valid_manifest, manifest_entries

STAGES = ("database", "parquet", "export")


def landed_databases(archives: DataFrame) -> DataFrame:
    """The database of every archive that can serve as a yearly one: path, year, modification_time, sha256, length."""
    name = base_name("archive_path")
    members = unpack_archives(archives.where(F.col("length") > 0), with_content=False).where((F.col("member") == expected_database(name)) & name.rlike(YEAR_IN_NAME))
    # A zip may list a name twice; the smallest hash stands for it.
    found = members.groupBy("archive_path").agg(F.min(F.struct("sha256", "length")).alias("db"))
    return archives.select("path", F.col("modification_time").cast("timestamp_ntz").alias("modification_time")).join(
        found.select(F.col("archive_path").alias("path"), year_from_name(name).alias("year"), "db.sha256", "db.length"), "path"
    )


def database_versions(databases: DataFrame) -> DataFrame:
    """Versions of each year's database, in order of landing: year, version, sha256, length, valid_from, valid_to, archives.

    ``databases`` is the result of :func:`landed_databases`. A database that returns after another one is
    a new version. A year's listing is read in order as rows without their bytes.
    """
    landed = Window.partitionBy("year").orderBy("modification_time", "path")
    fresh = F.coalesce(F.lag("sha256").over(landed) != F.col("sha256"), F.lit(True)).cast("int")
    numbered = databases.withColumn("fresh", fresh).withColumn("version", F.sum("fresh").over(landed).cast("int"))
    runs = numbered.groupBy("year", "version").agg(
        F.first("sha256").alias("sha256"), F.first("length").alias("length"), F.min("modification_time").alias("valid_from"), F.count(F.lit(1)).alias("archives")
    )
    until = F.lead("valid_from").over(Window.partitionBy("year").orderBy("version"))
    return runs.select("year", "version", "sha256", "length", "valid_from", until.alias("valid_to"), "archives")


def keep_databases(spark: SparkSession, archives: DataFrame, databases: DataFrame, root: str, run_time: datetime.datetime) -> str | None:
    """Store each distinct database as a file under ``root`` and then their manifest; the new version, or None.

    Nothing is written if the newest manifest under ``root`` names the same databases.
    """
    if not is_changed(hash_changes(databases, stage_manifests(spark, root, "database"), "database")):
        return None
    stamp = stamp_of(run_time)
    first = databases.groupBy("sha256").agg(F.min(F.struct("year", "path")).alias("first"))
    chosen = archives.join(first.select("first.path"), "path", "left_semi")
    name = base_name("archive_path")
    members = unpack_archives(chosen).where(F.col("member") == expected_database(name)).withColumn("year", year_from_name(name))
    store_members(members, f"{root.rstrip('/')}/files/version={stamp}").write.parquet(data_dir(root, stamp))
    stored = spark.read.parquet(data_dir(root, stamp)).withColumn("timestamp", F.lit(str(run_time)).cast("timestamp_ntz"))
    write_manifest(stored.select("sha256", "year", "timestamp", "path"), f"{root.rstrip('/')}/manifests", stamp)
    return stamp


def stage_backlog(versions: DataFrame, manifest_files: DataFrame) -> DataFrame:
    """Per year and stage, the newest database version and the one that the stage last processed.

    Columns: year, stage, latest_version, stage_version and status: current,
    outdated (the stage knows only other databases of the year) or missing.
    """
    entries = [manifest_entries(latest_valid_manifest(manifest_files, stage).drop("entries")) for stage in STAGES]
    known = entries[0].unionByName(entries[1]).unionByName(entries[2]).where("year is not null").select("stage", "year", "sha256").distinct()
    done = versions.join(known, ["year", "sha256"]).groupBy("year", "stage").agg(F.max("version").alias("stage_version"))
    wanted = versions.groupBy("year").agg(F.max("version").alias("latest_version")).withColumn("stage", F.explode(F.array(*map(F.lit, STAGES))))
    named = known.select("year", "stage", F.lit(True).alias("named")).distinct()
    status = F.when(F.col("stage_version") == F.col("latest_version"), "current").when(F.col("named").isNull(), "missing").otherwise("outdated")
    joined = wanted.join(done, ["year", "stage"], "left").join(named, ["year", "stage"], "left")
    return joined.select("year", "stage", "latest_version", "stage_version", status.alias("status"))

"""A well's life over the years: one record per well, completion history, idle wells and type curves."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petrofold.operators.cleaning import latest_snapshot
from petrofold.operators.revisions import latest_revisions


def _producing(boe: str = "boe_prod") -> Column:
    """Whether a volume is above zero and finite (NaN is greater than infinity in Spark)."""
    return (F.col(boe) > 0) & (F.col(boe) < math.inf)


def idle_unplugged_wells(wells: DataFrame, completions: DataFrame) -> DataFrame:
    """Wells of the latest snapshot that are not plugged and did not produce in its year.

    ``wells`` is the well summary. A well with any plugged record ('PA', in
    any case) is left out. Wells that never produced have null years and
    operator.
    """
    plugged = F.coalesce(F.upper("well_bore_status") == "PA", F.lit(False))
    listed = (
        latest_snapshot(completions, None).where("API_num is not null")
        .groupBy("API_num").agg(F.max("report_year").alias("year"), F.max(plugged).alias("plugged"))
        .where(~F.col("plugged"))
    )
    latest = completions.agg(F.max("report_year")).scalar()
    last = (
        wells.where(F.col("API_num").isNotNull() & _producing() & (F.col("report_year") <= latest))
        .groupBy("API_num").agg(F.max(F.struct("report_year", "operator_num")).alias("last"))
    )
    return (
        listed.join(last, "API_num", "left")
        .where(F.col("last").isNull() | (F.col("last.report_year") < F.col("year")))
        .select(
            "API_num",
            F.col("last.report_year").alias("last_year"),
            (F.col("year") - F.col("last.report_year")).alias("idle_years"),
            F.col("last.operator_num").alias("operator_num"),
        )
    )


def vintage_type_curves(wells: DataFrame, production: DataFrame) -> DataFrame:
    """Volume and share of producing wells by year on production, per first year and first well type.

    Wells that produce in the first year of all data are left out, since
    they may have started earlier. A well's years (one row each) travel as
    one array, so finding its first year costs one shuffle and no join.
    """
    years = (
        wells.where(F.col("API_num").isNotNull() & _producing())
        .groupBy("API_num")
        .agg(F.min(F.struct("report_year", "well_type")).alias("first"), F.collect_list(F.struct("report_year", "boe_prod")).alias("years"))
        .where(F.col("first.report_year") > production.agg(F.min("report_year")).scalar())
        .select(F.col("first.report_year").alias("vintage"), F.col("first.well_type").alias("first_type"), F.inline("years"))
    )
    curves = years.groupBy("vintage", "first_type", (F.col("report_year") - F.col("vintage") + 1).alias("year_no")).agg(
        F.count(F.lit(1)).alias("wells"), F.avg("boe_prod").alias("mean_boe"), F.median("boe_prod").alias("median_boe")
    )
    started = F.first("wells").over(Window.partitionBy("vintage", "first_type").orderBy("year_no"))
    return curves.select("vintage", "first_type", "year_no", "wells", (F.col("wells") / started).alias("share"), "mean_boe", "median_boe")


def completion_history(cleaned: DataFrame) -> DataFrame:
    """Each distinct completion record with the unbroken runs of snapshots that hold it.

    ``cleaned`` holds the cleaned completions of all snapshots. A snapshot's
    place in the list of those present counts, so a year without a snapshot
    breaks no run. A record that vanishes and returns has a row for each run.
    """
    snapshots = cleaned.agg(F.sort_array(F.collect_set("report_year"))).scalar()
    record = ["API_num", *[c for c in cleaned.columns if c not in ("report_year", "API_num")]]
    held = cleaned.withColumn("_all", snapshots).withColumn("_at", F.expr("array_position(_all, report_year)"))
    runs = held.groupBy(*record).agg(F.sort_array(F.collect_set("_at")).alias("_at"), F.first("_all").alias("_all"))
    first = F.expr("filter(_at, x -> not array_contains(_at, x - 1))")
    last = F.expr("filter(_at, x -> not array_contains(_at, x + 1))")
    each = runs.withColumns({"_from": first, "_to": last}).select(*record, "_all", F.inline(F.arrays_zip("_from", "_to")))
    return each.select(
        *record,
        F.expr("_all[int(_from) - 1]").alias("from_year"),
        F.expr("_all[int(_to) - 1]").alias("to_year"),
        (F.col("_to") == F.size("_all")).alias("is_current"),
    )


def _ordered(*columns: str) -> list[Column]:
    """Struct fields that sort rows by ``columns`` with nulls last."""
    return [x for c in columns for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]


def historical_well_report(wells: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Each well-year with the completion attributes of its own time, one row a well and year.

    ``wells`` is the well summary, ``cleaned`` the cleaned completions of all snapshots. A year takes
    the newest snapshot that is not later and lists the well, and of its records there the smallest
    (nulls last). A well's snapshots, one for each year at most, travel as one short array, so no
    well-year is ever joined with every snapshot. Volumes can be summed.
    """
    described = [c for c in cleaned.columns if c not in ("report_year", "API_num")]
    chosen = cleaned.where("API_num is not null").groupBy("API_num", "report_year").agg(F.min(F.struct(*_ordered(*described))).alias("record"))
    listed = chosen.groupBy("API_num").agg(F.sort_array(F.collect_list(F.struct("report_year", "record")), asc=False).alias("snapshots"))
    held = wells.join(listed, "API_num", "left").withColumn("held", F.expr("get(filter(snapshots, x -> x.report_year <= report_year), 0)"))
    return held.select(*wells.columns, F.col("held.report_year").alias("snapshot_year"), *[F.col(f"held.record.{c}").alias(c) for c in described])


def well_master(production: DataFrame, completions: DataFrame) -> DataFrame:
    """One record per wellbore from both tables, joined on the id's digits however they are written.

    Spaces, dashes and missing leading zeros do not matter; rows whose id has
    other characters or too many digits are left out. Production counts by
    its latest revisions; the description is that of the latest snapshot.
    """
    parts = {"api_county_code": 3, "api_seq_num": 5, "sidetrack_num": 2}
    bare = {c: F.replace(F.col(c), F.lit(" "), F.lit("")) for c in parts}
    valid = F.lit(True)
    for c, width in parts.items():
        valid &= bare[c].rlike(rf"\A[0-9]{{1,{width}}}\z")
    well_id = F.concat_ws("-", F.lit("05"), *[F.lpad(bare[c], width, "0") for c, width in parts.items()])
    produced = F.lit(False)
    for c in ("oil_prod", "gas_prod"):
        produced |= F.coalesce((F.col(c) > 0) & ~F.isnan(c), F.lit(False))
    year = F.when(produced, F.col("report_year"))
    operator = F.when(F.col("operator_num").isNotNull(), F.struct((-F.col("report_year")).alias("y"), "operator_num"))
    made = latest_revisions(production).where(valid).groupBy(well_id.alias("API_num")).agg(
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
        F.sum("oil_prod").alias("cum_oil"),
        F.sum("gas_prod").alias("cum_gas"),
        F.min(operator).alias("operator"),
    )
    digits = F.translate("API_num", " -", "")
    described = ("well_name", "well_bore_status", "county", "lat", "long")
    record = F.struct((-F.col("report_year")).alias("y"), *_ordered(*described))
    listed = (
        completions.withColumn("_id", digits).where(F.col("_id").rlike(r"\A05[0-9]{10}\z"))
        .groupBy(F.regexp_replace("_id", r"(..)(...)(.....)(..)", "$1-$2-$3-$4").alias("API_num"))
        .agg(F.min(record).alias("record"))
    )
    return made.join(listed, "API_num", "full").select(
        "API_num", "first_year", "last_year",
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("cum_oil", "cum_gas")],
        F.col("operator.operator_num").alias("operator_num"),
        (-F.col("record.y")).alias("snapshot_year"),
        *[F.col(f"record.{c}").alias(c) for c in described],
    )

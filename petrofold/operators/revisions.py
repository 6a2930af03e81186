"""Restated and late production rows.

A production row's identity is its report year, well id (built from the
padded parts) and formation. The state revises rows after publication; a
restatement repeats the identity with a later ``revised_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrofold.functions.ids import STATE_PREFIX
from petrofold.operators.cleaning import with_api_number

IDENTITY = ("report_year", "API_num", "formation")

# A row is late from 1 January of the second year after its report year.
LATE_AFTER_YEARS = 2


def late_threshold() -> Column:
    """Midnight, 1 January of report_year + 2, as a timestamp without time zone."""
    return F.make_timestamp_ntz(
        F.col("report_year") + LATE_AFTER_YEARS, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )


def is_late() -> Column:
    """True when the row was accepted or revised late; null ``revised_at`` is not late."""
    return F.coalesce(F.col("revised_at") >= late_threshold(), F.lit(False))


def lateness_days() -> Column:
    """Whole days from 1 January of report_year + 1 to ``revised_at``, rounded down."""
    start = F.make_date(F.col("report_year") + 1, F.lit(1), F.lit(1))
    return F.datediff(F.to_date("revised_at"), start).cast("long")


def late_revisions(production: DataFrame) -> DataFrame:
    """Rows, late rows and their share per report year."""
    agg = production.groupBy("report_year").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(is_late(), 1)).alias("late_rows")
    )
    return agg.withColumn("late_share", F.col("late_rows") / F.col("rows"))


def late_rows(production: DataFrame, state_prefix: str = STATE_PREFIX) -> DataFrame:
    """Each late row with its well id, formation and days late (no aggregation)."""
    return (
        with_api_number(production, state_prefix)
        .filter(is_late())
        .select("report_year", "API_num", "formation", "revised_at", lateness_days().alias("lateness_days"))
    )


def restated_rows(production: DataFrame, state_prefix: str = STATE_PREFIX) -> DataFrame:
    """Identities reported at two or more distinct revision times."""
    keyed = with_api_number(production, state_prefix).filter(
        F.col("API_num").isNotNull() & F.col("formation").isNotNull() & F.col("revised_at").isNotNull()
    )
    times = keyed.select(*IDENTITY, "revised_at").distinct()
    return (
        times.groupBy(*IDENTITY)
        .agg(
            F.count(F.lit(1)).alias("revisions"),
            F.min("revised_at").alias("first_revised_at"),
            F.max("revised_at").alias("last_revised_at"),
        )
        .filter(F.col("revisions") >= 2)
    )


def latest_revisions(production: DataFrame, state_prefix: str = STATE_PREFIX) -> DataFrame:
    """Keep, per identity, the rows of the most recent revision time.

    Exact repeats are dropped first. Rows with a null id or formation pass
    through. Rows with a null ``revised_at`` stay only when no row of their
    identity has a time; ties at the latest time all stay. The latest time
    per identity is a pre-aggregated grouped max joined back on the
    identity, so a hot identity is split by adaptive skew-join handling
    rather than sorted whole in one task.
    """
    rows = with_api_number(production.distinct(), state_prefix)
    has_id = rows["API_num"].isNotNull() & rows["formation"].isNotNull()
    latest = rows.groupBy(*IDENTITY).agg(F.max("revised_at").alias("_latest"))
    latest = latest.select(*[F.col(c).alias(f"_{c}") for c in IDENTITY], "_latest")
    # Null-safe keys give every row its own identity group, so rows without an
    # id or formation join too and are kept below. Keeping one frame (rather
    # than splitting off those rows) lets both join sides share one distinct.
    cond = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in IDENTITY]
    joined = rows.withColumn("_has_id", has_id).join(latest, cond, "inner")
    keep = ~F.col("_has_id") | F.col("_latest").isNull() | (F.col("revised_at") == F.col("_latest"))
    return joined.filter(keep).select(*production.columns, "API_num")

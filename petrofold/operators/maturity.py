"""How far published volumes still move through late reports and revisions.

A report year's volume is followed as it was known at the end of each later
year. The growth from one year of knowledge to the next, over all report years
that have seen both, tells how much a young report year can still be expected
to grow (the chain ladder of loss reserving).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petrofold.functions.ids import STATE_PREFIX
from petrofold.functions.measures import boe
from petrofold.operators.cleaning import with_api_number
from petrofold.operators.revisions import IDENTITY


def known_volumes(production: DataFrame, as_of_year: int, state_prefix: str = STATE_PREFIX) -> DataFrame:
    """Oil equivalent of each report year as known k years later: columns report_year, k, known_boe.

    k runs from 1 to ``as_of_year - report_year``. Only the latest revision known by
    the end of year ``report_year + k`` counts for each year, well and formation; rows
    without a well id or formation all count. Rows with an infinite or NaN
    volume are left out. A year without any known row has no entry.
    """
    finite = [F.abs(F.coalesce(c, F.lit(0.0))) < float("inf") for c in ("oil_prod", "gas_prod")]
    # The first look at a report year is a year after it; what came before that is known by then.
    first_look = F.col("report_year") + 1
    rows = with_api_number(production.where((F.col("report_year") < as_of_year) & finite[0] & finite[1]).distinct(), state_prefix).select(
        *IDENTITY,
        "revised_at",
        F.greatest(F.coalesce(F.year("revised_at"), first_look), first_look).alias("since"),
        boe(F.coalesce("oil_prod", F.lit(0.0)), F.coalesce("gas_prod", F.lit(0.0))).alias("boe"),
    ).where(F.col("since") <= as_of_year)
    has_id = F.col("API_num").isNotNull() & F.col("formation").isNotNull()

    # An identity's last revision of each calendar year; a null time comes before all others.
    revised = rows.where(has_id).groupBy(*IDENTITY, "since", "revised_at").agg(F.sum("boe").alias("boe"))
    newest = revised.groupBy(*IDENTITY, "since").agg(F.max(F.struct("revised_at", "boe"))["boe"].alias("boe"))
    # One row per calendar year at most, so no identity is large here.
    following = F.lead("since").over(Window.partitionBy(*IDENTITY).orderBy("since"))
    held = newest.select("report_year", "since", F.coalesce(following - 1, F.lit(as_of_year)).alias("until"), "boe")
    held = held.unionByName(rows.where(~has_id).select("report_year", "since", F.lit(as_of_year).alias("until"), "boe"))

    spans = held.groupBy("report_year", "since", "until").agg(F.sum("boe").alias("boe"))
    years = spans.select("report_year", F.explode(F.sequence("since", "until")).alias("year"), "boe")
    return years.groupBy("report_year", (F.col("year") - F.col("report_year")).alias("k")).agg(F.sum("boe").alias("known_boe"))


def expected_final_volumes(production: DataFrame, as_of_year: int, state_prefix: str = STATE_PREFIX) -> DataFrame:
    """Known and expected final oil equivalent of every report year before ``as_of_year``.

    Columns: report_year, years_known, known_boe, expected_boe. The expected volume is the
    known one times the growth of every later year of knowledge. Growth is
    pooled over report years; where none has come that far, or the volume was 0
    before, nothing is expected to change.
    """
    known = known_volumes(production, as_of_year, state_prefix)
    # A volume takes part as the earlier one if the year after is known too, and as the later one from k = 2 on.
    earlier = known.where(F.col("report_year") + F.col("k") < as_of_year).select("k", F.col("known_boe").alias("before"), F.lit(0.0).alias("after"))
    later = known.where("k > 1").select((F.col("k") - 1).alias("k"), F.lit(0.0).alias("before"), F.col("known_boe").alias("after"))
    sums = earlier.unionByName(later).groupBy("k").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    growth = sums.select("k", F.when(F.col("before") == 0, 1.0).otherwise(F.try_divide("after", "before")).alias("growth"))
    # One row for each number of years: as many as there are report years.
    to_come = growth.select(F.col("k").alias("years_known"), F.product("growth").over(Window.orderBy(F.desc("k"))).alias("to_come"))

    years = production.where(F.col("report_year") < as_of_year).select("report_year").distinct()
    years = years.withColumn("years_known", F.lit(as_of_year) - F.col("report_year"))
    latest = known.withColumnRenamed("k", "years_known")
    volume = F.coalesce("known_boe", F.lit(0.0))
    return (
        years.join(latest, ["report_year", "years_known"], "left")
        .join(to_come, "years_known", "left")
        .select("report_year", "years_known", volume.alias("known_boe"), (volume * F.coalesce("to_come", F.lit(1.0))).alias("expected_boe"))
    )

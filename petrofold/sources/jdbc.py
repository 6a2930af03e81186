"""Reading the yearly summary databases through JDBC.

Each report year has its own database holding a production table and a
completions table. The caller supplies a JDBC URL per year and the driver
class (any JDBC source Spark can reach); both tables are read whole, the
report year is added as a column and the years are unioned by name.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Table names inside the state's yearly summary databases.
PRODUCTION_TABLE = "Colorado Annual Production"
COMPLETIONS_TABLE = "Colorado Well Completions"


def quote_table(name: str, quote: str = '"') -> str:
    """A table name quoted for SQL; names contain spaces."""
    return quote + name.replace(quote, quote + quote) + quote


def scan_database_tables(
    spark: SparkSession,
    urls_by_year: Mapping[int, str],
    driver: str,
    tables: Mapping[str, str] | None = None,
    properties: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Read each table of every year's database into one DataFrame per table."""
    tables = tables or {"production": PRODUCTION_TABLE, "completions": COMPLETIONS_TABLE}
    props = dict(properties or {}, driver=driver)
    out: dict[str, DataFrame] = {}
    for key, table in tables.items():
        frames = [
            spark.read.jdbc(url, quote_table(table), properties=props).withColumn("report_year", F.lit(int(year)))
            for year, url in sorted(urls_by_year.items())
        ]
        if not frames:
            raise ValueError("no databases given")
        df = frames[0]
        for f in frames[1:]:
            df = df.unionByName(f, allowMissingColumns=True)
        out[key] = df
    return out

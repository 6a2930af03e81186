"""Date rendering for exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXPORT_DATE_FORMAT = "yyyy-MM-dd"


def format_date(c: Column | str) -> Column:
    """Render a date as four-digit year, month and day joined by '-'; null stays null."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, EXPORT_DATE_FORMAT)

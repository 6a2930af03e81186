"""Well identifiers: zero padding, the standard API number and path names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Widths of the county, sequence and sidetrack parts of a well id.
COUNTY_WIDTH, SEQ_WIDTH, SIDETRACK_WIDTH = 3, 5, 2

# The state prefix of Colorado well ids.
STATE_PREFIX = "05"

# A complete standard id: prefix, three, five and two digits.
API_PATTERN = r"^05-[0-9]{3}-[0-9]{5}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_pad(c: Column | str, width: int) -> Column:
    """Left-pad text with zeros to ``width`` characters, never truncating.

    Zeros go after a leading sign ('-1' becomes '-01'); text at or above the
    width is returned whole; nothing is trimmed; null stays null.
    """
    s = _col(c)
    signed = s.startswith("+") | s.startswith("-")
    return (
        F.when(F.length(s) >= width, s)
        .when(signed, F.concat(F.substring(s, 1, 1), F.lpad(F.substring(s, 2, width), width - 1, "0")))
        .otherwise(F.lpad(s, width, "0"))
    )


def api_number(
    county: Column | str = "api_county_code",
    seq: Column | str = "api_seq_num",
    sidetrack: Column | str = "sidetrack_num",
    state_prefix: str = STATE_PREFIX,
) -> Column:
    """Build 'SS-CCC-SSSSS-TT' from the three id parts; null if any part is null."""
    return F.concat(
        F.lit(state_prefix + "-"),
        zero_pad(county, COUNTY_WIDTH),
        F.lit("-"),
        zero_pad(seq, SEQ_WIDTH),
        F.lit("-"),
        zero_pad(sidetrack, SIDETRACK_WIDTH),
    )


def is_standard_api(c: Column | str) -> Column:
    """True when the text is exactly a standard '05-CCC-SSSSS-TT' id."""
    return F.coalesce(_col(c).rlike(API_PATTERN), F.lit(False))


def base_name(c: Column | str) -> Column:
    """Text after the last '/' or '\\' of a path, for POSIX and Windows paths."""
    return F.regexp_extract(_col(c), r"([^/\\]*)$", 1)

"""Operator name normalization.

Operators report their names with varying case, spacing, no-break spaces and
compatibility characters. The normal form used to compare spellings is
Unicode NFKC, spaces trimmed, inner runs of spaces collapsed to one, upper
case. Accents are kept.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACES = re.compile(" +")


def normal_name_text(name: str | None) -> str | None:
    """The normal form of one operator name (plain Python)."""
    if name is None:
        return None
    s = unicodedata.normalize("NFKC", name)
    return _SPACES.sub(" ", s).strip(" ").upper()


@F.pandas_udf(T.StringType())
def _normal_name(names: pd.Series) -> pd.Series:
    return names.map(normal_name_text, na_action="ignore")


def normal_name(c: Column | str) -> Column:
    """Column form of :func:`normal_name_text`, Arrow-batched.

    Unicode normalization has no built-in Spark function, so this runs in a
    vectorized Python UDF; callers apply it to distinct names only.
    """
    return _normal_name(F.col(c) if isinstance(c, str) else c)

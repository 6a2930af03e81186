"""Content hashes of landed files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sha256_hex(c: Column | str) -> Column:
    """SHA-256 of binary content as 64 lower-case hex characters.

    Runs in the JVM on executors; equal to ``hashlib.sha256(b).hexdigest()``.
    """
    return F.sha2(F.col(c) if isinstance(c, str) else c, 256)

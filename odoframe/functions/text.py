"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(c) -> Column:
    """Removes leading and trailing white space of any kind (tabs, Unicode spaces)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$", "")

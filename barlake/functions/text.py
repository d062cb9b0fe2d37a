"""Text expressions for ticker symbols."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_ws(text: Column) -> Column:
    """Remove leading and trailing white space (all Unicode white space)."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def canonical_ticker(text: Column) -> Column:
    """A symbol with surrounding white space removed, upper-cased."""
    return F.upper(trim_ws(text))

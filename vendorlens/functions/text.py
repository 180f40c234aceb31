"""Text expressions used across the jobs, all native Spark columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VENDOR = "VENDOR_NAME"
DESCRIPTION = "PSG_Description"
TEXT = "embedding_input_string"


def embedding_text(vendor: Column | str = VENDOR, description: Column | str = DESCRIPTION) -> Column:
    """Vendor, underscore, description; NULL if either part is NULL.

    ``concat`` (not ``concat_ws``) keeps the NULL semantics, and nothing is
    trimmed or re-cased, so every raw variant is its own text.
    """
    return F.concat(_col(vendor), F.lit("_"), _col(description))


def vendor_key(name: Column | str = VENDOR) -> Column:
    """Normal form of a vendor name: trimmed at both ends, lower-cased."""
    return F.lower(F.regexp_replace(_col(name), r"^\s+|\s+$", ""))


def joined_length(items: Column | str) -> Column:
    """Code points of the items joined by newlines: sum of lengths + n - 1."""
    arr = _col(items)
    return F.when(F.size(arr) == 0, F.lit(0)).otherwise(
        F.aggregate(arr, F.lit(0).cast("long"), lambda acc, x: acc + F.char_length(x))
        + F.size(arr) - 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c

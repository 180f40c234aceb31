"""Joins against small tables with a checked broadcast.

A side is broadcast only after its size has been measured (row count and the
longest array per array column, in one aggregate over a table that is
usually already materialised). Above the budget the join stays a shuffle
join, which adaptive execution can still turn into a broadcast or split for
skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BROADCAST_BUDGET_BYTES = 64 * 1024 * 1024

_FIXED = {
    T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8, T.FloatType: 4,
    T.DoubleType: 8, T.BooleanType: 1, T.DateType: 4, T.TimestampType: 8,
}


def _element_width(dt: T.DataType) -> int:
    for cls, width in _FIXED.items():
        if isinstance(dt, cls):
            return width
    return 32


def estimated_bytes(df: DataFrame) -> int:
    """Upper estimate of ``df``'s in-memory size, from one aggregate."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    fixed = 16
    arrays = []
    for i, field in enumerate(df.schema.fields):
        dt = field.dataType
        if isinstance(dt, T.ArrayType):
            arrays.append((f"_a{i}", _element_width(dt.elementType)))
            aggs.append(F.max(F.size(F.col(f"`{field.name}`"))).alias(f"_a{i}"))
        elif isinstance(dt, T.StringType):
            arrays.append((f"_a{i}", 1))
            aggs.append(F.max(F.length(F.col(f"`{field.name}`"))).alias(f"_a{i}"))
        else:
            fixed += _element_width(dt)
    row = df.agg(*aggs).first()
    width = fixed + sum(max(row[name] or 0, 0) * w + 16 for name, w in arrays)
    return int(row["_n"]) * width


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               budget: int = BROADCAST_BUDGET_BYTES) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` if it fits ``budget``.

    ``on`` is a column name shared by both sides, a list of such names, or a
    pair ``(big_column, small_column_name)``.
    """
    side = F.broadcast(small) if estimated_bytes(small) <= budget else small
    if isinstance(on, tuple):
        left, right = on
        left_col = F.col(left) if isinstance(left, str) else left
        cond: Column = left_col == side[right]
        return big.join(side, cond, how)
    return big.join(side, on, how)

"""Exact, linearly interpolated group percentiles without a per-group sort.

The threshold of a group with ``n`` (weighted) values is the value at
0-based position ``p = q (n - 1)`` of its ascending values, interpolated
between positions ``floor(p)`` and ``ceil(p)``, as NumPy's default
percentile does. Weights are counts of repeated values.

Groups with at most ``map_limit`` distinct values use Spark's ``percentile``
aggregate, which combines (value, count) maps map-side, so its memory per
group is bounded by the group's distinct values, not its rows. A group with
more distinct values than that would not fit one task's map, and for those
groups each refinement round buckets the candidate values
of every group into ``buckets`` equal ranges between the current lower and
upper bounds, counts each bucket (a small distributed aggregate), and keeps
only the buckets holding the two wanted ranks. After a few rounds each group
has a handful of candidate values left, and those are ranked exactly. Bucket
bounds are taken from the data itself, so rounding can never lose a value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendorlens.operators.joins import join_small
from vendorlens.session import materialize

DEFAULT_ROUNDS = 2
DEFAULT_BUCKETS = 1024
# Largest number of distinct values per group handled by one task's map.
DEFAULT_MAP_LIMIT = 1_000_000


def _targets(q: float):
    p = F.lit(q) * (F.col("_n") - F.lit(1.0))
    return p, F.floor(p).cast("double"), F.ceil(p).cast("double")


def _covers(rank, count: str):
    """The bucket (or value) starting at ``_before`` holds ``rank``."""
    return (F.col("_before") <= rank) & (rank < F.col("_before") + F.col(count))


def exact_group_percentile(df: DataFrame, key: str, value: str, q: float = 0.99,
                           weight: str | None = None, rounds: int = DEFAULT_ROUNDS,
                           buckets: int = DEFAULT_BUCKETS, map_limit: int = DEFAULT_MAP_LIMIT) -> DataFrame:
    """One row per group with a non-NULL value: ``key, n, threshold``.

    ``n`` is the (weighted) number of values. Repeated values all count.
    """
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    rows = (df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
            .select(F.col(key).alias("_k"), F.col(value).cast("double").alias("_v"), w.alias("_w")))

    def mapped(part: DataFrame) -> DataFrame:
        return (part.groupBy("_k")
                .agg(F.sum("_w").alias("n"), F.percentile("_v", F.lit(q), F.col("_w")).alias("threshold"))
                .select(F.col("_k").alias(key), F.col("n").cast("long").alias("n"), "threshold"))

    # No group can hold more distinct values than the whole input has rows.
    if rows.count() <= map_limit * 0.8:
        return mapped(rows)
    wide = (rows.groupBy("_k").agg(F.approx_count_distinct("_v", 0.05).alias("_nd"))
            .where(F.col("_nd") > F.lit(map_limit * 0.8)).select("_k"))
    wide = materialize(wide)
    if wide.isEmpty():
        return mapped(rows)
    narrow = mapped(join_small(rows, wide, "_k", how="left_anti"))
    big = join_small(rows, wide, "_k", how="left_semi")
    refined = _refined_percentile(big, key, q, rounds, buckets)
    return narrow.unionByName(refined)


def _refined_percentile(rows: DataFrame, key: str, q: float, rounds: int, buckets: int) -> DataFrame:
    """Bucket refinement for groups with very many distinct values."""
    base = materialize(rows.groupBy("_k", "_v").agg(F.sum("_w").cast("double").alias("_w")))
    p, r_lo, r_hi = _targets(q)
    state = (base.groupBy("_k")
             .agg(F.sum("_w").alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
             .select("_k", "_n", "_lo", "_hi", F.lit(0.0).alias("_off"),
                     p.alias("_p"), r_lo.alias("_rlo"), r_hi.alias("_rhi")))

    for _ in range(rounds):
        cand = base.join(state, "_k").where(F.col("_v").between(F.col("_lo"), F.col("_hi")))
        width = F.col("_hi") - F.col("_lo")
        bucket = F.when(width <= 0, F.lit(0)).otherwise(
            F.least(F.floor((F.col("_v") - F.col("_lo")) / width * buckets).cast("int"), F.lit(buckets - 1)))
        counts = (cand.withColumn("_b", bucket)
                  .groupBy("_k", "_off", "_rlo", "_rhi", "_n", "_p", "_b")
                  .agg(F.sum("_w").alias("_c"), F.min("_v").alias("_bmin"), F.max("_v").alias("_bmax")))
        # Bounded window: at most ``buckets`` rows per group.
        w = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.withColumn("_before", F.col("_off") + F.coalesce(F.sum("_c").over(w), F.lit(0.0)))
        state = (counts.where(_covers(F.col("_rlo"), "_c") | _covers(F.col("_rhi"), "_c"))
                 .groupBy("_k", "_n", "_p", "_rlo", "_rhi")
                 .agg(F.min("_bmin").alias("_lo"), F.max("_bmax").alias("_hi"), F.min("_before").alias("_off")))
        state = materialize(state)

    cand = base.join(state, "_k").where(F.col("_v").between(F.col("_lo"), F.col("_hi")))
    w = Window.partitionBy("_k").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = cand.withColumn("_before", F.col("_off") + F.coalesce(F.sum("_w").over(w), F.lit(0.0)))
    picked = (ranked.groupBy("_k", "_n", "_p", "_rlo", "_rhi")
              .agg(F.max(F.when(_covers(F.col("_rlo"), "_w"), F.col("_v"))).alias("_a"),
                   F.max(F.when(_covers(F.col("_rhi"), "_w"), F.col("_v"))).alias("_b")))
    t = F.col("_p") - F.col("_rlo")
    diff = F.col("_b") - F.col("_a")
    # NumPy's linear interpolation: from below for t < 0.5, from above otherwise.
    threshold = F.when(t >= 0.5, F.col("_b") - diff * (F.lit(1.0) - t)).otherwise(F.col("_a") + diff * t)
    return picked.select(F.col("_k").alias(key), F.col("_n").cast("long").alias("n"), threshold.alias("threshold"))

"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorlens.llm.storage import saved


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang the larger (or smaller) neighbours of each node on its smallest one."""
    if large:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = links.join(least, "a")
    if large:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    moved = joined.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id of its component, for every node but
    the roots. ``links`` holds pairs ``a``, ``b`` in either order.

    Alternating star contractions only ever group by a node to find a minimum,
    so a node with very many links is no burden, and a few rounds suffice.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state, before = saved(links, "links"), None
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return state.select(F.col("a").alias("id"), F.col("b").alias("root"))
        state, before = saved(_star(_star(state, large=True), large=False), "links"), now

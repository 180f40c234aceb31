"""Exact nearest neighbours within groups, in blocks.

Every query row is compared with all candidates of its group. A group's
candidates are cut into blocks of bounded size and its queries go to each, so a
large group is spread over many tasks. A block returns only the candidates that
may still win once all blocks are known.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Candidates compared at once.
BLOCK_ROWS = 8192
# Similarities this close count as equal.
TIE = 1e-9


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors scaled to length 1; a zero vector stays zero."""
    rows = np.vstack(vectors.to_numpy()).astype(np.float64)
    largest = np.abs(rows).max(axis=1, keepdims=True)
    rows = rows / np.where(largest > 0, largest, 1)  # so that no square overflows
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(length > 0, length, 1)


def _best_of_block(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
    """For each query, the candidates near the block's best that no candidate
    with a smaller name matches or beats."""
    found = []
    if len(queries) and len(candidates):
        candidates = candidates.sort_values("name")
        names, weights, units = candidates["name"].to_numpy(), candidates["rows"].to_numpy(), unit_rows(candidates["vector"])
        group = candidates["group"].iloc[0]
        for name, vector in zip(queries["name"], unit_rows(queries["vector"])):
            similar = units @ vector
            near = np.flatnonzero(similar >= similar.max() - TIE)
            before = np.maximum.accumulate(np.append(-np.inf, similar[near]))[:-1]
            found += [(group, name, names[i], float(similar[i]), weights[i]) for i in near[similar[near] > before]]
    return pd.DataFrame(found, columns=["group", "name", "nearest", "similarity", "nearest_rows"])


def nearest_in_group(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """``group``, ``name``, ``nearest``, ``similarity`` and ``nearest_rows`` for each
    query whose group has a candidate.

    Both tables have ``group``, ``name`` and ``vector``, candidates also ``rows``,
    which is handed on. The candidate with the greatest cosine wins; of those
    within ``TIE`` of it, the one whose name comes first in code-point order.
    """
    blocks = candidates.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    dealt = (candidates.select("group", "name", "vector", "rows").join(blocks, "group")
             .withColumn("block", F.pmod(F.xxhash64("name"), "blocks")).drop("blocks"))
    asked = (queries.select("group", "name", "vector").join(blocks, "group")
             .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks"))
    asked = asked.toDF(*asked.columns)  # columns of its own, since both tables may come from the same rows
    kind = queries.schema["group"].dataType
    schema = T.StructType([T.StructField("group", kind), *T._parse_datatype_string(
        "name string, nearest string, similarity double, nearest_rows long").fields])
    found = asked.groupBy("group", "block").cogroup(dealt.groupBy("group", "block")).applyInPandas(_best_of_block, schema)
    # Few rows are left for each query: one or two from each block.
    best = found.groupBy("group", "name").agg(F.max("similarity").alias("top"),
                                              F.array_sort(F.collect_list(F.struct("nearest", "similarity", "nearest_rows"))).alias("all"))
    top = F.element_at(F.filter("all", lambda x: x["similarity"] >= F.col("top") - TIE), 1)
    return best.select("group", "name", top.alias("best")).select("group", "name", "best.*")

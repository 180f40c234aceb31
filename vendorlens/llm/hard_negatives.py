"""Mine hard negatives: rows of other labels that score close to an anchor's
positives, but not as high.

Scores are inner products of vectors in whole units. Each row stores its angles
to a few reference directions. By the triangle inequality, the angle between two
rows is at least the difference and at most the sum of their angles to any of
them. Times both norms, its cosine gives bounds of the score. Only rows whose
bounds reach into a wanted window are scored, in exact whole numbers.

Anchors and rows are cut into blocks of bounded size. Each pair of blocks is one
piece of work that returns its best rows, of which the best overall are taken.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendorlens.llm.storage import saved

# Rows of one label, and anchors, that a task compares at once.
ROWS_AT_ONCE = 8192
ANCHORS_AT_ONCE = 4096
REFERENCES = 16
# Rows that the reference directions are fitted to.
SAMPLE_ROWS = 4096
# What rounding may change in an angle, and in a score as a share of both norms.
ANGLE_SLACK, SCORE_SLACK = 1e-6, 1e-9
# Whole numbers up to this one are exact as floats; larger scores count as this.
LARGEST = 1 << 53

_POINT = "id long, label long, anchor boolean, units array<double>, norm double, angles array<double>"
_POSITIVE = "anchor_id long, positive_id long, positive_score long"
_NEGATIVE = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows, with zeros after shorter ones."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def in_units(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Whole units: each component times ``scale``, rounded down."""
    with np.errstate(over="ignore"):
        return np.clip(np.floor(vectors * scale), -2.0 ** 60, 2.0 ** 60)


def reference_directions(sample: np.ndarray, count: int = REFERENCES, rounds: int = 8) -> np.ndarray:
    """Unit vectors amid the groups of the sample, so that many rows lie close to one."""
    norms = np.linalg.norm(sample, axis=1, keepdims=True)
    points = (sample / np.where(norms > 0, norms, 1))[norms[:, 0] > 0]
    if not len(points):
        return np.eye(1, sample.shape[1])
    centres = points[:1]
    while len(centres) < min(count, len(points)):  # each next one is the farthest from those before
        centres = np.vstack([centres, points[(points @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (points @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.where(length > 1e-9, length, 1), centres)
    return centres


def angles_to(directions: np.ndarray, units: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(units @ directions.T / np.where(norms > 0, norms, 1)[:, None], -1, 1))


def score_bounds(norm: float, angles: np.ndarray, norms: np.ndarray, all_angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest score that each row may have with one anchor."""
    total = angles + all_angles
    least = np.abs(angles - all_angles).max(axis=1) - ANGLE_SLACK
    most = np.minimum(total, 2 * np.pi - total).min(axis=1) + ANGLE_SLACK
    size = norm * norms
    slack = 1 + SCORE_SLACK * size
    return size * np.cos(np.minimum(most, np.pi)) - slack, size * np.cos(np.maximum(least, 0)) + slack


def exact_scores(units: np.ndarray, anchor: np.ndarray, largest: float) -> np.ndarray:
    """Inner products as whole numbers. ``largest`` is the greatest product of norms."""
    if largest < LARGEST:  # so no partial sum is rounded
        return (units @ anchor).astype(np.int64)
    whole = [sum(int(x) * int(y) for x, y in zip(row, anchor)) for row in units]
    return np.array([max(-LARGEST, min(LARGEST, s)) for s in whole], np.int64)


class Block:
    """Rows of one label, ready to be compared with anchors."""

    def __init__(self, rows: pd.DataFrame):
        self.ids = rows["id"].to_numpy()
        self.units, self.angles = np.stack(rows["units"]), np.stack(rows["angles"])
        self.norms = rows["norm"].to_numpy()

    def bounds(self, anchor) -> tuple[np.ndarray, np.ndarray]:
        return score_bounds(anchor.norm, anchor.angles, self.norms, self.angles)

    def scores(self, anchor, rows: np.ndarray) -> np.ndarray:
        return exact_scores(self.units[rows], anchor.units, anchor.norm * self.norms.max())

    def best(self, rows: np.ndarray, scores: np.ndarray, count: int) -> list[tuple[int, int]]:
        """Ids and scores of the ``count`` highest, the smaller id first among equals."""
        order = np.lexsort([self.ids[rows], -scores])[:count]
        return list(zip(self.ids[rows][order].tolist(), scores[order].tolist()))


def _positives(count: int) -> Callable:
    def find(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = []
        block = Block(rows) if len(rows) and len(anchors) else None
        for anchor in anchors.itertuples() if block else ():
            low, high = block.bounds(anchor)
            other = block.ids != anchor.id
            low = low[other]
            needed = np.partition(low, -count)[-count] if len(low) > count else -np.inf
            near = np.flatnonzero(other & (high >= needed))
            found += [(anchor.id, *best) for best in block.best(near, block.scores(anchor, near), count)]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score"])

    return find


def _negatives(count: int, low_percent: int, high_percent: int) -> Callable:
    def find(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = []
        block = Block(rows) if len(rows) and len(anchors) else None
        for anchor in anchors.itertuples() if block else ():
            low, high = block.bounds(anchor)
            wanted = np.zeros(len(rows), bool)
            for positive in anchor.positives:
                score = positive["positive_score"]
                wanted |= (100 * high >= low_percent * score) & (100 * low <= high_percent * score)
            near = np.flatnonzero(wanted)
            scores = block.scores(anchor, near)
            for positive in anchor.positives:
                score = positive["positive_score"]
                inside = (low_percent * score <= 100 * scores) & (100 * scores <= high_percent * score)
                found += [(anchor.id, positive["positive_id"], score, *best)
                          for best in block.best(near[inside], scores[inside], count)]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return find


def measured_points(rows: DataFrame, anchors: Column, id: str, label: str, vector: str, scale: int) -> DataFrame:
    """Usable rows with their vector in units, its norm and its angles to the references."""
    given = rows.select(F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                        F.coalesce(anchors, F.lit(False)).alias("anchor"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    given = given.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
    one = given.groupBy("id").agg(F.min(F.struct("label", "anchor", "vector")).alias("row")).select("id", "row.*")
    one = saved(one, "vectors")
    width, n = one.agg(F.coalesce(F.max(F.size("vector")), F.lit(0)), F.count("*")).first()
    # About twice the sample is drawn first, so that no task sorts more than that.
    drawn = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < 2_000_006 * SAMPLE_ROWS / max(n, 1)
    sample = one.where(drawn).orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("vector").toPandas()
    directions = reference_directions(in_units(matrix(sample["vector"], width), scale))

    def measure(batches):
        for batch in batches:
            units = in_units(matrix(batch.pop("vector"), width), scale)
            norms = np.linalg.norm(units, axis=1)
            yield batch.assign(units=list(units), norm=norms, angles=list(angles_to(directions, units, norms)))

    return saved(one.mapInPandas(measure, _POINT), "points")


def compare_blocks(points: DataFrame, anchors: DataFrame, work: Callable, schema: str, same_label: bool) -> DataFrame:
    """What ``work`` finds for each block of rows and each block of anchors, with
    the anchors whose label is, or is not, that of the rows."""
    slots = -(-anchors.count() // ANCHORS_AT_ONCE)
    sizes = points.groupBy("label").agg(F.ceil(F.count("*") / ROWS_AT_ONCE).alias("parts"))
    grid = (sizes.select("label", "parts", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
            .select("label", "parts", "part", F.explode(F.sequence(F.lit(0), F.lit(max(slots, 1) - 1))).alias("slot")))
    keys = ["label", "part", "slot"]
    rows = (points.withColumn("at", F.xxhash64("id"))
            .join(grid.withColumnRenamed("label", "of"), (F.col("label") == F.col("of")) & (F.pmod("at", "parts") == F.col("part")))
            .drop("of", "at", "parts", "anchor"))
    asked = anchors.withColumnRenamed("label", "own").withColumn("slot", F.pmod(F.xxhash64("id"), F.lit(max(slots, 1))).cast("int"))
    fits = F.col("own") == F.col("label")
    asked = asked.join(grid.drop("parts"), "slot").where(fits if same_label else ~fits).drop("own")
    asked = asked.toDF(*asked.columns)  # columns of its own, since both sides come from the same points
    return rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(work, schema)


def hard_negatives(rows: DataFrame, anchors: Column, id: str = "vec_id", label: str = "label", vector: str = "embedding",
                   n_positives: int = 5, n_negatives: int = 10, low_percent: int = 30, high_percent: int = 90,
                   scale: int = 256) -> DataFrame:
    """The best negatives of each anchor and positive.

    A row's score with an anchor is the inner product of their vectors in whole
    units (components times ``scale``, rounded down). An anchor's positives are
    the ``n_positives`` other rows of its label with the highest scores. Its
    negatives for one of them are the ``n_negatives`` rows of other labels with the
    highest scores from ``low_percent`` to ``high_percent`` percent of the
    positive's. Among equal scores the smaller id comes first. Returns
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a null id, label, vector or component, or a component that isn't
    finite, take no part. Of rows that share an id the one with the smallest label
    and vector does. Shorter vectors end in zeros. Scores beyond 2^53 count as
    2^53. An anchor without positives or negatives has no row, nor has an empty table.
    """
    points = measured_points(rows, anchors, id, label, vector, scale)
    asked = points.where("anchor").drop("anchor")
    order = F.desc("positive_score"), F.asc("positive_id")
    positives = (compare_blocks(points, asked, _positives(n_positives), _POSITIVE, same_label=True)
                 .withColumn("rank", F.row_number().over(Window.partitionBy("anchor_id").orderBy(*order)))
                 .where(F.col("rank") <= n_positives).groupBy(F.col("anchor_id").alias("id"))
                 .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    asked = saved(asked.join(positives, "id"), "anchors")
    found = compare_blocks(points, asked, _negatives(n_negatives, low_percent, high_percent), _NEGATIVE, same_label=False)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), F.asc("negative_id"))
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n_negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))

"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vendorlens.llm import hard_negatives as module
from vendorlens.llm.hard_negatives import hard_negatives, score_bounds

SCHEMA = "vec_id long, label int, embedding array<double>, norm string, rank int"


def brute(rows):
    kept = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    score = lambda a, b: sum(x * y for x, y in zip(kept[a][1], kept[b][1]))
    out = []
    for a in (i for i in kept if i % 10 == 0):
        ranked = sorted((-score(a, b), b) for b in kept if b != a)
        positives = [(s, b) for s, b in ranked if kept[b][0] == kept[a][0]][:5]
        for p, b in positives:
            near = [(s, n) for s, n in ranked if kept[n][0] != kept[a][0] and -30 * p <= -100 * s <= -90 * p][:10]
            out += [(a, b, k + 1, n, -p, -s) for k, (s, n) in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(8192, 4096), (16, 7)])
def test_matches_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(module, "ROWS_AT_ONCE", blocks[0])
    monkeypatch.setattr(module, "ANCHORS_AT_ONCE", blocks[1])
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 6)) * 0.4
    rows = [(i, int(i % 3), (centres[rng.integers(4)] + rng.normal(size=6) * 0.2).round(2).tolist()) for i in range(200)]
    rows += [(300 + i, i % 3, rows[i][2]) for i in range(30)]  # ties
    rows += [(400, 1, None), (401, None, [1.0] * 6), (402, 0, [float("nan")] * 6), (403, 0, [1.0, None]), (None, 1, [1.0] * 6),
             (410, 2, [0.0] * 6), (420, 1, [0.5, 0.5]), (430, 9, [1.0] * 6)]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    found = sorted(tuple(r) for r in hard_negatives(df, F.col("vec_id") % 10 == 0).collect())
    assert found == brute(rows) and len(found) > 500


def test_huge_components_and_empty_table(spark):
    rows = [(0, 1, [1e300, 1.0]), (1, 1, [1e300, 0.0]), (2, 2, [1.0, 0.0]), (3, 2, [-1e300, 0.0])]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    assert hard_negatives(df, F.col("vec_id") == 0).count() == 0
    assert hard_negatives(df.limit(0), F.col("vec_id") == 0).count() == 0


def test_bounds_hold_every_score():
    rng = np.random.default_rng(1)
    units = rng.integers(-99, 99, (300, 5)).astype(float)
    units[1] = units[0]
    norms = np.linalg.norm(units, axis=1)
    angles = module.angles_to(module.reference_directions(units), units, norms)
    for i in range(50):
        low, high = score_bounds(norms[i], angles[i], norms, angles)
        assert ((low <= units @ units[i]) & (units @ units[i] <= high)).all()

"""The per-group screen against hand-computed cases and a NumPy brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from vendorlens.operators.quantile import exact_group_percentile
from vendorlens.operators.screen import screen_groups
from vendorlens.plans import pipeline, screen


def _frame(spark, rows, schema="g string, id long, v array<double>"):
    return spark.createDataFrame(rows, schema)


def test_edge_groups(spark):
    rows = [
        ("one", 1, [1.0, 2.0, 3.0]),                            # one row: unscored
        ("two", 2, [1.0, 2.0, 3.0]), ("two", 3, [2.0, 0.0, 1.0]),  # exact fit: error 0
        ("flat", 4, [1.0]), ("flat", 5, [2.0]),                 # one dimension: unscored
        (None, 6, [1.0, 1.0, 1.0]),                             # NULL group: dropped
        ("bad", 7, [float("nan"), 1.0, 1.0]), ("bad", 8, None),  # unusable vectors
        ("bad", 9, [1.0, 2.0, 3.0]), ("bad", 10, [3.0, 1.0, 2.0]), ("bad", 11, [0.0, 0.0, 5.0]),
    ]
    out = {r.id: r for r in screen_groups(_frame(spark, rows), "g", "v").collect()}
    assert 6 not in out
    assert out[1].reconstruction_error is None and out[1].is_anomaly is False
    assert out[2].reconstruction_error == 0.0 and out[3].reconstruction_error == 0.0
    assert not out[2].is_anomaly and not out[3].is_anomaly
    assert out[4].reconstruction_error is None and out[5].reconstruction_error is None
    assert out[7].reconstruction_error is None and out[8].reconstruction_error is None
    assert not out[7].is_anomaly and not out[8].is_anomaly
    assert [out[i].reconstruction_error for i in (9, 10, 11)] == [0.0, 0.0, 0.0]


def test_mixed_lengths_fail(spark):
    rows = [("a", 1, [1.0, 2.0]), ("a", 2, [1.0, 2.0, 3.0]), ("a", 3, [0.0, 1.0, 1.0])]
    with pytest.raises(Exception, match="different lengths"):
        screen_groups(_frame(spark, rows), "g", "v").collect()


@pytest.mark.parametrize("n,flags", [(101, 1), (102, 2)])
def test_flag_quota(spark, n, flags):
    rows = [("a", float(i) ** 1.5) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, e double")
    thr = exact_group_percentile(df, "g", "e").first().threshold
    assert sum(1 for _, e in rows if e > thr) == flags


@pytest.mark.parametrize("tied,flags", [(6, 6), (7, 0)])
def test_tied_top(spark, tied, flags):
    errs = [float(i) for i in range(600 - tied)] + [1000.0] * tied
    df = spark.createDataFrame([("a", e) for e in errs], "g string, e double")
    thr = exact_group_percentile(df, "g", "e").first().threshold
    assert sum(1 for e in errs if e > thr) == flags


def test_percentile_paths_agree(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g in range(5):
        vals = rng.normal(size=300 + 50 * g).round(3)
        rows += [(f"g{g}", float(v), int(w)) for v, w in zip(vals, rng.integers(1, 4, size=len(vals)))]
    df = spark.createDataFrame(rows, "g string, e double, w long")
    fast = {r.g: r.threshold for r in exact_group_percentile(df, "g", "e", weight="w").collect()}
    refined = {r.g: r.threshold for r in
               exact_group_percentile(df, "g", "e", weight="w", map_limit=0).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "e", "w"])
    for g, part in pdf.groupby("g"):
        expanded = np.repeat(part.e.to_numpy(), part.w.to_numpy())
        assert fast[g] == pytest.approx(np.percentile(expanded, 99), abs=1e-12)
        assert refined[g] == pytest.approx(fast[g], abs=1e-12)


def test_flagship_counts(spark, sf0001):
    rows = pipeline.shared_order_anomalies(spark, sf0001).collect()
    assert len(rows) == 25
    assert len({r.VENDOR_NAME for r in rows}) == 6


def test_weighted_equals_expanded(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 5)).round(2)
    counts = rng.integers(1, 4, size=40)
    expanded = [("a", i, [float(x) for x in base[i]]) for i in range(40) for _ in range(counts[i])]
    weighted = spark.createDataFrame([("a", i, [float(x) for x in base[i]], int(counts[i])) for i in range(40)],
                                     "g string, id long, v array<double>, w long")
    a = {r.id: r for r in screen_groups(_frame(spark, expanded), "g", "v").collect()}
    b = {r.id: r for r in screen_groups(weighted, "g", "v", weight="w").collect()}
    for i, r in b.items():
        assert r.reconstruction_error == pytest.approx(a[i].reconstruction_error, rel=1e-9, abs=1e-12)
        assert r.is_anomaly == a[i].is_anomaly


def test_hot_group_split_matches(spark):
    # One group holds a third of the rows; forcing small splits spreads it
    # over many tasks and must not change any score or flag.
    rng = np.random.default_rng(11)
    rows, i = [], 0
    for g, n in [("hot", 600)] + [(f"g{k}", 60) for k in range(20)]:
        base = rng.normal(size=(n // 2, 6)).round(2)
        for r in range(n):
            rows.append((g, i, [float(x) for x in base[r % len(base)]]))
            i += 1
    df = _frame(spark, rows)
    plain = {r.id: r for r in screen_groups(df, "g", "v").collect()}
    split = {r.id: r for r in screen_groups(df, "g", "v", split_rows=40).collect()}
    assert plain.keys() == split.keys()
    for k, a in plain.items():
        b = split[k]
        assert b.reconstruction_error == pytest.approx(a.reconstruction_error, rel=1e-9, abs=1e-12)
        assert b.is_anomaly == a.is_anomaly


def test_scan_reads_only_needed_columns(spark, sf001):
    from vendorlens.plans.screen import attach_vectors
    from vendorlens.sources.files import read_table

    po = read_table(spark, sf001, "purchase_orders").select("VENDOR_NAME", "PSG_Description", "order_date")
    df = attach_vectors(po.where(F.col("order_date") >= "2025-01-01"), read_table(spark, sf001, "text_vectors"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<VENDOR_NAME:string,PSG_Description:string,order_date:date>" in plan
    assert "GreaterThanOrEqual(order_date,2025-01-01)" in plan

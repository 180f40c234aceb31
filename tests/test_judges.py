"""Judge calls: once per row, failures kept in their row, metrics."""

from __future__ import annotations

import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from vendorlens.operators.judges import DenyListJudge, call_judge
from vendorlens.plans.evaluation import classifier_metrics_of
from vendorlens.plans.review import judge_lists, verdict_rows

# Judges defined here are shipped to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Made up for these tests: one list for each outcome of the stand-in judge, which
# flags "kayak" and "gnome" and fails on "broken".
LABELLED = [
    ("hit", ["fuse", "kayak"], 1),
    ("hit too", ["gnome"], 1),
    ("missed", ["fuse", "tent"], 1),
    ("false alarm", ["gnome", "relay"], 0),
    ("clean", ["relay"], 0),
    ("clean too", ["fuse", "relay"], 0),
    ("failing", ["relay", "broken"], 0),
]


def _lists(spark):
    return spark.createDataFrame(LABELLED, "vendor string, products array<string>, ground_truth int")


def test_deny_list_metrics(spark):
    judge = DenyListJudge(["kayak", "gnome"])
    judged = judge_lists(_lists(spark), judge)
    m = classifier_metrics_of(judged, "ground_truth", "model_prediction").first()
    assert (m.tp, m.fp, m.fn, m.tn) == (2, 1, 1, 3)
    assert m.accuracy == pytest.approx(5 / 7)
    assert m.precision == pytest.approx(2 / 3)
    assert m.recall == pytest.approx(2 / 3)
    assert m.f1 == pytest.approx(2 / 3)


def test_zero_denominators(spark):
    df = spark.createDataFrame([(0, 0), (None, 1), (1, None)], "y int, p int")
    m = classifier_metrics_of(df, "y", "p").first()
    assert (m.tn, m.n_excluded, m.precision, m.recall, m.f1) == (1, 2, None, None, None)


class CountingJudge:
    """Counts calls through a Spark accumulator."""

    def __init__(self, acc, inner):
        self.acc = acc
        self.inner = inner

    def __call__(self):
        judge = self.inner()
        acc = self.acc

        def call(prompt, items):
            acc.add(1)
            return judge(prompt, items)

        return call


def test_one_call_per_row_and_failures_kept(spark):
    acc = spark.sparkContext.accumulator(0)
    judge = CountingJudge(acc, DenyListJudge(["kayak"], raise_on="broken"))
    judged = judge_lists(_lists(spark), judge)
    verdicts = verdict_rows(judged)
    # Reading the result several times does not call the judge again.
    rows = verdicts.collect()
    verdicts.where(F.col("is_outlier") == 1).count()
    assert acc.value == len(LABELLED)
    by_vendor = {r.vendor: r for r in rows}
    failed = by_vendor["failing"]
    assert failed.error.startswith("Error: ") and failed.model_prediction is None and failed.is_outlier is None
    assert by_vendor["hit"].outlier_item == ["kayak"] and by_vendor["hit"].is_outlier == 1
    assert by_vendor["clean"].is_outlier == 0 and by_vendor["clean"].error is None


def test_call_judge_empty_input(spark):
    empty = _lists(spark).limit(0)
    out = call_judge(empty, DenyListJudge([]), F.lit("p"), F.col("products"))
    assert out.count() == 0
    assert {"response", "error", "model_prediction"} <= set(out.columns)


def test_concurrent_calls_keep_order(spark):
    judge = DenyListJudge(["kayak", "gnome"], raise_on="broken")
    serial = call_judge(_lists(spark), judge, F.lit("p"), F.col("products")).select("vendor", "response", "error")
    parallel = call_judge(_lists(spark), judge, F.lit("p"), F.col("products"), concurrency=4)
    assert sorted(map(tuple, serial.collect())) == sorted(
        map(tuple, parallel.select("vendor", "response", "error").collect()))

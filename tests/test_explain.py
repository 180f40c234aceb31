"""Jobs that explain, tune and split the screen's results, against plain versions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from vendorlens.functions.text import DESCRIPTION, VENDOR
from vendorlens.operators import nearest
from vendorlens.operators.judges import DenyListJudge, off_domain_names
from vendorlens.operators.screen import screen_groups
from vendorlens.plans import evaluation, explain, pipeline, reports, review, screen
from vendorlens.session import scratch_database
from vendorlens.sources.files import read_table


@pytest.fixture(scope="module")
def scored(spark, sf001):
    return screen.scored_purchases(spark, sf001)


@pytest.fixture(scope="module")
def lines(scored):
    return scored.toPandas()


def test_spread_survives_a_large_shift(spark):
    from vendorlens.operators.pca import collapse_vectors, fit_collapsed

    x = np.random.default_rng(2).normal(size=(300, 4)) + [1e8, -1e8, 0, 5]
    x[:, 3] = 1e8 + np.arange(300) % 2 * 1e-6  # nearly constant
    df = spark.createDataFrame([("a", row.tolist()) for row in x], "g string, v array<double>")
    for split_rows in (1000, 4):
        model = fit_collapsed(collapse_vectors(df, "g", "v"), "g", split_rows).first()
        assert model["mean"] == pytest.approx(x.mean(axis=0), abs=1e-6)
        assert model["std"] == pytest.approx((x - x[0]).std(axis=0), rel=1e-7 if split_rows == 1000 else 1e-3)


def test_nearest_unflagged_product(spark, sf001, lines, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 16)
    found = {(r[VENDOR], r[DESCRIPTION]): r for r in explain.explain_flagged_products(spark, sf001).collect()}
    flagged = lines[lines.is_anomaly]
    assert set(found) == set(zip(flagged[VENDOR], flagged[DESCRIPTION]))
    cosine = lambda a, b: float(np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b)))
    for (vendor, product), row in found.items():
        own = lines[lines[VENDOR] == vendor]
        assert row.n_rows == (own[DESCRIPTION] == product).sum()
        others = own[~own.is_anomaly & own.reconstruction_error.notna()].drop_duplicates(DESCRIPTION)
        vector = own[own[DESCRIPTION] == product].embedding_output.iloc[0]
        similar = {d: cosine(vector, v) for d, v in zip(others[DESCRIPTION], others.embedding_output)}
        best = min(d for d, s in similar.items() if s >= max(similar.values()) - 1e-9)
        assert (row.nearest_product, row.nearest_rows) == (best, (own[DESCRIPTION] == best).sum())
        assert row.similarity == pytest.approx(similar[best])


def test_ties_and_zero_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 2)
    rows = [("g", n, v, 1) for n, v in (("d", [1.0, 0.0]), ("b", [2.0, 0.0]), ("c", [3.0, 1e-12]), ("a", [0.0, 0.0]), ("e", [0.0, 1.0]))]
    schema = "group string, name string, vector array<double>, rows long"
    asked = spark.createDataFrame([("g", "x", [5.0, 0.0], 1), ("g", "z", [0.0, 0.0], 1), ("h", "x", [1.0, 1.0], 1)], schema)
    found = {r.name: (r.nearest, r.similarity) for r in nearest.nearest_in_group(asked, spark.createDataFrame(rows, schema)).collect()}
    assert found == {"x": ("b", 1.0), "z": ("a", 0.0)}


def test_tuning_agrees_with_the_screen(spark, sf001, lines):
    rows = {(r.n_axes, r.quantile): r for r in explain.tune_screen(spark, sf001).collect()}
    groups = read_table(spark, sf001, "product_groups").toPandas()
    off = lines.psg_code.isin(groups[groups.category == "off_domain"].psg_code)
    usual, hits = rows[2, 0.99], (off & lines.is_anomaly).sum()
    assert (usual.n_flagged, usual.n_vendors_flagged, usual.n_hits) == (lines.is_anomaly.sum(), lines[lines.is_anomaly][VENDOR].nunique(), hits)
    assert usual.precision == pytest.approx(hits / lines.is_anomaly.sum())
    assert usual.recall == pytest.approx(hits / (off & lines.reconstruction_error.notna()).sum())
    for axes in (1, 2, 4):
        assert rows[axes, 0.95].n_flagged >= rows[axes, 0.99].n_flagged >= rows[axes, 0.999].n_flagged


def test_batches_change_only_their_number(spark, sf001, scored):
    whole = review.review_flagged_vendors(spark, sf001, scored=scored).toPandas().set_index("vendor")
    found = {n: review.review_in_batches(spark, sf001, max_chars=n, scored=scored).toPandas().set_index("vendor") for n in (60, 10 ** 6)}
    parts = review.product_batches(scored, 60).collect()
    assert all(len(p.products) == 1 or len("\n".join(p.products)) <= 60 for p in parts)
    for vendor, row in whole.iterrows():
        assert sorted(x for p in parts if p.vendor == vendor for x in p.products) == sorted(row.products)
        for result in found.values():
            assert result.n_items[vendor] == len(row.products) and list(result.outlier_item[vendor]) == sorted(row.outlier_item)
    assert (found[10 ** 6].n_batches == 1).all() and found[60].n_batches.sum() == len(parts)


def test_batches_are_handed_on_while_items_arrive():
    taken = []

    def frames():
        for i in range(4):
            taken.append(i)
            yield pd.DataFrame({"vendor": ["a"] * 3 + ["b"] * (i == 3), "share": 0, "item": ["one", "two", "six"] + ["ten"] * (i == 3)})

    filled = review._fill_batches(7)(frames())
    assert next(filled)["products"].tolist() == [["one", "two"]] and taken == [0]
    rest = pd.concat(filled)
    assert rest["products"].tolist() == [["six", "one"], ["two", "six"], ["one", "two"], ["six", "one"], ["two", "six"], ["ten"]]
    assert rest["vendor"].tolist() == ["a"] * 5 + ["b"]


def test_review_starts_from_the_saved_table(spark, sf001, monkeypatch):
    db = scratch_database(spark)
    verdicts = pipeline.detect_from_catalog(spark, sf001, db).collect()
    saved = spark.table(f"{db}.scored_purchases")
    flagged = saved.where("is_anomaly").select(VENDOR).distinct().count()
    assert len(verdicts) == flagged > 0 and spark.table(f"{db}.judge_replies").where("response IS NOT NULL").count() == flagged

    def fail(*_, **__):
        raise AssertionError("screened again")

    monkeypatch.setattr(reports, "scored_purchases", fail)
    monkeypatch.setattr(pipeline, "screen_lines", fail)
    judge = DenyListJudge(off_domain_names(read_table(spark, sf001, "product_groups")))
    assert sorted(map(repr, review.review_saved(spark, db, judge).collect())) == sorted(map(repr, verdicts))
    assert reports.anomaly_summary(spark, sf001, scored=saved).first().n_vendors_flagged == flagged
    table = screen_groups(spark.table(f"{db}.embedded_purchases"), VENDOR, "embedding_output")
    assert table.where("is_anomaly").count() == saved.where("is_anomaly").count()


def test_evaluation_keeps_raw_replies(spark, sf0001):
    table = f"{scratch_database(spark)}.rows"
    metrics = evaluation.evaluate_judge(spark, sf0001, table=table).first()
    rows = spark.table(table).toPandas()
    assert len(rows) == read_table(spark, sf0001, "labelled_lists").count()
    assert (rows.response.notna() == rows.products_array.notna()).all()
    assert metrics.tp == ((rows.ground_truth == 1) & (rows.model_prediction == 1)).sum()


def test_a_stopped_review_keeps_its_verdicts(spark):
    lists = spark.createDataFrame([(f"v{i}", [f"item {i}"]) for i in range(40)], "vendor string, products array<string>")
    table = f"{scratch_database(spark)}.verdicts"

    class Stopping(DenyListJudge):  # made up for the test: the process ends at one item
        def __call__(self):
            judge = super().__call__()

            def call(prompt, items):
                if items == ["item 7"]:
                    raise SystemExit("stopped")
                return judge(prompt, items)

            return call

    with pytest.raises(Exception, match="stopped|SystemExit"):
        review.resume_review_into(spark, lists.orderBy(F.desc("vendor")), Stopping([]), table, lists_per_save=4)
    before = spark.table(table).count() if spark.catalog.tableExists(table) else 0
    done = review.resume_review_into(spark, lists, DenyListJudge(["item 3"]), table, lists_per_save=4)
    assert 0 < before < 40 == done.count() == done.select("vendor").distinct().count()


def test_a_long_review_takes_few_saves(spark, monkeypatch):
    lists = spark.createDataFrame([(f"v{i}", [f"item {i}"]) for i in range(100)], "vendor string, products array<string>")
    saves, judge_lists = [], review.judge_lists
    monkeypatch.setattr(review, "judge_lists", lambda todo, judge: saves.append(1) or judge_lists(todo, judge))
    done = review.resume_review_into(spark, lists, DenyListJudge(["item 3"]), f"{scratch_database(spark)}.verdicts", lists_per_save=2)
    assert done.count() == done.select("vendor").distinct().count() == 100 and len(saves) < 20
    sizes = list(review.save_sizes(1_000_000, 16))
    assert sum(sizes) == 1_000_000 and sizes[0] == 16 and len(sizes) < 60
    assert all(n <= max(16, sum(sizes[:i]) / 4) for i, n in enumerate(sizes))

"""Language labels: the field's sums against brute force, and accuracy on held-out documents."""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pyarrow as pa

from vendorlens.llm import language
from vendorlens.llm.language import document_languages, forward_backward, identify_languages, train


def test_forward_backward_sums_over_all_labellings(monkeypatch):
    monkeypatch.setattr(language, "BLOCK", 3)
    rng = np.random.default_rng(4)
    offsets = np.array([0, 1, 1, 5, 12])
    potential, change = rng.random((12, 2)) + 0.1, rng.random((2, 2)) + 0.1
    chance, pairs = forward_backward(potential, change, offsets)
    want, want_pairs = np.zeros((12, 2)), np.zeros((2, 2))
    for lo, hi in zip(offsets, offsets[1:]):
        if hi == lo:
            continue
        scores = {}
        for path in itertools.product(range(2), repeat=hi - lo):
            p = change[:, path[0]].sum()
            for t, label in enumerate(path):
                p *= potential[lo + t, label] * (change[path[t - 1], label] if t else 1)
            scores[path] = p
        total = sum(scores.values())
        for path, p in scores.items():
            for t, label in enumerate(path):
                want[lo + t, label] += p / total
                if t:
                    want_pairs[path[t - 1], label] += p / total
    assert np.allclose(chance, want) and np.allclose(pairs, want_pairs)


# Made-up words of two invented languages.
NORTH, SOUTH = ["skag", "fjorn", "hvik", "strand"], ["ola", "miréa", "suelo", "tiana"]


def test_switches_inside_a_text():
    rng = np.random.default_rng(0)
    say = lambda words, n: " ".join(rng.choice(words, n))
    model = train([say(NORTH, 200), say(SOUTH, 200)] * 5, ["n", "s"] * 5)
    text = say(NORTH, 30) + ". " + say(SOUTH, 10)
    names, score, other = model.label(pa.array([text, None, "", "12 !", "Olastra"]))
    assert names[:4] == ["n", "und", "und", "und"] and abs(other[0] - 0.25) < 0.08 and 0.6 < score[0] < 0.9
    assert score[1:4].tolist() == [0, 0, 0] and names[4] in ("n", "s")


def test_no_labels(spark):
    frame = spark.createDataFrame([(1, "a text"), (None, None)], "doc_id long, text string").selectExpr("*", "1 AS score")
    assert [r.lang_pred for r in identify_languages(frame, train([], [])).collect()] == ["und", "und"]
    assert identify_languages(frame.limit(0), train(["a"], ["x"])).count() == 0


def test_held_out_documents(spark, sf001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = document_languages(spark, sf001).collect()
    assert sorted(r.doc_id for r in rows) == sorted(truth)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    right = [r.lang_pred == truth[r.doc_id] for r in rows if r.held_out]
    assert np.mean(right) > 0.97

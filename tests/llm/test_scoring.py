"""Language-model scores: base counts against plain Python, the attention against its own definition."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vendorlens.llm import attention, scoring
from vendorlens.llm.attention import Attention, Counts, train, windows
from vendorlens.llm.scoring import document_scores, score_texts

SCHEMA = "doc_id long, text string, word string, score int"


def brute_base(texts, learn):
    tokens = [["".join(c.lower() if c.isascii() else c for c in w) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None]
              for t in texts]
    counts = Counter(w for words, use in zip(tokens, learn) if use for w in words)
    total = sum(counts.values())
    return [(len(words), sum(counts[w] > 0 for w in words), total,
             sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)) for words in tokens]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", "", 0)], SCHEMA)
    row = score_texts(docs, F.lit(False)).first()
    assert (row["n_known"], row["train_tokens"], row["base_score"]) == (0, 0, 0) and row["score"] < 0
    assert score_texts(docs.limit(0), F.lit(True)).collect() == []


def test_beats_word_counts_on_new_texts(spark, data_root):
    rows = document_scores(spark, f"{data_root}/sf0.1").where("held_out").collect()
    assert sum(r["score"] for r in rows) > sum(r["base_score"] for r in rows)


def small_model(n_ids=7, steps=60):
    rng = np.random.default_rng(3)
    ids = np.concatenate([np.cumsum(rng.integers(1, 3, 90)) % (n_ids - 1) for _ in range(40)]).astype(np.uint32)
    frequent = np.arange(n_ids - 2)
    pairs = np.zeros((n_ids - 2, n_ids - 2))
    both = (ids[:-1] < n_ids - 2) & (ids[1:] < n_ids - 2)
    np.add.at(pairs, (ids[:-1][both], ids[1:][both]), 1)
    return train(Counts(np.bincount(ids, minlength=n_ids).astype(float), frequent, pairs), ids, np.arange(0, 3601, 90), steps=steps), ids


def test_chances_of_the_next_id_add_up_to_one():
    model, ids = small_model()
    for length in (0, 1, 31, 32, 33, 80):
        before = model.scores(ids[:length], np.array([0, length]))[0] if length else 0.0
        after = [model.scores(np.append(ids[:length], i).astype(np.uint32), np.array([0, length + 1]))[0] for i in range(7)]
        assert sum(10 ** (a - before) for a in after) == pytest.approx(1, abs=1e-4)


def test_texts_do_not_see_each_other():
    model, ids = small_model(steps=5)
    offsets = np.array([0, 10, 10, 75, 200])
    together = model.scores(ids[:200], offsets)
    alone = [model.scores(ids[a:b], np.array([0, b - a]))[0] if b > a else 0 for a, b in zip(offsets, offsets[1:])]
    assert together == pytest.approx(alone, rel=1e-4, abs=1e-6)


def test_gradients_match_small_steps():
    rng = np.random.default_rng(0)
    model = Attention(*[x.astype(np.float64) for x in vars(Attention.fresh(6, 4, 1)).values()])
    model.out += rng.normal(size=model.out.shape)
    seen, _, real = windows(rng.integers(0, 5, 70), np.array([0, 40, 70]), 5)
    before, wanted = rng.normal(size=(seen[:, -attention.SCORED:].size, 4)), rng.integers(0, 4, seen[:, -attention.SCORED:].size)

    def loss():
        weights, total = model.class_weights(model.attend(seen)[-1], before)
        return -(np.log(weights[np.arange(len(wanted)), wanted] / total) * real.ravel()).sum() / real.sum()

    for weight, change in zip(vars(model).values(), model.gradients(seen, before, wanted, real)):
        at = tuple(rng.integers(0, n) for n in weight.shape)
        weight[at] += 1e-5
        up = loss()
        weight[at] -= 2e-5
        assert (up - loss()) / 2e-5 == pytest.approx(change[at], abs=1e-6)
        weight[at] += 1e-5


def test_attention_learns_from_texts_beyond_the_start(spark, monkeypatch):
    monkeypatch.setattr(scoring, "START_TEXTS", 1)
    seen = []
    monkeypatch.setattr(scoring, "train", lambda *args: seen.append(train(*args, steps=3)) or seen[-1])
    start = []
    learn = scoring.learn_from_all
    monkeypatch.setattr(scoring, "learn_from_all", lambda df, model, kind: (start.append(model.attention.out.copy()), learn(df, model, kind)))
    # Made up for this test: the first word of a text decides all that follow.
    texts = [(i, " ".join([w] + ["then", w] * 60)) for i, w in enumerate(["red", "blue", "green", "old"] * 30)]
    score_texts(spark.createDataFrame(texts, "doc_id long, text string"), F.lit(True)).collect()
    assert np.abs(seen[0].attention.out - start[0]).max() > 0.01


def test_learning_goes_on_from_all_texts():
    model, ids = small_model(steps=1)
    offsets = np.arange(0, 3601, 90)
    before = model.scores(ids, offsets).sum()
    assert model.learn(ids, offsets) == 40 * 3
    for _ in range(20):
        model.learn(ids, offsets)
    assert model.scores(ids, offsets).sum() > before

"""Text statistics against plain counting; verdicts against labelled texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from vendorlens.llm.outliers import judge_documents, judge_texts, minimum_covariance


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(repeated))


def check(rows, texts):
    assert sorted((r.doc_id or -1, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
                  for r in rows) == sorted((i or -1, *brute(t)) for i, t in texts)
    for r in rows:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert r.kept is not None and not (r.kept and r.base_failed)


def test_statistics_of_odd_texts(spark):
    rng = random.Random(2)
    say = lambda n: "".join(rng.choice(["é", "b", "c"]) + rng.choice(" \n\t\x0b|\x85\xa0") for _ in range(n))
    texts = [(i, say(rng.randint(0, 80))) for i in range(150)]
    texts += [(200, None), (201, ""), (202, " \n \n"), (203, "x" * 100_000), (204, "a b c d e " * 2000), (5, "a"), (5, "a")]
    rows = [(i, t, None if i % 4 == 0 else "en", f"s{i % 3}" if i % 5 else None, 1, 2) for i, t in texts]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, distance int, n int")
    check(judge_texts(frame).collect(), texts)
    assert judge_texts(frame.limit(0)).count() == 0


def test_estimate_withstands_outliers():
    rng = np.random.default_rng(1)
    shape = np.array([[3, 1, 0, 0], [1, 2, 0, 0], [0, 0, 2, -1], [0, 0, -1, 4.0]])
    good = rng.multivariate_normal([1, 2, 3, 4], shape, 6000)
    bad = rng.normal(12, 1, (3000, 4))  # a third of all rows
    mean, covariance = minimum_covariance(np.vstack([good, bad]), np.ones(9000))
    assert np.abs(mean - [1, 2, 3, 4]).max() < 0.4
    # The core holds three quarters of the good rows, so their spread is overstated a little.
    assert np.abs(covariance / np.sqrt(np.outer(np.diag(shape), np.diag(shape)))
                  - shape / np.sqrt(np.outer(np.diag(shape), np.diag(shape)))).max() < 1


def test_labelled_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    rows = judge_documents(spark, folder).collect()
    check(rows, texts)
    kept = {r.doc_id: r.kept for r in rows if not r.base_failed}
    quality = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    good = [kept[d] for d, q in quality.items() if q == 1 and d in kept]
    bad = [kept[d] for d, q in quality.items() if q == 0 and d in kept]
    assert np.mean(good) > 0.99 and np.mean(bad) < 0.1

"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from vendorlens.llm.spelling import letter_runs, near_words, one_edit_apart, spelling_forms


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute(words, min_length=7, min_count=2, ratio=10):
    counts = {w: n for w, n in Counter(w for w in words if w is not None and len(w) >= min_length).items() if n >= min_count}
    forms, rows = {}, {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if one_edit(word, other))
        form = near[0][1] if near and -near[0][0] >= ratio * n else None
        forms[word] = form
        rows[word] = (form, n, len(near), counts[form] if form else None)
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] = (rows[word][0], root, *rows[word][1:])
    return rows


def varied(seed: int) -> list:
    """Made-up words, many of them one or two edits away from others."""
    rng = random.Random(seed)
    words = []
    for _ in range(25):
        word = "".join(rng.choices("abcé", k=rng.randint(6, 12)))
        words += [word] * rng.randint(1, 400)
        for _ in range(12):
            at, other = rng.randrange(len(word)), list(word)
            for _ in range(rng.randint(1, 2)):
                other[at:at + rng.randint(0, 1)] = rng.choices("abcé", k=rng.randint(0, 1))
            words += ["".join(other)] * rng.randint(1, 30)
    return words + [None, "", "x" * 5000, "x" * 5000, "x" * 4999 + "y", "x" * 4999 + "y"]


@pytest.mark.parametrize("seed", range(2))
def test_forms_match_all_pairs(spark, seed):
    words = varied(seed) + ["chained1"] * 900 + ["chained22"] * 2 + ["chained2"] * 30
    df = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    found = {r["word"]: tuple(r)[1:] for r in spelling_forms(df).collect()}
    assert found == brute(words)
    assert found["chained22"][:2] == ("chained2", "chained1")


def test_blocks_of_one_tile_find_the_same(spark):
    counts = {w: n for w, n in Counter(w for w in varied(7) if w).items() if len(w) < 20}
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    whole, cut = ({r["word"]: tuple(r) for r in near_words(df, size).collect()} for size in (4096, 4))
    assert whole == cut and len(whole) > 50


def test_pairs_dealt_twice_count_once():
    words = ["abcdefgh", "abcdefgx", "xbcdefgh", "abcdefg", "abcdxefgh"]
    for longer in (8, 9):
        both = [one_edit_apart(words, words, longer, by_end) for by_end in (False, True)]
        assert not (both[0] & both[1]).any()
        for i, a in enumerate(words):
            for j, b in enumerate(words):
                assert (both[0] | both[1])[i, j] == (one_edit(a, b) and max(len(a), len(b)) == longer)


def test_runs_of_letters(spark):
    texts = ["Straßen, ÉCOLES-Anciennes 1abcdefgh2 short", None, "", "é" * 9]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    found = sorted((r["doc_id"], r["word"]) for r in letter_runs(docs).collect())
    runs = [(i, "".join(c.lower() if c.isascii() else c for c in w)) for i, t in enumerate(texts)
            for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 7]
    assert found == sorted(runs)


def test_empty_table(spark):
    assert spelling_forms(spark.createDataFrame([], "word string")).collect() == []

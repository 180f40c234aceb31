"""Near-duplicate classes and link counts against all pairs."""

from __future__ import annotations

import random
import re

from vendorlens.llm import near_duplicates
from vendorlens.llm.near_duplicates import document_classes, first_of_each_class, near_duplicate_classes


def brute(docs):
    words = {i: tuple(re.findall(r"[0-9a-z\x80-\U0010ffff]+", "".join(
        c.lower() if c.isascii() else c for c in t or ""))) for i, t in docs}
    texts = sorted({w for w in words.values() if w})
    sets = [{w[i:i + 5] for i in range(max(1, len(w) - 4))} for w in texts]
    root, links = list(range(len(texts))), [0] * len(texts)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and both >= 0.8 * (len(a) + len(sets[j]) - both) - 1e-9:
                links[i] += 1
                links[j] += 1
                root[find(i)] = find(j)
    at = {w: i for i, w in enumerate(texts)}
    first = {}
    for doc in sorted(words):
        if words[doc]:
            first.setdefault(find(at[words[doc]]), doc)
    return {d: (first[find(at[w])], links[at[w]]) if w else (d, 0) for d, w in words.items()}


def varied(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_like_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 20)  # the large group takes several blocks
    rng = random.Random(3)
    base = [[f"w{rng.randrange(5000)}" for _ in range(rng.randint(60, 200))] for _ in range(12)]
    texts = [varied(rng, base[0 if i % 2 else i % 12], rng.randint(0, 4)) for i in range(150)]
    texts += [texts[3].upper(), texts[3] + "!", "one two", "one, two", "three", None, "", "...", "é"]
    docs = list(enumerate(texts))
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS root", "2 AS id")
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicate_classes(frame).collect()}
    want = brute(docs)
    assert got == want and max(n for _, n in want.values()) > 20
    kept = first_of_each_class(frame)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for c, _ in want.values()}) and kept.columns == frame.columns
    odd = spark.createDataFrame([(None, "a b"), (None, None), (1, "x y"), (1, "x y")], "doc_id long, text string")
    assert sorted(str(r.class_id) for r in near_duplicate_classes(odd).collect()) == ["1", "1", "None", "None"]
    assert near_duplicate_classes(frame.limit(0)).count() == 0


def test_documents(spark, sf001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    rows = document_classes(spark, sf001).collect()
    assert len(rows) == len(docs) and {r.doc_id: (r.class_id, r.n_links) for r in rows} == brute(docs)

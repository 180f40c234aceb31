"""Removed bytes against a count of every window of the corpus."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pyarrow as pa

from vendorlens.llm.repeated_bytes import documents_without_repeats, joined_spans, without_repeats


def brute(docs, length=400):
    windows = Counter(t[i:i + length] for _, t in docs for i in range(len(t) - length + 1))
    out = []
    for doc, text in docs:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if windows[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = sum(1 for i, g in enumerate(gone) if g and (not i or not gone[i - 1]))
        out.append((doc, len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def test_like_counting_all_windows(spark):
    rng = random.Random(9)
    say = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared = [say(n) for n in (330, 380, 399, 420, 700, 1500)]
    texts = []
    for _ in range(90):
        parts = [say(rng.randint(0, 300))]
        for _ in range(rng.randint(0, 3)):
            whole = rng.choice(shared)
            a = rng.randint(0, 60)
            parts += [whole[a:len(whole) - rng.randint(0, 60)], say(rng.randint(0, 200))]
        texts.append("".join(parts))
    texts += [texts[0], "x" * 1500, "ab" * 400, None, "", "y" * 400, "short"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS n", "2 AS key")
    want = brute([(i, (t or "").encode()) for i, t in enumerate(texts)])
    assert sorted(map(tuple, without_repeats(frame).collect())) == want
    assert sum(w[2] > 0 for w in want) > 40
    odd = spark.createDataFrame([(None, texts[0]), (1, texts[5]), (1, texts[5])], "doc_id long, text string")
    assert without_repeats(odd).count() == 3 and without_repeats(frame.limit(0)).count() == 0


def test_documents(spark, sf0001):
    docs = [(r.doc_id, r.text.encode()) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    assert sorted(map(tuple, documents_without_repeats(spark, sf0001).collect())) == brute(docs)


def test_spans_join_where_they_overlap_or_touch():
    spans = pa.array([[(5, 9), (0, 3), (3, 4), (6, 7)], [], [(0, 2), (4, 9), (4, 6)]],
                     pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))
    runs = list(zip(*(a.tolist() for a in joined_spans(spans))))
    assert runs == [(0, 0, 4), (0, 5, 9), (2, 0, 2), (2, 4, 9)]

"""Benchmark passages in texts, against a word-by-word search."""

from __future__ import annotations

import hashlib
import random
import re

from vendorlens.llm.decontaminate import benchmark_matches, contamination_report, decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(text, items, window=10):
    words = words_of(text)
    hit, found = set(), set()
    for item, item_text in items:
        ws = words_of(item_text)
        n = min(window, len(ws))
        for i in range(len(ws) - n + 1 if n else 0):
            for j in range(len(words) - n + 1):
                if words[j:j + n] == ws[i:i + n]:
                    hit.update(range(j, j + n))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def made_up_rows(seed=3):
    """Texts of few different words, so that passages recur; some quote items."""
    rng = random.Random(seed)
    vocabulary = ["der", "Éa", "x1", "on", "the", "IN", "of"]
    say = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", ",", ".\n"]) for _ in range(n))
    items = [(i, say(n)) for i, n in enumerate([3, 5, 9, 10, 11, 25, 0, 1, 14])] + [(7, None), (None, "the of")]
    items[7] = (7, "zebra")
    docs = [(i, say(rng.randint(0, 60))) for i in range(60)]
    docs += [(60, None), (61, ""), (62, "  \n"), (63, items[5][1].upper()), (64, "a zebra!"), (64, "a zebra!")]
    return docs, items


def test_same_hits_as_word_by_word_search(spark):
    docs, items = made_up_rows()
    d = spark.createDataFrame(docs, "doc_id long, text string")
    b = spark.createDataFrame(items, "item_id long, text string")
    want = sorted((i, *brute(t, [x for x in items if x[0] is not None and x[1]])) for i, t in docs)
    for block in (1 << 20, 40):  # one block, then several
        got = benchmark_matches(d, b, block_bytes=block).collect()
        assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got) == want
        clean = decontaminate(d.selectExpr("*", "1 AS items"), b, block_bytes=block)
        assert sorted(r.doc_id for r in clean.collect()) == [w[0] for w in want if not w[2]]


def test_longest_match_and_its_place(spark):
    item = " ".join(f"w{i}" for i in range(30))
    text = "lead in " + " ".join(f"w{i}" for i in range(4, 24)) + " out"
    r = benchmark_matches(spark.createDataFrame([(1, text)], "doc_id long, text string"),
                          spark.createDataFrame([("q", item)], "item_id string, text string")).first()
    assert (r.longest_match, r.longest_item, r.longest_at, r.hit_spans) == (20, "q", 2, [2, 22])


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert benchmark_matches(none, items).count() == 0
    assert benchmark_matches(one, items).first().n_hit == 0
    assert decontaminate(one, items).count() == 1


def test_report_on_tables(spark, sf0001):
    rows = contamination_report(spark, sf0001).collect()
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    assert len(rows) == len(texts) and any(r.contaminated for r in rows)
    for r in [r for r in rows if r.contaminated][:5] + rows[:5]:
        n, hit, found = brute(texts[r.doc_id], items)
        assert (r.n_words, r.n_hit, r.n_items) == (n, hit, len(found))
        assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()

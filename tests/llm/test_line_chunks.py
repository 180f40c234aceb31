"""Shared line chunks: what goes, what stays, against planted blocks and a plain reading."""

from __future__ import annotations

import random

import pytest

from vendorlens.llm.line_chunks import MIN_CHARS, MIN_LINES, documents_without_shared_chunks, remove_shared_chunks


def earlier_windows(docs, size, chars=0):
    """By id, the lines that lie in ``size`` lines with words that stood together before."""
    seen, out = set(), {}
    for doc, text in sorted((d for d in docs if d[0] is not None), key=lambda d: d[0]):
        lines = (text or "").split("\n")
        worded = [i for i, line in enumerate(lines) if line.strip(" \t\r\x0b\x0c")]
        out[doc] = set()
        for a, b in zip(worded, worded[size - 1:]):
            window = "\n".join(lines[a:b + 1])
            if window in seen and sum(len(lines[i]) for i in worded if a <= i <= b) >= chars:
                out[doc].update(range(a, b + 1))
            seen.add(window)
    return out


def check_against_windows(docs, rows):
    """All lines of earlier blocks are gone, and none that is not in a repeated chunk."""
    must, may = earlier_windows(docs, MIN_LINES, MIN_CHARS), earlier_windows(docs, 3)
    assert len(rows) == len(docs) and sum(map(len, must.values())) > 0
    texts = dict(docs)
    for r in rows:
        lines = (texts[r.doc_id] or "").split("\n")
        kept = [line for i, line in enumerate(lines) if i not in must[r.doc_id]]
        if r.removed_lines == len(must[r.doc_id]):
            assert r.text == (None if texts[r.doc_id] is None else "\n".join(kept))
        else:
            assert len(must[r.doc_id]) < r.removed_lines <= len(may[r.doc_id])


@pytest.mark.parametrize("size", [2, 4, 5, 6, 9, 30])
def test_planted_blocks(spark, size):
    """Blocks of five lines or more go whole, in any surroundings; shorter ones stay."""
    docs, want = [], {}
    for k in range(40):
        block = [f"a line of block {size} {k}, number {i}" for i in range(size)]
        block[1:1] = [""] * (k % 3)
        for copy in range(3):
            doc = len(docs)
            above, below = ([f"own {doc} {side} {i}" for i in range((k + copy) % 4)] for side in "ab")
            docs.append((doc, "\n".join(above + block + below)))
            want[doc] = ("\n".join(above + below), len(block)) if copy and size >= 5 else (docs[-1][1], 0)
    rows = remove_shared_chunks(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in rows} == want


def test_everyday_lines_stay(spark):
    code = "import os\nimport re\n\ndef f{0}():\n    if {0}:\n        g({0})\n    )\n    }}\n  }}\n }}\n}}\n}}"
    docs = [(i, code.format(i)) for i in range(30)]
    rows = remove_shared_chunks(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in rows} == dict(docs)


def test_like_plain_reading(spark):
    rng = random.Random(8)
    shared = [[f"shared {k}, a line of its own {i}" for i in range(12)] for k in range(3)]
    docs = []
    for i in range(120):
        lines = [f"own {i} {j}" for j in range(rng.randint(0, 8))]
        at = rng.randint(0, len(lines))
        part = rng.choice(shared)[rng.randint(0, 3):rng.randint(8, 12)]
        docs.append((i, "\n".join(lines[:at] + (part if i % 2 else []) + lines[at:])))
    docs += [(200, None), (201, ""), (202, "\n\n \n"), (203, docs[5][1]), (204, "the same long line\nand another long line\n" * 500),
             (205, "one line again and again\n" * 500)]
    frame = spark.createDataFrame([*docs, (None, docs[5][1])], "doc_id long, text string").selectExpr(
        "1 AS hash", "doc_id", "2 AS chunk", "text")
    rows = remove_shared_chunks(frame).collect()
    assert [r.text for r in rows if r.doc_id is None] == [docs[5][1]] and {r.chunk for r in rows} == {2}
    check_against_windows(docs, [r for r in rows if r.doc_id is not None])
    assert remove_shared_chunks(frame.limit(0)).count() == 0


def test_documents(spark, sf001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    check_against_windows(docs, documents_without_shared_chunks(spark, sf001).collect())

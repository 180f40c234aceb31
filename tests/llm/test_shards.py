"""Shards: near equal bytes, gapless slots, equal texts together."""

from __future__ import annotations

import zlib
from collections import defaultdict

from vendorlens.llm.shards import assign_shards, shard_documents


def check_whole(rows, texts, n_shards):
    assert sorted((r.doc_id is None, r.doc_id, r.size, r.text_crc32) for r in rows) == sorted(
        (i is None, i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in texts)
    slots = defaultdict(list)
    sizes = [0] * n_shards
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    for s, found in slots.items():
        assert 0 <= s < n_shards and sorted(found) == list(range(len(found)))
    return sizes


def test_equal_bytes_with_a_hot_text(spark):
    # A third of all rows are copies of one text, more than any shard may hold.
    texts = [(i, "copy " * 20 if i % 3 == 0 else f"{i} é" * (1 + i * 7 % 50)) for i in range(6000)]
    sizes = check_whole(assign_shards(spark.createDataFrame(texts, "doc_id long, text string"), 7).collect(), texts, 7)
    assert max(sizes) - min(sizes) < 0.03 * sum(sizes) / 7


def test_small_groups_stay_together(spark):
    texts = [(i, f"text {i // 4}") for i in range(8000)]
    rows = assign_shards(spark.createDataFrame(texts, "doc_id long, text string"), 5).collect()
    shard_of = defaultdict(set)
    for r in rows:
        shard_of[r.doc_id // 4].add(r.shard)
    assert all(len(s) == 1 for s in shard_of.values())


def test_odd_rows(spark):
    texts = [(1, None), (1, None), (2, ""), (None, "a"), (3, "x" * 100_000), (4, "b"), (4, "b")]
    frame = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 AS size", "2 AS shard")
    check_whole(assign_shards(frame, 4).collect(), texts, 4)
    assert assign_shards(frame.limit(0), 4).count() == 0


def test_documents(spark, sf001):
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    sizes = check_whole(shard_documents(spark, sf001).collect(), texts, 24)
    longest = max(len(t.encode()) for _, t in texts)
    assert max(sizes) - min(sizes) <= 2 * longest

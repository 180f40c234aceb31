"""Packing: nothing lost, sequences gapless, few of them; ids as the tokenizer gives them."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from vendorlens.llm.packing import _cut, pack_documents, pack_texts, plan_packing, ranks, reduce_by_dominance
from vendorlens.llm.tokens import TOKENIZER_FILE, encoder, read_tokenizer

ODD_TEXTS = [None, "", " \t\n", "It's 12% ½ ª µm² Σας İstanbul ǅ née", "don't'll 'S a b c\x1fd\x85e",
             "x<|endoftext|>y <| z", "中文 текст 🙂🙂 ́a", "ÀÉÿ ß ẞ ﬁ", "A" * 5000, "a,b;c" * 700, "\x00 \x7f~"]


def plain_ids(texts, end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, end] for t in texts]


def test_ids_equal_the_tokenizers():
    ids, offsets = encoder(read_tokenizer())(pa.array(ODD_TEXTS), 7)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == plain_ids(ODD_TEXTS, 7)


def test_remembered_parts_stand_for_whole_chunks():
    encode = encoder(read_tokenizer())
    for texts in (["don't -'s x.s 'llama <a| 12.5 Née", "a|<b"], ["'t -' s 'll ama < | . née 12 Née -'s '", "<| t <a|"]):
        ids, offsets = encode(pa.array(texts), 7)
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == plain_ids(texts, 7)


def fewest(lengths, capacity):
    """The least number of sequences, by trying all placements."""
    lengths = sorted(lengths, reverse=True)

    @lru_cache(None)
    def search(i, rooms):
        if i == len(lengths):
            return 0
        best = 1 + search(i + 1, tuple(sorted((*rooms, capacity - lengths[i]))))
        for k, room in enumerate(rooms):
            if room >= lengths[i] and (not k or rooms[k - 1] != room):
                best = min(best, search(i + 1, tuple(sorted((*rooms[:k], room - lengths[i], *rooms[k + 1:])))))
        return best

    return search(0, ())


def test_reduction_keeps_the_optimum():
    rng = random.Random(5)
    for _ in range(150):
        capacity = rng.choice([10, 17, 24])
        lengths = [rng.randint(rng.choice([1, 3, 5]), capacity) for _ in range(rng.randint(1, 9))]
        left = dict(Counter(lengths))
        fixed = sum(r.repeat for r in reduce_by_dominance(left, capacity))
        rest = [k for k, n in left.items() for _ in range(n)]
        assert fixed + fewest(rest, capacity) == fewest(lengths, capacity), (capacity, lengths)


def test_plan_holds_every_piece():
    rng = random.Random(6)
    for _ in range(50):
        counts = {rng.randint(1, 2048): rng.randint(1, 500) for _ in range(rng.randint(1, 300))}
        held = Counter()
        runs = plan_packing(counts)
        for run in runs:
            assert sum(n * k for k, n in run.items) <= 2048 and run.repeat > 0
            for length, each in run.items:
                held[length] += run.repeat * each
        assert held == Counter(counts)


def check_packed(rows, texts, capacity):
    """``texts``: (id, text) of every document."""
    want = Counter()
    for (doc, _), ids in zip(texts, plain_ids([t for _, t in texts], 0)):
        for p in range(0, len(ids), capacity):
            part = np.array(ids[p:p + capacity], "<u4")
            want[doc, p // capacity, p, len(part), zlib.crc32(part.tobytes())] += 1
    crc = lambda r: zlib.crc32(np.array(r.ids, "<u4").tobytes()) if "ids" in r else r.ids_crc32
    assert Counter((r.doc_id, r.piece, r.start, r.length, crc(r)) for r in rows) == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences), sum(r.length for r in rows)


def test_odd_texts(spark):
    texts = [*enumerate(ODD_TEXTS), (1, ""), (1, ""), (None, "a b")]
    frame = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 AS length", "2 AS rank")
    check_packed(pack_texts(frame, 64).collect(), texts, 64)
    assert pack_texts(frame.limit(0)).count() == 0


def test_sequences_hold_the_ids(spark):
    texts = [(i, f"text {i} of " + "many words " * (i % 40)) for i in range(90)]
    sequences = defaultdict(list)
    rows = pack_texts(spark.createDataFrame(texts, "doc_id long, text string"), 64).collect()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert len(sequences[r.sequence_id]) == r.offset
        sequences[r.sequence_id] += r.ids
    for (doc, _), ids in zip(texts, plain_ids([t for _, t in texts], 0)):
        parts = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
        assert [i for r in parts for i in sequences[r.sequence_id][r.offset:r.offset + r.length]] == ids


def test_documents(spark, sf001):
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    sequences, tokens = check_packed(pack_documents(spark, sf001).collect(), texts, 2048)
    assert sequences <= 1.01 * tokens / 2048 + 1


def test_texts_are_encoded_in_small_pieces():
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(3000)), "text": ["red anvil " * 100] * 3000})
    rows = [b.num_rows for b in _cut(read_tokenizer(), 2048, 0)(iter([batch]))]
    assert sum(rows) == 3000 and max(rows) < 1200


def test_ranks_go_on_from_batch_to_batch():
    seen = np.zeros(6, np.int64)
    assert ranks(np.array([5, 2, 5, 5, 2]), seen).tolist() == [0, 0, 1, 2, 1]
    assert ranks(np.array([2, 3, 5]), seen).tolist() == [2, 0, 3]


def test_ids_are_not_shuffled(spark):
    """Pieces of one length from several tasks find different places, without an exchange of their ids."""
    texts = [(i, "red anvil " * (i % 7)) for i in range(300)]
    packed = pack_texts(spark.createDataFrame(texts, "doc_id long, text string").repartition(5), 64)
    check_packed(packed.collect(), texts, 64)
    plan = packed._jdf.queryExecution().optimizedPlan().toString()
    wide = [line for line in plan.splitlines() if "Window" in line or "Sort" in line or "Aggregate" in line]
    assert wide and not any("ids#" in line for line in wide)

"""Find benchmark passages in training texts, and drop the texts that hold them.

Every shard of training text gets a suffix array over its words. All suffixes
of the benchmark items are looked up in it by binary search, which gives the
longest verbatim match of each and its places. Shards never meet: the job is
one pass over the texts without a shuffle. The benchmark is taken in blocks of
bounded size, one pass for each, so it may grow beyond what a task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorlens.llm.words import ALPHANUMERIC, pieces, split_words

# Words of a passage that must match; shorter items must match whole.
WINDOW = 10
# Benchmark text sent to every task at once.
BLOCK_BYTES = 32 << 20


class SuffixArray:
    """Word suffixes in the order of their first ``depth`` words."""

    def __init__(self, codes: np.ndarray, offsets: np.ndarray, starts: np.ndarray, depth: int):
        # A text's end sorts before every word, so no match runs across it.
        ends = np.repeat(offsets[1:], np.diff(offsets))
        self.codes, self.ends, self.depth = codes, ends, depth
        columns = [self.word(starts, k) for k in range(depth)]
        self.suffixes = starts[np.lexsort(columns[::-1])]

    def word(self, starts: np.ndarray, k: int) -> np.ndarray:
        """The ``k``-th word of each suffix, or -1 beyond its text."""
        at = starts + k
        inside = at < self.ends[starts]
        return np.where(inside, self.codes[np.where(inside, at, 0)], -1)

    def search(self, queries: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Binary search of each query row (word codes), one word at a time.

        Returns how many words match at most (up to ``depth``), and the range
        of suffixes that share them.
        """
        n = len(queries)
        low, high = np.zeros(n, np.int64), np.full(n, len(self.suffixes), np.int64)
        matched = np.zeros(n, np.int64)
        for k in range(self.depth):
            live = np.flatnonzero((matched == k) & (lengths > k) & (high > low))
            if not len(live):
                break
            word = queries[live, k]
            first = self._bound(low[live], high[live], word, k, right=False)
            last = self._bound(first, high[live], word, k, right=True)
            found = last > first
            hit = live[found]
            low[hit], high[hit], matched[hit] = first[found], last[found], k + 1
        return matched, low, high

    def _bound(self, low: np.ndarray, high: np.ndarray, word: np.ndarray, k: int, right: bool) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while True:
            open_ = np.flatnonzero(low < high)
            if not len(open_):
                return low
            middle = (low[open_] + high[open_]) // 2
            there = self.word(self.suffixes[middle], k)
            up = there <= word[open_] if right else there < word[open_]
            low[open_[up]] = middle[up] + 1
            high[open_[~up]] = middle[~up]


class Benchmark:
    """The items of one block: their words, and where each item's windows start."""

    def __init__(self, ids: list, texts: list, window: int = WINDOW):
        words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        self.ids, self.window = [str(i) for i in ids], window
        self.distinct = words.distinct
        self.codes, self.offsets = words.codes, words.offsets
        lengths = words.counts
        self.item = words.text_of
        self.left = words.offsets[1:][self.item] - np.arange(len(self.codes))
        # An item shorter than a window is one window.
        self.need = np.minimum(lengths, window)[self.item] if len(self.codes) else lengths[:0]
        self.shortest = int(self.need.min()) if len(self.need) else 0


def _matches(words, bench: Benchmark):
    """Places of benchmark windows in the texts: (first word, length, item),
    and per text the longest match (length, item, place)."""
    none = np.empty(0, np.int64)
    if not len(bench.codes) or not len(words.codes):
        return none, none, none
    # Codes of the benchmark's words; -1 for words that no item has.
    known = pc.fill_null(pc.index_in(words.distinct.cast(pa.large_string()),
                                     value_set=bench.distinct.cast(pa.large_string())), -1)
    codes = known.to_numpy(zero_copy_only=False).astype(np.int64)[words.codes]
    # Only suffixes that begin with enough known words can hold a window.
    unknown = np.concatenate([[0], np.cumsum(codes < 0)])
    span = bench.shortest
    text_end = np.repeat(words.offsets[1:], words.counts)
    starts = np.flatnonzero(codes >= 0)
    starts = starts[starts + span <= text_end[starts]]
    starts = starts[unknown[starts + span] == unknown[starts]]
    if not len(starts):
        return none, none, none
    array = SuffixArray(codes, words.offsets, starts, bench.window)
    firsts = np.flatnonzero(bench.left >= bench.need)
    grid = firsts[:, None] + np.arange(bench.window)
    queries = np.where(np.arange(bench.window) < bench.left[firsts][:, None],
                       bench.codes[np.minimum(grid, len(bench.codes) - 1)], -2)
    matched, low, high = array.search(queries, np.minimum(bench.left[firsts], bench.window))
    full = matched >= bench.need[firsts]
    firsts, low, high = firsts[full], low[full], high[full]
    sizes = high - low
    each = np.repeat(np.arange(len(firsts)), sizes)
    within = np.arange(len(each)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = array.suffixes[low[each] + within]
    # Beyond the sorted depth, matches are followed word by word.
    query = firsts[each]
    length = bench.need[query].copy()
    live = np.arange(len(at))
    while len(live):
        a, q = at[live] + length[live], query[live] + length[live]
        inside = (a < text_end[at[live]]) & (length[live] < bench.left[query[live]])
        live, a, q = live[inside], a[inside], q[inside]
        same = codes[a] == bench.codes[q]
        live = live[same]
        length[live] += 1
    return at, length, bench.item[query]


_MATCHES = ("doc_id long, text string, n_words long, n_hit long, items array<string>, hit_spans array<long>,"
            " longest_match long, longest_item string, longest_at long")


def _covered(edge: np.ndarray) -> np.ndarray:
    """Running count of covered words, from +1 where a match starts and -1 behind its end."""
    return np.concatenate([[0], np.cumsum(np.cumsum(edge[:-1]) > 0)])


def _edges(n_words: int, at: np.ndarray, length: np.ndarray) -> np.ndarray:
    edge = np.zeros(n_words + 1, np.int64)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + length, -1)
    return edge


def _scan(block: Benchmark):
    """Add what one block of the benchmark hits to the rows of earlier blocks."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = split_words(piece.column("text"), ALPHANUMERIC)
            at, length, item = _matches(words, block)
            before = piece.column("hit_spans").to_pylist()
            old = np.array([words.offsets[t] + x for t, spans in enumerate(before) for x in spans or ()], np.int64)
            old = old.reshape(-1, 2)
            edge = _edges(len(words.codes), np.concatenate([at, old[:, 0]]),
                          np.concatenate([length, old[:, 1] - old[:, 0]]))
            covered = _covered(edge)
            text = np.searchsorted(words.offsets, at, side="right") - 1
            items = {t: set(x) for t, x in enumerate(piece.column("items").to_pylist()) if x}
            best = [piece.column(c).to_pylist() for c in ("longest_match", "longest_item", "longest_at")]
            for i in np.lexsort([at, text]).tolist():
                t = int(text[i])
                items.setdefault(t, set()).add(block.ids[item[i]])
                if length[i] > best[0][t]:
                    best[0][t], best[1][t], best[2][t] = int(length[i]), block.ids[item[i]], int(at[i] - words.offsets[t])
            spans = _spans(edge, words.offsets)
            yield pa.RecordBatch.from_pydict({
                "doc_id": piece.column("doc_id"),
                "text": piece.column("text"),
                "n_words": pa.array(words.counts, pa.int64()),
                "n_hit": pa.array(covered[words.offsets[1:]] - covered[words.offsets[:-1]], pa.int64()),
                "items": pa.array([sorted(items.get(t, ())) for t in range(len(piece))], pa.list_(pa.string())),
                "hit_spans": pa.array([spans.get(t, []) for t in range(len(piece))], pa.list_(pa.int64())),
                "longest_match": pa.array(best[0], pa.int64()),
                "longest_item": pa.array(best[1], pa.string()),
                "longest_at": pa.array(best[2], pa.int64()),
            })

    return scan


def _clean(block: Benchmark):
    """Keep the rows whose text holds no window of the block."""
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = split_words(piece.column("text"), ALPHANUMERIC)
            at, _, _ = _matches(words, block)
            keep = np.ones(len(piece), bool)
            keep[np.searchsorted(words.offsets, at, side="right") - 1] = False
            yield piece.filter(pa.array(keep))

    return clean


def _spans(edge: np.ndarray, offsets: np.ndarray) -> dict[int, list[int]]:
    """The covered runs of each text as a flat list: start, end, start, end."""
    covered = np.concatenate([[False], np.cumsum(edge[:-1]) > 0, [False]])
    change = np.flatnonzero(covered[1:] != covered[:-1])
    out: dict[int, list[int]] = {}
    for start, end in change.reshape(-1, 2).tolist():
        text = int(np.searchsorted(offsets, start, side="right")) - 1
        while start < end:  # covered runs of neighbouring texts touch
            stop = min(end, int(offsets[text + 1]))
            if stop > start:
                out.setdefault(text, []).extend([start - int(offsets[text]), stop - int(offsets[text])])
            start, text = stop, text + 1
    return out


def _blocks(benchmark: DataFrame, item_id: str, block_bytes: int) -> list[tuple[list, list]]:
    """The benchmark in blocks of bounded size."""
    blocks, size = [], block_bytes
    rows = benchmark.select(F.col(item_id).alias("id"), "text").where("text IS NOT NULL AND id IS NOT NULL")
    for row in rows.toLocalIterator():
        if size >= block_bytes:
            blocks.append(([], []))
            size = 0
        blocks[-1][0].append(row["id"])
        blocks[-1][1].append(row["text"])
        size += len(row["text"])
    return blocks


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, item_id: str = "item_id", window: int = WINDOW,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``), the benchmark items it
    quotes, the word spans they cover and the longest verbatim match.

    A document word is hit if it lies in any ``window`` consecutive words of an
    item; an item of fewer words must occur whole. Words are lower-case runs of
    letters, digits and non-ASCII characters.

    A null or empty text has no words and no hit. Items without text or id are
    ignored; items that repeat all count when their ids differ. Repeated rows of
    ``docs`` are each judged. An empty benchmark hits nothing, and the longest
    of equal matches is the first in the text.
    """
    found = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
        F.array().cast("array<string>").alias("items"), F.array().cast("array<long>").alias("hit_spans"),
        F.lit(0).cast("long").alias("longest_match"), F.lit(None).cast("string").alias("longest_item"),
        F.lit(None).cast("long").alias("longest_at"))
    for ids, texts in _blocks(benchmark, item_id, block_bytes) or [([], [])]:
        found = found.mapInArrow(_scan(Benchmark(ids, texts, window)), _MATCHES)
    return found.drop("text")


def decontaminate(docs: DataFrame, benchmark: DataFrame, item_id: str = "item_id", window: int = WINDOW,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs`` that quote no benchmark item, with all their
    columns. Edge cases are those of :func:`benchmark_matches`."""
    for ids, texts in _blocks(benchmark, item_id, block_bytes):
        docs = docs.mapInArrow(_clean(Benchmark(ids, texts, window)), docs.schema)
    return docs


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark hits of every document: one row each, clean ones included."""
    found = benchmark_matches(spark.read.parquet(f"{data_dir}/documents.parquet"),
                              spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "longest_match", "longest_item", "longest_at")

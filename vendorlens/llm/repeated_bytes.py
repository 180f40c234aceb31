"""Remove every byte of long passages that occur more than once.

A passage of ``length`` bytes repeats if the same bytes start anywhere else.
Sorting every suffix of a corpus is out of reach, but any such passage holds an
anchor: a 100-byte string that its own content selects. So only suffixes at
anchors that occur twice are sorted. Their common prefixes form a tree of
intervals; a scan with a stack visits each interval, which is a group of places
that share the bytes to the right, and tests how far its members agree to the
left. That gives each place its longest repeats with all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorlens.llm.storage import saved
from vendorlens.llm.words import mix, pieces, plain_texts

LENGTH = 400
ANCHOR = 100
# Surroundings of anchors sorted in one task.
BUCKET_ROWS = 20_000

_POWER = np.uint64(0x9E3779B97F4A7C15)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc, pad: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over ``values[i:i + width]`` for each ``i``."""
    n = len(values)
    rows = -(-n // width) + 1
    grid = np.full(rows * width, pad, np.uint64)
    grid[:n] = values
    grid = grid.reshape(rows, width)
    ahead = pick.accumulate(grid, axis=1).ravel()
    back = pick.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(back[:n], ahead[width - 1:width - 1 + n])


def anchors(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH, size: int = ANCHOR) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of texts laid end to end.

    Every stretch of ``length`` bytes in a text holds at least one: the string
    of ``size`` bytes with the least hash in it, or all of them if several tie.
    """
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = mix(np.arange(1, 257))[data]
    done = 1
    while done < size:  # doubling: the hash of 2n bytes from two of n, the last step overlapping
        step = min(done, size - done)
        hashes = mix(hashes[:-step] * _POWER + hashes[step:])
        done += step
    return select_anchors(hashes, np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data)), length, length - size + 1)


def select_anchors(hashes: np.ndarray, left: np.ndarray, length: int, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Places with the least of ``span`` neighbouring hashes, and those hashes.
    A stretch counts if ``length`` units are ``left`` in its text."""
    n = min(len(hashes), len(left))
    least = _sliding(hashes, span, np.minimum, np.iinfo(np.uint64).max)[:n]
    least[left[:n] < length] = 0  # a stretch that would run into the next text
    # A place is an anchor if its hash is the least of some stretch over it.
    reach = np.zeros(len(hashes) + span - 1, np.uint64)
    reach[span - 1:span - 1 + n] = least
    most = _sliding(reach, span, np.maximum, 0)[:len(hashes)]
    places = np.flatnonzero((most == hashes) & (hashes != 0))
    return places, hashes[places]


def _layout(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = plain_texts(texts).buffers()
    offsets = np.frombuffer(offsets, np.int64)[:len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _find_anchors(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            data, offsets = _layout(piece.column("text"))
            places, hashes = anchors(data, offsets, length)
            text = np.searchsorted(offsets, places, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id").take(pa.array(text)), pa.array(places - offsets[text]), pa.array(hashes.view(np.int64))],
                names=["doc_id", "place", "anchor"])

    return find


def _surroundings(data: bytes, place: int, length: int) -> tuple[bytes, int, bytes]:
    """The bytes that a passage through the anchor at ``place`` can reach, how
    many of them stand before it, and a key of both."""
    start = max(0, place - (length - ANCHOR))
    around, before = data[start:place + length], place - start
    return around, before, hashlib.blake2b(around + before.to_bytes(4, "little"), digest_size=16).digest()


def _name_surroundings(length: int):
    """The key of each place's surroundings."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, places in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "places"))):
                data = text.encode()
                rows += [(doc, p["place"], p["anchor"], _surroundings(data, p["place"], length)[2]) for p in places]
            yield _batch(rows, doc_id=pa.int64(), place=pa.int64(), anchor=pa.int64(), key=pa.binary())

    return name


def _cut_surroundings(length: int):
    """The surroundings of the places in ``wanted``. Where rows share a ``doc_id``,
    the key tells whose place it is."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, wanted in zip(*(batch.column(c).to_pylist() for c in ("text", "wanted"))):
                data = text.encode()
                for w in wanted:
                    around, before, key = _surroundings(data, w["place"], length)
                    if key == w["key"]:
                        rows.append((w["anchor"], key, w["n"], before, around))
            yield _batch(rows, anchor=pa.int64(), key=pa.binary(), n=pa.int64(), before=pa.int32(), around=pa.binary())

    return cut


def _batch(rows: list[tuple], **types: pa.DataType) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], names=list(types))


def _agreement(rows: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common start of rows ``a`` and ``b``."""
    differ = rows[a] != rows[b]
    first = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    return np.minimum(first, np.minimum(sizes[a], sizes[b]))


def _padded(strings: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    joined = b"".join(s.ljust(width, b"\0") for s in strings)
    return np.frombuffer(joined, np.uint8).reshape(len(strings), width), np.array([len(s) for s in strings])


def prefix_intervals(common: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The intervals of a suffix array, from the common prefix of each suffix
    with the one before it: first, behind the last, and shared length. Deeper
    intervals come before those around them."""
    stack: list[tuple[int, int]] = []
    for i, depth in enumerate([*common.tolist(), -1]):
        first = i - 1
        while stack and stack[-1][1] > depth:
            first, shared = stack.pop()
            yield first, i, shared
        if depth > 0 and (not stack or stack[-1][1] < depth):
            stack.append((first, depth))


def longest_repeats(anchor: list[int], right: list[bytes], left: list[bytes], length: int) -> list[set[tuple[int, int]]]:
    """For each place, the reaches (bytes to the left, bytes to the right) that it
    shares with another place of its anchor and that are ``length`` together.
    ``left`` runs away from the place."""
    order = sorted(range(len(anchor)), key=lambda i: (anchor[i], right[i]))
    rights, right_sizes = _padded(right, length)
    lefts, left_sizes = _padded(left, max(1, length - ANCHOR))
    array = np.array(order)
    common = np.zeros(len(order), np.int64)
    common[1:] = _agreement(rights, right_sizes, array[:-1], array[1:])
    names = np.array(anchor)[array]
    common[1:][names[1:] != names[:-1]] = 0
    rank = np.empty(len(order), np.int64)
    rank[sorted(range(len(left)), key=left.__getitem__)] = np.arange(len(left))
    found: list[set[tuple[int, int]]] = [set() for _ in anchor]
    for first, last, shared in prefix_intervals(common):
        if shared < ANCHOR:
            continue
        members = array[first:last]
        members = members[np.argsort(rank[members])]
        agree = _agreement(lefts, left_sizes, members[:-1], members[1:])
        reach = np.maximum(np.append(agree, 0), np.append(0, agree))
        for i in np.flatnonzero(reach + shared >= length).tolist():
            found[members[i]].add((int(reach[i]), shared))
    return found


def _solve(length: int):
    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        around, before = rows["around"].tolist(), rows["before"].tolist()
        reaches = longest_repeats(rows["anchor"].tolist(), [s[b:] for s, b in zip(around, before)],
                                  [s[:b][::-1] for s, b in zip(around, before)], length)
        for i, n in enumerate(rows["n"].tolist()):
            if n > 1 and len(around[i]) >= length:  # the whole surroundings occur again
                reaches[i] = {(before[i], len(around[i]) - before[i])}
        return pd.DataFrame({"key": rows["key"], "reaches": [[x for r in sorted(s) for x in r] for s in reaches]})

    return solve


def joined_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of each row's spans, which may overlap or touch, in order:
    the row, the first place, and the one behind the last."""
    offsets = spans.offsets.to_numpy()
    row = np.repeat(np.arange(len(spans)), np.diff(offsets))
    first, last = (a.to_numpy() for a in spans.flatten().flatten())
    if not len(row):
        return row, first, last
    shift = row * (last.max() + 1)  # lays the rows end to end, a place apart
    order = np.argsort(first + shift)
    row, first, end = row[order], first[order], np.maximum.accumulate((last + shift)[order])
    begins = np.flatnonzero(np.append(True, (first + shift[order])[1:] > end[:-1]))
    ends = np.append(begins[1:], len(row)) - 1
    return row[begins], first[begins], end[ends] - shift[order][ends]


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, first, last = joined_spans(batch.column("spans"))
        bounds = np.searchsorted(row, np.arange(batch.num_rows + 1)).tolist()
        removed, digests = [], []
        for i, text in enumerate(batch.column("text").to_pylist()):
            data, kept, end, gone = text.encode(), hashlib.sha256(), 0, 0
            runs = slice(bounds[i], bounds[i + 1])
            for start, stop in zip(first[runs].tolist(), last[runs].tolist()):
                kept.update(data[end:start])
                gone += stop - start
                end = stop
            kept.update(data[end:])
            removed.append(gone), digests.append(kept.hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(removed, pa.int64()), pa.array(np.diff(bounds), pa.int64()), pa.array(digests)],
            names=["doc_id", "n_removed", "n_spans", "kept_sha256"])


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``): ``n_bytes``, ``n_removed``,
    ``n_spans`` and the SHA-256 of the bytes that remain once every byte of a
    string of ``length`` bytes that starts anywhere else too is gone.

    Strings are judged on the input and never cross documents; repeats may
    overlap. A null text counts as empty, and shorter texts lose nothing. Copies
    lose everything, as do rows that repeat. A row without ``doc_id`` is not
    compared and keeps its bytes.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    whole = texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                         F.sha2(F.col("text").cast("binary"), 256).alias("whole"))
    comparable = texts.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length))
    places = saved(comparable.mapInArrow(_find_anchors(length), "doc_id long, place long, anchor long"), "anchors")
    repeated = places.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    by_doc = places.join(repeated, "anchor").groupBy("doc_id").agg(F.collect_set(F.struct("place", "anchor")).alias("places"))
    touched = saved(comparable.join(by_doc.hint("merge"), "doc_id"), "touched")

    # Equal surroundings are counted by key and cut from one of their texts only.
    named = saved(touched.select("doc_id", "text", "places").mapInArrow(
        _name_surroundings(length), "doc_id long, place long, anchor long, key binary"), "named")
    different = saved(named.groupBy("key").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "place", "anchor")).alias("at")), "different")
    wanted = different.groupBy(F.col("at.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("at.place", "at.anchor", "key", "n")).alias("wanted"))
    around = (touched.select("doc_id", "text").join(wanted.hint("merge"), "doc_id").select("text", "wanted")
              .mapInArrow(_cut_surroundings(length), "anchor long, key binary, n long, before int, around binary"))
    buckets = max(1, different.count() // BUCKET_ROWS)
    solved = (around.withColumn("bucket", F.pmod(F.xxhash64("anchor"), F.lit(buckets))).groupBy("bucket")
              .applyInPandas(_solve(length), "key binary, reaches array<int>").where(F.size("reaches") > 0))
    pair = F.explode(F.sequence(F.lit(0), F.size("reaches") - 2, F.lit(2)))
    spans = (named.select("doc_id", "place", "key").join(solved, "key").withColumn("i", pair)
             .select("doc_id", F.struct((F.col("place") - F.get("reaches", "i")).alias("first"),
                                        (F.col("place") + F.get("reaches", F.col("i") + 1)).alias("last")).alias("span"))
             .groupBy("doc_id").agg(F.collect_set("span").alias("spans")))
    cut = (touched.select("doc_id", "text").join(spans.hint("merge"), "doc_id")
           .mapInArrow(_remove, "doc_id long, n_removed long, n_spans long, kept_sha256 string").dropDuplicates(["doc_id"]))
    none = F.lit(0).cast("long")
    return whole.join(cut, "doc_id", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", none).alias("n_removed"), F.coalesce("n_spans", none).alias("n_spans"),
        F.coalesce("kept_sha256", "whole").alias("kept_sha256"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without passages of 400 bytes that repeat."""
    return without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))

"""Join texts whose word n-grams overlap, with a MinHash LSH forest.

Every distinct text gets a signature in each of several trees. A tree is a
prefix trie: texts that share a prefix of their signatures are candidates. The
prefix is shortened from full depth until pairs at the wanted similarity meet
in some tree with the target recall. Candidates are gathered into clusters, and
within a cluster the exact similarity of all its texts is worked out in blocks.
Pairs are counted and linked there, never listed, so a large group costs rows
in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorlens.llm.components import components
from vendorlens.llm.storage import saved
from vendorlens.llm.words import ALPHANUMERIC, Words, mix, pieces, split_words, window_hashes, word_hashes

N_WORDS = 5
SIMILARITY = 0.8
TREES, DEPTH = 16, 8
RECALL = 0.9995
# Largest block of texts compared at once.
BLOCK_TEXTS, BLOCK_SHINGLES = 1500, 1_000_000

_SIGNED = "doc_id long, text_key struct<a:long,b:long>, n_shingles long, prefixes array<long>"


def matching_depth(similarity: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest signature prefix at which pairs of ``similarity`` still meet with ``recall``."""
    while depth > 1 and 1 - (1 - similarity ** depth) ** trees < recall:
        depth -= 1
    return depth


def shingles(words: Words, n: int = N_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word n-grams of each text as sorted 64-bit hashes, and their
    offsets. A text of fewer words has one, of all its words."""
    hashes = word_hashes(words) if len(words.codes) else np.empty(0, np.uint64)
    found, starts = window_hashes(hashes, words.offsets, n)
    text = words.text_of[starts]
    for size in range(1, n):
        short = np.flatnonzero(words.counts == size)
        if len(short):
            value = np.zeros(len(short), np.uint64)
            for i in range(size):
                value = value * np.uint64(0x9E3779B97F4A7C15) + hashes[words.offsets[short] + i]
            found, text = np.concatenate([found, mix(value + np.uint64(size))]), np.concatenate([text, short])
    order = np.lexsort([found, text])
    found, text = found[order], text[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    return found[new], np.searchsorted(text[new], np.arange(len(words.counts) + 1))


def _sign(n: int, trees: int, depth: int):
    rng = np.random.default_rng(17)
    factors = rng.integers(1, 1 << 63, trees * depth, np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = split_words(piece.column("text"), ALPHANUMERIC)
            found, offsets = shingles(words, n)
            real = np.flatnonzero(np.diff(offsets))
            prefixes = np.zeros((len(real), trees), np.uint64)
            if len(real):
                for i, factor in enumerate(factors):
                    least = np.minimum.reduceat((found * factor) >> np.uint64(20), offsets[real])
                    prefixes[:, i // depth] = mix(prefixes[:, i // depth] * np.uint64(31) + least + np.uint64(i))
            keys = []
            place = np.arange(len(words.codes)) - np.repeat(words.offsets[:-1], words.counts)
            hashes = word_hashes(words) if len(words.codes) else np.empty(0, np.uint64)
            for salt in (1, 1 << 40):  # equal word sequences have equal keys of 128 bits
                ordered = mix(hashes + mix(place + salt))
                keys.append(pa.array((np.add.reduceat(ordered, words.offsets[real]) if len(real) else ordered[:0]).view(np.int64)))
            yield pa.RecordBatch.from_arrays([
                piece.column("doc_id").take(pa.array(real)), pa.StructArray.from_arrays(keys, ["a", "b"]),
                pa.array(np.diff(offsets)[real], pa.int64()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(real) + 1) * trees, pa.int32()),
                                         pa.array(prefixes.view(np.int64).ravel()))],
                names=["doc_id", "text_key", "n_shingles", "prefixes"])

    return sign


def _shingle_rows(n: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found, offsets = shingles(split_words(piece.column("text"), ALPHANUMERIC), n)
            sets = [found[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [piece.column(c) for c in ("id", "root", "blocks")] + [pa.array(sets, pa.binary())],
                names=["id", "root", "blocks", "shingles"])

    return rows


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of ``sets``."""
    text = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, text = values[order], text[order]
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    # N-grams that lie in the same texts count as one with a weight.
    members = np.add.reduceat(mix(text + 1), first)
    _, pick, weight = np.unique(members, return_index=True, return_counts=True)
    size = np.diff(np.concatenate([first, [len(values)]]))
    shared = size[pick] > 1
    pick, weight = pick[shared], weight[shared]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, len(pick), 2048):
        some, w = pick[at:at + 2048], weight[at:at + 2048]
        matrix = np.zeros((len(sets), len(some)), np.float32)
        column = np.repeat(np.arange(len(some)), size[some])
        within = np.arange(len(column)) - np.repeat(np.cumsum(size[some]) - size[some], size[some])
        matrix[text[first[some][column] + within], column] = 1
        total += (matrix * w) @ matrix.T
    return total


def _verify(similarity: float):
    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        size = np.array([len(s) for s in sets], np.float64)
        both = _overlaps(sets)
        alike = both >= similarity * (size[:, None] + size - both) - 1e-6
        np.fill_diagonal(alike, False)
        block = rows["block"].to_numpy()
        if rows["i"].iloc[0] != rows["j"].iloc[0]:  # pairs inside a block are compared in its own task
            counted = alike & (block[:, None] != block)
        else:
            counted = alike
        # Join each text to the first one it reaches, so that few links hold a group together.
        root = np.arange(len(sets))
        while True:
            least = np.minimum(root, np.where(counted, root, len(sets)).min(axis=1, initial=len(sets)))
            least = least[least]
            if np.array_equal(least, root):
                break
            root = least
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"id": ids, "other": ids[root], "links": counted.sum(axis=1)})

    return verify


def near_duplicate_classes(docs: DataFrame, n: int = N_WORDS, similarity: float = SIMILARITY,
                           recall: float = RECALL) -> DataFrame:
    """``doc_id``, ``class_id``, ``n_links`` and ``n_copies`` for each row of ``docs``.

    Two texts are linked if the Jaccard similarity of their sets of ``n`` words
    is at least ``similarity``. A class holds all documents that links or equal
    words connect; its id is the smallest ``doc_id`` in it. ``n_links`` counts
    the different texts a document is linked to, ``n_copies`` the documents
    with the same words, itself included.

    Words are lower-case runs of letters, digits and non-ASCII characters. A
    text without words is alone in its class, and a row without ``doc_id`` has
    no class. Repeated rows each appear; an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = saved(texts.where("doc_id IS NOT NULL").mapInArrow(
        _sign(n, TREES, matching_depth(similarity, recall)), _SIGNED), "signatures")
    # One text stands for all with the same words.
    same = saved(signed.groupBy("text_key").agg(F.min(F.struct("doc_id", "n_shingles", "prefixes")).alias("text"),
                                                F.count("*").alias("n_copies")), "distinct")
    distinct = same.select("text.*")
    tries = saved(distinct.select(F.col("doc_id").alias("id"), F.posexplode("prefixes").alias("tree", "prefix")), "tries")
    heads = tries.groupBy("tree", "prefix").agg(F.min("id").alias("head"), F.count("*").alias("n")).where("n > 1")
    near = tries.join(heads, ["tree", "prefix"]).where("id != head").select(F.col("id").alias("a"), F.col("head").alias("b"))
    found = components(near)
    clusters = found.unionByName(found.select(F.col("root").alias("id"), "root").distinct())

    # Large clusters are compared block by block, each pair of blocks in its own task.
    members = saved(clusters.join(distinct, clusters["id"] == distinct["doc_id"]).select("id", "root", "n_shingles"), "members")
    sizes = members.groupBy("root").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    planned = members.join(sizes, "root").select("id", "root", "blocks")
    sets = texts.join(planned.hint("merge"), texts["doc_id"] == planned["id"]).select("id", "root", "blocks", "text").mapInArrow(
        _shingle_rows(n), "id long, root long, blocks int, shingles binary").dropDuplicates(["id"])
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (sets.withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("id", "root", "shingles", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))
    verified = saved(dealt.groupBy("root", "i", "j").applyInPandas(_verify(similarity), "id long, other long, links long"), "verified")
    classes = components(verified.select(F.col("id").alias("a"), F.col("other").alias("b")))
    links = verified.groupBy("id").agg(F.sum("links").alias("n_links"))

    judged = (same.join(classes, same["text.doc_id"] == classes["id"], "left").drop("id")
              .join(links, same["text.doc_id"] == links["id"], "left")
              .select("text_key", F.coalesce("root", "text.doc_id").alias("class_id"),
                      F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies"))
    worded = signed.join(judged, "text_key").select("doc_id", "class_id", "n_links", "n_copies")
    return _with_wordless(texts, worded)


def _with_wordless(texts: DataFrame, worded: DataFrame) -> DataFrame:
    """Add the rows that have no words or no id."""
    lettered = F.coalesce(F.col("text").rlike(r"[0-9A-Za-z]|[^\x00-\x7F]"), F.lit(False))
    rest = texts.where(F.col("doc_id").isNull() | ~lettered)
    return worded.unionByName(rest.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"),
                                          F.lit(1).cast("long").alias("n_copies")))


def first_of_each_class(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` names their class, and those without
    an id, with all their columns."""
    classes = near_duplicate_classes(docs, **options)
    # Only the documents to drop are listed.
    later = classes.where("doc_id != class_id").select(F.col("doc_id").alias("_later")).distinct()
    return docs.join(later.hint("merge"), docs["doc_id"].cast("long") == later["_later"], "left_anti")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))

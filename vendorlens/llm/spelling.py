"""Group the spelling variants of words: each rare word with a common one that
differs by a single inserted, deleted or replaced code point.

Two words whose longer one has ``L`` code points are one edit apart exactly when
their common prefix and common suffix together reach ``L - 1``. One of the two
then has at least ``L // 2`` code points. So words are dealt by that first part
and, again, by that last part; words dealt together form dense tiles, which hold
them as padded matrices of code points and compare all of them column by column.
A large group of words is cut into blocks, and each pair of blocks is a tile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendorlens.llm.storage import saved
from vendorlens.operators.joins import join_small

LETTERS = "A-Za-zÀ-ÿ"
# Words of a tile's side, and the most code points that a side may hold.
TILE_WORDS = 512
TILE_CHARS = 1 << 21
# Tiles are small rows but long work, so tasks are cut by their number, not by their bytes.
TILES_PER_TASK = 64

_NEAR = "word string, n_near long, near_n long, near string"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def letter_runs(docs: DataFrame, min_length: int = 7) -> DataFrame:
    """``doc_id`` and ``word`` for every whole run of at least ``min_length``
    letters in ``text``, with A-Z in lower case. A null text has none."""
    runs = F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).select("doc_id", lower_ascii(F.col("word")).alias("word"))


def common_starts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each row of ``a`` with each row of ``b``."""
    shape, width = (len(a), len(b)), a.shape[1]
    same, equal = np.ones(shape, bool), np.empty(shape, bool)
    length = np.zeros(shape, np.uint8 if width < 128 else np.int64)  # two lengths must not overflow
    for x, y in zip(np.ascontiguousarray(a.T), np.ascontiguousarray(b.T)):
        np.equal(x[:, None], y[None, :], out=equal)
        np.logical_and(same, equal, out=same)
        np.add(length, same.view(np.uint8), out=length)
    return length


def code_points(words: list[str], width: int) -> np.ndarray:
    """A row of code points for each word, with zeros at its end."""
    points = np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)
    return points.astype(np.min_scalar_type(int(points.max(initial=0))))


def one_edit_apart(a: list[str], b: list[str], longer: int, by_end: bool) -> np.ndarray:
    """Which words of ``a`` and ``b`` are one edit apart, the longer one having
    ``longer`` code points.

    With ``by_end`` only those whose common prefix is too short for the words to
    be dealt together by it, otherwise only the others, so that a pair that is
    dealt together twice counts once.
    """
    both = a + b
    starts = code_points(both, longer)
    ends = code_points([w[::-1] for w in both], longer)
    sizes = np.fromiter(map(len, both), np.int64, len(both))
    prefix = common_starts(starts[:len(a)], starts[len(a):])
    suffix = common_starts(ends[:len(a)], ends[len(a):])
    near = prefix + suffix >= longer - 1
    near &= (prefix < longer // 2) == by_end
    near &= np.maximum(sizes[:len(a), None], sizes[None, len(a):]) == longer
    return near & (prefix < longer)  # a word isn't near itself


def _compare_tile(longer: int, by_end: bool, first: pd.DataFrame, second: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Words of two blocks with a near word in the other: how many, and the best, which stands first."""
    near = one_edit_apart(first["word"].tolist(), second["word"].tolist(), longer, by_end)
    for own, other, matches in [(first, second, near)] + [(second, first, near.T)] * (first is not second):
        counts = matches.sum(axis=1)
        has = np.flatnonzero(counts)
        best = matches[has].argmax(axis=1)
        yield pd.DataFrame({"word": own["word"].to_numpy()[has], "n_near": counts[has],
                            "near_n": other["n"].to_numpy()[best], "near": other["word"].to_numpy()[best]})


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Near words within each tile of a task, which holds about ``TILES_PER_TASK`` small ones."""
    rows = pd.concat(batches) if (batches := list(batches)) else pd.DataFrame()
    if len(rows):
        rows = rows.sort_values(["n", "word"], ascending=[False, True])
        found = []
        for (longer, by_end, _, i, j), tile in rows.groupby(["longer", "by_end", "tile", "first", "second"], sort=False):
            first = tile if i == j else tile[tile["block"] == i]
            found.extend(_compare_tile(longer, by_end, first, first if i == j else tile[tile["block"] == j]))
        yield pd.concat(found)


def near_words(counts: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """``word``, ``n_near``, ``near_n`` and ``near`` for each word of ``counts``
    (distinct ``word`` with its count ``n``) that has a near word: how many there
    are, and the most frequent one, the first in code-point order among equals."""
    dealt = (counts.select("word", "n", F.char_length("word").alias("size"))
             .select("word", "n", F.explode(F.array("size", F.col("size") + 1)).alias("longer"))
             .select("word", "n", "longer", F.explode(F.array(F.lit(False), F.lit(True))).alias("by_end")))
    half = F.floor(F.col("longer") / 2).cast("int")
    part = F.when(F.col("by_end"), F.expr("right(word, longer div 2)")).otherwise(F.substring(F.col("word"), F.lit(1), half))
    side = F.greatest(F.lit(4), F.least(F.lit(tile_words), F.lit(TILE_CHARS) / F.col("longer"))).cast("int")
    totals = (counts.groupBy(F.char_length("word").alias("size")).agg(F.count("*").alias("words"))
              .select(F.explode(F.array("size", F.col("size") + 1)).alias("longer"), "words")
              .groupBy("longer").agg(F.sum("words").alias("words")))
    tiles = F.ceil(F.col("words") / side)
    placed = (join_small(dealt, totals, "longer")  # most words share a few lengths, so they shouldn't be dealt by it
              .select("word", "n", "longer", "by_end", F.pmod(F.xxhash64(part), tiles).alias("tile")))
    place = ["longer", "by_end", "tile"]
    blocks = placed.groupBy(*place).agg(F.count("*").alias("words")).select(*place, F.ceil(F.col("words") / (side * 2)).alias("blocks"))
    cut = (placed.join(blocks, place)
           .withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")))
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
           .select("word", "n", *place, "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")))
    keys = [*place, "first", "second"]
    tasks = max(counts.sparkSession.sparkContext.defaultParallelism, 4 * counts.count() // (tile_words * TILES_PER_TASK))
    found = cut.repartition(tasks, *keys).mapInPandas(_compare, _NEAR)
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", (-F.col("best.n")).alias("near_n"), F.col("best.word").alias("near")))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for each row of
    ``forms`` (``word``, ``form``). Each round doubles the distance covered."""
    state = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        on = state.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = saved(state.join(on, "root", "left"), "roots")
        state = step.select("word", F.coalesce("next", "root").alias("root"))
        if step.where("next IS NOT NULL").isEmpty():
            return state


def spelling_forms(words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """The usual form of each word in ``words``, which has a row for each use.

    Words of at least ``min_length`` code points and ``min_count`` uses take part.
    A word's form is its most frequent near word, if that is at least ``ratio``
    times as frequent, and its root is the last form reached from it. Returns
    ``word``, ``form`` (null if none), ``root`` (then the word itself), its uses
    ``n``, the number of near words ``n_near``, and ``form_n``, the form's uses.

    Equally frequent near words: the first in code-point order. Null words don't
    count, an empty table gives an empty result, and words of any length are
    compared whole. Other columns of ``words`` are ignored.
    """
    counts = saved(words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
                   .where(F.col("n") >= min_count), "word_counts")
    near = near_words(counts)
    usual = F.col("near_n") >= ratio * F.col("n")
    found = saved(counts.join(near, "word", "left")
                  .select("word", F.when(usual, F.col("near")).alias("form"), "n",
                          F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("near_n")).alias("form_n")),
                  "word_forms")
    roots = last_forms(found.where("form IS NOT NULL"))
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))

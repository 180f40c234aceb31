"""Reject documents whose text statistics do not fit their language and source.

Plain limits on single statistics miss texts that are odd only in combination,
and a mean and covariance taken over all texts are themselves bent by the bad
ones. So each language and source gets a minimum covariance determinant
estimate: the mean and covariance of the half of its texts that lie closest
together. A text is rejected when its squared Mahalanobis distance from that
centre is too large.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendorlens.llm.storage import saved
from vendorlens.llm.words import Words, mix, pieces, split_words, window_starts
from vendorlens.operators.joins import join_small

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"
MIN_WORDS = 10
# Percent of the words that may lie in repeated passages.
MAX_REPEATED = 20
REPEAT_WINDOW = 5

_STATISTICS = ("doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long,"
               " n_dup_lines long, n_repeat_words long")


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of set flags in each text."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _is_one_of(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


def repeated_words(words: Words, n: int = REPEAT_WINDOW) -> np.ndarray:
    """Words of each text that lie in a window of ``n`` words found twice or more in it."""
    starts = window_starts(words.offsets, n)
    text = words.text_of
    key = mix(text[starts] + 1)
    for i in range(n):
        key = key * np.uint64(0x9E3779B97F4A7C15) + mix(words.codes[starts + i] + 1)
    order = np.argsort(key, kind="stable")
    first, second = starts[order[:-1]], starts[order[1:]]
    same = (key[order[1:]] == key[order[:-1]]) & (text[first] == text[second])
    for i in range(n):  # equal keys are checked word by word
        same &= words.codes[first + i] == words.codes[second + i]
    edge = np.zeros(len(words.codes) + 1, np.int64)
    repeated = np.unique(np.concatenate([first[same], second[same]]))
    edge[repeated] += 1
    edge[repeated + n] -= 1
    return _per_text(np.cumsum(edge[:-1]) > 0, words.offsets)


def duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    lines = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), "\n")
    offsets = lines.offsets.to_numpy().astype(np.int64)
    encoded = lines.flatten().dictionary_encode()
    worded = pc.not_equal(pc.ascii_trim_whitespace(encoded.dictionary), "").to_numpy(zero_copy_only=False)
    codes = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    real = worded[codes] if len(codes) else np.empty(0, bool)
    key = text[real] * max(1, len(encoded.dictionary)) + codes[real]
    distinct = np.unique(key) // max(1, len(encoded.dictionary))
    return np.bincount(text[real], minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbol, white = _is_one_of(SYMBOLS), _is_one_of(WHITE_SPACE)
    for piece in pieces(batches):
        texts = pa.concat_arrays([pc.fill_null(piece.column("text").cast(pa.large_string()), "")])
        words = split_words(texts)
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)
        chars = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_arrays([
            piece.column("doc_id"), piece.column("lang"), piece.column("source"),
            pa.array(words.counts, pa.int64()), pa.array(chars - _per_text(white[data], offsets), pa.int64()),
            pa.array(_per_text(symbol[data], offsets), pa.int64()), pa.array(duplicate_lines(texts), pa.int64()),
            pa.array(repeated_words(words), pa.int64())],
            names=["doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])


def text_statistics(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of every whole text. Words lie between
    ASCII white space; a null text has none."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"),
                       F.col("source").cast("string").alias("source"), F.col("text").cast("string").alias("text")
                       ).mapInArrow(_measure, _STATISTICS)


# The statistics as the estimates see them; each varies by about 1 or more
# between sound texts of any length.
FEATURES = ("length_shift", "symbols", "dup_lines", "repeats")
# Words beyond which a longer text says no more about its average word.
STEADY_WORDS = 1000
# Width and reach of the grid on which rows are counted before the estimate.
CELL, REACH = 0.25, 40.0
# Share of a group's rows that its estimate rests on.
CORE = 0.5
# Rows a group needs for estimates of its own.
MIN_ROWS = 100
# Chance that a sound text of normally spread statistics is rejected.
REJECT = 1e-9


def _transformed(statistics: DataFrame) -> DataFrame:
    """Add the features: the shift of the average word length from
    ``usual_length`` in units of its sampling error, and twice the roots of the
    counts, which steadies their spread."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    steady = n * STEADY_WORDS / (n + STEADY_WORDS)
    counts = {"symbols": F.col("n_symbols"), "dup_lines": F.col("n_dup_lines"),
              "repeats": F.col("n_repeat_words") / (2 * REPEAT_WINDOW)}
    return statistics.withColumns({
        "length_shift": (F.col("word_chars") / n - F.col("usual_length")) * F.sqrt(steady),
        **{name: 2 * F.sqrt(count / n * steady) for name, count in counts.items()}})


def chi_square_tail(x: float) -> float:
    """Chance that a chi-square variable of four degrees of freedom exceeds ``x``."""
    return float(np.exp(-x / 2) * (1 + x / 2))


def chi_square_cut(tail: float) -> float:
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_tail(middle) > tail else (low, middle)
    return high


def _consistency(core: float) -> float:
    """Factor by which the covariance of the closest ``core`` of normal rows falls short."""
    cut = chi_square_cut(1 - core)
    return core / (1 - float(np.exp(-cut / 2) * (1 + cut / 2 + cut * cut / 8)))


def _moments(x: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = np.average(x, axis=0, weights=weight)
    centred = x - mean
    return mean, (centred * weight[:, None]).T @ centred / weight.sum()


def _distances(x: np.ndarray, mean: np.ndarray, covariance: np.ndarray) -> np.ndarray:
    centred = x - mean
    return np.einsum("ij,ij->i", centred @ np.linalg.inv(covariance), centred)


def minimum_covariance(x: np.ndarray, count: np.ndarray, core: float = CORE) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance of the ``core`` share of rows whose covariance has the
    least determinant. ``count`` tells how many rows each row of ``x`` stands for.

    The search starts from three robust guesses and, in each, takes the rows
    closest to the last estimate until they no longer change. No variance falls
    below 1, the sampling error of the features, so constant ones do no harm.
    """
    middle = np.array([_weighted_median(column, count) for column in x.T])
    spread = np.array([_weighted_median(np.abs(column - m), count) for column, m in zip(x.T, middle)])
    z = (x - middle) / np.maximum(1.4826 * spread, 1)
    size = np.linalg.norm(z, axis=1, keepdims=True)
    guesses = [np.eye(x.shape[1]), _moments(np.tanh(z), count)[1], _moments(z / np.maximum(size, 1e-9), count)[1]]
    best = None
    for guess in guesses:
        distance = _distances(z, np.zeros(x.shape[1]), guess + 0.01 * np.eye(len(guess)))
        taken = None
        for _ in range(100):
            order = np.argsort(distance, kind="stable")
            before = np.cumsum(count[order]) - count[order]
            inside = np.zeros(len(x))
            inside[order] = np.clip(core * count.sum() - before, 0, count[order])
            if taken is not None and np.array_equal(inside, taken):
                break
            taken = inside
            mean, covariance = _moments(x, inside)
            covariance = covariance * _consistency(core)
            covariance += np.diag(np.maximum(0, 1 - np.diag(covariance)))
            distance = _distances(x, mean, covariance)
        determinant = np.linalg.slogdet(covariance)[1]
        if best is None or determinant < best[0] - 1e-9:
            best = determinant, mean, covariance
    return best[1], best[2]


def _weighted_median(values: np.ndarray, count: np.ndarray) -> float:
    order = np.argsort(values, kind="stable")
    return float(values[order][np.searchsorted(np.cumsum(count[order]), count.sum() / 2)])


def _estimate(cells: pd.DataFrame) -> pd.DataFrame:
    x, count = cells[list(FEATURES)].to_numpy(float), cells["n"].to_numpy(float)
    mean, covariance = minimum_covariance(x, count)
    return pd.DataFrame({"group": [cells["group"].iloc[0]], "centre": [mean.tolist()],
                         "precision": [np.linalg.inv(covariance).ravel().tolist()]})


def _groups(statistics: DataFrame, min_rows: int) -> DataFrame:
    """The group that judges each language and source: itself, or if it has
    fewer than ``min_rows`` rows the small sources of its language together, or
    all such rest."""
    sizes = statistics.groupBy("lang", "source").agg(F.count("*").alias("n"))
    small = F.when(F.col("n") < min_rows, F.col("n"))
    pooled = sizes.withColumn("pool", F.sum(small).over(Window.partitionBy("lang")))
    return pooled.select("lang", "source", F.when(F.col("n") >= min_rows, F.to_json(F.array("lang", "source")))
                         .when(F.col("pool") >= min_rows, F.to_json(F.array("lang"))).otherwise("[]").alias("group"))


def judge_texts(docs: DataFrame, min_rows: int = MIN_ROWS, reject: float = REJECT) -> DataFrame:
    """Statistics of each row of ``docs`` (``doc_id``, ``text``, ``lang``,
    ``source``), with ``base_failed``, ``distance`` and ``kept``.

    A text fails outright with fewer than 10 words or with more than a fifth of
    its words in repeated passages. Others are kept while their squared
    distance stays below the chi-square quantile of ``reject``.

    A null text has no words and fails. A null language or source counts as an
    empty one. Rows that repeat are each judged and all count in the estimates,
    which take every row. An empty table gives no rows.
    """
    statistics = saved(text_statistics(docs), "statistics")
    keyed = statistics.fillna("", ["lang", "source"])
    grouped = join_small(keyed, saved(_groups(keyed, min_rows), "groups"), ["lang", "source"])
    length = F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1))
    usual = grouped.groupBy("group").agg(F.percentile_approx(length, 0.5, 10_000).alias("usual_length"))
    features = _transformed(join_small(grouped, saved(usual, "usual"), ["group"]))
    # The estimates see counts of rows in a bounded grid, not the rows.
    cell = [(F.round(F.least(F.greatest(F.col(f), F.lit(-REACH)), F.lit(REACH)) / CELL) * CELL).alias(f)
            for f in FEATURES]
    cells = features.select("group", *cell).groupBy("group", *FEATURES).agg(F.count("*").alias("n"))
    estimates = cells.groupBy("group").applyInPandas(
        _estimate, "group string, centre array<double>, precision array<double>")
    judged = join_small(features, saved(estimates, "estimates"), ["group"])
    offset = [F.col(f) - F.get("centre", F.lit(i)) for i, f in enumerate(FEATURES)]
    terms = [F.get("precision", F.lit(i * len(offset) + j)) * a * b
             for i, a in enumerate(offset) for j, b in enumerate(offset)]
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return (judged.withColumn("distance", reduce(lambda a, b: a + b, terms)).withColumn("base_failed", failed)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.col("distance") < chi_square_cut(reject))).alias("kept"), "distance"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every document."""
    return judge_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))

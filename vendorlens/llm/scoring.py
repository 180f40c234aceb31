"""Score texts by language models learned from the corpus itself.

Each text gets its log probability under a causal self-attention model over
subword ids, and a base score from plain word counts to compare it with. Counts
of words, ids and pairs of ids cover all texts to learn from, and the attention
learns from each of them: it starts on a few texts, then every task goes on with
its own, and the mean of their weights is kept. Words of a text are looked up in two ways: the most
frequent ones where the text is read, all others by a join with their counts, so
that no table of words has to fit into a task.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorlens.llm.attention import Counts, LanguageModel, train
from vendorlens.llm.storage import saved
from vendorlens.llm.tokens import encoder, read_tokenizer
from vendorlens.llm.words import PIECE_BYTES, pieces, split_words

# The id after each text.
END = 0
# Words whose counts all tasks hold, and ids whose pairs are counted.
FREQUENT_WORDS, FREQUENT_IDS = 1 << 17, 2048
# Texts and ids that the attention starts on, at most, before it learns from all.
START_TEXTS, START_IDS = 2000, 1_000_000
# Tasks that add up the weights which all others arrive at.
MERGE_TASKS = 16

_ENCODED = ("row long, doc_id long, learn boolean, n_tokens long, n_known long, logs double, "
            "rare array<struct<word: string, times: int>>, ids binary")


def _lower_case_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


LOWER_CASE = _lower_case_table()


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and ``n``, its uses in all of ``texts``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = split_words(piece.column("text"), LOWER_CASE)
            n = np.bincount(words.codes, minlength=len(words.distinct))
            yield pa.RecordBatch.from_arrays([words.distinct.cast(pa.string()), pa.array(n, pa.int64())], names=["word", "n"]).filter(pa.array(n > 0))

    return texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def id_type(n_ids: int) -> np.dtype:
    """The narrowest type that holds all ids of a vocabulary."""
    return np.min_scalar_type(n_ids - 1)


def encode_texts(texts: DataFrame, frequent: pa.Table, tokenizer: str, kind: np.dtype) -> DataFrame:
    """Each text's ids, what its frequent words add to the base score, and its other words."""
    known, logs = frequent.column("word").combine_chunks(), np.log10(frequent.column("n").to_numpy() + 1.0)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_words = encoder(tokenizer).words
        for piece in pieces(batches):
            words = split_words(piece.column("text"), LOWER_CASE)
            n_texts, n_words = len(piece), len(words.distinct)
            at = pc.fill_null(pc.index_in(words.distinct.cast(known.type), value_set=known), -1).to_numpy(zero_copy_only=False)
            held = at[words.codes] >= 0
            text = words.text_of
            times_logs = np.bincount(text[held], logs[at[words.codes[held]]], minlength=n_texts)
            pair, times = np.unique(text[~held] * n_words + words.codes[~held], return_counts=True)
            ends = np.searchsorted(pair, np.arange(n_texts + 1) * n_words).astype(np.int32)
            spelt = words.distinct.take(pa.array(pair % max(n_words, 1))).cast(pa.string())
            rare = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([spelt, pa.array(times, pa.int32())], names=["word", "times"]))
            ids, offsets = encode_words(words, END)
            data = pa.Array.from_buffers(pa.binary(), n_texts, [None, pa.py_buffer((offsets * kind.itemsize).astype(np.int32)), pa.py_buffer(ids.astype(kind))])
            yield pa.RecordBatch.from_arrays(
                [piece.column("row"), piece.column("doc_id"), piece.column("learn"), pa.array(words.counts + 1, pa.int64()),
                 pa.array(np.bincount(text[held], minlength=n_texts), pa.int64()), pa.array(times_logs, pa.float64()), rare, data],
                names=["row", "doc_id", "learn", "n_tokens", "n_known", "logs", "rare", "ids"])

    return texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "learn", "text").mapInArrow(encode, _ENCODED)


def joined_ids(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a binary column in one array, and where each row's begin."""
    column = pa.concat_arrays([column])
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1] // kind.itemsize
    return np.frombuffer(data, kind)[offsets[0]:offsets[-1]], (offsets - offsets[0]).astype(np.int64)


def table_sums(encoded: DataFrame, kind: np.dtype, size: int, add: Callable[[np.ndarray, np.ndarray, np.ndarray], None]) -> np.ndarray:
    """What ``add`` puts into a table for all texts, given ids and where each text's begin.

    Each task adds up its texts in a table of fixed size; so is what the driver gets.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size, np.int64)
        for batch in batches:
            add(found, *joined_ids(batch.column("ids"), kind))
        keys = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(found[keys], pa.int64())], names=["key", "n"])

    sums = encoded.select("ids").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size)
    total[sums.column("key").to_numpy()] = sums.column("n").to_numpy()
    return total


def id_counts(encoded: DataFrame, n_ids: int) -> Counts:
    """Counts of all ids, and of pairs of neighbours among the ``FREQUENT_IDS`` most frequent ones."""
    kind = id_type(n_ids)

    def add_ids(found: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> None:
        found += np.bincount(ids, minlength=n_ids)

    total = table_sums(encoded, kind, n_ids, add_ids)
    frequent = np.sort(np.argsort(-total, kind="stable")[:min(FREQUENT_IDS, np.count_nonzero(total))])
    width, place = len(frequent), Counts(total, frequent, np.empty(0)).place

    def add_pairs(found: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> None:
        at = place[ids]
        pair = (at[:-1] < width) & (at[1:] < width)
        pair[offsets[1:-1] - 1] = False  # not from one text to the next
        keys, n = np.unique(at[:-1][pair] * width + at[1:][pair], return_counts=True)
        found[keys] += n

    return Counts(total, frequent, table_sums(encoded, kind, width * width, add_pairs).reshape(width, width))


def learn_from_all(encoded: DataFrame, model: LanguageModel, kind: np.dtype) -> None:
    """Let ``model`` learn from every text once.

    All tasks start with its weights and go on with their own texts. Their weights
    are averaged, each task's by the number of windows it learned from.
    """
    schema = "windows long, weights binary"

    def row(windows: int, weights: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([windows], pa.int64()), pa.array([weights.astype(np.float32).tobytes()], pa.binary())],
                                          names=["windows", "weights"])

    def mean(rows: Iterable[pa.RecordBatch]) -> tuple[int, np.ndarray]:
        windows, total = 0, np.zeros(sum(w.size for w in vars(model.attention).values()))
        for batch in rows:
            for n, weights in zip(batch.column("windows").to_pylist(), batch.column("weights")):
                windows += n
                total += n * np.frombuffer(weights.as_buffer(), np.float32).astype(np.float64)
        return windows, total / max(windows, 1)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, windows = copy.deepcopy(model), 0  # a worker may run several tasks
        for piece in pieces(batches, "ids", PIECE_BYTES):
            windows += own.learn(*joined_ids(piece.column("ids"), kind))
        yield row(windows, np.concatenate([w.ravel() for w in vars(own.attention).values()]))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield row(*mean(batches))

    learned = encoded.select("ids").mapInArrow(learn, schema).repartition(MERGE_TASKS).mapInArrow(merge, schema)
    windows, weights = mean(learned.toArrow().to_batches())
    if windows:
        for weight in vars(model.attention).values():
            weight[...] = weights[:weight.size].reshape(weight.shape)
            weights = weights[weight.size:]


def fit_model(encoded: DataFrame, n_ids: int, n_learn: int) -> LanguageModel:
    """A model of the ``n_learn`` texts to learn from. A hash of the row draws those it starts on."""
    learn, kind = encoded.where("learn"), id_type(n_ids)
    # About twice as many are drawn first, so that no task sorts more than that.
    drawn = F.pmod(F.xxhash64("row"), F.lit(1_000_003)) < 2_000_006 * START_TEXTS / max(n_learn, 1)
    start = learn.select("row", "ids").where(drawn).orderBy(F.xxhash64("row")).limit(START_TEXTS).toArrow().column("ids").combine_chunks()
    ids, offsets = joined_ids(start, kind) if len(start) else (np.empty(0, kind), np.zeros(1, np.int64))
    texts = max(1, np.searchsorted(offsets, START_IDS, side="right") - 1)
    model = train(id_counts(learn, n_ids), ids, offsets[:texts + 1])
    learn_from_all(learn, model, kind)
    return model


def model_scores(encoded: DataFrame, model: LanguageModel, n_ids: int) -> DataFrame:
    """``row`` and ``score``, the log10 probability of its ids."""
    kind = id_type(n_ids)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "ids", PIECE_BYTES):
            found = model.scores(*joined_ids(piece.column("ids"), kind))
            yield pa.RecordBatch.from_arrays([piece.column("row"), pa.array(found, pa.float64())], names=["row", "score"])

    return encoded.select("row", "ids").mapInArrow(score, "row long, score double")


def score_texts(docs: DataFrame, learn_from: Column, tokenizer: str | None = None) -> DataFrame:
    """Scores of every text in ``docs``, by models of those where ``learn_from`` holds.

    Returns ``doc_id``, ``learned_from``, ``n_tokens`` (words between white space,
    with A-Z in lower case, and one end), ``n_known`` (those that the texts to learn
    from have), ``train_tokens`` (all tokens learned from), ``base_score`` (log10
    probability by counts of tokens, one added to each) and ``score`` (log10
    probability by the attention model).

    A null text counts as an empty one, which is the end alone. Texts of any length
    are scored whole, each of repeated rows gets its row, and an empty table gives
    none. With nothing to learn from, all ids are equally likely. Other columns of
    ``docs`` are ignored.
    """
    tokenizer = read_tokenizer(tokenizer)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(learn_from, F.lit(False)).alias("learn"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    learned = texts.where("learn")
    counts = saved(word_counts(learned), "word_counts")
    n_ends = learned.count()
    n_words, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    n_train, n_distinct = total + n_ends, n_words + (n_ends > 0)
    share = max(0.0, 1 - FREQUENT_WORDS / max(n_words, 1))
    least = counts.agg(F.percentile_approx("n", F.lit(share))).first()[0] if share else 0
    frequent = counts.where(F.col("n") > least).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()

    n_ids = encoder(tokenizer).tokenizer.get_vocab_size()
    encoded = saved(encode_texts(texts, frequent, tokenizer, id_type(n_ids)), "encoded_texts")
    scores = model_scores(encoded, fit_model(encoded, n_ids, n_ends), n_ids)
    rare = (encoded.select("row", F.explode("rare").alias("rare")).select("row", "rare.*").join(counts, "word")
            .groupBy("row").agg(F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_logs")))
    ends = float(np.log10(n_ends + 1))
    all_logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) + ends
    return (encoded.drop("rare", "ids").join(scores, "row").join(rare, "row", "left")
            .select("doc_id", F.col("learn").alias("learned_from"), "n_tokens",
                    (F.col("n_known") + F.coalesce("more_known", F.lit(0)) + int(n_ends > 0)).alias("n_known"),
                    F.lit(n_train).cast("long").alias("train_tokens"),
                    (all_logs - F.col("n_tokens") * float(np.log10(n_train + n_distinct + 1))).alias("base_score"), "score"))


def held_out() -> Column:
    """One document in seven, on which the models are judged, not trained."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document, by models of six in seven."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scored = score_texts(docs, ~held_out())
    return scored.select("doc_id", (~F.col("learned_from")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

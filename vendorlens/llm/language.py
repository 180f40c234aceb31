"""Name the language of texts, word by word where they switch languages.

A linear-chain conditional random field labels every word. Its emissions add
up learned weights of the word itself and of its letter n-grams, those at
either end being its affixes; its transitions say how often neighbouring words
change language. Forward-backward sums give each word's chance of each
language, and a text's language is the one with the largest share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorlens.llm.words import ALPHANUMERIC, Words, mix, pieces, split_words

UNKNOWN = "und"
# Labelled documents to learn from, at most about so many for each language.
SAMPLE_DOCS = 80
# Hashed features; a weight for each and language.
N_FEATURES = 1 << 16
NGRAMS = (3, 4)
ROUNDS = 30
# Words of a stretch in one language when training chains are put together.
STRETCH = (10, 80)
# A chain is worked off in blocks of so many words at once.
BLOCK = 128

_LABELS = "doc_id long, lang_pred string, score double, other_share double"


@dataclass
class Features:
    """Feature numbers of distinct words: those of word ``i`` lie between its offsets."""

    ids: np.ndarray
    offsets: np.ndarray

    def emissions(self, weights: np.ndarray) -> np.ndarray:
        total = np.zeros((len(self.ids) + 1, weights.shape[1]))
        np.cumsum(weights[self.ids], axis=0, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def features(distinct: pa.Array) -> Features:
    """Affixes, n-grams and the word itself, for every word with a letter."""
    lettered = pc.match_substring_regex(distinct, r"\p{L}").to_numpy(zero_copy_only=False).astype(bool)
    words = pa.concat_arrays([distinct.cast(pa.large_string())])
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
    size = np.diff(offsets)
    word = np.repeat(np.arange(len(words)), size)
    # The bytes of all words, with a zero before each and at the end.
    padded = np.zeros(offsets[-1] - offsets[0] + len(words) + max(NGRAMS), np.uint64)
    padded[np.arange(len(word)) + word + 1] = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    owner = np.repeat(np.arange(len(words)), size + 1)
    ends = np.cumsum(size + 1)
    found = []
    for n in NGRAMS:
        key = np.full(len(owner), n, np.uint64)
        for i in range(n):
            key = key * np.uint64(257) + padded[i:i + len(owner)]
        # An n-gram may take in the zeros at both ends of its word, not the next word.
        inside = (np.arange(len(owner)) + n - 1 <= ends[owner]) & lettered[owner]
        found.append((owner[inside], mix(key[inside])))
    whole = np.zeros(len(words), np.uint64)
    if len(owner):
        powers = mix(padded[:len(owner)] + np.uint64(1000) * (np.arange(len(owner)) - (ends - size - 1)[owner]).astype(np.uint64))
        whole = np.add.reduceat(powers, ends - size - 1)
    found.append((np.flatnonzero(lettered), mix(whole[lettered])))
    owner = np.concatenate([o for o, _ in found])
    ids = (np.concatenate([k for _, k in found]) % np.uint64(N_FEATURES)).astype(np.int64)
    order = np.argsort(owner, kind="stable")
    return Features(ids[order], np.searchsorted(owner[order], np.arange(len(words) + 1)))


def forward_backward(potential: np.ndarray, change: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chances of each label at each word, and expected label pairs of neighbours.

    ``potential`` holds each word's factor for each label, ``change`` the factor
    of each pair of labels, and ``offsets`` bounds the chains. All chains are cut
    into blocks that advance together. A block's product of factors carries
    messages across it, so the result is that of whole chains.
    """
    n_labels = change.shape[0]
    sizes = np.diff(offsets)
    per_chain = -(-sizes // BLOCK)
    chain = np.repeat(np.arange(len(sizes)), per_chain)
    nth = np.arange(len(chain)) - np.repeat(np.cumsum(per_chain) - per_chain, per_chain)
    start = offsets[chain] + nth * BLOCK
    length = np.minimum(BLOCK, offsets[chain + 1] - start)
    order = np.argsort(-length, kind="stable")  # longer blocks first, so those still running lead
    start, length, nth = start[order], length[order], nth[order]
    running = [int((length > t).sum()) for t in range(int(length.max(initial=0)) + 1)]
    scaled = lambda x, axes: x / x.max(axis=axes, keepdims=True)

    product = np.tile(np.eye(n_labels), (len(start), 1, 1))
    for t, k in enumerate(running[:-1]):
        product[:k] = scaled(product[:k] @ change * potential[start[:k] + t][:, None, :], (1, 2))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))  # where each chain's blocks, in order, have gone
    into, out = np.ones((len(start), n_labels)), np.ones((len(start), n_labels))
    later = np.flatnonzero(nth[place] > 0)
    by_turn = later[np.argsort(nth[place][later], kind="stable")]
    turns = np.split(by_turn, np.flatnonzero(np.diff(nth[place][by_turn])) + 1) if len(by_turn) else []
    for turn in turns:
        here, before = place[turn], place[turn - 1]
        into[here] = scaled(np.einsum("bi,bij->bj", into[before], product[before]), 1)
    for turn in reversed(turns):
        here, before = place[turn], place[turn - 1]
        out[before] = scaled(np.einsum("bij,bj->bi", product[here], out[here]), 1)

    chance = np.empty_like(potential)
    state = into.copy()
    for t, k in enumerate(running[:-1]):
        state[:k] = scaled(state[:k] @ change * potential[start[:k] + t], 1)
        chance[start[:k] + t] = state[:k]
    pairs = np.zeros_like(change)
    state = out
    for t in reversed(range(len(running) - 1)):
        k, ahead = running[t], running[t + 1]
        if ahead:
            state[:ahead] = scaled((state[:ahead] * potential[start[:ahead] + t + 1]) @ change.T, 1)
        before = chance[start[:k] + t - 1] if t else into[:k]
        joint = before[:, :, None] * change * (potential[start[:k] + t] * state[:k])[:, None, :]
        real = slice(None) if t else nth[:k] > 0  # the first word of a chain follows none
        pairs += (joint[real] / joint[real].sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        both = chance[start[:k] + t] * state[:k]
        chance[start[:k] + t] = both / both.sum(axis=1, keepdims=True)
    return chance, pairs


@dataclass
class LanguageModel:
    labels: list[str]
    weights: np.ndarray
    change: np.ndarray

    def chances(self, words: Words) -> np.ndarray:
        emissions = features(words.distinct).emissions(self.weights)
        potential = np.exp(np.maximum(emissions - emissions.max(axis=1, keepdims=True), -30)) if len(emissions) else emissions
        return forward_backward(potential[words.codes], np.exp(self.change), words.offsets)[0]

    def label(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, its mean chance, and the share of words in other languages."""
        words = split_words(texts, ALPHANUMERIC)
        n = len(texts)
        lettered = pc.match_substring_regex(words.distinct, r"\p{L}").to_numpy(zero_copy_only=False).astype(bool)
        counts = lettered[words.codes] if len(words.codes) else np.empty(0, bool)
        text = words.text_of[counts]
        total = np.bincount(text, minlength=n)
        if not self.labels or not len(text):
            return [UNKNOWN] * n, np.zeros(n), np.zeros(n)
        chances = self.chances(words)[counts]
        sums = np.stack([np.bincount(text, c, minlength=n) for c in chances.T], axis=1)
        best = sums.argmax(axis=1)
        other = np.bincount(text, chances.argmax(axis=1) != best[text], minlength=n)
        names = [self.labels[b] if t else UNKNOWN for b, t in zip(best.tolist(), total.tolist())]
        score = np.clip(sums[np.arange(n), best] / np.maximum(total, 1), 0, 1)
        return names, np.where(total > 0, score, 0), other / np.maximum(total, 1)


def train(texts: list[str], langs: list[str], rounds: int = ROUNDS, seed: int = 23) -> LanguageModel:
    """Fit the field to whole labelled texts.

    Stretches of the texts are strung together across languages, so that the
    model meets switches, whose places are known.
    """
    labels = sorted(set(langs))
    words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    if not len(words.codes):
        return LanguageModel([], np.zeros((N_FEATURES, 0)), np.zeros((0, 0)))
    rng = np.random.default_rng(seed)
    stretches = []
    for first, last, lang in zip(words.offsets, words.offsets[1:], langs):
        while first < last:
            size = int(rng.integers(*STRETCH))
            stretches.append((labels.index(lang), words.codes[first:min(last, first + size)]))
            first += size
    stretches = [stretches[i] for i in rng.permutation(len(stretches))]
    gold = np.concatenate([np.full(len(codes), label) for label, codes in stretches])
    codes = np.concatenate([codes for _, codes in stretches])
    offsets = np.array([*range(0, len(codes), 8 * BLOCK), len(codes)])
    table, n_labels = features(words.distinct), len(labels)
    owner = np.repeat(np.arange(len(words.distinct)), np.diff(table.offsets))
    first = np.zeros(len(codes), bool)
    first[offsets[:-1]] = True
    follow = np.flatnonzero(~first)
    seen = np.zeros((n_labels, n_labels))
    np.add.at(seen, (gold[follow - 1], gold[follow]), 1)

    weights, change = np.zeros((N_FEATURES, n_labels)), np.zeros((n_labels, n_labels))
    squares, change_squares = np.full_like(weights, 1e-8), np.full_like(change, 1e-8)
    by_word = lambda values: np.bincount(codes, values, minlength=len(words.distinct))
    for _ in range(rounds):
        emissions = table.emissions(weights)
        potential = np.exp(np.maximum(emissions - emissions.max(axis=1, keepdims=True), -30))
        chance, pairs = forward_backward(potential[codes], np.exp(change), offsets)
        gradient = np.empty_like(weights)
        for label in range(n_labels):
            missed = by_word((gold == label) - chance[:, label])
            gradient[:, label] = np.bincount(table.ids, missed[owner], minlength=N_FEATURES)
        gradient = gradient / len(codes) - 1e-6 * weights
        squares += gradient ** 2
        weights += 0.3 * gradient / np.sqrt(squares)
        step = (seen - pairs) / len(codes)
        change_squares += step ** 2
        change += 0.3 * step / np.sqrt(change_squares)
    return LanguageModel(labels, weights.astype(np.float32), change)


def fit_languages(docs: DataFrame, learn_from: Column | None = None, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Fit a model to about ``sample_docs`` whole documents of each language in
    ``lang``, chosen by a hash of ``doc_id`` among those where ``learn_from`` holds."""
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    if learn_from is not None:
        known = known.where(learn_from)
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return train([], [])
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample_docs / n))])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < F.element_at(share, F.col("lang")) * 1_000_003
    rows = sorted(known.where(drawn).select("doc_id", "text", "lang").collect(), key=lambda r: (r["doc_id"], r["text"]))
    return train([r["text"] for r in rows], [r["lang"] for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``other_share`` for each row of ``docs``.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if the model saw no labels. Each of repeated rows gets its row.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            names, score, other = model.label(piece.column("text"))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(names, pa.string()), pa.array(score, pa.float64()),
                 pa.array(other, pa.float64())], names=["doc_id", "lang_pred", "score", "other_share"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(label, _LABELS)


def in_known_language(docs: DataFrame, model: LanguageModel, min_score: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose language is found with at least ``min_score``."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            names, score, _ = model.label(piece.column("text"))
            yield piece.filter(pa.array((np.array(names, object) != UNKNOWN) & (score >= min_score), pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, on which the model is judged, not trained."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify_languages(docs, fit_languages(docs, ~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "other_share")

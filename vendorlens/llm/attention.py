"""A causal self-attention model over subword ids, trained and run in numpy.

Ids fall into classes. A text's probability is the product, id by id, of the
chance of the id's class and that of the id within its class. The second follows
from the id before, by counts over the whole corpus. So does the start value of
the first; attention over the ids before then corrects it, so that what a text
said further back (its language, its subject) counts too.

A text is cut into windows that overlap: each scores its last ids once and sees
those before them as context. All windows of a batch are worked off together,
under a mask that hides later ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Ids of a window that are scored, and those that it sees, the scored ones included.
SCORED, SEEN = 32, 48
WIDTH = 12
CLASSES = 32
# Windows worked off at once.
BATCH = 128
# Share of a seen pair's count that goes to pairs not seen.
DISCOUNT = 0.75


@dataclass
class Counts:
    """What a corpus says about ids: how often each occurs, and how often those in
    ``frequent`` follow one another. Others share the last place."""

    ids: np.ndarray
    frequent: np.ndarray
    pairs: np.ndarray

    @property
    def place(self) -> np.ndarray:
        """The place of each id in the tables of pairs."""
        place = np.full(len(self.ids), len(self.frequent))
        place[self.frequent] = np.arange(len(self.frequent))
        return place


def group_ids(pairs: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Classes of frequent ids with like neighbours, by clustering their pair counts."""
    sides = [np.sqrt(x / np.maximum(x.sum(axis=1, keepdims=True), 1)) for x in (pairs, pairs.T)]
    near = np.hstack(sides).astype(np.float32)
    centres = near[:1]
    while len(centres) < min(count, len(near)):
        centres = np.vstack([centres, near[(near @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        found = (near @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, found, near)
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return (near @ centres.T).argmax(axis=1)


class Tables:
    """Chances of classes, and of ids within their class, after each id."""

    def __init__(self, counts: Counts, classes: int = CLASSES):
        self.place = counts.place.astype(np.uint16)
        n = len(counts.frequent)
        single = (counts.ids + 1) / (counts.ids.sum() + len(counts.ids))
        frequent = single[counts.frequent]
        grouped = group_ids(counts.pairs, classes - 1) if n else np.empty(0, int)
        self.class_of = np.append(grouped, classes - 1).astype(np.uint8)  # by place; rarer ids have a class of their own
        rest = max(1 - frequent.sum(), 1e-12)
        total = counts.pairs.sum(axis=1, keepdims=True)
        kept = np.maximum(counts.pairs - DISCOUNT, 0)
        left = np.where(total > 0, (total - kept.sum(axis=1, keepdims=True)) / np.maximum(total, 1), 1)
        after = np.vstack([kept / np.maximum(total, 1) + left * frequent, frequent])  # the last row: after any rarer id
        left = np.append(left, 1)[:, None]
        member = np.zeros((n + 1, classes))
        member[np.arange(n + 1), self.class_of] = 1
        of_class = after @ member[:n] + left * rest * member[n]
        self.of_class = np.log(np.maximum(of_class, 1e-12)).astype(np.float32)
        self.of_class -= np.log(np.exp(self.of_class).sum(axis=1, keepdims=True))
        within = np.log(np.maximum(after, 1e-30)) - np.log(np.maximum(of_class, 1e-30))[:, self.class_of[:n]]
        self.within = np.hstack([within, np.zeros((n + 1, 1))]).astype(np.float32)
        self.among_rest = np.where(self.place == n, np.log(single) - np.log(rest), 0).astype(np.float32)


def windows(places: np.ndarray, offsets: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seen places of each window, the positions it scores, and which of them are real.

    What is seen at a scored position is the id before it; ``start`` stands before a text."""
    sizes = np.diff(offsets)
    per_text = -(-sizes // SCORED)
    text = np.repeat(np.arange(len(sizes)), per_text)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    first = offsets[text] + nth * SCORED
    scored = first[:, None] + np.arange(SCORED)
    seen = first[:, None] + np.arange(SCORED - SEEN, SCORED) - 1
    inside = (seen >= offsets[text][:, None]) & (seen < offsets[text + 1][:, None])
    seen = np.where(inside, places[np.clip(seen, 0, len(places) - 1)], start)
    return seen, np.minimum(scored, len(places) - 1), scored < offsets[text + 1][:, None]


# How far back a seen place lies from a scored one; below 0 it comes later.
BACK = np.arange(SEEN - SCORED, SEEN)[:, None] - np.arange(SEEN)


@dataclass
class Attention:
    """Queries, keys and values of each place, weights by distance, and class weights."""

    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    distance: np.ndarray
    out: np.ndarray

    @classmethod
    def fresh(cls, places: int, classes: int, seed: int) -> "Attention":
        rng = np.random.default_rng(seed)
        query, key, value = (rng.normal(0, 0.3, (places, WIDTH)).astype(np.float32) for _ in range(3))
        return cls(query, key, value, np.zeros(SEEN, np.float32), np.zeros((WIDTH, classes), np.float32))

    def attend(self, seen: np.ndarray) -> tuple[np.ndarray, ...]:
        """Queries, keys, values, the weight of each seen place at each scored one,
        the sums of these weights, and the means of values under them."""
        query, key, value = self.query.take(seen[:, -SCORED:], axis=0), self.key.take(seen, axis=0), self.value.take(seen, axis=0)
        weights = query @ key.swapaxes(1, 2)
        weights += np.where(BACK >= 0, self.distance[np.maximum(BACK, 0)], np.float32(-np.inf))
        np.exp(weights, out=weights)
        total = weights @ np.ones((SEEN, 1), np.float32)
        return query, key, value, weights, total, weights @ value / total

    def class_weights(self, state: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A weight for each class, in proportion to its chance, and the weights' sums.
        ``before`` has the log chances without attention."""
        weights = state.reshape(-1, WIDTH) @ self.out
        weights += before
        np.exp(weights, out=weights)
        return weights, weights @ np.ones(weights.shape[1], np.float32)

    def gradients(self, seen: np.ndarray, before: np.ndarray, wanted: np.ndarray, real: np.ndarray) -> list[np.ndarray]:
        """How the loss changes with each weight, in the order of the fields."""
        query, key, value, weights, total, state = self.attend(seen)
        weights /= total
        error, total = self.class_weights(state, before)
        error /= total[:, None]
        error[np.arange(len(wanted)), wanted] -= 1
        error *= real.reshape(-1, 1) / max(real.sum(), 1)
        states = (error @ self.out.T).reshape(state.shape)
        pull = states @ value.swapaxes(1, 2)
        pull -= (pull * weights).sum(axis=2, keepdims=True)
        pull *= weights
        cells = np.arange(self.query.size).reshape(self.query.shape).take(seen, axis=0)
        found = []
        for at, change in ((cells[:, -SCORED:], pull @ key), (cells, pull.swapaxes(1, 2) @ query), (cells, weights.swapaxes(1, 2) @ states)):
            sums = np.bincount(at.ravel(), change.ravel(), minlength=self.query.size)
            found.append(sums.astype(self.query.dtype).reshape(self.query.shape))
        far = np.bincount(BACK[BACK >= 0], pull.sum(axis=0)[BACK >= 0], minlength=SEEN)
        return [*found, far, state.reshape(-1, WIDTH).T @ error]


class LanguageModel:
    """Learns from texts given as ids, and scores them.

    Each weight's steps shrink with the sum of its squared changes so far."""

    def __init__(self, tables: Tables, attention: Attention):
        self.tables, self.attention = tables, attention
        self.squares = [np.full_like(w, 1e-7) for w in vars(attention).values()]

    def step(self, places: np.ndarray, seen: np.ndarray, scored: np.ndarray, real: np.ndarray) -> None:
        """Fit the attention a little better to some windows."""
        before = self.tables.of_class[seen[:, -SCORED:].ravel()]
        wanted = self.tables.class_of[places[scored.ravel()]]
        changes = self.attention.gradients(seen, before, wanted, real)
        for weight, square, change in zip(vars(self.attention).values(), self.squares, changes):
            square += change ** 2
            weight -= 0.1 * change / np.sqrt(square)

    def learn(self, ids: np.ndarray, offsets: np.ndarray, seed: int = 29) -> int:
        """Learn from each window of some texts once, in mixed order. Returns how many there are."""
        places = self.tables.place[ids]
        seen, scored, real = windows(places, offsets, len(self.tables.class_of) - 1)
        order = np.random.default_rng(seed).permutation(len(seen))
        for i in range(0, len(order), BATCH):
            rows = order[i:i + BATCH]
            self.step(places, seen[rows], scored[rows], real[rows])
        return len(seen)

    def batches(self, places: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, ...]]:
        seen, scored, real = windows(places, offsets, len(self.tables.class_of) - 1)
        for i in range(0, len(seen), size):
            before = self.tables.of_class[seen[i:i + size, -SCORED:].ravel()]
            yield seen[i:i + size], scored[i:i + size], real[i:i + size], before

    def scores(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Log10 probability of each text, whose ids lie between its offsets."""
        t = self.tables
        places = t.place[ids]
        each = t.among_rest[ids].astype(np.float64)
        for seen, scored, real, before in self.batches(places, offsets, BATCH):
            weights, total = self.attention.class_weights(self.attention.attend(seen)[-1], before)
            here = places[scored.ravel()]
            found = np.log(weights[np.arange(len(here)), t.class_of[here]] / total) + t.within[seen[:, -SCORED:].ravel(), here]
            each[scored[real]] += found[real.ravel()]
        sums = np.concatenate([[0], np.cumsum(each)])
        return (sums[offsets[1:]] - sums[offsets[:-1]]) / np.log(10)


def train(counts: Counts, ids: np.ndarray, offsets: np.ndarray, steps: int = 400, batch: int = BATCH, seed: int = 29) -> LanguageModel:
    """Fit the attention to some texts, on top of a corpus's counts."""
    tables = Tables(counts)
    model = LanguageModel(tables, Attention.fresh(len(tables.class_of), tables.of_class.shape[1], seed))
    places = tables.place[ids]
    seen, scored, real = windows(places, offsets, len(tables.class_of) - 1)
    rng = np.random.default_rng(seed)
    for _ in range(steps if len(seen) else 0):
        rows = rng.integers(0, len(seen), batch)
        model.step(places, seen[rows], scored[rows], real[rows])
    return model

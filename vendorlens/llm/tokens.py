"""Token ids of whole Arrow columns.

The tokenizer drops white space and never joins what it separates, so a text's
ids are those of its chunks between white space, one after another. Each
distinct chunk is encoded once per batch, and letter runs are remembered in the
Python worker, which makes long corpora many times cheaper than encoding text
by text.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa
import tokenizers
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from vendorlens.llm.words import Words, split_words

TOKENIZER_FILE = "word_bpe_49k.json"
# Letter runs remembered by a worker before it starts afresh.
MEMORY = 500_000

# Chunks that plain regular expressions split as the tokenizer does: ASCII and
# the letters of Latin-1, which no normalisation changes but for their case.
# "<|" may begin a special token.
_PLAIN = re.compile(r"(?:[!-;=-~À-ÖØ-öø-ÿ]|<(?!\|))+")
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")


def read_tokenizer(path: str | None = None) -> str:
    """The definition in a tokenizer file, or in the default one of the folder
    that ``TOKENIZER_DIR`` names. Tasks get the text, not the path."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Encodes columns of text as :class:`tokenizers.Tokenizer` would, without special tokens."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        ids = self.known.get(part)
        if ids is None:
            shown = part if part.isascii() else self.bytes.pre_tokenize_str(part)[0][0]
            ids = array("I", [t.id for t in self.model.tokenize(shown)]).tobytes()
            if len(self.known) >= MEMORY:
                self.known.clear()
            self.known[part] = ids
        return ids

    def _chunks(self, chunks: list[str]) -> list[bytes]:
        plain, part, parts = _PLAIN.fullmatch, self._part, _PARTS.findall
        out = list(map(self.known.get, chunks))  # most chunks are a single part that is known
        for i, ids in enumerate(out):
            if ids is None and plain(chunks[i]):
                out[i] = b"".join(map(part, parts(chunks[i].lower())))
        rest = [i for i, ids in enumerate(out) if ids is None]
        found = self.tokenizer.encode_batch_fast([chunks[i] for i in rest], add_special_tokens=False)
        for i, encoding in zip(rest, found):
            out[i] = np.array(encoding.ids, np.uint32).tobytes()
        return out

    def __call__(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each followed by the id ``end``, and their
        offsets. A null text has the end id alone."""
        return self.words(split_words(texts), end)

    def words(self, words: Words, end: int) -> tuple[np.ndarray, np.ndarray]:
        """As for texts, from their words between white space."""
        encoded = self._chunks(words.distinct.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        flat = np.frombuffer(b"".join(encoded), np.uint32)
        starts = np.cumsum(sizes) - sizes
        each = sizes[words.codes]
        before = np.concatenate([[0], np.cumsum(each)])
        n = len(words.offsets) - 1
        offsets = before[words.offsets] + np.arange(n + 1)
        source = np.repeat(starts[words.codes] - before[:-1], each) + np.arange(before[-1])
        ids = np.full(offsets[-1], end, np.uint32)
        inside = np.ones(offsets[-1], bool)
        inside[offsets[1:] - 1] = False
        ids[inside] = flat[source]
        return ids, offsets


def encoder(definition: str) -> Encoder:
    """The worker's encoder for a definition, kept between tasks.

    Tasks get this function by value, with fresh globals, so what it keeps hangs
    on a module that stays loaded.
    """
    kept = vars(tokenizers).setdefault("encoders_in_use", {})
    if definition not in kept:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        kept.clear()
        kept[definition] = Encoder(definition)
    return kept[definition]

"""The hashing stand-in embedder.

It is a deterministic test double for an embedding service, not a model of
meaning. Tokens are the runs of ``[a-z0-9]`` in the lower-cased text.
Dimension ``j`` is the sum over tokens of ``h / 32768 - 1``, where ``h`` is
the integer value of the first four hex digits of ``md5(token || ':' || j)``.
All terms are multiples of 2^-15, so the sums are exact and independent of
summation order.

Spark splits the texts; an Arrow function then hashes each distinct token of a
batch once and adds up the vectors of all texts together.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_DIMS = 16
TOKEN_PATTERN = "[a-z0-9]+"
# Tokens whose hashes a task remembers before it starts afresh.
MEMORY = 100_000


class TokenHasher:
    """Adds up the hashing vectors of lists of tokens."""

    def __init__(self, dims: int):
        self.dims = dims
        self.ends = [f":{j}".encode() for j in range(dims)]
        self.known: dict[str, bytes] = {}

    def _hashes(self, token: str) -> bytes:
        found = self.known.get(token)
        if found is None:
            data = token.encode()
            found = b"".join([md5(data + end, usedforsecurity=False).digest()[:2] for end in self.ends])
            if len(self.known) >= MEMORY:
                self.known.clear()
            self.known[token] = found
        return found

    def __call__(self, lists: pa.Array) -> pa.Array:
        """A vector for each list; null for a null one."""
        tokens = lists.flatten().dictionary_encode()
        hashes = b"".join(map(self._hashes, tokens.dictionary.to_pylist()))
        each = np.frombuffer(hashes, ">u2").reshape(-1, self.dims).T / 32768.0 - 1.0
        # One dimension after another, so that sums run along neighbours in memory.
        ends = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)))
        vectors, at = np.empty((len(lists), self.dims)), tokens.indices.to_numpy(zero_copy_only=False)
        sums = np.zeros(len(tokens) + 1)
        for j, values in enumerate(np.ascontiguousarray(each)):
            np.cumsum(values[at], out=sums[1:])
            vectors[:, j] = np.diff(sums[ends])
        offsets = pa.array(np.arange(len(lists) + 1) * self.dims, pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.array(vectors.ravel()), mask=lists.is_null())


def hashing_embedding(text: Column | str, dims: int = HASH_DIMS) -> Column:
    """array<double> of ``dims`` hashing features; NULL for a NULL text."""
    @F.arrow_udf("array<double>")
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(TokenHasher(dims), batches)

    col = F.col(text) if isinstance(text, str) else text
    return embed(F.regexp_extract_all(F.lower(col), F.lit(TOKEN_PATTERN), 0))


def hashing_embedding_sql(text: str, dims: int = HASH_DIMS) -> str:
    """The same embedding as a native Spark SQL expression over ``text``, for SQL
    functions, whose body cannot be Python. It is slower."""
    return (f"CASE WHEN {text} IS NULL THEN CAST(NULL AS ARRAY<DOUBLE>) ELSE "
            f"transform(sequence(0, {dims - 1}), j -> aggregate("
            f"regexp_extract_all(lower({text}), '{TOKEN_PATTERN}', 0), CAST(0 AS DOUBLE), "
            f"(acc, tok) -> acc + (CAST(conv(substring(md5(concat(tok, ':', CAST(j AS STRING))), 1, 4), 16, 10)"
            f" AS DOUBLE) / 32768.0 - 1.0))) END")

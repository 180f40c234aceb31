"""Pluggable text embedders and the distinct-text embedding step.

An embedder turns a column of texts into a column of ``array<double>``.
Two kinds exist:

* :class:`HashingEmbedder`, the deterministic stand-in, needs no service;
* :class:`BatchEmbedder` wraps any client that maps a list of texts to a list
  of vectors (an embedding service). It runs in an iterator pandas UDF: the
  client is created once per task and called once per Arrow batch. A failed
  batch fails the task, so Spark retries it; no vector is silently missing.

:func:`embed_distinct` sends each distinct non-NULL text to the embedder once
and joins the vectors back, since repeated purchase texts are common and
embedding calls are the expensive part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendorlens.functions.hashing import HASH_DIMS, hashing_embedding, hashing_embedding_sql


class HashingEmbedder:
    """The 16-dimension hashing stand-in (see :mod:`vendorlens.functions.hashing`)."""

    def __init__(self, dims: int = HASH_DIMS):
        self.dims = dims

    def column(self, text: Column) -> Column:
        return hashing_embedding(text, self.dims)


class BatchEmbedder:
    """Embed through a client created by ``factory()`` on each executor.

    ``factory`` must be picklable and return a callable taking a list of
    texts and returning one vector per text, in order.
    """

    def __init__(self, factory: Callable[[], Callable[[list[str]], list[list[float]]]]):
        self.factory = factory

    def column(self, text: Column) -> Column:
        return self.udf()(text)

    def udf(self):
        """The iterator pandas UDF text -> array<double>."""
        factory = self.factory

        @F.pandas_udf("array<double>")
        def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            client = factory()
            for texts in batches:
                mask = texts.notna()
                out = pd.Series([None] * len(texts), dtype=object)
                if mask.any():
                    vectors = client(texts[mask].tolist())
                    if len(vectors) != int(mask.sum()):
                        raise RuntimeError("embedder returned a different number of vectors than texts")
                    out[mask.to_numpy()] = pd.Series([list(map(float, v)) for v in vectors], dtype=object).to_numpy()
                yield out

        return embed.asNondeterministic()


def embed_texts(texts: DataFrame, text: str, embedder, out: str = "embedding_output") -> DataFrame:
    """Append ``out`` to a table of texts."""
    return texts.withColumn(out, embedder.column(F.col(text)))


def distinct_texts(df: DataFrame, text: str) -> DataFrame:
    return df.select(text).where(F.col(text).isNotNull()).distinct()


def embed_distinct(df: DataFrame, text: str, embedder, out: str = "embedding_output") -> DataFrame:
    """Every row of ``df`` plus the vector of its text; each distinct text is
    embedded once. NULL texts get NULL vectors."""
    from vendorlens.session import materialize

    # The embedding calls are the expensive part: their results are saved
    # once, and the join back to the rows stays a cheap, lazy step.
    vectors = materialize(embed_texts(distinct_texts(df, text), text, embedder, out))
    return df.join(vectors, text, "left")


def register_sql_function(spark, name: str, embedder) -> None:
    """Make ``embedder`` callable from SQL as ``name(text)``.

    The hashing stand-in becomes a SQL function whose body is the native
    expression; a batch embedder is registered as its pandas UDF.
    """
    if isinstance(embedder, HashingEmbedder):
        body = hashing_embedding_sql("text", embedder.dims)
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) RETURNS ARRAY<DOUBLE> RETURN {body}")
    else:
        spark.udf.register(name, embedder.udf())

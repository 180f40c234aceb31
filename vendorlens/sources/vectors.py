"""The embedding cache: which stored vectors are usable, and the latest one.

The cache holds one row per call to the embedding service. A row is usable
when its vector is non-NULL, every element is finite and its length equals
the dimension the service reported. Readers take, per text and model, the
usable row with the latest ``embedded_at``; a later unusable row never hides
an earlier usable one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendorlens.functions.text import TEXT
from vendorlens.operators.pca import finite_vector

DEFAULT_MODEL = "embed-large-v1"


def usable(vectors_col: str = "embedding_output", dims_col: str = "dims") -> Column:
    return finite_vector(vectors_col, dims_col)


def unusable_reason() -> Column:
    """First reason a cache row is unusable: null_vector, non_finite,
    length_mismatch; NULL when usable."""
    v = F.col("embedding_output")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return (F.when(v.isNull(), F.lit("null_vector"))
            .when(~finite, F.lit("non_finite"))
            .when(F.col("dims").isNull() | (F.size(v) != F.col("dims")), F.lit("length_mismatch")))


def latest_usable(text_vectors: DataFrame, model: str | None = None) -> DataFrame:
    """One row per (text, model) with a usable row: the latest such row.

    ``max_by`` is a map-side combined aggregate, so a text embedded many
    times never lands on one task as a whole.
    """
    df = text_vectors
    if model is not None:
        df = df.where(F.col("model") == model)
    latest = (df.where(usable())
              .groupBy(TEXT, "model")
              .agg(F.max_by(F.struct("dims", "embedding_output", "embedded_at"), "embedded_at").alias("_r")))
    return latest.select(TEXT, "model", "_r.dims", "_r.embedding_output", "_r.embedded_at")


def text_vector_lookup(text_vectors: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """(embedding_input_string, embedding_output) for one model."""
    return latest_usable(text_vectors, model).select(TEXT, "embedding_output")


def quarantine_rows(text_vectors: DataFrame) -> DataFrame:
    """Every unusable cache row, repeats kept, with the reason."""
    return (text_vectors.withColumn("reason", unusable_reason())
            .where(F.col("reason").isNotNull())
            .select(TEXT, "model", "embedded_at", "reason"))

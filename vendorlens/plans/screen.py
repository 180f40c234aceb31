"""Stage two: screen every purchase line against its vendor.

A line's vector is the latest usable cached vector of its text
(``VENDOR_NAME || '_' || PSG_Description``) for one embedding model. Lines
are grouped by exact vendor name (NULL vendors dropped) and scored by the
per-group screen in :mod:`vendorlens.operators.screen`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorlens.functions.text import DESCRIPTION, TEXT, VENDOR, embedding_text
from vendorlens.operators.pca import finite_vector
from vendorlens.operators.screen import SCORE_COLUMNS, screen_distinct
from vendorlens.schemas import PURCHASE_COLUMNS
from vendorlens.session import materialize, scratch_database
from vendorlens.sources.files import read_table
from vendorlens.sources.tables import overwrite_table
from vendorlens.sources.vectors import DEFAULT_MODEL, text_vector_lookup

VECTOR = "embedding_output"
SCORED_COLUMNS = PURCHASE_COLUMNS + [TEXT, VECTOR, "is_anomaly", "reconstruction_error", "pca1", "pca2"]


def with_text(purchases: DataFrame) -> DataFrame:
    return purchases.withColumn(TEXT, embedding_text(VENDOR, DESCRIPTION))


def attach_vectors(purchases: DataFrame, text_vectors: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """Purchase lines (non-NULL vendor) with their text and cached vector.

    The lookup (one vector per text) is saved once; the join to the lines
    stays lazy, since re-reading the lines is cheaper than saving them.
    """
    lookup = materialize(text_vector_lookup(text_vectors, model))
    rows = with_text(purchases.where(F.col(VENDOR).isNotNull()))
    return rows.join(lookup, TEXT, "left")


def vendor_texts(lines: DataFrame, vectors: DataFrame, *more: Column) -> DataFrame:
    """Each vendor's distinct texts with a usable vector ``_vec``, the number of
    lines ``_w`` that have it and ``more`` aggregates of these. ``vectors`` holds
    a vector for each text."""
    return materialize(lines.where(F.col(VENDOR).isNotNull()).groupBy(VENDOR, TEXT).agg(F.count(F.lit(1)).cast("double").alias("_w"), *more)
                       .join(vectors.where(finite_vector(VECTOR)).select(TEXT, F.col(VECTOR).cast("array<double>").alias("_vec")), TEXT))


def screen_lines(lines: DataFrame, vectors: DataFrame, q: float = 0.99, with_vectors: bool = True) -> DataFrame:
    """Every line with a vendor, plus its vector and scores.

    Each vendor's distinct texts are scored once, weighted by their lines, and
    joined back on vendor and text, so vectors move with texts, not with lines.
    """
    _, scored = screen_distinct(vendor_texts(lines, vectors), VENDOR, q)
    found = scored.select(VENDOR, TEXT, F.col("_vec").alias(VECTOR), *SCORE_COLUMNS)
    joined = lines.where(F.col(VENDOR).isNotNull()).join(found if with_vectors else found.drop(VECTOR), [VENDOR, TEXT], "left")
    return joined.withColumn("is_anomaly", F.coalesce("is_anomaly", F.lit(False)))


def screen_purchase_rows(purchases: DataFrame, text_vectors: DataFrame, model: str = DEFAULT_MODEL,
                         q: float = 0.99, with_vectors: bool = True) -> DataFrame:
    """The scored table: every purchase line with a vendor, its text, vector,
    ``is_anomaly``, ``reconstruction_error``, ``pca1`` and ``pca2``.

    Purchase columns not in ``purchases`` are left out, so a caller that
    needs few columns reads only those from storage.
    """
    scored = screen_lines(with_text(purchases), text_vector_lookup(text_vectors, model), q, with_vectors)
    return scored.select(*[c for c in SCORED_COLUMNS if c in scored.columns])


def scored_purchases(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL, q: float = 0.99,
                     columns: list[str] | None = None, with_vectors: bool = True,
                     save: bool = True, only: Column | None = None) -> DataFrame:
    """Scored purchase lines from the purchase and embedding-cache tables.

    ``columns`` limits the purchase columns carried through (vendor and
    description are always read); ``with_vectors`` keeps the vector column;
    ``only`` limits the vendors screened, each of which is scored on its own.
    With ``save`` the rows are checkpointed for reports that read them more
    than once; a caller that reads them once or writes them to a table passes
    ``save=False``.
    """
    purchases = read_table(spark, data_dir, "purchase_orders")
    if only is not None:
        purchases = purchases.where(only)
    if columns is not None:
        wanted = set(columns) | {VENDOR, DESCRIPTION}
        purchases = purchases.select(*[c for c in PURCHASE_COLUMNS if c in wanted])
    vectors = read_table(spark, data_dir, "text_vectors")
    rows = screen_purchase_rows(purchases, vectors, model, q, with_vectors)
    return materialize(rows) if save else rows


def screen_purchases(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Stage two as a job: score every line and overwrite the scored table.

    Returns the saved table. Without a table name the result goes to a fresh
    scratch database.
    """
    scored = scored_purchases(spark, data_dir, save=False)
    target = table or f"{scratch_database(spark)}.scored_purchases"
    return overwrite_table(scored, target)

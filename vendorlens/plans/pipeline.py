"""End to end: embed, screen, review, save.

The hybrid detection job chains the stages as DataFrame steps: embed each
distinct purchase text once, screen every vendor by PCA reconstruction
error, send only vendors with a flagged line to the judge, parse its
replies, and save the scored rows and the verdicts. The cheap screen decides
which vendors reach the expensive model. It runs on a folder of Parquet files or
on a table of the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorlens.functions.text import DESCRIPTION, VENDOR
from vendorlens.operators.judges import deny_list_judge
from vendorlens.plans.embedding import TEXT, VECTOR, text_embeddings, with_embedding_text
from vendorlens.plans.review import judge_lists, product_lists, review_saved, verdict_rows
from vendorlens.plans.screen import screen_lines
from vendorlens.session import scratch_database
from vendorlens.sources.files import read_table, register_table, shared_purchases
from vendorlens.sources.tables import overwrite_table


def detect_from_table(spark: SparkSession, purchases: str, database: str, judge, embedder=None, q: float = 0.99) -> DataFrame:
    """Run the whole cascade on the catalog table ``purchases``.

    Each stage is saved in ``database`` before the next one reads it:
    ``embedded_purchases`` (lines with their text and vector),
    ``scored_purchases``, ``judge_replies`` (product lists with the judge's raw
    reply) and ``vendor_verdicts``, which is returned. Reports and later reviews
    can start from any of them. Tables of these names are replaced.
    """
    lines = with_embedding_text(spark.table(purchases))
    embedded = overwrite_table(lines.join(text_embeddings(lines, embedder), TEXT, "left"), f"{database}.embedded_purchases")
    vectors = embedded.where(F.col(TEXT).isNotNull()).groupBy(TEXT).agg(F.first(VECTOR).alias(VECTOR))
    overwrite_table(screen_lines(embedded.drop(VECTOR), vectors, q), f"{database}.scored_purchases")
    return review_saved(spark, database, judge)


def detect_from_catalog(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Name the purchases of a folder in the catalog, and run the cascade on them
    with the stand-in embedder and judge."""
    db = database or scratch_database(spark)
    purchases = register_table(spark, data_dir, "purchase_orders", db)
    return detect_from_table(spark, purchases, db, deny_list_judge(read_table(spark, data_dir, "product_groups")))


def hybrid_detection(spark: SparkSession, data_dir: str, embedder=None, judge=None,
                     database: str | None = None, q: float = 0.99) -> DataFrame:
    """Run the whole cascade and return the saved verdict table; the scored
    table is saved beside it as ``scored_purchases``."""
    db = database or scratch_database(spark)
    judge = judge or deny_list_judge(read_table(spark, data_dir, "product_groups"))
    lines = with_embedding_text(read_table(spark, data_dir, "purchase_orders"))
    scored = overwrite_table(screen_lines(lines, text_embeddings(lines, embedder), q), f"{db}.scored_purchases")
    verdicts = verdict_rows(judge_lists(product_lists(scored), judge)).drop("response")
    return overwrite_table(verdicts, f"{db}.vendor_verdicts")


def shared_order_anomalies(spark: SparkSession, data_dir: str, embedder=None, q: float = 0.99) -> DataFrame:
    """Which shared-order lines are unusual for their supplier.

    Lines of ``lineitem`` joined to ``supplier`` and ``part`` (supplier name
    as vendor, part name as description), each distinct text embedded once
    and screened per supplier. Returns the flagged lines.
    """
    lines = with_embedding_text(shared_purchases(spark, data_dir))
    return (screen_lines(lines, text_embeddings(lines, embedder), q, with_vectors=False).where(F.col("is_anomaly"))
            .select("l_orderkey", "l_linenumber", VENDOR, DESCRIPTION, "reconstruction_error"))

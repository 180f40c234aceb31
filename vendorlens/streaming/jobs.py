"""Structured Streaming jobs over arriving purchase files and reply logs.

Every job reads files with a declared schema, keeps its progress in a
checkpoint folder, and writes through ``foreachBatch`` with writes that are
idempotent per micro-batch: a batch replayed after a failure or restart
produces the same table, never duplicates. Jobs run with
``trigger(availableNow=True)``, so a call drains what has arrived and stops;
calling again with the same checkpoint continues where it stopped.

A micro-batch runs in the stream's own session, whose cache of table file
listings is separate from the caller's; batch code therefore reads and
writes tables through the batch's session, and the caller's session
refreshes the tables once the stream stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorlens.functions.replies import read_reply
from vendorlens.functions.text import DESCRIPTION, TEXT, VENDOR, embedding_text
from vendorlens.operators.embedders import HashingEmbedder, distinct_texts, embed_texts
from vendorlens.plans.quality import is_late
from vendorlens.schemas import JUDGE_REPLIES, PURCHASE_COLUMNS, PURCHASE_ORDERS
from vendorlens.session import materialize
from vendorlens.sources.tables import merge_by_key, read_merged, table_exists

PARQUET = "parquet"


def read_stream(spark: SparkSession, source: str, schema, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def run(df: DataFrame, checkpoint: str, batch_fn, output_mode: str = "append",
        tables: tuple[str, ...] = ()) -> None:
    """Drain the stream through ``batch_fn`` and wait until it stops, then
    refresh ``tables`` in the caller's session."""
    query = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
             .foreachBatch(batch_fn).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    for name in tables:
        if table_exists(df.sparkSession, name):
            df.sparkSession.catalog.refreshTable(name)


def _append_new(table: str, rows: DataFrame, keys: list[str]) -> None:
    """Append the rows whose keys the table does not hold yet."""
    spark = rows.sparkSession
    if table_exists(spark, table):
        rows = rows.join(spark.table(table).select(*keys).distinct(), keys, "left_anti")
    rows.write.format(PARQUET).mode("append").saveAsTable(table)


# ---------------------------------------------------------------- ingest

def ingest_purchases(spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str,
                     max_files: int | None = None) -> DataFrame:
    """Append distinct usable purchase lines to ``table``; lines with a NULL
    vendor or description go to ``quarantine``.

    Rows equal in (line_id, extracted_at) are copies, so a batch appends
    only keys the table lacks: repeats within or across batches, and a
    replayed batch, add nothing.
    """
    keys = ["line_id", "extracted_at"]

    def batch(df: DataFrame, batch_id: int) -> None:
        df = materialize(df)
        bad = F.col(VENDOR).isNull() | F.col(DESCRIPTION).isNull()
        _append_new(table, df.where(~bad).dropDuplicates(keys), keys)
        _append_new(quarantine, df.where(bad).dropDuplicates(keys), keys)

    run(read_stream(spark, source, PURCHASE_ORDERS, max_files), checkpoint, batch, tables=(table, quarantine))
    return spark.table(table)


# ---------------------------------------------------------------- embed

def embed_new_texts(spark: SparkSession, source: str, cache: str, checkpoint: str, embedder=None,
                    max_files: int | None = None) -> DataFrame:
    """Keep a text -> vector cache current: each batch embeds only the texts
    the cache does not hold and appends them."""
    embedder = embedder or HashingEmbedder()

    def batch(df: DataFrame, batch_id: int) -> None:
        session = df.sparkSession
        texts = distinct_texts(df.select(embedding_text().alias(TEXT)), TEXT)
        if table_exists(session, cache):
            texts = texts.join(session.table(cache).select(TEXT), TEXT, "left_anti")
        vectors = materialize(embed_texts(texts, TEXT, embedder, "embedding_output"))
        vectors.write.format(PARQUET).mode("append").saveAsTable(cache)

    run(read_stream(spark, source, PURCHASE_ORDERS, max_files), checkpoint, batch, tables=(cache,))
    return spark.table(cache)


# ---------------------------------------------------------------- counts

def vendor_daily_counts(spark: SparkSession, source: str, table: str, late_table: str, checkpoint: str,
                        late_days: int = 30, max_files: int | None = None) -> DataFrame:
    """Lines per (vendor, order day), leaving out lines extracted more than
    ``late_days`` days after their order day; late lines are counted per
    order day in ``late_table``.

    A stateful streaming aggregate in update mode: each batch emits the new
    totals of the groups it touched, and they replace the stored rows.
    """
    stream = read_stream(spark, source, PURCHASE_ORDERS, max_files).withColumn("_late", is_late(late_days))
    counts = stream.groupBy(VENDOR, "order_date").agg(
        F.count_if(~F.col("_late")).alias("n_lines"),
        F.count_if(~F.col("_late") & (F.col("quantity") < 0)).alias("n_credit"),
        F.count_if(F.col("_late")).alias("n_late"))

    def batch(df: DataFrame, batch_id: int) -> None:
        merge_by_key(table, df.select(VENDOR, "order_date", "n_lines", "n_credit", "n_late"), [VENDOR, "order_date"])

    run(counts, checkpoint, batch, output_mode="update", tables=(table,))
    result = spark.table(table)
    late = (result.groupBy("order_date").agg(F.sum("n_late").alias("n_late"))
            .where(F.col("n_late") > 0))
    late.write.format(PARQUET).mode("overwrite").saveAsTable(late_table)
    return result.where(F.col("n_lines") > 0).select(VENDOR, "order_date", "n_lines", "n_credit")


# ---------------------------------------------------------------- replies

VERDICT_COLUMNS = ["request_id", "request_kind", "vendor", "model", "attempt", "is_outlier", "outlier_item",
                   "reason", "error"]


def _best_reply(rows: DataFrame) -> DataFrame:
    """Per request the row with the highest attempt, then smallest reply_id."""
    cols = [c for c in rows.columns if c != "request_id"]
    best = rows.groupBy("request_id").agg(
        F.max_by(F.struct(*cols), F.struct(F.col("attempt"), -F.col("reply_id"))).alias("_r"))
    return best.select("request_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def parse_replies(spark: SparkSession, source: str, table: str, checkpoint: str,
                  max_files: int | None = None) -> DataFrame:
    """One verdict per request, upserted as later attempts arrive."""

    def batch(df: DataFrame, batch_id: int) -> None:
        p = F.col("_reply")
        rows = df.withColumn("_reply", read_reply("response")).select("request_id", "reply_id", "request_kind", "vendor", "model", "attempt",
                         p["is_outlier"].alias("is_outlier"), p["outliers"].alias("outlier_item"),
                         p["reason"].alias("reason"), p["error"].alias("error"))
        incoming = _best_reply(rows)
        session = df.sparkSession
        if table_exists(session, table):
            stored = read_merged(session, table).join(incoming.select("request_id"), "request_id", "left_semi")
            incoming = _best_reply(incoming.unionByName(stored.select(*incoming.columns)))
        merge_by_key(table, incoming, ["request_id"])

    run(read_stream(spark, source, JUDGE_REPLIES, max_files), checkpoint, batch, tables=(table,))
    return spark.table(table).select(*VERDICT_COLUMNS)


# ---------------------------------------------------------------- rescore

SCORED_STREAM_COLUMNS = ["line_id", VENDOR, DESCRIPTION, "extracted_at", "reconstruction_error", "is_anomaly"]


def rescore_changed_vendors(spark: SparkSession, source: str, text_vectors: DataFrame, received: str,
                            scored: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Keep ``scored`` equal to the screen over all lines received so far,
    re-screening after each batch only the vendors that got new lines.

    Received lines are stored per batch id, overwritten on replay, so a
    replayed batch is not counted twice.
    """
    from vendorlens.plans.screen import screen_purchase_rows

    def batch(df: DataFrame, batch_id: int) -> None:
        session = df.sparkSession
        rows = df.select(*PURCHASE_COLUMNS).withColumn("_batch", F.lit(batch_id).cast("long"))
        if table_exists(session, received):
            session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
            rows.write.mode("overwrite").insertInto(received)
        else:
            rows.write.format(PARQUET).partitionBy("_batch").saveAsTable(received)
        session.catalog.refreshTable(received)
        changed = materialize(df.where(F.col(VENDOR).isNotNull()).select(VENDOR).distinct())
        if changed.isEmpty():
            return
        lines = session.table(received).join(changed, VENDOR, "left_semi").drop("_batch")
        fresh = screen_purchase_rows(lines, text_vectors).select(*SCORED_STREAM_COLUMNS)
        merge_by_key(scored, fresh, [VENDOR], distinct_keys=changed)

    run(read_stream(spark, source, PURCHASE_ORDERS, max_files), checkpoint, batch, tables=(received, scored))
    return read_merged(spark, scored)

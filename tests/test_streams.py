"""Streams drained over two runs equal their batch results."""

from __future__ import annotations

from pyspark.sql import functions as F

from vendorlens.plans.quality import is_late
from vendorlens.plans.replies import final_replies
from vendorlens.plans.screen import scored_purchases
from vendorlens.schemas import PURCHASE_COLUMNS
from vendorlens.session import scratch_database, scratch_path
from vendorlens.sources.files import read_table
from vendorlens.streaming import jobs


def _drops(df, order_col):
    """Two drops split at the median of ``order_col``; the second repeats a
    few rows of the first (double delivery)."""
    cut = df.select(F.percentile(F.col(order_col).cast("double"), 0.5)).first()[0]
    first = df.where(F.col(order_col).cast("double") <= cut)
    second = df.where(F.col(order_col).cast("double") > cut)
    return [first, second.unionByName(first.limit(5))]


def _two_runs(spark, frames, start):
    folder = scratch_path(spark, "in")
    ck = scratch_path(spark, "ck")
    out = None
    for i, frame in enumerate(frames):
        frame.write.parquet(f"{folder}/drop={i}")
        out = start(folder, ck)
    return out


def _set(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_ingest_and_embed(spark, sf0001):
    po = read_table(spark, sf0001, "purchase_orders")
    db = scratch_database(spark)
    out = _two_runs(spark, _drops(po, "extracted_at"),
                    lambda src, ck: jobs.ingest_purchases(spark, src, f"{db}.lines", f"{db}.bad", ck))
    clean = po.where(F.col("VENDOR_NAME").isNotNull() & F.col("PSG_Description").isNotNull()).distinct()
    assert _set(out, PURCHASE_COLUMNS) == _set(clean, PURCHASE_COLUMNS)
    cache = _two_runs(spark, _drops(po, "extracted_at"),
                      lambda src, ck: jobs.embed_new_texts(spark, src, f"{db}.cache", ck))
    texts = po.select(F.concat("VENDOR_NAME", F.lit("_"), "PSG_Description").alias("t")).where("t IS NOT NULL")
    assert cache.count() == texts.distinct().count() == cache.select("embedding_input_string").distinct().count()


def test_daily_counts(spark, sf0001):
    po = read_table(spark, sf0001, "purchase_orders")
    db = scratch_database(spark)
    out = _two_runs(spark, [po.where("extracted_at < '2025-01-01'"), po.where("extracted_at >= '2025-01-01'")],
                    lambda src, ck: jobs.vendor_daily_counts(spark, src, f"{db}.c", f"{db}.late", ck))
    expected = (po.where(~is_late()).groupBy("VENDOR_NAME", "order_date")
                .agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("quantity") < 0).alias("n_credit")))
    cols = ["VENDOR_NAME", "order_date", "n_lines", "n_credit"]
    assert _set(out, cols) == _set(expected, cols)


def test_parse_replies(spark, sf0001):
    replies = read_table(spark, sf0001, "judge_replies")
    db = scratch_database(spark)
    out = _two_runs(spark, _drops(replies, "requested_at"),
                    lambda src, ck: jobs.parse_replies(spark, src, f"{db}.v", ck))
    expected = final_replies(replies)
    assert _set(out, ["request_id", "attempt"]) == _set(expected, ["request_id", "attempt"])


def test_rescore_equals_full_screen(spark, sf0001):
    po = read_table(spark, sf0001, "purchase_orders")
    vectors = read_table(spark, sf0001, "text_vectors")
    db = scratch_database(spark)
    out = _two_runs(spark, [po.where("extracted_at < '2025-03-01'"), po.where("extracted_at >= '2025-03-01'")],
                    lambda src, ck: jobs.rescore_changed_vendors(spark, src, vectors, f"{db}.r", f"{db}.s", ck))
    full = scored_purchases(spark, sf0001)
    cols = ["line_id", "VENDOR_NAME", "extracted_at", "is_anomaly"]
    assert _set(out, cols) == _set(full, cols)
    got = {(r.line_id, r.extracted_at): r.reconstruction_error for r in out.collect()}
    for r in full.collect():
        e = got[(r.line_id, r.extracted_at)]
        assert (e is None) == (r.reconstruction_error is None)
        if e is not None:
            assert abs(e - r.reconstruction_error) <= 1e-9 * max(1.0, abs(e))

"""Jobs whose result SQL can state exactly agree with that SQL."""

from __future__ import annotations

import pytest

from tests.compare import duck_rows, spark_rows
from vendorlens.plans import embedding, evaluation, quality, replies, review

CASES = [
    ("embedding_text", embedding.embedding_text_rows, embedding.EMBEDDING_TEXT_SQL),
    ("embed_text", embedding.embed_text, embedding.EMBED_TEXT_SQL),
    ("create_if_absent", embedding.create_if_absent_job, embedding.CREATED_TABLE_SQL),
    ("add_column", embedding.add_column_job, embedding.ADDED_COLUMN_SQL),
    ("backfill_embeddings", embedding.backfill_embeddings, embedding.BACKFILLED_TABLE_SQL),
    ("embed_purchases", embedding.embed_purchases, embedding.BACKFILLED_TABLE_SQL),
    ("table_scan", quality.table_scan, quality.TABLE_SCAN_SQL),
    ("dedupe_purchases", quality.dedupe_purchases, quality.DEDUPE_PURCHASES_SQL),
    ("vendor_name_variants", quality.vendor_name_variants, quality.VENDOR_NAME_VARIANTS_SQL),
    ("purchase_quality_report", quality.purchase_quality_report, quality.PURCHASE_QUALITY_REPORT_SQL),
    ("category_mix_by_vendor", quality.category_mix_by_vendor, quality.CATEGORY_MIX_BY_VENDOR_SQL),
    ("catalogue_category_screen", quality.catalogue_category_screen, quality.CATALOGUE_CATEGORY_SCREEN_SQL),
    ("latest_text_vectors", quality.latest_text_vectors, quality.LATEST_TEXT_VECTORS_SQL),
    ("texts_to_embed", quality.texts_to_embed, quality.TEXTS_TO_EMBED_SQL),
    ("vector_quality_quarantine", quality.vector_quality_quarantine, quality.VECTOR_QUALITY_QUARANTINE_SQL),
    ("upsert_purchase_corrections", quality.upsert_purchase_corrections, quality.UPSERT_PURCHASE_CORRECTIONS_SQL),
    ("classifier_metrics", evaluation.classifier_metrics, evaluation.CLASSIFIER_METRICS_SQL),
    ("conflicting_labels", evaluation.conflicting_labels, evaluation.CONFLICTING_LABELS_SQL),
    ("judge_eval_rows", evaluation.judge_eval_rows, evaluation.JUDGE_EVAL_ROWS_SQL),
    ("compare_judges", evaluation.compare_judges, evaluation.COMPARE_JUDGES_SQL),
    ("oversized_product_lists", review.oversized_product_lists, review.OVERSIZED_PRODUCT_LISTS_SQL),
    ("render_prompt", review.render_prompts, review.RENDER_PROMPT_SQL),
    ("dedupe_judge_retries", replies.dedupe_judge_retries, replies.DEDUPE_JUDGE_RETRIES_SQL),
    ("extract_prediction", replies.extract_prediction, replies.EXTRACT_PREDICTION_SQL),
    ("parse_responses", replies.parse_responses, replies.PARSE_RESPONSES_SQL),
    ("validate_responses", replies.validate_responses, replies.VALIDATE_RESPONSES_SQL),
    ("verdict_outlier_items", replies.verdict_outlier_items, replies.VERDICT_OUTLIER_ITEMS_SQL),
    ("hallucinated_outliers", replies.hallucinated_outliers, replies.HALLUCINATED_OUTLIERS_SQL),
    ("verdicts", replies.verdicts, replies.VERDICTS_SQL),
    ("judge_call_stats", replies.judge_call_stats, replies.JUDGE_CALL_STATS_SQL),
    ("ingest_purchase_orders", quality.ingest_purchase_orders, quality.INGEST_PURCHASE_ORDERS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, job, sql, scale):
    data_dir = f"{data_root}/{scale}"
    s_cols, s_rows = spark_rows(job(spark, data_dir))
    d_cols, d_rows = duck_rows(data_dir, sql)
    assert s_cols == d_cols
    assert len(s_rows) == len(d_rows)
    assert s_rows == d_rows

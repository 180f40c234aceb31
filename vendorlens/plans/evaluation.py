"""Stage three: evaluate judges against labelled product lists.

Metrics are one aggregate of ``count_if`` terms, grouped by whatever
identifies a judge (model, prompt version), so any number of judges is
compared in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorlens.functions.lists import decode_product_list
from vendorlens.functions.replies import model_prediction
from vendorlens.operators.judges import call_judge, deny_list_judge
from vendorlens.functions.lists import DEFAULT_PROMPT_TEMPLATE, render_prompt
from vendorlens.plans.replies import final_replies
from vendorlens.session import scratch_database
from vendorlens.sources.files import read_table
from vendorlens.sources.tables import overwrite_table

def classifier_metrics_of(df: DataFrame, label: Column | str, prediction: Column | str,
                          by: list[str] | None = None) -> DataFrame:
    """Binary metrics with 1 as the positive class; rows with a NULL label
    or prediction are excluded and counted; zero denominators give NULL."""
    y = F.col(label) if isinstance(label, str) else label
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    ok = y.isNotNull() & p.isNotNull()
    counts = [F.count_if(ok & (y == 1) & (p == 1)).alias("tp"),
              F.count_if(ok & (y == 0) & (p == 1)).alias("fp"),
              F.count_if(ok & (y == 1) & (p == 0)).alias("fn"),
              F.count_if(ok & (y == 0) & (p == 0)).alias("tn"),
              F.count_if(~ok).alias("n_excluded")]
    agg = df.groupBy(*(by or [])).agg(*counts)
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    n = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    precision = F.try_divide(tp, tp + fp)
    recall = F.try_divide(tp, tp + fn)
    return agg.select(*(by or []), "tp", "fp", "fn", "tn", n.alias("n_examples"),
                      F.try_divide(tp + tn, n.cast("double")).alias("accuracy"),
                      precision.alias("precision"), recall.alias("recall"),
                      F.try_divide(F.lit(2.0) * precision * recall, precision + recall).alias("f1"),
                      "n_excluded")


def classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of ``1 - toxic`` as a prediction of ``quality``."""
    labels = read_table(spark, data_dir, "labels")
    return classifier_metrics_of(labels, "quality", F.lit(1) - F.col("toxic"))


def eval_rows(labelled: DataFrame, replies: DataFrame) -> DataFrame:
    """Each labelled list with its final eval reply per model: the latest
    request, then its highest attempt and smallest reply_id."""
    evals = replies.where((F.col("request_kind") == "eval") & F.col("list_id").isNotNull())
    final = final_replies(evals)
    latest = final_replies(final, by=["list_id", "model"],
                           order=[F.col("requested_at"), F.col("request_id")])
    return (labelled.select("list_id", "vendor", "ground_truth")
            .join(latest.select("list_id", "model", "prompt_version", "response"), "list_id")
            .select("list_id", "vendor", "ground_truth", "model", "prompt_version",
                    model_prediction("response").alias("model_prediction"),
                    F.col("response").alias("model_response")))


def judge_eval_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return eval_rows(read_table(spark, data_dir, "labelled_lists"), read_table(spark, data_dir, "judge_replies"))


def compare_judges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics per (model, prompt_version) from the logged eval replies."""
    rows = judge_eval_rows(spark, data_dir)
    return classifier_metrics_of(rows, "ground_truth", "model_prediction", by=["model", "prompt_version"])


def evaluate_judge(spark: SparkSession, data_dir: str, judge=None,
                   template: str = DEFAULT_PROMPT_TEMPLATE, table: str | None = None) -> DataFrame:
    """Run ``judge`` over every decodable labelled list once and report its metrics.

    Each labelled row is first saved in ``table`` with the judge's raw reply and its
    flag. Undecodable lists have neither and are excluded.
    """
    judge = judge or deny_list_judge(read_table(spark, data_dir, "product_groups"))
    labelled = (read_table(spark, data_dir, "labelled_lists")
                .withColumn("products_array", decode_product_list("products")))
    decodable = labelled.where(F.col("products_array").isNotNull())
    judged = call_judge(decodable, judge, render_prompt("products_array", template), F.col("products_array"))
    rows = judged.unionByName(labelled.where(F.col("products_array").isNull()), allowMissingColumns=True)
    saved = overwrite_table(rows, table or f"{scratch_database(spark)}.evaluated_lists")
    return classifier_metrics_of(saved, "ground_truth", "model_prediction")


def decode_product_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    lists = read_table(spark, data_dir, "labelled_lists")
    arr = decode_product_list("products")
    return lists.select("list_id", arr.alias("products_array"), F.size(arr).alias("_n")).select(
        "list_id", "products_array",
        F.when(F.col("products_array").isNotNull(), F.col("_n")).cast("int").alias("n_items"))


def conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists (vendor, text) labelled both 0 and 1."""
    lists = read_table(spark, data_dir, "labelled_lists").where(
        F.col("products").isNotNull() & F.col("ground_truth").isNotNull())
    per = lists.groupBy("vendor", "products").agg(
        F.count(F.lit(1)).alias("n_labels"),
        F.count_if(F.col("ground_truth") == 1).alias("n_positive"),
        F.count_if(F.col("ground_truth") == 0).alias("_n_negative"),
        F.array_sort(F.collect_list("list_id")).alias("list_ids"))
    return (per.where((F.col("n_positive") > 0) & (F.col("_n_negative") > 0))
            .select("vendor", "products", "n_labels", "n_positive", "list_ids"))


def label_set_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row over the labelled set.

    Rows are first grouped by (vendor, products text), so repeats are
    counted in the same pass as every other figure.
    """
    lists = read_table(spark, data_dir, "labelled_lists").withColumn("_arr", decode_product_list("products"))
    text = F.col("products")
    per = lists.groupBy("vendor", "products").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("_arr").isNull()).alias("_undecodable"),
        F.count_if(F.size("_arr") == 0).alias("_empty"),
        F.count_if(F.col("ground_truth").isNull()).alias("_null_label"),
        F.count_if(F.col("ground_truth") == 1).alias("_positive"),
        F.count_if(F.col("ground_truth") == 0).alias("_negative"),
        F.max(F.size("_arr")).alias("_max_items"))
    has_text = text.isNotNull()
    return per.agg(
        F.sum("_rows").cast("long").alias("n_lists"),
        F.coalesce(F.sum(F.when(~has_text, F.col("_rows"))), F.lit(0)).cast("long").alias("n_null_text"),
        F.coalesce(F.sum(F.when(has_text, F.col("_undecodable"))), F.lit(0)).cast("long").alias("n_undecodable"),
        F.coalesce(F.sum("_empty"), F.lit(0)).cast("long").alias("n_empty"),
        F.coalesce(F.sum("_null_label"), F.lit(0)).cast("long").alias("n_null_label"),
        F.coalesce(F.sum("_positive"), F.lit(0)).cast("long").alias("n_positive"),
        F.coalesce(F.sum("_negative"), F.lit(0)).cast("long").alias("n_negative"),
        F.coalesce(F.sum(F.when(has_text, F.col("_rows") - 1)), F.lit(0)).cast("long").alias("n_repeated"),
        F.max(F.when(F.col("_max_items") >= 0, F.col("_max_items"))).cast("int").alias("max_items"))


# Reference SQL (DuckDB dialect) for the metric and label queries.
CLASSIFIER_METRICS_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE quality = 1 AND 1 - toxic = 1) AS tp,
         count(*) FILTER (WHERE quality = 0 AND 1 - toxic = 1) AS fp,
         count(*) FILTER (WHERE quality = 1 AND 1 - toxic = 0) AS fn,
         count(*) FILTER (WHERE quality = 0 AND 1 - toxic = 0) AS tn,
         count(*) FILTER (WHERE quality IS NULL OR toxic IS NULL) AS n_excluded
  FROM labels)
SELECT tp, fp, fn, tn, tp + fp + fn + tn AS n_examples,
       (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy,
       tp / nullif(tp + fp, 0) AS precision,
       tp / nullif(tp + fn, 0) AS recall,
       2 * (tp / nullif(tp + fp, 0)) * (tp / nullif(tp + fn, 0))
         / nullif(tp / nullif(tp + fp, 0) + tp / nullif(tp + fn, 0), 0) AS f1,
       n_excluded
FROM c
"""

CONFLICTING_LABELS_SQL = """
SELECT vendor, products, count(*) AS n_labels,
       count(*) FILTER (WHERE ground_truth = 1) AS n_positive,
       list_sort(list(list_id)) AS list_ids
FROM labelled_lists
WHERE products IS NOT NULL AND ground_truth IS NOT NULL
GROUP BY vendor, products
HAVING count(*) FILTER (WHERE ground_truth = 1) > 0 AND count(*) FILTER (WHERE ground_truth = 0) > 0
"""

JUDGE_EVAL_ROWS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (request_id) * FROM judge_replies
  WHERE request_kind = 'eval' AND list_id IS NOT NULL
  ORDER BY request_id, attempt DESC, reply_id ASC),
c AS (
  SELECT DISTINCT ON (list_id, model) * FROM r
  ORDER BY list_id, model, requested_at DESC, request_id DESC),
o AS (
  SELECT c.*, CASE WHEN response IS NOT NULL AND json_valid(response) AND json_type(response) = 'OBJECT'
                   THEN CAST(response AS JSON) END AS obj
  FROM c),
f AS (
  SELECT *, json_exists(obj, '$.is_outlier') AS has_flag,
         json_type(obj, '$.is_outlier') AS ft, json_extract(obj, '$.is_outlier') AS fv
  FROM o)
SELECT l.list_id, l.vendor, l.ground_truth, f.model, f.prompt_version,
  CASE WHEN obj IS NULL THEN NULL WHEN NOT has_flag THEN 0
       WHEN ft = 'BOOLEAN' THEN CASE WHEN fv::VARCHAR = 'true' THEN 1 ELSE 0 END
       WHEN ft IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST(fv AS DOUBLE) IN (0, 1)
         THEN CAST(CAST(fv AS DOUBLE) AS INTEGER) END AS model_prediction,
  f.response AS model_response
FROM labelled_lists l JOIN f USING (list_id)
"""

COMPARE_JUDGES_SQL = """
WITH e AS (""" + JUDGE_EVAL_ROWS_SQL + """),
c AS (
  SELECT model, prompt_version,
         count(*) FILTER (WHERE ground_truth = 1 AND model_prediction = 1) AS tp,
         count(*) FILTER (WHERE ground_truth = 0 AND model_prediction = 1) AS fp,
         count(*) FILTER (WHERE ground_truth = 1 AND model_prediction = 0) AS fn,
         count(*) FILTER (WHERE ground_truth = 0 AND model_prediction = 0) AS tn,
         count(*) FILTER (WHERE ground_truth IS NULL OR model_prediction IS NULL) AS n_excluded
  FROM e GROUP BY model, prompt_version)
SELECT model, prompt_version, tp, fp, fn, tn, tp + fp + fn + tn AS n_examples,
       (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy,
       tp / nullif(tp + fp, 0) AS precision,
       tp / nullif(tp + fn, 0) AS recall,
       2 * (tp / nullif(tp + fp, 0)) * (tp / nullif(tp + fn, 0))
         / nullif(tp / nullif(tp + fp, 0) + tp / nullif(tp + fn, 0), 0) AS f1,
       n_excluded
FROM c
"""

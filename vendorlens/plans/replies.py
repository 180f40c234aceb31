"""Jobs over the judge reply log: parse, validate, deduplicate, compare.

All parsing is native (VARIANT) expressions from
:mod:`vendorlens.functions.replies`; the log is never read by Python code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorlens.functions.replies import (
    meets_contract, model_prediction, read_reply, reply_problem)
from vendorlens.functions.text import DESCRIPTION, VENDOR
from vendorlens.plans.screen import scored_purchases
from vendorlens.session import scratch_database
from vendorlens.sources.files import read_table
from vendorlens.sources.tables import overwrite_table


def norm(c: Column) -> Column:
    """Item text as compared between lists: trimmed and lower-cased."""
    return F.lower(F.trim(c))


def _replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "judge_replies")


def final_replies(replies: DataFrame, by: str | list[str] = "request_id",
                  order: list[Column] | None = None) -> DataFrame:
    """One row per ``by``: the highest attempt, then the smallest reply_id.

    ``max_by`` over a struct is a map-side combined aggregate, so a request
    logged many times never collects its rows in one place.
    """
    keys = [by] if isinstance(by, str) else list(by)
    rank = F.struct(*(order or [F.col("attempt"), -F.col("reply_id")]))
    cols = [c for c in replies.columns if c not in keys]
    best = replies.groupBy(*keys).agg(F.max_by(F.struct(*cols), rank).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols]).select(*replies.columns)


def extract_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replies(spark, data_dir).select("reply_id", model_prediction("response").alias("model_prediction"))


def parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    p = F.col("_reply")
    return _replies(spark, data_dir).withColumn("_reply", read_reply("response")).select(
        "reply_id", p["outliers"].alias("outliers"), p["is_outlier"].alias("is_outlier"),
        p["reason"].alias("reason"))


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    problem = reply_problem("response")
    return _replies(spark, data_dir).select(
        "reply_id", problem.isNull().alias("valid"), problem.alias("problem"),
        F.coalesce(F.col("finish_reason") == "length", F.lit(False)).alias("truncated"))


def dedupe_judge_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final reply per request with its attempt and logging counts."""
    r = _replies(spark, data_dir)
    counts = r.groupBy("request_id").agg(F.count_distinct("attempt").alias("n_attempts"),
                                         F.count(F.lit(1)).alias("n_logged"))
    return final_replies(r).join(counts, "request_id").select(*r.columns, "n_attempts", "n_logged")


def verdict_table(replies: DataFrame) -> DataFrame:
    """Saved verdict rows of the final review replies."""
    final = final_replies(replies.where(F.col("request_kind") == "review"))
    p = F.col("_reply")
    return final.withColumn("_reply", read_reply("response")).select(
        "request_id", "vendor", "products", F.col("vendor").alias("output_vendor"), "model", "requested_at",
        p["is_outlier"].alias("is_outlier"), p["reason"].alias("reason"),
        p["outliers"].alias("outlier_item"), p["error"].alias("error"))


def verdicts(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Flatten the final review replies and overwrite the verdict table."""
    target = table or f"{scratch_database(spark)}.verdicts"
    return overwrite_table(verdict_table(_replies(spark, data_dir)), target)


def verdict_outlier_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per outlier named in a final review verdict."""
    final = final_replies(_replies(spark, data_dir).where(F.col("request_kind") == "review"))
    p = read_reply("response")
    return (final.select("request_id", "vendor", "model", p["outliers"].alias("_o"))
            .select("request_id", "vendor", "model", F.posexplode("_o").alias("position", "outlier_item"))
            .withColumn("position", F.col("position").cast("int")))


def hallucinated_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named outliers that were not exactly an item sent to the judge."""
    p = read_reply("response")
    items = (_replies(spark, data_dir)
             .select("reply_id", "request_kind", "model", "products", p["outliers"].alias("_o"))
             .select("reply_id", "request_kind", "model", "products",
                     F.posexplode("_o").alias("position", "outlier_item")))
    exact = F.array_contains("products", F.col("outlier_item"))
    loose = F.exists("products", lambda x: norm(x) == norm(F.col("outlier_item")))
    kind = (F.when(F.coalesce(exact, F.lit(False)), F.lit("exact"))
            .when(F.coalesce(loose, F.lit(False)), F.lit("loose")).otherwise(F.lit("unsent")))
    return (items.withColumn("kind", kind).where(F.col("kind") != "exact")
            .select("reply_id", "request_kind", "model", F.col("position").cast("int").alias("position"),
                    "outlier_item", "kind"))


def judge_call_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls, failures, truncations, contract breaches and latency per judge
    model and prompt version."""
    r = _replies(spark, data_dir)
    per_request = (r.groupBy("model", "prompt_version", "request_id")
                   .agg(F.count_distinct("attempt").alias("_attempts")))
    requests = per_request.groupBy("model", "prompt_version").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(F.col("_attempts") > 1).alias("n_retried"))
    replies = r.groupBy("model", "prompt_version").agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.count_if(F.startswith(F.col("response"), F.lit("Error:"))).alias("n_errors"),
        F.count_if(F.col("response").isNull()).alias("n_null"),
        F.count_if(F.col("finish_reason") == "length").alias("n_truncated"),
        F.count_if(meets_contract("response")).alias("n_valid"),
        F.percentile(F.col("latency_ms").cast("double"), F.lit(0.5)).alias("latency_p50"),
        F.percentile(F.col("latency_ms").cast("double"), F.lit(0.95)).alias("latency_p95"))
    return (replies.join(requests, ["model", "prompt_version"])
            .select("model", "prompt_version", "n_replies", "n_requests", "n_retried", "n_errors", "n_null",
                    "n_truncated", "n_valid", "latency_p50", "latency_p95"))


def screen_judge_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewed vendor and judge model: screen-flagged products, judge
    outliers and their overlap, compared trimmed and lower-cased."""
    scored = scored_purchases(spark, data_dir, columns=[], with_vectors=False)
    screen = (scored.where(F.col("is_anomaly") & F.col(DESCRIPTION).isNotNull())
              .groupBy(F.col(VENDOR).alias("vendor"))
              .agg(F.collect_set(norm(F.col(DESCRIPTION))).alias("_screen")))
    reviews = _replies(spark, data_dir).where(F.col("request_kind") == "review")
    latest = final_replies(reviews, by=["vendor", "model"],
                           order=[F.col("requested_at"), F.col("attempt"), -F.col("reply_id")])
    p = F.col("_reply")
    judged = latest.withColumn("_reply", read_reply("response")).select("vendor", "model",
                           F.when(p["error"].isNull(), F.array_distinct(F.transform(
                               F.coalesce(p["outliers"], F.array().cast("array<string>")), norm)))
                           .alias("_judge"),
                           p["is_outlier"].alias("judge_flag"))
    joined = judged.join(screen, "vendor", "left")
    empty = F.array().cast("array<string>")
    s_items = F.coalesce(F.col("_screen"), empty)
    j_items = F.coalesce(F.col("_judge"), empty)
    return joined.select(
        "vendor", "model",
        F.size(s_items).cast("long").alias("n_screen"),
        F.size(j_items).cast("long").alias("n_judge"),
        F.size(F.array_intersect(s_items, j_items)).cast("long").alias("n_both"),
        "judge_flag")


# Reference SQL (DuckDB dialect): final reply per request.
DEDUPE_JUDGE_RETRIES_SQL = """
WITH c AS (SELECT request_id, count(DISTINCT attempt) AS n_attempts, count(*) AS n_logged
           FROM judge_replies GROUP BY request_id),
f AS (SELECT DISTINCT ON (request_id) * FROM judge_replies ORDER BY request_id, attempt DESC, reply_id ASC)
SELECT f.*, c.n_attempts, c.n_logged FROM f JOIN c USING (request_id)
"""

# Reference SQL (DuckDB dialect) for reading replies: a reply counts only
# when the whole text is valid JSON and an object.
_REPLY_OBJECTS_SQL = """
WITH o AS (
  SELECT reply_id,
         CASE WHEN response IS NOT NULL AND json_valid(response) AND json_type(response) = 'OBJECT'
              THEN CAST(response AS JSON) END AS obj
  FROM judge_replies),
f AS (
  SELECT reply_id, obj, json_exists(obj, '$.is_outlier') AS has_flag,
         json_type(obj, '$.is_outlier') AS ft, json_extract(obj, '$.is_outlier') AS fv,
         json_type(obj, '$.outliers') = 'ARRAY'
           AND coalesce(list_bool_and(list_transform(json_extract(obj, '$.outliers[*]'),
                                                     lambda x: json_type(x) = 'VARCHAR')), true) AS outliers_ok
  FROM o)
"""

_FLAG_SQL = """CASE WHEN ft = 'BOOLEAN' THEN CASE WHEN fv::VARCHAR = 'true' THEN 1 ELSE 0 END
       WHEN ft IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST(fv AS DOUBLE) IN (0, 1)
         THEN CAST(CAST(fv AS DOUBLE) AS INTEGER) END"""

EXTRACT_PREDICTION_SQL = _REPLY_OBJECTS_SQL + f"""
SELECT reply_id,
  CASE WHEN obj IS NULL THEN NULL WHEN NOT has_flag THEN 0 ELSE {_FLAG_SQL} END AS model_prediction
FROM f
"""

PARSE_RESPONSES_SQL = _REPLY_OBJECTS_SQL + f"""
SELECT reply_id,
  CASE WHEN outliers_ok THEN json_extract_string(obj, '$.outliers[*]') END AS outliers,
  {_FLAG_SQL} AS is_outlier,
  CASE WHEN json_type(obj, '$.reason') = 'VARCHAR' THEN json_extract_string(obj, '$.reason') END AS reason
FROM f
"""

VALIDATE_RESPONSES_SQL = """
WITH o AS (
  SELECT reply_id, response, finish_reason,
         CASE WHEN response IS NOT NULL AND json_valid(response) AND json_type(response) = 'OBJECT'
              THEN CAST(response AS JSON) END AS obj
  FROM judge_replies),
f AS (
  SELECT *, json_exists(obj, '$.is_outlier') AS has_flag,
         json_type(obj, '$.is_outlier') AS ft, json_extract(obj, '$.is_outlier') AS fv,
         json_type(obj, '$.outliers') = 'ARRAY'
           AND coalesce(list_bool_and(list_transform(json_extract(obj, '$.outliers[*]'),
                                                     lambda x: json_type(x) = 'VARCHAR')), true) AS outliers_ok
  FROM o),
p AS (
  SELECT reply_id, finish_reason,
    CASE WHEN response IS NULL THEN 'no_response'
         WHEN NOT json_valid(response) THEN 'not_json'
         WHEN obj IS NULL THEN 'not_object'
         WHEN NOT json_exists(obj, '$.outliers') THEN 'missing_outliers'
         WHEN NOT outliers_ok THEN 'bad_outliers'
         WHEN NOT json_exists(obj, '$.reason') THEN 'missing_reason'
         WHEN json_type(obj, '$.reason') <> 'VARCHAR' THEN 'bad_reason'
         WHEN has_flag AND NOT coalesce(ft IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                                        AND CAST(fv AS DOUBLE) IN (0, 1), false) THEN 'bad_flag'
    END AS problem
  FROM f)
SELECT reply_id, problem IS NULL AS valid, problem, coalesce(finish_reason = 'length', false) AS truncated
FROM p
"""

VERDICT_OUTLIER_ITEMS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (request_id) * FROM judge_replies WHERE request_kind = 'review'
  ORDER BY request_id, attempt DESC, reply_id ASC),
o AS (
  SELECT request_id, vendor, model,
         CASE WHEN response IS NOT NULL AND json_valid(response) AND json_type(response) = 'OBJECT'
              THEN CAST(response AS JSON) END AS obj
  FROM r),
l AS (
  SELECT request_id, vendor, model, json_extract_string(obj, '$.outliers[*]') AS items
  FROM o
  WHERE json_type(obj, '$.outliers') = 'ARRAY'
    AND coalesce(list_bool_and(list_transform(json_extract(obj, '$.outliers[*]'),
                                              lambda x: json_type(x) = 'VARCHAR')), true))
SELECT request_id, vendor, model, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS position,
       unnest(items) AS outlier_item
FROM l
"""

HALLUCINATED_OUTLIERS_SQL = """
WITH o AS (
  SELECT reply_id, request_kind, model, products,
         CASE WHEN response IS NOT NULL AND json_valid(response) AND json_type(response) = 'OBJECT'
              THEN CAST(response AS JSON) END AS obj
  FROM judge_replies),
l AS (
  SELECT reply_id, request_kind, model, products, json_extract_string(obj, '$.outliers[*]') AS items
  FROM o
  WHERE json_type(obj, '$.outliers') = 'ARRAY'
    AND coalesce(list_bool_and(list_transform(json_extract(obj, '$.outliers[*]'),
                                              lambda x: json_type(x) = 'VARCHAR')), true)),
e AS (
  SELECT reply_id, request_kind, model, products,
         CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS position, unnest(items) AS outlier_item
  FROM l),
k AS (
  SELECT *, CASE WHEN list_contains(products, outlier_item) THEN 'exact'
                 WHEN coalesce(list_bool_or(list_transform(products,
                        lambda x: lower(trim(x)) = lower(trim(outlier_item)))), false) THEN 'loose'
                 ELSE 'unsent' END AS kind
  FROM e)
SELECT reply_id, request_kind, model, position, outlier_item, kind FROM k WHERE kind <> 'exact'
"""

VERDICTS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (request_id) * FROM judge_replies WHERE request_kind = 'review'
  ORDER BY request_id, attempt DESC, reply_id ASC),
o AS (
  SELECT *, CASE WHEN response IS NOT NULL AND json_valid(response) AND json_type(response) = 'OBJECT'
                 THEN CAST(response AS JSON) END AS obj
  FROM r),
f AS (
  SELECT *, json_type(obj, '$.is_outlier') AS ft, json_extract(obj, '$.is_outlier') AS fv,
         json_type(obj, '$.outliers') = 'ARRAY'
           AND coalesce(list_bool_and(list_transform(json_extract(obj, '$.outliers[*]'),
                                                     lambda x: json_type(x) = 'VARCHAR')), true) AS outliers_ok
  FROM o)
SELECT request_id, vendor, products, vendor AS output_vendor, model, requested_at,
  CASE WHEN ft = 'BOOLEAN' THEN CASE WHEN fv::VARCHAR = 'true' THEN 1 ELSE 0 END
       WHEN ft IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST(fv AS DOUBLE) IN (0, 1)
         THEN CAST(CAST(fv AS DOUBLE) AS INTEGER) END AS is_outlier,
  CASE WHEN json_type(obj, '$.reason') = 'VARCHAR' THEN json_extract_string(obj, '$.reason') END AS reason,
  CASE WHEN outliers_ok THEN json_extract_string(obj, '$.outliers[*]') END AS outlier_item,
  CASE WHEN response IS NULL THEN 'no response'
       WHEN obj IS NOT NULL THEN NULL
       WHEN starts_with(response, 'Error:') THEN response
       ELSE 'unparsable' END AS error
FROM f
"""

JUDGE_CALL_STATS_SQL = """
WITH v AS (
  SELECT j.*, c.valid FROM judge_replies j
  JOIN (""" + VALIDATE_RESPONSES_SQL + """) c USING (reply_id)),
q AS (
  SELECT model, prompt_version, request_id, count(DISTINCT attempt) AS attempts
  FROM judge_replies GROUP BY ALL)
SELECT v.model, v.prompt_version, count(*) AS n_replies,
       (SELECT count(*) FROM q WHERE q.model = v.model AND q.prompt_version = v.prompt_version) AS n_requests,
       (SELECT count(*) FROM q WHERE q.model = v.model AND q.prompt_version = v.prompt_version
                                 AND q.attempts > 1) AS n_retried,
       count(*) FILTER (WHERE starts_with(response, 'Error:')) AS n_errors,
       count(*) FILTER (WHERE response IS NULL) AS n_null,
       count(*) FILTER (WHERE finish_reason = 'length') AS n_truncated,
       count(*) FILTER (WHERE valid) AS n_valid,
       quantile_cont(latency_ms, 0.5) AS latency_p50,
       quantile_cont(latency_ms, 0.95) AS latency_p95
FROM v GROUP BY v.model, v.prompt_version
"""

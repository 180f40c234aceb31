"""Stage four: review flagged vendors with a language-model judge.

The cascade: only vendors with a flagged line are sent. Each such vendor's
product list is the sorted set of distinct descriptions over all its lines
(``collect_set`` merges map-side, so a vendor with many lines costs one
entry per distinct product). The prompt is built by native expressions, the
judge is called once per list in a pandas UDF, raw replies are materialised,
then parsed and saved.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendorlens.functions.lists import DEFAULT_PROMPT_TEMPLATE, render_prompt, split_template
from vendorlens.functions.replies import read_reply
from vendorlens.functions.text import DESCRIPTION, VENDOR, joined_length
from vendorlens.operators.judges import call_judge, deny_list_judge
from vendorlens.plans.screen import scored_purchases
from vendorlens.session import materialize, scratch_database
from vendorlens.sources.files import read_table
from vendorlens.sources.tables import overwrite_table, table_exists

# Batches' worth of items that are cut into batches together.
SHARE_BATCHES = 16
# Share of the lists judged so far that a stopped review may have to judge again.
SAVED_SHARE = 0.25
# Hashes of vendors that are dealt to the saves of a review.
PLACES = 1 << 40


def product_lists(scored: DataFrame) -> DataFrame:
    """(vendor, products) for every vendor with a flagged line; products are
    the distinct non-NULL descriptions of all its lines, sorted."""
    per = scored.groupBy(VENDOR).agg(F.count_if(F.col("is_anomaly")).alias("_flagged"),
                                     F.array_sort(F.collect_set(DESCRIPTION)).alias("products"))
    return per.where(F.col("_flagged") > 0).select(F.col(VENDOR).alias("vendor"), "products")


def vendor_product_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_lists(scored_purchases(spark, data_dir, columns=[], with_vectors=False))


def review_budget(spark: SparkSession, data_dir: str, max_vendors: int | None = 100) -> DataFrame:
    """The first ``max_vendors`` lists by vendor name, for trial runs; no cap
    when ``max_vendors`` is None."""
    lists = vendor_product_lists(spark, data_dir)
    if max_vendors is not None:
        lists = lists.orderBy("vendor").limit(max_vendors)
    return lists.withColumn("rank", F.row_number().over(Window.orderBy("vendor")).cast("int"))


def oversized_product_lists(spark: SparkSession, data_dir: str, max_chars: int = 8000) -> DataFrame:
    """Vendors whose joined product list exceeds ``max_chars`` characters."""
    po = read_table(spark, data_dir, "purchase_orders").where(F.col(VENDOR).isNotNull())
    per = po.groupBy(VENDOR).agg(F.collect_set(DESCRIPTION).alias("_items"))
    return (per.select(VENDOR, F.size("_items").cast("long").alias("n_items"),
                       joined_length("_items").cast("long").alias("list_chars"),
                       F.coalesce(F.array_max(F.transform("_items", lambda x: F.char_length(x))),
                                  F.lit(0)).cast("int").alias("longest_item"))
            .where(F.col("list_chars") > max_chars))


def review_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (vendor, products) pairs of logged review requests."""
    replies = read_table(spark, data_dir, "judge_replies")
    return replies.where(F.col("request_kind") == "review").select("vendor", "products").distinct()


def render_prompts(spark: SparkSession, data_dir: str, template: str = DEFAULT_PROMPT_TEMPLATE) -> DataFrame:
    """The judge prompt of every logged review list."""
    return review_pairs(spark, data_dir).withColumn("prompt", render_prompt("products", template))


def judge_lists(lists: DataFrame, judge, template: str = DEFAULT_PROMPT_TEMPLATE) -> DataFrame:
    """Judge every (vendor, products) row once: response, error and
    model_prediction appended."""
    return call_judge(lists, judge, render_prompt("products", template), F.col("products"))


def judge_batch(spark: SparkSession, data_dir: str, judge=None) -> DataFrame:
    """Each logged review list sent once to ``judge`` (the deny-list
    stand-in over the catalogue's off-domain groups by default)."""
    judge = judge or deny_list_judge(read_table(spark, data_dir, "product_groups"))
    out = judge_lists(review_pairs(spark, data_dir), judge)
    return out.select("vendor", "products", "response", "model_prediction", "error")


def judge_errors(spark: SparkSession, data_dir: str, fail_on: str = "kayak") -> DataFrame:
    """As :func:`judge_batch` with a judge that fails on one item: failed
    calls stay in their row with the error text."""
    judge = deny_list_judge(read_table(spark, data_dir, "product_groups"), raise_on=fail_on)
    out = judge_lists(review_pairs(spark, data_dir), judge)
    return out.select("vendor", "products", F.col("error").isNotNull().alias("failed"), "model_prediction", "error")


def verdict_rows(judged: DataFrame) -> DataFrame:
    """Parsed verdict per judged list; outliers stay an array."""
    p = F.col("_reply")
    return judged.withColumn("_reply", read_reply("response")).select(
        "vendor", "products", F.col("vendor").alias("output_vendor"),
        p["is_outlier"].alias("is_outlier"), p["reason"].alias("reason"),
        p["outliers"].alias("outlier_item"), "model_prediction", F.coalesce("error", p["error"]).alias("error"), "response")


def review_flagged_vendors(spark: SparkSession, data_dir: str, judge=None,
                           table: str | None = None, scored: DataFrame | None = None) -> DataFrame:
    """Stage four as a job: judge each flagged vendor once and overwrite the
    verdict table with one row per vendor."""
    judge = judge or deny_list_judge(read_table(spark, data_dir, "product_groups"))
    if scored is None:
        scored = scored_purchases(spark, data_dir, columns=[], with_vectors=False)
    verdicts = verdict_rows(judge_lists(product_lists(scored), judge)).drop("response")
    target = table or f"{scratch_database(spark)}.vendor_verdicts"
    return overwrite_table(verdicts, target)


def review_saved(spark: SparkSession, database: str, judge) -> DataFrame:
    """Review the flagged vendors of ``database``'s saved ``scored_purchases``,
    without screening again.

    The judge's raw replies are saved as ``judge_replies`` before any is parsed;
    the parsed verdicts, one for each vendor, as ``vendor_verdicts``.
    """
    judged = judge_lists(product_lists(spark.table(f"{database}.scored_purchases")), judge)
    replies = overwrite_table(judged.select("vendor", "products", "response", "error"), f"{database}.judge_replies")
    parsed = replies.withColumn("_reply", read_reply("response"))
    verdicts = parsed.select("vendor", "products", "response", F.col("_reply.outliers").alias("outlier_item"),
                             F.col("_reply.is_outlier").alias("is_outlier"),
                             F.coalesce("error", "_reply.error").alias("error"))
    return overwrite_table(verdicts, f"{database}.vendor_verdicts")


def _fill_batches(max_chars: int):
    """Cut items into batches whose lines fit ``max_chars``. Items of one vendor
    and share follow each other; only the batch being filled is held."""
    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, batch, size = None, [], 0
        for frame in frames:
            rows = []
            for *group, item in zip(frame["vendor"], frame["share"], frame["item"]):
                if batch and (group != last or size + 1 + len(item) > max_chars):
                    rows.append((last[0], batch))
                    batch, size = [], 0
                size += len(item) + bool(batch)
                batch.append(item)
                last = group
            yield pd.DataFrame(rows, columns=["vendor", "products"])
        if batch:
            yield pd.DataFrame([(last[0], batch)], columns=["vendor", "products"])

    return fill


def product_batches(scored: DataFrame, max_chars: int = 8000) -> DataFrame:
    """(vendor, products) for parts of each flagged vendor's product list.

    Every distinct description is in one part. A part's items, joined by line
    breaks, have at most ``max_chars`` characters; a longer item is a part of its
    own. No list is ever put together whole: a vendor's items are first dealt by
    their hash into shares of about ``SHARE_BATCHES`` batches.
    """
    vendors = scored.where("is_anomaly").select(VENDOR).distinct()
    items = (scored.where(F.col(DESCRIPTION).isNotNull()).join(vendors, VENDOR, "left_semi")
             .select(F.col(VENDOR).alias("vendor"), F.col(DESCRIPTION).alias("item")).distinct())
    sizes = items.groupBy("vendor").agg(F.ceil(F.sum(F.char_length("item") + 1) / (max_chars * SHARE_BATCHES)).alias("shares"))
    shares = (items.join(sizes, "vendor").select("vendor", F.pmod(F.xxhash64("item"), "shares").alias("share"), "item")
              .repartition("vendor", "share").sortWithinPartitions("vendor", "share", "item"))
    return shares.mapInPandas(_fill_batches(max_chars), "vendor string, products array<string>")


def merge_verdicts(replies: DataFrame) -> DataFrame:
    """One verdict for each vendor from the replies to the parts of its list."""
    parsed = replies.withColumn("_reply", read_reply("response")).withColumn("_error", F.coalesce("error", "_reply.error"))
    merged = parsed.groupBy("vendor").agg(
        F.sum(F.size("products")).alias("n_items"), F.count(F.lit(1)).cast("int").alias("n_batches"),
        F.array_sort(F.flatten(F.collect_list("_reply.outliers"))).alias("outlier_item"),
        F.coalesce(F.max("_reply.is_outlier"), F.lit(0)).alias("is_outlier"), F.min("_error").alias("error"))
    return merged.select("vendor", "n_items", "n_batches", "outlier_item", "is_outlier", "error")


def review_in_batches(spark: SparkSession, data_dir: str, judge=None, max_chars: int = 8000,
                      table: str | None = None, scored: DataFrame | None = None) -> DataFrame:
    """Judge flagged vendors' lists in parts that fit a prompt, one verdict each.

    Each part's raw reply is saved in ``table`` first. A part whose call fails
    leaves its message in the vendor's verdict; the other parts still count.
    """
    judge = judge or deny_list_judge(read_table(spark, data_dir, "product_groups"))
    if scored is None:
        scored = scored_purchases(spark, data_dir, columns=[], with_vectors=False)
    judged = judge_lists(materialize(product_batches(scored, max_chars)), judge)
    replies = overwrite_table(judged.select("vendor", "products", "response", "error"),
                              table or f"{scratch_database(spark)}.batch_replies")
    return merge_verdicts(replies)


RESUME_COLUMNS = ["vendor", "products", "is_outlier", "outlier_item", "model_prediction", "error"]


def save_sizes(lists: int, lists_per_save: int) -> Iterator[int]:
    """How many of ``lists`` to judge before each save: ``lists_per_save``, or a
    ``SAVED_SHARE`` of those done if that is more."""
    done = 0
    while done < lists:
        size = min(max(lists_per_save, int(done * SAVED_SHARE)), lists - done)
        yield size
        done += size


def resume_review_into(spark: SparkSession, lists: DataFrame, judge, table: str, lists_per_save: int = 16) -> DataFrame:
    """Judge the lists whose vendor has no saved verdict in ``table``, and save
    verdicts and raw replies after about ``lists_per_save`` of them, later after a
    quarter of those judged so far.

    A stopped run loses no more calls than that, and a review of many vendors takes
    few saves. A restart skips every vendor already saved (even one whose verdict
    holds an error), so each vendor ends with exactly one verdict.
    """
    if table_exists(spark, table):
        lists = lists.join(spark.table(table).select("vendor"), "vendor", "left_anti")
    place = F.pmod(F.xxhash64("vendor"), F.lit(PLACES))
    lists = materialize(lists)
    total, first, done = lists.count(), 0, 0
    for size in save_sizes(total, lists_per_save):
        done += size
        last = PLACES * done // total
        todo = lists.where((place >= first) & (place < last))
        verdict_rows(judge_lists(todo, judge)).select(*RESUME_COLUMNS, "response").write.format("parquet").mode("append").saveAsTable(table)
        first = last
    return spark.table(table).select(*RESUME_COLUMNS)


def resume_review(spark: SparkSession, data_dir: str, judge=None, table: str | None = None) -> DataFrame:
    """Finish the review into ``table`` (a fresh one by default)."""
    judge = judge or deny_list_judge(read_table(spark, data_dir, "product_groups"))
    lists = product_lists(scored_purchases(spark, data_dir, columns=[], with_vectors=False))
    target = table or f"{scratch_database(spark)}.review_{uuid.uuid4().hex[:8]}"
    return resume_review_into(spark, lists, judge, target)


# Reference SQL (DuckDB dialect): list sizes per vendor.
OVERSIZED_PRODUCT_LISTS_SQL = """
WITH d AS (
  SELECT DISTINCT VENDOR_NAME, PSG_Description FROM purchase_orders
  WHERE VENDOR_NAME IS NOT NULL AND PSG_Description IS NOT NULL),
v AS (SELECT DISTINCT VENDOR_NAME FROM purchase_orders WHERE VENDOR_NAME IS NOT NULL),
s AS (
  SELECT v.VENDOR_NAME, count(d.PSG_Description) AS n_items,
         coalesce(sum(length(d.PSG_Description)), 0) AS chars,
         coalesce(max(length(d.PSG_Description)), 0) AS longest_item
  FROM v LEFT JOIN d USING (VENDOR_NAME) GROUP BY v.VENDOR_NAME)
SELECT VENDOR_NAME, n_items,
       CASE WHEN n_items = 0 THEN 0 ELSE chars + n_items - 1 END AS list_chars,
       CAST(longest_item AS INTEGER) AS longest_item
FROM s WHERE CASE WHEN n_items = 0 THEN 0 ELSE chars + n_items - 1 END > 8000
"""


def _sql_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


# Reference SQL (DuckDB dialect): the default prompt of every logged review
# list, the template's text around the placeholder written as literals.
RENDER_PROMPT_SQL = """
SELECT DISTINCT vendor, products,
       {head} || array_to_string(list_filter(products, lambda x: x IS NOT NULL), chr(10)) || {tail} AS prompt
FROM judge_replies WHERE request_kind = 'review'
""".format(head=_sql_literal(split_template(DEFAULT_PROMPT_TEMPLATE)[0]),
           tail=_sql_literal(split_template(DEFAULT_PROMPT_TEMPLATE)[1]))

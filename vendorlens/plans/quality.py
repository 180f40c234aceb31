"""Data-quality jobs over the raw purchase lines and the embedding cache.

Purchase extracts repeat lines verbatim, re-extract corrected lines under
the same line_id, arrive late, and key vendor names with case and space
variants. These jobs profile, deduplicate, merge and quarantine such lines
with plain aggregates, so each is one or two shuffles whatever the size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorlens.functions.text import DESCRIPTION, TEXT, VENDOR, embedding_text, vendor_key
from vendorlens.operators.joins import join_small
from vendorlens.schemas import PURCHASE_COLUMNS
from vendorlens.session import scratch_database
from vendorlens.sources.files import read_table
from vendorlens.sources.tables import overwrite_table
from vendorlens.sources.vectors import DEFAULT_MODEL, latest_usable, quarantine_rows, usable

LATE_DAYS = 30


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchase_orders")


def is_late(days: int = LATE_DAYS):
    """extracted_at more than ``days`` days after the start of order_date."""
    start = F.col("order_date").cast("timestamp")
    return F.col("extracted_at") > start + F.make_dt_interval(F.lit(days))


def distinct_lines(purchases: DataFrame) -> DataFrame:
    """One row per distinct line with its number of copies (NULL equals NULL
    in grouping)."""
    return purchases.groupBy(*PURCHASE_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def dedupe_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_lines(_purchases(spark, data_dir))


def table_scan(spark: SparkSession, data_dir: str, table: str = "purchase_orders", n: int = 5) -> DataFrame:
    """The first ``n`` rows of a named table in (line_id, extracted_at)
    order. An unknown name raises."""
    df = read_table(spark, data_dir, table)
    return df.orderBy("line_id", "extracted_at").limit(n)


def vendor_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor names that differ only in case or edge spaces."""
    po = _purchases(spark, data_dir).where(F.col(VENDOR).isNotNull())
    per_name = po.groupBy(VENDOR).agg(F.count(F.lit(1)).alias("_rows"),
                                      F.collect_set("vendor_id").alias("_ids"))
    per_key = per_name.groupBy(vendor_key(F.col(VENDOR)).alias("vendor_key")).agg(
        F.array_sort(F.collect_list(VENDOR)).alias("variants"),
        F.sum("_rows").cast("long").alias("n_rows"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_ids")))).cast("long").alias("n_vendor_ids"))
    return per_key.where(F.size("variants") >= 2)


def purchase_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row of missing fields, repeats, corrections, late lines
    and vendor name variants.

    Lines are grouped once by all columns (copies) and once by line_id
    (versions); the name figures come from the distinct names.
    """
    po = _purchases(spark, data_dir)
    lines = distinct_lines(po)
    per_line = lines.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("_versions"),
        F.sum("n_copies").alias("_rows"),
        F.sum(F.when(F.col(VENDOR).isNull(), F.col("n_copies"))).alias("_null_vendor"),
        F.sum(F.when(F.col(DESCRIPTION).isNull(), F.col("n_copies"))).alias("_null_description"),
        F.sum(F.when(F.col("quantity").isNull(), F.col("n_copies"))).alias("_null_quantity"),
        F.sum(F.when(F.col("psg_code").isNull(), F.col("n_copies"))).alias("_null_psg_code"),
        F.sum(F.when(F.col("quantity") < 0, F.col("n_copies"))).alias("_credit"),
        F.sum(F.when(is_late(), F.col("n_copies"))).alias("_late"))

    def total(c: str):
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    summary = per_line.agg(
        total("_rows").alias("n_rows"), total("_null_vendor").alias("n_null_vendor"),
        total("_null_description").alias("n_null_description"), total("_null_quantity").alias("n_null_quantity"),
        total("_null_psg_code").alias("n_null_psg_code"), total("_credit").alias("n_credit"),
        (total("_rows") - total("_versions")).alias("n_exact_repeats"),
        F.count_if(F.col("_versions") > 1).alias("n_corrected_lines"),
        total("_late").alias("n_late"))
    names = (po.where(F.col(VENDOR).isNotNull()).select(VENDOR).distinct()
             .agg((F.count(F.lit(1)) - F.count_distinct(vendor_key(F.col(VENDOR)))).alias("n_name_variants")))
    return summary.unionByName(names, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ["n_rows", "n_null_vendor", "n_null_description", "n_null_quantity",
                                      "n_null_psg_code", "n_credit", "n_exact_repeats", "n_corrected_lines",
                                      "n_late", "n_name_variants"]])


def category_mix_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each vendor's lines per product category."""
    po = _purchases(spark, data_dir).where(F.col(VENDOR).isNotNull())
    groups = read_table(spark, data_dir, "product_groups").select("psg_code", "category")
    per = (join_small(po.select(VENDOR, "psg_code"), groups, "psg_code", how="left")
           .groupBy(VENDOR, "category").agg(F.count(F.lit(1)).alias("n_rows")))
    totals = per.groupBy(VENDOR).agg(F.sum("n_rows").alias("_total"))
    return (per.join(totals, VENDOR)
            .select(VENDOR, "category", "n_rows", (F.col("n_rows") / F.col("_total")).alias("share")))


def catalogue_category_screen(spark: SparkSession, data_dir: str, category: str = "off_domain") -> DataFrame:
    """Purchase lines booked to a product group of ``category``."""
    po = _purchases(spark, data_dir)
    groups = (read_table(spark, data_dir, "product_groups")
              .where(F.col("category") == category).select("psg_code", "psg_name"))
    return (join_small(po, groups, "psg_code")
            .select("line_id", VENDOR, "psg_code", "psg_name", DESCRIPTION, "order_date"))


def approx_vendor_counts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct vendors, texts and groups per order month, estimated with
    HyperLogLog++ sketches (relative standard deviation ``rsd``)."""
    po = _purchases(spark, data_dir).withColumn("month", F.trunc("order_date", "month"))
    return po.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(VENDOR, rsd).alias("approx_vendors"),
        F.approx_count_distinct(embedding_text(), rsd).alias("approx_texts"),
        F.approx_count_distinct("psg_code", rsd).alias("approx_groups"))


def latest_text_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_usable(read_table(spark, data_dir, "text_vectors"))


def texts_to_embed(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Distinct purchase texts without a usable vector for ``model``."""
    texts = (_purchases(spark, data_dir).select(embedding_text().alias(TEXT)).where(F.col(TEXT).isNotNull())
             .groupBy(TEXT).agg(F.count(F.lit(1)).alias("n_rows")))
    cache = (read_table(spark, data_dir, "text_vectors").where(F.col("model") == model)
             .groupBy(TEXT).agg(F.max(usable().cast("int")).alias("_usable")))
    return (texts.join(cache, TEXT, "left")
            .where(F.coalesce(F.col("_usable"), F.lit(0)) == 0)
            .select(TEXT, "n_rows",
                    F.when(F.col("_usable").isNull(), F.lit("missing")).otherwise(F.lit("invalid")).alias("reason")))


def vector_quality_quarantine(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Write the unusable cache rows, with their reason, to a quarantine
    table and return it."""
    bad = quarantine_rows(read_table(spark, data_dir, "text_vectors"))
    target = table or f"{scratch_database(spark)}.text_vector_quarantine"
    return overwrite_table(bad, target)


def bad_line_reason():
    """Why a line cannot be screened: NULL or blank vendor or description."""
    def blank(c: str):
        return F.col(c).isNull() | (F.trim(F.col(c)) == "")

    return (F.when(blank(VENDOR), F.lit("missing_vendor"))
            .when(blank(DESCRIPTION), F.lit("missing_description")))


def ingest_purchase_orders(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Read the raw lines with the declared schema, quarantine unusable
    lines with a reason, and write the clean, deduplicated table."""
    raw = _purchases(spark, data_dir).withColumn("_reason", bad_line_reason())
    db = database or scratch_database(spark)
    overwrite_table(raw.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason"),
                    f"{db}.purchase_quarantine")
    clean = raw.where(F.col("_reason").isNull()).select(*PURCHASE_COLUMNS).distinct()
    return overwrite_table(clean, f"{db}.purchase_orders_clean")


def latest_versions(lines: DataFrame) -> DataFrame:
    """One row per line_id: its row with the greatest extracted_at."""
    cols = [c for c in PURCHASE_COLUMNS if c != "line_id"]
    best = lines.groupBy("line_id").agg(F.max_by(F.struct(*cols), F.col("extracted_at")).alias("_r"))
    return best.select("line_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def merge_extract(spark: SparkSession, table: str, extract: DataFrame) -> DataFrame:
    """Merge one extract into the current-lines table keyed by line_id.

    The result per line_id is the newest of the stored row and the
    extract's rows; merging the same extract again changes nothing.
    """
    from vendorlens.sources.tables import swap_in, table_exists

    incoming = extract.select(*PURCHASE_COLUMNS)
    if not table_exists(spark, table):
        latest_versions(incoming).write.format("parquet").saveAsTable(table)
        return spark.table(table)
    current = spark.table(table).select(*PURCHASE_COLUMNS)
    touched = incoming.select("line_id").distinct()
    untouched = current.join(touched, "line_id", "left_anti")
    updated = latest_versions(current.join(touched, "line_id", "left_semi").unionByName(incoming))
    return swap_in(spark, table, untouched.unionByName(updated))


def upsert_purchase_corrections(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Merge the purchase lines as ``batches`` extracts, split by extraction
    time, into a fresh current-lines table."""
    po = _purchases(spark, data_dir)
    table = f"{scratch_database(spark)}.purchase_lines_current"
    bounds = po.agg(F.min("extracted_at").alias("lo"), F.max("extracted_at").alias("hi")).first()
    if bounds["lo"] is None:
        latest_versions(po).write.format("parquet").saveAsTable(table)
        return spark.table(table)
    lo, hi = bounds["lo"], bounds["hi"]
    step = (hi - lo) / batches
    for i in range(batches):
        start = lo + step * i
        batch = po.where(F.col("extracted_at") >= F.lit(start))
        if i < batches - 1:
            batch = batch.where(F.col("extracted_at") < F.lit(lo + step * (i + 1)))
        merge_extract(spark, table, batch)
    return spark.table(table)


# Reference SQL (DuckDB dialect) for the queries above, over tables
# registered under their own names; tests compare each job with it.
PURCHASE_COLUMN_LIST = ", ".join(PURCHASE_COLUMNS)

DEDUPE_PURCHASES_SQL = f"""
SELECT {PURCHASE_COLUMN_LIST}, count(*) AS n_copies
FROM purchase_orders GROUP BY ALL
"""

TABLE_SCAN_SQL = """
SELECT * FROM purchase_orders ORDER BY line_id, extracted_at LIMIT 5
"""

VENDOR_NAME_VARIANTS_SQL = """
SELECT lower(trim(VENDOR_NAME)) AS vendor_key,
       list_sort(list(DISTINCT VENDOR_NAME)) AS variants,
       count(*) AS n_rows,
       count(DISTINCT vendor_id) AS n_vendor_ids
FROM purchase_orders WHERE VENDOR_NAME IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT VENDOR_NAME) >= 2
"""

PURCHASE_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM purchase_orders),
v AS (SELECT line_id FROM d GROUP BY line_id HAVING count(*) > 1)
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE VENDOR_NAME IS NULL) AS n_null_vendor,
       count(*) FILTER (WHERE PSG_Description IS NULL) AS n_null_description,
       count(*) FILTER (WHERE quantity IS NULL) AS n_null_quantity,
       count(*) FILTER (WHERE psg_code IS NULL) AS n_null_psg_code,
       count(*) FILTER (WHERE quantity < 0) AS n_credit,
       count(*) - (SELECT count(*) FROM d) AS n_exact_repeats,
       (SELECT count(*) FROM v) AS n_corrected_lines,
       count(*) FILTER (WHERE extracted_at > CAST(order_date AS TIMESTAMP) + INTERVAL {LATE_DAYS} DAY) AS n_late,
       count(DISTINCT VENDOR_NAME) - count(DISTINCT lower(trim(VENDOR_NAME))) AS n_name_variants
FROM purchase_orders
"""

CATEGORY_MIX_BY_VENDOR_SQL = """
WITH j AS (
  SELECT p.VENDOR_NAME, g.category
  FROM purchase_orders p LEFT JOIN product_groups g ON p.psg_code = g.psg_code
  WHERE p.VENDOR_NAME IS NOT NULL)
SELECT VENDOR_NAME, category, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY VENDOR_NAME) AS share
FROM j GROUP BY VENDOR_NAME, category
"""

CATALOGUE_CATEGORY_SCREEN_SQL = """
SELECT p.line_id, p.VENDOR_NAME, p.psg_code, g.psg_name, p.PSG_Description, p.order_date
FROM purchase_orders p JOIN product_groups g ON p.psg_code = g.psg_code
WHERE g.category = 'off_domain'
"""

USABLE_VECTOR_SQL = """embedding_output IS NOT NULL AND dims IS NOT NULL
  AND len(embedding_output) = dims
  AND coalesce(list_bool_and(list_transform(embedding_output, lambda x: x IS NOT NULL AND isfinite(x))), true)"""

LATEST_TEXT_VECTORS_SQL = f"""
SELECT embedding_input_string, model,
       arg_max(dims, embedded_at) AS dims,
       arg_max(embedding_output, embedded_at) AS embedding_output,
       max(embedded_at) AS embedded_at
FROM text_vectors WHERE {USABLE_VECTOR_SQL}
GROUP BY embedding_input_string, model
"""

TEXTS_TO_EMBED_SQL = f"""
WITH t AS (
  SELECT VENDOR_NAME || '_' || PSG_Description AS embedding_input_string, count(*) AS n_rows
  FROM purchase_orders WHERE VENDOR_NAME IS NOT NULL AND PSG_Description IS NOT NULL GROUP BY 1),
c AS (
  SELECT embedding_input_string, bool_or({USABLE_VECTOR_SQL}) AS ok
  FROM text_vectors WHERE model = 'embed-large-v1' GROUP BY 1)
SELECT t.embedding_input_string, t.n_rows,
       CASE WHEN c.ok IS NULL THEN 'missing' ELSE 'invalid' END AS reason
FROM t LEFT JOIN c USING (embedding_input_string)
WHERE c.ok IS NULL OR NOT c.ok
"""

VECTOR_QUALITY_QUARANTINE_SQL = """
SELECT embedding_input_string, model, embedded_at,
  CASE WHEN embedding_output IS NULL THEN 'null_vector'
       WHEN NOT coalesce(list_bool_and(list_transform(embedding_output,
            lambda x: x IS NOT NULL AND isfinite(x))), true) THEN 'non_finite'
       WHEN dims IS NULL OR len(embedding_output) <> dims THEN 'length_mismatch' END AS reason
FROM text_vectors WHERE reason IS NOT NULL
"""

UPSERT_PURCHASE_CORRECTIONS_SQL = f"""
SELECT DISTINCT ON (line_id) {PURCHASE_COLUMN_LIST}
FROM purchase_orders ORDER BY line_id, extracted_at DESC
"""

INGEST_PURCHASE_ORDERS_SQL = f"""
SELECT DISTINCT {PURCHASE_COLUMN_LIST} FROM purchase_orders
WHERE VENDOR_NAME IS NOT NULL AND trim(VENDOR_NAME) <> ''
  AND PSG_Description IS NOT NULL AND trim(PSG_Description) <> ''
"""

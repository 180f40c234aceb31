"""Reports over the scored purchase table.

Each report is one or two aggregates over the scored rows, all native Spark:
counts with ``count_if``, distinct vendors with ``count_distinct``, product
sets with ``collect_set`` (bounded by a vendor's distinct descriptions, never
by its line count) and ranks with window functions over small per-vendor
aggregates.

A report screens the purchases first, unless it is given the ``scored`` rows,
such as a saved scored table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendorlens.functions.text import DESCRIPTION, TEXT, VENDOR, joined_length
from vendorlens.operators.joins import join_small
from vendorlens.operators.quantile import exact_group_percentile
from vendorlens.plans.screen import scored_purchases
from vendorlens.sources.files import read_table


def _lines(scored: DataFrame | None, spark: SparkSession, data_dir: str, only: Column | None = None, **how) -> DataFrame:
    """The scored lines given, or else those of the purchases in ``data_dir``."""
    if scored is None:
        return scored_purchases(spark, data_dir, only=only, **how)
    return scored if only is None else scored.where(only)


def anomalous_rows(spark: SparkSession, data_dir: str, scored: DataFrame | None = None) -> DataFrame:
    """Every flagged purchase line, repeats included."""
    s = _lines(scored, spark, data_dir, columns=["line_id"], with_vectors=False, save=False)
    return (s.where(F.col("is_anomaly"))
            .select("line_id", VENDOR, DESCRIPTION, TEXT, "reconstruction_error", "pca1", "pca2"))


def anomaly_summary(spark: SparkSession, data_dir: str, scored: DataFrame | None = None) -> DataFrame:
    """Scored, flagged and vendor counts in one row."""
    s = _lines(scored, spark, data_dir, columns=[], with_vectors=False, save=False)
    return s.agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.col("reconstruction_error")).alias("n_scored"),
                 F.count_if(F.col("is_anomaly")).alias("n_flagged"),
                 F.count_distinct(VENDOR).alias("n_vendors"),
                 F.count_distinct(F.when(F.col("is_anomaly"), F.col(VENDOR))).alias("n_vendors_flagged"))


def flagged_vendors(spark: SparkSession, data_dir: str, scored: DataFrame | None = None) -> DataFrame:
    """Vendors with a flagged line, their flagged count and largest error."""
    s = _lines(scored, spark, data_dir, columns=[], with_vectors=False, save=False)
    return (s.where(F.col("is_anomaly")).groupBy(VENDOR)
            .agg(F.count(F.lit(1)).alias("n_flagged"), F.max(F.col("reconstruction_error")).alias("max_error")))


def vendor_anomaly_rates(spark: SparkSession, data_dir: str, q: float = 0.99, scored: DataFrame | None = None) -> DataFrame:
    """Per vendor: lines, scored lines, flagged lines, share, largest error
    and the threshold."""
    s = _lines(scored, spark, data_dir, columns=[], with_vectors=False)
    counts = s.groupBy(VENDOR).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.col("reconstruction_error")).alias("n_scored"),
        F.count_if(F.col("is_anomaly")).alias("n_flagged"), F.max(F.col("reconstruction_error")).alias("max_error"))
    thresholds = exact_group_percentile(s, VENDOR, "reconstruction_error", q=q).select(VENDOR, "threshold")
    return (counts.join(thresholds, VENDOR, "left")
            .select(VENDOR, "n_rows", "n_scored", "n_flagged",
                    F.try_divide(F.col("n_flagged").cast("double"), F.col("n_scored")).alias("flag_rate"),
                    "max_error", "threshold"))


def tied_top_vendors(spark: SparkSession, data_dir: str, rel_tol: float = 1e-9, scored: DataFrame | None = None) -> DataFrame:
    """Scored vendors left without a flag because their top errors tie
    beyond the flag quota."""
    s = _lines(scored, spark, data_dir, columns=[], with_vectors=False)
    err = F.col("reconstruction_error")
    per = s.groupBy(VENDOR).agg(F.count(err).alias("n_scored"), F.max(err).alias("top_error"),
                                F.count_if(F.col("is_anomaly")).alias("_flagged"))
    cand = per.where((F.col("top_error") > 0) & (F.col("_flagged") == 0))
    near_top = F.abs(err - F.col("top_error")) <= F.lit(rel_tol) * F.abs(F.col("top_error"))
    tops = (join_small(s.select(VENDOR, "reconstruction_error"), cand.select(VENDOR, "top_error"), VENDOR)
            .where(near_top).groupBy(VENDOR).agg(F.count(F.lit(1)).alias("n_top")))
    return (cand.join(tops, VENDOR)
            .select(VENDOR, "n_scored", "top_error", "n_top",
                    F.ceil(F.lit(0.01) * (F.col("n_scored") - 1)).cast("long").alias("quota")))


def product_flag_frequency(spark: SparkSession, data_dir: str, scored: DataFrame | None = None) -> DataFrame:
    """Per product group: lines, flagged lines, buying vendors and vendors
    with the group flagged."""
    s = _lines(scored, spark, data_dir, columns=["psg_code"], with_vectors=False, save=False)
    groups = read_table(spark, data_dir, "product_groups").select("psg_code", "psg_name", "category")
    per = s.groupBy("psg_code").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("is_anomaly")).alias("n_flagged"),
        F.count_distinct(VENDOR).alias("n_vendors"),
        F.count_distinct(F.when(F.col("is_anomaly"), F.col(VENDOR))).alias("n_vendors_flagged"))
    return (join_small(per, groups, "psg_code", how="left")
            .select("psg_code", "psg_name", "category", "n_rows", "n_flagged", "n_vendors", "n_vendors_flagged"))


def flagged_spend(spark: SparkSession, data_dir: str, scored: DataFrame | None = None) -> DataFrame:
    """Value of flagged lines per vendor and currency beside the total."""
    s = _lines(scored, spark, data_dir, columns=["quantity", "unit_price", "currency"], with_vectors=False, save=False)
    s = s.withColumn("_value", F.col("quantity") * F.col("unit_price"))
    per = s.groupBy(VENDOR, "currency").agg(
        F.count_if(F.col("is_anomaly")).alias("n_flagged"),
        F.sum(F.when(F.col("is_anomaly"), F.col("_value"))).alias("flagged_value"),
        F.sum("_value").alias("total_value"))
    return per.where(F.col("n_flagged") > 0)


def monthly_anomaly_trend(spark: SparkSession, data_dir: str, scored: DataFrame | None = None) -> DataFrame:
    """Scored and flagged lines and flagged vendors per order month."""
    s = _lines(scored, spark, data_dir, columns=["order_date"], with_vectors=False, save=False)
    s = s.withColumn("month", F.trunc("order_date", "month"))
    return s.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.col("reconstruction_error")).alias("n_scored"),
        F.count_if(F.col("is_anomaly")).alias("n_flagged"),
        F.count_distinct(F.when(F.col("is_anomaly"), F.col(VENDOR))).alias("n_vendors_flagged"))


def vendor_drilldown(spark: SparkSession, data_dir: str, vendor: str = "Supplier 1000001", scored: DataFrame | None = None) -> DataFrame:
    """One vendor's distinct products with their flag, for a reviewer."""
    s = _lines(scored, spark, data_dir, columns=[], with_vectors=False, save=False, only=F.col(VENDOR) == vendor)
    return (s.groupBy(VENDOR, DESCRIPTION, "is_anomaly").agg(F.count(F.lit(1)).alias("n_rows")))


def vendor_outlier_report(spark: SparkSession, data_dir: str, scored: DataFrame | None = None) -> DataFrame:
    """Per vendor: flagged lines with a description and the flagged products."""
    s = _lines(scored, spark, data_dir, columns=[], with_vectors=False, save=False)
    flagged_desc = F.when(F.col("is_anomaly"), F.col(DESCRIPTION))
    return s.groupBy(VENDOR).agg(
        F.count(flagged_desc).alias("n_flagged_described"),
        F.array_sort(F.collect_set(flagged_desc)).alias("flagged_products"))


def flagged_vendor_rows(spark: SparkSession, data_dir: str, scored: DataFrame | None = None) -> DataFrame:
    """All lines of vendors with a flagged line: a semi-join on the flagged
    vendor names."""
    s = _lines(scored, spark, data_dir, columns=["line_id"], with_vectors=False)
    flagged = s.where(F.col("is_anomaly")).select(VENDOR).distinct()
    return (s.join(flagged, VENDOR, "left_semi")
            .select("line_id", VENDOR, DESCRIPTION, "is_anomaly"))


def top_anomalies_per_vendor(spark: SparkSession, data_dir: str, k: int = 3, scored: DataFrame | None = None) -> DataFrame:
    """Each vendor's lines with the k highest distinct errors.

    The dense rank is computed on distinct (vendor, error) values, a small
    table, and joined back, so a vendor with many lines never sorts them all
    in one task.
    """
    s = _lines(scored, spark, data_dir, columns=["line_id"], with_vectors=False)
    s = s.where(F.col("reconstruction_error").isNotNull())
    distinct_err = s.select(VENDOR, "reconstruction_error").distinct()
    w = Window.partitionBy(VENDOR).orderBy(F.col("reconstruction_error").desc())
    ranked = (distinct_err.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k))
    return (s.join(ranked, [VENDOR, "reconstruction_error"])
            .select(VENDOR, "line_id", DESCRIPTION, "reconstruction_error", "is_anomaly",
                    F.col("rank").cast("int").alias("rank")))


def vendor_review_queue(spark: SparkSession, data_dir: str, k: int = 20, scored: DataFrame | None = None) -> DataFrame:
    """Flagged vendors ranked by flagged lines, then largest error."""
    per = flagged_vendors(spark, data_dir, scored)
    w = Window.orderBy(F.col("n_flagged").desc(), F.col("max_error").desc(), F.col(VENDOR).asc())
    # One row per flagged vendor; the top k are taken before the global rank.
    top = per.orderBy(F.col("n_flagged").desc(), F.col("max_error").desc(), F.col(VENDOR).asc()).limit(k)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def review_workload(spark: SparkSession, data_dir: str, scored: DataFrame | None = None) -> DataFrame:
    """Size of the review the screen triggers, before any call.

    One pass: per vendor its flag and product list, then one aggregate over
    vendors.
    """
    s = _lines(scored, spark, data_dir, columns=[], with_vectors=False, save=False)
    per = s.groupBy(VENDOR).agg(F.count_if(F.col("is_anomaly")).alias("_flagged"),
                                F.collect_set(F.col(DESCRIPTION)).alias("_products"))
    sent = F.col("_flagged") > 0
    return per.agg(
        F.count(F.lit(1)).alias("n_vendors_total"),
        F.count_if(sent).alias("n_vendors_sent"),
        F.coalesce(F.sum(F.when(sent, F.size("_products"))), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce(F.sum(F.when(sent, joined_length("_products"))), F.lit(0)).cast("long").alias("list_chars"),
        F.max(F.when(sent, F.size("_products"))).cast("long").alias("max_items"),
    ).withColumn("sent_share", F.try_divide(F.col("n_vendors_sent").cast("double"), F.col("n_vendors_total")))

"""Explain and tune the screen.

Both jobs work on each vendor's distinct products, weighted by their lines: one
shows a reviewer what a flagged product should be compared with, the other what
other settings of the screen would flag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorlens.functions.text import DESCRIPTION, VENDOR
from vendorlens.operators.joins import join_small
from vendorlens.operators.nearest import nearest_in_group
from vendorlens.operators.pca import errors_by_axes, fit_axes
from vendorlens.operators.quantile import exact_group_percentile
from vendorlens.operators.screen import screen_distinct
from vendorlens.plans.screen import TEXT, vendor_texts, with_text
from vendorlens.session import materialize
from vendorlens.sources.files import read_table
from vendorlens.sources.vectors import DEFAULT_MODEL, text_vector_lookup


def explain_flagged_products(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL, q: float = 0.99) -> DataFrame:
    """Each flagged product beside the most similar product of its vendor that
    passed, or nulls if none did."""
    lines = with_text(read_table(spark, data_dir, "purchase_orders").select(VENDOR, DESCRIPTION))
    texts = vendor_texts(lines, text_vector_lookup(read_table(spark, data_dir, "text_vectors"), model))
    _, scored = screen_distinct(texts, VENDOR, q)
    # A text is the vendor's name, an underscore and the description.
    description = F.substring(F.col(TEXT), F.char_length(VENDOR) + 2, F.char_length(TEXT))
    products = materialize(scored.select(F.col(VENDOR).alias("group"), description.alias("name"), F.col("_vec").alias("vector"),
                                         F.col("_w").cast("long").alias("rows"), "reconstruction_error", "is_anomaly"))
    flagged = products.where("is_anomaly")
    found = nearest_in_group(flagged, products.where("NOT is_anomaly AND reconstruction_error IS NOT NULL"))
    return (flagged.join(found, ["group", "name"], "left")
            .select(F.col("group").alias(VENDOR), F.col("name").alias(DESCRIPTION), F.col("rows").alias("n_rows"),
                    "reconstruction_error", F.col("nearest").alias("nearest_product"), "similarity", "nearest_rows"))


def tune_screen(spark: SparkSession, data_dir: str, axes: Sequence[int] = (1, 2, 4), quantiles: Sequence[float] = (0.95, 0.99, 0.999),
                model: str = DEFAULT_MODEL) -> DataFrame:
    """What the screen flags with each number of axes and each cut, and how well
    that matches purchases booked to off-domain product groups.

    Every vendor is decomposed once, for all settings.
    """
    groups = read_table(spark, data_dir, "product_groups").where(F.col("category") == "off_domain").select("psg_code", F.lit(True).alias("_off"))
    lines = join_small(read_table(spark, data_dir, "purchase_orders").select(VENDOR, DESCRIPTION, "psg_code"), groups, "psg_code", how="left")
    texts = vendor_texts(with_text(lines), text_vector_lookup(read_table(spark, data_dir, "text_vectors"), model),
                         F.count("_off").alias("off"))
    fitted = fit_axes(texts, VENDOR, max(axes))
    errors = F.arrays_zip(F.array(*map(F.lit, axes)).alias("n_axes"), errors_by_axes("_vec", axes).alias("error"))
    scored = materialize(join_small(texts, fitted, VENDOR).select(VENDOR, "_w", "off", F.explode(errors).alias("_e"))
                         .select(F.struct(VENDOR, "_e.n_axes").alias("group"), F.col("_w").cast("long").alias("lines"), "off", "_e.error"))
    found = None
    for quantile in quantiles:
        cuts = exact_group_percentile(scored, "group", "error", quantile, weight="lines").select("group", "threshold")
        above = F.col("error") > F.col("threshold")
        n_flagged, n_hits = F.coalesce(F.sum(F.when(above, F.col("lines"))), F.lit(0)), F.coalesce(F.sum(F.when(above, F.col("off"))), F.lit(0))
        row = join_small(scored, cuts, "group").groupBy(F.col("group.n_axes").alias("n_axes"), F.lit(quantile).alias("quantile")).agg(
            n_flagged.alias("n_flagged"), F.count_distinct(F.when(above, F.col(f"group.{VENDOR}"))).alias("n_vendors_flagged"),
            n_hits.alias("n_hits"), F.try_divide(n_hits.cast("double"), n_flagged).alias("precision"),
            F.try_divide(n_hits.cast("double"), F.sum("off")).alias("recall"))
        found = row if found is None else found.unionByName(row)
    return found

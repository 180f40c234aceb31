"""The per-group anomaly screen: standardise, two-component PCA, flag the top
percentile of reconstruction errors.

For every group (a vendor, a label) the rows' vectors are standardised by the
group's mean and population std, projected on the group's two leading
principal axes, and scored by the mean squared residual. A row is flagged
when its error is strictly above the group's interpolated ``q`` percentile.
Rows without a usable vector, and groups with one usable row or one
dimension, get NULL scores and are never flagged.

Everything runs on distinct rows weighted by their number of copies, which equals
the expanded result: the fit, the scoring and the threshold. Repeat purchases
share a text and so a vector, so this is much smaller than the rows. Callers that
know what makes rows equal (a vendor and a text) score those with
:func:`screen_distinct` and join the scores back on it; :func:`screen_groups`
takes any rows and finds equal vectors itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorlens.operators.joins import join_small
from vendorlens.operators.pca import SPLIT_ROWS, collapse_vectors, finite_vector, fit_collapsed, score_with_models
from vendorlens.operators.quantile import exact_group_percentile
from vendorlens.session import materialize

SCORE_COLUMNS = ["is_anomaly", "reconstruction_error", "pca1", "pca2"]


def fit_and_score(df: DataFrame, key: str, vector: str, q: float = 0.99, weight: str | None = None,
                  split_rows: int = SPLIT_ROWS):
    """(fitted, scored_distinct): models with ``n_scored`` and ``threshold``
    per group, and every distinct (group, vector) with its weight ``_w``,
    scores and flag. Groups with more than ``split_rows`` distinct vectors
    are fitted from several hash splits."""
    usable = df.where(F.col(key).isNotNull() & finite_vector(vector))
    return screen_distinct(collapse_vectors(usable, key, vector, weight), key, q, split_rows)


def screen_distinct(rows: DataFrame, key: str, q: float = 0.99, split_rows: int = SPLIT_ROWS):
    """As :func:`fit_and_score` for saved rows with a usable vector ``_vec`` that
    each stand for ``_w`` copies. Their other columns are kept."""
    models = fit_collapsed(rows, key, split_rows)
    distinct_scores = materialize(score_with_models(rows, models, key, "_vec"))
    thresholds = exact_group_percentile(distinct_scores, key, "reconstruction_error", q=q, weight="_w")
    thresholds = materialize(thresholds.withColumnRenamed("n", "n_scored"))
    fitted = models.join(thresholds, key, "left")
    thr = thresholds.select(F.col(key).alias("_tk"), F.col("threshold").alias("_thr"))
    flagged = (join_small(distinct_scores, thr, (F.col(key), "_tk"), how="left")
               .withColumn("is_anomaly", F.coalesce(F.col("reconstruction_error") > F.col("_thr"), F.lit(False)))
               .drop("_tk", "_thr"))
    return fitted, flagged


def fit_screen(df: DataFrame, key: str, vector: str, q: float = 0.99, weight: str | None = None) -> DataFrame:
    """Models with thresholds: ``key, n, d, mean, std, axis1, axis2, eig1,
    eig2, n_scored, threshold`` for every group with a usable row."""
    fitted, _ = fit_and_score(df, key, vector, q, weight)
    return materialize(fitted)


def apply_screen(df: DataFrame, fitted: DataFrame, key: str, vector: str, keep_z: bool = False) -> DataFrame:
    """Score every row of ``df`` against fitted models and flag it."""
    scored = score_with_models(df, fitted.drop("threshold", "n_scored"), key, vector, keep_z=keep_z)
    thr = fitted.select(F.col(key).alias("_tk"), F.col("threshold").alias("_thr"))
    out = join_small(scored, thr, (F.col(key), "_tk"), how="left")
    flag = F.coalesce(F.col("reconstruction_error") > F.col("_thr"), F.lit(False))
    return out.withColumn("is_anomaly", flag).drop("_tk", "_thr")


def attach_scores(df: DataFrame, flagged: DataFrame, key: str, vector: str) -> DataFrame:
    """Every row of ``df`` with a non-NULL key plus the scores of its
    (group, vector); rows without a usable vector get NULL and false."""
    scores = flagged.select(F.col(key).alias("_sk"), F.col("_vec").alias("_sv"), *SCORE_COLUMNS)
    rows = df.where(F.col(key).isNotNull()).withColumn("_rv", F.col(vector).cast("array<double>"))
    joined = rows.join(scores, (F.col(key) == F.col("_sk")) & (F.col("_rv") == F.col("_sv")), "left")
    return (joined.withColumn("is_anomaly", F.coalesce(F.col("is_anomaly"), F.lit(False)))
            .drop("_sk", "_sv", "_rv"))


def screen_groups(df: DataFrame, key: str, vector: str, q: float = 0.99,
                  weight: str | None = None, keep_z: bool = False, split_rows: int = SPLIT_ROWS) -> DataFrame:
    """All rows of ``df`` with a non-NULL key, plus ``is_anomaly``,
    ``reconstruction_error``, ``pca1`` and ``pca2``."""
    if keep_z:
        fitted = fit_screen(df, key, vector, q=q, weight=weight)
        return apply_screen(df.where(F.col(key).isNotNull()), fitted, key, vector, keep_z=True)
    _, flagged = fit_and_score(df, key, vector, q, weight, split_rows)
    return attach_scores(df, flagged, key, vector)

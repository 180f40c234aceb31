"""Per-group standardisation and two-component PCA, fitted from moments.

Fitting a group needs only its weight, its mean vector, the scatter around that
mean (the sum of outer products of centred vectors) and the per-dimension minimum
and maximum. Two such summaries merge into one, so a group of any size is fitted
without ever sending it to one task. Centring before squaring keeps the spread
exact however far the values lie from zero:

1. identical (group, vector) rows collapse into one weighted row (map-side
   combine, so a hot group of copies shrinks before the shuffle);
2. each group is split into ``ceil(rows / split_rows)`` hash splits, and rows are
   dealt and sorted by (group, split), so that a task sums up one split after
   another and holds a single d x d matrix at a time;
3. the summaries of a group's splits merge, ``MERGE_AT_ONCE`` in each round;
4. one small eigen-decomposition per group (d x d) gives the model: mean,
   population std, and the two leading axes of the standardised vectors.

Rows are then scored by native Spark expressions against their group's model,
so scoring runs in the JVM and identical vectors get bit-identical errors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendorlens.operators.joins import join_small
from vendorlens.session import materialize

# Residuals below this are rounding noise of an exact fit (a group with at
# most three distinct vectors, or two dimensions) and are reported as 0.
ZERO_ERROR = 1e-12
# Rows per hash split of one group when computing partial moments.
SPLIT_ROWS = 200_000
# Splits of one group whose moments merge in one round.
MERGE_AT_ONCE = 64
# Numbers in the matrices that a task holds back before it hands them on.
HELD_NUMBERS = 1 << 20

MODEL_FIELDS = ["n", "d", "mean", "std", "axis1", "axis2", "eig1", "eig2"]


def finite_vector(vec: Column | str, dims: Column | str | None = None) -> Column:
    """True when the vector is non-NULL, every element is finite and, if
    ``dims`` is given, its length equals ``dims``."""
    v = F.col(vec) if isinstance(vec, str) else vec
    ok = v.isNotNull() & F.forall(
        v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    if dims is not None:
        dcol = F.col(dims) if isinstance(dims, str) else dims
        ok = ok & dcol.isNotNull() & (F.size(v) == dcol)
    return F.coalesce(ok, F.lit(False))


@dataclass
class Moments:
    """Weight, mean and centred scatter of some vectors, and their range."""

    n: float
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray, w: np.ndarray) -> Moments:
        # Measured from the first vector, so that large values lose no digits in the sum.
        mean = x[0] + w @ (x - x[0]) / w.sum()
        centred = x - mean
        off = w @ centred  # what rounding of the mean left over
        scatter = (centred * w[:, None]).T @ centred - np.outer(off, off) / w.sum()
        return cls(float(w.sum()), mean, scatter, x.min(axis=0), x.max(axis=0))

    def merge(self, other: Moments) -> Moments:
        n, apart = self.n + other.n, other.mean - self.mean
        return Moments(n, self.mean + apart * (other.n / n),
                       self.scatter + other.scatter + np.outer(apart, apart) * (self.n * other.n / n),
                       np.minimum(self.low, other.low), np.maximum(self.high, other.high))

    @property
    def std(self) -> np.ndarray:
        """Population std, exactly 0 for a dimension with one value."""
        return np.where(self.low == self.high, 0.0, np.sqrt(np.clip(np.diag(self.scatter), 0.0, None) / self.n))

    def correlation(self) -> np.ndarray:
        std = self.std
        inverse = np.where(std > 0, 1.0 / np.where(std > 0, std, 1.0), 0.0)
        corr = self.scatter / self.n * np.outer(inverse, inverse)
        return (corr + corr.T) / 2.0


MOMENT_COLUMNS = ["_key", "_split", "n", "mean", "scatter", "low", "high"]


def _moment_schema(key_type: T.DataType) -> T.StructType:
    arrays = [T.StructField(c, T.ArrayType(T.DoubleType())) for c in ("mean", "scatter", "low", "high")]
    return T.StructType([T.StructField("_key", key_type), T.StructField("_split", T.IntegerType()),
                         T.StructField("n", T.DoubleType()), *arrays])


def _read_moments(pdf: pd.DataFrame) -> Iterator[tuple[object, int, Moments]]:
    for key, split, n, mean, scatter, low, high in zip(*(pdf[c] for c in MOMENT_COLUMNS)):
        mean, scatter, low, high = (np.asarray(v, dtype=np.float64) for v in (mean, scatter, low, high))
        yield key, split, Moments(float(n), mean, scatter.reshape(len(mean), -1), low, high)


def _merge_runs(found: Iterator[tuple[object, int, Moments]]) -> Iterator[pd.DataFrame]:
    """One row for each run of equal (group, split), which arrive one after another."""
    rows, held, last, total = [], 0, None, None

    def close() -> None:
        rows.append((*last, total.n, total.mean, total.scatter.ravel(), total.low, total.high))

    for key, split, moments in found:
        if (key, split) == last:
            total = total.merge(moments)
            continue
        if last is not None:
            close()
            held += total.scatter.size
        if held > HELD_NUMBERS:
            yield pd.DataFrame(rows, columns=MOMENT_COLUMNS)
            rows.clear()
            held = 0
        last, total = (key, split), moments
    if last is not None:
        close()
        yield pd.DataFrame(rows, columns=MOMENT_COLUMNS)


def _sum_vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Moments of each (group, split); a split may span several batches."""
    def parts():
        for pdf in batches:
            for (key, split), part in pdf.groupby(["_key", "_split"], sort=False):
                yield key, split, Moments.of(np.vstack(part["_vec"].to_numpy()).astype(np.float64), part["_w"].to_numpy(np.float64))

    return _merge_runs(parts())


def _sum_moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return _merge_runs(row for pdf in batches for row in _read_moments(pdf))


def _orient(v: np.ndarray) -> np.ndarray:
    """Sign an axis so its largest-magnitude element (first on a tie) is positive."""
    i = int(np.argmax(np.abs(v)))
    return -v if v[i] < 0 else v


def _solve_models(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turn a group's moments into its model: mean, std, two leading axes."""
    for pdf in batches:
        rows = []
        for key, _, m in _read_moments(pdf):
            d = len(m.mean)
            axes = [None] * 4
            if m.n > 1 and d > 1:
                values, vectors = np.linalg.eigh(m.correlation())
                axes = [_orient(vectors[:, -1]), _orient(vectors[:, -2]), float(values[-1]), float(values[-2])]
            rows.append((key, m.n, d, m.mean, m.std, *axes))
        yield pd.DataFrame(rows, columns=["_key", *MODEL_FIELDS])


def _model_schema(key_type: T.DataType) -> T.StructType:
    arr = T.ArrayType(T.DoubleType())
    return T.StructType([
        T.StructField("_key", key_type),
        T.StructField("n", T.DoubleType()),
        T.StructField("d", T.IntegerType()),
        T.StructField("mean", arr),
        T.StructField("std", arr),
        T.StructField("axis1", arr),
        T.StructField("axis2", arr),
        T.StructField("eig1", T.DoubleType()),
        T.StructField("eig2", T.DoubleType()),
    ])


def collapse_vectors(df: DataFrame, key: str, vector: str, weight: str | None = None) -> DataFrame:
    """Identical (group, vector) rows as one row with their summed weight.

    A map-side combined aggregate: copies of one vector shrink before the
    shuffle, however many there are. NULL keys are dropped. Materialised,
    since the fit, the scoring and the threshold all read it.
    """
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    rows = (df.where(F.col(key).isNotNull())
            .select(F.col(key).alias(key), F.col(vector).cast("array<double>").alias("_vec"), w.alias("_w"))
            .groupBy(key, "_vec").agg(F.sum("_w").alias("_w")))
    return materialize(rows)


def fit_collapsed(rows: DataFrame, key: str, split_rows: int = SPLIT_ROWS) -> DataFrame:
    """Fit one model per group from :func:`collapse_vectors` output."""
    key_type = rows.schema[key].dataType
    merged = _merged(rows, key, split_rows)
    models = merged.mapInPandas(_solve_models, _model_schema(key_type))
    return materialize(models.withColumnRenamed("_key", key))


def _merged(rows: DataFrame, key: str, split_rows: int) -> DataFrame:
    """Moments per group, from those of its hash splits of bounded size."""
    key_type = rows.schema[key].dataType
    rows = rows.withColumnRenamed(key, "_key")
    sizes = (rows.groupBy("_key")
             .agg(F.count(F.lit(1)).alias("_rows"),
                  F.min(F.size("_vec")).alias("_dmin"), F.max(F.size("_vec")).alias("_dmax"))
             .select("_key",
                     F.when(F.col("_dmin") != F.col("_dmax"),
                            F.raise_error(F.concat(F.lit("vectors of different lengths in group "),
                                                   F.col("_key").cast("string"))))
                     .otherwise(F.col("_dmin")).alias("_d"),
                     F.ceil(F.col("_rows") / F.lit(split_rows)).cast("int").alias("_splits")))
    sizes = materialize(sizes)

    salted = (join_small(rows, sizes, "_key")
              .withColumn("_split", F.pmod(F.xxhash64("_vec"), F.col("_splits")).cast("int")))
    schema = _moment_schema(key_type)

    def summed(df: DataFrame, add) -> DataFrame:
        return df.repartition("_key", "_split").sortWithinPartitions("_key", "_split").mapInPandas(add, schema)

    moments = summed(salted.select("_key", "_split", "_vec", "_w"), _sum_vectors)
    splits = sizes.agg(F.max("_splits")).first()[0] or 1
    while splits > 1:
        moments = summed(moments.withColumn("_split", F.floor(F.col("_split") / MERGE_AT_ONCE).cast("int")), _sum_moments)
        splits = -(-splits // MERGE_AT_ONCE)
    return moments


def _power_schema(key_type: T.DataType) -> T.StructType:
    return T.StructType([
        T.StructField("_key", key_type),
        T.StructField("component", T.IntegerType()),
        T.StructField("eigenvalue", T.DoubleType()),
        T.StructField("axis", T.ArrayType(T.DoubleType())),
        T.StructField("rounds", T.IntegerType()),
        T.StructField("converged", T.BooleanType()),
    ])


def power_axes(c: np.ndarray, components: int = 2, tol: float = 1e-10, max_rounds: int = 1000):
    """Leading eigenpairs of a symmetric positive semi-definite matrix by
    repeated refinement, with deflation between components.

    Each round squares the (deflated) matrix and rescales it, so it tends to
    the projector on the leading axis even when the next eigenvalue is
    close; the axis is its largest column, normalised and signed so its
    largest-magnitude element is positive. Refinement stops when no element
    of the axis moves by more than ``tol`` or after ``max_rounds`` rounds.
    The eigenvalue is the Rayleigh quotient of the axis on the matrix.
    """
    d = c.shape[0]
    out = []
    m = c.copy()
    for comp in range(1, components + 1):
        p = m.copy()
        v = np.zeros(d)
        converged = False
        rounds = 0
        while rounds < max_rounds:
            rounds += 1
            p = p @ p
            scale = np.abs(p).max()
            if scale == 0.0 or not np.isfinite(scale):
                converged = scale == 0.0
                break
            p /= scale
            col = p[:, int(np.argmax(np.linalg.norm(p, axis=0)))]
            w = _orient(col / np.linalg.norm(col))
            if np.max(np.abs(w - v)) <= tol:
                v = w
                converged = True
                break
            v = w
        if not v.any():
            v = np.eye(d)[0]
        lam = float(v @ m @ v)
        out.append((comp, lam, v, rounds, converged))
        m = m - lam * np.outer(v, v)
    return out


def _solve_power(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = [(key, comp, lam, v.tolist(), rounds, conv) for key, _, m in _read_moments(pdf) if m.n > 1 and len(m.mean) > 1
                for comp, lam, v, rounds, conv in power_axes(m.correlation())]
        yield pd.DataFrame(rows, columns=["_key", "component", "eigenvalue", "axis", "rounds", "converged"])


def merged_moments(rows: DataFrame, key: str, split_rows: int = SPLIT_ROWS) -> DataFrame:
    """Per-group moments (``n``, ``mean``, ``scatter``, ``low``, ``high``) of :func:`collapse_vectors` output."""
    return _merged(rows, key, split_rows)


def power_iteration_axes(df: DataFrame, key: str, vector: str, split_rows: int = SPLIT_ROWS) -> DataFrame:
    """(key, component, eigenvalue, axis, rounds, converged) for the two
    leading axes of each group's standardised vectors, by power iteration."""
    usable = df.where(F.col(key).isNotNull() & finite_vector(vector))
    rows = collapse_vectors(usable, key, vector)
    key_type = rows.schema[key].dataType
    merged = merged_moments(rows, key, split_rows)
    return merged.mapInPandas(_solve_power, _power_schema(key_type)).withColumnRenamed("_key", key)


def fit_axes(rows: DataFrame, key: str, count: int, split_rows: int = SPLIT_ROWS) -> DataFrame:
    """(key, mean, std, axes): each group's ``count`` leading axes, or as many as
    its vectors have dimensions. Groups with one row or one dimension are left out."""
    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = []
            for group, _, m in _read_moments(pdf):
                if m.n > 1 and len(m.mean) > 1:
                    axes = np.linalg.eigh(m.correlation())[1].T[::-1][:count]
                    found.append((group, m.mean, m.std, [_orient(a) for a in axes]))
            yield pd.DataFrame(found, columns=["_key", "mean", "std", "axes"])

    arrays = T._parse_datatype_string("mean array<double>, std array<double>, axes array<array<double>>").fields
    schema = T.StructType([T.StructField("_key", rows.schema[key].dataType), *arrays])
    return materialize(_merged(rows, key, split_rows).mapInPandas(solve, schema).withColumnRenamed("_key", key))


def errors_by_axes(vec: str, counts: Sequence[int]) -> Column:
    """Array of the mean squared residuals that are left of a vector after removing
    its group's first axes, as many as each of ``counts`` says. Reads the columns
    ``mean``, ``std`` and ``axes`` of :func:`fit_axes`."""
    def without(z: Column, axis: Column) -> Column:
        along = F.aggregate(F.zip_with(z, axis, lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
        return F.element_at(F.transform(F.array(along), lambda p: F.zip_with(z, axis, lambda a, b: a - p * b)), 1)

    def error(z: Column, count: int) -> Column:
        rest = F.aggregate(F.slice("axes", 1, count), z, without)
        mean = F.aggregate(rest, F.lit(0.0), lambda total, x: total + x * x, lambda total: total / F.size(vec))
        return F.element_at(F.transform(F.array(mean), lambda e: F.when(e < ZERO_ERROR, F.lit(0.0)).otherwise(e)), 1)

    # The standardised vector is an element of an array, so that it is computed once for all counts.
    z = F.array(standardized(F.col(vec), F.col("mean"), F.col("std")))
    return F.element_at(F.transform(z, lambda v: F.array(*[error(v, n) for n in counts])), 1)


def standardized(vec: Column, mean: Column, std: Column) -> Column:
    """z = (x - mean) / std per dimension, 0 where std is 0."""
    centred = F.zip_with(vec, mean, lambda x, m: x - m)
    return F.zip_with(centred, std, lambda c, s: F.when(s > 0, c / s).otherwise(F.lit(0.0)))


def scores(vec: Column, mean: Column, std: Column, axis1: Column, axis2: Column) -> Column:
    """struct<pca1, pca2, reconstruction_error> of a vector, in one expression.

    A first pass over the dimensions accumulates the projections
    ``z . axis1`` and ``z . axis2``; its finishing step runs a second pass for
    the mean squared residual ``z - pca1 axis1 - pca2 axis2`` (0 below
    1e-12). Each input is referenced once, so the optimizer has nothing to
    copy into several consumers.
    """
    idx = F.sequence(F.lit(1), F.size(vec))

    def z(i: Column) -> Column:
        s = F.element_at(std, i)
        return F.when(s > 0, (F.element_at(vec, i) - F.element_at(mean, i)) / s).otherwise(F.lit(0.0))

    def project(acc: Column, i: Column) -> Column:
        zi = z(i)
        return F.struct((acc["pca1"] + zi * F.element_at(axis1, i)).alias("pca1"),
                        (acc["pca2"] + zi * F.element_at(axis2, i)).alias("pca2"))

    def finish(p: Column) -> Column:
        def residual(acc: Column, i: Column) -> Column:
            r = z(i) - p["pca1"] * F.element_at(axis1, i) - p["pca2"] * F.element_at(axis2, i)
            return acc + r * r

        def mean_square(total: Column) -> Column:
            e = total / F.size(vec)
            return F.when(e < ZERO_ERROR, F.lit(0.0)).otherwise(e)

        err = F.aggregate(idx, F.lit(0.0).cast("double"), residual, mean_square)
        return F.struct(p["pca1"].alias("pca1"), p["pca2"].alias("pca2"), err.alias("reconstruction_error"))

    init = F.struct(F.lit(0.0).cast("double").alias("pca1"), F.lit(0.0).cast("double").alias("pca2"))
    return F.aggregate(idx, init, project, finish)


def score_with_models(df: DataFrame, models: DataFrame, key: str, vector: str,
                      usable: Column | None = None, keep_z: bool = False) -> DataFrame:
    """Append ``pca1``, ``pca2`` and ``reconstruction_error`` to every row.

    Rows join their group's model (broadcast when the model table is small
    enough, checked; otherwise a shuffle join that adaptive execution splits
    for hot groups). Rows without a usable vector, or in a group without
    axes, get NULL scores.
    """
    ok = usable if usable is not None else finite_vector(vector)
    m = models.select(F.col(key).alias("_mk"), F.col("mean").alias("_mean"), F.col("std").alias("_std"),
                      F.col("axis1").alias("_a1"), F.col("axis2").alias("_a2"))
    joined = join_small(df.withColumn("_ok", ok), m, (F.col(key), "_mk"), how="left")
    vec = F.col(vector).cast("array<double>")
    scorable = F.col("_ok") & F.col("_a1").isNotNull()
    out = (joined
           .withColumn("_s", F.when(scorable, scores(vec, F.col("_mean"), F.col("_std"), F.col("_a1"), F.col("_a2"))))
           .withColumn("pca1", F.col("_s.pca1"))
           .withColumn("pca2", F.col("_s.pca2"))
           .withColumn("reconstruction_error", F.col("_s.reconstruction_error")))
    if keep_z:
        out = out.withColumn("z", F.when(F.col("_ok") & F.col("_mean").isNotNull(),
                                         standardized(vec, F.col("_mean"), F.col("_std"))))
    return out.drop("_mk", "_mean", "_std", "_a1", "_a2", "_ok", "_s")

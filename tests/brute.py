"""A direct NumPy version of the per-group screen, for checking the Spark one.

Each group's rows are stacked as a matrix, standardised by population std,
decomposed with a full eigen-decomposition, and scored row by row; the
threshold is NumPy's linear percentile over the expanded rows.
"""

from __future__ import annotations

import numpy as np


def screen_group(x: np.ndarray, q: float = 0.99):
    """(errors, pca1, pca2, flags) for the rows of one group, or Nones when
    the group is too small to score."""
    n, d = x.shape
    if n <= 1 or d <= 1:
        return None
    mean = x.mean(axis=0)
    std = x.std(axis=0)
    constant = x.min(axis=0) == x.max(axis=0)
    std = np.where(constant, 0.0, std)
    z = np.where(std > 0, (x - mean) / np.where(std > 0, std, 1.0), 0.0)
    cov = z.T @ z / n
    vals, vecs = np.linalg.eigh((cov + cov.T) / 2)
    axes = []
    for k in (-1, -2):
        v = vecs[:, k]
        i = int(np.argmax(np.abs(v)))
        axes.append(-v if v[i] < 0 else v)
    v = np.stack(axes, axis=1)
    proj = z @ v
    resid = z - proj @ v.T
    err = (resid ** 2).mean(axis=1)
    err = np.where(err < 1e-12, 0.0, err)
    thr = np.percentile(err, q * 100)
    return err, proj[:, 0], proj[:, 1], err > thr

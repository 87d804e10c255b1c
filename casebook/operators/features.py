"""Explicit feature maps that turn kernel machines into linear ones.

``random_fourier`` approximates the Gaussian kernel ``exp(-s |x - y|^2)``
with ``cos`` features of random projections (Rahimi and Recht, 2007);
``quadratic`` is the exact map of the kernel ``(x.y + 1)^2``. Both run in
Arrow batches inside tasks; the projection matrix is fixed by the seed and
the widths, not by the rows, so its size is bounded.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.operators.svm import _matrix


def _map_arrays(df: DataFrame, column: str, keep: Sequence[str], width: int, fn,
                out: str) -> DataFrame:
    keep = list(keep)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                       for f in df.select(*keep).schema.fields) + f", {out} array<double>"

    def run(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            z = fn(_matrix(batch, column, width))
            offsets = pa.array(np.arange(0, z.size + 1, z.shape[1], dtype=np.int32))
            values = pa.ListArray.from_arrays(offsets, pa.array(z.ravel(), pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + [values],
                                             names=keep + [out])

    return df.select(*keep, column).mapInArrow(run, schema)


def random_fourier(df: DataFrame, column: str, keep: Sequence[str], width: int, sigma: float,
                   dims: int = 1000, seed: int = 7, out: str = "rff") -> DataFrame:
    """``sqrt(2/D) cos(x W + c)``, W ~ N(0, 2 sigma), c ~ U(0, 2 pi)."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * sigma), size=(width, dims))
    c = rng.uniform(0.0, 2.0 * math.pi, size=dims)
    scale = math.sqrt(2.0 / dims)
    return _map_arrays(df, column, keep, width, lambda x: scale * np.cos(x @ w + c), out)


def quadratic(df: DataFrame, column: str, keep: Sequence[str], width: int,
              out: str = "quad") -> DataFrame:
    """Features whose dot products are ``(x.y + 1)^2``: 1, sqrt2 x_i, x_i^2, sqrt2 x_i x_j."""
    iu = np.triu_indices(width, k=1)
    r2 = math.sqrt(2.0)

    def fn(x):
        cross = (x[:, iu[0]] * x[:, iu[1]]) * r2
        return np.hstack([np.ones((x.shape[0], 1)), r2 * x, x * x, cross])

    return _map_arrays(df, column, keep, width, fn, out)


def pca_reduce(fit_rows: DataFrame, rows: Sequence[DataFrame], column: str, k: int,
               out: str = "pcs") -> list[DataFrame]:
    """Project ``rows`` on the first ``k`` principal components learnt from ``fit_rows``.

    The components come from one distributed covariance pass (MLlib PCA).
    """
    vec = "_pca_in"
    model = PCA(k=k, inputCol=vec, outputCol="_pca_out").fit(
        fit_rows.select(array_to_vector(F.col(column)).alias(vec))
    )
    result = []
    for df in rows:
        projected = model.transform(df.withColumn(vec, array_to_vector(F.col(column))))
        result.append(projected.withColumn(out, vector_to_array("_pca_out")).drop(vec, "_pca_out"))
    return result

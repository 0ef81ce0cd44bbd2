"""Whiten embeddings so that their components are uncorrelated and have unit variance.

The mean and then the centred covariance are aggregated on the executors. Only the aggregates reach
the driver, regardless of row count, where ``eigen`` decomposes the covariance matrix. The transform
is then applied to each row without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from walkshed.llm import corpus
from walkshed.llm.eigen import refined_eigenvectors
from walkshed.llm.embeddings import to_matrix, to_vectors, is_valid_embedding
from walkshed.sources.scratch import materialize, scratch_scope

# Variances below this fraction of the largest variance are treated as rounding error.
_VARIANCE_EPSILON = 1e-12


@dataclass(frozen=True)
class WhiteningModel:
    """A PCA whitening transform fitted to ``count`` distinct vectors with per-dimension ``sums``.

    The columns of ``components`` are unit eigenvectors of the covariance matrix, sorted by
    descending ``variances`` and signed so that the largest-magnitude entry is positive.
    ``identity_error`` is the maximum absolute difference between the whitened covariance of the
    training vectors and the identity matrix, over the components with non-zero variance.
    """

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1)

    def apply(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Add ``whitened``: the centred vector's component scores, scaled to unit variance.

        The result is null if the vector is null or has a null or non-finite entry. Zero-variance
        components yield 0. Short or empty vectors are zero-padded, and a vector longer than every
        training vector raises an error. Duplicate rows get equal values, and empty input stays
        empty. Other columns are unchanged, including nulls; an existing ``whitened`` is replaced.
        """

        def whiten(vectors: pa.Array) -> corpus.Columns:
            return [to_vectors(self.project(to_matrix(vectors, len(self.sums))))]

        is_valid = is_valid_embedding(column)
        input_vector = when(is_valid, col(column)).alias("vector")
        df = corpus.annotate(df, whiten, "whitened array<double>", [input_vector])
        return df.withColumn("whitened", when(is_valid, col("whitened")))

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten each row of a matrix."""
        std_devs = np.sqrt(np.where(self.variances > 0, self.variances, np.inf))
        return (vectors - self.sums / max(self.count, 1)) @ (self.components / std_devs)


def fit_whitening(
    df: DataFrame, components: int | None = None, column: str = "embedding"
) -> WhiteningModel:
    """Fit a whitening model with the top ``components`` principal components (all by default).

    Vectors are deduplicated so that heavily duplicated documents do not bias the components. Null
    vectors and those with a null or non-finite entry are dropped; shorter ones are zero-padded.
    The fit uses the population covariance (divisor n). Components of equal variance form an
    arbitrary orthogonal basis of their subspace. With no valid vectors there are no components.
    """
    with corpus.freeing_shuffles(df.sparkSession), scratch_scope():
        vectors = materialize(
            df.filter(is_valid_embedding(column)).select(column).distinct()
        )
        max_length = coalesce(F.max(F.size(column)), lit(0))
        count, dim = vectors.agg(F.count("*"), max_length).first()

        def accumulate_sums(acc: np.ndarray, batch: pa.RecordBatch) -> None:
            acc += to_matrix(batch[0], dim).sum(axis=0)

        def compute_covariance(
            transform: Callable[[np.ndarray], np.ndarray], size: int
        ) -> np.ndarray:
            def accumulate_products(acc: np.ndarray, batch: pa.RecordBatch) -> None:
                matrix = transform(to_matrix(batch[0], dim))
                acc += matrix.T @ matrix

            return corpus.sum_across_partitions(
                vectors, accumulate_products, size, size
            ) / max(count, 1)

        sums = corpus.sum_across_partitions(vectors, accumulate_sums, dim)
        cov = compute_covariance(lambda matrix: matrix - sums / count, dim)
        model = WhiteningModel(
            count, sums, *_principal_components(cov, components), np.trace(cov)
        )
        whitened_cov = compute_covariance(model.project, len(model.variances))
    error = np.abs(whitened_cov - np.diag(model.variances > 0)).max(initial=0)
    return replace(model, identity_error=float(error))


def _principal_components(
    covariance: np.ndarray, count: int | None
) -> tuple[np.ndarray, np.ndarray]:
    variances, eigenvectors = refined_eigenvectors(covariance)
    variances[variances <= _VARIANCE_EPSILON * variances.max(initial=0)] = 0
    signs = np.where(
        eigenvectors.max(axis=0, initial=0) >= -eigenvectors.min(axis=0, initial=0),
        1,
        -1,
    )
    return (eigenvectors * signs)[:, :count], variances[:count]

"""Helpers to validate and quantise embedding columns and convert them to and from matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, floor, transform

from walkshed.llm import arrays
from walkshed.llm.corpus import to_list_array


def is_valid_embedding(column: str) -> Column:
    """Return a predicate that checks the vector is non-null and all its components are finite."""
    values_expr = f"CAST({column} AS array<double>)"
    # NaN sorts above infinity. With no match, array_contains returns null if any element is null.
    return expr(f"""(
        NOT array_contains({values_expr}, double('-inf'))
        AND coalesce(array_max({values_expr}), 0) < double('inf')) IS TRUE""")


def quantise_embeddings(
    df: DataFrame, scale: int = 256, column: str = "embedding"
) -> DataFrame:
    """Drop rows with invalid vectors and quantise each component to the long ``floor(scale * x)``."""
    quantised = transform(
        column, lambda component: floor(component.cast("double") * scale)
    )
    return df.filter(is_valid_embedding(column)).withColumn(column, quantised)


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype=np.float64
) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padding short or null ones. Raise if one exceeds ``width``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.astype(dtype).reshape(len(vectors), width)
    if lengths.max() > width:
        raise ValueError(
            f"A vector has {lengths.max()} components, but only {width} are expected."
        )
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[arrays.segment_ids(lengths), arrays.concat_ranges(0, lengths)] = values
    return matrix


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))

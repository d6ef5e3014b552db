"""Embedding vectors, as array columns and as the matrices that tasks work on."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.session import pickle_module_by_value

pickle_module_by_value(__name__)


def is_finite(vector: Column | str) -> Column:
    """Whether there is a vector, and it has components, none of which is null, NaN or infinite."""
    return (
        (F.size(vector) > 0)
        & F.forall(vector, lambda component: F.abs(component) < math.inf)
    ).eqNullSafe(True)


def dot(left: Column | str, right: Column | str) -> Column:
    """The inner product of two equally long vectors, in double precision."""
    products = F.zip_with(left, right, lambda one, other: one.cast("double") * other)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """At least one vector, all equally long, as the rows of a matrix."""
    return pc.list_flatten(vectors).to_numpy().astype(dtype).reshape(len(vectors), -1)


def list_array(matrix: np.ndarray) -> pa.Array:
    """The inverse of :func:`matrix_of`."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def split_by_vector_length(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Divide batches so that the vectors of each are equally long."""
    for batch in batches:
        lengths = batch[column].value_lengths()
        for length in lengths.unique():
            yield batch.filter(pc.equal(lengths, length))


class Directions:
    """Non-zero vectors, of which only the angles matter."""

    def __init__(self, vectors: pa.Array | pa.ChunkedArray) -> None:
        matrix = to_matrix(vectors)
        # Scaling by a power of two changes no digit, and keeps the squares of extreme components finite.
        self._scaled = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        self._norms = np.linalg.norm(self._scaled, axis=1)
        self.units = self._scaled / self._norms[:, None]

    def cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The cosine of each vector numbered in ``left`` with each in ``right``, in double precision."""
        return (
            self._scaled[left]
            @ self._scaled[right].T
            / np.outer(self._norms[left], self._norms[right])
        )

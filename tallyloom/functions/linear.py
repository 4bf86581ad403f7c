"""Linear algebra on small array columns, for models fitted from aggregated moments."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import array, pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

# After scaling to a unit diagonal, eigenvalues below this threshold are rounding error and treated as zero.
_SINGULARITY_TOLERANCE = 1e-12


def _solve_system(flat_matrix: np.ndarray, vector: np.ndarray) -> np.ndarray | None:
    matrix = np.reshape(flat_matrix, (len(vector), len(vector)))
    if not np.isfinite(matrix).all() or not (np.diag(matrix) > 0).all():
        return None
    scale = np.sqrt(np.diag(matrix))
    scaled_matrix = matrix / np.outer(scale, scale)
    if np.linalg.eigvalsh(scaled_matrix)[0] < _SINGULARITY_TOLERANCE:
        return None
    return np.linalg.solve(scaled_matrix, vector / scale) / scale


@pandas_udf(ArrayType(DoubleType()))
def _solve_batch(matrices: pd.Series, vectors: pd.Series) -> pd.Series:
    return pd.Series(map(_solve_system, matrices, vectors), dtype=object)


def solve(matrix: Sequence[Sequence[Column]], vector: Sequence[Column]) -> Column:
    """Solve `matrix` x = `vector` for the array x. Returns null unless the symmetric matrix is positive definite."""
    return _solve_batch(
        array(*(entry for row in matrix for entry in row)), array(*vector)
    )


def dot(weights: Column, values: Sequence[Column]) -> Column:
    """Return the dot product of the array column `weights` and `values`."""
    return sum(weights[index] * value for index, value in enumerate(values))

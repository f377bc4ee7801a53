"""Operations on vectors stored as one column per dimension."""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.numbers import sql_double

# Above this many centroids, a matrix product per Arrow batch is faster than generated code.
MAX_INLINE_CENTROIDS = 32
# Number of scores per block, sized to fit in the CPU cache.
_BLOCK_CELLS = 1 << 16


def dot_sql(columns: Sequence[str], weights: Sequence[float]) -> str:
    """Build SQL for the dot product of a vector with constant ``weights``."""
    terms = (f"{name} * {sql_double(weight)}" for name, weight in zip(columns, weights))
    return " + ".join(terms)


def squared_norm(columns: Sequence[str]) -> Column:
    """Return the squared L2 norm of a vector."""
    return F.expr(" + ".join(f"{name} * {name}" for name in columns))


def element_sql(values: Sequence[float], sql_type: str, index: str) -> str:
    """Build SQL to look up ``index`` in a constant array, encoded as one literal at any length."""
    values_json = json.dumps(np.asarray(values).tolist())
    return f"get(try_cast(split('{values_json[1:-1]}', ', ') AS ARRAY<{sql_type}>), {index})"


def distance_to_centroid(
    columns: Sequence[str], centres: np.ndarray, index_col: str
) -> Column:
    """Return the Euclidean distance to the row of ``centres`` selected by ``index_col``."""
    squared_diffs = (
        f"pow({name} - {element_sql(coordinates, 'DOUBLE', index_col)}, 2)"
        for name, coordinates in zip(columns, centres.T)
    )
    return F.expr(f"sqrt({' + '.join(squared_diffs)})")


def nearest_centroid(columns: Sequence[str], centres: np.ndarray) -> Column:
    """Return the index of the nearest centroid in ``centres``, breaking ties by lowest index.

    Centroids are ranked by ``|c|^2 - 2 * dot(x, c)``: the squared distance minus ``|x|^2``.
    """
    weights = -2 * centres
    biases = (centres * centres).sum(axis=1)
    if len(centres) == 1:
        return F.lit(0)
    if len(centres) > MAX_INLINE_CENTROIDS:
        return _nearest_centroid_arrow(columns, weights, biases)
    scores = ", ".join(
        f"{dot_sql(columns, weight_row)} + {sql_double(bias)}"
        for weight_row, bias in zip(weights, biases)
    )
    return F.expr(f"int(array_position(array({scores}), least({scores})) - 1)")


def _nearest_centroid_arrow(
    columns: Sequence[str], weights: np.ndarray, biases: np.ndarray
) -> Column:
    block_size = max(8, _BLOCK_CELLS // len(biases))
    coefficients = np.ascontiguousarray(np.vstack([weights.T, biases]))

    # The UDF uses only NumPy and Arrow, so executors do not need this package installed.
    def find_nearest(*coordinates):
        values = [column.to_numpy(zero_copy_only=False) for column in coordinates]
        points = np.column_stack([*values, np.ones(len(values[0]))])
        indices = np.empty(len(points), np.int32)
        for start in range(0, len(points), block_size):
            indices[start : start + block_size] = (
                points[start : start + block_size] @ coefficients
            ).argmin(axis=1)
        return pa.array(indices)

    return F.arrow_udf(find_nearest, "int")(*columns)

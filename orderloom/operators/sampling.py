"""Deterministic sampling by row ID and seed, independent of row order and partitioning."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def deterministic_uniform(key: str, seed: int) -> Column:
    """Hash the row's ``key`` and the seed to a pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(2**53)


def sample_rows(
    df: DataFrame,
    key: str,
    size: int,
    seed: int = DEFAULT_SEED,
    total: int | None = None,
) -> DataFrame:
    """Uniformly sample exactly ``size`` rows without replacement, or all rows if there are fewer.

    Takes the rows with the lowest pseudorandom values. A pre-filter oversamples by about ten
    standard deviations, which keeps the final sort small for any number of partitions.
    ``total`` is the row count, if the caller already knows it.
    """
    total = df.count() if total is None else total
    random_value = deterministic_uniform(key, seed)
    oversample_size = size + 10 * math.sqrt(size) + 50
    return (
        df.filter(random_value * total < oversample_size)
        .orderBy(random_value, key)
        .limit(size)
    )

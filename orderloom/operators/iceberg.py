"""Iceberg pruning: filter aggregate cells by a support threshold relative to the largest cell."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from orderloom.operators.ordering import top_k_per_group
from orderloom.workspace import materialize

MIN_SUPPORT, MAX_SUPPORT = 0.1, 0.9


@dataclass(frozen=True)
class PruningConfig:
    """Keep the ``top_k`` cells by average, if set, then filter to those whose measure is at least
    ``support`` times the maximum among them."""

    support: float
    top_k: int | None = None

    def __post_init__(self) -> None:
        if not MIN_SUPPORT <= self.support <= MAX_SUPPORT:
            raise ValueError(
                f"support must lie between {MIN_SUPPORT} and {MAX_SUPPORT}, not {self.support}"
            )
        if self.top_k is not None and self.top_k < 0:
            raise ValueError(f"top_k must not be negative, not {self.top_k}")

    def passes(self, measure: Column, max_measure: Column) -> Column:
        """Check support with an integer ratio to avoid rounding error, so 3 meets 0.1 of 30."""
        ratio = Fraction(str(self.support)).limit_denominator(10**9)
        return measure * ratio.denominator >= max_measure * ratio.numerator


def prune(
    cells: DataFrame,
    axes: Sequence[str],
    measure: str,
    average: Column,
    config: PruningConfig,
) -> DataFrame:
    """Apply ``config``, breaking ties on ``average`` by ``axes``. Cells are computed only once."""
    if config.top_k is not None:
        cells = cells.orderBy(average.desc(), *map(F.asc_nulls_last, axes)).limit(
            config.top_k
        )
    observation = Observation()
    materialized = materialize(
        cells.observe(observation, F.max(measure).alias("largest"))
    )
    return materialized.filter(
        config.passes(F.col(measure), F.lit(observation.get.get("largest")))
    )


def compute_axis_totals(
    cells: DataFrame, axes: Sequence[str], measure: str, top_k: int = 12
) -> DataFrame:
    """Return the ``top_k`` largest sums of ``measure`` per axis, treating null as its own label."""
    labels = cells.select(measure, *(F.col(axis).cast("string") for axis in axes))
    totals = (
        labels.unpivot([measure], list(axes), "axis", "label")
        .groupBy("axis", "label")
        .agg(F.sum(measure).alias(measure))
    )
    return top_k_per_group(
        totals, "axis", [F.desc(measure), F.asc_nulls_last("label")], top_k
    )

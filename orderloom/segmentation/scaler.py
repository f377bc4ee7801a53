"""Z-score standardisation of the twelve features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from orderloom.functions.numbers import finite_sql, sql_double
from orderloom.operators.reshape import aggregate_per_column
from orderloom.sources.snapshots import SnapshotStore
from orderloom.tables import DOUBLE, FEATURES, TEXT, schema_of
from orderloom.workspace import create_small_dataframe

_TABLE = "scaler"
_SCHEMA = schema_of(feature=TEXT, mean=DOUBLE, deviation=DOUBLE)


def _zero_fill_sql(feature: str) -> str:
    return f"coalesce({finite_sql(feature)}, 0D)"


@dataclass(frozen=True)
class Scaler:
    """The mean and population standard deviation of each feature; missing values count as 0.

    A constant feature is given a standard deviation of 1, so it scales to 0.
    """

    moments: dict[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame) -> Scaler:
        """Compute the mean and standard deviation of every feature in one scan."""
        template = """
            if(min({0}) < max({0}), avg({0}), nvl(min({0}), 0)) AS mean,
            if(min({0}) < max({0}), stddev_pop({0}), 1) AS deviation"""
        aggregates = {name: template.format(name) for name in FEATURES}
        filled = df.selectExpr(
            *(f"{_zero_fill_sql(name)} AS {name}" for name in FEATURES)
        )
        return cls._from_table(aggregate_per_column(filled, aggregates))

    @classmethod
    def load(cls, store: SnapshotStore, run_id: str | None = None) -> Scaler:
        """Load the scaler saved under ``run_id``, or the latest one by default."""
        return cls._from_table(store.read_run(_TABLE, run_id, _SCHEMA))

    @classmethod
    def _from_table(cls, df: DataFrame) -> Scaler:
        return cls({feature: (mean, stddev) for feature, mean, stddev in df.collect()})

    def save(self, store: SnapshotStore, run_id: str | None = None) -> None:
        """Save the scaler as a table with one row per feature."""
        rows = [(feature, *moments) for feature, moments in self.moments.items()]
        store.write(
            _TABLE,
            create_small_dataframe(store.spark, rows, _SCHEMA).coalesce(1),
            run_id,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a standardised ``z_<feature>`` column for each feature."""
        # Spark treats division as nullable; multiplying by the reciprocal avoids later null checks.
        scaled = (
            f"({_zero_fill_sql(name)} - {sql_double(mean)}) * {sql_double(1 / stddev)} AS z_{name}"
            for name, (mean, stddev) in self.moments.items()
        )
        return df.selectExpr("*", *scaled)

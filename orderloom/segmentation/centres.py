"""Clustering models as sets of centres, where each point gets the label of its nearest centre."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import Protocol

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.vectors import (
    distance_to_centroid,
    element_sql,
    nearest_centroid,
)
from orderloom.tables import SCALED_FEATURES, SEGMENT_CENTRES
from orderloom.workspace import create_small_dataframe


class UnknownModelError(LookupError):
    """Raised when no centres are stored for the requested model name."""


class Model(Protocol):
    """Common interface for models with centres inlined in the query plan or stored in a table."""

    name: str

    def assign(self, points: DataFrame) -> DataFrame:
        """Add the nearest centre's ``centre_id``, ``cluster_no`` and ``distance`` to each point."""

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per centre, with the ``SEGMENT_CENTRES`` schema."""


@dataclass(frozen=True, eq=False)
class CentreModel:
    """A small set of centres in standardised units, ordered by id; ties go to the lowest id."""

    name: str
    positions: np.ndarray
    cluster_nos: Sequence[int]
    centre_ids: Sequence[int]

    @classmethod
    def fitted(
        cls, name: str, positions: np.ndarray, cluster_nos: Sequence[int] | None = None
    ) -> CentreModel:
        """Create a model from fitted centres, with one cluster per centre by default."""
        num_centres = len(positions)
        labels = range(num_centres) if cluster_nos is None else cluster_nos
        return cls(
            name,
            positions,
            [int(label) for label in labels],
            list(range(1, num_centres + 1)),
        )

    @classmethod
    def named(cls, centres: DataFrame, name: str) -> CentreModel:
        """Load the model called ``name`` from a table of centres."""
        models = read_models(centres.filter(F.col("model_name") == name))
        if not models:
            raise UnknownModelError(f"Model {name!r} has no centres")
        return models[0]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per centre."""
        centres = zip(self.centre_ids, self.cluster_nos, self.positions.tolist())
        rows = [
            (centre_id, self.name, label, *position)
            for centre_id, label, position in centres
        ]
        return create_small_dataframe(spark, rows, SEGMENT_CENTRES.schema).coalesce(1)

    def nearest(self) -> Column:
        """Return an expression for the index of each point's nearest centre."""
        return nearest_centroid(SCALED_FEATURES, self.positions)

    def assign(self, points: DataFrame, index: Column | None = None) -> DataFrame:
        """Add the nearest centre's ``centre_id``, ``cluster_no`` and ``distance`` to each point.

        If ``index`` is given, use the centre at that index instead of the nearest one.
        """
        assignment_columns = {
            "centre_id": F.expr(element_sql(self.centre_ids, "BIGINT", "_centre")),
            "cluster_no": F.expr(element_sql(self.cluster_nos, "INT", "_centre")),
            "distance": distance_to_centroid(
                SCALED_FEATURES, self.positions, "_centre"
            ),
        }
        indexed = points.withColumn(
            "_centre", self.nearest() if index is None else index
        )
        return indexed.withColumns(assignment_columns).drop("_centre")


def read_models(centres: DataFrame) -> list[CentreModel]:
    """Collect a small table of centres (e.g. manually defined ones) into models sorted by name."""
    rows = centres.select(*SEGMENT_CENTRES.columns).collect()
    rows.sort(key=lambda row: (row.model_name, row.centre_id))
    models = []
    for name, model_rows in groupby(rows, key=lambda row: row.model_name):
        ids, _, labels, *coordinates = zip(*model_rows)
        models.append(CentreModel(name, np.array(coordinates).T, labels, ids))
    return models


def with_labels(points: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Add a ``labels`` array column with each point's cluster number under each model."""
    label_columns = [f"_label_{i}" for i in range(len(models))]
    for model, label_column in zip(models, label_columns):
        assigned = model.assign(points).drop("centre_id", "distance")
        points = assigned.withColumnRenamed("cluster_no", label_column)
    return points.withColumn("labels", F.array(*label_columns).cast("array<int>")).drop(
        *label_columns
    )


def explode_by_model(labelled: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Explode ``with_labels`` output into one ``model_name``, ``cluster_no`` row per label."""
    pairs = F.inline(F.arrays_zip(_model_names_array(models), "labels")).alias(
        "model_name", "cluster_no"
    )
    return labelled.select("*", pairs).drop("labels")


def assign_by_model_name(points: DataFrame, models: Sequence[CentreModel]) -> DataFrame:
    """Assign each row using the model in its ``model_name`` column; unknown names yield nulls."""
    combined_model = CentreModel(
        "all",
        np.vstack(
            [
                np.empty((0, len(SCALED_FEATURES))),
                *(model.positions for model in models),
            ]
        ),
        [label for model in models for label in model.cluster_nos],
        [centre_id for model in models for centre_id in model.centre_ids],
    )
    offsets = accumulate((len(model.positions) for model in models), initial=0)
    nearest = F.array(
        *(model.nearest() + offset for model, offset in zip(models, offsets))
    )
    model_index = (
        F.array_position(_model_names_array(models), F.col("model_name")).cast("int")
        - 1
    )
    return combined_model.assign(points, F.get(nearest.cast("array<int>"), model_index))


def _model_names_array(models: Sequence[Model]) -> Column:
    return F.lit([model.name for model in models]).cast("array<string>")

"""Check that BIRCH aggregates and sorts points using codegen, with few aggregates per grid cell."""

import pytest

from orderloom.segmentation import birch
from orderloom.tables import SCALED_FEATURES


def test_subcluster_plan_avoids_lambdas_and_per_feature_variance(spark, executed_plans):
    points = spark.range(100).selectExpr(
        *(f"40 + id % 2 / 100D AS {feature}" for feature in SCALED_FEATURES)
    )
    (subcluster,) = birch.build_subclusters(points).collect()
    assert (subcluster.members, subcluster.scatter) == (
        100,
        pytest.approx(100 * 12 * 0.005**2),
    )
    assert not any(
        "lambdafunction" in plan or "var_pop" in plan for plan in executed_plans
    )

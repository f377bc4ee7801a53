"""Load the customer population for statistics and dashboard jobs."""

from __future__ import annotations

from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.customers.dashboard import SegmentFilter, select_segment
from orderloom.customers.features import read_feature_file
from orderloom.sources.parquet import read_table
from orderloom.tables import PROFILES


class Population(TypedDict, total=False):
    """Optional keyword arguments for ``read_profiles``."""

    feature_file: str
    wanted: SegmentFilter


def read_profiles(
    spark: SparkSession,
    data_dir: str,
    feature_file: str | None = None,
    wanted: SegmentFilter | None = None,
) -> DataFrame:
    """Read profiles from ``feature_file`` if given, otherwise from ``data_dir``.

    All profiles are returned unless a segment filter is passed as ``wanted``.
    """
    if feature_file:
        profiles = with_profile_ids(read_feature_file(spark, feature_file))
    else:
        profiles = read_table(spark, data_dir, PROFILES)
    return select_segment(profiles, wanted) if wanted else profiles


def with_profile_ids(df: DataFrame) -> DataFrame:
    """Add a row hash as the ``profile_id`` surrogate key, since feature file rows are distinct."""
    return df.select(F.xxhash64(F.to_json(F.struct("*"))).alias("profile_id"), "*")

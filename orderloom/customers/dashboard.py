"""Customer segment filters and KPIs for the dashboard."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numbers import finite_or_null, finite_sql, safe_divide
from orderloom.operators.quantiles import compute_quantiles
from orderloom.operators.reshape import aggregate_per_column, unpivot_text
from orderloom.tables import DOUBLE, schema_of
from orderloom.workspace import materialize, create_small_dataframe

LIST_FILTERS = ("customer_state", "dominant_payment_type", "favorite_category")
RANGE_FILTERS = ("frequency", "recency", "monetary")
DEFAULT_CATEGORIES = 10
HIGH_VALUE_QUANTILE = 0.75
TOP_STATES = 12
SCATTER_SAMPLE = 4000
KPI_MEANS = {
    "avg_monetary": "monetary",
    "avg_recency": "recency",
    "avg_frequency": "frequency",
    "avg_shipping_delay": "avg_shipping_delay",
}


@dataclass(frozen=True)
class SegmentFilter:
    """Filter criteria that define a customer segment.

    ``values`` lists the allowed values per column; an empty list allows any value, including null.
    ``ranges`` sets inclusive bounds that match only finite numbers. Columns in ``present`` must be
    non-null. ``high_value`` keeps the top quartile by spend after the other filters are applied.
    """

    values: Mapping[str, Sequence[str]] = field(default_factory=dict)
    ranges: Mapping[str, tuple[float, float]] = field(default_factory=dict)
    present: Sequence[str] = ()
    high_value: bool = False


def get_default_categories(profiles: DataFrame) -> list[str]:
    """Return the first ``DEFAULT_CATEGORIES`` distinct categories in code point order."""
    categories = (
        profiles.select("favorite_category")
        .dropna()
        .distinct()
        .orderBy("favorite_category")
    )
    return [name for (name,) in categories.take(DEFAULT_CATEGORIES)]


def build_default_filter(profiles: DataFrame) -> SegmentFilter:
    """Build the initial filter: default categories, non-null list values and unbounded ranges."""
    return SegmentFilter(
        values={"favorite_category": get_default_categories(profiles)},
        ranges=dict.fromkeys(RANGE_FILTERS, (-math.inf, math.inf)),
        present=LIST_FILTERS,
    )


def select_segment(
    profiles: DataFrame, segment_filter: SegmentFilter | None = None
) -> DataFrame:
    """Return the profiles that match ``segment_filter``, or the default filter if none is given.

    If ``high_value`` is set, the spend cutoff is added as a ``threshold`` column.
    """
    segment_filter = segment_filter or build_default_filter(profiles)
    conditions = [F.isnotnull(name) for name in segment_filter.present]
    conditions += [
        F.col(name).isin(*values)
        for name, values in segment_filter.values.items()
        if values
    ]
    for name, bounds in segment_filter.ranges.items():
        conditions += [F.col(name).between(*bounds), finite_or_null(name).isNotNull()]
    segment = profiles
    for condition in conditions:
        segment = segment.filter(condition)
    if not segment_filter.high_value:
        return segment

    (min_spend,) = compute_quantiles(segment, ["monetary"], [HIGH_VALUE_QUANTILE])[
        "monetary"
    ]
    threshold = F.lit(min_spend).cast("double")
    return segment.filter(finite_or_null("monetary") >= threshold).withColumn(
        "threshold", threshold
    )


def get_filter_options(profiles: DataFrame) -> DataFrame:
    """Return the choices for each list filter and whole-number bounds for each range filter."""
    is_default = (F.col("column_name") != "favorite_category") | F.col("choice").isin(
        get_default_categories(profiles)
    )
    choices = (
        unpivot_text(profiles, LIST_FILTERS).distinct().toDF("column_name", "choice")
    )
    bounds_template = "min({0}) AS low, max({0}) AS high"
    ranges = aggregate_per_column(
        profiles, {n: bounds_template.format(finite_sql(n)) for n in RANGE_FILTERS}
    )
    # Avoid floor and ceil: they return bigint, which overflows on very large values.
    ranges = ranges.selectExpr(
        "column_name",
        "true AS is_default",
        "rint(low) - int(rint(low) > low) AS low",
        "rint(high) + int(rint(high) < high) AS high",
    )
    return choices.withColumn("is_default", is_default).unionByName(
        ranges, allowMissingColumns=True
    )


def overview(segment: DataFrame) -> DataFrame:
    """Compute customer counts and mean KPIs overall, for the top states and by payment type."""
    state_col = "customer_state"
    payment_col = "dominant_payment_type"
    means = (
        F.avg(finite_or_null(column)).alias(name) for name, column in KPI_MEANS.items()
    )
    groups = materialize(
        segment.withColumn("all", F.lit("all"))
        .unpivot(
            list(KPI_MEANS.values()), ["all", state_col, payment_col], "axis", "label"
        )
        .groupBy("axis", "label")
        .agg(F.count("*").alias("customers"), *means)
    )
    empty_segment_row = ("all", "all", 0, *[None] * len(KPI_MEANS))
    overall = groups.filter("axis = 'all'").first() or empty_segment_row
    states = groups.filter(F.col("axis") == state_col).orderBy(
        F.desc("customers"), "label"
    )
    summary = (
        create_small_dataframe(segment.sparkSession, [overall], groups.schema)
        .union(states.limit(TOP_STATES))
        .union(groups.filter(F.col("axis") == payment_col))
    )
    share = safe_divide("customers", F.lit(overall[groups.columns.index("customers")]))
    return summary.select(
        "axis", "label", "customers", share.alias("share"), *KPI_MEANS
    )


def compute_kpis(segment: DataFrame, use_medians: bool = False) -> DataFrame:
    """Return one row with the mean or exact median of spend, recency, frequency and delay."""
    columns = list(KPI_MEANS.values())
    if not use_medians:
        return segment.agg(
            *(F.avg(finite_or_null(name)).alias(name) for name in columns)
        )
    quantiles = compute_quantiles(segment, columns, [0.5])
    schema = schema_of(**dict.fromkeys(columns, DOUBLE))
    return create_small_dataframe(
        segment.sparkSession, [[quantiles[name][0] for name in columns]], schema
    )

"""Row numbers, running totals and top-k without shuffling a large table or group to one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from orderloom.workspace import HIGH_COMPRESSION_CODEC, estimate_size_bytes, materialize

# monotonically_increasing_id holds the row's position within its partition in these low bits.
_POSITION_BITS = 33
# Each running-total window covers at most 2^15 rows.
_WINDOW_BITS = 15
# Up to this size, sorting in one task is faster than range partitioning and materializing.
ONE_RANGE_BYTES = 16 << 20


def add_row_numbers(
    rows: DataFrame,
    order: Sequence[str],
    name: str,
    start: int = 1,
    codec: str | None = None,
) -> DataFrame:
    """Prepend a column of consecutive row numbers, ascending by ``order`` with nulls last.

    Rows are range-partitioned, sorted and materialized once, so partition boundaries cannot change
    between passes. A row's number is its position in its partition plus the row counts of all
    preceding partitions.
    """
    sort_cols = [F.asc_nulls_last(column) for column in order]
    sorted_df = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return _number_sorted_partitions(sorted_df, name, start, codec)


def deduplicate_and_number(
    rows: DataFrame, order: Sequence[str], name: str
) -> DataFrame:
    """Deduplicate ``rows`` and number them like ``add_row_numbers``, for a result read only once.

    Duplicates land in the same range partition, so one shuffle covers both steps. Small tables
    are not materialized.
    """
    sort_cols = [F.asc_nulls_last(column) for column in order]
    if estimate_size_bytes(rows) > ONE_RANGE_BYTES:
        sorted_df = (
            rows.repartitionByRange(*sort_cols)
            .distinct()
            .sortWithinPartitions(*sort_cols)
        )
        return _number_sorted_partitions(sorted_df, name, 1, HIGH_COMPRESSION_CODEC)
    sorted_df = rows.distinct().coalesce(1).sortWithinPartitions(*sort_cols)
    return sorted_df.select(
        (F.monotonically_increasing_id() + 1).alias(name), *rows.columns
    )


def _number_sorted_partitions(
    sorted_df: DataFrame, name: str, start: int, codec: str | None
) -> DataFrame:
    position = F.monotonically_increasing_id().bitwiseAND(2**_POSITION_BITS - 1)
    indexed_df = sorted_df.withColumns(
        {"_range": F.spark_partition_id(), "_position": position}
    )
    observation = Observation()
    ranges = materialize(
        indexed_df.observe(observation, F.max("_range").alias("last_range")), codec
    )
    offset = (
        _partition_offset(ranges) if observation.get.get("last_range") else F.lit(0)
    )
    return ranges.select(
        (offset + F.col("_position") + start).alias(name), *sorted_df.columns
    )


def _partition_offset(ranges: DataFrame) -> Column:
    """Look up the row offset for ``_range`` in an array with one entry per shuffle partition."""
    row_counts = dict(ranges.groupBy("_range").count().collect())
    ordered_counts = (
        row_counts.get(index, 0) for index in range(max(row_counts, default=0))
    )
    offsets_sql = ", ".join(
        f"{offset}L" for offset in accumulate(ordered_counts, initial=0)
    )
    return F.expr(f"array({offsets_sql})[_range]")


def add_running_totals(
    rows: DataFrame, keys: Sequence[str], order: str, amount_cols: Sequence[str]
) -> DataFrame:
    """Add an inclusive running total, ``<amount>_so_far``, and a group total,
    ``<amount>_overall``, for each amount column.

    ``keys`` must not be null, and ``order`` must be unique within a group. Each group is split
    into ranges; one window runs within each range and another over the range subtotals.
    """
    partition_by = f"PARTITION BY {', '.join(keys)}"
    if estimate_size_bytes(rows) <= ONE_RANGE_BYTES:
        window_prefix = (
            f"{partition_by} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND"
        )
        return rows.selectExpr(
            *rows.columns,
            *(
                f"sum({c}) OVER ({window_prefix} CURRENT ROW) AS {c}_so_far"
                for c in amount_cols
            ),
            *(
                f"sum({c}) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS {c}_overall"
                for c in amount_cols
            ),
        )
    ranges = materialize(
        rows.repartitionByRange(*keys, order)
        .sortWithinPartitions(*keys, order)
        .withColumn(
            "_range", F.shiftright(F.monotonically_increasing_id(), _WINDOW_BITS)
        )
    )
    preceding_window = f"{partition_by} ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    local_window = f"{partition_by}, _range ORDER BY {order} ROWS UNBOUNDED PRECEDING"
    subtotals_df = ranges.groupBy(*keys, "_range").agg(
        *(
            F.expr(f"sum(sum({c})) OVER ({preceding_window}) AS {c}_carried")
            for c in amount_cols
        ),
        *(
            F.expr(f"sum(sum({c})) OVER ({partition_by}) AS {c}_overall")
            for c in amount_cols
        ),
    )
    return ranges.join(subtotals_df, [*keys, "_range"]).selectExpr(
        *rows.columns,
        *(
            f"nvl({c}_carried, 0) + sum({c}) OVER ({local_window}) AS {c}_so_far"
            for c in amount_cols
        ),
        *(f"{c}_overall" for c in amount_cols),
    )


def top_k_per_group(
    rows: DataFrame, group: str, order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows
    per group.
    """
    row_number = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= k)

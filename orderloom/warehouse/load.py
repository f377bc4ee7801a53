"""Incrementally load the new rows of a transformed star schema into the warehouse.

Each transform assigns surrogate keys starting from 1, so they are not valid in a warehouse that
already has data. Dimension members are therefore matched by natural key, new members get keys
above the stored maximum, and the foreign keys of new facts are remapped to the stored members.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.bits import word_and_bit
from orderloom.operators.joins import filter_new_rows, filter_by_batch_keys
from orderloom.operators.ordering import add_row_numbers
from orderloom.operators.reshape import to_long_format, union_all
from orderloom.operators.skew import HotKeys
from orderloom.sources.snapshots import SnapshotStore
from orderloom.tables import LONG, TEXT, Frames, Table, schema_of
from orderloom.warehouse.schema import DIM_DATE, DIMENSIONS, FACT_SALES, STAR, Dimension
from orderloom.warehouse.store import Warehouse
from orderloom.workspace import (
    HIGH_COMPRESSION_CODEC,
    RowCounter,
    run_in_parallel,
    materialize,
    create_small_dataframe,
)

log = logging.getLogger(__name__)

_REPORT_SCHEMA = schema_of(table_name=TEXT, rows_inserted=LONG, rows_stored=LONG)


class IntegrityError(ValueError):
    """Raised when a load would violate a warehouse key constraint."""


def load(
    transformed: SnapshotStore, warehouse: Warehouse, tables: Sequence[Table] = STAR
) -> DataFrame:
    """Load the latest transform run, dimensions first, and return inserted and total row counts.

    The load is insert-only and idempotent, so it is safe to rerun after an interruption. Only
    ``tables`` are loaded. A table without a snapshot is skipped with a warning, as are facts
    whose foreign keys cannot be resolved without it; a later load picks them up.
    """
    snapshots = _read_latest_run(transformed, tables)
    incoming = {
        table.name: transformed.read_paths([], table.schema) for table in STAR
    } | snapshots
    available_dims = [dim for dim in DIMENSIONS if dim.name in snapshots]
    if available_dims:
        _validate_surrogate_keys(incoming, available_dims)
    counts_before = warehouse.row_counts()
    populated_dims = [dim for dim in available_dims if counts_before[dim.name]]

    def load_dimension(dimension: Dimension) -> None:
        if dimension in populated_dims:
            add_members(snapshots[dimension.name], warehouse, dimension)
        else:
            warehouse.write(dimension.name, snapshots[dimension.name])

    run_in_parallel(
        warehouse.spark,
        {dim.name: partial(load_dimension, dim) for dim in available_dims},
    )
    if FACT_SALES.name in snapshots:
        missing_dims = [dim for dim in DIMENSIONS if dim not in available_dims]
        incoming[FACT_SALES.name] = _filter_resolvable_facts(
            snapshots[FACT_SALES.name], warehouse, missing_dims
        )
        _load_facts(
            incoming, warehouse, [dim for dim in populated_dims if dim is not DIM_DATE]
        )

    counts_after = warehouse.row_counts()
    report = [
        (
            table.name,
            counts_after[table.name] - counts_before[table.name],
            counts_after[table.name],
        )
        for table in STAR
    ]
    for row in report:
        log.info("%s: inserted %d rows, %d stored", *row)
    return create_small_dataframe(warehouse.spark, report, _REPORT_SCHEMA)


def _read_latest_run(
    transformed: SnapshotStore, tables: Sequence[Table]
) -> dict[str, DataFrame]:
    """Read the star schema tables of the latest transform run, omitting any without a snapshot.

    Foreign keys are only valid within their own run, so the latest fact snapshot selects the run.
    """
    run_stamp = max(transformed.finished(FACT_SALES.name), default=None)
    paths = {}
    for table in tables:
        paths_by_stamp = transformed.finished(table.name)
        if path := paths_by_stamp.get(run_stamp or max(paths_by_stamp, default=None)):
            paths[table.name] = [path]
        else:
            log.warning("%s has no snapshot; nothing to load", table.name)
    return {
        table.name: transformed.read_paths(paths[table.name], table.schema)
        for table in tables
        if table.name in paths
    }


def _validate_surrogate_keys(incoming: Frames, dimensions: Sequence[Dimension]) -> None:
    """Check that each surrogate key identifies exactly one member, in one pass over all tables."""
    key_cols = {dim.surrogate: F.col(dim.surrogate) for dim in dimensions}
    fact_keys = to_long_format(incoming[FACT_SALES.name], key_cols).withColumn(
        "members", F.lit(0)
    )
    dimension_keys = (
        incoming[name].selectExpr(
            f"'{key}' AS measure", f"{key} AS value", "1 AS members"
        )
        for key, name in FACT_SALES.parents.items()
        if key in key_cols
    )
    word_index, bit_mask = word_and_bit("value")
    bitmaps = union_all([fact_keys, *dimension_keys]).groupBy(
        "measure", word_index.alias("word")
    )
    bitmaps = bitmaps.agg(
        F.bit_or(bit_mask).alias("mentioned"),
        F.bit_or(bit_mask * F.col("members")).alias("offered"),
        F.sum("members").alias("members"),
    )
    checks = F.array(
        F.when(F.expr("mentioned != offered"), "has no dimension row"),
        F.when(
            F.expr("members != bit_count(offered) OR word IS NULL"),
            "is repeated or null",
        ),
    )
    violations = bitmaps.select("measure", F.explode(checks)).dropna().distinct()
    if violation_rows := violations.collect():
        raise IntegrityError("; ".join(sorted(" ".join(row) for row in violation_rows)))


def _filter_resolvable_facts(
    facts: DataFrame, warehouse: Warehouse, missing_dims: Sequence[Dimension]
) -> DataFrame:
    """Drop the facts of order items that reference a dimension with no snapshot.

    Date keys encode the date, so they can still be resolved against the stored date dimension.
    Other surrogate keys are only valid within their own run.
    """
    if not missing_dims:
        return facts

    def find_unresolved_items(dimension: Dimension) -> DataFrame:
        dependent_facts = facts.filter(F.isnotnull(dimension.surrogate))
        if dimension is DIM_DATE:
            dependent_facts = dependent_facts.join(
                warehouse.read(DIM_DATE.name), DIM_DATE.surrogate, "left_anti"
            )
        return dependent_facts.select(*FACT_SALES.key)

    counter = RowCounter()
    unresolved_items = materialize(
        counter.watch(union_all(map(find_unresolved_items, missing_dims)).distinct())
    )
    if counter.total:
        log.warning("Left out %d items whose dimension has no snapshot", counter.total)
    return filter_new_rows(facts, unresolved_items, FACT_SALES.key)


def _materialize_if_nonempty(df: DataFrame) -> DataFrame | None:
    """Materialize ``df`` and return the result, or None if it is empty."""
    counter = RowCounter()
    materialized_df = materialize(counter.watch(df), HIGH_COMPRESSION_CODEC)
    return materialized_df if counter.total else None


def _find_new_facts(incoming_facts: DataFrame, stored_facts: DataFrame) -> DataFrame:
    """Return the incoming facts whose key is not already stored.

    Up to 64 stored items of an order share one bitmap, to avoid shuffling the order ID per item.
    """
    word_index, bit_mask = word_and_bit("order_id_item")
    bitmap_key = F.struct("order_id", word_index.alias("word"))
    stored_bitmaps = stored_facts.groupBy(bitmap_key.alias("items")).agg(
        F.bit_or(bit_mask).alias("seen")
    )
    is_stored = (bitmap_key == F.col("items")) & (
        F.col("seen").bitwiseAND(bit_mask) != 0
    )
    return incoming_facts.join(stored_bitmaps, is_stored, "left_anti")


def add_members(members: DataFrame, warehouse: Warehouse, dimension: Dimension) -> None:
    """Append new dimension members; keys other than date keys continue from the stored maximum."""
    stored_members = warehouse.read(dimension.name)
    new_keys = _materialize_if_nonempty(
        filter_new_rows(members, stored_members, dimension.key).select(
            dimension.surrogate
        )
    )
    if new_keys is None:
        return
    new_members = filter_by_batch_keys(members, new_keys, [dimension.surrogate])
    if dimension is not DIM_DATE:
        max_key = stored_members.agg(F.max(dimension.surrogate)).first()[0] or 0
        new_members = new_members.withColumnRenamed(dimension.surrogate, "run_key")
        new_members = add_row_numbers(
            new_members,
            ["run_key"],
            dimension.surrogate,
            start=max_key + 1,
            codec=HIGH_COMPRESSION_CODEC,
        )
    warehouse.write(dimension.name, new_members)


def _load_facts(
    incoming: Frames, warehouse: Warehouse, dims_to_remap: Sequence[Dimension]
) -> None:
    """Append new facts, remapping their foreign keys for ``dims_to_remap`` to the stored keys."""
    facts = incoming[FACT_SALES.name]
    if warehouse.was_written(FACT_SALES.name):
        facts = _materialize_if_nonempty(
            _find_new_facts(facts, warehouse.read(FACT_SALES.name))
        )
    if facts is None:
        return
    hot_keys = HotKeys(facts, *(dim.surrogate for dim in dims_to_remap))
    for dim in dims_to_remap:
        key_col = dim.surrogate
        key_mapping = _find_remapped_keys(
            incoming[dim.name], warehouse.read(dim.name), dim
        )
        if (key_mapping := _materialize_if_nonempty(key_mapping)) is None:
            continue
        facts = (
            hot_keys.join(
                facts,
                key_mapping.withColumn("moved", F.lit(True)),
                key_col,
                "left",
                FACT_SALES.key,
            )
            .filter(F.isnull("moved") | F.isnotnull("stored_key"))
            .withColumn(key_col, F.coalesce("stored_key", key_col))
            .drop("moved", "stored_key")
        )
    warehouse.write(FACT_SALES.name, facts)


def _find_remapped_keys(
    members: DataFrame, stored_members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the surrogate keys that need remapping, paired with each target ``stored_key``.

    After a restart there are few or none, which avoids shuffling the facts.
    """
    key_col = dimension.surrogate
    key_mapping = members.select(key_col).join(
        _map_to_stored_keys(members, stored_members, dimension), key_col, "left"
    )
    target_count = F.count("*").over(Window.partitionBy(key_col))
    is_unchanged = F.equal_null(key_col, "stored_key") & (target_count == 1)
    return (
        key_mapping.withColumn("stays", is_unchanged).filter("NOT stays").drop("stays")
    )


def _map_to_stored_keys(
    members: DataFrame, stored_members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Map the surrogate keys of a run's ``members`` to ``stored_key`` by natural key.

    A natural key with several members produced one fact per member. Only its lowest surrogate key
    is mapped, to every matching stored member, so its facts appear once per stored member.
    """
    key_col = dimension.surrogate
    # A struct join key is null-safe and lets the join reuse the groupBy shuffle.
    natural_key = F.struct(*dimension.key).alias("member")
    min_keys = members.groupBy(natural_key).agg(F.min(key_col).alias(key_col))
    stored_keys = stored_members.select(natural_key, F.col(key_col).alias("stored_key"))
    return min_keys.join(stored_keys, "member").select(key_col, "stored_key")

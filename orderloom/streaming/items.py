"""Streaming jobs for order items: ingestion, staging, the sales cube and payment reconciliation."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from orderloom.operators.iceberg import PruningConfig
from orderloom.operators.joins import filter_new_rows, filter_by_batch_keys
from orderloom.operators.staging import get_complete_rows
from orderloom.quality.money import build_ledger_entries, compute_order_balances
from orderloom.sources.landing import (
    split_headers_and_records,
    validate_delimited_files,
)
from orderloom.streaming.job import StreamJob, deduplicate_stream
from orderloom.streaming.sinks import AppendTable, UpsertTable, write_all
from orderloom.tables import (
    ITEMS,
    LONG,
    MONEY,
    MONEY_TOTAL,
    PRODUCTS,
    SELLERS,
    TEXT,
    Frames,
    Table,
    schema_of,
)
from orderloom.warehouse import cubes, sales, star
from orderloom.warehouse.schema import ITEM_VALUE, SALES_CUBE
from orderloom.workspace import RowCounter, materialize

log = logging.getLogger(__name__)

LANDED_ITEMS = Table(
    "landed_items",
    StructType([StructField("file_name", TEXT), *ITEMS.schema]),
    ITEMS.key,
)
QUARANTINED_LINES = Table(
    "quarantined_lines", schema_of(file_name=TEXT, line=TEXT, reason=TEXT), key=()
)
REJECTED_FILES = Table(
    "rejected_files", schema_of(file_name=TEXT, reason=TEXT), ("file_name",)
)
STAGED_ITEMS = Table(
    "staged_items",
    StructType([*ITEMS.schema, StructField("total_item_value", ITEM_VALUE)]),
    key=(),
)
SALES_CELLS = Table(
    "sales_cells", StructType(SALES_CUBE.schema.fields[:-1]), SALES_CUBE.key
)
UNMATCHED_ITEMS = Table(
    "unmatched_items",
    schema_of(
        order_id=TEXT,
        order_id_item=LONG,
        product_key=LONG,
        seller_key=LONG,
        price=MONEY,
        freight_value=MONEY,
    ),
    key=(),
)
ORDER_BALANCES = Table(
    "order_balances",
    schema_of(
        order_id=TEXT,
        amount_due=MONEY_TOTAL,
        amount_paid=MONEY_TOTAL,
        difference=MONEY_TOTAL,
    ),
    key=("order_id",),
)


class ItemFileLoader(StreamJob):
    """Ingests each CSV file in a watched directory once, inserting only new items.

    The input stream comes from ``scan_lines``. Duplicate keys within a batch resolve to the
    earliest file, ordered by ``landed_at`` in ``arrivals`` (if given) and then by file name.
    Within a file, the record that sorts first is kept.
    """

    def __init__(
        self, spark: SparkSession, root: str, arrivals: DataFrame | None = None
    ):
        super().__init__(spark, root)
        self.arrivals = arrivals
        self.items = AppendTable(self.store, LANDED_ITEMS)
        self.quarantine = AppendTable(self.store, QUARANTINED_LINES)
        self.rejected_files = AppendTable(self.store, REJECTED_FILES)

    def changes(self, lines: DataFrame) -> DataFrame:
        return lines

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        parsed = validate_delimited_files(split_headers_and_records(batch), ITEMS)
        existing = filter_by_batch_keys(
            self.items.read(before=batch_id), parsed.accepted, ITEMS.key
        )
        outputs = {
            self.items: self._firsts(parsed.accepted).join(
                existing, list(ITEMS.key), "left_anti"
            ),
            self.quarantine: parsed.quarantined,
            self.rejected_files: parsed.rejected_files,
        }
        write_all(outputs, batch_id)

    def _firsts(self, records: DataFrame) -> DataFrame:
        sort_columns = [name for name in LANDED_ITEMS.columns if name not in ITEMS.key]
        if self.arrivals is not None:
            records = records.join(self.arrivals, "file_name", "left")
            sort_columns.insert(0, "landed_at")
        nulls_last = ", ".join(f"{name} IS NULL, {name}" for name in sort_columns)
        deduped = records.groupBy(*ITEMS.key).agg(
            F.expr(f"min(struct({nulls_last})) AS first")
        )
        return deduped.select(*ITEMS.key, "first.*")

    def result(self) -> DataFrame:
        """Return one row per item, with its source file name."""
        return self.items.read()


class ItemStager(StreamJob):
    """Appends complete item rows to staging, dropping duplicates however late they arrive."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.items = AppendTable(self.store, STAGED_ITEMS)
        self._unreported: dict[int, int] = {}
        self._query: StreamingQuery | None = None

    def changes(self, items: DataFrame) -> DataFrame:
        return deduplicate_stream(get_complete_rows(items, ITEMS))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        row_counter = RowCounter()
        staged_items = batch.withColumn("total_item_value", star.item_value())
        self.items.write(row_counter.watch(staged_items), batch_id)
        self._report()
        self._unreported = {batch_id: row_counter.total}

    def start(self, *streams: DataFrame, **options: object) -> StreamingQuery:
        """Start the job. Kept and removed row counts are logged for completed batches."""
        self._query = super().start(*streams, **options)
        return self._query

    def catch_up(
        self, *streams: DataFrame, state_partitions: int | None = None
    ) -> StreamingQuery:
        """Process all available data, then log the row counts of the last batch."""
        query = super().catch_up(*streams, state_partitions=state_partitions)
        self._report()
        return query

    def _report(self) -> None:
        """Log pending row counts. Spark reports ``numInputRows`` only after a batch completes."""
        for progress in self._query.recentProgress if self._query else ():
            if (num_kept := self._unreported.pop(progress.batchId, None)) is not None:
                num_removed = progress.numInputRows - num_kept
                log.info(
                    "Batch %d: kept %d rows, removed %d",
                    progress.batchId,
                    num_kept,
                    num_removed,
                )

    def result(self) -> DataFrame:
        """Return each distinct staged item with its total value."""
        return self.items.read()


class IncrementalSalesCube(StreamJob):
    """Incrementally updates the sales cube with new items, without rescanning earlier facts.

    All cells are stored and pruning happens on read, so cells below the threshold keep their totals.
    ``staged`` holds the other five source tables, which must not change across restarts.
    """

    def __init__(
        self, spark: SparkSession, root: str, staged: Frames, support: float = 0.1
    ):
        super().__init__(spark, root)
        self.pruning = PruningConfig(support)
        aggregations = dict.fromkeys(cubes.SALES_MEASURES, F.sum)
        self.cells = UpsertTable(self.store, SALES_CELLS, aggregations, full_every=1)
        self._unmatched = AppendTable(self.store, UNMATCHED_ITEMS)
        self._sellers = materialize(staged[SELLERS.name])
        self._products = materialize(staged[PRODUCTS.name])
        self._orders = materialize(sales.build_order_side(staged, SALES_CUBE.key))

    def changes(self, items: DataFrame) -> DataFrame:
        return deduplicate_stream(
            get_complete_rows(items, ITEMS).drop("shipping_limit_date")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch_items = materialize(batch)
        hot_keys = star.hot_item_keys(batch_items)
        lookups = {
            SELLERS.name: filter_by_batch_keys(self._sellers, batch_items, SELLERS.key),
            PRODUCTS.name: filter_by_batch_keys(
                self._products, batch_items, PRODUCTS.key
            ),
        }
        orders, unmatched = (
            filter_by_batch_keys(df, batch_items, ["order_id"])
            for df in (self._orders, self._unmatched.read(before=batch_id))
        )
        items = sales.build_item_side(batch_items, hot_keys, lookups, SALES_CUBE.key)
        # Items that differ only in an unknown product or seller map to the same fact. Streaming
        # deduplication cannot detect that, so those few items are tracked in a separate table.
        items = materialize(filter_new_rows(items, unmatched, UNMATCHED_ITEMS.columns))
        outputs = {
            self.cells: cubes.aggregate_sales_cells(
                sales.join_items_to_orders(items, hot_keys, orders)
            ),
            self._unmatched: items.filter("product_key IS NULL OR seller_key IS NULL"),
        }
        write_all(outputs, batch_id)

    def result(self) -> DataFrame:
        """Return the cube cells that meet the support threshold."""
        return cubes.prune_sales(self.cells.read(), self.pruning)


class PaymentReconciler(StreamJob):
    """Reconciles an item stream with a payment stream, regardless of arrival order."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        aggregations = dict.fromkeys(("amount_due", "amount_paid", "difference"), F.sum)
        self.balances = UpsertTable(self.store, ORDER_BALANCES, aggregations)

    def changes(self, items: DataFrame, payments: DataFrame) -> DataFrame:
        return deduplicate_stream(build_ledger_entries(items, payments))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.balances.write(compute_order_balances(batch), batch_id)

    def result(self) -> DataFrame:
        """Return the orders whose amount paid differs from the amount due."""
        return self.balances.read().filter("difference != 0")

"""Single-writer warehouse stored as a directory of Parquet tables."""

from __future__ import annotations

from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.numbers import sum_money
from orderloom.operators.key_filter import BloomFilter, key_hash
from orderloom.operators.reshape import union_all
from orderloom.operators.skew import lookup_join
from orderloom.sources.filesystem import FileSystem
from orderloom.sources.snapshots import SnapshotStore, current_stamp
from orderloom.tables import LONG, MONEY_TOTAL, TEXT, schema_of
from orderloom.warehouse.schema import (
    CUBES,
    FACT_SALES,
    LOGISTICS_CUBE,
    SALES_CUBE,
    STAR,
)
from orderloom.workspace import (
    HIGH_COMPRESSION_CODEC,
    run_in_parallel,
    is_broadcastable,
    create_small_dataframe,
)

_TABLES_BY_NAME = {table.name: table for table in (*STAR, *CUBES)}
_AMOUNT_COLUMNS = {
    FACT_SALES.name: "total_item_value",
    SALES_CUBE.name: "total_revenue",
    LOGISTICS_CUBE.name: "total_freight",
}
_SUMMARY_SCHEMA = schema_of(table_name=TEXT, row_count=LONG, amount=MONEY_TOTAL)
_GENERATION_PREFIX = "generation-"
_CORRECTIONS_TABLE = "fact_corrections"


class Warehouse:
    """Star schema and cube storage at ``location``; missing star tables are created empty.

    Each write creates an atomic snapshot. A star table is read as the union of its snapshots,
    and a cube as its latest snapshot. Fact corrections are stored separately and merged on
    read, so they never rewrite existing data.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        folders = FileSystem(spark, location).subfolders(location)
        generations = [name for name in folders if name.startswith(_GENERATION_PREFIX)]
        self._store = self._open(
            generations[-1] if generations else _GENERATION_PREFIX + current_stamp()
        )

    def reset(self) -> None:
        """Start a new generation with empty tables. Earlier generations are never read again."""
        self._store = self._open(_GENERATION_PREFIX + current_stamp())

    def compact(self) -> None:
        """Compact each table into a single snapshot in a new generation.

        The generation is committed by a final rename, so an interruption leaves the old one active.
        """
        staging_store = self._open(f"compacting-{current_stamp()}")
        written_tables = filter(self.was_written, self.table_names())
        copy_steps = {
            name: partial(staging_store.write, name, self.read(name))
            for name in written_tables
        }
        run_in_parallel(self.spark, copy_steps)
        generation = _GENERATION_PREFIX + current_stamp()
        staging_store.files.move(staging_store.root, f"{self.location}/{generation}")
        self._store = self._open(generation)

    def _open(self, generation: str) -> SnapshotStore:
        store = SnapshotStore(
            self.spark, f"{self.location}/{generation}", HIGH_COMPRESSION_CODEC
        )
        for table in STAR:
            schema_path = f"{store.root}/{table.name}/_schema.json"
            if not store.files.exists(schema_path):
                store.files.write_text(schema_path, table.schema.json())
        return store

    def table_names(self) -> list[str]:
        """List the warehouse tables that have a directory in the current generation."""
        folders = self._store.files.subfolders(self._store.root)
        return [name for name in folders if name in _TABLES_BY_NAME]

    def was_written(self, name: str) -> bool:
        """Return whether the table has a committed snapshot."""
        return self._store.latest_path(name) is not None

    def read(self, name: str) -> DataFrame:
        """Read the current contents of a table, applying any fact corrections."""
        table = _TABLES_BY_NAME[name]
        snapshots = islice(
            self._store.newest_first(name), 1 if table in CUBES else None
        )
        df = self._store.read_paths(
            [snapshot.path for snapshot in snapshots], table.schema
        )
        return self._corrected(df) if table is FACT_SALES else df

    def replace_orders(self, facts: DataFrame) -> None:
        """Write ``facts`` as corrections that supersede all stored facts for the same orders."""
        self._store.write(_CORRECTIONS_TABLE, facts.to(FACT_SALES.schema))

    def _corrected(self, base_facts: DataFrame) -> DataFrame:
        paths = list(self._store.finished(_CORRECTIONS_TABLE).values())
        if not paths:
            return base_facts
        snapshot_id = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -2), "/", 1
        )
        corrections = self._store.read_paths(paths, FACT_SALES.schema).withColumn(
            "run", snapshot_id
        )
        latest_runs = corrections.groupBy("order_id").agg(
            F.max("run").alias("corrected")
        )
        base_facts, parts = base_facts.withColumn("run", snapshot_id), []
        if not is_broadcastable(latest_runs):
            bloom_filter = BloomFilter(
                corrections.select(key_hash(["order_id"])), corrections.count()
            )
            base_facts, *parts = bloom_filter.split(base_facts, ["order_id"])
        facts = base_facts.union(corrections)
        versioned_facts = lookup_join(
            facts, latest_runs, "order_id", "left", spread_by=FACT_SALES.key
        )
        parts.append(versioned_facts.filter("corrected IS NULL OR run >= corrected"))
        return union_all(part.select(*FACT_SALES.columns) for part in parts)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Append to a star table or replace a cube, and return the written rows as stored."""
        return self._store.write(name, df.to(_TABLES_BY_NAME[name].schema))

    def star(self) -> dict[str, DataFrame]:
        """Return the fact table and its five dimensions, keyed by table name."""
        return {table.name: self.read(table.name) for table in STAR}

    def create_views(self) -> None:
        """Register each table's current contents as a temporary view of the same name."""
        for name in self.table_names():
            self.read(name).createOrReplaceTempView(name)

    def preview(self, name: str, num_rows: int = 10) -> DataFrame:
        """Return up to ``num_rows`` rows of a table."""
        return self.read(name).limit(num_rows)

    def summary(self) -> DataFrame:
        """Return each table's ``row_count`` and, for the fact and cubes, its total amount."""
        names = self.table_names()
        # Seed each table with a zero-count row so that empty tables appear in the result.
        parts = [
            create_small_dataframe(
                self.spark, [(name, 0, None) for name in names], _SUMMARY_SCHEMA
            )
        ]
        for name in names:
            exprs = f"'{name}'", "1", _AMOUNT_COLUMNS.get(name, "null")
            parts.append(
                self.read(name).selectExpr(*exprs).toDF(*_SUMMARY_SCHEMA.names)
            )
        totals = F.sum("row_count").alias("row_count"), sum_money("amount").alias(
            "amount"
        )
        return union_all(parts).groupBy("table_name").agg(*totals)

    def row_counts(self) -> dict[str, int]:
        """Return the row count of each stored table."""
        return dict(self.summary().select("table_name", "row_count").collect())

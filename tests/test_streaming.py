"""Tests for late data, duplicates and recovery. Final tables are compared with SQL elsewhere."""

import logging
import re
import uuid
from decimal import Decimal

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from orderloom.segmentation.centres import CentreModel
from orderloom.segmentation.scaler import Scaler
from orderloom.session import session_settings
from orderloom.sources.landing import scan_lines
from orderloom.streaming.items import (
    ItemFileLoader,
    ItemStager,
    IncrementalSalesCube,
    PaymentReconciler,
)
from orderloom.streaming.orders import (
    CustomerPurchaseAggregator,
    LateDeliveryCounter,
    OrderUpserter,
)
from orderloom.streaming.requests import SegmentRequestScorer
from orderloom.streaming.sinks import AppendTable, UpsertTable
from orderloom.tables import (
    CUSTOMERS,
    FEATURES,
    ITEMS,
    ORDER_FEED,
    ORDERS,
    PAYMENTS,
    SCORE_REQUESTS,
    SELLERS,
    SOURCES,
)
from tests.records import customer, item, message, order, payment, seller
from tests.support import assert_same_rows, make_table


class InputFolder:
    """A Parquet streaming source that tests can append rows to."""

    def __init__(self, spark, folder, table):
        self.spark = spark
        self.folder = folder / table.name
        self.table = table
        self.folder.mkdir()
        self.stream = spark.readStream.schema(table.schema).parquet(f"{self.folder}/*")

    def deliver(self, *rows):
        path = str(self.folder / uuid.uuid4().hex)
        make_table(self.spark, self.table, *rows).coalesce(1).write.parquet(path)


def catch_up(job, *streams):
    job.catch_up(*streams, state_partitions=2)


def stop_and_resume(job, *streams):
    """Fail a batch after it writes its tables but before it commits, then restart to replay it."""
    original_apply = job.apply

    def apply_then_fail(batch, batch_id):
        original_apply(batch, batch_id)
        raise RuntimeError("stopped for the test")

    job.apply = apply_then_fail
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        catch_up(job, *streams)
    job.apply = original_apply
    catch_up(job, *streams)


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "job")


def test_items_are_staged_exactly_once(spark, tmp_path, root, caplog):
    caplog.set_level(logging.INFO, logger="orderloom")
    source = InputFolder(spark, tmp_path, ITEMS)
    job = ItemStager(spark, root)
    source.deliver(item("a"))
    catch_up(job, source.stream)
    source.deliver(item(" a"), item("b"), item("b"), item("c", price=None))
    stop_and_resume(job, source.stream)

    assert_same_rows(ItemStager(spark, root).result().select("order_id"), zip("ab"))
    assert "Batch 1: kept 1 rows, removed 3" in caplog.text
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_file_loader_deduplicates_items_by_first_arrival(spark, tmp_path, root):
    folder = tmp_path / "landing"
    folder.mkdir()
    job = ItemFileLoader(spark, root)
    lines = scan_lines(spark.readStream, str(folder))
    (folder / "z.csv").write_text("order_id,order_item_id,price\no,1,\no,1,5\no,1,7\n")
    catch_up(job, lines)
    (folder / "a.CSV").write_text("price,order_id,order_item_id\n1,o,1\n2,o,2\ncut\n")
    (folder / "keyless.csv").write_text("price\n1\n")
    stop_and_resume(job, lines)

    actual = job.result().select("file_name", "order_item_id", "price")
    assert_same_rows(actual, [("z.csv", 1, Decimal(5)), ("a.CSV", 2, Decimal(2))])
    assert_same_rows(job.quarantine.read(), [("a.CSV", "cut", "wrong field count")])
    assert_same_rows(job.rejected_files.read().select("file_name"), [("keyless.csv",)])


def test_upsert_ignores_stale_messages(spark, tmp_path, root):
    source = InputFolder(spark, tmp_path, ORDER_FEED)
    job = OrderUpserter(spark, root)
    source.deliver(message(5, "a", "2024-02-02"), message(1, "b"), message(2, None))
    catch_up(job, source.stream)
    source.deliver(message(6, "a"), message(3, "b", status=None), message(2, None))
    stop_and_resume(job, source.stream)

    actual = job.result().select("order_id", "message_id", "order_status")
    assert_same_rows(actual, [("a", 5, "delivered"), ("b", 3, None)])
    assert_same_rows(job.quarantine.read().select("message_id"), [(2,)])


def test_sales_cube_retains_state_for_cells_below_threshold(spark, tmp_path, root):
    staged = {table.name: make_table(spark, table) for table in SOURCES}
    staged[ORDERS.name] = make_table(spark, ORDERS, order("o"))
    source = InputFolder(spark, tmp_path, ITEMS)
    job = IncrementalSalesCube(spark, root, staged)
    source.deliver(item("o", price=198), item("lost"))
    catch_up(job, source.stream)
    assert_same_rows(job.result().select("year", "qty_items"), [(2024, 1)])

    source.deliver(
        item("lost"), item(" lost", product_id="also unknown"), item("lost", 2)
    )
    stop_and_resume(job, source.stream)
    assert_same_rows(job.result().select("year", "qty_items"), [(2024, 1), (None, 2)])


def test_reconciler_closes_and_reopens_order_balance(spark, tmp_path, root):
    items = InputFolder(spark, tmp_path, ITEMS)
    payments = InputFolder(spark, tmp_path, PAYMENTS)
    job = PaymentReconciler(spark, root)
    payments.deliver(payment("o"))
    catch_up(job, items.stream, payments.stream)
    assert_same_rows(job.result(), [("o", None, Decimal(12), Decimal(12))])

    items.deliver(item("o"))
    payments.deliver(payment("o"))
    stop_and_resume(job, items.stream, payments.stream)
    assert job.result().collect() == []

    items.deliver(item("o", 2, price=None))
    catch_up(job, items.stream, payments.stream)
    assert_same_rows(job.result(), [("o", Decimal(14), Decimal(12), Decimal(-2))])


def test_order_aggregates_are_correct_after_restart(spark, tmp_path, root):
    source = InputFolder(spark, tmp_path, ORDERS)
    customers = make_table(spark, CUSTOMERS, customer("c"))
    payments = make_table(spark, PAYMENTS, payment("old"), payment("old"))
    late_delivery_job = LateDeliveryCounter(spark, f"{root}/late", customers)
    purchase_job = CustomerPurchaseAggregator(
        spark, f"{root}/people", customers, payments
    )
    source.deliver(order("new"))
    for job in (late_delivery_job, purchase_job):
        catch_up(job, source.stream)
    source.deliver(order("old", purchase="2023-01-01", delivery="2024-01-20"))
    for job in (late_delivery_job, purchase_job):
        stop_and_resume(job, source.stream)

    assert_same_rows(
        late_delivery_job.result().drop("month_start"), [("AA", 2, 1, 0.5)]
    )
    totals = purchase_job.result().selectExpr(
        "frequency", "year(last_purchase)", "monetary"
    )
    assert_same_rows(totals, [(2, 2024, Decimal(24))])


def test_requests_are_scored_exactly_once_or_quarantined(spark, tmp_path, root):
    model = CentreModel.fitted("simple", np.array([[0.0] * 12, [1.0] * 12]))
    job = SegmentRequestScorer(
        spark, root, Scaler(dict.fromkeys(FEATURES, (0.0, 1.0))), [model]
    )
    source = InputFolder(spark, tmp_path, SCORE_REQUESTS)
    first = {"request_id": 1, "requested_at": "2024-01-31", "model_name": "simple"}
    source.deliver(first)
    catch_up(job, source.stream)
    second = {"request_id": 2, "monetary": 99}
    invalid = {"request_id": 3, "model_name": "Simple"}
    source.deliver(first, first | second, first | invalid)
    stop_and_resume(job, source.stream)

    assert_same_rows(
        job.result().drop("month_start", "model_name"), [(0, 1, 0.5), (1, 1, 0.5)]
    )
    assert_same_rows(job.quarantine.read().select("request_id"), [(3,)])


def test_upsert_table_reads_from_latest_full_snapshot(spark, store):
    table = UpsertTable(store, SELLERS, full_every=2)
    for batch_id, row in enumerate(
        [seller("a"), seller("b"), seller("a", None), seller("c")]
    ):
        table.write(make_table(spark, SELLERS, row), batch_id)

    current = table.read().select("seller_id", "seller_city")
    assert_same_rows(current, [("a", None), ("b", "Birch"), ("c", "Birch")])
    assert len({path.rpartition("/")[0] for path in current.inputFiles()}) == 2
    assert table.read(before=2).filter("seller_city = 'Birch'").count() == 2


def test_appended_batches_are_compacted(spark, store):
    table = AppendTable(store, SELLERS, fan_in=2)
    for batch_id in (0, 1, 2, 3, 3, 4):
        table.write(make_table(spark, SELLERS, seller(str(batch_id))), batch_id)

    assert_same_rows(table.read().select("seller_id"), zip("01234"))
    assert_same_rows(table.read(before=3).select("seller_id"), zip("012"))
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2


def test_large_tables_are_filtered_by_batch_keys_before_shuffle(
    spark, store, root, executed_plans
):
    rows = (
        customer("c"),
        seller("s"),
        {"product_id": "p"},
        order("o"),
        item("o"),
        payment("o"),
    )
    tables = {
        t.name: store.write(t.name, make_table(spark, t, row))
        for t, row in zip(SOURCES, rows)
    }
    customers = tables[CUSTOMERS.name]
    orders = tables[ORDERS.name]
    tables[ITEMS.name].write.csv(f"{root}/landing", header=True)
    loader = ItemFileLoader(spark, root)
    loader.items.write(tables[ITEMS.name], 0)
    cases = [
        (LateDeliveryCounter(spark, root, customers), orders, 1),
        (
            CustomerPurchaseAggregator(spark, root, customers, tables[PAYMENTS.name]),
            orders,
            2,
        ),
        (IncrementalSalesCube(spark, root, tables), tables[ITEMS.name], 3),
        (loader, scan_lines(spark.read, f"{root}/landing"), 1),
    ]
    semi_join_pattern = (
        r"BroadcastHashJoin.*LeftSemi.*\n(?:(?!.*Exchange).*\n)*?.*FileScan"
    )
    for job, batch, expected_semi_joins in cases:
        executed_plans.clear()
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            job.apply(job.changes(batch), 1)
        assert (
            len(re.findall(semi_join_pattern, "".join(executed_plans)))
            == expected_semi_joins
        )

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderloom.operators.staging import SchemaError
from orderloom.plans.ingestion import audit_lake_files
from orderloom.sources import folders, landing, verification
from orderloom.sources.csv import read_csv, write_csv
from orderloom.sources.snapshots import MissingSnapshotError
from orderloom.tables import ITEMS, LANDING_LINES, SELLERS
from tests.records import file_lines, item, seller
from tests.support import assert_same_rows, make_table


def test_reads_latest_committed_snapshot(spark, store):
    store.write("numbers", spark.range(2), "2")
    store.write("numbers", spark.range(1), "1")
    store.write("numbers_too", spark.range(4), "4")
    uncommitted_writer = spark.range(3).write
    uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(store.new_path("numbers", "3"))

    latest = store.read_latest("numbers")
    assert latest.count() == 2
    assert all("/2@" in path and "snappy" in path for path in latest.inputFiles())


def test_rewriting_snapshot_version_supersedes_previous_write(spark, store):
    store.write("numbers", spark.range(1), "1")
    store.write("numbers", spark.range(2), "1")
    assert list(store.finished("numbers")) == ["1"]
    assert store.read_latest("numbers").count() == 2


def test_error_lists_all_missing_snapshots(store):
    with pytest.raises(MissingSnapshotError, match="sellers, order_items"):
        store.read_all_latest([SELLERS, ITEMS])


@pytest.mark.parametrize("breaks", [[], ["a\r\nb", "\r", "\n"]])
def test_csv_round_trip_is_lossless(spark, tmp_path, breaks):
    texts = [*breaks, " x ", "", None, '"', '""', "\\", '\\"', "a,b", "#", "NA", "é🎁"]
    rows = [
        item(text, i, text, due="2024-03-10 02:30:00.000001")
        for i, text in enumerate(texts)
    ]
    items = make_table(spark, ITEMS, *rows, {"order_id": "bare"})
    write_csv(items.coalesce(2), str(tmp_path / "items"))
    assert_same_rows(read_csv(spark, str(tmp_path / "items"), ITEMS), items.collect())


def test_csv_files_are_split_unless_multiline(spark, tmp_path):
    (tmp_path / "big 1.csv").write_text(
        "seller_id\n" + ('"a, ' + "b" * 60 + '"\n') * 200_000
    )
    (tmp_path / "broken 100%.csv").write_text('seller_id\n"two\nlines"\n')
    df = read_csv(spark, str(tmp_path), SELLERS).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    stats = df.groupBy("seller_id").agg({"*": "count", "task": "collect_set"})
    task_counts = {
        row["count(1)"]: len(row["collect_set(task)"]) for row in stats.collect()
    }
    assert task_counts.keys() == {1, 200_000} and task_counts[200_000] > 1


def test_csv_columns_are_cast_by_name(spark, tmp_path):
    path = tmp_path / "items.csv"
    path.write_bytes(
        b"price, order_id ,order_item_id,shipping_limit_date,seller_id\r\n1.5,o,2.0,soon,NA\r\n"
    )
    df = read_csv(spark, str(path), ITEMS, null_tokens=["NA"])
    assert_same_rows(df, [(Decimal("1.50"), "o", 2, None, None)])
    with pytest.raises(SchemaError):
        read_csv(spark, str(path), LANDING_LINES)


def test_unpack_lines_preserves_line_order(spark, tmp_path):
    texts = [f"line {i}" for i in range(2000)]
    lines = make_table(
        spark, LANDING_LINES, *file_lines("a.txt", *texts)[::-1]
    ).repartition(5)
    landing.unpack_lines(lines, str(tmp_path / "landing"))
    parts = sorted((tmp_path / "landing" / "file_name=a.txt").glob("part-*"))
    assert "".join(part.read_text() for part in parts) == "\n".join(texts) + "\n"


def test_validation_reports_file_and_record_rejection_reasons(spark, tmp_path):
    # Synthetic exports, intentionally malformed.
    (tmp_path / "a b+c.csv").write_text(
        'order_item_id,order_id,note\n1,o,x\n"1,o,x\n1,o\nx,o,\n'
    )
    (tmp_path / "keyless.csv").write_text("order_id\no\n")
    (tmp_path / "twice.csv").write_text("order_id,order_item_id,order_id\no,1,o\n")
    (tmp_path / "ignored.bak").write_text("order_id,order_item_id\no,1\n")
    lines = landing.scan_lines(spark.read, str(tmp_path))
    result = landing.validate_delimited_files(
        landing.split_headers_and_records(lines), ITEMS
    )

    assert_same_rows(result.accepted, [("a b+c.csv", "o", 1, *[None] * 5)])
    assert_same_rows(
        result.quarantined.drop("file_name"),
        [
            ('"1,o,x', "broken quoting"),
            ("1,o", "wrong field count"),
            ("x,o,", "no valid order_item_id"),
        ],
    )
    assert_same_rows(
        result.rejected_files,
        [
            ("keyless.csv", "missing order_item_id"),
            ("twice.csv", "repeated column name"),
        ],
    )
    assert_same_rows(result.unexpected_columns, [("a b+c.csv", "note")])


def test_same_named_files_in_different_subfolders_use_own_headers(spark, tmp_path):
    for day, amounts in (
        ("day 1", "price,freight_value"),
        ("day 2", "freight_value,price"),
    ):
        (tmp_path / day).mkdir()
        (tmp_path / day / "items.csv").write_text(
            f"order_id,order_item_id,{amounts}\no,1,100,5\n"
        )
    files = landing.split_headers_and_records(
        landing.scan_lines(spark.read, str(tmp_path))
    )
    prices = landing.validate_delimited_files(files, ITEMS).accepted.select(
        "file_name", "price"
    )
    assert_same_rows(
        prices, [("day 1/items.csv", Decimal(100)), ("day 2/items.csv", Decimal(5))]
    )
    report = folders.describe_folder(spark, str(tmp_path), "order_id")
    expected = [("day 1/items.csv", 1), ("day 2/items.csv", 1)]
    assert_same_rows(report.select("file_name", "records"), expected)


def test_file_with_multiple_splits_has_one_header(spark, tmp_path):
    (tmp_path / "big.csv").write_text(
        "order_id,order_item_id\n" + ("o" * 60 + ",1\n") * 200_000
    )
    lines = landing.scan_lines(spark.read, str(tmp_path))
    files = landing.split_headers_and_records(lines)
    assert lines.rdd.getNumPartitions() > 1
    assert files.headers.first().names == list(ITEMS.key)
    assert files.records.count() == 200_000


@pytest.fixture
def mixed_folder(tmp_path) -> Path:
    (tmp_path / "rows[1].csv").write_text("id,n\n" + "a,1\n" * 25)
    (tmp_path / "rows.tsv").write_text("id\tn\na\t1\nb\t2\n")
    (tmp_path / "lines.json").write_text('{"id": "a"}\n{"id": "b"}\n')
    (tmp_path / "document.json").write_text('{\n"id": "a"\n}\n')
    (tmp_path / "note.txt").write_text("hello\n")
    (tmp_path / "blob.bin").write_bytes(b"\x00\xff")
    pq.write_table(pa.table({"id": ["a", "a", "c"]}), tmp_path / "rows.parquet")
    return tmp_path


def test_describe_folder_detects_formats_by_extension(spark, mixed_folder):
    report = folders.describe_folder(spark, str(mixed_folder), "id")
    expected = [
        ("rows[1].csv", "csv", 25, 1),
        ("rows.tsv", "tsv", 2, 2),
        ("lines.json", "json_lines", 2, 2),
        ("document.json", "json", 1, 0),
        ("note.txt", "text", 1, 0),
        ("blob.bin", "bytes", 1, 0),
        ("rows.parquet", "parquet", 3, 2),
    ]
    with_sizes = [
        (n, fmt, (mixed_folder / n).stat().st_size, *rest) for n, fmt, *rest in expected
    ]
    assert_same_rows(report.drop("landed_at"), with_sizes)


@pytest.mark.parametrize(
    ("name", "column", "rows"),
    [
        ("rows[1].csv", "id", 20),
        ("rows.tsv", "n", 2),
        ("lines.json", "id", 2),
        ("document.json", "id", 1),
        ("rows.parquet", "id", 3),
        ("note.txt", "value", 1),
        ("blob.bin", "content", 1),
    ],
)
def test_preview_file_supports_each_format(spark, mixed_folder, name, column, rows):
    preview = folders.preview_file(spark, str(mixed_folder), name)
    assert len(preview.select(column).dropna().collect()) == rows


def write_corrupt_parquet(path: Path) -> None:
    """Write a Parquet file and corrupt its second row group."""
    pq.write_table(
        pa.table({"id": [str(i) for i in range(3000)]}), path, row_group_size=1000
    )
    offset = pq.read_metadata(path).row_group(1).column(0).dictionary_page_offset
    content = path.read_bytes()
    path.write_bytes(content[:offset] + bytes(200) + content[offset + 200 :])


def test_describe_folder_uses_per_file_parquet_schema_and_skips_no_files(
    spark, tmp_path
):
    pq.write_table(pa.table({"id": [1, 1, 2]}), tmp_path / "integers.parquet")
    pq.write_table(pa.table({" id ": ["a", " a", ""]}), tmp_path / "_padded.parquet")
    pq.write_table(
        pa.table({"id": pa.array([], pa.string())}), tmp_path / "rowless.PARQUET"
    )
    (tmp_path / "empty.csv").touch()
    (tmp_path / "_hidden.csv").write_text("id\na\n")
    report = folders.describe_folder(spark, str(tmp_path), "id").drop(
        "size_bytes", "landed_at"
    )
    expected = [
        ("integers.parquet", "parquet", 3, 2),
        ("_padded.parquet", "parquet", 3, 1),
        ("rowless.PARQUET", "parquet", 0, 0),
        ("empty.csv", "csv", 0, 0),
        ("_hidden.csv", "csv", 1, 1),
    ]
    assert_same_rows(report, expected)

    write_corrupt_parquet(tmp_path / "wiped.parquet")
    with pytest.raises(Exception, match="Cannot read wiped.parquet"):
        folders.describe_folder(spark, str(tmp_path), "id").collect()


def test_audit_fully_scans_each_file(lake, monkeypatch):
    # Synthetic files, most of them intentionally malformed.
    cases = {
        "_sound.CSV": (b'a,b\r\n\r\n"x\n\n""y",1\r\nshort\r\n', 2, 2),
        "header.csv": (b"\na,b,c", 0, 3),
        "empty.csv": (b"", None, None),
        "overlong.csv": (b"a\n1,2\n", None, None),
        "unclosed.csv": (b'a\n"1\n2\n', None, None),
        "latin.csv": (b"a\n\xe9\n", None, None),
        "text.parquet": (b"a\n1\n", None, None),
    }
    folder = Path(lake.root, "raw", "a.parquet", "b", "c d")
    folder.mkdir(parents=True)
    for name, (content, _, _) in {**cases, "ignored.bak": (b"", 0, 0)}.items():
        (folder / name).write_bytes(content)
    write_corrupt_parquet(folder / "wiped.parquet")
    pq.write_table(
        pa.table({"n": range(3000)}), folder / ".sound.parquet", row_group_size=1000
    )
    monkeypatch.setattr(verification, "SPLIT_BYTES", 10_000)

    results = {Path(row.file_path).name: row for row in lake.audit().collect()}
    expected = {name: tuple(counts) for name, (_, *counts) in cases.items()}
    expected |= {"wiped.parquet": (None, None), ".sound.parquet": (3000, 1)}
    assert {
        name: (row.row_count, row.column_count) for name, row in results.items()
    } == expected
    assert all(row.readable == (row.reason is None) for row in results.values())


def test_restores_and_audits_archived_lake(spark, sample_tables, lake):
    folder = sample_tables / "sf0.001"
    archive = pq.read_table(folder / "lake_files.parquet").to_pydict()
    content_by_path = dict(zip(archive["file_path"], archive["content"]))
    results = audit_lake_files(spark, str(folder), lake.root).collect()
    assert {row.stage for row in results} == {"raw", "staged", "transformed", "cleaned"}
    assert (
        0
        < lake.results.read_latest("lake_audit").dropna(subset="reason").count()
        < len(results)
    )
    for row in results:
        if row.readable and row.file_format == "parquet":
            assert (
                row[-2:]
                == pq.read_table(pa.BufferReader(content_by_path[row.file_path])).shape
            )


def test_describe_folder_raises_on_missing_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        folders.describe_folder(spark, str(tmp_path / "nowhere"), "id")


def test_inventory_counts_only_data_files(spark, lake):
    sellers = make_table(spark, SELLERS, seller("a")).coalesce(1)
    lake.staged.write("sellers", sellers)
    lake.staged.write("sellers", sellers)
    write_csv(sellers, lake.raw.new_path("sellers"))

    stages = {row.stage: row for row in lake.inventory().collect()}
    bytes_on_disk = sum(
        path.stat().st_size for path in Path(lake.staged.root).rglob("*.parquet")
    )
    assert [stages[name].file_count for name in ("raw", "staged", "cleaned")] == [
        1,
        2,
        0,
    ]
    assert stages["staged"].total_bytes == bytes_on_disk
    assert isinstance(stages["staged"].latest_change, datetime)
    assert stages["transformed"][1:] == (0, 0, None)

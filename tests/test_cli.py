import pandas as pd
import pytest

from orderloom import cli
from orderloom.customers import reports
from orderloom.customers.features import FEATURE_EXPORT, FEATURE_INPUTS, FEATURE_TABLE
from orderloom.plans import customers_sql
from orderloom.plans.catalog import JOBS
from orderloom.segmentation.training import COMPARISON_TABLE, SEGMENT_TABLE
from orderloom.sources.csv import read_csv, write_csv
from orderloom.sources.parquet import read_tables
from orderloom.streaming.items import ItemFileLoader
from orderloom.tables import PROFILES
from orderloom.warehouse.store import Warehouse
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command):
        cli.main(command.split())
        return capsys.readouterr().out

    return run_command


def test_jobs_command_lists_all_jobs_with_descriptions(run):
    lines = run("jobs").splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_job_writes_result_to_output_path(spark, run, data_dir, tmp_path):
    run(f"job dim_seller --data {data_dir} --output {tmp_path}/sellers")
    assert spark.read.parquet(f"{tmp_path}/sellers").count() > 0


def test_job_exports_to_specified_lake(spark, run, data_dir, lake):
    run(f"job export_high_value_segment --data {data_dir} --lake {lake.root}")
    exported_df = read_csv(
        spark, lake.results.latest_path("high_value_segment"), PROFILES
    )
    assert exported_df.columns == PROFILES.columns
    assert exported_df.count() == len(
        run_sql(data_dir, customers_sql.HIGH_VALUE_SEGMENT)[1]
    )
    with pytest.raises(SystemExit, match="stores nothing"):
        run(f"job null_profile --data {data_dir} --lake {lake.root}")


def test_etl_cube_and_inspection_commands(spark, run, data_dir, lake, tmp_path):
    warehouse_arg = f"--warehouse {tmp_path}/warehouse"
    run(f"etl --source {data_dir} --lake {lake.root} {warehouse_arg}")
    run(f"cubes {warehouse_arg} --sales-top 0")
    row_counts = Warehouse(spark, f"{tmp_path}/warehouse").row_counts()
    assert len(row_counts) == 8 and all(row_counts.values())
    assert "logistics_cube" in run(f"tables {warehouse_arg}")
    assert "avg_item_value" in run(f"tables {warehouse_arg} --preview sales_cube")
    assert "transformed" in run(f"inventory --lake {lake.root}")
    assert ".parquet" not in run(f"audit --lake {lake.root}")


def test_segmentation_pipeline_runs_end_to_end_from_csv(
    spark, run, data_dir, lake, tmp_path
):
    for name, df in read_tables(spark, data_dir, FEATURE_INPUTS).items():
        write_csv(df, f"{tmp_path}/exports/{name}.csv")
    run(f"features --source {tmp_path}/exports --format csv --lake {lake.root}")
    _, expected_features = run_sql(data_dir, customers_sql.CUSTOMER_FEATURES)
    assert_same_rows(lake.results.read_latest(FEATURE_TABLE), expected_features)

    run(f"train --lake {lake.root}")
    assert lake.results.read_latest(COMPARISON_TABLE).dropna().count() == 3
    assert "at_risk" in run(f"segment --lake {lake.root} --model birch")
    assert lake.results.read_latest(SEGMENT_TABLE).count() == len(expected_features)

    run(f"score --source {data_dir} --lake {lake.root}")
    requests_pdf = pd.read_parquet(f"{data_dir}/score_requests.parquet")
    assert (
        lake.results.read_latest("request_segments").count()
        == requests_pdf.request_id.nunique()
    )

    filters = "--dominant-payment-type boleto --monetary 50 500"
    features_pdf = lake.results.read_latest(FEATURE_TABLE).toPandas()
    spend = features_pdf[
        features_pdf.dominant_payment_type == "boleto"
    ].monetary.astype(float)
    spend = spend[spend.between(50, 500)]
    run(f"dashboard --lake {lake.root} --medians {filters}")
    kpis = lake.results.read_latest(reports.KPI_TABLE).first()
    spend_stats = (
        lake.results.read_latest(reports.PANEL_TABLE)
        .where("label = 'monetary'")
        .first()
    )
    assert (spend_stats.n, spend_stats.maximum) == (len(spend), spend.max())
    assert kpis.monetary == pytest.approx(spend.median())
    assert lake.results.read_latest(reports.SCATTER_TABLE).count() == len(spend)

    assert "vip" in run(f"personas --source {data_dir} --lake {lake.root} {filters}")
    persona_map_df = lake.results.read_latest("persona_map")
    assert persona_map_df.where("subject = 'customer'").count() == 3 * len(spend)
    assert (
        persona_map_df.where("subject = 'request' AND persona IS NOT NULL").count() > 0
    )

    job_args = f"--data {data_dir} --features {lake.results.latest_path(FEATURE_EXPORT)} {filters}"
    run(f"job sample_profiles {job_args} --output {tmp_path}/sample")
    run(
        f"job dashboard_cluster_map {job_args} --models {lake.models.root} --output {tmp_path}/map"
    )
    sample_pdf, cluster_map_pdf = (
        pd.read_parquet(tmp_path / name) for name in ("sample", "map")
    )
    assert len(sample_pdf.merge(cluster_map_pdf)) == len(spend)


def test_land_command_loads_files_incrementally(spark, run, lake, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for file_no in (1, 2):
        (landing_dir / f"{file_no}.csv").write_text(
            f"order_id,order_item_id\no,1\no,{file_no}\n"
        )
        run(f"land --folder {landing_dir} --lake {lake.root}")
    loaded_df = ItemFileLoader(spark, f"{lake.root}/landed").result()
    assert_same_rows(
        loaded_df.select("file_name", "order_item_id"), [("1.csv", 1), ("2.csv", 2)]
    )

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.operators import ordering
from orderloom.operators.ordering import add_row_numbers, add_running_totals
from orderloom.operators.quantiles import compute_group_quantiles
from orderloom.operators.sampling import sample_rows
from orderloom.plans.customers import sample_profiles
from orderloom.session import session_settings
from orderloom.sources.parquet import read_table
from orderloom.tables import PROFILES
from tests.support import assert_same_rows, make_dataframe


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so small test inputs keep multiple range partitions."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_regardless_of_partitioning(
    spark, many_ranges, partitions
):
    names = [f"name {i * 37 % 500}" for i in range(500)]
    df = make_dataframe(spark, "name string", zip([None, *names])).repartition(
        partitions
    )
    numbered_df = add_row_numbers(df, ["name"], "key", start=10)
    assert_same_rows(numbered_df, enumerate([*sorted(names), None], start=10))


def test_add_row_numbers_handles_empty_input(spark):
    assert (
        add_row_numbers(
            make_dataframe(spark, "name string", []), ["name"], "key"
        ).collect()
        == []
    )


@pytest.mark.parametrize("one_range_bytes", [0, ordering.ONE_RANGE_BYTES])
def test_running_totals_accumulate_across_range_partitions(
    spark, monkeypatch, one_range_bytes
):
    monkeypatch.setattr(ordering, "ONE_RANGE_BYTES", one_range_bytes)
    df = spark.range(100_000).selectExpr("int(id = 7) AS part", "id", "2 AS amount")
    totals_df = add_running_totals(df, ["part"], "id", ["amount"])
    expected_cumsum = "if(part = 1, 2, 2 * (id + int(id < 7)))"
    is_correct = f"amount_so_far = {expected_cumsum} AND amount_overall = if(part = 1, 2, 199998)"
    assert totals_df.where(is_correct).count() == 100_000


@pytest.mark.parametrize("max_rows", [0, 5000, 10**6])
def test_quantiles_are_exact_regardless_of_task_row_limit(spark, many_ranges, max_rows):
    rng = np.random.default_rng(1)
    groups = {
        "long tail": rng.lognormal(0, 3, 3001),
        "mostly one value": np.concatenate(
            [np.full(2000, 5.0), rng.normal(5, 1, 1000)]
        ),
        "packed": 1e9 + rng.normal(0, 1e-3, 2000),
        "around zero": np.concatenate(
            [[-1e300, 0.0, -0.0, 1e300], rng.normal(0, 1e-9, 500)]
        ),
        "pair": np.array([-1.0, 2.0]),
        "single": np.array([4.0]),
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    invalid_rows = [("pair", None), ("pair", np.nan), ("single", np.inf), (None, 1.0)]
    probabilities = [0.0, 0.25, 0.5, 0.99, 1.0]
    df = make_dataframe(spark, "name string, x double", [*rows, *invalid_rows])
    actual = compute_group_quantiles(
        df, ["x"], probabilities, by=["name"], max_rows=max_rows
    ).collect()
    assert dict(actual) == {
        name: pytest.approx(
            np.quantile(values, probabilities).tolist(), rel=1e-14, abs=0
        )
        for name, values in groups.items()
    }


def test_sample_depends_only_on_ids_and_seed(spark):
    df = spark.range(5000)
    shuffled_df = df.repartition(5).sortWithinPartitions(F.desc("id"))
    sample = sample_rows(df, "id", 100).collect()
    assert len(set(sample)) == 100
    assert sample_rows(shuffled_df, "id", 100).collect() == sample
    assert sample_rows(df, "id", 100, seed=1).collect() != sample
    assert sample_rows(df, "id", 6000).count() == 5000


def test_profile_sample_is_uniform(spark, larger_dir):
    population_pdf = read_table(spark, larger_dir, PROFILES).toPandas()
    sample_pdf = sample_profiles(spark, larger_dir).toPandas()
    bin_edges = population_pdf.profile_id.quantile(np.linspace(0, 1, 5))
    quartile_counts = np.histogram(sample_pdf.profile_id, bin_edges)[0]
    state_shares = [
        pdf.customer_state.value_counts(normalize=True)
        for pdf in (sample_pdf, population_pdf)
    ]
    assert len(sample_pdf) == 4000
    assert np.abs(quartile_counts / 4000 - 0.25).max() < 0.04
    assert state_shares[0].sub(state_shares[1], fill_value=0).abs().max() < 0.04

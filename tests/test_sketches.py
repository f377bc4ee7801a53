"""Compare sketch-based estimates with exact results."""

import numpy as np
import pandas as pd
import pytest

from orderloom.operators import sketches
from orderloom.plans import quality, warehouse, warehouse_sql
from orderloom.tables import DELAYS
from tests.support import assert_same_rows, make_dataframe, run_sql


def close_to(expected):
    return pytest.approx(expected, rel=0.05, abs=2)


def test_approx_delay_quantiles_are_within_rank_error_bound(spark, larger_dir):
    orders_pdf = pd.read_parquet(f"{larger_dir}/shop_orders.parquet")
    estimates = quality.approx_delay_quantiles(spark, larger_dir).collect()
    assert None in {row.order_status for row in estimates}
    for status, measure, percentile, n, hours in estimates:
        start_col, end_col = DELAYS[measure]
        status_pdf = orders_pdf[orders_pdf.order_status.isin([status])]
        delays = (
            (status_pdf[end_col] - status_pdf[start_col]) / np.timedelta64(1, "h")
        ).dropna()
        assert n == len(delays)
        assert (delays < hours - 1e-9).sum() <= (percentile / 100 + 0.001) * n + 1
        assert (delays <= hours + 1e-9).sum() >= (percentile / 100 - 0.001) * n - 1


def test_late_route_subtotals_count_distinct_orders(spark, larger_dir):
    expected = {
        row[:3]: row[3:]
        for row in run_sql(larger_dir, warehouse_sql.EXACT_LATE_ROUTES)[1]
    }
    actual = {
        row[:3]: row[3:]
        for row in warehouse.approx_late_routes(spark, larger_dir).collect()
    }
    assert actual == {
        route: (n_items, close_to(n_orders))
        for route, (n_items, n_orders) in expected.items()
    }


def test_approx_distinct_counts_are_within_tolerance(spark, larger_dir):
    estimates = quality.approx_distinct_profile(spark, larger_dir).collect()
    assert len(estimates) == 17
    for table, column, non_null_count, estimate in estimates:
        values = pd.read_parquet(f"{larger_dir}/{table}.parquet", columns=[column])[
            column
        ]
        assert (non_null_count, estimate) == (
            values.count(),
            close_to(values.nunique()),
        )
        assert estimate <= non_null_count


def test_approx_best_sellers_finds_heavy_hitters(spark, larger_dir):
    items_pdf = pd.read_parquet(f"{larger_dir}/order_items.parquet")
    estimates = quality.approx_best_sellers(spark, larger_dir).collect()
    for column in ("seller_id", "product_id"):
        shares = items_pdf[column].value_counts(normalize=True)
        approx_shares = {
            row.label: row.units / row.n
            for row in estimates
            if row.column_name == column
        }
        required, allowed = (
            set(shares.index[shares >= threshold]) for threshold in (0.01, 0.005)
        )
        assert required <= set(approx_shares) <= allowed
        assert approx_shares == pytest.approx(
            shares[list(approx_shares)].to_dict(), abs=0.002
        )


def test_sketches_count_empty_strings_and_ignore_nulls(spark):
    df = make_dataframe(
        spark, "some string, no string", [("", None), ("a", None), *[(None, None)] * 5]
    )
    distinct_counts_df = sketches.estimate_distinct_counts(df, df.columns)
    assert_same_rows(distinct_counts_df, [("some", 2, 2), ("no", 0, 0)])
    frequent_values_df = sketches.estimate_frequent_values(df, df.columns)
    assert_same_rows(frequent_values_df, [("some", "", 2, 1), ("some", "a", 2, 1)])

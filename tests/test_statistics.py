import math
from itertools import combinations

import numpy as np
import pytest

from orderloom.operators import association, densities, ranks, summaries
from orderloom.plans.quality import nullity_clusters
from orderloom.sources.parquet import read_table
from orderloom.tables import PRODUCT_ATTRIBUTES, PRODUCTS
from tests.support import assert_same_rows, make_dataframe

COLUMNS = ["varied", "constant", "absent"]


@pytest.fixture
def degenerate(spark):
    rows = [(value, 0.1, None, None) for value in (1, 2, 3, 10)]
    return make_dataframe(
        spark, "varied double, constant double, absent double, label string", rows
    )


def test_describe_degenerate_columns(degenerate):
    stats = summaries.describe(degenerate, COLUMNS, ["label"]).collect()
    by_name = {row.column_name: row for row in stats}
    assert (by_name["varied"].q3, by_name["varied"].skewness) == pytest.approx(
        (4.75, 1.763633)
    )
    assert by_name["constant"].skewness == 0
    assert by_name["absent"][1:] == by_name["label"][1:] == (0, *[None] * 11)


def test_charts_of_degenerate_columns(degenerate):
    bins = densities.compute_histograms(degenerate, COLUMNS[1:])
    kde_curves = densities.estimate_kernel_densities(degenerate, COLUMNS)
    boxplot_stats = summaries.boxplots(degenerate, ["absent"])
    assert bins.count() == 30
    assert_same_rows(
        bins.where("row_count > 0"), [("constant", 15, 0.1, 1 / 30, 4, 30.0)]
    )
    assert_same_rows(kde_curves.groupBy("column_name").count(), [("varied", 200)])
    assert_same_rows(boxplot_stats, [("absent", 0, *[None] * 9, 0)])
    assert {
        row.bin_y
        for row in densities.compute_2d_histograms(degenerate, COLUMNS).collect()
    } == {0}


def test_correlations_of_degenerate_columns_are_null(degenerate):
    pairs = [
        ("varied", "constant", 4),
        ("varied", "absent", 0),
        ("constant", "absent", 0),
    ]
    assert_same_rows(
        ranks.compute_spearman(degenerate, COLUMNS), [(*p, None) for p in pairs]
    )
    fits = association.fit_pairwise_regressions(degenerate, COLUMNS)
    assert_same_rows(fits, [(*p, *[None] * 5) for p in pairs])


def test_regression_on_perfectly_linear_data(spark):
    df = make_dataframe(
        spark, "x double, y double", [(x, 1 - 0.3 * x) for x in (0.1, 0.7, 2.3)]
    )
    fit = association.fit_pairwise_regressions(df, ["x", "y"])
    assert_same_rows(fit, [("x", "y", 3, -1.0, 0.0, -0.3, 1.0, 0.0)])


def test_correlation_p_value_matches_numerical_integration(spark):
    x, y = np.random.default_rng(3).normal(size=(2, 40))
    fit = association.fit_pairwise_regressions(
        make_dataframe(spark, "x double, y double", zip(x, y)), ["x", "y"]
    ).first()

    def integrate_tail(start):
        r = np.linspace(start, 1, 200_001)
        return np.trapezoid((1 - r * r) ** ((len(x) - 4) / 2), r)

    assert fit.p_value == pytest.approx(
        integrate_tail(abs(np.corrcoef(x, y)[0, 1])) / integrate_tail(0)
    )


@pytest.mark.parametrize(
    ("table", "expected"),
    [
        ([[10, 0], [0, 10]], (20, 1, 16.2, math.erfc(math.sqrt(8.1)), True, 0.9)),
        ([[5, 5], [5, 6]], (21, 1, 0.0, 1.0, False, 0.0)),
        ([[3, 1, 2], [1, 3, 2]], (12, 2, 2.0, math.exp(-1), False, 0.4082)),
        ([[100, 0, 0], [0, 50, 50]], (200, 2, 200.0, 0.0, True, 1.0)),
        ([[3, 4]], (7, 0, 0.0, 1.0, False, None)),
        ([[0]], (0, None, None, None, None, None)),
    ],
)
def test_chi_square_on_known_contingency_tables(spark, table, expected):
    rows = [cell for cell, count in np.ndenumerate(table) for _ in range(count)]
    labels = make_dataframe(spark, "a int, b int", [*rows, (1, None)])
    results = association.chi_square_tests(labels, ["a", "b"])
    assert_same_rows(results, [("a", "b", *expected)])


def test_nullity_clustering_merges_closest_clusters_at_each_step(spark, data_dir):
    null_mask = read_table(spark, data_dir, PRODUCTS).toPandas().isna().astype(int)
    clusters = {name: [name] for name in PRODUCT_ATTRIBUTES}

    def distance(a, b):
        differences = [
            null_mask[x] - null_mask[y] for x in clusters[a] for y in clusters[b]
        ]
        return np.linalg.norm(differences, axis=1).mean()

    for merge in sorted(nullity_clusters(spark, data_dir).collect()):
        closest = min(
            (round(distance(*p), 9), *p) for p in combinations(sorted(clusters), 2)
        )
        assert (round(merge.distance, 9), merge.group_a, merge.group_b) == closest
        clusters[merge.group_a] += clusters.pop(merge.group_b)
        assert merge.column_count == len(clusters[merge.group_a])
    assert len(clusters) == 1

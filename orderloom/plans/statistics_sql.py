"""DuckDB reference queries for the statistics jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from orderloom.plans.common_sql import finite, union_all, override_table
from orderloom.plans.customers_sql import (
    CUSTOMER_FEATURES,
    DASHBOARD_OVERVIEW,
    DEFAULT_SEGMENT,
)
from orderloom.plans.quality_sql import boxplots_sql, densities_sql
from orderloom.tables import (
    CONTINUOUS_FEATURES,
    COUNT_FEATURES,
    FEATURES,
    CATEGORICAL_FEATURES,
)


def _unpivot_sql(
    columns: Sequence[str], value_expr: Callable[[str], str] = finite
) -> str:
    selects = (
        f"""SELECT profile_id, {position} AS position, '{name}' AS feature, {value_expr(name)} AS v
            FROM shopper_profiles"""
        for position, name in enumerate(columns)
    )
    return f"({union_all(selects)})"


def _unpivot_text_sql(columns: Sequence[str]) -> str:
    return _unpivot_sql(columns, "{}::VARCHAR".format)


def _feature_pairs_sql(unpivoted: str) -> str:
    return f"""(
    SELECT l.profile_id, l.feature AS first, r.feature AS second, l.v AS x, r.v AS y
    FROM {unpivoted} l JOIN {unpivoted} r ON l.profile_id = r.profile_id AND l.position < r.position
    WHERE l.v IS NOT NULL AND r.v IS NOT NULL)"""


PROFILE_DESCRIPTION = f"""
SELECT feature AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS minimum, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.75) AS q3, max(v) AS maximum,
       CASE WHEN n < 3 THEN NULL WHEN minimum = maximum THEN 0 ELSE skewness(v) END AS skewness
FROM {_unpivot_sql(FEATURES)} GROUP BY feature
UNION ALL BY NAME
SELECT feature AS column_name, sum(times)::BIGINT AS n, nullif(count(v), 0) AS distinct_values,
       first(v ORDER BY times DESC, v) AS top_value, nullif(max(times), 0) AS top_count
FROM (SELECT feature, v, count(v) AS times FROM {_unpivot_text_sql(CATEGORICAL_FEATURES[2:])} GROUP BY ALL)
GROUP BY feature
"""

TOP_PROFILE_VALUES = f"""
SELECT feature AS column_name, v AS label, count(*) AS customers,
       100 * customers / sum(count(*)) OVER (PARTITION BY feature) AS pct,
       (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, v))::INT AS place
FROM {_unpivot_text_sql((*COUNT_FEATURES, *CATEGORICAL_FEATURES))} WHERE v IS NOT NULL
GROUP BY feature, v QUALIFY place <= 15
"""

FEATURE_HISTOGRAMS = f"""
WITH observed AS (SELECT * FROM {_unpivot_sql(CONTINUOUS_FEATURES)} WHERE v IS NOT NULL),
extents AS (
    SELECT feature, count(*) AS n, if(min(v) = max(v), 0.5, 0) AS pad,
           min(v) - pad AS low, max(v) + pad AS high
    FROM observed GROUP BY feature)
SELECT feature, bin_no::INT AS bin_no, low + bin_no * (high - low) / 30 AS bin_start,
       (high - low) / 30 AS bin_width,
       count(*) FILTER (least(floor(30 * (v - low) / (high - low)), 29) = bin_no) AS customers,
       customers / (n * bin_width) AS density
FROM extents JOIN observed USING (feature), range(30) AS t(bin_no)
GROUP BY feature, bin_no, n, low, high
"""

FEATURE_DENSITIES = densities_sql("shopper_profiles", CONTINUOUS_FEATURES, overhang=0)

FEATURE_BOXPLOTS = boxplots_sql(
    {name: f"{finite(name)} FROM shopper_profiles" for name in CONTINUOUS_FEATURES}
)

FEATURE_OUTLIERS = f"""
WITH quartiles AS (
    SELECT *, quantile_cont(v, 0.25) OVER own AS q1, quantile_cont(v, 0.75) OVER own AS q3
    FROM {_unpivot_sql(CONTINUOUS_FEATURES)} WINDOW own AS (PARTITION BY feature))
SELECT profile_id, feature, v AS observed, if(v < q1, 'low', 'high') AS side,
       if(v < q1, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)) AS fence
FROM quartiles WHERE if(v < q1, fence - v, v - fence) > 1e-9
"""

SPEARMAN_MATRIX = f"""
WITH ranked AS (
    SELECT first, second,
           rank() OVER (PARTITION BY first, second ORDER BY x)
               + (count(*) OVER (PARTITION BY first, second, x) - 1) / 2 AS rank_x,
           rank() OVER (PARTITION BY first, second ORDER BY y)
               + (count(*) OVER (PARTITION BY first, second, y) - 1) / 2 AS rank_y
    FROM {_feature_pairs_sql(_unpivot_sql(FEATURES))})
SELECT first AS feature_a, second AS feature_b, count(*) AS n,
       {finite("corr(rank_x, rank_y)")} AS rho
FROM ranked GROUP BY first, second
"""

# SQL has no tail probability functions, so the regression and chi-square queries omit p-values.
FITTED_LINES = f"""
SELECT first AS feature_x, second AS feature_y, count(*) AS n, corr(x, y) AS r,
       regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       sqrt((regr_syy(y, x) - slope * regr_sxy(y, x)) / (n - 2) / regr_sxx(y, x)) AS slope_error
FROM {_feature_pairs_sql(_unpivot_sql(CONTINUOUS_FEATURES))} GROUP BY first, second
"""

NOMINAL_CROSSTABS = f"""
SELECT first AS column_a, second AS column_b, x AS label_a, y AS label_b, count(*) AS customers
FROM {_feature_pairs_sql(_unpivot_text_sql(CATEGORICAL_FEATURES))} GROUP BY ALL
"""

CHI_SQUARE_STATISTICS = f"""
WITH cells AS ({NOMINAL_CROSSTABS}),
full_tables AS (
    SELECT *, coalesce(customers, 0) AS observed, across * down / n AS expected
    FROM (SELECT column_a, column_b, sum(customers)::BIGINT AS n, count(DISTINCT label_a) AS r,
                 count(DISTINCT label_b) AS c FROM cells GROUP BY ALL)
    NATURAL JOIN (SELECT column_a, column_b, label_a, sum(customers) AS across
                  FROM cells GROUP BY ALL)
    NATURAL JOIN (SELECT column_a, column_b, label_b, sum(customers) AS down
                  FROM cells GROUP BY ALL)
    NATURAL LEFT JOIN cells),
sums AS (
    SELECT column_a, column_b, n, r, c,
           sum(pow(greatest(abs(observed - expected) - if(r = 2 AND c = 2, 0.5, 0), 0), 2)
               / expected) AS exact
    FROM full_tables GROUP BY ALL)
SELECT column_a, column_b, n, (r - 1) * (c - 1) AS dof, round_even(exact, 2) AS chi2,
       round_even(sqrt(exact / nullif(n * (least(r, c) - 1), 0)), 4) AS cramers_v
FROM sums
"""


def _bin_values_sql(unpivoted: str) -> str:
    return f"""(
    SELECT * REPLACE (
        if(min(v) OVER own = max(v) OVER own, 0,
           least(floor(30 * (v - min(v) OVER own) / (max(v) OVER own - min(v) OVER own)), 29)
        )::INT AS v)
    FROM {unpivoted} WHERE v IS NOT NULL WINDOW own AS (PARTITION BY feature))"""


PAIR_DENSITIES = f"""
SELECT first AS feature_x, second AS feature_y, x AS bin_x, y AS bin_y, count(*) AS customers
FROM {_feature_pairs_sql(_bin_values_sql(_unpivot_sql(CONTINUOUS_FEATURES)))} GROUP BY ALL
"""

SEGMENT_SCATTER = f"""
WITH segment AS ({DEFAULT_SEGMENT}),
plotted AS (SELECT * FROM {_unpivot_sql(FEATURES[:3])} SEMI JOIN segment USING (profile_id))
SELECT first AS feature_x, second AS feature_y, dominant_payment_type, x AS bin_x, y AS bin_y,
       count(*) AS customers
FROM {_feature_pairs_sql(_bin_values_sql("plotted"))} JOIN segment USING (profile_id) GROUP BY ALL
"""

_FEATURE_FILE = f"""
SELECT row_number() OVER () AS profile_id, *
FROM (SELECT DISTINCT * EXCLUDE (customer_unique_id) FROM ({CUSTOMER_FEATURES}))
"""

_PANELS = f"""
SELECT 'customers' AS panel, 'file' AS label, count(*) AS n FROM shopper_profiles
UNION ALL SELECT 'customers', 'segment', count(*) FROM ({DEFAULT_SEGMENT})
UNION ALL SELECT axis, label, customers FROM ({DASHBOARD_OVERVIEW}) WHERE axis <> 'all'
UNION ALL BY NAME
SELECT 'column' AS panel, column_name AS label, * EXCLUDE (column_name, skewness)
FROM ({override_table("shopper_profiles", DEFAULT_SEGMENT, PROFILE_DESCRIPTION)})
"""
DASHBOARD_PANELS = override_table("shopper_profiles", _FEATURE_FILE, _PANELS)

# Rounding in the averaged features can break rank ties, so rho is omitted along with the p-values.
_ANALYSIS = f"""
SELECT 'feature' AS analysis, column_name AS column_a, n, mean, std, median, skewness
FROM ({PROFILE_DESCRIPTION}) WHERE column_name IN {FEATURES}
UNION ALL BY NAME
SELECT 'rank' AS analysis, feature_a AS column_a, feature_b AS column_b, n FROM ({SPEARMAN_MATRIX})
UNION ALL BY NAME
SELECT 'linear' AS analysis, feature_x AS column_a, feature_y AS column_b, n, r
FROM ({FITTED_LINES}) WHERE feature_x = 'avg_delivery_days' AND feature_y = 'avg_shipping_delay'
UNION ALL BY NAME
SELECT 'nominal' AS analysis, * EXCLUDE (dof) FROM ({CHI_SQUARE_STATISTICS})
"""
FEATURE_ANALYSIS = override_table("shopper_profiles", _FEATURE_FILE, _ANALYSIS)

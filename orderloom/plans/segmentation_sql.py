"""DuckDB reference queries for the expected output of jobs that score with stored models."""

from __future__ import annotations

from orderloom.plans.common_sql import finite, comma_join, union_all
from orderloom.plans.customers_sql import DEFAULT_SEGMENT
from orderloom.tables import FEATURES, SCALED_FEATURES

_SCALED_VECTOR = f"[{comma_join(SCALED_FEATURES)}]"
_MEAN_SCALED_VECTOR = f"[{comma_join(f'avg({name})' for name in SCALED_FEATURES)}]"


def _zero_fill_sql(feature: str) -> str:
    return f"coalesce({finite(feature)}, 0)"


_MOMENTS = comma_join(
    f"""avg({_zero_fill_sql(name)}) AS mean_{name},
        if(count(DISTINCT {_zero_fill_sql(name)}) > 1, stddev_pop({_zero_fill_sql(name)}), 1) AS std_{name}"""
    for name in FEATURES
)
_SCALED_COLUMNS = comma_join(
    f"({_zero_fill_sql(name)} - mean_{name}) / std_{name} AS z_{name}"
    for name in FEATURES
)


def _scoring_sql(table: str, key: str, join_type: str, join_condition: str) -> str:
    return f"""
    SELECT p.*, c.model_name AS model, centre_id, cluster_no,
           list_distance({_SCALED_VECTOR}, centre) AS distance
    FROM (SELECT t.*, {_SCALED_COLUMNS} FROM {table} t, scaler) p {join_type} centres c ON {join_condition}
    QUALIFY row_number() OVER (PARTITION BY {key}, c.model_name ORDER BY distance, centre_id) = 1"""


SCORING_CTES = f"""
WITH scaler AS (SELECT {_MOMENTS} FROM shopper_profiles),
centres AS (SELECT model_name, centre_id, cluster_no, {_SCALED_VECTOR} AS centre FROM segment_centres),
members AS ({_scoring_sql("shopper_profiles", "profile_id", "JOIN", "true")}),
requests AS ({_scoring_sql("score_requests", "request_id", "LEFT JOIN", "p.model_name = c.model_name")})
"""

STANDARDIZED_FEATURES = f"""{SCORING_CTES}
SELECT profile_id, {_SCALED_COLUMNS} FROM shopper_profiles, scaler
"""

REQUEST_SEGMENTS = f"""{SCORING_CTES}
SELECT request_id, model_name, centre_id, cluster_no, distance FROM requests
"""


def _cluster_zscore_sql(feature: str) -> str:
    mean = f"round_even(avg({feature}) * 100, 0)"
    return f"coalesce(({mean} - avg({mean}) OVER ()) / nullif(stddev_pop({mean}) OVER (), 0), 0)"


_PERSONA_CTES = f"""{SCORING_CTES},
shown AS (
    SELECT * FROM members SEMI JOIN ({DEFAULT_SEGMENT}) USING (profile_id) WHERE model = 'kmeans'),
standings AS (
    SELECT cluster_no,
           round({_cluster_zscore_sql("monetary")} + {_cluster_zscore_sql("frequency")} - {_cluster_zscore_sql("recency")}, 9)
               AS worth
    FROM shown GROUP BY cluster_no),
best AS (SELECT cluster_no FROM standings ORDER BY worth DESC, cluster_no LIMIT 1),
worst AS (
    SELECT cluster_no FROM standings ANTI JOIN best USING (cluster_no)
    ORDER BY worth, cluster_no LIMIT 1),
named AS (
    SELECT *, CASE WHEN cluster_no IN (FROM best) THEN 'vip'
                   WHEN cluster_no IN (FROM worst) THEN 'at_risk' ELSE 'core' END AS persona
    FROM shown)
"""

SEGMENT_PERSONAS = f"{_PERSONA_CTES} SELECT profile_id, cluster_no, persona FROM named"

PERSONA_PROFILES = f"""{_PERSONA_CTES}
SELECT cluster_no, count(*) AS customers,
       {comma_join(f"avg({finite(name)}) AS {name}" for name in FEATURES)}, persona
FROM named GROUP BY cluster_no, persona
"""

CLUSTER_QUALITY = f"""{SCORING_CTES},
means AS (SELECT model, cluster_no, {_MEAN_SCALED_VECTOR} AS mean FROM members GROUP BY model, cluster_no),
clusters AS (
    SELECT model, cluster_no, mean, count(*) AS size, avg(list_distance({_SCALED_VECTOR}, mean)) AS spread,
           sum(pow(list_distance({_SCALED_VECTOR}, mean), 2)) AS squares
    FROM members JOIN means USING (model, cluster_no) GROUP BY ALL),
rivals AS (
    SELECT a.model, a.cluster_no,
           max((a.spread + b.spread) / list_distance(a.mean, b.mean)) AS overlap
    FROM clusters a JOIN clusters b ON a.model = b.model AND a.cluster_no <> b.cluster_no
    GROUP BY ALL)
SELECT model AS model_name, count(*)::INT AS clusters, sum(squares) AS within_ss,
       sum(size * pow(list_distance(mean, overall), 2)) AS between_ss,
       between_ss / nullif(count(*) - 1, 0) / nullif(within_ss / nullif(sum(size) - count(*), 0), 0)
           AS calinski_harabasz,
       avg(overlap) AS davies_bouldin
FROM clusters LEFT JOIN rivals USING (model, cluster_no), (SELECT {_MEAN_SCALED_VECTOR} AS overall FROM members)
GROUP BY model
"""

_FEATURE_MEANS = union_all(
    f"""SELECT model AS model_name, cluster_no, '{name}' AS feature, count(*) AS customers,
               count(*) / (SELECT count(*) FROM shopper_profiles) AS share,
               avg({finite(name)}) AS mean_value
        FROM members GROUP BY model, cluster_no"""
    for name in FEATURES
)

CLUSTER_PROFILES = f"""{SCORING_CTES}
SELECT *, (mean_value - avg(mean_value) OVER peers) / nullif(stddev_samp(mean_value) OVER peers, 0)
              AS zscore
FROM ({_FEATURE_MEANS}) WINDOW peers AS (PARTITION BY model_name, feature)
"""

CLUSTER_COMPOSITION = f"""{SCORING_CTES},
held AS (
    UNPIVOT (SELECT cluster_no, customer_state, dominant_payment_type FROM members
             WHERE model = 'kmeans')
    ON customer_state, dominant_payment_type INTO NAME axis VALUE own),
labels AS (
    SELECT axis, own AS label FROM held GROUP BY axis, own
    QUALIFY axis = 'dominant_payment_type'
         OR row_number() OVER (PARTITION BY axis ORDER BY count(*) DESC, own) <= 5)
SELECT cluster_no, axis, label, count(*) FILTER (own = label) AS customers,
       customers / count(*) AS share
FROM held JOIN labels USING (axis) GROUP BY cluster_no, axis, label
"""

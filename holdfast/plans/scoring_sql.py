"""The scoring jobs restated in DuckDB SQL, with their default settings."""

from holdfast.plans.features_sql import FEATURE_TABLE

PRODUCTION_MODEL = """
(SELECT * FROM model_versions WHERE model_alias = 'Production' ORDER BY model_version DESC LIMIT 1)
"""

RISK_TIER = """
CASE WHEN isnan(probability) THEN NULL WHEN probability < 0.4 THEN 'low'
     WHEN probability <= 0.7 THEN 'medium' WHEN probability > 0.7 THEN 'high' END
"""


def model_scores_sql(rows: str, key: str, models: str) -> str:
    """SQL for the class and probability that each of ``models`` gives each of ``rows``."""
    return f"""
    WITH RECURSIVE
    terms AS (
        SELECT {key} AS row_key, model_version, model_kind, intercept, i.feature, i.weight,
               (coalesce(CASE i.feature
                    WHEN 'total_orders' THEN if(isnan(total_orders), 0, total_orders)
                    WHEN 'country_encoded' THEN country_encoded
                    WHEN 'signup_year' THEN signup_year
                    WHEN 'signup_month' THEN signup_month
                    ELSE marketing_opt_in::INT END, 0) - i.center) / i.spread AS x
        FROM {rows}, (SELECT * EXCLUDE (inputs, nodes), unnest(inputs) AS i FROM {models})),
    scaled AS (
        SELECT row_key, model_version, model_kind, any_value(intercept) + sum(weight * x) AS z,
               map(list(feature), list(x)) AS xs
        FROM terms GROUP BY row_key, model_version, model_kind),
    tree_nodes AS (SELECT model_version, unnest(nodes, recursive := true) FROM {models}),
    walk AS (
        SELECT row_key, xs, n.* FROM scaled JOIN tree_nodes n USING (model_version)
        WHERE node_no = 0
        UNION ALL
        SELECT row_key, xs, n.* FROM walk w JOIN tree_nodes n
          ON n.model_version = w.model_version AND n.tree_no = w.tree_no
         AND n.node_no = if(xs[w.feature] <= w.threshold, w.left_node, w.right_node)
        WHERE w.feature IS NOT NULL),
    leaves AS (
        SELECT row_key, model_version, avg(churn_share) AS leaf_share
        FROM walk WHERE feature IS NULL GROUP BY ALL)
    SELECT row_key AS {key}, model_version,
           CASE WHEN model_kind IN ('tree', 'forest') THEN leaf_share > 0.5
                WHEN model_kind IN ('logistic', 'margin', 'class_only') THEN z > 0
           END::INT AS churn_risk,
           CASE WHEN model_kind IN ('tree', 'forest') THEN least(greatest(leaf_share, 0), 1)
                WHEN model_kind IN ('logistic', 'margin') THEN 1 / (1 + exp(-z))
                WHEN model_kind = 'class_only' THEN (z > 0)::INT
           END AS probability
    FROM scaled LEFT JOIN leaves USING (row_key, model_version)
    """


# DuckDB reads JSON a little more leniently than the job: it lets trailing commas and NaN pass.
VALIDATED_REQUESTS = r"""
WITH bodies AS (
    SELECT DISTINCT request_id,
           CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END
               AS body
    FROM prediction_requests),
members AS (
    SELECT request_id, m.key AS field, arg_max(coalesce(m.value ->> '$', 'null'), m.id) AS written
    FROM bodies, json_each(body) m GROUP BY ALL),
rules(place, field, lowest, highest, fallback) AS (VALUES
    (1, 'total_orders', 0, 1.7976931348623157e308, NULL),
    (2, 'country_encoded', 0, 2147483647, NULL),
    (3, 'signup_year', 1900, 2100, 2020),
    (4, 'signup_month', 1, 12, 1),
    (5, 'marketing_opt_in', 0, 1, 0)),
numbers AS (
    SELECT *, CASE WHEN written IS NULL THEN fallback
                   WHEN place = 5 AND written IN ('true', 'false') THEN (written = 'true')::INT
                   WHEN regexp_full_match(written, '-?\d+(\.\d+)?([eE][-+]?\d+)?')
                       THEN try_cast(written AS DOUBLE) END AS x
    FROM (FROM bodies, rules) LEFT JOIN members USING (request_id, field)),
judged AS (
    SELECT request_id, list(x ORDER BY place) AS xs,
           if(body IS NULL, 'payload', coalesce(string_agg(field, ',' ORDER BY place) FILTER (
               x IS NULL OR x NOT BETWEEN lowest AND highest OR (place > 1 AND x <> floor(x))
           ), '')) AS errors
    FROM numbers GROUP BY request_id, body)
SELECT request_id, errors = '' AS is_valid, errors, v[1] AS total_orders,
       v[2]::INT AS country_encoded, v[3]::INT AS signup_year, v[4]::INT AS signup_month,
       v[5] = 1 AS marketing_opt_in
FROM (SELECT *, CASE WHEN errors = '' THEN xs END AS v FROM judged)
"""

ALIGNED_REQUESTS = f"""
(SELECT * REPLACE (ln(1 + total_orders) AS total_orders)
 FROM ({VALIDATED_REQUESTS})
 JOIN (SELECT DISTINCT request_id, requested_at FROM prediction_requests) USING (request_id)
 WHERE is_valid)
"""

SCORED_REQUESTS = f"""
SELECT request_id, is_valid AS accepted, model_version, churn_risk, probability
FROM ({VALIDATED_REQUESTS})
LEFT JOIN ({model_scores_sql(ALIGNED_REQUESTS, "request_id", PRODUCTION_MODEL)}) USING (request_id)
"""

SCORES_OF_ALL_VERSIONS = model_scores_sql(
    "feature_store", "customer_id", "model_versions"
)

_SCORABLE_CUSTOMERS = f"""
(SELECT * REPLACE (ln(1 + total_orders) AS total_orders) FROM ({FEATURE_TABLE})
 WHERE country_encoded >= 0)
"""
CAMPAIGN_LISTS = f"""
SELECT customer_id, total_orders, probability, {RISK_TIER} AS tier
FROM ({FEATURE_TABLE})
LEFT JOIN ({model_scores_sql(_SCORABLE_CUSTOMERS, "customer_id", PRODUCTION_MODEL)}) USING (customer_id)
"""

RISK_TIERS = f"""
SELECT DISTINCT log_id, customer_id, probability, {RISK_TIER} AS tier,
       CASE tier WHEN 'high' THEN 'retention_offer' WHEN 'medium' THEN 'outreach'
                 WHEN 'low' THEN 'upsell' END AS next_action
FROM prediction_log
"""

TOP_RISK_CUSTOMERS = """
SELECT customer_id, (row_number() OVER (ORDER BY probability DESC, customer_id))::INT AS risk_rank,
       probability, logged_at
FROM (SELECT * FROM prediction_log WHERE customer_id IS NOT NULL AND NOT isnan(probability)
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY logged_at DESC, log_id DESC) = 1)
QUALIFY risk_rank <= 1000
"""

"""DuckDB reference queries for the evaluation jobs, using their default settings."""

from holdfast.plans.labels_sql import LABELLED_CUSTOMERS
from holdfast.plans.scoring_sql import (
    PRODUCTION_MODEL,
    RISK_TIER,
    SCORES_OF_ALL_VERSIONS,
    model_scores_sql,
)

_CONFUSION_METRICS = """
count(*) FILTER (churn_risk = 1 AND churned = 1) AS true_positives,
count(*) FILTER (churn_risk = 1 AND churned = 0) AS false_positives,
count(*) FILTER (churn_risk = 0 AND churned = 1) AS false_negatives,
count(*) FILTER (churn_risk = 0 AND churned = 0) AS true_negatives,
avg((churn_risk = churned)::INT) AS accuracy, avg(churn_risk) FILTER (churned = 1) AS recall
"""

MODEL_COMPARISON = f"""
WITH scores AS ({SCORES_OF_ALL_VERSIONS}),
serving AS (
    SELECT customer_id, churn_risk AS served
    FROM scores JOIN {PRODUCTION_MODEL} USING (model_version))
SELECT model_version, {_CONFUSION_METRICS}, sum((churn_risk <> served)::INT)::BIGINT AS disagreements
FROM scores JOIN feature_store USING (customer_id) LEFT JOIN serving USING (customer_id)
WHERE churn_risk IS NOT NULL
GROUP BY model_version
"""

RECALL_BY_THRESHOLD = f"""
WITH scores AS (
    SELECT probability, churned
    FROM ({model_scores_sql("feature_store", "customer_id", PRODUCTION_MODEL)})
    JOIN feature_store USING (customer_id)),
flags AS (
    SELECT threshold_percent::INT AS threshold_percent, churned,
           (probability > threshold_percent / 100)::INT AS flag
    FROM range(5, 100, 5) thresholds(threshold_percent) LEFT JOIN scores ON true)
SELECT threshold_percent, count(*) FILTER (flag = 1) AS flagged,
       count(*) FILTER (flag = 1 AND churned = 1) AS true_positives,
       avg(flag) FILTER (churned = 1) AS recall, avg(churned) FILTER (flag = 1) AS flag_precision,
       avg((flag = churned)::INT) AS accuracy
FROM flags
GROUP BY threshold_percent
"""

LOGGED_PREDICTION_QUALITY = f"""
WITH judged AS (
    SELECT model_version, churn_risk, (NOT EXISTS (
        SELECT 1 FROM shop_orders o
        WHERE o.customer_id = p.customer_id AND o.status = 'completed'
          AND o.order_date > p.logged_at
          AND o.order_date <= p.logged_at + INTERVAL 2160 HOUR))::INT AS churned
    FROM (SELECT DISTINCT * FROM prediction_log) p
    WHERE logged_at < TIMESTAMP '2024-05-24' AND churn_risk IN (0, 1)
      AND customer_id IN (SELECT customer_id FROM shop_customers))
SELECT model_version, {_CONFUSION_METRICS} FROM judged GROUP BY model_version
"""

CHURN_RATE_BY_TIER = f"""
WITH latest AS (
    SELECT customer_id, probability FROM prediction_log
    WHERE logged_at < TIMESTAMP '2024-05-24' AND NOT isnan(probability)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY logged_at DESC, log_id DESC) = 1)
SELECT {RISK_TIER} AS tier, count(*) AS customers, avg(probability) AS mean_probability,
       sum(churned)::BIGINT AS churned_customers, avg(churned) AS churn_rate
FROM latest JOIN ({LABELLED_CUSTOMERS}) USING (customer_id)
GROUP BY tier
"""

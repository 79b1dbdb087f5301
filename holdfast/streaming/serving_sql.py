"""DuckDB SQL reference queries for the final output of the request streams."""

from holdfast.plans.scoring_sql import (
    ALIGNED_REQUESTS,
    SCORED_REQUESTS,
    VALIDATED_REQUESTS,
)

SCORED_REQUEST_LOG = f"""
SELECT request_id, requested_at, model_version, total_orders, country_encoded, signup_year,
       signup_month, marketing_opt_in, churn_risk, probability
FROM {ALIGNED_REQUESTS} JOIN ({SCORED_REQUESTS}) USING (request_id)
"""

HOURLY_REJECTIONS = f"""
SELECT date_trunc('hour', requested_at) AS hour_start, count(*) AS requests,
       count(*) FILTER (NOT is_valid) AS rejected,
       count(*) FILTER (errors = 'payload') AS unreadable, rejected / requests AS rejected_share
FROM ({VALIDATED_REQUESTS})
JOIN (SELECT DISTINCT request_id, requested_at FROM prediction_requests) USING (request_id)
GROUP BY hour_start
"""

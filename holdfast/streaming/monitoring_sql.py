"""DuckDB reference queries for the final results of the prediction monitoring streams."""

from holdfast.plans.drift_sql import BASELINE_ORDER_COUNTS, psi_ctes

_PSI_BY_LOG_DAY = psi_ctes(
    BASELINE_ORDER_COUNTS, "SELECT 0, logged_at::DATE, total_orders FROM prediction_log"
)
DAILY_DRIFT = f"WITH {_PSI_BY_LOG_DAY} SELECT period AS log_day, live_rows, psi, drifted FROM drift"

RETENTION_CASES = """
SELECT customer_id, log_id, logged_at AS triggered_at, probability,
       count(*) OVER (PARTITION BY customer_id) AS high_risk_predictions
FROM (SELECT DISTINCT * FROM prediction_log)
WHERE customer_id IS NOT NULL AND probability > 0.7 AND NOT isnan(probability)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY logged_at, log_id) = 1
"""

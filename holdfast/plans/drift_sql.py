"""DuckDB reference queries for the exact drift jobs, using their default settings."""

from holdfast.plans.scoring_sql import ALIGNED_REQUESTS


def _baseline_bins_ctes(baseline_sql: str) -> str:
    """Build CTEs ending in per-group ``bins`` from a query that returns ``(grp, x)`` rows."""
    return f"""
    baseline AS (SELECT grp, x::DOUBLE AS x FROM ({baseline_sql}) b(grp, x) WHERE NOT isnan(x::DOUBLE)),
    cuts AS (
        SELECT grp, list_sort(list_distinct(
                   [round(q, 9) FOR q IN quantile_cont(x, [k / 10 FOR k IN range(11)])]))[2:-2] AS e
        FROM baseline GROUP BY grp),
    bounds AS (
        SELECT grp, unnest(range(len(e) + 1))::INT AS bin, unnest([NULL] || e) AS lower_edge,
               unnest(e || [NULL]) AS upper_edge
        FROM cuts),
    bins AS (
        SELECT *, (SELECT count(*) FROM baseline v WHERE v.grp = bounds.grp AND {_IN_BIN})
                  AS baseline_rows
        FROM bounds)
    """


def psi_ctes(baseline_sql: str, live_sql: str) -> str:
    """Build CTEs ending in ``drift``, the PSI per group and period.

    ``live_sql`` must return ``(grp, period, x)`` rows.
    """
    return f"""
    {_baseline_bins_ctes(baseline_sql)},
    live AS (
        SELECT grp, period, x::DOUBLE AS x FROM ({live_sql}) l(grp, period, x)
        WHERE NOT isnan(x::DOUBLE)),
    counted AS (
        SELECT *, (SELECT count(*) FROM live v
                   WHERE v.grp = bins.grp AND v.period = p.period AND {_IN_BIN}) AS live_rows
        FROM bins JOIN (SELECT DISTINCT grp, period FROM live) p USING (grp)),
    shares AS (
        SELECT *, greatest(baseline_rows / sum(baseline_rows) OVER one, 0.0001) AS baseline_share,
               greatest(live_rows / sum(live_rows) OVER one, 0.0001) AS live_share,
               (live_share - baseline_share) * ln(live_share / baseline_share) AS contribution
        FROM counted WINDOW one AS (PARTITION BY grp, period)),
    drift AS (
        SELECT grp, period, sum(baseline_rows)::BIGINT AS baseline_rows,
               sum(live_rows)::BIGINT AS live_rows, count(*)::INT AS bins, sum(contribution) AS psi,
               psi > 0.2 AS drifted
        FROM shares GROUP BY grp, period)
    """


_IN_BIN = """
coalesce(round(v.x, 9) >= lower_edge, true) AND coalesce(round(v.x, 9) < upper_edge, true)
"""
_GROUP_ROW_COUNTS = """
(SELECT count(*) FROM baseline v WHERE v.grp = g.grp) AS baseline_rows,
(SELECT count(*) FROM live v WHERE v.grp = g.grp) AS live_rows
"""
_FEATURE = """
unnest(['total_orders', 'country_encoded', 'signup_year', 'signup_month', 'marketing_opt_in'])
"""
_VALUE = "unnest([total_orders, country_encoded, signup_year, signup_month, marketing_opt_in::INT])"
_BASELINE_FEATURES = f"SELECT {_FEATURE}, {_VALUE} FROM feature_store"
_PSI_BY_FEATURE = psi_ctes(
    _BASELINE_FEATURES, f"SELECT {_FEATURE}, 0, {_VALUE} FROM prediction_log"
)

BASELINE_ORDER_COUNTS = "SELECT 0, total_orders FROM feature_store"

BASELINE_BINS = f"""
WITH {_baseline_bins_ctes(_BASELINE_FEATURES)}
SELECT grp AS feature, bin, lower_edge, upper_edge, baseline_rows FROM bins
"""

FEATURE_DRIFT = f"""
WITH {_PSI_BY_FEATURE}
SELECT g.grp AS feature, {_GROUP_ROW_COUNTS}, bins, psi, drifted
FROM (SELECT {_FEATURE} AS grp) g LEFT JOIN drift USING (grp)
"""

ORDER_COUNT_DRIFT = f"SELECT * FROM ({FEATURE_DRIFT}) WHERE feature = 'total_orders'"

BIN_SHARES = f"""
WITH {_PSI_BY_FEATURE}
SELECT grp AS feature, bin, live_rows, baseline_share, live_share, contribution FROM shares
"""

_PSI_BY_COUNTRY = psi_ctes(
    "SELECT country_encoded, total_orders FROM feature_store",
    "SELECT country_encoded, 0, total_orders FROM prediction_log",
)
COUNTRY_DRIFT = f"""
WITH {_PSI_BY_COUNTRY}
SELECT g.grp AS country_encoded, {_GROUP_ROW_COUNTS}, psi, drifted
FROM (SELECT grp FROM baseline UNION SELECT grp FROM live) g LEFT JOIN drift USING (grp)
WHERE g.grp IS NOT NULL
"""

_PSI_BY_VERSION = psi_ctes(
    """SELECT s.model_version, probability
       FROM prediction_log p JOIN succession s ON p.model_version = s.previous_version""",
    "SELECT model_version, 0, probability FROM prediction_log",
)
SCORE_DRIFT = f"""
WITH succession AS (
    SELECT model_version, lag(model_version) OVER (ORDER BY model_version) AS previous_version
    FROM prediction_log WHERE NOT isnan(probability) GROUP BY model_version),
{_PSI_BY_VERSION}
SELECT model_version, previous_version, baseline_rows, live_rows, psi, drifted
FROM drift JOIN succession ON grp = model_version
"""

_PSI_BY_REQUEST_DAY = psi_ctes(
    BASELINE_ORDER_COUNTS,
    f"SELECT 0, requested_at::DATE, total_orders FROM {ALIGNED_REQUESTS}",
)
REQUEST_DRIFT = f"""
WITH {_PSI_BY_REQUEST_DAY}
SELECT period AS request_day, live_rows, psi, drifted FROM drift
"""

_PSI_BY_ORDER_MONTH = psi_ctes(
    "SELECT 0, order_total FROM shop_orders WHERE status = 'completed' AND year(order_date) = 2023",
    """SELECT 0, date_trunc('month', order_date)::DATE, order_total
       FROM shop_orders WHERE status = 'completed' AND year(order_date) > 2023""",
)
ORDER_VALUE_DRIFT = f"""
WITH {_PSI_BY_ORDER_MONTH}
SELECT period AS order_month, live_rows, psi, drifted FROM drift
"""

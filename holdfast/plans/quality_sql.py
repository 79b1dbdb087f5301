"""DuckDB SQL equivalents of the data quality checks."""

from holdfast.plans.features_sql import FEATURE_TABLE

_FEATURE_VIOLATIONS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, unnest([1, 2, 3]) AS check_no, unnest(found) AS violations,
           unnest(['non_empty', 'binary_label', 'unique_customer']) AS check_name
    FROM (SELECT [(count(*) = 0)::BIGINT, count(*) - count(*) FILTER (churned IN (0, 1)),
                  count(*) - count(DISTINCT [customer_id])] AS found FROM {table})
    """ for table in ("customer_history", "feature_store"))
FEATURE_CHECKS = f"""
SELECT table_name, check_name, check_no, violations, violations = 0 AS passed,
       coalesce(check_no = min(check_no) FILTER (violations > 0) OVER (PARTITION BY table_name),
                false) AS first_failure
FROM ({_FEATURE_VIOLATIONS})
"""

PRIMARY_KEY_CHECKS = " UNION ALL ".join(
    f"""
    SELECT '{table}.{key}' AS primary_key, count(*) AS row_count,
           count(*) - count({key}) AS null_keys,
           count(DISTINCT {key}) FILTER (uses > 1) AS repeated_keys,
           count({key}) - count(DISTINCT {key}) AS surplus_rows
    FROM (SELECT {key}, count(*) OVER (PARTITION BY {key}) AS uses FROM {table})
    """
    for table, key in (
        ("shop_customers", "customer_id"),
        ("shop_products", "product_id"),
        ("shop_orders", "order_id"),
        ("shop_order_items", "order_item_id"),
        ("customer_history", "customer_id"),
        ("prediction_requests", "request_id"),
        ("prediction_log", "log_id"),
    )
)

FOREIGN_KEY_CHECKS = " UNION ALL ".join(
    f"""
    SELECT '{child}.{key}' AS foreign_key, count(*) AS child_rows,
           count(*) - count(c.{key}) AS null_references,
           count(c.{key}) FILTER (p.{key} IS NULL) AS orphan_rows,
           count(DISTINCT c.{key}) FILTER (p.{key} IS NULL) AS orphan_keys
    FROM {child} c LEFT JOIN {parent} p ON c.{key} = p.{key}
    """
    for child, key, parent in (
        ("shop_orders", "customer_id", "shop_customers"),
        ("prediction_log", "customer_id", "shop_customers"),
        ("shop_order_items", "order_id", "shop_orders"),
        ("shop_order_items", "product_id", "shop_products"),
    )
)

REPEATED_CUSTOMER_IDS = """
SELECT customer_id, count(*) AS row_count,
       count(DISTINCT (first_name, last_name, email, signup_date, country, marketing_opt_in,
                       total_orders, avg_order_value, days_since_last_order, churned))
           AS distinct_rows,
       min(row_id) AS first_row_id
FROM customer_history
GROUP BY customer_id
HAVING count(*) > 1
"""

SHARED_EMAILS = """
SELECT lower(trim(email, ' ')) AS email, count(*) AS customers,
       min(customer_id) AS first_customer_id
FROM shop_customers
WHERE trim(email, ' ') <> ''
GROUP BY 1
HAVING count(*) > 1
"""

ORDER_STATUS_COUNTS = """
SELECT status,
       coalesce(status IN ('completed', 'cancelled', 'returned', 'pending'), false) AS is_allowed,
       count(*) AS order_count, count(*) - count(order_date) AS undated_orders
FROM shop_orders
GROUP BY status
"""

LOGGED_FEATURE_AUDIT = f"""
WITH calls AS (
    SELECT *, (
        SELECT count(*) FROM shop_orders o
        WHERE o.customer_id = l.customer_id AND status = 'completed' AND order_date < logged_at
    ) AS known_orders
    FROM (SELECT DISTINCT * FROM prediction_log) l
)
SELECT log_id, customer_id, known_orders,
       concat_ws(',',
           IF(abs(c.total_orders - ln(1 + known_orders)) <= 1e-9, NULL, 'total_orders'),
           IF(c.country_encoded = f.country_encoded, NULL, 'country_encoded'),
           IF(c.signup_year = f.signup_year, NULL, 'signup_year'),
           IF(c.signup_month = f.signup_month, NULL, 'signup_month'),
           IF(c.marketing_opt_in = coalesce(f.marketing_opt_in, false), NULL, 'marketing_opt_in')
       ) AS mismatches
FROM calls c JOIN ({FEATURE_TABLE}) f USING (customer_id)
"""

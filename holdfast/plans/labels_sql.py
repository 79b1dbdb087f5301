"""DuckDB SQL equivalents of the label jobs, using their default settings."""

_ALL_ORDER_LABELS = """
SELECT c.customer_id, c.country, count(o.order_id) AS total_orders,
       max(o.order_date) AS last_order_date,
       coalesce(max(o.order_date) < TIMESTAMP '2024-05-24', {without_order})::INT AS churned
FROM shop_customers c LEFT JOIN shop_orders o USING (customer_id)
GROUP BY ALL
"""
CHURN_LABELS = _ALL_ORDER_LABELS.format(without_order="true")
LAPSED_LABELS = _ALL_ORDER_LABELS.format(without_order="false")

LABELLED_CUSTOMERS = """
SELECT c.*, (NOT EXISTS (
    SELECT 1 FROM shop_orders o
    WHERE o.customer_id = c.customer_id AND o.status = 'completed'
      AND o.order_date >= TIMESTAMP '2024-05-24'))::INT AS churned
FROM shop_customers c
"""

LABEL_RULE_COMPARISON = f"""
SELECT l.country, count(*) AS customers, sum(l.churned)::BIGINT AS lapsed,
       sum(a.churned)::BIGINT AS no_recent_order, sum(c.churned)::BIGINT AS no_recent_completed
FROM ({LAPSED_LABELS}) l
JOIN ({CHURN_LABELS}) a USING (customer_id)
JOIN ({LABELLED_CUSTOMERS}) c USING (customer_id)
GROUP BY l.country
"""

CHURN_BY_SIGNUP_COHORT = f"""
SELECT coalesce(year(signup_date), 2020)::INT AS signup_year,
       coalesce(month(signup_date), 1)::INT AS signup_month, marketing_opt_in,
       count(*) AS customers, sum(churned)::BIGINT AS churned_customers, avg(churned) AS churn_rate
FROM ({LABELLED_CUSTOMERS})
GROUP BY ALL
"""

CHURN_BY_CATEGORY = f"""
SELECT category, count(*) AS buyers, sum(churned)::BIGINT AS churned_buyers,
       avg(churned) AS churn_rate
FROM (
    SELECT DISTINCT c.customer_id, c.churned, p.category
    FROM ({LABELLED_CUSTOMERS}) c
    JOIN shop_orders o USING (customer_id)
    JOIN shop_order_items i USING (order_id)
    JOIN shop_products p USING (product_id)
    WHERE o.status = 'completed')
GROUP BY category
"""

CHURN_WINDOW_SENSITIVITY = """
WITH windows AS (SELECT unnest([30, 60, 90, 120, 180]) AS window_days),
counted AS (
    SELECT window_days, (SELECT count(*) FROM shop_customers) AS customers,
           (SELECT count(DISTINCT customer_id)
            FROM shop_orders JOIN shop_customers USING (customer_id)
            WHERE status = 'completed' AND order_date >= DATE '2024-08-22' - window_days) AS active
    FROM windows)
SELECT window_days, customers, customers - active AS churned_customers,
       (customers - active) / nullif(customers, 0) AS churn_rate
FROM counted
"""

MONTHLY_LABEL_BACKFILL = """
WITH days AS (
    SELECT unnest(generate_series(DATE '2023-04-01', DATE '2024-08-01', INTERVAL 1 MONTH))::DATE
           AS as_of_day)
SELECT as_of_day, c.customer_id, count(o.order_id) AS total_orders,
       coalesce(as_of_day - max(o.order_date)::DATE, 0)::INT AS days_since_last_order,
       coalesce(max(o.order_date) < as_of_day - 90, true)::INT AS churned
FROM days
JOIN shop_customers c ON c.signup_date IS NULL OR c.signup_date < as_of_day
LEFT JOIN shop_orders o
       ON o.customer_id = c.customer_id AND o.status = 'completed' AND o.order_date < as_of_day
GROUP BY as_of_day, c.customer_id
"""

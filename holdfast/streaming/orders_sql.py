"""DuckDB reference queries for the final results of the order streams."""

from holdfast.plans.ingest_sql import ORDER_RECORDS

LIVE_LABELS = """
SELECT c.customer_id, count(o.order_id) AS total_orders, max(o.order_date) AS last_order_date,
       coalesce(last_order_date < TIMESTAMP '2024-05-24', true)::INT AS churned
FROM shop_customers c
LEFT JOIN shop_orders o ON o.customer_id = c.customer_id AND o.status = 'completed'
GROUP BY c.customer_id
"""

INGESTED_ORDERS = f"""
SELECT * FROM ({ORDER_RECORDS}) WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY delivery_id, order_id ORDER BY line_no) = 1
"""

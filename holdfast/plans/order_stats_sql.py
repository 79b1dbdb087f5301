"""DuckDB SQL equivalent of the merged order statistics."""

ORDER_STATS = """
SELECT customer_id, count(*) AS total_orders, max(order_date) AS last_order_date,
       avg(order_total) AS avg_order_value,
       count(DISTINCT coalesce(date_trunc('quarter', order_date)::TEXT, 'undated'))::INT AS batches
FROM shop_orders
WHERE status = 'completed' AND customer_id IS NOT NULL
GROUP BY customer_id
"""

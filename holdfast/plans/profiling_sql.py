"""DuckDB SQL equivalents of the exact profiling jobs."""

_SHOP_TABLES = ("shop_customers", "shop_products", "shop_orders", "shop_order_items")
_NUMERIC = (
    "customer_id",
    "total_orders",
    "avg_order_value",
    "days_since_last_order",
    "churned",
)

TABLE_SHAPES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, *, row_count * column_count AS cell_count
    FROM (SELECT count(*) AS row_count, (SELECT count(*) FROM (DESCRIBE {table}))::INT column_count
          FROM {table})
    """ for table in _SHOP_TABLES)

MISSING_VALUE_COUNTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, missing_values,
           missing_values / nullif((SELECT count(*) FROM {table}), 0) AS missing_share,
           (sum(missing_values) OVER ())::BIGINT AS table_missing
    FROM (UNPIVOT (
        SELECT count(*) - count(CASE WHEN typeof(COLUMNS(*)) <> 'DOUBLE'
                                       OR COLUMNS(*)::TEXT NOT LIKE '%nan' THEN COLUMNS(*) END)
               AS "\\0"
        FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE missing_values)
    """ for table in (*_SHOP_TABLES, "customer_history"))

NUMERIC_PROFILE = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count(x) AS value_count, avg(x) AS mean,
           stddev_samp(x) AS std_dev, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
           quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM (SELECT {column}::DOUBLE AS x FROM customer_history) WHERE NOT isnan(x)
    """ for column in _NUMERIC)

CORRELATION_MATRIX = " UNION ALL ".join(f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_rows,
           nullif(abs(corr({a}, {b})), 'NaN') AS abs_corr
    FROM customer_history WHERE NOT isnan({a}::DOUBLE) AND NOT isnan({b}::DOUBLE)
    """ for a in _NUMERIC for b in _NUMERIC)

COLUMN_MODES = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name,
           first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS mode_value,
           coalesce(max(n) FILTER (v IS NOT NULL), 0) AS mode_rows,
           coalesce(max(n) FILTER (v IS NULL), 0) AS rows_to_fill
    FROM (SELECT nullif({column}::TEXT, '') AS v, count(*) AS n FROM shop_customers GROUP BY 1)
    """
    for column in ("first_name", "last_name", "email", "country", "marketing_opt_in")
)

ORDER_TOTAL_QUANTILES = " UNION ALL ".join(f"""
    SELECT {percent} AS level_percent,
           quantile_cont(order_total::DOUBLE, {percent / 100}) AS quantile
    FROM shop_orders
    """ for percent in (0, 10, 20, 25, 30, 40, 50, 60, 70, 75, 80, 90, 100))

"""DuckDB SQL equivalents of the feature jobs, using their default settings."""

CUSTOMER_FEATURES = """
SELECT c.customer_id, c.country, c.signup_date, c.marketing_opt_in,
       count(o.order_id) AS total_orders, coalesce(avg(o.order_total), 0) AS avg_order_value,
       coalesce(DATE '2024-08-22' - max(o.order_date)::DATE, 0)::INT AS days_since_last_order,
       (count(*) FILTER (o.order_date >= TIMESTAMP '2024-05-24') = 0)::INT AS churned
FROM shop_customers c
LEFT JOIN shop_orders o ON o.customer_id = c.customer_id AND o.status = 'completed'
GROUP BY ALL
"""

_COUNTRY_CODES = """
(SELECT country, (row_number() OVER (ORDER BY country) - 1)::INT AS code
 FROM (SELECT DISTINCT country FROM {rows} WHERE country <> ''))
"""
_SIGNUP_DAY = r"""
CASE WHEN regexp_full_match(signup_date, '\d{4}-\d\d-\d\d') AND signup_date >= '0001'
     THEN try_cast(signup_date AS DATE) END
"""

TRANSFORMED_FEATURES = f"""
WITH kept AS (
    SELECT *, {_SIGNUP_DAY} AS signup_day FROM customer_history
    WHERE churned IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_id) = 1)
SELECT customer_id, marketing_opt_in,
       CASE WHEN total_orders < 0 THEN 0 ELSE total_orders END AS total_orders, churned,
       coalesce(year(signup_day), 2020)::INT AS signup_year,
       coalesce(month(signup_day), 1)::INT AS signup_month, coalesce(code, -1) AS country_encoded
FROM kept LEFT JOIN {_COUNTRY_CODES.format(rows="kept")} USING (country)
"""

FEATURE_TABLE = f"""
SELECT customer_id, marketing_opt_in, total_orders, churned,
       coalesce(year(signup_date), 2020)::INT AS signup_year,
       coalesce(month(signup_date), 1)::INT AS signup_month, coalesce(code, -1) AS country_encoded
FROM ({CUSTOMER_FEATURES}) LEFT JOIN {_COUNTRY_CODES.format(rows="shop_customers")} USING (country)
"""

TRAINING_SET = f"""
WITH unique_rows AS (
    SELECT DISTINCT customer_id, signup_date, country, marketing_opt_in, total_orders, churned
    FROM customer_history),
filled AS (
    SELECT customer_id, coalesce(total_orders, 0) AS orders, churned, {_SIGNUP_DAY} AS signup_day,
           coalesce(nullif(country, ''), (
               SELECT country FROM unique_rows WHERE country <> ''
               GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS country,
           coalesce(marketing_opt_in, (
               SELECT marketing_opt_in FROM unique_rows WHERE marketing_opt_in IS NOT NULL
               GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS marketing_opt_in
    FROM unique_rows),
coded AS (
    SELECT *, coalesce(year(signup_day), 2020)::INT AS y, coalesce(month(signup_day), 1)::INT AS m
    FROM filled LEFT JOIN {_COUNTRY_CODES.format(rows="filled")} USING (country)),
fitted AS (
    SELECT quantile_cont(orders, 0.25) AS q1, quantile_cont(orders, 0.75) AS q3,
           [corr(y, customer_id), corr(y, orders), corr(y, churned)] AS year_links,
           [corr(m, customer_id), corr(m, orders), corr(m, churned), corr(m, y)] AS month_links,
           [corr(code, customer_id), corr(code, orders), corr(code, churned), corr(code, y),
            corr(code, m)] AS code_links
    FROM coded)
SELECT customer_id, marketing_opt_in, CASE WHEN orders > -1 THEN ln(1 + orders) END AS total_orders,
       churned,
       CASE WHEN [r FOR r IN year_links IF abs(r) > 0.95 AND isfinite(r)] = [] THEN y END
           AS signup_year,
       CASE WHEN [r FOR r IN month_links IF abs(r) > 0.95 AND isfinite(r)] = [] THEN m END
           AS signup_month,
       CASE WHEN [r FOR r IN code_links IF abs(r) > 0.95 AND isfinite(r)] = [] THEN code END
           AS country_encoded
FROM coded JOIN fitted ON orders BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
"""

IMPUTED_CUSTOMERS = f"""
WITH filled AS (
    SELECT customer_id,
           coalesce(nullif(country, ''), (
               SELECT country FROM shop_customers WHERE country <> ''
               GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS country,
           coalesce(marketing_opt_in, (
               SELECT marketing_opt_in FROM shop_customers WHERE marketing_opt_in IS NOT NULL
               GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS marketing_opt_in
    FROM shop_customers)
SELECT customer_id, country, code AS country_encoded, marketing_opt_in
FROM filled LEFT JOIN {_COUNTRY_CODES.format(rows="filled")} USING (country)
"""

COUNTRY_DICTIONARY = f"""
SELECT coalesce(code, -1) AS country_encoded, nullif(country, '') AS country, count(*) AS customers
FROM shop_customers LEFT JOIN {_COUNTRY_CODES.format(rows="shop_customers")} USING (country)
GROUP BY 1, 2
"""

FORWARD_CHURN_EXAMPLES = f"""
WITH completed AS (SELECT * FROM shop_orders WHERE status = 'completed'),
earlier AS (
    SELECT customer_id, count(*) AS total_orders, coalesce(avg(order_total), 0) AS avg_order_value,
           (DATE '2024-05-24' - max(order_date)::DATE)::INT AS days_since_last_order
    FROM completed WHERE order_date < TIMESTAMP '2024-05-24' GROUP BY customer_id)
SELECT c.customer_id, coalesce(code, -1) AS country_encoded, total_orders, avg_order_value,
       days_since_last_order,
       (NOT EXISTS (
           SELECT 1 FROM completed o
           WHERE o.customer_id = c.customer_id AND o.order_date >= TIMESTAMP '2024-05-24'
             AND o.order_date < TIMESTAMP '2024-08-22'))::INT AS churned
FROM shop_customers c
JOIN earlier USING (customer_id)
LEFT JOIN {_COUNTRY_CODES.format(rows="shop_customers")} USING (country)
"""

BASKET_FEATURES = """
WITH bought AS (
    SELECT o.customer_id, i.*, p.category
    FROM shop_order_items i
    JOIN shop_orders o USING (order_id)
    LEFT JOIN shop_products p USING (product_id)
    WHERE o.status = 'completed'),
favourites AS (
    SELECT customer_id, category AS top_category FROM bought WHERE category IS NOT NULL
    GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category) = 1)
SELECT customer_id, count(order_item_id) AS item_lines, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(quantity * unit_price::DECIMAL(24,2)), 0)::DECIMAL(38,2) AS item_spend,
       count(DISTINCT product_id) AS distinct_products, top_category
FROM shop_customers LEFT JOIN bought USING (customer_id) LEFT JOIN favourites USING (customer_id)
GROUP BY customer_id, top_category
"""

CORRELATED_FEATURES = """
WITH cells AS (
    SELECT customer_id AS row_key, unnest([1, 2, 3, 4, 5, 6]) AS column_no,
           unnest([customer_id, if(isnan(total_orders), NULL, total_orders), churned, signup_year,
                   signup_month, country_encoded]) AS x
    FROM feature_store),
pairs AS (
    SELECT b.column_no, nullif(abs(corr(a.x, b.x)), 'NaN') AS strength
    FROM cells a JOIN cells b ON a.row_key = b.row_key AND a.column_no < b.column_no
    GROUP BY a.column_no, b.column_no),
named AS (
    SELECT unnest([1, 2, 3, 4, 5, 6]) AS column_no,
           unnest(['customer_id', 'total_orders', 'churned', 'signup_year', 'signup_month',
                   'country_encoded']) AS column_name)
SELECT column_name, column_no, max(strength) AS max_abs_corr,
       coalesce(max(strength) > 0.95, false) AND column_no NOT IN (1, 3) AS dropped
FROM named LEFT JOIN pairs USING (column_no)
GROUP BY column_name, column_no
"""

ORDERS_WITHIN_FENCES = """
WITH quartiles AS (
    SELECT quantile_cont(order_total::DECIMAL(18,4), 0.25) AS q1,
           quantile_cont(order_total::DECIMAL(18,4), 0.75) AS q3
    FROM shop_orders)
SELECT order_id, customer_id, order_total
FROM shop_orders JOIN quartiles
  ON order_total BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
"""

STANDARDIZED_FEATURES = """
WITH numbers AS (
    SELECT customer_id, if(NOT isnan(total_orders), total_orders, 0) AS total_orders,
           country_encoded, signup_year, signup_month, marketing_opt_in::INT AS marketing_opt_in
    FROM feature_store)
SELECT customer_id,
       coalesce((COLUMNS(* EXCLUDE customer_id) - avg(COLUMNS(* EXCLUDE customer_id)) OVER ())
                / nullif(stddev_pop(COLUMNS(* EXCLUDE customer_id)) OVER (), 0), 0) AS "\\0"
FROM numbers
"""

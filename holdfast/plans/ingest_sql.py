"""DuckDB SQL equivalents of the CSV jobs."""

# Split each line into f, a list of unquoted fields. f is null if the quoting is malformed.
_SPLIT_LINES = """
split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)*') THEN [
        CASE WHEN starts_with(field, '"') THEN replace(field[2:-3], '""', '"')
             ELSE left(field, -1) END
        FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^,"]*),')] END AS f
    FROM csv_lines),
headers AS (SELECT delivery_id, file_name, f AS names FROM split_lines WHERE line_no = 1)
"""

_TYPE_PATTERNS = {
    "BIGINT": r"-?\d+",
    "INT": r"-?\d+",
    "DECIMAL(10,2)": r"-?\d+(\.\d+)?",
    "DECIMAL(12,2)": r"-?\d+(\.\d+)?",
    "DATE": r"\d{4}-\d\d-\d\d",
    "TIMESTAMP": r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d",
    "BOOLEAN": "true|false",
    "TEXT": "(?s).+",
}


def _parse_records_sql(file_name: str, field_count: str, **columns: str) -> str:
    """Build SQL that parses ``file_name`` data lines into typed rows with a ``well_formed`` flag."""
    casts, checks = [], [f"len(f) = {field_count}"]
    for index, (name, sql_type) in enumerate(columns.items(), start=1):
        is_valid = f"regexp_full_match(f[{index}], '{_TYPE_PATTERNS[sql_type]}')"
        if sql_type in ("DATE", "TIMESTAMP"):
            is_valid += f" AND f[{index}] >= '0001'"
        casts.append(
            f"CASE WHEN {is_valid} THEN try_cast(f[{index}] AS {sql_type}) END AS {name}"
        )
        checks.append(f"({name} IS NOT NULL OR coalesce(f[{index}], '') = '')")
    return f"""
    SELECT *, coalesce({" AND ".join(checks)}, false) AS well_formed
    FROM (SELECT *, {", ".join(casts)}
          FROM split_lines LEFT JOIN headers USING (delivery_id, file_name)
          WHERE file_name = '{file_name}' AND line_no > 1)
    """


_CUSTOMERS = _parse_records_sql(
    "customers.csv",
    "7",
    customer_id="BIGINT",
    first_name="TEXT",
    last_name="TEXT",
    email="TEXT",
    signup_date="DATE",
    country="TEXT",
    marketing_opt_in="BOOLEAN",
)
_PRODUCTS = _parse_records_sql(
    "products.csv",
    "if(len(names) = 4, 4, 5)",
    product_id="BIGINT",
    product_name="TEXT",
    category="TEXT",
    unit_price="DECIMAL(10,2)",
    active="BOOLEAN",
)
_ORDERS = _parse_records_sql(
    "orders.csv",
    "5",
    order_id="BIGINT",
    customer_id="BIGINT",
    order_date="TIMESTAMP",
    status="TEXT",
    order_total="DECIMAL(12,2)",
)
_ORDER_ITEMS = _parse_records_sql(
    "order_items.csv",
    "5",
    order_item_id="BIGINT",
    order_id="BIGINT",
    product_id="BIGINT",
    quantity="INT",
    unit_price="DECIMAL(10,2)",
)


def _validate_records_sql(
    records_sql: str, key: str, is_loaded: str, **foreign_keys: str
) -> str:
    """Build SQL that returns each record's validation status and whether it is loaded."""
    orphan_checks = (
        f"""(r.{column} IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM {parent} p
            WHERE p.is_loaded AND p.delivery_id = r.delivery_id AND p.record_id = r.{column}))"""
        for column, parent in foreign_keys.items()
    )
    return f"""
    SELECT *, {is_loaded} AS is_loaded FROM (
        SELECT line_id, delivery_id, file_name, line_no,
               CASE WHEN well_formed THEN {key} END AS record_id,
               CASE WHEN NOT well_formed THEN 'malformed'
                    WHEN {key} IS NULL THEN 'null_key'
                    WHEN line_no > min(line_no) OVER (PARTITION BY delivery_id, well_formed, {key})
                        THEN 'repeated_key'
                    WHEN {" OR ".join(["false", *orphan_checks])} THEN 'orphan'
                    ELSE 'loaded' END AS verdict
        FROM ({records_sql}) r)
    """


def _validation_ctes(is_loaded: str) -> str:
    orders = _validate_records_sql(
        _ORDERS, "order_id", is_loaded, customer_id="judged_customers"
    )
    items = _validate_records_sql(
        _ORDER_ITEMS,
        "order_item_id",
        is_loaded,
        order_id="judged_orders",
        product_id="judged_products",
    )
    return f"""
    {_SPLIT_LINES},
    judged_customers AS ({_validate_records_sql(_CUSTOMERS, "customer_id", is_loaded)}),
    judged_products AS ({_validate_records_sql(_PRODUCTS, "product_id", is_loaded)}),
    judged_orders AS ({orders}),
    verdicts AS (
        FROM judged_customers UNION ALL FROM judged_products UNION ALL FROM judged_orders
        UNION ALL ({items}))
    """


LINE_VERDICTS = f"""
WITH {_validation_ctes("verdict = 'loaded'")}
SELECT line_id, delivery_id, file_name, record_id, verdict FROM verdicts
"""

LOAD_REPORT = f"""
WITH {_validation_ctes("bool_and(verdict = 'loaded') OVER (PARTITION BY delivery_id)")}
SELECT l.delivery_id, l.file_name, count(verdict) AS data_lines,
       count(*) FILTER (is_loaded) AS loaded_rows,
       min(l.line_no) FILTER (verdict <> 'loaded') AS bad_line_no,
       arg_min(verdict, l.line_no) FILTER (verdict <> 'loaded') AS fault
FROM csv_lines l LEFT JOIN verdicts USING (line_id)
WHERE l.file_name IN ('customers.csv', 'products.csv', 'orders.csv', 'order_items.csv')
GROUP BY l.delivery_id, l.file_name
"""

CUSTOMER_RECORDS = f"""
WITH {_SPLIT_LINES}
SELECT line_id, delivery_id, customer_id, first_name, last_name, email, signup_date, country,
       marketing_opt_in
FROM ({_CUSTOMERS}) WHERE well_formed
"""

PRODUCT_RECORDS = f"""
WITH {_SPLIT_LINES}
SELECT line_id, delivery_id, product_id, product_name, category, unit_price,
       if(len(f) = 4, true, active) AS active
FROM ({_PRODUCTS}) WHERE well_formed
"""

ORDER_RECORDS = f"""
WITH {_SPLIT_LINES}
SELECT delivery_id, order_id, line_no, customer_id, order_date, status, order_total
FROM ({_ORDERS}) WHERE well_formed
"""

HEADER_CHECKS = rf"""
WITH {_SPLIT_LINES},
layouts(file_name, required) AS (VALUES
    ('customers.csv', ['customer_id', 'first_name', 'last_name', 'email', 'signup_date', 'country',
                       'marketing_opt_in']),
    ('products.csv', ['product_id', 'product_name', 'category', 'unit_price']),
    ('orders.csv', ['order_id', 'customer_id', 'order_date', 'status', 'order_total']),
    ('order_items.csv', ['order_item_id', 'order_id', 'product_id', 'quantity', 'unit_price'])),
tidied AS (
    SELECT *, [replace(lower(regexp_replace(n, '^\s+|\s+$', '', 'g')), ' ', '_') FOR n IN names]
              AS tidy
    FROM headers JOIN layouts USING (file_name)),
checked AS (SELECT *, list_sort([n FOR n IN required IF n NOT IN tidy]) AS missing FROM tidied)
SELECT delivery_id, file_name, array_to_string(tidy, ',') AS column_names,
       coalesce(array_to_string(missing, ','), '') AS missing_columns, missing = [] AS passed
FROM checked
"""

INFERRED_TYPES = rf"""
WITH {_SPLIT_LINES},
header_fields AS (
    SELECT delivery_id, file_name, len(names) AS width, unnest(names) AS column_name,
           generate_subscripts(names, 1)::INT AS field_no
    FROM headers),
cells AS (
    SELECT h.*, l.f[field_no] AS cell, nullif(l.f[field_no], '') AS v
    FROM header_fields h LEFT JOIN split_lines l
      ON l.delivery_id = h.delivery_id AND l.file_name = h.file_name AND l.line_no > 1
     AND len(l.f) = h.width)
SELECT delivery_id, file_name, field_no, column_name,
       CASE WHEN count(v) = 0 THEN 'empty'
            WHEN count(v) = count(try_cast(v AS BIGINT)) AND bool_and(regexp_full_match(v, '-?\d+'))
                THEN 'bigint'
            WHEN bool_and(regexp_full_match(v, '-?\d+(\.\d+)?([eE][-+]?\d+)?')) THEN 'double'
            WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (cell = '') AS missing_values
FROM cells
GROUP BY delivery_id, file_name, field_no, column_name
"""

EXPORTED_CUSTOMERS = """
SELECT customer_id, nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
       nullif(email, '') AS email, signup_date, nullif(country, '') AS country, marketing_opt_in
FROM shop_customers
"""

"""Reference SQL (DuckDB dialect) for the profiling and quality jobs, used as their test oracle."""

PROFILE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ("customers", "geolocation", "shop_orders", "order_items", "order_payments",
              "order_reviews", "products", "sellers", "category_translation"))

PROFILE_DUPLICATE_KEYS_SQL = """
SELECT 'customers' AS table_name, 'customer_id' AS key_columns, customer_id AS key_value,
       count(*) AS occurrences FROM customers GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'geolocation', 'geolocation_zip_code_prefix', CAST(geolocation_zip_code_prefix AS VARCHAR),
       count(*) FROM geolocation GROUP BY geolocation_zip_code_prefix HAVING count(*) > 1
UNION ALL
SELECT 'shop_orders', 'order_id', order_id, count(*) FROM shop_orders GROUP BY order_id
HAVING count(*) > 1
UNION ALL
SELECT 'order_items', 'order_id,order_item_id', order_id || '|' || CAST(order_item_id AS VARCHAR),
       count(*) FROM order_items GROUP BY order_id, order_item_id HAVING count(*) > 1"""


def _nulls(table, cols):
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)"
        f" AS null_count FROM {table}" for c in cols)


PROFILE_NULL_COUNTS_SQL = " UNION ALL ".join([
    _nulls("customers", ["customer_id", "customer_unique_id", "customer_zip_code_prefix",
                         "customer_city", "customer_state"]),
    _nulls("geolocation", ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"]),
    _nulls("shop_orders", ["order_purchase_timestamp", "order_approved_at",
                           "order_delivered_carrier_date", "order_delivered_customer_date"]),
    _nulls("order_reviews", ["review_comment_message"]),
    _nulls("products", ["product_category_name", "product_weight_g", "product_length_cm",
                        "product_height_cm", "product_width_cm"]),
    _nulls("category_translation", ["product_category_name_english"]),
])

PROFILE_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value,"
    f" count(*) AS rows FROM {t} GROUP BY {c}"
    for t, c in [("customers", "customer_state"), ("shop_orders", "order_status"),
                 ("order_payments", "payment_type"), ("order_reviews", "review_score"),
                 ("sellers", "seller_state")])

PROFILE_NUMERIC_STATS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(min({c}) AS DOUBLE) AS min_value,"
    f" CAST(max({c}) AS DOUBLE) AS max_value, CAST(avg({c}) AS DOUBLE) AS mean_value FROM {t}"
    for t, c in [("order_items", "price"), ("order_items", "freight_value"),
                 ("order_payments", "payment_value"), ("products", "product_weight_g")])

PROFILE_OUT_OF_RANGE_SQL = """
SELECT 'geolocation_lat' AS column_name, -90.0::DOUBLE AS lo, 90.0::DOUBLE AS hi,
       count(*) FILTER (WHERE geolocation_lat NOT BETWEEN -90 AND 90) AS out_of_range
FROM geolocation
UNION ALL
SELECT 'geolocation_lng', -180.0::DOUBLE, 180.0::DOUBLE,
       count(*) FILTER (WHERE geolocation_lng NOT BETWEEN -180 AND 180) FROM geolocation"""

_CHECKS = {
    "CUSTOMERS_001_customer_id_not_null":
        "SELECT count(*) FROM customers WHERE customer_id IS NULL",
    "CUSTOMERS_002_customer_id_duplicate":
        "SELECT count(*) FROM (SELECT customer_id FROM customers GROUP BY 1 HAVING count(*) > 1)",
    "SELLERS_001_seller_id_not_null": "SELECT count(*) FROM sellers WHERE seller_id IS NULL",
    "SELLERS_002_seller_id_duplicate":
        "SELECT count(*) FROM (SELECT seller_id FROM sellers GROUP BY 1 HAVING count(*) > 1)",
    "PRODUCTS_001_product_id_not_null": "SELECT count(*) FROM products WHERE product_id IS NULL",
    "PRODUCTS_002_negative_dimension":
        "SELECT count(*) FROM products WHERE product_weight_g < 0 OR product_length_cm < 0"
        " OR product_height_cm < 0 OR product_width_cm < 0",
    "ORDERS_001_order_id_not_null": "SELECT count(*) FROM shop_orders WHERE order_id IS NULL",
    "ORDERS_002_order_id_duplicate":
        "SELECT count(*) FROM (SELECT order_id FROM shop_orders GROUP BY 1 HAVING count(*) > 1)",
    "ORDERS_003_invalid_purchase_approved_time":
        "SELECT count(*) FROM shop_orders WHERE order_approved_at < order_purchase_timestamp",
    "ORDERS_004_invalid_delivery_time":
        "SELECT count(*) FROM shop_orders"
        " WHERE order_delivered_customer_date < order_purchase_timestamp",
    "ORDER_ITEMS_001_duplicate_order_item":
        "SELECT count(*) FROM (SELECT order_id, order_item_id FROM order_items GROUP BY 1, 2"
        " HAVING count(*) > 1)",
    "ORDER_ITEMS_002_invalid_price": "SELECT count(*) FROM order_items WHERE price <= 0",
    "ORDER_ITEMS_003_invalid_freight": "SELECT count(*) FROM order_items WHERE freight_value < 0",
    "FK_001_order_items_product_missing":
        "SELECT count(*) FROM order_items i LEFT JOIN (SELECT DISTINCT product_id FROM products) p"
        " ON i.product_id = p.product_id WHERE p.product_id IS NULL",
    "FK_002_order_items_seller_missing":
        "SELECT count(*) FROM order_items i LEFT JOIN (SELECT DISTINCT seller_id FROM sellers) s"
        " ON i.seller_id = s.seller_id WHERE s.seller_id IS NULL",
    "FK_003_orders_customer_missing":
        "SELECT count(*) FROM shop_orders o LEFT JOIN (SELECT DISTINCT customer_id FROM customers)"
        " c ON o.customer_id = c.customer_id WHERE c.customer_id IS NULL",
    "PAYMENT_001_invalid_payment_value":
        "SELECT count(*) FROM order_payments WHERE payment_value <= 0",
    "REVIEW_001_invalid_review_score":
        "SELECT count(*) FROM order_reviews WHERE review_score < 1 OR review_score > 5",
}


def _check_sql(prefixes) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS check_name, ({sql}) AS failed_count"
        for name, sql in _CHECKS.items() if any(name.startswith(p) for p in prefixes))


DQ_NOT_NULL_SQL = _check_sql(["CUSTOMERS_001", "SELLERS_001", "PRODUCTS_001", "ORDERS_001"])
DQ_UNIQUE_SQL = _check_sql(["CUSTOMERS_002", "SELLERS_002", "ORDERS_002", "ORDER_ITEMS_001"])
DQ_SIGN_SQL = _check_sql(["PRODUCTS_002", "ORDER_ITEMS_002", "ORDER_ITEMS_003", "PAYMENT_001"])
DQ_RANGE_SQL = _check_sql(["REVIEW_001"])
DQ_TIME_ORDER_SQL = _check_sql(["ORDERS_003", "ORDERS_004"])
DQ_FOREIGN_KEY_SQL = _check_sql(["FK_"])
DQ_ORDER_CHECKS_SQL = f"""
SELECT check_name, failed_count, CASE WHEN failed_count = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM ({_check_sql(["ORDERS_00"])})"""
QUALITY_REPORT_SQL = f"""
SELECT check_name, failed_count, CASE WHEN failed_count = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM ({_check_sql([''])}) ORDER BY status DESC, check_name"""

SOURCE_CHECKS_SQL = {
    "profile_row_counts": PROFILE_ROW_COUNTS_SQL,
    "profile_duplicate_keys": PROFILE_DUPLICATE_KEYS_SQL,
    "profile_null_counts": PROFILE_NULL_COUNTS_SQL,
    "profile_value_counts": PROFILE_VALUE_COUNTS_SQL,
    "profile_numeric_stats": PROFILE_NUMERIC_STATS_SQL,
    "profile_out_of_range": PROFILE_OUT_OF_RANGE_SQL,
    "dq_not_null": DQ_NOT_NULL_SQL,
    "dq_unique": DQ_UNIQUE_SQL,
    "dq_sign": DQ_SIGN_SQL,
    "dq_range": DQ_RANGE_SQL,
    "dq_time_order": DQ_TIME_ORDER_SQL,
    "dq_foreign_key": DQ_FOREIGN_KEY_SQL,
    "quality_report": QUALITY_REPORT_SQL,
}


PROFILING_REPORT_SQL = f"""
SELECT table_name, 'row_count' AS profile, NULL::VARCHAR AS column_name, NULL::VARCHAR AS value,
       CAST(row_count AS DOUBLE) AS measure FROM ({PROFILE_ROW_COUNTS_SQL})
UNION ALL
SELECT table_name, 'duplicate_key', key_columns, key_value, CAST(occurrences AS DOUBLE)
FROM ({PROFILE_DUPLICATE_KEYS_SQL})
UNION ALL
SELECT table_name, 'null_count', column_name, NULL, CAST(null_count AS DOUBLE)
FROM ({PROFILE_NULL_COUNTS_SQL})
UNION ALL
SELECT table_name, 'value_count', column_name, value, CAST(rows AS DOUBLE)
FROM ({PROFILE_VALUE_COUNTS_SQL})
UNION ALL
SELECT table_name, 'min', column_name, NULL, min_value FROM ({PROFILE_NUMERIC_STATS_SQL})
UNION ALL
SELECT table_name, 'max', column_name, NULL, max_value FROM ({PROFILE_NUMERIC_STATS_SQL})
UNION ALL
SELECT table_name, 'mean', column_name, NULL, mean_value FROM ({PROFILE_NUMERIC_STATS_SQL})
UNION ALL
SELECT 'geolocation', 'out_of_range', column_name, NULL, CAST(out_of_range AS DOUBLE)
FROM ({PROFILE_OUT_OF_RANGE_SQL})"""


def _rule_counts() -> str:
    from parcelflow.schemas import LOAD_ORDER, MAX_LENGTH, NOT_NULL
    parts = []
    for t in LOAD_ORDER:
        for c in NOT_NULL.get(t, ()):
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS rule,"
                         f" count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {t}")
        for c, n in MAX_LENGTH.get(t, {}).items():
            parts.append(f"SELECT '{t}', '{c}', 'max_length',"
                         f" count(*) FILTER (WHERE length({c}) > {n}) FROM {t}")
    return " UNION ALL ".join(parts)


CONFORM_RULE_COUNTS_SQL = _rule_counts()
SOURCE_CHECKS_SQL["profiling_report"] = PROFILING_REPORT_SQL
SOURCE_CHECKS_SQL["conform_schema_quarantine"] = CONFORM_RULE_COUNTS_SQL


# Failing rows of each check: (check, table, kind, condition or key columns).
_ROW_IDS = {
    "customers": ["customer_id"], "sellers": ["seller_id"], "products": ["product_id"],
    "shop_orders": ["order_id"], "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["review_id", "order_id"],
}
_FAILING = [
    ("CUSTOMERS_001_customer_id_not_null", "customers", "row", "customer_id IS NULL"),
    ("CUSTOMERS_002_customer_id_duplicate", "customers", "unique", ["customer_id"]),
    ("SELLERS_001_seller_id_not_null", "sellers", "row", "seller_id IS NULL"),
    ("SELLERS_002_seller_id_duplicate", "sellers", "unique", ["seller_id"]),
    ("PRODUCTS_001_product_id_not_null", "products", "row", "product_id IS NULL"),
    ("PRODUCTS_002_negative_dimension", "products", "row",
     "product_weight_g < 0 OR product_length_cm < 0 OR product_height_cm < 0"
     " OR product_width_cm < 0"),
    ("ORDERS_001_order_id_not_null", "shop_orders", "row", "order_id IS NULL"),
    ("ORDERS_002_order_id_duplicate", "shop_orders", "unique", ["order_id"]),
    ("ORDERS_003_invalid_purchase_approved_time", "shop_orders", "row",
     "order_approved_at < order_purchase_timestamp"),
    ("ORDERS_004_invalid_delivery_time", "shop_orders", "row",
     "order_delivered_customer_date < order_purchase_timestamp"),
    ("ORDER_ITEMS_001_duplicate_order_item", "order_items", "unique",
     ["order_id", "order_item_id"]),
    ("ORDER_ITEMS_002_invalid_price", "order_items", "row", "price <= 0"),
    ("ORDER_ITEMS_003_invalid_freight", "order_items", "row", "freight_value < 0"),
    ("FK_001_order_items_product_missing", "order_items", "row",
     "product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products"
     " WHERE product_id IS NOT NULL)"),
    ("FK_002_order_items_seller_missing", "order_items", "row",
     "seller_id IS NULL OR seller_id NOT IN (SELECT seller_id FROM sellers"
     " WHERE seller_id IS NOT NULL)"),
    ("FK_003_orders_customer_missing", "shop_orders", "row",
     "customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers"
     " WHERE customer_id IS NOT NULL)"),
    ("PAYMENT_001_invalid_payment_value", "order_payments", "row", "payment_value <= 0"),
    ("REVIEW_001_invalid_review_score", "order_reviews", "row",
     "review_score < 1 OR review_score > 5"),
]


def _ident(cols) -> str:
    return " || '|' || ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in cols)


def _failing_sql() -> str:
    parts = []
    for check, table, kind, what in _FAILING:
        if kind == "row":
            parts.append(f"SELECT '{check}' AS check_name, '{table}' AS table_name,"
                         f" {_ident(_ROW_IDS[table])} AS key_value, count(*) AS rows"
                         f" FROM {table} WHERE {what} GROUP BY 3")
        else:
            keys = ", ".join(what)
            parts.append(f"SELECT '{check}', '{table}', {_ident(what)}, count(*)"
                         f" FROM {table} GROUP BY {keys} HAVING count(*) > 1")
    return " UNION ALL ".join(parts)


QUALITY_FAILING_ROWS_SQL = _failing_sql()
SOURCE_CHECKS_SQL["quality_failing_rows"] = QUALITY_FAILING_ROWS_SQL


def _by_load_sql() -> str:
    """Row by row: the second stored row of a key, in load order, is the one that repeats it."""
    parts = []
    for check, table, kind, what in _FAILING:
        if table in ("shop_orders", "order_items", "order_reviews"):
            failed = f"({what})" if kind == "row" else f"row_number() OVER (PARTITION BY {', '.join(what)} ORDER BY batch_id) = 2"
            parts.append(f"SELECT '{check}' AS check_name, batch_id, coalesce({failed}, false) AS failed FROM {table}")
    return f"""
SELECT check_name, batch_id, count(*) AS rows, count(*) FILTER (WHERE failed) AS failed_new,
       CAST(sum(count(*) FILTER (WHERE failed)) OVER (PARTITION BY check_name ORDER BY batch_id) AS BIGINT) AS failed_total
FROM ({' UNION ALL '.join(parts)}) GROUP BY 1, 2"""


QUALITY_BY_LOAD_SQL = _by_load_sql()
SOURCE_CHECKS_SQL["quality_by_load"] = QUALITY_BY_LOAD_SQL

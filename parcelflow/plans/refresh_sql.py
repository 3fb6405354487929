"""Reference SQL (DuckDB dialect) for the refresh jobs, used as their test oracle."""

from parcelflow.plans.delivery_sql import (COMMITTED_ORDERS_SQL, CURRENT_ITEMS_SQL, CURRENT_ORDERS_SQL,
                                           CURRENT_REVIEWS_SQL, GOLD_CTES, RISK_FACT_SQL)

SILVER_REFRESH_SQL = f"""
SELECT 'shop_orders' AS table_name, count(*) AS rows FROM {CURRENT_ORDERS_SQL}
UNION ALL SELECT 'order_items', count(*) FROM {CURRENT_ITEMS_SQL}
UNION ALL SELECT 'order_reviews', count(*) FROM {CURRENT_REVIEWS_SQL}
UNION ALL SELECT 'customers', count(*) FROM (SELECT customer_id FROM customers GROUP BY 1)
UNION ALL SELECT 'geolocation', count(*) FROM (SELECT DISTINCT * FROM geolocation)
UNION ALL SELECT 'order_payments', count(*) FROM
    (SELECT order_id, payment_sequential FROM order_payments GROUP BY 1, 2)
UNION ALL SELECT 'products', count(*) FROM (SELECT product_id FROM products GROUP BY 1)
UNION ALL SELECT 'sellers', count(*) FROM (SELECT seller_id FROM sellers GROUP BY 1)
UNION ALL SELECT 'category_translation', count(*) FROM
    (SELECT DISTINCT * FROM category_translation)"""

SILVER_UPSERT_BATCH_SQL = f"SELECT * FROM {CURRENT_ORDERS_SQL}"

GOLD_REFRESH_SQL = f"""WITH {GOLD_CTES}
SELECT 'performance' AS fact, order_purchase_year, count(*) AS rows FROM perf GROUP BY 2
UNION ALL
SELECT 'risk', order_purchase_year, count(*) FROM risk GROUP BY 2"""

_ORDER_VALUES = """customer_id, order_status, order_purchase_timestamp, order_approved_at,
    order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date"""
ORDER_VERSION_HISTORY_SQL = f"""
WITH landed AS (SELECT DISTINCT order_id, batch_id, {_ORDER_VALUES} FROM {COMMITTED_ORDERS_SQL}),
steps AS (
    SELECT *, lag(batch_id) OVER w AS before, concat_ws('|', {{keys}}) AS state,
           lag(concat_ws('|', {{keys}})) OVER w AS state_before
    FROM landed WINDOW w AS (PARTITION BY order_id ORDER BY batch_id))
SELECT order_id, CAST(row_number() OVER v AS INTEGER) AS version, {_ORDER_VALUES},
       batch_id AS valid_from_batch, lead(batch_id) OVER v AS valid_to_batch
FROM steps WHERE before IS NULL OR state <> state_before
WINDOW v AS (PARTITION BY order_id ORDER BY batch_id)""".format(
    keys=", ".join(f"coalesce(CAST({c.strip()} AS VARCHAR), '-')" for c in _ORDER_VALUES.split(",")))


def _risk_of(date: str) -> str:
    landed = ", ".join(f"{t} AS (SELECT * FROM main.{t} WHERE ingestion_date <= DATE '{date}')"
                       for t in ("shop_orders", "order_items", "order_reviews"))
    return f"(WITH {landed}, {GOLD_CTES} SELECT * FROM risk)"


RISK_LEVEL_CHANGES_SQL = f"""
SELECT n.order_id, n.order_item_id, n.seller_id, o.risk_level AS old_level, n.risk_level AS new_level,
       o.risk_score AS old_score, n.risk_score AS new_score
FROM {_risk_of("2025-01-01")} n LEFT JOIN {_risk_of("2024-12-01")} o
  ON n.order_id = o.order_id AND n.order_item_id = o.order_item_id
WHERE o.risk_level IS DISTINCT FROM n.risk_level"""

REFRESH_SQL = {
    "silver_refresh": SILVER_REFRESH_SQL,
    "silver_upsert_batch": SILVER_UPSERT_BATCH_SQL,
    "gold_refresh": GOLD_REFRESH_SQL,
    "incremental_gold_refresh": RISK_FACT_SQL,
    "order_version_history": ORDER_VERSION_HISTORY_SQL,
    "risk_level_changes": RISK_LEVEL_CHANGES_SQL,
}

"""Reference SQL (DuckDB dialect) for the landing-zone jobs, used as their test oracle."""

from parcelflow.plans.delivery_sql import _committed

# Watermark text format: microseconds, no zone.
_WM = "'%Y-%m-%d %H:%M:%S.%f'"

FULL_SNAPSHOT_SCAN_SQL = "SELECT * FROM customers"

INITIAL_INCREMENTAL_SCAN_SQL = "SELECT * FROM shop_orders"

INCREMENTAL_SCAN_SQL = """
SELECT * FROM shop_orders WHERE order_purchase_timestamp > TIMESTAMP '2024-12-24 00:00:00'"""

ITEMS_OF_NEW_ORDERS_SQL = """
SELECT * FROM order_items WHERE order_id IN (
    SELECT order_id FROM shop_orders
    WHERE order_purchase_timestamp > TIMESTAMP '2024-12-24 00:00:00')"""

BRONZE_BATCH_WRITE_SQL = """
SELECT * FROM shop_orders WHERE batch_id = (SELECT max(batch_id) FROM shop_orders)"""

BRONZE_READ_COMMITTED_SQL = f"SELECT * FROM {_committed('order_items')}"

TABLE_APPEND_SQL = """
SELECT * FROM category_translation
UNION ALL
SELECT * FROM category_translation
WHERE product_category_name <> trim(product_category_name)"""

ORDERS_BY_STATUS_SINCE_REFERENCE_SQL = """
SELECT order_status, count(*) AS rows FROM shop_orders
WHERE order_purchase_timestamp >= TIMESTAMP '2024-01-01 00:00:00'
GROUP BY order_status"""

RUN_HISTORY_FOLD_SQL = """
SELECT g.batch_id, g.table_name, g.attempts, g.first_start, g.last_end,
       l.status AS final_status, l.rows_extracted, l.error_message, g.succeeded
FROM (SELECT batch_id, table_name, count(*) AS attempts, min(start_time) AS first_start,
             max(end_time) AS last_end,
             coalesce(bool_or(status = 'SUCCESS'), false) AS succeeded
      FROM load_runs GROUP BY batch_id, table_name) g
JOIN (SELECT * FROM load_runs
      QUALIFY row_number() OVER (PARTITION BY batch_id, table_name
                                 ORDER BY start_time DESC NULLS LAST, run_id DESC) = 1) l
  ON g.batch_id IS NOT DISTINCT FROM l.batch_id AND g.table_name IS NOT DISTINCT FROM l.table_name"""

WATERMARK_ADVANCE_SQL = f"""
WITH b AS (
    SELECT 'shop_orders' AS table_name, (SELECT max(batch_id) FROM shop_orders) AS b
    UNION ALL SELECT 'order_items', (SELECT max(batch_id) FROM order_items)
    UNION ALL SELECT 'order_reviews', (SELECT max(batch_id) FROM order_reviews)),
m AS (
    SELECT 'shop_orders' AS table_name, max(order_purchase_timestamp) AS wm FROM shop_orders
    WHERE batch_id = (SELECT b FROM b WHERE table_name = 'shop_orders')
    UNION ALL
    SELECT 'order_items', max(o.p) FROM
        (SELECT DISTINCT order_id FROM order_items
         WHERE batch_id = (SELECT b FROM b WHERE table_name = 'order_items')) i
        JOIN (SELECT order_id, max(order_purchase_timestamp) AS p FROM shop_orders GROUP BY 1) o
        ON i.order_id = o.order_id
    UNION ALL
    SELECT 'order_reviews', max(review_creation_date) FROM order_reviews
    WHERE batch_id = (SELECT b FROM b WHERE table_name = 'order_reviews')),
j AS (
    SELECT s.table_name, s.last_watermark, s.last_batch_id, strftime(m.wm, {_WM}) AS wm, b.b,
           coalesce(m.wm > CAST(s.last_watermark AS TIMESTAMP),
                    s.last_watermark IS NULL AND m.wm IS NOT NULL) AS adv
    FROM load_state s JOIN m ON s.table_name = m.table_name JOIN b ON s.table_name = b.table_name)
SELECT table_name, last_watermark AS old_watermark,
       CASE WHEN adv THEN wm ELSE last_watermark END AS new_watermark,
       coalesce(adv, false) AS advanced,
       CASE WHEN adv THEN b ELSE last_batch_id END AS last_batch_id
FROM j"""

BRONZE_BATCH_PUBLISH_SQL = """
SELECT batch_id, count(*) AS rows, true AS others_unchanged FROM shop_orders
WHERE batch_id = (SELECT max(batch_id) FROM shop_orders)
GROUP BY batch_id"""


def _load_sql(restart: bool) -> str:
    """Manifest of one load over the given tables as source and load state.

    For a restart, tables with a SUCCESS record for the latest batch are
    skipped; when orders are among them, items are selected by the newest
    purchase that committed batches before it brought.
    """
    batch = "(SELECT max(batch_id) FROM load_runs)"
    done = (f"(SELECT DISTINCT table_name FROM load_runs WHERE batch_id = {batch}"
            " AND status = 'SUCCESS')") if restart else "(SELECT NULL::VARCHAR AS table_name)"
    orders_bound = "(SELECT wts FROM w WHERE table_name = 'shop_orders')"
    if restart:
        committed = ("batch_id NOT IN (SELECT batch_id FROM load_runs WHERE table_name = 'shop_orders'"
                     " GROUP BY 1 HAVING count(*) FILTER (WHERE status = 'SUCCESS') = 0)")
        orders_bound = (f"(SELECT CASE WHEN 'shop_orders' IN {done} THEN (SELECT max(order_purchase_timestamp)"
                        f" FROM shop_orders WHERE batch_id < {batch} AND {committed})"
                        " ELSE wts END FROM w WHERE table_name = 'shop_orders')")
    return f"""
WITH w AS (SELECT *, CASE WHEN last_watermark IS NULL OR trim(last_watermark) = '' THEN NULL
                          ELSE CAST(last_watermark AS TIMESTAMP) END AS wts FROM load_state),
ob AS (SELECT {orders_bound} AS b),
parents AS (SELECT order_id, max(order_purchase_timestamp) AS p FROM shop_orders
            WHERE order_purchase_timestamp IS NOT NULL
              AND ((SELECT b FROM ob) IS NULL OR order_purchase_timestamp > (SELECT b FROM ob))
            GROUP BY order_id),
sel AS (
    SELECT 'shop_orders' AS table_name, count(*) AS n, max(order_purchase_timestamp) AS m
    FROM shop_orders WHERE (SELECT wts FROM w WHERE table_name = 'shop_orders') IS NULL
       OR order_purchase_timestamp > (SELECT wts FROM w WHERE table_name = 'shop_orders')
    UNION ALL
    SELECT 'order_items', count(*), max(p.p) FROM order_items i
    LEFT JOIN parents p ON i.order_id = p.order_id
    WHERE (SELECT b FROM ob) IS NULL OR p.order_id IS NOT NULL
    UNION ALL
    SELECT 'order_reviews', count(*), max(review_creation_date) FROM order_reviews
    WHERE (SELECT wts FROM w WHERE table_name = 'order_reviews') IS NULL
       OR review_creation_date > (SELECT wts FROM w WHERE table_name = 'order_reviews')
    UNION ALL SELECT 'customers', count(*), NULL FROM customers
    UNION ALL SELECT 'geolocation', count(*), NULL FROM geolocation
    UNION ALL SELECT 'order_payments', count(*), NULL FROM order_payments
    UNION ALL SELECT 'products', count(*), NULL FROM products
    UNION ALL SELECT 'sellers', count(*), NULL FROM sellers
    UNION ALL SELECT 'category_translation', count(*), NULL FROM category_translation)
SELECT w.table_name, w.load_type,
       CASE WHEN d.table_name IS NOT NULL THEN NULL ELSE CAST(s.n AS BIGINT) END
           AS rows_extracted,
       CASE WHEN d.table_name IS NOT NULL THEN 'SKIPPED' ELSE 'SUCCESS' END AS status,
       w.last_watermark AS watermark_before,
       CASE WHEN d.table_name IS NOT NULL THEN w.last_watermark
            WHEN w.load_type = 'full' THEN NULL
            WHEN s.m IS NOT NULL AND (w.wts IS NULL OR s.m > w.wts)
                THEN strftime(s.m, {_WM}) ELSE w.last_watermark END AS watermark_after
FROM w JOIN sel s ON w.table_name = s.table_name
LEFT JOIN {done} d ON w.table_name = d.table_name"""


NIGHTLY_INGEST_SQL = _load_sql(restart=False)
RESTART_STOPPED_BATCH_SQL = _load_sql(restart=True)

WATERMARK_GAP_AUDIT_SQL = """
WITH arrivals AS (
    SELECT order_id, batch_id, max(order_purchase_timestamp) AS p,
           batch_id = min(batch_id) OVER (PARTITION BY order_id) AS is_new
    FROM shop_orders GROUP BY order_id, batch_id),
marked AS (
    SELECT a.*, (SELECT max(b.m) FROM (SELECT batch_id, max(order_purchase_timestamp) AS m
                                       FROM shop_orders GROUP BY 1) b
                 WHERE b.batch_id < a.batch_id) AS mark
    FROM arrivals a)
SELECT CAST(l.days AS INTEGER) AS lookback_days, k.kind AS arrival_type,
       count(*) FILTER (WHERE is_new = (k.kind = 'new')) AS arrivals,
       count(*) FILTER (WHERE is_new = (k.kind = 'new') AND mark IS NOT NULL
                        AND (p IS NULL OR p <= mark - to_hours(24 * l.days))) AS missed
FROM (VALUES (0), (1), (3), (7), (14), (30), (60)) l(days), (VALUES ('new'), ('update')) k(kind),
     marked
GROUP BY 1, 2"""

LANDING_SQL = {
}

"""Reference SQL (DuckDB dialect) for the delivery jobs, used as their test oracle.

Tables are registered as views under their own names. Current rows are
chosen with ``row_number()`` windows here, independently of the
aggregation the Spark jobs use. Rates use exact integer half-up rounding.
"""


def _pct(num: str, den: str, places: int = 2) -> str:
    scale = 10 ** places
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
            f"((2 * {scale * 100} * ({num}) + ({den})) // (2 * ({den}))) / {float(scale)} END)")


def _mean_pct(flag: str, places: int = 2) -> str:
    return _pct(f"sum({flag})", f"count({flag})", places)


def _exact_mean(col: str, filt: str = "") -> str:
    """Half-up mean of a 2-decimal, non-negative column from its integer hundredths."""
    f = f" FILTER (WHERE {filt})" if filt else ""
    cents = f"sum(CAST(round({col} * 100) AS BIGINT)){f}"
    n = f"count({col}){f}"
    return (f"(CASE WHEN {n} = 0 THEN NULL ELSE "
            f"((2 * {cents} + {n}) // (2 * {n})) / 100.0 END)")


def _committed(table: str) -> str:
    return f"""(SELECT * FROM {table} l WHERE NOT EXISTS (
        SELECT 1 FROM load_runs r WHERE r.table_name = '{table}' AND r.batch_id = l.batch_id
        GROUP BY r.batch_id
        HAVING coalesce(max(CASE WHEN r.status = 'SUCCESS' THEN 1 ELSE 0 END), 0) = 0))"""


def _latest(table: str, keys: str, order: str) -> str:
    return f"""(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (
        PARTITION BY {keys} ORDER BY batch_id DESC, {order}) AS _rn FROM {_committed(table)})
        WHERE _rn = 1)"""


COMMITTED_ORDERS_SQL = _committed("shop_orders")
_NL = " NULLS LAST"
CURRENT_ORDERS_SQL = _latest(
    "shop_orders", "order_id",
    ", ".join(c + _NL for c in ["customer_id", "order_status", "order_purchase_timestamp",
                                "order_approved_at", "order_delivered_carrier_date",
                                "order_delivered_customer_date",
                                "order_estimated_delivery_date", "ingestion_date"]))
CURRENT_ITEMS_SQL = _latest(
    "order_items", "order_id, order_item_id",
    ", ".join(c + _NL for c in ["product_id", "seller_id", "price", "freight_value",
                                "shipping_limit_date", "ingestion_date"]))
CURRENT_REVIEWS_SQL = _latest(
    "order_reviews", "review_id, order_id",
    ", ".join(c + _NL for c in ["review_score", "review_comment_title", "review_comment_message",
                                "review_creation_date", "review_answer_timestamp",
                                "ingestion_date"]))

ZIP_CENTROIDS_SQL = """
SELECT geolocation_zip_code_prefix AS zip_code_prefix, avg(geolocation_lat) AS lat,
       avg(geolocation_lng) AS lng, count(*) AS points
FROM geolocation
WHERE geolocation_zip_code_prefix IS NOT NULL
  AND geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180
GROUP BY 1"""

ORDER_REVIEW_SCORES_SQL = f"""
SELECT order_id,
       avg(CASE WHEN review_score BETWEEN 1 AND 5 THEN review_score END)::DOUBLE
           AS avg_review_score,
       count(CASE WHEN review_score BETWEEN 1 AND 5 THEN review_score END) AS valid_reviews
FROM {CURRENT_REVIEWS_SQL} WHERE order_id IS NOT NULL GROUP BY order_id"""


def _days(later: str, earlier: str) -> str:
    return f"((epoch_us({later}) - epoch_us({earlier})) / 86400000000.0)"


def _haversine(lat1, lng1, lat2, lng2) -> str:
    return (f"round(2 * 6371.0 * asin(sqrt(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)"
            f" + cos(radians({lat1})) * cos(radians({lat2}))"
            f" * pow(sin((radians({lng2}) - radians({lng1})) / 2), 2))), 2)")


GOLD_CTES = f"""
cur_orders AS {CURRENT_ORDERS_SQL},
cur_items AS {CURRENT_ITEMS_SQL},
centroids AS ({ZIP_CENTROIDS_SQL}),
scores AS ({ORDER_REVIEW_SCORES_SQL}),
cur_customers AS (SELECT * FROM customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_state NULLS LAST,
        customer_zip_code_prefix NULLS LAST) = 1),
cur_sellers AS (SELECT * FROM sellers
    QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY seller_state NULLS LAST,
        seller_zip_code_prefix NULLS LAST) = 1),
base AS (
    SELECT i.order_id, i.order_item_id, i.seller_id, o.order_status, c.customer_state,
           s.seller_state, cc.lat AS customer_lat, cc.lng AS customer_lng,
           sc.lat AS seller_lat, sc.lng AS seller_lng,
           o.order_purchase_timestamp AS p, o.order_delivered_carrier_date AS k,
           o.order_delivered_customer_date AS d, o.order_estimated_delivery_date AS e,
           i.shipping_limit_date AS sl
    FROM cur_items i JOIN cur_orders o ON i.order_id = o.order_id
    LEFT JOIN cur_customers c ON o.customer_id = c.customer_id
    LEFT JOIN centroids cc ON c.customer_zip_code_prefix = cc.zip_code_prefix
    LEFT JOIN cur_sellers s ON i.seller_id = s.seller_id
    LEFT JOIN centroids sc ON s.seller_zip_code_prefix = sc.zip_code_prefix),
perf AS (
    SELECT b.order_id, b.order_item_id, b.seller_id, b.order_status, b.customer_state,
           b.seller_state,
           CAST(CAST(b.d AS DATE) > CAST(b.e AS DATE) AS INTEGER) AS is_delivery_late,
           CAST(b.k > b.sl AS INTEGER) AS is_seller_late,
           {_days('b.k', 'b.p')} AS seller_processing_days,
           {_days('b.d', 'b.k')} AS carrier_transit_days,
           {_days('b.d', 'b.p')} AS total_delivery_days,
           r.avg_review_score,
           {_haversine('b.customer_lat', 'b.customer_lng', 'b.seller_lat', 'b.seller_lng')}
               AS distance_km,
           b.customer_lat, b.customer_lng,
           CAST(b.p AS DATE) AS order_purchase_date,
           CAST(date_trunc('week', CAST(b.p AS DATE)) AS DATE) AS order_purchase_week,
           CAST(date_trunc('month', CAST(b.p AS DATE)) AS DATE) AS order_purchase_month,
           CAST(year(b.p) AS INTEGER) AS order_purchase_year
    FROM base b LEFT JOIN scores r ON b.order_id = r.order_id),
hist AS (
    SELECT seller_id, count(*) AS items, avg(is_seller_late)::DOUBLE AS seller_late_rate,
           avg(seller_processing_days)::DOUBLE AS avg_processing_days
    FROM perf GROUP BY seller_id),
scored AS (
    SELECT p.*, h.seller_late_rate, h.avg_processing_days,
           round(50 * coalesce(h.seller_late_rate, 0)
                 + 30 * least(coalesce(p.distance_km, 0) / 1000.0, 1)
                 + 20 * least(coalesce(h.avg_processing_days, 0) / 5.0, 1), 2) AS risk_score
    FROM perf p LEFT JOIN hist h ON p.seller_id = h.seller_id),
risk AS (
    SELECT order_id, order_item_id, seller_id, customer_state, seller_state, distance_km,
           seller_late_rate, avg_processing_days, risk_score,
           CASE WHEN risk_score >= 60 THEN 'HIGH' WHEN risk_score >= 40 THEN 'MEDIUM'
                ELSE 'LOW' END AS risk_level,
           order_purchase_date, order_purchase_month, order_purchase_year
    FROM scored),
olvl AS (
    SELECT order_id, max(order_status) AS order_status, max(is_delivery_late) AS is_delivery_late,
           max(total_delivery_days) AS total_delivery_days,
           max(seller_processing_days) AS seller_processing_days,
           max(carrier_transit_days) AS carrier_transit_days,
           max(avg_review_score) AS avg_review_score, max(distance_km) AS distance_km,
           max(customer_state) AS customer_state, max(customer_lat) AS customer_lat,
           max(customer_lng) AS customer_lng, max(order_purchase_date) AS order_purchase_date,
           max(order_purchase_week) AS order_purchase_week,
           max(order_purchase_month) AS order_purchase_month,
           max(order_purchase_year) AS order_purchase_year
    FROM perf GROUP BY order_id)
"""

_W = f"WITH {GOLD_CTES}"

SILVER_CURRENT_ORDERS_SQL = f"SELECT * FROM {CURRENT_ORDERS_SQL}"

DELIVERY_TIMINGS_SQL = f"""{_W}
SELECT order_id, order_item_id, seller_processing_days, carrier_transit_days,
       total_delivery_days, is_delivery_late, is_seller_late, order_purchase_date,
       order_purchase_week, order_purchase_month, order_purchase_year FROM perf"""

SHIPPING_DISTANCE_SQL = f"""{_W}
SELECT order_id, order_item_id, distance_km, customer_lat, customer_lng FROM perf"""

PERFORMANCE_FACT_SQL = f"{_W} SELECT * FROM perf"

SELLER_HISTORY_SQL = f"{_W} SELECT * FROM hist"

SELLER_HISTORY_AS_OF_SQL = f"""{_W}
SELECT p.seller_id, count(*) AS items, avg(p.is_seller_late)::DOUBLE AS seller_late_rate,
       avg(p.seller_processing_days)::DOUBLE AS avg_processing_days
FROM perf p JOIN cur_orders o ON p.order_id = o.order_id
WHERE o.order_delivered_carrier_date < TIMESTAMP '2024-07-01 00:00:00'
GROUP BY p.seller_id"""

RISK_FACT_SQL = f"{_W} SELECT * FROM risk"

ORDER_LEVEL_SQL = f"{_W} SELECT * FROM olvl"

AVAILABLE_YEARS_SQL = f"""{_W}
SELECT DISTINCT order_purchase_year AS year FROM perf WHERE order_purchase_year IS NOT NULL
ORDER BY 1 DESC"""

YEARLY_SUMMARY_SQL = f"""{_W}
SELECT order_purchase_year AS year, count(*) AS total_orders,
       {_mean_pct('is_delivery_late')} AS late_rate
FROM olvl WHERE order_purchase_year IS NOT NULL GROUP BY 1 ORDER BY 1"""

LATE_RATE_TREND_SQL = f"""{_W}
SELECT order_purchase_month AS period, count(*) AS total_orders,
       {_mean_pct('is_delivery_late')} AS late_rate
FROM olvl WHERE order_purchase_month IS NOT NULL GROUP BY 1 ORDER BY 1"""

DELIVERY_STATUS_SPLIT_SQL = f"""{_W}
SELECT CASE WHEN is_delivery_late = 1 THEN 'Late Delivery' ELSE 'On Time' END
           AS delivery_status, count(*) AS orders
FROM olvl GROUP BY 1"""

DELAY_REASON_SQL = f"""{_W}
SELECT round(avg(seller_processing_days), 2) AS seller_processing_days,
       round(avg(carrier_transit_days), 2) AS carrier_transit_days,
       round(avg(total_delivery_days), 2) AS total_delivery_days
FROM olvl WHERE is_delivery_late = 1"""

TOP_RISK_SELLERS_SQL = f"""{_W}
SELECT seller_id, count(*) AS total_items, {_mean_pct('is_seller_late')} AS late_rate
FROM perf GROUP BY seller_id HAVING count(*) > 20
ORDER BY late_rate DESC NULLS LAST, seller_id LIMIT 15"""

STATE_RISK_SQL = f"""{_W}
SELECT customer_state, count(*) AS orders, {_mean_pct('is_delivery_late')} AS late_rate,
       round(avg(customer_lat), 4) AS lat, round(avg(customer_lng), 4) AS lng
FROM olvl WHERE customer_lat IS NOT NULL AND customer_lng IS NOT NULL
GROUP BY customer_state ORDER BY late_rate DESC NULLS LAST, customer_state NULLS LAST"""

_BAND_ORDER = """CASE WHEN distance_km < 50 THEN 1 WHEN distance_km < 150 THEN 2
    WHEN distance_km < 300 THEN 3 WHEN distance_km < 600 THEN 4
    WHEN distance_km < 1000 THEN 5 ELSE 6 END"""

DISTANCE_VS_LATE_RATE_SQL = f"""{_W}
SELECT CASE b WHEN 1 THEN '0-50 km' WHEN 2 THEN '50-150 km' WHEN 3 THEN '150-300 km'
           WHEN 4 THEN '300-600 km' WHEN 5 THEN '600-1000 km' ELSE '1000+ km' END
           AS distance_bucket,
       CAST(b AS INTEGER) AS bucket_order, items, late_rate
FROM (SELECT {_BAND_ORDER} AS b, count(*) AS items, {_mean_pct('is_seller_late')} AS late_rate
      FROM perf WHERE distance_km IS NOT NULL GROUP BY 1) ORDER BY bucket_order"""

RISK_LEVEL_TREND_SQL = f"""{_W}
SELECT order_purchase_month AS period, count(*) AS total_items,
       {_pct("count(*) FILTER (WHERE risk_level = 'HIGH')", 'count(*)')} AS high_risk_pct,
       {_pct("count(*) FILTER (WHERE risk_level = 'MEDIUM')", 'count(*)')} AS medium_risk_pct
FROM risk WHERE order_purchase_month IS NOT NULL GROUP BY 1 ORDER BY 1"""

HIGH_RISK_WATCHLIST_SQL = f"""{_W}
SELECT r.order_id, r.seller_id, r.customer_state, r.seller_state, r.distance_km,
       round(r.seller_late_rate * 100, 2) AS seller_late_rate_pct, r.avg_processing_days,
       r.risk_score, r.order_purchase_date, s.order_status
FROM risk r JOIN (SELECT DISTINCT order_id, order_status FROM perf
                  WHERE order_status IS NOT NULL) s ON r.order_id = s.order_id
WHERE r.risk_level = 'HIGH' AND s.order_status NOT IN ('delivered', 'canceled')
ORDER BY r.risk_score DESC, r.order_purchase_date DESC, r.order_id, r.seller_id,
         r.order_item_id
LIMIT 20"""

_KPI = """count(*) FILTER (WHERE {c}) AS {p}total_orders,
       {late} AS {p}late_delivery_rate,
       round(avg(total_delivery_days) FILTER (WHERE {c}), 2) AS {p}avg_delivery_days,
       round(avg(avg_review_score) FILTER (WHERE {c}), 2) AS {p}avg_review_score,
       {dist} AS {p}avg_distance_km"""


def _kpi(cond: str, prefix: str) -> str:
    late = _pct(f"sum(is_delivery_late) FILTER (WHERE {cond})",
                f"count(is_delivery_late) FILTER (WHERE {cond})")
    return _KPI.format(c=cond, p=prefix, late=late, dist=_exact_mean("distance_km", cond))


OVERVIEW_KPIS_SQL = f"""{_W},
y AS (SELECT max(order_purchase_year) AS y FROM perf),
k AS (SELECT {_kpi('order_purchase_year = (SELECT y FROM y)', '')},
             {_kpi('order_purchase_year = (SELECT y FROM y) - 1', 'p_')} FROM olvl),
h AS (SELECT {_pct("count(*) FILTER (WHERE risk_level = 'HIGH')", 'count(*)')}
             AS high_risk_rate
      FROM risk WHERE order_purchase_year = (SELECT y FROM y))
SELECT total_orders, late_delivery_rate, avg_delivery_days, avg_review_score, avg_distance_km,
       high_risk_rate,
       CASE WHEN p_total_orders > 0
            THEN round(late_delivery_rate - p_late_delivery_rate, 2) END
           AS late_delivery_rate_delta,
       CASE WHEN p_total_orders > 0
            THEN round(avg_delivery_days - p_avg_delivery_days, 2) END AS avg_delivery_days_delta,
       CASE WHEN p_total_orders > 0
            THEN round(avg_review_score - p_avg_review_score, 2) END AS avg_review_score_delta
FROM k, h"""

SELLER_LANE_DELAYS_SQL = f"""{_W}
SELECT seller_state, customer_state, count(*) AS items,
       {_mean_pct('is_delivery_late')} AS delivery_late_rate,
       {_mean_pct('is_seller_late')} AS seller_late_rate,
       round(avg(total_delivery_days), 2) AS avg_total_days,
       {_exact_mean('distance_km')} AS avg_distance_km
FROM perf GROUP BY seller_state, customer_state"""

CATEGORY_DELIVERY_PERFORMANCE_SQL = f"""{_W},
prod AS (SELECT product_id, min(product_category_name) AS product_category_name
         FROM products GROUP BY product_id),
eng AS (SELECT product_category_name, min(product_category_name_english) AS english
        FROM category_translation GROUP BY product_category_name),
cat AS (SELECT p.product_id,
               CASE WHEN p.product_category_name IS NOT NULL
                    THEN coalesce(e.english, p.product_category_name) END AS category
        FROM prod p LEFT JOIN eng e ON p.product_category_name = e.product_category_name)
SELECT c.category, count(*) AS items, {_mean_pct('f.is_delivery_late')} AS delivery_late_rate,
       round(avg(f.total_delivery_days), 2) AS avg_total_days,
       round(avg(f.avg_review_score), 2) AS avg_review_score
FROM perf f JOIN cur_items i ON f.order_id = i.order_id AND f.order_item_id = i.order_item_id
LEFT JOIN cat c ON i.product_id = c.product_id
GROUP BY c.category"""

REVIEW_SCORE_BY_LATENESS_SQL = f"""{_W}
SELECT is_delivery_late, count(*) AS orders, count(avg_review_score) AS reviewed,
       round(avg(avg_review_score), 2) AS avg_review_score,
       {_pct('count(*) FILTER (WHERE avg_review_score <= 2)', 'count(avg_review_score)')}
           AS low_score_pct
FROM olvl GROUP BY is_delivery_late"""

ESTIMATED_DELIVERY_ERROR_SQL = f"""
SELECT CAST(date_trunc('month', CAST(order_purchase_timestamp AS DATE)) AS DATE) AS period,
       count(*) AS orders, round(avg(days_early), 2) AS mean_days_early,
       {_pct('count(*) FILTER (WHERE days_early < 0)', 'count(*)')} AS late_pct,
       CAST(greatest(max(-days_early), 0) AS INTEGER) AS max_days_late
FROM (SELECT *, CAST(order_estimated_delivery_date AS DATE)
                - CAST(order_delivered_customer_date AS DATE) AS days_early
      FROM {CURRENT_ORDERS_SQL}
      WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL
        AND order_estimated_delivery_date IS NOT NULL)
GROUP BY 1 ORDER BY 1"""

RISK_SCORE_BACKTEST_SQL = f"""{_W},
hist_before AS (
    SELECT p.seller_id, avg(p.is_seller_late)::DOUBLE AS r,
           avg(p.seller_processing_days)::DOUBLE AS d
    FROM perf p JOIN cur_orders o ON p.order_id = o.order_id
    WHERE o.order_delivered_carrier_date < TIMESTAMP '2024-07-01 00:00:00'
    GROUP BY p.seller_id),
later AS (
    SELECT p.*, round(50 * coalesce(a.r, 0) + 30 * least(coalesce(p.distance_km, 0) / 1000.0, 1)
                      + 20 * least(coalesce(a.d, 0) / 5.0, 1), 2) AS score
    FROM perf p JOIN cur_orders o ON p.order_id = o.order_id
    LEFT JOIN hist_before a ON p.seller_id = a.seller_id
    WHERE o.order_purchase_timestamp >= TIMESTAMP '2024-07-01 00:00:00')
SELECT CASE WHEN score >= 60 THEN 'HIGH' WHEN score >= 40 THEN 'MEDIUM' ELSE 'LOW' END
           AS risk_level,
       count(*) AS items, {_mean_pct('is_delivery_late')} AS delivery_late_rate,
       {_mean_pct('is_seller_late')} AS seller_late_rate
FROM later GROUP BY 1"""

OPEN_ORDER_AGING_SQL = f"""
SELECT order_status,
       CASE WHEN age <= 7 THEN '0-7' WHEN age <= 14 THEN '8-14' WHEN age <= 30 THEN '15-30'
            ELSE '31+' END AS age_band,
       count(*) AS orders,
       count(*) FILTER (WHERE CAST(order_estimated_delivery_date AS DATE) < DATE '2025-01-01')
           AS past_estimate
FROM (SELECT *, floor((epoch_us(TIMESTAMP '2025-01-01 02:00:00')
                       - epoch_us(order_purchase_timestamp)) / 86400000000.0) AS age
      FROM {CURRENT_ORDERS_SQL}
      WHERE order_status IS NOT NULL
        AND order_status NOT IN ('delivered', 'canceled', 'unavailable')
        AND order_purchase_timestamp IS NOT NULL
        AND order_purchase_timestamp <= TIMESTAMP '2025-01-01 02:00:00')
GROUP BY 1, 2"""

PAYMENT_MIX_BY_LATENESS_SQL = f"""{_W},
cur_pay AS (SELECT * FROM order_payments
            QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential
                                       ORDER BY payment_type NULLS LAST,
                                                payment_installments NULLS LAST,
                                                payment_value NULLS LAST) = 1),
pay AS (SELECT m.order_id, f.payment_type, m.inst
        FROM (SELECT order_id, max(payment_installments) AS inst FROM cur_pay GROUP BY 1) m
        LEFT JOIN (SELECT order_id, payment_type FROM cur_pay WHERE payment_sequential IS NOT NULL
                   QUALIFY row_number() OVER (PARTITION BY order_id
                                              ORDER BY payment_sequential) = 1) f
          ON m.order_id = f.order_id)
SELECT coalesce(p.payment_type, 'unknown') AS payment_type,
       CASE WHEN p.inst <= 1 THEN '1' WHEN p.inst <= 3 THEN '2-3' WHEN p.inst <= 6 THEN '4-6'
            WHEN p.inst IS NOT NULL THEN '7+' ELSE 'unknown' END AS instalment_band,
       count(*) AS orders, {_mean_pct('o.is_delivery_late')} AS late_rate,
       round(avg(o.total_delivery_days), 2) AS avg_total_days
FROM olvl o LEFT JOIN pay p ON o.order_id = p.order_id
GROUP BY 1, 2"""

FREIGHT_SHARE_BY_DISTANCE_SQL = f"""{_W}
SELECT CASE b WHEN 1 THEN '0-50 km' WHEN 2 THEN '50-150 km' WHEN 3 THEN '150-300 km'
           WHEN 4 THEN '300-600 km' WHEN 5 THEN '600-1000 km' ELSE '1000+ km' END
           AS distance_bucket,
       CAST(b AS INTEGER) AS bucket_order, items, avg_freight, freight_share_pct
FROM (SELECT {_BAND_ORDER.replace('distance_km', 'f.distance_km')} AS b, count(*) AS items,
             CASE WHEN count(i.freight_value) = 0 THEN NULL ELSE
                  CAST(round(CAST(sum(i.freight_value) AS DECIMAL(38, 10))
                             / count(i.freight_value), 2) AS DOUBLE) END AS avg_freight,
             CAST(round(CAST(sum(i.freight_value) AS DECIMAL(38, 10)) * 100 / sum(i.price), 2)
                  AS DOUBLE) AS freight_share_pct
      FROM perf f JOIN cur_items i
        ON f.order_id = i.order_id AND f.order_item_id = i.order_item_id
      WHERE f.distance_km IS NOT NULL AND i.price > 0 AND i.freight_value IS NOT NULL
      GROUP BY 1)
ORDER BY bucket_order"""

SELLER_SCORECARD_SQL = f"""{_W}
SELECT p.seller_id, max(p.seller_state) AS seller_state, count(*) AS items,
       count(DISTINCT p.order_id) AS orders,
       {_mean_pct('p.is_seller_late')} AS seller_late_rate,
       {_mean_pct('p.is_delivery_late')} AS delivery_late_rate,
       round(avg(p.avg_review_score), 2) AS avg_review_score,
       round(avg(p.seller_processing_days), 2) AS avg_processing_days,
       max(h.high_risk_pct) AS high_risk_pct
FROM perf p LEFT JOIN (
    SELECT seller_id, {_pct("count(*) FILTER (WHERE risk_level = 'HIGH')", 'count(*)')}
           AS high_risk_pct
    FROM risk GROUP BY seller_id) h ON p.seller_id IS NOT DISTINCT FROM h.seller_id
GROUP BY p.seller_id"""

LATE_TREND_SUMMARY_SQL = f"""
WITH t AS ({LATE_RATE_TREND_SQL})
SELECT (SELECT max(period) FROM t) AS latest_period,
       CASE WHEN (SELECT count(*) FROM t) = 0 THEN 0.0
            ELSE (SELECT late_rate FROM t ORDER BY period DESC LIMIT 1) END AS latest_late_rate,
       CASE WHEN (SELECT count(*) FROM t) = 0 THEN 0.0
            ELSE (SELECT round(avg(late_rate), 1) FROM t) END AS mean_monthly_late_rate"""

LATE_SHARE_SQL = f"""
WITH s AS ({DELIVERY_STATUS_SPLIT_SQL}),
c AS (SELECT coalesce(sum(orders), 0) AS total_orders,
             coalesce(sum(orders) FILTER (WHERE delivery_status = 'Late Delivery'), 0)
                 AS late_orders FROM s)
SELECT CAST(total_orders AS BIGINT) AS total_orders, CAST(late_orders AS BIGINT) AS late_orders,
       coalesce({_pct('late_orders', 'total_orders', 1)}, 0.0) AS late_share_pct FROM c"""

YOY_DIRECTION_SQL = f"""
SELECT CAST((SELECT max(year) FROM ({AVAILABLE_YEARS_SQL})) AS INTEGER) AS year,
       late_delivery_rate_delta,
       CASE WHEN late_delivery_rate_delta IS NULL THEN NULL
            WHEN late_delivery_rate_delta > 0 THEN 'up' ELSE 'down' END AS direction
FROM ({OVERVIEW_KPIS_SQL})"""

RISK_MOMENTUM_SQL = f"""
WITH t AS (SELECT *, row_number() OVER (ORDER BY period) AS n FROM ({RISK_LEVEL_TREND_SQL})),
c AS (SELECT count(*) AS c FROM t),
v AS (SELECT (SELECT high_risk_pct FROM t WHERE n = (SELECT c FROM c)) AS latest,
             (SELECT high_risk_pct FROM t WHERE n = greatest((SELECT c FROM c) - 3, 1))
                 AS earlier),
r AS (SELECT coalesce(latest, 0.0) AS latest, coalesce(round(latest - earlier, 1), 0.0) AS ch,
             latest AS raw FROM v)
SELECT latest AS latest_high_risk_pct, ch AS change_pct,
       CASE WHEN ch > 0 THEN 'up' WHEN ch < 0 THEN 'down' ELSE 'stable' END AS direction,
       coalesce(raw > 15, false) AS above_threshold
FROM r"""

DOMINANT_DELAY_STAGE_SQL = f"""
SELECT seller_processing_days, carrier_transit_days,
       CASE WHEN seller_processing_days > carrier_transit_days THEN 'seller' ELSE 'carrier' END
           AS dominant_stage
FROM ({DELAY_REASON_SQL})"""

SELLER_ALERTS_SQL = f"""
WITH t AS ({TOP_RISK_SELLERS_SQL}),
w AS (SELECT * FROM t ORDER BY late_rate DESC NULLS LAST, seller_id LIMIT 1)
SELECT w.seller_id AS worst_seller_id, w.late_rate AS worst_late_rate,
       w.total_items AS worst_total_items,
       (SELECT count(*) FROM t WHERE late_rate > 25) AS sellers_over_threshold
FROM w"""

GEO_HOTSPOTS_SQL = f"""
WITH b AS (SELECT * FROM ({DISTANCE_VS_LATE_RATE_SQL}) ORDER BY bucket_order DESC LIMIT 1),
s AS (SELECT * FROM ({STATE_RISK_SQL})
      ORDER BY late_rate DESC NULLS LAST, customer_state NULLS LAST LIMIT 1)
SELECT b.distance_bucket AS farthest_bucket, b.late_rate AS farthest_late_rate,
       s.customer_state AS worst_state, s.late_rate AS worst_state_late_rate
FROM b, s"""

APPROVAL_DELAY_BY_PAYMENT_SQL = f"""
WITH cur_pay AS (SELECT * FROM order_payments
                 QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential
                                            ORDER BY payment_type NULLS LAST,
                                                     payment_installments NULLS LAST,
                                                     payment_value NULLS LAST) = 1),
main AS (SELECT order_id, payment_type FROM cur_pay WHERE payment_sequential IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY payment_sequential) = 1),
o AS (SELECT CAST(date_trunc('month', CAST(c.order_purchase_timestamp AS DATE)) AS DATE)
                 AS period,
             coalesce(m.payment_type, 'unknown') AS payment_type,
             CASE WHEN c.order_approved_at >= c.order_purchase_timestamp
                  THEN (epoch_us(c.order_approved_at) - epoch_us(c.order_purchase_timestamp))
                       / 3600000000.0 END AS h
      FROM {CURRENT_ORDERS_SQL} c LEFT JOIN main m ON c.order_id = m.order_id
      WHERE c.order_purchase_timestamp IS NOT NULL)
SELECT period, payment_type, count(*) AS orders, count(h) AS approved,
       round(avg(h), 2) AS avg_approval_hours,
       {_pct('count(*) FILTER (WHERE h > 24)', 'count(h)')} AS approved_after_24h_pct
FROM o GROUP BY period, payment_type"""

REPEAT_CUSTOMER_LATENESS_SQL = f"""
WITH o AS (
    SELECT order_id, coalesce(u, c.customer_id) AS person, order_purchase_timestamp AS p,
           order_delivered_customer_date AS d,
           CAST(CAST(order_delivered_customer_date AS DATE)
                > CAST(order_estimated_delivery_date AS DATE) AS INTEGER) AS late
    FROM {CURRENT_ORDERS_SQL} c
    LEFT JOIN (SELECT customer_id, min(customer_unique_id) AS u FROM customers GROUP BY 1) k
      ON c.customer_id = k.customer_id),
again AS (
    SELECT DISTINCT a.person, a.late FROM o a JOIN o b
      ON a.person = b.person AND a.order_id <> b.order_id AND b.p > a.d
    WHERE a.late IS NOT NULL)
SELECT x.late AS is_delivery_late, count(*) AS persons, count(y.person) AS reordered,
       100.0 * count(y.person) / count(*) AS reorder_pct
FROM (SELECT DISTINCT person, late FROM o WHERE late IS NOT NULL) x
LEFT JOIN again y ON x.person = y.person AND x.late = y.late
GROUP BY 1"""


def _clean_state(c: str) -> str:
    return rf"nullif(regexp_replace(upper({c}), '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g'), '')"


def _clean_city(c: str) -> str:
    return (rf"nullif(trim(regexp_replace(lower(strip_accents(split_part({c}, '/', 1))), "
            rf"'[\s\p{{Z}}]+', ' ', 'g')), '')")


def _usual(value: str) -> str:
    return f"""(SELECT zip, v FROM (
        SELECT geolocation_zip_code_prefix AS zip, {value} AS v, count(*) AS n
        FROM geolocation GROUP BY 1, 2) WHERE v IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY zip ORDER BY n DESC, v) = 1)"""


def _party(party: str) -> str:
    return f"""SELECT DISTINCT '{party}' AS party, {party}_id AS party_id,
        coalesce({_clean_city(party + '_city')}, c.v) AS city,
        coalesce({_clean_state(party + '_state')}, s.v) AS state
    FROM {party}s p
    LEFT JOIN {_usual(_clean_city('geolocation_city'))} c ON p.{party}_zip_code_prefix = c.zip
    LEFT JOIN {_usual(_clean_state('geolocation_state'))} s ON p.{party}_zip_code_prefix = s.zip"""


CLEAN_PLACES_SQL = f"{_party('customer')} UNION ALL {_party('seller')}"

LATE_REVIEW_WORDS_SQL = rf"""
WITH texts AS (
    SELECT row_number() OVER () AS id, review_comment_title AS t, review_comment_message AS m,
           CAST(order_delivered_customer_date AS DATE)
               > CAST(order_estimated_delivery_date AS DATE) AS late
    FROM {CURRENT_REVIEWS_SQL} r JOIN {CURRENT_ORDERS_SQL} o ON r.order_id = o.order_id
    WHERE coalesce(review_comment_title, review_comment_message) IS NOT NULL
      AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL),
words AS (
    SELECT DISTINCT id, late, unnest(regexp_extract_all(nfc_normalize(lower(
        concat_ws(' ', t, m))), '\p{{L}}+')) AS word FROM texts),
counts AS (
    SELECT word, count(*) FILTER (WHERE late) AS late_reviews,
           count(*) FILTER (WHERE NOT late) AS punctual_reviews FROM words GROUP BY 1),
shares AS (
    SELECT *, late_reviews / nullif((SELECT count(*) FROM texts WHERE late), 0)::DOUBLE AS late_share,
           punctual_reviews / nullif((SELECT count(*) FROM texts WHERE NOT late), 0)::DOUBLE
               AS punctual_share FROM counts)
SELECT *, late_share / nullif(punctual_share, 0) AS lift FROM shares"""

LOWER_RISK_SELLER_SQL = f"""{_W},
open_items AS (
    SELECT r.order_id, r.order_item_id, r.seller_id, r.risk_score, i.product_id, c.lat, c.lng
    FROM risk r JOIN cur_orders o ON r.order_id = o.order_id
    JOIN cur_items i ON r.order_id = i.order_id AND r.order_item_id IS NOT DISTINCT FROM i.order_item_id
    LEFT JOIN cur_customers u ON o.customer_id = u.customer_id
    LEFT JOIN centroids c ON u.customer_zip_code_prefix = c.zip_code_prefix
    WHERE r.risk_level = 'HIGH' AND o.order_status NOT IN ('delivered', 'canceled')
      AND o.order_delivered_carrier_date IS NULL),
offers AS (
    SELECT DISTINCT i.product_id, i.seller_id AS other, h.seller_late_rate AS late,
           h.avg_processing_days AS days, c.lat AS other_lat, c.lng AS other_lng
    FROM cur_items i JOIN cur_orders o ON i.order_id = o.order_id
    JOIN hist h ON i.seller_id = h.seller_id JOIN cur_sellers s ON i.seller_id = s.seller_id
    JOIN centroids c ON s.seller_zip_code_prefix = c.zip_code_prefix
    WHERE h.seller_late_rate IS NOT NULL AND h.avg_processing_days IS NOT NULL),
options AS (
    SELECT a.order_id, a.order_item_id, b.other, b.late, b.days,
           {_haversine('a.lat', 'a.lng', 'b.other_lat', 'b.other_lng')} AS km
    FROM open_items a JOIN offers b ON a.product_id = b.product_id AND a.seller_id <> b.other
    WHERE a.lat IS NOT NULL),
ranked AS (
    SELECT *, round(50 * late + 30 * least(km / 1000.0, 1) + 20 * least(days / 5.0, 1), 2) AS score,
           count(*) OVER (PARTITION BY order_id, order_item_id) AS n FROM options
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY score, other) = 1)
SELECT a.order_id, a.order_item_id, a.seller_id, a.risk_score, coalesce(r.n, 0) AS alternatives,
       CASE WHEN r.score < a.risk_score THEN r.other END AS best_seller_id,
       CASE WHEN r.score < a.risk_score THEN r.score END AS best_score,
       CASE WHEN r.score < a.risk_score THEN r.km END AS best_distance_km
FROM open_items a LEFT JOIN ranked r
  ON a.order_id = r.order_id AND a.order_item_id IS NOT DISTINCT FROM r.order_item_id"""



def _hub_placement(k: int = 5) -> str:
    """Each step compares all places with all demand, given the distances left by the steps before."""
    def km(a: str, b: str) -> str:
        return _haversine(f"{a}.lat", f"{a}.lng", f"{b}.lat", f"{b}.lng").removeprefix("round(").removesuffix(", 2)")
    steps = [f"""{_W}, left0 AS (
        SELECT c.lat, c.lng, count(*) AS n, 1e9 AS km, 0 AS hub
        FROM cur_orders o JOIN cur_customers u ON o.customer_id = u.customer_id
        JOIN centroids c ON u.customer_zip_code_prefix = c.zip_code_prefix GROUP BY ALL)"""]
    for i in range(1, k + 1):
        taken = "".join(f" AND p.zip_code_prefix <> (SELECT zip_code_prefix FROM hub{j})" for j in range(1, i))
        steps.append(f"""hub{i} AS MATERIALIZED (
            SELECT {i} AS step, p.zip_code_prefix, p.lat, p.lng, sum(d.n * least(d.km, {km('p', 'd')})) / sum(d.n) AS mean_km
            FROM centroids p, left{i - 1} d WHERE true{taken} GROUP BY ALL ORDER BY round(mean_km, 9), 2 LIMIT 1)""")
        steps.append(f"""left{i} AS MATERIALIZED (
            SELECT d.lat, d.lng, d.n, least(d.km, {km('h', 'd')}) AS km,
                   CASE WHEN {km('h', 'd')} < d.km THEN {i} ELSE d.hub END AS hub FROM left{i - 1} d, hub{i} h)""")
    hubs = " UNION ALL ".join(f"SELECT * FROM hub{i}" for i in range(1, k + 1))
    return ", ".join(steps) + f"""
        SELECT h.*, CAST(coalesce((SELECT sum(n) FROM left{k} WHERE hub = h.step), 0) AS BIGINT) AS orders FROM ({hubs}) h"""


HUB_PLACEMENT_SQL = _hub_placement()

PAYMENT_RECONCILIATION_SQL = f"""
WITH o AS {CURRENT_ORDERS_SQL},
i AS (SELECT order_id, CASE WHEN count(*) = count(price + freight_value) THEN sum(price + freight_value) END AS due
      FROM {CURRENT_ITEMS_SQL} GROUP BY 1),
p AS (SELECT order_id, coalesce(sum(payment_value), 0) AS paid FROM (SELECT * FROM order_payments
      QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential) = 1) GROUP BY 1),
ids AS (SELECT order_id FROM o UNION SELECT order_id FROM i UNION SELECT order_id FROM p)
SELECT ids.order_id, o.order_status, i.due, coalesce(p.paid, 0) AS paid, coalesce(p.paid, 0) - i.due AS difference,
       CASE WHEN o.order_id IS NULL THEN 'no order' WHEN i.order_id IS NULL THEN 'no items' WHEN i.due IS NULL THEN 'unknown'
            WHEN coalesce(p.paid, 0) = i.due THEN 'paid' WHEN coalesce(p.paid, 0) = 0 THEN 'unpaid'
            WHEN p.paid < i.due THEN 'underpaid' ELSE 'overpaid' END AS outcome
FROM ids LEFT JOIN o USING (order_id) LEFT JOIN i USING (order_id) LEFT JOIN p USING (order_id)"""

LATE_RATE_DRIVERS_SQL = f"""{_W},
newest AS (SELECT max(order_purchase_year) AS y FROM perf),
known AS (
    SELECT o.*, o.order_purchase_year = y AS is_new,
           (SELECT CASE WHEN count(DISTINCT seller_id) > 1 THEN 'several' ELSE min(seller_id) END
            FROM perf p WHERE p.order_id = o.order_id) AS seller,
           CASE WHEN distance_km < 50 THEN '0-50 km' WHEN distance_km < 150 THEN '50-150 km' WHEN distance_km < 300 THEN '150-300 km'
                WHEN distance_km < 600 THEN '300-600 km' WHEN distance_km < 1000 THEN '600-1000 km'
                WHEN distance_km IS NOT NULL THEN '1000+ km' END AS distance
    FROM olvl o, newest WHERE order_purchase_year IN (y - 1, y) AND is_delivery_late IS NOT NULL),
parts AS (SELECT 'seller' AS dimension, seller AS segment, is_new, is_delivery_late AS late FROM known
          UNION ALL SELECT 'customer_state', customer_state, is_new, is_delivery_late FROM known
          UNION ALL SELECT 'distance', distance, is_new, is_delivery_late FROM known),
counted AS (
    SELECT dimension, segment, count(*) FILTER (WHERE NOT is_new) AS n0, count(*) FILTER (WHERE NOT is_new AND late = 1) AS l0,
           count(*) FILTER (WHERE is_new) AS n1, count(*) FILTER (WHERE is_new AND late = 1) AS l1 FROM parts GROUP BY 1, 2),
whole AS (SELECT count(*) FILTER (WHERE NOT is_new) AS t0, count(*) FILTER (WHERE is_new) AS t1,
                 100.0 * avg(is_delivery_late) FILTER (WHERE NOT is_new) AS w0, 100.0 * avg(is_delivery_late) FILTER (WHERE is_new) AS w1
          FROM known),
rated AS (SELECT *, CASE WHEN n0 > 0 THEN 100.0 * l0 / n0 ELSE 100.0 * l1 / n1 END AS r0,
                 CASE WHEN n1 > 0 THEN 100.0 * l1 / n1 ELSE 100.0 * l0 / n0 END AS r1 FROM counted)
SELECT dimension, segment, n0 AS orders_before, l0 AS late_before, n1 AS orders_after, l1 AS late_after,
       round((n0 / t0 + n1 / t1) / 2 * (r1 - r0), 6) AS rate_effect,
       round((n1 / t1 - n0 / t0) * ((r0 + r1) / 2 - (w0 + w1) / 2), 6) AS mix_effect
FROM rated, whole WHERE t0 > 0 AND t1 > 0"""

PURCHASE_TIME_FEATURES_SQL = f"""{_W},
timed AS (SELECT f.*, o.order_purchase_timestamp AS bought, o.order_delivered_carrier_date AS carrier,
                 o.order_delivered_customer_date AS delivered
          FROM perf f JOIN cur_orders o USING (order_id) WHERE o.order_purchase_timestamp IS NOT NULL),
of_seller AS (
    SELECT t.order_id, t.order_item_id, count(*) FILTER (WHERE e.carrier < t.bought) AS handovers,
           avg(e.is_seller_late) FILTER (WHERE e.carrier < t.bought) AS late,
           avg(e.seller_processing_days) FILTER (WHERE e.carrier < t.bought) AS days,
           count(*) FILTER (WHERE e.bought >= t.bought - INTERVAL 14 DAY AND (e.carrier IS NULL OR e.carrier >= t.bought)) AS waiting
    FROM timed t JOIN timed e ON e.seller_id = t.seller_id AND e.bought < t.bought GROUP BY 1, 2),
of_state AS (
    SELECT t.order_id, t.order_item_id, avg(e.is_delivery_late) AS late
    FROM timed t JOIN timed e ON e.customer_state IS NOT DISTINCT FROM t.customer_state
     AND e.bought < t.bought AND e.delivered < t.bought GROUP BY 1, 2)
SELECT t.order_id, t.order_item_id, t.seller_id, coalesce(s.handovers, 0) AS seller_handovers, s.late AS seller_late_rate,
       s.days AS seller_processing_days, coalesce(s.waiting, 0) AS seller_open_items, d.late AS state_late_rate,
       t.distance_km, t.order_purchase_date, t.is_delivery_late
FROM timed t LEFT JOIN of_seller s USING (order_id, order_item_id) LEFT JOIN of_state d USING (order_id, order_item_id)"""

DELIVERY_SQL = {
    "hub_placement": HUB_PLACEMENT_SQL,
    "lower_risk_seller": LOWER_RISK_SELLER_SQL,
    "silver_current_rows": SILVER_CURRENT_ORDERS_SQL,
    "zip_centroids": ZIP_CENTROIDS_SQL,
    "order_review_scores": ORDER_REVIEW_SCORES_SQL,
    "delivery_timings": DELIVERY_TIMINGS_SQL,
    "shipping_distance": SHIPPING_DISTANCE_SQL,
    "delivery_performance_fact": PERFORMANCE_FACT_SQL,
    "seller_history": SELLER_HISTORY_SQL,
    "seller_history_as_of": SELLER_HISTORY_AS_OF_SQL,
    "delivery_risk_fact": RISK_FACT_SQL,
    "order_level_rollup": ORDER_LEVEL_SQL,
    "available_years": AVAILABLE_YEARS_SQL,
    "yearly_summary": YEARLY_SUMMARY_SQL,
    "late_rate_trend": LATE_RATE_TREND_SQL,
    "delivery_status_split": DELIVERY_STATUS_SPLIT_SQL,
    "delay_reason": DELAY_REASON_SQL,
    "top_risk_sellers": TOP_RISK_SELLERS_SQL,
    "state_risk": STATE_RISK_SQL,
    "distance_vs_late_rate": DISTANCE_VS_LATE_RATE_SQL,
    "risk_level_trend": RISK_LEVEL_TREND_SQL,
    "high_risk_watchlist": HIGH_RISK_WATCHLIST_SQL,
    "overview_kpis": OVERVIEW_KPIS_SQL,
    "seller_lane_delays": SELLER_LANE_DELAYS_SQL,
    "category_delivery_performance": CATEGORY_DELIVERY_PERFORMANCE_SQL,
    "review_score_by_lateness": REVIEW_SCORE_BY_LATENESS_SQL,
    "estimated_delivery_error": ESTIMATED_DELIVERY_ERROR_SQL,
    "risk_score_backtest": RISK_SCORE_BACKTEST_SQL,
    "open_order_aging": OPEN_ORDER_AGING_SQL,
    "payment_mix_by_lateness": PAYMENT_MIX_BY_LATENESS_SQL,
    "freight_share_by_distance": FREIGHT_SHARE_BY_DISTANCE_SQL,
    "seller_scorecard": SELLER_SCORECARD_SQL,
    "approval_delay_by_payment": APPROVAL_DELAY_BY_PAYMENT_SQL,
    "late_trend_summary": LATE_TREND_SUMMARY_SQL,
    "late_share": LATE_SHARE_SQL,
    "yoy_direction": YOY_DIRECTION_SQL,
    "risk_momentum": RISK_MOMENTUM_SQL,
    "dominant_delay_stage": DOMINANT_DELAY_STAGE_SQL,
    "seller_alerts": SELLER_ALERTS_SQL,
    "geo_hotspots": GEO_HOTSPOTS_SQL,
    "repeat_customer_lateness": REPEAT_CUSTOMER_LATENESS_SQL,
    "clean_places": CLEAN_PLACES_SQL,
    "late_review_words": LATE_REVIEW_WORDS_SQL,
    "payment_reconciliation": PAYMENT_RECONCILIATION_SQL,
    "late_rate_drivers": LATE_RATE_DRIVERS_SQL,
    "purchase_time_features": PURCHASE_TIME_FEATURES_SQL,
}

"""Hand-built cases for the silver, gold and analytics semantics."""

from pyspark.sql import functions as F

from builders import frame, item, order, silver
from parcelflow.functions import haversine_km, pct
from parcelflow.operators import analytics as A
from parcelflow.operators import gold as G
from parcelflow.operators.silver import current_rows, latest_per_key


def _runs(spark, rows=()):
    return frame(spark, "load_runs", list(rows))


def test_latest_batch_wins_and_ties_go_to_lowest_product(spark):
    rows = [item("o1", 1, product="p9", batch="20240301T020000"),
            item("o1", 1, product="p5", batch="20240302T020000"),
            item("o1", 1, product="p3", batch="20240302T020000"),
            item("o1", 1, product=None, batch="20240302T020000")]
    cur = current_rows(frame(spark, "order_items", rows), _runs(spark), "order_items").collect()
    assert [(r.product_id, r.batch_id) for r in cur] == [("p3", "20240302T020000")]


def test_uncommitted_batch_is_ignored_but_failed_then_retried_counts(spark):
    rows = [order("o1", status="shipped", batch="20240301T020000"),
            order("o1", status="delivered", batch="20240302T020000"),
            order("o2", status="created", batch="20240303T020000")]
    runs = _runs(spark, [
        {"run_id": 1, "batch_id": "20240302T020000", "table_name": "shop_orders",
         "status": "FAILED"},
        {"run_id": 2, "batch_id": "20240302T020000", "table_name": "shop_orders",
         "status": "SUCCESS"},
        {"run_id": 3, "batch_id": "20240303T020000", "table_name": "shop_orders",
         "status": "RUNNING"}])
    cur = current_rows(frame(spark, "shop_orders", rows), runs, "shop_orders").collect()
    assert [(r.order_id, r.order_status) for r in cur] == [("o1", "delivered")]


def test_null_keys_group_together(spark):
    df = spark.createDataFrame([(None, "a", "b1"), (None, "b", "b2"), ("k", "c", "b1")],
                               "k string, v string, batch_id string")
    out = sorted(latest_per_key(df, ("k",), ("v",)).collect(), key=lambda r: str(r.k))
    assert [(r.k, r.v) for r in out] == [(None, "b"), ("k", "c")]


def test_farthest_item_gives_order_distance(spark):
    s = silver(spark, [order("o1")], [item("o1", 1, seller="s1"), item("o1", 2, seller="s2")],
               sellers=[{"seller_id": "s1", "seller_zip_code_prefix": 1000},
                        {"seller_id": "s2", "seller_zip_code_prefix": 2000}])
    perf = G.performance_fact(s)
    dists = sorted(r.distance_km for r in perf.collect())
    assert dists[0] == 0.0 and dists[1] > 300
    lvl = A.order_level(perf).collect()
    assert len(lvl) == 1 and lvl[0].distance_km == dists[1]


def test_missing_seller_centroid_gives_null_distance_and_one_row_per_item(spark):
    s = silver(spark, [order("o1")], [item("o1", 1)],
               reviews=[{"review_id": "r1", "order_id": "o1", "review_score": 4,
                         "batch_id": "b"},
                        {"review_id": "r2", "order_id": "o1", "review_score": 2,
                         "batch_id": "b"},
                        {"review_id": "r3", "order_id": "o1", "review_score": 6,
                         "batch_id": "b"}],
               geo=[{"geolocation_zip_code_prefix": 1000, "geolocation_lat": -23.5,
                     "geolocation_lng": -46.6}] * 3)
    rows = G.performance_fact(s).collect()
    assert len(rows) == 1
    assert rows[0].distance_km is None
    assert rows[0].avg_review_score == 3.0
    assert rows[0].customer_lat == -23.5


def test_timings_and_flags(spark):
    s = silver(spark, [order("o1", purchase="2024-03-01 00:00:00", carrier="2024-03-04 12:00:00",
                             delivered="2024-03-10 23:00:00", estimate="2024-03-10 00:00:00")],
               [item("o1", 1, limit="2024-03-04 12:00:00")])
    r = G.delivery_timings(s).collect()[0]
    assert r.seller_processing_days == 3.5
    assert r.total_delivery_days == 9 + 23 / 24
    assert r.is_delivery_late == 0 and r.is_seller_late == 0
    assert str(r.order_purchase_week) == "2024-02-26"
    assert str(r.order_purchase_month) == "2024-03-01"


def test_changes_use_rounded_values(spark):
    orders, items = [], []
    for i, late in enumerate([1, 0, 0]):
        oid = f"a{i}"
        orders.append(order(oid, purchase="2023-05-01 10:00:00",
                            delivered="2023-05-20 00:00:00" if late else "2023-05-05 00:00:00",
                            estimate="2023-05-10 00:00:00", carrier="2023-05-02 00:00:00"))
        items.append(item(oid))
    for i, late in enumerate([1, 1, 0]):
        oid = f"b{i}"
        orders.append(order(oid, purchase="2024-05-01 10:00:00",
                            delivered="2024-05-20 00:00:00" if late else "2024-05-05 00:00:00",
                            estimate="2024-05-10 00:00:00", carrier="2024-05-02 00:00:00"))
        items.append(item(oid))
    perf = G.performance_fact(silver(spark, orders, items))
    risk = G.risk_fact(perf)
    k = A.overview_kpis(perf, risk, "latest").collect()[0]
    assert k.late_delivery_rate == 66.67 and k.late_delivery_rate_delta == 33.34
    k_all = A.overview_kpis(perf, risk, "all").collect()[0]
    assert k_all.total_orders == 6 and k_all.late_delivery_rate_delta is None
    first = A.overview_kpis(perf, risk, 2023).collect()[0]
    assert first.total_orders == 3 and first.late_delivery_rate_delta is None
    none = A.overview_kpis(perf, risk, 1990).collect()[0]
    assert none.total_orders == 0 and none.late_delivery_rate is None


def test_watchlist_keeps_only_open_orders(spark):
    rows = []
    for oid, status in [("d", "delivered"), ("c", "canceled"), ("s", "shipped"), ("n", None)]:
        rows.append(order(oid, status=status, carrier="2024-03-09 10:00:00"))
    items = [item(o["order_id"], limit="2024-03-01 11:00:00") for o in rows]
    s = silver(spark, rows, items, sellers=[{"seller_id": "s1", "seller_zip_code_prefix": 9}])
    perf = G.performance_fact(s)
    risk = G.risk_fact(perf, model=G.RiskModel(high_from=0.0))
    out = A.high_risk_watchlist(risk, perf).collect()
    assert [r.order_id for r in out] == ["s"]


def test_seller_volume_threshold_is_strict(spark):
    rows = [("a", i) for i in range(20)] + [("b", i) for i in range(21)]
    perf = spark.createDataFrame([(s, 1, 2024) for s, _ in rows],
                                 "seller_id string, is_seller_late int, order_purchase_year int")
    out = A.top_risk_sellers(perf).collect()
    assert [r.seller_id for r in out] == ["b"]


def test_distance_bands_include_lower_bound(spark):
    perf = spark.createDataFrame([(49.99, 1), (50.0, 0), (1000.0, 1), (None, 1)],
                                 "distance_km double, is_seller_late int")
    perf = perf.withColumn("order_purchase_year", F.lit(2024))
    out = A.distance_vs_late_rate(perf).collect()
    assert [(r.bucket_order, r.distance_bucket, r.items) for r in out] == [
        (1, "0-50 km", 1), (2, "50-150 km", 1), (6, "1000+ km", 1)]


def test_exact_half_up_rates(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 0)], "a long, b long")
    assert [r.p for r in df.select(pct("a", "b").alias("p")).collect()] == [
        12.5, 33.33, 66.67, None]


def test_haversine_known_distance(spark):
    df = spark.createDataFrame([(-23.55, -46.63, -22.91, -43.17)], "a double, b double, "
                                                                   "c double, d double")
    d = df.select(haversine_km("a", "b", "c", "d").alias("d")).first().d
    assert 355 < d < 362

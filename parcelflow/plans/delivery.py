"""Delivery jobs over a source folder: silver rows, gold facts and analytics.

Each job takes ``(spark, source_dir)`` and returns a lazy DataFrame built
from the tables stored there; the caller decides when to run it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators import alternatives
from parcelflow.operators import analytics as A
from parcelflow.operators import drivers
from parcelflow.operators import findings as Fd
from parcelflow.operators import gold as G
from parcelflow.operators import hubs
from parcelflow.operators import insights as I
from parcelflow.operators import models as M
from parcelflow.operators import sketches as K
from parcelflow.operators import payments
from parcelflow.operators import places as P
from parcelflow.operators import purchase_features
from parcelflow.operators import review_words as W
from parcelflow.operators.silver import current_full, current_rows
from parcelflow.plans.refresh import build_facts, read_facts, write_whole
from parcelflow.session import new_work_dir
from parcelflow.sources.tables import Tables
from parcelflow.sources.yearly import write_years

# Cut-off of the point-in-time seller history and the risk back-test.
DEFAULT_AS_OF = "2024-07-01 00:00:00"


def silver(spark: SparkSession, source_dir: str) -> G.Silver:
    return G.Silver.from_tables(Tables(spark, source_dir))


def performance(spark: SparkSession, source_dir: str, gold_dir: str | None = None) -> DataFrame:
    """The performance fact stored in ``gold_dir``, or else computed within the query."""
    if gold_dir is not None:
        return read_facts(spark, gold_dir)[0]
    return G.performance_fact(silver(spark, source_dir))


def facts(spark: SparkSession, source_dir: str, gold_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Both facts stored in ``gold_dir``, or else a newly written performance fact and its scores.

    Written facts are read by column and year, and a lost executor replays
    from the files rather than from the sources.
    """
    if gold_dir is not None:
        return read_facts(spark, gold_dir)
    work = new_work_dir(spark, "facts")
    perf = write_years(performance(spark, source_dir), f"{work}/performance")
    return perf, G.risk_fact(perf, write_whole(G.seller_history(perf), f"{work}/seller_history"))


def silver_current_rows(spark: SparkSession, source_dir: str, table: str = "shop_orders"):
    """Latest committed row per key of an incremental table."""
    t = Tables(spark, source_dir)
    return current_rows(t[table], t.load_runs, table)


def zip_centroids(spark: SparkSession, source_dir: str):
    return G.zip_centroids(Tables(spark, source_dir).geolocation)


def order_review_scores(spark: SparkSession, source_dir: str):
    return G.order_review_scores(silver(spark, source_dir).reviews)


def delivery_timings(spark: SparkSession, source_dir: str):
    return G.delivery_timings(silver(spark, source_dir))


def shipping_distance(spark: SparkSession, source_dir: str):
    return G.shipping_distance(silver(spark, source_dir))


def delivery_performance_fact(spark: SparkSession, source_dir: str, gold_dir: str | None = None):
    """Writes the performance fact as Parquet by purchase year and returns it as written."""
    root = gold_dir or new_work_dir(spark, "gold")
    return write_years(performance(spark, source_dir), f"{root}/performance")


def seller_history(spark: SparkSession, source_dir: str):
    return G.seller_history(G.performance_fact(silver(spark, source_dir)))


def seller_history_as_of(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF):
    s = silver(spark, source_dir)
    return G.seller_history(G.performance_fact(s), as_of=as_of,
                            carrier_dates=s.orders.select("order_id",
                                                          "order_delivered_carrier_date"))


def delivery_risk_fact(spark: SparkSession, source_dir: str, gold_dir: str | None = None):
    """Writes both facts as Parquet by purchase year and returns the risk fact as written."""
    return build_facts(spark, silver(spark, source_dir), gold_dir or new_work_dir(spark, "gold"))[1]


def order_level_rollup(spark: SparkSession, source_dir: str, year=None,
                       gold_dir: str | None = None):
    return A.order_level(performance(spark, source_dir, gold_dir), year)


def available_years(spark: SparkSession, source_dir: str, gold_dir: str | None = None):
    return A.available_years(performance(spark, source_dir, gold_dir))


def yearly_summary(spark: SparkSession, source_dir: str, gold_dir: str | None = None):
    return A.yearly_summary(performance(spark, source_dir, gold_dir))


def overview_kpis(spark: SparkSession, source_dir: str, year="latest", gold_dir: str | None = None):
    perf, risk = facts(spark, source_dir, gold_dir)
    return A.overview_kpis(perf, risk, year)


def risk_level_trend(spark: SparkSession, source_dir: str, year=None, gold_dir: str | None = None):
    return A.risk_level_trend(facts(spark, source_dir, gold_dir)[1], year)


def high_risk_watchlist(spark: SparkSession, source_dir: str, year=None, limit: int = 20,
                        gold_dir: str | None = None):
    perf, risk = facts(spark, source_dir, gold_dir)
    return A.high_risk_watchlist(risk, perf, year, limit)


def late_rate_trend(spark: SparkSession, source_dir: str, year=None, gold_dir: str | None = None):
    return A.late_rate_trend(performance(spark, source_dir, gold_dir), year)


def delivery_status_split(spark: SparkSession, source_dir: str, year=None,
                          gold_dir: str | None = None):
    return A.delivery_status_split(performance(spark, source_dir, gold_dir), year)


def delay_reason(spark: SparkSession, source_dir: str, year=None, gold_dir: str | None = None):
    return A.delay_reason(performance(spark, source_dir, gold_dir), year)


def top_risk_sellers(spark: SparkSession, source_dir: str, year=None, min_orders: int = 20,
                     limit: int = 15, gold_dir: str | None = None):
    return A.top_risk_sellers(performance(spark, source_dir, gold_dir), year, min_orders,
                              limit)


def state_risk(spark: SparkSession, source_dir: str, year=None, gold_dir: str | None = None):
    return A.state_risk(performance(spark, source_dir, gold_dir), year)


def distance_vs_late_rate(spark: SparkSession, source_dir: str, year=None,
                          gold_dir: str | None = None):
    return A.distance_vs_late_rate(performance(spark, source_dir, gold_dir), year)


def late_trend_summary(spark: SparkSession, source_dir: str, year=None,
                       gold_dir: str | None = None):
    return Fd.late_trend_summary(late_rate_trend(spark, source_dir, year, gold_dir))


def late_share(spark: SparkSession, source_dir: str, year=None, gold_dir: str | None = None):
    return Fd.late_share(delivery_status_split(spark, source_dir, year, gold_dir))


def yoy_direction(spark: SparkSession, source_dir: str, year="latest", gold_dir: str | None = None):
    perf, risk = facts(spark, source_dir, gold_dir)
    return Fd.yoy_direction(A.overview_kpis(perf, risk, year, with_year=True))


def risk_momentum(spark: SparkSession, source_dir: str, year=None, threshold: float = 15.0,
                  gold_dir: str | None = None):
    return Fd.risk_momentum(risk_level_trend(spark, source_dir, year, gold_dir), threshold)


def dominant_delay_stage(spark: SparkSession, source_dir: str, year=None,
                         gold_dir: str | None = None):
    return Fd.dominant_delay_stage(delay_reason(spark, source_dir, year, gold_dir))


def seller_alerts(spark: SparkSession, source_dir: str, year=None, threshold: float = 25.0,
                  min_orders: int = 20, limit: int = 15, gold_dir: str | None = None):
    return Fd.seller_alerts(top_risk_sellers(spark, source_dir, year, min_orders, limit, gold_dir),
                            threshold)


def geo_hotspots(spark: SparkSession, source_dir: str, year=None, gold_dir: str | None = None):
    # Both inputs read the fact with different columns; build it once.
    perf = (read_facts(spark, gold_dir)[0] if gold_dir is not None else
            write_years(performance(spark, source_dir), new_work_dir(spark, "performance")))
    return Fd.geo_hotspots(A.distance_vs_late_rate(perf, year), A.state_risk(perf, year))


# Open orders are aged at the time of the last nightly run.
DEFAULT_AGING_AS_OF = "2025-01-01 02:00:00"


def seller_lane_delays(spark: SparkSession, source_dir: str, year=None,
                       gold_dir: str | None = None):
    return I.seller_lane_delays(performance(spark, source_dir, gold_dir), year)


def category_delivery_performance(spark: SparkSession, source_dir: str, year=None):
    t = Tables(spark, source_dir)
    rows = G.performance_rows(G.Silver.from_tables(t))
    return I.category_delivery_performance(rows, t.products, t.category_translation, year)


def review_score_by_lateness(spark: SparkSession, source_dir: str, year=None,
                             gold_dir: str | None = None):
    return I.review_score_by_lateness(performance(spark, source_dir, gold_dir), year)


def estimated_delivery_error(spark: SparkSession, source_dir: str):
    return I.estimated_delivery_error(silver_current_rows(spark, source_dir, "shop_orders"))


def risk_score_backtest(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF):
    s = silver(spark, source_dir)
    # History and scoring read the fact with different columns; build it once.
    perf = write_years(G.performance_fact(s), new_work_dir(spark, "performance"))
    return I.risk_score_backtest(perf, s.orders, as_of)


def open_order_aging(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AGING_AS_OF):
    return I.open_order_aging(silver_current_rows(spark, source_dir, "shop_orders"), as_of)


def approx_monthly_distinct_customers(spark: SparkSession, source_dir: str):
    t = Tables(spark, source_dir)
    return K.monthly_distinct_shoppers(silver_current_rows(spark, source_dir, "shop_orders"),
                                       t.customers)


def approx_delivery_days_quantiles(spark: SparkSession, source_dir: str,
                                   gold_dir: str | None = None):
    return K.delivery_days_quantiles(performance(spark, source_dir, gold_dir))


def approx_heavy_sellers(spark: SparkSession, source_dir: str):
    return K.heavy_hitters(Tables(spark, source_dir).order_items, "seller_id")


def _feature_rows(spark: SparkSession, source_dir: str):
    """Purchase-time features, checkpointed: training passes and scoring all reread them."""
    t = Tables(spark, source_dir)
    rows = G.performance_rows(G.Silver.from_tables(t)).checkpoint(eager=True)
    return M.purchase_features(rows, t.products, t.order_payments).checkpoint(eager=True)


def risk_weight_fit(spark: SparkSession, source_dir: str, gold_dir: str | None = None):
    perf, risk = facts(spark, source_dir, gold_dir)
    return M.fit_risk_weights(risk, perf)


def late_delivery_classifier(spark: SparkSession, source_dir: str, split: str = M.DEFAULT_SPLIT):
    return M.late_probability(_feature_rows(spark, source_dir), split)


def delivery_days_regressor(spark: SparkSession, source_dir: str, split: str = M.DEFAULT_SPLIT):
    return M.predicted_delivery_days(_feature_rows(spark, source_dir), split)


def payment_mix_by_lateness(spark: SparkSession, source_dir: str, year=None):
    t = Tables(spark, source_dir)
    perf = G.performance_fact(G.Silver.from_tables(t))
    return I.payment_mix_by_lateness(perf, current_full(t.order_payments, "order_payments"), year)


def freight_share_by_distance(spark: SparkSession, source_dir: str, year=None):
    return I.freight_share_by_distance(G.performance_rows(silver(spark, source_dir)), year)


def seller_scorecard(spark: SparkSession, source_dir: str, year=None, gold_dir: str | None = None):
    perf, risk = facts(spark, source_dir, gold_dir)
    return I.seller_scorecard(perf, risk, year)


def approval_delay_by_payment(spark: SparkSession, source_dir: str):
    t = Tables(spark, source_dir)
    return I.approval_delay_by_payment(silver_current_rows(spark, source_dir, "shop_orders"),
                                       current_full(t.order_payments, "order_payments"))


def lower_risk_seller(spark: SparkSession, source_dir: str):
    """For each open HIGH item not yet handed to the carrier, who else sells it at the lowest risk."""
    s, work = silver(spark, source_dir), new_work_dir(spark, "lower-risk")
    rows = write_whole(G.performance_rows(s).select(*G.PERFORMANCE_COLUMNS, "product_id", "order_delivered_carrier_date"),
                       f"{work}/rows")
    history = write_whole(G.seller_history(rows), f"{work}/seller_history")
    return alternatives.lower_risk_sellers(rows, history, G.seller_places(s, G.zip_centroids(s.geolocation)))


def hub_placement(spark: SparkSession, source_dir: str, k: int = 5):
    """Where ``k`` fulfilment hubs would stand closest to the customers of all current orders."""
    s, work = silver(spark, source_dir), new_work_dir(spark, "hubs")
    places = write_whole(G.zip_centroids(s.geolocation), f"{work}/places")
    demand = (s.orders.join(G.customer_places(s, places), "customer_id").where("customer_lat IS NOT NULL")
              .groupBy(F.col("customer_lat").alias("lat"), F.col("customer_lng").alias("lng"))
              .agg(F.count(F.lit(1)).alias("orders")))
    return hubs.place_hubs(demand, places.repartition("zip_code_prefix"), k)


def repeat_customer_lateness(spark: SparkSession, source_dir: str):
    return I.repeat_customer_lateness(silver_current_rows(spark, source_dir, "shop_orders"),
                                      Tables(spark, source_dir).customers)


def clean_places(spark: SparkSession, source_dir: str):
    t = Tables(spark, source_dir)
    return P.clean_places(current_full(t.customers, "customers"), current_full(t.sellers, "sellers"),
                          t.geolocation)


def late_review_words(spark: SparkSession, source_dir: str):
    s = silver(spark, source_dir)
    return W.late_words(write_whole(W.word_counts(s.reviews, s.orders),
                                    new_work_dir(spark, "review-words")))


def payment_reconciliation(spark: SparkSession, source_dir: str):
    s = silver(spark, source_dir)
    return payments.reconcile_payments(s.orders, s.items,
                                       current_full(Tables(spark, source_dir).order_payments, "order_payments"))


def late_rate_drivers(spark: SparkSession, source_dir: str, year: int | None = None, gold_dir: str | None = None):
    """Contributions to the change of the late rate from the year before ``year``, by default the newest."""
    perf = (read_facts(spark, gold_dir)[0] if gold_dir is not None else
            write_years(performance(spark, source_dir), new_work_dir(spark, "performance")))
    newest = year or perf.agg(F.max("order_purchase_year")).first()[0]
    return drivers.late_rate_drivers(perf, newest or 0)


def purchase_time_features(spark: SparkSession, source_dir: str, open_days: int = 14, features_dir: str | None = None):
    """Writes the training table of delivery models and returns it as written."""
    root = features_dir or new_work_dir(spark, "purchase-features")
    # Sellers, states and the items themselves each read these rows, so they are built once.
    rows = write_whole(G.performance_rows(silver(spark, source_dir)).select(
        *G.PERFORMANCE_COLUMNS, "order_purchase_timestamp", "order_delivered_carrier_date", "order_delivered_customer_date"),
        f"{root}/rows")
    return write_whole(purchase_features.purchase_time_features(rows, open_days), f"{root}/features")

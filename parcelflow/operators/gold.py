"""Gold layer: item-grain delivery performance and delivery risk facts.

Everything is keyed on ``order_id`` where possible so the item, order and
review aggregations share one hash partitioning and their joins need no
further exchange. Dimensions that are reduced before joining (zip
centroids, one row per customer, one row per seller, one score per order)
can never multiply fact rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.functions import days_between, haversine_km, round_half_up
from parcelflow.operators.silver import current_rows
from parcelflow.operators.skew import split_hot_keys
from parcelflow.sources.tables import Tables


# Risk score weights and level cut-offs (a 0-100 scale).
@dataclass(frozen=True)
class RiskModel:
    late_rate_weight: float = 50.0
    distance_weight: float = 30.0
    processing_weight: float = 20.0
    distance_cap_km: float = 1000.0
    processing_cap_days: float = 5.0
    high_from: float = 60.0
    medium_from: float = 40.0


DEFAULT_RISK = RiskModel()


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Mean position per zip prefix over valid points (both coordinates in range)."""
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    valid = (
        lat.isNotNull() & lng.isNotNull()
        & lat.between(-90.0, 90.0) & lng.between(-180.0, 180.0)
        & F.col("geolocation_zip_code_prefix").isNotNull()
    )
    return (
        geolocation.where(valid)
        .groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"))
        .agg(F.avg(lat).alias("lat"), F.avg(lng).alias("lng"), F.count(F.lit(1)).alias("points"))
    )


def order_review_scores(current_reviews: DataFrame) -> DataFrame:
    """Mean of the scores from 1 to 5 per order over current reviews."""
    score = F.col("review_score")
    valid = F.when(score.between(1, 5), score)
    return (
        current_reviews.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.avg(valid).cast("double").alias("avg_review_score"),
             F.count(valid).alias("valid_reviews"))
    )


def with_timings(df: DataFrame) -> DataFrame:
    """Adds stage durations in days, late flags and the purchase calendar."""
    purchase = F.col("order_purchase_timestamp")
    carrier = F.col("order_delivered_carrier_date")
    customer = F.col("order_delivered_customer_date")
    estimate = F.col("order_estimated_delivery_date")
    limit = F.col("shipping_limit_date")
    pdate = F.to_date(purchase)
    return df.select(
        "*",
        days_between(carrier, purchase).alias("seller_processing_days"),
        days_between(customer, carrier).alias("carrier_transit_days"),
        days_between(customer, purchase).alias("total_delivery_days"),
        (F.to_date(customer) > F.to_date(estimate)).cast("int").alias("is_delivery_late"),
        (carrier > limit).cast("int").alias("is_seller_late"),
        pdate.alias("order_purchase_date"),
        F.trunc(pdate, "week").alias("order_purchase_week"),
        F.trunc(pdate, "month").alias("order_purchase_month"),
        F.year(pdate).alias("order_purchase_year"),
    )


TIMING_COLUMNS = [
    "seller_processing_days", "carrier_transit_days", "total_delivery_days",
    "is_delivery_late", "is_seller_late", "order_purchase_date", "order_purchase_week",
    "order_purchase_month", "order_purchase_year",
]


@dataclass
class Silver:
    """Current tables the gold facts are built from."""

    orders: DataFrame
    items: DataFrame
    reviews: DataFrame
    customers: DataFrame
    sellers: DataFrame
    geolocation: DataFrame
    products: DataFrame | None = None

    @classmethod
    def from_tables(cls, t: Tables) -> "Silver":
        runs = t.load_runs
        return cls(
            orders=current_rows(t.shop_orders, runs, "shop_orders"),
            items=current_rows(t.order_items, runs, "order_items"),
            reviews=current_rows(t.order_reviews, runs, "order_reviews"),
            customers=t.customers,
            sellers=t.sellers,
            geolocation=t.geolocation,
            products=t.products,
        )


def _item_order_rows(s: Silver) -> DataFrame:
    """Current items inner-joined to their current order (items without one dropped)."""
    items = s.items.select("order_id", "order_item_id", "product_id", "seller_id",
                           "shipping_limit_date", "price", "freight_value")
    orders = s.orders.select("order_id", "customer_id", "order_status",
                             "order_purchase_timestamp", "order_delivered_carrier_date",
                             "order_delivered_customer_date", "order_estimated_delivery_date")
    return items.join(orders, "order_id", "inner")


def delivery_timings(s: Silver) -> DataFrame:
    """Per current order item: stage durations, late flags and purchase calendar."""
    return with_timings(_item_order_rows(s)).select("order_id", "order_item_id", *TIMING_COLUMNS)


def customer_places(s: Silver, centroids: DataFrame) -> DataFrame:
    """One place per customer id: state and zip centroid.

    Rows equal in ``customer_id`` are copies, so only the two columns used
    are read and the lowest (state, zip) stands for the id.
    """
    c = centroids.select(F.col("zip_code_prefix").alias("customer_zip_code_prefix"),
                         F.col("lat").alias("customer_lat"), F.col("lng").alias("customer_lng"))
    pair = ("customer_state", "customer_zip_code_prefix")
    one = s.customers.groupBy("customer_id").agg(
        F.min_by(F.struct(*pair), F.struct(*_rank_nulls_last(pair))).alias("_c"))
    return (one.select("customer_id", *[F.col(f"_c.{x}").alias(x) for x in pair])
            .join(c, "customer_zip_code_prefix", "left")
            .drop("customer_zip_code_prefix"))


def _rank_nulls_last(cols) -> list:
    out = []
    for x in cols:
        out += [F.col(x).isNull(), F.col(x)]
    return out


def seller_places(s: Silver, centroids: DataFrame) -> DataFrame:
    """One place per seller id: state and zip centroid."""
    c = centroids.select(F.col("zip_code_prefix").alias("seller_zip_code_prefix"),
                         F.col("lat").alias("seller_lat"), F.col("lng").alias("seller_lng"))
    pair = ("seller_state", "seller_zip_code_prefix")
    sellers = s.sellers.groupBy("seller_id").agg(
        F.min_by(F.struct(*pair), F.struct(*_rank_nulls_last(pair))).alias("_s"))
    return (sellers.select("seller_id", F.col("_s.seller_state").alias("seller_state"),
                           F.col("_s.seller_zip_code_prefix").alias("seller_zip_code_prefix"))
            .join(c, "seller_zip_code_prefix", "left")
            .drop("seller_zip_code_prefix"))


def _placed_items(s: Silver, with_scores: bool = False) -> DataFrame:
    """Items with their order, the customer's and seller's places and the distance.

    Order-level enrichment (customer place, review score) is joined to the
    orders before they meet the items, so the item rows, already
    partitioned by ``order_id``, are not shuffled again for it.
    """
    centroids = zip_centroids(s.geolocation)
    orders = s.orders.select("order_id", "customer_id", "order_status",
                             "order_purchase_timestamp", "order_delivered_carrier_date",
                             "order_delivered_customer_date", "order_estimated_delivery_date")
    orders = orders.join(customer_places(s, centroids), "customer_id", "left")
    if with_scores:
        scores = order_review_scores(s.reviews).select("order_id", "avg_review_score")
        orders = orders.join(scores, "order_id", "left")
    items = s.items.select("order_id", "order_item_id", "product_id", "seller_id",
                           "shipping_limit_date", "price", "freight_value")
    rows = items.join(orders, "order_id", "inner")
    rows = rows.join(seller_places(s, centroids), "seller_id", "left")
    return rows.withColumn(
        "distance_km",
        haversine_km("customer_lat", "customer_lng", "seller_lat", "seller_lng"),
    )


def shipping_distance(s: Silver) -> DataFrame:
    """Per current order item: distance between seller and customer zip centroids."""
    return _placed_items(s).select("order_id", "order_item_id", "distance_km",
                                   "customer_lat", "customer_lng")


# Column types of both facts; the rest are text.
_FACT_TYPES = {
    **dict.fromkeys(("order_item_id", "is_delivery_late", "is_seller_late", "order_purchase_year"), "int"),
    **dict.fromkeys(("seller_processing_days", "carrier_transit_days", "total_delivery_days",
                     "avg_review_score", "distance_km", "customer_lat", "customer_lng",
                     "seller_late_rate", "avg_processing_days", "risk_score"), "double"),
    **dict.fromkeys(("order_purchase_date", "order_purchase_week", "order_purchase_month"), "date"),
}


def _fact_schema(columns: list[str]) -> str:
    return ", ".join(f"{c} {_FACT_TYPES.get(c, 'string')}" for c in columns)


PERFORMANCE_COLUMNS = [
    "order_id", "order_item_id", "seller_id", "order_status", "customer_state", "seller_state",
    "is_delivery_late", "is_seller_late", "seller_processing_days", "carrier_transit_days",
    "total_delivery_days", "avg_review_score", "distance_km", "customer_lat", "customer_lng",
    "order_purchase_date", "order_purchase_week", "order_purchase_month", "order_purchase_year",
]
PERFORMANCE_SCHEMA = _fact_schema(PERFORMANCE_COLUMNS)


def performance_rows(s: Silver) -> DataFrame:
    """The performance fact with the item, order and place columns it was built from."""
    return with_timings(_placed_items(s, with_scores=True))


def performance_fact(s: Silver) -> DataFrame:
    """Item-grain delivery performance fact."""
    return performance_rows(s).select(*PERFORMANCE_COLUMNS)


def seller_history(perf: DataFrame, as_of=None, carrier_dates: DataFrame | None = None) -> DataFrame:
    """Per seller: item rows, mean seller-late flag and mean processing days.

    With ``as_of``, only rows whose order was handed to the carrier strictly
    before it count; ``carrier_dates`` supplies (order_id, carrier date) for
    that filter. Means skip NULLs and nothing is rounded.
    """
    rows = perf
    if as_of is not None:
        if carrier_dates is None:
            raise ValueError("seller history as of a time needs the orders' carrier dates")
        cut = F.lit(as_of).cast("timestamp_ntz")
        rows = rows.join(
            carrier_dates.where(F.col("order_delivered_carrier_date") < cut).select("order_id"),
            "order_id", "left_semi")
    return rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.avg("is_seller_late").cast("double").alias("seller_late_rate"),
        F.avg("seller_processing_days").cast("double").alias("avg_processing_days"),
    )


def risk_score(late_rate, distance_km, processing_days, model: RiskModel = DEFAULT_RISK):
    """``50 r + 30 min(d/1000, 1) + 20 min(p/5, 1)``, NULL inputs as 0, rounded to 2 places.

    NULLs are replaced before ``least``, which would otherwise skip them.
    """
    r = F.coalesce(late_rate, F.lit(0.0))
    d = F.coalesce(distance_km, F.lit(0.0))
    p = F.coalesce(processing_days, F.lit(0.0))
    raw = (F.lit(model.late_rate_weight) * r
           + F.lit(model.distance_weight) * F.least(d / F.lit(model.distance_cap_km), F.lit(1.0))
           + F.lit(model.processing_weight)
           * F.least(p / F.lit(model.processing_cap_days), F.lit(1.0)))
    return round_half_up(raw, 2)


def risk_level(score, model: RiskModel = DEFAULT_RISK):
    return (F.when(score >= F.lit(model.high_from), F.lit("HIGH"))
            .when(score >= F.lit(model.medium_from), F.lit("MEDIUM"))
            .otherwise(F.lit("LOW")))


RISK_COLUMNS = [
    "order_id", "order_item_id", "seller_id", "customer_state", "seller_state", "distance_km",
    "seller_late_rate", "avg_processing_days", "risk_score", "risk_level",
    "order_purchase_date", "order_purchase_month", "order_purchase_year",
]
RISK_SCHEMA = _fact_schema(RISK_COLUMNS)


def scored_rows(perf: DataFrame, history: DataFrame, model: RiskModel = DEFAULT_RISK) -> DataFrame:
    """Performance rows with their seller's history, risk score and risk level.

    The history is one row per seller, so the join cannot multiply rows.
    A seller holding a large share of the items is split over many join
    tasks (see ``operators.skew``) instead of landing in one.
    """
    scored = split_hot_keys(perf, history, "seller_id", "items").withColumn(
        "risk_score",
        risk_score(F.col("seller_late_rate"), F.col("distance_km"),
                   F.col("avg_processing_days"), model),
    )
    return scored.withColumn("risk_level", risk_level(F.col("risk_score"), model))


def risk_fact(perf: DataFrame, history: DataFrame | None = None,
              model: RiskModel = DEFAULT_RISK) -> DataFrame:
    """Item-grain delivery risk fact scored from seller history, distance and processing."""
    if history is None:
        history = seller_history(perf)
    return scored_rows(perf, history, model).select(*RISK_COLUMNS)

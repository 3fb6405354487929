"""Further delivery questions: lanes, categories, reviews, promises, back-test, aging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.functions import exact_mean, mean_pct, pct, round_half_up, year_filter
from parcelflow.operators import gold as G
from parcelflow.operators.analytics import _band, _label_of_order, order_level


def seller_lane_delays(perf: DataFrame, year=None) -> DataFrame:
    """Delivery performance per (seller state, customer state) lane over item rows."""
    return (perf.where(year_filter(year)).groupBy("seller_state", "customer_state")
            .agg(F.count(F.lit(1)).alias("items"),
                 mean_pct("is_delivery_late").alias("delivery_late_rate"),
                 mean_pct("is_seller_late").alias("seller_late_rate"),
                 round_half_up(F.avg("total_delivery_days"), 2).alias("avg_total_days"),
                 exact_mean("distance_km").alias("avg_distance_km")))


def english_categories(translation: DataFrame) -> DataFrame:
    """One English name per source category: the least non-NULL one (NULL if none)."""
    return translation.groupBy("product_category_name").agg(
        F.min("product_category_name_english").alias("_english"))


def category_delivery_performance(rows: DataFrame, products: DataFrame, translation: DataFrame,
                                  year=None) -> DataFrame:
    """Lateness, time and review score per English product category.

    ``rows`` are performance rows carrying ``product_id``. Products are one
    row per id and translations one row per source name before joining, so
    neither join can multiply item rows.
    """
    prods = products.groupBy("product_id").agg(
        F.min("product_category_name").alias("product_category_name"))
    cats = prods.join(english_categories(translation), "product_category_name", "left").select(
        "product_id",
        F.when(F.col("product_category_name").isNotNull(),
               F.coalesce("_english", "product_category_name")).alias("category"))
    return (rows.where(year_filter(year)).join(cats, "product_id", "left")
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("items"),
                 mean_pct("is_delivery_late").alias("delivery_late_rate"),
                 round_half_up(F.avg("total_delivery_days"), 2).alias("avg_total_days"),
                 round_half_up(F.avg("avg_review_score"), 2).alias("avg_review_score")))


def review_score_by_lateness(perf: DataFrame, year=None) -> DataFrame:
    """Review scores of late, on-time and undelivered (NULL flag) orders."""
    score = F.col("avg_review_score")
    return (order_level(perf, year).groupBy("is_delivery_late")
            .agg(F.count(F.lit(1)).alias("orders"), F.count(score).alias("reviewed"),
                 round_half_up(F.avg(score), 2).alias("avg_review_score"),
                 F.count_if(score <= 2).alias("_low"))
            .select("is_delivery_late", "orders", "reviewed", "avg_review_score",
                    pct("_low", "reviewed").alias("low_score_pct")))


def estimated_delivery_error(orders: DataFrame) -> DataFrame:
    """Per purchase month, how many days before (or after) the promise orders arrived."""
    p = F.col("order_purchase_timestamp")
    d, e = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    rows = orders.where(p.isNotNull() & d.isNotNull() & e.isNotNull()).select(
        F.trunc(F.to_date(p), "month").alias("period"),
        F.datediff(F.to_date(e), F.to_date(d)).alias("days_early"))
    return (rows.groupBy("period")
            .agg(F.count(F.lit(1)).alias("orders"),
                 round_half_up(F.avg("days_early"), 2).alias("mean_days_early"),
                 F.count_if(F.col("days_early") < 0).alias("_late"),
                 F.greatest(F.max(-F.col("days_early")), F.lit(0)).cast("int")
                 .alias("max_days_late"))
            .select("period", "orders", "mean_days_early", pct("_late", "orders").alias("late_pct"),
                    "max_days_late")
            .orderBy("period"))


def risk_score_backtest(perf: DataFrame, orders: DataFrame, as_of: str,
                        model: G.RiskModel = G.DEFAULT_RISK) -> DataFrame:
    """Scores items bought at or after ``as_of`` with seller history from before it.

    Compares each risk level with what actually happened to those items.
    """
    cut = F.lit(as_of).cast("timestamp_ntz")
    history = G.seller_history(
        perf, as_of=as_of,
        carrier_dates=orders.select("order_id", "order_delivered_carrier_date"))
    purchased = orders.where(F.col("order_purchase_timestamp") >= cut).select("order_id")
    scored = (perf.join(purchased, "order_id", "left_semi")
              .join(history.select("seller_id", "seller_late_rate", "avg_processing_days"),
                    "seller_id", "left"))
    score = G.risk_score(F.col("seller_late_rate"), F.col("distance_km"),
                         F.col("avg_processing_days"), model)
    return (scored.withColumn("risk_level", G.risk_level(score, model))
            .groupBy("risk_level")
            .agg(F.count(F.lit(1)).alias("items"),
                 mean_pct("is_delivery_late").alias("delivery_late_rate"),
                 mean_pct("is_seller_late").alias("seller_late_rate")))


# Age bands of open orders, in whole days: (upper bound inclusive, label).
AGE_BANDS = [(7, "0-7"), (14, "8-14"), (30, "15-30"), (None, "31+")]
CLOSED_STATUSES = ("delivered", "canceled", "unavailable")


def open_order_aging(orders: DataFrame, as_of: str) -> DataFrame:
    """Open orders by status and age band at ``as_of``, with how many are past the promise."""
    at = F.lit(as_of).cast("timestamp_ntz")
    p = F.col("order_purchase_timestamp")
    open_rows = orders.where(F.col("order_status").isNotNull()
                             & ~F.col("order_status").isin(*CLOSED_STATUSES)
                             & p.isNotNull() & (p <= at))
    age = F.floor(F.timestamp_diff("MICROSECOND", p, at) / F.lit(86_400_000_000.0))
    band = None
    for upper, label in AGE_BANDS:
        if upper is None:
            band = band.otherwise(F.lit(label))
        else:
            band = (F.when(age <= upper, F.lit(label)) if band is None
                    else band.when(age <= upper, F.lit(label)))
    past = F.to_date(F.col("order_estimated_delivery_date")) < F.to_date(at)
    return (open_rows.groupBy("order_status", band.alias("age_band"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if(past).alias("past_estimate")))


# Instalment bands of an order's payments: (upper bound inclusive, label).
INSTALMENT_BANDS = [(1, "1"), (3, "2-3"), (6, "4-6"), (None, "7+")]


def _instalment_band(col):
    expr = None
    for upper, label in INSTALMENT_BANDS:
        if upper is None:
            expr = expr.when(col.isNotNull(), F.lit(label))
        else:
            cond = col <= upper
            expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("unknown"))


def payment_mix_by_lateness(perf: DataFrame, payments: DataFrame, year=None) -> DataFrame:
    """Late delivery rate and delivery time by main payment type and instalment band.

    An order's main payment is its lowest sequence number; its instalments
    are the most any of its payments has. Payments are reduced to one row
    per order before joining, so orders are never multiplied.
    """
    per_order = (payments.groupBy("order_id")
                 .agg(F.min_by("payment_type", "payment_sequential").alias("payment_type"),
                      F.max("payment_installments").alias("_inst")))
    orders = order_level(perf, year).join(per_order, "order_id", "left")
    return (orders.groupBy(F.coalesce("payment_type", F.lit("unknown")).alias("payment_type"),
                           _instalment_band(F.col("_inst")).alias("instalment_band"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 mean_pct("is_delivery_late").alias("late_rate"),
                 round_half_up(F.avg("total_delivery_days"), 2).alias("avg_total_days")))


def freight_share_by_distance(rows: DataFrame, year=None) -> DataFrame:
    """Freight as a share of item price per shipping distance band.

    Over performance rows with a distance, a positive price and a freight
    value; sums stay exact decimals until the share is rounded.
    """
    d = F.col("distance_km")
    usable = rows.where(year_filter(year) & d.isNotNull() & (F.col("price") > 0)
                        & F.col("freight_value").isNotNull())
    share = F.round(F.try_divide(F.sum("freight_value") * F.lit(100), F.sum("price")), 2)
    return (usable.groupBy(_band(d, "order").alias("bucket_order"))
            .agg(F.count(F.lit(1)).alias("items"),
                 exact_mean("freight_value").alias("avg_freight"),
                 share.cast("double").alias("freight_share_pct"))
            .select(_label_of_order(F.col("bucket_order")).alias("distance_bucket"),
                    F.col("bucket_order").cast("int").alias("bucket_order"), "items",
                    "avg_freight", "freight_share_pct")
            .orderBy("bucket_order"))


def seller_scorecard(perf: DataFrame, risk: DataFrame, year=None) -> DataFrame:
    """One row per seller: volume, lateness at hand-over and delivery, reviews, risk share.

    Distinct orders are counted exactly with a two-level aggregation
    (seller and order, then seller), so a seller with a large share of the
    items is pre-aggregated before its rows meet in one task. The risk share
    is aggregated per seller separately and joined on the seller key.
    """
    rows = perf.where(year_filter(year))
    per_order = rows.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("_items"), F.count("is_seller_late").alias("_sf"),
        F.sum("is_seller_late").alias("_sl"), F.count("is_delivery_late").alias("_df"),
        F.sum("is_delivery_late").alias("_dl"), F.sum("avg_review_score").alias("_rs"),
        F.count("avg_review_score").alias("_rn"), F.sum("seller_processing_days").alias("_ps"),
        F.count("seller_processing_days").alias("_pn"), F.max("seller_state").alias("_st"))
    cards = per_order.groupBy("seller_id").agg(
        F.max("_st").alias("seller_state"), F.sum("_items").alias("items"),
        F.count(F.lit(1)).alias("orders"),
        pct(F.sum("_sl"), F.sum("_sf")).alias("seller_late_rate"),
        pct(F.sum("_dl"), F.sum("_df")).alias("delivery_late_rate"),
        round_half_up(F.try_divide(F.sum("_rs"), F.sum("_rn")), 2).alias("avg_review_score"),
        round_half_up(F.try_divide(F.sum("_ps"), F.sum("_pn")), 2).alias("avg_processing_days"))
    high = (risk.where(year_filter(year)).groupBy("seller_id")
            .agg(pct(F.count_if(F.col("risk_level") == "HIGH"), F.count(F.lit(1)))
                 .alias("high_risk_pct")))
    return cards.join(high, cards["seller_id"].eqNullSafe(high["seller_id"]), "left").select(
        cards["seller_id"], "seller_state", "items", "orders", "seller_late_rate",
        "delivery_late_rate", "avg_review_score", "avg_processing_days", "high_risk_pct")


def approval_delay_by_payment(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Hours from purchase to payment approval per purchase month and main payment type.

    Over current orders with a purchase time; an order's main payment is
    its lowest sequence number ('unknown' without one). Approvals stamped
    before the purchase are left out of the timing (they are a quality
    failure, not a delay).
    """
    main = payments.groupBy("order_id").agg(
        F.min_by("payment_type", "payment_sequential").alias("payment_type"))
    p, a = F.col("order_purchase_timestamp"), F.col("order_approved_at")
    hours = F.when(a >= p, F.timestamp_diff("MICROSECOND", p, a) / F.lit(3_600_000_000.0))
    rows = (orders.where(p.isNotNull()).join(main, "order_id", "left")
            .select(F.trunc(F.to_date(p), "month").alias("period"),
                    F.coalesce("payment_type", F.lit("unknown")).alias("payment_type"),
                    hours.alias("_h")))
    return (rows.groupBy("period", "payment_type")
            .agg(F.count(F.lit(1)).alias("orders"), F.count("_h").alias("approved"),
                 round_half_up(F.avg("_h"), 2).alias("avg_approval_hours"),
                 F.count_if(F.col("_h") > 24).alias("_slow"))
            .select("period", "payment_type", "orders", "approved", "avg_approval_hours",
                    pct("_slow", "approved").alias("approved_after_24h_pct")))


def repeat_customer_lateness(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Of the people with a late (or punctual) delivery, how many ordered again after it.

    A delivery's follow-up is a later purchase of another order. Whether
    there is one shows from the person's latest purchase, or, for that order
    itself, from the latest purchase among the others. So two aggregations
    per person suffice, and orders are never paired.
    """
    people = customers.groupBy("customer_id").agg(F.min("customer_unique_id").alias("_u"))
    p = F.col("order_purchase_timestamp")
    d, e = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    rows = orders.join(people, "customer_id", "left").select(
        F.coalesce("_u", "customer_id").alias("person"), "order_id", p.alias("_p"),
        F.when(e.isNotNull(), d).alias("_d"), (F.to_date(d) > F.to_date(e)).cast("int").alias("_late"))
    latest = rows.where(F.col("_p").isNotNull()).groupBy("person").agg(
        F.max(F.struct("_p", "order_id")).alias("_top"))
    is_top = F.coalesce(F.col("order_id") == F.col("_top.order_id"), F.lit(False))

    def first_delivery(late: int, top: bool):
        return F.min(F.when((F.col("_late") == late) & (is_top == F.lit(top)), F.col("_d")))

    per_person = rows.join(latest, "person", "left").groupBy("person").agg(
        F.max("_top._p").alias("_last"), F.max(F.when(~is_top, F.col("_p"))).alias("_other"),
        *[first_delivery(late, top).alias(f"_{late}{int(top)}") for late in (0, 1) for top in (False, True)])
    kinds = F.array(*[F.struct(
        F.lit(late).alias("is_delivery_late"),
        F.coalesce(f"_{late}0", f"_{late}1").isNotNull().alias("_has"),
        (F.coalesce(F.col("_last") > F.col(f"_{late}0"), F.lit(False))
         | F.coalesce(F.col("_other") > F.col(f"_{late}1"), F.lit(False))).alias("_again"))
        for late in (0, 1)])
    return (per_person.select(F.inline(kinds)).where("_has").groupBy("is_delivery_late")
            .agg(F.count(F.lit(1)).alias("persons"), F.count_if("_again").alias("reordered"))
            .withColumn("reorder_pct", F.col("reordered") * F.lit(100.0) / F.col("persons")))

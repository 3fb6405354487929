"""Delivery and risk analytics over the gold facts.

``year`` is an optional equality filter on ``order_purchase_year``;
``None`` or ``'all'`` keeps every year. Rates are percentages rounded
half-up to 2 places. Order-grain questions first collapse item rows to
orders with :func:`order_level`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.functions import exact_mean, mean_pct, pct, round_half_up, year_filter

ORDER_LEVEL_COLUMNS = [
    "order_status", "is_delivery_late", "total_delivery_days", "seller_processing_days",
    "carrier_transit_days", "avg_review_score", "distance_km", "customer_state",
    "customer_lat", "customer_lng", "order_purchase_date", "order_purchase_week",
    "order_purchase_month", "order_purchase_year",
]


def order_level(perf: DataFrame, year=None) -> DataFrame:
    """One row per order, each column the independent maximum over its items."""
    return (
        perf.where(year_filter(year))
        .groupBy("order_id")
        .agg(*[F.max(c).alias(c) for c in ORDER_LEVEL_COLUMNS])
    )


def available_years(perf: DataFrame) -> DataFrame:
    """Distinct non-NULL purchase years, newest first."""
    return (perf.where(F.col("order_purchase_year").isNotNull())
            .select(F.col("order_purchase_year").alias("year")).distinct()
            .orderBy(F.col("year").desc()))


def yearly_summary(perf: DataFrame) -> DataFrame:
    """Orders and late delivery rate per non-NULL purchase year, ascending."""
    return (order_level(perf).where(F.col("order_purchase_year").isNotNull())
            .groupBy(F.col("order_purchase_year").alias("year"))
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 mean_pct("is_delivery_late").alias("late_rate"))
            .orderBy("year"))


def late_rate_trend(perf: DataFrame, year=None) -> DataFrame:
    """Orders and late delivery rate per non-NULL purchase month, ascending."""
    return (order_level(perf, year).where(F.col("order_purchase_month").isNotNull())
            .groupBy(F.col("order_purchase_month").alias("period"))
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 mean_pct("is_delivery_late").alias("late_rate"))
            .orderBy("period"))


def _delivery_status() -> Column:
    return F.when(F.col("is_delivery_late") == 1, F.lit("Late Delivery")).otherwise(F.lit("On Time"))


def delivery_status_split(perf: DataFrame, year=None) -> DataFrame:
    """Orders labelled 'Late Delivery' (flag 1) or 'On Time' (0 and NULL alike)."""
    return (order_level(perf, year).groupBy(_delivery_status().alias("delivery_status"))
            .agg(F.count(F.lit(1)).alias("orders")))


def delay_reason(perf: DataFrame, year=None) -> DataFrame:
    """For late orders, mean of the per-order maxima of each stage; always one row."""
    late = order_level(perf, year).where(F.col("is_delivery_late") == 1)
    return late.agg(*[round_half_up(F.avg(c), 2).alias(c) for c in
                      ("seller_processing_days", "carrier_transit_days", "total_delivery_days")])


def top_risk_sellers(perf: DataFrame, year=None, min_orders: int = 20,
                     limit: int | None = 15) -> DataFrame:
    """Sellers with more than ``min_orders`` item rows, worst seller-late rate first."""
    ranked = (perf.where(year_filter(year)).groupBy("seller_id")
              .agg(F.count(F.lit(1)).alias("total_items"),
                   mean_pct("is_seller_late").alias("late_rate"))
              .where(F.col("total_items") > F.lit(min_orders))
              .orderBy(F.col("late_rate").desc_nulls_last(), F.col("seller_id").asc()))
    return ranked.limit(limit) if limit is not None else ranked


def state_risk(perf: DataFrame, year=None) -> DataFrame:
    """Per customer state, over orders with coordinates: orders, late rate, mean position."""
    placed = order_level(perf, year).where(
        F.col("customer_lat").isNotNull() & F.col("customer_lng").isNotNull())
    return (placed.groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("orders"),
                 mean_pct("is_delivery_late").alias("late_rate"),
                 round_half_up(F.avg("customer_lat"), 4).alias("lat"),
                 round_half_up(F.avg("customer_lng"), 4).alias("lng"))
            .orderBy(F.col("late_rate").desc_nulls_last(),
                     F.col("customer_state").asc_nulls_last()))


_STAGES = ("seller_processing_days", "carrier_transit_days", "total_delivery_days")


def order_summary(orders: DataFrame) -> DataFrame:
    """Orders summed by month, by delivery status, by customer state and as a whole, in a single pass.

    :func:`order_panels` takes apart what this returns. It has one row per
    month, status and state, however many orders there are.
    """
    late, placed = F.col("is_delivery_late") == 1, F.col("customer_lat").isNotNull() & F.col("customer_lng").isNotNull()
    groups = ("period", "delivery_status", "customer_state")
    return (orders.withColumns({"period": F.col("order_purchase_month"), "delivery_status": _delivery_status()})
            .groupingSets([[g] for g in groups] + [[]], *groups)
            .agg(F.grouping_id().alias("grouped_by"), F.count(F.lit(1)).alias("orders"), mean_pct("is_delivery_late").alias("late_rate"),
                 F.count_if(placed).alias("placed_orders"),
                 mean_pct(F.when(placed, F.col("is_delivery_late"))).alias("placed_late_rate"),
                 *(round_half_up(F.avg(F.when(placed, F.col(f"customer_{c}"))), 4).alias(c) for c in ("lat", "lng")),
                 *(round_half_up(F.avg(F.when(late, F.col(c))), 2).alias(c) for c in _STAGES)))


def order_panels(summary: DataFrame) -> dict[str, DataFrame]:
    """The results of the functions of these names, taken from an :func:`order_summary`."""
    # A grouping id has a 0 bit for the column that its rows are grouped by.
    by_month, by_status, by_state, whole = (summary.where(F.col("grouped_by") == n) for n in (0b011, 0b101, 0b110, 0b111))
    return {
        "late_rate_trend": by_month.where("period IS NOT NULL").select("period", F.col("orders").alias("total_orders"), "late_rate"),
        "delivery_status_split": by_status.select("delivery_status", "orders"),
        "state_risk": by_state.where("placed_orders > 0").select(
            "customer_state", F.col("placed_orders").alias("orders"), F.col("placed_late_rate").alias("late_rate"), "lat", "lng"),
        # Without any order there is still one row.
        "delay_reason": whole.agg(*(F.max(c).alias(c) for c in _STAGES)),
    }


# Shipping distance bands: lower bound included, label and order number.
DISTANCE_BANDS = [
    (50.0, "0-50 km", 1),
    (150.0, "50-150 km", 2),
    (300.0, "150-300 km", 3),
    (600.0, "300-600 km", 4),
    (1000.0, "600-1000 km", 5),
    (None, "1000+ km", 6),
]


def _band(col, pick):
    expr = None
    for upper, label, order in DISTANCE_BANDS:
        value = F.lit(label) if pick == "label" else F.lit(order)
        if upper is None:
            return expr.otherwise(value)
        cond = col < F.lit(upper)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def distance_band(distance: str) -> Column:
    """The label of a distance's band; NULL for an unknown distance."""
    return F.when(F.col(distance).isNotNull(), _band(F.col(distance), "label"))


def distance_vs_late_rate(perf: DataFrame, year=None) -> DataFrame:
    """Item rows and seller-late rate per distance band (non-empty bands only)."""
    d = F.col("distance_km")
    rows = perf.where(year_filter(year) & d.isNotNull())
    return (rows.groupBy(_band(d, "order").alias("bucket_order"))
            .agg(F.count(F.lit(1)).alias("items"),
                 mean_pct("is_seller_late").alias("late_rate"))
            .select(_label_of_order(F.col("bucket_order")).alias("distance_bucket"),
                    F.col("bucket_order").cast("int").alias("bucket_order"), "items", "late_rate")
            .orderBy("bucket_order"))


def _label_of_order(order_col):
    expr = None
    for _, label, order in DISTANCE_BANDS:
        cond = order_col == F.lit(order)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def risk_level_trend(risk: DataFrame, year=None) -> DataFrame:
    """Share of HIGH and MEDIUM item rows per non-NULL purchase month, ascending."""
    lvl = F.col("risk_level")
    return (risk.where(year_filter(year) & F.col("order_purchase_month").isNotNull())
            .groupBy(F.col("order_purchase_month").alias("period"))
            .agg(F.count(F.lit(1)).alias("total_items"),
                 F.count_if(lvl == "HIGH").alias("_h"), F.count_if(lvl == "MEDIUM").alias("_m"))
            .select("period", "total_items",
                    pct("_h", "total_items").alias("high_risk_pct"),
                    pct("_m", "total_items").alias("medium_risk_pct"))
            .orderBy("period"))


def high_risk_watchlist(risk: DataFrame, perf: DataFrame, year=None,
                        limit: int | None = 20) -> DataFrame:
    """Top HIGH item rows whose order is neither delivered nor canceled."""
    statuses = (perf.select("order_id", "order_status").where(F.col("order_status").isNotNull())
                .distinct())
    cands = (risk.where(year_filter(year) & (F.col("risk_level") == "HIGH"))
             .join(statuses, "order_id", "inner")
             .where(~F.col("order_status").isin("delivered", "canceled")))
    ranked = cands.orderBy(F.col("risk_score").desc(), F.col("order_purchase_date").desc(),
                           F.col("order_id").asc(), F.col("seller_id").asc(),
                           F.col("order_item_id").asc())
    if limit is not None:
        ranked = ranked.limit(limit)
    return ranked.select(
        "order_id", "seller_id", "customer_state", "seller_state", "distance_km",
        round_half_up(F.col("seller_late_rate") * 100, 2).alias("seller_late_rate_pct"),
        "avg_processing_days", "risk_score", "order_purchase_date", "order_status")


def newest_year(perf: DataFrame) -> DataFrame:
    """One row holding the newest purchase year (NULL when there is none)."""
    return perf.agg(F.max("order_purchase_year").alias("year"))


_KPI_OUT = ["total_orders", "late_delivery_rate", "avg_delivery_days", "avg_review_score",
            "avg_distance_km"]
_DELTA_COLS = ["late_delivery_rate", "avg_delivery_days", "avg_review_score"]
_ROLLUP_KPI_COLS = ["is_delivery_late", "total_delivery_days", "avg_review_score", "distance_km"]


def _kpi_aggs(cond, prefix: str = ""):
    def w(c):
        return F.when(cond, F.col(c))
    return [
        F.count_if(cond).alias(f"{prefix}total_orders"),
        pct(F.sum(w("is_delivery_late")), F.count(w("is_delivery_late"))).alias(
            f"{prefix}late_delivery_rate"),
        round_half_up(F.avg(w("total_delivery_days")), 2).alias(f"{prefix}avg_delivery_days"),
        round_half_up(F.avg(w("avg_review_score")), 2).alias(f"{prefix}avg_review_score"),
        exact_mean(w("distance_km")).alias(f"{prefix}avg_distance_km"),
    ]


def overview_kpis(perf: DataFrame, risk: DataFrame, year="latest",
                  with_year: bool = False) -> DataFrame:
    """One row of KPIs for a year with changes from the previous year.

    ``year='latest'`` picks the newest year; ``None``/``'all'`` drops the filter
    and makes every change NULL. Order rows of the chosen year and the year
    before, and risk rows of the chosen year, are tagged and stacked, so one
    global aggregation yields the whole row without a cross join. Filtering
    to two years before the rollup is valid because an order has one year.
    """
    all_years = year is None or (isinstance(year, str) and year.lower() == "all")
    spark = perf.sparkSession
    if all_years:
        orders = order_level(perf).select(F.lit("cur").alias("_t"), *_ROLLUP_KPI_COLS)
        risky = risk.select(F.lit("risk").alias("_t"), "risk_level")
        year_rows = None
    else:
        if isinstance(year, str) and year.lower() == "latest":
            y = newest_year(perf)
        else:
            y = spark.range(1).select(F.lit(int(year)).alias("year"))
        tags = (y.select(F.col("year").alias("_y"), F.lit("cur").alias("_t"))
                .unionByName(y.select((F.col("year") - 1).alias("_y"), F.lit("prev").alias("_t"))))
        tagged = perf.join(F.broadcast(tags), F.col("order_purchase_year") == F.col("_y"), "inner")
        orders = (tagged.groupBy("order_id", "_t")
                  .agg(*[F.max(c).alias(c) for c in _ROLLUP_KPI_COLS])
                  .drop("order_id"))
        risky = (risk.join(F.broadcast(tags.where(F.col("_t") == "cur")),
                           F.col("order_purchase_year") == F.col("_y"), "inner")
                 .select(F.lit("risk").alias("_t"), "risk_level"))
        year_rows = tags.where(F.col("_t") == "cur").select(F.lit("year").alias("_t"), "_y")
    stacked = orders.unionByName(risky, allowMissingColumns=True)
    if year_rows is not None:
        stacked = stacked.unionByName(year_rows, allowMissingColumns=True)
    t = F.col("_t")
    row = stacked.agg(
        *_kpi_aggs(t == "cur"), *_kpi_aggs(t == "prev", "p_"),
        pct(F.count_if((t == "risk") & (F.col("risk_level") == "HIGH")),
            F.count_if(t == "risk")).alias("high_risk_rate"),
        (F.max(F.when(t == "year", F.col("_y"))) if year_rows is not None
         else F.lit(None).cast("int")).alias("year"),
    )
    if all_years:
        deltas = [F.lit(None).cast("double").alias(f"{c}_delta") for c in _DELTA_COLS]
    else:
        deltas = [
            F.when(F.col("p_total_orders") > 0,
                   round_half_up(F.col(c) - F.col(f"p_{c}"), 2)).alias(f"{c}_delta")
            for c in _DELTA_COLS
        ]
    out = [*_KPI_OUT, "high_risk_rate", *deltas]
    return row.select(*out, "year") if with_year else row.select(*out)

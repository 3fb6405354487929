"""What moved the late delivery rate from one year to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.operators.analytics import distance_band

_COUNTS = ("orders_before", "late_before", "orders_after", "late_after")


def _segmented_orders(perf: DataFrame) -> DataFrame:
    """Orders whose lateness is known, each with its segment in every dimension."""
    seller = (F.when((F.min("seller_id") == F.max("seller_id")) & (F.count("seller_id") == F.count(F.lit(1))), F.min("seller_id"))
              .when(F.count("seller_id") > 0, F.lit("several")))
    orders = perf.groupBy("order_id").agg(
        F.max("order_purchase_year").alias("year"), F.max("is_delivery_late").alias("late"), seller.alias("seller"),
        F.max("customer_state").alias("customer_state"), F.max("distance_km").alias("distance_km"))
    return orders.where("late IS NOT NULL").select(
        "year", "late", "seller", "customer_state", distance_band("distance_km").alias("distance"))


def late_rate_drivers(perf: DataFrame, year: int) -> DataFrame:
    """How much each seller, customer state and distance band contributed to the change of the late rate.

    The change against the previous year is split exactly. A segment's
    ``rate_effect`` says what its own lateness changed; its ``mix_effect``
    what its share of the orders changed. Both are in percentage points, and
    in each dimension they add up to the change of the whole rate. Without
    orders in either year there is nothing to compare and no row.
    """
    orders = _segmented_orders(perf.where(F.col("order_purchase_year").isin(year - 1, year)))
    segments = orders.unpivot(["year", "late"], ["seller", "customer_state", "distance"], "dimension", "segment")
    before, after, late = F.col("year") == year - 1, F.col("year") == year, F.col("late") == 1
    counts = segments.groupBy("dimension", "segment").agg(*(
        F.count_if(rows).alias(name) for name, rows in zip(_COUNTS, (before, before & late, after, after & late))))
    # One row per dimension, so this side of the join always fits a broadcast.
    totals = counts.groupBy(F.col("dimension").alias("_d")).agg(*(F.sum(c).alias(f"all_{c}") for c in _COUNTS))
    rows = counts.join(F.broadcast(totals.where("all_orders_before > 0 AND all_orders_after > 0")), F.col("dimension") == F.col("_d"))

    def rate(when: str, of: str = ""):
        return F.try_divide(100.0 * F.col(f"{of}late_{when}"), F.col(f"{of}orders_{when}"))

    share = {when: F.col(f"orders_{when}") / F.col(f"all_orders_{when}") for when in ("before", "after")}
    # A segment without orders in one year counts with the other year's rate.
    rate_before, rate_after = F.coalesce(rate("before"), rate("after")), F.coalesce(rate("after"), rate("before"))
    whole = (rate("before", "all_") + rate("after", "all_")) / 2
    return rows.select(
        "dimension", "segment", *_COUNTS,
        F.round((share["before"] + share["after"]) / 2 * (rate_after - rate_before), 6).alias("rate_effect"),
        F.round((share["after"] - share["before"]) * ((rate_before + rate_after) / 2 - whole), 6).alias("mix_effect"))

"""What was known about an item's seller and destination at the moment it was bought."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_HOUR = 3_600_000_000
_DAY = 24 * _HOUR


def totals_before(rows: DataFrame, events: DataFrame, key: str, at: str, sums: Sequence[str]) -> DataFrame:
    """Adds to each row the sums over all events of its key strictly before its time.

    ``at`` is a time in microseconds in both tables; NULL keys are equal. A key
    with very many events isn't gathered in one task: its events are summed
    by the hour, and only events of the row's own hour are looked at singly.
    """
    # A text that no NULL can be confused with keeps the join a plain equality.
    group = F.concat_ws("=", F.col(key).isNull().cast("string"), key).alias("_key")
    hour = F.floor(F.col(at) / _HOUR).alias("_hour")
    both = (rows.select(group, hour, F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row"))
            .unionByName(events.select(group, hour, F.col(at).alias("_at"), *sums), allowMissingColumns=True))
    within = Window.partitionBy("_key", "_hour").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    single = both.select("_key", "_hour", "_row", *(F.sum(c).over(within).alias(c) for c in sums)).where("_row IS NOT NULL")
    earlier = Window.partitionBy("_key").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (both.groupBy("_key", "_hour").agg(*(F.sum(c).alias(c) for c in sums))
             .select("_key", "_hour", *(F.sum(c).over(earlier).alias(f"_{c}") for c in sums)))
    zero = F.lit(0)
    return single.join(hours, ["_key", "_hour"]).select(
        "_row.*", *((F.coalesce(F.col(c), zero) + F.coalesce(F.col(f"_{c}"), zero)).alias(c) for c in sums))


def _flag_sums(flag: str, name: str) -> list:
    return [F.coalesce(F.col(flag), F.lit(0)).cast("long").alias(name), F.col(flag).isNotNull().cast("long").alias(f"{name}_known")]


def purchase_time_features(rows: DataFrame, open_days: int = 14) -> DataFrame:
    """One row per item with a purchase time: its seller's and destination's record before that time.

    ``rows`` are performance rows with the order's times. Hand-overs and
    deliveries count from the moment they happened, never from the item's
    final state, so nothing later than the purchase can leak into a feature.
    An item is open from its purchase until its hand-over, for ``open_days`` at
    most.
    """
    bought = rows.where("order_purchase_timestamp IS NOT NULL").select(
        "order_id", "order_item_id", "seller_id", "customer_state", "distance_km", "order_purchase_date", "is_delivery_late",
        "is_seller_late", "seller_processing_days",
        *(F.unix_micros(F.col(c).cast("timestamp")).alias(name) for c, name in (
            ("order_purchase_timestamp", "at"), ("order_delivered_carrier_date", "carrier"), ("order_delivered_customer_date", "delivered"))))
    # An earlier row counts once both its purchase and its hand-over lie in the past.
    handovers = bought.where("carrier IS NOT NULL").select(
        "seller_id", F.greatest("at", "carrier").alias("at"), F.lit(1).cast("long").alias("handed"),
        *_flag_sums("is_seller_late", "late"), F.col("seller_processing_days").alias("days"))
    opened = bought.select("seller_id", "at", F.lit(1).cast("long").alias("open"))
    # Times are whole microseconds: a row bought exactly open_days before still counts as open.
    closed = bought.select(
        "seller_id", F.greatest("at", F.least("carrier", F.col("at") + open_days * _DAY)).alias("at"), F.lit(-1).cast("long").alias("open"))
    of_seller = handovers.unionByName(opened, allowMissingColumns=True).unionByName(closed, allowMissingColumns=True)
    deliveries = bought.where("delivered IS NOT NULL").select(
        "customer_state", F.greatest("at", "delivered").alias("at"), *_flag_sums("is_delivery_late", "state_late"))
    items = bought.select("order_id", "order_item_id", "seller_id", "customer_state", "distance_km", "order_purchase_date",
                          "is_delivery_late", "at")
    known = totals_before(items, of_seller, "seller_id", "at", ["handed", "late", "late_known", "days", "open"])
    known = totals_before(known, deliveries, "customer_state", "at", ["state_late", "state_late_known"])
    return known.select(
        "order_id", "order_item_id", "seller_id", F.col("handed").alias("seller_handovers"),
        F.try_divide("late", "late_known").alias("seller_late_rate"), F.try_divide("days", "handed").alias("seller_processing_days"),
        F.col("open").alias("seller_open_items"), F.try_divide("state_late", "state_late_known").alias("state_late_rate"),
        "distance_km", "order_purchase_date", "is_delivery_late")

"""Comparing what customers paid with what their items cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MONEY = "decimal(20,2)"


def reconcile_payments(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order id found in any of the three current tables, with the amounts due and paid.

    The tables are stacked and summed in one aggregation, so several items
    and several payments of an order can't multiply each other. The amount
    due is NULL without items and where a price or freight is unknown.
    """
    cost = F.col("price") + F.col("freight_value")
    rows = (orders.select("order_id", "order_status", F.lit("order").alias("kind"))
            .unionByName(items.select("order_id", cost.alias("cost"), F.lit("item").alias("kind")), allowMissingColumns=True)
            .unionByName(payments.select("order_id", "payment_value", F.lit("payment").alias("kind")), allowMissingColumns=True))
    is_item = F.col("kind") == "item"
    sums = rows.groupBy("order_id").agg(
        F.max("order_status").alias("order_status"),
        F.bool_or(F.col("kind") == "order").alias("ordered"),
        F.bool_or(is_item).alias("has_items"),
        F.when(F.count_if(is_item) == F.count("cost"), F.sum("cost")).cast(_MONEY).alias("due"),
        F.coalesce(F.sum("payment_value"), F.lit(0)).cast(_MONEY).alias("paid"))
    difference = F.col("paid") - F.col("due")
    outcome = (F.when(~F.col("ordered"), "no order").when(~F.col("has_items"), "no items")
               .when(F.col("due").isNull(), "unknown").when(difference == 0, "paid")
               .when(F.col("paid") == 0, "unpaid").when(difference < 0, "underpaid").otherwise("overpaid"))
    return sums.select("order_id", "order_status", "due", "paid", difference.cast(_MONEY).alias("difference"),
                       outcome.alias("outcome"))

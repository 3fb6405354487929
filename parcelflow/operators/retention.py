"""Finding people who stopped ordering, and all rows that belong to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.operators.silver import latest_per_key
from parcelflow.schemas import CURRENT_SPECS

#: The tables that hold rows about a person's orders.
ORDER_TABLES = ("shop_orders", "order_items", "order_payments", "order_reviews")


def orders_of_people(landed_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """order_id, person and purchase time of every order, by its newest landed row.

    The person is the customer's unique id, or the customer id where the
    customer is not known.
    """
    spec = CURRENT_SPECS["shop_orders"]
    newest = latest_per_key(landed_orders.where(F.col("order_id").isNotNull()), spec.keys, spec.tiebreak,
                            spec.partition, spec.batch_rows_are_copies)
    people = customers.groupBy("customer_id").agg(F.min("customer_unique_id").alias("unique_id"))
    return newest.join(people, "customer_id", "left").select(
        "order_id", F.coalesce("unique_id", "customer_id").alias("person"), "order_purchase_timestamp")


def inactive_people(orders: DataFrame, cutoff: str) -> DataFrame:
    """People with a dated order before the cut-off and none from then on."""
    last = orders.groupBy("person").agg(F.max("order_purchase_timestamp").alias("last"))
    return last.where(F.col("person").isNotNull() & (F.col("last") < F.lit(cutoff).cast("timestamp_ntz"))).select("person")


def without_people(customers: DataFrame, people: DataFrame) -> DataFrame:
    """The customer rows of all other people, unchanged."""
    person = F.coalesce("customer_unique_id", "customer_id")
    return customers.withColumn("person", person).join(people, "person", "left_anti").select(*customers.columns)

"""Approximate aggregates with stated error bounds.

* Distinct shoppers per month: HyperLogLog sketches (DataSketches HLL in
  Spark), mergeable across days or partitions.
* Delivery-day quantiles: Spark's Greenwald-Khanna ``percentile_approx``,
  whose rank error is at most 1/accuracy and which returns actual values.
* Heavy sellers: a Misra-Gries summary built per partition and merged
  (mergeable summaries, Agarwal et al. 2012): with k counters every count
  is under-estimated by at most N/(k+1) and never over-estimated.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.operators.analytics import order_level


def monthly_distinct_shoppers(orders: DataFrame, customers: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct persons per purchase month.

    With lg_k = 16 the relative standard error is about 0.4%, so 3% is over
    seven standard errors; small months stay in the sketch's exact list mode.
    """
    people = customers.groupBy("customer_id").agg(
        F.min("customer_unique_id").alias("customer_unique_id"))
    p = F.col("order_purchase_timestamp")
    rows = (orders.where(p.isNotNull()).join(people, "customer_id", "left")
            .select(F.trunc(F.to_date(p), "month").alias("period"),
                    F.coalesce("customer_unique_id", "customer_id").alias("person")))
    return (rows.groupBy("period")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("person", lg_k))
                 .alias("distinct_shoppers_est"))
            .orderBy("period"))


def delivery_days_quantiles(perf: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order delivery days per state."""
    days = F.col("total_delivery_days")
    orders = order_level(perf).where(days.isNotNull())
    q = F.percentile_approx(days, [0.5, 0.9, 0.99], accuracy)
    return (orders.groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("customer_state", "orders", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (k+1)-th largest count, keep what stays positive."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    out = counts - cut
    return out[out > 0]


def _partition_summary(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = pd.Series(dtype="int64")
        n = 0
        for b in batches:
            n += len(b)
            acc = _reduce(acc.add(b["key"].value_counts(dropna=False), fill_value=0)
                          .astype("int64"), k)
        keys = [None if pd.isna(x) else str(x) for x in acc.index]
        yield pd.DataFrame({"key": keys + [None], "count": list(acc.values.astype("int64")) + [0],
                            "rows": [0] * len(acc) + [n]})
    return run


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.01,
                  max_error: float = 0.005) -> DataFrame:
    """Values holding at least ``min_share`` of the rows, in one pass with bounded error.

    Each partition keeps at most k = ceil(1/max_error) counters; partition
    summaries are added together and reduced once more. Every value with at
    least ``min_share`` of the rows is reported, none with less than
    ``min_share - max_error``; estimates undercount by at most
    ``max_error`` of all rows and never overcount.
    """
    k = int(-(-1 // max_error))
    summaries = df.select(F.col(column).cast("string").alias("key")).mapInPandas(
        _partition_summary(k), "key string, count long, rows long")
    merged = (summaries.groupBy("key", (F.col("count") == 0).alias("total"))
              .agg(F.sum("count").alias("count"), F.sum("rows").alias("rows")))
    # The row total and at most k + 1 counters: one bounded row.
    row = merged.orderBy(F.col("total").desc(), F.col("count").desc(), F.col("key")).limit(k + 2).agg(
        F.sort_array(F.collect_list(F.when(~F.col("total"), F.struct("count", "key"))), asc=False)
        .alias("top"),
        F.sum("rows").alias("n"))
    cut = F.when(F.size("top") > k, F.element_at("top", k + 1)["count"]).otherwise(F.lit(0))
    return (row.select(F.explode("top").alias("t"), cut.alias("cut"), "n")
            .select(F.col("t.key").alias(column), (F.col("t.count") - F.col("cut"))
                    .alias("items_est"), "n")
            .where(F.col("items_est") >= F.lit(min_share - max_error) * F.col("n"))
            .select(column, "items_est", (F.col("items_est") / F.col("n")).alias("share_est")))

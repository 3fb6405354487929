"""How orders change from load to load, and what that means for loads and risk levels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOOKBACK_DAYS = (0, 1, 3, 7, 14, 30, 60)


def order_versions(committed: DataFrame) -> DataFrame:
    """Every state an order has been in, with the batches from and to which it held.

    Rows of an order in one batch are copies. An order meets one row per
    batch it landed in, so its window stays small whatever the table's size.
    """
    values = [c for c in committed.columns if c not in ("order_id", "ingestion_date", "batch_id")]
    by_batch = Window.partitionBy("order_id").orderBy("batch_id")
    same = F.lit(True)
    for c in values:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(by_batch))
    starts = (committed.dropDuplicates(["order_id", "batch_id"])
              .withColumn("_same", same & (F.row_number().over(by_batch) > 1))
              .where(~F.col("_same")))
    return starts.select("order_id", F.row_number().over(by_batch).alias("version"), *values,
                         F.col("batch_id").alias("valid_from_batch"),
                         F.lead("batch_id").over(by_batch).alias("valid_to_batch"))


def watermark_gaps(landed: DataFrame, lookback_days: Sequence[int] = LOOKBACK_DAYS) -> DataFrame:
    """Arrivals that a purchase-time watermark would miss, for several look-backs.

    An arrival is an order in a batch: new in its first batch, an update
    later. The watermark before a batch is the latest purchase in the batches
    before it; there is one row per batch to order for that.
    """
    p = F.col("order_purchase_timestamp")
    arrivals = (landed.groupBy("order_id", "batch_id").agg(F.max(p).alias("_p"))
                .withColumn("_new", F.col("batch_id") == F.min("batch_id").over(
                    Window.partitionBy("order_id"))))
    before = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    marks = (landed.groupBy("batch_id").agg(F.max(p).alias("_latest"))
             .select("batch_id", F.max("_latest").over(before).alias("_mark")))
    kinds = {"new": F.col("_new"), "update": ~F.col("_new")}

    def missed(days: int):
        passed = F.col("_p") > F.col("_mark") - F.make_dt_interval(F.lit(days))
        return F.col("_mark").isNotNull() & ~F.coalesce(passed, F.lit(False))

    counts = arrivals.join(marks, "batch_id").agg(
        *[F.count_if(is_kind).alias(kind) for kind, is_kind in kinds.items()],
        *[F.count_if(is_kind & missed(d)).alias(f"{kind}_{d}")
          for kind, is_kind in kinds.items() for d in lookback_days])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(d).alias("lookback_days"), F.lit(kind).alias("arrival_type"),
                 F.col(kind).alias("arrivals"), F.col(f"{kind}_{d}").alias("missed"))
        for d in lookback_days for kind in kinds])))


def level_changes(old_risk: DataFrame, new_risk: DataFrame) -> DataFrame:
    """Items that are new or have another risk level than before."""
    old = old_risk.select("order_id", "order_item_id", F.col("risk_level").alias("old_level"),
                          F.col("risk_score").alias("old_score"))
    return (new_risk.join(old, ["order_id", "order_item_id"], "left")
            .where(~F.col("risk_level").eqNullSafe(F.col("old_level")))
            .select("order_id", "order_item_id", "seller_id", "old_level",
                    F.col("risk_level").alias("new_level"), "old_score",
                    F.col("risk_score").alias("new_score")))

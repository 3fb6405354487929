"""Streaming jobs over arriving order batches.

Arrivals are landed ``shop_orders`` batches dropped as Parquet files into a
landing folder. Every job keeps its progress in a checkpoint folder, so it
can be stopped and restarted (``availableNow`` runs drain what has arrived
and stop) without losing or repeating rows:

* landing to bronze uses the file sink, which commits each micro-batch
  exactly once through its own log;
* current orders are kept as a log of changes: ``foreachBatch`` writes only
  the rows of a micro-batch, under its epoch id, so a re-delivered one
  replaces itself; readers take the current row of each order;
* monthly late rates are a small table of counts, rewritten per micro-batch;
* quality counts use a stateful streaming aggregation per order id, whose
  updates are logged in the same way.

Late rows are never dropped: no event-time watermark is set, since an
order's later row must always be able to replace its earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelflow.functions import pct
from parcelflow.operators.silver import latest_per_key, uncommitted_batches
from parcelflow.schemas import CURRENT_SPECS, SHOP_ORDERS
from parcelflow.sources import versioned

MONTHLY_STATE = T.StructType([
    T.StructField("period", T.DateType()), T.StructField("orders", T.LongType()),
    T.StructField("flagged", T.LongType()), T.StructField("late", T.LongType()),
])
ORDER_CHECK_STATE = T.StructType([
    T.StructField("order_id", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("approved_before_purchase", T.LongType()),
    T.StructField("delivered_before_purchase", T.LongType()),
])


def order_arrivals(spark: SparkSession, landing_dir: str, max_files: int | None = None):
    """The landing folder as a stream of order rows with the declared schema."""
    reader = spark.readStream.schema(SHOP_ORDERS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_dir)


def land_to_bronze(stream: DataFrame, sink_dir: str, checkpoint_dir: str):
    """Drains arrived rows into Parquet partitioned by ingestion date; returns when done."""
    q = (stream.writeStream.format("parquet").partitionBy("ingestion_date")
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
         .start(sink_dir))
    q.awaitTermination()
    return q


def read_bronze_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Rows the file sink committed (its log decides which files count)."""
    return spark.read.schema(SHOP_ORDERS).parquet(sink_dir).select(*SHOP_ORDERS.fieldNames())


def _monthly(df: DataFrame, sign: int) -> DataFrame:
    p = F.col("order_purchase_timestamp")
    d, e = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    flagged = d.isNotNull() & e.isNotNull()
    late = flagged & (F.to_date(d) > F.to_date(e))
    return (df.where(p.isNotNull()).groupBy(F.trunc(F.to_date(p), "month").alias("period"))
            .agg((F.count(F.lit(1)) * sign).alias("orders"),
                 (F.count_if(flagged) * sign).alias("flagged"),
                 (F.count_if(late) * sign).alias("late")))


def _add_monthly(*parts: DataFrame) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.groupBy("period").agg(*[F.sum(c).cast("bigint").alias(c)
                                        for c in ("orders", "flagged", "late")])
            .where(F.col("orders") != 0))


def _latest(rows: DataFrame) -> DataFrame:
    spec = CURRENT_SPECS["shop_orders"]
    return latest_per_key(rows.select(*SHOP_ORDERS.fieldNames()), spec.keys, spec.tiebreak)


class CurrentOrdersSink:
    """``foreachBatch`` sink that logs arriving order rows.

    Keeps the monthly late-rate counts alongside: the changed orders'
    previous rows are withdrawn and their new rows added.
    """

    def __init__(self, spark: SparkSession, table_dir: str, monthly_dir: str | None,
                 load_runs: DataFrame | None = None):
        self.spark = spark
        self.table_dir = table_dir
        self.monthly_dir = monthly_dir
        self.load_runs = load_runs

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        rows = batch
        if self.load_runs is not None:
            bad = uncommitted_batches(self.load_runs, "shop_orders")
            rows = rows.join(bad, "batch_id", "left_anti")
        versioned.write_version(_latest(rows), self.table_dir, epoch_id)
        if self.monthly_dir is not None:
            log = versioned.read_log(self.spark, self.table_dir, SHOP_ORDERS, below=epoch_id + 1)
            keys = log.where(F.col("v") == epoch_id).select("order_id")
            changed = log.join(keys, "order_id", "left_semi")
            months = versioned.read_version(self.spark, self.monthly_dir, MONTHLY_STATE,
                                            below=epoch_id)
            updated = _add_monthly(months, _monthly(_latest(changed.where(F.col("v") < epoch_id)), -1),
                                   _monthly(_latest(changed), 1))
            versioned.write_version(updated, self.monthly_dir, epoch_id)


def upsert_current_orders(stream: DataFrame, sink: CurrentOrdersSink, checkpoint_dir: str):
    q = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def read_current_orders(spark: SparkSession, table_dir: str) -> DataFrame:
    return _latest(versioned.read_log(spark, table_dir, SHOP_ORDERS))


def monthly_late_rate(spark: SparkSession, monthly_dir: str) -> DataFrame:
    months = versioned.read_version(spark, monthly_dir, MONTHLY_STATE)
    return months.select("period", F.col("orders").alias("total_orders"),
                         pct("late", "flagged").alias("late_rate")).orderBy("period")


def order_check_counts(stream: DataFrame) -> DataFrame:
    """Stateful per-order counts of rows and of the two time-order failures."""
    return stream.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("order_approved_at") < F.col("order_purchase_timestamp"))
        .alias("approved_before_purchase"),
        F.count_if(F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp"))
        .alias("delivered_before_purchase"))


def run_order_checks(stream: DataFrame, table_dir: str, checkpoint_dir: str):
    """Logs the updated counts of each micro-batch; returns when what has arrived is counted."""
    def log(batch: DataFrame, epoch_id: int) -> None:
        versioned.write_version(batch.select(*ORDER_CHECK_STATE.fieldNames()), table_dir, epoch_id)

    q = (order_check_counts(stream).writeStream.outputMode("update")
         .foreachBatch(log)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def order_quality_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The four order checks of the quality report from the per-order counts."""
    counts = ORDER_CHECK_STATE.fieldNames()[1:]
    state = (versioned.read_log(spark, table_dir, ORDER_CHECK_STATE).groupBy("order_id")
             .agg(F.max_by(F.struct(*counts), "v").alias("_s")).select("order_id", "_s.*"))
    row = state.agg(
        F.coalesce(F.sum(F.when(F.col("order_id").isNull(), F.col("rows"))), F.lit(0))
        .alias("ORDERS_001_order_id_not_null"),
        F.count_if(F.col("rows") > 1).alias("ORDERS_002_order_id_duplicate"),
        F.coalesce(F.sum("approved_before_purchase"), F.lit(0))
        .alias("ORDERS_003_invalid_purchase_approved_time"),
        F.coalesce(F.sum("delivered_before_purchase"), F.lit(0))
        .alias("ORDERS_004_invalid_delivery_time"))
    names = ["ORDERS_001_order_id_not_null", "ORDERS_002_order_id_duplicate",
             "ORDERS_003_invalid_purchase_approved_time", "ORDERS_004_invalid_delivery_time"]
    return (row.select(*[F.col(n).cast("bigint").alias(n) for n in names])
            .unpivot([], names, "check_name", "failed_count")
            .withColumn("status", F.when(F.col("failed_count") == 0, F.lit("PASS"))
                        .otherwise(F.lit("FAIL"))))

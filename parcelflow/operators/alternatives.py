"""Other sellers who could ship an open high-risk item at a lower risk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.functions import haversine_km
from parcelflow.operators.gold import DEFAULT_RISK, RiskModel, risk_score, scored_rows


def lower_risk_sellers(rows: DataFrame, history: DataFrame, places: DataFrame,
                       model: RiskModel = DEFAULT_RISK) -> DataFrame:
    """The seller of the same product with the lowest risk, per HIGH item that waits for its seller.

    ``rows`` is the performance fact with product_id and
    order_delivered_carrier_date, ``history`` and ``places`` have one row per
    seller. Sellers whose distance, late rate or processing time is unknown are
    left out, because a missing value would pass for no risk. The best seller is
    NULL where nobody is better than the present one.
    """
    waiting = rows.where(F.col("order_delivered_carrier_date").isNull()
                         & ~F.col("order_status").isin("delivered", "canceled"))
    items = (scored_rows(waiting, history, model).where(F.col("risk_level") == "HIGH")
             .select("order_id", "order_item_id", "seller_id", "risk_score", "product_id",
                     "customer_lat", "customer_lng"))
    offers = (rows.select("product_id", "seller_id").distinct()
              .join(history.where("seller_late_rate IS NOT NULL AND avg_processing_days IS NOT NULL"), "seller_id")
              .join(places.where("seller_lat IS NOT NULL AND seller_lng IS NOT NULL"), "seller_id")
              .select("product_id", F.col("seller_id").alias("other_id"), "seller_late_rate",
                      "avg_processing_days", "seller_lat", "seller_lng"))
    pairs = items.join(offers, (items["product_id"] == offers["product_id"])
                       & (items["seller_id"] != offers["other_id"]), "left")
    km = haversine_km("customer_lat", "customer_lng", "seller_lat", "seller_lng")
    scored = pairs.withColumn("km", km).withColumn(
        "other_score", F.when(F.col("km").isNotNull(), risk_score(
            F.col("seller_late_rate"), F.col("km"), F.col("avg_processing_days"), model)))
    known = F.col("other_score").isNotNull()
    best = F.min(F.when(known, F.struct("other_score", "other_id", "km")))
    better = F.col("best.other_score") < F.col("risk_score")
    return (scored.groupBy("order_id", "order_item_id", "seller_id", "risk_score")
            .agg(F.count_if(known).alias("alternatives"), best.alias("best"))
            .select("order_id", "order_item_id", "seller_id", "risk_score", "alternatives",
                    F.when(better, F.col("best.other_id")).alias("best_seller_id"),
                    F.when(better, F.col("best.other_score")).alias("best_score"),
                    F.when(better, F.col("best.km")).alias("best_distance_km")))

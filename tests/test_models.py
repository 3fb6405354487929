"""Learned models keep their quality on purchases after the ones they learn from."""

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from parcelflow.operators.models import DEFAULT_SPLIT
from parcelflow.plans import delivery

KEYS = ["order_id", "order_item_id"]


def _later(fact):
    return fact.where(F.col("order_purchase_date") >= F.lit(DEFAULT_SPLIT).cast("date"))


def test_late_probability_ranks_better_than_the_risk_score(spark, data_root):
    source = os.path.join(data_root, "sf0.1")
    perf, risk = delivery.facts(spark, source)
    rows = (_later(perf).where("is_delivery_late IS NOT NULL")
            .select(*KEYS, F.col("is_delivery_late").cast("double").alias("label"))
            .join(risk.select(*KEYS, "risk_score"), KEYS)
            .join(delivery.late_delivery_classifier(spark, source), KEYS)).cache()
    learned, fixed = (BinaryClassificationEvaluator(rawPredictionCol=c).evaluate(rows)
                      for c in ("late_probability", "risk_score"))
    assert learned >= 0.6 and learned >= fixed, (learned, fixed)


def test_predicted_days_beat_the_promise_and_the_median(spark, data_root):
    source = os.path.join(data_root, "sf0.1")
    perf = delivery.performance(spark, source).select(*KEYS, "total_delivery_days", "order_purchase_date")
    promised = delivery.silver_current_rows(spark, source).select(
        "order_id", F.datediff("order_estimated_delivery_date", "order_purchase_timestamp").alias("promise"))
    valid = perf.where("total_delivery_days >= 0")
    median = valid.where(F.col("order_purchase_date") < F.lit(DEFAULT_SPLIT).cast("date")).agg(
        F.median("total_delivery_days")).first()[0]
    days = F.col("total_delivery_days")
    error = (_later(valid).join(promised, "order_id")
             .join(delivery.delivery_days_regressor(spark, source), KEYS)
             .agg(F.avg(F.abs(days - F.col("predicted_days"))), F.avg(F.abs(days - F.col("promise"))),
                  F.avg(F.abs(days - F.lit(median)))).first())
    assert error[0] < error[1] and error[0] < error[2], error

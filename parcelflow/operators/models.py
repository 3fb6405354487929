"""Learned models over the delivery facts (Spark MLlib, trained on the cluster).

Features are restricted to what is known when an order is placed. The
seller's history is taken point-in-time: per seller and month, hand-overs
are aggregated, and a running sum over *earlier* months gives the history
an item sees at purchase. The running sum works on the (seller, month)
aggregate, at most one row per seller and month, so a seller with a huge
share of the items does not make a large window partition.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.operators import gold as G

# Purchases before this date train the models; later ones are held out.
DEFAULT_SPLIT = "2024-10-01 00:00:00"


def risk_features(model: G.RiskModel = G.DEFAULT_RISK):
    """The three risk-score inputs, NULL as 0, capped as in the score."""
    r = F.coalesce(F.col("seller_late_rate"), F.lit(0.0))
    d = F.least(F.coalesce(F.col("distance_km"), F.lit(0.0)) / model.distance_cap_km, F.lit(1.0))
    p = F.least(F.coalesce(F.col("avg_processing_days"), F.lit(0.0)) / model.processing_cap_days,
                F.lit(1.0))
    return r.alias("seller_late_rate"), d.alias("distance"), p.alias("processing")


def fit_risk_weights(risk: DataFrame, perf: DataFrame) -> DataFrame:
    """Maximum-likelihood logistic regression of the late flag on the three risk inputs."""
    labels = perf.where(F.col("is_delivery_late").isNotNull()).select(
        "order_id", "order_item_id", F.col("is_delivery_late").cast("double").alias("label"))
    rows = risk.join(labels, ["order_id", "order_item_id"], "inner").select(
        *risk_features(), "label")
    vec = VectorAssembler(inputCols=["seller_late_rate", "distance", "processing"],
                          outputCol="features").transform(rows)
    lr = LogisticRegression(regParam=0.0, elasticNetParam=0.0, standardization=False,
                            maxIter=500, tol=1e-12, fitIntercept=True, family="binomial")
    m = lr.fit(vec)
    spark = risk.sparkSession
    coef = m.coefficients.toArray().tolist()
    return spark.createDataFrame(
        [("intercept", float(m.intercept)), ("seller_late_rate", coef[0]),
         ("distance", coef[1]), ("processing", coef[2])], "term string, weight double")


def _month_index(col):
    return F.year(col) * 12 + F.month(col)


def seller_history_at_purchase(rows: DataFrame) -> DataFrame:
    """Per (seller, purchase month): late rate, hand-overs and mean processing days so far.

    Only hand-overs in months before the purchase month count.
    """
    carrier = F.col("order_delivered_carrier_date")
    handed = (rows.where(carrier.isNotNull())
              .groupBy("seller_id", _month_index(carrier).alias("m"))
              .agg(F.count("is_seller_late").alias("flagged"),
                   F.sum("is_seller_late").alias("late"),
                   F.sum("seller_processing_days").alias("proc_sum"),
                   F.count("seller_processing_days").alias("proc_n")))
    wanted = (rows.select("seller_id", _month_index("order_purchase_timestamp").alias("m"))
              .where(F.col("m").isNotNull()).distinct())
    zero = [F.lit(0).cast("long").alias(c) for c in ("flagged", "late", "proc_n")] + \
        [F.lit(0.0).alias("proc_sum")]
    both = (handed.unionByName(wanted.select("seller_id", "m", *zero))
            .groupBy("seller_id", "m").agg(*[F.sum(c).alias(c) for c in
                                             ("flagged", "late", "proc_sum", "proc_n")]))
    w = Window.partitionBy("seller_id").orderBy("m").rangeBetween(Window.unboundedPreceding, -1)
    prior = both.select("seller_id", "m", *[F.sum(c).over(w).alias(c) for c in
                                            ("flagged", "late", "proc_sum", "proc_n")])
    return prior.select(
        "seller_id", F.col("m").alias("purchase_m"),
        F.coalesce(F.col("flagged"), F.lit(0)).cast("double").alias("prior_handovers"),
        F.try_divide(F.col("late"), F.col("flagged")).cast("double").alias("prior_late_rate"),
        F.try_divide(F.col("proc_sum"), F.col("proc_n")).cast("double").alias("prior_proc_days"))


CATEGORICAL = ["customer_state", "seller_state", "product_category_name", "payment_type"]
NUMERIC_CLASSIFIER = [
    "distance_km", "same_state", "prior_handovers", "prior_late_rate", "prior_proc_days",
    "price", "freight_value", "payment_installments", "payment_value", "purchase_month",
    "purchase_dow", "purchase_hour", "items_in_order", "missing_distance", "missing_history",
]
NUMERIC_REGRESSOR = [
    "distance_km", "same_state", "prior_handovers", "prior_late_rate", "prior_proc_days",
    "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
    "purchase_month", "purchase_dow", "purchase_hour", "items_in_order", "missing_distance",
    "missing_history",
]


def purchase_features(rows: DataFrame, products: DataFrame, payments: DataFrame) -> DataFrame:
    """Item rows with the features known at purchase (plus keys, split time and targets)."""
    hist = seller_history_at_purchase(rows)
    prods = products.groupBy("product_id").agg(*[
        F.min(c).alias(c) for c in ("product_category_name", "product_weight_g",
                                    "product_length_cm", "product_height_cm",
                                    "product_width_cm")])
    pays = payments.groupBy("order_id").agg(
        F.min_by("payment_type", "payment_sequential").alias("payment_type"),
        F.sum("payment_installments").cast("double").alias("payment_installments"),
        F.sum("payment_value").cast("double").alias("payment_value"))
    p = F.col("order_purchase_timestamp")
    sized = rows.withColumn("items_in_order",
                            F.count(F.lit(1)).over(Window.partitionBy("order_id")).cast("double"))
    out = (sized.withColumn("purchase_m", _month_index(p))
           .join(hist, ["seller_id", "purchase_m"], "left")
           .join(prods, "product_id", "left")
           .join(pays, "order_id", "left"))
    return out.select(
        "order_id", "order_item_id", "order_purchase_timestamp", "is_delivery_late",
        "total_delivery_days", "order_estimated_delivery_date", *CATEGORICAL,
        F.coalesce("distance_km", F.lit(-1.0)).alias("distance_km"),
        F.coalesce((F.col("customer_state") == F.col("seller_state")).cast("double"),
                   F.lit(0.0)).alias("same_state"),
        F.coalesce("prior_handovers", F.lit(0.0)).alias("prior_handovers"),
        F.coalesce("prior_late_rate", F.lit(-1.0)).alias("prior_late_rate"),
        F.coalesce("prior_proc_days", F.lit(-1.0)).alias("prior_proc_days"),
        F.coalesce(F.col("price").cast("double"), F.lit(-1.0)).alias("price"),
        F.coalesce(F.col("freight_value").cast("double"), F.lit(-1.0)).alias("freight_value"),
        F.coalesce("payment_installments", F.lit(-1.0)).alias("payment_installments"),
        F.coalesce("payment_value", F.lit(-1.0)).alias("payment_value"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in
          ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")],
        F.coalesce(F.month(p).cast("double"), F.lit(-1.0)).alias("purchase_month"),
        F.coalesce(F.dayofweek(p).cast("double"), F.lit(-1.0)).alias("purchase_dow"),
        F.coalesce(F.hour(p).cast("double"), F.lit(-1.0)).alias("purchase_hour"),
        "items_in_order",
        F.col("distance_km").isNull().cast("double").alias("missing_distance"),
        F.col("prior_late_rate").isNull().cast("double").alias("missing_history"),
    )


def _bins(train: DataFrame) -> int:
    """Enough bins for every category of the widest column, and one for unseen ones."""
    return max(64, *(n + 1 for n in train.agg(*[F.count_distinct(c) for c in CATEGORICAL]).first()))


def _pipeline(numeric: list[str], estimator) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep")
                for c in CATEGORICAL]
    assembler = VectorAssembler(inputCols=numeric + [f"{c}_ix" for c in CATEGORICAL],
                                outputCol="features", handleInvalid="keep")
    return Pipeline(stages=[*indexers, assembler, estimator])


def _train_rows(features: DataFrame, split: str) -> DataFrame:
    return features.where(F.col("order_purchase_timestamp")
                          < F.lit(split).cast("timestamp_ntz"))


def late_probability(features: DataFrame, split: str = DEFAULT_SPLIT) -> DataFrame:
    """Gradient-boosted trees for the late flag, trained on purchases before ``split``."""
    train = _train_rows(features, split).where(F.col("is_delivery_late").isNotNull()) \
        .withColumn("label", F.col("is_delivery_late").cast("double"))
    gbt = GBTClassifier(maxIter=100, maxDepth=3, stepSize=0.1, minInstancesPerNode=20, seed=7,
                        maxBins=_bins(train))
    model = _pipeline(NUMERIC_CLASSIFIER, gbt).fit(train)
    scored = model.transform(features)
    return scored.select("order_id", "order_item_id",
                         vector_to_array("probability")[1].alias("late_probability"))


def predicted_delivery_days(features: DataFrame, split: str = DEFAULT_SPLIT) -> DataFrame:
    """Gradient-boosted trees on absolute error for total delivery days, never below 0."""
    target = F.col("total_delivery_days")
    train = _train_rows(features, split).where(target.isNotNull() & (target >= 0)) \
        .withColumn("label", target)
    gbt = GBTRegressor(maxIter=150, maxDepth=3, stepSize=0.3, lossType="absolute",
                       minInstancesPerNode=20, seed=7, maxBins=_bins(train))
    model = _pipeline(NUMERIC_REGRESSOR, gbt).fit(train)
    return model.transform(features).select(
        "order_id", "order_item_id",
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_days"))

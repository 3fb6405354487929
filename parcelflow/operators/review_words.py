"""Words that customers use in reviews of late and of punctual deliveries."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _composed(text: pd.Series) -> pd.Series:
    """Accented letters as single characters, which Spark has no function for."""
    return text.str.normalize("NFC")


def _words(column: str):
    found = F.regexp_extract_all(_composed(F.lower(F.col(column))), F.lit(r"(\p{L}+)"), F.lit(1))
    return F.coalesce(found, F.array().cast("array<string>"))


def word_counts(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Late and punctual reviews that contain each word; the row without a word counts them all.

    Counting the reviews along with the words saves a second pass over them.
    """
    d, e = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    delivered = (orders.where(d.isNotNull() & e.isNotNull())
                 .select("order_id", (F.to_date(d) > F.to_date(e)).alias("_late")))
    texts = reviews.where(F.col("review_comment_title").isNotNull()
                          | F.col("review_comment_message").isNotNull())
    words = F.array_union(_words("review_comment_title"), _words("review_comment_message"))
    return (texts.join(delivered, "order_id")
            .select("_late", F.explode(F.array_append(words, F.lit(None).cast("string"))).alias("word"))
            .groupBy("word").agg(F.count_if("_late").alias("late_reviews"),
                                 F.count_if(~F.col("_late")).alias("punctual_reviews")))


def late_words(counts: DataFrame) -> DataFrame:
    """Each word's share of late and of punctual reviews, and how many times higher the first is.

    ``counts`` are written :func:`word_counts`.
    """
    total = counts.where(F.col("word").isNull()).first()
    late, punctual = (total.late_reviews, total.punctual_reviews) if total else (0, 0)
    return (counts.where(F.col("word").isNotNull())
            .withColumn("late_share", F.try_divide(F.col("late_reviews").cast("double"), F.lit(late)))
            .withColumn("punctual_share",
                        F.try_divide(F.col("punctual_reviews").cast("double"), F.lit(punctual)))
            .withColumn("lift", F.try_divide("late_share", "punctual_share")))

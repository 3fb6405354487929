"""Profiling: row counts, repeated keys, NULL counts, value frequencies,
numeric statistics and out-of-range counts, over tables as stored.

The report takes one aggregation pass per table for everything that needs no
grouping, and one more for each repeated-key or value-frequency profile.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Profiles of the source, in the order they are reported.
ROW_COUNT_TABLES = (
    "customers", "geolocation", "shop_orders", "order_items", "order_payments",
    "order_reviews", "products", "sellers", "category_translation",
)
DUPLICATE_KEY_PROFILES = (
    ("customers", ("customer_id",)),
    ("geolocation", ("geolocation_zip_code_prefix",)),
    ("shop_orders", ("order_id",)),
    ("order_items", ("order_id", "order_item_id")),
)
NULL_COUNT_PROFILES = (
    ("customers", ("customer_id", "customer_unique_id", "customer_zip_code_prefix",
                   "customer_city", "customer_state")),
    ("geolocation", ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng")),
    ("shop_orders", ("order_purchase_timestamp", "order_approved_at",
                     "order_delivered_carrier_date", "order_delivered_customer_date")),
    ("order_reviews", ("review_comment_message",)),
    ("products", ("product_category_name", "product_weight_g", "product_length_cm",
                  "product_height_cm", "product_width_cm")),
    ("category_translation", ("product_category_name_english",)),
)
VALUE_COUNT_PROFILES = (
    ("customers", "customer_state"),
    ("shop_orders", "order_status"),
    ("order_payments", "payment_type"),
    ("order_reviews", "review_score"),
    ("sellers", "seller_state"),
)
NUMERIC_PROFILES = (
    ("order_items", "price"),
    ("order_items", "freight_value"),
    ("order_payments", "payment_value"),
    ("products", "product_weight_g"),
)
RANGE_PROFILES = (
    ("geolocation", "geolocation_lat", -90.0, 90.0),
    ("geolocation", "geolocation_lng", -180.0, 180.0),
)


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def key_text(cols: Sequence[str], null_as: str | None = None) -> "F.Column":
    """Key parts as text joined by '|'.

    With ``null_as=None`` a key with a NULL part is NULL; otherwise NULL
    parts are written as ``null_as``.
    """
    parts = [F.col(c).cast("string") for c in cols]
    if null_as is not None:
        parts = [F.coalesce(p, F.lit(null_as)) for p in parts]
        return F.concat_ws("|", *parts)
    return F.concat(*[x for p in parts for x in (p, F.lit("|"))][:-1])


def row_counts(tables: Mapping[str, DataFrame], names: Sequence[str] = ROW_COUNT_TABLES):
    """Stored row count of each table (repeats counted)."""
    return _union([tables[n].agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(n).alias("table_name"), "row_count") for n in names])


def duplicate_keys(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one stored row, with their counts."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
                    key_text(keys).alias("key_value"), "occurrences"))


def _missing(col: str):
    return F.count_if(F.col(col).isNull())


def _mean(col: str):
    """Money stays exact until the division."""
    return F.sum(col).cast("double") / F.count(col)


def _outside(col: str, lo: float, hi: float):
    return F.count_if(F.col(col).isNotNull() & ~F.col(col).between(lo, hi))


def null_counts(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """NULL count of each column in one pass."""
    wide = df.agg(*[_missing(c).alias(c) for c in cols])
    return wide.unpivot([], list(cols), "column_name", "null_count").select(
        F.lit(table).alias("table_name"), "column_name", "null_count")


def value_counts(df: DataFrame, table: str, col: str) -> DataFrame:
    """Frequency of each value as text, NULL its own value."""
    return (df.groupBy(F.col(col).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                    "value", "rows"))


def numeric_stats(df: DataFrame, table: str, col: str) -> DataFrame:
    """Minimum, maximum and mean over non-NULL values."""
    return df.agg(
        F.min(col).cast("double").alias("min_value"), F.max(col).cast("double").alias("max_value"),
        _mean(col).alias("mean_value"),
    ).select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "min_value",
             "max_value", "mean_value")


def out_of_range(df: DataFrame, table: str, col: str, lo: float, hi: float) -> DataFrame:
    """Rows whose value lies outside [lo, hi]; NULL is not counted."""
    return df.agg(_outside(col, lo, hi).alias("out_of_range")).select(
        F.lit(col).alias("column_name"), F.lit(float(lo)).alias("lo"), F.lit(float(hi)).alias("hi"),
        "out_of_range")


def table_figures(df: DataFrame, table: str) -> DataFrame:
    """Row count, NULL counts, statistics and range counts of a table in a single pass."""
    figures = [("row_count", None, F.count(F.lit(1)))]
    figures += [("null_count", c, _missing(c)) for t, cols in NULL_COUNT_PROFILES if t == table
                for c in cols]
    figures += [(name, c, f(c)) for t, c in NUMERIC_PROFILES if t == table
                for name, f in (("min", F.min), ("max", F.max), ("mean", _mean))]
    figures += [("out_of_range", c, _outside(c, lo, hi)) for t, c, lo, hi in RANGE_PROFILES
                if t == table]
    wide = df.agg(*[f.cast("double").alias(f"_{i}") for i, (_, _, f) in enumerate(figures)])
    rows = F.array(*[F.struct(F.lit(name).alias("profile"),
                              F.lit(c).cast("string").alias("column_name"),
                              F.lit(None).cast("string").alias("value"),
                              F.col(f"_{i}").alias("measure"))
                     for i, (name, c, _) in enumerate(figures)])
    return wide.select(F.lit(table).alias("table_name"), F.inline(rows))


def profile_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([duplicate_keys(tables[t], t, k) for t, k in DUPLICATE_KEY_PROFILES])


def profile_null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([null_counts(tables[t], t, c) for t, c in NULL_COUNT_PROFILES])


def profile_value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([value_counts(tables[t], t, c) for t, c in VALUE_COUNT_PROFILES])


def profile_numeric_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([numeric_stats(tables[t], t, c) for t, c in NUMERIC_PROFILES])


def profile_out_of_range(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([out_of_range(tables[t], t, c, lo, hi) for t, c, lo, hi in RANGE_PROFILES])


def profiling_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All profiles in one long shape: (table_name, profile, column_name, value, measure)."""
    def shape(df, profile, column, value, measure):
        return df.select("table_name", F.lit(profile).alias("profile"),
                         F.col(column).alias("column_name"), F.col(value).alias("value"),
                         F.col(measure).cast("double").alias("measure"))

    return _union([
        *[table_figures(tables[t], t) for t in ROW_COUNT_TABLES],
        shape(profile_duplicate_keys(tables), "duplicate_key", "key_columns", "key_value",
              "occurrences"),
        shape(profile_value_counts(tables), "value_count", "column_name", "value", "rows"),
    ])

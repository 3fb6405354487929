"""Declared schemas, keys and load specs of the source and control tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(10, 2)
_DATE = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BATCH_FIELDS = (("ingestion_date", _DATE), ("batch_id", _S))

CUSTOMERS = _schema(
    ("customer_id", _S), ("customer_unique_id", _S), ("customer_zip_code_prefix", _I),
    ("customer_city", _S), ("customer_state", _S),
)
GEOLOCATION = _schema(
    ("geolocation_zip_code_prefix", _I), ("geolocation_lat", _D), ("geolocation_lng", _D),
    ("geolocation_city", _S), ("geolocation_state", _S),
)
PRODUCTS = _schema(
    ("product_id", _S), ("product_category_name", _S), ("product_name_lenght", _I),
    ("product_description_lenght", _I), ("product_photos_qty", _I), ("product_weight_g", _I),
    ("product_length_cm", _I), ("product_height_cm", _I), ("product_width_cm", _I),
)
SELLERS = _schema(
    ("seller_id", _S), ("seller_zip_code_prefix", _I), ("seller_city", _S), ("seller_state", _S),
)
ORDER_PAYMENTS = _schema(
    ("order_id", _S), ("payment_sequential", _I), ("payment_type", _S),
    ("payment_installments", _I), ("payment_value", _MONEY),
)
CATEGORY_TRANSLATION = _schema(
    ("product_category_name", _S), ("product_category_name_english", _S),
)
SHOP_ORDERS = _schema(
    ("order_id", _S), ("customer_id", _S), ("order_status", _S),
    ("order_purchase_timestamp", _TS), ("order_approved_at", _TS),
    ("order_delivered_carrier_date", _TS), ("order_delivered_customer_date", _TS),
    ("order_estimated_delivery_date", _TS), *BATCH_FIELDS,
)
ORDER_ITEMS = _schema(
    ("order_id", _S), ("order_item_id", _I), ("product_id", _S), ("seller_id", _S),
    ("shipping_limit_date", _TS), ("price", _MONEY), ("freight_value", _MONEY), *BATCH_FIELDS,
)
ORDER_REVIEWS = _schema(
    ("review_id", _S), ("order_id", _S), ("review_score", _I), ("review_comment_title", _S),
    ("review_comment_message", _S), ("review_creation_date", _TS),
    ("review_answer_timestamp", _TS), *BATCH_FIELDS,
)
LOAD_STATE = _schema(
    ("table_name", _S), ("load_type", _S), ("watermark_column", _S), ("last_watermark", _S),
    ("last_batch_id", _S), ("last_run_time", _TS), ("updated_at", _TS),
)
LOAD_RUNS = _schema(
    ("run_id", _L), ("batch_id", _S), ("table_name", _S), ("load_type", _S),
    ("start_time", _TS), ("end_time", _TS), ("rows_extracted", _I), ("status", _S),
    ("error_message", _S),
)

SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "geolocation": GEOLOCATION,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "category_translation": CATEGORY_TRANSLATION,
    "load_state": LOAD_STATE,
    "load_runs": LOAD_RUNS,
}

# The nine source tables in their fixed nightly load order.
LOAD_ORDER = (
    "customers", "geolocation", "shop_orders", "order_items", "order_payments",
    "order_reviews", "products", "sellers", "category_translation",
)
INCREMENTAL_TABLES = ("shop_orders", "order_items", "order_reviews")
FULL_TABLES = tuple(t for t in LOAD_ORDER if t not in INCREMENTAL_TABLES)


@dataclass(frozen=True)
class CurrentSpec:
    """How the current row of a landed table is chosen.

    ``keys`` identify a row; among committed rows of a key the greatest
    ``batch_id`` wins and ties inside a batch go to the lowest ``tiebreak``
    values, NULL last. ``partition`` names a never-NULL key column to
    hash-partition by once, so that both aggregations and later joins on it
    reuse one shuffle. ``batch_rows_are_copies`` records that rows of one
    key inside one batch are always identical, so no tie-break is needed.
    """

    keys: tuple[str, ...]
    tiebreak: tuple[str, ...]
    partition: str | None = None
    batch_rows_are_copies: bool = False


CURRENT_SPECS: dict[str, CurrentSpec] = {
    "shop_orders": CurrentSpec(
        ("order_id",),
        ("customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
         "order_delivered_carrier_date", "order_delivered_customer_date",
         "order_estimated_delivery_date", "ingestion_date"),
        "order_id",
        True,
    ),
    "order_items": CurrentSpec(
        ("order_id", "order_item_id"),
        ("product_id", "seller_id", "price", "freight_value", "shipping_limit_date",
         "ingestion_date"),
        "order_id",
    ),
    "order_reviews": CurrentSpec(
        ("review_id", "order_id"),
        ("review_score", "review_comment_title", "review_comment_message",
         "review_creation_date", "review_answer_timestamp", "ingestion_date"),
    ),
}

# Full tables: the columns that identify one current row (None: whole distinct rows).
FULL_KEYS: dict[str, tuple[str, ...] | None] = {
    "customers": ("customer_id",),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "order_payments": ("order_id", "payment_sequential"),
    "geolocation": None,
    "category_translation": None,
}

# NOT NULL columns of the source DDL.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id", "customer_unique_id"),
    "shop_orders": ("order_id", "customer_id"),
    "order_items": ("order_id", "order_item_id", "product_id", "seller_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "products": ("product_id",),
    "sellers": ("seller_id",),
}

# Character length limits of the source DDL (ids are 32 hex characters).
MAX_LENGTH: dict[str, dict[str, int]] = {
    "customers": {"customer_id": 32, "customer_unique_id": 32, "customer_city": 100,
                  "customer_state": 2},
    "geolocation": {"geolocation_city": 100, "geolocation_state": 2},
    "shop_orders": {"order_id": 32, "customer_id": 32, "order_status": 20, "batch_id": 32},
    "order_items": {"order_id": 32, "product_id": 32, "seller_id": 32, "batch_id": 32},
    "order_payments": {"order_id": 32, "payment_type": 30},
    "order_reviews": {"review_id": 32, "order_id": 32, "batch_id": 32},
    "products": {"product_id": 32, "product_category_name": 100},
    "sellers": {"seller_id": 32, "seller_city": 100, "seller_state": 2},
    "category_translation": {"product_category_name": 100,
                             "product_category_name_english": 100},
}

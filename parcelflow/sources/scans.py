"""Scans of the operational source: full snapshots and incremental deltas.

Deltas are plain filters on the watermark column against a typed literal,
so Parquet and JDBC sources receive them as pushed-down predicates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WATERMARK_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


class LoadTypeError(ValueError):
    """A table's load type is neither ``full`` nor ``incremental``."""


def parse_watermark(text: str | None) -> dt.datetime | None:
    """A stored watermark text as a zone-less timestamp; NULL or blank means never loaded."""
    if text is None or not str(text).strip():
        return None
    s = str(text).strip().replace("T", " ")
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(s, fmt)
        except ValueError:
            continue
    raise ValueError(f"unreadable watermark {text!r}")


def format_watermark(col) -> "F.Column":
    return F.date_format(col, WATERMARK_FORMAT)


def check_load_type(load_type: str | None) -> str:
    if load_type not in ("full", "incremental"):
        raise LoadTypeError(f"unknown load type {load_type!r}")
    return load_type


def full_scan(df: DataFrame, load_type: str = "full") -> DataFrame:
    """Every stored row of a snapshot, unchanged."""
    check_load_type(load_type)
    return df


def incremental_scan(df: DataFrame, watermark_column: str, watermark: str | None,
                     lookback: dt.timedelta | None = None) -> DataFrame:
    """Rows whose watermark column is strictly greater than the stored watermark.

    A NULL or blank watermark is a first load and returns every row, NULL
    watermark values included. ``lookback`` lowers the bound; the silver
    layer removes the overlap it re-reads.
    """
    if watermark_column not in df.columns:
        raise KeyError(f"watermark column {watermark_column!r} is not a column of the table")
    bound = parse_watermark(watermark)
    if bound is None:
        return df
    if lookback:
        bound = bound - lookback
    return df.where(F.col(watermark_column) > F.lit(bound.isoformat(sep=" ")).cast("timestamp_ntz"))


def new_parent_keys(orders: DataFrame, watermark: str | None,
                    key: str = "order_id", column: str = "order_purchase_timestamp") -> DataFrame:
    """Orders purchased after the watermark: one row per key with its greatest purchase time."""
    bound = parse_watermark(watermark)
    rows = orders.where(F.col(column).isNotNull())
    if bound is not None:
        rows = rows.where(F.col(column) > F.lit(bound.isoformat(sep=" ")).cast("timestamp_ntz"))
    return rows.groupBy(key).agg(F.max(column).alias("_parent_watermark"))


def items_of_new_orders(items: DataFrame, orders: DataFrame, watermark: str | None) -> DataFrame:
    """Items whose order was purchased after the watermark, item columns only.

    A semi-join, so an item row is returned once however many order rows
    match. With a NULL watermark every item is returned.
    """
    if parse_watermark(watermark) is None:
        return items
    return items.join(new_parent_keys(orders, watermark), "order_id", "left_semi")

"""Small hand-built tables for operator tests (all values are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from parcelflow.operators.gold import Silver
from parcelflow.schemas import SCHEMAS


def frame(spark: SparkSession, table: str, rows: list[dict]):
    schema = SCHEMAS[table]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def order(oid, cid="c1", status="delivered", purchase="2024-03-01 10:00:00",
          carrier="2024-03-02 10:00:00", delivered="2024-03-05 10:00:00",
          estimate="2024-03-10 00:00:00", batch="20240302T020000"):
    return {"order_id": oid, "customer_id": cid, "order_status": status,
            "order_purchase_timestamp": ts(purchase) if purchase else None,
            "order_approved_at": None,
            "order_delivered_carrier_date": ts(carrier) if carrier else None,
            "order_delivered_customer_date": ts(delivered) if delivered else None,
            "order_estimated_delivery_date": ts(estimate) if estimate else None,
            "ingestion_date": dt.date(int(batch[:4]), int(batch[4:6]), int(batch[6:8])),
            "batch_id": batch}


def item(oid, n=1, seller="s1", product="p1", limit="2024-03-03 10:00:00", price=10,
         batch="20240302T020000"):
    import decimal
    return {"order_id": oid, "order_item_id": n, "product_id": product, "seller_id": seller,
            "shipping_limit_date": ts(limit) if limit else None,
            "price": None if price is None else decimal.Decimal(price),
            "freight_value": decimal.Decimal(1),
            "ingestion_date": dt.date(int(batch[:4]), int(batch[4:6]), int(batch[6:8])),
            "batch_id": batch}


def silver(spark, orders, items, reviews=(), customers=None, sellers=None, geo=None) -> Silver:
    customers = customers if customers is not None else [
        {"customer_id": "c1", "customer_unique_id": "u1", "customer_zip_code_prefix": 1000,
         "customer_state": "SP"}]
    sellers = sellers if sellers is not None else [
        {"seller_id": "s1", "seller_zip_code_prefix": 2000, "seller_state": "RJ"}]
    geo = geo if geo is not None else [
        {"geolocation_zip_code_prefix": 1000, "geolocation_lat": -23.5,
         "geolocation_lng": -46.6},
        {"geolocation_zip_code_prefix": 2000, "geolocation_lat": -22.9,
         "geolocation_lng": -43.2}]
    return Silver(orders=frame(spark, "shop_orders", list(orders)),
                  items=frame(spark, "order_items", list(items)),
                  reviews=frame(spark, "order_reviews", list(reviews)),
                  customers=frame(spark, "customers", customers),
                  sellers=frame(spark, "sellers", sellers),
                  geolocation=frame(spark, "geolocation", geo))

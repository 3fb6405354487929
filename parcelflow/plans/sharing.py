"""A copy of the lake that can be given to analysts and partners."""

from __future__ import annotations

import secrets

from pyspark.sql import SparkSession

from parcelflow.operators import gold as G
from parcelflow.operators.pseudonyms import pseudonymize
from parcelflow.plans.refresh import current_tables, write_all
from parcelflow.session import new_work_dir
from parcelflow.sources.tables import Tables


def pseudonymized_copy(spark: SparkSession, source_dir: str, key: bytes | None = None, copy_dir: str | None = None):
    """Writes the nine current tables without real ids or review texts; returns the performance fact built from them.

    Ids are replaced alike in all tables, so the copy joins as the original
    does. Copies made with one key can be joined with each other. Without a
    key a random one is drawn and forgotten. The key is never written to the
    copy, but Spark's query plans and event log hold it, so keep those private.
    """
    key = secrets.token_bytes(32) if key is None else key
    if not key:
        raise ValueError("an empty key protects nothing")
    tables = {name: pseudonymize(rows, key) for name, rows in current_tables(Tables(spark, source_dir)).items()}
    copy = write_all(tables, copy_dir or new_work_dir(spark, "pseudonymized"))
    return G.performance_fact(G.Silver(
        orders=copy["shop_orders"], items=copy["order_items"], reviews=copy["order_reviews"],
        customers=copy["customers"], sellers=copy["sellers"], geolocation=copy["geolocation"]))

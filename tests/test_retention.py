"""Removing inactive people takes all their rows, and nothing is left to remove afterwards."""

import os

from pyspark.sql import functions as F

from parcelflow.plans import retention
from parcelflow.session import checkpoint_root
from parcelflow.sources.tables import Tables


def test_second_run_removes_nothing(spark, data_root, tmp_path):
    source, lake = os.path.join(data_root, "sf0.001"), str(tmp_path / "lake")
    cutoff = "2023-07-01 00:00:00"
    first = retention.purge_inactive_customers(spark, source, cutoff, lake).collect()
    assert all(r.rows_removed > 0 for r in first)

    for name in ("sellers", "geolocation", "products", "category_translation", "load_runs"):
        os.symlink(f"{source}/{name}.parquet", f"{lake}/tables/{name}.parquet")
    again = retention.purge_inactive_customers(spark, f"{lake}/tables", cutoff, str(tmp_path / "again")).collect()
    assert {r.table_name: r.rows_before for r in again} == {r.table_name: r.rows_before - r.rows_removed for r in first}
    assert all(r.rows_removed == 0 for r in again)

    before, after = Tables(spark, source), Tables(spark, f"{lake}/tables")
    gone = before.shop_orders.select("order_id").subtract(after.shop_orders.select("order_id"))
    for path in ("gold/performance", "gold/risk", "silver/order_items", "silver/order_payments", "silver/order_reviews"):
        assert spark.read.parquet(f"{lake}/{path}").join(gone, "order_id", "left_semi").isEmpty()


def _tables_below(*roots):
    """Every folder that holds Parquet files."""
    return {folder for root in roots for folder, _, files in os.walk(root) if any(f.endswith(".parquet") for f in files)}


def test_no_written_table_names_a_removed_person(spark, data_root, tmp_path):
    source, lake, work = os.path.join(data_root, "sf0.001"), str(tmp_path / "lake"), checkpoint_root(spark).removeprefix("file:")
    earlier = _tables_below(work)
    retention.purge_inactive_customers(spark, source, lake_dir=lake)
    before, after = Tables(spark, source), Tables(spark, f"{lake}/tables")
    gone = {name: {r[0] for r in before[table].select(name).subtract(after[table].select(name)).collect()}
            for table, name in (("shop_orders", "order_id"), ("customers", "customer_id"), ("customers", "customer_unique_id"))}
    assert all(gone.values())
    written = _tables_below(lake, work) - earlier
    assert written
    for folder in written:
        rows = spark.read.parquet(folder)
        for column in [c for c, kind in rows.dtypes if kind == "string"]:
            ids = gone["order_id"] | gone["customer_id"] | gone["customer_unique_id"]
            assert rows.where(F.col(column).isin(list(ids))).isEmpty(), (folder, column)

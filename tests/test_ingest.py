"""Nightly ingestion, restart, watermarks and bronze batches on hand-built sources."""

import datetime as dt
import os
import tempfile
import time

import pytest

from builders import frame, item, order
from parcelflow.operators.control import fold_runs
from parcelflow.plans.ingest import Lake, nightly_ingest, restart_stopped_batch
from parcelflow.plans.refresh import gold_refresh, incremental_gold_refresh
from parcelflow.plans.source_checks import conform_schema_quarantine, quality_failing_rows
from parcelflow.schemas import LOAD_ORDER
from parcelflow.sources.scans import incremental_scan, items_of_new_orders
from parcelflow.sources.tables import Tables


def _state_rows(orders_wm=None):
    rows = []
    for t in LOAD_ORDER:
        inc = t in ("shop_orders", "order_items", "order_reviews")
        col = {"order_reviews": "review_creation_date"}.get(t, "order_purchase_timestamp")
        rows.append({"table_name": t, "load_type": "incremental" if inc else "full",
                     "watermark_column": col if inc else None,
                     "last_watermark": orders_wm if t == "shop_orders" else None})
    return rows


def _write_source(spark, root, orders, items):
    tables = {
        "shop_orders": frame(spark, "shop_orders", orders),
        "order_items": frame(spark, "order_items", items),
        "order_reviews": frame(spark, "order_reviews", []),
        "customers": frame(spark, "customers", [{"customer_id": "c1",
                                                 "customer_unique_id": "u1"}]),
        "geolocation": frame(spark, "geolocation", []),
        "order_payments": frame(spark, "order_payments", []),
        "products": frame(spark, "products", [{"product_id": "p1"}]),
        "sellers": frame(spark, "sellers", [{"seller_id": "s1"}]),
        "category_translation": frame(spark, "category_translation", []),
        "load_state": frame(spark, "load_state", _state_rows()),
        "load_runs": frame(spark, "load_runs", []),
    }
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))
    return Tables(spark, root)


@pytest.fixture
def workdir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_watermark_scan_is_strict_and_null_watermark_reads_all(spark):
    rows = [order("a", purchase="2024-01-01 00:00:00"), order("b", purchase="2024-01-02 00:00:00"),
            order("c", purchase="2024-01-03 00:00:00"), order("d", purchase=None)]
    df = frame(spark, "shop_orders", rows)
    got = incremental_scan(df, "order_purchase_timestamp", "2024-01-02 00:00:00").collect()
    assert [r.order_id for r in got] == ["c"]
    assert incremental_scan(df, "order_purchase_timestamp", None).count() == 4
    assert incremental_scan(df, "order_purchase_timestamp", "  ").count() == 4
    back = incremental_scan(df, "order_purchase_timestamp", "2024-01-02 00:00:00",
                            dt.timedelta(days=1)).count()
    assert back == 2
    with pytest.raises(KeyError):
        incremental_scan(df, "no_such_column", "2024-01-01")


def test_items_follow_new_parents_without_fan_out(spark):
    orders = frame(spark, "shop_orders", [order("a", purchase="2024-01-01 00:00:00"),
                                          order("b", purchase="2024-01-05 00:00:00"),
                                          order("b", purchase="2024-01-05 00:00:00")])
    items = frame(spark, "order_items", [item("a"), item("b", 1), item("b", 2), item("b", 2)])
    got = items_of_new_orders(items, orders, "2024-01-02 00:00:00").collect()
    assert sorted((r.order_id, r.order_item_id) for r in got) == [("b", 1), ("b", 2), ("b", 2)]


def test_second_night_keeps_the_logs_of_the_first(spark, workdir):
    root, lake_dir = os.path.join(workdir, "src"), os.path.join(workdir, "lake")
    _write_source(spark, root, [order("a", purchase="2024-01-01 00:00:00")], [item("a")])
    nightly_ingest(spark, root, lake_dir, "20240102T020000", "2024-01-02")
    second = {r.table_name: r for r in nightly_ingest(spark, root, lake_dir).collect()}
    assert second["shop_orders"].rows_extracted == 0
    assert second["shop_orders"].watermark_before == "2024-01-01 00:00:00.000000"
    runs = fold_runs(Lake(spark, lake_dir).runs()).collect()
    assert sorted({r.batch_id for r in runs}) == ["20240102T020000", "20240103T020000"]
    assert len(runs) == 18 and all(r.succeeded for r in runs)
    again = restart_stopped_batch(spark, root, lake_dir).collect()
    assert [r.status for r in again] == ["SKIPPED"] * 9


def test_restart_twice_skips_everything(spark, workdir, data_root):
    source, lake_dir = os.path.join(data_root, "sf0.001"), os.path.join(workdir, "lake")
    assert "SUCCESS" in {r.status for r in restart_stopped_batch(spark, source, lake_dir).collect()}
    assert [r.status for r in restart_stopped_batch(spark, source, lake_dir).collect()] == ["SKIPPED"] * 9


def test_restart_selects_items_by_the_watermark_before_the_batch(spark, workdir):
    root, lake_dir = os.path.join(workdir, "src"), os.path.join(workdir, "lake")
    orders = [order("a", purchase="2024-01-01 09:00:00", batch="20240102T020000"),
              order("b", purchase="2024-01-02 09:00:00", batch="20240103T020000")]
    _write_source(spark, root, orders, [item("a"), item("b"), item("b", 2)])
    run = {"run_id": 1, "batch_id": "20240103T020000", "table_name": "shop_orders", "status": "SUCCESS"}
    stopped = {**run, "run_id": 2, "table_name": "order_items", "status": "RUNNING"}
    frame(spark, "load_runs", [run, stopped]).write.mode("overwrite").parquet(f"{root}/load_runs.parquet")
    state = _state_rows("2024-01-02 09:00:00")
    state[2]["last_batch_id"] = "20240103T020000"
    frame(spark, "load_state", state).write.mode("overwrite").parquet(f"{root}/load_state.parquet")
    loads = {r.table_name: r for r in restart_stopped_batch(spark, root, lake_dir).collect()}
    assert loads["shop_orders"].status == "SKIPPED" and loads["order_items"].rows_extracted == 2
    runs = Lake(spark, lake_dir).runs().collect()
    # The table that had finished, the stopped attempt, and one record for each of the eight loads since.
    assert len(runs) == 10 and [r.run_id for r in runs if r.status == "RUNNING"] == [2]


def test_watermark_does_not_depend_on_the_time_zone(spark, monkeypatch):
    df = frame(spark, "shop_orders", [order("a", purchase="2024-01-01 01:00:00")])
    monkeypatch.setenv("TZ", "America/Sao_Paulo")
    time.tzset()
    try:
        assert incremental_scan(df, "order_purchase_timestamp", "2024-01-01 00:00:00").count() == 1
    finally:
        monkeypatch.undo()
        time.tzset()


def test_empty_tables_pass_every_job(spark, workdir):
    root = os.path.join(workdir, "src")
    _write_source(spark, root, [], [])
    assert quality_failing_rows(spark, root).collect() == []
    assert {r.violations for r in conform_schema_quarantine(spark, root).collect()} <= {0, 1}
    assert gold_refresh(spark, root).collect() == []
    _write_source(spark, root, [order("a", batch="20240102T020000")], [item("a", batch="20240102T020000")])
    assert incremental_gold_refresh(spark, root, "20240102T020000").columns

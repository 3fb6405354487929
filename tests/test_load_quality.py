"""The record of failures per load grows by new loads only, and equals one built at once."""

import os

from pyspark.sql import functions as F

from builders import frame, item, order
from compare import diff_rows, spark_rows
from parcelflow.plans.source_checks import extend_quality_record, quality_report
from parcelflow.schemas import INCREMENTAL_TABLES
from parcelflow.sources.tables import Tables
from parcelflow.sources.versioned import file_states

FIRST, SECOND, THIRD = "20240302T020000", "20240303T020000", "20240304T020000"


def _tables(spark, orders, items=()):
    return Tables(spark, "", {
        "shop_orders": frame(spark, "shop_orders", orders), "order_items": frame(spark, "order_items", list(items)),
        "order_reviews": frame(spark, "order_reviews", []),
        "customers": frame(spark, "customers", [{"customer_id": "c1", "customer_unique_id": "u1"}]),
        "products": frame(spark, "products", [{"product_id": "p1"}]), "sellers": frame(spark, "sellers", [{"seller_id": "s1"}])})


def _of(record, check):
    return {r.batch_id: (r.rows, r.failed_new, r.failed_total) for r in record.collect() if r.check_name.startswith(check)}


def test_a_repeated_key_counts_once_in_the_load_that_repeats_it(spark, tmp_path):
    orders = [order("a", batch=FIRST), order("b", batch=FIRST), order("b", batch=FIRST)]
    later = [order("a", batch=SECOND), order("b", batch=SECOND), order("c", cid="gone", batch=SECOND)]
    root = str(tmp_path / "record")
    assert _of(extend_quality_record(_tables(spark, orders), root), "ORDERS_002") == {FIRST: (3, 1, 1)}
    last = [order("a", batch=THIRD), order("c", batch=THIRD), order(None, batch=THIRD), order(None, batch=THIRD)]
    extend_quality_record(_tables(spark, orders + later), root)
    record = extend_quality_record(_tables(spark, orders + later + last, [item("a", product="?", batch=THIRD)]), root)
    assert _of(record, "ORDERS_002") == {FIRST: (3, 1, 1), SECOND: (3, 1, 2), THIRD: (4, 2, 4)}
    assert _of(record, "ORDERS_001") == {FIRST: (3, 0, 0), SECOND: (3, 0, 0), THIRD: (4, 2, 2)}
    assert _of(record, "FK_003") == {FIRST: (3, 0, 0), SECOND: (3, 1, 1), THIRD: (4, 0, 1)}
    assert _of(record, "FK_001") == {THIRD: (1, 1, 1)}
    assert _of(record, "REVIEW") == {}


def test_extending_equals_checking_everything_at_once(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    t = Tables(spark, source)
    middle = sorted(r[0] for r in t.shop_orders.select("batch_id").distinct().collect())[300]
    early = Tables(spark, source, {name: t[name].where(F.col("batch_id") <= middle) for name in INCREMENTAL_TABLES})
    grown = str(tmp_path / "grown")
    first = spark_rows(extend_quality_record(early, grown))[1]
    files = file_states(spark, grown)
    record = extend_quality_record(t, grown)
    assert files <= file_states(spark, grown)
    assert set(first) <= set(spark_rows(record)[1])
    at_once = extend_quality_record(t, str(tmp_path / "once"))
    assert diff_rows(spark_rows(record)[1], spark_rows(at_once)[1]) == []
    assert record.count() == extend_quality_record(t, grown).count()
    totals = {r[0]: r[1] for r in record.groupBy("check_name").agg(F.max_by("failed_total", "batch_id")).collect()}
    assert len(totals) == 11
    assert totals == {r.check_name: r.failed_count for r in quality_report(spark, source).collect() if r.check_name in totals}

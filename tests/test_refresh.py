"""Applying batches one after another gives what a full rebuild gives."""

import os

from builders import frame, item, order, silver
from compare import diff_rows, spark_rows
from parcelflow.operators import gold as G
from parcelflow.operators.silver import committed_rows
from parcelflow.plans import delivery, refresh
from parcelflow.sources.tables import Tables
from parcelflow.sources.yearly import year_folders


def _rows(df):
    return spark_rows(df)[1]


def _last_batches(t, n):
    rows = committed_rows(t.shop_orders, t.load_runs, "shop_orders").select("batch_id").distinct()
    return [r.batch_id for r in rows.orderBy("batch_id").collect()][-n:]


def test_batches_applied_in_turn_or_again_equal_a_rebuild(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    t = Tables(spark, source)
    first, last = _last_batches(t, 2)
    root = str(tmp_path / "lake")
    s, batch = refresh._landed_before(t, first, f"{root}/silver")
    perf, risk = refresh.build_facts(spark, s, f"{root}/gold")
    _, later = refresh._landed_before(t, last, str(tmp_path / "other"))
    for b in (batch, later, later):
        s, perf, risk = refresh.apply_batch(s, b, perf, risk, root)
    assert diff_rows(_rows(risk), _rows(delivery.delivery_risk_fact(spark, source))) == []
    assert diff_rows(_rows(s.orders), _rows(delivery.silver_current_rows(spark, source))) == []


def test_years_without_changes_keep_their_files(spark, tmp_path):
    """Seller s1 sells in both years and s2 in the first only; a batch then changes an order of s3 in the second."""
    root = str(tmp_path)
    orders = [order("a", purchase="2023-03-01 10:00:00"), order("b", purchase="2024-03-01 10:00:00"), order("n", purchase=None),
              order("c", purchase="2024-03-01 10:00:00", delivered=None)]
    s = silver(spark, orders, [item("a"), item("a", 2, "s2"), item("b"), item("n"), item("c", 1, "s3")])
    perf, risk = refresh.build_facts(spark, s, f"{root}/gold")
    folders = {name: year_folders(spark, f"{root}/gold/{name}") for name in ("performance", "risk")}
    assert all(set(f) == {2023, 2024, None} for f in folders.values())
    late = [order("c", purchase="2024-03-01 10:00:00", delivered="2024-04-01 10:00:00", batch="20240402T020000")]
    batch = {"shop_orders": frame(spark, "shop_orders", late), "order_items": frame(spark, "order_items", []),
             "order_reviews": frame(spark, "order_reviews", [])}
    after, perf, risk = refresh.apply_batch(s, batch, perf, risk, root)
    for name, old in folders.items():
        new = year_folders(spark, f"{root}/gold/{name}")
        assert {y for y in old if new[y] != old[y]} == {2024}, name
    whole = G.performance_fact(after)
    assert diff_rows(_rows(perf), _rows(whole)) == [] and diff_rows(_rows(risk), _rows(G.risk_fact(whole))) == []


def test_earlier_batch_leaves_out_later_ones(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    first, last = _last_batches(Tables(spark, source), 2)
    merged = refresh.silver_upsert_batch(spark, source, first, str(tmp_path / "silver"))
    batches = {r.batch_id for r in merged.select("batch_id").distinct().collect()}
    assert first in batches and last not in batches


def test_stored_facts_answer_like_new_ones_and_skip_other_years(spark, data_root, tmp_path):
    source, gold = os.path.join(data_root, "sf0.001"), str(tmp_path / "gold")
    delivery.delivery_risk_fact(spark, source, gold)
    for job in (delivery.late_rate_trend, delivery.risk_level_trend):
        stored = job(spark, source, 2023, gold_dir=gold)
        assert "PartitionFilters: [isnotnull(order_purchase_year" in stored._jdf.queryExecution().executedPlan().toString()
        assert _rows(stored) == _rows(job(spark, source, 2023))

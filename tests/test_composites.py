"""The composite runs agree with the queries they are made of."""

import json
import os

from pyspark.sql import functions as F

from compare import diff_rows, spark_rows
from parcelflow.operators import analytics as A
from parcelflow.plans import daily, delivery


def test_dashboard_panels_equal_the_single_queries(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    year = delivery.available_years(spark, source).first().year
    snap = daily.dashboard_snapshot(spark, source, year, str(tmp_path / "gold")).collect()
    panels = {}
    for r in snap:
        panels.setdefault(r.panel, []).append((r.position, json.loads(r.payload)))
    assert len(panels) == 17
    trend = [p for _, p in sorted(panels["late_rate_trend"], key=lambda x: x[0])]
    single = delivery.late_rate_trend(spark, source, year).collect()
    assert [t["total_orders"] for t in trend] == [r.total_orders for r in single]
    kpi = panels["overview_kpis"][0][1]
    want = delivery.overview_kpis(spark, source, year).first().asDict()
    assert kpi["total_orders"] == want["total_orders"]
    assert kpi.get("late_delivery_rate") == want["late_delivery_rate"]
    assert len(panels["high_risk_watchlist"]) == delivery.high_risk_watchlist(
        spark, source, year).count()


def test_one_scan_gives_all_panels_of_orders(spark, data_root, tmp_path):
    perf = delivery.delivery_performance_fact(spark, os.path.join(data_root, "sf0.001"), str(tmp_path / "gold"))
    for year in (None, 2023, 1999):
        summary = A.order_summary(A.order_level(perf, year))
        assert summary._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
        for name, panel in A.order_panels(summary).items():
            columns, expected = spark_rows(getattr(A, name)(perf, year))
            assert panel.columns == columns
            assert diff_rows(spark_rows(panel)[1], expected) == [], (name, year)


def test_daily_run_loads_every_table_and_reports_quality(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    out = daily.daily_end_to_end(spark, source, str(tmp_path / "lake"))
    steps = {s: n for s, n in out.groupBy("step").count().collect()}
    assert steps["ingest"] == 9 and steps["quality"] == 18
    assert out.where((F.col("step") == "ingest") & (F.col("status") != "SUCCESS")).count() == 0
    assert out.where(F.col("step") == "gold").agg(F.sum("value")).first()[0] > 0

"""Physical plans: filters reach the scan, pruning works, no Python UDF in the facts."""

import os

from parcelflow.plans import delivery, refresh


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_has_no_python_and_prunes_item_columns(spark, data_root):
    plan = _plan(delivery.state_risk(spark, os.path.join(data_root, "sf0.001")))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "ReadSchema: struct<order_id:string,order_item_id:int,batch_id:string>" in plan


def test_gold_is_partitioned_by_year_and_pruned_on_read(spark, data_root, tmp_path):
    root = str(tmp_path / "lake")
    refresh.gold_refresh(spark, os.path.join(data_root, "sf0.001"), root).collect()
    perf = refresh.read_table(spark, f"{root}/gold/performance")
    plan = _plan(perf.where("order_purchase_year = 2023"))
    assert "PartitionFilters: [isnotnull(order_purchase_year" in plan
    assert perf.where("order_purchase_year = 2023").count() > 0

"""Quality listing laws, conformance, approximate aggregates and models."""

import os

from pyspark.sql import functions as F

from builders import frame
from parcelflow.operators import quality as Q
from parcelflow.operators.sketches import heavy_hitters
from parcelflow.plans import delivery, source_checks
from parcelflow.sources.tables import Tables


def test_unique_rule_counts_keys_not_surplus_rows(spark):
    # Keys a, a, a, NULL, NULL: one repeated key value and one repeated NULL group.
    df = frame(spark, "customers", [{"customer_id": k, "customer_unique_id": "u"}
                                    for k in ["a", "a", "a", None, None]])
    tables = {"customers": df}
    rules = [r for r in Q.default_rules() if r.table == "customers"]
    got = {r.check_name: r.failed_count for r in Q.check_counts(tables, rules).collect()}
    assert got == {"CUSTOMERS_001_customer_id_not_null": 2,
                   "CUSTOMERS_002_customer_id_duplicate": 2}


def test_sign_rules_let_nulls_and_zero_freight_pass(spark):
    import decimal
    rows = [{"order_id": "o", "order_item_id": i, "product_id": "p", "seller_id": "s",
             "price": None if p is None else decimal.Decimal(p),
             "freight_value": None if f is None else decimal.Decimal(f)}
            for i, (p, f) in enumerate([(0, 1), (1, 0), (None, None), (5, None)])]
    tables = {"order_items": frame(spark, "order_items", rows)}
    rules = [r for r in Q.default_rules() if r.check_name.startswith("ORDER_ITEMS_00")
             and isinstance(r, Q.RowRule)]
    got = {r.check_name: r.failed_count for r in Q.check_counts(tables, rules).collect()}
    assert got == {"ORDER_ITEMS_002_invalid_price": 1, "ORDER_ITEMS_003_invalid_freight": 0}


def test_null_child_key_is_an_orphan(spark):
    tables = {
        "shop_orders": frame(spark, "shop_orders", [{"order_id": "o1", "customer_id": None},
                                                    {"order_id": "o2", "customer_id": "c"}]),
        "customers": frame(spark, "customers", [{"customer_id": "c"}, {"customer_id": "c"}]),
    }
    rules = [r for r in Q.default_rules() if r.check_name.startswith("FK_003")]
    assert Q.check_counts(tables, rules).first().failed_count == 1


def test_failing_rows_add_up_to_the_report(spark, data_root):
    source = os.path.join(data_root, "odd")
    report = {r.check_name: r.failed_count
              for r in source_checks.quality_report(spark, source).collect()}
    rows = source_checks.quality_failing_rows(spark, source)
    summed = {r.check_name: (r.n, r.total) for r in rows.groupBy("check_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rows").alias("total")).collect()}
    for name, failed in report.items():
        n, total = summed.get(name, (0, 0))
        if "duplicate" in name.lower():
            assert n == failed, name
        else:
            assert total == failed, name


def test_conformance_splits_rows_without_overlap(spark, data_root, tmp_path):
    source = os.path.join(data_root, "odd")
    out = str(tmp_path / "conform")
    counts = {(r.table_name, r.column_name, r.rule): r.violations for r in
              source_checks.conform_schema_quarantine(spark, source, out).collect()}
    assert counts[("customers", "customer_id", "not_null")] == 0
    for table in ("customers", "order_reviews", "shop_orders"):
        clean = source_checks.read_conformed(spark, out, table).count()
        quarantined = (spark.read.parquet(f"{out}/quarantine")
                       .where(F.col("table_name") == table).select("row").distinct().count())
        total = spark.read.parquet(os.path.join(source, f"{table}.parquet")).count()
        assert clean + quarantined <= total
        assert clean >= total - sum(v for (t, _, _), v in counts.items() if t == table)


def test_heavy_hitters_bounds_against_exact_counts(spark):
    # One value holds a third of the rows; others are spread thin.
    rows = [("hot",)] * 3000 + [(f"v{i % 150}",) for i in range(6000)] + [("mid",)] * 150
    df = spark.createDataFrame(rows, "seller_id string").repartition(7)
    got = {r.seller_id: r.items_est for r in heavy_hitters(df, "seller_id").collect()}
    n = len(rows)
    exact = {}
    for (v,) in rows:
        exact[v] = exact.get(v, 0) + 1
    for v, c in exact.items():
        if c >= 0.01 * n:
            assert v in got
        if c < 0.005 * n:
            assert v not in got
    for v, est in got.items():
        assert exact[v] - 0.005 * n <= est <= exact[v]


def test_quantiles_and_distinct_counts_within_error(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    q = delivery.approx_delivery_days_quantiles(spark, source).collect()
    assert q and all(r.p50 <= r.p90 <= r.p99 for r in q)
    est = {r.period: r.distinct_shoppers_est for r in
           delivery.approx_monthly_distinct_customers(spark, source).collect()}
    exact = {r.period: r.n for r in (
        delivery.silver_current_rows(spark, source)
        .where(F.col("order_purchase_timestamp").isNotNull())
        .join(Tables(spark, source).customers.groupBy("customer_id")
              .agg(F.min("customer_unique_id").alias("u")), "customer_id", "left")
        .groupBy(F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("period"))
        .agg(F.countDistinct(F.coalesce("u", "customer_id")).alias("n")).collect())}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        if n <= 100:
            assert est[k] == n
        else:
            assert abs(est[k] - n) <= 0.03 * n


def test_risk_weights_reach_the_likelihood_optimum(spark, data_root):
    """At the optimum the log-likelihood gradient is zero for every term."""
    source = os.path.join(data_root, "sf0.01")
    w = {r.term: r.weight for r in delivery.risk_weight_fit(spark, source).collect()}
    assert set(w) == {"intercept", "seller_late_rate", "distance", "processing"}
    from parcelflow.operators.models import risk_features
    perf, risk = delivery.facts(spark, source)
    rows = (risk.join(perf.where(F.col("is_delivery_late").isNotNull())
                      .select("order_id", "order_item_id", "is_delivery_late"),
                      ["order_id", "order_item_id"])
            .select(*risk_features(), F.col("is_delivery_late").cast("double").alias("y")))
    z = (F.lit(w["intercept"]) + F.lit(w["seller_late_rate"]) * F.col("seller_late_rate")
         + F.lit(w["distance"]) * F.col("distance") + F.lit(w["processing"]) * F.col("processing"))
    resid = F.col("y") - 1 / (1 + F.exp(-z))
    g = rows.agg(F.avg(resid).alias("g0"), F.avg(resid * F.col("seller_late_rate")).alias("g1"),
                 F.avg(resid * F.col("distance")).alias("g2"),
                 F.avg(resid * F.col("processing")).alias("g3")).first()
    assert all(abs(v) < 1e-4 for v in g)

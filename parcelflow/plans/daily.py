"""Composite runs: one dashboard render, and the whole nightly run end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.operators import analytics as A
from parcelflow.operators import findings as Fd
from parcelflow.operators import gold as G
from parcelflow.operators import quality as Q
from parcelflow.operators.silver import current_full, current_rows
from parcelflow.plans.ingest import Lake, next_batch, run_batch
from parcelflow.plans.refresh import build_facts, write_whole
from parcelflow.schemas import FULL_TABLES, INCREMENTAL_TABLES
from parcelflow.session import new_work_dir
from parcelflow.sources import bronze
from parcelflow.sources.tables import Tables

SNAPSHOT_SCHEMA = "panel string, position int, payload string"


def _panel(name: str, df: DataFrame, order: list | None = None) -> DataFrame:
    """A result as (panel, position, JSON row); results are small, so numbering is cheap."""
    cols = df.columns
    if order:
        pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    else:
        pos = F.lit(None).cast("int")
    return df.select(F.lit(name).alias("panel"), pos.alias("position"),
                     F.to_json(F.struct(*cols)).alias("payload"))


def dashboard_panels(perf: DataFrame, risk: DataFrame, summary: DataFrame, year) -> list[DataFrame]:
    """Panels of one year; ``summary`` is the order summary of that year."""
    of_orders = A.order_panels(summary)
    trend, split = of_orders["late_rate_trend"], of_orders["delivery_status_split"]
    reason, states = of_orders["delay_reason"], of_orders["state_risk"]
    sellers = A.top_risk_sellers(perf, year)
    bands = A.distance_vs_late_rate(perf, year)
    risk_trend = A.risk_level_trend(risk, year)
    kpis = A.overview_kpis(perf, risk, year, with_year=True)
    return [
        _panel("available_years", A.available_years(perf), [F.col("year").desc()]),
        _panel("overview_kpis", kpis.drop("year")),
        _panel("risk_level_trend", risk_trend, ["period"]),
        _panel("high_risk_watchlist", A.high_risk_watchlist(risk, perf, year),
               [F.col("risk_score").desc(), F.col("order_purchase_date").desc(), "order_id",
                "seller_id"]),
        _panel("late_rate_trend", trend, ["period"]),
        _panel("delivery_status_split", split, ["delivery_status"]),
        _panel("delay_reason", reason),
        _panel("top_risk_sellers", sellers, [F.col("late_rate").desc_nulls_last(), "seller_id"]),
        _panel("state_risk", states, [F.col("late_rate").desc_nulls_last(),
                                      F.col("customer_state").asc_nulls_last()]),
        _panel("distance_vs_late_rate", bands, ["bucket_order"]),
        _panel("late_trend_summary", Fd.late_trend_summary(trend)),
        _panel("late_share", Fd.late_share(split)),
        _panel("yoy_direction", Fd.yoy_direction(kpis)),
        _panel("risk_momentum", Fd.risk_momentum(risk_trend)),
        _panel("dominant_delay_stage", Fd.dominant_delay_stage(reason)),
        _panel("seller_alerts", Fd.seller_alerts(sellers)),
        _panel("geo_hotspots", Fd.geo_hotspots(bands, states)),
    ]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def dashboard_snapshot(spark: SparkSession, source_dir: str, year="latest",
                       gold_dir: str | None = None):
    """Every panel and finding of one render for a year, from facts materialized once.

    The facts are written first, so the panels read them instead of each
    rebuilding them from the source. The default year is the newest one,
    as the year selector starts there.
    """
    root = gold_dir or new_work_dir(spark, "dashboard")
    perf, risk = build_facts(spark, G.Silver.from_tables(Tables(spark, source_dir)), root)
    if isinstance(year, str) and year.lower() == "latest":
        year = A.newest_year(perf).first()[0]
    summary = write_whole(A.order_summary(A.order_level(perf, year)), f"{root}/order_summary")
    return _union(dashboard_panels(perf, risk, summary, year))


def daily_end_to_end(spark: SparkSession, source_dir: str, lake_dir: str | None = None,
                     batch_id: str | None = None, ingestion_date: str | None = None):
    """Ingest a new batch, rebuild current tables and both facts, then report quality.

    The landed tables in ``source_dir`` are the bronze history; the new
    batch is added to it. Returns one long result: (step, name, value, status).
    """
    source = Tables(spark, source_dir)
    lake = Lake(spark, lake_dir or new_work_dir(spark, "daily")).bootstrap(
        source.load_state, source.load_runs)
    if batch_id is None:
        batch_id, ingestion_date = next_batch(lake.runs())
    manifest = run_batch(lake, source, batch_id, ingestion_date)
    runs = lake.runs()
    landed = {tb: source[tb].unionByName(bronze.read_bronze(spark, lake.bronze, tb))
              for tb in INCREMENTAL_TABLES}
    full = {tb: bronze.read_batch(spark, lake.bronze, tb, ingestion_date, batch_id)
            for tb in FULL_TABLES}
    s = G.Silver(
        orders=current_rows(landed["shop_orders"], runs, "shop_orders"),
        items=current_rows(landed["order_items"], runs, "order_items"),
        reviews=current_rows(landed["order_reviews"], runs, "order_reviews"),
        customers=current_full(full["customers"], "customers"),
        sellers=full["sellers"], geolocation=full["geolocation"], products=full["products"])
    perf, risk = build_facts(spark, s, f"{lake.root}/gold")
    gold_rows = (perf.groupBy("order_purchase_year").agg(F.count(F.lit(1)).alias("value"))
                 .select(F.lit("gold").alias("step"),
                         F.concat(F.lit("performance/"),
                                  F.coalesce(F.col("order_purchase_year").cast("string"),
                                             F.lit("NULL"))).alias("name"),
                         "value", F.lit(None).cast("string").alias("status")))
    report = Q.quality_report(source).select(F.lit("quality").alias("step"),
                                             F.col("check_name").alias("name"),
                                             F.col("failed_count").alias("value"), "status")
    ingest_rows = manifest.select(F.lit("ingest").alias("step"), F.col("table_name").alias("name"),
                                  F.col("rows_extracted").alias("value"), "status")
    return ingest_rows.unionByName(gold_rows).unionByName(report)

"""Rebuilding and updating the current (silver) tables and the gold facts.

Tables are written as versioned folders (see ``sources.versioned``): a
refresh writes a complete new version and readers only ever see committed
versions, so a reader never sees a half-written table and rerunning a
refresh yields an identical table. The performance fact is written first
and the risk fact is scored from what was written, which both avoids
computing it twice and cuts the lineage a lost executor would replay.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelflow.operators import changes as C
from parcelflow.operators import gold as G
from parcelflow.operators.silver import (committed_rows, current_full, current_rows,
                                         latest_per_key, merge_batch)
from parcelflow.schemas import CURRENT_SPECS, FULL_TABLES, INCREMENTAL_TABLES, SCHEMAS
from parcelflow.session import new_work_dir
from parcelflow.sources import versioned
from parcelflow.sources.tables import Tables
from parcelflow.sources.yearly import in_years, read_years, write_years, years_of


def _next_version(spark: SparkSession, root: str) -> int:
    v = versioned.committed_versions(spark, root)
    return (v[-1] + 1) if v else 1


def write_table(df: DataFrame, root: str) -> str:
    """Writes ``df`` as the next version of the table at ``root``; returns its folder."""
    path = versioned.version_path(root, _next_version(df.sparkSession, root))
    df.write.mode("overwrite").parquet(path)
    return path


def read_table(spark: SparkSession, root: str, schema=None) -> DataFrame:
    versions = versioned.committed_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no committed version under {root}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(versioned.version_path(root, versions[-1]))


def current_tables(t: Tables) -> dict[str, DataFrame]:
    """All nine current tables from the landed data."""
    out = {tb: current_rows(t[tb], t.load_runs, tb) for tb in INCREMENTAL_TABLES}
    out.update({tb: current_full(t[tb], tb) for tb in FULL_TABLES})
    return out


def silver_refresh(spark: SparkSession, source_dir: str, silver_dir: str | None = None):
    """Writes every current table as a new version; returns their row counts."""
    root = silver_dir or new_work_dir(spark, "silver")
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
              for name, df in write_all(current_tables(Tables(spark, source_dir)), root).items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _latest_committed_batch(t: Tables, table: str = "shop_orders") -> str:
    return committed_rows(t[table], t.load_runs, table).agg(F.max("batch_id")).first()[0]


def silver_upsert_batch(spark: SparkSession, source_dir: str, batch_id: str | None = None,
                        silver_dir: str | None = None):
    """Merges one landed batch into the current orders built from the batches before it."""
    t = Tables(spark, source_dir)
    b = batch_id or _latest_committed_batch(t)
    committed = committed_rows(t.shop_orders, t.load_runs, "shop_orders")
    root = silver_dir or new_work_dir(spark, "silver-orders")
    spec = CURRENT_SPECS["shop_orders"]
    before = latest_per_key(committed.where(F.col("batch_id") < b), spec.keys, spec.tiebreak)
    write_table(before, root)
    merged = merge_batch(read_table(spark, root, SCHEMAS["shop_orders"]),
                         committed.where(F.col("batch_id") == b), "shop_orders")
    path = write_table(merged, root)
    return spark.read.schema(SCHEMAS["shop_orders"]).parquet(path)


def write_whole(df: DataFrame, root: str) -> DataFrame:
    """Writes a table as its next version and returns it as written."""
    return df.sparkSession.read.schema(df.schema).parquet(write_table(df, root))


def write_all(tables: Mapping[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Writes independent tables side by side, so small ones don't wait for large ones; returns them as written."""
    with ThreadPoolExecutor(len(tables)) as pool:
        written = pool.map(lambda name: write_whole(tables[name], f"{root}/{name}"), tables)
        return dict(zip(tables, written))


def build_facts(spark: SparkSession, s: G.Silver, gold_dir: str) -> tuple[DataFrame, DataFrame]:
    """Writes the performance fact, seller history and the risk fact scored from them.

    Returns both facts as written.
    """
    perf = write_years(G.performance_fact(s), f"{gold_dir}/performance")
    history = write_whole(G.seller_history(perf), f"{gold_dir}/seller_history")
    return perf, write_years(G.risk_fact(perf, history), f"{gold_dir}/risk")


def read_facts(spark: SparkSession, gold_dir: str) -> tuple[DataFrame, DataFrame]:
    """The newest stored performance and risk facts."""
    return tuple(read_years(spark, f"{gold_dir}/{name}", T.StructType.fromDDL(schema))
                 for name, schema in (("performance", G.PERFORMANCE_SCHEMA), ("risk", G.RISK_SCHEMA)))


def _year_counts(df: DataFrame, fact: str) -> DataFrame:
    return (df.groupBy("order_purchase_year").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(fact).alias("fact"),
                    F.col("order_purchase_year").cast("int").alias("order_purchase_year"),
                    "rows"))


def gold_refresh(spark: SparkSession, source_dir: str, lake_dir: str | None = None):
    """Rebuilds current tables and both facts; reports rows per fact and purchase year."""
    perf, risk = rebuild(Tables(spark, source_dir), lake_dir or new_work_dir(spark, "refresh"))
    return _year_counts(perf, "performance").unionByName(_year_counts(risk, "risk"))


def rebuild(t: Tables, root: str) -> tuple[DataFrame, DataFrame]:
    """Writes all current tables and both facts below ``root``; returns the facts as written."""
    cur = write_all(current_tables(t), f"{root}/silver")
    s = G.Silver(orders=cur["shop_orders"], items=cur["order_items"], reviews=cur["order_reviews"],
                 customers=cur["customers"], sellers=cur["sellers"], geolocation=cur["geolocation"])
    return build_facts(t.spark, s, f"{root}/gold")


def _landed_before(t: Tables, b: str, silver_dir: str) -> tuple[G.Silver, dict[str, DataFrame]]:
    """Written current tables from committed batches before ``b``, and each table's rows of ``b``."""
    landed = {tb: committed_rows(t[tb], t.load_runs, tb) for tb in INCREMENTAL_TABLES}
    cur = write_all({tb: latest_per_key(df.where(F.col("batch_id") < b), CURRENT_SPECS[tb].keys,
                                        CURRENT_SPECS[tb].tiebreak) for tb, df in landed.items()}, silver_dir)
    batch = {tb: df.where(F.col("batch_id") == b) for tb, df in landed.items()}
    s = G.Silver(orders=cur["shop_orders"], items=cur["order_items"],
                 reviews=cur["order_reviews"], customers=t.customers,
                 sellers=t.sellers, geolocation=t.geolocation)
    return s, batch


def apply_batch(s: G.Silver, batch: dict[str, DataFrame], perf: DataFrame, risk: DataFrame,
                lake_dir: str, model: G.RiskModel = G.DEFAULT_RISK
                ) -> tuple[G.Silver, DataFrame, DataFrame]:
    """Updates the current tables and both facts for one batch and writes them as new versions.

    Orders with a new order, item or review row are rebuilt from the merged
    current tables; every row of a seller that had or has a rebuilt row is
    rescored with that seller's new history. Both facts are rewritten only for
    the purchase years of such rows; other years keep their files. Each table is written before the
    next step reads it, so nothing is computed twice. Applying a batch again
    gives the same tables.
    """
    parts = {"orders": "shop_orders", "items": "order_items", "reviews": "order_reviews"}
    cur = write_all({tb: merge_batch(getattr(s, part), batch[tb], tb) for part, tb in parts.items()},
                    f"{lake_dir}/silver")
    merged = replace(s, **{part: cur[tb] for part, tb in parts.items()})
    touched = write_whole(
        batch["shop_orders"].select("order_id")
        .unionByName(batch["order_items"].select("order_id"))
        .unionByName(batch["order_reviews"].select("order_id"))
        .where(F.col("order_id").isNotNull()).distinct(), f"{lake_dir}/touched/orders")
    scoped = replace(merged, **{part: getattr(merged, part).join(touched, "order_id", "left_semi")
                                for part in ("orders", "items", "reviews")})
    rebuilt = write_whole(G.performance_fact(scoped), f"{lake_dir}/touched/rows")
    replaced = perf.join(touched, "order_id", "left_semi")
    years = years_of(replaced.unionByName(rebuilt))
    new_perf = write_years(perf.where(in_years(years)).join(touched, "order_id", "left_anti").select(*perf.columns).unionByName(rebuilt),
                           f"{lake_dir}/gold/performance", years)
    sellers = write_whole(replaced.unionByName(rebuilt).select("seller_id").where(F.col("seller_id").isNotNull()).distinct(),
                          f"{lake_dir}/touched/sellers")
    rescore = new_perf.join(sellers, "seller_id", "left_semi").unionByName(rebuilt.where(F.col("seller_id").isNull())).select(*perf.columns)
    history = write_whole(G.seller_history(rescore), f"{lake_dir}/touched/history")
    years = years_of(rescore.unionByName(replaced))
    kept = risk.where(in_years(years)).join(sellers, "seller_id", "left_anti").select(*risk.columns)
    # Rows without a seller have no history, so only those of touched orders change.
    kept = kept.where("seller_id IS NOT NULL").unionByName(
        kept.where("seller_id IS NULL").join(touched, "order_id", "left_anti").select(*risk.columns))
    new_risk = write_years(kept.unionByName(G.risk_fact(rescore, history, model)), f"{lake_dir}/gold/risk", years)
    return merged, new_perf, new_risk


def incremental_gold_refresh(spark: SparkSession, source_dir: str, batch_id: str | None = None,
                             lake_dir: str | None = None):
    """Facts up to the batch before B, then B applied by upsert; returns the new risk fact."""
    t = Tables(spark, source_dir)
    b = batch_id or _latest_committed_batch(t)
    root = lake_dir or new_work_dir(spark, "incremental-gold")
    s, batch = _landed_before(t, b, f"{root}/silver")
    perf, risk = build_facts(spark, s, f"{root}/gold")
    return apply_batch(s, batch, perf, risk, root)[2]


def order_version_history(spark: SparkSession, source_dir: str, history_dir: str | None = None):
    """Writes every state each order has been in and returns it as written."""
    t = Tables(spark, source_dir)
    return write_whole(C.order_versions(committed_rows(t.shop_orders, t.load_runs, "shop_orders")),
                       history_dir or new_work_dir(spark, "order-versions"))


def risk_level_changes(spark: SparkSession, source_dir: str, old_date: str = "2024-12-01",
                       new_date: str = "2025-01-01", gold_dir: str | None = None):
    """Writes the facts as of two dates, then compares the risk levels they store."""
    t = Tables(spark, source_dir)
    root = gold_dir or new_work_dir(spark, "risk-by-date")

    def risk_of(date: str) -> DataFrame:
        landed = {tb: current_rows(t[tb].where(F.col("ingestion_date") <= F.lit(date).cast("date")),
                                   t.load_runs, tb) for tb in INCREMENTAL_TABLES}
        s = G.Silver(orders=landed["shop_orders"], items=landed["order_items"],
                     reviews=landed["order_reviews"], customers=t.customers, sellers=t.sellers,
                     geolocation=t.geolocation)
        return build_facts(spark, s, f"{root}/date={date}")[1]

    return C.level_changes(risk_of(old_date), risk_of(new_date))

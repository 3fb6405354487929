"""Nightly ingestion into bronze batches, with watermarks and a run log.

A *lake* folder holds ``bronze/`` batches and ``control/`` logs:
``control/load_state`` (state records) and ``control/load_runs`` (run
records), both append-only Parquet. Per table, in the fixed load order:
look up state, append a RUNNING record, scan, write the batch (counting
rows and the greatest watermark while writing, through an observation),
append SUCCESS, then append the advanced state. A failure appends FAILED,
stops the run and reaches the caller; earlier tables stay committed.

Only per-table metadata (counts, watermark texts, run ids) reaches the
driver; the rows move from the source scan to the batch files on the
executors.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators.control import closing_records, current_state, fold_runs, succeeded_tables
from parcelflow.operators.silver import committed_rows
from parcelflow.schemas import LOAD_ORDER, LOAD_RUNS, LOAD_STATE
from parcelflow.session import new_work_dir
from parcelflow.sources import bronze
from parcelflow.sources.scans import (
    check_load_type,
    incremental_scan,
    new_parent_keys,
    parse_watermark,
)
from parcelflow.sources.tables import Tables, conform
from parcelflow.sources.versioned import is_written

MANIFEST_SCHEMA = ("table_name string, load_type string, rows_extracted bigint, status string, "
                   "watermark_before string, watermark_after string")


def _ts_text(value: dt.datetime | None) -> str | None:
    return None if value is None else value.strftime("%Y-%m-%d %H:%M:%S.%f")


class Lake:
    """Bronze batches and control logs under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bronze = f"{self.root}/bronze"
        self.state_path = f"{self.root}/control/load_state"
        self.runs_path = f"{self.root}/control/load_runs"
        self._last_run_id: int | None = None

    def bootstrap(self, load_state: DataFrame, load_runs: DataFrame) -> "Lake":
        """Seeds each control log that the lake does not have yet; existing logs are kept."""
        for log, schema, path in ((load_state, LOAD_STATE, self.state_path),
                                  (load_runs, LOAD_RUNS, self.runs_path)):
            if not is_written(self.spark, path):
                conform(log, schema).write.mode("overwrite").parquet(path)
        self._last_run_id = None
        return self

    def state_log(self) -> DataFrame:
        return self.spark.read.schema(LOAD_STATE).parquet(self.state_path)

    def runs(self) -> DataFrame:
        """One record for each table run. The log holds two: one from its start and one from its end."""
        return closing_records(self.spark.read.schema(LOAD_RUNS).parquet(self.runs_path))

    def state(self) -> dict[str, dict]:
        """Current state per table (nine small records, read to the driver)."""
        return {r["table_name"]: r.asDict() for r in current_state(self.state_log()).collect()}

    def watermark_before(self, table: str, batch_id: str) -> str | None:
        """The watermark that a table held before a batch, if the state log goes back that far."""
        older = self.state_log().where((F.col("table_name") == table)
                                       & (F.col("last_batch_id") < batch_id))
        return older.agg(F.max_by("last_watermark", "last_batch_id")).first()[0]

    def append_run(self, record: dict) -> None:
        row = [tuple(record.get(f.name) for f in LOAD_RUNS.fields)]
        self.spark.createDataFrame(row, LOAD_RUNS).write.mode("append").parquet(self.runs_path)

    def append_state(self, record: dict) -> None:
        row = [tuple(record.get(f.name) for f in LOAD_STATE.fields)]
        self.spark.createDataFrame(row, LOAD_STATE).write.mode("append").parquet(self.state_path)

    def next_run_id(self) -> int:
        """The next run id. One writer per lake, so the log is read once and counted on."""
        if self._last_run_id is None:
            self._last_run_id = self.runs().agg(F.max("run_id")).first()[0] or 0
        self._last_run_id += 1
        return self._last_run_id


@dataclass
class TableLoad:
    table_name: str
    load_type: str | None
    rows_extracted: int | None
    status: str
    watermark_before: str | None
    watermark_after: str | None

    def row(self):
        return (self.table_name, self.load_type, self.rows_extracted, self.status,
                self.watermark_before, self.watermark_after)


def _select(source: Tables, table: str, state: dict, orders_watermark_before: str | None):
    """The rows a run selects, and the column whose maximum is the new watermark."""
    load_type = check_load_type(state.get("load_type"))
    df = source[table]
    if load_type == "full":
        return df, None
    if table == "order_items":
        # Parents are one row per order, so neither join can multiply item rows.
        parents = new_parent_keys(source["shop_orders"], orders_watermark_before)
        how = "left" if parse_watermark(orders_watermark_before) is None else "inner"
        return df.join(parents, "order_id", how), "_parent_watermark"
    wcol = state.get("watermark_column")
    return incremental_scan(df, wcol, state.get("last_watermark")), wcol


def load_table(lake: Lake, source: Tables, table: str, batch_id: str, ingestion_date: str,
               state: dict, orders_watermark_before: str | None,
               fail_with: Exception | None = None) -> TableLoad:
    """Loads one table for a batch, logging RUNNING, then SUCCESS or FAILED under the same run id.

    A failure is logged with its whole message and raised again.
    """
    spark = lake.spark
    start = dt.datetime.now()
    run_id = lake.next_run_id()
    base = {"batch_id": batch_id, "table_name": table, "load_type": state.get("load_type"),
            "start_time": start}
    lake.append_run({**base, "run_id": run_id, "status": "RUNNING"})
    before = state.get("last_watermark")
    try:
        if fail_with is not None:
            raise fail_with
        rows, wcol = _select(source, table, state, orders_watermark_before)
        obs = Observation(f"load_{table}_{run_id}")
        aggs = [F.count(F.lit(1)).alias("rows")]
        if wcol is not None:
            aggs.append(F.max(wcol).alias("watermark"))
        observed = rows.observe(obs, *aggs)
        bronze.write_batch(observed, lake.bronze, table, ingestion_date, batch_id)
        metrics = obs.get
    except Exception as exc:
        lake.append_run({**base, "run_id": run_id, "end_time": dt.datetime.now(),
                         "status": "FAILED", "error_message": str(exc)})
        raise
    n = int(metrics.get("rows", 0))
    end = dt.datetime.now()
    lake.append_run({**base, "run_id": run_id, "end_time": end,
                     "rows_extracted": n, "status": "SUCCESS"})
    after = before
    if wcol is not None:
        new = metrics.get("watermark")
        old = parse_watermark(before)
        if new is not None and (old is None or new > old):
            after = _ts_text(new)
    record = dict(state)
    record.update({"table_name": table, "last_watermark": after, "last_batch_id": batch_id,
                   "last_run_time": start, "updated_at": end})
    lake.append_state(record)
    return TableLoad(table, state.get("load_type"), n, "SUCCESS", before,
                     after if wcol is not None else None)


def run_batch(lake: Lake, source: Tables, batch_id: str, ingestion_date: str,
              skip_succeeded: bool = False, failures: dict | None = None) -> DataFrame:
    """Loads every table in the fixed order; returns one manifest row per table.

    With ``skip_succeeded``, tables that already have a SUCCESS record for
    the batch are not read or written again. ``failures`` maps a table name
    to an exception to raise in place of loading it (to exercise failure
    handling). A failure stops the run and is raised, so that a scheduler sees
    it; the tables before it stay committed and a restart skips them.
    """
    state = lake.state()
    missing = [t for t in LOAD_ORDER if t not in state]
    if missing:
        raise KeyError(f"no load state for {missing}")
    done = set()
    if skip_succeeded:
        done = {r[0] for r in succeeded_tables(lake.runs(), batch_id).collect()}
    orders_state = state["shop_orders"]
    orders_before = orders_state.get("last_watermark")
    if "shop_orders" in done or orders_state.get("last_batch_id") == batch_id:
        orders_before = lake.watermark_before("shop_orders", batch_id)
        if orders_before is None:
            # The log may have been seeded with the newest state alone.
            earlier = committed_rows(source["shop_orders"], lake.runs(), "shop_orders").where(F.col("batch_id") < batch_id)
            orders_before = _ts_text(earlier.agg(F.max("order_purchase_timestamp")).first()[0])
    out: list[TableLoad] = []
    for table in LOAD_ORDER:
        st = state[table]
        if table in done:
            wm = st.get("last_watermark")
            out.append(TableLoad(table, st.get("load_type"), None, "SKIPPED", wm, wm))
            continue
        out.append(load_table(lake, source, table, batch_id, ingestion_date, st, orders_before,
                              (failures or {}).get(table)))
    return lake.spark.createDataFrame([r.row() for r in out], MANIFEST_SCHEMA)


def next_batch(load_runs: DataFrame) -> tuple[str, str]:
    """A new batch id and date: the day after the latest logged batch, at 02:00."""
    last = load_runs.agg(F.max("batch_id")).first()[0]
    day = (dt.datetime.strptime(last[:8], "%Y%m%d").date() + dt.timedelta(days=1)
           if last else dt.date.today())
    return day.strftime("%Y%m%dT020000"), day.isoformat()


def latest_batch(load_runs: DataFrame) -> tuple[str, str]:
    """The latest batch id in the log and its date."""
    b = load_runs.agg(F.max("batch_id")).first()[0]
    return b, dt.datetime.strptime(b[:8], "%Y%m%d").date().isoformat()


def nightly_ingest(spark: SparkSession, source_dir: str, lake_dir: str | None = None,
                   batch_id: str | None = None, ingestion_date: str | None = None):
    """Loads all nine tables of ``source_dir`` as batch B into a lake seeded with its control tables."""
    source = Tables(spark, source_dir)
    lake = Lake(spark, lake_dir or new_work_dir(spark, "lake")).bootstrap(
        source.load_state, source.load_runs)
    if batch_id is None:
        batch_id, ingestion_date = next_batch(lake.runs())
    return run_batch(lake, source, batch_id, ingestion_date)


def restart_stopped_batch(spark: SparkSession, source_dir: str, lake_dir: str | None = None,
                          batch_id: str | None = None, ingestion_date: str | None = None):
    """Reruns a batch under its own id, skipping tables that already succeeded for it."""
    source = Tables(spark, source_dir)
    lake = Lake(spark, lake_dir or new_work_dir(spark, "lake")).bootstrap(
        source.load_state, source.load_runs)
    if batch_id is None:
        batch_id, ingestion_date = latest_batch(lake.runs())
    return run_batch(lake, source, batch_id, ingestion_date, skip_succeeded=True)


def run_history_fold(spark: SparkSession, source_dir: str):
    return fold_runs(Tables(spark, source_dir).load_runs)

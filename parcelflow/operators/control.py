"""Load control as append-only logs: table state and run history.

State and run rows are append-only Parquet records rather than rows
updated in place: the current state of a table is its latest record and
the history of a (batch, table) is folded by aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_state(state_log: DataFrame) -> DataFrame:
    """Latest state record per table (greatest ``updated_at``, then ``last_run_time``)."""
    cols = [c for c in state_log.columns if c != "table_name"]
    latest = state_log.groupBy("table_name").agg(
        F.max_by(F.struct(*cols), F.struct(F.col("updated_at"), F.col("last_run_time")))
        .alias("_s"))
    return latest.select("table_name", *[F.col(f"_s.{c}").alias(c) for c in cols])


def closing_records(log: DataFrame) -> DataFrame:
    """One record for each run id: the one that closes it, or the RUNNING one while it is open."""
    latest = log.groupBy("run_id").agg(
        F.max_by(F.struct(*log.columns), F.struct(F.col("status") != "RUNNING", "end_time")).alias("_r"))
    return latest.select("_r.*")


def fold_runs(load_runs: DataFrame) -> DataFrame:
    """One row per (batch, table): attempts, times, final status and whether it ever succeeded.

    The final record is the one with the greatest start time, ties going to
    the greatest run id, and within one run to the record that closes it; a RUNNING record without an end time stays RUNNING.
    """
    last = F.max_by(F.struct("status", "rows_extracted", "error_message"),
                    F.struct("start_time", "run_id", F.col("status") != "RUNNING"))
    return (load_runs.groupBy("batch_id", "table_name")
            .agg(F.size(F.collect_set("run_id")).cast("bigint").alias("attempts"),
                 F.min("start_time").alias("first_start"),
                 F.max("end_time").alias("last_end"),
                 last.alias("_last"),
                 F.max((F.col("status") == "SUCCESS").cast("int")).alias("_ok"))
            .select("batch_id", "table_name", "attempts", "first_start", "last_end",
                    F.col("_last.status").alias("final_status"),
                    F.col("_last.rows_extracted").alias("rows_extracted"),
                    F.col("_last.error_message").alias("error_message"),
                    (F.coalesce(F.col("_ok"), F.lit(0)) == 1).alias("succeeded")))


def succeeded_tables(load_runs: DataFrame, batch_id: str) -> DataFrame:
    """Tables with a SUCCESS record for the batch."""
    return (load_runs.where((F.col("batch_id") == batch_id) & (F.col("status") == "SUCCESS"))
            .select("table_name").distinct())

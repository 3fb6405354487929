"""Silver layer: committed landed rows and the current row of every key.

Landed tables pile up one batch per nightly run. A batch of table T is
committed unless the run log holds records for (batch, T) and none of them
succeeded; batches the log does not mention count as committed.

The current row of a key is chosen with two aggregations instead of a
window: a window sends every row of a key to one task, while ``min_by`` /
``max_by`` aggregate partially before the shuffle, so a key holding a large
share of the rows cannot stall a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.schemas import CURRENT_SPECS, FULL_KEYS, SCHEMAS


def uncommitted_batches(load_runs: DataFrame, table: str) -> DataFrame:
    """Batch ids of ``table`` that have run records but no successful one.

    The log is aggregated per (table, batch) before the table is picked, so
    the three incremental tables of one plan share a single aggregation.
    """
    return (
        load_runs.groupBy("table_name", "batch_id")
        .agg(F.max((F.col("status") == F.lit("SUCCESS")).cast("int")).alias("ok"))
        .where((F.col("table_name") == F.lit(table)) & (F.coalesce(F.col("ok"), F.lit(0)) == 0))
        .select("batch_id")
    )


def committed_rows(landed: DataFrame, load_runs: DataFrame, table: str) -> DataFrame:
    """Rows of committed batches, as stored (repeats kept).

    The run log holds a handful of records per night, so after aggregation
    the anti-join side is tiny; adaptive execution broadcasts it once it has
    measured it and falls back to a sort-merge join otherwise.
    """
    bad = uncommitted_batches(load_runs, table)
    return landed.join(bad, on="batch_id", how="left_anti").select(*landed.columns)


def _nulls_last(cols: tuple[str, ...]) -> list:
    out = []
    for c in cols:
        out.append(F.col(c).isNull())
        out.append(F.col(c))
    return out


def latest_per_key(rows: DataFrame, keys: tuple[str, ...], tiebreak: tuple[str, ...],
                   partition: str | None = None, copies: bool = False) -> DataFrame:
    """One row per key: greatest ``batch_id``; inside a batch the lowest tiebreak, NULL last.

    NULL key parts compare equal, as in a GROUP BY. Exact repeats collapse.
    With ``partition`` the rows are hash-partitioned by that key column
    first; both aggregations, and joins on it downstream, then need no
    further shuffle. With ``copies`` (rows of a key inside a batch are
    identical) one aggregation suffices.
    """
    payload = [c for c in rows.columns if c not in keys and c != "batch_id"]
    if partition is not None:
        rows = rows.repartition(partition)
    if copies:
        per_batch = rows.select(*keys, "batch_id", F.struct(*payload).alias("_r"))
    else:
        per_batch = rows.groupBy(*keys, "batch_id").agg(
            F.min_by(F.struct(*payload), F.struct(*_nulls_last(tiebreak))).alias("_r")
        )
    latest = per_batch.groupBy(*keys).agg(
        F.max_by(F.struct("batch_id", "_r"), F.col("batch_id")).alias("_l")
    )
    flat = {k: F.col(k) for k in keys}
    flat["batch_id"] = F.col("_l.batch_id")
    for c in payload:
        flat[c] = F.col(f"_l._r.{c}")
    return latest.select(*[flat[c].alias(c) for c in rows.columns])


def current_rows(landed: DataFrame, load_runs: DataFrame, table: str) -> DataFrame:
    """Current state of an incremental table: latest committed row per key."""
    spec = CURRENT_SPECS[table]
    committed = committed_rows(landed, load_runs, table)
    return latest_per_key(committed, spec.keys, spec.tiebreak, spec.partition,
                          spec.batch_rows_are_copies)


def current_full(df: DataFrame, table: str) -> DataFrame:
    """Current rows of a full-load snapshot: repeats removed, one row per id.

    When a table has an id, rows equal in it are copies, so any one stands
    for the id; the lowest whole row is kept to stay deterministic.
    """
    keys = FULL_KEYS.get(table)
    cols = list(SCHEMAS[table].fieldNames()) if table in SCHEMAS else df.columns
    if keys is None:
        return df.select(*cols).distinct()
    payload = [c for c in cols if c not in keys]
    agg = df.groupBy(*keys).agg(
        F.min_by(F.struct(*payload), F.struct(*_nulls_last(tuple(payload)))).alias("_r")
    )
    return agg.select(*[F.col(k) if k in keys else F.col(f"_r.{k}").alias(k) for k in cols])


def merge_batch(current: DataFrame, batch: DataFrame, table: str) -> DataFrame:
    """Upsert one landed batch into a current table.

    A key present in the batch takes the batch's row (the later batch wins by
    ``batch_id``); other keys keep their row. Merging a batch a second time
    yields the same table, because the choice is a deterministic function
    of the union.
    """
    spec = CURRENT_SPECS[table]
    both = current.select(*batch.columns).unionByName(batch)
    return latest_per_key(both, spec.keys, spec.tiebreak, spec.partition,
                          spec.batch_rows_are_copies)

"""Landing again what earlier loads missed.

A load that takes only orders bought after its watermark never sees an order
that arrives late, nor the later states of one that it has loaded before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators.silver import current_rows
from parcelflow.plans.refresh import write_whole
from parcelflow.schemas import CURRENT_SPECS
from parcelflow.session import new_work_dir
from parcelflow.sources import bronze

_BATCH_ID = "%Y%m%dT%H%M%S"


def differences(source: DataFrame, lake: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Source rows that the lake lacks ('missing') or holds with other values ('outdated'); NULLs are equal."""
    values = [c for c in source.columns if c not in (*keys, *bronze.BATCH_COLUMNS)]
    stored = lake.select(*keys, F.struct(*values).alias("_stored"))
    reason = (F.when(F.col("_stored").isNull(), "missing")
              .when(~F.col("_stored").eqNullSafe(F.struct(*values)), "outdated"))
    return (source.join(stored, list(keys), "left").withColumn("reason", reason).where("reason IS NOT NULL")
            .select(*keys, "reason", *values))


def _next_batch(lake: dict[str, DataFrame], load_runs: DataFrame) -> dt.datetime:
    """One second after the latest batch known to the lake or its run log, so that the repair counts as newer."""
    ids = [df.agg(F.max("batch_id")).first()[0] for df in (*lake.values(), load_runs)]
    return dt.datetime.strptime(max(i for i in ids if i), _BATCH_ID) + dt.timedelta(seconds=1)


def repair_lake(spark: SparkSession, orders: DataFrame, items: DataFrame, bronze_dir: str, load_runs: DataFrame,
                report_dir: str | None = None) -> DataFrame:
    """Lands missing and outdated orders and items as one new batch; returns the orders with the reason.

    ``orders`` and ``items`` are the source's current rows. Earlier batches and
    watermarks stay as they are. Without differences nothing is landed. A run
    that stops half-way is finished by the next one, which lands what is
    still missing.
    """
    source = {"shop_orders": orders, "order_items": items}
    landed = {table: bronze.read_bronze(spark, bronze_dir, table) for table in source}
    root = report_dir or new_work_dir(spark, "repair")
    found = {table: write_whole(differences(rows, current_rows(landed[table], load_runs, table), CURRENT_SPECS[table].keys),
                                f"{root}/{table}") for table, rows in source.items()}
    changed = [table for table in ("order_items", "shop_orders") if not found[table].isEmpty()]
    if changed:
        batch = _next_batch(landed, load_runs)
        for table in changed:
            bronze.write_batch(found[table].select(*bronze.data_columns(table)), bronze_dir, table,
                               str(batch.date()), batch.strftime(_BATCH_ID))
    return found["shop_orders"]

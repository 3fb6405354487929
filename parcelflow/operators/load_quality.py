"""Which load brought which data-quality failures.

A record of failures per check and load is extended from the new loads
alone. Row and reference checks need nothing else. For uniqueness the keys of
earlier loads are stored with their number of rows, so that the load in which
a key is repeated for the first time is found without the earlier rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.operators.quality import ReferenceRule, RowRule, UniqueRule, default_rules, parent_keys
from parcelflow.schemas import INCREMENTAL_TABLES

RECORD_SCHEMA = "check_name string, batch_id string, rows bigint, failed_new bigint, failed_total bigint"
KEYS_SCHEMA = "check_name string, key array<string>, rows bigint"


def load_rules() -> list:
    """The default checks of the tables that arrive in loads."""
    return [r for r in default_rules() if r.table in INCREMENTAL_TABLES]


def key_counts(tables: Mapping[str, DataFrame], rules: Sequence) -> DataFrame:
    """Stored rows per load and key value of every uniqueness check; NULL parts are equal."""
    return reduce(DataFrame.unionByName, [
        tables[r.table].groupBy(F.lit(r.check_name).alias("check_name"), "batch_id",
                                F.array(*(F.col(k).cast("string") for k in r.keys)).alias("key"))
        .agg(F.count(F.lit(1)).alias("rows")) for r in rules if isinstance(r, UniqueRule)])


def _newly_repeated(counts: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys per check and load whose rows reach two in that load."""
    # Only keys of the new loads matter, so the stored ones are thinned out before they are shuffled.
    seen = stored.join(counts.select("check_name", "key").distinct(), ["check_name", "key"], "left_semi")
    both = counts.unionByName(seen.withColumn("batch_id", F.lit(None).cast("string")))
    # A key has at most one row per load here, whatever its number of stored rows.
    upto = Window.partitionBy("check_name", "key").orderBy(F.col("batch_id").asc_nulls_first())
    earlier = F.coalesce(F.sum("rows").over(upto.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (both.withColumn("earlier", earlier).where("batch_id IS NOT NULL AND earlier < 2 AND earlier + rows >= 2")
            .groupBy("check_name", "batch_id").agg(F.count(F.lit(1)).alias("failed")))


def _missing_parents(tables: Mapping[str, DataFrame], rule: ReferenceRule) -> DataFrame:
    """Child rows without a parent per load; equal references are counted before they are looked up."""
    references = tables[rule.table].groupBy("batch_id", F.col(rule.column).alias("_k")).agg(F.count(F.lit(1)).alias("n"))
    return (references.join(parent_keys(tables, rule), "_k", "left_anti").groupBy("batch_id").agg(F.sum("n").alias("failed"))
            .select(F.lit(rule.check_name).alias("check_name"), "batch_id", "failed"))


def failures_by_load(tables: Mapping[str, DataFrame], rules: Sequence, counts: DataFrame, stored_keys: DataFrame,
                     totals: DataFrame) -> DataFrame:
    """One row per check and load of ``tables``, zeros included.

    ``counts`` are the :func:`key_counts` of these loads, ``stored_keys`` those of
    earlier ones, and ``totals`` the failures recorded so far per check.
    """
    parts = []
    for table in dict.fromkeys(r.table for r in rules):
        of_table = [r for r in rules if r.table == table]
        wide = tables[table].groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"), *(
            (F.count_if(r.condition) if isinstance(r, RowRule) else F.lit(0).cast("long")).alias(r.check_name) for r in of_table))
        parts.append(wide.unpivot(["batch_id", "rows"], [r.check_name for r in of_table], "check_name", "failed"))
    others = [_newly_repeated(counts, stored_keys), *(_missing_parents(tables, r) for r in rules if isinstance(r, ReferenceRule))]
    parts += [df.withColumn("rows", F.lit(0).cast("long")) for df in others]
    found = (reduce(DataFrame.unionByName, parts).groupBy("check_name", "batch_id")
             .agg(F.sum("rows").alias("rows"), F.sum("failed").alias("failed_new")))
    running = F.sum("failed_new").over(Window.partitionBy("check_name").orderBy("batch_id"))
    return (found.withColumn("running", running).join(totals, "check_name", "left")
            .select("check_name", "batch_id", "rows", "failed_new",
                    (F.col("running") + F.coalesce("recorded", F.lit(0))).alias("failed_total")))

"""Profiling, quality and conformance jobs over a source folder."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelflow.operators import conform as C
from parcelflow.operators import load_quality as L
from parcelflow.operators import profiling as P
from parcelflow.operators import quality as Q
from parcelflow.schemas import LOAD_ORDER
from parcelflow.session import new_work_dir
from parcelflow.sources import versioned
from parcelflow.sources.tables import Tables


def profile_row_counts(spark: SparkSession, source_dir: str):
    return P.row_counts(Tables(spark, source_dir))


def profile_duplicate_keys(spark: SparkSession, source_dir: str):
    return P.profile_duplicate_keys(Tables(spark, source_dir)).orderBy(
        F.col("occurrences").desc())


def profile_null_counts(spark: SparkSession, source_dir: str):
    return P.profile_null_counts(Tables(spark, source_dir))


def profile_value_counts(spark: SparkSession, source_dir: str):
    return P.profile_value_counts(Tables(spark, source_dir))


def profile_numeric_stats(spark: SparkSession, source_dir: str):
    return P.profile_numeric_stats(Tables(spark, source_dir))


def profile_out_of_range(spark: SparkSession, source_dir: str):
    return P.profile_out_of_range(Tables(spark, source_dir))


def profiling_report(spark: SparkSession, source_dir: str):
    return P.profiling_report(Tables(spark, source_dir))


def _rule_counts(spark, source_dir, kinds):
    rules = [r for r in Q.default_rules() if _kind(r) in kinds]
    return Q.check_counts(Tables(spark, source_dir), rules)


def _kind(rule) -> str:
    if isinstance(rule, Q.UniqueRule):
        return "unique"
    if isinstance(rule, Q.ReferenceRule):
        return "foreign_key"
    return rule.kind


def dq_not_null(spark: SparkSession, source_dir: str):
    return _rule_counts(spark, source_dir, {"not_null"})


def dq_unique(spark: SparkSession, source_dir: str):
    return _rule_counts(spark, source_dir, {"unique"})


def dq_sign(spark: SparkSession, source_dir: str):
    return _rule_counts(spark, source_dir, {"sign"})


def dq_range(spark: SparkSession, source_dir: str):
    return _rule_counts(spark, source_dir, {"range"})


def dq_time_order(spark: SparkSession, source_dir: str):
    return _rule_counts(spark, source_dir, {"time_order"})


def dq_foreign_key(spark: SparkSession, source_dir: str):
    return _rule_counts(spark, source_dir, {"foreign_key"})


def quality_report(spark: SparkSession, source_dir: str):
    return Q.quality_report(Tables(spark, source_dir))


def quality_failing_rows(spark: SparkSession, source_dir: str, quarantine_dir: str | None = None):
    """Failing keys per check, after writing every failing row to a quarantine table.

    The quarantine is Parquet partitioned by check, one folder per check;
    the returned counts are read back from it, so the source is scanned once.
    """
    target = quarantine_dir or new_work_dir(spark, "quality-quarantine")
    rows = Q.failing_rows(Tables(spark, source_dir))
    rows.write.mode("overwrite").partitionBy("check_name").parquet(target)
    return Q.failing_keys(spark.read.schema(rows.schema).parquet(target)).select(
        "check_name", "table_name", "key_value", "rows")


def quality_by_load(spark: SparkSession, source_dir: str, record_dir: str | None = None):
    """Extends the stored record of failures per check and load by the loads it lacks, and returns it whole."""
    return extend_quality_record(Tables(spark, source_dir), record_dir or new_work_dir(spark, "quality-by-load"))


def extend_quality_record(t: Tables, root: str):
    """Checks only loads after the last one recorded, and appends them to the record at ``root``.

    Keys are written before the failures. A run that stops in between leaves
    keys of a version without failures, which the next run replaces.
    """
    spark, rules = t.spark, L.load_rules()
    record_schema, keys_schema = (T.StructType.fromDDL(s) for s in (L.RECORD_SCHEMA, L.KEYS_SCHEMA))
    versions = versioned.committed_versions(spark, f"{root}/failures")
    version = versions[-1] + 1 if versions else 1
    record = versioned.read_log(spark, f"{root}/failures", record_schema)
    # One row per check: the last load recorded and the failures up to it.
    recorded = {r.check_name: r for r in record.groupBy("check_name").agg(
        F.max("batch_id").alias("last"), F.sum("failed_new").alias("recorded")).collect()}
    new = {table: t[table] for table in dict.fromkeys(r.parent for r in rules if isinstance(r, Q.ReferenceRule))}
    for rule in rules:
        last = recorded.get(rule.check_name)
        new[rule.table] = t[rule.table] if last is None else t[rule.table].where(F.col("batch_id") > last.last)
    keys = versioned.version_path(f"{root}/keys", version)
    L.key_counts(new, rules).write.mode("overwrite").parquet(keys)
    totals = spark.createDataFrame([(name, r.recorded) for name, r in recorded.items()], "check_name string, recorded bigint")
    found = L.failures_by_load(new, rules, spark.read.schema(f"{L.KEYS_SCHEMA}, batch_id string").parquet(keys),
                               versioned.read_log(spark, f"{root}/keys", keys_schema, below=version).drop("v"), totals)
    versioned.write_version(found, f"{root}/failures", version)
    return versioned.read_log(spark, f"{root}/failures", record_schema).drop("v")


def conform_schema_quarantine(spark: SparkSession, source_dir: str, output_dir: str | None = None):
    """Writes each table once, split into clean and quarantined rows; returns rule counts.

    ``<output>/checked/<table>/conform_status=clean`` holds the rows passing
    every rule of their table and ``conform_status=quarantine`` the rest,
    so no row is in both. ``<output>/quarantine`` lists each quarantined
    row once per broken rule, with table, rule and column; it is derived
    from the (small) failing part of the write, and the counts from it.
    """
    t = Tables(spark, source_dir)
    root = output_dir or new_work_dir(spark, "conform")
    quarantine = None
    for name in LOAD_ORDER:
        annotated = C.with_violations(t[name], name).withColumn(
            "conform_status",
            F.when(F.size("_violations") == 0, F.lit("clean")).otherwise(F.lit("quarantine")))
        annotated.write.mode("overwrite").partitionBy("conform_status").parquet(
            f"{root}/checked/{name}")
        checked = spark.read.schema(annotated.schema).parquet(f"{root}/checked/{name}")
        failed = checked.where(F.col("conform_status") == "quarantine").drop("conform_status")
        q = C.quarantine_records(failed, name)
        quarantine = q if quarantine is None else quarantine.unionByName(q)
    quarantine.write.mode("overwrite").parquet(f"{root}/quarantine")
    return C.violation_counts(spark.read.schema(quarantine.schema).parquet(f"{root}/quarantine"),
                              C.rule_list(spark, LOAD_ORDER))


def read_conformed(spark: SparkSession, output_dir: str, table: str):
    """The clean rows of one table written by :func:`conform_schema_quarantine`."""
    return (spark.read.parquet(f"{output_dir}/checked/{table}")
            .where(F.col("conform_status") == "clean").drop("conform_status", "_violations"))

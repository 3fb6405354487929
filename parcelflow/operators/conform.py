"""Schema conformance: NOT NULL and length rules of the source DDL.

Each row is annotated with the list of rules it breaks, in one projection.
Rows breaking none pass on; the others go to a quarantine with one record
per broken rule, so no row is in both outputs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.schemas import MAX_LENGTH, NOT_NULL, SCHEMAS


def rules_of(table: str) -> list[tuple[str, str, int | None]]:
    """(column, rule, limit) of a table, NOT NULL first, in column order."""
    out = [(c, "not_null", None) for c in NOT_NULL.get(table, ())]
    out += [(c, "max_length", n) for c, n in MAX_LENGTH.get(table, {}).items()]
    return out


def rule_list(spark: SparkSession, tables=None) -> DataFrame:
    """Every (table_name, column_name, rule) as a small DataFrame."""
    rows = [(t, c, r) for t in (tables or SCHEMAS) for c, r, _ in rules_of(t)]
    return spark.createDataFrame(rows, "table_name string, column_name string, rule string")


def with_violations(df: DataFrame, table: str) -> DataFrame:
    """Adds ``_violations``: array of (rule, column_name) structs the row breaks."""
    checks = []
    for col, rule, limit in rules_of(table):
        bad = F.col(col).isNull() if rule == "not_null" else \
            F.coalesce(F.char_length(F.col(col)) > F.lit(limit), F.lit(False))
        checks.append(F.when(bad, F.struct(F.lit(rule).alias("rule"),
                                           F.lit(col).alias("column_name"))))
    arr = F.filter(F.array(*checks), lambda x: x.isNotNull()) if checks else \
        F.array().cast("array<struct<rule:string,column_name:string>>")
    return df.withColumn("_violations", arr)


def quarantine_records(annotated: DataFrame, table: str) -> DataFrame:
    """One record per broken rule: table, rule, column and the row as JSON."""
    data_cols = [c for c in annotated.columns if c != "_violations"]
    return (annotated.where(F.size("_violations") > 0)
            .select(F.lit(table).alias("table_name"),
                    F.to_json(F.struct(*data_cols)).alias("row"),
                    F.explode("_violations").alias("_v"))
            .select("table_name", F.col("_v.rule").alias("rule"),
                    F.col("_v.column_name").alias("column_name"), "row"))


def violation_counts(quarantine: DataFrame, rules: DataFrame) -> DataFrame:
    """Violations per rule, zeros included (rules stacked with 0 and summed)."""
    counted = quarantine.groupBy("table_name", "column_name", "rule").agg(
        F.count(F.lit(1)).alias("violations"))
    zeros = rules.select("table_name", "column_name", "rule", F.lit(0).cast("bigint")
                         .alias("violations"))
    return (zeros.unionByName(counted).groupBy("table_name", "column_name", "rule")
            .agg(F.sum("violations").cast("bigint").alias("violations")))


def conform_tables(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {t: with_violations(df, t) for t, df in tables.items()}

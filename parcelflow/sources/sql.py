"""SQL over registered tables with named parameters bound as values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def register(tables: Mapping[str, DataFrame]) -> None:
    """Registers each DataFrame as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, text: str, params: Mapping | None = None,
            first: bool = False) -> DataFrame:
    """Runs SQL with ``:name`` parameters; ``first`` keeps one row of the result."""
    df = spark.sql(text, args=dict(params or {}))
    return df.limit(1) if first else df

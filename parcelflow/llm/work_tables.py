"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelflow.session import new_work_dir


def saved(df: DataFrame) -> DataFrame:
    """Write a table that is read more than once, or that lost executors should not have to compute again."""
    path = new_work_dir(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

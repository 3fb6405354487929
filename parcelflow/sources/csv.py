"""Headered UTF-8 CSV sources with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelflow.schemas import CATEGORY_TRANSLATION


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Reads a headered CSV with a declared schema.

    Columns are named by the schema, so a byte-order mark before the header
    cannot leak into a column name. Quoted fields may hold commas and line
    breaks; an empty field is NULL; white space and case are kept.
    """
    return (spark.read.schema(schema)
            .option("header", True).option("encoding", "UTF-8").option("multiLine", True)
            .option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
            .csv(path))


def read_category_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, CATEGORY_TRANSLATION)

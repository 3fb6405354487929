"""Tables stored by purchase year, of which a version can replace some years and take over the others.

Version n writes the years that changed to ``<root>/v=<n>/order_purchase_year=<Y>``,
and then a small file ``<root>/_years/<n>.json`` that names the folder of every
year. Readers follow the newest complete list, so all years change in one step,
and years that did not change keep their files.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelflow.sources import versioned

YEAR = "order_purchase_year"


def _lists(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the complete lists of folders, ascending."""
    return sorted(int(name[:-5]) for name in versioned.file_names(spark, f"{root}/_years") if name.endswith(".json") and name[0] != ".")


def year_folders(spark: SparkSession, root: str) -> dict[int | None, str]:
    """The folder of each year in the newest version; None stands for rows without a purchase time."""
    lists = _lists(spark, root)
    if not lists:
        raise FileNotFoundError(f"no committed version under {root}")
    return {year: f"{root}/{folder}" for year, folder in json.loads(versioned.read_text(spark, f"{root}/_years/{lists[-1]}.json"))}


def in_years(years: set[int | None]):
    """Whether a row is of one of the years; None stands for rows without a purchase time."""
    known = F.col(YEAR).isin([y for y in years if y is not None])
    return known | F.col(YEAR).isNull() if None in years else known


def years_of(rows: DataFrame) -> set[int | None]:
    return {r[0] for r in rows.select(YEAR).distinct().collect()}


def read_years(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest version of all years. Readers skip the years and columns that they don't need."""
    folders = year_folders(spark, root).values()
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*folders).select(*schema.fieldNames())


def write_years(rows: DataFrame, root: str, replaced: set[int | None] | None = None) -> DataFrame:
    """Write the rows as the next version and return the whole table as written.

    ``replaced`` are the years whose rows these are; other years stay as they
    are. Without it the rows are the whole table.
    """
    spark = rows.sparkSession
    lists = _lists(spark, root)
    kept = {} if replaced is None else {y: f.removeprefix(f"{root}/") for y, f in year_folders(spark, root).items() if y not in replaced}
    versions = versioned.committed_versions(spark, root)
    version = versions[-1] + 1 if versions else 1
    path = versioned.version_path(root, version)
    rows.write.mode("overwrite").partitionBy(YEAR).parquet(path)
    names = [name.split("=")[1] for name in versioned.file_names(spark, path) if name.startswith(f"{YEAR}=")]
    written = {None if name == "__HIVE_DEFAULT_PARTITION__" else int(name): f"v={version}/{YEAR}={name}" for name in names}
    versioned.write_text(spark, f"{root}/_years/{lists[-1] + 1 if lists else 1}.json", json.dumps(list((kept | written).items())))
    return read_years(spark, root, rows.schema)

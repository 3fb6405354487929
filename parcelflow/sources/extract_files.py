"""Files of an earlier nightly extract, whose column types follow the content of each batch.

Such a file is ``<root>/<table>/ingestion_date=<D>/<table>_<B>.parquet``, written
from a data frame in memory: money is a floating-point number, an integer column
with a NULL in it too, and a column of NULLs alone has no type. Spark reads one
type for each column, so the files are read in groups of equal types, and the
values are then checked against the declared ones.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.schemas import SCHEMAS
from parcelflow.sources.bronze import BATCH_COLUMNS, data_columns
from parcelflow.sources.tables import conform

#: How a column without a type is marked in a file's own description.
_UNTYPED = re.compile(r" (\S+) \(UNKNOWN\);")


def _files_by_types(spark: SparkSession, root: str, table: str) -> dict[str, list[str]]:
    """Paths of the files by their description of columns. Only footers are read."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{table}/ingestion_date=*/{table}_*.parquet")
    files = jvm.java.util.ArrayList()
    for status in pattern.getFileSystem(conf).globStatus(pattern) or []:
        files.add(status)
    groups: dict[str, list[str]] = {}
    for footer in jvm.org.apache.parquet.hadoop.ParquetFileReader.readAllFootersInParallel(conf, files, True):
        types = footer.getParquetMetadata().getFileMetaData().getSchema().toString()
        groups.setdefault(types, []).append(footer.getFile().toString())
    return groups


def read_extract_files(spark: SparkSession, root: str, table: str) -> DataFrame:
    """All rows of a table's files with the declared columns and types.

    The ingestion date is that of the folder and the batch id that of the file
    name. A value that does not fit its declared type is an error as soon as it
    is read, and so is a missing column. Without files the result is empty.
    """
    schema, parts = SCHEMAS[table], []
    batch = F.regexp_extract(F.col("_metadata.file_name"), rf"^{table}_(.*)\.parquet$", 1)
    for types, paths in _files_by_types(spark, root, table).items():
        rows = spark.read.option("basePath", f"{root.rstrip('/')}/{table}").parquet(*paths)
        untyped = set(_UNTYPED.findall(types))
        known = [F.lit(None).cast(schema[c].dataType).alias(c) if c in untyped else F.col(c) for c in rows.columns if c not in BATCH_COLUMNS]
        parts.append(conform(rows.select(*known, F.col("ingestion_date").cast("date"), batch.alias("batch_id")), schema))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def import_extract_files(spark: SparkSession, root: str, table: str, bronze_root: str) -> None:
    """Write all files of a table as bronze batches with its declared schema.

    Each batch replaces one of the same date and id, so importing again adds no
    rows. Nothing is written if any value does not fit.
    """
    (read_extract_files(spark, root, table).select(*data_columns(table), *BATCH_COLUMNS)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*BATCH_COLUMNS)
     .parquet(f"{bronze_root.rstrip('/')}/{table}"))

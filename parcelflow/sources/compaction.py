"""Merging the small files of nightly batches, while others read and write the table.

Merged rows lie in ``<root>/<table>/_merged/<run>/month=<M>``, with their batch
columns in the files. A manifest says which batches are read from there; all
others are read from their own folders. The manifest is a versioned table, so a
compaction takes effect in one step: readers see the old files or the new ones,
never both or neither. Nothing is deleted, so a query that began before can end.
``superseded_batches`` lists the folders that can go afterwards.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelflow.operators.silver import committed_rows, uncommitted_batches
from parcelflow.schemas import SCHEMAS
from parcelflow.sources import versioned

#: One row for each merged batch. Its merged rows are out of date once it has been written again.
MANIFEST = T.StructType([T.StructField("month", T.DateType()), T.StructField("folder", T.StringType()),
                         T.StructField("ingestion_date", T.DateType()), T.StructField("batch_id", T.StringType()),
                         T.StructField("up_to_date", T.BooleanType())])
#: A month is written to one file for each such amount of data.
FILE_BYTES = 128 << 20


def _manifest_root(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}/_manifest"


def manifest(spark: SparkSession, root: str, table: str) -> list[Row]:
    """The merged batches of a table, a row for each: as many as there were loads."""
    path = _manifest_root(root, table)
    return versioned.read_version(spark, path, MANIFEST).collect() if versioned.committed_versions(spark, path) else []


def _write_manifest(spark: SparkSession, root: str, table: str, rows: list[tuple]) -> None:
    path = _manifest_root(root, table)
    versions = versioned.committed_versions(spark, path)
    versioned.write_version(spark.createDataFrame(rows, MANIFEST).coalesce(1), path, versions[-1] + 1 if versions else 1)


def forget_merged(spark: SparkSession, root: str, table: str, ingestion_date: str, batch_id: str) -> None:
    """Read a batch from its own folder from now on, because it has been written again."""
    rows = manifest(spark, root, table)
    same = lambda r: (str(r.ingestion_date), r.batch_id) == (ingestion_date, batch_id)
    if any(same(r) and r.up_to_date for r in rows):
        _write_manifest(spark, root, table, [(*r[:4], r.up_to_date and not same(r)) for r in rows])


def _batch_folders(spark: SparkSession, root: str, table: str) -> dict[tuple[str, str], str]:
    """Folder of each landed batch, by date and batch id."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{table}/ingestion_date=*/batch_id=*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    paths = [status.getPath().toString() for status in found or []]
    return {tuple(part.split("=", 1)[1] for part in path.split("/")[-2:]): path for path in paths}


def _stored(spark: SparkSession, root: str, table: str) -> list[DataFrame]:
    """The rows of a table, apart for batches with folders of their own and for merged ones."""
    schema, path, rows = SCHEMAS[table], f"{root.rstrip('/')}/{table}", manifest(spark, root, table)
    reader = spark.read.schema(schema)
    if not rows:
        return [reader.option("basePath", path).parquet(path)]
    merged = {(str(r.ingestion_date), r.batch_id) for r in rows if r.up_to_date}
    own = [folder for batch, folder in _batch_folders(spark, root, table).items() if batch not in merged]
    out = [spark.read.schema(schema).option("basePath", path).parquet(*own)] if own else []
    folders = sorted({r.folder for r in rows if r.up_to_date})
    if folders:
        outdated = [(F.col("ingestion_date") == r.ingestion_date) & (F.col("batch_id") == r.batch_id) for r in rows if not r.up_to_date]
        together = reader.parquet(*folders)
        out.append(together.where(~reduce(lambda a, b: a | b, outdated)) if outdated else together)
    return out


def read_batches(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Every landed batch of a table with its declared schema."""
    parts = [part.select(*SCHEMAS[table].fieldNames()) for part in _stored(spark, root, table)]
    return reduce(DataFrame.unionByName, parts)


def superseded_batches(spark: SparkSession, root: str, table: str) -> list[str]:
    """Folders of batches that are read from merged files. Queries that began before the last compaction may still read them."""
    folders = _batch_folders(spark, root, table)
    return [folders[key] for r in manifest(spark, root, table) if r.up_to_date and (key := (str(r.ingestion_date), r.batch_id)) in folders]


def _months(spark: SparkSession, root: str, table: str, load_runs: DataFrame) -> DataFrame:
    """Batches, rows, files and bytes of the committed batches of each month. Only batch ids are read."""
    files = [part.select("ingestion_date", "batch_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
             for part in _stored(spark, root, table)]
    rows = committed_rows(reduce(DataFrame.unionByName, files), load_runs, table)
    month = F.trunc("ingestion_date", "month").alias("month")
    by_file = rows.groupBy(month, "file", "size").agg(F.count("*").alias("rows"), F.collect_set("batch_id").alias("ids"))
    return by_file.groupBy("month").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("ids")))).cast("long").alias("batches"), F.sum("rows").alias("rows"),
        F.count("*").alias("files"), F.sum("size").alias("bytes"))


def _check_same(old: DataFrame, new: DataFrame, table: str) -> None:
    """Raise unless both hold the same rows, each as often, in each batch."""
    def digest(rows: DataFrame, sign: int) -> DataFrame:
        value = F.xxhash64(*SCHEMAS[table].fieldNames()).cast("decimal(38,0)")
        return rows.groupBy("ingestion_date", "batch_id").agg((F.count("*") * sign).alias("n"), (F.sum(value) * sign).alias("hashes"))

    differing = (digest(old, 1).unionByName(digest(new, -1)).groupBy("ingestion_date", "batch_id")
                 .agg(F.sum("n").alias("n"), F.sum("hashes").alias("hashes")).where("n <> 0 OR hashes <> 0").first())
    if differing:
        raise RuntimeError(f"{table}: merged rows of batch {differing.batch_id} differ from the landed ones; the table stays as it was")


def compact(spark: SparkSession, root: str, table: str, load_runs: DataFrame) -> DataFrame:
    """Merge the files of committed batches month by month.

    Returns a row for each month with committed rows: table_name, month (its
    first day), batches, rows, files_before and files_after. Batches that are
    not committed keep their folders, since a restart will write them again. A
    month that lies in merged files alone, or in as few files as it would get,
    is left as it is. New files are compared with the old rows before they
    take their place.
    """
    before = _months(spark, root, table, load_runs).collect()
    rows = manifest(spark, root, table)
    folders = _batch_folders(spark, root, table)
    merged = {(str(r.ingestion_date), r.batch_id) for r in rows if r.up_to_date}
    waiting = {r.batch_id for r in uncommitted_batches(load_runs, table).collect()}
    open_months = {date[:7] for date, batch in folders if (date, batch) not in merged and batch not in waiting}
    aims = {m.month: -(-m.bytes // FILE_BYTES) for m in before if str(m.month)[:7] in open_months}
    aims = {m.month: aims[m.month] for m in before if m.month in aims and m.files > aims[m.month]}
    after = {m.month: m.files for m in before}
    if aims:
        month = F.trunc("ingestion_date", "month")
        old = committed_rows(read_batches(spark, root, table), load_runs, table).withColumn("month", month).where(F.col("month").isin(list(aims)))
        files = F.create_map(*[F.lit(x) for pair in aims.items() for x in pair])[F.col("month")]
        part = F.pmod(F.xxhash64(*SCHEMAS[table].fieldNames()), files)
        path = f"{root.rstrip('/')}/{table}/_merged/{uuid.uuid4().hex}"
        (old.repartition(sum(aims.values()), "month", part).sortWithinPartitions("month", "batch_id")
         .write.partitionBy("month").parquet(path))
        new = spark.read.schema(T.StructType([*SCHEMAS[table].fields, MANIFEST["month"]])).parquet(path)
        _check_same(old, new, table)
        batches = new.select("month", "ingestion_date", "batch_id").distinct().collect()
        _write_manifest(spark, root, table, [tuple(r) for r in rows if r.month not in aims] +
                        [(r.month, f"{path}/month={r.month}", r.ingestion_date, r.batch_id, True) for r in batches])
        after |= {r.month: r.files for r in new.groupBy("month").agg(F.count_distinct("_metadata.file_path").alias("files")).collect()}
    return spark.createDataFrame([(table, m.month, m.batches, m.rows, m.files, after[m.month]) for m in before],
                                 "table_name string, month date, batches long, rows long, files_before long, files_after long")

"""Versioned Parquet tables: each version is a complete folder ``v=<n>``.

Writers build version n from the newest version below n and write it with
``overwrite`` to its own folder, so rebuilding the same version after a
restart gives the same table and readers never see a half-written one:
only versions whose write committed (a ``_SUCCESS`` marker) are read.

A log is kept alike, but its versions hold only what each write added.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written completely at ``path``."""
    fs, folder, jvm = _fs(spark, path)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"))


def file_states(spark: SparkSession, root: str) -> set[tuple[str, int, int]]:
    """Path, size and modification time of every file below a folder."""
    fs, path, _ = _fs(spark, root)
    out = set()
    if fs.exists(path):
        files = fs.listFiles(path, True)
        while files.hasNext():
            f = files.next()
            out.add((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return out


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers with a committed write, ascending."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that readers see whole or not at all. An existing file is an error."""
    fs, target, jvm = _fs(spark, path)
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(bytearray(text.encode()))
    out.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, target, jvm = _fs(spark, path)
    source = fs.open(target)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def file_names(spark: SparkSession, root: str) -> list[str]:
    """Names of the files in a folder, none if it does not exist."""
    fs, path, _ = _fs(spark, root)
    return [st.getPath().getName() for st in fs.listStatus(path)] if fs.exists(path) else []


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version}"


def read_log(spark: SparkSession, root: str, schema, below: int | None = None) -> DataFrame:
    """The rows of all committed versions (below ``below`` if given), each with its version ``v``."""
    paths = [version_path(root, v) for v in committed_versions(spark, root)
             if below is None or v < below]
    schema = T.StructType([*schema.fields, T.StructField("v", T.LongType())])
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*paths)


def read_version(spark: SparkSession, root: str, schema, below: int | None = None) -> DataFrame:
    """The newest committed version (below ``below`` if given); empty when there is none."""
    versions = [v for v in committed_versions(spark, root) if below is None or v < below]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, versions[-1]))


def write_version(df: DataFrame, root: str, version: int) -> None:
    df.write.mode("overwrite").parquet(version_path(root, version))

"""Reading the source tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelflow.schemas import SCHEMAS


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns, in declared order, cast to declared types.

    A value that does not fit its declared type, or a column that is missing,
    is an error: turning either into NULL would lose data unseen.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise ValueError(f"columns missing from the input: {missing}")
    if list(have) == schema.fieldNames() and all(
            have[f.name] == f.dataType for f in schema.fields):
        return df
    return df.select(*[_exact(f, have[f.name]) for f in schema.fields])


def _exact(field: T.StructField, given: T.DataType):
    c = F.col(field.name)
    if given == field.dataType:
        return c
    fits = c.try_cast(field.dataType)
    lost = fits.isNull()
    if isinstance(given, T.NumericType) and isinstance(field.dataType, T.NumericType):
        # 1.5 can be cast to an integer, but does not fit one.
        lost = lost | (fits.cast(given) != c)
    wrong = F.raise_error(F.concat(F.lit(f"{field.name}: not a {field.dataType.simpleString()}: "),
                                   c.cast("string"))).cast(field.dataType)
    return F.when(c.isNotNull() & lost, wrong).otherwise(fits).alias(field.name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source table stored as ``<root>/<name>.parquet``, with its declared schema.

    Passing the schema skips reading file footers to infer one; Parquet
    columns of a narrower type (int for bigint) are widened on read.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    if name in SCHEMAS:
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    return spark.read.parquet(path)


class Tables:
    """Lazy access to the source tables of one folder; ``replaced`` tables are taken as given."""

    def __init__(self, spark: SparkSession, root: str, replaced: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(replaced or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

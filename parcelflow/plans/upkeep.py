"""Taking over and tidying the landed batches of the incremental tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from parcelflow.schemas import INCREMENTAL_TABLES
from parcelflow.sources.bronze import read_bronze
from parcelflow.sources.compaction import compact
from parcelflow.sources.extract_files import import_extract_files


def import_legacy_files(spark: SparkSession, files_dir: str, bronze_dir: str) -> dict[str, DataFrame]:
    """Import all files of an earlier extract; returns the three tables as written."""
    for table in INCREMENTAL_TABLES:
        import_extract_files(spark, files_dir, table, bronze_dir)
    return {table: read_bronze(spark, bronze_dir, table) for table in INCREMENTAL_TABLES}


def compact_bronze(spark: SparkSession, bronze_dir: str, load_runs: DataFrame) -> DataFrame:
    """Merge the committed batches of each table by month; reports batches, rows and files of every month."""
    return reduce(DataFrame.unionByName, [compact(spark, bronze_dir, table, load_runs) for table in INCREMENTAL_TABLES])


#: What a compaction of the given tables reports, but for the number of files before it.
COMPACTED_MONTHS_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, CAST(date_trunc('month', ingestion_date) AS DATE) AS month,
       count(DISTINCT batch_id) AS batches, count(*) AS rows, CAST(1 AS BIGINT) AS files_after
FROM {table} WHERE batch_id NOT IN (SELECT batch_id FROM load_runs WHERE table_name = '{table}'
                                    GROUP BY 1 HAVING count(*) FILTER (WHERE status = 'SUCCESS') = 0)
GROUP BY 2""" for table in INCREMENTAL_TABLES)

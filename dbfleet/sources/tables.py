"""Loading the exported fleet tables.

Each export is a Parquet table named after what it holds (``fleet_servers``,
``grant_rows``, ...) inside one folder. A table may be a single file
``<name>.parquet`` or a folder of that name holding many files; Spark reads
both the same way and splits large inputs into many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import session

FLEET_TABLES = (
    "fleet_servers", "catalog_objects", "db_roles", "declared_resources", "grant_rows", "acl_strings",
    "mysql_grant_lines", "job_records", "schedule_records", "row_changes", "backup_files", "dump_lines",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one exported table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, folder).grant_rows`` reads that export."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        session.use_utc(spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)

"""Many tables of equal columns in one folder.

Thousands of small tables would otherwise cost a folder and a file each. They share a folder instead, whose files have
one more column with the number of the table, sorted by it, so that reading one table skips the row groups of others.
The path of such a table is that of the folder, two slashes, the column and the number: ``/data/shared//table_no=17``.
No file has a path like that.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART = re.compile(r"(.*[^:/])//([^/=]+)=(\d+)", re.S)


def part_path(folder: str, column: str, number: int) -> str:
    return f"{folder}//{column}={number}"


def folder_of(path: str) -> str:
    """The folder that holds a table's files, whether it has the folder for itself or not."""
    part = PART.fullmatch(path)
    return part[1] if part else path


def read_table_at(spark: SparkSession, path: str, schema: T.StructType | None = None, damaged: bool = False) -> DataFrame:
    """The table at ``path``, with the given schema or its own; with ``damaged``, unreadable files are skipped."""
    reader = spark.read.option("ignoreCorruptFiles", str(damaged).lower())
    part = PART.fullmatch(path)
    if not part:
        return (reader.schema(schema) if schema else reader).parquet(path)
    folder, column, number = part.groups()
    if schema:
        reader = reader.schema(T.StructType([*schema.fields, T.StructField(column, T.IntegerType())]))
    return reader.parquet(folder).where(F.col(column) == int(number)).drop(column)

"""Backup locations: one folder per backup, table data first, manifest last.

Layout of a backup named ``N`` at location ``L``::

    L/N/data/<schema>/<table>/   Parquet, zstd-compressed
    L/N/manifest/                one JSON row per table, written last

Backups that are written together may keep their data in ``L/_shared/`` instead, where their manifests point to; there,
tables of equal columns may share a folder (see :mod:`.parts`).

A backup is finished when its manifest has been committed (its ``_SUCCESS``
marker exists). Anything else under ``L/N`` is an unfinished attempt and is
ignored by every reader.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from . import fs, parts
from .database import path_segment

MANIFEST_SCHEMA = T.StructType([
    T.StructField("backup_name", T.StringType()),
    T.StructField("db", T.StringType()),
    T.StructField("schema_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("data_path", T.StringType()),
    T.StructField("schema_json", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("n_columns", T.IntegerType()),
    T.StructField("checksum", T.DecimalType(38, 0)),
    T.StructField("created_at", T.TimestampType()),
])

#: Folder for the data of backups that are written together, and how a manifest's path leads out of its backup.
SHARED_FOLDER, PARENT = "_shared", "../"

PUBLISH_THREADS = 16

REPORT_COLUMNS = ("backup_name", "db", "schema_name", "table_name", "row_count", "n_columns", "created_at")


class BackupExists(RuntimeError):
    pass


class BackupNotFound(RuntimeError):
    pass


class VerificationFailed(RuntimeError):
    pass


def backup_dir(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{path_segment(name)}"


def data_rel_path(schema: str, table: str) -> str:
    return f"data/{path_segment(schema)}/{path_segment(table)}"


def data_dir(location: str, row: dict) -> str:
    """The folder with the data of a backup's table, given its manifest row."""
    return parts.folder_of(data_path(location, row))


def data_path(location: str, row: dict) -> str:
    path = row["data_path"]
    return f"{location.rstrip('/')}/{path[len(PARENT):]}" if path.startswith(PARENT) else f"{backup_dir(location, row['backup_name'])}/{path}"


def manifest_dir(location: str, name: str) -> str:
    return f"{backup_dir(location, name)}/manifest"


def is_finished(spark: SparkSession, location: str, name: str) -> bool:
    return fs.exists(spark, f"{manifest_dir(location, name)}/_SUCCESS")


def default_name(db: str, at: dt.datetime) -> str:
    """``<db>_<yyyyMMddHHmm>`` with the time in UTC."""
    if at.tzinfo is not None:
        at = at.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return f"{db}_{at:%Y%m%d%H%M}"


def write_manifest(spark: SparkSession, location: str, name: str, rows: list[dict]) -> None:
    """Commit the manifest; the commit marks the backup finished."""
    rows = [dict(r, checksum=decimal.Decimal(int(r["checksum"]))) for r in rows]
    df = spark.createDataFrame([tuple(r[f.name] for f in MANIFEST_SCHEMA.fields) for r in rows],
                               MANIFEST_SCHEMA)
    df.coalesce(1).write.mode("overwrite").json(manifest_dir(location, name))


def write_manifests(spark: SparkSession, location: str, staging: str, rows: list[dict]) -> None:
    """Commit the manifests of many backups whose data is already written.

    All are written by one job into ``staging``, a new folder on the same file system, and then moved into place.
    Moving a manifest and writing its marker are metadata calls; independent backups publish concurrently.
    """
    if not rows:
        return
    numbers = {name: i for i, name in enumerate(sorted({r["backup_name"] for r in rows}))}
    schema = T.StructType([*MANIFEST_SCHEMA.fields, T.StructField("number", T.IntegerType())])
    rows = [r | {"number": numbers[r["backup_name"]], "checksum": decimal.Decimal(int(r["checksum"]))} for r in rows]
    spark.createDataFrame([tuple(r[f] for f in schema.fieldNames()) for r in rows], schema).write.partitionBy("number").json(staging)

    def publish(name: str) -> None:
        fs.move(spark, f"{staging}/number={numbers[name]}", manifest_dir(location, name))
        fs.write_marker(spark, f"{manifest_dir(location, name)}/_SUCCESS")

    with ThreadPoolExecutor(max_workers=PUBLISH_THREADS) as pool:
        list(pool.map(publish, numbers))


def read_manifest(spark: SparkSession, location: str, name: str) -> DataFrame:
    if not is_finished(spark, location, name):
        raise BackupNotFound(f"no finished backup {name!r} at {location}")
    return spark.read.schema(MANIFEST_SCHEMA).json(manifest_dir(location, name))


def read_manifests(spark: SparkSession, location: str) -> DataFrame:
    """Manifests of every finished backup at a location, read in one parallel scan."""
    try:
        df = spark.read.schema(MANIFEST_SCHEMA).json(f"{location.rstrip('/')}/*/manifest")
        return df
    except AnalysisException:
        return spark.createDataFrame([], MANIFEST_SCHEMA)


def manifest_rows(spark: SparkSession, location: str, name: str) -> list[dict]:
    """The manifest of one backup on the driver: one small row per table."""
    return [r.asDict() for r in read_manifest(spark, location, name).collect()]


def table_schema(row: dict) -> T.StructType:
    return T.StructType.fromJson(json.loads(row["schema_json"]))


def read_backup_table(spark: SparkSession, location: str, row: dict, damaged: bool = False) -> DataFrame:
    """One table of a backup, read with the schema recorded at backup time.

    With ``damaged``, files that cannot be read are skipped, to find out what is left of the table.
    """
    return parts.read_table_at(spark, data_path(location, row), table_schema(row), damaged)

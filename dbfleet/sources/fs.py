"""Small file-system operations through Hadoop's FileSystem API.

Backups, pointers and manifests live on whatever file system the cluster uses
(HDFS, S3A, ABFS, local). Going through Hadoop's client keeps one code path for
all of them. Only names and tiny marker files pass through the driver here;
table data is always read and written by Spark tasks.
"""

from __future__ import annotations

import functools
import hashlib
import re
import uuid

from pyspark.sql import SparkSession

#: Age limit for files that a stream reads: none. With Spark's default, files a week older than the newest are skipped.
ANY_AGE = "36500d"


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


@functools.lru_cache(maxsize=4)
def _path_class(jvm):
    """Finding a class by its name takes several calls to the JVM, so it is done once."""
    return jvm.org.apache.hadoop.fs.Path


def _path(spark: SparkSession, path: str):
    return _path_class(_jvm(spark))(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, path).getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def list_names(spark: SparkSession, path: str, dirs_only: bool = False) -> list[str]:
    """Names of the entries directly under ``path``, sorted; empty if it is missing."""
    fs = _fs(spark, path)
    p = _path(spark, path)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        if dirs_only and not status.isDirectory():
            continue
        names.append(status.getPath().getName())
    return sorted(names)


def has_data(spark: SparkSession, folder: str) -> bool:
    """Whether a table's folder, or a partition folder in it, holds a data file."""
    names = [n for n in list_names(spark, folder) if not n.startswith(("_", "."))]
    folders = {n for n in list_names(spark, folder, dirs_only=True)}
    return any(n not in folders or has_data(spark, f"{folder}/{n}") for n in names)


def fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and modification times of all files at or under ``path``."""
    fs = _fs(spark, path)
    files = fs.listFiles(_path(spark, path), True)
    found = []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()


def mkdirs(spark: SparkSession, path: str) -> None:
    _fs(spark, path).mkdirs(_path(spark, path))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file so readers see either nothing or the whole file.

    The text goes to a hidden sibling first and is renamed into place; the rename (or the single object PUT of
    an object store) is the atomic step. An existing file is never replaced.
    """
    fs = _fs(spark, path)
    target = _path(spark, path)
    tmp = _path(spark, f"{path.rsplit('/', 1)[0]}/._tmp_{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(target) or not fs.rename(tmp, target):
        fs.delete(tmp, False)
        raise OSError(f"could not publish {path}")


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file; an existing one is an error."""
    if not _fs(spark, path).createNewFile(_path(spark, path)):
        raise OSError(f"{path} exists")


def publish_text(spark: SparkSession, folder: str, label: str, text: str) -> None:
    """Publish a new version of a small document; :func:`newest_text` returns the newest complete one.

    Each version is a file of its own, so a reader finds the old or the new version at any moment, also when
    the writer stops halfway.
    """
    number = max(_versions(spark, folder, label), default=0) + 1
    write_text(spark, f"{folder}/{label}.{number:012d}.json", text)


def newest_text(spark: SparkSession, folder: str, label: str) -> str | None:
    number = max(_versions(spark, folder, label), default=None)
    return None if number is None else read_text(spark, f"{folder}/{label}.{number:012d}.json")


def _versions(spark: SparkSession, folder: str, label: str) -> list[int]:
    found = (re.fullmatch(re.escape(label) + r"\.(\d{12})\.json", name) for name in list_names(spark, folder))
    return [int(m[1]) for m in found if m]


def read_text(spark: SparkSession, path: str) -> str | None:
    fs = _fs(spark, path)
    p = _path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = _jvm(spark).java.io.BufferedReader(_jvm(spark).java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created itself (staging areas after publishing)."""
    fs = _fs(spark, path)
    p = _path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def move(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file or folder this run wrote itself (a staged table) to its final place."""
    fs = _fs(spark, src)
    target = _path(spark, dst)
    fs.mkdirs(target.getParent())
    if not fs.rename(_path(spark, src), target):
        raise OSError(f"could not move {src} to {dst}")

"""Fill a preview database with a small but complete slice of another database.

The slice starts at some rows of one table. It takes every row that belongs to them, and every row that a copied row
names. Each table is written once, as soon as the tables that decide on its rows are written; these are then read back
from the target, so that no large table is scanned twice.
"""

from __future__ import annotations

import uuid
from functools import reduce
from graphlib import TopologicalSorter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.database import FolderDatabase
from .movement import run_parallel, stage_tables

SUBSET_REPORT = "table_name string, source_rows long, copied_rows long"


class Reference(NamedTuple):
    """``column`` of ``table`` names a row of ``parent`` by its key."""

    table: str
    column: str
    parent: str


def descending(root: str, references: list[Reference]) -> dict[str, Reference]:
    """The tables whose rows belong to rows of ``root``, each with the reference through which they do.

    A table that belongs to the slice through two references could name rows outside it, so this is an error.
    """
    inside, through = {root}, {}
    while found := [r for r in references if r.parent in inside and r not in through.values()]:
        for r in found:
            if r.table in inside:
                raise ValueError(f"{r.table} belongs to the rows of {root} in more than one way")
            through[r.table] = r
            inside.add(r.table)
    return through


def subset_database(spark: SparkSession, source, target: FolderDatabase, root: str, chosen: Column, keys: dict[str, str],
                    references: list[Reference], schema: str = "public", parallel: int = 4) -> DataFrame:
    """Copy the ``chosen`` rows of ``root`` and all that they need, and publish the tables at once.

    ``keys`` maps every table that is named by others to its key column. A null reference leads to no row, and neither
    does one without a match; the row that holds it is copied all the same. Repeated rows stay repeated. A table
    that no copied row leads to is published empty. Returns ``table_name, source_rows, copied_rows``.
    """
    tables = [t for s, t in source.list_tables(spark) if s == schema]
    through = descending(root, references)
    waits = {t: {r.table for r in references if r.parent == t} for t in tables} | {t: {r.parent} for t, r in through.items()} | {root: set()}
    run, staged = f"_versions/{uuid.uuid4().hex}", {}

    def written(table: str) -> DataFrame:
        return spark.read.schema(source.read(spark, schema, table).schema).parquet(f"{target.path}/{staged[schema, table][0]}")

    def rows(table: str) -> DataFrame:
        everything = source.read(spark, schema, table)
        if table == root:
            return everything.where(chosen)
        if table in through:
            own, wanted = through[table].column, [written(through[table].parent).select(F.col(keys[through[table].parent]).alias("_key"))]
        else:
            own, wanted = keys.get(table), [written(r.table).select(F.col(r.column).alias("_key")) for r in references if r.parent == table]
        if not wanted:
            return everything.where(F.lit(False))
        named = reduce(DataFrame.union, wanted).distinct()
        return everything.join(named, everything[own] == named["_key"], "left_semi")

    order = TopologicalSorter(waits)
    order.prepare()
    while order.is_active():
        ready = order.get_ready()
        staged |= stage_tables(spark, target, run, [(schema, t, rows(t), None) for t in sorted(ready)], parallel)
        order.done(*ready)
    target.publish(spark, {key: path for key, (path, _) in staged.items()})
    counts = run_parallel(lambda t: source.read(spark, schema, t).count(), tables, parallel)
    return spark.createDataFrame([(t, n, staged[schema, t][1]) for t, n in zip(tables, counts)], SUBSET_REPORT)

"""Run many database copies in the order in which they depend on each other.

A preview database is often a copy of a copy. Each database is refreshed once all copies that feed its sources are
done, and databases that do not depend on each other are refreshed at the same time. Only names and versions of
tables pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterable
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.database import PUBLIC_OR_ALL, chosen_schemas, in_schemas
from .movement import run_parallel, stage_and_publish

REFRESH_REPORT = "db string, table_name string, row_count long, copied_from string"
NOT_RUN = "from_db string, to_db string, reason string"


def copies_in_cycles(copies: Iterable[tuple[str, str]]) -> set[tuple[str, str]]:
    """The ``(source, target)`` pairs that lie on a cycle. Each cycle found is merged into one node until none is left."""
    copies = set(copies)
    group = {db: db for copy in copies for db in copy}
    while True:
        order = TopologicalSorter()
        for source, target in copies:
            if group[source] != group[target]:
                order.add(group[target], group[source])
        try:
            order.prepare()
            return {(source, target) for source, target in copies if group[source] == group[target]}
        except CycleError as found:
            cycle = set(found.args[1])
            group = {db: min(cycle) if g in cycle else g for db, g in group.items()}


def refresh_database(spark: SparkSession, databases: dict, sources: list[str], target: str, schemas, parallel: int) -> None:
    """Copy the tables of all ``sources`` into ``target``, published together; those that it already holds stay.

    A table that several sources have comes from the last of them by name.
    """
    wanted = {}
    for source in sorted(sources):
        tables = databases[source].list_tables(spark)
        chosen = chosen_schemas(schemas, tables)
        wanted |= {key: source for key in tables if in_schemas(key[0], chosen)}
    held, new, copied = databases[target].copied_from(spark), [], {}
    for (schema, table), source in sorted(wanted.items()):
        version = databases[source].version(spark, schema, table)
        note = {"db": source, "version": version}
        if version is None or held.get((schema, table)) != note:
            new.append((schema, table, databases[source].read(spark, schema, table), None))
            copied[schema, table] = note
    if new:
        stage_and_publish(spark, databases[target], new, parallel, copied=copied)


def refresh_copies(spark: SparkSession, databases: dict, copies: Iterable[tuple[str, str]], schemas=PUBLIC_OR_ALL,
                   parallel: int = 4) -> tuple[DataFrame, DataFrame]:
    """Run every ``(source, target)`` copy after the copies that feed its source.

    ``databases`` maps a name to an opened database; targets are folders. Returns two tables. The first has one row
    per database and table after the run: ``db, table_name, row_count`` (null for a table that cannot be read) and
    ``copied_from``, the database whose copy delivered the table, or null. The second lists copies that did not run: ``from_db, to_db, reason``. These are
    copies on a cycle, copies that name an unknown database, and, after a failure, the failed copy and those fed by
    it. Their targets keep what they held.

    The order of ``copies`` and repeats in it do not matter. A table whose source files have not changed since the
    last run is not copied again, so a second run writes nothing.
    """
    copies = set(copies)
    reasons = {copy: "a cycle feeds it" for copy in copies_in_cycles(copies)}
    reasons |= {copy: "unknown database" for copy in copies if not set(copy) <= set(databases)}
    sources: dict[str, list[str]] = {}
    for source, target in copies - set(reasons):
        sources.setdefault(target, []).append(source)
    failed: dict[str, str] = {}

    def refresh(target: str) -> None:
        stale = sorted(s for s in sources[target] if s in failed)
        try:
            if stale:
                raise RuntimeError(f"its source {stale[0]} was not refreshed")
            refresh_database(spark, databases, sources[target], target, schemas, parallel)
        except Exception as error:  # one broken database must not keep the independent ones from being refreshed
            failed[target] = str(error).split("\n", 1)[0]

    order = TopologicalSorter(sources)
    order.prepare()
    while order.is_active():
        ready = order.get_ready()
        run_parallel(refresh, sorted(db for db in ready if db in sources), parallel)
        order.done(*ready)
    reasons |= {(source, target): failed[target] for target in failed for source in sources[target]}

    held = [(db, key) for db in sorted(databases) for key in databases[db].list_tables(spark)]

    def count(item):
        db, key = item
        try:
            rows = databases[db].read(spark, *key).count()
        except Exception:  # a table that cannot be read is reported without a count
            rows = None
        return db, key[1], rows, databases[db].copied_from(spark).get(key, {}).get("db")

    report = spark.createDataFrame(run_parallel(count, held, parallel), REFRESH_REPORT)
    same_name = report.groupBy("db", "table_name").agg(F.sum("row_count").alias("row_count"), F.max("copied_from").alias("copied_from"))
    return same_name, spark.createDataFrame([(*copy, reason) for copy, reason in sorted(reasons.items())], NOT_RUN)

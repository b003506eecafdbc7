"""Slices of a database, exported GRANT statements and the structure of copies. All rows are made up for the tests."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from dbfleet.operators.grantexport import export_grants, write_grant_files
from dbfleet.operators.structure import copied_tables, differences
from dbfleet.operators.subset import Reference, descending, subset_database
from dbfleet.plans import declared, grants, movement
from dbfleet.sources.database import FolderDatabase


@pytest.mark.parametrize("job, sql", [
    (movement.subset_database, movement.SUBSET_DATABASE_SQL),
    (grants.export_grants, grants.EXPORT_GRANTS_SQL),
    (declared.copy_structure_diff, declared.COPY_STRUCTURE_DIFF_SQL),
])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, same_rows, job, sql, tables):
    folder = request.getfixturevalue(tables)
    same_rows(job(spark, folder), folder, sql)


def test_a_slice_has_what_its_rows_name_and_nothing_else(spark, scratch):
    def table(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/source/{name}.parquet")

    table("city", [(1, "a"), (2, "b"), (3, "c")], "id int, name string")
    table("person", [(1, 1), (2, None), (3, 9), (4, 2)], "id int, city int")
    table("visit", [(1, 3), (1, 3), (2, None), (3, 1), (4, 2), (None, 2)], "person int, city int")
    table("other", [(1,)], "id int")
    target = FolderDatabase(f"{scratch}/preview")
    references = [Reference("person", "city", "city"), Reference("visit", "person", "person"), Reference("visit", "city", "city")]
    for chosen, want in ((F.lit(True), 4), (F.col("id") < 4, 3)):  # the second run replaces what the first one copied
        report = subset_database(spark, FolderDatabase(f"{scratch}/source"), target, "person", chosen, {"city": "id", "person": "id"}, references)
        assert {r.table_name: r.copied_rows for r in report.collect()}["person"] == want

    def rows(name):
        return sorted(map(tuple, target.read(spark, "public", name).collect()), key=str)

    assert rows("visit") == [(1, 3), (1, 3), (2, None), (3, 1)]
    assert rows("city") == [(1, "a"), (3, "c")] and rows("other") == []
    with pytest.raises(ValueError):
        descending("city", references)


def test_grants_on_all_tables_of_a_schema_become_one(spark, scratch):
    tables = spark.createDataFrame([(1, "app", "s", t, "table") for t in ("a", 'b"c')] + [(1, "app", None, "lost", "table")],
                                   "server_id long, db string, schema_name string, name string, kind string")
    held = [("table", "s", "a", "", "ann", "SELECT"), ("table", "s", 'b"c', "", "ann", "SELECT"), ("table", "s", 'b"c', "", "ann", "INSERT"),
            ("table", "s", "gone", "", "ann", "SELECT"), ("table", "", "lost", "", "ann", "SELECT"), ("database", "", "", "", "PUBLIC", "CONNECT"),
            ("schema", "", "", "", "ann", "USAGE"), ("default_table", "", "", "own", "ann", "SELECT"), ("default_table", "", "", "", "ann", "SELECT")]
    observed = spark.createDataFrame([(1, "postgres", "app", *row) for row in held],
                                     "server_id long, engine string, db string, level string, schema_name string, table_name string, "
                                     "owner_role string, grantee string, privilege string")
    statements = export_grants(observed, tables)
    write_grant_files(statements, f"{scratch}/out")
    (file,) = glob.glob(f"{scratch}/out/server=1/database=app/*.txt")
    with open(file) as lines:
        assert lines.read().splitlines() == [
            'GRANT CONNECT ON DATABASE "app" TO PUBLIC;',
            'GRANT SELECT ON ALL TABLES IN SCHEMA "s" TO "ann";',
            'GRANT INSERT ON TABLE "s"."b""c" TO "ann";',
            'ALTER DEFAULT PRIVILEGES FOR ROLE "own" GRANT SELECT ON TABLES TO "ann";']


def test_columns_are_compared_by_name_type_and_nulls(spark):
    columns = "array<struct<ordinal:int,column_name:string,data_type:string,is_nullable:boolean>>"
    rows = [(1, "a", [(1, "same", "INT", None), (2, "typed", "INT", True), (3, "nulls", "INT", None), (4, "old", None, True), (5, None, "INT", True)]),
            (2, "b", [(1, "nulls", "INT", True), (2, "typed", "text", True), (3, "same", "int", None), (4, "new", "INT", True)])]
    objects = spark.createDataFrame([(i, 1, "table", db, None, "t", c) for i, db, c in rows] + [(0, 1, "table", "a", "public", "t", None)],
                                    f"object_id long, server_id long, kind string, db string, schema_name string, name string, columns {columns}")
    tables = copied_tables(objects.withColumn("exported_at", F.current_timestamp()))
    sides = tables.groupBy("table_name").agg(F.max(F.when(F.col("db") == "a", F.col("columns"))).alias("a"), F.max(F.when(F.col("db") == "b", F.col("columns"))).alias("b"))
    got = sides.select(F.inline(differences(F.col("a"), F.col("b")))).collect()
    assert sorted(map(tuple, got)) == [("new", "extra"), ("nulls", "changed"), ("old", "missing"), ("typed", "changed")]

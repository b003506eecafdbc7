"""Dump parsing and change-log jobs against reference SQL, brute force and literal rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from dbfleet.operators import sqldump


def test_dump_literals_and_escapes(spark):
    # made-up dump lines for the test, with escapes, NULL next to 'NULL' and broken tuples
    lines = spark.createDataFrame([
        ("s3://b/app_202601010000.sql", 1, "INSERT INTO `people` VALUES (1,'it\\'s (a), test',NULL),"
                                           "(2,'NULL','line\\nbreak \\\\n tab\\t'),(3,'x')"),
        ("s3://b/app_202601010000.sql", 2, "INSERT INTO `people` VALUES ('4','y',NULL),(5,'Zoë ✓','')"),
        ("s3://b/app_202601010000.sql", 3, "INSERT INTO `payments` VALUES (1,2,12.50,'2026-01-02 03:04:05')"),
        ("s3://b/app_202601010000.sql", 4, "DROP TABLE IF EXISTS `people`;"),
    ], "file_name string, line_no int, line string")
    people = sqldump.load_table(lines, "people", sqldump.PEOPLE_COLUMNS)
    got = {r.id: (r.name, r.note) for r in people.rows.collect()}
    assert got == {1: ("it's (a), test", None), 2: ("NULL", "line\nbreak \\n tab\t"), 5: ("Zoë ✓", "")}
    assert sorted(r.reason for r in people.rejects.collect()) == ["expected 3 values", "id does not fit bigint"]
    pay = sqldump.load_table(lines, "payments", sqldump.PAYMENTS_COLUMNS).rows.collect()
    assert len(pay) == 1 and str(pay[0].amount) == "12.50"


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_dumps_become_backups_that_verify_and_round_trip(spark, request, scratch, which):
    from dbfleet.operators import movement
    from dbfleet.sources.database import FolderDatabase

    folder = request.getfixturevalue(which)
    lines = spark.read.parquet(f"{folder}/dump_lines.parquet")
    location = f"{scratch}/backups"
    report = sqldump.dumps_to_backups(spark, lines, location, f"{scratch}/staging").collect()
    names = {r.file_name: r.backup_name for r in sqldump.dump_backup_names(lines).collect()}
    assert names and len(set(names.values())) == len(names)
    for table, columns in sqldump.DUMP_TABLES.items():
        parsed = sqldump.load_table(lines, table, columns).rows
        want = Counter()
        for r in parsed.select("file_name").collect():
            if r.file_name in names:
                want[names[r.file_name]] += 1
        got = {r.backup_name: r.row_count for r in report if r.table_name == table}
        assert got == dict(want)
    for name in {r.backup_name for r in report}:
        assert {r.status for r in movement.verify_backup(spark, location, name).collect()} == {"ok"}
    file_name, name = sorted(names.items())[0]
    movement.restore_database(spark, location, FolderDatabase(f"{scratch}/target"), name=name)
    restored = FolderDatabase(f"{scratch}/target").read(spark, "public", "people")
    parsed = sqldump.load_table(lines.filter(F.col("file_name") == file_name), "people",
                                sqldump.PEOPLE_COLUMNS).rows.drop("file_name")
    assert Counter(map(tuple, restored.collect())) == Counter(map(tuple, parsed.collect()))
    assert sqldump.dumps_to_backups(spark, lines, location, f"{scratch}/staging-again").count() == 0


def test_dumps_that_would_lose_rows_give_no_backup(spark, scratch):
    """Made-up dumps: a good one, one with a value that does not fit and one with an unknown table."""
    end = "-- Dump completed on 2026-12-01"
    files = {"a": "INSERT INTO `people` VALUES (1,'x',NULL);", "b": "INSERT INTO `people` VALUES ('no number','x',NULL);",
             "c": "INSERT INTO `secrets` VALUES (1);"}
    rows = [(f"s3://bucket/{f}_202612010000.sql", n, line) for f, body in files.items() for n, line in enumerate(["CREATE TABLE `t` (", body, end], 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    report = sqldump.dumps_to_backups(spark, lines, f"{scratch}/backups", f"{scratch}/staging").collect()
    assert {r.db for r in report} == {"a"}
    rejects = spark.read.parquet(f"{scratch}/staging/rejects").collect()
    assert sorted((r.table_name, r.reason) for r in rejects) == [("people", "id does not fit bigint"), ("secrets", "unknown table")]

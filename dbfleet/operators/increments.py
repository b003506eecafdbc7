"""Daily incremental backups of the source rows, from which any moment can be restored.

Each day's backup holds the rows that changed that day, as they stood at its end, and the keys that were deleted.
Every so many days a full state is kept as well, so a restore reads one full state and the few days after it. Changes
that arrive late make a further backup of the day on which they were committed.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from .. import session
from ..functions.checksum import checksum
from ..sources import backups
from . import movement
from .changes import KEY, STATE_COLUMNS, classify, latest_state

SCHEMA_NAME, CHANGED, FULL = "changes", "changed_rows", "full_state"
FULL_EVERY = 30
INCREMENT = T.StructType([
    T.StructField("source_db", T.StringType()), T.StructField("table_name", T.StringType()), T.StructField("pk", T.LongType()),
    T.StructField("commit_ts", T.TimestampType()), T.StructField("change_seq", T.LongType()), T.StructField("op", T.StringType()),
    T.StructField("payload", T.StringType())])


def end_of(day: dt.date) -> dt.datetime:
    """The first moment after a day, in UTC; a backup carries it as its time."""
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)


def daily_changes(changes: DataFrame) -> DataFrame:
    """``day`` and the last valid change of each source row on that UTC day, deletes included."""
    valid = classify(changes).rows.withColumn("day", F.to_date("commit_ts"))
    last = valid.groupBy("day", *KEY).agg(F.max(F.struct("commit_ts", "change_seq", "op", "payload")).alias("c"))
    return last.select("day", *KEY, "c.commit_ts", "c.change_seq", "c.op", "c.payload")


class Chain:
    """The finished daily and full backups at a location, known from their manifests."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location
        rows = backups.read_manifests(spark, location).where(F.col("schema_name") == SCHEMA_NAME).collect()
        rows = [r.asDict() | {"run": int(re.search(r"_r(\d+)$", r["backup_name"])[1])} for r in rows]
        # The first moment after the day, as a plain UTC value whatever the driver's own time zone is.
        for r in rows:
            r["until"] = r["created_at"].astimezone(dt.timezone.utc)
        self.changed = [r for r in rows if r["table_name"] == CHANGED]
        self.full = [r for r in rows if r["table_name"] == FULL]
        self.runs = max((r["run"] for r in rows), default=0)

    def read(self, rows: list[dict]) -> DataFrame:
        paths = [backups.data_dir(self.location, r) for r in rows]
        return self.spark.read.schema(INCREMENT).parquet(*paths) if paths else self.spark.createDataFrame([], INCREMENT)

    def needed(self, until: dt.datetime) -> list[dict]:
        """The newest full state that knows of all earlier days' changes, and the daily backups after it."""
        days = [r for r in self.changed if r["until"] <= until]
        usable = [f for f in self.full if f["until"] <= until and not any(r["run"] > f["run"] for r in days if r["until"] <= f["until"])]
        if not usable:
            return days
        base = max(usable, key=lambda f: (f["until"], f["run"]))
        return [base, *(r for r in days if r["until"] > base["until"])]

    def state_after(self, day: dt.date) -> DataFrame:
        """The source rows as they stood at the end of a day."""
        return latest_state(self.read(self.needed(end_of(day)))).select(*STATE_COLUMNS)


def state_at(spark: SparkSession, location: str, changes: DataFrame, moment: dt.datetime) -> DataFrame:
    """The source rows at any moment: the backups up to the day before, and that day's changes from the log."""
    moment = moment.astimezone(dt.timezone.utc)
    midnight = dt.datetime.combine(moment.date(), dt.time(), dt.timezone.utc)
    chain = Chain(spark, location)
    today = changes.where((F.col("commit_ts") >= F.lit(midnight)) & (F.col("commit_ts") <= F.lit(moment)))
    rows = classify(today).rows.select(*INCREMENT.fieldNames())
    return latest_state(chain.read(chain.needed(midnight)).unionByName(rows)).select(*STATE_COLUMNS)


def back_up_days(changes: DataFrame, location: str, db: str, full_every: int = FULL_EVERY) -> None:
    """Write a backup for each day with changes that no earlier backup holds.

    All days are written by one job; a day without anything new gets no backup, so a second run over the same log
    writes nothing. After every ``full_every`` days with changes, the full state is written too.
    """
    spark, run = changes.sparkSession, uuid.uuid4().hex
    session.use_utc(spark)
    chain = Chain(spark, location)
    new = daily_changes(changes).join(chain.read(chain.changed).select(*KEY, "commit_ts", "change_seq"), [*KEY, "commit_ts", "change_seq"], "left_anti")
    shared, number = f"{backups.SHARED_FOLDER}/{run}", chain.runs + 1
    written = f"{location.rstrip('/')}/{shared}"
    new.select("day", *INCREMENT.fieldNames()).repartition("day", F.pmod(F.xxhash64(*KEY), F.lit(16))).write.partitionBy("day").option(
        "compression", "zstd").parquet(written)
    kept = spark.read.schema(T.StructType([*INCREMENT.fields, T.StructField("day", T.DateType())])).parquet(written)
    stats = kept.groupBy("day").agg(F.count(F.lit(1)).alias("n"), checksum(kept.drop("day")).alias("c")).orderBy("day").collect()

    def named(until: dt.datetime, kind: str) -> str:
        return f"{backups.default_name(f'{db}-{kind}', until)}_r{number}"

    backups.write_manifests(spark, location, f"{session.run_dir(spark, 'manifests')}", [
        {"backup_name": named(end_of(s["day"]), "day"), "db": db, "schema_name": SCHEMA_NAME, "table_name": CHANGED,
         "data_path": f"{backups.PARENT}{shared}/day={s['day']}", "schema_json": INCREMENT.json(), "row_count": s["n"],
         "n_columns": len(INCREMENT), "checksum": s["c"], "created_at": end_of(s["day"])} for s in stats])
    if not stats:
        return
    days = sorted({r["until"] for r in chain.changed} | {end_of(s["day"]) for s in stats})
    first_new = end_of(stats[0]["day"])
    for until in days[full_every - 1::full_every]:
        if until >= first_new:  # earlier full states still hold
            chain = Chain(spark, location)
            state = latest_state(chain.read(chain.needed(until)), keep_deletes=True).where("op != 'delete'").select(*INCREMENT.fieldNames())
            movement.backup_database(spark, {(SCHEMA_NAME, FULL): state}, location, db, until, name=named(until, "full"))


def daily_counts(spark: SparkSession, location: str) -> DataFrame:
    """Rows inserted, updated and deleted on each day with changes, and the table's rows at its end.

    ``day, source_db, table_name, n_inserted, n_updated, n_deleted, n_rows``. A row both created and deleted within a
    day counts nowhere. A source row has one entry a day at most, however often it changes, so no window is large.
    """
    chain = Chain(spark, location)
    days = chain.read(chain.changed).groupBy(F.to_date("commit_ts").alias("day"), *KEY).agg(F.max(F.struct("commit_ts", "change_seq", "op")).alias("c"))
    after = F.col("c.op") == "upsert"
    before = F.coalesce(F.lag(after).over(Window.partitionBy(*KEY).orderBy("day")), F.lit(False))
    counts = days.select("day", "source_db", "table_name", after.alias("after"), before.alias("before")).groupBy("day", "source_db", "table_name").agg(
        F.count_if(F.expr("after and not before")).alias("n_inserted"), F.count_if(F.expr("after and before")).alias("n_updated"),
        F.count_if(F.expr("before and not after")).alias("n_deleted"))
    so_far = Window.partitionBy("source_db", "table_name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn("n_rows", F.sum(F.col("n_inserted") - F.col("n_deleted")).over(so_far))

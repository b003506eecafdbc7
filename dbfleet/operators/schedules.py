"""CockroachDB backup schedules: which databases they cover and how they drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ..functions import cron
from ..functions.engines import COCKROACHDB, normalized_engine
from .catalog import Checked, list_objects
from .declared import newest_valid, resolve_targets, spec_flag, spec_str

STATEMENT_PREFIX = 'BACKUP DATABASE "'
# Databases every CockroachDB cluster has and that need no backup schedule.
UNSCHEDULED_DATABASES = ("system", "defaultdb", "postgres")
COMMAND_SCHEMA = T.StructType([T.StructField("backup_statement", T.StringType())])


def backup_statements(schedules: DataFrame) -> DataFrame:
    """Schedules whose command parses as JSON, with its ``backup_statement``."""
    parsed = schedules.withColumn("_valid", F.json_object_keys("command").isNotNull()).withColumn(
        "statement", F.from_json("command", COMMAND_SCHEMA)["backup_statement"])
    return parsed.filter(F.col("_valid")).drop("_valid")


def statement_db_candidates(statements: DataFrame) -> DataFrame:
    """Every database name a statement could start with, one row each.

    ``BACKUP DATABASE "x"...`` covers database ``d`` when the statement starts
    with the prefix, ``d`` and a double quote. A name may itself hold double
    quotes, so each double quote after the prefix ends one candidate name.
    Exploding candidates turns the prefix test into an equi-join.
    """
    rest = F.substring(F.col("statement"), len(STATEMENT_PREFIX) + 1, 1 << 30)
    parts = F.split(rest, '"')
    cands = F.transform(F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
                        lambda k: F.array_join(F.slice(parts, 1, k), '"'))
    return (statements.filter(F.startswith("statement", F.lit(STATEMENT_PREFIX)) & (F.size(parts) > 1))
            .select("*", F.explode(cands).alias("db")))


def schedule_coverage(objects: DataFrame, servers: DataFrame, schedules: DataFrame) -> DataFrame:
    """CockroachDB databases that no observed backup schedule on their server covers."""
    crdb = servers.select("server_id", normalized_engine("engine").alias("engine")).filter(
        F.col("engine") == COCKROACHDB)
    dbs = (list_objects(objects, servers).filter(F.col("kind") == "database")
           .join(crdb.select("server_id"), "server_id", "left_semi")
           .filter(~F.col("name").isin(*UNSCHEDULED_DATABASES))
           .select("server_id", F.col("name").alias("db")).distinct())
    covered = statement_db_candidates(backup_statements(schedules)).select("server_id", "db").distinct()
    return dbs.join(covered, ["server_id", "db"], "left_anti")


def schedule_drift(declared: DataFrame, servers: DataFrame, schedules: DataFrame,
                   label_prefix: str = "nightly-") -> DataFrame:
    """Per declared CockroachDB backup schedule: what its observed schedule needs.

    A declared schedule points at a backup target; the target resolves to a
    server, database and storage URI. Its observed schedules are those on that
    server labelled ``label_prefix + db``. Actions, first match wins:
    ``unresolved`` (target does not resolve), ``create`` (none observed;
    ``invalid`` when suspended), ``recreate`` (statement differs from
    ``BACKUP DATABASE "<db>" INTO '<uri>' WITH detached``), ``pause``
    (suspended, not paused), ``resume`` (not suspended, not active, no state),
    else ``ok``.
    """
    crons = newest_valid(declared, "CockroachDBBackupCronJob").select(
        "namespace", F.col("name").alias("cron_job"), spec_str("backup_target").alias("target"),
        spec_flag("suspend").alias("suspend"))
    targets = resolve_targets(declared, servers).filter(F.col("direction") == "backup")
    j = crons.join(targets, ["namespace", "target"], "left")
    j = j.withColumn("label", F.concat(F.lit(label_prefix), F.col("db")))
    obs = (schedules.withColumn("statement", F.from_json("command", COMMAND_SCHEMA)["backup_statement"])
           .select("server_id", "label", "schedule_id", "schedule_status", "state", "statement"))
    j = j.join(obs, ["server_id", "label"], "left")
    expected = F.concat(F.lit(STATEMENT_PREFIX), F.replace("db", F.lit('"'), F.lit('""')), F.lit("\" INTO '"),
                        F.col("uri"), F.lit("' WITH detached"))
    status = F.upper("schedule_status")
    action = (F.when(F.coalesce(F.col("problem"), F.lit("target_missing")) != "", F.lit("unresolved"))
              .when(F.col("schedule_id").isNull() & F.col("suspend"), F.lit("invalid"))
              .when(F.col("schedule_id").isNull(), F.lit("create"))
              .when(~F.col("statement").eqNullSafe(expected), F.lit("recreate"))
              .when(F.col("suspend") & (status != "PAUSED"), F.lit("pause"))
              .when(~F.col("suspend") & (status != "ACTIVE") & F.col("state").isNull(), F.lit("resume"))
              .otherwise(F.lit("ok")))
    return j.select("namespace", "cron_job", "server_id", "db", "label", "schedule_id", action.alias("action"))


# ---------------------------------------------------------------- backup freshness

# Hours between runs of the cron macros that backup schedules use.
CRON_MACRO_HOURS = {"@yearly": 8760.0, "@annually": 8760.0, "@monthly": 720.0, "@weekly": 168.0,
                    "@daily": 24.0, "@midnight": 24.0, "@hourly": 1.0}
OVERDUE_FACTOR = 2.0
FRESHNESS_COLUMNS = ("namespace", "cron_job", "target", "db", "interval", "period_hours", "object_name",
                     "age_hours", "status")


def cron_period_hours(interval) -> F.Column:
    """Hours between runs of a cron expression in one of the common fixed-period forms, else NULL.

    Macros (``@daily``); every N minutes (``*/N * * * *``); every minute; hourly at a
    minute (``M * * * *``); every N hours (``M */N * * *``); daily (``M H * * *``);
    weekly (``M H * * D``); monthly (``M H D * *``).
    """
    text = F.lower(F.trim(interval))
    parts = F.split(text, r"\s+")
    m, h, dom, mon, dow = (F.get(parts, i) for i in range(5))

    def fixed(c):
        return c.rlike(r"^[0-9]+$")

    def every(c):
        return F.regexp_extract(c, r"^\*/([0-9]+)$", 1)

    star = F.lit("*")
    rest_any = (dom == star) & (mon == star) & (dow == star)
    macro = F.create_map(*[x for k, v in CRON_MACRO_HOURS.items() for x in (F.lit(k), F.lit(v))])[text]
    five = (
        F.when((every(m) != "") & (h == star) & rest_any, every(m).cast("double") / 60.0)
        .when((m == star) & (h == star) & rest_any, F.lit(1.0 / 60.0))
        .when(fixed(m) & (h == star) & rest_any, F.lit(1.0))
        .when(fixed(m) & (every(h) != "") & rest_any, every(h).cast("double"))
        .when(fixed(m) & fixed(h) & rest_any, F.lit(24.0))
        .when(fixed(m) & fixed(h) & (dom == star) & (mon == star) & fixed(dow), F.lit(168.0))
        .when(fixed(m) & fixed(h) & fixed(dom) & (mon == star) & (dow == star), F.lit(720.0))
    )
    return F.when(F.startswith(text, F.lit("@")), macro).when(F.size(parts) == 5, five)


def overdue_backups(declared: DataFrame, latest: DataFrame, as_of: str) -> DataFrame:
    """Per declared recurring backup: its period, its target's newest backup and whether it is overdue.

    ``latest`` is the newest backup file per resolved target (``namespace,
    target, db, object_name, modified``). Status, first match wins:
    ``suspended``; ``unresolved`` (the target does not resolve); ``never`` (no
    backup file); ``unknown_interval`` (no fixed period); ``overdue`` (older
    than twice the period at ``as_of``); else ``ok``.
    """
    crons = newest_valid(declared, "BackupCronJob").select(
        "namespace", F.col("name").alias("cron_job"), spec_str("backup_target").alias("target"),
        spec_str("interval").alias("interval"), spec_flag("suspend").alias("suspend"))
    j = crons.join(latest.withColumn("_resolved", F.lit(True)), ["namespace", "target"], "left")
    period = cron_period_hours(F.col("interval"))
    ref = F.unix_micros(F.to_utc_timestamp(F.lit(as_of), "UTC"))
    age = (ref - F.unix_micros("modified")) / F.lit(3_600_000_000.0)
    status = (F.when(F.col("suspend"), F.lit("suspended"))
              .when(F.col("_resolved").isNull(), F.lit("unresolved"))
              .when(F.col("object_name").isNull(), F.lit("never"))
              .when(F.col("period_hours").isNull(), F.lit("unknown_interval"))
              .when(age > F.lit(OVERDUE_FACTOR) * F.col("period_hours"), F.lit("overdue"))
              .otherwise(F.lit("ok")))
    return (j.withColumn("period_hours", period)
            .select("namespace", "cron_job", "target", "db", "interval", "period_hours", "object_name",
                    F.floor(age).cast("bigint").alias("age_hours"), status.alias("status")))


# ---------------------------------------------------------------- missed runs


def missed_backups(declared: DataFrame, targets: DataFrame, files: DataFrame, horizon: str) -> Checked:
    """Every run of a declared recurring backup that left no file before the next run.

    Rows: ``resource_uid, namespace, name, db, run_at``. ``targets`` are resolved targets with their ``location``,
    ``files`` the non-empty backup files with ``location``, ``db`` and ``stamp``. Runs count from the job's creation
    on, as long as their next run is no later than ``horizon`` (UTC). Jobs whose interval cannot be read are rejects.

    Each job's runs and the times of its files are put in one order, where a run followed by another run was missed.
    So no run is compared with more than its neighbour.
    """
    jobs = newest_valid(declared, "BackupCronJob").where(
        ~F.col("deleting") & ~spec_flag("suspend") & (F.coalesce(spec_str("fixed_file_name"), F.lit("")) == "")).select(
        "resource_uid", "namespace", "name", "created_at", spec_str("backup_target").alias("target"), spec_str("interval").alias("interval"))
    jobs = jobs.join(targets.select("namespace", "target", "db", "location"), ["namespace", "target"]).withColumn("cron", cron.parsed(F.col("interval")))
    rejects = jobs.where("cron is null").select("resource_uid", "namespace", "name", "interval", F.lit("interval cannot be read").alias("reason"))
    good, key = jobs.where("cron is not null"), ["resource_uid", "namespace", "name", "db"]
    runs = cron.run_times(good.repartition("resource_uid"), "created_at", F.to_utc_timestamp(F.lit(horizon), "UTC")).select(
        *key, F.col("run_at").alias("at"), F.lit(False).alias("is_file"))
    made = good.select(*key, "location").join(files.select("location", "db", "stamp").distinct(), ["location", "db"]).select(
        *key, F.col("stamp").alias("at"), F.lit(True).alias("is_file"))
    following = F.lead("is_file").over(Window.partitionBy(*key).orderBy("at", "is_file"))
    missed = runs.unionByName(made).withColumn("_next_is_file", following).where("not is_file and not _next_is_file")
    return Checked(missed.select(*key, F.col("at").alias("run_at")), rejects)

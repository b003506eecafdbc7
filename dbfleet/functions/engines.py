"""Engine names, default ports and system objects of the three supported engines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSTGRES = "postgres"
COCKROACHDB = "cockroachdb"
MYSQL = "mysql"
ENGINES = (POSTGRES, COCKROACHDB, MYSQL)
PG_FAMILY = (POSTGRES, COCKROACHDB)

# Default port of each engine when a server row leaves it unset.
DEFAULT_PORTS = {POSTGRES: 5432, COCKROACHDB: 26257, MYSQL: 3306}

# Databases MySQL creates for itself; they are never listed as user databases.
MYSQL_SYSTEM_DATABASES = ("information_schema", "performance_schema", "mysql", "sys")

# Schemas PostgreSQL and CockroachDB create for themselves.
PG_SYSTEM_SCHEMAS = ("crdb_internal", "information_schema", "pg_catalog", "pg_extension", "pg_toast")


def normalized_engine(col: Column | str) -> Column:
    """Engine name trimmed and lower-cased; NULL when it is not a known engine."""
    e = F.lower(F.trim(F.col(col) if isinstance(col, str) else col))
    return F.when(e.isin(*ENGINES), e)


def default_port(engine: Column) -> Column:
    expr = F.lit(None).cast("int")
    for name, port in DEFAULT_PORTS.items():
        expr = F.when(engine == F.lit(name), F.lit(port)).otherwise(expr)
    return expr

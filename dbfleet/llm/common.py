"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import session

ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and read it back.

    This cuts the lineage: a lost executor costs a read of the table, not the work that made it.
    """
    path = session.run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, ASCII_UPPER, ASCII_LOWER))


#: Largest table, in bytes of its data, that operators send whole to every executor.
BROADCAST_BYTES = 32_000_000


def broadcast_if_small(df: DataFrame, row_bytes: Column) -> DataFrame:
    """Mark ``df`` for a broadcast join if its rows add up to few bytes; otherwise Spark shuffles both sides."""
    total = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if total <= BROADCAST_BYTES else df


def with_columns(df: DataFrame, more: str) -> StructType:
    """The schema of ``df`` followed by further columns, for functions that pass rows on."""
    return StructType(df.schema.fields + StructType.fromDDL(more).fields)

"""Order-independent row checksums for verifying copies of a table.

A table's checksum is the sum of one 64-bit hash per row, reported as
``DECIMAL(38,0)`` so it cannot overflow. A sum ignores row order and task
boundaries, so it can be computed in the same pass that writes the data and
compared across copies without sorting. Each column contributes its value and
an is-NULL flag (one array of flags per row), because the hash skips NULL
inputs and ``('a', NULL)`` would otherwise hash like ``(NULL, 'a')``.
"""

from __future__ import annotations

import decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def without_maps(value: Column, kind: DataType) -> Column:
    """A column that can be hashed and grouped: maps, at any depth, become their entries sorted by key.

    A value without maps comes back as it is.
    """
    def has_map(k) -> bool:
        return isinstance(k, MapType) or isinstance(k, ArrayType) and has_map(k.elementType) or isinstance(
            k, StructType) and any(has_map(f.dataType) for f in k.fields)

    if not has_map(kind):
        return value
    if isinstance(kind, ArrayType):
        return F.transform(value, lambda x: without_maps(x, kind.elementType))
    if isinstance(kind, StructType):
        fields = [without_maps(value.getField(f.name), f.dataType).alias(f"f{i}") for i, f in enumerate(kind.fields)]
        return F.when(value.isNotNull(), F.struct(*fields))
    keys = F.array_sort(F.transform(F.map_keys(value), lambda k: F.to_json(F.struct(k.alias("k")))))
    entries = F.transform(F.map_entries(value), lambda e: F.struct(
        F.to_json(F.struct(e["key"].alias("k"))).alias("k"), without_maps(e["value"], kind.valueType).alias("v")))
    return F.transform(keys, lambda k: F.filter(entries, lambda e: e["k"] == k)[0])


def row_hash(df: DataFrame) -> Column:
    parts = [without_maps(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields]
    flags = F.array(*[F.col(f"`{f.name}`").isNull() for f in df.schema.fields]) if parts else F.lit("")
    return F.xxhash64(flags, *parts)


def hash_sum(h: Column) -> Column:
    """Aggregate: the exact sum of 64-bit hashes as ``DECIMAL(38,0)``; 0 when there are none.

    The hash is cut into four 16-bit parts (the top one signed) and each part
    is summed as a long, which cannot overflow below 2^47 rows; the four sums
    are combined in decimal once at the end instead of adding every row in
    decimal arithmetic.
    """
    pieces = [F.shiftright(h, 48), F.shiftright(h, 32).bitwiseAND(0xFFFF),
              F.shiftright(h, 16).bitwiseAND(0xFFFF), h.bitwiseAND(0xFFFF)]
    total = None
    for k, piece in zip((48, 32, 16, 0), pieces):
        part = F.coalesce(F.sum(piece), F.lit(0)).cast("decimal(38,0)") * F.lit(decimal.Decimal(1 << k))
        total = part if total is None else total + part
    return total.cast("decimal(38,0)")


def checksum(df: DataFrame) -> Column:
    """Aggregate: the table's checksum; 0 for an empty table."""
    return hash_sum(row_hash(df))


def count_and_checksum(df: DataFrame) -> tuple[int, int]:
    """Row count and checksum of a table in one pass."""
    r = df.agg(F.count(F.lit(1)).alias("n"), checksum(df).alias("c")).first()
    return int(r["n"]), int(r["c"])

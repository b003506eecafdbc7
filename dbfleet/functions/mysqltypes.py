"""Hold the literals of a dump in Spark columns that fit their MySQL types.

A value fits if its column can hold it without loss: a number within range and without further decimals, a text within
its length, a valid date. A quoted number fits a number column, as MySQL would take it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import sqltext

#: Bytes of each whole-number type, and the Spark type that holds it with and without a sign.
INTEGERS = {"tinyint": (1, "tinyint", "smallint"), "bool": (1, "tinyint", "smallint"), "boolean": (1, "tinyint", "smallint"),
            "smallint": (2, "smallint", "int"), "mediumint": (3, "int", "int"), "int": (4, "int", "bigint"), "integer": (4, "int", "bigint"),
            "bigint": (8, "bigint", "decimal(20,0)")}
#: Greatest length of each text and binary type, in bytes.
TEXTS = {"tinytext": 255, "text": 65_535, "mediumtext": 2**24 - 1, "longtext": 2**32 - 1}
BLOBS = {"tinyblob": 255, "blob": 65_535, "mediumblob": 2**24 - 1, "longblob": 2**32 - 1}
PLAIN_NUMBER, SIGNED = r"^[+-]?[0-9]+(\.0*)?$", r"^[+-]?"
DATE, TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}", r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def within(text: Column, low: int, high: int, spark_type: str) -> tuple[Column, Column]:
    number = F.when(text.rlike(PLAIN_NUMBER), F.split_part(text, F.lit("."), F.lit(1)).try_cast("decimal(38,0)"))
    fits = number.between(*(F.lit(str(n)).cast("decimal(38,0)") for n in (low, high)))
    return F.when(fits, number.cast(spark_type)), fits


def convert(text: Column, raw: Column, kind: str) -> tuple[Column, Column]:
    """(value, fits) of a literal that is not NULL; ``text`` has its quotes and escapes resolved, ``raw`` has not."""
    name, _, rest = re.match(r"(\w+)(\((.*)\))?", kind, re.S).groups()
    name, unsigned = name.lower(), bool(re.search(r"\bunsigned\b", kind.rsplit(")", 1)[-1], re.I))
    sizes = [int(n) for n in re.findall(r"\d+", rest or "")]
    if name in INTEGERS:
        size, signed_type, unsigned_type = INTEGERS[name]
        span = 256**size
        return within(text, 0, span - 1, unsigned_type) if unsigned else within(text, -span // 2, span // 2 - 1, signed_type)
    if name == "year":
        return within(text, 0, 2155, "smallint")
    if name in ("decimal", "numeric", "dec", "fixed") and (sizes or [10])[0] <= 38:
        digits, decimals = (*sizes, 0)[:2] if sizes else (10, 0)
        value = text.try_cast(f"decimal({digits},{decimals})")
        return value, value.isNotNull() & text.rlike(rf"{SIGNED}[0-9]*(\.[0-9]{{0,{decimals}}}0*)?$")
    if name in ("float", "double", "real"):
        value = text.try_cast("double")
        return value, F.abs(value) < float("inf")
    if name == "date":
        value = F.when(text.rlike(f"^{DATE}$"), text.try_cast("date"))
        return value, value.isNotNull()
    if name in ("datetime", "timestamp"):
        value = F.when(text.rlike(rf"^{DATE}([ T]{TIME}(\.[0-9]{{0,{(sizes or [0])[0]}}}0*)?)?$"), text.try_cast("timestamp"))
        return value, value.isNotNull()
    if name in ("char", "varchar"):
        return text, F.char_length(text) <= (sizes or [1])[0]
    if name in TEXTS:
        return text, F.octet_length(text) <= TEXTS[name]
    if name in BLOBS or name in ("binary", "varbinary"):
        value = F.when(raw.rlike("^0[xX]([0-9a-fA-F]{2})*$"), F.unhex(F.substring(raw, 3, 2**31 - 1))).otherwise(text.cast("binary"))
        return value, F.octet_length(value) <= BLOBS.get(name, (sizes or [1])[0])
    if name == "enum":
        listed = [v[1:-1].replace("''", "'") for v in re.findall(sqltext.QUOTED, rest or "")]
        return text, text.isin(listed)
    if name == "json":
        return text, F.try_parse_json(text).isNotNull()
    return text, F.lit(True)


def typed(raw: Column, kind: str, not_null: bool) -> tuple[Column, Column]:
    """(value, fits) of one literal for a column of the MySQL type ``kind``; unquoted NULL is null."""
    quoted = sqltext.is_quoted(raw)
    is_null = ~quoted & (F.upper(raw) == "NULL")
    value, fits = convert(F.when(quoted, sqltext.unquote_string(raw)).otherwise(raw), raw, kind)
    return F.when(~is_null, value), F.coalesce(F.when(is_null, F.lit(not not_null)).otherwise(fits), F.lit(False))

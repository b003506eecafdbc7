"""SQL literals in plain MySQL dump files.

A dump line such as ``INSERT INTO `people` VALUES (1,'a\\'b',NULL),(2,'x',NULL);``
holds value tuples. Quoted strings may contain commas, parentheses and
backslash escapes, so tuples and values are cut with regular expressions that
treat a quoted string as one unit. Unescaping works per piece between escaped
backslashes, so ``\\\\n`` stays a backslash followed by ``n``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTED = r"'(?:[^'\\]|\\.|'')*'"
TUPLE = rf"\((?:{QUOTED}|[^'()])*\)"
VALUE = rf"{QUOTED}|[^,']+"

# The same patterns with possessive quantifiers for Spark's backtracking (Java) engine: they match the same
# text, but never revisit a run of characters, so matching stays linear and long strings need no deep recursion.
QUOTED_POSSESSIVE = r"'(?:[^'\\]++|\\.|'')*+'"
TUPLE_POSSESSIVE = rf"\((?:{QUOTED_POSSESSIVE}|[^'()]++)*+\)"
VALUE_POSSESSIVE = rf"{QUOTED_POSSESSIVE}|[^,']++"

# MySQL escape letters and the characters they stand for.
ESCAPES = {"n": "\n", "r": "\r", "t": "\t", "0": "\u0000", "Z": "\u001a", "b": "\b"}


def insert_prefix(table: str) -> str:
    return f"INSERT INTO `{table}` VALUES"


def tuples(body: Column) -> Column:
    return F.regexp_extract_all(body, F.lit(TUPLE_POSSESSIVE), 0)


def tuple_values(t: Column) -> Column:
    """Raw value tokens of one ``(...)`` tuple, unquoted tokens trimmed."""
    inner = F.substring(t, 2, F.length(t) - 2)
    vals = F.regexp_extract_all(inner, F.lit(VALUE_POSSESSIVE), 0)
    return F.filter(F.transform(vals, lambda v: F.trim(v)), lambda v: v != "")


def is_quoted(v: Column) -> Column:
    return F.startswith(v, F.lit("'")) & F.endswith(v, F.lit("'")) & (F.length(v) >= 2)


def _unescape_piece(p: Column) -> Column:
    for letter, char in ESCAPES.items():
        p = F.replace(p, F.lit("\\" + letter), F.lit(char))
    return F.regexp_replace(p, r"\\(.)", "$1")


def unquote_string(v: Column) -> Column:
    """The text of a quoted literal: outer quotes removed, escapes resolved, ``''`` halved."""
    inner = F.replace(F.substring(v, 2, F.length(v) - 2), F.lit("''"), F.lit("'"))
    pieces = F.split(inner, r"\\\\")
    return F.array_join(F.transform(pieces, _unescape_piece), "\\")

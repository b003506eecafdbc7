"""PostgreSQL ACL strings such as ``{=Tc/postgres,"my-user"=C*c/postgres}``.

An ACL is a brace-enclosed, comma-separated list of items
``grantee=letters/grantor``. A grantee may be double-quoted (doubled quotes
inside stand for one) and is PUBLIC when empty. ``*`` after a letter marks the
grant option of that letter. The splitting and matching are regular
expressions evaluated on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One raw item: quoted runs or any characters but a comma or quote.
RAW_ITEM = r'(?:"(?:[^"]|"")*"|[^,"])+'
# The items of a body that a comma ends, one by one. A quote that is never closed takes the rest into its item. The
# possessive quantifiers keep Java's matching linear.
LISTED_ITEM = r'(?s)((?:"(?:[^"]++|"")*+"|[^,"]++)*+(?:".*)?),'
# A well-formed item: grantee, letters (with optional '*'), grantor.
ITEM = r'^("(?:[^"]|"")*"|[^"=]*)=([A-Za-z*]*)/("(?:[^"]|"")*"|[^"]*)$'

# Letters of a database ACL and the privileges they grant.
DATABASE_LETTERS = {"C": "CREATE", "T": "TEMPORARY", "c": "CONNECT"}
# Letters of a default table ACL and the privileges they grant.
TABLE_LETTERS = {"a": "INSERT", "r": "SELECT", "w": "UPDATE", "d": "DELETE", "D": "TRUNCATE",
                 "x": "REFERENCES", "t": "TRIGGER"}


def acl_body(acl: Column) -> Column:
    """The text between the braces, or NULL when the ACL is not brace-enclosed."""
    return F.when(acl.rlike(r"(?s)^\{.*\}\z"), F.regexp_extract(acl, r"(?s)^\{(.*)\}\z", 1))


def raw_items(acl: Column) -> Column:
    """The items of an ACL as written, empty ones included; an ACL without any text has none."""
    body = acl_body(acl)
    return F.when(body == "", F.array().cast("array<string>")).otherwise(
        F.regexp_extract_all(F.concat(body, F.lit(",")), F.lit(LISTED_ITEM), 1))


def item_grantee(item: Column) -> Column:
    """Grantee of a well-formed item: unquoted, doubled quotes halved, empty as PUBLIC."""
    g = F.regexp_extract(item, ITEM, 1)
    unq = F.when(F.startswith(g, F.lit('"')),
                 F.replace(F.substring(g, 2, F.length(g) - 2), F.lit('""'), F.lit('"'))).otherwise(g)
    return F.when(unq == "", F.lit("PUBLIC")).otherwise(unq)


def item_letters(item: Column) -> Column:
    """The privilege letters of an item, without grant-option markers."""
    return F.regexp_extract_all(F.regexp_extract(item, ITEM, 2), F.lit("[A-Za-z]"), 0)


def letter_map(mapping: dict[str, str]) -> Column:
    return F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])

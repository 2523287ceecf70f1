"""Trimming of ids and codes, and formatting of values as report text."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The characters that have the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholder names that spreadsheets and DataFrame exports generate for unnamed columns.
JUNK_COLUMN = re.compile(r"|Unnamed:.*|Column\s+\d+", re.DOTALL)


def quoted(name: str) -> str:
    """Quote a column name, so that dots and spaces in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def _is_unpadded_sql(col_sql: str) -> str:
    """Build a SQL predicate that checks that a string starts and ends with visible ASCII.

    This is a fast path: nearly all values pass, and the check is much cheaper than trimming by a
    character set.
    """
    last_byte = f"substring(CAST({col_sql} AS BINARY), -1)"
    return f"{col_sql} >= '!' AND {col_sql} < '~' AND {last_byte} > X'20' AND {last_byte} < X'7F'"


def trimmed(name: str) -> Column:
    """Strip leading and trailing Unicode whitespace from a string column."""
    col = quoted(name)
    return expr(f"if({_is_unpadded_sql(col)}, {col}, btrim({col}, '{WHITE_SPACE}'))")


def clean_id(name: str) -> Column:
    """Trim an id or code column, and convert empty strings to null."""
    col = quoted(name)
    return expr(
        f"if({_is_unpadded_sql(col)}, {col}, nullif(btrim({col}, '{WHITE_SPACE}'), ''))"
    )


def read_count(name: str) -> Column:
    """Parse a string column as bigint; non-integer values become null."""
    return trimmed(name).try_cast("bigint")


def as_text(name: str) -> Column:
    """Cast a column to string for reports: ISO format for timestamps, and empty for null."""
    return expr(f"coalesce(CAST({quoted(name)} AS STRING), '')")


def is_junk_column(name: str) -> bool:
    """Check whether a column name is empty or auto-generated, like `Unnamed: 0` or `Column 12`."""
    return JUNK_COLUMN.fullmatch(name) is not None

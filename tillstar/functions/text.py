"""String expressions. Only U+0020 counts as a space; tabs and non-breaking spaces are preserved."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, sha2, when


def is_blank(column: str) -> Column:
    """Check whether a string is null, empty or only spaces. The result is never null."""
    return expr(f"coalesce(trim(`{column}`), '') = ''")


def trim_or_empty(column: str) -> Column:
    """Trim leading and trailing spaces and replace null with an empty string."""
    return expr(f"coalesce(trim(`{column}`), '')")


def token(value: Column, salt: str) -> Column:
    """Pseudonymize a personal identifier with a salted SHA-256 hash; null if it is empty."""
    return when(value != "", sha2(concat(lit(salt), value), 256))

"""Encode partition values as folder names so that every string round-trips exactly.

Spark writes null and empty strings to the same partition, non-ASCII names depend on the JVM's
locale, and names are limited to 255 bytes. Safe strings are therefore used as is, unsafe ones are
percent-encoded with a marker suffix, and long ones are hashed, with the value stored in the files.
"""

from collections.abc import Iterable
from datetime import date
from hashlib import sha256
from typing import NamedTuple
from urllib.parse import unquote, unquote_plus

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


class HashedText(NamedTuple):
    """The hash of a partition value that is too long to use as a folder name."""

    sha256: str


PartitionValue = str | int | date | HashedText | None

# Column that stores the original partition value for rows in a hashed partition.
LONG_TEXT = "_long_text"

_NULL_NAME = "__HIVE_DEFAULT_PARTITION__"
_HASH_PREFIX = "~long-"
_MARKER = "~"
_NEEDS_ENCODING_PATTERN = r"^\z|[^ -}]|_\z"

# After percent-encoding and Spark's own escaping, one byte can take up to five characters.
_MAX_BYTES = 45


def encode(df: DataFrame, column: str) -> DataFrame:
    """Replace a string column with its encoded partition names and add ``LONG_TEXT``."""
    too_long_sql = f"octet_length({column}) > {_MAX_BYTES}"
    name_sql = f"""CASE
        WHEN {too_long_sql} THEN '{_HASH_PREFIX}' || sha2({column}, 256)
        WHEN {column} RLIKE r'{_NEEDS_ENCODING_PATTERN}' THEN url_encode({column}) || '{_MARKER}'
        ELSE {column} END"""
    long_text = expr(f"if({too_long_sql}, {column}, NULL)")
    return df.withColumns({column: expr(name_sql), LONG_TEXT: long_text})


def decode_sql(column: str) -> str:
    """Return SQL that decodes an unhashed partition name and still allows partition pruning."""
    decoded_sql = f"url_decode(replace({column}, '{_MARKER}'))"
    return f"if(endswith({column}, '{_MARKER}'), {decoded_sql}, {column})"


def is_hashed_sql(column: str) -> str:
    """Return a SQL predicate that matches hashed partition names and never evaluates to null."""
    return f"(startswith({column}, '{_HASH_PREFIX}') IS TRUE)"


def name_of(folder: str) -> str | None:
    """Return the value that Spark parses from a partition folder's path."""
    name = unquote(folder.rpartition("=")[2])
    return None if name == _NULL_NAME else name


def decode_name(name: str | None) -> str | HashedText | None:
    """Decode a partition name to its original value, or to ``HashedText`` if it is a hash."""
    if name and name.startswith(_HASH_PREFIX):
        return HashedText(name.removeprefix(_HASH_PREFIX))
    return (
        unquote_plus(name.removesuffix(_MARKER))
        if name and name.endswith(_MARKER)
        else name
    )


def is_hashed(folder: str) -> bool:
    """Return whether a partition folder is named by a hash."""
    return isinstance(decode_name(name_of(folder)), HashedText)


def folders_for_values(
    folders: list[str], values: Iterable[PartitionValue]
) -> list[str]:
    """Return the folders that match any of the given partition values."""
    target_values = set(map(_normalise_value, values))
    return [
        folder for folder in folders if decode_name(name_of(folder)) in target_values
    ]


def _normalise_value(value: PartitionValue) -> str | HashedText | None:
    if value is None or isinstance(value, HashedText):
        return value
    encoded = str(value).encode()
    return (
        HashedText(sha256(encoded).hexdigest())
        if len(encoded) > _MAX_BYTES
        else str(value)
    )

"""Expressions for parsing a single line in the exports' CSV dialect.

Fields are comma-delimited. A double-quoted field may contain commas and escaped (doubled) quotes,
and an unclosed quote extends to the end of the line. Text after a closing quote is part of the
field. Backslashes are not escape characters. A line may have any number of fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?>"{_QUOTED_CONTENT_PATTERN}"?)?+[^,]*+'


def split_line(column: str) -> Column:
    """Split a CSV line into an array of unquoted fields."""
    return expr(f"""transform(
            regexp_extract_all(',' || `{column}`, r',({_FIELD_PATTERN})'),
            field -> if(startswith(field, '"'),
                replace(regexp_replace(field, r'^"({_QUOTED_CONTENT_PATTERN})"?', '$1'), '""', '"'),
                field))""")


def field_at(fields: str, index: int | str) -> str:
    """Build a SQL expression for the field at a zero-based index; null if empty or missing."""
    return f"nullif(get({fields}, {index}), '')"


def count_fields(column: str) -> Column:
    """Count the fields in a CSV line, including empty ones."""
    unquoted = (
        f"""regexp_replace(',' || `{column}`, r',"{_QUOTED_CONTENT_PATTERN}', ',')"""
    )
    return expr(f"octet_length({unquoted}) - octet_length(replace({unquoted}, ','))")

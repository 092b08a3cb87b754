"""Strict parsing of export strings into numbers and dates.

A plain cast is too lenient (it accepts 'NaN', '1d' or tabs) and fails the job on invalid input in
ANSI mode. These functions validate the format first and return null for invalid values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DataType

from tillstar.schema import BIGINT, DATE, DOUBLE, STRING

INTEGER_PATTERN = r"^ *+[+-]?+[0-9]++ *+\z"
NUMBER_PATTERN = (
    r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
DATE_FORMAT = "M/d/yyyy"


def parse_double(column: str) -> Column:
    """Parse a double with optional sign, exponent and surrounding spaces; null on overflow."""
    cast_expr = f"try_cast(`{column}` AS DOUBLE)"
    # Overflow requires an exponent or hundreds of digits, so most values need only one cast.
    return expr(f"""CASE
            WHEN `{column}` RLIKE r'^-?+[0-9]{{1,300}}+(?:\\.[0-9]++)?+\\z' THEN {cast_expr}
            WHEN `{column}` RLIKE r'{NUMBER_PATTERN}' AND abs({cast_expr}) < double('inf')
            THEN {cast_expr} END""")


def parse_bigint(column: str) -> Column:
    """Parse a decimal string as a 64-bit integer, truncating toward zero; null on overflow.

    Truncation is done on the string, since casting to double would corrupt IDs above 2**53.
    """
    mantissa = f"regexp_extract(`{column}`, '[0-9.]+', 0)"
    exponent = (
        f"coalesce(try_cast(regexp_extract(`{column}`, '[eE](.+)', 1) AS DOUBLE), 0)"
    )
    decimal_pos = f"length(substring_index(_digits, '.', 1)) + {exponent}"
    # Cap the padding at 20 zeros, which is already enough to overflow any non-zero value.
    width = f"int(least(greatest({decimal_pos}, 0), length(_digits) + 20))"
    sign = f"if(startswith(ltrim(`{column}`), '-'), '-0', '0')"
    truncated = f"{sign} || rpad(replace(_digits, '.'), {width}, '0')"
    # The lambda keeps this rare case out of codegen. Inlining it for every column generates a
    # method too large for the JVM to compile, which nearly doubles the parsing time.
    integer_part = f"transform(array({mantissa}), _digits -> {truncated})[0]"
    return expr(
        f"""try_cast(CASE
            WHEN `{column}` RLIKE r'{INTEGER_PATTERN}' THEN `{column}`
            WHEN `{column}` RLIKE r'{NUMBER_PATTERN}' THEN {integer_part} END AS BIGINT)"""
    )


def parse_date(column: str) -> Column:
    """Parse a valid month/day/year date. Leading zeros are allowed; surrounding spaces are not."""
    return expr(
        f"if(`{column}` RLIKE r'{DATE_PATTERN}', try_to_date(`{column}`, '{DATE_FORMAT}'), NULL)"
    )


def parse_as(column: str, target_type: DataType) -> Column:
    """Parse a string column as ``target_type``; a string target leaves it unchanged."""
    parsers = {
        BIGINT: parse_bigint,
        DOUBLE: parse_double,
        DATE: parse_date,
        STRING: col,
    }
    return parsers[target_type](column)

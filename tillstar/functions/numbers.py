"""Exact monetary arithmetic and floating-point guards.

Floating-point sums depend on row order. Wherever a total is rounded, ranked or compared,
amounts are summed as decimals to keep the result deterministic.

Decimals have a limited range, so an *amount* is a struct of three fields: ``exact`` is the decimal
sum of in-range values, ``outsized`` is the double sum of values that could overflow it, and
``value`` is their total as a double. Amounts sort by ``value``, with ties broken by ``exact``.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, log1p, struct, when

MONEY_TYPE = "decimal(38,8)"
AMOUNT_TYPE = f"struct<value: double, exact: {MONEY_TYPE}, outsized: double>"

# A trillion values below this threshold can be summed without overflowing MONEY_TYPE.
_DECIMAL_OVERFLOW_THRESHOLD = 1e18
# The precision is low enough that Spark preserves the scale when adding or subtracting a few values.
_TERM_DECIMAL_TYPE = "decimal(28,8)"


def amount(exact: Column, overflow: Column) -> Column:
    """Build an amount struct from its exact (decimal) and overflow (double) components."""
    value = exact.cast("double") + overflow
    return struct(
        value.alias("value"),
        exact.cast(MONEY_TYPE).alias("exact"),
        overflow.alias("outsized"),
    )


def as_amount(*terms: Column) -> Column:
    """Sum the terms row-wise into an amount struct; its fields are null unless all are finite."""
    in_range_terms = [
        when(F.abs(term) < _DECIMAL_OVERFLOW_THRESHOLD, term).otherwise(0)
        for term in terms
    ]
    exact = sum(
        when(_is_finite(t), part).cast(_TERM_DECIMAL_TYPE)
        for t, part in zip(terms, in_range_terms)
    )
    overflow = sum(
        when(_is_finite(t), t - part) for t, part in zip(terms, in_range_terms)
    )
    return amount(exact, overflow.cast("double"))


def sum_amounts(amounts: Column, window: WindowSpec | None = None) -> Column:
    """Sum amount structs over a group or window, independent of row order."""
    sums = (F.sum(amounts[field]) for field in ("exact", "outsized"))
    return amount(*(total if window is None else total.over(window) for total in sums))


def exact_sum(column: str) -> Column:
    """Sum a column's finite values into an amount struct."""
    return sum_amounts(as_amount(col(column)))


def to_cents(total: Column) -> Column:
    """Round an amount to two decimal places (half away from zero) and return it as a double."""
    return F.round(total.exact, 2).cast("double") + total.outsized


def mean_to_cents(total_col: str, count_col: str) -> Column:
    """Divide an amount by a count and round to two decimal places; null if the count is zero.

    Decimal division rounds its result, and double rounding can be off by a cent. Subtracting
    the remainder first makes the quotient exact at three decimal places.
    """
    dividend = (
        f"`{total_col}`.exact - try_mod(`{total_col}`.exact, `{count_col}` * 0.001)"
    )
    rounded = f"double(round(try_divide({dividend}, `{count_col}`), 2))"
    return expr(f"{rounded} + try_divide(`{total_col}`.outsized, `{count_col}`)")


def _is_finite(value: Column) -> Column:
    return F.abs(value) < float("inf")


def is_positive(column: str) -> Column:
    """Check for finite positive values. NaN is excluded because Spark orders it above infinity."""
    return expr(f"`{column}` > 0 AND `{column}` < double('inf')")


def log_size(size: Column) -> Column:
    """Compute ``ln(1 + size)`` to compress heavy tails; null and negative sizes count as zero."""
    return log1p(greatest(size, lit(0)))

"""Aggregates shared by reports. None of them filters out duplicate rows or any order status."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def line_count() -> Column:
    return expr("count(*) AS line_count")


def orders_count() -> Column:
    return expr("count(DISTINCT order_id) AS orders_count")


def customers_count() -> Column:
    return expr("count(DISTINCT customer_id) AS customers_count")


def revenue() -> Column:
    return expr("sum(total_amount) AS revenue")


def first_order_month() -> Column:
    """Return an order's month, based on the earliest order date among its lines."""
    return expr("trunc(min(order_date), 'month') AS order_month")

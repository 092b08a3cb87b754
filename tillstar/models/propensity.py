"""Logistic regression propensity models for order cancellation and repeat purchase.

Both train only on data from before their cutoff, and return the actual outcome alongside the
prediction so that accuracy can be measured.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    expr,
    lit,
    log,
)

from tillstar.functions.numbers import log_size
from tillstar.operators.skew import lookup
from tillstar.registry import job
from tillstar.reports.customers import purchases
from tillstar.sources.inputs import read_input
from tillstar.sources.scratch import stage

CANCELLATION_CUTOFF = date(2020, 3, 1)
REPEAT_CUTOFF = date(2020, 4, 1)

# Pseudo-count for smoothing each payment method's cancellation rate towards the overall rate.
SMOOTHING_ORDERS = 10


def fit_logistic_regression(
    examples: DataFrame, label: str, features: Sequence[Column]
) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    If either class is missing, return the smoothed positive rate instead. Regularisation weakens
    as the training set grows, so it only stabilises fits on small samples.
    """
    row_count, positive_count = examples.agg(count("*"), count_if(label)).first()
    if positive_count in (0, row_count):
        return lit((positive_count + 1) / (row_count + 2))
    training = examples.select(
        col(label).cast("double").alias("label"),
        array_to_vector(array(*features)).alias("features"),
    )
    model = LogisticRegression(regParam=1 / row_count, tol=1e-4, maxIter=50).fit(
        training
    )
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def predict_cancellation_risk(facts: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability that each order on or after ``cutoff`` has a canceled line."""
    orders = stage(
        facts.groupBy("order_id")
        .agg(
            expr("min(order_date) AS order_date"),
            expr("bool_or(status = 'canceled') AS was_canceled"),
            expr("max(payment_method) AS method"),
            expr("count(*) AS lines"),
            expr("sum(line_value) AS value"),
            expr("sum(discount_amount) AS discount"),
        )
        .filter("order_date IS NOT NULL")
    )
    training = orders.filter(col("order_date") < cutoff)
    overall_rate = training.selectExpr(
        "(count_if(was_canceled) + 1) / (count(*) + 2)"
    ).first()[0]
    smoothed_cancellations = count_if("was_canceled") + SMOOTHING_ORDERS * overall_rate
    smoothed_rate = smoothed_cancellations / (count("*") + SMOOTHING_ORDERS)
    rates = stage(training.groupBy("method").agg(smoothed_rate.alias("rate")))
    rate = coalesce("rate", lit(overall_rate))
    features = [
        log_size(col("value")),
        log_size(col("lines")),
        expr("least(greatest(try_divide(discount, value), 0), 1)"),
        log(rate / (1 - rate)),
    ]
    probability = fit_logistic_regression(
        lookup(training, rates, ["method"]), "was_canceled", features
    )
    return lookup(orders.filter(col("order_date") >= cutoff), rates, ["method"]).select(
        "order_id",
        "order_date",
        "was_canceled",
        probability.alias("cancel_probability"),
    )


def predict_repeat_purchase(
    facts: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Predict the probability that customers seen before ``cutoff`` reorder within the horizon.

    The model is trained on a snapshot from one horizon earlier, where the labels are known.
    """
    horizon = timedelta(days=horizon_days)
    training = stage(_build_customer_features(facts, cutoff - horizon, horizon))
    features = [log_size(col(name)) for name in ("past_orders", "recency", "tenure")]
    probability = fit_logistic_regression(training, "ordered_again", features)
    return _build_customer_features(facts, cutoff, horizon).select(
        "customer_id",
        "past_orders",
        "ordered_again",
        probability.alias("repeat_probability"),
    )


def _build_customer_features(
    facts: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    """Build pre-cutoff features per customer, labelled by whether they reorder in the horizon."""
    return (
        purchases(facts)
        .filter(col("order_date") < cutoff + horizon)
        .withColumn("age", datediff(lit(cutoff), "order_date"))
        .groupBy("customer_id")
        .agg(
            expr("count(DISTINCT if(age > 0, order_id, NULL)) AS past_orders"),
            expr("min(if(age > 0, age, NULL)) AS recency"),
            expr("max(age) AS tenure"),
            expr("bool_or(age <= 0) AS ordered_again"),
        )
        .filter("past_orders > 0")
    )


@job
def order_cancellation_model(
    spark: SparkSession, data_dir: str, cutoff: date = CANCELLATION_CUTOFF
) -> DataFrame:
    """Train on historical orders to predict the cancellation probability of new orders."""
    return predict_cancellation_risk(
        read_input(spark, data_dir, "stored_orders"), cutoff
    )


@job
def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = REPEAT_CUTOFF
) -> DataFrame:
    """Predict which existing customers will order again in the next 90 days."""
    return predict_repeat_purchase(read_input(spark, data_dir, "stored_orders"), cutoff)

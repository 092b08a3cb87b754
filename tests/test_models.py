"""Tests that evaluate models on holdout data and check for data leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from tests.support import (
    assert_rows,
    data_dir,
    day,
    connect_duckdb,
    make_input_df,
    moment,
    collect_sorted_rows,
)
from tillstar.models.anomalies import score_orders, estimate_baseline_prices
from tillstar.models.categories import predict_categories
from tillstar.models.forecast import (
    FORECAST_START,
    forecast_categories,
    forecast_daily_total,
)
from tillstar.models.propensity import (
    CANCELLATION_CUTOFF,
    REPEAT_CUTOFF,
    predict_cancellation_risk,
    predict_repeat_purchase,
)
from tillstar.models.recommendations import (
    TRAINING_END,
    product_recommendations,
    recommend,
)
from tillstar.models.segments import segment_customers
from tillstar.registry import all_jobs
from tillstar.sources.inputs import read_input


@pytest.fixture
def facts(spark):
    return read_input(spark, data_dir("sf0.1"), "stored_orders")


@pytest.fixture
def products(spark):
    return read_input(spark, data_dir("sf0.1"), "stored_products")


def to_indexed_pandas(df, *index_cols: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index(list(index_cols)).sort_index()


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_predicts_cancellations_without_status_leakage(facts):
    orders = to_indexed_pandas(
        predict_cancellation_risk(facts, CANCELLATION_CUTOFF), "order_id"
    )
    assert roc_auc(orders.was_canceled, orders.cancel_probability) >= 0.74
    assert orders.cancel_probability.mean() == pytest.approx(
        orders.was_canceled.mean(), abs=0.05
    )

    is_holdout = (
        f"min(order_date) OVER (PARTITION BY order_id) >= '{CANCELLATION_CUTOFF}'"
    )
    masked_df = facts.withColumns(
        {c: expr(f"if({is_holdout}, '', {c})") for c in ("status", "bi_st")}
    )
    rerun = to_indexed_pandas(
        predict_cancellation_risk(masked_df, CANCELLATION_CUTOFF), "order_id"
    )
    assert np.allclose(rerun.cancel_probability, orders.cancel_probability)


def test_cancellation_model_distinguishes_twentieth_payment_method(spark):
    training_orders = [(f"m{n}", "complete") for n in range(19)] * 30 + [
        ("m19", "canceled")
    ] * 20
    orders = [(*order, day(1)) for order in training_orders] + [
        (m, "", day(9)) for m in ("m0", "new", "m19")
    ]
    lines = (
        {
            "order_id": order_id,
            "payment_method": method,
            "status": status,
            "order_date": order_date,
        }
        for order_id, (method, status, order_date) in enumerate(orders)
    )
    predictions = to_indexed_pandas(
        predict_cancellation_risk(
            make_input_df(spark, "stored_orders", *lines), day(5)
        ),
        "order_id",
    )
    low_risk, unseen_method_risk, high_risk = predictions.cancel_probability
    assert low_risk < unseen_method_risk < 0.8 < high_risk


def test_predicts_repeat_purchases_without_temporal_leakage(facts):
    customers = to_indexed_pandas(
        predict_repeat_purchase(facts, REPEAT_CUTOFF), "customer_id"
    )
    assert roc_auc(customers.ordered_again, customers.repeat_probability) >= 0.70
    assert customers.repeat_probability.mean() == pytest.approx(
        customers.ordered_again.mean(), abs=0.1
    )

    pre_cutoff_df = facts.where(col("order_date") < REPEAT_CUTOFF)
    rerun = to_indexed_pandas(
        predict_repeat_purchase(pre_cutoff_df, REPEAT_CUTOFF), "customer_id"
    )
    assert np.allclose(rerun.repeat_probability, customers.repeat_probability)


def test_forecast_beats_prior_month_mean_without_temporal_leakage(facts, products):
    def run_forecast(df, start: date = FORECAST_START) -> pd.DataFrame:
        return to_indexed_pandas(
            forecast_categories(df, products, start), "category", "forecast_date"
        )

    forecast = run_forecast(facts)
    baseline = (
        run_forecast(facts, date(2020, 5, 6)).actual_revenue.groupby("category").mean()
    )
    squared_error = ((forecast.forecast_revenue - forecast.actual_revenue) ** 2).sum()
    assert (
        squared_error
        < (forecast.actual_revenue.sub(baseline, level="category") ** 2).sum()
    )

    rerun = run_forecast(facts.where(col("order_date") < FORECAST_START))
    assert np.allclose(rerun.forecast_revenue, forecast.forecast_revenue)


def test_two_year_old_sales_affect_forecast(spark):
    def forecast_total(*lag_days: int) -> float:
        lines = (
            {"item_id": 1, "order_date": day(1) - timedelta(lag)} for lag in lag_days
        )
        facts = make_input_df(
            spark, "stored_orders", *(line | {"total_amount": 100.0} for line in lines)
        )
        forecast_df = forecast_categories(facts, products, day(1))
        return forecast_df.agg(F.sum("forecast_revenue")).first()[0]

    products = make_input_df(
        spark, "stored_products", {"item_id": 1, "valid_from": moment(1)}
    )
    assert forecast_total(730) > 0
    assert forecast_total(900, 730, 5) != pytest.approx(forecast_total(900, 5))


def test_forecast_tracks_trend_smoothly_across_history_lengths():
    series = 100 + np.arange(-150, 0) / 2
    forecasts = [
        forecast_daily_total(series[-length:], 1)[0] for length in range(1, 151)
    ]
    assert np.abs(np.diff(forecasts)).max() < 1.5 and forecasts[-1] == pytest.approx(
        100, rel=0.06
    )


def test_predicts_holdout_categories_from_sku_without_label_leakage(products):
    predictions = to_indexed_pandas(predict_categories(products), "item_id")
    holdout = predictions[predictions.held_out]
    assert (holdout.predicted_category == holdout.known_category).mean() >= 0.7

    relabelled_df = products.withColumn(
        "category", expr("if(item_id % 5 = 0, 'other', category)")
    )
    rerun = to_indexed_pandas(predict_categories(relabelled_df), "item_id")
    assert rerun.predicted_category.equals(predictions.predicted_category)


def test_segments_are_compact_and_assigned_by_nearest_centroid(facts):
    customers = to_indexed_pandas(segment_customers(facts), "customer_id")
    log_features = np.log1p(customers[["orders_count", "revenue"]].clip(lower=0))
    features = np.column_stack([customers.recency_days, log_features])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[customers.segment == n].mean(axis=0) for n in range(5)]
    )
    assert ((features - centroids[customers.segment]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == customers.segment).mean() >= 0.95


@pytest.mark.parametrize(
    "spends", [[5.0], [5.0, 5.0], [5.0, 9.0], [5.0, 5.0, 9.0, 70.0]]
)
def test_assigns_one_segment_per_profile_when_fewer_profiles_than_segments(
    spark, spends
):
    lines = (
        {"customer_id": customer_id, "order_date": day(1), "total_amount": spend}
        for customer_id, spend in enumerate(spends)
    )
    segments_df = segment_customers(make_input_df(spark, "stored_orders", *lines))
    assert collect_sorted_rows(segments_df, "segment") == [
        (sorted(set(spends)).index(x),) for x in spends
    ]


def test_recommendations_are_diverse_with_hit_rate_near_popularity_baseline(spark):
    input_dir = data_dir("sf0.1")
    purchases = connect_duckdb(input_dir).sql(
        "SELECT customer_id, item_id, order_date FROM stored_orders"
    )
    purchases = pd.DataFrame([row for row in purchases.fetchall() if None not in row])
    train, holdout = (
        rows for _, rows in purchases.groupby(purchases[2] >= TRAINING_END)
    )
    train_items, holdout_items = (
        rows.groupby(0)[1].agg(set) for rows in (train, holdout)
    )
    bestsellers = list(train.groupby(1)[0].nunique().sort_values(ascending=False).index)

    def count_hits(items_by_customer: dict) -> int:
        return sum(
            bool(holdout_items.get(customer_id, set()) & set(items))
            for customer_id, items in items_by_customer.items()
        )

    recommendations = to_indexed_pandas(
        product_recommendations(spark, input_dir), "customer_id", "item_rank"
    )
    recommended_items = recommendations.item_id.groupby("customer_id").agg(set)
    assert all(
        len(recommended_items[customer_id] - items) == 10
        for customer_id, items in train_items.items()
    )
    assert (recommendations.score.groupby("customer_id").diff().dropna() <= 0).all()
    assert recommendations.item_id.nunique() >= 100
    baseline_items = {
        customer_id: [
            item for item in bestsellers[: len(items) + 10] if item not in items
        ][:10]
        for customer_id, items in train_items.items()
    }
    assert count_hits(recommended_items) >= 0.9 * count_hits(baseline_items)


def test_recommends_only_unpurchased_items_when_few_remain(spark):
    purchases = [(1, item) for item in range(30)] + [(2, 29), (2, 30)]
    lines = [
        {"order_id": customer_id, "customer_id": customer_id, "item_id": item}
        for customer_id, item in purchases
    ]
    recommendations = collect_sorted_rows(
        recommend(make_input_df(spark, "stored_orders", *lines)),
        "customer_id",
        "item_id",
    )
    assert recommendations == [(1, 30), *((2, item) for item in range(10))]


@pytest.mark.parametrize(
    "min_baskets, min_confidence, best", [(3, 0, 2), (1, 0.5, 2), (1, 0, 3)]
)
def test_recommend_applies_min_support_and_confidence(
    spark, min_baskets, min_confidence, best
):
    purchases = [(1, 1), (2, 1), (2, 3), (3, 2)]
    lines = [
        {"order_id": customer_id, "customer_id": customer_id, "item_id": item}
        for customer_id, item in purchases
    ]
    recommendations_df = recommend(
        make_input_df(spark, "stored_orders", *lines), 1, min_baskets, min_confidence
    )
    assert collect_sorted_rows(
        recommendations_df.where("customer_id = 1"), "item_id"
    ) == [(best,)]


def test_baseline_price_shrinks_less_toward_category_with_more_sales(spark):
    lines = [{"item_id": 1, "unit_price": 1.0}] + [
        {"item_id": 2, "unit_price": 256.0}
    ] * 3
    products = make_input_df(
        spark, "stored_products", *({"item_id": item} for item in (1, 2))
    )
    assert_rows(
        estimate_baseline_prices(
            make_input_df(spark, "stored_orders", *lines), products
        ),
        [(1, 4), (2, 128)],
    )


def test_injected_anomalies_score_highest_with_expected_reasons(spark):
    normal_line = {
        "item_id": 1,
        "order_date": day(1),
        "quantity": 1.0,
        "unit_price": 10.0,
    }
    anomalies = {
        "discount_percent": {"discount_percent": 95.0},
        "free_units": {"free_products": 1.0},
        "price_factor": {"unit_price": 100.0},
        "units": {"quantity": 500.0},
    }
    lines = [normal_line | anomaly for anomaly in anomalies.values()] + [
        normal_line
    ] * 200
    facts = make_input_df(
        spark, "stored_orders", *(row | {"order_id": n} for n, row in enumerate(lines))
    )
    products = make_input_df(
        spark, "stored_products", {"item_id": 1, "valid_from": moment(1)}
    )
    top_scored_df = (
        score_orders(facts, products)
        .orderBy(desc("unusual_score"))
        .limit(len(anomalies))
    )
    assert collect_sorted_rows(top_scored_df, "order_id", "main_reason") == list(
        enumerate(anomalies)
    )


@pytest.mark.parametrize(
    "name, column, greatest",
    [
        ("order_cancellation_model", "cancel_probability", 1),
        ("repeat_purchase_model", "repeat_probability", 1),
        ("category_revenue_forecast", "forecast_revenue", 1e12),
        ("customer_segments", "segment", 4),
        ("product_recommendations", "score", 2),
        ("unusual_order_scores", "unusual_score", 100),
    ],
)
def test_predictions_stay_in_range_on_edge_case_data(
    spark, awkward_dir, name, column, greatest
):
    values = collect_sorted_rows(all_jobs()[name](spark, awkward_dir), column)
    assert values and all(0 <= value <= greatest for (value,) in values)

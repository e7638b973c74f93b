"""Tests that the models beat their baselines on held-out sales, have no data leakage and are reproducible."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from salesmart.learning.forecast import forecast_sales
from salesmart.learning.linear import LinearModel
from salesmart.learning.recommendations import recommend_products
from salesmart.learning.repeat_purchase import predict_repeat_purchases
from salesmart.learning.segments import segment_buyers
from salesmart.plans.sales import DIRECT, SALES_FEEDS
from salesmart.sources.feeds import Feeds
from salesmart.storage.table import Table
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_tuples,
)
from tests.made_up import direct_sale, default_dimension_rows, product, write_feeds

PURCHASES_SQL = """
SELECT DISTINCT buyer::BIGINT AS customer_id, product, bought_date < DATE '2024-07-01' AS is_known
FROM (${current_sales})
WHERE feed = 'direct' AND identified AND bought_date IS NOT NULL AND product IN (SELECT product_id FROM products)
"""


def copy_feeds_with_cutoff(spark, feed_dir, cutoff_date, output_dir):
    """Copy the product and sales feeds, repartitioning the sales and nulling sale dates after `cutoff_date`."""
    feeds = Feeds(spark, feed_dir)
    feeds["products"].write.parquet(f"{output_dir}/products.parquet")
    for feed in SALES_FEEDS:
        date_col = "bought_date" if feed == DIRECT else "created_date"
        masked_df = feeds[feed.source].withColumn(
            date_col, when(col(date_col) <= cutoff_date, col(date_col))
        )
        masked_df.repartition(3).write.parquet(f"{output_dir}/{feed.source}.parquet")
    return str(output_dir)


def split_purchases_at_cutoff(feed_dir):
    """Split each customer's purchased products into training (before the cutoff) and holdout (on or after it)."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in run_sql(feed_dir, PURCHASES_SQL).to_pylist():
        (train if row["is_known"] else holdout)[row["customer_id"]].add(row["product"])
    return train, holdout


def collect_and_validate_offers(recommendations, train):
    """Return each customer's offers, asserting that they are complete, not already purchased and ranked by score."""
    ranked = defaultdict(list)
    catalogue = set().union(*train.values())
    for customer_id, *offer in recommendations:
        ranked[customer_id].append(offer)
    assert ranked.keys() <= train.keys()
    offers = {}
    for customer_id, purchased in train.items():
        ranks, product_ids, scores = (
            [offer[field] for offer in ranked[customer_id]] for field in range(3)
        )
        offers[customer_id] = set(product_ids)
        assert ranks == list(range(1, min(5, len(catalogue - purchased)) + 1))
        assert len(offers[customer_id] & (catalogue - purchased)) == len(product_ids)
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
    return offers


def test_segments_are_compact_ordered_by_revenue_and_reproducible(
    spark, sample_feeds, tmp_path
):
    segments_df = segment_buyers(spark, sample_feeds, str(tmp_path))
    rows = np.array(
        collect_tuples(segments_df, "segment", "recency_days", "frequency", "revenue"),
        dtype=float,
    )
    labels = rows[:, 0].astype(int) - 1
    log_features = np.log1p(rows[:, 1:].clip(min=0))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert (np.diff(centroids[:, 2]) > 0).all()
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.3 * (points**2).sum()
    assert Table(spark, str(tmp_path / "segment_model")).read().count() == 5 * 3
    assert_same_rows(
        segment_buyers(
            spark, copy_feeds_with_cutoff(spark, sample_feeds, "2024-12-31", tmp_path)
        ),
        segments_df,
    )


@pytest.mark.parametrize(
    ("feeds", "most_error"), [("sample_feeds", 1.0), ("large_feeds", 0.75)]
)
def test_forecast_beats_recent_mean_baseline(spark, request, feeds, most_error):
    rows = collect_dicts(forecast_sales(spark, request.getfixturevalue(feeds)))
    errors = {
        name: sum(abs(row[name] - row["actual"]) for row in rows)
        for name in ("forecast", "baseline")
    }
    assert errors["forecast"] < most_error * errors["baseline"]


def test_forecast_has_no_data_leakage(spark, sample_feeds, tmp_path):
    without_holdout_df = forecast_sales(
        spark, copy_feeds_with_cutoff(spark, sample_feeds, "2024-09-30", tmp_path)
    )
    assert collect_tuples(without_holdout_df.drop("actual")) == collect_tuples(
        forecast_sales(spark, sample_feeds).drop("actual")
    )


def forecast_from_daily_sales(spark, output_dir, start_date, get_sale_count):
    """Generate `get_sale_count(day)` sales per day from `start_date` and return the forecast keyed by date."""
    days = [
        start_date + timedelta(days=offset)
        for offset in range((date(2024, 10, 1) - start_date).days)
    ]
    sale_dates = [str(day) for day in days for _ in range(get_sale_count(day))]
    feed_dir = write_feeds(
        output_dir,
        direct_sales=[direct_sale(i, day=day) for i, day in enumerate(sale_dates)],
    )
    return dict(
        collect_tuples(forecast_sales(spark, feed_dir), "date_value", "forecast")
    )


def test_forecast_predicts_weekend_closures_despite_one_mistyped_year(spark, tmp_path):
    def get_sale_count(day):
        return (
            30 * (day.weekday() < 5)
            if day.year >= 2022
            else int(day == date(2015, 6, 1))
        )

    for day, forecast in forecast_from_daily_sales(
        spark, tmp_path, date(2015, 1, 1), get_sale_count
    ).items():
        assert forecast == pytest.approx(get_sale_count(day), rel=0.05, abs=0.3)


def test_forecast_learns_seasonality_from_earliest_years(spark, tmp_path):
    forecast = forecast_from_daily_sales(
        spark,
        tmp_path,
        date(2015, 1, 1),
        lambda day: 9 if f"{day:%Y%m}" == "201512" else 1,
    )
    assert forecast[date(2024, 12, 10)] > 1.5 * forecast[date(2024, 11, 12)]


def test_long_purchase_history_pairs_each_product_with_its_nearest_purchases(
    spark, tmp_path
):
    """Customer 0 bought 1,200 products in sequence; every other customer bought exactly one of them."""
    product_ids = [f"P{i:04}" for i in range(1200)]
    days = [str(date(2020, 1, 1) + timedelta(days=i)) for i in range(1200)]
    sales = [
        direct_sale(i, day=days[i], buyer=0, product=product_id)
        for i, product_id in enumerate(product_ids)
    ]
    sales += [
        direct_sale(2000 + i, buyer=i, product=product_ids[i]) for i in range(4, 1196)
    ]
    feed_dir = write_feeds(
        tmp_path,
        products=[product(product_id) for product_id in product_ids],
        direct_sales=sales,
    )
    offers = collect_tuples(
        recommend_products(spark, feed_dir, count=8), "customer_id", "product_id"
    )
    assert offers == [
        (i, product_ids[i + offset])
        for i in range(4, 1196)
        for offset in range(-4, 5)
        if offset
    ]


def test_repeat_purchase_model_is_calibrated_with_high_auc_and_no_data_leakage(
    spark, sample_feeds, tmp_path
):
    predictions_df = predict_repeat_purchases(spark, sample_feeds, str(tmp_path))
    probabilities, labels = np.array(
        collect_tuples(predictions_df, "probability", "bought_again"), dtype=float
    ).T
    auc = (
        np.sign(probabilities[labels == 1, None] - probabilities[labels == 0]).mean()
        + 1
    ) / 2
    assert auc >= 0.85
    assert abs(probabilities.mean() - labels.mean()) <= 0.1
    assert LinearModel.from_frame(
        Table(spark, str(tmp_path / "repeat_purchase_model")).read()
    ).weights
    without_holdout_df = predict_repeat_purchases(
        spark, copy_feeds_with_cutoff(spark, sample_feeds, "2024-06-30", tmp_path)
    )
    assert collect_tuples(without_holdout_df.drop("bought_again")) == collect_tuples(
        predictions_df.drop("bought_again")
    )


def test_recommendations_beat_best_seller_baseline_without_data_leakage(
    spark, sample_feeds, tmp_path
):
    train, holdout = split_purchases_at_cutoff(sample_feeds)
    recommendations = collect_tuples(recommend_products(spark, sample_feeds))
    offers = collect_and_validate_offers(recommendations, train)
    buyer_counts = Counter(
        product_id for purchased in train.values() for product_id in purchased
    )
    popular_products = sorted(
        buyer_counts, key=lambda product_id: (-buyer_counts[product_id], product_id)
    )
    best_sellers = {
        customer_id: set(
            islice(
                (
                    product_id
                    for product_id in popular_products
                    if product_id not in purchased
                ),
                5,
            )
        )
        for customer_id, purchased in train.items()
    }

    def count_hits(offers_by_customer):
        return sum(
            bool(offers_by_customer[customer_id] & holdout[customer_id])
            for customer_id in train
        )

    assert count_hits(offers) > count_hits(best_sellers)
    without_holdout_df = recommend_products(
        spark, copy_feeds_with_cutoff(spark, sample_feeds, "2024-06-30", tmp_path)
    )
    assert collect_tuples(without_holdout_df) == recommendations


@pytest.fixture(params=["odd_feeds", "empty_feeds", "single_sale"])
def scant_feeds(request, tmp_path):
    if request.param == "single_sale":
        return write_feeds(
            tmp_path, **default_dimension_rows(), direct_sales=[direct_sale(1)]
        )
    return request.getfixturevalue(request.param)


def test_every_buyer_gets_a_segment_with_sparse_data(spark, scant_feeds):
    segments_df = segment_buyers(spark, scant_feeds)
    buyers = run_sql(
        scant_feeds,
        "SELECT agent_id, buyer, recency_days, frequency, revenue FROM (${rfm_scores})",
    )
    assert_same_rows(
        segments_df.filter("segment BETWEEN 1 AND 5").drop("segment"), buyers
    )


def test_every_agent_and_day_gets_a_forecast_with_sparse_data(spark, scant_feeds):
    forecast_df = forecast_sales(spark, scant_feeds).filter(
        "forecast BETWEEN 0 AND 1e6"
    )
    assert_matches_sql(forecast_df.drop("forecast"), scant_feeds, "forecast_days")


def test_every_buyer_gets_a_probability_with_sparse_data(spark, scant_feeds):
    predictions_df = predict_repeat_purchases(spark, scant_feeds).filter(
        "probability BETWEEN 0 AND 1"
    )
    assert_matches_sql(predictions_df.drop("probability"), scant_feeds, "repeat_buyers")


def test_every_customer_gets_available_offers_with_sparse_data(spark, scant_feeds):
    collect_and_validate_offers(
        collect_tuples(recommend_products(spark, scant_feeds)),
        split_purchases_at_cutoff(scant_feeds)[0],
    )

"""Test the models for holdout accuracy, target leakage and robustness to messy data."""

from collections import Counter
from datetime import date, timedelta
from itertools import islice
from math import isfinite

import numpy as np
import pytest

from tests import brute_force
from tests.messy import generate_messy_tables
from tests.support import (
    assert_same_rows,
    create_df,
    item,
    order,
    product,
    collect_rows,
    fetch_sql_rows,
)
from tillworks import session
from tillworks.models import jobs, recommendations
from tillworks.models.classification import evaluate_binary_classifier
from tillworks.models.results import read_metrics
from tillworks.operators.pairs import Baskets

# Midpoint of the messy dataset's orders.
CUTOFF = date(2024, 1, 10)


@pytest.fixture(scope="module")
def large_dir(samples) -> str:
    return str(samples / "sf0.1")


def assert_auc_and_calibration(
    rows, expected_labels, min_auc: float, max_bias: float
) -> float:
    """Check AUC and calibration against `expected_labels`, the (id, label) pairs from SQL."""
    assert_same_rows([row[:2] for row in rows], expected_labels)
    _, labels, probabilities = map(np.array, zip(*rows))
    neg = np.sort(probabilities[~labels])
    pos = probabilities[labels]
    concordant_counts = (
        np.searchsorted(neg, pos, "left") + np.searchsorted(neg, pos, "right")
    ) / 2
    auc = concordant_counts.mean() / len(neg)
    assert auc >= min_auc
    assert abs(probabilities.mean() - labels.mean()) <= max_bias
    return auc


def test_cancellation_risk_on_holdout_orders(spark, large_dir, lake):
    expected_labels = fetch_sql_rows(
        large_dir,
        """SELECT order_id, count(*) FILTER (order_status = 'CANCELED') > 0 FROM silver_orders
        GROUP BY order_id HAVING min(order_date) >= '2024-07-01'""",
    )
    rows = collect_rows(jobs.cancellation_risk(spark, large_dir, lake))
    auc = assert_auc_and_calibration(rows, expected_labels, min_auc=0.6, max_bias=0.03)
    assert read_metrics(lake, "cancellation_risk")["roc_auc"] == pytest.approx(
        auc, abs=1e-3
    )


def test_repeat_purchase_prediction_on_holdout_quarter(spark, large_dir):
    expected_labels = fetch_sql_rows(
        large_dir,
        """SELECT order_customer_id, bool_or(order_date BETWEEN '2024-10-01' AND '2024-12-31')
        FROM silver_orders GROUP BY 1 HAVING min(order_date) < '2024-10-01'""",
    )
    rows = collect_rows(jobs.repeat_purchase_prediction(spark, large_dir))
    assert_auc_and_calibration(rows, expected_labels, min_auc=0.85, max_bias=0.08)


def test_spend_forecast_beats_previous_half_year_baseline(spark, large_dir, lake):
    expected_spend = fetch_sql_rows(
        large_dir,
        """SELECT order_customer_id,
            round(sum(IF(order_date BETWEEN '2024-01-01' AND '2024-06-30', amount, 0)), 2)::DOUBLE,
            round(sum(IF(order_date BETWEEN '2024-07-01' AND '2024-12-31', amount, 0)), 2)::DOUBLE
        FROM order_lines GROUP BY 1 HAVING min(order_date) < '2024-07-01'""",
    )
    rows = collect_rows(jobs.customer_value_forecast(spark, large_dir, lake))
    assert_same_rows([row[:3] for row in rows], expected_spend)
    _, recent, actual, predicted = np.array(rows).T
    absolute_error = np.abs(predicted - actual).sum()
    assert predicted.min() >= 0 and predicted.sum() == pytest.approx(
        actual.sum(), rel=0.15
    )
    assert absolute_error <= 0.92 * np.abs(recent - actual).sum()
    assert read_metrics(lake, "customer_value")["absolute_error"] == pytest.approx(
        absolute_error
    )


def test_demand_forecast_beats_previous_week_baseline(spark, large_dir, lake):
    query = "SELECT category_id, order_date, sum(order_item_quantity)::INT FROM catalogued_lines"
    units = {
        (category, day): n
        for category, day, n in fetch_sql_rows(large_dir, f"{query} GROUP BY ALL")
    }
    cutoff = date(2024, 12, 4)
    baseline = {
        (category, cutoff + timedelta(n)): units.get(
            (category, cutoff + timedelta(n % 7 - 7)), 0
        )
        for category in {category for category, day in units if day < cutoff}
        for n in range(28)
    }
    rows = collect_rows(jobs.category_demand_forecast(spark, large_dir, lake))
    assert_same_rows(
        [row[:3] for row in rows], [(*key, units.get(key, 0)) for key in baseline]
    )
    baseline_error = sum(
        abs(predicted - units.get(key, 0)) for key, predicted in baseline.items()
    )
    assert sum(abs(forecast - actual) for *_, actual, forecast in rows) < baseline_error
    assert (
        read_metrics(lake, "demand_forecast")["last_week_absolute_error"]
        == baseline_error
    )


def test_demand_forecast_learns_seasonality_from_distant_years(spark, dataset):
    def make_sales(years_back, day_offsets, quantity):
        return [
            (CUTOFF + timedelta(offset - 364 * years_back), quantity)
            for offset in day_offsets
        ]

    sales = (
        make_sales(0, range(-182, 0), 1)
        + make_sales(6, range(-182, 0), 1)
        + make_sales(6, range(40), 3)
    )
    data = dataset(
        shop_categories=[(1, 1, "Rugs")],
        shop_products=[product()],
        shop_orders=[order(n, day) for n, (day, _) in enumerate(sales)],
        shop_order_items=[
            item(n, quantity=quantity) for n, (_, quantity) in enumerate(sales)
        ],
    )
    forecast_df = jobs.category_demand_forecast(spark, data.folder, as_of=CUTOFF)
    assert collect_rows(forecast_df.select("forecast_units")) == [(3.0,)] * 28


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    query = "SELECT DISTINCT order_customer_id, order_item_product_id FROM order_lines"
    train = fetch_sql_rows(large_dir, f"{query} WHERE order_date < '2024-07-01'")
    holdout = set(
        fetch_sql_rows(large_dir, f"{query} WHERE order_date >= '2024-07-01'")
    )
    buyer_counts = Counter(product_id for _, product_id in train)
    ranking = sorted(
        buyer_counts, key=lambda product_id: (-buyer_counts[product_id], product_id)
    )
    baseline = {
        (buyer, product_id)
        for buyer, purchased in brute_force.group_by_key(train).items()
        for product_id in islice((p for p in ranking if p not in purchased), 10)
    }
    recs = collect_rows(
        jobs.product_recommendations(spark, large_dir).select(
            "customer_id", "product_id"
        )
    )
    assert len(recs) == len(baseline)
    assert len(holdout.intersection(recs)) > len(holdout & baseline)


def test_recommendations_use_entire_large_order_at_any_chunk_size(
    spark, dataset, monkeypatch
):
    copurchases = [(buyer, p) for buyer in range(1, 7) for p in range(1, 9)]
    unrelated = [
        (buyer, 100 + 10 * (buyer % 6) + p) for buyer in range(10, 52) for p in range(8)
    ]
    data = dataset(
        shop_orders=[order(buyer, customer=buyer) for buyer in range(52)],
        shop_order_items=[
            item(buyer, p) for buyer, p in [(0, 1), *copurchases, *unrelated]
        ],
    )
    recs_df = jobs.product_recommendations(spark, data.folder)
    top_seven_df = recs_df.filter("customer_id = 0 AND pick_rank <= 7").select(
        "product_id"
    )
    assert_same_rows(top_seven_df, zip(range(2, 9)))
    monkeypatch.setattr(recommendations, "PIECE_ROWS", 2)
    assert_same_rows(
        jobs.product_recommendations(spark, data.folder), collect_rows(recs_df)
    )


@pytest.fixture
def unmerged(spark):
    """Disable AQE partition coalescing so that a stored result has one file per task."""
    with session.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_frequent_pairs_parallelism_scales_with_pair_count(
    spark, unmerged, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    rows = [(basket, p) for basket in range(4) for p in range(30)]
    pairs_df = Baskets(
        create_df(spark, "basket bigint, item bigint", rows)
    ).frequent_pairs(3)
    assert_same_rows(pairs_df, [(a, b, 4) for b in range(30) for a in range(b)])
    assert len(pairs_df.inputFiles()) == 18


def test_recommender_scales_parallelism_with_same_results(
    spark, dataset, unmerged, monkeypatch
):
    shop = dataset(
        shop_orders=[order(buyer, customer=buyer) for buyer in range(200)],
        shop_order_items=[
            item(buyer, buyer % 20 + p) for buyer in range(200) for p in range(3)
        ],
    ).clean
    default_df = recommendations.Recommender(shop, date(2024, 7, 1)).recommend()
    monkeypatch.setattr(session, "ROWS_PER_TASK", 400)
    scaled_df = recommendations.Recommender(shop, date(2024, 7, 1)).recommend()
    assert_same_rows(scaled_df, collect_rows(default_df))
    assert len(scaled_df.inputFiles()) > len(default_df.inputFiles()) == 8
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_category_suggestions_match_most_listed_categories(spark, large_dir):
    rows = collect_rows(jobs.product_category_suggestions(spark, large_dir))
    assert (
        np.mean(
            [label == predicted for _, label, predicted in rows if label is not None]
        )
        >= 0.8
    )


def test_segments_are_compact_and_ordered_by_revenue(spark, large_dir):
    table = np.array(collect_rows(jobs.customer_segments(spark, large_dir)))
    log_features = np.log1p(table[:, 1:4])
    segments = table[:, 4].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroids = np.array(
        [points[segments == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == segments) >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.35 * (points**2).sum()
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


def test_recommends_up_to_ten_unpurchased_products_per_buyer(spark, messy_dir, lake):
    query = "SELECT order_customer_id, order_item_product_id FROM order_lines WHERE order_date"
    train = brute_force.group_by_key(fetch_sql_rows(messy_dir, f"{query} < '{CUTOFF}'"))
    holdout = brute_force.group_by_key(
        fetch_sql_rows(messy_dir, f"{query} >= '{CUTOFF}'")
    )
    buyers = brute_force.group_by_key(
        (p, buyer) for buyer, products in train.items() for p in products
    )
    by_popularity = sorted(
        buyers, key=lambda product_id: (-len(buyers[product_id]), product_id)
    )

    rows = sorted(
        jobs.product_recommendations(spark, messy_dir, lake, CUTOFF).collect()
    )
    assert {row.customer_id for row in rows} <= train.keys()
    hits = dict.fromkeys(["hits", "popularity_hits"], 0)
    for buyer, products in train.items():
        eligible = [
            product_id for product_id in by_popularity if product_id not in products
        ]
        recs = [row for row in rows if row.customer_id == buyer]
        recommended_ids = {row.product_id for row in recs}
        scores = [row.score for row in recs]
        assert [row.pick_rank for row in recs] == list(range(1, len(eligible[:10]) + 1))
        assert len(recommended_ids.intersection(eligible)) == len(recs)
        assert scores == sorted(filter(isfinite, scores), reverse=True)
        hits["hits"] += len(holdout[buyer] & recommended_ids)
        hits["popularity_hits"] += len(holdout[buyer].intersection(eligible[:10]))
    assert read_metrics(lake, "recommendations") == hits


@pytest.mark.parametrize(
    ("job", "outcome", "cutoff", "change"),
    [
        (
            jobs.cancellation_risk,
            "is_canceled",
            CUTOFF,
            lambda row: (*row[:3], "CANCELED"),
        ),
        (
            jobs.category_demand_forecast,
            "actual_units",
            CUTOFF,
            lambda row: (None, *row[1:]),
        ),
        (
            jobs.repeat_purchase_prediction,
            "ordered_again",
            date(2024, 12, 20),
            lambda row: (None, *row[1:]),
        ),
        (
            jobs.customer_value_forecast,
            "actual_spend",
            date(2024, 12, 20),
            lambda row: (None, *row[1:]),
        ),
    ],
)
def test_holdout_outcomes_do_not_leak_into_predictions(
    spark, dataset, job, outcome, cutoff, change
):
    tables = generate_messy_tables(seed=2)
    changed = [
        change(row) if row[1] and row[1] >= cutoff else row
        for row in tables["shop_orders"]
    ]
    before_df = job(spark, dataset(**tables).folder, as_of=cutoff)
    after_df = job(
        spark, dataset(**tables | {"shop_orders": changed}).folder, as_of=cutoff
    )

    assert sorted(before_df.select(outcome).collect()) != sorted(
        after_df.select(outcome).collect()
    )
    assert len({row[-1] for row in before_df.collect()}) > 1
    assert_same_rows(after_df.drop(outcome), collect_rows(before_df.drop(outcome)))


@pytest.mark.parametrize("own_category", [1, 2, 99])
def test_product_label_does_not_leak_into_its_suggestion(spark, dataset, own_category):
    products = [
        product(0, own_category, name=None, description="A WOVEN rug"),
        *(product(product_id, 1, "woven Rug") for product_id in (1, 2)),
        *(product(product_id, 2, "brass lamp") for product_id in (3, 4, 5, 6)),
        product(7, None, name=None),
    ]
    data = dataset(
        shop_products=products, shop_categories=[(1, 1, "Rugs"), (2, None, None)]
    )
    suggestions_df = jobs.product_category_suggestions(spark, data.folder)
    suggestions_by_id = {row[0]: row[1:] for row in collect_rows(suggestions_df)}
    assert suggestions_by_id[0] == (None if own_category == 99 else own_category, 1)
    assert suggestions_by_id[7] == (None, 2)


def test_roc_auc_counts_ties_as_half(spark):
    rows = [(0.2, False), (0.5, False), (0.5, True), (0.8, True)]
    metrics = evaluate_binary_classifier(
        create_df(spark, "p double, yes boolean", rows), "p", "yes"
    )
    assert metrics == {
        "rows": 4,
        "roc_auc": 0.875,
        "mean_probability": 0.5,
        "actual_share": 0.5,
    }

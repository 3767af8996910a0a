"""Tests that approximate aggregates match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import collect_rows, fetch_sql_rows
from tillworks.analytics import estimates, jobs
from tillworks.entities import ORDER_ITEMS
from tillworks.shop import Shop


@pytest.fixture(params=["messy", "sample"])
def folder(request, messy_dir, samples) -> str:
    return messy_dir if request.param == "messy" else str(samples / "sf0.1")


def assert_counts_are_close(estimated_df, exact_rows) -> None:
    exact_counts = {row[:-1]: row[-1] for row in exact_rows}
    estimated_counts = {row[:-1]: row[-1] for row in collect_rows(estimated_df)}
    assert estimated_counts.keys() == exact_counts.keys()
    errors = [
        (abs(estimated_counts[key] - count), count)
        for key, count in exact_counts.items()
    ]
    assert all(error <= max(0.15 * count, 3) for error, count in errors)
    assert sum(error <= max(0.05 * count, 2) for error, count in errors) >= 0.99 * len(
        errors
    )


def test_buyers_per_category(spark, folder):
    exact_query = """
        SELECT category_id, label, count(DISTINCT order_customer_id)
        FROM catalogued_lines,
             unnest([strftime(order_date, '%Y%m'), strftime(order_date, '%Y'), 'all']) AS p(label)
        GROUP BY ALL
    """
    assert_counts_are_close(
        jobs.approx_buyers_per_category(spark, folder),
        fetch_sql_rows(folder, exact_query),
    )


def test_active_customers(spark, folder):
    exact_query = """
        SELECT order_date + later::INT, count(DISTINCT order_customer_id)
        FROM silver_orders, range(30) AS days(later)
        GROUP BY ALL
    """
    assert_counts_are_close(
        jobs.approx_active_customers(spark, folder), fetch_sql_rows(folder, exact_query)
    )


def test_ticket_quantiles(spark, folder):
    exact_query = """
        SELECT strftime(order_date, '%Y%m'), list(SUBTOTAL ORDER BY SUBTOTAL)
        FROM gold_order_sales
        GROUP BY ALL
    """
    subtotals_by_month = dict(fetch_sql_rows(folder, exact_query))
    estimated_rows = collect_rows(jobs.approx_ticket_quantiles(spark, folder))
    assert sorted(row[0] for row in estimated_rows) == sorted(subtotals_by_month)
    for month, count, *values in estimated_rows:
        subtotals = subtotals_by_month[month]
        assert count == len(subtotals)
        for quantile, value in zip((0.5, 0.9, 0.99), values, strict=True):
            assert value in subtotals
            assert bisect_left(subtotals, value) <= (quantile + 0.002) * count + 1
            assert bisect_right(subtotals, value) >= (quantile - 0.002) * count - 1


def assert_best_sellers(estimated_df, exact_counts: dict[int, int]) -> None:
    total = sum(exact_counts.values())
    rows = estimated_df.collect()
    assert {row.product_id for row in rows} >= {
        p for p, n in exact_counts.items() if n >= 0.002 * total
    }
    for product_id, item_rows, total_rows in rows:
        assert exact_counts[product_id] >= 0.001 * total
        assert abs(item_rows - exact_counts[product_id]) <= 0.001 * total
        assert total_rows == total


def test_best_sellers(spark, folder):
    exact_query = (
        "SELECT order_item_product_id, count(*) FROM silver_order_items GROUP BY ALL"
    )
    assert_best_sellers(
        jobs.approx_best_sellers(spark, folder),
        dict(fetch_sql_rows(folder, exact_query)),
    )


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    product_id_expr = "IF(rand(1) < 0.2, -floor(pow(300, rand(2))), id)"
    items_df = spark.range(0, 200_000, 1, 2).selectExpr(
        "id", "id", product_id_expr, "1", "1D", "1D"
    )
    items_df = items_df.toDF(*ORDER_ITEMS.columns)
    exact_counts = dict(collect_rows(items_df.groupBy("order_item_product_id").count()))
    assert_best_sellers(
        estimates.estimate_best_sellers(Shop.of(order_items=items_df)), exact_counts
    )

"""Small test cases with expected results calculated by hand from each job's requirements."""

from datetime import date, timedelta
from math import inf, nan

import pytest

from tests.support import (
    DAY,
    START,
    assert_same_rows,
    customer,
    item,
    order,
    product,
    update,
)
from tillworks.catalog import JOBS
from tillworks.plans import star

CATALOGUE = {
    "shop_categories": [(1, 1, "Rugs"), (2, 1, "Lamps"), (3, 1, "Pots")],
    "shop_products": [product(1, 1), product(2, 2), product(3, 3), product(4, 3)],
}


@pytest.fixture
def run(spark, dataset):
    return lambda job, *args, **tables: JOBS[job](
        spark, dataset(**tables).folder, *args
    )


def test_rfm_ties_get_equal_scores(run):
    days = {1: 31, 2: 31, 3: 21, 4: 11, 5: 1}
    orders = [order(n, date(2024, 12, day), customer=n) for n, day in days.items()]
    orders += [order(6, DAY, customer=5), order(7, date(2025, 1, 1), customer=4)]
    items = [item(n, subtotal=10.0 * n) for n in range(1, 8)]
    assert_same_rows(
        run("customer_rfm", shop_orders=orders, shop_order_items=items),
        [
            (1, 1, 1, 10.0, 4, 1, 1),
            (2, 1, 1, 20.0, 4, 1, 2),
            (3, 11, 1, 30.0, 3, 1, 3),
            (4, 21, 1, 40.0, 2, 1, 4),
            (5, 31, 2, 110.0, 1, 5, 5),
        ],
    )


def test_abc_class_uses_cumulative_share_of_preceding_products(run):
    classes = run(
        "product_abc_classes",
        shop_products=[product(n) for n in (1, 1, 2, 3, 4)],
        shop_orders=[order()],
        shop_order_items=[
            item(1, 1, 80.0),
            item(1, 2, 15.0),
            item(1, 3, 5.0),
            item(1, 9, 50.0),
        ],
    )
    sold = [
        (1, 80.0, DAY, 1, 0.8, "A"),
        (2, 15.0, DAY, 2, 0.95, "B"),
        (3, 5.0, DAY, 3, 1.0, "C"),
    ]
    assert_same_rows(classes, [*sold, (4, 0.0, None, 4, 1.0, "unsold")])


def test_elasticity_is_minus_two_when_doubling_price_quarters_quantity(run):
    sales = [
        (3, 4, 1.0),
        (3, 1, 2.0),
        (4, 8, 500.0),
        (4, 2, 1000.0),
        (1, 1, 5.0),
        (1, 9, 5.0),
    ]
    items = [item(product=p, quantity=units, price=price) for p, units, price in sales]
    result = run("price_elasticity", **CATALOGUE, shop_order_items=items)
    assert_same_rows(result, [(1, 2, 1, None), (3, 4, 2, -2.0)])


def test_list_price_change_is_effective_from_start_of_day(run):
    def make_update(update_id, hours, price):
        return (update_id, *[START + timedelta(hours=hours)] * 2, 1, price)

    audit = run(
        "list_price_audit",
        price_updates=[
            make_update(1, 23, 10.0),
            make_update(1, 23, 10.0),
            make_update(2, 30, 0.0),
        ],
        shop_orders=[order(n, START.date() + timedelta(n)) for n in (-1, 0, 1)],
        shop_order_items=[
            item(-1, price=1.0),
            item(0, quantity=3, price=9.0),
            item(1, price=10.5),
        ],
    )
    assert_same_rows(audit, [(1, 3, 1, 1, 1, -2.5)])


def test_trailing_revenue_spans_year_boundary_and_ytd_resets(run):
    trend = run(
        "daily_revenue_trend",
        shop_orders=[order(1, date(2023, 12, 30)), order(2, date(2024, 1, 5))],
        shop_order_items=[item(1, subtotal=10.004), item(2, subtotal=1.004)],
    )
    totals_by_day = {day: tuple(totals) for day, *totals in trend.collect()}
    assert len(totals_by_day) == 365 + 366
    assert totals_by_day[date(2024, 1, 5)] == (1.0, 11.01, 11.01, 1.0)
    assert totals_by_day[date(2024, 1, 6)] == (0.0, 1.0, 11.01, 1.0)
    assert totals_by_day[date(2024, 1, 27)] == (0.0, 0.0, 1.0, 1.0)


def test_exactly_double_or_half_baseline_volume_is_not_anomalous(run):
    volumes = {day: 2 for day in range(1, 32)} | {27: 4, 28: 1, 29: 5, 30: 0}
    orders = [
        order(10 * day + n, date(2024, 12, day))
        for day in volumes
        for n in range(volumes[day])
    ]
    expected = [
        (date(2024, 12, 29), 5, 2.0, "high"),
        (date(2024, 12, 30), 0, 2.0, "low"),
    ]
    assert_same_rows(run("daily_volume_anomalies", shop_orders=orders * 2), expected)


def test_misspelled_cancellation_statuses_are_counted_separately(run):
    statuses = [
        (1, "CANCELED"),
        (1, "canceled"),
        (2, "Cancelled "),
        (3, None),
        (4, "PAID"),
    ]
    rates = run(
        "cancellation_rates",
        shop_orders=[order(n, status=status) for n, status in statuses],
        shop_order_items=[item(1, subtotal=2.5), item(1, subtotal=2.5), item(2)],
    )
    assert_same_rows(rates, [("202403", 4, 1, 1, 0.25, 5.0)])


def test_subtotal_check_has_one_cent_tolerance_and_handles_large_amounts(run):
    amounts = [
        (20.01, 10.0),
        (20.02, 10.0),
        (2e12, 10.0),
        (6e12, 3e12),
        (nan, 1.0),
        (1.0, inf),
    ]
    items = [
        item(subtotal=subtotal, quantity=2, price=price) for subtotal, price in amounts
    ]
    expected = [(1, 1, 20.02, 20.0, 0.02), (1, 1, 2e12, 20.0, 2e12 - 20)]
    assert_same_rows(run("subtotal_mismatches", shop_order_items=items), expected)


def test_invalid_rows_are_quarantined_with_all_rejection_reasons(run, lake):
    valid = item(subtotal=nan)
    invalid = item(order=None, quantity=0)
    reasons = "order_item_order_id,order_item_quantity"
    rejected = run(
        "quarantine_order_items", lake, shop_order_items=[valid, invalid, invalid]
    )
    assert_same_rows(rejected, [(*invalid, reasons)] * 2)
    assert_same_rows(lake.read("silver/order_items"), [valid])

    counts = run(
        "quarantine_load",
        shop_order_items=[valid, invalid, invalid],
        shop_orders=[order(day=None)],
    )
    assert_same_rows(counts, [("order_items", reasons, 2), ("orders", "order_date", 1)])


def test_revenue_bridge_reconciles_to_total_revenue_change(run):
    last_year = [item(1, 1, 500.0), item(1, 3, 20.0, quantity=2), item(1, 4, 7.0)]
    this_year = [item(2, 2, 70.0), item(2, 3, 36.0, quantity=3)]
    bridge = run(
        "category_revenue_bridge",
        **CATALOGUE,
        shop_orders=[order(1, date(2023, 5, 1)), order(2, date(2024, 5, 1))],
        shop_order_items=last_year + this_year,
    ).collect()
    assert_same_rows(
        bridge,
        [
            (2024, 1, 500.0, 0.0, 0.0, 0.0, -500.0, 0.0),
            (2024, 2, 0.0, 0.0, 0.0, 70.0, 0.0, 70.0),
            (2024, 3, 27.0, 10.0, 6.0, 0.0, -7.0, 36.0),
        ],
    )
    assert sum(sum(row[3:7]) for row in bridge) == 106 - 527


def test_buyers_lapse_in_month_without_orders(run):
    purchases = [(1, 1), (1, 2), (3, 1), (4, 1), (4, 3)]
    orders = [
        order(day=date(2024, month, 9), customer=buyer) for month, buyer in purchases
    ]
    assert_same_rows(
        run("monthly_buyer_movements", shop_orders=orders),
        [
            ("202401", 2, 2, 0, 0, 0),
            ("202402", 0, 0, 0, 0, 2),
            ("202403", 1, 0, 0, 1, 0),
            ("202404", 2, 1, 1, 0, 0),
        ],
    )


def test_net_revenue_excludes_canceled_and_returned_orders(run):
    statuses = {1: "cancelled", 2: "RETURNED ", 4: None, 8: "PAID"}
    result = run(
        "net_revenue_per_quarter_category",
        **CATALOGUE,
        shop_orders=[order(n, status=status) for n, status in statuses.items()],
        shop_order_items=[item(n, subtotal=float(n)) for n in statuses],
    )
    assert_same_rows(result, [(2024, 1, "RUGS", 15.0, 1.0, 2.0, 12.0)])


def test_duplicate_customer_names_are_listed_with_most_active_account(run):
    result = run(
        "namesake_customers",
        shop_customers=[customer(1), customer(2), customer(3, first="Bo")],
        shop_orders=[order(n, customer=buyer) for n, buyer in enumerate([1, 2, 2, 3])],
    )
    assert_same_rows(result, [("Ada Quill", 2, 3, 2, 2)])


def test_feed_deliveries_are_counted_by_received_date(run):
    delays = {1: timedelta(hours=1), 2: timedelta(hours=2), 3: timedelta(hours=25)}
    feed = [update(n, 0, "I", order(), delays[n]) for n in (1, 1, 2, 3)]
    expected = [
        (date(2025, 1, 1), 2, 1, 1, 0, 7200.0),
        (date(2025, 1, 2), 1, 0, 1, 1, 90_000.0),
    ]
    result = run("feed_delivery_health", order_updates=feed)
    assert_same_rows(result, [("order_updates", *row) for row in expected])


def test_price_history_ignores_unchanged_and_invalid_prices(run):
    times = [START + timedelta(days=n) for n in range(4)]
    updates = [
        (n, times[n], times[n], 1, price)
        for n, price in enumerate([5.0, 0.0, 5.0, 6.0])
    ]
    expected = [(1, times[0], times[3], False, 5.0), (1, times[3], None, True, 6.0)]
    assert_same_rows(run("product_price_history", price_updates=updates), expected)


def test_order_totals_round_after_summing_and_include_orphan_items(run):
    items = [item(subtotal=0.004), item(subtotal=0.004), item(subtotal=-5.0)]
    assert_same_rows(run("gold_order_totals", shop_order_items=items), [(1, 0.01)])


def test_order_book_uses_latest_update_per_day(run):
    jan_1, jan_3 = date(2025, 1, 1), date(2025, 1, 3)
    order_book = run(
        "daily_order_book",
        shop_orders=[
            order(1, status="held "),
            order(1, status="HELD"),
            order(2, status=None),
        ],
        shop_order_items=[item(1, subtotal=1.0), item(3, subtotal=nan)],
        order_updates=[
            update(1, 0, "I", order(3, status="PLACED")),
            update(2, 5, "U", order(3, status="HELD")),
            update(3, 2 * 24 * 60, "U", order(3, status="PAID")),
            update(4, 2 * 24 * 60, "D", (2, None, None, None)),
        ],
    )
    expected = [(jan_1, "HELD", 2, nan), (jan_1, None, 1, 0.0)]
    assert_same_rows(
        order_book, [*expected, (jan_3, "HELD", 1, 1.0), (jan_3, "PAID", 1, nan)]
    )


def test_each_item_maps_to_one_fact_row_with_unknown_member_fallback(run, lake):
    facts = run(
        "star_schema_load",
        lake,
        shop_categories=[(1, None, "Rugs"), (1, 1, "Mats")],
        shop_products=[product(1), product(1), product(2)],
        shop_customers=[customer(-1)],
        shop_orders=[
            order(1, customer=-1),
            order(1, date(2025, 1, 1)),
            order(2, customer=9),
        ],
        shop_order_items=[item(1), item(1), item(2, product=9), item(9)],
    )
    matched_row = (1, 20240305, -2, -1, "Mats")
    assert_same_rows(
        facts.select(
            "order_item_order_id",
            "date_key",
            "customer_key",
            "customer_id",
            "category_name",
        ),
        [
            matched_row,
            matched_row,
            (2, 20240305, -1, None, None),
            (9, -1, -1, None, "Mats"),
        ],
    )
    assert [lake.read(table).count() for table in star.DIMENSION_TABLES.values()] == [
        367,
        2,
        3,
    ]

    lake.rewrite(
        "gold/dim_product", lake.read("gold/dim_product").filter("product_key > 0")
    )
    with pytest.raises(star.ReferentialIntegrityError, match="product_key"):
        star.validate_referential_integrity(lake)

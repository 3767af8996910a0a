"""Test graph and market basket jobs against brute-force results. All customer data is synthetic."""

from tests import brute_force
from tests.support import assert_same_rows, customer, fetch_sql_rows
from tillworks.analytics import jobs


def test_accounts_are_linked_transitively_by_email_and_address(spark, dataset):
    address = {"street": "1 Elm Row", "zipcode": "00120"}
    customers = [
        customer(9, email="a@x.example"),
        customer(4, email=" A@X.example", **address),
        customer(7, first=" ADA", email="b@x.example", **address),
        customer(7, email="c@x.example"),
        customer(5, email="c@x.example"),
        customer(5, email="c@x.example"),
        *(
            customer(customer_id, email="nobody@unknown.invalid")
            for customer_id in (10, 11)
        ),
        *(
            customer(customer_id, email="none", street=" ", zipcode="1")
            for customer_id in (12, 13)
        ),
        customer(14, first="Ada Q", last="uill", email="", **address),
        customer(15, first=None, email="a@x.example"),
    ]
    assert_same_rows(
        jobs.customer_identity_groups(spark, dataset(shop_customers=customers).folder),
        [(customer_id, 4, 4) for customer_id in (4, 5, 7, 9)]
        + [(n, n, 1) for n in range(10, 15)],
    )


def test_copurchase_rank(spark, messy_dir):
    query = "SELECT order_item_order_id, order_item_product_id FROM silver_order_items"
    baskets = brute_force.group_by_key(fetch_sql_rows(messy_dir, query)).values()
    expected = brute_force.page_rank(brute_force.frequent_pairs(baskets, 3), steps=20)
    assert len(expected) > 10
    assert_same_rows(jobs.product_copurchase_rank(spark, messy_dir), expected)


def test_frequent_category_sets(spark, messy_dir):
    query = """
        SELECT order_item_order_id, product_category_id
        FROM silver_order_items
        JOIN silver_products ON product_id = order_item_product_id
    """
    baskets = brute_force.group_by_key(fetch_sql_rows(messy_dir, query)).values()
    expected = [
        (",".join(map(str, itemset)), len(itemset), count, count / len(baskets))
        for itemset, count in brute_force.frequent_sets(baskets, 10).items()
    ]
    assert len(expected) > 10
    assert_same_rows(jobs.frequent_category_sets(spark, messy_dir), expected)

"""Test data masking, sample extracts and erasure. All emails and secrets are dummy values."""

from collections import Counter
from math import sqrt
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    customer,
    item,
    order,
    product,
    collect_rows,
    fetch_sql_rows,
    stopping_at_write,
    update,
)
from tillworks.changes.jobs import customer_address_history
from tillworks.plans.jobs import gold_load, sales_detail_table, star_schema_load
from tillworks.privacy import copies, erasure, jobs
from tillworks.quality.jobs import quarantine_load
from tillworks.sources.dataset import Dataset


def test_tokens_match_only_for_same_normalized_email_and_secret(spark, dataset):
    emails = ["ada@shop.example", " ADA@shop.example ", "bo@shop.example", "  "]
    customers = [
        customer(n, email=email, zipcode="00120"[n:]) for n, email in enumerate(emails)
    ]
    data_dir = dataset(shop_customers=customers).folder

    def collect_masked_rows(secret):
        return sorted(
            jobs.customer_masked_copy(spark, data_dir, secret=secret).collect()
        )

    ada, ada_duplicate, bo, blank = rows = collect_masked_rows("one")
    assert ada.email_token == ada_duplicate.email_token != bo.email_token
    assert blank.email_token is None
    assert [row.zip_prefix for row in rows] == ["001", "012", "120", "20"]
    assert collect_masked_rows("one") == rows
    assert collect_masked_rows("two")[0].email_token != ada.email_token


def test_masking_requires_secret_for_persistent_lake(spark, dataset, lake):
    with pytest.raises(ValueError, match=jobs.SECRET_VARIABLE):
        jobs.customer_masked_copy(spark, dataset().folder, lake)


def test_extract_contains_each_row_of_sampled_customers_once(spark, messy_dir, lake):
    raw = Dataset(spark, messy_dir).raw
    extract = copies.extract_customers(raw, lake, fraction=0.5)
    sampled_ids = {row.customer_id for row in extract.customer.collect()}
    assert sampled_ids and None not in sampled_ids

    customers = [row for row in collect_rows(raw.customer) if row[0] in sampled_ids]
    orders = [row for row in collect_rows(raw.orders) if row[2] in sampled_ids]
    order_ids = brute_force.group_by_key(
        (row[2], row[0]) for row in orders if row[0] is not None
    )
    all_order_ids = set().union(*order_ids.values())
    items = [row for row in collect_rows(raw.order_items) if row[1] in all_order_ids]
    assert_same_rows(extract.customer, customers)
    assert_same_rows(extract.orders, orders)
    assert_same_rows(extract.order_items, items)

    id_counts = Counter(row[0] for row in customers)
    order_counts = Counter(row[2] for row in orders)
    assert_same_rows(
        copies.rows_per_customer(extract),
        [
            (
                c,
                id_counts[c],
                order_counts[c],
                sum(row[1] in order_ids[c] for row in items),
            )
            for c in sampled_ids
        ],
    )


def test_extract_samples_ten_percent_of_customers(spark, samples):
    data_dir = str(samples / "sf0.01")
    [(count,)] = fetch_sql_rows(
        data_dir, "SELECT count(DISTINCT customer_id) FROM raw_customer"
    )
    sample_size = jobs.customer_sample_extract(spark, data_dir).count()
    assert abs(sample_size - count / 10) <= 1.2 * sqrt(count) + 1


@pytest.mark.parametrize(
    "write", [None, 7, 11], ids=["whole", "in tables", "before feed"]
)
def test_erasure_removes_closed_accounts_and_keeps_their_orders(
    spark, dataset, lake, write
):
    change_feed = [
        update(1, 0, "U", customer(1)),
        update(2, 0, "D", customer(1)),
        update(3, 0, "D", customer(2)),
        update(4, 1, "I", customer(2)),
        update(5, 0, "D", customer(None)),
    ]
    data = dataset(
        shop_customers=[
            customer(1),
            customer(1, email=None),
            customer(2),
            customer(None),
        ],
        shop_orders=[order(1, customer=1), order(2, customer=2)],
        customer_updates=change_feed,
    )
    if write is None:
        audit_df = jobs.customer_erasure(spark, data.folder, lake)
    else:
        with stopping_at_write(write), pytest.raises(SimulatedCrash):
            jobs.customer_erasure(spark, data.folder, lake)
        audit_df = erasure.erase_closed_accounts(lake)

    assert collect_rows(audit_df) == [(1, 2, 2, 1)]
    assert_same_rows(lake.read(erasure.CUSTOMERS_TABLE), [customer(2), customer(None)])
    assert_same_rows(lake.read(erasure.FEED_TABLE), change_feed[2:])
    expected_orders = [order(1, customer=None), order(2, customer=2)]
    assert_same_rows(lake.read(erasure.ORDERS_TABLE), expected_orders)

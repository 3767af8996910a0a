"""Test distributed operators against brute-force results on random data with key skew."""

import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate
from math import nan

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    DAY,
    START,
    assert_same_rows,
    get_executed_plan,
    create_df,
    collect_rows,
)
from tillworks.operators.changes import compare_snapshots
from tillworks.operators.graphs import connected_components, page_rank
from tillworks.operators.itemsets import frequent_itemsets
from tillworks.operators.joins import as_of_join, count_by, lookup_join
from tillworks.operators.pairs import Baskets
from tillworks.operators.ranking import (
    exact_quantiles,
    with_running_totals,
    top_per_group,
)
from tillworks.operators.sequences import with_next, with_previous, with_session_start
from tillworks.session import settings

BASKET_ITEMS_SCHEMA = "basket bigint, item bigint"


@pytest.fixture
def chance() -> random.Random:
    return random.Random(7)


@pytest.fixture
def many_partitions(spark):
    """Prevent AQE from coalescing the small test data into one partition."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def random_skewed_key(rng: random.Random, num_keys: int) -> int:
    return 0 if rng.random() < 1 / 3 else rng.randrange(num_keys)


def random_basket_items(rng: random.Random, baskets: int, items: int, rows: int):
    records = [
        (random_skewed_key(rng, baskets), random_skewed_key(rng, items) - 2)
        for _ in range(rows)
    ]
    return records, brute_force.group_by_key(records).values()


def test_lookup_join_splits_skewed_partition_against_aggregated_table(spark):
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "rand(1) AS x"
    )
    lookup_df = count_by(
        spark.range(2000).selectExpr("id % 1000 AS key"), "key", name="copies"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(
            lookup_join(df, lookup_df, "key").agg(F.sum("x"))
        )
        assert "skew=true" not in get_executed_plan(
            df.join(lookup_df, "key").agg(F.sum("x"))
        )


def test_as_of_join_returns_latest_value_on_or_before_date(spark, chance):
    def random_key_and_day():
        return random_skewed_key(chance, 12), DAY + timedelta(days=chance.randrange(20))

    history = {random_key_and_day(): chance.randrange(100) for _ in range(40)}
    rows = [random_key_and_day() for _ in range(300)] + [(None, DAY)]

    def get_price_as_of(key, day):
        prior_changes = [
            change for change in history if change[0] == key and change[1] <= day
        ]
        return history[max(prior_changes)] if prior_changes else None

    prices_df = create_df(
        spark, "key int, day date, price int", [(*k, v) for k, v in history.items()]
    )
    result_df = as_of_join(
        create_df(spark, "key int, day date", rows), prices_df, "key", "day", "price"
    )
    assert_same_rows(result_df, [(*row, get_price_as_of(*row)) for row in rows])


def test_running_totals_span_range_partitions(spark, chance, many_partitions):
    rows = [(row_id, random_skewed_key(chance, 50)) for row_id in range(500)]
    result_df, totals = with_running_totals(
        create_df(spark, "id int, value bigint", rows),
        [F.desc("value"), "id"],
        {"place": F.lit(1), "so_far": F.col("value")},
    )
    rows.sort(key=lambda row: -row[1])
    running_sums = list(accumulate(value for _, value in rows))
    assert_same_rows(
        result_df, [(*row, n + 1, running_sums[n]) for n, row in enumerate(rows)]
    )
    assert totals == {"place": 500, "so_far": running_sums[-1]}


@pytest.mark.parametrize("count", [0, 1, 203])
def test_quantile_boundaries_are_exact(spark, chance, many_partitions, count):
    rows = [(random_skewed_key(chance, 9), chance.uniform(-5, 5)) for _ in range(count)]
    bounds = exact_quantiles(
        create_df(spark, "a int, b double", rows), {c: F.col(c) for c in "ab"}, 5
    )
    for position, name in enumerate("ab"):
        values = sorted(row[position] for row in rows)
        assert bounds[name] == [
            values[(q * count - 1) // 5] for q in range(1, 5) if values
        ]


def test_top_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(0, 1000, 1, 4).selectExpr("id % 2 AS parity", "id")
    top_df = top_per_group(df, ["parity"], [F.desc("id")], 2, "place")
    assert ", 2, Partial" in get_executed_plan(top_df)
    assert_same_rows(top_df, [(0, 998, 1), (0, 996, 2), (1, 999, 1), (1, 997, 2)])


@pytest.mark.parametrize(("operator", "step"), [(with_previous, -1), (with_next, 1)])
def test_lag_and_lead_span_time_buckets(spark, chance, operator, step):
    events = sorted(
        (
            random_skewed_key(chance, 40),
            START + timedelta(minutes=15 * chance.randrange(80)),
            row_id,
        )
        for row_id in range(600)
    )
    by_position = dict(enumerate(events))

    def get_adjacent_id(position, key):
        adjacent_event = by_position.get(position + step)
        return (
            adjacent_event[2] if adjacent_event and adjacent_event[0] == key else None
        )

    events_df = create_df(
        spark, "key int, time timestamp_ntz, id int", chance.sample(events, 600)
    )
    assert_same_rows(
        operator(events_df, "key", ["time", "id"], F.col("id"), "neighbour"),
        [
            (*event, get_adjacent_id(position, event[0]))
            for position, event in by_position.items()
        ],
    )


def test_sessions_continue_until_inactivity_gap_is_exceeded(spark, chance):
    gap = timedelta(minutes=30)
    events = sorted(
        (
            random_skewed_key(chance, 8),
            START + timedelta(seconds=600 * chance.randrange(400) + n % 2),
        )
        for n in range(900)
    )
    expected = []
    for key, time in events:
        same_session = (
            expected and expected[-1][0] == key and time - expected[-1][1] <= gap
        )
        expected.append((key, time, expected[-1][2] if same_session else time))

    events_df = create_df(spark, "key int, time timestamp_ntz", events)
    assert_same_rows(
        with_session_start(events_df, "key", "time", gap, "start"), expected
    )


def test_connected_components_on_chain_star_and_random_edges(spark, chance):
    chain = chance.sample(range(1000, 1300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2999, leaf) for leaf in range(2000, 2200)),
        (5000, 5000),
    ]
    edges += [
        (chance.randrange(-50, 200), chance.randrange(-50, 200)) for _ in range(150)
    ]
    expected = [
        (node, root) for node, root in brute_force.roots(edges).items() if node != root
    ]
    assert_same_rows(
        connected_components(create_df(spark, "a bigint, b bigint", edges)), expected
    )


def test_page_rank_equals_power_iteration(spark, chance):
    weights = {
        (random_skewed_key(chance, 20), 20 + n % 25): chance.randint(1, 9)
        for n in range(60)
    }
    weights[100, 101] = 4
    edges_df = create_df(
        spark, "a int, b int, weight int", [(*k, w) for k, w in weights.items()]
    )
    assert_same_rows(
        page_rank(edges_df, steps=7), brute_force.page_rank(weights, steps=7)
    )


@pytest.mark.parametrize(
    ("min_baskets", "wide"), [(1, 6), (2, 1), (3, 6), (3, 1000), (5, 4)]
)
def test_frequent_pairs_are_exact_for_any_basket_size_threshold(
    spark, chance, min_baskets, wide
):
    rows, transactions = random_basket_items(chance, baskets=70, items=30, rows=700)
    pair_counts = brute_force.frequent_pairs(transactions, min_baskets)
    baskets = Baskets(create_df(spark, BASKET_ITEMS_SCHEMA, rows), wide)

    assert baskets.count() == len(transactions)
    assert dict(collect_rows(baskets.per_item())) == Counter(
        i for items in transactions for i in items
    )
    assert_same_rows(
        baskets.frequent_pairs(min_baskets), [(*k, n) for k, n in pair_counts.items()]
    )


def test_large_baskets_are_counted_without_enumerating_pairs(spark):
    """Enumerating the pairs in these two baskets would produce 40 billion rows."""
    large_df = spark.range(400_000).selectExpr("id % 2 AS basket", "id div 2 AS item")
    df = large_df.union(
        create_df(spark, BASKET_ITEMS_SCHEMA, [(7, 5), (7, 199_999), (7, 200_000)])
    )
    assert collect_rows(Baskets(df).frequent_pairs(3)) == [(5, 199_999, 3)]


def test_frequent_itemsets_of_every_size(spark, chance):
    rows, transactions = random_basket_items(chance, baskets=60, items=9, rows=500)
    rows += [(0, rare_item) for rare_item in range(100, 400)]
    expected = [
        (list(items), n)
        for items, n in brute_force.frequent_sets(transactions, 5).items()
    ]
    assert max(len(itemset) for itemset, _ in expected) > 3
    assert_same_rows(
        frequent_itemsets(create_df(spark, BASKET_ITEMS_SCHEMA, rows), 5), expected
    )


def test_snapshots_are_compared_as_multisets(spark):
    old = [(1, None), (2, nan), (3, 1.0), (3, 1.0), (4, 1.0), (5, 1.0), (5, 2.0)]
    new = [(1, None), (2, nan), (3, 1.0), (6, 1.0), (5, 2.0), (5, 2.0)]
    snapshots = (create_df(spark, "id int, value double", rows) for rows in (old, new))
    assert_same_rows(
        compare_snapshots(*snapshots, "id"),
        [
            (3, "changed", 2, 1),
            (4, "removed", 1, 0),
            (5, "changed", 2, 2),
            (6, "added", 0, 1),
        ],
    )

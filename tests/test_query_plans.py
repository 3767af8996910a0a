"""Test physical plans when no table is small enough to broadcast, as on a large cluster."""

import re
from unittest.mock import patch

import pytest

from tillworks import scratch
from tillworks.analytics import customers, products, revenue
from tillworks.changes import histories
from tillworks.plans import detail, silver
from tillworks.quality import amounts, keys, profile
from tillworks.session import settings
from tillworks.sources.dataset import Dataset
from tillworks.sources.lake import Lake
from tillworks.sources.warehouse import Warehouse

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "Python|Pandas|Cartesian|NestedLoop|SinglePartition|Broadcast"
)

QUERIES = {
    "sales_detail": detail.sales_detail,
    "department_rollup": revenue.department_rollup,
    "category_growth": revenue.category_growth,
    "ticket_rollup": revenue.ticket_rollup,
    "top_per_category": products.top_per_category,
    "cohort_retention": customers.cohort_retention,
    "reconciliation": amounts.revenue_reconciliation,
    "orphans": keys.orphans,
    "column_profile": profile.column_profile,
}


@pytest.fixture(scope="module")
def data(spark, sample_dir):
    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with settings(spark, no_broadcast_conf):
        yield Dataset(spark, sample_dir)


@pytest.fixture(scope="module")
def stored_shop(spark, data):
    return silver.load(data.raw, Warehouse(Lake.scratch(spark)))


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_plans_contain_no_unscalable_operators(stored_shop, name):
    """Check the plans of both the final result and any materialized intermediate tables."""
    with patch.object(scratch, "_store", wraps=scratch._store) as store:
        result_df = QUERIES[name](stored_shop)
    for df in [result_df, *(call.args[0] for call in store.call_args_list)]:
        assert not UNSCALABLE_OPERATOR_PATTERN.findall(get_physical_plan(df))


def test_validation_filters_are_pushed_down_without_shuffle(data):
    plan = get_physical_plan(data.clean.order_items)
    assert "GreaterThan(order_item_quantity,0)" in plan
    assert "Exchange" not in plan


def test_status_transitions_do_not_partition_by_order_id_alone(data):
    plan = get_physical_plan(histories.compute_status_transitions(data.order_updates))
    assert not re.findall(r"hashpartitioning\(order_id#\d+L, \d+\)", plan)


def test_sales_detail_limits_string_columns_in_shuffles(spark, samples, lake):
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "8k"}
    with settings(spark, broadcast_conf), patch.object(
        lake, "_save", wraps=lake._save
    ) as save:
        detail.store(Dataset(spark, str(samples / "sf0.1")).clean, lake)
        execution = save.call_args.args[0]._jdf.queryExecution()
        plan = spark._jvm.PythonSQLUtils.explainString(execution, "formatted")
    exchanges = re.findall(r"\) Exchange\nInput (.*order_item_id.*)", plan)
    assert [
        sorted(re.findall(r"\w+_name|order_status", columns)) for columns in exchanges
    ] == [
        [],
        ["product_name"],
        ["full_name", "order_status", "product_name"],
    ]

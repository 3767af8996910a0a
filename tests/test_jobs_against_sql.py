"""Test every job that can be expressed in SQL against its reference query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from tillworks import specs
from tillworks.catalog import JOBS

STATEMENTS = {
    name: specs.statement(name) for name in JOBS if name in specs.SPEC_NAMES
} | {
    "full_refresh": specs.statement("full_refresh", from_exports=True),
    "sql_items_per_month_category": specs.statement("gold_items_per_month_category"),
    "stream_export_to_silver": specs.statement("silver_order_items", from_exports=True),
    "stream_items_per_month_category": specs.statement("gold_items_per_month_category"),
}

# Duplicate ids fan out in the wide table's joins, producing millions of rows on the messy dataset.
MESSY_SHOP_JOBS = [name for name in STATEMENTS if name != "sales_detail_table"]
SAMPLE_SHOP_JOBS = [
    "bronze_load",
    "silver_load",
    "gold_load",
    "full_refresh",
    "sales_detail_table",
]
CASES = [("messy", name) for name in MESSY_SHOP_JOBS] + [
    ("sample", name) for name in SAMPLE_SHOP_JOBS
]


@pytest.fixture(scope="module")
def comparisons(request, spark, messy_dir, sample_dir):
    """Run the selected cases concurrently, since one small job leaves most cores idle."""

    def compare(shop: str, name: str) -> int:
        data_dir = messy_dir if shop == "messy" else sample_dir
        return assert_matches_sql(
            JOBS[name](spark, data_dir), data_dir, STATEMENTS[name]
        )

    selected = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            (case["shop"], case["name"]): pool.submit(compare, **case)
            for case in selected
        }


@pytest.mark.parametrize(("shop", "name"), CASES)
def test_job_matches_reference_sql(comparisons, shop, name):
    assert comparisons[shop, name].result() > 0

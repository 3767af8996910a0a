"""Tests that every job succeeds on an empty dataset and on one with extreme values."""

import random
from datetime import date, datetime
from math import inf, nan

from tests.messy import generate_messy_tables
from tests.support import write_dataset
from tillworks.catalog import JOBS
from tillworks.session import run_concurrently

# All values, including the garbled strings, are synthetic.
EXTREME_VALUES = {
    float: (nan, inf, -inf, 1.7e308, 1e12, 5e-324),
    date: (date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)),
    datetime: (datetime(1, 1, 1), datetime(1970, 1, 1), datetime(9999, 12, 31, 23, 59)),
    str: ("\0", "%/=\\", "\U0001f9fa" * 300),
}

# Expected row counts for jobs that return one row per table, column or check.
FIXED_ROW_COUNTS = {
    "bronze_load": 6,
    "silver_load": 6,
    "gold_load": 7,
    "incremental_refresh": 9,
    "database_publish": 13,
    "full_refresh": 19,
    "rule_violation_counts": 22,
    "column_profile": 30,
}


def collect_job_row_counts(spark, data_dir: str) -> dict[str, int | str]:
    """Run all jobs concurrently and return each job's row count, or its error message on failure."""

    def count_job_rows(job_name: str) -> int | str:
        try:
            return JOBS[job_name](spark, data_dir).toArrow().num_rows
        except Exception as error:
            return str(error)[:500]

    return dict(zip(JOBS, run_concurrently(spark, count_job_rows, JOBS)))


def test_all_jobs_handle_empty_dataset(spark, tmp_path):
    assert (
        collect_job_row_counts(spark, write_dataset(tmp_path))
        == dict.fromkeys(JOBS, 0) | FIXED_ROW_COUNTS
    )


def test_all_jobs_handle_extreme_values(spark, tmp_path):
    def inject_extreme_values(row: tuple) -> tuple:
        """Inject extreme values, seeding by row content so duplicate change events stay identical."""
        rng = random.Random(repr(row))
        return tuple(
            (
                rng.choice(EXTREME_VALUES.get(type(value), [value]))
                if rng.random() < 0.1
                else value
            )
            for value in row
        )

    tables = {
        name: map(inject_extreme_values, rows[::3])
        for name, rows in generate_messy_tables(seed=3).items()
    }
    counts = collect_job_row_counts(spark, write_dataset(tmp_path, **tables))
    assert {
        name: error for name, error in counts.items() if isinstance(error, str)
    } == {}

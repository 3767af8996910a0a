"""Tests that streams match batch results despite out-of-order data and micro-batch failures."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.messy import generate_messy_tables
from tests.support import (
    START,
    assert_matches_sql,
    assert_same_rows,
    crashing_after_save,
    order,
    collect_rows,
    run_sql,
    stopping_at_write,
    update,
    write_table,
)
from tillworks import specs
from tillworks.plans import bronze, silver
from tillworks.sources.dataset import SCHEMAS, Dataset
from tillworks.sources.warehouse import Warehouse
from tillworks.streaming import alerts, ingest, jobs, reports
from tillworks.streaming.live import FILE_STREAM, TABLE_STREAMS, build_landing_stream

MINUTES_PER_DAY = 24 * 60

# Maps each stream to its output table and the SQL spec that defines the expected rows.
STREAM_OUTPUTS = {
    "lines_to_silver": ("silver/order_items", "silver_order_items"),
    "items_per_month_category": (reports.ITEMS_TABLE, "gold_items_per_month_category"),
    "large_cancellations": (alerts.CANCELLATIONS_TABLE, "stream_large_cancellations"),
    "current_orders": (ingest.CURRENT_ORDERS_TABLE, "stream_current_orders"),
    "hourly_status_counts": (
        reports.HOURLY_COUNTS_TABLE,
        "stream_hourly_status_counts",
    ),
    "unpaid_orders": (alerts.UNPAID_TABLE, "stream_unpaid_orders"),
    "order_bursts": (alerts.BURSTS_TABLE, "stream_order_bursts"),
}


@pytest.fixture
def deliver(lake, tmp_path_factory):
    """Return a helper that writes rows to one landing file and runs the named stream on it."""
    landing_dir = tmp_path_factory.mktemp("landing")
    writers = {}

    def write_and_process(name: str, rows: list[tuple]) -> None:
        path = landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
        write_table(path, SCHEMAS[TABLE_STREAMS[name][0]], rows)
        if name not in writers:
            writers[name] = build_landing_stream(name, str(landing_dir), lake)
        writers[name].trigger(availableNow=True).start().awaitTermination()

    return write_and_process


@pytest.mark.parametrize("name", TABLE_STREAMS)
def test_stream_matches_batch_after_reordering_and_crash(
    spark, messy_dir, lake, deliver, name
):
    if name in ("items_per_month_category", "large_cancellations"):
        silver.load(Dataset(spark, messy_dir).raw, Warehouse(lake))
    rows = generate_messy_tables(seed=1)[TABLE_STREAMS[name][0]]
    random.Random(3).shuffle(rows)
    table, spec = STREAM_OUTPUTS[name]

    deliver(name, rows[0::3])
    with crashing_after_save(table), pytest.raises(StreamingQueryException):
        deliver(name, rows[1::3])
    deliver(name, rows[2::3])

    query = specs.statement(spec, from_exports=name == "lines_to_silver")
    columns = run_sql(messy_dir, query).column_names
    assert assert_matches_sql(lake.read(table).select(columns), messy_dir, query) > 0


def test_replayed_feed_does_not_duplicate_alerts(spark, messy_dir, lake, deliver):
    silver.load(Dataset(spark, messy_dir).raw, Warehouse(lake))
    feed = generate_messy_tables(seed=1)["order_updates"]
    deliver("large_cancellations", feed * 3)
    files_before = set(lake.read(alerts.CANCELLATIONS_TABLE).inputFiles())
    deliver("large_cancellations", feed)

    result = lake.read(alerts.CANCELLATIONS_TABLE)
    assert files_before == set(result.inputFiles())
    assert result.count() == result.select("update_id").distinct().count() > 0


def test_replay_raises_if_it_would_double_count(spark, messy_dir, lake):
    lake.replace(reports.ITEMS_TABLE, spark.range(1))
    with pytest.raises(ValueError, match="already"):
        jobs.stream_items_per_month_category(spark, messy_dir, lake)


def test_export_files_are_ingested_exactly_once(lake, tmp_path):
    exports = {"monday": "1|2024-03-05|1|DELIVERED\n2||1", "tuesday": "3|2024-03-05|1"}
    for day, lines in exports.items():
        export_dir = tmp_path / "landing" / day
        export_dir.mkdir(parents=True)
        (export_dir / "orders.csv").write_text(lines)
        writer = build_landing_stream(FILE_STREAM, str(export_dir.parent), lake)
        writer.trigger(availableNow=True).start().awaitTermination()

    assert bronze.stored(lake).orders.count() == 3
    assert_same_rows(silver.stored(lake).orders, [order(1), order(3, status=None)])


def test_retry_of_applied_but_uncommitted_batch_is_idempotent(lake, deliver):
    late_update = update(3, 0, "U", order(), delay=timedelta(hours=24, microseconds=1))
    deliver("hourly_status_counts", [update(1, 0, "I", order()), late_update])
    with stopping_at_write(5), pytest.raises(StreamingQueryException):
        deliver(
            "hourly_status_counts", [update(2, 59, "U", order(), timedelta(hours=24))]
        )
    deliver("hourly_status_counts", [update(1, 0, "I", order()), late_update])

    assert collect_rows(lake.read(reports.HOURLY_COUNTS_TABLE)) == [
        (START, "DELIVERED", 2)
    ]
    assert collect_rows(lake.read(reports.LATE_UPDATES_TABLE).select("update_id")) == [
        (3,)
    ]


def test_unpaid_alert_fires_as_feed_advances_and_clears_on_late_arriving_payment(
    lake, deliver
):
    def get_overdue_after(*updates):
        deliver("unpaid_orders", updates)
        return sorted(row.order_id for row in lake.read(alerts.UNPAID_TABLE).collect())

    inserts = [update(n, 0, "I", order(n, status="PLACED")) for n in (1, 2)]
    assert (
        get_overdue_after(*inserts, update(3, MINUTES_PER_DAY, "D", order(None))) == []
    )
    assert get_overdue_after(
        update(4, 30 * MINUTES_PER_DAY, "U", order(2, status="PAID"))
    ) == [1, 2]
    assert get_overdue_after(
        update(5, MINUTES_PER_DAY, "U", order(1, status=" paid"))
    ) == [2]


def test_late_order_merges_sessions_across_week_boundary(lake, deliver):
    def get_bursts_after(*minutes):
        """Ingest orders at minute offsets from a week boundary and return the bursts.

        Weeks begin on Thursday, one day after `START`.
        """
        deliver(
            "order_bursts",
            [update(m, MINUTES_PER_DAY + m, "I", order(m)) for m in minutes],
        )
        return lake.read(alerts.BURSTS_TABLE).select("first_at", "order_count")

    def to_event_time(minutes):
        return START + timedelta(days=1, minutes=minutes)

    assert_same_rows(get_bursts_after(-50, -20, 40, 41), [])
    assert_same_rows(get_bursts_after(10), [(to_event_time(-50), 5)])
    assert_same_rows(get_bursts_after(71, 102), [(to_event_time(-50), 6)])
    assert_same_rows(get_bursts_after(-80), [(to_event_time(-80), 7)])


def test_outlier_timestamp_does_not_mark_other_updates_late(lake, deliver):
    deliver("hourly_status_counts", [update(1, 0, "I", order(), timedelta(days=365))])
    old_update = update(3, -9000 * MINUTES_PER_DAY, "I", order())
    for _ in range(2):
        deliver(
            "hourly_status_counts", [update(2, 0, "I", order()), old_update, old_update]
        )

    expected = [(START, "DELIVERED", 1), (old_update[1], "DELIVERED", 1)]
    assert_same_rows(lake.read(reports.HOURLY_COUNTS_TABLE), expected)
    assert collect_rows(lake.read(reports.LATE_UPDATES_TABLE).select("update_id")) == [
        (1,)
    ]


@pytest.mark.parametrize(("name", "added"), [("unpaid_orders", 3), ("order_bursts", 1)])
def test_old_updates_do_not_rewrite_other_week_partitions(lake, deliver, name, added):
    def make_inserts(*days):
        minutes = (
            day * MINUTES_PER_DAY + minute for day in days for minute in range(3)
        )
        return [
            update(minute, minute, "I", order(minute, status="PLACED"))
            for minute in minutes
        ]

    deliver(name, make_inserts(0, 20, 40, 42))
    before = lake.read(STREAM_OUTPUTS[name][0])
    rows_before = set(before.collect())
    files_before = set(before.inputFiles())
    deliver(name, make_inserts(-20_000))
    after = lake.read(STREAM_OUTPUTS[name][0])
    assert len(files_before) >= 3 and files_before < set(after.inputFiles())
    assert (
        rows_before < set(after.collect()) and after.count() == len(rows_before) + added
    )


def test_multi_week_session_extends_at_both_ends(lake, deliver):
    def get_burst_sizes_after(minutes):
        deliver("order_bursts", [update(m, m, "I", order(m)) for m in minutes])
        return sorted(
            row.order_count for row in lake.read(alerts.BURSTS_TABLE).collect()
        )

    end = 25 * MINUTES_PER_DAY
    assert get_burst_sizes_after(
        [*range(0, end, 30), end + 60, end + 61, end + 62]
    ) == [3, 1200]
    assert get_burst_sizes_after([-30]) == [3, 1201]
    assert get_burst_sizes_after([end, end + 30]) == [1206]

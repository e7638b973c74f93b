"""Test that streaming results are independent of batch boundaries, arrival order, restarts and replayed batches."""

from __future__ import annotations

import random
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from salesmart.storage.files import create_text
from salesmart.storage.table import Table
from salesmart.streaming import customers, monitor, sales
from salesmart.streaming.runner import Trigger
from tests.comparing import collect_tuples
from tests.made_up import (
    customer,
    direct_sale,
    flat_sale,
    generate_dirty_feeds,
    write_feeds,
)

STREAMING_FEEDS = (
    "direct_sales",
    "reseller_type1_sales",
    "reseller_type2_sales",
    "direct_customers",
)


def write_feeds_in_batches(base_dir, in_time_order):
    """Write the dirty rows as three files per streaming feed, yielding the feed directory after the first and last."""
    feed_rows = generate_dirty_feeds()
    for name in STREAMING_FEEDS:
        random.Random(2).shuffle(feed_rows[name])
        if in_time_order:
            feed_rows[name].sort(key=lambda row: row["delivered_at"])

    def get_batch(index):
        sizes = {name: len(feed_rows[name]) for name in STREAMING_FEEDS}
        return {
            name: feed_rows[name][size * index // 3 : size * (index + 1) // 3]
            for name, size in sizes.items()
        }

    yield write_feeds(base_dir, **{**feed_rows, **get_batch(0)})
    write_feeds(base_dir, **get_batch(1))
    yield write_feeds(base_dir, **get_batch(2))


def delete_last_checkpoint_commit(output_dir):
    """Simulate a crash after the sink writes a batch but before Spark commits it to the checkpoint."""
    (commits_dir,) = output_dir.glob("*/progress/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "job",
    [sales.ingest_raw_sales, sales.maintain_live_fact, monitor.monitor_deliveries],
)
def test_stream_without_input_files_returns_empty_table(spark, tmp_path, job):
    assert job(spark, str(tmp_path)).isEmpty()


def test_running_stream_picks_up_files_as_they_arrive(spark, tmp_path):
    def wait_until(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    feed_dir = write_feeds(tmp_path / "feeds", direct_sales=[direct_sale(1)])
    table = Table(spark, str(tmp_path / "sale_versions"))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            sales.capture_sale_changes,
            spark,
            feed_dir,
            str(tmp_path),
            Trigger(interval="1 second"),
        )
        try:
            wait_until(lambda: table.exists() and table.read().count() == 1)
            write_feeds(
                tmp_path / "feeds",
                direct_sales=[direct_sale(1, at="2024-01-01", qty=2)],
            )
            wait_until(lambda: table.read().count() == 2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_tuples(table.read(), "version", "qty") == [(1, 1), (2, 2)]


def test_daily_revenue_recovers_from_failure_between_ledger_and_totals_commits(
    spark, tmp_path, monkeypatch
):
    def fail_on_totals_commit(session, path, text):
        if "daily_revenue/versions" in path:
            raise OSError("Stopped for the test")
        create_text(session, path, text)

    feed_dir = write_feeds(tmp_path, direct_sales=[direct_sale(1)])
    output_dir = str(tmp_path / "output")
    sales.maintain_daily_revenue(spark, feed_dir, output_dir)
    write_feeds(
        tmp_path,
        direct_sales=[direct_sale(1, at="2024-01-01", day="n/a", amount=5.0, qty=3)],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr("salesmart.storage.files.create_text", fail_on_totals_commit)
        sales.maintain_daily_revenue(spark, feed_dir, output_dir)
    assert collect_tuples(
        sales.maintain_daily_revenue(spark, feed_dir, output_dir)
    ) == [(0, None, 1, 3, 5)]


def test_sale_waits_for_late_arriving_customer_until_one_week_timeout(spark, tmp_path):
    def run_batch(**feed_rows):
        held_df = customers.track_late_arriving_customers(
            spark, write_feeds(tmp_path, **feed_rows), str(tmp_path / "output")
        )
        return dict(collect_tuples(held_df, "transaction_id", "status"))

    sale_rows = [
        direct_sale(customer_id, at="2023-03-01", buyer=customer_id)
        for customer_id in (1, 2, 3)
    ]
    assert run_batch(
        direct_sales=sale_rows, direct_customers=[customer(1, "2023-03-01")]
    ) == {2: "waiting", 3: "waiting"}
    assert run_batch(direct_customers=[customer(2, "2023-03-08")]) == {
        2: "arrived",
        3: "waiting",
    }
    assert run_batch(direct_customers=[customer(3, "2023-03-08T00:00:01")]) == {
        2: "arrived",
        3: "timed_out",
    }


def make_reseller_buyer_feeds(numbers, at):
    return {
        "reseller_type1_sales": [
            flat_sale(7, n, at=at, email=f"{n}@example.test") for n in numbers
        ]
    }


def make_late_customer_feeds(numbers, at):
    sale_rows = [direct_sale(n, at="2023-03-01", buyer=n) for n in numbers]
    return {
        "direct_sales": sale_rows,
        "direct_customers": [customer(n, at) for n in numbers],
    }


@pytest.mark.parametrize(
    ("job", "rows", "tables"),
    [
        (
            partial(sales.maintain_daily_revenue, ids_per_block=10),
            make_reseller_buyer_feeds,
            ["daily_revenue/ledger"],
        ),
        (
            customers.maintain_reseller_customers,
            make_reseller_buyer_feeds,
            ["reseller_customers"],
        ),
        (
            customers.track_late_arriving_customers,
            make_late_customer_feeds,
            ["held_sales", "held_sales/known_customers"],
        ),
    ],
)
def test_single_sale_batch_rewrites_one_partition(spark, tmp_path, job, rows, tables):
    def run_and_get_folders(numbers, at):
        job(spark, write_feeds(tmp_path / "feeds", **rows(numbers, at)), str(tmp_path))
        return [
            set(Table(spark, str(tmp_path / name)).version().folders) for name in tables
        ]

    initial_folders = run_and_get_folders(range(100), "2023-03-03")
    for name, before, after in zip(
        tables, initial_folders, run_and_get_folders([55], "2023-03-04"), strict=True
    ):
        assert len(before) >= 10 and len(before - after) == len(after - before) == 1
        assert Table(spark, str(tmp_path / name)).read().count() == 100

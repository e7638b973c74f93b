"""Schema validation for streaming input files, skipping those already processed.

A file source's checkpoint logs each micro-batch's files in `sources/<source>/<batch>`, as JSON lines after a
version header. Every few batches the log is compacted into `<batch>.compact`, which includes all earlier entries.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import unquote, urlparse

from pyspark.sql import SparkSession

from salesmart.concurrency import run_concurrently
from salesmart.sources.feeds import FEED_COLUMNS, feed_schema
from salesmart.sources.file_checks import check_each_file, check_footers
from salesmart.storage.files import exists, list_names, read_text


def check_latest_files(spark: SparkSession, checkpoint_dir: str) -> None:
    """Validate the files most recently logged by each source. During a micro-batch, this covers that batch's files."""
    latest_uris = []
    for source_logs in _read_source_logs(spark, checkpoint_dir):
        entries = next(source_logs, [])
        latest_batch_id = max((entry["batchId"] for entry in entries), default=None)
        latest_uris += [
            entry["path"] for entry in entries if entry["batchId"] == latest_batch_id
        ]
    _check_by_feed(spark, latest_uris)


def check_pending_files(
    spark: SparkSession, checkpoint_dir: str, feed_dir: str, feed_names: Iterable[str]
) -> None:
    """Validate the files in the given feeds that the stream has not yet ingested."""
    log_entries = (
        entry
        for source_logs in _read_source_logs(spark, checkpoint_dir)
        for entries in source_logs
        for entry in entries
    )
    ingested_paths = {urlparse(entry["path"]).path for entry in log_entries}
    pending_uris = []
    for name in feed_names:
        if exists(spark, path := f"{feed_dir}/{name}.parquet"):
            input_uris = spark.read.schema(feed_schema(name)).parquet(path).inputFiles()
            pending_uris += [
                uri for uri in input_uris if urlparse(uri).path not in ingested_paths
            ]
    _check_by_feed(spark, pending_uris)


def _read_source_logs(
    spark: SparkSession, checkpoint_dir: str
) -> Iterator[Iterator[list[dict]]]:
    """Return one iterator per source over its parsed log files, from the latest back to the last compacted log."""

    def read_logs_newest_first(log_dir: str) -> Iterator[list[dict]]:
        log_names = [name for name in list_names(spark, log_dir) if name[0].isdigit()]
        for name in sorted(log_names, key=lambda name: -int(name.partition(".")[0])):
            yield [
                json.loads(line)
                for line in read_text(spark, f"{log_dir}/{name}").splitlines()[1:]
            ]
            if name.endswith(".compact"):
                return

    return (
        read_logs_newest_first(f"{checkpoint_dir}/sources/{source}")
        for source in list_names(spark, f"{checkpoint_dir}/sources")
    )


def _check_by_feed(spark: SparkSession, uris: list[str]) -> None:
    def check_feed_files(name: str, paths: list[str]) -> None:
        expected_schema = feed_schema(name)
        check_footers(spark, expected_schema, paths)
        check_each_file(spark, expected_schema, paths)

    paths_by_feed = {
        name: [unquote(uri) for uri in uris if f"/{name}.parquet" in uri]
        for name in FEED_COLUMNS
    }
    run_concurrently(
        spark,
        [
            partial(check_feed_files, name, paths)
            for name, paths in paths_by_feed.items()
            if paths
        ],
    )

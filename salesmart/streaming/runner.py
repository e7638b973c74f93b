"""Run streaming queries with their checkpoints stored alongside their output."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from salesmart.sources.feeds import FeedStreams
from salesmart.streaming.arrived_files import check_latest_files


@dataclass(frozen=True)
class Trigger:
    """Trigger and rate limit settings for a file-based streaming job.

    By default the job processes all available files and stops. When restarted with the same output
    directory, it resumes from its checkpoint. With an `interval` such as '5 minutes' it keeps running.
    `files_per_batch` limits the number of files read from each feed per micro-batch.
    """

    files_per_batch: int | None = None
    interval: str | None = None

    def streams(self, spark: SparkSession, feed_dir: str) -> FeedStreams:
        return FeedStreams(spark, feed_dir, self.files_per_batch)

    def run(self, writer: DataStreamWriter, output_path: str) -> None:
        """Start the query with its checkpoint in `<output_path>/progress` and wait for it to terminate."""
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", checkpoint_path(output_path))
            .trigger(**trigger_options)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def run_batches(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame], object],
        output_path: str,
        output_mode: str = "append",
    ) -> None:
        """Call `process_batch` on each micro-batch. It must be idempotent, as the last batch is replayed after a crash.

        If any file in a batch is missing a required column, the query fails before the batch is written.
        """

        def validate_and_process(batch: DataFrame, _batch_id: int) -> None:
            check_latest_files(stream_df.sparkSession, checkpoint_path(output_path))
            process_batch(batch)

        self.run(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(
                validate_and_process
            ),
            output_path,
        )


def checkpoint_path(output_path: str) -> str:
    return f"{output_path}/progress"


AVAILABLE_NOW = Trigger()

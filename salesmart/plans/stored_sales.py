"""A persisted snapshot of the latest version of each sale in a feed, so jobs need not re-rank its full history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from salesmart.functions.days import parse_utc_timestamp
from salesmart.operators.joins import anti_join, union_all
from salesmart.operators.pruning import build_batch_range_filter
from salesmart.operators.versions import get_high_water_mark, is_after, latest_per_key
from salesmart.sources.feeds import Feeds
from salesmart.storage.files import qualify_path
from salesmart.storage.scratch import materialize
from salesmart.storage.table import Table, TableVersion
from salesmart.warehouse.partitions import BY_MONTH_OF_DATE

STORED_SALES_SETTING = "spark.salesmart.storedSales"

_KEY = ("transaction_id", "agent_id")


class StoredSales:
    """A table at `path` with each sale's latest version up to a high-water mark, tagged with its source `feeds`."""

    def __init__(self, path: str, feeds: Feeds, versions: DataFrame):
        self.table = Table(feeds.spark, path, BY_MONTH_OF_DATE)
        self._origin = qualify_path(feeds.spark, feeds.folder)
        self._before = feeds.before
        self._versions = versions

    def mark(self) -> datetime | None:
        """Return the high-water mark (latest stored delivery time), or None if there is no usable snapshot."""
        return self._mark_of(self.table.version())

    def current(self) -> DataFrame:
        """Return the latest version of each sale, even if the snapshot is stale.

        Stored sales are shuffled only if they fall within the id ranges of newer deliveries. The snapshot is ignored
        if it was built from different feeds or is ahead of the feeds' as-of time.
        """
        version = self.table.version()
        if (high_water_mark := self._mark_of(version)) is None:
            return latest_per_key(self._versions, _KEY)
        snapshot = self.table.read(version.number)
        updates = self._latest_after(high_water_mark)
        in_key_range = build_batch_range_filter(updates, *_KEY)
        return union_all(
            [
                snapshot.filter(~in_key_range),
                anti_join(snapshot.filter(in_key_range), updates, _KEY),
                updates,
            ]
        )

    def refresh(self) -> None:
        """Upsert deliveries newer than the high-water mark.

        The rows and the high-water mark are committed atomically, so an interrupted run is safe to retry.
        """
        version = self.table.version()
        high_water_mark = self._mark_of(version)
        if high_water_mark is None and version.number:
            raise ValueError(
                f"{self.table.path} holds the sales of other feeds or of later deliveries"
            )
        updates = self._latest_after(high_water_mark)
        if new_high_water_mark := get_high_water_mark(updates, "delivered_at"):
            metadata = {"origin": self._origin, "mark": new_high_water_mark.isoformat()}
            self.table.upsert(
                updates,
                _KEY,
                build_batch_range_filter(updates, *_KEY) if high_water_mark else None,
                metadata,
            )

    def _latest_after(self, high_water_mark: datetime | None) -> DataFrame:
        return materialize(
            latest_per_key(
                self._versions.filter(is_after("delivered_at", high_water_mark)), _KEY
            ),
            "recent-sales",
        )

    def _mark_of(self, version: TableVersion) -> datetime | None:
        if version.notes.get("origin") != self._origin:
            return None
        high_water_mark = parse_utc_timestamp(version.notes["mark"])
        return (
            high_water_mark
            if self._before is None or high_water_mark < self._before
            else None
        )

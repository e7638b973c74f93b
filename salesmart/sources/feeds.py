"""Source feed schemas and their batch and streaming readers.

Each feed is stored at `<folder>/<name>.parquet`, as a single file or a directory. It contains all deliveries
to date, identified by `delivered_at`. Later rows may update or duplicate earlier ones.
"""

from __future__ import annotations

from copy import copy
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from salesmart.functions.days import parse_utc_timestamp
from salesmart.sizing import tune_session_for_input
from salesmart.sources.city_list import CITY_COLUMNS, read_city_list
from salesmart.sources.file_checks import check_each_file, check_footers
from salesmart.storage import files

FEED_COLUMNS = {
    "channels": "channel_id bigint, channel_name string",
    "geo_cities": CITY_COLUMNS,
    "resellers": "reseller_id bigint, reseller_name string, commission_pct double, delivered_at timestamp",
    "products": "product_id string, name string, city string, price double, delivered_at timestamp",
    "direct_customers": """
        customer_id bigint, first_name string, last_name string, email string, phone_number string,
        address string, city string, country string, postal_code string, delivered_at timestamp""",
    "direct_sales": """
        transaction_id bigint, customer_id bigint, product_id string, amount double, qty bigint,
        channel_id bigint, bought_date string, delivered_at timestamp""",
    "reseller_type1_sales": """
        transaction_id bigint, reseller_id bigint, product_name string, quantity bigint,
        total_amount double, sales_channel string, customer_first_name string, customer_last_name string,
        customer_email string, customer_phone string, customer_address string, customer_city string,
        customer_country string, customer_postal_code string, series_city string, created_date string,
        delivered_at timestamp""",
    "reseller_type2_sales": """
        transaction_id bigint, reseller_id bigint, product_name string, qty bigint, total_amount double,
        sales_channel string,
        customer struct<firstname: string, lastname: string, email: string, phone: string,
                        address: string, city: string, country: string, postal: string>,
        series_city string, created_date string, short_date string, date_created string,
        delivered_at timestamp""",
}


def feed_schema(name: str) -> StructType:
    return StructType.fromDDL(FEED_COLUMNS[name])


def is_incremental_feed(name: str) -> bool:
    """Return whether a feed is delivered incrementally. Channels and cities are always full snapshots."""
    return "delivered_at" in FEED_COLUMNS[name]


class Feeds:
    """Batch reader for a feed directory: `feeds["products"]` returns a DataFrame with the declared schema.

    `before` limits incremental feeds to rows delivered before that time. `city_list` is the path of a CSV
    file to read cities from instead of the Parquet feed.

    Parquet footers are validated on first read, and a missing column or type mismatch raises `SchemaDriftError`.
    Detecting a column missing from only some files requires a scan, which runs in `strict` mode. Jobs that
    publish use this mode.

    Reads and all downstream transformations run in `self.spark`, a session tuned to the input size.
    """

    def __init__(
        self,
        spark: SparkSession,
        feed_dir: str,
        before: str | datetime | None = None,
        city_list: str | None = None,
        strict: bool = False,
    ):
        self.folder = feed_dir.rstrip("/")
        self.spark = self._session(spark)
        self.before = parse_utc_timestamp(before) if before else None
        self.city_list = city_list
        self.strict = strict
        self._checked: set[str] = set()

    def __getitem__(self, name: str) -> DataFrame:
        if self._is_csv(name):
            return read_city_list(self.spark, self.city_list)
        self._check_once(name)
        df = self._read(name)
        return (
            df.filter(col("delivered_at") < self.before)
            if self.before and is_incremental_feed(name)
            else df
        )

    def until(self, before: str | datetime | None) -> Feeds:
        """Return a copy with a different delivery cutoff (None for no cutoff). Feeds are not revalidated."""
        snapshot = copy(self)
        snapshot.before = parse_utc_timestamp(before) if before else None
        return snapshot

    def verify(self, name: str, after: datetime | None = None) -> None:
        """Raise `SchemaDriftError` if any file has a missing column or a type mismatch.

        Files with no rows delivered after the high-water mark `after` are not rescanned.
        """
        if self._is_csv(name):
            return
        expected_schema = self._schema(name)
        paths = [self._path(name)]
        is_new = lit(True)
        if after and "delivered_at" in expected_schema.names:
            is_new = col("delivered_at").isNull() | (col("delivered_at") > after)
        check_footers(self.spark, expected_schema, paths)
        check_each_file(self.spark, expected_schema, paths, is_new)
        self._checked.add(name)

    def _session(self, spark: SparkSession) -> SparkSession:
        return tune_session_for_input(
            spark,
            sum(files.get_size_bytes(spark, self._path(name)) for name in FEED_COLUMNS),
        )

    def _check_once(self, name: str) -> None:
        if name in self._checked:
            return
        if self.strict:
            self.verify(name)
        else:
            check_footers(self.spark, self._schema(name), [self._path(name)])
            self._checked.add(name)

    def _is_csv(self, name: str) -> bool:
        return name == "geo_cities" and self.city_list is not None

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _schema(self, name: str) -> StructType:
        return feed_schema(name)

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(self._schema(name)).parquet(self._path(name))


class FeedStreams(Feeds):
    """Streaming reader that exposes each feed as a file source. Files are validated per micro-batch."""

    def __init__(
        self, spark: SparkSession, feed_dir: str, files_per_batch: int | None = None
    ):
        super().__init__(spark, feed_dir)
        self.options = (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )

    def __getitem__(self, name: str) -> DataFrame:
        # A streaming source path must be a directory or a glob. Use a glob so single files work too.
        reader = self.spark.readStream.schema(self._schema(name)).options(
            **self.options
        )
        return reader.parquet(self._path("{" + name + "}"))

    def _session(self, spark: SparkSession) -> SparkSession:
        """Reuse the caller's session so the caller can list and stop the streaming queries."""
        return spark

"""Read full exports from the source systems, which use their own file and column names."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from salesmart.functions.days import parse_utc_timestamp
from salesmart.sources.feeds import Feeds, feed_schema

# Map declared file and column names to the names used in source system exports, where they differ.
EXPORT_FILES = {
    "direct_customers": "customers",
    "direct_sales": "main",
    "reseller_type1_sales": "resellers_type1",
    "reseller_type2_sales": "resellers_type2",
}
EXPORT_COLUMNS = {
    "reseller_type1_sales": {
        "transaction_id": "Transaction ID",
        "reseller_id": "Reseller ID",
        "product_name": "Product name",
        "quantity": "Quantity",
        "total_amount": "Total amount",
        "sales_channel": "Sales Channel",
        "customer_first_name": "Customer First Name",
        "customer_last_name": "Customer Last Name",
        "customer_email": "Customer Email",
        "customer_phone": "Customer Phone",
        "customer_address": "Customer Address",
        "customer_city": "Customer City",
        "customer_country": "Customer Country",
        "customer_postal_code": "Customer Postal Code",
        "series_city": "Series City",
        "created_date": "Created Date",
    },
    "reseller_type2_sales": {
        "transaction_id": "transactionID",
        "reseller_id": "reseller-id",
        "product_name": "productName",
        "total_amount": "totalAmount",
        "sales_channel": "salesChannel",
        "series_city": "seriesCity",
        "created_date": "Created Date",
        "short_date": "date",
        "date_created": "dateCreated",
    },
}


class ExportedFeeds(Feeds):
    """A full export using source system names. It has no delivery timestamps, so all rows share one `delivered_at`."""

    def __init__(
        self,
        spark: SparkSession,
        export_dir: str,
        city_list: str | None = None,
        delivered_at: str | datetime | None = None,
    ):
        super().__init__(spark, export_dir, city_list=city_list)
        self.delivered_at = (
            parse_utc_timestamp(delivered_at)
            if delivered_at
            else datetime.now(timezone.utc)
        )

    def _path(self, name: str) -> str:
        return super()._path(EXPORT_FILES.get(name, name))

    def _schema(self, name: str) -> StructType:
        source_names = EXPORT_COLUMNS.get(name, {})
        fields = [field for field in feed_schema(name) if field.name != "delivered_at"]
        return StructType(
            [
                StructField(source_names.get(field.name, field.name), field.dataType)
                for field in fields
            ]
        )

    def _read(self, name: str) -> DataFrame:
        declared_names = {
            source_name: column
            for column, source_name in EXPORT_COLUMNS.get(name, {}).items()
        }
        df = super()._read(name).withColumnsRenamed(declared_names)
        return df.withColumn("delivered_at", lit(self.delivered_at)).select(
            *feed_schema(name).names
        )

"""Schema contracts for the core layer: the columns, types and keys that consumers can rely on."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from salesmart.storage.drift import require_columns


@dataclass(frozen=True)
class TableSpec:
    """A table's name, primary key and DDL schema."""

    name: str
    key: str
    ddl: str

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.names

    def select_from(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from `df`, raising `SchemaDriftError` on a type mismatch."""
        selected_df = df.select(*self.columns)
        require_columns(self.schema, selected_df.schema, self.name)
        return selected_df


DIM_CHANNEL = TableSpec(
    "dim_channel",
    "channel_key",
    "channel_key bigint, original_channel_id bigint, channel_name string",
)
DIM_GEOGRAPHY = TableSpec(
    "dim_geography",
    "geography_key",
    "geography_key bigint, city_name string, country_name string, region_name string",
)
DIM_PRODUCT = TableSpec(
    "dim_product",
    "product_key",
    """product_key string, original_product_id string, product_name string, geography_key bigint,
    product_price double""",
)
DIM_SALES_AGENT = TableSpec(
    "dim_sales_agent",
    "sales_agent_key",
    "sales_agent_key bigint, original_reseller_id bigint, reseller_name string, commission_pct double",
)
DIM_CUSTOMER = TableSpec(
    "dim_customer",
    "customer_key",
    """customer_key string, original_customer_id bigint, customer_first_name string,
    customer_last_name string, customer_email string, customer_phone string, customer_address string,
    customer_city string, customer_country string, customer_postal_code string, sales_agent_key bigint""",
)
DIM_DATE = TableSpec(
    "dim_date",
    "date_key",
    """date_key int, date_value date, day_of_year bigint,
    week_key bigint, week_of_year bigint, day_of_week bigint, iso_day_of_week bigint, day_name string,
    first_day_of_week date, last_day_of_week date,
    month_key string, month_of_year bigint, day_of_month bigint, month_name_short string,
    month_name string, first_day_of_month date, last_day_of_month date,
    quarter_key int, quarter_of_year bigint, day_of_quarter int, quarter_desc_short string,
    quarter_desc string, first_day_of_quarter date, last_day_of_quarter date,
    year_key int, first_day_of_year date, last_day_of_year date, ordinal_weekday_of_month bigint""",
)
FACT_SALES = TableSpec(
    "fact_sales",
    "sales_key",
    """sales_key string, customer_key string, transaction_id bigint, product_key string,
    channel_key bigint, bought_date_key int, geography_key bigint, sales_agent_key bigint,
    total_amount double, qty int, commissionpct double, commissionpaid double, product_price double""",
)

DIMENSION_TABLES = (
    DIM_CHANNEL,
    DIM_GEOGRAPHY,
    DIM_PRODUCT,
    DIM_SALES_AGENT,
    DIM_CUSTOMER,
    DIM_DATE,
)
CORE_TABLES = (*DIMENSION_TABLES, FACT_SALES)

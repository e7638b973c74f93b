"""Stratified sampling of sales for audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, least, lit, struct

from salesmart.functions.days import quarter_key
from salesmart.functions.keys import surrogate_key
from salesmart.operators.versions import top_per_key
from salesmart.plans.sales import SALE_ID_COLUMNS, get_current_sales
from salesmart.sources.feeds import Feeds
from salesmart.storage.scratch import materialize


def audit_sample(
    spark: SparkSession, feed_dir: str, per_stratum: int = 25
) -> DataFrame:
    """Sample up to `per_stratum` sales per agent and quarter, with weights that sum to the stratum size.

    Sales are selected by a hash of their IDs, so the sample is reproducible and independent of row order.
    """
    stratum = struct("agent_id", quarter_key("bought_date").alias("quarter_key")).alias(
        "stratum"
    )
    sales = materialize(
        get_current_sales(Feeds(spark, feed_dir)).select(
            *SALE_ID_COLUMNS, stratum, "amount"
        ),
        "strata",
    )
    stratum_sizes = sales.groupBy("stratum").agg(count("*").alias("stratum_size"))
    hashed_sales = sales.withColumn("draw", surrogate_key(*SALE_ID_COLUMNS))
    sampled_sales = top_per_key(
        hashed_sales, ["stratum"], ["draw", "feed", "transaction_id"], per_stratum
    )
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return sampled_sales.join(stratum_sizes, "stratum").select(
        *SALE_ID_COLUMNS,
        "stratum.quarter_key",
        "amount",
        "stratum_size",
        weight.alias("weight"),
    )

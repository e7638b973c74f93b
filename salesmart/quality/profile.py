"""Column-level data profiling for the source feeds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, length, when

from salesmart.functions.values import count_or_zero
from salesmart.operators.joins import union_all
from salesmart.sources.feeds import Feeds
from salesmart.storage.drift import leaf_types
from salesmart.storage.scratch import create_local_dataframe

LARGE_FEEDS = (
    "direct_sales",
    "reseller_type1_sales",
    "reseller_type2_sales",
    "direct_customers",
    "products",
)

# Unpivot each value into one of three typed columns (text, whole, real) to avoid casting numbers to strings.
_SLOTS = {
    "bigint": "CAST(NULL AS string), {}, CAST(NULL AS double)",
    "timestamp": "CAST(NULL AS string), unix_micros({}), CAST(NULL AS double)",
    "double": "CAST(NULL AS string), CAST(NULL AS bigint), {}",
}
_TEXT_SLOT = "CAST({} AS string), CAST(NULL AS bigint), CAST(NULL AS double)"


def profile_feeds(
    spark: SparkSession, feed_dir: str, names: Sequence[str] = LARGE_FEEDS
) -> DataFrame:
    """Count nulls, distinct values, and empty or padded strings in every column of the given feeds."""
    feeds = Feeds(spark, feed_dir)
    return profile_columns({name: feeds[name] for name in names})


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of metrics per column, with structs flattened. All counts are exact.

    Each table is scanned once. Values are pre-aggregated, so each metric is evaluated once per distinct value.
    """
    column_metadata, unpivoted_dfs = [], []
    for table, df in tables.items():
        stack_args = []
        for name, data_type in leaf_types(df.schema).items():
            path = ".".join(f"`{part}`" for part in name.split("."))
            stack_args.append(
                f"{len(column_metadata)}, {_SLOTS.get(data_type, _TEXT_SLOT).format(path)}"
            )
            column_metadata.append(
                (len(column_metadata), table, name, data_type == "string")
            )
        unpivoted_dfs.append(
            df.selectExpr(
                f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (position, text, whole, real)"
            )
        )

    text, count = col("text"), col("count")
    is_null = text.isNull() & col("whole").isNull() & col("real").isNull()
    value_counts = (
        union_all(unpivoted_dfs).groupBy("position", "text", "whole", "real").count()
    )
    metrics = value_counts.groupBy("position").agg(
        F.sum(count).alias("row_count"),
        F.sum(when(is_null, count)).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        F.sum(when(text == "", count)).alias("empty_count"),
        F.sum(when(text.startswith(" ") | text.endswith(" "), count)).alias(
            "padded_count"
        ),
        F.max(length(text)).alias("max_length"),
    )
    metadata_df = create_local_dataframe(
        value_counts.sparkSession,
        column_metadata,
        "position int, table_name string, column_name string, is_text boolean",
    )
    return metadata_df.join(metrics, "position", "left").select(
        "table_name",
        "column_name",
        *[
            count_or_zero(col(name)).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ],
        *[
            when(col("is_text"), count_or_zero(col(name))).alias(name)
            for name in ("empty_count", "padded_count")
        ],
        when(col("is_text"), col("max_length")).alias("max_length"),
    )

"""Detect duplicate registrations of direct customers by fuzzy name matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    lower,
    pmod,
    sequence,
    xxhash64,
)

from salesmart.operators.hot_keys import get_shuffle_partitions
from salesmart.operators.joins import lookup_join
from salesmart.operators.similarity import join_similar
from salesmart.operators.versions import latest_per_key
from salesmart.sources.feeds import Feeds
from salesmart.storage.scratch import materialize

# Customers sharing a common name are split into buckets of about this size. Each pair of buckets forms a tile.
_TILE_SIZE = 500


def find_near_duplicate_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return pairs of direct customers with the same postal code and full names within edit distance 2.

    Compares distinct names rather than individual customers. Large postal code blocks are split by name segments.
    """
    customers = materialize(
        latest_per_key(Feeds(spark, feed_dir)["direct_customers"], ["customer_id"])
        .filter("first_name != '' AND last_name != '' AND postal_code != ''")
        .select(
            "customer_id",
            "postal_code",
            lower(concat_ws(" ", "first_name", "last_name")).alias("name"),
        ),
        "customer-names",
    )
    names = customers.groupBy("postal_code", "name").agg(F.count("*").alias("bearers"))
    names = names.withColumn("lots", ceil(col("bearers") / _TILE_SIZE))
    other_names = names.selectExpr(
        "postal_code", "name AS other_name", "lots AS other_lots"
    )
    name_matches = join_similar(
        names, other_names, "name", "other_name", block=["postal_code"]
    ).filter("name < other_name OR name = other_name AND bearers > 1")

    pairs = _expand_to_customer_pairs(customers, names, name_matches)
    return pairs.filter("distance > 0 OR customer_id < other_id").select(
        least("customer_id", "other_id").alias("customer_a"),
        greatest("customer_id", "other_id").alias("customer_b"),
        "postal_code",
        "distance",
    )


def _expand_to_customer_pairs(
    customers: DataFrame, names: DataFrame, name_matches: DataFrame
) -> DataFrame:
    """Expand each pair of matching names into all of its (`customer_id`, `other_id`) pairs.

    Customers sharing a name are hashed into buckets (`lot`), and each pair of buckets forms a tile. Tiles are
    repartitioned before the explode because adaptive query execution (AQE) can't anticipate the fan-out.
    """
    name_key = ["postal_code", "name"]
    bucket_id = pmod(xxhash64("customer_id"), col("lots")).alias("lot")
    buckets = (
        lookup_join(customers, names, name_key, "inner")
        .groupBy(*name_key, bucket_id)
        .agg(collect_list("customer_id").alias("ids"))
    )
    other_buckets = buckets.toDF("postal_code", "other_name", "other_lot", "other_ids")
    tiles = name_matches.withColumn("lot", _explode_bucket_ids("lots")).withColumn(
        "other_lot", _explode_bucket_ids("other_lots")
    )
    tiles = lookup_join(tiles, buckets, [*name_key, "lot"], "inner")
    tiles = lookup_join(
        tiles, other_buckets, ["postal_code", "other_name", "other_lot"], "inner"
    )
    repartitioned = tiles.repartition(
        get_shuffle_partitions(customers.sparkSession),
        *name_key,
        "lot",
        "other_name",
        "other_lot",
    )
    return repartitioned.withColumn("customer_id", explode("ids")).withColumn(
        "other_id", explode("other_ids")
    )


def _explode_bucket_ids(count: str) -> Column:
    return explode(sequence(lit(0), col(count) - 1))

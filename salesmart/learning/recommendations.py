"""Product recommendations for direct customers, based on association rules.

A rule measures how often one product is bought shortly before or after another. Rule mining generates a few pairs
per purchase instead of all pairs per customer, and scoring avoids a cross join of customers with the catalogue.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, explode, greatest, least, lit

from salesmart.operators.joins import semi_join, lookup_join, union_all
from salesmart.operators.ordered import compute_running_totals, with_lag_array
from salesmart.operators.versions import top_per_key
from salesmart.plans.sales import DIRECT, get_current_sales
from salesmart.sources.feeds import Feeds
from salesmart.storage.scratch import materialize
from salesmart.storage.table import publish

# Co-occurrence window: two purchases are paired if they are at most this many positions apart in a customer's history.
_REACH = 4
# Pseudo-count added to each product's pair total, to down-weight chance co-occurrences of rare products.
_SHRINKAGE = 20
# Scores are fixed-point integers (millionths), so their sums don't depend on row order.
_FIXED_POINT_SCALE = 1_000_000


def recommend_products(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str | None = None,
    before: date = date(2024, 7, 1),
    count: int = 5,
    min_confidence: float = 0.015,
) -> DataFrame:
    """Write `recommendations`: for each direct customer, `count` products that they haven't bought yet.

    Only sales dated earlier than `before` are used. Each purchased product adds to the scores of related products
    through its rules that meet `min_confidence`, and best sellers fill any remaining slots.
    """
    feeds = Feeds(spark, feed_dir, strict=True)
    purchases = (
        get_current_sales(feeds, [DIRECT])
        .filter(col("buyer").isNotNull() & (col("bought_date") < before))
        .groupBy(
            col("buyer").cast("long").alias("customer_id"),
            col("product").alias("product_id"),
        )
        .agg(F.min("bought_date").alias("first_bought"))
    )
    purchases = materialize(
        semi_join(purchases, feeds["products"], ["product_id"]), "bought"
    )

    # From here on, products are keyed by `item`: their popularity rank by number of customers.
    ranked = compute_running_totals(
        purchases.groupBy("product_id").count(),
        [desc("count"), "product_id"],
        {"item": lit(1)},
    )
    catalogue = ranked.rows.select("product_id", "item")
    history_sizes = purchases.groupBy("customer_id").agg(
        F.count("*").alias("history_size")
    )
    history = lookup_join(
        lookup_join(purchases, catalogue, ["product_id"], "inner"),
        history_sizes,
        ["customer_id"],
        "inner",
    )
    history = materialize(history.drop("product_id"), "owned")

    rule_candidates = lookup_join(
        history, _mine_association_rules(history, min_confidence), ["item"], "inner"
    ).selectExpr(
        "customer_id",
        "related AS item",
        "confidence div history_size AS votes",
        "false AS is_owned",
    )
    purchased_items = history.selectExpr(
        "customer_id", "item", "0 AS votes", "true AS is_owned"
    )
    candidates = (
        union_all(
            [
                rule_candidates,
                _get_best_seller_candidates(history, count),
                purchased_items,
            ]
        )
        .groupBy("customer_id", "item")
        .agg(F.sum("votes").alias("votes"), bool_or("is_owned").alias("is_owned"))
        .filter(~col("is_owned"))
    )
    top_candidates = top_per_key(
        candidates, ["customer_id"], [desc("votes"), "item"], count
    )
    recommendations = lookup_join(top_candidates, catalogue, ["item"], "inner").select(
        "customer_id",
        "rank",
        "product_id",
        (col("votes") / _FIXED_POINT_SCALE).alias("score"),
    )
    return publish(recommendations, output_dir, "recommendations")


def _mine_association_rules(history: DataFrame, min_confidence: float) -> DataFrame:
    """Return the (`item`, `related`) rules whose `confidence`, their share of the item's pairs, meets the minimum.

    An item's confidences sum to less than 1, so it has fewer than 1 / `min_confidence` rules.
    Pairs are counted unordered and only then expanded to both directions, which halves the state per task.
    """
    pair_counts = (
        with_lag_array(
            history,
            ["customer_id"],
            ["first_bought", "item"],
            "item",
            "earlier",
            _REACH,
        )
        .select("item", explode("earlier").alias("related"))
        .groupBy(
            least("item", "related").alias("one"),
            greatest("item", "related").alias("other"),
        )
        .count()
        .selectExpr("stack(2, one, other, other, one) AS (item, related)", "count")
    )
    item_totals = pair_counts.groupBy("item").agg(F.sum("count").alias("total"))
    rules = lookup_join(pair_counts, item_totals, ["item"], "inner").selectExpr(
        "item",
        "related",
        f"count * {_FIXED_POINT_SCALE} div (total + {_SHRINKAGE}) AS confidence",
    )
    return rules.filter(col("confidence") >= min_confidence * _FIXED_POINT_SCALE)


def _get_best_seller_candidates(history: DataFrame, count: int) -> DataFrame:
    """Return zero-score fallback candidates that include each customer's top `count` unpurchased best sellers.

    These are among the first `count` ranks or within `count` ranks after a purchased item, so each purchase adds
    only a few rows. Ranks beyond the catalogue sort last and are dropped by the catalogue join.
    """
    start_ranks = history.filter(col("item") < col("history_size") + count).select(
        "customer_id", "item"
    )
    start_ranks = start_ranks.unionByName(
        history.selectExpr("customer_id", "0 AS item").distinct()
    )
    return start_ranks.selectExpr(
        "customer_id",
        f"explode(sequence(item + 1, item + {count})) AS item",
        "0 AS votes",
        "false AS is_owned",
    )

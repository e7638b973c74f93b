"""Select the top-scoring branches of reply trees using self-joins and built-in Spark functions.

Each leaf identifies one root-to-leaf path. Paths are built bottom-up by pointer doubling: a row holds a message, its
ancestor 1, 2, 4, ... levels up and the aggregated scores in between, and each self-join doubles that segment. The
number of joins is therefore logarithmic in the maximum depth, and no table has more rows than there are messages.
Only the selected paths are expanded into turns, because expanding every path of a deep thread would be quadratic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    inline,
    lit,
    nanvl,
    row_number,
    struct,
    when,
)

from salesmart.llm.expressions import text_or_empty
from salesmart.operators.joins import lookup_join, union_all
from salesmart.storage.scratch import materialize


def chain_turns(turns: DataFrame) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into messages that each reply to the previous one.

    Every row becomes a message, including duplicates. Null turns sort last, and ties are broken by role, then text.
    Each conversation is numbered in a single task, since it has to fit into one formatted row anyway.
    """
    typed = turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    row_num = row_number().over(
        Window.partitionBy("conv_id").orderBy(asc_nulls_last("turn"), "role", "text")
    )
    return typed.withColumn("message_id", row_num).selectExpr(
        "conv_id",
        "message_id",
        "nullif(message_id - 1, 0) AS parent_id",
        "role",
        "text",
        "double(NULL) AS score",
    )


def select_best_branches(messages: DataFrame, max_branches: int = 1) -> DataFrame:
    """Return the turns of each tree's top-scoring paths.

    `messages` has `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`; other columns are ignored.
    The result has `conv_id`, `branch` (1-based), `score`, `turn` (0-based), `role` and `text`.
    A path's score is the mean of its message scores, ignoring null and NaN. Unscored paths rank last, and
    ties go to the longer path, then to the leaf with the smaller id.

    A message with a null or missing parent is a root, and one with a null id is a leaf. Messages in or below a
    reply cycle have no root and are dropped. Null `conv_id`s form one tree, and null roles and texts become empty
    strings. Rows are deduplicated on `conv_id` and `message_id`, keeping the highest score. Empty input returns
    an empty result.
    """
    nodes = materialize(_deduplicate_messages(messages), "messages")
    paths, jump_tables = _compute_root_paths(nodes)
    parents = (
        nodes.filter("parent IS NOT NULL")
        .selectExpr("parent AS node", "true AS answered")
        .distinct()
    )
    # Avoid an anti-join, which the optimiser would repeat for each input of the `paths` union.
    leaves = lookup_join(paths, parents, ["node"]).filter("answered IS NULL")
    scored = leaves.selectExpr(
        "node",
        "length - 1 AS turn",
        "nanvl(try_divide(score_sum, n_scores), NULL) AS score",
    )
    rank_window = Window.partitionBy("node.conv_id").orderBy(
        desc_nulls_last("score"), desc("turn"), asc_nulls_last("node.message_id")
    )
    turns = scored.withColumn("branch", row_number().over(rank_window)).filter(
        col("branch") <= max_branches
    )
    for jump_table in reversed(jump_tables):
        turns = _with_ancestors(turns, jump_table)
    return lookup_join(
        turns, nodes.select("node", "role", "text"), ["node"], "inner"
    ).select("node.conv_id", "branch", "score", "turn", "role", "text")


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Keep the highest-scoring row for each `conv_id` and `message_id`.

    `node` and `parent` are structs of both ids. Struct equality treats null fields as equal, so joins still match.
    """
    parent_id = col("parent_id").cast(messages.schema["message_id"].dataType)
    content = struct(
        nanvl(col("score").cast("double"), lit(None)).alias("score"),
        when(
            parent_id.isNotNull(), struct("conv_id", parent_id.alias("message_id"))
        ).alias("parent"),
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    deduplicated = messages.groupBy("conv_id", "message_id").agg(
        F.max(content).alias("content")
    )
    return deduplicated.select(
        struct("conv_id", "message_id").alias("node"), "content.*"
    )


def _compute_root_paths(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each `node`'s root path (`length`, `score_sum`, `n_scores`) and jump tables for 1, 2, 4, ... levels.

    A segment runs from its `node` up to, but excluding, its `ancestor`, and is a complete path once that is null. In
    a forest, every doubling reduces the number of pending segments. If the count stops falling, only cycles remain.
    """
    segments = nodes.selectExpr(
        "node",
        "parent AS ancestor",
        "1L AS length",
        "coalesce(score, 0) AS score_sum",
        "if(score IS NULL, 0L, 1L) AS n_scores",
    )
    sum_exprs = [
        f"{name} + coalesce(above.{name}, 0) AS {name}"
        for name in ("length", "score_sum", "n_scores")
    ]
    paths, jump_tables, previous_count = [], [], None
    while True:
        paths.append(segments.filter("ancestor IS NULL"))
        pending = segments.filter("ancestor IS NOT NULL")
        if (count := pending.count()) in (0, previous_count):
            return union_all(paths), jump_tables
        jump_tables.append(pending.select("node", "ancestor", "length"))
        ancestor_segments = union_all([*paths, pending]).selectExpr(
            "node AS ancestor", "struct(ancestor, length, score_sum, n_scores) AS above"
        )
        doubled = lookup_join(pending, ancestor_segments, ["ancestor"]).selectExpr(
            "node", "above.ancestor", *sum_exprs
        )
        segments = materialize(doubled, "paths")
        previous_count = count


def _with_ancestors(turns: DataFrame, jump_table: DataFrame) -> DataFrame:
    """Return `turns` plus a row for each turn's ancestor in `jump_table`.

    Every distance is a unique sum of jump lengths, so this produces no duplicate turns.
    """
    current = struct("node", "turn")
    ancestor = struct(
        col("ancestor").alias("node"), (col("turn") - col("length")).alias("turn")
    )
    expanded = when(col("length") <= col("turn"), array(current, ancestor)).otherwise(
        array(current)
    )
    return lookup_join(turns, jump_table, ["node"]).select(
        "branch", "score", inline(expanded)
    )

"""Build the sales fact table from staged rows, keyed by agent and transaction."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from salesmart.functions.columns import ColumnOrName
from salesmart.functions.keys import surrogate_key
from salesmart.operators.copies import collapse_hot_key_duplicates, expand_duplicates
from salesmart.operators.joins import broadcast_if_small, semi_join, lookup_join
from salesmart.operators.pruning import (
    collect_id_ranges,
    build_range_filter,
    build_batch_range_filter,
)
from salesmart.plans.dimensions import DIRECT_AGENT
from salesmart.plans.matching import Lookups, match_agents
from salesmart.plans.sales import is_direct, sale_versions
from salesmart.plans.staging import match_sales, with_staging_columns
from salesmart.sources.feeds import Feeds
from salesmart.storage.scratch import materialize

# Fact columns that are hashed into `sales_key`.
SALES_KEY_IDS = ("transaction_id", "sales_agent_key")


def sales_key(agent_key: ColumnOrName = "sales_agent_key") -> Column:
    """Return the fact's surrogate key: a hash of the agent key (null for an unknown agent) and `transaction_id`."""
    return surrogate_key(agent_key, "transaction_id")


def match_feed_sales(feeds: Feeds) -> DataFrame:
    """Join the latest rows of all three sales feeds to dimensions built directly from the feeds."""
    lookups = Lookups.from_feeds(feeds)
    return match_agents(match_sales(sale_versions(feeds), lookups), lookups.agents)


def with_fact_columns(matched_sales: DataFrame) -> DataFrame:
    """Add all columns of the fact table to matched sales."""
    return with_staging_columns(matched_sales).withColumn("sales_key", sales_key())


def fact_rows(feeds: Feeds) -> DataFrame:
    """Build the fact rows that an initial load would write, keeping the columns they are derived from."""
    return with_fact_columns(match_feed_sales(feeds))


def assign_fact_keys(staged: DataFrame, agents: DataFrame) -> DataFrame:
    """Convert combined staging rows to fact rows, assigning keys from the current agent dimension."""
    agent_keys = agents.selectExpr(
        "original_reseller_id AS reseller_id", "sales_agent_key"
    )
    return lookup_join(
        staged, broadcast_if_small(agent_keys), ["reseller_id"]
    ).withColumn("sales_key", sales_key())


class FactChanges(NamedTuple):
    """Rows to upsert, and a pruning predicate that holds for every existing fact row with a matching key."""

    rows: DataFrame
    may_be_replaced: Column


def get_fact_changes(
    staged: DataFrame,
    is_new: Column,
    previous_agents: DataFrame,
    agents: DataFrame,
    prepare_for_write: Callable[[DataFrame], DataFrame] = expand_duplicates,
) -> FactChanges:
    """Return the subset of `assign_fact_keys` rows whose upsert is equivalent to upserting all of them.

    A direct sale never shares its key, so only its new rows are needed, and `is_new` is pushed down to the scan.
    Reseller sales can share a key, both across the two formats and among unknown resellers. All rows for a key
    are included if any is new, or if adding or removing a reseller moved rows to or from that key.
    The scan for these rows is pruned to the transaction id ranges of the changed keys.

    Direct rows aren't shuffled, so they keep the staging layout. `prepare_for_write` lays out the reseller rows
    and expands their collapsed duplicates.
    """
    changed_keys = materialize(
        _find_changed_keys(staged, is_new, previous_agents, agents), "changed-keys"
    )
    known_agent_ranges = collect_id_ranges(
        changed_keys, "transaction_id", "sales_agent_key"
    )
    unknown_agent_filter = build_batch_range_filter(
        changed_keys.filter("sales_agent_key IS NULL"), "transaction_id"
    )

    direct_facts = assign_fact_keys(staged.filter(is_direct() & is_new), agents)
    candidates = staged.filter(
        ~is_direct()
        & (
            build_range_filter(known_agent_ranges, "transaction_id", "reseller_id")
            | unknown_agent_filter
        )
    )
    reseller_facts = assign_fact_keys(
        collapse_hot_key_duplicates(candidates, ["transaction_id", "reseller_id"]),
        agents,
    )
    reseller_sales_keys = changed_keys.filter(
        ~col("sales_agent_key").eqNullSafe(DIRECT_AGENT)
    ).select(sales_key().alias("sales_key"))
    return FactChanges(
        direct_facts.unionByName(
            prepare_for_write(
                semi_join(reseller_facts, reseller_sales_keys, ["sales_key"])
            )
        ),
        build_range_filter(known_agent_ranges, "transaction_id", "sales_agent_key")
        | (col("sales_agent_key").isNull() & unknown_agent_filter),
    )


def _find_changed_keys(
    staged: DataFrame, is_new: Column, previous_agents: DataFrame, agents: DataFrame
) -> DataFrame:
    """Return changed (`sales_agent_key`, `transaction_id`) pairs. Scans history only if the set of agents changed."""
    keys = assign_fact_keys(staged.filter(is_new), agents).select(
        "sales_agent_key", "transaction_id"
    )
    agent_counts = (
        previous_agents.unionByName(agents)
        .groupBy(col("original_reseller_id").alias("reseller_id"))
        .count()
    )
    added_or_removed = agent_counts.filter("count = 1")
    if added_or_removed.isEmpty():
        return keys
    affected_sales = lookup_join(
        staged.filter(~is_direct()),
        broadcast_if_small(added_or_removed),
        ["reseller_id"],
        "left_semi",
    )
    return keys.union(
        affected_sales.selectExpr("explode(array(reseller_id, NULL))", "transaction_id")
    )

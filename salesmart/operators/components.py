"""Connected components by randomised contraction.

Nodes that share a link are connected. Links are never expanded into pairwise edges: in each iteration, every link
picks its lowest-ranked node as its representative, and every node merges into the lowest-ranked representative of
its links. Ranks are randomised per iteration, so a chain shrinks by a constant factor regardless of its ids, and
converged components drop out. Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct, xxhash64

from salesmart.operators.joins import lookup_join
from salesmart.storage.scratch import materialize


def connected_components(node_links_df: DataFrame) -> DataFrame:
    """Return each node's `component` (the smallest node in it) and `component_size`, given (`node`, `link`) rows.

    Isolated nodes are excluded and null links are ignored. The number of iterations is logarithmic in the
    length of the longest chain, and each iteration is materialized to avoid recomputation.
    """
    parent_mappings = []
    shared_links_df = _find_shared_links(node_links_df, seed=0)
    while True:
        parents_df = shared_links_df.groupBy("node").agg(
            F.min("elected")["node"].alias("parent")
        )
        parent_mappings.append(parents_df)
        contracted_df = (
            lookup_join(shared_links_df, parents_df, ["node"], "inner")
            .selectExpr("parent AS node", "link")
            .distinct()
        )
        shared_links_df = _find_shared_links(contracted_df, seed=len(parent_mappings))
        if shared_links_df.isEmpty():
            break

    roots_df = materialize(_resolve_roots(parent_mappings), "components")
    components_df = roots_df.groupBy("parent").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return lookup_join(roots_df, components_df, ["parent"], "inner").drop("parent")


def _find_shared_links(node_links_df: DataFrame, seed: int) -> DataFrame:
    """Return the rows whose link is shared by multiple nodes, with the link's representative in `elected`."""
    random_rank = struct(xxhash64("node", lit(seed)).alias("draw"), "node")
    links_df = node_links_df.groupBy("link").agg(
        F.min(random_rank).alias("elected"), F.max(random_rank).alias("last")
    )
    shared_links_df = links_df.filter("elected != last").drop("last")
    return materialize(
        lookup_join(node_links_df, shared_links_df, ["link"], "inner"), "components"
    )


def _resolve_roots(parent_mappings: list[DataFrame]) -> DataFrame:
    """Map each node of the first iteration to its root `parent`. Runs in reverse to join the small mappings first."""
    roots_df = parent_mappings[-1]
    for parents_df in reversed(parent_mappings[:-1]):
        parent_roots_df = roots_df.selectExpr("node AS parent", "parent AS root")
        roots_df = lookup_join(parents_df, parent_roots_df, ["parent"]).selectExpr(
            "node", "coalesce(root, parent) AS parent"
        )
    return roots_df

"""Find connected components within groups of any size, without materialising all pairs in a group.

Members are compared in tiles that fit in one task. Each tile skips pairs already known to be connected and
returns one row per member. A group too large for one tile is processed in two steps:

1. Hash-partition it into slices, and replicate its most central member (the hub) to every slice.
2. Compare members that aren't connected to the hub against every slice, since they may link to any member.

Every link is found directly or by transitivity, and a near-duplicate cluster costs about one comparison per member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    ceil,
    col,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from salesmart.llm.expressions import index_range
from salesmart.llm.tasks import map_rows
from salesmart.operators.components import connected_components
from salesmart.operators.joins import lookup_join
from salesmart.storage.scratch import materialize

# Takes a tile's payloads and returns a function from a member's index and candidate indices to the matching indices.
Matcher = Callable[[list[bytes]], Callable[[int, np.ndarray], np.ndarray]]


class _TileMember(NamedTuple):
    """A member of the tile keyed by (`group`, `slice`, `visit`). `visitor` marks a row replicated from any slice."""

    group: int
    slice: int
    visit: int
    visitor: bool
    slices: int
    node: int
    weight: int
    payload: bytes


class GroupLinks(NamedTuple):
    """The mapping from each member's `node` to its `root`, and the links between roots across a group's slices.

    In `bridges`, each `node` is a root, and roots that share a `link` are connected. It is None if there are no links.
    """

    roots: DataFrame
    bridges: DataFrame | None

    def components_across_groups(self) -> DataFrame:
        """Return the `component` of each linked `node`, where a node may belong to multiple groups."""
        edges = self.roots.withColumnRenamed("root", "link")
        if self.bridges is not None:
            edges = edges.unionByName(self.bridges)
        return connected_components(edges.distinct()).select("node", "component")

    def components_of_disjoint_groups(self) -> DataFrame:
        """Return the `component` of every `node`, assuming one group per node. Only bridged roots need merging."""
        if self.bridges is None:
            return self.roots.withColumnRenamed("root", "component")
        merged = connected_components(self.bridges).withColumnRenamed("node", "root")
        return lookup_join(self.roots, merged, ["root"]).selectExpr(
            "node", "coalesce(component, root) AS component"
        )


def link_within_groups(
    members: DataFrame, matcher: Matcher, tile_weight: int
) -> GroupLinks:
    """Connect the members of each group that match according to `matcher`.

    `members` is a materialised table with long columns `group`, `node`, `weight` and `centrality`, and a binary
    `payload` for `matcher`. A slice's total weight is about `tile_weight`. Weight and centrality only affect cost.
    """
    slice_roots = materialize(_link_in_slices(members, matcher, tile_weight), "slices")
    roots = slice_roots.select("node", "root")
    if not slice_roots.filter("stray").count():
        return GroupLinks(roots, None)
    bridges = materialize(
        _link_across_slices(slice_roots, matcher, tile_weight), "bridges"
    )
    return GroupLinks(roots, bridges if bridges.count() else None)


def _link_in_slices(
    members: DataFrame, matcher: Matcher, tile_weight: int
) -> DataFrame:
    """Find each member's `root` in its slice. `stray` flags those that still need comparing with other slices."""
    n_slices = ceil(F.sum("weight") / tile_weight).cast("int")
    # Break ties by node, so that a retried task selects the same hub as the other tasks.
    hub = F.max(struct("centrality", "node"))["node"]
    groups = members.groupBy("group").agg(n_slices.alias("slices"), hub.alias("hub"))
    enriched = lookup_join(members, groups.filter("slices > 1"), ["group"]).fillna(
        1, ["slices"]
    )
    # Each member's first row goes to its own slice. The hub is also replicated to every slice, flagged as `visitor`.
    replica_slices = index_range(when(col("node") == col("hub"), col("slices")))
    tile_rows = enriched.select(
        "*",
        posexplode(array_prepend(replica_slices, _hash_bucket_id("slices"))).alias(
            "seat", "slice"
        ),
    )
    return map_rows(
        _partition_by_tile(
            tile_rows.withColumns({"visit": lit(0), "visitor": col("seat") > 0})
        ),
        partial(_resolve_slice_roots, matcher),
        "group long, slice int, slices int, node long, root long, stray boolean, weight long, payload binary",
    )


def _link_across_slices(
    slice_roots: DataFrame, matcher: Matcher, tile_weight: int
) -> DataFrame:
    """Return (`node`, `link`) edges that connect the roots of `stray` members to the roots of their matches."""
    probes_by_group = slice_roots.filter("stray").groupBy("group")
    batch_counts = probes_by_group.agg(
        ceil(F.sum("weight") / tile_weight).cast("int").alias("visits")
    )
    members = lookup_join(
        slice_roots.filter("slices > 1"), batch_counts, ["group"], "inner"
    )
    targets = members.withColumn("visit", _explode_bucket_ids("visits")).withColumn(
        "visitor", lit(False)
    )
    probes = members.filter("stray").withColumns(
        {"visit": _hash_bucket_id("visits"), "visitor": lit(True)}
    )
    tile_rows = targets.unionByName(
        probes.withColumn("slice", _explode_bucket_ids("slices"))
    ).withColumn("node", col("root"))
    return map_rows(
        _partition_by_tile(tile_rows),
        partial(_resolve_cross_slice_links, matcher),
        "node long, link long",
    )


def _hash_bucket_id(bucket_count_col: str) -> Column:
    return pmod(xxhash64("node"), col(bucket_count_col)).cast("int")


def _explode_bucket_ids(bucket_count_col: str) -> Column:
    return explode(index_range(col(bucket_count_col)))


def _partition_by_tile(df: DataFrame) -> DataFrame:
    keys = ("group", "slice", "visit")
    return (
        df.select(*_TileMember._fields)
        .repartition(*keys)
        .sortWithinPartitions(*keys, desc("visitor"), "node")
    )


def _iter_tiles(rows: Iterator[tuple]) -> Iterator[list[_TileMember]]:
    return (
        list(members)
        for _, members in groupby(
            map(_TileMember._make, rows), key=lambda member: member[:3]
        )
    )


def _resolve_slice_roots(matcher: Matcher, rows: Iterator[tuple]) -> Iterator[tuple]:
    for members in _iter_tiles(rows):
        roots = _merge_linked(members, matcher, probes=len(members) - 1, first_target=0)
        for member, root in zip(members, roots, strict=True):
            if not member.visitor:
                is_split = member.slices > 1
                is_unresolved = is_split and root != roots[0]
                payload = member.payload if is_split else None
                yield member.group, member.slice, member.slices, member.node, root, is_unresolved, member.weight, payload


def _resolve_cross_slice_links(
    matcher: Matcher, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for members in _iter_tiles(rows):
        n_probes = sum(member.visitor for member in members)
        roots = _merge_linked(members, matcher, probes=n_probes, first_target=n_probes)
        edges = {
            (member.node, root)
            for member, root in zip(members, roots, strict=True)
            if member.node != root
        }
        yield from edges | {(root, root) for _, root in edges}


def _merge_linked(
    members: list[_TileMember], matcher: Matcher, probes: int, first_target: int
) -> list[int]:
    """Compare each of the first `probes` members with the later ones from index `first_target` on; return all roots.

    A root is the node of a component's first member, so members connected to the hub share a root across slices.
    """
    find_matches = matcher([member.payload for member in members])
    first_indices = {}
    roots = np.array(
        [
            first_indices.setdefault(member.node, index)
            for index, member in enumerate(members)
        ]
    )
    for probe in range(probes):
        start = max(probe + 1, first_target)
        candidates = start + np.flatnonzero(roots[start:] != roots[probe])
        if len(candidates) and len(matches := find_matches(probe, candidates)):
            roots_to_merge = roots[[probe, *matches]]
            root_mapping = np.arange(len(members))
            root_mapping[roots_to_merge] = roots_to_merge.min()
            roots = root_mapping[roots]
    return [members[root].node for root in roots.tolist()]

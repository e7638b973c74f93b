"""Near-duplicate detection using MinHash LSH, odd sketches and exact Jaccard verification.

1. Compute band keys and an odd sketch for each text. Texts with identical shingle sets collapse into one node.
2. Treat nodes that share a band key as candidates, filter them by their 64-byte odd sketches, and group the
   connected nodes into clusters.
3. Fetch the text for cluster members only. Within each cluster, compare the full shingle sets of pairs with
   similar sketches. The confirmed edges define the connected components.

No step materializes all pairs in a bucket or caps the bucket size; see `group_links`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    expr,
    first,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from salesmart.llm.expressions import text_or_empty, unique_column_name
from salesmart.llm.group_links import link_within_groups
from salesmart.llm.odd_sketch import (
    SKETCH_BITS,
    Sketcher,
    shingle_set,
    hamming_distances,
    stack_sketches,
)
from salesmart.llm.tasks import map_rows
from salesmart.operators.joins import broadcast_if_small, lookup_join
from salesmart.storage.scratch import materialize

_SKETCH_BYTES = SKETCH_BITS // 8
# When sizing a tile of texts, this many shingles count as one additional document.
_SHINGLES_PER_WEIGHT_UNIT = 500


def find_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = 5,
    similarity_percent: int = 80,
    tile_documents: int = 1000,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row of `doc_id` and `text`.

    Two texts match if their shingle sets have a Jaccard similarity of at least `similarity_percent`.
    `component_id` is the smallest id in the connected component, and that document is marked `kept`. Shingles are
    compared as 64-bit hashes. The false negative rate is about 1 in 100,000 at the threshold and far lower above it.
    `tile_documents` bounds per-task memory and does not affect the result.

    Null or blank texts never match, and long texts are not truncated. Duplicate rows get the same result.
    Different texts with the same id are evaluated separately; if they match, their hashes break the tie.
    Null ids sort last. Empty input gives empty output, and other columns are ignored.
    """
    assignments_df = _survivors(
        docs_df, shingle_words, similarity_percent, tile_documents
    )
    return assignments_df.selectExpr(
        "key.doc_id",
        "n_shingles",
        "survivor.doc_id AS component_id",
        "key = survivor AS kept",
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = 5,
    similarity_percent: int = 80,
    tile_documents: int = 1000,
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all columns, deduplicated on id and text."""
    assignments_df = _survivors(
        docs_df, shingle_words, similarity_percent, tile_documents
    )
    key_status_df = assignments_df.groupBy("key").agg(
        expr("any(key = survivor) AS kept"), expr("count(*) AS repeats")
    )
    join_key = unique_column_name(docs_df, "_key")
    duplicates_df = materialize(
        key_status_df.filter("NOT kept OR repeats > 1").withColumnRenamed(
            "key", join_key
        ),
        "duplicates",
    )

    keyed_df = docs_df.withColumn(join_key, _document_key())
    survivors_df = lookup_join(
        keyed_df,
        broadcast_if_small(duplicates_df.select(join_key)),
        [join_key],
        "left_anti",
    )
    repeated_keys_df = duplicates_df.filter("kept").select(join_key)
    if not repeated_keys_df.isEmpty():
        deduplicated_df = lookup_join(
            keyed_df, broadcast_if_small(repeated_keys_df), [join_key], "left_semi"
        ).dropDuplicates([join_key])
        survivors_df = survivors_df.union(deduplicated_df)
    return survivors_df.drop(join_key)


def _document_key() -> Column:
    """Build a composite key that distinguishes documents with null or duplicate ids.

    The document with the smallest key in each component is kept.
    """
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        xxhash64(_text_bytes()).alias("text_hash"),
    )


def _text_bytes() -> Column:
    return text_or_empty("text").cast("binary")


def _survivors(
    docs_df: DataFrame, width: int, percent: int, tile_documents: int
) -> DataFrame:
    """Return each row's `key`, `n_shingles` and `survivor`, the key of the document kept for its component."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and the similarity must be above 0 and at most 100"
        )
    sketcher = Sketcher(percent / 100)
    texts_df = docs_df.select(_document_key().alias("key"), _text_bytes().alias("text"))
    key_type = texts_df.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, n_shingles long, set_hash binary, bands array<long>, sketch binary"
    sketches_df = materialize(
        map_rows(texts_df, partial(_sketch_documents, sketcher, width), schema),
        "sketches",
    )

    grouped_by_set = sketches_df.filter("n_shingles > 0").groupBy("set_hash")
    sketch_aggs = [
        first(name).alias(name) for name in ("n_shingles", "bands", "sketch")
    ]
    distinct_sets_df = grouped_by_set.agg(F.min("key").alias("key"), *sketch_aggs)
    nodes_df = materialize(
        distinct_sets_df.withColumn("node", monotonically_increasing_id()), "sets"
    )

    candidates_df = materialize(_find_shared_buckets(nodes_df), "candidates")
    sketch_links = link_within_groups(
        candidates_df,
        partial(_make_sketch_matcher, sketcher.max_distance),
        tile_documents,
    )
    members_df = materialize(
        _get_cluster_members(
            sketch_links.components_across_groups(), candidates_df, nodes_df
        ),
        "families",
    )
    jaccard_links = link_within_groups(
        materialize(_join_texts(members_df, texts_df), "family-texts"),
        partial(_make_jaccard_matcher, sketcher.max_distance, width, percent),
        tile_documents * _SHINGLES_PER_WEIGHT_UNIT,
    )

    labelled_df = lookup_join(
        members_df, jaccard_links.components_of_disjoint_groups(), ["node"], "inner"
    )
    min_keys_df = labelled_df.groupBy("component").agg(F.min("key").alias("key"))
    component_survivors_df = lookup_join(
        labelled_df.select("set_hash", "component"), min_keys_df, ["component"], "inner"
    ).drop("component")
    set_survivors_df = (
        nodes_df.select("set_hash", "key")
        .union(component_survivors_df)
        .groupBy("set_hash")
        .agg(F.min("key").alias("survivor"))
    )
    assignments_df = lookup_join(sketches_df, set_survivors_df, ["set_hash"])
    return assignments_df.selectExpr(
        "key", "n_shingles", "coalesce(survivor, key) AS survivor"
    )


def _sketch_documents(
    sketcher: Sketcher, width: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for key, text in rows:
        shingles = shingle_set(text, width)
        if len(shingles):
            yield key, len(shingles), xxh3_128_digest(shingles), *sketcher.summarise(
                shingles
            )
        else:
            yield key, 0, None, None, None


def _find_shared_buckets(nodes_df: DataFrame) -> DataFrame:
    """Return the members of LSH buckets with multiple nodes, with the band key as `group` and sketch as `payload`."""
    bands_df = nodes_df.select(explode("bands").alias("group"), "node")
    buckets_df = (
        bands_df.groupBy("group")
        .agg(count("*").alias("centrality"))
        .filter("centrality > 1")
    )
    sketches_df = nodes_df.selectExpr("node", "1L AS weight", "sketch AS payload")
    return lookup_join(
        lookup_join(bands_df, buckets_df, ["group"], "inner"),
        sketches_df,
        ["node"],
        "inner",
    )


def _get_cluster_members(
    clusters_df: DataFrame, candidates_df: DataFrame, nodes_df: DataFrame
) -> DataFrame:
    """Return clustered nodes with their cluster as `group` and their total `centrality`.

    Centrality favours the original of many copies, since it shares the most band keys.
    """
    centrality_df = candidates_df.groupBy("node").agg(
        F.sum("centrality").alias("centrality")
    )
    members_df = clusters_df.withColumnRenamed("component", "group").join(
        centrality_df, "node"
    )
    return members_df.join(nodes_df.drop("bands"), "node")


def _join_texts(members_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Join cluster members to their texts and pack each sketch and text into `payload`."""
    joined_df = lookup_join(
        texts_df, broadcast_if_small(members_df), ["key"], "inner"
    ).dropDuplicates(["node"])
    weight = col("n_shingles") + _SHINGLES_PER_WEIGHT_UNIT
    payload = concat("sketch", "text")
    return joined_df.select(
        "group", "node", "centrality", weight.alias("weight"), payload.alias("payload")
    )


def _make_sketch_matcher(
    max_distance: int, payloads: list[bytes]
) -> Callable[[int, np.ndarray], np.ndarray]:
    sketches = stack_sketches([payload[:_SKETCH_BYTES] for payload in payloads])
    return lambda index, candidates: candidates[
        hamming_distances(sketches[index], sketches[candidates]) <= max_distance
    ]


def _make_jaccard_matcher(
    max_distance: int, width: int, percent: int, payloads: list[bytes]
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build a matcher that prefilters by sketch distance, then checks exact Jaccard similarity.

    Shingles get dense ids within the tile, so set intersection is a lookup in a boolean mask.
    """
    match_sketches = _make_sketch_matcher(max_distance, payloads)
    shingle_hashes = [
        shingle_set(payload[_SKETCH_BYTES:], width) for payload in payloads
    ]
    sizes = np.array([len(shingles) for shingles in shingle_hashes])
    distinct_hashes, shingle_ids = np.unique(
        np.concatenate(shingle_hashes), return_inverse=True
    )
    shingle_ids_by_doc = np.split(shingle_ids, np.cumsum(sizes)[:-1])
    mask = np.zeros(len(distinct_hashes), bool)

    def match_jaccard(index: int, candidates: np.ndarray) -> np.ndarray:
        sketch_matches = match_sketches(index, candidates)
        mask[shingle_ids_by_doc[index]] = True
        intersection_sizes = np.array(
            [
                np.count_nonzero(mask[shingle_ids_by_doc[candidate]])
                for candidate in sketch_matches.tolist()
            ],
            np.int64,
        )
        mask[shingle_ids_by_doc[index]] = False
        return sketch_matches[
            100 * intersection_sizes
            >= percent * (sizes[index] + sizes[sketch_matches] - intersection_sizes)
        ]

    return match_jaccard

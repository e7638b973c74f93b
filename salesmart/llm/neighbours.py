"""Approximate nearest neighbour search by inner product, using one-bit codes and exact reranking.

Queries and indexed vectors are hash-partitioned into blocks by id. Each pair of blocks (a tile) is processed in one
task, so neither side is broadcast or fully loaded into memory. The task derives upper bounds on the inner products
from the codes, then computes exact scores only for candidates that could be in the top k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    row_number,
    xxhash64,
)

from salesmart.llm.expressions import index_range
from salesmart.llm.one_bit_codes import Codes, Quantiser
from salesmart.llm.tasks import map_rows, ship_package
from salesmart.storage.scratch import materialize

_VECTOR_BATCH_SIZE = 64
# Estimates use single precision, so bounds within this fraction of the largest magnitude are treated as equal.
_ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class VectorIndex:
    """Vectors and their one-bit codes. The quantiser is just their mean and a rotation, so no sampling is needed."""

    rows: DataFrame
    quantiser: Quantiser


def build_index(vectors_df: DataFrame, seed: int = 0) -> VectorIndex:
    """Build an index from the `vec_id` and `embedding` columns; other columns are ignored.

    Rows are dropped if the id is null, or the vector is null, empty, all zeros or has a null, infinite or NaN
    component. For duplicate ids, the lexicographically smallest vector is kept. Shorter vectors are zero-padded.
    """
    valid_df = materialize(_clean_vectors(vectors_df), "vectors")
    means = valid_df.select(posexplode("embedding")).groupBy("pos").avg("col").collect()
    quantiser = Quantiser.around(np.array([mean for _, mean in sorted(means)]), seed)
    schema = "vec_id long, embedding array<double>, bits binary, scale double, error double, shift double"
    return VectorIndex(
        materialize(map_rows(valid_df, partial(_encode, quantiser), schema), "codes"),
        quantiser,
    )


def find_nearest_neighbours(
    index: VectorIndex,
    queries_df: DataFrame,
    k: int,
    z_score: float = 1.9,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's approximate top `k` vectors by inner product as `query_id`, `rank`, `vec_id`, `score`.

    `queries_df` is cleaned as in `build_index`, and a query never matches its own id. Scores are exact, in double
    precision, and ties go to the smaller id. If there are fewer than `k` candidates, all are returned. Empty queries
    or an empty index give no rows. A true neighbour is missed only if its score is underestimated by more than
    `z_score` standard errors. Each task holds about `block_rows` queries and as many vectors, even if many are identical.
    """
    ship_package(queries_df.sparkSession)
    valid_queries_df = materialize(_clean_vectors(queries_df), "queries")
    quantiser = index.quantiser
    n_query_blocks, n_index_blocks = (
        max(math.ceil(df.count() / block_rows), 1)
        for df in (valid_queries_df, index.rows)
    )

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        n_blocks: int,
        other_block_col: str,
        n_other_blocks: int,
    ):
        blocked_df = df.withColumn(
            block_col, pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")
        )
        return blocked_df.withColumn(
            other_block_col, explode(index_range(lit(n_other_blocks)))
        ).groupBy("query_block", "index_block")

    def search(query_table: pa.Table, index_table: pa.Table) -> pa.Table:
        return _search_tile(quantiser, query_table, index_table, k, z_score)

    tiles = group_by_tile(
        valid_queries_df, "query_block", n_query_blocks, "index_block", n_index_blocks
    ).cogroup(
        group_by_tile(
            index.rows, "index_block", n_index_blocks, "query_block", n_query_blocks
        )
    )
    candidates_df = tiles.applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _clean_vectors(vectors_df: DataFrame) -> DataFrame:
    typed_df = vectors_df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = typed_df.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _encode(quantiser: Quantiser, rows: Iterator[tuple]) -> Iterator[tuple]:
    while batch := list(islice(rows, _VECTOR_BATCH_SIZE)):
        ids, embeddings = zip(*batch, strict=True)
        vectors = quantiser.stack(embeddings)
        bits, *scalars = quantiser.encode(vectors)
        yield from zip(ids, vectors, map(bytes, bits), *scalars, strict=True)


def _search_tile(
    quantiser: Quantiser,
    query_table: pa.Table,
    index_table: pa.Table,
    k: int,
    z_score: float,
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if index_table.num_rows:
        ids = index_table["vec_id"].to_numpy()
        vectors = (
            index_table["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(ids), -1)
        )
        bits = np.frombuffer(
            b"".join(index_table["bits"].to_pylist()), np.uint8
        ).reshape(len(ids), -1)
        codes = Codes(
            bits, *(index_table[name].to_numpy() for name in Codes._fields[1:])
        )
        signs = quantiser.signs(codes)
        for batch in query_table.to_batches(_VECTOR_BATCH_SIZE):
            queries = quantiser.stack(batch["embedding"].to_pylist())
            bounds = quantiser.upper_bounds(queries, codes, signs, z_score)
            for query_id, query, query_bounds in zip(
                batch["vec_id"].to_pylist(), queries, bounds, strict=True
            ):
                candidate_indices = np.flatnonzero(ids != query_id)
                indices, scores = _rerank(
                    vectors,
                    candidate_indices,
                    query,
                    query_bounds[candidate_indices],
                    k,
                )
                top_k = np.lexsort((ids[indices], -scores))[:k]
                results.append(
                    (np.full(len(top_k), query_id), ids[indices[top_k]], scores[top_k])
                )
    return pa.table(
        [np.concatenate(column) for column in zip(*results, strict=True)],
        ["query_id", "vec_id", "score"],
    )


def _rerank(
    vectors: np.ndarray,
    indices: np.ndarray,
    query: np.ndarray,
    bounds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and exact scores of the vectors that may be in the top `k`.

    The vectors with the highest upper bounds set a score threshold. Every vector whose bound reaches it is then scored.
    """

    def compute_exact_scores(selected_indices: np.ndarray) -> np.ndarray:
        # Unlike a matrix product, this rounds identical vectors the same way regardless of position, preserving ties.
        return (vectors[selected_indices] * query).sum(axis=1)

    if len(indices) <= 4 * k:
        return indices, compute_exact_scores(indices)
    shortlist = np.argpartition(bounds, -4 * k)[-4 * k :]
    score_threshold = np.sort(compute_exact_scores(indices[shortlist]))[-k]
    bound_cutoff = (
        min(score_threshold, bounds[shortlist].min())
        - _ROUNDING_TOLERANCE * np.abs(bounds).max()
    )
    candidate_indices = indices[bounds >= bound_cutoff]
    scores = compute_exact_scores(candidate_indices)
    return (
        candidate_indices[scores >= score_threshold],
        scores[scores >= score_threshold],
    )

"""Approximate nearest neighbour search by cosine similarity, using multi-index hashing of learned binary codes.

Vectors are hash-partitioned into shards and queries into blocks. Each task indexes one shard's codes (see
``hamming``), expands each query's Hamming radius until closer vectors are unlikely to lie outside it, and reranks
the candidates by exact cosine similarity. Spark then merges the top-k results from each shard.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.arrays import parent_indices, run_offsets
from shelfcast.llm.hamming import (
    BinaryQuantiser,
    MultiIndex,
    fit_quantiser,
    hamming_distances,
)
from shelfcast.operators.ordering import top_k_per_group
from shelfcast.sources.scratch import materialize, stores_only_result
from shelfcast.sources.tables import create_small_table

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERIES_PER_STEP = 64
_VALUES_PER_STEP = 1 << 18


@dataclass(frozen=True)
class NeighbourSettings:
    """Search settings: ``neighbours`` results per query, the minimum expected ``recall``, and code length in ``bits``.

    The quantiser is fitted on at most ``sample_rows`` vectors. Each task holds one shard of vectors and one block of
    queries, with about ``shard_values`` vector components in each.
    """

    neighbours: int = 5
    recall: float = 0.97
    bits: int = 256
    sample_rows: int = 10_000
    shard_values: int = 1 << 21
    seed: int = 42

    def __post_init__(self):
        if self.bits <= 0 or self.bits % 64 or not 0 < self.recall < 1:
            raise ValueError(
                "bits must be a multiple of 64, and recall between 0 and 1"
            )


@stores_only_result
def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    settings: NeighbourSettings = NeighbourSettings(),
) -> DataFrame:
    """Return each query's nearest neighbours as ``query_id``, ``rank`` (one-based), ``vec_id`` and cosine ``score``.

    Both inputs need ``vec_id`` and ``embedding``. A query never matches its own id, and ties go to the smaller id.
    Rows that share an id count as one item with their highest score. Rows are skipped if the id is null, or if the
    vector is null, all zeros, not of the most common dimension, or has a null or non-finite component. If there are
    fewer candidates than requested, all are returned, which may be none. Other columns are ignored.
    """
    vectors = materialize(_filter_valid_vectors(vectors))
    dim_counts = (
        vectors.groupBy(F.size("embedding").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
    )
    if not (most_common := dim_counts.first()):
        return create_small_table(
            vectors.sparkSession,
            [],
            "query_id bigint, rank int, vec_id bigint, score double",
        )
    dim, n_vectors = most_common
    vectors = vectors.where(F.size("embedding") == dim)
    queries = materialize(
        _filter_valid_vectors(queries).where(F.size("embedding") == dim)
    )

    row_hash = F.xxhash64(F.lit(settings.seed), "vec_id", "embedding")
    sample = _Vectors(vectors.orderBy(row_hash).limit(settings.sample_rows).toArrow())
    coder = fit_quantiser(
        sample.units, settings.bits, settings.neighbours, settings.recall, settings.seed
    )

    n_shards, n_blocks = (
        ceil(max(n, 1) * dim / settings.shard_values)
        for n in (n_vectors, queries.count())
    )
    vectors = vectors.withColumn("shard", F.pmod(row_hash, n_shards)).withColumn(
        "block", _explode_range(n_blocks)
    )
    queries = queries.withColumn("shard", _explode_range(n_shards)).withColumn(
        "block", F.pmod(row_hash, n_blocks)
    )
    tiles = vectors.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block"))
    search = partial(_search_tile, coder, settings.neighbours)
    candidates = tiles.applyInArrow(
        lambda shard, block: search(shard, block), from_arrow_schema(_RESULT_SCHEMA)
    )
    max_scores = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked = top_k_per_group(
        max_scores,
        ["query_id"],
        [F.desc("score"), "vec_id"],
        settings.neighbours,
        "rank",
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return (
        vectors.where(is_valid)
        .select(F.col("vec_id").cast("bigint"), "embedding")
        .distinct()
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1)))


class _Vectors:
    """Double-precision vectors, each scaled by a power of two to avoid overflow without changing cosine similarity."""

    def __init__(self, rows: pa.Table):
        self.ids = rows["vec_id"].to_numpy()
        values = (
            rows["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(rows), -1)
        )
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt((self.values * self.values).sum(axis=1))
        self.units = self.values / self.norms[:, None]

    def cosines(
        self, indices: np.ndarray, other: "_Vectors", other_indices: np.ndarray
    ) -> np.ndarray:
        """Return the cosine similarity of each pair of rows given by ``indices`` and ``other_indices``."""
        dot_products = np.empty(len(indices))
        batch_size = max(_VALUES_PER_STEP // self.values.shape[1], 1)
        for start in range(0, len(indices), batch_size):
            batch = slice(start, start + batch_size)
            dot_products[batch] = (
                self.values[indices[batch]] * other.values[other_indices[batch]]
            ).sum(axis=1)
        return dot_products / (self.norms[indices] * other.norms[other_indices])


class _Shard:
    """A shard of vectors with their binary codes and search index."""

    def __init__(self, rows: pa.Table, coder: BinaryQuantiser):
        self.vectors, self.coder = _Vectors(rows), coder
        self.codes = coder.encode(self.vectors.units)
        self.index = MultiIndex(self.codes)

    def search(self, queries: _Vectors, neighbours: int) -> pa.Table:
        """Probe increasing Hamming radii, tightening each query's maximum radius as its k-th best score improves."""
        codes = self.coder.encode(queries.units)
        n_rows = len(self.codes)
        max_radii = np.full(len(codes), float(self.coder.bits))
        is_seen = np.zeros(len(codes) * n_rows, bool)
        top_k = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        for radius in range(self.coder.bits + 1):
            if not len(active := np.flatnonzero(max_radii >= radius)):
                break
            query, row = self.index.probe(codes[active], radius)
            pair_ids = active[query] * n_rows + row
            unseen = np.flatnonzero(~is_seen[pair_ids])
            is_seen[pair_ids] = True
            query, row = active[query[unseen]], row[unseen]
            is_match = (
                hamming_distances(
                    codes.take(query, axis=0), self.codes.take(row, axis=0)
                )
                <= max_radii[query]
            )
            is_match &= queries.ids[query] != self.vectors.ids[row]
            query, row = query[is_match], row[is_match]
            candidates = (
                query,
                self.vectors.ids[row],
                queries.cosines(query, self.vectors, row),
            )
            *top_k, rank = _top_k_per_query(
                *map(np.concatenate, zip(top_k, candidates, strict=True)), neighbours
            )
            filled = top_k[0][rank == neighbours - 1]
            kth_scores = top_k[2][rank == neighbours - 1]
            max_radii[filled] = np.minimum(
                max_radii[filled], self.coder.radius(queries.units[filled], kth_scores)
            )
        return pa.table([queries.ids[top_k[0]], *top_k[1:]], schema=_RESULT_SCHEMA)


def _top_k_per_query(
    query_idx: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the top ``k`` distinct ids for each query, with their scores and zero-based ranks."""
    order = np.lexsort((-scores, vec_ids, query_idx))
    order = order[run_offsets(query_idx[order], vec_ids[order])[:-1]]
    order = order[np.lexsort((-scores[order], query_idx[order]))]
    query_offsets = run_offsets(query_idx[order])
    rank = np.arange(len(order)) - query_offsets[parent_indices(query_offsets)]
    order = order[rank < k]
    return query_idx[order], vec_ids[order], scores[order], rank[rank < k]


def _search_tile(
    coder: BinaryQuantiser, neighbours: int, vectors: pa.Table, queries: pa.Table
) -> pa.Table:
    if not len(vectors) or not len(queries):
        return _RESULT_SCHEMA.empty_table()
    shard = _Shard(vectors, coder)
    offsets = range(0, len(queries), _QUERIES_PER_STEP)
    return pa.concat_tables(
        shard.search(_Vectors(queries.slice(i, _QUERIES_PER_STEP)), neighbours)
        for i in offsets
    )

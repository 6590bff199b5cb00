"""Test nearest-neighbour search against brute force."""

import numpy as np
import pytest

from shelfcast.llm.neighbours import NeighbourSettings, nearest_neighbours
from shelfcast.llm.queries import embedding_neighbours
from shelfcast.sources.tables import read_table, create_small_table
from tests.llm.corpus import with_clashing_columns
from tests.support import rows

RANDOM = np.random.default_rng(0)
POINTS = {
    "uniform": RANDOM.normal(size=(5000, 48)),
    "clustered off centre": RANDOM.normal(size=(40, 300)).repeat(30, axis=0)
    + RANDOM.normal(3, 0.3, (1200, 300)),
    "on a circle": RANDOM.normal(size=(1500, 2)),
}


def vectors(spark, values):
    return create_small_table(spark, values, "vec_id bigint, embedding array<double>")


def compute_recall(neighbours, ids, points):
    """Return recall@5 against the exact nearest neighbours, and assert that ranks and scores are correct."""
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    index_by_id = {vec_id: index for index, vec_id in enumerate(ids)}
    hits = 0
    query_ids = [vec_id for vec_id in ids if vec_id % 50 == 0]
    assert [row[:2] for row in neighbours] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    for query_id, _, vec_id, score in neighbours:
        cosines = unit_vectors @ unit_vectors[index_by_id[query_id]]
        assert vec_id != query_id and score == pytest.approx(
            cosines[index_by_id[vec_id]], abs=1e-12
        )
        hits += index_by_id[vec_id] in np.argsort(-cosines)[:6]
    assert neighbours == sorted(neighbours, key=lambda row: (row[0], -row[3], row[2]))
    return hits / len(neighbours)


@pytest.mark.parametrize(
    "shard_values", [1 << 21, 4000], ids=["one shard", "shards and blocks"]
)
@pytest.mark.parametrize("shape", POINTS)
def test_recall_meets_target(spark, shape, shard_values):
    df = vectors(spark, enumerate(POINTS[shape].tolist()))
    neighbours_df = nearest_neighbours(
        df, df.filter("vec_id % 50 = 0"), NeighbourSettings(shard_values=shard_values)
    )
    assert (
        compute_recall(rows(neighbours_df), range(len(POINTS[shape])), POINTS[shape])
        >= 0.95
    )


def test_breaks_ties_by_id_and_ignores_invalid_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 2.0, 0.0],
    ]
    values = [
        *enumerate(invalid_embeddings),
        (None, [1.0, 2.0]),
        *((vec_id, [1.0, 2.0]) for vec_id in range(10, 900)),
    ]
    df = with_clashing_columns(
        vectors(spark, [*values, (11, [1.0, 2.0]), (12, [2.0, 4.0]), (13, [-1.0, 0.0])])
    )
    neighbours_df = nearest_neighbours(df, df.filter("vec_id <= 11 OR vec_id IS NULL"))
    assert rows(neighbours_df, "query_id", "vec_id") == [
        (q, vec_id) for q in (10, 11) for vec_id in range(10, 16) if vec_id != q
    ]


def test_small_input_returns_all_neighbours_regardless_of_distance_or_magnitude(spark):
    df = vectors(spark, [(1, [1e300, 0.0]), (2, [-1e-300, 0.0]), (3, [0.0, 5.0])])
    assert rows(nearest_neighbours(df, df.filter("vec_id = 1"))) == [
        (1, 1, 3, 0.0),
        (1, 2, 2, -1.0),
    ]
    assert nearest_neighbours(df.limit(1), df.limit(1)).isEmpty()
    assert nearest_neighbours(df, df.limit(0)).isEmpty()


def test_query_meets_recall_target(spark, sample_dir):
    ids, points = zip(
        *rows(read_table(spark, sample_dir, "embeddings"), "vec_id", "embedding"),
        strict=True
    )
    assert (
        compute_recall(
            rows(embedding_neighbours(spark, sample_dir)), ids, np.array(points)
        )
        >= 0.9
    )

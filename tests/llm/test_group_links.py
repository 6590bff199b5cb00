"""Test that large groups with several near-duplicate clusters are linked exactly, sending each text to few cells."""

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import group_links
from shelfcast.llm.chosen_path import SimilaritySettings
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import create_small_table
from tests.llm.corpus import random_text
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.support import rows

SMALL_BLOCK_SETTINGS = SimilaritySettings(shingle_words=4, block_bytes=20)
TEMPLATE = random_text("template", 85)


def make_page(cluster_id, copy_index):
    """Build a page's text. Pages in one cluster are near-duplicates; across clusters they share 70% of shingles."""
    return f"{TEMPLATE} {random_text(f'family{cluster_id}', 17)} f{cluster_id}c{copy_index}"


@pytest.fixture
def texts_sent(monkeypatch):
    row_counts = []
    original_confirm = group_links._confirm

    def confirm_spy(cells_df, *args):
        row_counts.append(cells_df.count())
        return original_confirm(cells_df, *args)

    monkeypatch.setattr(group_links, "_confirm", confirm_spy)
    return row_counts


def assert_components_match_brute_force(spark, texts):
    expected = sorted(brute_force_clusters(list(enumerate(texts))))
    records = [
        (vertex, n_shingles, texts[vertex]) for vertex, n_shingles, _, _ in expected
    ]
    vertices_df = materialize(
        create_small_table(
            spark, records, "vertex bigint, n_shingles bigint, text string"
        )
    )
    members_df = vertices_df.drop("text").withColumns(
        {"group": F.lit(0), "weight": F.lit(1)}
    )
    roots = dict(
        rows(
            group_links.link_groups(
                members_df, vertices_df.select("vertex", "text"), SMALL_BLOCK_SETTINGS
            )
        )
    )
    assert [roots.get(vertex, vertex) for vertex in range(len(texts))] == [
        root for _, _, root, _ in expected
    ]


@pytest.mark.parametrize(
    "sizes", [[200, 150, 100], [1, 2, 3] * 80], ids=["large families", "small families"]
)
def test_linking_scales_linearly_for_clusters_sharing_a_template(
    spark, texts_sent, sizes
):
    assert_components_match_brute_force(
        spark,
        [
            make_page(cluster_id, copy_index)
            for cluster_id, size in enumerate(sizes)
            for copy_index in range(size)
        ],
    )
    assert sum(texts_sent) <= 4 * sum(sizes)


def test_links_near_duplicates_with_no_shared_rare_shingle(spark):
    boilerplate_pages = [f"{TEMPLATE} {word}" for word in ("one", "two")]
    assert_components_match_brute_force(
        spark,
        [
            *boilerplate_pages,
            *(f"{TEMPLATE} {random_text(seed, 40)}" for seed in range(300)),
        ],
    )

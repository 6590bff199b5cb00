"""Test that every prefix of a data mixture deviates from the target weights by less than one block."""

from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.mixing import (
    MixSettings,
    _SchedulePeriod,
    earliest_deadline_first,
    mix_sources,
    schedule_sources,
)
from shelfcast.llm.queries import source_schedule
from shelfcast.sources.tables import create_small_table
from tests.llm.corpus import with_clashing_columns
from tests.support import rows


def make_corpus(spark, sizes):
    values = enumerate(source for source, size in sizes.items() for _ in range(size))
    return create_small_table(spark, values, "doc_id bigint, source string")


def assert_proportional_to_weights(sources_by_slot, weights):
    slot_counts = Counter()
    total_weight = sum(weights.values())
    for n_slots, source in enumerate(sources_by_slot, 1):
        slot_counts[source] += 1
        assert all(
            abs(slot_counts[name] - Fraction(weight * n_slots, total_weight)) < 1
            for name, weight in weights.items()
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=9))
def test_every_prefix_of_period_is_proportional_to_weights(shares):
    assignments = sorted(
        (slot, source)
        for source, slots in enumerate(earliest_deadline_first(shares))
        for slot in slots
    )
    assert [slot for slot, _ in assignments] == list(range(sum(shares)))
    assert_proportional_to_weights(
        [source for _, source in assignments], dict(enumerate(shares))
    )


@pytest.mark.parametrize("block", [1, 4])
def test_schedules_blocks_between_release_and_deadline_until_source_is_exhausted(
    spark, as_if_large, block
):
    df = make_corpus(spark, {"hot": 600, "b": 90, None: 81, "unwanted": 5})
    schedule = schedule_sources(
        df, {"hot": 0.5, "b": 0.3, None: 0.2, "absent": 9}, MixSettings(block)
    ).collect()
    blocks = sorted({(row.slot, row.source) for row in schedule if row.selected})
    assert [slot for slot, _ in blocks] == list(range(len(blocks)))
    assert_proportional_to_weights(
        [source for _, source in blocks], {"hot": 5, "b": 3, None: 2}
    )
    assert len(schedule) == 776 and all(
        row.selected for row in schedule if row.source == "b"
    )
    assert max(Counter((row.source, row.block) for row in schedule).values()) == block
    for row in schedule:
        assert (
            (row.slot, row.selected) == (None, False)
            if row.weight == 0
            else row.release <= row.slot < row.deadline
        )


def test_size_column_applies_weights_to_token_counts(spark):
    df = make_corpus(spark, {"long": 50, "short": 2000}).selectExpr(
        "*", "if(source = 'long', 20, NULL) AS tokens"
    )
    mixed_df = mix_sources(
        df, {"long": 1, "short": 1}, MixSettings(block_size=100, size_column="tokens")
    )
    assert Counter(row.source for row in mixed_df.collect()) == {
        "long": 50,
        "short": 1000,
    }


def test_default_weights_downsample_only_dominant_source(spark):
    mixed_df = mix_sources(
        make_corpus(spark, {"hot": 900, "a": 100, "b": 99, "tiny": 1})
    )
    counts = Counter(row.source for row in mixed_df.collect())
    assert (counts["a"], counts["b"], counts["tiny"]) == (100, 99, 1) and 490 < counts[
        "hot"
    ] < 510


def test_long_tail_source_is_not_downsampled_in_large_corpus(spark):
    source_expr = "CASE WHEN id < 5 THEN 'tail' WHEN id < 150000 THEN 'hot' ELSE concat('mid', id % 3) END AS source"
    schedule_df = schedule_sources(
        spark.range(330_001).selectExpr("id AS doc_id", source_expr)
    )
    assert rows(schedule_df.filter("NOT selected").select("source").distinct()) == [
        ("hot",)
    ]
    n_rows, n_slots, max_slot = (
        schedule_df.filter("selected")
        .selectExpr("count(*)", "count(DISTINCT slot)", "max(slot)")
        .head()
    )
    assert n_rows == n_slots == max_slot + 1


@pytest.mark.parametrize("light", [1e-6, 1e-15])
def test_near_zero_weight_is_preserved_and_does_not_truncate_mixture(spark, light):
    schedule = schedule_sources(
        make_corpus(spark, {"a": 300, "tiny": 1}), {"a": 1, "tiny": light}
    ).collect()
    assert sorted((row.slot, row.source) for row in schedule if row.selected) == [
        (slot, "a") for slot in range(300)
    ]
    (tiny_row,) = (row for row in schedule if row.source == "tiny")
    assert (
        tiny_row.weight / light == pytest.approx(1 / (1 + light))
        and 300 <= tiny_row.slot < tiny_row.deadline
    )


def test_short_ranges_match_single_pass_schedule(spark):
    sizes = dict(zip("abcdefg", (701, 333, 97, 29, 3, 2, 1), strict=True))
    schedule = schedule_sources(
        make_corpus(spark, sizes), sizes, MixSettings(range_blocks=1)
    ).collect()
    slots = [
        sorted(row.slot for row in schedule if row.source == source) for source in sizes
    ]
    assert slots == earliest_deadline_first(list(sizes.values()))


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.tuples(st.integers(0, 60), st.integers(1, 90)), min_size=1, max_size=9),
    st.integers(1, 30),
)
def test_concatenated_ranges_of_any_length_match_single_pass_schedule(
    sources, range_blocks
):
    period = _SchedulePeriod(
        [share for share, _ in sources], [min(source) for source in sources]
    )
    combined, pending = [], []
    for start, stop in pairwise(period.bounds(range_blocks)):
        combined += period.schedule(start, stop, pending)
        pending = period.waiting_after(
            start, stop, pending, period.left_over(start, stop)
        )
    assert combined == list(period.schedule(0, period.length)) and len(combined) == sum(
        period.turns
    )


def test_mixing_handles_high_source_cardinality(spark):
    assert (
        mix_sources(
            spark.range(100_001).selectExpr("id AS doc_id", "string(id) AS source")
        ).count()
        == 100_001
    )


def test_mixing_returns_selected_rows_in_slot_order_regardless_of_partitioning(spark):
    df = make_corpus(spark, {"a": 30, "b": 10})
    edge_cases_df = create_small_table(spark, [(None, "b"), (35, "b")], df.schema)
    df = with_clashing_columns(df.union(edge_cases_df))
    schedule_df = schedule_sources(df, {"a": 1, "b": 1})
    slot_by_id = {
        row.doc_id: row.slot for row in schedule_df.filter("selected").collect()
    }
    mixed_df = mix_sources(df.repartition(7), {"a": 1, "b": 1})
    assert mixed_df.columns == df.columns
    assert [row.doc_id for row in mixed_df.collect()] == sorted(
        [*slot_by_id, 35], key=slot_by_id.get
    )


def test_invalid_weights_raise_value_error(spark):
    df = make_corpus(spark, {"a": 1, "b": 1})
    with pytest.raises(ValueError, match="not negative"):
        schedule_sources(df, {"a": -1})
    with pytest.raises(ValueError, match="64 bits"):
        schedule_sources(df, {"a": 1, "b": 1e-30})


def test_query_assigns_unique_slot_to_each_document(spark, sample_dir):
    slots = rows(source_schedule(spark, sample_dir), "slot")
    assert (
        len(set(slots))
        == len(slots)
        == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    )

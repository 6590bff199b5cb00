"""Training on packed rows produces the same trees as Spark ML with far less storage."""

import inspect
import socket
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD, cloudpickle
from pyspark.sql import functions as F

from shelfcast.config import BoosterSettings
from shelfcast.models import boosting, histograms
from shelfcast.models.boosting import fit_model
from tests.support import rows

FEATURES = ("price", "stock", "weekday")
BOOSTER_SETTINGS = BoosterSettings(trees=3, learning_rate=0.2, max_depth=3, tasks=2)


@pytest.fixture(scope="module")
def sales(spark):
    columns = {
        "price": F.rand(10),
        "stock": F.when(F.rand(20) < 0.9, F.rand(30)),
        "weekday": F.col("id") % 7,
    }
    units = F.expr("100 * price * coalesce(stock, 2) + 9 * weekday + 20 * rand(40)")
    return spark.range(0, 30_000, 1, 3).withColumns(columns).withColumn("units", units)


def test_trees_match_spark_ml(sales):
    row_hash = F.xxhash64(*FEATURES, "units")
    partitioned_df = sales.repartition(
        BOOSTER_SETTINGS.tasks, row_hash
    ).sortWithinPartitions(row_hash)
    examples = boosting._build_examples(partitioned_df, FEATURES, "units")
    models = fit_model(
        sales, FEATURES, BOOSTER_SETTINGS, "units"
    ).trees, boosting._build_regressor(BOOSTER_SETTINGS).fit(examples)
    np.testing.assert_allclose(
        *(
            model.transform(examples).select("_prediction").toArrow()[0]
            for model in models
        )
    )
    np.testing.assert_allclose(
        *(model.featureImportances.toArray() for model in models)
    )


def test_fit_writes_compact_checkpoints_and_leaves_nothing_cached(spark, sales):
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    java_context = spark.sparkContext._jsc
    files_before = set(checkpoint_dir.rglob("part-*"))
    cached_before = set(java_context.getPersistentRDDs())
    fit_model(
        sales, FEATURES, replace(BOOSTER_SETTINGS, trees=22, max_depth=1), "units"
    )
    assert (
        sum(
            path.stat().st_size
            for path in set(checkpoint_dir.rglob("part-*")) - files_before
        )
        < 12 * sales.count()
    )
    assert set(java_context.getPersistentRDDs()) <= cached_before


def test_fit_accepts_single_row_and_rejects_infinite_target(sales):
    single_row_df = sales.limit(1).withColumn("units", F.lit(7))
    assert rows(
        fit_model(single_row_df, FEATURES, BOOSTER_SETTINGS, "units").predict(
            single_row_df, "guess"
        ),
        "guess",
    ) == [(7.0,)]
    with pytest.raises(ValueError, match="not finite"):
        fit_model(
            single_row_df.withColumn("units", F.lit(float("inf"))),
            FEATURES,
            BOOSTER_SETTINGS,
            "units",
        )


def test_aggregates_one_histogram_per_sibling_pair(sales, monkeypatch):
    node_counts, original_reduce = [], RDD.reduce

    def reduce_spy(rdd, func):
        sums = original_reduce(rdd, func)
        node_counts.append(len(sums))
        return sums

    monkeypatch.setattr(RDD, "reduce", reduce_spy)
    model = fit_model(sales, FEATURES, replace(BOOSTER_SETTINGS, trees=1), "units")
    assert (node_counts, model.trees.totalNumNodes) == ([1, 1, 2], 15)


def test_partition_count_scales_with_rows_without_changing_subsampled_model(
    sales, monkeypatch
):
    settings = replace(BOOSTER_SETTINGS, trees=2, row_share=0.9, feature_share=0.6)
    partitioned_dfs = []
    original_pin = boosting.pin_partitions
    monkeypatch.setattr(
        boosting,
        "pin_partitions",
        lambda df: partitioned_dfs.append(df) or original_pin(df),
    )
    baseline_model = fit_model(sales, FEATURES, settings, "units")
    monkeypatch.setattr(boosting, "_MIN_ROWS_PER_TASK", 5_000)
    monkeypatch.setattr(boosting, "_MAX_ROWS_PER_TASK", 5_000)
    repartitioned_model = fit_model(sales, FEATURES, settings, "units")
    assert [df.rdd.getNumPartitions() for df in partitioned_dfs] == [2, 6]
    assert rows(baseline_model.predict(sales)) == rows(
        repartitioned_model.predict(sales)
    )


@pytest.mark.parametrize("sample", [None, (2654435761, 2**31)])
@pytest.mark.parametrize(
    "moves", [[], [(0, 0, 20, 1), (0, 4, 700, 2), (1, 2, 3, 3), (3, 3, 0, 4)]]
)
def test_bit_packed_features_have_exact_histograms(moves, sample):
    rng = np.random.default_rng(1)
    bin_counts = [64, 64, 7, 2, 5000, 1, 13]
    num_rows = 150_000
    bins = [rng.integers(num_bins, size=num_rows) for num_bins in bin_counts]
    labels = rng.integers(-50, 50, num_rows).astype(float)
    hashes = rng.integers(2**32, size=num_rows)
    edges = [np.arange(num_bins - 1) + 0.5 for num_bins in bin_counts]
    layout = histograms.build_layout(edges)
    batches = pa.table([*bins, labels, hashes], names=list("abcdefghi")).to_batches(
        10_000
    )
    packed = pa.Table.from_batches(
        histograms.pack(edges, layout, 1.0, True, batches)
    ).to_pylist()
    blocks = list(histograms.unpack(layout, True, (row.values() for row in packed)))
    assert {len(words) for words, *_ in blocks} == {3}

    slots = np.zeros(num_rows, int)
    target_slots = [4, 0, 2] if moves else [0]
    for slot, feature, threshold, right_slot in moves:
        slots[(slots == slot) & (bins[feature] > threshold)] = right_slot
    sample_mask = (
        hashes.astype(np.uint32) * np.uint32(sample[0]) < sample[1] if sample else True
    )
    (sums,) = histograms.sum_by_bin(layout, moves, target_slots, sample, blocks)
    for slot, slot_sums in zip(target_slots, sums, strict=True):
        row_mask = (slots == slot) & sample_mask
        for feature_bins, histogram in zip(bins, slot_sums, strict=True):
            np.testing.assert_array_equal(
                histogram.real,
                np.bincount(feature_bins, labels * row_mask, len(histogram)),
            )
            np.testing.assert_array_equal(
                histogram.imag, np.bincount(feature_bins, row_mask, len(histogram))
            )
    updated_blocks = histograms.subtract(layout, moves, np.arange(1.0, 6.0), blocks)
    np.testing.assert_array_equal(
        np.concatenate([residuals for _, residuals, _ in updated_blocks]),
        labels - slots - 1,
    )


def test_sum_by_bin_enables_tcp_nodelay_on_worker_socket(spark):
    sum_by_bin = histograms.sum_by_bin

    def check_tcp_nodelay(empty_partition):
        connection = next(
            call.frame.f_locals["sock"]
            for call in inspect.stack(0)
            if call.function == "worker"
        )
        connection.setsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY, 0)
        list(sum_by_bin([(0, 0, 1)], [], [0], None, empty_partition))
        yield bool(connection.getsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY))

    assert spark.sparkContext.parallelize([], 1).mapPartitions(
        check_tcp_nodelay
    ).collect() == [True]


def test_tree_level_runs_in_one_wave_when_tasks_slightly_exceed_cores(
    spark, sales, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    task_counts = set()
    original_reduce = RDD.reduce
    monkeypatch.setattr(
        RDD,
        "reduce",
        lambda rdd, func: task_counts.add(rdd.getNumPartitions())
        or original_reduce(rdd, func),
    )
    fit_model(sales, FEATURES, replace(BOOSTER_SETTINGS, tasks=cores + 1), "units")
    assert task_counts == {cores}


def test_task_code_is_not_repickled_for_each_tree_level(sales, monkeypatch):
    pickled = []
    original_reducer = cloudpickle.Pickler.reducer_override

    def reducer_spy(pickler, value):
        pickled.append(value)
        return original_reducer(pickler, value)

    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", reducer_spy)
    fit_model(sales, FEATURES, BOOSTER_SETTINGS, "units")
    assert any(value is histograms.unpack for value in pickled)
    assert sum(value is histograms.sum_by_bin for value in pickled) <= 1


def test_assigns_and_aggregates_rows_for_level_with_hundreds_of_nodes():
    bins = np.random.default_rng(2).permutation(np.arange(1200, dtype=np.uint16) % 600)
    layout = [(0, 0, 10)]
    moves = [(0, 0, slot - 1, slot) for slot in range(599, 0, -1)]
    target_slots = list(range(599, 0, -2))
    slot_markers = {slot: marker for marker, slot in enumerate(target_slots, 1)}
    row_markers = histograms._mark_rows_by_slot(
        layout, bins[None], moves, slot_markers, np.ones(len(bins), bool)
    )
    assert row_markers.tolist() == [slot_markers.get(slot, 0) for slot in bins.tolist()]
    (sums,) = histograms.sum_by_bin(
        layout,
        moves,
        target_slots,
        None,
        [(bins[None], bins.astype(float), bins[:0])] * 2,
    )
    np.testing.assert_array_equal(
        sums[:, 0], np.diag(4 * np.arange(1024) + 4j)[target_slots]
    )


@pytest.mark.parametrize("depth", [0, 9])
def test_error_curve_matches_spark_ml_without_row_by_row_evaluation(
    sales, monkeypatch, depth
):
    model = fit_model(
        sales.filter("id < 300"),
        FEATURES,
        replace(BOOSTER_SETTINGS, max_depth=depth),
        "units",
    )
    expected = model.trees.evaluateEachIteration(
        boosting._build_examples(sales, FEATURES, "units"), "squared"
    )
    monkeypatch.delattr(type(model.trees), "evaluateEachIteration")
    curve = sorted(model.error_curve(sales, "units").collect())
    np.testing.assert_allclose(
        curve,
        [(count, 30_000, mse**0.5) for count, mse in enumerate(expected, 1)],
        1e-12,
    )
    assert (
        rows(model.error_curve(sales.filter("id < 0"), "units"), "test_rows", "rmse")
        == [(0, None)] * 3
    )


def test_nodes_with_identical_splits_share_one_comparison():
    compared_thresholds = []

    class ComparisonSpy(np.ndarray):
        def __gt__(self, threshold):
            compared_thresholds.append(threshold)
            return np.asarray(self) > threshold

    words = np.arange(13, dtype=np.uint8)[None].view(ComparisonSpy)
    layout = [(0, 0, 2), (0, 2, 2)]
    moves = [(0, 0, 1, 1), (0, 1, 0, 2), (1, 1, 0, 3)]
    row_markers = histograms._mark_rows_by_slot(
        layout, words, moves, {1: 1, 2: 2, 3: 3}, np.arange(13) != 7
    )
    assert (row_markers.tolist(), compared_thresholds) == (
        [0, 0, 1, 1, 2, 2, 3, 0, 2, 2, 3, 3, 2],
        [1, 0],
    )

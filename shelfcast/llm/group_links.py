"""Find all links within candidate groups using full shingle sets, avoiding all-pairs comparison of large groups.

Tasks compare the members of one bounded-size *cell* at a time and emit a spanning forest of the links. A group that
fits in one block is a single cell. Larger groups are processed in steps:

1. Randomly partition the group into blocks twice, which connects large clusters of near-duplicates.
2. Prune members with too few *bridges* (shingles shared by multiple components) to form another link, such as pages
   that only share a template, or two large clusters whose similarity is below the threshold.
3. Bucket the remaining members by MinHashes of their rare bridges, which connects small clusters. This leaves fewer
   bridges, so steps 2 and 3 repeat while the groups keep shrinking.
4. Compare each member still outside the group's largest component with all remaining members of the group.

The first three steps take linear time. The last makes the result exact.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import iter_complete_groups
from shelfcast.llm.chosen_path import SimilaritySettings
from shelfcast.llm.components import connected_components
from shelfcast.llm.shingles import label_components, shingle_sets, similar_pairs
from shelfcast.operators.lookup import join_lookup
from shelfcast.sources.scratch import (
    materialize,
    materialize_summary,
    stores_only_result,
)

_PICKS = 2
# With at most this many blocks outside the largest component, direct comparison is cheaper than another bridge round.
_FEW_BLOCKS = 4
_LEAST_SHRINKAGE = 0.75


def link_groups(
    members: DataFrame, texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return the connected components formed by all within-group links, as ``vertex`` and ``root``.

    Both inputs must be materialized. ``members`` has ``group``, ``vertex``, ``n_shingles`` and ``weight`` (the bytes
    the vertex occupies in a block). ``texts`` has ``vertex`` and ``text``.
    """
    n_blocks = F.ceil(F.sum("weight") / settings.block_bytes).alias("blocks")
    group_sizes = materialize_summary(members.groupBy("group").agg(n_blocks))
    with_sizes = join_lookup(members, group_sizes, ["group"], spread="vertex")
    is_large_group = F.col("blocks") > 1
    replicated = with_sizes.withColumn(
        "cut", F.explode(F.sequence(F.lit(0), is_large_group.cast("int")))
    )
    cell = F.col("cut") * F.col("blocks") + F.pmod(
        F.xxhash64("vertex", "cut"), "blocks"
    )
    roots = connected_components(
        _confirm(replicated.withColumn("cell", cell), texts, settings)
    )
    if group_sizes.filter(is_large_group).isEmpty():
        return roots
    return _link_large_groups(with_sizes.filter(is_large_group), roots, texts, settings)


def _link_large_groups(
    members: DataFrame, roots: DataFrame, texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    members = _with_roots(members, roots)
    prev_outer_blocks = inf
    layouts = _plan_block_layouts(members, settings)
    if _count_outer_blocks(layouts, beyond=1):
        for attempt in count():
            members = _filter_linkable_members(members, texts, settings, attempt)
            layouts = _plan_block_layouts(members, settings)
            outer_blocks = _count_outer_blocks(layouts, beyond=_FEW_BLOCKS)
            if not 0 < outer_blocks <= _LEAST_SHRINKAGE * prev_outer_blocks:
                break
            cells = members.select(
                F.lit(0).alias("group"), F.explode("picks").alias("cell"), "vertex"
            ).distinct()
            roots = connected_components(roots.union(_confirm(cells, texts, settings)))
            members = _with_roots(members, roots)
            prev_outer_blocks = outer_blocks
    if layouts.isEmpty():
        return roots
    return connected_components(
        roots.union(_confirm(_build_block_pairs(members, layouts), texts, settings))
    )


def _with_roots(members: DataFrame, roots: DataFrame) -> DataFrame:
    joined = members.select("group", "vertex", "n_shingles", "weight").join(
        roots, "vertex", "left"
    )
    return materialize_summary(joined.withColumn("root", F.coalesce("root", "vertex")))


def _plan_block_layouts(members: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return each disconnected group's largest component and the number of blocks inside and outside it."""
    components = members.groupBy("group", "root").agg(F.sum("weight").alias("weight"))
    layouts = components.groupBy("group").agg(
        F.max(F.struct("weight", "root"))["root"].alias("main_root"),
        F.ceil(F.max("weight") / settings.block_bytes).alias("inner"),
        F.ceil((F.sum("weight") - F.max("weight")) / settings.block_bytes).alias(
            "outer"
        ),
    )
    return materialize_summary(layouts.filter(F.col("outer") > 0))


def _count_outer_blocks(layouts: DataFrame, beyond: int) -> int:
    """Count the blocks outside the largest component, across groups with more than ``beyond`` such blocks."""
    return layouts.filter(F.col("outer") > beyond).agg(F.sum("outer")).first()[0] or 0


@stores_only_result
def _filter_linkable_members(
    members: DataFrame, texts: DataFrame, settings: SimilaritySettings, attempt: int
) -> DataFrame:
    """Return the members that could link to another component, with their ``picks``.

    Uses an upper bound on Jaccard similarity: only bridges can be in the intersection of such a pair, while the
    non-bridge shingles of both members count towards the union.
    """
    vertices = materialize_summary(
        members.select("vertex", "root", "weight").distinct()
    )
    bridge_stats = _find_bridge_shingles(
        join_lookup(texts, vertices, ["vertex"]), settings, attempt
    )
    with_bridges = materialize_summary(members.join(bridge_stats, "vertex"))
    min_non_bridges = F.min(F.col("n_shingles") - F.col("bridges")).alias("least_own")
    group_minimums = materialize_summary(
        with_bridges.groupBy("group").agg(min_non_bridges)
    )
    with_bounds = join_lookup(with_bridges, group_minimums, ["group"], spread="vertex")
    return with_bounds.filter(
        100 * F.col("bridges")
        >= settings.min_percent * (F.col("n_shingles") + F.col("least_own"))
    )


def _find_bridge_shingles(
    vertices: DataFrame, settings: SimilaritySettings, attempt: int
) -> DataFrame:
    """Return the ``bridges`` count and a few MinHashes of the rare bridges (``picks``) for each vertex with bridges.

    A bridge is rare if all vertices containing it fit in one block, which bounds the size of the cell keyed on it.
    """

    @F.arrow_udf("array<bigint>")
    def extract_shingles(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, settings.shingle_words)
        return pa.array(
            [hashes.view(np.int64) for hashes in sets], pa.list_(pa.int64())
        )

    vertex_shingles = vertices.select(
        "vertex", "root", "weight", F.explode(extract_shingles("text")).alias("shingle")
    )
    shingles = vertex_shingles.groupBy("shingle").agg(
        (F.min("root") < F.max("root")).alias("is_bridge"),
        (F.sum("weight") <= settings.block_bytes).alias("is_rare"),
    )
    bridges = materialize_summary(shingles.filter("is_bridge").drop("is_bridge"))
    hash_exprs = (
        F.xxhash64(F.lit(attempt), F.lit(seed), "shingle") for seed in range(_PICKS)
    )
    minhashes = F.array_compact(
        F.array(
            *(F.min(F.when(F.col("is_rare"), hash_expr)) for hash_expr in hash_exprs)
        )
    )
    vertex_bridges = join_lookup(
        vertex_shingles.select("vertex", "shingle"),
        bridges,
        ["shingle"],
        spread="vertex",
    )
    return vertex_bridges.groupBy("vertex").agg(
        F.count("*").alias("bridges"), minhashes.alias("picks")
    )


def _build_block_pairs(members: DataFrame, layouts: DataFrame) -> DataFrame:
    """Build two-block cells that pair each member outside its group's largest component with the rest of the group."""
    with_layouts = join_lookup(members, layouts, ["group"], spread="vertex")
    is_outside = F.col("root") != F.col("main_root")
    inner = F.col("inner")
    outer = F.col("outer")
    vertex_hash = F.xxhash64("vertex")
    block_id = F.when(is_outside, F.pmod(vertex_hash, outer)).otherwise(
        outer + F.pmod(vertex_hash, inner)
    )
    other_blocks = F.sequence(
        F.lit(0), F.when(is_outside, outer + inner).otherwise(outer) - 1
    )
    block_pairs = (
        with_layouts.withColumn("own", block_id)
        .withColumn("other", F.explode(other_blocks))
        .filter("own != other")
    )
    return block_pairs.withColumn(
        "cell", F.least("own", "other") * (outer + inner) + F.greatest("own", "other")
    )


def _confirm(
    cells: DataFrame, texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    cell_texts = join_lookup(
        texts, materialize(cells.select("group", "cell", "vertex")), ["vertex"]
    )
    by_cell = cell_texts.repartition("group", "cell").sortWithinPartitions(
        "group", "cell", "vertex"
    )
    return by_cell.mapInArrow(
        partial(_emit_spanning_edges, settings), "vertex bigint, root bigint"
    )


def _emit_spanning_edges(
    settings: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, cell_offsets in iter_complete_groups(batches, ["group", "cell"]):
        sets = shingle_sets(rows["text"], settings.shingle_words)
        root_idx = np.empty(len(rows), np.int64)
        for start, stop in pairwise(cell_offsets):
            root_idx[start:stop] = start + label_components(
                similar_pairs(sets[start:stop], settings.min_percent)
            )
        vertices = rows["vertex"].to_numpy()
        yield pa.record_batch({"vertex": vertices, "root": vertices[root_idx]})

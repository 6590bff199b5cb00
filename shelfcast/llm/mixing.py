"""Interleave sources according to target weights using proportionate-fair scheduling (Baruah et al. 1996).

Each source is shuffled and split into blocks, and the mixture has one slot per block. Block ``k`` (zero-based) of a
source with weight ``w`` is released at slot ``floor(k / w)`` and is due before slot ``ceil((k + 1) / w)``. Each
slot is assigned to the released block with the earliest deadline. After any ``t`` slots, each source's block count
differs from ``w * t`` by less than one.

With integer weights, the schedule repeats with a period equal to their sum, so only one period has to be computed.
The period can be as long as the corpus, so it is split into slot ranges across tasks. The first pass schedules each
range independently. Its unscheduled blocks determine the backlog that each range starts with in the second pass.
"""

import heapq
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from itertools import accumulate, islice, pairwise
from math import ceil, gcd, isfinite, lcm

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.lookup import join_lookup, temp_column_name
from shelfcast.operators.ordering import with_running_total
from shelfcast.sources.scratch import materialize, stores_only_result
from shelfcast.sources.tables import create_small_table

Source = str | None

_LAST_SLOT = (1 << 63) - 1
_MIN_RANGE_BLOCKS_PER_SOURCE = 16
_BATCH_ROWS = 10_000
_TURN_COLUMNS = ("number", "turn", "release", "deadline", "slot")


@dataclass(frozen=True)
class MixSettings:
    """Settings for source mixing. Each block holds ``block_size`` documents; a source's last block may hold fewer.

    If ``size_column`` is set (e.g. a token count), blocks and weights use that unit instead. A document then belongs
    to the block it starts in and also occupies any later blocks it fills. Null sizes and sizes below 1 count as 1.

    Each task schedules about ``range_blocks`` blocks, or more with very many sources. This never affects the result.
    """

    block_size: int = 1
    size_column: str | None = None
    range_blocks: int = 50_000
    seed: int = 42


def tempered_weights(
    block_counts: Mapping[Source, int], exponent: float = 0.5
) -> dict[Source, int]:
    """Return size-based weights, dampening above-average sizes by ``exponent`` so large sources do not dominate."""
    mean = sum(block_counts.values()) / max(len(block_counts), 1)
    return {
        source: min(size, ceil(mean * (size / mean) ** exponent))
        for source, size in block_counts.items()
    }


@dataclass(frozen=True)
class _SchedulePeriod:
    """One schedule period. By source index, ``shares`` counts the allocated slots and ``turns`` those used."""

    shares: Sequence[int]
    turns: Sequence[int]

    @cached_property
    def length(self) -> int:
        return sum(self.shares)

    def release(self, source: int, turn: int) -> int:
        return turn * self.length // self.shares[source]

    def deadline(self, source: int, turn: int) -> int:
        return -(-(turn + 1) * self.length // self.shares[source])

    def released_before(self, slot: int) -> list[int]:
        """Return the number of blocks each source releases before ``slot``."""
        allocations = zip(self.shares, self.turns, strict=True)
        return [
            share and min(-(-slot * share // self.length), turns)
            for share, turns in allocations
        ]

    def bounds(self, range_blocks: int) -> list[int]:
        """Return the boundaries of slot ranges that each release at most ``range_blocks`` plus one per source."""
        end = max(
            (
                self.deadline(source, turns - 1)
                for source, turns in enumerate(self.turns)
                if turns
            ),
            default=0,
        )
        bounds = [0]
        while (start := bounds[-1]) < end:
            progress = zip(
                self.shares, self.released_before(start), self.turns, strict=True
            )
            active_shares = sum(
                share for share, released, turns in progress if released < turns
            )
            bounds.append(
                min(start + range_blocks * self.length // active_shares, end)
                if active_shares
                else end
            )
        return bounds

    def schedule(
        self, start: int, stop: int, waiting: Iterable[int] = ()
    ) -> Iterator[tuple[int, ...]]:
        """Yield (source, turn, release, deadline, slot) for each block in a range, breaking ties by source index.

        ``waiting`` lists the sources whose last block released before ``start`` is still unscheduled.
        """
        first_turns = self.released_before(start)
        heads = [
            *enumerate(first_turns),
            *((source, first_turns[source] - 1) for source in waiting),
        ]
        upcoming = [
            (self.release(src, turn), src, turn)
            for src, turn in dict(heads).items()
            if turn < self.turns[src]
        ]
        heapq.heapify(upcoming)
        ready, slot = [], start
        while ready or upcoming:
            slot = slot if ready else max(slot, upcoming[0][0])
            if slot >= stop:
                return
            while upcoming and upcoming[0][0] <= slot:
                release, source, turn = heapq.heappop(upcoming)
                heapq.heappush(
                    ready, (self.deadline(source, turn), source, turn, release)
                )
            deadline, source, turn, release = heapq.heappop(ready)
            yield source, turn, release, deadline, slot
            if turn + 1 < self.turns[source]:
                heapq.heappush(
                    upcoming, (self.release(source, turn + 1), source, turn + 1)
                )
            slot += 1

    def left_over(self, start: int, stop: int) -> list[int]:
        """Return the sources whose last block released in a range stays unscheduled even with no initial backlog."""
        scheduled = self.released_before(start)
        for source, *_ in self.schedule(start, stop):
            scheduled[source] += 1
        return [
            source
            for source, released in enumerate(self.released_before(stop))
            if scheduled[source] < released
        ]

    def waiting_after(
        self, start: int, stop: int, waiting: list[int], left_over: list[int]
    ) -> list[int]:
        """Return the sources with a pending block at the end of a range, given those ``waiting`` at its start.

        A carried-over block is eligible for any slot in the range, so it only displaces the blocks that are due last.
        """
        before = self.released_before(start)
        after = self.released_before(stop)
        n_displaced = (
            len(waiting) + sum(after) - sum(before) - len(left_over) - (stop - start)
        )
        candidates = {
            *waiting,
            *(src for src, count in enumerate(after) if count > before[src]),
        } - {*left_over}
        deadlines = ((self.deadline(src, after[src] - 1), src) for src in candidates)
        return left_over + [
            src for _, src in heapq.nlargest(max(n_displaced, 0), deadlines)
        ]


def earliest_deadline_first(shares: list[int]) -> list[list[int]]:
    """Return the slots assigned to each source in one period, given its share. Ties are broken by source index."""
    slots: list[list[int]] = [[] for _ in shares]
    for source, *_, slot in _SchedulePeriod(shares, shares).schedule(0, sum(shares)):
        slots[source].append(slot)
    return slots


@stores_only_result
def schedule_sources(
    documents: DataFrame,
    weights: Mapping[Source, float] | None = None,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Return ``weight``, ``block``, ``release``, ``deadline`` and ``slot`` for each ``doc_id`` and ``source``.

    The mixture ends at the first slot whose source is exhausted, and ``selected`` flags the documents before that
    slot. Weights are never rounded; a weight so small that its slots would overflow 64 bits raises ``ValueError``.

    Weights are normalised over the sources present and default to ``tempered_weights``. A source with no weight
    gets no slots and is not selected. Rows are deduplicated on id and source, and null is a valid value for both.
    The result does not depend on row order or on other columns. Empty input returns no rows.
    """
    shuffled = _shuffle_by_source(documents, settings)
    sizes = dict(shuffled.groupBy("source").sum("size").orderBy("source").collect())
    block_counts = {
        source: ceil(size / settings.block_size) for source, size in sizes.items()
    }
    weights = tempered_weights(block_counts) if weights is None else weights
    shares = _to_integer_weights([weights.get(source, 0) for source in sizes])
    counts = list(block_counts.values())
    # Also schedule one block past the end of each source, since its slot may end the mixture.
    period = _SchedulePeriod(
        shares,
        [min(share, count + 1) for share, count in zip(shares, counts, strict=True)],
    )
    if any(
        shares[index] and period.deadline(index, count) > _LAST_SLOT
        for index, count in enumerate(counts)
    ):
        raise ValueError("A weight is so small that its slots do not fit 64 bits")

    spark = documents.sparkSession
    source_type = dict(documents.dtypes)["source"]
    offsets = accumulate(sizes.values(), initial=0)
    sources = [
        (
            source,
            index,
            next(offsets),
            shares[index] / max(period.length, 1),
            count,
            period.turns[index] or None,
        )
        for index, (source, count) in enumerate(block_counts.items())
    ]
    schema = f"source {source_type}, number bigint, first bigint, weight double, blocks bigint, turns bigint"
    sources = create_small_table(spark, sources, schema)
    turns = materialize(_schedule_period(spark, period, settings))

    period_start = F.expr("block div turns") * F.lit(min(period.length, _LAST_SLOT))
    sentinels = sources.select(
        "number",
        "turns",
        F.col("blocks").alias("block"),
        F.expr("blocks % turns AS turn"),
    )
    end = (
        join_lookup(turns, sentinels, ["number", "turn"])
        .agg(F.min(period_start + F.col("slot")))
        .first()[0]
        or 0
    )
    with_blocks = (
        join_lookup(shuffled, sources, ["source"], spread="position")
        .withColumn(
            "block", F.expr(f"(position - size - first) div {settings.block_size}")
        )
        .withColumn("turn", F.col("block") % F.col("turns"))
    )
    return join_lookup(
        with_blocks, turns, ["number", "turn"], "left", spread="position"
    ).select(
        "doc_id",
        "source",
        "weight",
        "block",
        *(
            (period_start + F.col(name)).alias(name)
            for name in ("release", "deadline", "slot")
        ),
        F.coalesce(period_start + F.col("slot") < end, F.lit(False)).alias("selected"),
    )


def mix_sources(
    documents: DataFrame,
    weights: Mapping[Source, float] | None = None,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Return the documents selected by ``schedule_sources``, unchanged and ordered by slot."""
    slot_col = temp_column_name()
    selected = schedule_sources(documents, weights, settings).filter("selected")
    slots = selected.select("doc_id", "source", F.col("slot").alias(slot_col))
    return (
        join_lookup(documents, slots, ["doc_id", "source"])
        .orderBy(slot_col, "doc_id")
        .drop(slot_col)
    )


def _shuffle_by_source(documents: DataFrame, settings: MixSettings) -> DataFrame:
    """Shuffle documents within each source, adding ``size`` and its running total across sources as ``position``."""
    size = (
        F.greatest(F.col(settings.size_column).cast("bigint"), F.lit(1))
        if settings.size_column
        else F.lit(1)
    )
    doc_sizes = documents.groupBy("doc_id", "source").agg(F.max(size).alias("size"))
    sort_keys = ["source", F.xxhash64(F.lit(settings.seed), "doc_id"), "doc_id"]
    return with_running_total(doc_sizes, sort_keys, "size", "position")


def _to_integer_weights(weights: list[float]) -> list[int]:
    """Scale the weights to the smallest integers with the same ratios."""
    if not all(isfinite(weight) and weight >= 0 for weight in weights):
        raise ValueError("Weights must be finite and not negative")
    exact = [Fraction(str(weight)) for weight in weights]
    divisor = Fraction(
        gcd(*(weight.numerator for weight in exact)),
        lcm(*(weight.denominator for weight in exact)),
    )
    return [weight // (divisor or 1) for weight in exact]


def _schedule_period(
    spark: SparkSession, period: _SchedulePeriod, settings: MixSettings
) -> DataFrame:
    """Return one row per source ``number`` and ``turn``. The driver collects at most one value per range and source."""
    range_blocks = max(
        settings.range_blocks, _MIN_RANGE_BLOCKS_PER_SOURCE * len(period.shares)
    )
    ranges = list(pairwise(period.bounds(range_blocks)))
    backlog: dict[int, list[int]] = {0: []}
    if leading_ranges := ranges[:-1]:
        range_df = create_small_table(
            spark, leading_ranges, "start bigint, stop bigint"
        ).repartition(len(leading_ranges))
        pending = range_df.mapInArrow(
            partial(_find_pending_turns, period),
            "start bigint, stop bigint, left_over array<int>",
        )
        for (start, stop), left_over in zip(
            leading_ranges, pending.toArrow().sort_by("start")["left_over"], strict=True
        ):
            backlog[stop] = period.waiting_after(
                start, stop, backlog[start], left_over.as_py()
            )
    tasks = [(start, stop, backlog[start]) for start, stop in ranges]
    tasks = create_small_table(
        spark, tasks, "start bigint, stop bigint, waiting array<int>"
    ).repartition(len(ranges) or 1)
    return tasks.mapInArrow(
        partial(_assign_slots, period),
        ", ".join(f"{name} bigint" for name in _TURN_COLUMNS),
    )


def _find_pending_turns(
    period: _SchedulePeriod, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left_over = [period.left_over(**slot_range) for slot_range in batch.to_pylist()]
        yield batch.append_column(
            "left_over", pa.array(left_over, pa.list_(pa.int32()))
        )


def _assign_slots(
    period: _SchedulePeriod, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    scheduled = (
        row
        for batch in batches
        for slot_range in batch.to_pylist()
        for row in period.schedule(**slot_range)
    )
    while rows := list(islice(scheduled, _BATCH_ROWS)):
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)],
            _TURN_COLUMNS,
        )

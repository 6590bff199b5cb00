"""A partitioned, merge-on-read Parquet table whose update cost is roughly proportional to the data changed.

Each partition has a *base* layer and a *changes* layer, whose rows override base rows with the same key.
An update writes only the changes layer of the affected partitions, and compacts it into the base once it
exceeds a configured fraction of the base's row count.

Writes to each layer alternate between two folders, and a manifest points to the current one. As a result, rows
are written once, updates are atomic for readers, and an interrupted write needs no recovery. A reader must
finish before the second update after its snapshot, which may overwrite the files it is reading.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from shelfcast.operators.lookup import fits_broadcast, join_lookup
from shelfcast.operators.skew import salted_join
from shelfcast.schema import SERIES_KEY
from shelfcast.sources import filesystem
from shelfcast.sources.tables import create_small_table

_BASE, _CHANGES = "base", "changes"
# Marks a change row as a tombstone, which deletes its key.
_TOMBSTONE_COLUMN = "_gone"


class PartitionSpec(NamedTuple):
    """A partition column's name and the expression that computes its string value."""

    name: str
    value: Column


def partition_by_period(grain: str, column: str = "date") -> PartitionSpec:
    """Partition rows by a date column truncated to ``day``, ``week`` or ``month``."""
    if grain not in ("day", "week", "month"):
        raise ValueError(f"The grain must be day, week or month, not {grain!r}")
    period_start = F.col(column) if grain == "day" else F.trunc(column, grain)
    return PartitionSpec(
        f"{grain}_of", F.coalesce(period_start.cast("string"), F.lit("undated"))
    )


def partition_by_series(buckets: int) -> PartitionSpec:
    """Partition rows by a hash of the series key."""
    return PartitionSpec(
        f"bucket_of_{buckets}",
        F.pmod(F.xxhash64(*SERIES_KEY), F.lit(buckets)).cast("string"),
    )


class _ManifestEntry(NamedTuple):
    """The current folder and row count of a partition's base or changes layer."""

    name: str
    rows: int


@dataclass(frozen=True, eq=False)
class Snapshot:
    """Table state as recorded in a manifest. ``parts`` is keyed by ``<partition>.base`` and ``<partition>.changes``."""

    spark: SparkSession
    folder: str
    schema: StructType
    layout_name: str
    keys: Sequence[str]
    parts: dict[str, _ManifestEntry]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self | None:
        """Load the current snapshot of the table in ``folder``, or return ``None`` if it has no manifest."""
        state = filesystem.read_published_state(spark, f"{folder}/_manifest")
        if not state:
            return None
        parts = {
            layer_key: _ManifestEntry(*entry)
            for layer_key, entry in state["parts"].items()
        }
        return cls(
            spark,
            folder,
            StructType.fromJson(state["schema"]),
            state["layout"],
            state["keys"],
            parts,
        )

    def publish(self) -> None:
        """Write the manifest, making this the current snapshot."""
        state = {
            "schema": self.schema.jsonValue(),
            "layout": self.layout_name,
            "keys": self.keys,
            "parts": self.parts,
        }
        filesystem.publish_state(self.spark, f"{self.folder}/_manifest", state)

    def rows_in(self, partition: str, layer: str) -> int:
        """Return the row count of a partition's base or changes layer."""
        return self.parts.get(f"{partition}.{layer}", _ManifestEntry("", 0)).rows

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Other partition folders are never listed or opened."""
        selected = self.partitions if partitions is None else set(partitions)
        changed = {
            partition for partition in selected if self.rows_in(partition, _CHANGES)
        }
        rows = self.scan(selected - changed, _BASE)
        if changed:
            rows = rows.union(
                self.overlay(self.scan(changed, _BASE), self.scan(changed, _CHANGES))
            )
        return rows.filter(~F.col(_TOMBSTONE_COLUMN)).select(*self.schema.names)

    @property
    def partitions(self) -> set[str]:
        """All partitions in the manifest, including those that are now empty."""
        return {layer_key.rpartition(".")[0] for layer_key in self.parts}

    def scan(self, partitions: Iterable[str], layer: str) -> DataFrame:
        """Read one layer of the given partitions without merging, adding each row's index in its file as ``_row``."""
        schema = StructType(
            [*self.schema, StructField(_TOMBSTONE_COLUMN, BooleanType())]
        )
        names = [
            self.parts[f"{partition}.{layer}"].name
            for partition in partitions
            if self.rows_in(partition, layer)
        ]
        if not names:
            return create_small_table(self.spark, [], schema).withColumn(
                "_row", F.lit(0)
            )
        rows = self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/_parts/part={name}" for name in sorted(names))
        )
        return rows.withColumn("_row", F.col("_metadata.row_index"))

    def overlay(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        """Return ``updates`` plus the ``existing`` rows whose keys do not appear in it."""
        update_keys = updates.select(*self.keys)
        if not set(SERIES_KEY) <= set(self.keys) or fits_broadcast(update_keys):
            return self._without(existing, update_keys).union(updates)
        # Non-null keys use one equi-join that salts only hot series. Only keys with nulls need a null-safe join.
        key_not_null = ~F.array_contains(F.array(*map(F.isnull, self.keys)), True)
        unchanged_df = salted_join(
            existing.filter(key_not_null),
            update_keys.filter(key_not_null).distinct(),
            self.keys,
            "left_anti",
        )
        return (
            self._without(
                existing.filter(~key_not_null), update_keys.filter(~key_not_null)
            )
            .unionByName(unchanged_df)
            .union(updates)
        )

    def _without(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        joined = join_lookup(
            rows,
            keys.distinct().withColumn("_hidden", F.lit(True)),
            self.keys,
            "left",
            spread="_row",
        )
        return joined.filter(F.col("_hidden").isNull()).drop("_hidden")


@dataclass(frozen=True, eq=False)
class PartitionedTable:
    """The single writer for a merge-on-read table. Rows may share the same ``keys`` and are then replaced together."""

    spark: SparkSession
    folder: str
    schema: StructType
    layout: PartitionSpec
    keys: Sequence[str]
    max_change_share: float = 0.2

    def __post_init__(self) -> None:
        # With a different partition layout, an upsert would miss the existing rows for its keys and create duplicates.
        if (stored_layout := self.snapshot().layout_name) != self.layout.name:
            raise ValueError(
                f"{self.folder} is partitioned by {stored_layout}, not {self.layout.name}"
            )

    def snapshot(self) -> Snapshot:
        """Return the current snapshot, or an empty one if the table has never been written."""
        return Snapshot.load(self.spark, self.folder) or self._empty()

    def partitions_of(self, rows: DataFrame) -> dict[str, int]:
        """Count rows per partition. The collected result is bounded by the number of periods or buckets."""
        return dict(rows.groupBy(self.layout.value).count().collect())

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions, or all by default, from the current snapshot."""
        return self.snapshot().read(partitions)

    def create(self, rows: DataFrame) -> None:
        """Create or overwrite the whole table."""
        filesystem.require_replaceable(self.spark, self.folder, "_*")
        self._empty().publish()
        part = F.concat(self.layout.value, F.lit(f".{_BASE}.0"))
        self._write(self._as_stored(rows).withColumn("part", part), "static")
        replace(self._empty(), parts=self._measure([f"{self.folder}/_parts"])).publish()

    def replace(self, rows: DataFrame, removed: DataFrame | None = None) -> None:
        """Upsert ``rows`` by key and delete the keys in ``removed``.

        Both inputs are read several times, so pass materialized DataFrames. The operation is idempotent.
        """
        snapshot = self.snapshot()
        updates = self._as_stored(rows)
        if removed is not None:
            updates = updates.union(self._as_stored(removed, gone=True))
        counts = self.partitions_of(updates)
        to_compact = {
            partition
            for partition, count in counts.items()
            if count + snapshot.rows_in(partition, _CHANGES)
            > self.max_change_share * snapshot.rows_in(partition, _BASE)
        }
        self._commit(snapshot, updates, set(counts), to_compact)

    def compact(self) -> None:
        """Merge all changes into the base layers so that reads no longer need a join."""
        snapshot = self.snapshot()
        changed = {
            partition
            for partition in snapshot.partitions
            if snapshot.rows_in(partition, _CHANGES)
        }
        self._commit(snapshot, snapshot.scan([], _CHANGES), changed, changed)

    def _commit(
        self,
        snapshot: Snapshot,
        updates: DataFrame,
        affected: set[str],
        to_compact: set[str],
    ) -> None:
        if not affected:
            return
        if any(snapshot.rows_in(partition, _CHANGES) for partition in affected):
            updates = snapshot.overlay(snapshot.scan(affected, _CHANGES), updates)
        if any(snapshot.rows_in(partition, _BASE) for partition in to_compact):
            updates = snapshot.overlay(
                snapshot.scan(to_compact, _BASE).filter(~F.col(_TOMBSTONE_COLUMN)),
                updates,
            )

        parts, targets = dict(snapshot.parts), {}
        for partition in affected:
            layer_key = f"{partition}.{_BASE if partition in to_compact else _CHANGES}"
            slot = int(layer_key in parts and parts[layer_key].name.endswith("0"))
            parts[layer_key] = _ManifestEntry(f"{layer_key}.{slot}", 0)
            targets[partition] = parts[layer_key].name
            if partition in to_compact and (
                changes_entry := parts.get(f"{partition}.{_CHANGES}")
            ):
                parts[f"{partition}.{_CHANGES}"] = changes_entry._replace(rows=0)

        targets_df = create_small_table(
            self.spark, targets.items(), "_partition string, part string"
        )
        output_df = updates.join(
            F.broadcast(targets_df), self.layout.value == F.col("_partition")
        )
        output_df = output_df.filter(
            ~F.col(_TOMBSTONE_COLUMN) | F.col("part").contains(_CHANGES)
        )
        # Add a placeholder so that an emptied base is still overwritten and keeps no stale rows from two writes ago.
        placeholders = targets_df.filter(F.col("part").contains(_BASE)).withColumn(
            _TOMBSTONE_COLUMN, F.lit(True)
        )
        self._write(
            output_df.unionByName(placeholders, allowMissingColumns=True), "dynamic"
        )
        written_parts = self._measure(
            [f"{self.folder}/_parts/part={name}" for name in targets.values()]
        )
        replace(snapshot, parts=parts | written_parts).publish()

    def _empty(self) -> Snapshot:
        return Snapshot(
            self.spark, self.folder, self.schema, self.layout.name, list(self.keys), {}
        )

    def _as_stored(self, rows: DataFrame, gone: bool = False) -> DataFrame:
        return rows.select(
            *self.schema.names,
            F.lit(gone).alias(_TOMBSTONE_COLUMN),
            F.lit(0).alias("_row"),
        )

    def _write(self, rows: DataFrame, scope: str) -> None:
        """Write rows partitioned by ``part``, rebalancing to avoid small files and split large parts across tasks."""
        rebalanced = rows.select(*self.schema.names, _TOMBSTONE_COLUMN, "part").hint(
            "rebalance", "part"
        )
        rebalanced.write.option("partitionOverwriteMode", scope).parquet(
            f"{self.folder}/_parts", "overwrite", "part"
        )

    def _measure(self, folders: list[str]) -> dict[str, _ManifestEntry]:
        reader = self.spark.read.schema(
            f"{_TOMBSTONE_COLUMN} boolean, part string"
        ).option("basePath", f"{self.folder}/_parts")
        counts = reader.parquet(*folders).groupBy("part").count().collect()
        return {
            name.rpartition(".")[0]: _ManifestEntry(name, row_count)
            for name, row_count in counts
        }

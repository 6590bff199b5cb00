"""Lookup joins that adapt to the size of the lookup table and to skewed join keys."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from shelfcast.concurrency import shuffle_partitions

MAX_BROADCAST_BYTES = "spark.shelfcast.maxBroadcastBytes"

_DEFAULT_MAX_BROADCAST_BYTES = 32 << 20
_FIELD_BYTES = 8


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str] | Mapping[str, Column],
    how: str = "inner",
    spread: Column | str | None = None,
) -> DataFrame:
    """Add the lookup table's non-key columns to ``rows`` using a null-safe join.

    ``keys`` lists the table's join key columns, or maps each one to an expression over ``rows``. ``how``
    is ``inner`` or ``left``. Lookup columns overwrite existing columns of the same name.

    Estimating the table's size runs a job, so materialize it first. Tables up to ``spark.shelfcast.maxBroadcastBytes``
    (32 MiB by default) are broadcast; larger ones use a shuffle join. If ``spread`` is given, the shuffle join is
    salted with a hash of that value, and each lookup row is replicated only for the salts that occur with its key.
    """
    if not isinstance(keys, Mapping):
        keys = {name: F.col(name) for name in keys}
    struct_name = temp_column_name()
    salt_name = temp_column_name()
    lookup_df = table.select(F.struct(*table.columns).alias(struct_name))
    join_conditions = [
        expr.eqNullSafe(F.col(struct_name)[name]) for name, expr in keys.items()
    ]
    if fits_broadcast(table):
        lookup_df = F.broadcast(lookup_df)
    elif spread is not None:
        salt = F.pmod(F.xxhash64(spread), shuffle_partitions(rows.sparkSession))
        key_salts_df = rows.select(
            *(expr.alias(name) for name, expr in keys.items()), salt.alias(salt_name)
        ).distinct()
        key_conditions = [
            F.col(name).eqNullSafe(F.col(struct_name)[name]) for name in keys
        ]
        lookup_df = lookup_df.join(key_salts_df, key_conditions).select(
            struct_name, salt_name
        )
        join_conditions.append(salt == F.col(salt_name))
    lookup_columns = {
        name: F.col(struct_name)[name] for name in table.columns if name not in keys
    }
    return (
        rows.join(lookup_df, join_conditions, how)
        .withColumns(lookup_columns)
        .drop(struct_name, salt_name)
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated uncompressed size is at most ``spark.shelfcast.maxBroadcastBytes``.

    Always false when automatic broadcast joins are disabled for the session.
    """
    conf = table.sparkSession.conf
    if conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    max_bytes = int(conf.get(MAX_BROADCAST_BYTES, str(_DEFAULT_MAX_BROADCAST_BYTES)))
    return (
        table.agg(
            F.sum(_estimate_bytes(F.struct(*table.columns), table.schema))
        ).first()[0]
        or 0
    ) <= max_bytes


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def _estimate_bytes(column: Column, data_type: DataType) -> Column:
    field_bytes = F.lit(_FIELD_BYTES).cast("bigint")
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_bytes(column[field.name], field.dataType)
                for field in data_type
            ),
            field_bytes,
        )
    if isinstance(data_type, ArrayType):
        array_bytes = F.aggregate(
            column,
            field_bytes,
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
        return F.coalesce(array_bytes, field_bytes)
    if isinstance(data_type, StringType | BinaryType | MapType):
        return field_bytes + F.coalesce(F.octet_length(column.cast("string")), F.lit(0))
    return field_bytes

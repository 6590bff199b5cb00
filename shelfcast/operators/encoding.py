"""Ordinal encoding for string columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from shelfcast.operators.lookup import fits_broadcast
from shelfcast.operators.ordering import with_global_row_number
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import create_small_table

# Together, these limits cap the collected and broadcast data at 10 MB.
MAX_BROADCAST_VALUES = 10_000
MAX_BROADCAST_VALUE_BYTES = 1_000


def ordinal_codes(
    rows: DataFrame,
    column: str,
    code: str,
    *,
    rank_null: bool = True,
    broadcast_limit: int = MAX_BROADCAST_VALUES,
) -> DataFrame:
    """Build a lookup table mapping each distinct value of ``column`` to its zero-based index in code point order.

    With ``rank_null``, null gets code 0 and shifts the other codes up by one; otherwise it gets -1.
    Up to ``broadcast_limit`` short values are indexed on the driver. Higher cardinality or oversized values
    fall back to a distributed sort.
    """
    distinct_values = rows.select(column).distinct()
    is_long = F.zeroifnull(F.octet_length(column)) > MAX_BROADCAST_VALUE_BYTES
    first_values = distinct_values.orderBy(column).limit(broadcast_limit + 1)
    collected = first_values.select(
        F.when(~is_long, F.col(column)).alias("value"), is_long.alias("is_long")
    ).collect()
    has_null = any(row.value is None and not row.is_long for row in collected)
    first_code = -1 if has_null and not rank_null else 0
    if len(collected) > broadcast_limit or any(row.is_long for row in collected):
        return with_global_row_number(distinct_values, [column], code).withColumn(
            code, (F.col(code) - 1 + first_code).cast("int")
        )
    schema = StructType([*distinct_values.schema, StructField(code, IntegerType())])
    codes = [(row.value, index) for index, row in enumerate(collected, first_code)]
    return create_small_table(rows.sparkSession, codes, schema)


def with_ordinal_codes(
    rows: DataFrame, codes: DataFrame, broadcast_limit: int = MAX_BROADCAST_VALUES
) -> DataFrame:
    """Add each row's code from an ``ordinal_codes`` lookup table. Unseen values get null.

    If the table is too large to broadcast, only the hashes and codes of the ``broadcast_limit`` most frequent values
    are broadcast. The remaining rows go through a shuffle join and cannot contain hot keys.
    """
    column, code = codes.columns
    value = F.col(column)
    if codes.isLocal() or fits_broadcast(codes):
        return _join_codes(rows, value, F.broadcast(codes))
    digest = F.sha2(value, 256)
    frequent_values = (
        rows.groupBy(column)
        .count()
        .orderBy(F.desc("count"), column)
        .limit(broadcast_limit)
    )
    frequent_values = _join_codes(frequent_values, value, codes).select(
        digest.alias("_digest"), F.struct(code).alias(code)
    )
    broadcast_joined = _join_codes(
        rows, digest, F.broadcast(materialize(frequent_values))
    )
    shuffle_joined = _join_codes(
        broadcast_joined.filter(F.col(code).isNull()).drop(code), value, codes
    )
    return (
        broadcast_joined.filter(F.col(code).isNotNull())
        .withColumn(code, F.col(code)[code])
        .union(shuffle_joined)
    )


def _join_codes(rows: DataFrame, join_key: Column, codes: DataFrame) -> DataFrame:
    return rows.join(
        codes.toDF("_value", codes.columns[1]),
        join_key.eqNullSafe(F.col("_value")),
        "left",
    ).drop("_value")

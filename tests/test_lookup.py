"""Lookup joins return the same rows with or without a broadcast and distribute hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from shelfcast.operators.encoding import ordinal_codes, with_ordinal_codes
from shelfcast.operators.lookup import MAX_BROADCAST_BYTES, fits_broadcast, join_lookup
from shelfcast.sources.tables import create_small_table
from tests.support import rows


def get_max_partition_rows(df):
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("limit", ["1000000", "0"], ids=["broadcast", "shuffled"])
@pytest.mark.parametrize("spread", [None, "id"])
def test_lookup_join_is_null_safe_and_overwrites_existing_columns(
    spark, configure, limit, spread
):
    configure({MAX_BROADCAST_BYTES: limit})
    lookup_df = create_small_table(
        spark, [("a", "x"), (None, "y"), ("unused", "z")], "key string, value string"
    )
    df = create_small_table(
        spark,
        [(1, "a", "-"), (2, None, "-"), (3, "b", "-")],
        "id int, key string, value string",
    )
    matched_rows = [(1, "a", "x"), (2, None, "y")]
    assert rows(join_lookup(df, lookup_df, ["key"], spread=spread)) == matched_rows
    assert rows(
        join_lookup(df, lookup_df, {"key": F.lower("key")}, "left", spread)
    ) == [*matched_rows, (3, "b", None)]


def test_broadcast_size_estimate_includes_strings_and_arrays(spark, configure):
    configure({MAX_BROADCAST_BYTES: "1000"})
    assert fits_broadcast(spark.range(10))
    assert not fits_broadcast(
        spark.range(1).select(
            F.array(F.struct(F.repeat(F.lit("x"), 2000))).alias("nested")
        )
    )


def test_hot_key_is_distributed_across_partitions(spark, as_if_large, configure):
    configure({"spark.sql.shuffle.partitions": "16"})
    lookup_df = create_small_table(spark, [("hot", 1)], "key string, value int")
    df = spark.range(4000).withColumn("key", F.lit("hot"))
    assert (
        get_max_partition_rows(join_lookup(df, lookup_df, ["key"], spread="id")) < 1500
    )


def test_frequent_values_are_encoded_without_shuffle(spark, as_if_large):
    value = F.when(F.col("id") % 10 == 0, F.col("id").cast("string")).when(
        F.col("id") % 10 > 1, "Sunny" * 500
    )
    df = spark.range(0, 4000, numPartitions=4).select(value.alias("weather"))
    codes_df = ordinal_codes(df, "weather", "code", broadcast_limit=5)
    encoded_df = with_ordinal_codes(df, codes_df, broadcast_limit=5)
    assert encoded_df.count() == 4000 and rows(encoded_df.distinct()) == rows(codes_df)
    assert get_max_partition_rows(encoded_df) <= 1000

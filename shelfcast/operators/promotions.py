"""Promotion timing and price change features. None of them uses data from future dates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.pricing import promo_from_text
from shelfcast.operators.lookup import join_lookup
from shelfcast.operators.series import get_latest_per_group
from shelfcast.operators.skew import reduce_by_series
from shelfcast.schema import RECORD_KEY, SERIES_KEY
from shelfcast.sources.scratch import materialize, stores_only_result


@stores_only_result
def promotion_and_price_features(facts: DataFrame) -> DataFrame:
    """Compute the following features for the latest record of each non-null key:

    - ``promo_flag``; ``promo_run_days``, the number of consecutive calendar days on promotion ending on this date;
      and ``days_since_promo``, the number of days since the previous promotion day
    - ``store_promo_share``, the share of the store's products on promotion that day, which is near 1 on holidays
    - ``price_change`` and ``competitor_change``, relative to the previous non-null price
    - ``chain_mean_price``, the product's mean price across all stores that day
    """
    promo_flag = promo_from_text(F.col("holiday_promotion")).alias("promo_flag")
    daily_df = reduce_by_series(facts, lambda df: get_latest_per_group(df, RECORD_KEY))
    # Sorting falls back to full row comparison when the first key ties, so both windows lead with a partition key hash.
    daily_df = daily_df.select(
        *RECORD_KEY,
        promo_flag,
        "price",
        "competitor_pricing",
        F.xxhash64(*SERIES_KEY).alias("_series"),
    )
    series_window = Window.partitionBy("_series", *SERIES_KEY).orderBy("date")

    def last_non_null(column: Column, frame_end: int = -1) -> Column:
        return F.last(column, ignorenulls=True).over(
            series_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    day = F.col("date")
    is_promo = F.col("promo_flag") == 1
    run_start = last_non_null(
        F.when(is_promo & ~F.col("days_since_promo").eqNullSafe(1), day), frame_end=0
    )
    features_df = daily_df.withColumn(
        "days_since_promo", F.datediff(day, last_non_null(F.when(is_promo, day)))
    ).select(
        *RECORD_KEY,
        "promo_flag",
        F.when(is_promo, F.datediff(day, run_start) + 1)
        .otherwise(0)
        .alias("promo_run_days"),
        "days_since_promo",
        (F.col("price") - last_non_null(F.col("price"))).alias("price_change"),
        (
            F.col("competitor_pricing") - last_non_null(F.col("competitor_pricing"))
        ).alias("competitor_change"),
        "price",
    )
    features_df = materialize(features_df)
    store_share_df = materialize(
        features_df.groupBy("date", "store_id").agg(
            F.avg("promo_flag").alias("store_promo_share")
        )
    )
    # After deduplication, each (date, product) window partition has at most one row per store.
    product_day_window = Window.partitionBy(
        F.xxhash64("date", "product_id"), "date", "product_id"
    )
    mean_price_df = features_df.repartition("date", "product_id").withColumn(
        "chain_mean_price", F.avg("price").over(product_day_window)
    )
    joined_df = join_lookup(
        mean_price_df, store_share_df, ["date", "store_id"], spread="product_id"
    )
    *key_and_promo_columns, price_change, competitor_change, _ = features_df.columns
    return joined_df.select(
        *key_and_promo_columns,
        "store_promo_share",
        price_change,
        competitor_change,
        "chain_mean_price",
    )

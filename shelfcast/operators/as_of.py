"""Point-in-time features that keep late-arriving data from leaking into backtests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.lags import mean_of_lags
from shelfcast.operators.cleaning import drop_null_rows
from shelfcast.operators.features import get_recent_rows
from shelfcast.operators.reports import VERSION_COLUMNS
from shelfcast.schema import RECORD_KEY, LAG_COLUMNS, ROLLING_MEAN, SERIES_KEY


def compute_point_in_time_lags(facts: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute each series' latest value, lags and rolling mean as of the end of each report date.

    A historical record is valid from its own date, using the largest ``units_sold`` for its key. A report inserts or
    updates a record as of the later of the report date and the record date. Rows with a null key column are ignored.
    """
    reports = drop_null_rows(feed, RECORD_KEY)
    report_date = F.col("reported_at").cast("date")
    # Safe to collect: there is at most one value per calendar day.
    epoch_days = reports.agg(
        F.sort_array(F.collect_set(F.unix_date(report_date)))
    ).first()[0]
    as_of_dates = F.array(
        *(F.date_from_unix_date(F.lit(epoch_day)) for epoch_day in epoch_days)
    ).cast("array<date>")

    history = drop_null_rows(facts, RECORD_KEY).filter(
        F.col("date") <= F.array_max(as_of_dates)
    )
    history = history.groupBy(*RECORD_KEY).agg(F.max("units_sold").alias("units_sold"))
    in_first_snapshot = F.col("date") <= F.array_min(as_of_dates)
    history = (
        get_recent_rows(history.filter(in_first_snapshot), ["date"])
        .drop("recency")
        .union(history.filter(~in_first_snapshot))
    )
    versions = (
        history.withColumn("known_from", F.col("date"))
        .unionByName(
            reports.withColumn("known_from", F.greatest("date", report_date)),
            allowMissingColumns=True,
        )
        .groupBy(*RECORD_KEY, "known_from")
        .agg(
            F.max(F.struct(*VERSION_COLUMNS, "units_sold"))["units_sold"].alias(
                "units_sold"
            )
        )
        .repartition(*SERIES_KEY)
        .withColumn(
            "replaced_on",
            F.lead("known_from").over(
                Window.partitionBy(*RECORD_KEY).orderBy("known_from")
            ),
        )
    )

    def is_current(version: Column) -> Column:
        as_of_date = F.col("as_of_date")
        return (version["known_from"] <= as_of_date) & F.coalesce(
            as_of_date < version["replaced_on"], F.lit(True)
        )

    # The array is bounded: a series has at most one version per record date and report date, regardless of report volume.
    sorted_versions = F.sort_array(
        F.collect_list(F.struct("date", "known_from", "replaced_on", "units_sold")),
        asc=False,
    )
    value_columns = [
        F.get("known.units_sold", offset).alias(name)
        for offset, name in enumerate(("units_sold", *LAG_COLUMNS))
    ]
    return (
        versions.groupBy(*SERIES_KEY)
        .agg(sorted_versions.alias("versions"))
        .withColumn("as_of_date", F.explode(as_of_dates))
        .withColumn("known", F.filter("versions", is_current))
        .filter(F.exists("versions", is_current))
        .select(
            "as_of_date",
            *SERIES_KEY,
            F.col("known.date")[0].alias("date"),
            *value_columns
        )
        .withColumn(ROLLING_MEAN, mean_of_lags())
    )

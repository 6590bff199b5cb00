"""The model-ready feature table: lags, rolling mean, calendar, price, promotion, weather and target.

Lags and the target use row offsets, not day offsets: after a date gap, the previous row is more than one day earlier.
``series.calendar_day_features`` uses calendar-day offsets instead.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.concurrency import run_concurrently
from shelfcast.functions.calendar import (
    WeekdayNumbering,
    calendar_features,
    day_of_week,
    is_weekend,
)
from shelfcast.functions.lags import MeanFrame, mean_of_lags, unit_lags
from shelfcast.functions.pricing import price_gap, promo_from_number, promo_from_text
from shelfcast.operators.cleaning import drop_null_rows, require_columns
from shelfcast.operators.encoding import ordinal_codes, with_ordinal_codes
from shelfcast.operators.ordering import top_k_per_group
from shelfcast.operators.skew import (
    find_hot_series,
    reduce_by_series,
    with_series_window_columns,
    deduplicate_hot_series,
)
from shelfcast.schema import (
    ESSENTIAL_COLUMNS,
    FACT_COLUMNS,
    FEATURE_COLUMNS,
    RECORD_KEY,
    LAG_COLUMNS,
    ROLLING_MEAN,
    SERIES_KEY,
    TARGET,
)


@dataclass(frozen=True)
class FeatureConventions:
    """Options that control how a feature table is built."""

    drop_repeats: bool = True
    required_inputs: tuple[str, ...] = ()
    required_outputs: tuple[str, ...] = (TARGET,)
    mean_frame: MeanFrame = MeanFrame.TRAILING
    weekdays: WeekdayNumbering = WeekdayNumbering.ISO
    promo_rule: Callable[[Column], Column] = promo_from_text
    rank_null_weather: bool = True


# Used by the training job.
STANDARD = FeatureConventions()

# Used for exploration: keeps all rows, excludes the current row from the rolling mean and starts weeks on Sunday.
EXPLORATORY = FeatureConventions(
    drop_repeats=False,
    required_outputs=(),
    mean_frame=MeanFrame.PRIOR,
    weekdays=WeekdayNumbering.MINUS1,
    promo_rule=promo_from_number,
)

# Used for training in the forecast job: requires non-null essential columns, three lags and a target.
STRICT = FeatureConventions(
    required_inputs=ESSENTIAL_COLUMNS,
    required_outputs=(*LAG_COLUMNS, TARGET),
    mean_frame=MeanFrame.PRIOR_FULL,
    rank_null_weather=False,
)


def build_features(
    facts: DataFrame,
    conventions: FeatureConventions = STANDARD,
    *,
    keep_null_targets: bool = False,
) -> DataFrame:
    """Build the 22-column feature table from daily records in a single shuffle."""
    required_columns = [
        name
        for name in conventions.required_outputs
        if not (keep_null_targets and name == TARGET)
    ]
    return drop_null_rows(
        _compute_all_features(facts, conventions), required_columns
    ).select(*FEATURE_COLUMNS)


def build_forecast_history(facts: DataFrame, forecast_start: date) -> DataFrame:
    """Build ``STRICT`` feature rows before ``forecast_start``, flagging the last row of each series as ``is_anchor``.

    A row is the last if the next record is on or after ``forecast_start``, or ends the series and so has no target.
    """
    history = drop_null_rows(
        _compute_all_features(facts, STRICT), STRICT.required_outputs
    ).filter(F.col("date") < forecast_start)
    is_anchor = (F.col("_next_date") >= forecast_start) | F.col(
        "_date_after_next"
    ).isNull()
    return history.select(*FEATURE_COLUMNS, is_anchor.alias("is_anchor"))


def record_sort_columns(facts: DataFrame) -> list[str]:
    """Return the sort columns within a series: date, then all non-key columns to break ties deterministically."""
    return ["date", *(column for column in facts.columns if column not in RECORD_KEY)]


def history_columns(window: WindowSpec) -> dict[str, Column]:
    """Return window expressions for the lags (previous three rows) and the target (next row)."""
    return {**unit_lags(window), TARGET: F.lead("units_sold").over(window)}


def with_row_features(df: DataFrame, weather_codes: DataFrame) -> DataFrame:
    """Add row-level features: price gap, calendar, promotion flag and weather code."""
    return with_ordinal_codes(
        df.withColumns(_row_feature_columns(STANDARD)), weather_codes
    )


def get_recent_rows(df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Return the rows needed to compute each series' latest features, with ``recency`` 1 for the latest row."""
    return top_k_per_group(
        df,
        SERIES_KEY,
        [F.desc(column) for column in sort_columns],
        len(LAG_COLUMNS) + 1,
        "recency",
    )


def get_latest_with_lags(df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Return each series' latest row with its lags and trailing mean, without sorting its full history."""
    recency_window = Window.partitionBy(*SERIES_KEY).orderBy("recency")
    return (
        get_recent_rows(df, sort_columns)
        .withColumns(
            {
                name: F.lead("units_sold", offset).over(recency_window)
                for offset, name in enumerate(LAG_COLUMNS, 1)
            }
        )
        .filter(F.col("recency") == 1)
        .drop("recency")
        .withColumn(ROLLING_MEAN, mean_of_lags())
    )


def build_latest_features(facts: DataFrame, weather_codes: DataFrame) -> DataFrame:
    """Build ``STANDARD`` features for each series' latest dated record, which has no target yet.

    Each series is reduced to its latest few distinct records. Hot series are reduced before any shuffle.
    """
    require_columns(facts, FACT_COLUMNS, "The daily table")
    sort_columns = record_sort_columns(facts)
    # Deduplicate hot series first: duplicates share a dense rank, so the rank filter would keep them all.
    records = deduplicate_hot_series(drop_null_rows(facts, SERIES_KEY))
    rank = F.dense_rank().over(
        Window.partitionBy(*SERIES_KEY).orderBy(*map(F.desc, sort_columns))
    )
    recent = reduce_by_series(
        records,
        lambda df: df.withColumn("_rank", rank).filter(
            F.col("_rank") <= len(LAG_COLUMNS) + 1
        ),
    )
    recent = recent.drop("_rank").distinct()
    return with_row_features(
        drop_null_rows(get_latest_with_lags(recent, sort_columns), ["date"]),
        weather_codes,
    )


def build_calendar_table(facts: DataFrame) -> DataFrame:
    """Build calendar features per date under every weekday numbering, for reconciling feature tables."""
    columns = {"month": F.month("date"), "year": F.year("date")}
    for numbering in WeekdayNumbering:
        suffix = (
            "" if numbering is WeekdayNumbering.ISO else f"_{numbering.name.lower()}"
        )
        columns[f"day_of_week{suffix}"] = day_of_week("date", numbering)
        columns[f"is_weekend{suffix}"] = is_weekend("date", numbering)
    return (
        drop_null_rows(facts.select("date"), ["date"]).distinct().withColumns(columns)
    )


def _row_feature_columns(conventions: FeatureConventions) -> dict[str, Column]:
    return {
        "price_gap": price_gap(),
        **calendar_features("date", conventions.weekdays),
        "promo_flag": conventions.promo_rule(F.col("holiday_promotion")),
    }


def _compute_all_features(
    facts: DataFrame, conventions: FeatureConventions
) -> DataFrame:
    require_columns(facts, FACT_COLUMNS, "The daily table")
    facts = drop_null_rows(facts, conventions.required_inputs)
    if not conventions.drop_repeats:
        # Prune extra columns: they would only break ties between rows that yield the same features in either order.
        facts = facts.select(*FACT_COLUMNS)
    build_weather_codes = partial(
        ordinal_codes,
        facts,
        "weather_condition",
        "weather_idx",
        rank_null=conventions.rank_null_weather,
    )
    weather_codes, hot_series = run_concurrently(
        facts.sparkSession, [build_weather_codes, partial(find_hot_series, facts)]
    )

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            **history_columns(window),
            "_next_date": F.lead("date").over(window),
            "_date_after_next": F.lead("date", 2).over(window),
        }

    encoded = with_ordinal_codes(facts, weather_codes)
    sort_columns = record_sort_columns(facts)
    features = with_series_window_columns(
        encoded,
        sort_columns,
        build_window_columns,
        before=len(LAG_COLUMNS),
        after=2,
        distinct=conventions.drop_repeats,
        hot=hot_series,
    )
    return features.withColumns(
        {
            ROLLING_MEAN: mean_of_lags(conventions.mean_frame),
            **_row_feature_columns(conventions),
        }
    )

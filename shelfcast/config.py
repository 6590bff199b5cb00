"""Job configuration classes, their defaults and the TOML loader."""

import re
import tomllib
from dataclasses import dataclass, fields, is_dataclass, replace
from datetime import date, timedelta
from typing import Any, Self

from shelfcast.schema import FACT_COLUMNS

ISO_DATE = "yyyy-MM-dd"

# Input features of the next-day model that the training job fits.
TRAINING_FEATURES = (
    "price",
    "discount",
    "inventory_level",
    "competitor_pricing",
    "price_gap",
    "lag1_units",
    "lag2_units",
    "lag3_units",
    "rolling_3d_avg",
    "day_of_week",
    "month",
    "year",
    "weather_idx",
    "promo_flag",
    "is_weekend",
)

# Forecasts extend into a year unseen in training, so the year feature is replaced with current-day sales.
FORECAST_FEATURES = (
    "units_sold",
    *(name for name in TRAINING_FEATURES if name != "year"),
)

_COMPATIBLE_TYPES = {tuple: list, float: int}


@dataclass(frozen=True)
class InputFormat:
    """CSV layout and parsing options.

    An upload's header must list the 15 daily record columns in order or, with ``by_name``, the ``required_columns``
    in any order, with extra columns allowed. Dates are parsed with the first matching Spark datetime pattern in
    ``date_formats``. ``multi_line`` lets quoted fields in a CSV source span lines, but limits reads to one task per file.
    """

    by_name: bool = False
    required_columns: tuple[str, ...] = FACT_COLUMNS
    date_formats: tuple[str, ...] = (ISO_DATE,)
    multi_line: bool = False

    def __post_init__(self) -> None:
        if not self.date_formats:
            raise ValueError("At least one date format is needed")


@dataclass(frozen=True)
class BoosterSettings:
    """Hyperparameters of a gradient-boosted tree model.

    ``learning_rate`` is Spark's step size. Spark fits every tree but the first to twice the residual and applies no
    shrinkage to the first, so 0.05 here corresponds to 0.1 in most single-machine boosting libraries.

    Rows are partitioned across at least ``tasks`` tasks; large tables use more to keep task size bounded. With fewer
    cores than tasks, training uses as few full task waves as that bound allows. The seeded sampling of bin edges
    depends on this setting and the row count, never on the cluster.
    """

    trees: int = 300
    learning_rate: float = 0.05
    max_depth: int = 7
    row_share: float = 1.0
    feature_share: float = 1.0
    max_bins: int = 64
    seed: int = 42
    tasks: int = 8

    def __post_init__(self) -> None:
        if not all(
            0 < rate <= 1
            for rate in (self.learning_rate, self.row_share, min(self.feature_share, 1))
        ):
            raise ValueError(
                f"The learning rate and the shares must be above 0 and at most 1: {self}"
            )
        if (
            min(self.trees, self.tasks) < 1
            or self.max_bins < 2
            or not 0 <= self.max_depth <= 30
        ):
            raise ValueError(
                f"A model needs a tree, a task, two bins and a depth from 0 to 30: {self}"
            )


# For jobs that fit several models or trade some accuracy for training speed.
COMPACT_BOOSTER = BoosterSettings(trees=10, learning_rate=0.3, max_depth=5)


@dataclass(frozen=True)
class SplitDates:
    """Date bounds of a chronological train/test split. All bounds are inclusive."""

    train_end: date = date(2023, 9, 30)
    test_start: date = date(2023, 10, 1)
    test_end: date = date(2024, 1, 1)

    def __post_init__(self) -> None:
        if not self.train_end < self.test_start <= self.test_end:
            raise ValueError(f"The test period must follow the training period: {self}")

    def for_validation(self, days: int = 92) -> Self:
        """Return a split that holds out the last ``days`` of the training period, leaving the test period unseen."""
        cutoff = self.train_end - timedelta(days=days)
        return replace(
            self,
            train_end=cutoff,
            test_start=cutoff + timedelta(days=1),
            test_end=self.train_end,
        )

    def whole_test_months(self) -> tuple[date, ...]:
        """Return the first day of each full calendar month in the test period."""
        day_offsets = range((self.test_end - self.test_start).days + 2)
        days = (self.test_start + timedelta(days=offset) for offset in day_offsets)
        return tuple(day for day in days if day.day == 1)[:-1]


@dataclass(frozen=True)
class TrainingConfig:
    """Model and evaluation settings for the training job."""

    features: tuple[str, ...] = TRAINING_FEATURES
    split: SplitDates = SplitDates()
    booster: BoosterSettings = BoosterSettings(row_share=0.9, feature_share=0.8)
    mape_threshold: int = 10
    report_by: tuple[str, ...] = ("store_id", "product_id")


COMPACT_TRAINING = TrainingConfig(booster=COMPACT_BOOSTER)


@dataclass(frozen=True)
class Release:
    """The name and version under which a trained model is registered."""

    name: str = "next_day_demand"
    version: str = "1.0.0"

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch(r"[A-Za-z0-9][\w.-]*", part)
            for part in (self.name, self.version)
        ):
            raise ValueError(
                f"A name and a version must each be usable as the name of a folder: {self}"
            )


@dataclass(frozen=True)
class ForecastConfig:
    """Forecast period and model settings. The model is trained on all history before ``first_day``."""

    first_day: date = date(2024, 1, 1)
    last_day: date = date(2024, 12, 31)
    features: tuple[str, ...] = FORECAST_FEATURES
    booster: BoosterSettings = BoosterSettings()

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"The forecast ends on {self.last_day}, before its first day {self.first_day}"
            )


@dataclass(frozen=True)
class ForecastLimits:
    """Forecast acceptance thresholds, in units per day. All limits are exclusive."""

    min_prediction: float = 50.0
    max_prediction: float = 500.0
    min_stddev: float = 1.0
    max_mean_gap: float = 20.0


@dataclass(frozen=True)
class DashboardConfig:
    """Filters and display settings for the dashboard charts."""

    store_id: str = "S001"
    day: date = date(2024, 1, 1)
    top_products: int = 20
    test_start: date = SplitDates.test_start


@dataclass(frozen=True)
class Partitioning:
    """Partitioning of the tables that receive upserts. Finer partitions reduce the data scanned per update.

    A grain is ``day``, ``week`` or ``month``. A table's setting must not change after it is created.
    """

    history_grain: str = "month"
    stream_grain: str = "week"
    series_buckets: int = 16


@dataclass(frozen=True)
class Config:
    """Configuration for an end-to-end run, from uploaded files to dashboard extracts."""

    table_prefix: str = "demand_"
    input: InputFormat = InputFormat()
    training: TrainingConfig = TrainingConfig()
    release: Release = Release()
    forecast: ForecastConfig = ForecastConfig()
    limits: ForecastLimits = ForecastLimits()
    dashboard: DashboardConfig = DashboardConfig()
    partitions: Partitioning = Partitioning()


def load_config(path: str) -> Config:
    """Load a TOML config file. Omitted settings keep their defaults; unknown settings raise ``ValueError``."""
    with open(path, "rb") as file:
        return _apply_overrides(Config(), tomllib.load(file))


def _apply_overrides(defaults: Any, settings: dict[str, Any]) -> Any:
    unknown_keys = sorted(settings.keys() - {field.name for field in fields(defaults)})
    if unknown_keys:
        raise ValueError(
            f"Unknown settings for {type(defaults).__name__}: {', '.join(unknown_keys)}"
        )
    overrides = {
        name: _coerce_setting(getattr(defaults, name), name, value)
        for name, value in settings.items()
    }
    return replace(defaults, **overrides)


def _coerce_setting(default: Any, name: str, value: Any) -> Any:
    """Validate a setting's value and coerce it to the type of its default."""
    if is_dataclass(default):
        if not isinstance(value, dict):
            raise ValueError(f"The setting {name} must be a table, not {value!r}")
        return _apply_overrides(default, value)
    expected_type = type(default)
    if type(value) not in (expected_type, _COMPATIBLE_TYPES.get(expected_type)):
        raise ValueError(
            f"The setting {name} must be of type {expected_type.__name__}, not {value!r}"
        )
    return value if type(value) is expected_type else expected_type(value)

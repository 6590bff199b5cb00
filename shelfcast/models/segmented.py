"""One next-day model for each volatility segment."""

import logging
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.concurrency import run_concurrently, estimate_task_count
from shelfcast.config import COMPACT_TRAINING, TrainingConfig
from shelfcast.models.boosting import DemandModel, fit_model
from shelfcast.operators.series import SEGMENTS, UNRATED
from shelfcast.operators.skew import HotSeries, salted_join
from shelfcast.schema import SERIES_KEY

logger = logging.getLogger(__name__)

FALLBACK_SEGMENT = "all_series"


@dataclass(frozen=True)
class SegmentedModel:
    """Per-segment models. Unrated series use the medium model; segments without a model fall back to ``all_series``."""

    models: dict[str, DemandModel]

    def predict(self, df: DataFrame) -> DataFrame:
        """Score each row with the model for its ``segment``."""
        model_key = F.when(
            _model_segment().isin(*self.models), _model_segment()
        ).otherwise(FALLBACK_SEGMENT)
        scored_dfs = [
            model.predict(df.filter(model_key == name))
            for name, model in self.models.items()
        ]
        return reduce(DataFrame.unionByName, scored_dfs)


def with_segments(
    df: DataFrame, segments_df: DataFrame, hot_keys: HotSeries | None = None
) -> DataFrame:
    """Add the ``segment`` column, defaulting to unrated for series missing from ``segments_df``."""
    joined_df = salted_join(
        df,
        segments_df.select(*SERIES_KEY, "segment"),
        SERIES_KEY,
        "left",
        hot_keys,
        min_tasks=estimate_task_count(df),
    )
    return joined_df.fillna({"segment": UNRATED})


def fit_segmented(
    train_df: DataFrame, score_df: DataFrame, config: TrainingConfig = COMPACT_TRAINING
) -> SegmentedModel:
    """Fit one model per segment that has training data, using only that segment's rows.

    If any row in ``score_df`` would have no model, log a warning and also fit a fallback model on all training rows.
    """
    trainable = {row.segment for row in train_df.select("segment").distinct().collect()}
    train_dfs = {
        segment: train_df.filter(F.col("segment") == segment)
        for segment in SEGMENTS
        if segment in trainable
    }
    missing = {
        row[0] for row in score_df.select(_model_segment()).distinct().collect()
    } - train_dfs.keys()
    if missing or not train_dfs:
        logger.warning(
            "There are no training rows in %s; the model %s stands in",
            sorted(missing),
            FALLBACK_SEGMENT,
        )
        train_dfs[FALLBACK_SEGMENT] = train_df
    fit_jobs = [
        partial(fit_model, df, config.features, config.booster)
        for df in train_dfs.values()
    ]
    return SegmentedModel(
        dict(
            zip(
                train_dfs,
                run_concurrently(train_df.sparkSession, fit_jobs),
                strict=True,
            )
        )
    )


def _model_segment() -> Column:
    return F.when(F.col("segment") == UNRATED, "medium").otherwise(F.col("segment"))

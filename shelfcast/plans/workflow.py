"""Resumable end-to-end pipeline, from uploaded files to dashboard extracts.

Each stage reads upstream outputs and finishes by writing a completion marker (under ``receipts/``) with a
fingerprint of its inputs. A stage is skipped if the fingerprint matches and its outputs still exist, so new
uploads or config changes rerun only the affected stages.
"""

import hashlib
import json
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.concurrency import run_concurrently
from shelfcast.config import Config
from shelfcast.plans.dashboards import EXTRACTS, export_dashboards
from shelfcast.plans.features import daily_records, store_features
from shelfcast.plans.forecast import read_forecast, store_forecast
from shelfcast.plans.ingest import RAW_TABLE, ingest_uploads
from shelfcast.plans.training import train
from shelfcast.schema import RECORD_KEY, PREDICTION
from shelfcast.sources import filesystem
from shelfcast.sources.scratch import materialize, scratch_scope
from shelfcast.sources.tables import register_table, create_small_table

logger = logging.getLogger(__name__)

RowCounts = dict[str, int]

# Output tables that must exist for each stage to be complete, relative to the run's folder.
_OUTPUTS = {
    "ingest": [f"tables/{RAW_TABLE}", "rejected"],
    "features": ["processed/features"],
    "training": [
        "training/model/trees/data",
        "training/metrics",
        "training/test_predictions",
    ],
    "forecast": ["predictions/model/trees/data", "predictions/forecast"],
    "dashboards": [f"dashboards/{name}" for name in EXTRACTS],
}


@dataclass(frozen=True)
class Workflow:
    """Orchestrates the pipeline stages, writing all outputs under ``folder``."""

    spark: SparkSession
    folder: str
    config: Config = Config()

    def run(self, lines: DataFrame) -> DataFrame:
        """Run the unfinished stages on the uploaded lines, and return the row count of every output."""
        config = self.config
        upload_checksum = lines.agg(
            F.count("*"), F.bit_xor(F.xxhash64("file_name", "line_no", "line_text"))
        ).first()
        ingest_inputs = (*upload_checksum, config.input)
        row_counts = self._stage("ingest", lambda: self._ingest(lines), ingest_inputs)
        # When resuming in a new session, the table may not be registered in the catalog yet.
        register_table(self.spark, config.table_prefix + RAW_TABLE, self._table_folder)

        def run_model_stages() -> RowCounts:
            feature_counts = self._stage(
                "features", self._build_features, ingest_inputs
            )
            return feature_counts | self._stage(
                "training", self._train, ingest_inputs, config.training
            )

        def run_forecast_stages() -> RowCounts:
            forecast_counts = self._stage(
                "forecast", self._forecast, ingest_inputs, config.forecast
            )
            return forecast_counts | self._stage(
                "dashboards",
                self._export,
                ingest_inputs,
                config.forecast,
                config.dashboard,
            )

        for branch_counts in run_concurrently(
            self.spark, [run_model_stages, run_forecast_stages]
        ):
            row_counts |= branch_counts
        return create_small_table(
            self.spark, row_counts.items(), "output_name string, row_count bigint"
        )

    def _stage(
        self, name: str, stage_fn: Callable[[], RowCounts], *inputs: object
    ) -> RowCounts:
        marker_path = f"{self.folder}/receipts/{name}.json"
        fingerprint = hashlib.sha256(repr(inputs).encode()).hexdigest()
        previous_marker = self._read_receipt(marker_path)
        outputs_exist = all(
            filesystem.exists(self.spark, f"{self.folder}/{table}/_SUCCESS")
            for table in _OUTPUTS[name]
        )
        if previous_marker.get("inputs") == fingerprint and outputs_exist:
            logger.info("Stage %s is already finished", name)
            return previous_marker["row_counts"]
        # Invalidate the previous marker before overwriting the outputs it describes.
        filesystem.write_text(self.spark, marker_path, "")
        row_counts = stage_fn()
        filesystem.write_text(
            self.spark,
            marker_path,
            json.dumps({"inputs": fingerprint, "row_counts": row_counts}),
        )
        return row_counts

    def _read_receipt(self, path: str) -> dict:
        """Read a completion marker, returning an empty dict if it is missing, invalidated or partially written."""
        try:
            return json.loads(filesystem.read_text(self.spark, path))
        except json.JSONDecodeError:
            return {}

    @property
    def _table_folder(self) -> str:
        return f"{self.folder}/tables/{RAW_TABLE}"

    @property
    def _feature_folder(self) -> str:
        return f"{self.folder}/processed/features"

    @property
    def _forecast_folder(self) -> str:
        return f"{self.folder}/predictions/forecast"

    def _facts(self) -> DataFrame:
        return daily_records(self.spark.read.parquet(self._table_folder))

    def _ingest(self, lines: DataFrame) -> RowCounts:
        raw_folder = f"{self.folder}/raw"
        quarantine_folder = f"{self.folder}/rejected"
        prefix = self.config.table_prefix
        layout = self.config.input
        return {
            "raw": ingest_uploads(
                lines,
                raw_folder,
                self._table_folder,
                prefix,
                quarantine_folder,
                layout,
                must_load=True,
            ).loaded
        }

    def _build_features(self) -> RowCounts:
        return {"features": store_features(self._facts(), self._feature_folder).count()}

    def _train(self) -> RowCounts:
        result = train(
            self.spark,
            self._feature_folder,
            f"{self.folder}/training",
            self.config.training,
        )
        return {"train_rows": result.train_rows, "test_predictions": result.test_rows}

    def _forecast(self) -> RowCounts:
        model_folder = f"{self.folder}/predictions/model"
        return {
            "forecast": store_forecast(
                self._facts(), self._forecast_folder, self.config.forecast, model_folder
            ).count()
        }

    @scratch_scope()
    def _export(self) -> RowCounts:
        # Most dashboard tables read the forecast, so materialize it to parse the CSV only once.
        forecast = materialize(
            read_forecast(self.spark, self._forecast_folder).select(
                *RECORD_KEY, "units_sold", PREDICTION
            )
        )
        tables = export_dashboards(
            forecast, self._facts(), f"{self.folder}/dashboards", self.config.dashboard
        )
        return {name: tables[name].count() for name in EXTRACTS}

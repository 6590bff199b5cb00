"""Dashboard job: export three extracts and the data for three charts as CSV."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.config import DashboardConfig
from shelfcast.operators import charts
from shelfcast.operators.cleaning import filter_by_date, require_columns
from shelfcast.schema import RECORD_KEY, PREDICTION
from shelfcast.sources.tables import write_csv_tables

EXTRACTS = (
    "daily_store_actuals",
    "daily_product_predictions",
    "predictions_vs_actuals",
)


def export_dashboards(
    forecast: DataFrame,
    facts: DataFrame,
    folder: str,
    config: DashboardConfig = DashboardConfig(),
) -> dict[str, DataFrame]:
    """Overwrite one CSV subfolder of ``folder`` per dashboard table and return the written tables by name."""
    require_columns(forecast, [*RECORD_KEY, PREDICTION], "The forecast")
    require_columns(facts, [*RECORD_KEY, "units_sold"], "The table of actuals")
    day = config.day

    def build_scatter_summary() -> DataFrame:
        summary = charts.scatter_summary(
            filter_by_date(forecast, day), filter_by_date(facts, day), day
        )
        return summary.filter(F.col("date_scope") == day.isoformat())

    table_builders = {
        "predictions_vs_actuals": partial(
            charts.forecast_with_actuals, forecast, facts
        ),
        "daily_store_actuals": partial(charts.daily_store_actuals, facts),
        "daily_product_predictions": partial(
            charts.daily_product_predictions, forecast
        ),
        "chart_scatter": partial(charts.scatter_points, forecast, facts, day),
        "chart_scatter_summary": build_scatter_summary,
        "chart_trend": partial(charts.demand_trend, forecast, facts, config.test_start),
        "chart_top_products": partial(
            charts.product_bars,
            forecast,
            facts,
            config.store_id,
            day,
            config.top_products,
        ),
    }
    return write_csv_tables(facts.sparkSession, table_builders, folder)

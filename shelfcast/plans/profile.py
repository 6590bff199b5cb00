"""Profiling jobs: a column profile of a catalog table, and the full exploratory report."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import ForecastConfig
from shelfcast.operators import distributions, profiling, quality
from shelfcast.operators.cleaning import require_columns, standardise_columns
from shelfcast.operators.ordering import with_global_row_number
from shelfcast.schema import FACT_COLUMNS, RECORD_KEY, SERIES_KEY
from shelfcast.sources.scratch import scratch_scope, stores_only_result
from shelfcast.sources.tables import write_csv_tables

# Report name -> (report function, output sort columns). A "-" prefix sorts descending.
_REPORTS = {
    "columns": (profiling.column_profile, ["position"]),
    "extent": (
        partial(profiling.extent, year=ForecastConfig.first_day.year),
        ["row_count"],
    ),
    "product_coverage": (profiling.product_coverage, ["product_id"]),
    "weather_counts": (profiling.weather_summary, ["-row_count", "weather_condition"]),
    "promotion_spellings": (
        profiling.promotion_spellings,
        ["-row_count", "holiday_promotion"],
    ),
    "daily_totals": (profiling.daily_totals, ["date"]),
    "low_sales": (profiling.low_sales_by_product, ["product_id"]),
    "sold_out": (profiling.sold_out_by_product, ["product_id"]),
    "top_products": (
        partial(profiling.most_frequent, column="product_id", k=5),
        ["position"],
    ),
    "box_plot": (distributions.box_plot, ["measure"]),
    "correlations": (distributions.correlation_matrix, ["measure_a", "measure_b"]),
    "histogram": (distributions.histogram, ["bin_start"]),
    "series_completeness": (quality.series_completeness, SERIES_KEY),
    "duplicate_keys": (quality.duplicate_keys, RECORD_KEY),
}

# Reports that list one amount per item: report name -> (item column, amount column).
_LISTINGS = {
    "product_coverage": ("product_id", "row_count"),
    "top_products": ("product_id", "row_count"),
    "weather_counts": ("weather_condition", "row_count"),
    "daily_totals": ("date", "total_units"),
}


def profile_table(
    spark: SparkSession, table_name: str, preview_rows: int = 5
) -> DataFrame:
    """Print a preview of the table and return its column profile, computed over all rows."""
    table = standardise_columns(spark.table(table_name))
    table.show(preview_rows)
    return profiling.column_profile(table)


@scratch_scope()
def store_profile(facts: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Overwrite one CSV subfolder of ``folder`` per profiling report and return the written tables by name.

    Each report is sorted. To preserve that order, read its part files sequentially in file name order.
    """
    require_columns(facts, FACT_COLUMNS, "The daily table")

    def build_sorted_report(
        report_fn: Callable[[DataFrame], DataFrame], sort_columns: Sequence[str]
    ) -> DataFrame:
        return report_fn(facts).orderBy(
            *(
                F.desc(name[1:]) if name.startswith("-") else name
                for name in sort_columns
            )
        )

    table_builders = {
        name: partial(build_sorted_report, *report_spec)
        for name, report_spec in _REPORTS.items()
    }
    return write_csv_tables(facts.sparkSession, table_builders, folder)


@stores_only_result
def read_listings(stored: Mapping[str, DataFrame]) -> DataFrame:
    """Union the four main listings returned by ``store_profile``, numbering the rows of each in file and line order."""

    def read_numbered_listing(
        name: str, item_column: str, amount_column: str
    ) -> DataFrame:
        sort_columns = {
            "_file": F.col("_metadata.file_name"),
            "_line": F.monotonically_increasing_id(),
        }
        numbered_rows = with_global_row_number(
            stored[name].withColumns(sort_columns), list(sort_columns)
        )
        output_columns = F.col(item_column).cast("string").alias("item"), F.col(
            amount_column
        ).alias("amount")
        return numbered_rows.select(
            F.lit(name).alias("report_name"), "position", *output_columns
        )

    return reduce(
        DataFrame.union,
        (read_numbered_listing(name, *columns) for name, columns in _LISTINGS.items()),
    )

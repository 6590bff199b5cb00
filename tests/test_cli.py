"""End-to-end tests that chain CLI commands into typical user workflows."""

from datetime import date, timedelta

import pytest

from shelfcast.cli import main
from shelfcast.plans.experiments import EXPERIMENTS
from shelfcast.schema import FEATURE_SCHEMA
from shelfcast.sources.tables import read_csv
from tests.support import HEADER, csv_line, rows

DAYS = [date(2023, 9, 1) + timedelta(days=offset) for offset in range(125)]

SETTINGS = """
table_prefix = "cli_"
training.booster = { trees = 2, max_depth = 2 }
forecast.booster = { trees = 2, max_depth = 2 }
forecast.last_day = 2024-01-10
"""


@pytest.fixture
def shelfcast(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to a temporary directory containing a sales export for two stores."""
    sales_lines = [
        f"{store},{sale_date},North,P0001,{base_level + sale_date.weekday()},200,9.5,0,9.9,1,Rainy"
        for sale_date in DAYS
        for store, base_level in (("S001", 100), ("S002", 200))
    ]
    header = (
        "Store ID,Date,Region,Product ID,Units Sold,Inventory Level,Price,Discount,"
        "Competitor Pricing,Holiday/Promotion,Weather Condition"
    )
    (tmp_path / "sales.csv").write_text("\n".join([header, *sales_lines]))
    (tmp_path / "stores.csv").write_text("Store ID\nS001\nS002")
    (tmp_path / "products.csv").write_text("product_id\nP0001")
    (tmp_path / "config.toml").write_text(SETTINGS)
    (tmp_path / "uploads").mkdir()
    (tmp_path / "uploads" / "a.csv").write_text(
        "\n".join([HEADER, "", *(csv_line(sale_date) for sale_date in DAYS)])
    )
    return lambda command: main(
        [
            arg.replace("@", str(tmp_path))
            for arg in f"--config @/config.toml {command}".split()
        ]
    )


def test_features_train_and_score_end_to_end(spark, shelfcast, tmp_path):
    assert shelfcast("features --actuals @/sales.csv --output @/features") == 0
    assert spark.read.parquet(f"{tmp_path}/features").schema == FEATURE_SCHEMA
    shelfcast("train --features @/features --output @/trained")
    shelfcast("score --actuals @/sales.csv --model @/trained/model --output @/scores")
    scores = rows(
        spark.read.parquet(f"{tmp_path}/scores"),
        "store_id",
        "predicted_next_day_units_sold",
    )
    assert dict(scores) == pytest.approx({"S001": 103, "S002": 203}, abs=5)


def test_forecast_check_and_dashboards_end_to_end(spark, shelfcast, tmp_path):
    shelfcast("forecast --actuals @/sales.csv --output @/forecast")
    input_args = "--actuals @/sales.csv --forecast csv:@/forecast"
    assert (
        shelfcast(f"check {input_args} --stores @/stores.csv --products @/products.csv")
        == 0
    )
    shelfcast(
        f"dashboards {input_args} --output @/dashboards --store S002 --date 2024-01-02"
    )
    assert (
        read_csv(spark, f"{tmp_path}/dashboards/predictions_vs_actuals").count() == 20
    )
    chart_rows = rows(
        read_csv(spark, f"{tmp_path}/dashboards/chart_top_products"),
        "bar",
        "store_id",
        "units",
    )
    assert chart_rows[0] == ("actual", "S002", "201.0")


def test_evaluates_predictions_against_next_day_actuals(spark, shelfcast, tmp_path):
    header = "Date,Store ID,Product ID,predicted_next_day_units_sold"
    (tmp_path / "predicted.csv").write_text(
        f"{header}\n2023-10-01,S001,P0001,103\n2023-10-01,S002,P0001,199"
    )
    shelfcast(
        "evaluate --predictions @/predicted.csv --actuals @/sales.csv --output @/reports"
    )
    store_errors_df = read_csv(
        spark, f"{tmp_path}/reports/errors_by_store_id", infer=True
    )
    assert rows(store_errors_df, "position", "store_id", "mae") == [
        (1, "S002", 1.0),
        (2, "S001", 3.0),
    ]
    assert read_csv(spark, f"{tmp_path}/reports/metrics", infer=True).first().mae == 2.0


@pytest.mark.parametrize("name", EXPERIMENTS)
def test_experiment_prints_and_writes_results(
    shelfcast, seasonal_dir, tmp_path, capsys, name
):
    assert (
        shelfcast(
            f"experiment {name} --actuals {seasonal_dir}/daily_facts.parquet --output @/trial"
        )
        == 0
    )
    assert (
        sum(line.startswith("|") for line in capsys.readouterr().out.splitlines()) > 1
    )
    assert list(tmp_path.glob("trial/*/_SUCCESS"))


def test_expected_ids_can_be_ranges(shelfcast):
    assert (
        shelfcast(
            "check --actuals @/sales.csv --stores S001..S002 --products P0001..P0001"
        )
        == 0
    )


def test_conf_option_is_applied_to_spark_session(spark, shelfcast, configure):
    configure({"spark.shelfcast.hotSeriesRows": "10000"})
    shelfcast(
        "--conf spark.shelfcast.hotSeriesRows=500 features --actuals @/sales.csv --output @/features"
    )
    assert spark.conf.get("spark.shelfcast.hotSeriesRows") == "500"


def test_scores_view_requires_model_option(shelfcast):
    with pytest.raises(SystemExit, match="--model"):
        shelfcast("follow-feed scores --feed @/feed --output @/scores")


def test_saved_model_reproduces_forecast(spark, shelfcast, tmp_path):
    shelfcast(
        "forecast --actuals @/sales.csv --output @/forecast --recursive 3 --save-model @/model"
    )
    shelfcast("forecast --model @/model --output @/again --recursive 3")
    assert len(forecast_rows := rows(read_csv(spark, f"{tmp_path}/forecast"))) == 6
    assert rows(read_csv(spark, f"{tmp_path}/again")) == forecast_rows


def test_scores_with_released_model_from_registry(spark, shelfcast, tmp_path):
    (tmp_path / "old.csv").write_text(
        "date,store_id,product_id,predicted_next_day_units_sold\n2023-10-01,S001,P0001,9"
    )
    shelfcast(
        "release --actuals @/sales.csv --predictions @/old.csv --registry @/registry"
    )
    shelfcast("score --actuals @/sales.csv --model @/registry --output @/scores")
    assert spark.read.parquet(f"{tmp_path}/scores").count() == 2


def test_ingest_rejects_different_column_layout_unless_matching_by_name(
    spark, shelfcast, tmp_path
):
    with pytest.raises(SystemExit, match="No line"):
        shelfcast("ingest --uploads @/sales.csv --output @/table")
    (tmp_path / "config.toml").write_text(SETTINGS + "input.by_name = true")
    assert shelfcast("ingest --uploads @/sales.csv --output @/table") == 0
    assert spark.table("cli_raw_facts").filter(
        "inventory_level = 200 AND season IS NULL"
    ).count() == 2 * len(DAYS)


def test_failed_check_returns_nonzero_exit_code(shelfcast, tmp_path, capsys):
    (tmp_path / "stores.csv").write_text("store_id\nS001\nS003")
    assert (
        shelfcast(
            "check --actuals @/sales.csv --stores @/stores.csv --products @/products.csv"
        )
        == 1
    )
    assert "FAILED missing_stores 1" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line",
    [
        "ingest --uploads @/uploads --output @/uploads/",
        "ingest --uploads @/uploads --output @/table --quarantine file://@",
        "features --actuals csv:@/sales.csv --output @",
    ],
)
def test_rejects_output_path_that_would_overwrite_input(shelfcast, tmp_path, line):
    with pytest.raises(SystemExit, match="holds its input"):
        shelfcast(line)
    assert (tmp_path / "uploads" / "a.csv").exists()


def test_ingest_and_profile_catalog_table(spark, shelfcast, tmp_path):
    shelfcast("ingest --uploads @/uploads --output @/table --quarantine @/quarantine")
    shelfcast("profile --actuals table:cli_raw_facts --output @/profile")
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 1
    assert read_csv(spark, f"{tmp_path}/profile/daily_totals").count() == len(DAYS)


def test_run_executes_full_pipeline(spark, shelfcast, tmp_path, capsys):
    shelfcast("run --uploads @/uploads --output @/run")
    assert "|predictions_vs_actuals|10|" in capsys.readouterr().out.replace(" ", "")
    assert rows(
        spark.read.parquet(f"{tmp_path}/run/rejected"), "file_name", "line_no"
    ) == [("a.csv", 2)]


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "missing_day_runs The gaps in each series." in " ".join(
        capsys.readouterr().out.split()
    )


def test_runs_builtin_query(spark, shelfcast, sample_dir, tmp_path):
    shelfcast(f"query correlation_matrix --data {sample_dir} --output @/result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 9

"""Demand analytics and forecasting jobs for daily store and product sales.

A SOURCE is a Parquet path, a CSV path (csv:PATH, or one ending in .csv) or a catalog table
(table:NAME). The cluster's settings come from spark-submit or spark-defaults.conf.
"""

import logging
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from itertools import product

from pyspark.sql import SparkSession

from shelfcast.config import Config, load_config
from shelfcast.operators import quality
from shelfcast.operators.cleaning import standardise_columns
from shelfcast.operators.features import EXPLORATORY, STANDARD, STRICT
from shelfcast.plans import training
from shelfcast.plans.dashboards import export_dashboards
from shelfcast.plans.evaluation import store_evaluation
from shelfcast.plans.experiments import EXPERIMENTS, run_experiment
from shelfcast.plans.features import read_records, store_features
from shelfcast.plans.forecast import Forecaster, fit_forecaster, publish
from shelfcast.plans.ingest import NothingLoadedError, load_raw_folder
from shelfcast.plans.profile import store_profile
from shelfcast.plans.release import model_in_use, release_version
from shelfcast.plans.updates import DailyTable, RollingFeatureTable
from shelfcast.plans.workflow import Workflow
from shelfcast.queries import all_queries
from shelfcast.session import get_or_create_session
from shelfcast.sources import filesystem
from shelfcast.sources.csv_files import read_lines
from shelfcast.sources.scratch import scratch_scope
from shelfcast.sources.tables import read_ids, write_csv, write_parquet
from shelfcast.streaming import feed
from shelfcast.streaming.csv_folder import CsvFolderLoader

Job = Callable[[SparkSession, Namespace, Config], int | None]

_CONVENTIONS = {"standard": STANDARD, "exploratory": EXPLORATORY, "strict": STRICT}
_UPDATED_TABLES = {"records": DailyTable, "features": RollingFeatureTable}

_INPUT_PATH_OPTIONS = ("uploads", "actuals", "model", "data")
# The other commands write to subfolders of their output folder.
_OVERWRITING_COMMANDS = ("ingest", "features", "score", "forecast", "query")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status, which is 1 if a data quality check failed."""
    args = _build_parser().parse_args(argv)
    config = load_config(args.config) if args.config else Config()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    spark = get_or_create_session(f"shelfcast {args.command}", dict(args.conf))
    _check_inputs_not_overwritten(spark, args)
    try:
        with scratch_scope():
            return args.job(spark, args, config) or 0
    except NothingLoadedError as error:
        raise SystemExit(str(error)) from error


def _run(spark: SparkSession, args: Namespace, config: Config) -> None:
    """Run every stage from CSV uploads to dashboard extracts, resuming an earlier run."""
    Workflow(spark, args.output, config).run(read_lines(spark, args.uploads)).show(
        truncate=False
    )


def _ingest(spark: SparkSession, args: Namespace, config: Config) -> None:
    """Load CSV uploads into a typed table and register it in the catalog."""
    prefix = config.table_prefix
    input_format = config.input
    load_raw_folder(
        spark,
        args.uploads,
        args.output,
        prefix,
        args.quarantine,
        input_format,
        must_load=True,
    )


def _profile(spark: SparkSession, args: Namespace, config: Config) -> None:
    """Write data profiling tables for the daily records."""
    store_profile(read_records(spark, args.actuals, config.input), args.output)


def _check(spark: SparkSession, args: Namespace, config: Config) -> int:
    """Run integrity checks on the daily records or, with --forecast, acceptance checks on a forecast."""
    facts_df = read_records(spark, args.actuals, config.input)
    sources = {"store_id": args.stores, "product_id": args.products}
    id_dfs = [
        standardise_columns(read_ids(spark, source, column))
        for column, source in sources.items()
    ]
    if args.forecast:
        forecast_df = read_records(spark, args.forecast, config.input)
        checks = quality.run_forecast_checks(
            forecast_df, facts_df, *id_dfs, config.forecast, config.limits
        ).collect()
    else:
        checks = quality.run_integrity_checks(facts_df, *id_dfs).collect()
    for check in checks:
        print("passed" if check.passed else "FAILED", check.check_name, check.observed)
    return 0 if all(check.passed for check in checks) else 1


def _features(spark: SparkSession, args: Namespace, config: Config) -> None:
    """Build and store the model-ready feature table."""
    facts_df = read_records(spark, args.actuals, config.input)
    conventions = _CONVENTIONS[args.conventions]
    store_features(
        facts_df,
        args.output,
        conventions,
        keep_null_targets=args.keep_null_targets,
        partition_by=args.partition_by,
    )


def _train(spark: SparkSession, args: Namespace, config: Config) -> None:
    """Fit the next-day model to a feature table; save it with its metrics and test predictions."""
    training.train(spark, args.features, args.output, config.training)


def _score(spark: SparkSession, args: Namespace, config: Config) -> None:
    """Predict the day after each series' latest record using a saved model or a registry's live model."""
    model = model_in_use(spark, args.model, config.release.name)
    training.score_latest(
        read_records(spark, args.actuals, config.input), model, args.output
    )


def _release(spark: SparkSession, args: Namespace, config: Config) -> None:
    """Train and register the configured version, and promote it if it outperforms the given test predictions."""
    baseline_df, facts_df = (
        read_records(spark, source, config.input)
        for source in (args.predictions, args.actuals)
    )
    release_version(facts_df, baseline_df, args.registry, config).show(truncate=False)


def _evaluate(spark: SparkSession, args: Namespace, config: Config) -> None:
    """Write accuracy reports comparing next-day predictions with actual sales."""
    pred_df, facts_df = (
        read_records(spark, source, config.input)
        for source in (args.predictions, args.actuals)
    )
    store_evaluation(pred_df, facts_df, args.output, config.training)


def _experiment(spark: SparkSession, args: Namespace, config: Config) -> None:
    """Tune, backtest or try another kind of model, with the configured dates and model size."""
    run_experiment(
        args.name, read_records(spark, args.actuals, config.input), args.output, config
    ).show(truncate=False)


def _forecast(spark: SparkSession, args: Namespace, config: Config) -> None:
    """Forecast the configured period for every series using a newly trained or saved model."""
    period = config.forecast
    if args.model:
        forecaster = Forecaster.load(spark, args.model)
    else:
        forecaster = fit_forecaster(
            read_records(spark, args.actuals, config.input), period, args.save_model
        )
    forecast_df = (
        forecaster.frozen(period)
        if args.recursive is None
        else forecaster.recursive(period, args.recursive)
    )
    write_csv(forecast_df, args.output)


def _publish(spark: SparkSession, args: Namespace, config: Config) -> None:
    """Fit and save one model, then write the period forecast and the recursive forecast alongside the actuals."""
    publish(
        read_records(spark, args.actuals, config.input), args.output, config.forecast
    )


def _dashboards(spark: SparkSession, args: Namespace, config: Config) -> None:
    """Write the dashboard extracts and chart data."""
    settings = config.dashboard
    settings = replace(
        settings,
        store_id=args.store or settings.store_id,
        day=args.date or settings.day,
    )
    forecast_df, facts_df = (
        read_records(spark, source, config.input)
        for source in (args.forecast, args.actuals)
    )
    export_dashboards(forecast_df, facts_df, args.output, settings)


def _update(spark: SparkSession, args: Namespace, config: Config) -> None:
    """Upsert new days and corrections into a stored table of records or rolling features."""
    table = _UPDATED_TABLES[args.table](
        spark, args.output, config.partitions.history_grain
    )
    if args.start_from:
        table.create(read_records(spark, args.start_from, config.input))
    table.merge(spark.read.parquet(args.feed))
    if args.compact:
        table.compact()


def _follow_feed(spark: SparkSession, args: Namespace, config: Config) -> None:
    """Incrementally update records, store totals, forecast errors, lags or next-day scores from a report stream."""
    grain = config.partitions.stream_grain
    num_buckets = config.partitions.series_buckets
    match args.view:
        case "records":
            view = feed.current_records(spark, args.output, grain)
        case "totals":
            view = feed.daily_store_totals(spark, args.output, grain)
        case "errors" if args.forecast:
            view = feed.forecast_errors_view(
                read_records(spark, args.forecast, config.input), args.output, grain
            )
        case "lags":
            view = feed.series_lags(spark, args.output, num_buckets)
        case "scores" if args.model:
            model = model_in_use(spark, args.model, config.release.name)
            view = feed.next_day_scores_view(spark, model, args.output, num_buckets)
        case _:
            raise SystemExit(
                "follow-feed needs --forecast for errors and --model for scores"
            )
    view.start(feed.read_feed(spark, args.feed), args.every).awaitTermination()


def _follow_uploads(spark: SparkSession, args: Namespace, config: Config) -> None:
    """Load CSV uploads as they arrive in a folder, each exactly once."""
    CsvFolderLoader(spark, args.uploads, args.output).start(
        args.every
    ).awaitTermination()


def _query(spark: SparkSession, args: Namespace, config: Config) -> None:
    """Run a predefined query on a folder of Parquet tables."""
    result_df = all_queries()[args.name](spark, args.data)
    if args.output:
        write_parquet(result_df, args.output)
    else:
        result_df.show(truncate=False)


def _check_inputs_not_overwritten(spark: SparkSession, args: Namespace) -> None:
    """Exit if the job would overwrite a folder that contains one of its inputs."""
    options = vars(args)
    sources = [options[name] for name in _INPUT_PATH_OPTIONS if options.get(name)]
    input_paths = [
        source.removeprefix("csv:")
        for source in sources
        if not source.startswith("table:")
    ]
    overwritten_folders = [
        options.get("quarantine"),
        args.command in _OVERWRITING_COMMANDS and args.output,
    ]
    for folder, path in product(filter(None, overwritten_folders), input_paths):
        if filesystem.contains(spark, folder, path):
            raise SystemExit(
                f"{args.command} would replace {folder}, which holds its input {path}"
            )


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not name or not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _add_function_choice(
    parser: ArgumentParser, heading: str, functions: Mapping[str, Callable]
) -> None:
    """Add a positional argument that selects a function by name, and list each function's summary in the help."""
    summaries = (
        f"  {name:30}{function.__doc__.splitlines()[0]}"
        for name, function in functions.items()
    )
    parser.formatter_class, parser.epilog = RawDescriptionHelpFormatter, "\n".join(
        [f"{heading}:", *summaries]
    )
    parser.add_argument(
        "name", choices=functions, metavar="NAME", help=f"one of the {heading} below"
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="shelfcast", description=__doc__)
    parser.add_argument(
        "--config", metavar="FILE", help="TOML file that overrides the default settings"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="NAME=VALUE",
        help="a Spark setting; repeatable",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Job, sources: Sequence[str] = (), folders: Sequence[str] = ()
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in (*sources, *folders):
            subparser.add_argument(
                f"--{option}",
                required=True,
                metavar="SOURCE" if option in sources else "FOLDER",
            )
        return subparser

    add_command("run", _run, folders=["uploads", "output"])

    ingest = add_command("ingest", _ingest, folders=["uploads", "output"])
    ingest.add_argument(
        "--quarantine",
        metavar="FOLDER",
        help="where to keep the lines that do not load",
    )

    add_command("profile", _profile, ["actuals"], ["output"])

    check = add_command("check", _check, ["actuals", "stores", "products"])
    check.add_argument("--forecast", metavar="SOURCE")
    check.epilog = "The expected stores and products may also be ranges, such as S001..S005 and P0001..P0020."

    features = add_command("features", _features, ["actuals"], ["output"])
    features.add_argument("--conventions", choices=_CONVENTIONS, default="standard")
    features.add_argument(
        "--keep-null-targets",
        action="store_true",
        help="keep rows whose next day is unknown",
    )
    features.add_argument("--partition-by", nargs="+", default=(), metavar="COLUMN")

    add_command("train", _train, folders=["features", "output"])
    add_command("score", _score, ["actuals"], ["model", "output"])
    add_command("release", _release, ["predictions", "actuals"], ["registry"])
    add_command("evaluate", _evaluate, ["predictions", "actuals"], ["output"])
    _add_function_choice(
        add_command("experiment", _experiment, ["actuals"], ["output"]),
        "experiments",
        EXPERIMENTS,
    )

    add_command("publish", _publish, ["actuals"], ["output"])

    forecast = add_command("forecast", _forecast, folders=["output"])
    model_source = forecast.add_mutually_exclusive_group(required=True)
    model_source.add_argument(
        "--actuals", metavar="SOURCE", help="the history to learn from"
    )
    model_source.add_argument(
        "--model", metavar="FOLDER", help="a forecast model that was saved before"
    )
    forecast.add_argument(
        "--save-model",
        metavar="FOLDER",
        help="where to keep what was learned from --actuals",
    )
    forecast.add_argument(
        "--recursive",
        type=int,
        metavar="DAYS",
        help="feed predictions back as lags for DAYS days",
    )

    dashboards = add_command(
        "dashboards", _dashboards, ["forecast", "actuals"], ["output"]
    )
    dashboards.add_argument("--store", help="the store of the bar chart")
    dashboards.add_argument(
        "--date", type=date.fromisoformat, help="the day of the scatter and bar charts"
    )

    update = add_command("update", _update, folders=["feed", "output"])
    update.add_argument("table", choices=_UPDATED_TABLES)
    update.add_argument(
        "--start-from",
        metavar="SOURCE",
        help="first replace the table with this history",
    )
    update.add_argument(
        "--compact",
        action="store_true",
        help="then fold all corrections in, for the fastest reading",
    )

    follow_feed = add_command("follow-feed", _follow_feed, folders=["feed", "output"])
    follow_feed.add_argument(
        "view", choices=["records", "totals", "errors", "lags", "scores"]
    )
    follow_feed.add_argument(
        "--forecast", metavar="SOURCE", help="the published forecast, for errors"
    )
    follow_feed.add_argument(
        "--model", metavar="FOLDER", help="a saved model, for scores"
    )
    for stream in (
        follow_feed,
        add_command("follow-uploads", _follow_uploads, folders=["uploads", "output"]),
    ):
        stream.add_argument(
            "--every",
            metavar="INTERVAL",
            help='keep running, with a batch every "5 minutes" or so',
        )

    query = add_command("query", _query, folders=["data"])
    _add_function_choice(query, "queries", all_queries())
    query.add_argument(
        "--output",
        metavar="FOLDER",
        help="store all rows as Parquet instead of showing the first",
    )
    return parser

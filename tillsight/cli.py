"""Command-line interface with one subcommand per job, each taking its input and output paths."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillsight.jobs import (
    analysis,
    audit,
    backtest,
    dashboard,
    full_run,
    ingest,
    promotion,
    scoring,
    study,
    training,
)
from tillsight.ml.export import ExportError, load_export
from tillsight.ml.importance import permutation_importance
from tillsight.operators.sampling import split_by_year
from tillsight.operators.selection import with_label
from tillsight.plans.catalog import PLANS
from tillsight.schema import FEED_SCHEMA, REQUEST_SCHEMA, MissingColumnsError
from tillsight.session import build_session
from tillsight.sources.delimited import write_csv
from tillsight.sources.facts import read_facts
from tillsight.sources.tables import read_input
from tillsight.sources.workbooks import DATA_SHEET, FIRST_SHEET
from tillsight.streaming.feed import (
    start_clean_feed,
    start_feed_audit,
    start_regional_mart,
)
from tillsight.streaming.scoring import start_error_monitor, start_scoring
from tillsight.streaming.workbooks import start_workbook_ingest

log = logging.getLogger("tillsight")

Arguments = argparse.Namespace
Handler = Callable[[SparkSession, Arguments], DataFrame | None]

# Errors caused by invalid input. They are logged as a single line, without a traceback.
INPUT_ERRORS = (
    full_run.StepFailed,
    ingest.MissingYearError,
    ExportError,
    MissingColumnsError,
    FileNotFoundError,
)
MAX_DISPLAY_ROWS = 50

PATH_ARGUMENT_HELP = {
    "source": "the raw extract as Parquet, or with --workbooks a folder of .xlsx files",
    "extract": "the raw extract as Parquet",
    "headers": "the header rows of the yearly files as Parquet",
    "folder": "a folder of .xlsx files",
    "feed": "weekly deliveries as Parquet",
    "requests": "prediction requests as Parquet",
    "table": "the fact table",
    "model": "an exported model",
    "marts": "the folder of the published marts",
    "registry": "the folder of the model's versions",
    "landing": "the folder in which new files arrive",
    "report": "where to write the JSON report",
    "out": "the folder for the outputs",
}


def _get_dataset_builder(args: Arguments) -> ingest.Builder:
    return (
        partial(ingest.ingest_workbooks, sheet=args.sheet)
        if args.workbooks
        else ingest.build_dataset
    )


def _get_training_settings(args: Arguments) -> training.TrainingSettings:
    return training.TrainingSettings(
        models=tuple(args.models),
        min_frequency=args.min_frequency,
        test_year=args.test_year,
        folds=args.folds,
        seed=args.seed,
        max_trees=args.max_trees,
        patience=args.patience,
    )


def _count_rows_by_year(facts: DataFrame) -> DataFrame:
    return facts.groupBy("source_year", "year").count().orderBy("source_year", "year")


def _run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest if needed, analyse, train, and export the best model."""
    return full_run.full_run(
        spark,
        args.source,
        args.out,
        _get_training_settings(args),
        args.batch,
        _get_dataset_builder(args),
    )


def _build(spark: SparkSession, args: Arguments) -> DataFrame:
    """Clean the raw data and load it into the fact table."""
    if args.if_absent:
        ingest.materialize_if_absent(
            spark, args.source, args.table, _get_dataset_builder(args)
        )
    else:
        _get_dataset_builder(args)(spark, args.source, args.table)
    return _count_rows_by_year(read_facts(spark, args.table))


def _reload(spark: SparkSession, args: Arguments) -> DataFrame:
    """Overwrite one source year in the fact table from a redelivered file."""
    return _count_rows_by_year(
        ingest.reload_year(spark, args.extract, args.table, args.year)
    )


def _merge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert new and restated weeks into the fact table."""
    return _count_rows_by_year(
        ingest.merge_restatements(read_input(spark, args.feed, FEED_SCHEMA), args.table)
    )


def _audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report duplicates, roll-up rows, nulls and schema drift in the raw extract."""
    return audit.audit_raw(spark, args.extract, args.headers, args.report)


def _audit_workbooks(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report the load status and data quality counts of each workbook."""
    audit_df = audit.audit_workbooks(
        ingest.open_workbooks(spark, args.folder, args.sheet), args.report
    )
    return audit_df.groupBy("status").count()


def _analyse(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the dashboard marts, the chart data and the statistical test report."""
    return analysis.analyse(read_facts(spark, args.table), args.out)


def _dashboard(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Query the dashboard panels for the selected years and brands, using only the published marts."""
    panels = dashboard.query_panels(spark, args.marts, args.years, args.brands)
    return panels if args.out is None else write_csv(panels, args.out)


def _train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare the candidate models and export the best."""
    return training.train_and_select(
        read_facts(spark, args.table), args.out, _get_training_settings(args)
    )


def _backtest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backtest model selection year by year, training only on earlier years."""
    return backtest.yearly_backtest(
        read_facts(spark, args.table), args.years, _get_training_settings(args)
    )


def _retrain(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge the feed, train a new model version, and promote it if it outperforms the deployed one."""
    if args.model:
        promotion.init_registry(spark, args.model, args.registry)
    feed = read_input(spark, args.feed, FEED_SCHEMA)
    return promotion.retrain_and_promote(
        feed, args.table, args.registry, args.candidate, _get_training_settings(args)
    )


def _drivers(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rank an exported model's features by permutation importance on the holdout set."""
    export = load_export(spark, args.model)
    _, holdout = split_by_year(
        with_label(read_facts(spark, args.table)), export.metadata["test_year"]
    )
    models = {export.name: export.model}
    return permutation_importance(
        holdout, models, export.metadata["feature_cols"]
    ).orderBy("position")


def _study(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reproduce the first study: descriptive statistics, hypothesis tests and three regressions on a random split."""
    return study.first_study(read_facts(spark, args.table), args.out).filter(
        "section = 'models'"
    )


def _score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate prediction requests and score the valid ones."""
    return scoring.score_batch(
        read_input(spark, args.requests, REQUEST_SCHEMA), args.model, args.out
    )


def _model_info(spark: SparkSession, args: Arguments) -> None:
    """Check that an exported model loads, and print its metadata."""
    print(json.dumps(load_export(spark, args.model).metadata, indent=2))


def _plan(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Run a predefined plan on a data directory."""
    result = PLANS[args.name](spark, args.data)
    return result if args.out is None else result.write.parquet(args.out)


def _watch(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on incoming files, resuming from its checkpoint on restart."""
    query_starters = {
        "workbooks": lambda *job_args: start_workbook_ingest(
            spark, *job_args, sheet=args.sheet
        ),
        "feed": partial(start_clean_feed, spark),
        "feed-audit": partial(start_feed_audit, spark),
        "regional-mart": partial(start_regional_mart, spark, args.table),
        "requests": partial(start_scoring, spark, args.model),
        "errors": partial(start_error_monitor, spark),
    }
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    query_starters[args.job](args.landing, args.out, trigger).awaitTermination()


def _add_training_options(command: argparse.ArgumentParser) -> None:
    defaults = training.DEFAULT_SETTINGS
    command.add_argument(
        "--models", nargs="+", choices=defaults.models, default=defaults.models
    )
    command.add_argument(
        "--test-year",
        type=int,
        default=defaults.test_year,
        help="the first year that is held out",
    )
    command.add_argument("--folds", type=int, default=defaults.folds)
    command.add_argument("--seed", type=int, default=defaults.seed)
    command.add_argument(
        "--max-trees",
        type=int,
        default=defaults.max_trees,
        help="the most trees that are boosted",
    )
    command.add_argument(
        "--patience", type=int, help="boost until so many trees in a row bring no gain"
    )
    command.add_argument(
        "--min-frequency",
        type=float,
        default=defaults.min_frequency,
        help="the rows, or share of rows, below which brands and regions are pooled",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillsight", description="Analytics for weekly retail point-of-sale data."
    )
    parser.add_argument(
        "--master",
        help="the Spark master; by default the one given to spark-submit, else local",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Handler, *path_args: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler)
        for path_arg in path_args:
            command.add_argument(
                f"--{path_arg}", required=True, help=PATH_ARGUMENT_HELP[path_arg]
            )
        return command

    run = add_command("run", _run, "source", "out")
    build = add_command("build", _build, "source", "table")
    run.add_argument(
        "--batch",
        type=int,
        default=1,
        help="the training's number; a new one keeps earlier run records",
    )
    build.add_argument(
        "--if-absent", action="store_true", help="leave a finished table as it is"
    )
    add_command("reload", _reload, "extract", "table").add_argument(
        "--year", type=int, required=True
    )
    add_command("merge", _merge, "feed", "table")
    add_command("audit", _audit, "extract", "headers", "report")
    audit_workbooks = add_command(
        "audit-workbooks", _audit_workbooks, "folder", "report"
    )
    add_command("analyse", _analyse, "table", "out")
    train = add_command("train", _train, "table", "out")
    dashboard_parser = add_command("dashboard", _dashboard, "marts")
    dashboard_parser.add_argument("--years", nargs="+", type=int, help="by default all")
    dashboard_parser.add_argument(
        "--brands", nargs="+", help="by default the five largest"
    )
    dashboard_parser.add_argument(
        "--out", help="a folder for the answers as CSV; else the first are shown"
    )
    backtest_parser = add_command("backtest", _backtest, "table")
    backtest_parser.add_argument(
        "--years", nargs="+", type=int, default=backtest.TEST_YEARS
    )
    retrain = add_command("retrain", _retrain, "feed", "table", "registry")
    retrain.add_argument(
        "--model", help="an exported model, which becomes version 1 of a new registry"
    )
    retrain.add_argument(
        "--candidate", choices=training.DEFAULT_SETTINGS.models, default="ridge"
    )
    add_command("drivers", _drivers, "table", "model")
    add_command("study", _study, "table", "out")
    add_command("score", _score, "requests", "model", "out")
    add_command("model-info", _model_info, "model")

    watch = add_command("watch", _watch, "landing", "out")
    watch.add_argument(
        "job",
        choices=[
            "workbooks",
            "feed",
            "feed-audit",
            "regional-mart",
            "requests",
            "errors",
        ],
    )
    watch.add_argument("--table", help="the fact table, for regional-mart")
    watch.add_argument("--model", help="an exported model, for requests")
    watch.add_argument(
        "--every",
        help="keep running and look this often, such as '1 minute'; else stop when done",
    )

    plan = add_command("plan", _plan)
    plan.add_argument(
        "name", choices=sorted(PLANS), metavar="NAME", help="one of the plans below"
    )
    plan.formatter_class = argparse.RawDescriptionHelpFormatter
    plan.epilog = "\n".join(
        f"{name:26}{plan_fn.__doc__}" for name, plan_fn in PLANS.items()
    )
    plan.add_argument(
        "--data", required=True, help="a folder of tables stored as <name>.parquet"
    )
    plan.add_argument(
        "--out",
        help="a new folder for the result as Parquet; else its first rows are shown",
    )

    for command in (run, build):
        command.add_argument(
            "--workbooks",
            action="store_true",
            help="the source is a folder of .xlsx files",
        )
    for command in (run, build, audit_workbooks, watch):
        command.add_argument(
            "--sheet", default=DATA_SHEET, help="the name of a workbook's data sheet"
        )
        command.add_argument(
            "--first-sheet",
            dest="sheet",
            action="store_const",
            const=FIRST_SHEET,
            help="or its first",
        )
    for command in (run, train, backtest_parser, retrain):
        _add_training_options(command)
    retrain.set_defaults(test_year=promotion.SPLIT_YEAR)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    for job, required_option in (("regional-mart", "table"), ("requests", "model")):
        if (
            args.handler is _watch
            and args.job == job
            and getattr(args, required_option) is None
        ):
            parser.error(f"watch {job} needs --{required_option}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = args.handler(build_session(args.master), args)
    except INPUT_ERRORS as error:
        log.error("%s", error)
        return 1
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0

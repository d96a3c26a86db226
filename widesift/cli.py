"""Command line for the jobs that take an input location and an output location."""

import argparse
import importlib
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from widesift.errors import DataError
from widesift.functions.columns import DEFAULT_ROLES, Roles
from widesift.learning.settings import DEFAULT_SETTINGS, LBFGS, NEWTON, Settings
from widesift.learning.training_run import TrainingRun
from widesift.operators.sampling import SEED
from widesift.plans.dataset_audit import audit_folder
from widesift.plans.deployment import winner_of, write_predictions
from widesift.plans.first_look import write_overview_report
from widesift.plans.preparation import quarantine_faulty_rows, write_prepared
from widesift.plans.splitting import write_split
from widesift.session import get_session
from widesift.sources.storage import join
from widesift.sources.tables import write_table

_MAX_DISPLAY_ROWS = 200


def audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """audit the Parquet tables of a folder without loading them"""
    return audit_folder(spark, args.input, args.output)


def profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """write the first-look report on a table"""
    name = args.input.rstrip("/").rpartition("/")[2].removesuffix(".parquet")
    return write_overview_report(
        spark.read.parquet(args.input), name, args.output, _roles_from_args(args)
    )


def validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """quarantine rows with unusable labels or infinite features"""
    quarantine_faulty_rows(
        spark.read.parquet(args.input), args.output, _roles_from_args(args)
    )
    return spark.read.parquet(join(args.output, "verdict"))


def prepare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """parse the features, drop the empty ones and fill gaps with medians"""
    write_prepared(spark.read.parquet(args.input), args.output, _roles_from_args(args))
    return spark.read.parquet(join(args.output, "preparation_counts"))


def split(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """split the labelled rows into training and validation tables"""
    table = spark.read.parquet(args.input)
    write_split(
        table,
        args.output,
        _roles_from_args(args),
        args.validation_share,
        args.seed,
        args.by_key,
    )
    return spark.read.parquet(join(args.output, "row_counts"))


def train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """compare classifiers and save the best; run it again to resume after a stop"""
    settings = Settings(
        seed=args.seed,
        validation_share=args.validation_share,
        n_folds=args.folds,
        candidates=tuple(dict.fromkeys(args.candidates)),
        logistic_solver=args.logistic_solver,
    )
    run = TrainingRun(
        spark,
        args.input,
        args.output,
        _roles_from_args(args),
        settings,
        args.sample_size,
    )
    return run.finish()


def score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """write a probability for every raw row from a saved model"""
    name = args.model or winner_of(spark, args.models)
    raw = spark.read.parquet(args.input)
    predictions = write_predictions(
        raw, args.models, name, args.output, _roles_from_args(args).ids(raw)
    )
    return predictions.selectExpr(
        "count(*) AS n_scored", "avg(probability) AS mean_probability"
    )


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """run one of the ready-made jobs over a data folder and store its result"""
    keeps_files = "output" in inspect.signature(args.name).parameters
    options = {"output": args.output} if keeps_files else {}
    return write_table(args.name(spark, args.input, **options), args.output, "result")


def build_parser() -> argparse.ArgumentParser:
    """Describe the commands and their options."""
    locations = argparse.ArgumentParser(add_help=False)
    locations.add_argument("input", help="a Parquet file or folder")
    locations.add_argument("output", help="the folder to write to")

    table = argparse.ArgumentParser(add_help=False, parents=[locations])
    table.add_argument("--target", default=DEFAULT_ROLES.target)
    table.add_argument(
        "--key", default=DEFAULT_ROLES.key, help="the row id, if there is one"
    )
    table.add_argument("--id-prefix", default=DEFAULT_ROLES.id_prefix)
    table.add_argument("--feature-prefix", default=DEFAULT_ROLES.feature_prefix)
    table.add_argument(
        "--labels",
        type=float,
        nargs=2,
        default=DEFAULT_ROLES.labels,
        help="the two target values",
    )

    holdout = argparse.ArgumentParser(add_help=False, parents=[table])
    holdout.add_argument("--seed", type=int, default=SEED)
    holdout.add_argument(
        "--validation-share", type=float, default=DEFAULT_SETTINGS.validation_share
    )

    parser = argparse.ArgumentParser(prog="widesift", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(job: Callable, options: argparse.ArgumentParser) -> argparse.ArgumentParser:
        command = commands.add_parser(job.__name__, help=job.__doc__, parents=[options])
        command.set_defaults(job=job)
        return command

    add(audit, locations)
    add(profile, table)
    add(validate, table)
    add(prepare, table)
    add(split, holdout).add_argument(
        "--by-key", action="store_true", help="keep the rows of a key on one side"
    )
    add(report, locations).add_argument(
        "name",
        type=_plan,
        help="a function of widesift.plans, such as profiling.column_profile",
    )

    models = DEFAULT_SETTINGS.candidates
    training = add(train, holdout)
    training.add_argument("--folds", type=int, default=DEFAULT_SETTINGS.n_folds)
    training.add_argument("--candidates", nargs="+", choices=models, default=models)
    training.add_argument("--logistic-solver", choices=(NEWTON, LBFGS), default=NEWTON)
    training.add_argument(
        "--sample-size",
        type=int,
        help="fit each model on at most this many labelled rows",
    )

    scoring = add(score, table)
    scoring.add_argument(
        "--models", required=True, help="the output folder of a training run"
    )
    scoring.add_argument(
        "--model", choices=models, help="by default, that run's winner"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and show its summary. Returns 0 on success and 1 if the input is unusable."""
    args = build_parser().parse_args(argv)
    try:
        args.job(get_session(), args).show(_MAX_DISPLAY_ROWS, truncate=False)
    except (DataError, AnalysisException) as error:
        print(f"widesift {args.job.__name__} failed: {error}", file=sys.stderr)
        return 1
    print(f"widesift {args.job.__name__} succeeded; results are in {args.output}")
    return 0


def _plan(name: str) -> Callable[..., DataFrame]:
    module, _, function = name.rpartition(".")
    try:
        job = getattr(importlib.import_module(f"widesift.plans.{module}"), function)
    except (ModuleNotFoundError, AttributeError):
        job = None
    if not callable(job) or list(inspect.signature(job).parameters)[:2] != [
        "spark",
        "data_dir",
    ]:
        raise argparse.ArgumentTypeError(f"widesift.plans has no job called {name}")
    return job


def _roles_from_args(args: argparse.Namespace) -> Roles:
    names = (args.target, args.key, args.id_prefix, args.feature_prefix)
    return Roles(*names, labels=tuple(args.labels))

"""Command-line interface. Spark settings, such as the master, come from ``spark-submit`` or ``--conf``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wakeline.models.recipe import Recipe, load_recipe
from wakeline.operators.smoothing import SMOOTHERS
from wakeline.plans import (
    archive,
    cleaning,
    deliveries,
    features,
    fleet,
    profiles,
    reports,
    stored,
    training,
)
from wakeline.plans.inputs import read_all_points
from wakeline.session import start_session
from wakeline.sources.tables import publish_table, read_table
from wakeline.sources.track_store import TrackStore, compute_track_distances
from wakeline.streaming.ingest import FeedIngest, FolderIngest
from wakeline.streaming.jobs import read_feed
from wakeline.streaming.neighbours import LiveMedian, LiveSteps
from wakeline.streaming.predictions import LivePredictions
from wakeline.streaming.profiles import ExactProfiles
from wakeline.streaming.stops import StopSessions
from wakeline.streaming.totals import HourlySpeedBands, VesselStatus

# Every public function in these modules is a job that reads a directory of Parquet tables.
TABLE_JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (reports, cleaning, profiles, features, fleet, archive, training)
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}

FEED_JOBS = {
    "ingest": FeedIngest,
    "status": VesselStatus,
    "speed-bands": HourlySpeedBands,
    "steps": LiveSteps,
    "median": LiveMedian,
    "stops": StopSessions,
}

_FOLDER_ARGS = ("train_folder", "test_folder")
_BOOSTING_OPTIONS = "round_limit patience max_depth learning_rate row_share feature_share bin_count".split()


def _classify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train on a directory of labelled CSV files and predict gear for the vessels in another."""
    recipe = _resolve_recipe(spark, args)
    deliveries.classify_delivery(
        spark, args.train_folder, args.test_folder, args.result, args.output, recipe
    )


def _retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retrain with an additional directory of labelled CSV files, and replace the saved models if results improve."""
    comparison_df = deliveries.retrain_on_delivery(
        spark, args.tables, args.train_folder, args.output, _resolve_recipe(spark, args)
    )
    publish_table(comparison_df, f"{args.output}/comparison")


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Use saved models to predict gear for the vessels in directories of CSV files."""
    deliveries.score_delivery(
        spark,
        args.models,
        args.train_folder,
        args.test_folder,
        args.result,
        args.output,
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load directories of CSV files into a point table and a quarantine table."""
    deliveries.load_delivery(spark, args.train_folder, args.test_folder, args.output)


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report skipped, empty or malformed CSV files."""
    publish_table(
        deliveries.audit_delivery(spark, args.train_folder, args.test_folder),
        f"{args.output}/audit",
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job on a directory of Parquet tables, and write the result to a table named after the job."""
    job = TABLE_JOBS[args.job]
    job_params = inspect.signature(job).parameters
    job_kwargs = {"output": args.output} if "output" in job_params else {}
    if "recipe" in job_params:
        job_kwargs["recipe"] = _resolve_recipe(
            spark, args, job_params["recipe"].default
        )
    publish_table(
        job(spark, args.tables, **job_kwargs), f"{args.output}/results/{args.job}"
    )


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from the live feed's Parquet files."""
    FEED_JOBS[args.job](spark, args.output).follow(
        read_feed(spark, args.feed), args.interval
    )


def _predict_live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates the gear prediction for every vessel in the live feed."""
    job = LivePredictions(spark, args.output, args.models)
    job.follow(read_feed(spark, args.feed), args.interval)


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Watch the training and test directories, and append new CSV files to a point table."""
    FolderIngest(spark, args.output).watch(
        args.train_folder, args.test_folder, args.interval
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a delivery's report tables into a store of sorted tracks, and write the distance travelled per track."""
    store = TrackStore(spark, args.store)
    store.receive(
        read_all_points(spark, args.tables).withColumn(
            "delivery", lit(args.delivery_name)
        )
    )
    store.compact()
    publish_table(compute_track_distances(store), f"{args.store}/travelled")


def _classify_store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict gear for the test vessels in a track store, recomputing only what the latest deliveries changed."""
    stored.classify_store(
        TrackStore(spark, args.store),
        args.result,
        args.output,
        _resolve_recipe(spark, args),
    )


def _update_profiles(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update each vessel's exact statistics with the next delivery of training reports (numbered from 0)."""
    ExactProfiles(spark, args.output).update(
        read_table(spark, args.tables, "train_reports"), int(args.delivery_number)
    )


def _resolve_recipe(
    spark: SparkSession, args: argparse.Namespace, default: Recipe = Recipe()
) -> Recipe:
    """Apply command-line overrides to the saved recipe, or to the job's default if none is given."""
    recipe = load_recipe(spark, args.recipe) if args.recipe else default
    recipe = replace(
        recipe,
        features=tuple(args.features.split(",")) if args.features else recipe.features,
    )
    recipe = recipe.with_smoother(args.smoother or recipe.cleaning.smoother)
    return recipe.with_boosting(
        **{name: getattr(args, name) for name in _BOOSTING_OPTIONS}
    )


def _add_recipe_options(parser: argparse.ArgumentParser) -> None:
    options = parser.add_argument_group(
        "training", "Each option takes the place of that part of the recipe."
    )
    options.add_argument(
        "--recipe",
        metavar="FOLDER",
        help="saved by a search or with models; default: the job's own",
    )
    options.add_argument("--smoother", choices=SMOOTHERS)
    options.add_argument(
        "--features", metavar="NAME,...", help="default: all that survive pruning"
    )
    for name in _BOOSTING_OPTIONS:
        default = getattr(Recipe().boosting, name)
        options.add_argument(
            f"--{name.replace('_', '-')}",
            type=type(default),
            help=f"{default} for the main model",
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wakeline", description="Clean vessel tracks and predict fishing gear."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *arg_names: str, jobs: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        if jobs:
            subparser.add_argument(
                "job", choices=jobs, metavar="job", help=", ".join(jobs)
            )
        for arg_name in arg_names:
            subparser.add_argument(arg_name)
        return subparser

    classify_parser = add_command("classify", _classify, *_FOLDER_ARGS, "result")
    score_parser = add_command("score", _score, "models", *_FOLDER_ARGS, "result")
    retrain_parser = add_command(
        "retrain", _retrain, "tables", "train_folder", "output"
    )
    add_command("load", _load, *_FOLDER_ARGS, "output")
    add_command("audit", _audit, *_FOLDER_ARGS, "output")
    add_command("compact", _compact, "tables", "delivery_name", "store")
    classify_store_parser = add_command(
        "classify-store", _classify_store, "store", "result", "output"
    )
    add_command(
        "update-profiles", _update_profiles, "tables", "delivery_number", "output"
    )
    run_parser = add_command("run", _run, "tables", "output", jobs=list(TABLE_JOBS))
    streaming_parsers = [
        add_command("follow", _follow, "feed", "output", jobs=list(FEED_JOBS)),
        add_command("predict-live", _predict_live, "models", "feed", "output"),
        add_command("watch", _watch, *_FOLDER_ARGS, "output"),
    ]
    for subparser in (classify_parser, score_parser):
        subparser.add_argument(
            "--output",
            help="a folder for the points, scores and models; a rerun goes on from it",
        )
    for subparser in (
        classify_parser,
        classify_store_parser,
        retrain_parser,
        run_parser,
    ):
        _add_recipe_options(subparser)
    for subparser in streaming_parsers:
        subparser.add_argument(
            "--interval",
            help="such as '1 minute'; without it, take what has arrived and end",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wakeline").setLevel(logging.INFO)
    args.action(
        start_session(dict(setting.split("=", 1) for setting in args.conf)), args
    )

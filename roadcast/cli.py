"""The command line. Master, memory and the shared folder come from the Spark configuration, as for any Spark job."""

from __future__ import annotations

import argparse
import dataclasses
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from roadcast.functions import clock
from roadcast.jobs import maintain
from roadcast.jobs.forecast import (
    process_forecast_requests,
    forecast_from_registry,
    forecast_minute,
)
from roadcast.jobs.outlook import write_outlook
from roadcast.jobs.publish import RejectedUploads, publish_uploads, start_publishing
from roadcast.jobs.train import train_models
from roadcast.operators import models, sites
from roadcast.plans.catalog import get_named_queries
from roadcast.recipe import Recipe
from roadcast.sources import files
from roadcast.sources.inputs import read_table, stream_table
from roadcast.sources.registry import ModelRegistry
from roadcast.sources.stores import ForecastStore, MinuteLog, MinuteSource, MinuteStore
from roadcast.sources.tables import SnapshotTable
from roadcast.sources.topic import Topic, open_topic
from roadcast.streaming.ingest import (
    DailyReplica,
    MisaddressedWrites,
    run_replica,
    start_ingest,
)
from roadcast.streaming.schedule import Schedule, await_queries
from roadcast.streaming.service import ForecastService

PATHS = {
    "checkpoint": "folder in which the stream keeps its progress",
    "data": "folder of input tables",
    "folder": "folder for all of the service's tables and checkpoints",
    "forecasts": "forecast store",
    "into": "table to write",
    "log": "write log of a key-value minute store",
    "metrics": "table of each target's training result",
    "models": "table of trained models",
    "output": "new folder for the result",
    "quarantine": "table for invalid messages or writes",
    "readings": "table of vehicle readings",
    "registry": "model registry",
    "rejects": "table for the rows that are set aside",
    "relations": "table of targets and their monitors",
    "replica": "typed copy of a key-value minute store",
    "requests": "table of forecast requests",
    "sites": "table of the monitors' places",
    "store": "minute store",
    "topic": "kafka://<servers>/<name>, or a folder",
}
# The kinds of store from which jobs can read buckets.
MINUTES = "store|replica|log"


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a table of vehicle readings as messages."""
    uploads = read_table(spark, "vehicle_readings", args.readings)
    publish_uploads(
        uploads, _open_topic(spark, args), SnapshotTable(spark, args.rejects)
    )


def relay(spark: SparkSession, args: Namespace) -> None:
    """Keep publishing the vehicle readings that arrive in a folder."""
    uploads = stream_table(spark, "vehicle_readings", args.readings)
    rejects = RejectedUploads(spark, args.rejects)
    await_queries(
        [
            start_publishing(
                uploads, _open_topic(spark, args), rejects, _build_schedule(args)
            )
        ]
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream messages into the minute store."""
    store = MinuteStore(spark, args.store)
    await_queries(
        start_ingest(
            _open_topic(spark, args).stream(),
            store,
            args.quarantine,
            _build_schedule(args),
        )
    )


def replicate(spark: SparkSession, args: Namespace) -> None:
    """Keep a compacted, typed copy of a key-value minute store."""
    replica = DailyReplica(spark, args.replica)
    quarantine = MisaddressedWrites(spark, args.quarantine)
    run_replica(
        stream_table(spark, "minute_store", args.log),
        replica,
        quarantine,
        _build_schedule(args),
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Load a key-value write log into the minute store."""
    maintain.import_minutes(
        read_table(spark, "minute_store", args.log), MinuteStore(spark, args.store)
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Recompute the minutes that the topic still holds, in one batch."""
    maintain.backfill(
        _open_topic(spark, args).read(),
        MinuteStore(spark, args.store),
        SnapshotTable(spark, args.quarantine),
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact all hours of a minute store in place. One that a stream writes to does this by itself."""
    MinuteStore(spark, _require_existing_path(spark, args.store)).compact()


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the minutes, forecasts and model pointers as key-value cells."""
    paths = {
        MinuteStore: args.store,
        ForecastStore: args.forecasts,
        ModelRegistry: args.registry,
    }
    stores = [
        kind(spark, _require_existing_path(spark, path)) for kind, path in paths.items()
    ]
    maintain.export_cells(*stores, SnapshotTable(spark, args.into))


def relate(spark: SparkSession, args: Namespace) -> None:
    """Derive a table of relations from where the monitors stand."""
    sites.derive_relations(
        read_table(spark, "monitor_sites", args.sites)
    ).write.parquet(args.output)


def train(spark: SparkSession, args: Namespace) -> None:
    """Fit, test and register one model per target."""
    registry = ModelRegistry(spark, args.registry)
    metrics = SnapshotTable(spark, args.metrics)
    minutes = _open_minute_source(spark, args)
    relations = _read_relations(spark, args)
    train_models(
        minutes,
        relations,
        registry,
        metrics,
        args.as_of,
        args.targets,
        _build_recipe(args),
    )


def forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast one minute for all targets or for some."""
    sources = (
        _open_minute_source(spark, args),
        _read_relations(spark, args),
        _read_current_models(spark, args),
    )
    forecast_minute(
        *sources,
        ForecastStore(spark, args.forecasts),
        args.minute,
        args.targets,
        _build_recipe(args),
    )


def predict(spark: SparkSession, args: Namespace) -> None:
    """Forecast one minute from the saved models alone, and set aside those that do not fit their recipe."""
    registry = ModelRegistry(spark, _require_existing_path(spark, args.registry))
    store = ForecastStore(spark, args.forecasts)
    misfits = SnapshotTable(spark, args.rejects)
    forecast_from_registry(
        registry,
        _open_minute_source(spark, args),
        store,
        misfits,
        args.minute,
        args.targets,
    )


def outlook(spark: SparkSession, args: Namespace) -> None:
    """Forecast a whole day from the same weekday in earlier weeks."""
    write_outlook(_open_minute_source(spark, args), args.into, args.day)


def answer(spark: SparkSession, args: Namespace) -> None:
    """Forecast what a table of requests asks for."""
    requests = read_table(spark, "forecast_requests", args.requests)
    sources = (
        _open_minute_source(spark, args),
        _read_relations(spark, args),
        _read_current_models(spark, args),
    )
    store = ForecastStore(spark, args.forecasts)
    rejects = SnapshotTable(spark, args.rejects)
    process_forecast_requests(requests, *sources, store, rejects, _build_recipe(args))


def run(spark: SparkSession, args: Namespace) -> None:
    """Ingest what the topic holds, train, and forecast the next minute."""
    ForecastService(
        args.folder, _read_relations(spark, args), _build_recipe(args)
    ).run_once(_open_topic(spark, args).stream())


def serve(spark: SparkSession, args: Namespace) -> None:
    """Keep ingesting, retraining and forecasting."""
    service = ForecastService(
        args.folder, _read_relations(spark, args), _build_recipe(args)
    )
    if args.catch_up:
        service.catch_up(_open_topic(spark, args).stream(), args.retrain_minutes)
    else:
        await_queries(
            service.start(
                _open_topic(spark, args).stream(),
                args.retrain_minutes,
                args.trigger_seconds,
            )
        )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query and write its result as Parquet."""
    get_named_queries()[args.name](spark, args.data).write.parquet(args.output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="roadcast", description="Road-monitor analytics and congestion forecasts."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        job: Callable[[SparkSession, Namespace], None], *paths: str
    ) -> argparse.ArgumentParser:
        """A command with required paths; ``a|b`` asks for one of two."""
        sub = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        sub.set_defaults(job=job)
        for alternatives in paths:
            group = sub.add_mutually_exclusive_group(required=True)
            for name in alternatives.split("|"):
                group.add_argument(f"--{name}", help=PATHS[name])
        if "topic" in paths:
            sub.add_argument(
                "--option",
                nargs=2,
                action="append",
                default=[],
                help="name and value of a topic option",
            )
        if "relations" in paths:
            _add_recipe_arguments(sub)
        return sub

    command(publish, "readings", "topic", "rejects")
    ingesting = command(ingest, "topic", "store", "quarantine", "checkpoint")
    relaying = command(relay, "readings", "topic", "rejects", "checkpoint")
    replicating = command(replicate, "log", "replica", "quarantine", "checkpoint")
    command(load, "log", "store")
    command(backfill, "topic", "store", "quarantine")
    command(compact, "store")
    command(export, "store", "forecasts", "registry", "into")
    command(relate, "sites", "output")
    training = command(train, MINUTES, "relations", "registry", "metrics")
    forecasting = command(
        forecast, MINUTES, "relations", "registry|models", "forecasts"
    )
    predicting = command(predict, MINUTES, "registry", "forecasts", "rejects")
    looking_ahead = command(outlook, MINUTES, "into")
    command(
        answer,
        "requests",
        MINUTES,
        "relations",
        "registry|models",
        "forecasts",
        "rejects",
    )
    command(run, "topic", "relations", "folder")
    serving = command(serve, "topic", "relations", "folder")
    command(query, "data", "output").add_argument(
        "name", choices=get_named_queries(), metavar="name"
    )
    commands.add_parser("list", help="List the named queries.").set_defaults(job=None)

    training.add_argument(
        "--as-of",
        type=_utc_minute,
        help="last minute to learn from (default: the latest)",
    )
    looking_ahead.add_argument(
        "--day",
        type=date.fromisoformat,
        help="UTC date to forecast (default: the next)",
    )
    serving.add_argument("--retrain-minutes", type=int, default=60)
    for sub in (forecasting, predicting):
        sub.add_argument(
            "--minute", type=_utc_minute, help="minute to forecast (default: the next)"
        )
    for sub in (training, forecasting, predicting):
        sub.add_argument("--targets", nargs="+", help="target ids (default: all)")
    for sub in (ingesting, relaying, replicating, serving):
        sub.add_argument(
            "--catch-up", action="store_true", help="end once everything has been read"
        )
        sub.add_argument(
            "--trigger-seconds", type=int, default=Schedule.trigger_seconds
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.job is None:
        for name, function in get_named_queries().items():
            print(f"{name:30}{function.__doc__}")
    else:
        args.job(
            SparkSession.builder.appName(f"roadcast {args.job.__name__}").getOrCreate(),
            args,
        )


def _add_recipe_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group(
        "recipe", "modelling settings; a saved model is served with its own"
    )
    for field in dataclasses.fields(Recipe):
        kind = (
            {"action": "store_true"}
            if isinstance(field.default, bool)
            else {"type": type(field.default)}
        )
        flag = "--" + field.name.replace("_", "-")
        group.add_argument(
            flag, default=field.default, help="(default: %(default)s)", **kind
        )


def _utc_minute(text: str) -> datetime:
    return clock.as_utc(datetime.strptime(text, "%Y-%m-%d %H:%M"))


def _build_recipe(args: Namespace) -> Recipe:
    return Recipe(
        **{
            field.name: getattr(args, field.name)
            for field in dataclasses.fields(Recipe)
        }
    )


def _build_schedule(args: Namespace) -> Schedule:
    return Schedule(args.checkpoint, args.catch_up, args.trigger_seconds)


def _open_topic(spark: SparkSession, args: Namespace) -> Topic:
    return open_topic(spark, args.topic, dict(args.option))


def _read_relations(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_table(spark, "monitor_relations", args.relations)


def _require_existing_path(spark: SparkSession, path: str) -> str:
    """A store that was never written reads as empty, so a mistyped input would otherwise go unnoticed."""
    if not files.glob_paths(spark, path):
        raise SystemExit(f"roadcast: {path} does not exist")
    return path


def _open_minute_source(spark: SparkSession, args: Namespace) -> MinuteSource:
    if args.store:
        return MinuteStore(spark, _require_existing_path(spark, args.store))
    if args.replica:
        return DailyReplica(spark, _require_existing_path(spark, args.replica))
    return MinuteLog(read_table(spark, "minute_store", args.log))


def _read_current_models(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.registry:
        return ModelRegistry(
            spark, _require_existing_path(spark, args.registry)
        ).current()
    return models.current(
        read_table(spark, "trained_models", args.models), _build_recipe(args)
    )

"""End-to-end tests for the jobs, covering CLI invocation, chained runs and reruns."""

import pytest
from pyspark.sql import functions as F

from roadcast import Recipe
from roadcast.cli import main
from roadcast.plans.catalog import get_named_queries
from roadcast.sources.inputs import Inputs
from roadcast.sources.registry import ModelRegistry
from roadcast.sources.stores import ForecastStore, MinuteStore
from roadcast.sources.tables import SnapshotTable
from roadcast.sources.topic import FolderTopic
from roadcast.streaming.ingest import RejectedMessages
from roadcast.streaming.service import ForecastService
from tests import made_up
from tests.compare import (
    assert_rows_equal,
    assert_tables_equal,
    run_sql_definition,
    collect_tuples,
)
from tests.made_up import at, write_stream_file

INPUTS = {
    "readings": "vehicle_readings",
    "log": "minute_store",
    "relations": "monitor_relations",
    "models": "trained_models",
    "requests": "forecast_requests",
}


@pytest.fixture
def roadcast(spark, tmp_path, odd_tables):
    """Return a CLI runner. Each path option resolves to its table in INPUTS, or else to a temp directory of that name."""

    def run_command(command, path_options, *extra_args):
        input_paths = {
            name: f"{odd_tables}/{table}.parquet" for name, table in INPUTS.items()
        }
        main(
            [
                command,
                *(
                    f"--{name}={input_paths.get(name, tmp_path / name)}"
                    for name in path_options.split()
                ),
                *extra_args,
            ]
        )

    return run_command


def test_published_readings_are_ingested(spark, tmp_path, odd_tables, roadcast):
    roadcast("publish", "readings topic rejects")
    roadcast(
        "ingest",
        "topic store quarantine checkpoint",
        "--catch-up",
        "--option",
        "maxFilesPerTrigger",
        "1",
    )
    ingested_count = (
        MinuteStore(spark, f"{tmp_path}/store")
        .read()
        .agg(F.sum("vehicle_count"))
        .first()[0]
    )
    rejected_df = SnapshotTable(spark, f"{tmp_path}/rejects").read()
    assert ingested_count == len(run_sql_definition("publish_readings", odd_tables))
    assert (
        ingested_count + rejected_df.count()
        == Inputs(spark, odd_tables).table("vehicle_readings").count()
    )


def test_load_backfill_twice_and_compact(spark, tmp_path, odd_tables, roadcast):
    roadcast("load", "log store")
    for _ in range(2):
        roadcast(
            "backfill",
            "store quarantine",
            f"--topic={odd_tables}/traffic_messages.parquet",
        )
    roadcast("compact", "store")
    expected = run_sql_definition("backfill_minute_store", odd_tables).drop_columns(
        "action"
    )
    assert_tables_equal(
        MinuteStore(spark, f"{tmp_path}/store").writes().drop("origin", "write_seq"),
        expected,
    )


def test_train_and_forecast_with_explicit_targets_and_timestamps(
    spark, tmp_path, roadcast
):
    recipe_args = ["--lags=2", "--intercept", "--min-accuracy=-1"]
    roadcast("load", "log store")
    roadcast(
        "train",
        "store relations registry metrics",
        "--as-of=2024-02-29 23:30",
        *recipe_args,
    )
    roadcast(
        "train",
        "store relations registry metrics",
        "--as-of=2024-03-01 00:20",
        *recipe_args,
        "--targets",
        "0003",
    )
    roadcast(
        "forecast", "store relations registry forecasts", "--minute=2024-03-01 00:21"
    )

    assert_rows_equal(
        SnapshotTable(spark, f"{tmp_path}/metrics").read().select("target_id", "as_of"),
        [("0003", at(20))],
    )
    registry = ModelRegistry(spark, f"{tmp_path}/registry")
    current_versions = dict(
        collect_tuples(registry.current().select("target_id", "version"))
    )
    assert (current_versions["0003"], current_versions["0004"]) == (
        "0003_20240301002000",
        "0004_20240229233000",
    )
    assert registry.models.read().filter("target_id = '0003'").count() == 2

    forecasts_df = (
        ForecastStore(spark, f"{tmp_path}/forecasts")
        .read()
        .filter("prediction IS NOT NULL")
    )
    assert_rows_equal(
        forecasts_df.select("target_id", "forecast_ts"),
        [(target, at(21)) for target in current_versions],
    )


def test_answer_command_is_idempotent(spark, tmp_path, odd_tables, roadcast):
    for _ in range(2):
        roadcast("answer", "requests log relations models forecasts rejects")
    forecasts_df = ForecastStore(spark, f"{tmp_path}/forecasts").read()
    assert_tables_equal(
        forecasts_df.drop("n_missing"),
        run_sql_definition("forecast_congestion", odd_tables).drop_null(),
    )
    expected_rejects = [
        (row[0], row[-1])
        for row in collect_tuples(run_sql_definition("validate_requests", odd_tables))
        if row[-1] != "ok"
    ]
    assert_rows_equal(
        SnapshotTable(spark, f"{tmp_path}/rejects")
        .read()
        .select("request_id", "reason"),
        expected_rejects,
    )


def test_outlook_from_replica_overwrites_only_target_day(
    spark, tmp_path, odd_tables, roadcast
):
    roadcast(
        "replicate",
        "replica quarantine checkpoint",
        f"--log={odd_tables}/minute_history.parquet",
        "--catch-up",
    )
    for day_args in ([], ["--day=2024-03-05"], []):
        roadcast("outlook", "replica into", *day_args)
    first_df, second_df = (
        SnapshotTable(spark, str(day_dir)).read()
        for day_dir in sorted((tmp_path / "into").iterdir())
    )
    assert_tables_equal(first_df, run_sql_definition("day_ahead_outlook", odd_tables))
    assert {
        str(minute.date())
        for (minute,) in collect_tuples(second_df.select("forecast_ts"))
    } == {"2024-03-05"}


def test_train_predict_and_export_with_relations_from_sites(
    spark, tmp_path, odd_tables, roadcast
):
    roadcast("relate", "output", f"--sites={odd_tables}/monitor_sites.parquet")
    roadcast("load", "log store")
    roadcast(
        "train",
        "store registry metrics",
        f"--relations={tmp_path}/output",
        "--min-accuracy=-1",
        "--n-classes=11",
    )
    roadcast("predict", "store registry forecasts rejects", "--targets", "0001", "0002")
    roadcast("export", "store forecasts registry into")
    cells_df = SnapshotTable(spark, f"{tmp_path}/into").read()
    assert_rows_equal(
        cells_df.filter("kind = 'forecast'").select("store_field"),
        [("0001",), ("0002",)],
    )


def test_train_fails_when_store_is_missing(tmp_path, roadcast):
    with pytest.raises(SystemExit, match="does not exist"):
        roadcast("train", "store relations registry metrics")
    assert not (tmp_path / "metrics").exists()


def test_named_queries_are_listed_and_run(
    spark, tmp_path, odd_tables, roadcast, capsys
):
    roadcast("list", "")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_named_queries()
    )
    roadcast("query", "output", f"--data={odd_tables}", "frozen_monitors")
    assert_tables_equal(
        spark.read.parquet(f"{tmp_path}/output"),
        run_sql_definition("frozen_monitors", odd_tables),
    )


def test_service_run_once_is_idempotent(spark, tmp_path, odd_tables):
    inputs = Inputs(spark, odd_tables)
    service = ForecastService(str(tmp_path), inputs.relations, Recipe(min_accuracy=-1))
    first_run_rows = collect_tuples(service.run_once(inputs.stream("traffic_messages")))
    assert_rows_equal(
        service.run_once(inputs.stream("traffic_messages")), first_run_rows, tolerance=0
    )
    assert_tables_equal(
        service.minutes.cells(), run_sql_definition("ingest_minute_buckets", odd_tables)
    )
    assert_tables_equal(
        RejectedMessages(spark, service.quarantine).read(),
        run_sql_definition("quarantine_messages", odd_tables),
    )
    assert (
        service.registry.models.writes().count()
        == service.registry.current().count()
        > 0
    )


def test_service_resumes_and_rejects_changed_recipe(spark, tmp_path, odd_tables):
    rows = made_up.make_edge_case_rows()["traffic_messages"]
    recipe = Recipe(min_accuracy=-1)
    relations_df = Inputs(spark, odd_tables).relations.filter("target_id = '0003'")
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    for start, end in [(-30, 2), (2, 9)]:
        write_stream_file(
            tmp_path / "topic",
            "traffic_messages",
            [row for row in rows if at(start) <= row[3] < at(end)],
        )
        service = ForecastService(f"{tmp_path}/service", relations_df, recipe)
        service.catch_up(topic.stream())
    assert_rows_equal(
        service.forecasts.read().select("forecast_ts"),
        [(at(minute),) for minute in range(12)],
    )
    assert service.metrics.log.latest()[0] == 1
    with pytest.raises(ValueError, match="another recipe"):
        ForecastService(f"{tmp_path}/service", relations_df, Recipe(lags=2)).start(
            topic.stream()
        )


def test_running_service_switches_to_new_models(spark, tmp_path, odd_tables):
    rows = made_up.make_edge_case_rows()["traffic_messages"]
    relations_df = Inputs(spark, odd_tables).relations.filter("target_id = '0003'")
    service = ForecastService(
        f"{tmp_path}/service", relations_df, Recipe(min_accuracy=-1)
    )
    (tmp_path / "topic").mkdir()
    queries = service.start(
        FolderTopic(spark, f"{tmp_path}/topic").stream(), trigger_seconds=1
    )
    try:
        for start, end in [(-70, 1), (1, 61), (61, 65)]:
            write_stream_file(
                tmp_path / "topic",
                "traffic_messages",
                [row for row in rows if at(start) <= row[3] < at(end)],
            )
            service.drain(queries)
    finally:
        for query in queries:
            query.stop()

    forecasts_df = service.forecasts.read().join(
        service.registry.models.read(), "model_id"
    )
    versions = dict(collect_tuples(forecasts_df.select("forecast_ts", "version")))
    assert at(-61) not in versions
    assert versions[at(-1)] == "0003_20240229225900"
    assert (versions[at(30)], versions[at(64)]) == (
        "0003_20240229235900",
        "0003_20240301005900",
    )

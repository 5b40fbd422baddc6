"""Tests for read consistency of the stores, model registry and topic after upserts, reruns and interrupted writes."""

import math
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from roadcast.jobs import maintain
from roadcast.operators import logs, messages
from roadcast.operators.spans import Span
from roadcast.sources import files, topic
from roadcast.sources.inputs import Inputs
from roadcast.sources.registry import ModelRegistry
from roadcast.sources.stores import ForecastStore, MinuteStore
from roadcast.sources.tables import SnapshotTable
from tests.compare import assert_rows_equal, collect_tuples
from tests.made_up import at, make_df


@pytest.fixture
def store(spark, tmp_path):
    """Return a minute store with three buckets for monitor "a", each on a different day."""
    minute_store = MinuteStore(spark, f"{tmp_path}/minutes")
    minute_store.upsert(
        make_df(
            spark,
            [("a", at(-1), 90, 2), ("a", at(0), 50, 1), ("a", at(9000), 70, 1)],
            minute_store.schema,
        )
    )
    return minute_store


@pytest.fixture
def registry(spark, tmp_path):
    return ModelRegistry(spark, f"{tmp_path}/registry")


@pytest.fixture
def trained(spark):
    accuracies = [
        ("5", 0, 0.9),
        ("5", 60, 0.75),
        ("5", 120, 0.7),
        ("15", 0, None),
        ("15", 60, math.nan),
    ]
    rows = [
        (n, target_id, at(minute), accuracy, [n / 3])
        for n, (target_id, minute, accuracy) in enumerate(accuracies)
    ]
    return make_df(spark, rows, "trained_models")


def data_files(directory):
    return sorted(Path(directory).rglob("*.parquet"))


def test_merge_upserts_rows_and_keeps_unmatched_rows(spark, store):
    merged_df = store.merge(
        make_df(spark, [("a", at(0), 150, 3), ("b", at(0), 10, 1)], store.schema)
    )
    unchanged_rows = [("a", at(-1), 90, 2, "kept"), ("a", at(9000), 70, 1, "kept")]
    assert_rows_equal(
        merged_df,
        [
            *unchanged_rows,
            ("a", at(0), 150, 3, "replaced"),
            ("b", at(0), 10, 1, "inserted"),
        ],
    )
    assert_rows_equal(store.read(), collect_tuples(merged_df.drop("action")))


def test_compaction_drops_only_superseded_rows(spark, store):
    store.upsert(make_df(spark, [("a", at(0), 150, 3)], store.schema))
    snapshot_df = store.read()
    n_writes_before = store.writes().count()
    store.compact()
    assert_rows_equal(store.read(), collect_tuples(snapshot_df))
    assert (n_writes_before, store.writes().count()) == (4, 3)


def test_compaction_does_not_delete_files_from_another_run(spark, store):
    store.upsert(make_df(spark, [("a", at(0), 150, 3)], store.schema))
    files_before = data_files(store.path)
    reopened_store = MinuteStore(spark, store.path)
    reopened_store.grace_seconds = 0
    reopened_store.compact()
    assert set(files_before) < set(data_files(store.path))


def test_uncommitted_files_are_not_visible(spark, store, monkeypatch):
    store.upsert(make_df(spark, [("a", at(0), 150, 3)], store.schema))
    rows_before = collect_tuples(store.read())
    with monkeypatch.context() as patch:
        patch.setattr(files, "rename", lambda *_: 1 / 0)
        for write in (
            store.compact,
            lambda: store.upsert(make_df(spark, [("a", at(0), 1, 1)], store.schema)),
        ):
            with pytest.raises(ZeroDivisionError):
                write()
    store.upsert(make_df(spark, [("b", at(0), 10, 1)], store.schema))
    assert_rows_equal(
        MinuteStore(spark, store.path).read(), [*rows_before, ("b", at(0), 10, 1)]
    )


@pytest.mark.parametrize(
    ("first", "last", "expected"),
    [
        (0, 59, [0]),
        (-1, 0, [-1, 0]),
        (0, 9000, [0, 9000]),
        (None, -1, [-1]),
        (1, None, [9000]),
        (100, 200, []),
    ],
)
def test_read_filters_by_time_range(store, first, last, expected):
    span = Span(*(None if bound is None else at(bound) for bound in (first, last)))
    assert_rows_equal(
        store.read(span).select("minute_ts"), [(at(minute),) for minute in expected]
    )


def test_single_day_read_prunes_other_partitions(store):
    assert {
        "day=2024-03-01" in file
        for file in store.read(Span(at(0), at(1439))).inputFiles()
    } == {True}


def test_new_store_is_empty(spark, tmp_path):
    empty_store = MinuteStore(spark, f"{tmp_path}/nothing")
    assert empty_store.buckets().count() == 0
    assert empty_store.latest_minute() is None


def test_imported_store_matches_source_log(spark, tmp_path, odd_tables):
    inputs = Inputs(spark, odd_tables)
    imported_store = MinuteStore(spark, f"{tmp_path}/minutes")
    maintain.import_minutes(inputs.table("minute_store"), imported_store)
    assert imported_store.latest_minute() == inputs.minutes.latest_minute() == at(69)
    assert_rows_equal(
        imported_store.buckets(Span(at(-3), at(2))),
        collect_tuples(inputs.minutes.buckets(Span(at(-3), at(2)))),
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path, store):
    snapshot_table = SnapshotTable(spark, f"{tmp_path}/snapshots")
    rows_before = collect_tuples(store.read())
    assert snapshot_table.read() is None
    snapshot_table.replace(store.read().limit(1))
    snapshot_table.replace(store.read())
    failing_df = store.read().withColumn(
        "speed_sum", expr("if(speed_sum = 50, raise_error('power cut'), 0L)")
    )
    for write in (snapshot_table.replace, store.upsert):
        with pytest.raises(PySparkException, match="power cut"):
            write(failing_df)
    assert_rows_equal(snapshot_table.read(), rows_before)
    assert_rows_equal(store.read(), rows_before)


def test_registry_serves_latest_accepted_model_and_retains_older_versions(
    registry, trained
):
    registry.publish(trained)
    assert_rows_equal(
        registry.current(),
        [("5", "5_20240301010000", 1, at(60), 0.75, [1 / 3], None, None)],
    )
    assert_rows_equal(registry.models.read().select("model_id"), [(0,), (1,)])


def test_registry_publish_is_idempotent(tmp_path, registry, trained):
    registry.publish(trained)
    files_before = data_files(tmp_path)
    registry.publish(trained)
    assert data_files(tmp_path) == files_before


def test_interruption_between_save_and_promotion_keeps_current_model(registry, trained):
    registry.publish(trained.filter("model_id = 0"))
    registry.save(trained)
    assert registry.current().first().model_id == 0
    registry.publish(trained)
    assert registry.current().first().model_id == 1
    assert registry.models.writes().count() == 2


def test_repair_copies_log_and_quarantines_unrepairable_writes(
    spark, tmp_path, odd_tables
):
    log_df = Inputs(spark, odd_tables).table("minute_store")
    repaired_table = SnapshotTable(spark, f"{tmp_path}/log")
    quarantine_table = SnapshotTable(spark, f"{tmp_path}/aside")
    maintain.repair_keys(log_df, repaired_table, quarantine_table)
    assert_rows_equal(
        quarantine_table.read().select("store_field"), [("2351",), ("2352",), ("2250",)]
    )
    changed_df = repaired_table.read().exceptAll(log_df)
    assert_rows_equal(
        changed_df.select(*logs.CELL_KEY),
        [("20240229_0012", "2359"), ("20240229_0012", "2350")],
    )
    assert repaired_table.read().count() == log_df.count()


def test_every_forecast_cell_is_imported_or_quarantined(spark, tmp_path, odd_tables):
    log_df = Inputs(spark, odd_tables).table("forecast_store")
    imported_store = ForecastStore(spark, f"{tmp_path}/forecasts")
    quarantine_table = SnapshotTable(spark, f"{tmp_path}/bad")
    maintain.import_forecasts(log_df, imported_store, quarantine_table)
    columns = [*logs.CELL_KEY, "store_value"]
    combined_df = logs.forecasts_as_cells(imported_store.read()).union(
        quarantine_table.read().select(columns)
    )
    assert_rows_equal(
        combined_df, collect_tuples(logs.latest_cells(log_df).select(columns))
    )
    assert_rows_equal(
        quarantine_table.read().select("reason").distinct(),
        [("bad_key",), ("bad_value",)],
    )


def test_message_ids_are_unique_across_publishes(spark, tmp_path):
    folder_topic = topic.FolderTopic(spark, f"{tmp_path}/topic")
    for _ in range(2):
        folder_topic.publish(
            messages.encode(
                make_df(spark, [(1, 12, 8, None)] * 50, "vehicle_readings").repartition(
                    20
                )
            )
        )
    assert (
        len(set(collect_tuples(folder_topic.read().select("message_id").dropna())))
        == 100
    )


def test_kafka_round_trip_preserves_payload_and_sent_at(spark):
    encoded_df = messages.encode(
        make_df(spark, [(1, 12, 8, at(-1)), (2, 13, 9, None)], "vehicle_readings")
    )
    sent_df = topic.to_kafka_records(encoded_df)
    assert "key" not in sent_df.columns
    # Simulate the metadata that a broker adds to each record.
    delivered_df = sent_df.selectExpr(
        "binary(value) value",
        "headers",
        "2 partition",
        "7L offset",
        "timestamp(0) timestamp",
    )
    received_df = topic.from_kafka_records(delivered_df)
    assert_rows_equal(
        received_df.select("sent_at", "payload"),
        collect_tuples(encoded_df.drop("reading_id")),
    )
    assert_rows_equal(
        received_df.select("message_id", "producer_id").distinct(),
        [(2 * 2**48 + 7, None)],
    )


def test_open_topic_resolves_kafka_uri_or_folder_path(spark):
    assert topic.open_topic(spark, "kafka://a:1,b:2/speeds") == topic.KafkaTopic(
        spark, "a:1,b:2", "speeds"
    )
    assert topic.open_topic(spark, "kafka://a:1").name == "traffic"
    assert topic.open_topic(spark, "some/folder") == topic.FolderTopic(
        spark, "some/folder"
    )

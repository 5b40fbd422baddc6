"""Tests that streaming jobs give the expected results regardless of input order, batch boundaries and restarts."""

import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from roadcast.jobs.publish import RejectedUploads, start_publishing
from roadcast.operators.messages import decode
from roadcast.sources import files
from roadcast.sources.inputs import Inputs, stream_table
from roadcast.sources.stores import ForecastStore, MinuteStore
from roadcast.sources.topic import FolderTopic
from roadcast.streaming import alerts, boards, ingest, serving
from roadcast.streaming.schedule import Schedule, await_queries
from tests import made_up
from tests.compare import (
    assert_rows_equal,
    assert_tables_equal,
    run_sql_definition,
    collect_tuples,
)
from tests.made_up import at, write_stream_file, payload

ROWS = made_up.make_edge_case_rows()


@pytest.fixture
def replay(spark, tmp_path):
    """Replay tables through a job out of order in three micro-batches, restarting the job before the last one."""

    def run(start_job, *table_names):
        schedule = Schedule(f"{tmp_path}/checkpoint", catch_up=True)
        for batch_indices in ([0, 1], [2]):
            for name in table_names:
                for batch_index in batch_indices:
                    write_stream_file(tmp_path / name, name, ROWS[name][batch_index::3])
            streams = [
                stream_table(spark, name, f"{tmp_path}/{name}", maxFilesPerTrigger="1")
                for name in table_names
            ]
            await_queries(start_job(*streams, schedule))

    return run


@pytest.fixture
def topic(spark, tmp_path):
    (tmp_path / "topic").mkdir()
    return FolderTopic(spark, f"{tmp_path}/topic", {"maxFilesPerTrigger": "1"})


@pytest.fixture
def send(tmp_path):
    """Return a function that writes (minute, speed) readings for monitor 0001 to the topic as a single file."""

    def write_readings(*readings):
        rows = [
            (0, 1, None, at(minute), payload("0001", speed))
            for minute, speed in readings
        ]
        write_stream_file(tmp_path / "topic", "traffic_messages", rows)
        # Files are read in the order of their modification times.
        time.sleep(0.02)

    return write_readings


def test_ingest(spark, tmp_path, odd_tables, replay):
    store = MinuteStore(spark, f"{tmp_path}/minutes")
    quarantine_path = f"{tmp_path}/quarantine"

    def start_job(messages_df, schedule):
        return ingest.start_ingest(messages_df, store, quarantine_path, schedule)

    replay(start_job, "traffic_messages")
    assert_tables_equal(
        store.cells(), run_sql_definition("ingest_minute_buckets", odd_tables)
    )
    assert_tables_equal(
        ingest.RejectedMessages(spark, quarantine_path).read(),
        run_sql_definition("quarantine_messages", odd_tables),
    )


def test_ingest_by_event_time(spark, tmp_path, odd_tables, replay):
    store = MinuteStore(spark, f"{tmp_path}/minutes")
    mistimed_path = f"{tmp_path}/mistimed"
    replay(
        lambda messages_df, schedule: ingest.start_ingest_by_sender_time(
            messages_df, store, mistimed_path, schedule
        ),
        "traffic_messages",
    )
    assert_tables_equal(
        store.read(), run_sql_definition("stream_event_time_buckets", odd_tables)
    )
    n_ingested = store.read().groupBy().sum("vehicle_count").first()[0]
    n_quarantined = ingest.MistimedReadings(spark, mistimed_path).read().count()
    assert n_ingested + n_quarantined == len(
        run_sql_definition("decode_messages", odd_tables)
    )


def test_archive_has_no_duplicates_when_read_as_raw_parquet(
    spark, tmp_path, odd_tables, replay
):
    archive = ingest.ReadingArchive(spark, f"{tmp_path}/archive")
    replay(
        lambda messages_df, schedule: ingest.start_archive(
            messages_df, archive, f"{tmp_path}/bad", schedule
        ),
        "traffic_messages",
    )
    assert_tables_equal(
        archive.read(), run_sql_definition("stream_archive_readings", odd_tables)
    )
    assert spark.read.parquet(archive.path).count() == archive.read().count()


def test_replica(spark, tmp_path, odd_tables, replay):
    replica = ingest.MinuteReplica(spark, f"{tmp_path}/replica")
    replay(
        lambda log_df, schedule: ingest.start_replica(log_df, replica, schedule),
        "minute_store",
    )
    assert_tables_equal(
        replica.buckets(), run_sql_definition("import_minute_store", odd_tables)
    )
    assert replica.latest_minute() == at(69)


def test_sliding_speeds(spark, tmp_path, odd_tables, replay):
    windows_table = boards.SlidingSpeeds(spark, f"{tmp_path}/windows")
    replay(
        lambda messages_df, schedule: boards.start_sliding_speeds(
            messages_df, windows_table, schedule
        ),
        "traffic_messages",
    )
    assert_tables_equal(
        windows_table.speeds(), run_sql_definition("stream_sliding_speeds", odd_tables)
    )


def test_feed_health(spark, tmp_path, odd_tables, replay):
    health_table = boards.FeedHealth(spark, f"{tmp_path}/health")
    replay(
        lambda messages_df, schedule: boards.start_feed_health(
            messages_df, health_table, schedule
        ),
        "traffic_messages",
    )
    assert_tables_equal(
        health_table.read(), run_sql_definition("stream_feed_health", odd_tables)
    )


def test_status_board(spark, tmp_path, odd_tables, replay):
    board = boards.StatusBoard(spark, f"{tmp_path}/board")
    replay(
        lambda messages_df, schedule: boards.start_status_board(
            messages_df, board, schedule
        ),
        "traffic_messages",
    )
    assert_tables_equal(
        board.status(), run_sql_definition("stream_monitor_status", odd_tables)
    )


def test_alerts(spark, tmp_path, odd_tables, replay):
    minute_store = MinuteStore(spark, f"{tmp_path}/minutes")
    alerts_table = alerts.Alerts(spark, f"{tmp_path}/alerts")
    replay(
        lambda messages_df, schedule: alerts.start_alerts(
            messages_df, minute_store, alerts_table, schedule
        ),
        "traffic_messages",
    )
    assert_tables_equal(
        alerts_table.standing(),
        run_sql_definition("stream_congestion_alerts", odd_tables),
    )


def test_live_forecasts(spark, tmp_path, odd_tables, replay):
    inputs = Inputs(spark, odd_tables)
    minute_store = MinuteStore(spark, f"{tmp_path}/minutes")
    forecast_store = ForecastStore(spark, f"{tmp_path}/forecasts")

    def start_job(messages_df, schedule):
        return serving.start_live_forecasts(
            messages_df,
            inputs.relations,
            lambda: inputs.current_models,
            minute_store,
            forecast_store,
            schedule,
        )

    replay(start_job, "traffic_messages")
    assert_tables_equal(
        forecast_store.read(), run_sql_definition("stream_live_forecasts", odd_tables)
    )


def test_each_request_is_served_exactly_once(spark, tmp_path, odd_tables, replay):
    inputs = Inputs(spark, odd_tables)
    responses_table = serving.ForecastResponses(spark, f"{tmp_path}/answers")

    def start_job(requests_df, schedule):
        return serving.start_request_serving(
            requests_df,
            inputs.minutes,
            inputs.relations,
            lambda: inputs.current_models,
            responses_table,
            schedule,
        )

    replay(start_job, "forecast_requests")
    assert_tables_equal(
        responses_table.read(), run_sql_definition("stream_answer_requests", odd_tables)
    )
    assert responses_table.writes().count() == responses_table.read().count()


def test_outcomes(spark, tmp_path, odd_tables, replay):
    state_table = serving.ForecastsAndSpeeds(spark, f"{tmp_path}/heard")
    outcomes_table = serving.ForecastOutcomes(spark, f"{tmp_path}/out")

    def start_job(forecast_log_df, messages_df, schedule):
        return serving.start_outcomes(
            forecast_log_df, messages_df, state_table, outcomes_table, schedule
        )

    replay(start_job, "forecast_store", "traffic_messages")
    assert_tables_equal(
        outcomes_table.standing(),
        run_sql_definition("stream_forecast_outcomes", odd_tables),
    )


def test_crash_after_upsert_does_not_double_count(spark, tmp_path, topic, send):
    store = MinuteStore(spark, f"{tmp_path}/minutes")
    schedule = Schedule(f"{tmp_path}/checkpoint", catch_up=True)

    def crash(*_):
        raise RuntimeError("power cut")

    send((0.1, 40))
    await_queries(
        [ingest.start_bucket_aggregation(decode(topic.stream()), store, schedule)]
    )
    send((0.2, 50))
    with pytest.raises(StreamingQueryException, match="power cut"):
        await_queries(
            [
                ingest.start_bucket_aggregation(
                    decode(topic.stream()), store, schedule, then=crash
                )
            ]
        )
    send((0.3, 60))
    await_queries(
        [ingest.start_bucket_aggregation(decode(topic.stream()), store, schedule)]
    )
    assert_rows_equal(store.read(), [("0001", at(0), 150, 3)])


def test_replay_from_new_checkpoint_overwrites_totals(spark, tmp_path, topic, send):
    store = MinuteStore(spark, f"{tmp_path}/minutes")
    send((0.1, 40), (0.2, 50))
    for checkpoint in ("first", "second"):
        schedule = Schedule(f"{tmp_path}/{checkpoint}", catch_up=True)
        await_queries(
            [ingest.start_bucket_aggregation(decode(topic.stream()), store, schedule)]
        )
    assert_rows_equal(store.read(), [("0001", at(0), 90, 2)])


def test_stream_resumes_after_store_compaction(spark, tmp_path, topic, send):
    store = MinuteStore(spark, f"{tmp_path}/minutes")
    schedule = Schedule(f"{tmp_path}/checkpoint", catch_up=True)
    send((0.0, 30))
    send((0.1, 40))
    await_queries(
        [ingest.start_bucket_aggregation(decode(topic.stream()), store, schedule)]
    )
    store.compact()
    assert store.writes().count() == 1
    send((0.2, 50))
    await_queries(
        [ingest.start_bucket_aggregation(decode(topic.stream()), store, schedule)]
    )
    assert_rows_equal(store.read(), [("0001", at(0), 120, 3)])


def test_aggregation_counts_day_old_reading_without_streaming_state(
    spark, tmp_path, topic, send
):
    store = MinuteStore(spark, f"{tmp_path}/minutes")
    schedule = Schedule(f"{tmp_path}/checkpoint", catch_up=True)
    send(*((minute, 40) for minute in range(10)), (1440, 40))
    await_queries(
        [ingest.start_bucket_aggregation(decode(topic.stream()), store, schedule)]
    )
    send((0.5, 60))
    query = ingest.start_bucket_aggregation(decode(topic.stream()), store, schedule)
    await_queries([query])
    assert query.lastProgress.stateOperators == []
    assert_rows_equal(
        store.read().filter("vehicle_count > 1"), [("0001", at(0), 100, 2)]
    )


def test_batch_io_does_not_grow_with_history(spark, tmp_path, topic, send, monkeypatch):
    class EagerCompactionStore(MinuteStore):
        fan_in, grace_seconds = 3, 0

    store = EagerCompactionStore(spark, f"{tmp_path}/minutes")
    accessed_paths = []
    io_counts = []
    original_resolve = files._resolve
    monkeypatch.setattr(
        files,
        "_resolve",
        lambda session, path: accessed_paths.append(path)
        or original_resolve(session, path),
    )

    def record_batch_io(_changed_df, spans):
        io_counts.append(len(accessed_paths) + len(store.writes(*spans).inputFiles()))
        accessed_paths.clear()

    minutes = [batch_index // 4 * 700 for batch_index in range(24)]
    for minute in minutes:
        send((minute, 40))
    schedule = Schedule(f"{tmp_path}/checkpoint", catch_up=True)
    await_queries(
        [
            ingest.start_bucket_aggregation(
                decode(topic.stream()), store, schedule, then=record_batch_io
            )
        ]
    )

    assert_rows_equal(
        store.read(), [("0001", at(minute), 160, 4) for minute in set(minutes)]
    )
    assert max(io_counts[12:]) <= max(io_counts[:12])
    assert (
        len(list((tmp_path / "minutes").rglob("*.parquet")))
        == len(store.parts())
        == 5 + 2
    )


def test_store_maintenance_compacts_in_place_and_accepts_late_writes(
    spark, tmp_path, odd_tables, replay
):
    store = ingest.DailyReplica(spark, f"{tmp_path}/store")
    quarantine_table = ingest.MisaddressedWrites(spark, f"{tmp_path}/bad")
    store.grace_seconds = 0
    replay(
        lambda log_df, schedule: ingest.run_replica(
            log_df, store, quarantine_table, schedule
        )
        or [],
        "minute_history",
    )
    assert_tables_equal(
        store.inventory(), run_sql_definition("stream_store_upkeep", odd_tables)
    )
    assert spark.read.parquet(store.path).count() == store.read().count()
    assert_rows_equal(
        quarantine_table.read().select("reason"), [("bad_key",), ("bad_field",)]
    )


def test_publishing_recovers_from_crash_without_reusing_ids(
    spark, tmp_path, odd_tables, topic, monkeypatch
):
    write_stream_file(
        tmp_path / "topic",
        "traffic_messages",
        [(message_id, 1, None, at(0), "live") for message_id in (-3, 0, 7)],
    )
    rejected_uploads = RejectedUploads(spark, f"{tmp_path}/rejects")
    original_rename = files.rename
    for batch_index in range(3):
        write_stream_file(
            tmp_path / "uploads",
            "vehicle_readings",
            ROWS["vehicle_readings"][batch_index::3],
        )

    def publish():
        uploads_df = stream_table(
            spark, "vehicle_readings", f"{tmp_path}/uploads", maxFilesPerTrigger="1"
        )
        schedule = Schedule(f"{tmp_path}/checkpoint", catch_up=True)
        await_queries(
            [
                start_publishing(
                    uploads_df,
                    FolderTopic(spark, topic.path),
                    rejected_uploads,
                    schedule,
                )
            ]
        )

    def fail_on_parquet_rename(session, src_path, dst_path):
        if src_path.endswith(".parquet"):
            raise RuntimeError("power cut")
        original_rename(session, src_path, dst_path)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(files, "rename", fail_on_parquet_rename)
        publish()
    publish()
    expected = run_sql_definition("publish_readings", odd_tables)
    assert_tables_equal(topic.published_readings(), expected)
    assert (
        len(set(collect_tuples(topic.read().select("message_id")))) == len(expected) + 3
    )
    assert rejected_uploads.read().count() + len(expected) == len(
        ROWS["vehicle_readings"]
    )


def test_alerts_are_written_once_after_minute_closes(spark, tmp_path, topic, send):
    minute_store = MinuteStore(spark, f"{tmp_path}/minutes")
    alerts_table = alerts.Alerts(spark, f"{tmp_path}/alerts")
    for reading in [
        (0.1, 20),
        (0.2, 30),
        (0.3, 100),
        (1.1, 10),
        (1.2, 20),
        (1.3, 30),
        (2.1, 90),
    ]:
        send(reading)
    (query,) = alerts.start_alerts(
        topic.stream(),
        minute_store,
        alerts_table,
        Schedule(f"{tmp_path}/state", trigger_seconds=0),
    )
    query.processAllAvailable()
    query.stop()
    expected = [("0001", at(1), "congested", 20.0)]
    assert_rows_equal(alerts_table.writes().select(alerts_table.fields.names), expected)

    for _ in range(2):
        await_queries(
            alerts.start_alerts(
                topic.stream(),
                minute_store,
                alerts_table,
                Schedule(f"{tmp_path}/state", catch_up=True),
            )
        )
    assert_rows_equal(
        alerts_table.writes().select(alerts_table.fields.names),
        [*expected, ("0001", at(2), "cleared", 90.0)],
    )


def test_alerts_persist_across_gaps_and_are_retracted_by_late_data(
    spark, tmp_path, topic, send
):
    minute_store = MinuteStore(spark, f"{tmp_path}/minutes")
    alerts_table = alerts.Alerts(spark, f"{tmp_path}/alerts")
    schedule = Schedule(f"{tmp_path}/checkpoint", catch_up=True)
    for reading in [(0, 20), (3000, 30), (3001, 80), (3002, 90)]:
        send(reading)
    await_queries(
        alerts.start_alerts(topic.stream(), minute_store, alerts_table, schedule)
    )
    assert_rows_equal(
        alerts_table.standing(),
        [("0001", at(0), "congested", 20.0), ("0001", at(3001), "cleared", 80.0)],
    )
    assert alerts_table.writes().count() == 2

    send((0.9, 100))
    await_queries(
        alerts.start_alerts(topic.stream(), minute_store, alerts_table, schedule)
    )
    assert_rows_equal(
        alerts_table.standing(),
        [("0001", at(3000), "congested", 30.0), ("0001", at(3001), "cleared", 80.0)],
    )


def test_finalized_buckets_are_written_once_and_late_readings_are_quarantined(
    spark, tmp_path, topic, send
):
    finalized_store = MinuteStore(spark, f"{tmp_path}/closed")
    late_readings = ingest.LateReadings(spark, f"{tmp_path}/late")

    def run_finalization(*batches):
        for readings in batches:
            send(*readings)
        await_queries(
            ingest.start_bucket_finalization(
                topic.stream(),
                finalized_store,
                late_readings,
                Schedule(f"{tmp_path}/checkpoint", catch_up=True),
            )
        )
        return finalized_store.writes().select(*finalized_store.fields.names)

    assert_rows_equal(run_finalization([(0.2, 40), (0.8, 50)]), [])
    assert_rows_equal(run_finalization([(0.5, 60), (5, 30)]), [("0001", at(0), 150, 3)])
    assert_rows_equal(run_finalization([(6, 10)]), [("0001", at(0), 150, 3)])
    assert_rows_equal(
        run_finalization([(0.7, 99), (3.5, 98), (4, 20)]), [("0001", at(0), 150, 3)]
    )
    assert_rows_equal(late_readings.read().select("speed"), [(99,), (98,)])

    # Readings in the micro-batch that finalizes their minute still count; they are late only from the next batch on.
    expected_buckets = [
        ("0001", at(0), 150, 3),
        ("0001", at(4), 20, 1),
        ("0001", at(5), 100, 2),
        ("0001", at(6), 10, 1),
    ]
    assert_rows_equal(
        run_finalization([(20, 5)], [(5.5, 70)], [(5.6, 97)]), expected_buckets
    )
    assert_rows_equal(late_readings.read().select("speed"), [(99,), (98,), (97,)])


def test_missing_timestamp_falls_back_to_file_modification_time(spark, tmp_path, topic):
    write_stream_file(
        tmp_path / "topic",
        "traffic_messages",
        [(1, 1, None, None, payload("0001", 40))],
    )
    store = MinuteStore(spark, f"{tmp_path}/minutes")
    await_queries(
        [
            ingest.start_bucket_aggregation(
                decode(topic.stream()),
                store,
                Schedule(f"{tmp_path}/checkpoint", catch_up=True),
            )
        ]
    )
    mtime = (tmp_path / "topic" / "1.parquet").stat().st_mtime
    assert (
        timedelta(0)
        <= timedelta(seconds=mtime - store.latest_minute().timestamp())
        < timedelta(minutes=1)
    )


def test_query_failure_stops_other_queries(tmp_path, topic, send):
    def crash(*_):
        raise RuntimeError("power cut")

    send((0, 40))
    schedule = Schedule(f"{tmp_path}/checkpoint", trigger_seconds=1)
    healthy_query = schedule.append("copy", topic.stream(), f"{tmp_path}/copy")
    with pytest.raises(StreamingQueryException, match="power cut"):
        await_queries(
            [healthy_query, schedule.for_each_batch("broken", topic.stream(), crash)]
        )
    assert not healthy_query.isActive

"""Operators that hold rows in memory must scale partition count with input size, without changing their results."""

import contextlib
import io
import os
import random
import re

import pytest

from roadcast.plans.catalog import get_named_queries
from tests.compare import assert_tables_equal, run_sql_definition
from tests.made_up import at, cell, payload, write_tables

QUERIES = get_named_queries()
TASK_BYTES_CONF_KEY = "spark.roadcast.task.inputBytes"


def road(output_dir, n_monitors):
    """Write one hour of synthetic data for a road, spanning midnight. Every tenth monitor reports a constant value."""
    rng = random.Random(1)
    monitor_ids = [f"{n:04d}" for n in range(n_monitors)]
    cells = [
        cell(monitor_id, minute, f"{rng.randrange(1, 400) if n % 10 else 200}_4")
        for n, monitor_id in enumerate(monitor_ids)
        for minute in range(-30, 30)
    ]
    return write_tables(
        output_dir,
        minute_store=[(seq, None, *record) for seq, record in enumerate(cells)],
        monitor_relations=[
            (monitor_id, monitor_ids[n : n + 3])
            for n, monitor_id in enumerate(monitor_ids)
        ],
        monitor_sites=[
            (monitor_id, 1, "up", n / 2, 50) for n, monitor_id in enumerate(monitor_ids)
        ],
        traffic_messages=[
            (n, 1, None, at(n % 40), payload(monitor_id, 50))
            for n, monitor_id in enumerate(monitor_ids)
        ],
    )


@pytest.fixture(scope="module")
def roads(tmp_path_factory):
    return [
        road(tmp_path_factory.mktemp("road"), n_monitors) for n_monitors in (100, 800)
    ]


@pytest.fixture
def assert_tasks_follow_input(spark, roads, odd_tables):
    """Yield a check that a query's shuffles on the given keys scale with 8x the input, using a task size of a few KB."""

    def get_partition_counts(df, keys):
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            df.explain()
        partition_counts = re.findall(
            rf"Exchange hashpartitioning\({keys}, (\d+)\)",
            re.sub(r"#\d+L?", "", plan.getvalue()),
        )
        return [int(count) for count in partition_counts]

    def check_query(query_name, *shuffle_keys):
        small_df, large_df = (
            QUERIES[query_name](spark, data_dir) for data_dir in roads
        )
        for keys in shuffle_keys:
            assert min(get_partition_counts(large_df, keys)) >= 3 * max(
                get_partition_counts(small_df, keys)
            )
        assert_tables_equal(small_df, run_sql_definition(query_name, roads[0]))
        assert_tables_equal(
            QUERIES[query_name](spark, odd_tables),
            run_sql_definition(query_name, odd_tables),
        )

    log_bytes = os.path.getsize(f"{roads[0]}/minute_store.parquet")
    spark.conf.set(
        TASK_BYTES_CONF_KEY, log_bytes // (3 * spark.sparkContext.defaultParallelism)
    )
    yield check_query
    spark.conf.unset(TASK_BYTES_CONF_KEY)


def test_frozen_monitors_partitions_scale_with_input(assert_tasks_follow_input):
    assert_tasks_follow_input(
        "frozen_monitors", "monitor_id, minute_ts", "monitor_id, part"
    )


def test_travel_times_partitions_scale_with_input(assert_tasks_follow_input):
    assert_tasks_follow_input("corridor_travel_times", "target_id, .*")


def test_backfill_partitions_scale_with_input(assert_tasks_follow_input):
    assert_tasks_follow_input("backfill_minute_store", "monitor_id, minute_ts")


def test_corridor_speeds_partitions_scale_with_input(assert_tasks_follow_input):
    assert_tasks_follow_input("corridor_speeds", "target_id, minute_ts")

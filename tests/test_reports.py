"""Tests for reports on hand-computed cases, and for floating-point reports under large-table query plans."""

import pytest

from roadcast.plans.catalog import get_named_queries
from tests.compare import assert_rows_equal, assert_tables_equal, run_sql_definition
from tests.made_up import at, cell, write_tables

QUERIES = get_named_queries()
FLOATING_POINT_QUERIES = """
    baseline_comparison class_transitions corridor_speeds corridor_travel_times day_ahead_outlook feature_statistics
    forecast_calibration gate_threshold_sweep model_accuracy model_drift neighbor_lag_correlation network_congestion
    speed_rollups suggest_relations unusual_congestion worst_monitors_per_hour
""".split()


def make_minute_log(**speeds_by_monitor: list[int]) -> list[tuple]:
    """Build minute store rows with one vehicle per monitor per minute, starting at minute 0."""
    cells = [
        cell(monitor_id, minute, f"{speed}_1")
        for monitor_id, speeds in speeds_by_monitor.items()
        for minute, speed in enumerate(speeds)
    ]
    return [
        (write_id, None, *cell_values) for write_id, cell_values in enumerate(cells)
    ]


@pytest.mark.parametrize("name", FLOATING_POINT_QUERIES)
def test_results_do_not_depend_on_physical_plan(
    spark, odd_tables, shuffled_joins, name
):
    assert_tables_equal(
        QUERIES[name](spark, odd_tables), run_sql_definition(name, odd_tables)
    )


def test_jam_warnings(spark, tmp_path):
    predictions = {1: "2.0", 2: "2.0", 3: "5.0", 4: "6.0"}
    forecasts = [
        (minute, None, f"{at(minute):%Y-%m-%d %H:%M}", "a", value)
        for minute, value in predictions.items()
    ]
    data_dir = write_tables(
        tmp_path,
        minute_store=make_minute_log(a=[80, 20, 20, 80, 20, 80]),
        forecast_store=forecasts,
    )
    assert_rows_equal(QUERIES["jam_warnings"](spark, data_dir), [("a", 2, 1, 1, 1)])


def test_jam_propagation(spark, tmp_path):
    minute_log = make_minute_log(
        a=[80, 20] + [80] * 9 + [20], b=[80, 80, 80, 20] + [80] * 8
    )
    data_dir = write_tables(
        tmp_path, minute_store=minute_log, monitor_relations=[("a", ["a", "b"])]
    )
    assert_rows_equal(
        QUERIES["jam_propagation"](spark, data_dir),
        [("a", "b", 2, 1, 2.0), ("b", "a", 1, 0, None)],
    )


def test_forecast_calibration(spark, tmp_path):
    uniform_model_tables = {
        "monitor_relations": [("a", ["a"])],
        "trained_models": [(1, "a", at(0), 0.9, [0.0] * 18)],
    }
    data_dir = write_tables(
        tmp_path,
        minute_store=make_minute_log(a=[80, 20, 20, 20]),
        **uniform_model_tables,
    )
    assert_rows_equal(
        QUERIES["forecast_calibration"](spark, data_dir),
        [(4, 4, 3 / 7, 0.25, (16 + 3 * 9) / 49 / 4)],
    )


def test_corridor_travel_times(spark, tmp_path):
    sites = [("a", 1, "up", 1.0, 50), ("b", 1, "up", 3.0, 50)]
    road_tables = {"monitor_relations": [("a", ["b", "a"])], "monitor_sites": sites}
    data_dir = write_tables(
        tmp_path,
        minute_store=make_minute_log(a=[60, 60, 0, 60], b=[60, 20, 60]),
        **road_tables,
    )
    assert_rows_equal(
        QUERIES["corridor_travel_times"](spark, data_dir),
        [("a", at(0), 2.0, 2, 3.0, 2.0, 4.0, 2.0)],
    )

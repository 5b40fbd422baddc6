"""Test graph traversals and recursive multi-step forecasts against pure Python reference implementations."""

from statistics import fmean

from roadcast.plans.forecasting.queries import forecast_five_minutes
from roadcast.plans.network import queries
from tests import brute_force as plain
from tests.brute_force import MINUTE
from tests.compare import assert_rows_equal, run_sql_definition, collect_tuples


def test_jam_clusters(spark, data_dir):
    buckets = collect_tuples(run_sql_definition("import_minute_store", data_dir))
    graph = plain.load_network_graph(data_dir)
    vehicle_counts = {
        (minute, monitor_id): count
        for monitor_id, minute, _, count, speed in buckets
        if speed < 40
    }
    edges = [
        ((minute, monitor_id), adjacent_node)
        for minute, monitor_id in vehicle_counts
        for adjacent_node in [
            (minute + MINUTE, monitor_id),
            *((minute, neighbor) for neighbor in graph.get(monitor_id, [monitor_id])),
        ]
        if adjacent_node in vehicle_counts
    ]
    expected = [
        (
            min(jam)[1],
            min(jam)[0],
            max(jam)[0],
            len(jam),
            len({m for _, m in jam}),
            sum(map(vehicle_counts.get, jam)),
        )
        for jam in plain.connected_components(
            plain.build_adjacency(edges + [(node, node) for node in vehicle_counts])
        )
    ]
    assert_rows_equal(queries.jam_clusters(spark, data_dir), expected)


def test_nearest_served_target(spark, data_dir):
    graph = plain.load_network_graph(data_dir)
    weights_by_target = plain.served_weights(data_dir)
    expected = []
    for monitor_id in graph:
        reachable = [
            (hops, node)
            for node, hops in plain.hop_distances(graph, monitor_id).items()
            if node in weights_by_target
        ]
        hops, nearest = min(reachable, default=(None, None))
        expected.append((monitor_id, nearest, hops))
    assert_rows_equal(queries.nearest_served_target(spark, data_dir), expected)


def test_fill_gaps_from_neighbors(spark, data_dir):
    graph = plain.load_network_graph(data_dir)
    speeds = plain.speeds(data_dir)
    expected = []
    for minute in {minute for _, minute in speeds}:
        known = {
            monitor_id: speeds[monitor_id, minute]
            for monitor_id in graph
            if (monitor_id, minute) in speeds
        }
        for fill_round in range(1, len(graph)):
            neighbor_speeds = {
                node: [known[neighbor] for neighbor in graph[node] if neighbor in known]
                for node in graph.keys() - known.keys()
            }
            imputed = {
                node: fmean(values)
                for node, values in neighbor_speeds.items()
                if values
            }
            expected += [
                (node, minute, fill_round, speed) for node, speed in imputed.items()
            ]
            known |= imputed
    assert_rows_equal(queries.fill_gaps_from_neighbors(spark, data_dir), expected)


def test_forecast_five_minutes(spark, data_dir):
    relations, weights_by_target, speeds = (
        plain.relations(data_dir),
        plain.served_weights(data_dir),
        dict(plain.speeds(data_dir)),
    )
    as_of = max(minute for _, minute in speeds)
    latest_speeds = {
        monitor_id: speed
        for (monitor_id, minute), speed in speeds.items()
        if minute == as_of
    }
    expected = []
    for step in range(1, 6):
        minute = as_of + step * MINUTE
        speeds |= {
            (monitor_id, minute): speed for monitor_id, speed in latest_speeds.items()
        }
        for target, weights in weights_by_target.items():
            prediction = plain.predict(
                plain.vector(speeds, relations[target], minute), weights
            )
            speeds[target, minute] = 10.0 * prediction + 5
            expected.append((target, step, minute, prediction, prediction > 3))
    assert_rows_equal(forecast_five_minutes(spark, data_dir), expected)

"""Small synthetic input tables for the tests. Invalid rows are intentional."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from roadcast.sources.inputs import SCHEMAS

MIDNIGHT = datetime(2024, 3, 1, tzinfo=timezone.utc)

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}

ROAD_MONITOR_IDS = [f"{number:04d}" for number in range(1, 13)]
# IDs that differ only slightly from a well-formed ID, plus two that sort differently in UTF-8 and UTF-16.
EDGE_CASE_IDS = ["12", "0012 ", "0001_b", "süd", "ｚ", "🚧"]

EDGE_CASE_PAYLOADS = [
    None,
    "",
    "null",
    "12;45",
    "{}",
    '["0001","045"]',
    '[{"monitor_id":"0001","speed":"045"}]',
    '{"monitor_id":"0001","speed":"045"',
    '{"monitor_id":"0001"}',
    '{"speed":"045"}',
    '{"monitor_id":"","speed":"045"}',
    '{"monitor_id":null,"speed":null}',
    '{"monitor_id":"0001","Speed":"045"}',
    '{"monitor_id":"0001","speed":"4.5"}',
    '{"monitor_id":"0001","speed":45.0}',
    '{"monitor_id":"0001","speed":"-05"}',
    '{"monitor_id":"0001","speed":"+5"}',
    '{"monitor_id":"0001","speed":" 45"}',
    '{"monitor_id":"0001","speed":"45\\n"}',
    '{"monitor_id":"0001","speed":"０３８"}',
    '{"monitor_id":"0001","speed":true}',
    '{"monitor_id":"0001","speed":"2147483648"}',
    '{"monitor_id":"0002","speed":"2147483647"}',
    '{"monitor_id":"0002","speed":"000000000000045"}',
    '{"monitor_id":12,"speed":45}',
    ' { "speed" : "000",\n\t"monitor_id" : "0012 " }\r\n',
    '{"monitor\\u005fid":"s\\u00fcd","speed":"\\u0037"}',
    '{"meta":{"speed":"9"},"monitor_id":"0001_b","speed":"060","lane":null}',
    '{"diag":"' + "x" * 20_000 + '","monitor_id":"0003","speed":"033"}',
]


def at(minutes: float) -> datetime:
    """Return the timestamp `minutes` after 2024-03-01 00:00 UTC, the midnight following a leap day."""
    return MIDNIGHT + timedelta(minutes=minutes)


def payload(monitor_id: str, speed: int) -> str:
    return f'{{"monitor_id":"{monitor_id}","speed":"{speed:03d}"}}'


def cell(monitor_id: str, minute: int, value: str) -> tuple[str, str, str]:
    return f"{at(minute):%Y%m%d}_{monitor_id}", f"{at(minute):%H%M}", value


def make_arrow_table(rows: Iterable[tuple], ddl: str) -> pa.Table:
    schema = pa.schema(
        [
            (name, ARROW_TYPES[data_type])
            for name, data_type in map(str.split, ddl.split(", "))
        ]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame from rows. `ddl` is either a DDL schema string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(rows, SCHEMAS.get(ddl, ddl)))


def make_buckets_df(
    spark: SparkSession, speeds: Iterable[tuple[str, int, float]]
) -> DataFrame:
    """Create minute buckets of two vehicles each from (monitor ID, minute, mean speed) tuples."""
    rows = [
        (monitor_id, at(minute), int(2 * speed), 2, speed)
        for monitor_id, minute, speed in speeds
    ]
    ddl = "monitor_id string, minute_ts timestamp, speed_sum bigint, vehicle_count bigint, mean_speed double"
    return make_df(spark, rows, ddl)


def write_tables(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write all input tables as Parquet. Tables with no rows provided are written empty."""
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), ddl),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_stream_file(folder: Path, table_name: str, rows: Iterable[tuple]) -> None:
    """Atomically add a Parquet file to a streaming source directory."""
    folder.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(rows, SCHEMAS[table_name]), folder / "_arriving")
    (folder / "_arriving").rename(folder / f"{len(list(folder.iterdir()))}.parquet")


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Generate four hours of data for one road, spanning midnight, with every data quality issue the jobs must handle."""
    rng = random.Random(7)
    relations = _make_relations()
    tables = {
        "monitor_relations": relations,
        "minute_store": _add_write_ids(_make_minute_writes(rng)),
        "traffic_messages": _make_messages(rng),
        "vehicle_readings": _make_uploads(rng),
        "trained_models": _make_models(rng, dict(relations)),
        "forecast_requests": _make_requests(rng, [target for target, _ in relations]),
        "forecast_store": _add_write_ids(_make_forecast_writes(rng)),
        "monitor_sites": _make_sites(),
        "minute_history": _add_write_ids(_make_history_writes(random.Random(8))),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _simulate_speed(rng: random.Random, monitor_id: str, minute: float) -> int:
    """Return a noisy speed, simulating a jam that propagates along the road every 40 minutes."""
    position = (
        ROAD_MONITOR_IDS.index(monitor_id) if monitor_id in ROAD_MONITOR_IDS else 0
    )
    return max(
        0,
        int(
            (8 if (minute - position) % 40 < 14 else 70 + 4 * position)
            + rng.gauss(0, 9)
        ),
    )


def _make_relations() -> list[tuple]:
    chain = [(f"c{n}", [f"c{n + 1}"]) for n in range(5)] + [("c5", ["0001"])]
    return chain + [
        ("0003", ROAD_MONITOR_IDS[0:5]),
        ("0004", ROAD_MONITOR_IDS[5:0:-1]),
        ("0005", ["0004", None, "0005", "0006", "0006"]),
        ("0006", ["0006"]),
        ("0007", ["0007", "0008", "0007"]),
        ("0008", ["0006", "0009"]),
        ("0009", ["0009", "silent", *EDGE_CASE_IDS, *ROAD_MONITOR_IDS[:8]]),
        ("0010", []),
        ("0011", None),
        ("0012", [None]),
        ("süd", ["süd", "ｚ", "🚧"]),
        ("mute", ["mute", "island"]),
    ]


def _make_sites() -> list[tuple]:
    kilometres = [0.0, 0.5, 1.25, 1.25, 2.0, 2.5, 3.5, 3.0, 4.0]
    rows = [
        (name, 1, "up", km, 110 if name in ("0004", "0006") else 70)
        for name, km in zip(ROAD_MONITOR_IDS, kilometres)
    ]
    rows += [
        (name, 1, "down", km, None)
        for name, km in [("süd", 2.0), ("ｚ", 1.0), ("🚧", 1.0), ("0011", 9.0)]
    ]
    rows += [
        ("mute", 2, "up", 1.0, 0),
        ("island", 2, "up", 1.0, 0),
        ("planned", 3, "down", 0.0, 50),
    ]
    return rows + [
        ("12", 1, "UP", 1.0, 50),
        ("0010", None, "up", 1.0, 50),
        ("0012", 1, "up", math.nan, 50),
    ]


def _make_history_writes(rng: random.Random) -> list[tuple]:
    """Generate three weeks of writes for the minutes around midnight, with many duplicate keys."""

    def random_value() -> str:
        return rng.choice(
            ["0_0", "bad", "80_2", *[f"{rng.randrange(200)}_{rng.randint(1, 4)}"] * 9]
        )

    minutes = [day * 1440 + minute for day in range(-23, -1) for minute in range(-2, 2)]
    writes = [
        cell(rng.choice(ROAD_MONITOR_IDS[:4]), rng.choice(minutes), random_value())
        for _ in range(500)
    ]
    writes += [
        cell("once", -9 * 1440, "20_1"),
        cell("0001", -40 * 1440, "bad"),
        ("19700101_0001", "0000", "30_1"),
    ]
    return [
        (None, *write)
        for write in [
            *writes,
            ("20240230_0001", "0000", "9_1"),
            ("20240210_0001", "2400", "9_1"),
        ]
    ]


def _add_write_ids(writes: list[tuple]) -> list[tuple]:
    return [(2**40 + n, *write) for n, write in enumerate(writes)]


def _make_minute_writes(rng: random.Random) -> list[tuple]:
    def make_write(monitor_id: str, minute: int, value: str | None = None) -> tuple:
        count = rng.randint(1, 6)
        simulated_value = f"{_simulate_speed(rng, monitor_id, minute) * count + rng.randrange(count)}_{count}"
        return at(minute + 1), *cell(
            monitor_id, minute, simulated_value if value is None else value
        )

    minutes = range(-170, 70)
    writes = [
        make_write(monitor_id, minute)
        for monitor_id in ROAD_MONITOR_IDS
        for minute in minutes
        if rng.random() < 0.9
    ]
    writes += [
        make_write(monitor_id, minute)
        for monitor_id in EDGE_CASE_IDS
        for minute in minutes
        if rng.random() < 0.3
    ]
    # Around midnight, one monitor is stuck at a constant speed and another has an outage.
    writes += [
        make_write("0010", minute, rng.choice(["48_2", "72_3"]))
        for minute in range(-8, 8)
    ]
    writes += [make_write("0002", minute, "0_0") for minute in range(-3, 4)]
    writes += [
        make_write("0003", minute) for minute in (-3 * 1440, -2 * 1440 - 1, -2 * 1440)
    ]
    writes += [make_write("0004", 10) for _ in range(300)]
    bad_values = [
        "",
        "93",
        "93_",
        "-9_1",
        "9.5_1",
        "1_2_3",
        " 9_1",
        "9_1\n",
        "1234567890123_1",
        "９_1",
        "5_0",
    ]
    writes += [
        make_write("0005", n, value)
        for n, value in enumerate([*bad_values, "0_4", "120_2", "007_02"])
    ]
    # Invalidate the latest minute in the log by overwriting it with a malformed value.
    writes += [make_write("0001", 500), make_write("0001", 500, "oops")]
    bad_keys = [
        "20230229_0001",
        "20241301_0001",
        "20240200_0001",
        "20240229_",
        "202402290001",
        " 20240229_0001",
        "",
    ]
    writes += [(None, key, "2300", "50_1") for key in bad_keys]
    writes += [
        (None, "20240229_0001", field, "50_1")
        for field in ["2400", "2360", "23:00", "", "930", "2300\n"]
    ]
    missing_month_cases = [
        (at(1), "2359"),
        (at(-5), "2350"),
        (None, "2351"),
        (at(1500), "2352"),
        (at(-5), "2250"),
    ]
    return writes + [
        (written_at, "020242329_0012", field, "50_1")
        for written_at, field in missing_month_cases
    ]


def _make_messages(rng: random.Random) -> list[tuple]:
    def make_message(arrival_minute: float, text: str | None) -> tuple:
        delay = rng.choices(
            [0.001, 0.5, 2, 2.001, 35, -0.1, -2, -2.001, -300, None], [30] + [1] * 9
        )[0]
        return (
            rng.choice([1, 2, 3, None]),
            None if delay is None else at(arrival_minute - delay),
            at(arrival_minute),
            text,
        )

    rows = []
    for _ in range(4000):
        monitor_id = rng.choices(
            ROAD_MONITOR_IDS[:9] + ["süd"], [3, 3, 14, 3, 3, 3, 3, 3, 3, 0.2]
        )[0]
        arrival_minute = (
            rng.randrange(-70 * 8, (30 if monitor_id == "0008" else 65) * 8) / 8
        )
        rows.append(
            make_message(
                arrival_minute,
                payload(monitor_id, _simulate_speed(rng, monitor_id, arrival_minute)),
            )
        )
    rows += [
        make_message(arrival_minute, text)
        for text in EDGE_CASE_PAYLOADS
        for arrival_minute in (-0.5, -0.25, 20)
    ]
    rows.append(
        (9, datetime(1970, 1, 1, tzinfo=timezone.utc), at(0), payload("0001", 50))
    )
    rows_with_ids = [(2**40 + n, *row) for n, row in enumerate(rows)]
    return rows_with_ids + rng.sample(rows_with_ids, 200) + [rows_with_ids[0]] * 50


def _make_uploads(rng: random.Random) -> list[tuple]:
    monitors = [3, 3, 3, 0, 12, 9999, 10000, 1234567, -1, None]
    speeds = [0, 8, 45, 999, 1000, 2**31 - 1, -1, None]
    timestamps = [at(-1), at(-0.00001), at(0), at(0.5), at(61), None]
    rows = [
        (n, rng.choice(monitors), rng.choice(speeds), rng.choice(timestamps))
        for n in range(400)
    ]
    return rows + rows[:20]


def _make_models(rng: random.Random, relations: dict[str, list | None]) -> list[tuple]:
    def make_weights(target: str) -> list[float | None]:
        return [
            rng.gauss(0, 0.02) for _ in range(18 * len(relations.get(target) or [0]))
        ]

    accuracies = [0.5, 0.7, 0.71, 0.8, 0.95, 1.0, None, math.nan]
    targets = ["0003"] * 30 + [
        "0004",
        "0005",
        "0007",
        "0008",
        "0009",
        "0010",
        "0012",
        "retired",
    ] * 3
    rows = [
        (
            target,
            at(rng.randrange(-400, 100) / 2),
            rng.choice(accuracies),
            make_weights(target),
        )
        for target in targets
    ]
    rows += [
        (target, at(55), 0.9, make_weights(target))
        for target in ["0003", "0003", "0005", "0007", "0008", "0012"]
    ]
    rows += [
        ("0003", at(-9000), 0.9, make_weights("0003")),
        ("0003", at(30) + timedelta(microseconds=1), 0.9, make_weights("0003")),
        ("0004", at(58), 0.9, [0.0] * 45 + [0.5] * 45),
        ("0006", at(-100), 0.9, make_weights("0006")),
        ("0006", at(-20), 0.9, None),
        ("0006", at(0), 0.9, [None] + make_weights("0006")[1:]),
        ("0006", at(20), 0.9, [math.nan] + make_weights("0006")[1:]),
        ("0006", at(40), 0.9, [-math.inf] + make_weights("0006")[1:]),
        ("0009", at(9000), 0.9, make_weights("0009")),
        ("0010", at(60), 0.9, []),
        ("süd", at(0), 0.9, make_weights("0003")),
        ("mute", at(0), 0.7, make_weights("mute")),
    ]
    return [
        (model_id, *row)
        for model_id, row in zip(rng.sample(range(1000), len(rows)), rows)
    ]


def _make_time_strings(rng: random.Random, count: int) -> list[str]:
    invalid = [
        "2023-02-29 10:00",
        "2024-02-29 24:00",
        "2024-2-29 23:00",
        "2024-02-29T23:00",
        "2024-02-29 23:00\n",
        "",
    ]
    minutes = [rng.randrange(-175, 80) for _ in range(count)] + [
        -2 * 1440 + 1,
        0,
        1,
        2,
        60,
        5000,
    ]
    return [f"{at(minute):%Y-%m-%d %H:%M}" for minute in minutes] + invalid


def _make_requests(rng: random.Random, targets: list[str]) -> list[tuple]:
    requests = [
        (rng.choice([*targets, "3", None]), time)
        for time in [*_make_time_strings(rng, 300), None]
    ]
    rows = [
        (n, *request)
        for n, request in enumerate(
            requests + [("0003", time) for time in _make_time_strings(rng, 150)]
        )
    ]
    return rows + rng.sample(rows, 40)


def _make_forecast_writes(rng: random.Random) -> list[tuple]:
    values = [f"{k}.0" for k in range(7)] * 3 + ["NaN", "9.0", "4", "4.5", "4.0\n", ""]
    return [
        (None, time, rng.choice(["0003", "0004", "gone"]), rng.choice(values))
        for time in _make_time_strings(rng, 900)
    ]

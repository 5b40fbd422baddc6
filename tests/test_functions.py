"""Test column expressions on edge cases. Payloads and cells are synthetic, and many are intentionally malformed."""

import json
import math
from datetime import date, datetime, timezone

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, count_if, lit

from roadcast import Recipe
from roadcast.functions import clock, scoring, speeds
from roadcast.operators import buckets, logs, messages
from roadcast.sources.stores import MinuteStore
from tests import brute_force as plain
from tests.compare import assert_rows_equal, collect_tuples
from tests.made_up import at, make_df

FEW_EXAMPLES = settings(max_examples=8, deadline=None, database=None, derandomize=True)
IDS = st.text(st.characters(exclude_categories=["Cs"]), min_size=1)


def evaluate(spark, data_type, values, expression):
    """Evaluate a column expression on each value and return the results in input order."""
    result_df = make_df(spark, enumerate(values), f"n int, x {data_type}").select(
        "n", expression(col("x"))
    )
    return [value for _, value in sorted(collect_tuples(result_df))]


def test_rejection_reason_is_first_failed_check(spark):
    reasons = {
        '{"monitor_id":"0005","speed":"045"}': None,
        '{"speed":"000","monitor_id":"0020"}': None,
        '{"monitor_id":"0005","speed":45,"lane":"2"}': None,
        '{"monitor_id":"0005","speed":"2147483647"}': None,
        None: "malformed",
        "{bad": "malformed",
        '"0005"': "malformed",
        '{"monitor_id":"0005","speed":"045"': "malformed",
        "{}": "missing_id",
        '{"monitor_id":"","speed":"x"}': "missing_id",
        '{"meta":{"monitor_id":"0005"},"speed":"045"}': "missing_id",
        '{"monitor_id":"0005","speed":null}': "missing_speed",
        '{"monitor_id":"0005","SPEED":"045"}': "missing_speed",
        '{"monitor_id":"0005","speed":""}': "bad_speed",
        '{"monitor_id":"0005","speed":-0}': "bad_speed",
        '{"monitor_id":"0005","speed":1e1}': "bad_speed",
        '{"monitor_id":"0005","speed":[45]}': "bad_speed",
        '{"monitor_id":"0005","speed":"2147483648"}': "bad_speed",
    }
    validated_df = messages.validate_messages(
        make_df(spark, zip(reasons), "payload string")
    )
    assert_rows_equal(
        validated_df.select("payload", "reason", "valid"),
        [(*case, case[1] is None) for case in reasons.items()],
    )


def test_zero_padding_does_not_truncate(spark):
    uploads_df = make_df(
        spark,
        [(1, 12, 8, at(0)), (2, 1234567, 1000, None), (3, 0, 0, None)],
        "vehicle_readings",
    )
    assert_rows_equal(
        messages.encode(uploads_df),
        [
            (1, at(0), '{"monitor_id":"0012","speed":"008"}'),
            (2, None, '{"monitor_id":"1234567","speed":"1000"}'),
            (3, None, '{"monitor_id":"0000","speed":"000"}'),
        ],
    )


@FEW_EXAMPLES
@given(
    st.lists(
        st.tuples(
            st.none() | st.integers(-2, 2**63 - 1),
            st.none() | st.integers(-2, 2**31 - 1),
        ),
        min_size=30,
    )
)
def test_uploads_round_trip_or_are_rejected(spark, readings):
    uploads_df = make_df(
        spark,
        [(n, *reading, None) for n, reading in enumerate(readings)],
        "vehicle_readings",
    )
    decoded_df = messages.decode(messages.encode(uploads_df)).select(
        col("monitor_id").cast("bigint"), "speed"
    )
    assert_rows_equal(
        decoded_df.union(
            messages.rejected_uploads(uploads_df).select("monitor_no", "speed")
        ),
        readings,
    )


@FEW_EXAMPLES
@given(
    st.lists(
        st.tuples(IDS | st.integers(0).map(str), st.integers(0, 2**31 - 1)), min_size=20
    )
)
def test_decode_ignores_json_formatting_and_extra_fields(spark, readings):
    payloads = [
        text
        for monitor_id, speed in readings
        for text in (
            json.dumps(
                {"monitor_id": monitor_id, "speed": str(speed)},
                separators=(",", ":"),
                ensure_ascii=False,
            ),
            json.dumps(
                {"speed": speed, "more": {"speed": 1}, "monitor_id": monitor_id},
                indent=2,
            ),
        )
    ]
    assert_rows_equal(
        messages.decode(make_df(spark, zip(payloads), "payload string")), readings * 2
    )


@FEW_EXAMPLES
@given(
    st.dictionaries(
        st.tuples(IDS, st.integers(-(10**8), 10**9).map(at)),
        st.tuples(st.integers(0, 10**12 - 1), st.integers(1, 10**12 - 1)),
        min_size=20,
    )
)
def test_buckets_round_trip_through_key_value_format(spark, totals):
    rows = [(*key, *value) for key, value in totals.items()]
    log_df = buckets.as_cells(make_df(spark, rows, MinuteStore.schema)).withColumn(
        "write_id", lit(1)
    )
    assert_rows_equal(logs.minute_buckets(log_df).drop("mean_speed"), rows)


def test_buckets_are_start_inclusive_and_end_exclusive(spark):
    readings = [
        ("1", at(-1), 40),
        ("1", at(-0.00002), 53),
        ("1", at(0), 63),
        ("2", at(-0.5), 0),
        ("2", None, 9),
    ]
    buckets_df = buckets.from_readings(
        make_df(spark, readings, "monitor_id string, ts timestamp, speed int"), "ts"
    )
    expected = [
        ("20240229_1", "2359", "93_2"),
        ("20240301_1", "0000", "63_1"),
        ("20240229_2", "2359", "0_1"),
    ]
    assert_rows_equal(buckets.as_cells(buckets_df), expected)


def test_date_from_number_parses_only_valid_dates(spark):
    def date_or_none(year, month, day):
        try:
            return date(year, month, day)
        except ValueError:
            return None

    months = [*range(14), 99]
    days = [0, 1, 28, 29, 30, 31, 32, 99]
    cases = [
        (year, month, day)
        for year in (0, 1, 1900, 2000, 2023, 2024, 9999)
        for month in months
        for day in days
    ]
    numbers = [year * 10_000 + month * 100 + day for year, month, day in cases]
    assert evaluate(spark, "int", numbers, clock.date_from_number) == [
        date_or_none(*case) for case in cases
    ]


def test_minutes_are_parsed_strictly(spark):
    invalid = [
        "2025-04-31 10:00",
        "2024-03-01 24:00",
        "2024-3-1 0:00",
        "2024-03-01 00:00:00",
        " 2024-03-01 00:00",
        None,
    ]
    assert evaluate(
        spark, "string", ["2024-02-29 23:59", *invalid], clock.parse_minute
    ) == [at(-1)] + [None] * len(invalid)


def test_pre_epoch_timestamps_are_floored_and_formatted(spark):
    timestamp = datetime(1969, 12, 31, 23, 59, 58, 500_000, tzinfo=timezone.utc)
    assert evaluate(spark, "timestamp", [timestamp], clock.second_digits) == [
        "19691231235958"
    ]
    assert evaluate(spark, "timestamp", [timestamp], clock.format_minute) == [
        "1969-12-31 23:59"
    ]


def test_speed_class_boundaries(spark):
    classes = {
        0: 0,
        9.99: 0,
        10: 1,
        39.99: 3,
        40: 4,
        59.99: 5,
        60: 6,
        1e12: 6,
        None: None,
    }
    assert evaluate(spark, "double", classes, speeds.speed_class) == list(
        classes.values()
    )
    assert evaluate(spark, "int", [3, 4, None], speeds.is_free_flowing) == [
        False,
        True,
        None,
    ]


def test_accuracy_threshold_is_exclusive(spark):
    passed = evaluate(
        spark, "double", [0.7000001, 0.7, math.nan, None], scoring.passes_gate
    )
    assert passed == [True, False, False, False]


@pytest.mark.parametrize("n_slots", [3, 15, 18])
def test_scores_exactly_match_summation_in_feature_order(spark, n_slots):
    rng = np.random.default_rng(n_slots)
    features = rng.normal(size=(50, n_slots)) * 1e8
    weights = rng.normal(size=6 * n_slots)
    df = make_df(
        spark, enumerate(features), "n int, features array<double>"
    ).withColumn("weights", lit(weights.tolist()))
    scored_rows = sorted(collect_tuples(df.select("n", scoring.class_scores())))
    assert [scores for _, scores in scored_rows] == plain.scores(
        features, weights
    ).tolist()


def test_ties_resolve_to_lowest_class(spark):
    cases = [
        ([0.0] * 6, 0),
        ([-0.0] * 6, 0),
        ([0.0, 2.0, 2.0, 1.0, 2.0, 0.0], 2),
        ([-1.0] * 6, 0),
        (None, None),
    ]
    df = make_df(spark, cases, "weights array<double>, expected int").withColumn(
        "features", lit([1.0])
    )
    assert all(
        actual == expected
        for actual, expected in collect_tuples(
            df.select(scoring.predicted_class(), "expected")
        )
    )


def test_train_test_ratio_holds_overall_per_target_and_per_minute(spark):
    grid_df = spark.range(40_000).selectExpr(
        "string(id % 200) AS target_id", "timestamp(id div 200 * 60) AS minute_ts"
    )
    split_df = grid_df.withColumn(
        "trains", scoring.assign_train_test_split() == "train"
    )
    for keys in ([], ["target_id"], ["minute_ts"]):
        for *_, n, n_train in collect_tuples(
            split_df.groupBy(*keys).agg(count("*"), count_if("trains"))
        ):
            assert abs(n_train - 0.7 * n) <= 2 * math.sqrt(n)
    assert (
        grid_df.filter(
            scoring.assign_train_test_split()
            != scoring.assign_train_test_split(Recipe(seed=12))
        ).count()
        > 10_000
    )


@pytest.mark.parametrize(
    "wrong", [{"lags": 0}, {"lags": 61}, {"n_classes": 1}, {"train_percent": 101}]
)
def test_recipe_rejects_invalid_parameters(wrong):
    with pytest.raises(ValueError):
        Recipe(**wrong)

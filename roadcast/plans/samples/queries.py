"""Queries that build training samples from minute buckets and monitor relations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadcast.jobs import train
from roadcast.operators import buckets, evaluation, features, relations, series
from roadcast.runtime import new_output_path
from roadcast.sources.inputs import Inputs
from roadcast.sources.tables import SnapshotTable


def validate_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each target's null, duplicate and non-reporting neighbors, and flag whether it can be trained."""
    inputs = Inputs(spark, data_dir)
    return relations.count_invalid_entries(inputs.relations, inputs.buckets)


def classify_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a speed class and free-flow flag to every observed monitor-minute."""
    return buckets.classify(Inputs(spark, data_dir).buckets).drop(
        *buckets.TOTAL_COLUMNS
    )


def lag_lead_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bucket's speed with its monitor's speeds at lags of one to three minutes and a lead of one minute."""
    mean_speeds = Inputs(spark, data_dir).buckets.drop(*buckets.TOTAL_COLUMNS)
    return series.add_offset_speeds(
        mean_speeds, speed_lag3=-3, speed_lag2=-2, speed_lag1=-1, speed_lead1=1
    )


def training_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the last hour's samples: three lagged speeds per listed monitor, labelled with the target's next class."""
    inputs = Inputs(spark, data_dir)
    return train.load_latest_samples(inputs.minutes, inputs.relations).select(
        "target_id", "minute_ts", "label", "features"
    )


def history_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store samples for the full history, for longer training runs and backtests."""
    inputs = Inputs(spark, data_dir)
    samples_table = SnapshotTable(spark, new_output_path(spark, "samples"))
    return samples_table.replace(
        features.samples(inputs.buckets, inputs.relations).drop("speed", "side")
    )


def split_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sample to the train or test set using a deterministic split of roughly 70/30."""
    inputs = Inputs(spark, data_dir)
    return features.build_labels(inputs.buckets, inputs.relations).drop("speed")


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values, mean and spread for each target's features, as used in training."""
    inputs = Inputs(spark, data_dir)
    return evaluation.slot_statistics(inputs.sample_grids, inputs.relations)

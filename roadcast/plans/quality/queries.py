"""Scoring, backtesting and auditing trained models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadcast.jobs.train import label_span
from roadcast.operators import evaluation, features, inventory, logs
from roadcast.recipe import STANDARD
from roadcast.runtime import new_output_path
from roadcast.sources.inputs import Inputs
from roadcast.sources.stores import read_buckets_for_hours
from roadcast.sources.tables import SnapshotTable

SCORED_COLUMNS = ["target_id", "minute_ts", "model_id", "label", "prediction"]


def _score_samples(inputs: Inputs) -> DataFrame:
    return evaluation.score(inputs.sample_grids, inputs.served_targets)


def score_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every historical sample with its target's current model."""
    return _score_samples(Inputs(spark, data_dir)).select(*SCORED_COLUMNS)


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each current model's accuracy since training, and whether it still meets the accuracy threshold."""
    inputs = Inputs(spark, data_dir)
    metrics = SnapshotTable(spark, new_output_path(spark, "metrics"))
    return metrics.replace(
        evaluation.accuracy_since_training(
            inputs.sample_grids, inputs.relations, inputs.current_models
        )
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each current model's confusion matrix over speed classes, with recall and precision."""
    return evaluation.confusion(_score_samples(Inputs(spark, data_dir)))


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each current model with the persistence (previous minute's class) and majority-class baselines."""
    return evaluation.compare_with_baselines(_score_samples(Inputs(spark, data_dir)))


def fill_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often forecasts change because missing values are filled with -1 in training but 60 in serving."""
    inputs = Inputs(spark, data_dir)
    return evaluation.measure_fill_skew(inputs.sample_grids, inputs.served_targets)


def point_in_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest on historical data, scoring each minute with the model that was current at the time."""
    inputs = Inputs(spark, data_dir)
    return evaluation.replay_predictions(
        inputs.sample_grids, inputs.table("trained_models"), inputs.relations
    ).select(*SCORED_COLUMNS)


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each target's model versions on the last hour, to check whether the current one is still the best."""
    inputs = Inputs(spark, data_dir)
    last_hour = label_span(inputs.minutes.latest_minute())
    grids = features.sample_grids(
        inputs.minutes.buckets(last_hour.shifted(-STANDARD.lags, 0)), inputs.relations
    )
    return evaluation.rank_versions(
        grids, last_hour, inputs.table("trained_models"), inputs.relations
    )


def verify_stored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits, missed jams and false alarms in the stored forecasts, per target."""
    inputs = Inputs(spark, data_dir)
    return evaluation.evaluate_forecasts(
        logs.stored_forecasts(inputs.table("forecast_store")), inputs.buckets
    )


def jam_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the congestion onsets and clearances that the stored forecasts predicted, per target."""
    inputs = Inputs(spark, data_dir)
    return evaluation.evaluate_congestion_transitions(
        logs.stored_forecasts(inputs.table("forecast_store")), inputs.buckets
    )


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the calibration of the current models' free-flow probabilities before they are shown to users."""
    return evaluation.calibration_curve(_score_samples(Inputs(spark, data_dir)))


def gate_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report target coverage and model quality for accuracy thresholds from 50% to 95%."""
    inputs = Inputs(spark, data_dir)
    return inventory.sweep_accuracy_thresholds(
        inputs.table("trained_models"), inputs.relations
    )


def model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which targets can be served, why the others cannot, and the request count for each."""
    inputs = Inputs(spark, data_dir)
    return inventory.coverage(
        inputs.relations,
        inputs.table("trained_models"),
        inputs.table("forecast_requests"),
    )


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each target's data drift since its current model was trained, to prioritise retraining."""
    inputs = Inputs(spark, data_dir)
    current_models = inputs.current_models
    as_of = inputs.minutes.latest_minute()
    return inventory.drift(
        read_buckets_for_hours(
            inputs.minutes, inventory.drift_hours(current_models, as_of)
        ),
        current_models,
        as_of,
    )

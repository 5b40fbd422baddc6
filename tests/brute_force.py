"""Brute-force reference implementations for library results that cannot be expressed in SQL."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping
from datetime import datetime, timedelta
from functools import cache

import numpy as np
import pandas as pd

from tests.compare import run_sql_definition, collect_tuples, run_sql

MINUTE = timedelta(minutes=1)


@cache
def relations(data_dir: str) -> dict[str, list]:
    return {
        target: related_ids or []
        for target, related_ids in collect_tuples(
            run_sql("FROM monitor_relations", data_dir)
        )
    }


@cache
def buckets(data_dir: str) -> pd.DataFrame:
    return run_sql_definition("import_minute_store", data_dir).to_pandas()


@cache
def speeds(data_dir: str) -> dict[tuple[str, datetime], float]:
    return {
        (monitor_id, minute): speed
        for monitor_id, minute, speed in collect_tuples(
            run_sql_definition("mean_speed", data_dir)
        )
    }


@cache
def samples(data_dir: str) -> pd.DataFrame:
    """Return all samples with their split (``side``), the target's ``speed`` and their ``age`` in minutes."""
    df = (
        run_sql_definition("history_samples", data_dir)
        .to_pandas()
        .merge(run_sql_definition("split_samples", data_dir).to_pandas())
    )
    df["speed"] = [speeds(data_dir)[key] for key in zip(df.target_id, df.minute_ts)]
    df["age"] = (buckets(data_dir).minute_ts.max() - df.minute_ts) // MINUTE
    return df


@cache
def served_weights(data_dir: str) -> dict[str, list[float]]:
    usable_ids = {
        model_id
        for _, model_id, is_usable in collect_tuples(
            run_sql_definition("current_model", data_dir)
        )
        if is_usable
    }
    models = collect_tuples(
        run_sql("SELECT model_id, target_id, weights FROM trained_models", data_dir)
    )
    return {
        target: weights
        for model_id, target, weights in models
        if model_id in usable_ids
    }


def load_network_graph(data_dir: str) -> dict[str, set[str]]:
    related_by_target = relations(data_dir)
    return build_adjacency(
        (target, monitor_id)
        for target in related_by_target
        for monitor_id in [target, *related_by_target[target]]
        if monitor_id is not None
    )


def build_adjacency(edges: Iterable[tuple]) -> dict[Hashable, set]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    return dict(adjacency)


def hop_distances(
    adjacency: Mapping[Hashable, set], start: Hashable
) -> dict[Hashable, int]:
    hops, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in adjacency[node] - hops.keys():
            hops[neighbor] = hops[node] + 1
            queue.append(neighbor)
    return hops


def connected_components(adjacency: Mapping[Hashable, set]) -> list[set]:
    components, visited = [], set()
    for node in adjacency:
        if node not in visited:
            components.append(set(hop_distances(adjacency, node)))
            visited |= components[-1]
    return components


def vector(
    speed_lookup: Mapping[tuple, float], monitor_ids: list, minute: datetime
) -> list[float]:
    return [
        speed_lookup.get((monitor_id, minute - lag * MINUTE), 60.0)
        for lag in (3, 2, 1)
        for monitor_id in monitor_ids
    ]


def design_matrix(df: pd.DataFrame, intercept: bool = False) -> np.ndarray:
    x = np.stack(df.features.to_list())
    return np.column_stack([x, np.ones(len(x))]) if intercept else x


def scores(x: np.ndarray, weights: Iterable[float]) -> np.ndarray:
    """Compute class scores, summing the terms strictly in feature order."""
    weight_matrix = np.reshape(weights, (-1, x.shape[1]))
    return np.column_stack(
        [np.zeros(len(x)), np.cumsum(x[:, None, :] * weight_matrix, axis=2)[:, :, -1]]
    )


def predict(features: list[float], weights: list[float]) -> int:
    return int(scores(np.array([features]), weights).argmax())


def accuracy(x: np.ndarray, labels: Iterable[int], weights: Iterable[float]) -> float:
    return float(np.mean(scores(x, weights).argmax(axis=1) == np.asarray(labels)))


def log_loss(x: np.ndarray, labels: Iterable[int], weights: Iterable[float]) -> float:
    class_scores = scores(x, weights)
    return float(
        np.mean(
            np.logaddexp.reduce(class_scores, axis=1)
            - class_scores[np.arange(len(x)), labels]
        )
    )


def min_log_loss(x: np.ndarray, labels: Iterable[int], n_classes: int = 7) -> float:
    return log_loss(x, labels, fit(x, labels, n_classes))


def fit(x: np.ndarray, labels: Iterable[int], n_classes: int = 7) -> np.ndarray:
    """Fit weights with BFGS on whitened features, a different solver from the library's and run for much longer."""
    _, singular_values, axes = np.linalg.svd(x, full_matrices=False)
    rank_mask = singular_values > 1e-12 * singular_values[0]
    whitening = axes[rank_mask].T / singular_values[rank_mask] * np.sqrt(len(x))
    z = x @ whitening
    one_hot = np.eye(n_classes)[np.asarray(labels)]

    def compute_loss_and_gradient(w: np.ndarray) -> tuple[float, np.ndarray]:
        logits = z @ w.reshape(z.shape[1], n_classes)
        log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
        return -(one_hot * log_probs).sum() / len(z), (
            z.T @ (np.exp(log_probs) - one_hot)
        ).ravel() / len(z)

    w = np.zeros(z.shape[1] * n_classes)
    inv_hessian, (loss, gradient) = np.eye(len(w)) * 10, compute_loss_and_gradient(w)
    for _ in range(500):
        step = -inv_hessian @ gradient
        while (trial := compute_loss_and_gradient(w + step))[0] > loss and np.abs(
            step
        ).max() > 1e-12:
            step /= 2
        grad_diff = trial[1] - gradient
        w, (loss, gradient) = w + step, trial
        curvature = step @ grad_diff
        inv_hessian_grad_diff = inv_hessian @ grad_diff
        if loss < 1e-3 or curvature < 1e-9:
            break
        inv_hessian += (
            np.outer(
                step,
                (1 + grad_diff @ inv_hessian_grad_diff / curvature) * step
                - inv_hessian_grad_diff,
            )
            / curvature
        )
        inv_hessian -= np.outer(inv_hessian_grad_diff, step) / curvature
    weight_matrix = (whitening @ w.reshape(-1, n_classes)).T
    return weight_matrix[1:] - weight_matrix[0]

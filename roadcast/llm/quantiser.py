"""An inverted file index with product-quantised residuals (IVF-PQ) for range search (Jegou, Douze and Schmid, 2011)."""

from __future__ import annotations

import math

import numpy as np

SUBSPACE_DIMENSIONS = 4
CODEWORDS = 256
_KMEANS_ITERATIONS = 8
_POINTS_PER_CENTRE = 16
_ROWS_PER_BATCH = 2048
# Allows for float32 rounding error in distances.
_TOLERANCE = 1e-3


class Quantiser:
    """An IVF-PQ quantiser with coarse centres, one codebook per residual subspace, and a probe margin (``reach``).

    Fitted on unit vectors. The quality of the centres and codebooks affects only speed: the probe margin is calibrated
    against the fitted centres, and each code is stored with its reconstruction error.
    """

    def __init__(
        self, sample: np.ndarray, n_vectors: int, min_cosine: float, recall: float
    ) -> None:
        rng = np.random.default_rng(0)
        sample = sample.astype(np.float32)
        self.radius = math.sqrt(2 - 2 * min_cosine)
        self.core_cosine = math.cos(math.acos(min_cosine) / 2) + _TOLERANCE**3

        # Keep one seed per cluster of near-duplicates. Otherwise each member would have to probe several centres.
        seeds = sample[
            : max(1, min(math.isqrt(n_vectors), len(sample) // _POINTS_PER_CENTRE))
        ]
        self.centres = _fit_kmeans(
            sample, seeds[~np.tril(seeds @ seeds.T >= min_cosine, -1).any(axis=1)]
        )

        train_set = sample[-CODEWORDS * _POINTS_PER_CENTRE :]
        residuals = _split_subspaces(
            train_set - self.centres[_find_nearest_centres(train_set, self.centres)]
        )
        self.codebooks = np.stack(
            [_fit_kmeans(subvecs, subvecs[-CODEWORDS:]) for subvecs in residuals]
        )
        self.reach = self._sufficient_reach(
            train_set, _rotate_to_cosine(train_set, min_cosine, rng), recall
        )

    def encode(
        self, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's inverted list id, PQ code, reconstruction error and mask of lists to probe.

        *Core* vectors, within half the threshold angle of their centre, do not probe their own list. They all match
        each other by the triangle inequality, and the list's other members find them when probing.
        """
        margins = self._detours(vectors.astype(np.float32))
        list_ids = margins.argmin(axis=1)
        probe_mask = margins <= self.reach
        centres = self.centres[list_ids].astype(np.float64)
        is_core = (vectors * centres).sum(axis=1) > self.core_cosine * np.linalg.norm(
            centres, axis=1
        )
        probe_mask[is_core, list_ids[is_core]] = False

        residuals = _split_subspaces((vectors - centres).astype(np.float32))
        codes = np.stack(
            [
                _find_nearest_centres(subvecs, codebook)
                for subvecs, codebook in zip(residuals, self.codebooks)
            ]
        )
        errors = residuals - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return (
            list_ids,
            codes.T.astype(np.uint8),
            np.sqrt((errors**2).sum(axis=(0, 2))),
            probe_mask,
        )

    def candidates(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray, errors: np.ndarray
    ) -> np.ndarray:
        """Return a mask of a list's encoded vectors (rows) that may be within the radius of each query (columns).

        Uses asymmetric distance computation: queries are not quantised, and distances are summed from per-subspace
        query-to-codeword lookup tables. Adding the reconstruction error to the radius prevents false negatives.
        """
        residuals = _split_subspaces(queries.astype(np.float32) - self.centres[list_id])
        distances = np.zeros((len(codes), len(queries)), np.float32)
        for subvecs, codebook, codeword_ids in zip(residuals, self.codebooks, codes.T):
            distances += _squared_distances(codebook, subvecs)[codeword_ids]
        return distances <= ((self.radius + errors) ** 2 + _TOLERANCE)[:, None]

    def _detours(self, vectors: np.ndarray) -> np.ndarray:
        """Return the squared distance to each centre minus the squared distance to the nearest centre."""
        distances = _squared_distances(vectors, self.centres)
        return distances - distances.min(axis=1, keepdims=True)

    def _sufficient_reach(
        self, left: np.ndarray, right: np.ndarray, recall: float
    ) -> float:
        """Return the smallest probe margin that achieves ``recall`` on the given pairs.

        A pair is found if either vector probes the other's list.
        """
        left_margins = self._detours(left)
        right_margins = self._detours(right)
        rows = np.arange(len(left))
        required = np.minimum(
            left_margins[rows, right_margins.argmin(axis=1)],
            right_margins[rows, left_margins.argmin(axis=1)],
        )
        return float(np.quantile(required, recall, method="higher")) + _TOLERANCE


def _rotate_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Generate worst-case neighbours by rotating each vector to exactly ``cosine`` in a direction drawn from the data."""
    directions = (
        rng.permutation(vectors)
        - rng.permutation(vectors)
        + rng.normal(0, _TOLERANCE, vectors.shape)
    )
    directions -= vectors * (directions * vectors).sum(axis=1, keepdims=True)
    directions /= np.maximum(
        np.linalg.norm(directions, axis=1, keepdims=True), np.finfo(np.float32).tiny
    )
    return (cosine * vectors + math.sqrt(1 - cosine**2) * directions).astype(np.float32)


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    """Split vectors into a (subspace, vector, dimension) array, zero-padding the last subspace."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % SUBSPACE_DIMENSIONS)))
    return np.ascontiguousarray(
        padded.reshape(len(vectors), -1, SUBSPACE_DIMENSIONS).swapaxes(0, 1)
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    distances = left @ (-2 * right.T)
    distances += (right**2).sum(axis=1)
    distances += (left**2).sum(axis=1, keepdims=True)
    return distances


def _find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    batches = np.split(points, range(_ROWS_PER_BATCH, len(points), _ROWS_PER_BATCH))
    return np.concatenate(
        [_squared_distances(batch, centres).argmin(axis=1) for batch in batches]
    )


def _fit_kmeans(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    for _ in range(_KMEANS_ITERATIONS):
        labels = _find_nearest_centres(points, centres)
        sizes = np.bincount(labels, minlength=len(centres))[:, None]
        sums = np.stack(
            [np.bincount(labels, column, len(centres)) for column in points.T], axis=1
        )
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres).astype(
            np.float32
        )
    return centres

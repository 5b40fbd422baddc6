"""A Bloom filter over word windows (n-grams), used to filter out most documents before exact matching."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col
from xxhash import xxh3_64_intdigest

from roadcast.llm.batches import make_arrow_udf, map_texts, mix64

MAX_BYTES = 2**25
_N_PROBES = 8
_CELLS_SCHEMA = pa.schema({"cell": pa.int32(), "bits": pa.int64()})
# An arbitrary odd base for the polynomial window hash.
_HASH_BASE = np.uint64(0xE7037ED1A0B428DB)


def build_window_bloom_filter(
    items: DataFrame,
    tokenize: Callable[[bytes], list[bytes]],
    window_size: int,
    n_bytes: int,
) -> Callable[[Column], Column]:
    """Build a Bloom filter and return a UDF that tests whether a text may share a window with any item's ``text``.

    A window is ``window_size`` consecutive words, or the whole item if it is shorter. The filter uses ``n_bytes``,
    capped at ``MAX_BYTES``. At four bytes per window, the false positive rate is one in 170,000 windows. A smaller
    filter gives more false positives, but never false negatives.
    """
    n_cells, items = min(n_bytes, MAX_BYTES) // 8 + 1, items.select(
        col("text").cast("binary")
    )

    def hash_words(texts: pa.Array) -> list[np.ndarray]:
        return [
            np.fromiter(map(xxh3_64_intdigest, tokenize(text)), np.uint64)
            for text in texts.to_pylist()
        ]

    def generate_bit_masks(batch: pa.RecordBatch) -> Iterator[list]:
        hashes = np.concatenate(
            [
                _hash_word_windows(item, min(window_size, len(item)))
                for item in hash_words(batch["text"])
            ]
        )
        for _ in range(_N_PROBES):
            hashes, cells, bits = _next_probe(hashes, n_cells)
            yield [cells, bits.view(np.int64)]

    cell_masks = (
        map_texts(items, generate_bit_masks, _CELLS_SCHEMA)
        .groupBy("cell")
        .agg(bit_or("bits").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(n_cells, np.int64)
    bitset[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    broadcast_bitset = items.sparkSession.sparkContext.broadcast(bitset.view(np.uint64))

    size_udf = make_arrow_udf(
        lambda texts: [min(window_size, len(item)) for item in hash_words(texts)],
        pa.int32(),
    )
    sizes = [
        size for (size,) in items.select(size_udf("text")).distinct().collect() if size
    ]
    return make_arrow_udf(
        lambda texts: _probe_bloom_filter(
            broadcast_bitset.value, sizes, hash_words(texts)
        ),
        pa.bool_(),
    )


def _probe_bloom_filter(
    bitset: np.ndarray, window_sizes: list[int], texts: list[np.ndarray]
) -> np.ndarray:
    """Return a mask of the texts that may have a window in the filter.

    Texts are concatenated and probed together. A window that crosses a text boundary is at worst a false positive.
    """
    words = np.concatenate(texts)
    ends = np.cumsum([len(text) for text in texts])
    has_hit = np.zeros(len(texts), bool)
    for size in window_sizes:
        hashes = _hash_word_windows(words, size)
        starts = np.arange(len(hashes))
        for _ in range(_N_PROBES):
            hashes, cells, bits = _next_probe(hashes, len(bitset))
            is_set = bitset[cells] & bits != 0
            hashes, starts = hashes[is_set], starts[is_set]
        has_hit[np.searchsorted(ends, starts, "right")] = True
    return has_hit


def _hash_word_windows(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the polynomial hash of every window of ``window_size`` consecutive words."""
    window_hashes = word_hashes
    for offset in range(1, window_size):
        window_hashes = window_hashes[:-1] * _HASH_BASE + word_hashes[offset:]
    return window_hashes


def _next_probe(
    hashes: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rehash and return the new hashes with their cell indices and bit masks."""
    hashes = mix64(hashes)
    return (
        hashes,
        ((hashes >> 32) * n_cells >> 32).astype(np.int32),
        np.uint64(1) << (hashes & 63),
    )

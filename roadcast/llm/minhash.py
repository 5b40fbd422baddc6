"""Find near-duplicate documents with MinHash LSH, filtering candidates by odd sketch and verifying by exact Jaccard.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per MinHash sample. Samples shared by two documents
cancel in the XOR of their sketches, so its popcount reflects only the few samples that differ.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    first,
    least,
    lit,
    monotonically_increasing_id,
    struct,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from roadcast.llm.batches import make_arrow_udf, map_texts, pack_texts, mix64
from roadcast.llm.linking import link_within_groups
from roadcast.llm.tables import (
    KEY,
    join_on_document_key,
    document_key,
    salted_join,
    find_rows_with_duplicate_keys,
    stage,
    text_bytes,
)

N_SAMPLES = 252
SKETCH_BITS = 1024
# Tolerances for a pair exactly at the threshold: the maximum probability of sharing no LSH band, and the number of
# standard deviations by which its sketch estimate may fall below the threshold.
BAND_MISS_RATE = 1e-5
SKETCH_DEVIATIONS = 5

_SHINGLES_PER_BATCH = 1024
_SHINGLES_PER_TILE_SLOT = 2048
_SIGNATURES_SCHEMA = pa.schema(
    {
        **dict.fromkeys([*KEY, "doc_id", "n_shingles"], pa.int64()),
        "digest": pa.binary(),
        "sketch": pa.binary(),
        "bands": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criteria: a Jaccard similarity of at least ``percent`` on shingles of ``shingle_words`` words."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "shingles need a word, and odd sketches a similarity from 50 to 100 percent"
            )

    @property
    def band_size(self) -> int:
        """The largest number of samples per band that satisfies ``BAND_MISS_RATE``, minimising false positives."""
        miss_rates = {
            size: (1 - (self.percent / 100) ** size) ** (N_SAMPLES // size)
            for size in range(1, N_SAMPLES + 1)
        }
        return max(size for size, rate in miss_rates.items() if rate <= BAND_MISS_RATE)

    @property
    def least_estimate(self) -> float:
        """The minimum accepted sketch estimate: the threshold minus a margin for sampling noise and bit collisions."""
        threshold = self.percent / 100
        variance = (
            threshold * (1 - threshold) / N_SAMPLES
            + 2 * (1 - threshold) ** 2 / SKETCH_BITS
        )
        return threshold - SKETCH_DEVIATIONS * math.sqrt(variance)


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), tile_size: int = 512
) -> DataFrame:
    """Cluster documents into connected components of near duplicates.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than the shingle size forms a single
    shingle. Null or blank text has no shingles and matches nothing. Text length is unlimited. A null ``doc_id`` sorts
    last, and different texts with the same id are ordered by hash. Rows with the same id and text are returned once.
    Other columns are ignored, and empty input yields empty output.

    Identical shingle sets are deduplicated first. LSH buckets and sketches produce candidate clusters without
    shuffling any text. Only the members of those clusters are shingled again, to verify every edge that is used.

    Args:
        tile_size: Approximate maximum documents per shard of a bucket or cluster; a task compares two shards at a time.

    Returns:
        ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's smallest id), and ``kept`` (true for the cluster's
        first document).
    """
    return _cluster_documents(docs, similarity, tile_size).drop(*KEY)


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), tile_size: int = 512
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` marks as ``kept``, with their original columns."""
    return join_on_document_key(
        docs,
        _cluster_documents(docs, similarity, tile_size)
        .filter(~col("kept"))
        .select(*KEY),
        "left_anti",
    )


def _cluster_documents(
    docs: DataFrame, similarity: Similarity, tile_size: int
) -> DataFrame:
    texts = docs.select(*document_key(), col("doc_id").cast("long"), text_bytes())
    signatures = stage(
        map_texts(texts, partial(_compute_signatures, similarity), _SIGNATURES_SCHEMA)
    )
    first_doc = F.min(struct(*KEY, "doc_id")).alias("first")
    signature_aggs = [
        first(name).alias(name) for name in ("n_shingles", "sketch", "bands")
    ]
    distinct_signatures = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(first_doc, *signature_aggs)
    )
    nodes = stage(distinct_signatures.withColumn("node", monotonically_increasing_id()))

    buckets = nodes.select(
        explode("bands").alias("group"), "node", lit(1).alias("weight")
    )
    candidates = link_within_groups(
        buckets,
        nodes.select("node", "sketch"),
        partial(_make_sketch_matcher, similarity),
        tile_size,
    )
    components = _verify_candidates(
        docs, nodes.join(candidates, "node"), similarity, tile_size
    )

    linked_nodes = nodes.select("node", "first").join(components, "node")
    canonical_by_node = find_rows_with_duplicate_keys(
        linked_nodes, "component", ["node"], F.min("first").alias("leader")
    ).select("node", "leader")
    canonical_by_digest = nodes.join(canonical_by_node, "node", "left").select(
        "digest", coalesce("leader", "first").alias("leader")
    )
    clustered_docs = salted_join(
        signatures.drop("sketch", "bands").distinct(),
        canonical_by_digest,
        "digest",
        KEY,
        "left",
    )
    current_doc = struct(*KEY, "doc_id")
    canonical_doc = coalesce("leader", current_doc)
    return clustered_docs.select(
        *KEY,
        "doc_id",
        "n_shingles",
        canonical_doc["doc_id"].alias("component_id"),
        (canonical_doc == current_doc).alias("kept"),
    )


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, similarity: Similarity, tile_size: int
) -> DataFrame:
    """Split candidate clusters into connected components using the exact Jaccard similarity of their shingle sets."""

    def shingle_texts(texts: pa.Array) -> list[bytes]:
        return [
            hash_shingles(text, similarity.shingle_words).tobytes()
            for text in texts.to_pylist()
        ]

    weight = least(
        ceil(col("n_shingles") / _SHINGLES_PER_TILE_SLOT), lit(tile_size)
    ).alias("weight")
    candidate_nodes = candidates.select(
        "first.doc",
        "first.version",
        col("component").alias("group"),
        "node",
        weight,
        "sketch",
    )
    texts = join_on_document_key(
        docs.select("doc_id", "text"), candidate_nodes, "inner"
    )
    shingles = make_arrow_udf(shingle_texts, pa.binary())(text_bytes()).alias(
        "shingles"
    )
    shingle_sets = stage(texts.select("group", "node", "weight", "sketch", shingles))
    members = shingle_sets.select("group", "node", "weight")
    items = shingle_sets.select("node", "sketch", "shingles")
    return link_within_groups(
        members, items, partial(_make_jaccard_matcher, similarity), tile_size
    )


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    shingles = word_hashes
    for offset in range(1, min(shingle_words, len(word_hashes))):
        shingles = mix64(shingles[:-1]) + word_hashes[offset:]
    shingles.sort()
    return (
        shingles[np.append(True, shingles[1:] != shingles[:-1])]
        if len(shingles)
        else shingles
    )


def compute_minhash_samples(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return ``N_SAMPLES`` MinHash values per set. Each encodes a permutation's index and its minimum shingle hash."""
    multipliers = mix64(np.arange(N_SAMPLES)).astype(np.uint32) | 1
    minima = np.full((len(shingle_sets), N_SAMPLES), 2**32 - 1, np.uint32)
    for row_minima, shingles in zip(minima, shingle_sets):
        odd_hashes = (shingles >> 32).astype(np.uint32) | 1
        for start in range(0, len(odd_hashes), _SHINGLES_PER_BATCH):
            np.minimum(
                row_minima,
                (
                    odd_hashes[start : start + _SHINGLES_PER_BATCH, None] * multipliers
                ).min(axis=0),
                out=row_minima,
            )
    return mix64(np.arange(N_SAMPLES) << 32 | minima)


def compute_odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Return one sketch per row, packed into 64-bit words. A bit is set if an odd number of samples hash to it."""
    bit_indices = np.arange(len(samples))[:, None] * SKETCH_BITS + (
        samples % SKETCH_BITS
    ).astype(np.int64)
    parities = (
        np.bincount(bit_indices.ravel(), minlength=len(samples) * SKETCH_BITS).astype(
            np.uint8
        )
        & 1
    )
    return np.packbits(parities).view(np.uint64).reshape(len(samples), -1)


def estimate_similarity(sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
    hamming_fraction = (
        np.bitwise_count(sketch ^ other_sketches).sum(axis=-1) / SKETCH_BITS
    )
    return 1 + SKETCH_BITS / (4 * N_SAMPLES) * np.log(
        np.maximum(1 - 2 * hamming_fraction, 1 / SKETCH_BITS)
    )


def _compute_signatures(similarity: Similarity, docs: pa.RecordBatch) -> Iterator[list]:
    shingle_sets = [
        hash_shingles(text, similarity.shingle_words)
        for text in docs["text"].to_pylist()
    ]
    samples = compute_minhash_samples(shingle_sets)
    band_size = similarity.band_size
    bands = (
        samples[:, : N_SAMPLES // band_size * band_size]
        .reshape(len(shingle_sets), -1, band_size)
        .sum(axis=2)
        .view(np.int64)
    )
    yield [
        *docs.select([*KEY, "doc_id"]).columns,
        [len(shingles) for shingles in shingle_sets],
        [xxh3_128_digest(shingles) for shingles in shingle_sets],
        [sketch.tobytes() for sketch in compute_odd_sketches(samples)],
        list(bands),
    ]


def _make_sketch_matcher(
    similarity: Similarity, block: pa.RecordBatch
) -> Callable[[int, np.ndarray], np.ndarray]:
    sketches = pack_texts(block["sketch"])[0].view(np.uint64).reshape(len(block), -1)
    min_estimate = similarity.least_estimate
    return lambda row, candidates: candidates[
        estimate_similarity(sketches[row], sketches[candidates]) >= min_estimate
    ]


def _make_jaccard_matcher(
    similarity: Similarity, block: pa.RecordBatch
) -> Callable[[int, np.ndarray], np.ndarray]:
    filter_by_sketch = _make_sketch_matcher(similarity, block)
    data, offsets = pack_texts(block["shingles"])
    shingle_sets = np.split(data.view(np.uint64), offsets[1:-1] // 8)

    def meets_threshold(left: np.ndarray, right: np.ndarray) -> bool:
        merged = np.sort(np.concatenate([left, right]), kind="stable")
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return 100 * intersection_size >= similarity.percent * (
            len(merged) - intersection_size
        )

    def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
        return np.array(
            [
                i
                for i in filter_by_sketch(row, candidates)
                if meets_threshold(shingle_sets[row], shingle_sets[i])
            ],
            np.int64,
        )

    return find_matches

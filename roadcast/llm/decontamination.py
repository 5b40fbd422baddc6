"""Detect benchmark contamination in documents by n-gram matching with an Aho-Corasick automaton."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import zip_longest

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    struct,
)

from roadcast.llm.batches import make_arrow_udf
from roadcast.llm.sieve import build_window_bloom_filter
from roadcast.llm.tables import (
    KEY,
    join_on_document_key,
    document_key,
    filter_without_pushdown,
    stage,
    valid_text,
)

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALIZATION_TABLE = bytes(
    byte if WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

_SPAN_TYPE = pa.struct(
    dict.fromkeys(["first_word", "end_word", "start", "end"], pa.int64())
)
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "hit_spans": pa.list_(_SPAN_TYPE),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = 2**19,
) -> DataFrame:
    """Annotate each document with the word spans that match an n-gram from a benchmark item.

    Matching ignores ASCII case and word separators. An n-gram is ``window`` consecutive words from one field of an
    item, such as its question or answer. A shorter field with at least one word is treated as a single n-gram.

    A single automaton holds all n-grams and scans each text once, without a shuffle. It uses up to 800 bytes of worker
    memory per benchmark byte, so a benchmark larger than ``automaton_bytes`` is split into shards of about that size.
    The corpus is then read twice, regardless of shard count: a Bloom filter (no false negatives) selects candidate
    documents, and the additional automata scan only those. Sharding does not change the result.

    Null or empty texts and fields have no words, and text length is unlimited. Every row gets a result, including
    duplicates. Items sharing an ID are listed once, and items with a null ID match but are not listed. An empty
    benchmark matches nothing, and empty input produces empty output.

    Returns:
        The documents with ``n_words``, ``n_hit``, ``item_ids`` (sorted strings) and ``hit_spans``: the maximal spans
        of matched words, each given as word offsets and as code point offsets into the original text.
    """
    text = explode(array(*map(valid_text, fields))).alias("text")
    items = (
        benchmark.select(col("item_id").cast("string"), text)
        .filter("text != ''")
        .distinct()
    )
    n_bytes = items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[
        0
    ]
    n_shards = math.ceil((n_bytes or 1) / automaton_bytes)

    def scan_shard(shard: int, *prior_result_columns: str) -> Column:
        shard_items = items.filter(
            pmod(F.hash("item_id", "text"), lit(n_shards)) == shard
        )
        return _make_scan_udf(shard_items.collect(), window)(
            valid_text().cast("binary"), *prior_result_columns
        )

    def find_shard_hits(shard: int, candidates: DataFrame) -> DataFrame:
        results = candidates.select(*document_key(), scan_shard(shard).alias("found"))
        return stage(
            results.select(
                *KEY,
                filter_without_pushdown(col("found.n_hit") > 0, "found").alias("found"),
            )
        )

    # Store the result struct in hit_spans, which is overwritten at the end, to avoid a temporary column.
    if n_shards == 1:
        scanned = docs.withColumn("hit_spans", scan_shard(0))
    else:
        is_candidate = build_window_bloom_filter(items, _split_words, window, n_bytes)(
            valid_text().cast("binary")
        )
        candidates = stage(docs.select("doc_id", "text").filter(is_candidate))
        hits = reduce(
            DataFrame.union,
            (find_shard_hits(shard, candidates) for shard in range(1, n_shards)),
        )
        prior_results = hits.groupBy(*KEY).agg(collect_set("found").alias("hit_spans"))
        scanned = join_on_document_key(docs, prior_results, once=False).withColumn(
            "hit_spans", scan_shard(0, "hit_spans")
        )
    return scanned.withColumns(
        {field.name: col("hit_spans")[field.name] for field in _SCAN_RESULT_TYPE}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: object
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving the input columns."""
    wrapped_docs = docs.select("doc_id", "text", struct("*").alias("row"))
    return (
        find_contamination(wrapped_docs, benchmark, **options)
        .filter("n_hit = 0")
        .select("row.*")
    )


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _to_match_string(words: list[bytes]) -> str:
    """Join words into a string with one character per byte, padded with spaces so matches align to word boundaries."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _make_scan_udf(items: list[Row], window: int) -> Callable[..., Column]:
    """Create a UDF that scans a text and merges any results from other shards. Each task builds the automaton once."""
    items = [(item_id, text.encode()) for item_id, text in items]
    automaton_cache: list[ahocorasick.Automaton] = []

    def scan(texts: pa.Array, prior_results: pa.Array | None = None) -> list[tuple]:
        if not automaton_cache:
            automaton_cache.append(_build_automaton(items, window))
        rows = zip_longest(
            texts.to_pylist(),
            [] if prior_results is None else prior_results.to_pylist(),
        )
        return [
            _scan_text(automaton_cache[0], text, prior or []) for text, prior in rows
        ]

    return make_arrow_udf(scan, _SCAN_RESULT_TYPE)


def _build_automaton(
    items: list[tuple[str | None, bytes]], window: int
) -> ahocorasick.Automaton:
    item_ids_by_pattern = defaultdict(set)
    for item_id, text in items:
        words = _split_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_pattern[_to_match_string(words[start : start + window])].add(
                item_id
            )
    automaton = ahocorasick.Automaton()
    for pattern, item_ids in item_ids_by_pattern.items():
        automaton.add_word(
            pattern, (pattern.count(" ") - 1, frozenset(item_ids - {None}))
        )
    automaton.make_automaton()
    return automaton


def _scan_text(
    automaton: ahocorasick.Automaton, text: bytes, prior_results: list[dict]
) -> tuple:
    words = _split_words(text)
    match_string = _to_match_string(words)
    hit_ranges = [
        (span["first_word"], span["end_word"])
        for result in prior_results
        for span in result["hit_spans"]
    ]
    item_id_sets = {frozenset(result["item_ids"]) for result in prior_results}
    prev_match_end = end_word = 0
    for match_end, (n_words, item_ids) in (
        automaton.iter(match_string) if len(automaton) else ()
    ):
        end_word += match_string.count(" ", prev_match_end, match_end)
        prev_match_end = match_end
        hit_ranges.append((end_word - n_words, end_word))
        item_id_sets.add(item_ids)
    if not hit_ranges:
        return len(words), 0, [], []

    is_hit = np.zeros(len(words), bool)
    for start, end in hit_ranges:
        is_hit[start:end] = True
    merged_ranges = (
        np.flatnonzero(np.diff(is_hit, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )
    word_offsets = [word.span() for word in WORD_PATTERN.finditer(text.decode())]
    spans = [
        (start, end, word_offsets[start][0], word_offsets[end - 1][1])
        for start, end in merged_ranges
    ]
    return (
        len(words),
        int(is_hit.sum()),
        sorted(frozenset().union(*item_id_sets)),
        spans,
    )

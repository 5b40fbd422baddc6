"""Exact substring deduplication with a partitioned suffix array, keeping the first occurrence in the corpus.

A *window* is the first ``length`` bytes of a suffix, and its *anchor* (minimizer) is its short substring with the
smallest hash. Equal windows have equal anchors, so partitioning suffixes by anchor puts all matches in the same task's
suffix array. Adjacent windows usually share an anchor and are shuffled together as one *span* of text.
Hashes are used only for partitioning: every match is found by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    collect_set,
    flatten,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from roadcast.llm.batches import (
    make_arrow_udf,
    map_groups,
    map_texts,
    pack_texts,
    mix64,
)
from roadcast.llm.suffixes import longest_previous_factors
from roadcast.llm.tables import (
    KEY,
    join_on_document_key,
    document_key,
    find_rows_with_duplicate_keys,
    stage,
    text_bytes,
)

_SPAN_FIELDS = dict.fromkeys([*KEY, "start", "end"], pa.int64())
_ANCHORED_SPANS_SCHEMA = pa.schema({**_SPAN_FIELDS, "anchor": pa.int64()})
_GROUPED_SPANS_SCHEMA = pa.schema(
    {**_SPAN_FIELDS, "group": pa.int32(), "is_split": pa.bool_(), "text": pa.binary()}
)
_DETECTED_SPANS_SCHEMA = pa.schema({**_SPAN_FIELDS, "text": pa.binary()})
_DEDUP_RESULT_TYPE = pa.struct(
    {
        "kept_bytes": pa.binary(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_WINDOWS_PER_BATCH = 2**15
_SPANS_PER_BATCH = 512


def dedup_substrings(
    docs: DataFrame, length: int = 100, group_size: int = 4096
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``length``-byte substring that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id`` (nulls last), then by byte offset. Matches may overlap but never cross
    documents, and all are evaluated against the original input. Different texts with the same id are ordered by hash,
    and rows with the same id and text are deduplicated. Null text is treated as empty, texts may have any length, and
    empty input returns an empty DataFrame.

    Args:
        group_size: Approximate maximum number of spans per anchor that a task sorts together. Must be at least 8.

    Returns:
        The documents with ``kept_bytes``, which may contain partial characters, and the maximal ``removed_spans``.
    """
    if length < 1 or group_size < 8:
        raise ValueError("length must be at least 1 and group_size at least 8")
    detected = _detect_repeats(_find_candidate_spans(docs, length, group_size), length)
    pass_results = [detected]
    while not (unresolved := detected.filter("text IS NOT NULL")).isEmpty():
        windows = _group_spans_by_anchor(
            unresolved.withColumn("anchor", xxhash64("text")), group_size
        )
        pass_results.append(detected := _detect_repeats(windows, length))

    repeated = reduce(DataFrame.union, pass_results).filter("text IS NULL")
    spans = repeated.groupBy(*KEY).agg(
        collect_list(array("start", "end")).alias("removed_spans")
    )
    dedup_result = make_arrow_udf(_remove_spans, _DEDUP_RESULT_TYPE)(
        text_bytes(), flatten("removed_spans")
    )
    deduplicated = join_on_document_key(docs, spans).withColumn(
        "removed_spans", dedup_result
    )
    return deduplicated.withColumns(
        {field.name: col("removed_spans")[field.name] for field in _DEDUP_RESULT_TYPE}
    )


def _find_candidate_spans(docs: DataFrame, length: int, group_size: int) -> DataFrame:
    """Return the spans that may contain a repeated window, with their text. Other spans need no further shuffling."""
    anchored = map_texts(
        docs.select(*document_key(), text_bytes()),
        partial(_split_by_anchor, length),
        _ANCHORED_SPANS_SCHEMA,
    )
    sorted_spans = sort_array(
        collect_set(struct("start", "end", "group", "is_split"))
    ).alias("stretches")
    candidates = stage(
        _group_spans_by_anchor(anchored, group_size).groupBy(*KEY).agg(sorted_spans)
    )
    texts = join_on_document_key(
        docs.select("doc_id", "text"), candidates, "inner"
    ).select(*document_key(), text_bytes(), "stretches")
    return map_texts(texts, _extract_span_text, _GROUPED_SPANS_SCHEMA)


def _group_spans_by_anchor(spans: DataFrame, group_size: int) -> DataFrame:
    """Return the spans that share an anchor, each with its ``group``. Skewed anchors are split into shards by hash."""
    shard = pmod(xxhash64(*KEY, "start"), ceil(col("n_sharing") / group_size))
    group_columns = {
        "group": F.hash("anchor", shard),
        "is_split": col("n_sharing") > group_size,
    }
    return find_rows_with_duplicate_keys(spans, "anchor", KEY).withColumns(
        group_columns
    )


def _detect_repeats(spans: DataFrame, length: int) -> DataFrame:
    """Return repeated spans (with null text) and individual unresolved windows (with their text).

    The first occurrence of a window in one shard of a split anchor may still have an earlier match in another shard.
    It therefore needs another pass, using its full text as the anchor.
    """
    projected = spans.select("group", "is_split", *KEY, "start", "text")
    return stage(
        map_groups(
            projected,
            "group",
            partial(_detect_repeats_in_block, length),
            _DETECTED_SPANS_SCHEMA,
            _SPANS_PER_BATCH,
        )
    )


def _split_by_anchor(length: int, docs: pa.RecordBatch) -> Iterator[list]:
    """Split documents into spans of consecutive windows that share the same anchor occurrence.

    Span boundaries depend only on the text, so duplicate rows produce identical spans.
    """
    data, doc_offsets = pack_texts(docs["text"])
    n_windows = len(data) - length + 1
    if n_windows < 1:
        return
    starts = range(0, n_windows, _WINDOWS_PER_BATCH)
    windows, positions, anchors = map(
        np.concatenate,
        zip(*(_find_anchor_changes(data, start, length) for start in starts)),
    )
    is_new_anchor = np.append(True, positions[1:] != positions[:-1])
    changes = windows[is_new_anchor]
    anchors = anchors[is_new_anchor]

    start = np.union1d(changes, doc_offsets[doc_offsets < n_windows])
    doc_idx = np.searchsorted(doc_offsets, start, "right") - 1
    end = np.minimum(
        np.append(start[1:], n_windows) + length - 1, doc_offsets[doc_idx + 1]
    )
    start, end, doc_idx = (
        values[end - start >= length] for values in (start, end, doc_idx)
    )
    anchor = anchors[np.searchsorted(changes, start, "right") - 1].view(np.int64)
    yield [
        *docs.select(KEY).take(doc_idx).columns,
        start - doc_offsets[doc_idx],
        end - doc_offsets[doc_idx],
        anchor,
    ]


def _find_anchor_changes(
    data: np.ndarray, start: int, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window offset, anchor position and anchor hash of each anchor change in the batch at ``start``.

    The anchor size is the largest power of two that is at most a third of the window length.
    """
    hashes = mix64(np.arange(256))[
        data[start : start + _WINDOWS_PER_BATCH + length - 1]
    ]
    size = 1
    while 6 * size <= length:
        hashes = hashes[:-size] * (mix64(np.array([size])) | 1) + hashes[size:]
        size = 2 * size

    # The position in the low 32 bits breaks ties leftmost. The sliding minimum doubles in width to cover a window.
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, length - size + 1 - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    changes = np.flatnonzero(np.concatenate([[True], minima[1:] != minima[:-1]]))
    positions = (minima[changes] & 0xFFFFFFFF).astype(np.int64)
    return start + changes, start + positions, hashes[positions]


def _extract_span_text(docs: pa.RecordBatch) -> Iterator[list]:
    texts = docs["text"].to_pylist()
    spans = docs["stretches"].flatten()
    span_to_doc = np.repeat(
        np.arange(len(docs)), pc.list_value_length(docs["stretches"]).to_numpy()
    )
    for i in range(0, len(span_to_doc), _WINDOWS_PER_BATCH):
        doc_idx = span_to_doc[i : i + _WINDOWS_PER_BATCH]
        fields = spans.slice(i, _WINDOWS_PER_BATCH).flatten()
        bounds = zip(
            doc_idx.tolist(),
            fields[0].to_numpy().tolist(),
            fields[1].to_numpy().tolist(),
        )
        yield [
            *docs.select(KEY).take(doc_idx).columns,
            *fields,
            [texts[doc][start:end] for doc, start, end in bounds],
        ]


def _detect_repeats_in_block(length: int, block: pa.RecordBatch) -> Iterator[list]:
    """Yield the repeated spans and unresolved windows in a block.

    Identical spans have identical suffixes, so only the first occurrence is added to the suffix array.
    """
    block = block.sort_by([(name, "ascending") for name in (*KEY, "start")])
    is_duplicate = np.ones(len(block), bool)
    is_duplicate[
        np.unique(block["text"].dictionary_encode().indices, return_index=True)[1]
    ] = False
    duplicates = block.filter(is_duplicate)
    block = block.filter(~is_duplicate)
    ends = pc.add(duplicates["start"], pc.binary_length(duplicates["text"]))
    yield [
        *duplicates.select([*KEY, "start"]).columns,
        ends,
        pa.nulls(len(duplicates), pa.binary()),
    ]

    data, span_offsets = pack_texts(block["text"])
    span_idx = np.repeat(np.arange(len(block)), np.diff(span_offsets) - length + 1)
    window_offsets = np.arange(len(span_idx)) + span_idx * (length - 1)
    start = (block["start"].to_numpy() - span_offsets[:-1])[span_idx] + window_offsets
    windows = sliding_window_view(data, length)[window_offsets]
    is_repeat = longest_previous_factors(windows) >= length

    continues_run = is_repeat[1:] & is_repeat[:-1] & (span_idx[1:] == span_idx[:-1])
    first = is_repeat & ~np.append(False, continues_run)
    last = is_repeat & ~np.append(continues_run, False)
    keys = block.select(KEY)
    yield [
        *keys.take(span_idx[first]).columns,
        start[first],
        start[last] + length,
        pa.nulls(first.sum(), pa.binary()),
    ]

    is_unresolved = (
        ~is_repeat & block["is_split"].to_numpy(zero_copy_only=False)[span_idx]
    )
    if is_unresolved.any():
        texts = windows[is_unresolved].view(f"V{length}").ravel().tolist()
        yield [
            *keys.take(span_idx[is_unresolved]).columns,
            start[is_unresolved],
            start[is_unresolved] + length,
            texts,
        ]


def _remove_spans(texts: pa.Array, bounds: pa.ListArray) -> list[tuple]:
    """Return each text with its spans removed, plus the merged spans. ``bounds`` alternates start and end offsets."""
    results = []
    for text, spans in zip(texts.to_pylist(), bounds):
        if not spans.is_valid:
            results.append((text, []))
            continue
        starts, ends = np.sort(spans.values.to_numpy().reshape(-1, 2), axis=0).T
        is_gap = starts[1:] > ends[:-1]
        starts, ends = (
            starts[np.append(True, is_gap)].tolist(),
            ends[np.append(is_gap, True)].tolist(),
        )
        kept_bytes = b"".join(
            text[a:b] for a, b in zip([0, *ends], [*starts, len(text)])
        )
        results.append((kept_bytes, list(zip(starts, ends))))
    return results

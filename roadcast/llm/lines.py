"""Remove lines within a small edit distance of an earlier line, using a join on their deletion neighbourhoods."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    explode,
    get,
    inline,
    monotonically_increasing_id,
    split,
    struct,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from roadcast.llm.batches import CHUNK_SIZE, make_arrow_udf, map_texts
from roadcast.llm.tables import (
    KEY,
    join_on_document_key,
    document_key,
    salted_join,
    find_rows_with_duplicate_keys,
    stage,
    text_bytes,
)

LINE_KEY = [*KEY, "line_no"]
_LINES_SCHEMA = pa.schema(
    {
        **dict.fromkeys(LINE_KEY, pa.int64()),
        "digest": pa.binary(),
        "segments": pa.list_(pa.int64()),
    }
)
_VARIANTS_SCHEMA = pa.schema({"line": pa.int64(), "variant": pa.int64()})
_DEDUP_RESULT_TYPE = pa.struct(
    {"text": pa.binary(), "n_lines": pa.int64(), "removed_lines": pa.list_(pa.int64())}
)
# Arbitrary odd constants: the base of a variant's polynomial hash, and the deletion marker symbol.
_BASE = np.uint64(0xD6E8FEB86659FD93)
_MARK = np.uint64(0xA0761D6478BD642F)


def words(line: bytes) -> list[bytes]:
    return line.split()


def characters(line: bytes) -> list[bytes]:
    return [
        character.encode()
        for character in b" ".join(line.split()).decode(errors="replace")
    ]


@dataclass(frozen=True)
class LineSimilarity:
    """Criteria for treating two lines as duplicates. ASCII whitespace is normalised before comparison.

    Attributes:
        symbols: Tokeniser that defines the unit of edit distance, either ``words`` or ``characters``.
            Boilerplate mostly varies by a name, a date or a counter, which is one word but many characters.
        max_edits: Maximum edit distance. A line of n symbols has about (2n) ** max_edits / max_edits! variants.
        min_symbols: Shorter lines must match exactly, since a single edit changes too much of their content.
    """

    symbols: Callable[[bytes], list[bytes]] = words
    max_edits: int = 1
    min_symbols: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.max_edits < self.min_symbols:
            raise ValueError("max_edits must be at least 1 and below min_symbols")


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove exact and near duplicates of any earlier line, even if the earlier line is itself removed.

    Lines are split on newlines and ordered by ``doc_id`` (nulls last), then by position in the document. Blank lines
    are preserved and not counted. Different texts with the same id are ordered by hash, and rows with the same id and
    text are returned once. Null or empty text is unchanged, line length is unlimited, and empty input yields empty
    output.

    Returns:
        The documents with the deduplicated ``text``, the original ``n_lines``, and ``removed_lines``, the zero-based
        indices of the removed lines among all lines, including blank ones.
    """
    lines = map_texts(
        docs.select(*document_key(), text_bytes()),
        lambda batch: _fingerprint_lines(similarity, batch),
        _LINES_SCHEMA,
    )
    distinct_lines = stage(
        lines.groupBy("digest")
        .agg(F.min(struct(*LINE_KEY, "segments")).alias("line"))
        .select("line.*")
    )
    near_duplicates = stage(
        _find_near_duplicate_lines(
            _find_candidate_lines(docs, distinct_lines), similarity
        )
    )

    line_statuses = distinct_lines.select(
        *KEY, col("line_no").alias("first")
    ).unionByName(near_duplicates, allowMissingColumns=True)
    retained_line_nos = array_except(collect_list("first"), collect_list("line_no"))

    # removed_lines temporarily holds the retained line numbers, then the UDF's result struct, before its final value.
    dedup_result = make_arrow_udf(_filter_lines, _DEDUP_RESULT_TYPE)(
        col("text").cast("binary"), "removed_lines"
    )
    joined_docs = join_on_document_key(
        docs, line_statuses.groupBy(*KEY).agg(retained_line_nos.alias("removed_lines"))
    )
    fields = {
        field.name: col("removed_lines")[field.name] for field in _DEDUP_RESULT_TYPE
    }
    return joined_docs.withColumn("removed_lines", dedup_result).withColumns(
        {**fields, "text": fields["text"].cast("string")}
    )


def _find_candidate_lines(docs: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return the distinct lines that may share a variant, with their ``text`` and an order-preserving ``line`` id.

    Edits leave at least one of the shorter line's ``max_edits + 1`` segments intact. Lines that share no segment with
    another line can therefore skip variant generation. This prunes nearly all lines, with no false negatives.
    """
    segments = distinct_lines.select(*LINE_KEY, explode("segments").alias("segment"))
    candidate_keys = (
        find_rows_with_duplicate_keys(segments, "segment", LINE_KEY)
        .select(*LINE_KEY)
        .distinct()
    )
    indexed_keys = stage(
        candidate_keys.orderBy(*LINE_KEY).withColumn(
            "line", monotonically_increasing_id()
        )
    )
    candidates_by_doc = indexed_keys.groupBy(*KEY).agg(
        collect_list(struct("line_no", "line")).alias("wanted")
    )
    candidate_docs = join_on_document_key(
        docs.select("doc_id", "text"), candidates_by_doc, "inner"
    )
    split_docs = candidate_docs.select(
        *document_key(), split("text", "\n").alias("lines"), "wanted"
    )
    line_text = get("lines", col("line_no").cast("int")).cast("binary").alias("text")
    return stage(
        split_docs.select(*KEY, "lines", inline("wanted")).select(
            *LINE_KEY, "line", line_text
        )
    )


def _find_near_duplicate_lines(
    candidates: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the keys of candidate lines within ``max_edits`` of an earlier line.

    Lines that share a variant are all near duplicates of each other, so each is only verified against the earliest.
    """
    variants = map_texts(
        candidates.select("line", "text"),
        lambda batch: _generate_variant_batches(similarity, batch),
        _VARIANTS_SCHEMA,
    )
    matches = find_rows_with_duplicate_keys(
        variants, "variant", ["line"], F.min("line").alias("earlier")
    )
    pairs = stage(matches.filter("earlier < line").select("line", "earlier").distinct())
    earlier_lines = candidates.selectExpr("line AS earlier", "text AS earlier_text")

    def verify_pairs(texts: pa.Array, earlier_texts: pa.Array) -> list[bool]:
        tokenised_pairs = zip(
            map(similarity.symbols, texts.to_pylist()),
            map(similarity.symbols, earlier_texts.to_pylist()),
        )
        return [
            _is_within_edit_distance(left, right, similarity.max_edits)
            for left, right in tokenised_pairs
        ]

    is_match = make_arrow_udf(verify_pairs, pa.bool_())("text", "earlier_text")
    return (
        salted_join(pairs, earlier_lines, "earlier", ["line"])
        .join(candidates, "line")
        .filter(is_match)
        .select(*LINE_KEY)
    )


def _fingerprint_lines(
    similarity: LineSimilarity, docs: pa.RecordBatch
) -> Iterator[list]:
    doc_indices = []
    line_nos = []
    digests = []
    segments = []
    offsets = [0]
    spans_by_length: dict[int, set] = {}
    for doc_index, text in enumerate(docs["text"].to_pylist()):
        for line_no, symbols in enumerate(map(similarity.symbols, text.split(b"\n"))):
            if length := len(symbols):
                if length not in spans_by_length:
                    spans_by_length[length] = _segment_spans(similarity, length)
                segments += {
                    xxh3_64_intdigest(b" ".join(symbols[start:end]), i)
                    for i, start, end in spans_by_length[length]
                }
                offsets.append(len(segments))
                digests.append(xxh3_128_digest(b" ".join(symbols)))
                doc_indices.append(doc_index)
                line_nos.append(line_no)
    if doc_indices:
        segment_hashes = pa.ListArray.from_arrays(
            offsets, np.array(segments, np.uint64).view(np.int64)
        )
        yield [
            *docs.select(KEY).take(doc_indices).columns,
            line_nos,
            digests,
            segment_hashes,
        ]


def _segment_spans(
    similarity: LineSimilarity, length: int
) -> set[tuple[int, int, int]]:
    """Return the (segment index, start, end) spans where a near duplicate of equal or shorter length may match.

    There is always an intact segment i with at most i edits before it and the rest after it (Li et al., Pass-Join).
    """
    max_edits, spans = similarity.max_edits, set()
    for other_length in range(
        max(similarity.min_symbols, length - max_edits), length + 1
    ):
        segment_size = other_length // (max_edits + 1)
        for i in range(max_edits + 1):
            start = i * (other_length - segment_size) // max_edits
            shifts = [
                shift
                for shift in range(-i, i + 1)
                if abs(length - other_length - shift) <= max_edits - i
            ]
            spans |= {
                (i, start + shift, start + shift + segment_size) for shift in shifts
            }
    return spans


def _generate_variant_batches(
    similarity: LineSimilarity, lines: pa.RecordBatch
) -> Iterator[list]:
    line_ids, blocks, n_buffered = [], [], 0

    def build_columns() -> list:
        return [
            np.repeat(line_ids, [len(block) for block in blocks]),
            np.concatenate(blocks).view(np.int64),
        ]

    for line_id, text in zip(lines["line"].to_pylist(), lines["text"].to_pylist()):
        for block in hash_deletion_variants(
            similarity.symbols(text), similarity.max_edits
        ):
            if n_buffered >= CHUNK_SIZE:
                yield build_columns()
                line_ids, blocks, n_buffered = [], [], 0
            line_ids.append(line_id)
            blocks.append(block)
            n_buffered += len(block)
    yield build_columns()


def hash_deletion_variants(
    symbols: list[bytes], n_deletions: int
) -> Iterator[np.ndarray]:
    """Yield the hashes of all deletion variants of a line in blocks, using prefix sums to compute each in O(1).

    A variant marks the position of each deletion. A marker may also sit between two symbols without removing either,
    which corresponds to an insertion in the other line. Without markers, lines up to twice the maximum edit distance
    apart would share a variant.
    """
    n = len(symbols)
    powers = np.concatenate(
        [[np.uint64(1)], np.cumprod(np.full(n + n_deletions, _BASE))]
    )
    terms = np.fromiter(map(xxh3_64_intdigest, symbols), np.uint64, n) * powers[:n]
    prefix_sums = np.concatenate([[np.uint64(0)], np.cumsum(terms)])

    def extend_variants(
        partial_hash: np.uint64, start: int, shift: int, n_remaining: int
    ) -> Iterator[np.ndarray]:
        positions, n_deleted = np.divmod(np.arange(2 * start, 2 * n + 1), 2)
        hashes = (
            partial_hash
            + (prefix_sums[positions] - prefix_sums[start]) * powers[shift]
            + _MARK * powers[positions + shift]
        )
        next_starts = positions + n_deleted
        shifts = shift + 1 - n_deleted
        if n_remaining == 1:
            yield hashes + (prefix_sums[n] - prefix_sums[next_starts]) * powers[shifts]
        else:
            for state in zip(hashes, next_starts, shifts):
                yield from extend_variants(*state, n_remaining - 1)

    return extend_variants(np.uint64(0), 0, 0, n_deletions)


def _is_within_edit_distance(
    left: list[bytes], right: list[bytes], max_edits: int
) -> bool:
    first_mismatch = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    if first_mismatch is None:
        return abs(len(left) - len(right)) <= max_edits
    steps = ((1, 1), (1, 0), (0, 1))
    return max_edits > 0 and any(
        _is_within_edit_distance(
            left[first_mismatch + a :], right[first_mismatch + b :], max_edits - 1
        )
        for a, b in steps
    )


def _filter_lines(texts: pa.Array, staying: pa.Array) -> list[tuple]:
    results = []
    for text, retained_line_nos in zip(texts.to_pylist(), staying.to_pylist()):
        lines = (text or b"").split(b"\n")
        non_blank_line_nos = {
            line_no for line_no, line in enumerate(lines) if line.strip()
        }
        removed_line_nos = non_blank_line_nos.difference(retained_line_nos or ())
        filtered_text = (
            b"\n".join(
                line
                for line_no, line in enumerate(lines)
                if line_no not in removed_line_nos
            )
            if removed_line_nos
            else text
        )
        results.append(
            (filtered_text, len(non_blank_line_nos), sorted(removed_line_nos))
        )
    return results

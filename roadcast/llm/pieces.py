"""Vectorised SentencePiece BPE encoding and decoding. Both match the output of the reference library."""

from __future__ import annotations

import heapq
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, concat, lit

from roadcast.llm.batches import decode_code_points, make_arrow_udf, pack_texts
from roadcast.llm.piece_model import CONTROL, NORMAL, SPACE_MARK, PieceModel, pack_pair
from roadcast.llm.tables import valid_text

LONG_WORD_THRESHOLD = 256
_NO_PIECE, _MERGED = -1, -2


def encode(
    docs: DataFrame, model: PieceModel, add_begin: bool = False, add_end: bool = True
) -> DataFrame:
    """Tokenize ``text`` without truncation and add the token ``ids`` column. Requires no shuffle.

    Null or empty text yields only the requested BOS and EOS ids. Every row is encoded independently, including
    duplicates, regardless of its length or other columns. Empty input returns an empty DataFrame.
    """
    piece_ids = make_arrow_udf(
        lambda texts: encode_texts(model, texts), pa.list_(pa.int32())
    )(valid_text())
    prefix = [model.begin_id] * add_begin
    suffix = [model.end_id] * add_end
    return docs.withColumn("ids", concat(lit(prefix), piece_ids, lit(suffix)))


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's token ``ids`` into a ``decoded`` text column.

    Control ids and null or empty lists decode to an empty string. Null and out-of-vocabulary ids are treated as the
    unknown piece. Each byte id that is not part of a valid character becomes U+FFFD.
    """
    decode_udf = make_arrow_udf(lambda ids: decode_ids(model, ids), pa.string())
    return df.withColumn("decoded", decode_udf(coalesce("ids", array())))


def encode_texts(model: PieceModel, texts: pa.Array) -> pa.Array:
    """Encode a batch of texts as lists of token ids.

    Pieces never extend into the spaces after a word, so each distinct word is encoded once, with its leading spaces.
    """
    texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
    data, text_offsets = pack_texts(
        pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
    )
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)

    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    words = words.dictionary_encode()
    ids = _encode_words(model, words.dictionary).take(words.indices)
    return pa.ListArray.from_arrays(
        ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
    )


def _encode_words(model: PieceModel, words: pa.Array) -> pa.ListArray:
    data, word_offsets = pack_texts(words)
    code_points = decode_code_points(data)
    char_offsets = np.flatnonzero((data & 0xC0) != 0x80)

    # Also split between characters that are never adjacent in a piece, to keep words short in scripts without spaces.
    is_word_start = np.isin(char_offsets, word_offsets)
    is_word_start[1:] |= (
        model.neighbours[pack_pair(code_points[:-1], code_points[1:])] == _NO_PIECE
    )
    symbols = model.characters[code_points]
    _apply_bpe_merges(model, symbols, is_word_start)

    ids = np.full(len(data), _MERGED, np.int32)
    ids[char_offsets] = symbols
    needs_byte_fallback = np.repeat(
        symbols == _NO_PIECE, np.diff(char_offsets, append=len(data))
    )
    ids[needs_byte_fallback] = model.byte_ids[data[needs_byte_fallback]]
    token_offsets = np.flatnonzero(ids != _MERGED)
    return pa.ListArray.from_arrays(
        np.searchsorted(token_offsets, word_offsets).astype(np.int32),
        ids[token_offsets],
    )


def _apply_bpe_merges(
    model: PieceModel, symbols: np.ndarray, is_word_start: np.ndarray
) -> None:
    """Apply BPE merges in place, storing each piece at its first character and marking the rest as ``_MERGED``.

    Each iteration merges the best-ranked pair in every word, taking the leftmost on ties. Merged symbols and finished
    words are dropped from the working arrays until no pairs remain. This takes one iteration per merge, so the rare
    words longer than ``LONG_WORD_THRESHOLD`` symbols use an equivalent heap-based merge to avoid quadratic time.
    """
    starts = np.flatnonzero(is_word_start)
    lengths = np.diff(starts, append=len(symbols))
    is_long = lengths > LONG_WORD_THRESHOLD
    if is_long.any():
        merges = model.merges.as_dict()
        ranks = model.ranks.tolist()
        for start, end in zip(starts[is_long], (starts + lengths)[is_long]):
            symbols[start:end] = _merge_long_word(
                symbols[start:end].tolist(), merges, ranks
            )

    active = np.flatnonzero(np.repeat(~is_long, lengths))
    lengths = lengths[~is_long]
    while len(active):
        current = symbols[active]
        ends = np.cumsum(lengths)
        merged = model.merges[pack_pair(current, np.roll(current, -1))]
        merged[ends - 1] = _NO_PIECE
        best = (
            np.minimum.reduceat(
                pack_pair(model.ranks[merged], np.arange(len(active))), ends - lengths
            )
            & 0xFFFFFFFF
        )
        can_merge = merged[best] != _NO_PIECE
        best = best[can_merge]
        symbols[active[best]], symbols[active[best + 1]] = merged[best], _MERGED

        keep_mask = np.repeat(can_merge, lengths)
        keep_mask[best + 1] = False
        active = active[keep_mask]
        lengths = lengths[can_merge] - 1


def _merge_long_word(
    symbols: list[int], merges: dict[int, int], ranks: list[int]
) -> list[int]:
    symbols = [_NO_PIECE, *symbols, _NO_PIECE]
    prev_index = list(range(-1, len(symbols)))
    next_index = list(range(1, len(symbols) + 1))
    merge_heap: list[tuple[int, int, int]] = []

    def get_merged_piece(left: int) -> int | None:
        return merges.get(pack_pair(symbols[left], symbols[next_index[left]]))

    def push_candidate(left: int) -> None:
        if (piece := get_merged_piece(left)) is not None:
            heapq.heappush(merge_heap, (ranks[piece], left, piece))

    for left in range(len(symbols) - 1):
        push_candidate(left)
    while merge_heap:
        _, left, piece = heapq.heappop(merge_heap)
        if get_merged_piece(left) == piece:
            right = next_index[left]
            symbols[left], symbols[right] = piece, _MERGED
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            push_candidate(prev_index[left])
            push_candidate(left)
    return symbols[1:-1]


def decode_ids(model: PieceModel, id_lists: pa.ListArray) -> list[str]:
    ids = id_lists.flatten().fill_null(model.unknown_id).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
    row_offsets = id_lists.offsets.to_numpy() - id_lists.offsets[0].as_py()
    kinds = model.kinds[ids]
    data, byte_offsets = pack_texts(
        pa.array(model.surfaces, pa.large_binary()).take(ids)
    )

    texts = []
    for start, end in zip(row_offsets[:-1], row_offsets[1:]):
        # Split at control ids so that bytes on either side are never decoded as one character.
        boundaries = byte_offsets[
            [start, *(start + np.flatnonzero(kinds[start:end] == CONTROL)), end]
        ]
        text = "".join(
            _decode_utf8(data[a:b].tobytes())
            for a, b in zip(boundaries[:-1], boundaries[1:])
        )
        first_kind = next((kind for kind in kinds[start:end] if kind != CONTROL), None)
        texts.append(text.removeprefix(" ") if first_kind == NORMAL else text)
    return texts


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub(r"[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))

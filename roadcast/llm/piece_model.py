"""Load a SentencePiece BPE model file into lookup tables for vectorised encoding and decoding."""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd

# Piece types and protobuf field numbers from the public SentencePiece model format.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_TYPE = 1, 2, 3
MODEL_TYPE = 3
SPACE_AS_SUFFIX = 24
BYTE_FALLBACK = 35
UNKNOWN_ID = 40
BEGIN_ID = 41
END_ID = 42
UNKNOWN_SURFACE = 44
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
SQUEEZE_SPACES = 4
ESCAPE_SPACES = 5
BPE_MODEL_TYPE = 2
SPACE_MARK = "▁"


class PieceModel:
    """The vocabulary of a BPE model with byte fallback, a leading space and no other normalisation.

    Other models are rejected because they would silently produce incorrect ids. Pieces are stored with plain spaces.
    Arrays indexed by id have a trailing sentinel entry, which is selected by the missing-piece id -1.
    """

    def __init__(self, path: str) -> None:
        fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
        trainer, normalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (TRAINER, NORMALIZER)
        )
        pieces = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == PIECES
        ]
        texts = [
            piece[PIECE_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces
        ]
        self.kinds = np.array(
            [piece.get(PIECE_TYPE, NORMAL) for piece in pieces], np.int8
        )
        piece_ids = {
            text: piece_id
            for piece_id, text in enumerate(texts)
            if self.kinds[piece_id] == NORMAL
        }
        _check_supported(trainer, normalizer, self.kinds, piece_ids)

        self.unknown_id = trainer.get(UNKNOWN_ID, 0)
        self.begin_id = trainer.get(BEGIN_ID, 1)
        self.end_id = trainer.get(END_ID, 2)
        self.byte_ids = np.array(
            [texts.index(f"<0x{byte:02X}>") for byte in range(256)]
        )
        scores = [
            struct.unpack("<f", piece.get(PIECE_SCORE, bytes(4)))[0] for piece in pieces
        ]
        self.ranks = np.unique(np.negative([*scores, -np.inf]), return_inverse=True)[
            1
        ].astype(np.int64)

        self.characters = IntHashTable(
            {
                ord(text): piece_id
                for text, piece_id in piece_ids.items()
                if len(text) == 1
            }
        )
        splits = [
            (text[:i], text[i:], piece_id)
            for text, piece_id in piece_ids.items()
            for i in range(1, len(text))
        ]
        self.merges = IntHashTable(
            {
                pack_pair(piece_ids[a], piece_ids[b]): piece_id
                for a, b, piece_id in splits
                if a in piece_ids and b in piece_ids
            }
        )
        self.neighbours = IntHashTable(
            {pack_pair(ord(a[-1]), ord(b[0])): piece_id for a, b, piece_id in splits}
        )

        self.surfaces = [
            text.encode() if piece_type == NORMAL else b""
            for text, piece_type in zip(texts, self.kinds)
        ]
        self.surfaces[self.unknown_id] = trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode())
        for byte, piece_id in enumerate(self.byte_ids):
            self.surfaces[piece_id] = bytes([byte])


class IntHashTable:
    """An integer hash table with vectorised lookups. Missing keys return -1."""

    def __init__(self, entries: dict[int, int]) -> None:
        self.keys = pd.Index(list(entries), dtype=np.int64)
        self.values = np.array([*entries.values(), -1])

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self.values[self.keys.get_indexer(keys)]

    def as_dict(self) -> dict[int, int]:
        return dict(zip(self.keys.tolist(), self.values.tolist()))


def pack_pair(left: int | np.ndarray, right: int | np.ndarray) -> int | np.ndarray:
    """Pack two ids or code points into one key. The key is negative if either input is negative."""
    return left << 32 | right


def _check_supported(
    trainer: dict, normalizer: dict, piece_types: np.ndarray, piece_ids: dict[str, int]
) -> None:
    requirements = {
        "be a BPE model with byte fallback": trainer.get(MODEL_TYPE) == BPE_MODEL_TYPE
        and trainer.get(BYTE_FALLBACK),
        "not normalise text": not normalizer.get(CHARACTER_MAP)
        and not normalizer.get(SQUEEZE_SPACES, True),
        "mark a leading space": normalizer.get(DUMMY_PREFIX, True)
        and normalizer.get(ESCAPE_SPACES, True),
        "have no user-defined or unused pieces": np.isin(
            piece_types, (NORMAL, UNKNOWN, CONTROL, BYTE)
        ).all(),
        "have spaces only at the start of pieces": not trainer.get(SPACE_AS_SUFFIX)
        and not any(" " in text.lstrip(" ") for text in piece_ids),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the model must {' and '.join(unmet)}")


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message."""
    stream = io.BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 128 else byte - 128 + (read_varint() << 7)

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )

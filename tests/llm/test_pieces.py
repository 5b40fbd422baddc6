"""Test encoding and decoding against the sentencepiece library."""

import os
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from roadcast.llm import pieces, queries
from roadcast.llm.piece_model import PieceModel
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_extra_columns,
    make_df,
    read_parquet_rows,
)

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
MODEL = PieceModel(TOKENIZER_PATH)
LIBRARY = sentencepiece.SentencePieceProcessor(model_file=TOKENIZER_PATH)
FRAGMENTS = st.sampled_from(
    [" ", " " * 7, "▁", "\n", "\r", "a", "the", "ing", "<s>", "<0x41>", "==", "中", "𒀀"]
)
PIECES = st.integers(259, 31_999).map(LIBRARY.id_to_piece)
TOKEN_IDS = (
    st.sampled_from([0, 1, 2, 35, 259, 28705, 229, 153, 132])
    | st.integers(0, 300)
    | st.integers(0, 31_999)
)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(FRAGMENTS | PIECES | st.text(max_size=4), max_size=20).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_matches_sentencepiece(texts):
    assert pieces.encode_texts(MODEL, pa.array(texts)).to_pylist() == LIBRARY.encode(
        texts, num_threads=1
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.lists(TOKEN_IDS, max_size=10), min_size=1, max_size=3))
def test_decoding_matches_sentencepiece(id_lists):
    assert pieces.decode_ids(MODEL, pa.array(id_lists, pa.list_(pa.int32()))) == [
        LIBRARY.decode(ids) for ids in id_lists
    ]


def test_handles_edge_cases_and_very_long_words(spark):
    long_word = "".join(random.Random(1).choices("etaoinsr", k=100_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 100_000,
        " " * 5000 + "x",
        long_word,
        "word " * 300_000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (0, None), (0, "same id")]
    result_df = pieces.decode(
        pieces.encode(
            make_df(spark, rows).selectExpr("*", "1 AS ids", "2 AS decoded"), MODEL
        ),
        MODEL,
    )
    expected = [
        (doc_id, LIBRARY.encode(text or "", add_eos=True), text or "")
        for doc_id, text in rows
    ]
    assert_rows_equal(result_df.select("doc_id", "ids", "decoded"), expected)
    assert preserves_extra_columns(result_df)
    assert pieces.decode(pieces.encode(make_df(spark, []), MODEL), MODEL).count() == 0


def test_handles_bos_token_and_invalid_ids(spark):
    encoded_df = pieces.encode(
        make_df(spark, [(1, "a")]), MODEL, add_begin=True, add_end=False
    )
    assert encoded_df.first().ids == LIBRARY.encode("a", add_bos=True)
    invalid_ids_df = make_df(
        spark,
        [(1, None), (2, [None, -1, 32_000])],
        doc_id=pa.int64(),
        ids=pa.list_(pa.int32()),
    )
    assert_rows_equal(
        pieces.decode(invalid_ids_df, MODEL).select("doc_id", "decoded"),
        [(1, ""), (2, LIBRARY.decode([0, 0, 0]))],
    )


def test_rejects_model_that_collapses_whitespace(tmp_path):
    # Patch a copy of the model to enable the normaliser's remove_extra_whitespaces flag.
    (tmp_path / "other.model").write_bytes(
        Path(TOKENIZER_PATH).read_bytes().replace(b"\x18\x01 \x002", b"\x18\x01 \x012")
    )
    with pytest.raises(ValueError, match="not normalise"):
        PieceModel(tmp_path / "other.model")


def test_piece_round_trip_query_matches_sentencepiece(spark, sample_tables):
    expected = []
    for doc_id, text in read_parquet_rows(sample_tables, "documents", "doc_id", "text"):
        ids = LIBRARY.encode(text, add_eos=True)
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), LIBRARY.decode(ids))
        ]
        expected.append((doc_id, len(ids), *digests))
    assert_rows_equal(queries.piece_round_trip(spark, sample_tables), expected)

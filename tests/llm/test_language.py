"""Test language identification: trigram profile correctness and accuracy on held-out documents."""

import re

import numpy as np
import pyarrow as pa

from roadcast.llm import queries
from roadcast.llm.batches import mix64
from roadcast.llm.language import (
    DIMENSIONS,
    identify_languages,
    filter_known_languages,
    compute_trigram_profiles,
    train_language_model,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import preserves_extra_columns, make_df, read_parquet_rows

LABELLED_SCHEMA = {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
# Synthetic test data.
TRAINING_DOCS = [
    (1, "the weather is fine and the other things are there", "en"),
    (2, "это очень хорошая погода и другие вещи", "ru"),
    (3, "12345", "digits"),
    (4, None, "none"),
    (5, "unlabelled words", None),
]


def test_profiles_equal_sum_of_trigram_hypervectors():
    def encode_letter(character, position):
        hashes = mix64(
            ord(character) * (DIMENSIONS // 64) + np.arange(DIMENSIONS // 64)
        )
        return np.roll(
            1 - 2 * np.unpackbits(hashes.view(np.uint8)).astype(int), 64 * position
        )

    texts = ["Hello,  wörld 42 中", "", "a", "1 2"]
    for text, profile in zip(texts, compute_trigram_profiles(pa.array(texts))):
        letters = re.sub(r"[\W\d]+", "\0", f" {text.lower()} ")
        trigrams = [
            encode_letter(a, 0) * encode_letter(b, 1) * encode_letter(c, 2)
            for a, b, c in zip(letters, letters[1:], letters[2:])
        ]
        assert (profile == sum(trigrams)).all()


def test_handles_edge_cases(spark):
    model = train_language_model(
        make_df(spark, TRAINING_DOCS + TRAINING_DOCS, **LABELLED_SCHEMA)
    )
    assert model.languages == ["en", "ru"]
    cases = [
        (None, "und"),
        ("", "und"),
        ("1 + 2 😀", "und"),
        ("Погода", "ru"),
        ("the thing " * 200_000, "en"),
    ] * 2
    docs_df = make_df(spark, [(None, text) for text, _ in cases]).selectExpr(
        "*", "'x' AS score", "0 AS lang_pred"
    )
    result_df = identify_languages(docs_df, model)
    assert_rows_equal(result_df.select("text", "lang_pred"), cases)
    assert (
        result_df.filter(
            "score NOT BETWEEN 0 AND 1 OR (lang_pred = 'und') != (score = 0)"
        ).count()
        == 0
    )
    assert preserves_extra_columns(result_df)
    assert identify_languages(docs_df.limit(0), model).count() == 0


def test_handles_ties_and_empty_training_set(spark):
    tied_df = make_df(
        spark, [(1, "same text", "zz"), (2, "same text", "aa")], **LABELLED_SCHEMA
    )
    assert {
        row.lang_pred
        for row in identify_languages(tied_df, train_language_model(tied_df)).collect()
    } == {"aa"}
    assert {
        row.lang_pred
        for row in identify_languages(
            tied_df, train_language_model(tied_df.limit(0))
        ).collect()
    } == {"und"}


def test_filter_drops_unknown_languages(spark):
    docs_df = make_df(
        spark,
        [
            *TRAINING_DOCS[:4],
            (6, "the other weather", None),
            (7, "天气很好 其他的事情", None),
        ],
        **LABELLED_SCHEMA,
    )
    filtered_df = filter_known_languages(docs_df, train_language_model(docs_df))
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "lang"), [(1, "en"), (2, "ru"), (6, "en")]
    )


def test_training_sample_is_independent_of_partitioning(spark, sample_tables):
    docs_df = queries.read_table(spark, sample_tables, "documents")
    model, repartitioned_model = (
        train_language_model(df, texts_per_language=20)
        for df in (docs_df, docs_df.repartition(5))
    )
    assert (
        len(model.languages) == 4
        and (model.prototypes == repartitioned_model.prototypes).all()
    )


def test_held_out_accuracy(spark, sample_tables):
    labels = dict(read_parquet_rows(sample_tables, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, sample_tables).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and 0.2 < len(is_correct) / len(rows) < 0.3
    assert np.mean(is_correct) >= 0.99

"""End-to-end pipeline tests on a synthetic corpus with one case per stage."""

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, random_words

DOCUMENT_SCHEMA = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}
RNG = random.Random(11)
FIRST, SECOND, THIRD, FOOTER, QUESTION = (
    " ".join(random_words(RNG, n_words)) for n_words in (300, 300, 300, 9, 12)
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    texts = {
        1: f"{FIRST}\n{FOOTER}",
        2: f"{SECOND}\n{FOOTER} today",
        3: "1234 ###",
        4: FIRST,
        5: f"new start {FIRST} new end",
        6: f"{THIRD} {QUESTION.replace(' ', ', ')}",
    }
    docs_df = make_df(
        spark,
        [(doc_id, text, "xx", "web", len(text)) for doc_id, text in texts.items()],
        **DOCUMENT_SCHEMA,
    )
    docs_df.select(*DOCUMENT_SCHEMA).write.parquet(f"{path}/documents.parquet")
    make_df(spark, [(1, QUESTION)], item_id=pa.int64(), text=pa.string()).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_pipeline_applies_every_stage(spark, folder):
    result_df = corpus_pipeline.run(spark, folder)
    assert_rows_equal(
        result_df.selectExpr(
            "doc_id",
            "n_chars",
            "round_trip",
            "element_at(ids, -1)",
            "n_tokens = size(ids)",
        ),
        [
            (1, len(FIRST) + 1 + len(FOOTER), True, 2, True),
            (2, len(SECOND), True, 2, True),
        ],
    )


@pytest.mark.parametrize(
    ("name", "n_kept"),
    [
        ("language_id", 3),
        ("line_dedup", 11),
        ("minhash_near_dedup", 11),
        ("benchmark_decontamination", 12),
        ("sentencepiece", 12),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name, n_kept):
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, FIRST, "xx", None, 1),
        (None, FIRST, "xx", None, 1),
        (0, f"{SECOND} " * 500, "xx", "web", None),
    ]
    docs_df = make_df(spark, rows, **DOCUMENT_SCHEMA)
    stage_fn = dict(corpus_pipeline.STAGES)[name]
    result_df = stage_fn(spark, docs_df, folder)
    assert len(result_df.collect()) == n_kept
    assert result_df.dtypes == docs_df.dtypes or name == "sentencepiece"
    assert stage_fn(spark, docs_df.limit(0), folder).collect() == []

"""Test suffix-array deduplication against a brute-force scan that tracks every previously seen window."""

import os
import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from roadcast.llm import queries
from roadcast.llm.repeats import dedup_substrings
from roadcast.llm.suffixes import longest_previous_factors
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    preserves_extra_columns,
    make_df,
    random_words,
    read_parquet_rows,
)


def brute_force(docs, length):
    seen = set()
    for doc_id, text in sorted(set(docs), key=lambda doc: (doc[0] is None, doc[0])):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removed_mask[start : start + length] = True
            seen.add(window)
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, np.frombuffer(data, np.uint8)[~removed_mask].tobytes(), [
            {"start": a, "end": b} for a, b in spans
        ]


@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=4, max_size=4),
        min_size=1,
        max_size=40,
    )
)
def test_longest_previous_factors(suffixes):
    expected = [
        max(
            (
                len(os.path.commonprefix([suffix, prev_suffix]))
                for prev_suffix in suffixes[:i]
            ),
            default=0,
        )
        for i, suffix in enumerate(suffixes)
    ]
    assert longest_previous_factors(np.array(suffixes, np.uint8)).tolist() == expected


@pytest.mark.parametrize(("length", "group_size"), [(100, 4096), (100, 16), (7, 64)])
def test_handles_edge_cases_and_skewed_anchors(spark, length, group_size):
    rng = random.Random(4)
    passage = random_words(rng, 60)
    fragment = "".join(rng.choices("xyz\x00", k=60))
    texts = [
        " ".join(
            random_words(rng, 9) + apply_random_edits(rng, passage, rng.randint(0, 2))
        )
        for _ in range(80)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        fragment,
        fragment,
        fragment + fragment,
        "é" * 3000,
        "abc" * 500,
        "q" * 99,
        "q" * 100,
        "q" * 101,
    ]
    long_doc = random_words(rng, 20_000)
    texts.append(" ".join(long_doc + passage + long_doc[5000:13_000]))
    docs = [*zip(rng.sample(range(-50, 500), len(texts)), texts), (None, texts[0])]
    docs += [docs[3], docs[-2]]
    result_df = dedup_substrings(
        make_df(spark, docs).selectExpr("*", "1 AS removed_spans"), length, group_size
    )
    assert_rows_equal(
        result_df.select("doc_id", "kept_bytes", "removed_spans"),
        brute_force(docs, length),
    )
    assert preserves_extra_columns(result_df)


def test_deduplicates_across_texts_with_same_id(spark):
    result_df = dedup_substrings(
        make_df(spark, [(1, "<0123456789"), (1, "0123456789>")]), length=10
    )
    assert sorted(len(row.kept_bytes) for row in result_df.collect()) == [1, 11]


def test_handles_empty_input(spark):
    assert dedup_substrings(make_df(spark, [])).count() == 0


def test_repeated_passages_query_matches_brute_force(spark, sample_tables):
    expected = []
    for doc_id, kept_bytes, spans in brute_force(
        read_parquet_rows(sample_tables, "documents", "doc_id", "text"), 100
    ):
        n_removed = sum(span["end"] - span["start"] for span in spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + n_removed,
                n_removed,
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert_rows_equal(queries.repeated_passages(spark, sample_tables), expected)

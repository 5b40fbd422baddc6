"""Test line deduplication against brute-force pairwise edit distance."""

import random

import pytest

from roadcast.llm import queries
from roadcast.llm.lines import LineSimilarity, characters, dedup_lines, words
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_extra_columns,
    make_df,
    random_words,
    read_parquet_rows,
)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for source_symbol in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_symbol in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (source_symbol != target_symbol),
                )
            )
    return row[-1]


def brute_force(docs, similarity):
    seen = {}

    def is_duplicate(symbols):
        symbol_set = set(symbols)
        return symbols in seen or any(
            edit_distance(symbols, prev_symbols) <= similarity.max_edits
            for prev_symbols, prev_symbol_set in seen.items()
            if abs(len(prev_symbols) - len(symbols)) <= similarity.max_edits
            and min(len(prev_symbols), len(symbols)) >= similarity.min_symbols
            and len(symbol_set - prev_symbol_set) <= similarity.max_edits
        )

    for doc_id, text in sorted(set(docs), key=lambda doc: (doc[0] is None, doc[0])):
        lines, n_lines, removed = (text or "").split("\n"), 0, []
        for line_index, line in enumerate(lines):
            if symbols := tuple(similarity.symbols(line.encode())):
                n_lines += 1
                removed += [line_index] * is_duplicate(symbols)
                seen[symbols] = set(symbols)
        yield doc_id, text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), n_lines, removed


@pytest.mark.parametrize(
    "likeness",
    [LineSimilarity(), LineSimilarity(words, 2, 6), LineSimilarity(characters, 1, 10)],
)
def test_handles_edge_cases_and_many_near_duplicate_lines(spark, likeness):
    rng = random.Random(5)

    def random_line():
        return rng.choice([" ", "  ", "\t"]).join(
            rng.choices(["a", "é", "cc"], k=rng.choice([0, 2, 5, 6, 7, 8, 9]))
        )

    texts = [
        "\n".join(random_line() for _ in range(rng.randint(1, 9))) for _ in range(70)
    ] + EDGE_CASE_TEXTS
    docs = [
        *zip(rng.sample(range(-50, 500), len(texts)), texts),
        (None, texts[0] + "\nown"),
    ]
    docs.append(docs[2])
    result_df = dedup_lines(
        make_df(spark, docs).selectExpr("*", "1 AS removed_lines"), likeness
    )
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_lines", "removed_lines"),
        brute_force(docs, likeness),
    )
    assert preserves_extra_columns(result_df)


def test_handles_boilerplate_transpositions_and_very_long_lines(spark):
    long_line = random_words(random.Random(6), 100_000)
    docs = [(number, f"Posted by user{number} in the forum") for number in range(500)]
    docs += [
        (500, "one two three four five\none three two four five"),
        (501, " ".join(long_line)),
    ]
    docs += [
        (502, " ".join(long_line[:70_000] + long_line[70_001:])),
        (503, "same"),
        (503, "same\n"),
    ]
    unchanged_df = dedup_lines(make_df(spark, docs)).filter("size(removed_lines) = 0")
    assert_rows_equal(unchanged_df.select("doc_id"), [(0,), (500,), (501,), (503,)])


def test_handles_empty_input(spark):
    assert dedup_lines(make_df(spark, [])).count() == 0


def test_repeated_lines_query_matches_brute_force(spark, sample_tables):
    reference_rows = brute_force(
        read_parquet_rows(sample_tables, "documents", "doc_id", "text"),
        LineSimilarity(),
    )
    expected = [
        (doc_id, n_lines, len(removed), removed, text)
        for doc_id, text, n_lines, removed in reference_rows
    ]
    assert_rows_equal(queries.repeated_lines(spark, sample_tables), expected)

"""Test decontamination against a brute-force sliding-window search."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from roadcast.llm import queries
from roadcast.llm.decontamination import drop_contaminated, find_contamination
from roadcast.llm.sieve import build_window_bloom_filter
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_extra_columns,
    make_df,
    random_words,
    read_parquet_rows,
)

ITEM_SCHEMA = {"item_id": pa.int64(), "text": pa.string()}


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def brute_force(docs, items, window):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(1, len(words) - window + 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = split_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids.update(item_ids - {None})
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_item_ids)
        )


@pytest.mark.parametrize("automaton_bytes", [100, 2**19])
def test_handles_edge_cases_with_single_or_sharded_automaton(spark, automaton_bytes):
    rng = random.Random(3)

    def random_text(n_words):
        return "".join(
            rng.choice(["a", "A", "ab", "b", "É", "é", "7"]) + rng.choice(" _\n.")
            for _ in range(n_words)
        )

    items = [(item_id, random_text(rng.randint(2, 8))) for item_id in range(14)]
    items += [(None, "no id"), (20, None), (21, "..."), (2, "again"), items[0]]
    docs = list(
        enumerate(
            [
                *(random_text(rng.randint(1, 40)) for _ in range(60)),
                *EDGE_CASE_TEXTS,
                random_text(200_000),
            ]
        )
    )
    docs += [docs[0], (None, "NO, id again"), (1, "again")]
    docs_df = make_df(spark, docs).selectExpr("*", "'x' AS n_hit", "'y' AS hit_spans")
    result_df = find_contamination(
        docs_df,
        make_df(spark, items, **ITEM_SCHEMA),
        window=4,
        automaton_bytes=automaton_bytes,
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        brute_force(docs, items, 4),
    )
    assert preserves_extra_columns(result_df)


def make_contaminated_corpus():
    """Return 400 documents and 200 items of 3 to 30 words. The first 40 documents end with an item's last window."""
    rng = random.Random(4)
    items = [random_words(rng, rng.randint(3, 30)) for _ in range(200)]
    docs = [
        random_words(rng, 100) + (items[i][-10:] if i < 40 else []) for i in range(400)
    ]
    return [list(enumerate(map(" ".join, word_lists))) for word_lists in (docs, items)]


@pytest.mark.parametrize(("n_bytes", "most_passing"), [(1, 400), (20_000, 42)])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, n_bytes, most_passing):
    docs, items = make_contaminated_corpus()
    might_match = build_window_bloom_filter(
        make_df(spark, items, **ITEM_SCHEMA), bytes.split, 10, n_bytes
    )
    candidate_ids = {
        row.doc_id
        for row in make_df(spark, docs)
        .filter(might_match(col("text").cast("binary")))
        .collect()
    }
    assert candidate_ids >= set(range(40))
    assert len(candidate_ids) <= most_passing


def test_sharded_search_scans_corpus_only_twice(spark):
    docs, items = make_contaminated_corpus()
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = (
        make_df(spark, docs)
        .select("doc_id", "text")
        .mapInArrow(count_rows, "doc_id long, text string")
    )
    result_df = find_contamination(
        docs_df, make_df(spark, items, **ITEM_SCHEMA), automaton_bytes=4000
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        brute_force(docs, items, 10),
    )
    assert rows_read.value == 2 * len(docs)


def test_span_offsets_refer_to_original_text(spark):
    text = "😀 So: WHAT is\n2+2?? Perhaps… “four”, or Four-ish; not fourteen."
    items_df = make_df(
        spark,
        [(1, "What is 2 + 2?", "four")],
        item_id=pa.int64(),
        question=pa.string(),
        answer=pa.string(),
    )
    row = find_contamination(
        make_df(spark, [(1, text)]), items_df, fields=["question", "answer"]
    ).first()
    assert [text[span.start : span.end] for span in row.hit_spans] == [
        "WHAT is\n2+2",
        "Four",
    ]


def test_handles_empty_input(spark):
    docs_df = make_df(spark, [(1, "a b"), (2, "c")])
    items_df = make_df(spark, [(1, "a")], **ITEM_SCHEMA)
    assert drop_contaminated(docs_df, items_df.limit(0)).count() == 2
    assert drop_contaminated(docs_df.limit(0), items_df).count() == 0
    assert (
        drop_contaminated(docs_df, items_df).collect()
        == docs_df.filter("doc_id = 2").collect()
    )


def test_benchmark_contamination_query_matches_brute_force(spark, sample_tables):
    docs = read_parquet_rows(sample_tables, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in brute_force(
            docs, read_parquet_rows(sample_tables, "benchmark", "item_id", "text"), 10
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.benchmark_contamination(spark, sample_tables), expected)

"""Test near-duplicate clustering against brute-force pairwise Jaccard similarity."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from roadcast.llm import minhash, queries
from roadcast.llm.linking import link_within_groups
from roadcast.llm.minhash import Similarity, drop_near_duplicates, find_near_duplicates
from tests.compare import assert_rows_equal, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    preserves_extra_columns,
    make_df,
    min_component_ids,
    random_words,
    read_parquet_rows,
)


def brute_force(docs, size):
    shingles = {}
    for doc_id, text in docs:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingles[doc_id] = {
            " ".join(words[i : i + size])
            for i in range(max(1, len(words) - size + 1))
            if words
        }
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingles.items(), 2)
        if 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right), 1)
        and 5 * len(left & right) >= 4 * len(left | right)
    ]
    component_ids = min_component_ids(list(shingles), edges)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    ]


@pytest.mark.parametrize("shared", [700, 800, 950])
def test_odd_sketches_estimate_high_similarities(shared):
    rng = np.random.default_rng(shared)
    n_exclusive = (1000 - shared) // 2
    unions = rng.integers(0, 2**64, (300, 1000), np.uint64)
    left, right = (
        minhash.compute_odd_sketches(minhash.compute_minhash_samples(sets))
        for sets in (unions[:, n_exclusive:], unions[:, :-n_exclusive])
    )
    estimates = minhash.estimate_similarity(left, right)
    assert abs(estimates.mean() - shared / 1000) < 0.006
    assert estimates.std() < 1.25 * np.sqrt(
        shared / 1000 * (1 - shared / 1000) / minhash.N_SAMPLES
    )


@pytest.mark.parametrize(("size", "tile_size"), [(2, 512), (2, 8), (5, 8)])
def test_handles_dense_clusters_chains_and_borderline_duplicates(
    spark, size, tile_size
):
    rng = random.Random(10)
    original = random_words(rng, 100)
    chain = [random_words(rng, 100)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    cluster = [
        apply_random_edits(rng, original, rng.choice([0, 1, 2, 4, 8, 12]))
        for _ in range(150)
    ]
    borderline = [f"w{i}" for i in range(size + 9)]
    long_doc = random_words(rng, 100_000)
    texts = [
        " ".join(words)
        for words in [
            *chain,
            *cluster,
            borderline,
            borderline[:-2],
            borderline[3:],
            long_doc,
            apply_random_edits(rng, long_doc, 99),
        ]
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "One", " oNE\t", "É", "é"]
    docs = list(zip(rng.sample(range(-50, 900), len(texts)), texts))
    assert_rows_equal(
        find_near_duplicates(
            make_df(spark, docs + docs[:3]), Similarity(size), tile_size
        ),
        brute_force(docs, size),
    )


def test_splitting_groups_preserves_all_edges(spark):
    def make_pair_matcher(block):
        nodes = block["node"].to_numpy()
        return lambda row, candidates: candidates[
            nodes[candidates] // 2 == nodes[row] // 2
        ]

    members_df = spark.range(200).selectExpr("0 AS group", "id AS node", "1 AS weight")
    components = dict(
        collect_tuples(
            link_within_groups(
                members_df, members_df.select("node"), make_pair_matcher, capacity=10
            )
        )
    )
    assert len(components) == 200 and all(
        node // 2 == component // 2 for node, component in components.items()
    )
    assert len(set(components.values())) == 100


def test_handles_null_and_duplicate_ids(spark):
    docs_df = make_df(
        spark,
        [
            (None, "a b"),
            (2, "A b"),
            (2, "A b"),
            (2, "a  B"),
            (None, "alone"),
            (3, None),
            (4, None),
        ],
    )
    expected = [
        (None, 2, False),
        (2, 2, True),
        (2, 2, False),
        (None, None, True),
        (3, 3, True),
        (4, 4, True),
    ]
    assert_rows_equal(find_near_duplicates(docs_df).drop("n_shingles"), expected)
    deduped_df = drop_near_duplicates(docs_df)
    assert_rows_equal(deduped_df.select("doc_id"), [(2,), (None,), (3,), (4,)])
    assert deduped_df.columns == docs_df.columns and preserves_extra_columns(deduped_df)


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_df(spark, [])).count() == 0


def test_similar_documents_query_matches_brute_force(spark, sample_tables):
    expected = brute_force(
        read_parquet_rows(sample_tables, "documents", "doc_id", "text"), 2
    )
    assert_rows_equal(queries.similar_documents(spark, sample_tables), expected)

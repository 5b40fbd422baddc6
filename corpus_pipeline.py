"""Corpus preprocessing pipeline: language filtering, line and document deduplication, decontamination, tokenization.

Each stage takes a SparkSession, the previous stage's output documents, and the input table directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, length, lit, size, struct

from roadcast.llm import pieces
from roadcast.llm.decontamination import drop_contaminated
from roadcast.llm.language import filter_known_languages, train_language_model
from roadcast.llm.lines import dedup_lines
from roadcast.llm.minhash import drop_near_duplicates
from roadcast.llm.queries import read_table, load_standard_tokenizer
from roadcast.llm.tables import filter_without_pushdown, stage


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents, then label each document with its predicted language.

    Drops texts that are null, contain no letters or match no known language. Without any labels, the result is empty.
    """
    return filter_known_languages(docs, train_language_model(docs))


def unique_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that differ from an earlier line by at most one word, and drop documents that lose every line.

    Recomputes ``n_chars``. Null and blank texts are kept, and identical rows are deduplicated.
    """
    deduped = dedup_lines(
        docs.select(
            "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
        )
    )
    row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    should_keep = size("removed_lines") < greatest("n_lines", lit(1))
    return deduped.select(
        filter_without_pushdown(should_keep, row).alias("row")
    ).select("row.*")


def unique_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (80% similarity on five-word shingles).

    Null and blank texts are kept, and identical rows are deduplicated.
    """
    return drop_near_duplicates(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids``, a token count and a round-trip flag. Null text is treated as empty."""
    tokenizer = load_standard_tokenizer()
    decoded = pieces.decode(pieces.encode(docs, tokenizer), tokenizer)
    round_trip = col("decoded") == coalesce("text", lit(""))
    with_stats = decoded.withColumns(
        {"n_tokens": size("ids").cast("long"), "round_trip": round_trip}
    )
    return with_stats.drop("text", "decoded")


STAGES = [
    ("language_id", known_languages),
    ("line_dedup", unique_lines),
    ("minhash_near_dedup", unique_documents),
    ("benchmark_decontamination", uncontaminated),
    ("sentencepiece", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage_fn) = STAGES
    for _, stage_fn in filter_stages:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return final_stage_fn(spark, docs, sf_dir)

"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

Long outputs are returned as SHA-256 digests, so that runs can be compared without storing the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    when,
)

from roadcast.llm import pieces
from roadcast.llm.decontamination import find_contamination
from roadcast.llm.embeddings import find_near_duplicate_vectors
from roadcast.llm.language import identify_languages, train_language_model
from roadcast.llm.licence_texts import UNKNOWN
from roadcast.llm.licences import scan_licences, train_licence_model
from roadcast.llm.lines import dedup_lines
from roadcast.llm.minhash import Similarity, find_near_duplicates
from roadcast.llm.piece_model import PieceModel
from roadcast.llm.repeats import dedup_substrings


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_standard_tokenizer(folder: str | None = None) -> PieceModel:
    """Load the 32,000-piece BPE model from ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return PieceModel(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document with an EOS id, decode it, and return the token count and digests of both outputs."""
    model = load_standard_tokenizer()
    return pieces.decode(
        pieces.encode(_read_texts(spark, folder), model), model
    ).select(
        "doc_id",
        _array_size("ids").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarise the matching benchmark items."""
    return find_contamination(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 100-byte substrings seen earlier in the corpus, returning counts and a digest for each document."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return dedup_substrings(_read_texts(spark, folder)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        _array_size("removed_spans").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that differ from an earlier line by at most one word, and report which lines were removed."""
    deduplicated = dedup_lines(_read_texts(spark, folder))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        _array_size("removed_lines").alias("n_removed"),
        "removed_lines",
        "text",
    )


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's confirmed licence families (comma-separated, or unknown) and the supporting notices."""
    scanned = scan_licences(_read_texts(spark, folder), train_licence_model(spark))
    licence = when(size("licences") > 0, array_join("licences", ",")).otherwise(UNKNOWN)
    return scanned.select("doc_id", licence.alias("licence"), "notices")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's neighbour count at a cosine threshold of 0.95, and the first vector in its cluster."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of the ids are held out from training to measure accuracy."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = train_language_model(
        read_table(spark, folder, "documents").filter(~held_out)
    )
    predictions = identify_languages(_read_texts(spark, folder), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those that share at least 80% of their word bigrams."""
    return find_near_duplicates(_read_texts(spark, folder), Similarity(shingle_words=2))


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _array_size(column: str) -> Column:
    return size(column).cast("long")

"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random vector of +1/-1 values. A trigram's vector is the element-wise product of its letter
vectors, each rotated by its position, and a text's profile is the sum of its trigram vectors. A language's prototype is
the sum of its texts' L2-normalised profiles. The model stores one vector per language, regardless of alphabet.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    lit,
    row_number,
    struct,
    xxhash64,
)

from roadcast.llm.batches import (
    decode_code_points,
    make_arrow_udf,
    pack_texts,
    chunk_slices,
    mix64,
)
from roadcast.llm.tables import filter_without_pushdown, valid_text

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 4096
# Three-sigma threshold: the cosine similarity of unrelated profiles has a standard deviation of DIMENSIONS ** -0.5.
CHANCE_SCORE = 3 * DIMENSIONS**-0.5

_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
_CHUNK_LIMITS = {"size": 2**19, "per_row": 2**12}
_TRIGRAMS_PER_BATCH = 256
# Normalised profiles are summed in fixed point at this scale, so prototypes do not depend on row order.
_FIXED_POINT_SCALE = 2**24


@dataclass(frozen=True)
class LanguageModel:
    """Language labels in alphabetical order, with a unit-length prototype vector for each."""

    languages: list[str]
    prototypes: np.ndarray


def train_language_model(
    docs: DataFrame, texts_per_language: int = 4000
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using a hash-based sample of up to ``texts_per_language`` full texts per language.

    Rows with a null language or no letters are ignored, and texts are deduplicated. Empty input produces a model
    with no languages. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    labelled = (
        docs.select(col("lang").cast("string"), valid_text())
        .dropna()
        .where(col("text").rlike(r"\p{L}"))
    )
    text_counts = (
        labelled.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    # Downsample first so the window below does not shuffle all of a language's texts into one task.
    fractions = create_map(
        *(
            lit(value)
            for lang, n in text_counts
            for value in (lang, 1.5 * texts_per_language / n)
        )
    )
    sample_key = xxhash64("text") / 2.0**64 + 0.5
    downsampled = labelled.where(
        sample_key <= fractions.cast("map<string, double>")[col("lang")]
    ).distinct()
    rank = row_number().over(Window.partitionBy("lang").orderBy(sample_key, "text"))
    sample = downsampled.withColumn("place", rank).where(
        col("place") <= texts_per_language
    )

    profile_sums = sorted(
        sample.mapInArrow(
            _sum_profiles_by_language, "lang string, total array<long>"
        ).collect()
    )
    totals = np.array([total for _, total in profile_sums], np.float64).reshape(
        -1, DIMENSIONS
    )
    return LanguageModel([lang for lang, _ in profile_sums], _l2_normalize(totals))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the closest language to the full ``text``, and ``score``, its cosine similarity clipped at 0.

    Ties are broken alphabetically. The result is ``und`` with score 0 if the text is null or has no letters, or if the
    model has no languages. Every row is scored independently, including duplicates, regardless of text length or other
    columns. Empty input produces empty output. No shuffle is required.
    """

    def predict(texts: pa.Array) -> list[tuple]:
        vectors = _l2_normalize(compute_trigram_profiles(texts))
        return [
            (
                (model.languages[cosines.argmax()], min(max(cosines.max(), 0.0), 1.0))
                if has_letters and model.languages
                else (UNDETERMINED, 0.0)
            )
            for has_letters, cosines in zip(
                vectors.any(axis=1), (vectors @ model.prototypes.T).round(9)
            )
        ]

    predictions = docs.withColumn(
        "score",
        make_arrow_udf(predict, _PREDICTION_TYPE, **_CHUNK_LIMITS)(valid_text()),
    )
    return predictions.withColumns(
        {field.name: col("score")[field.name] for field in _PREDICTION_TYPE}
    )


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = CHANCE_SCORE
) -> DataFrame:
    """Keep rows that score at least ``min_score`` for a known language, and set ``lang`` to that language."""
    predictions = identify_languages(
        docs.select("text", struct("*").alias("row")), model
    )
    is_accepted = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    accepted = predictions.select(
        "row", filter_without_pushdown(is_accepted, "lang_pred").alias("lang")
    )
    return accepted.select(
        col("row").withField("lang", col("lang")).alias("row")
    ).select("row.*")


def compute_trigram_profiles(texts: pa.Array) -> np.ndarray:
    """Return one profile of length ``DIMENSIONS`` per text. Signs are stored as bits, so binding is an XOR."""
    letters, counts = _count_trigrams(texts)
    alphabet, (first, second, third) = np.unique(letters, return_inverse=True)
    vectors = mix64(
        alphabet[:, None] * (DIMENSIONS // 64) + np.arange(DIMENSIONS // 64)
    )
    rotated_1 = np.roll(vectors, 1, axis=1)
    rotated_2 = np.roll(vectors, 2, axis=1)

    negative_counts = np.zeros((len(texts), DIMENSIONS))
    for start in range(0, counts.shape[1], _TRIGRAMS_PER_BATCH):
        chunk = slice(start, start + _TRIGRAMS_PER_BATCH)
        bits = np.unpackbits(
            (
                vectors[first[chunk]]
                ^ rotated_1[second[chunk]]
                ^ rotated_2[third[chunk]]
            ).view(np.uint8),
            axis=1,
        )
        negative_counts += counts[:, chunk].astype(np.float32) @ bits.astype(np.float32)
    return counts.sum(axis=1, keepdims=True) - 2 * negative_counts


def _count_trigrams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each distinct trigram's code points and its count per text. Consecutive non-letters collapse to one 0."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
    )
    code_points = decode_code_points(pack_texts(padded)[0])
    text_idx = np.repeat(np.arange(len(texts)), pc.utf8_length(padded).to_numpy())
    letter_lookup = np.bincount(code_points)
    for code_point in np.flatnonzero(letter_lookup).tolist():
        letter_lookup[code_point] = code_point if chr(code_point).isalpha() else 0
    code_points = letter_lookup[code_points]
    keep_mask = np.append(
        True,
        (code_points[1:] != 0)
        | (code_points[:-1] != 0)
        | (text_idx[1:] != text_idx[:-1]),
    )
    code_points = code_points[keep_mask]
    text_idx = text_idx[keep_mask]

    in_same_text = text_idx[:-2] == text_idx[2:]
    trigram_idx, trigrams = pd.factorize(
        (code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:])[
            in_same_text
        ]
    )
    counts = np.bincount(
        text_idx[2:][in_same_text] * len(trigrams) + trigram_idx,
        minlength=len(texts) * len(trigrams),
    )
    return [trigrams >> shift & 2**21 - 1 for shift in (42, 21, 0)], counts.reshape(
        len(texts), len(trigrams)
    )


def _sum_profiles_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(int)
    for batch in batches:
        for chunk in chunk_slices(batch["text"], **_CHUNK_LIMITS):
            vectors = np.rint(
                _l2_normalize(compute_trigram_profiles(batch["text"][chunk]))
                * _FIXED_POINT_SCALE
            ).astype(np.int64)
            for lang, vector in zip(batch["lang"][chunk].to_pylist(), vectors):
                totals[lang] += vector
    if totals:
        yield pa.record_batch({"lang": list(totals), "total": list(totals.values())})


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale integer-valued vectors to unit length, leaving zero vectors unchanged."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)

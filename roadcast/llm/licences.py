"""Detect licence notices with a paragraph classifier. Everything runs as Spark expressions, without Python workers."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_remove,
    array_sort,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    element_at,
    exp,
    explode,
    from_json,
    inline,
    lit,
    log,
    lower,
    pmod,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from roadcast.llm.licence_texts import (
    LICENCE_NAMES,
    UNKNOWN,
    generate_labelled_paragraphs,
    get_family_templates,
)
from roadcast.llm.tables import stage

FAMILIES = list(LICENCE_NAMES)
# Split at blank lines and after lines that end a sentence, so that line-wrapped notices stay in one paragraph.
PARAGRAPH_BREAK_PATTERN = r"\n(?:\s*\n|(?<=[.!?]\n|[.!?]\r\n))"
_TEMPERATURES = [2 ** (step / 4) for step in range(-8, 9)]
_MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class LicenceModel:
    """A multinomial logistic regression over a paragraph's binary word unigram and bigram features.

    Attributes:
        vocabulary: The feature n-grams, in descending order of frequency.
        weights: One row per vocabulary n-gram, with one weight per family in ``FAMILIES``.
        temperature: Divisor applied to the margins to calibrate the probabilities, fitted on held-out paragraphs.
    """

    vocabulary: list[str]
    weights: list[list[float]]
    intercepts: list[float]
    temperature: float = 1.0


def train_licence_model(
    spark: SparkSession,
    labelled: DataFrame | None = None,
    max_labelled: int = 50_000,
    max_ngrams: int = 4096,
) -> LicenceModel:
    """Train the classifier on 80% of the examples and calibrate its temperature on the rest.

    The examples are the built-in notices plus up to ``max_labelled`` rows (``family``, ``text``) sampled by hash from
    ``labelled``. A family that is null or not in ``FAMILIES`` is treated as unknown.
    """
    built_in_examples = _large_literal(
        generate_labelled_paragraphs(), "array<struct<family: string, text: string>>"
    )
    examples = spark.range(0, 1, numPartitions=1).select(inline(built_in_examples))
    if labelled is not None:
        hash_ordered = (
            labelled.select("family", "text")
            .dropna(subset="text")
            .orderBy(xxhash64("text", "family"))
        )
        examples = examples.union(hash_ordered.limit(max_labelled))
    family = when(col("family").isin(FAMILIES), col("family")).otherwise(UNKNOWN)
    examples = stage(
        examples.select(
            (array_position(lit(FAMILIES), family) - 1).cast("int").alias("label"),
            array_distinct(_extract_ngrams(col("text"))).alias("ngrams"),
            (pmod(F.hash("text"), lit(5)) == 0).alias("held_out"),
        )
    )

    training = examples.filter("NOT held_out")
    ngram_counts = (
        training.select(explode("ngrams").alias("ngram"))
        .groupBy("ngram")
        .count()
        .filter("count >= 5")
    )
    vocabulary = [
        row.ngram
        for row in ngram_counts.orderBy(desc("count"), "ngram")
        .limit(max_ngrams)
        .collect()
    ]
    features = CountVectorizerModel.from_vocabulary(
        vocabulary, "ngrams", "features"
    ).transform(training)
    estimator = LogisticRegression(
        regParam=2e-4, standardization=False, tol=1e-4, maxIter=_MAX_ITERATIONS
    )
    lr_model = estimator.fit(features)
    if lr_model.summary.totalIterations >= _MAX_ITERATIONS:
        raise RuntimeError("the licence classifier did not converge")
    model = LicenceModel(
        vocabulary,
        lr_model.coefficientMatrix.toArray().T.tolist(),
        lr_model.interceptVector.tolist(),
    )

    held_out = examples.filter("held_out").select(
        "label", _compute_margins(model, col("ngrams")).alias("margins")
    )
    losses = [
        avg(-log(_softmax(col("margins"), temperature)[col("label")]))
        for temperature in _TEMPERATURES
    ]
    return replace(
        model, temperature=min(zip(held_out.agg(*losses).first(), _TEMPERATURES))[1]
    )


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.5,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Classify every paragraph of the full ``text`` and check each prediction against that family's templates.

    A paragraph is unknown unless a family's calibrated probability is at least ``min_probability``; ties are broken by
    ``FAMILIES`` order. A prediction is confirmed if the paragraph contains at least ``min_coverage`` of the n-grams in
    one of the family's templates.

    Null or empty text yields no notices. Each row is processed independently, including duplicates, regardless of its
    length or other columns. Empty input yields empty output. No shuffle is required.

    Returns:
        The documents with ``notices`` (zero-based ``paragraph``, ``family``, ``probability``, ``coverage`` and
        ``confirmed``) and ``licences``, the sorted distinct families of the confirmed notices.
    """
    templates = _large_literal(
        [get_family_templates(family) for family in FAMILIES], "array<array<string>>"
    )

    def build_notice(index: Column, ngrams: Column, probabilities: Column) -> Column:
        probability = array_max(probabilities)
        label = (array_position(probabilities, probability) - 1).cast("int")
        family = lit(FAMILIES)[label]

        def compute_coverage(template: Column) -> Column:
            expected = array_distinct(_extract_ngrams(template))
            return _let(
                expected,
                lambda expected: size(array_intersect(ngrams, expected))
                / size(expected),
            )

        def build_struct(coverage: Column) -> Column:
            fields = {
                "paragraph": index,
                "family": family,
                "probability": probability,
                "coverage": coverage,
            }
            fields["confirmed"] = coverage >= min_coverage
            return struct(*(value.alias(name) for name, value in fields.items()))

        best_coverage = array_max(transform(templates[label], compute_coverage))
        return when(
            (family != UNKNOWN) & (probability >= min_probability),
            _let(best_coverage, build_struct),
        )

    def classify_paragraph(paragraph: Column, index: Column) -> Column:
        def classify_ngrams(ngrams: Column) -> Column:
            probabilities = _softmax(_compute_margins(model, ngrams), model.temperature)
            return _let(
                probabilities,
                lambda probabilities: build_notice(index, ngrams, probabilities),
            )

        return _let(_extract_ngrams(paragraph), classify_ngrams)

    paragraphs = split(coalesce("text", lit("")), PARAGRAPH_BREAK_PATTERN)
    confirmed_families = F.filter("notices", lambda notice: notice["confirmed"])[
        "family"
    ]
    scanned_docs = docs.withColumn(
        "notices", array_compact(transform(paragraphs, classify_paragraph))
    )
    return scanned_docs.withColumn(
        "licences", array_sort(array_distinct(confirmed_families))
    )


def _extract_ngrams(text: Column) -> Column:
    """Extract lowercase word unigrams and bigrams, normalising "licence" to "license".

    Numbers between words are skipped, since the version does not affect the family.
    """
    normalised = F.replace(lower(text), lit("licenc"), lit("licens"))

    def append_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        return concat(
            words, transform(next_words, lambda word, i: concat_ws(" ", words[i], word))
        )

    return _let(
        array_remove(split(normalised, r"[^\p{L}\p{N}]\P{L}*"), ""), append_bigrams
    )


def _compute_margins(model: LicenceModel, ngrams: Column) -> Column:
    """Compute the margin (logit) for each family.

    The n-grams are first filtered through a hash set, so weights are only looked up for the few in the vocabulary.
    """
    vocabulary = _large_literal(model.vocabulary, "array<string>")
    weights = _large_literal(model.weights, "array<array<double>>")
    known_ngrams = array_distinct(
        F.filter(ngrams, lambda ngram: ngram.isin(model.vocabulary))
    )

    def add_weights(margins: Column, ngram: Column) -> Column:
        ngram_weights = element_at(
            weights, array_position(vocabulary, ngram).cast("int")
        )
        return zip_with(margins, ngram_weights, lambda margin, weight: margin + weight)

    return aggregate(
        known_ngrams, _large_literal(model.intercepts, "array<double>"), add_weights
    )


def _softmax(margins: Column, temperature: float) -> Column:
    def exponentiate(values: Column) -> Column:
        return _let(
            array_max(values),
            lambda x_max: transform(values, lambda x: exp((x - x_max) / temperature)),
        )

    def normalise(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
        return _let(total, lambda total: transform(values, lambda x: x / total))

    return _let(_let(margins, exponentiate), normalise)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark does not eliminate common subexpressions in lambdas."""
    return transform(array(value), body)[0]


def _large_literal(value: object, schema: str) -> Column:
    """Encode a large constant as a single JSON literal, which the optimizer parses once."""
    return from_json(lit(json.dumps(value)), schema)

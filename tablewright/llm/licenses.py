"""Identify license families with a trained paragraph classifier, and confirm its predictions against templates.

The classifier is a multinomial logistic regression on each paragraph's unigrams and bigrams. The bias of the
``unknown`` class and the softmax temperature are calibrated on held-out examples. The fitted model is embedded in the
query as a small literal, so a scan is a single pass of built-in expressions with no shuffle.
"""

import json
import math
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    crc32,
    desc,
    element_at,
    exists,
    exp,
    explode,
    flatten,
    from_json,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    transform_values,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tablewright.functions.expressions import let
from tablewright.llm import license_notices
from tablewright.llm.license_notices import PROPRIETARY, UNKNOWN

# A paragraph ends at a blank line, or at a line break after the end of a sentence; wrapped lines stay together.
PARAGRAPH_BREAK_PATTERN = r"\n(?:\s*\n|(?<=[.!?]\n)|(?<=[.!?]\r\n))"
WORD_PATTERN = r"[\p{L}\p{N}]+"

# English stop words. N-grams containing only stop words and numbers are excluded from the features.
STOP_WORDS = frozenset(
    "a an and any are as at be by can for from has have if in into is it may no not of on or that the their then they "
    "this to was which who will with you".split()
)

# Open licenses often start with an "all rights reserved" header, at most this many paragraphs before the grant.
HEADING_PARAGRAPHS = 3

HELD_OUT_ONE_IN = 5
TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0, 3.0)
UNKNOWN_BIASES = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)

# Spark map lookups are linear scans, so the weights are bucketed into small maps by the n-gram's CRC32.
NGRAMS_PER_BUCKET = 4


@dataclass(frozen=True)
class LicenseModel:
    """A linear model over ``families``. Calibrated logits are ``intercepts`` plus each matched n-gram's ``weights``."""

    families: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]

    def has_features(self, words: Column) -> Column:
        """Prefilter paragraphs far more cheaply than an n-gram lookup. False only if no model n-gram is present."""
        content_words = {
            word
            for ngram in self.weights
            for word in ngram.split()
            if _is_content_word(word)
        }
        return exists(words, lambda word: word.isin(sorted(content_words)))

    def probabilities(self, words: Column) -> Column:
        buckets = [{} for _ in range(len(self.weights) // NGRAMS_PER_BUCKET + 1)]
        for ngram, weights in self.weights.items():
            buckets[zlib.crc32(ngram.encode()) % len(buckets)][ngram] = weights
        lookup = _nested_literal(buckets, "array<map<string, array<double>>>")
        weight_rows = transform(
            _ngrams(words),
            lambda ngram: get(lookup, (crc32(ngram) % len(buckets)).cast("int"))[ngram],
        )
        logits = aggregate(
            F.filter(weight_rows, isnotnull),
            _nested_literal(self.intercepts, "array<double>"),
            lambda acc, row: zip_with(acc, row, lambda a, b: a + b),
        )
        return let(logits, _softmax)


def load_notice_examples(spark: SparkSession) -> DataFrame:
    """Load the built-in labelled paragraphs as a DataFrame with ``text`` and ``family`` columns."""
    rows = [
        {"text": text, "family": family}
        for text, family in license_notices.generate_labelled_paragraphs()
    ]
    return spark.range(0, 1, numPartitions=1).select(
        inline(_nested_literal(rows, "array<struct<text: string, family: string>>"))
    )


def fit_license_model(
    examples: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 5_000,
    reg_param: float = 1e-3,
) -> LicenseModel:
    """Fit on a hash sample of at most ``max_examples`` paragraphs, using the ``max_features`` most frequent n-grams.

    ``examples`` has ``text`` and ``family`` columns; ``family`` is ``unknown`` for paragraphs with no known license.
    Rows with a null in either are dropped. A fifth of the texts is held out for calibration. If no features remain,
    the model always predicts ``unknown``.
    """
    sample = (
        examples.select("text", "family")
        .dropna()
        .orderBy(xxhash64("text"), "family")
        .limit(max_examples)
    )
    held_out = pmod(xxhash64("text"), lit(HELD_OUT_ONE_IN)) == 0
    sample = sample.select(
        "family",
        let(_tokenize(col("text")), _ngrams).alias("grams"),
        held_out.alias("held_out"),
    )
    sample.cache()
    try:
        training = sample.filter(~col("held_out"))
        counts = (
            training.select(explode("grams").alias("gram"))
            .groupBy("gram")
            .count()
            .filter(col("count") > 2)
        )
        top_ngrams = counts.orderBy(desc("count"), "gram").limit(max_features).collect()
        vocabulary = [
            ngram
            for ngram, _ in top_ngrams
            if any(map(_is_content_word, ngram.split()))
        ]
        families = [
            UNKNOWN,
            *sorted(set(training.agg(collect_set("family")).first()[0]) - {UNKNOWN}),
        ]
        if not vocabulary or len(families) == 1:
            return LicenseModel([UNKNOWN], [0.0], {})
        label = (
            array_position(_nested_literal(families, "array<string>"), col("family"))
            - 1
        )
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "grams", "features", binary=True
        )
        vectors = (
            vectorizer.transform(sample)
            .withColumn("label", label)
            .filter(col("label") >= 0)
        )
        estimator = LogisticRegression(
            family="multinomial", regParam=reg_param, standardization=False, maxIter=40
        )
        model = estimator.fit(vectors.filter(~col("held_out")))
        scored = (
            model.transform(vectors.filter("held_out"))
            .select("label", vector_to_array("rawPrediction"))
            .collect()
        )
    finally:
        sample.unpersist()
    temperature, bias = _calibrate(scored)
    intercepts = [
        float(value) + bias * (i == 0) for i, value in enumerate(model.interceptVector)
    ]
    weights = (model.coefficientMatrix.toArray().T / temperature).round(4).tolist()
    return LicenseModel(
        families,
        [value / temperature for value in intercepts],
        dict(zip(vocabulary, weights)),
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    templates: Mapping[str, Sequence[str]] | None = None,
    min_similarity: float = 0.7,
    text: str = "text",
) -> DataFrame:
    """Classify every paragraph of each document and add ``notices``, ``licenses`` and ``license`` columns.

    A notice is a paragraph whose predicted class is not ``unknown``. It has a zero-based ``paragraph`` index, the
    ``family``, its ``probability``, and a ``similarity``: the highest fraction of a template's bigrams found in the
    paragraph, across that family's ``templates``. It is ``confirmed`` if the similarity is at least ``min_similarity``.

    ``licenses`` lists the confirmed families alphabetically, excluding ``proprietary`` if it only appears in the
    header of an open license. ``license`` is the first in document order, since a license names itself before any it
    references or bundles. It defaults to ``unknown``, including for null and empty texts. Rows are processed
    independently.
    """
    if not docs.inputFiles():
        # Spark evaluates local relations before constant folding, which would reparse the model for every n-gram.
        docs = docs.coalesce(2**31 - 1)
    template_bigrams = _build_template_bigram_map(
        docs.sparkSession, templates or license_notices.get_license_templates()
    )
    families = _nested_literal(model.families, "array<string>")

    def build_notice(index: Column, words: Column, probabilities: Column) -> Column:
        max_probability = array_max(probabilities)
        predicted_family = element_at(
            families, array_position(probabilities, max_probability).cast("int")
        )

        def build_struct(family: Column, similarity: Column) -> Column:
            fields = {
                "paragraph": index,
                "family": family,
                "probability": max_probability,
                "similarity": similarity,
            }
            fields["confirmed"] = similarity >= min_similarity
            return struct(*(value.alias(field) for field, value in fields.items()))

        def match_templates(family: Column) -> Column:
            similarity = let(
                _bigrams(words),
                lambda bigrams: _max_containment(template_bigrams[family], bigrams),
            )
            return when(
                family != UNKNOWN,
                let(similarity, lambda score: build_struct(family, score)),
            )

        return let(predicted_family, match_templates)

    def classify(words: Column, index: Column) -> Column:
        notice = let(
            model.probabilities(words),
            lambda probabilities: build_notice(index, words, probabilities),
        )
        return when(model.has_features(words), notice)

    paragraphs = split(coalesce(text, lit("")), PARAGRAPH_BREAK_PATTERN)
    classified = transform(
        paragraphs,
        lambda paragraph, i: let(
            _tokenize(paragraph), lambda words: classify(words, i)
        ),
    )
    confirmed_families = let(
        F.filter("notices", lambda notice: notice["confirmed"]),
        _resolve_license_families,
    )
    return docs.withColumn("notices", F.filter(classified, isnotnull)).withColumns(
        {
            "licenses": sort_array(confirmed_families),
            "license": coalesce(get(confirmed_families, 0), lit(UNKNOWN)),
        }
    )


def _resolve_license_families(notices: Column) -> Column:
    """Return the distinct families in document order, ignoring proprietary notices in open license headers."""
    proprietary = F.filter(notices, lambda notice: notice["family"] == PROPRIETARY)
    grants = F.filter(notices, lambda notice: notice["family"] != PROPRIETARY)
    header_indices = flatten(
        transform(grants["paragraph"], lambda i: sequence(i - HEADING_PARAGRAPHS, i))
    )

    def filter_notices(first_proprietary: Column) -> Column:
        return F.filter(
            notices,
            lambda notice: (notice["family"] != PROPRIETARY)
            | (notice["paragraph"] == first_proprietary),
        )

    return array_distinct(
        let(
            array_min(array_except(proprietary["paragraph"], header_indices)),
            filter_notices,
        )["family"]
    )


def _nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal that is sent to Spark as one JSON string and parsed once, during query optimization."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def _is_content_word(word: str) -> bool:
    return word not in STOP_WORDS and not word.isdigit()


def _tokenize(paragraph: Column) -> Column:
    return regexp_extract_all(
        replace(lower(paragraph), lit("licenc"), lit("licens")), lit(WORD_PATTERN), 0
    )


def _bigrams(words: Column) -> Column:
    bigrams = transform(
        words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
    )
    return F.filter(bigrams, isnotnull)


def _ngrams(words: Column) -> Column:
    return array_union(words, _bigrams(words))


def _softmax(logits: Column) -> Column:
    def normalize(weights: Column) -> Column:
        total = aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)
        return let(
            total, lambda divisor: transform(weights, lambda weight: weight / divisor)
        )

    return let(
        let(
            array_max(logits),
            lambda max_logit: transform(logits, lambda logit: exp(logit - max_logit)),
        ),
        normalize,
    )


def _calibrate(predictions: Sequence[tuple[int, list[float]]]) -> tuple[float, float]:
    """Grid search for the temperature and ``unknown`` class bias that minimize log loss on the held-out examples."""

    def log_loss(params: tuple[float, float]) -> float:
        (temperature, bias), total = params, 0.0
        for label, (unknown_logit, *known_logits) in predictions:
            logits = [
                logit / temperature for logit in (unknown_logit + bias, *known_logits)
            ]
            max_logit = max(logits)
            total += (
                max_logit
                + math.log(sum(math.exp(logit - max_logit) for logit in logits))
                - logits[label]
            )
        return total

    return min([(1.0, 0.0), *product(TEMPERATURES, UNKNOWN_BIASES)], key=log_loss)


def _build_template_bigram_map(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> Column:
    """Build a map literal from each family to the distinct bigrams of each of its templates."""
    bigram_map = transform_values(
        _nested_literal(templates, "map<string, array<string>>"),
        lambda _, texts: transform(
            texts, lambda text: array_distinct(let(_tokenize(text), _bigrams))
        ),
    )
    return _nested_literal(
        spark.range(0, 1, numPartitions=1).select(bigram_map).first()[0],
        "map<string, array<array<string>>>",
    )


def _max_containment(templates: Column, bigrams: Column) -> Column:
    scores = transform(
        templates,
        lambda template: try_divide(
            size(array_intersect(template, bigrams)), size(template)
        ),
    )
    return coalesce(array_max(scores), lit(0.0))

"""Detect the licences declared in documents, using only DataFrame functions and no shuffle.

A logistic regression over unigrams and bigrams gives each paragraph a probability for every licence family and
for ``unknown``. A prediction is confirmed if the paragraph also contains most of one of the family's templates. A
multi-licence paragraph is classified once per family, with the other families' template n-grams removed.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    exists,
    exp,
    explode,
    expr,
    flatten,
    forall,
    from_json,
    get,
    lit,
    log,
    lower,
    map_filter,
    map_keys,
    pmod,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from orderlake.llm.corpus import bounded_sample, materialize, sanitize_text
from orderlake.llm.license_texts import PROPRIETARY, UNKNOWN, examples, templates

BACKGROUND_PARAGRAPHS = 2000
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.8
# English stop words. N-grams made up entirely of these are not used as features.
STOP_WORDS = (
    "a an and any are as at be but by for from in into is it its me no not of on or that the this to was with you"
).split()

# A blank line, or a line break after the end of a sentence. This keeps line-wrapped notices in one paragraph.
_PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?]\r?\n))"
_TEMPERATURES = (0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0)
_UNKNOWN_SHIFTS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated log-odds coefficients per family (``unknown`` first) and each family's template n-grams.

    The vocabulary comes only from the built-in texts, so it has a few hundred n-grams and the model is small enough
    to embed in a query as a literal.
    """

    families: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    templates: dict[str, list[list[str]]]


def train_license_model(
    docs: DataFrame, background_paragraphs: int = BACKGROUND_PARAGRAPHS
) -> LicenseModel:
    """Train on the built-in examples plus up to ``background_paragraphs`` negative examples sampled from ``docs``.

    Sampled paragraphs that resemble a template are excluded. A quarter of all examples is held out to calibrate the
    model with a single temperature and a logit shift for the unknown class.
    """
    spark = docs.sparkSession
    templates_by_family = dict(
        _featurize_builtin_texts(spark, templates())
        .groupBy("family")
        .agg(collect_list("grams"))
        .collect()
    )
    families = [UNKNOWN, *sorted(templates_by_family)]
    examples_df = _featurize_builtin_texts(spark, examples())
    vocabulary = sorted(
        row.gram
        for row in examples_df.select(explode("grams").alias("gram"))
        .distinct()
        .collect()
    )

    all_templates = _json_literal(
        [template for group in templates_by_family.values() for template in group],
        "array<array<string>>",
    )
    sample_df = _sample_paragraphs(docs, background_paragraphs).withColumn(
        "family", lit(UNKNOWN)
    )
    sample_df = materialize(
        sample_df.select(
            "draw",
            "family",
            _extract_known_ngrams(col("words"), vocabulary).alias("grams"),
        ),
        "background",
    )
    negatives_df = sample_df.filter(
        _max_template_similarity(all_templates, col("grams")) < MIN_SIMILARITY
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    labelled_df = vectorizer.transform(
        examples_df.unionByName(negatives_df)
        .repartition(1)
        .sortWithinPartitions("draw")
    ).select(
        (array_position(lit(families), col("family")) - 1).cast("int").alias("label"),
        "features",
        (pmod(xxhash64("draw"), 4) == 0).alias("held_out"),
    )
    dataset_df = materialize(labelled_df, "license-examples")
    regression = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40
    )
    fitted_model = regression.fit(dataset_df.filter("NOT held_out"))

    temperature, shift = _fit_calibration(
        fitted_model.transform(dataset_df.filter("held_out"))
    )
    intercepts = fitted_model.interceptVector.toArray() / temperature
    intercepts[0] += shift
    weights = fitted_model.coefficientMatrix.toArray().T / temperature
    return LicenseModel(
        families,
        intercepts.tolist(),
        dict(zip(vocabulary, weights.tolist())),
        templates_by_family,
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = MIN_PROBABILITY,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Classify every paragraph of ``text`` and add the ``findings``, ``licenses`` and ``license`` columns.

    ``findings`` has one entry per ``paragraph`` (zero-based index) and ``family`` whose ``probability`` is at least
    ``min_probability``. Each entry also has a ``similarity`` (the fraction of the closest template's n-grams found
    in the paragraph) and is ``confirmed`` if that reaches ``min_similarity``.

    ``licenses`` lists the confirmed families alphabetically. ``license`` is the most probable of them, with ties
    broken alphabetically, or ``unknown`` if there are none, as with null or empty text. It is ``proprietary`` only
    if no other family is confirmed, because many open-source notices begin by reserving all rights.
    """
    classifier = _Classifier(model)

    def classify_paragraph(paragraph: Column) -> Column:
        return transform(
            classifier.readings(paragraph.grams),
            lambda candidate: build_finding(paragraph, candidate),
        )

    def build_finding(paragraph: Column, candidate: Column) -> Column:
        similarity = _max_template_similarity(
            classifier.templates[candidate.family], paragraph.grams
        )
        return struct(
            paragraph.number.alias("paragraph"),
            candidate.family.alias("family"),
            classifier.probability(candidate.grams, candidate.family).alias(
                "probability"
            ),
            similarity.alias("similarity"),
            (similarity >= min_similarity).alias("confirmed"),
        )

    def sort_key(finding: Column) -> Column:
        return struct(
            finding.family == PROPRIETARY,
            -finding.probability,
            finding.family.alias("family"),
        )

    paragraphs = transform(
        transform(_split_paragraphs(), _tokenize),
        lambda tokens, index: struct(
            index.alias("number"),
            _extract_known_ngrams(tokens, list(model.weights)).alias("grams"),
        ),
    )
    license_paragraphs = F.filter(
        paragraphs, lambda paragraph: classifier.likeliest(paragraph.grams) != UNKNOWN
    )
    findings = F.filter(
        flatten(transform(license_paragraphs, classify_paragraph)),
        lambda finding: finding.probability >= min_probability,
    )
    confirmed = F.filter("findings", lambda finding: finding.confirmed)
    return docs.withColumn("findings", findings).withColumns(
        {
            "licenses": sort_array(array_distinct(confirmed.family)),
            "license": coalesce(
                array_min(transform(confirmed, sort_key)).family, lit(UNKNOWN)
            ),
        }
    )


class _Classifier:
    """Evaluates a ``LicenseModel`` as column expressions over a paragraph's in-vocabulary n-grams."""

    def __init__(self, model: LicenseModel):
        self.families = lit(model.families)
        self.intercepts = _json_literal(model.intercepts, "array<double>")
        self.weights = _json_literal(model.weights, "map<string, array<double>>")
        self.templates = _json_literal(
            model.templates, "map<string, array<array<string>>>"
        )

    def likeliest(self, ngrams: Column) -> Column:
        position = _evaluate_once(
            self._logits(ngrams),
            lambda logits: array_position(logits, array_max(logits)),
        )
        return element_at(self.families, position.cast("int"))

    def probability(self, ngrams: Column, family: Column) -> Column:
        position = array_position(self.families, family).cast("int")
        return _evaluate_once(
            self._logits(ngrams),
            lambda logits: _softmax(logits, element_at(logits, position)),
        )

    def readings(self, ngrams: Column) -> Column:
        """Return each candidate ``family`` with the paragraph's ``grams``, minus those specific to other candidates.

        The candidates are the most probable family and any family with a fully matched multi-word template. A single
        word is not enough evidence for a second family: "mit" is also a German word.
        """

        def is_full_match(template: Column) -> Column:
            return (size(template) > 1) & forall(
                template, lambda ngram: array_contains(ngrams, ngram)
            )

        def build_candidate(family: Column, candidate_families: Column) -> Column:
            template_ngrams = flatten(
                transform(
                    candidate_families, lambda name: flatten(self.templates[name])
                )
            )
            other_family_ngrams = array_except(
                template_ngrams, flatten(self.templates[family])
            )
            return struct(
                family.alias("family"),
                array_except(ngrams, other_family_ngrams).alias("grams"),
            )

        matched_families = map_keys(
            map_filter(
                self.templates,
                lambda _, family_templates: exists(family_templates, is_full_match),
            )
        )
        return _evaluate_once(
            array_union(array(self.likeliest(ngrams)), matched_families),
            lambda candidate_families: transform(
                candidate_families,
                lambda family: build_candidate(family, candidate_families),
            ),
        )

    def _logits(self, ngrams: Column) -> Column:
        def add_weights(acc: Column, ngram: Column) -> Column:
            return zip_with(
                acc, self.weights[ngram], lambda total, weight: total + weight
            )

        return aggregate(ngrams, self.intercepts, add_weights)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it per reference."""
    return transform(array(value), func)[0]


def _sample_paragraphs(docs: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` documents and tokenize one paragraph from each into ``words``."""
    sample_df = bounded_sample(docs.select("doc_id", "text"), limit)
    paragraph = get(
        _split_paragraphs(), pmod("draw", size(_split_paragraphs())).cast("int")
    )
    return sample_df.select("draw", _tokenize(paragraph).alias("words"))


def _featurize_builtin_texts(
    spark: SparkSession, texts: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return each text's index (``draw``), ``family`` and ``grams``, dropping n-grams made only of stop words."""
    texts_df = spark.range(1, numPartitions=1).select(
        posexplode(_json_literal(texts, "array<array<string>>"))
    )
    tokens = _tokenize(col("col")[1])
    ngrams = array_distinct(concat(tokens, _bigrams(tokens)))
    feature_ngrams = F.filter(
        ngrams,
        lambda ngram: exists(split(ngram, " "), lambda token: ~token.isin(STOP_WORDS)),
    )
    return texts_df.select(
        col("pos").cast("long").alias("draw"),
        col("col")[0].alias("family"),
        feature_ngrams.alias("grams"),
    )


def _fit_calibration(predictions_df: DataFrame) -> tuple[float, float]:
    """Grid-search the temperature and unknown-class shift that minimize log loss on the held-out predictions."""
    param_grid = list(product(_TEMPERATURES, _UNKNOWN_SHIFTS))
    logits_expr = "transform(raw, (logit, place) -> logit / setting[0] + if(place = 0, setting[1], 0))"
    calibrated_df = predictions_df.select(
        "label",
        vector_to_array("rawPrediction").alias("raw"),
        posexplode(_json_literal(param_grid, "array<array<double>>")).alias(
            "number", "setting"
        ),
    ).withColumn("logits", expr(logits_expr))
    loss = -log(_softmax(col("logits"), expr("logits[label]")) + 1e-12)
    return param_grid[
        calibrated_df.groupBy("number")
        .agg(avg(loss).alias("loss"))
        .orderBy("loss", "number")
        .first()
        .number
    ]


def _softmax(logits: Column, target_logit: Column) -> Column:
    return 1 / aggregate(
        logits, lit(0.0), lambda acc, logit: acc + exp(logit - target_logit)
    )


def _max_template_similarity(candidate_templates: Column, ngrams: Column) -> Column:
    return array_max(
        transform(
            candidate_templates,
            lambda template: size(array_intersect(template, ngrams)) / size(template),
        )
    )


def _split_paragraphs() -> Column:
    return split(sanitize_text(), _PARAGRAPH_BREAK)


def _tokenize(paragraph: Column) -> Column:
    normalized = replace(lower(paragraph), lit("licenc"), lit("licens"))
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)


def _bigrams(tokens: Column) -> Column:
    """Join each token to the next one. The last element of the result is null."""
    next_tokens = F.slice(tokens, 2, size(tokens))
    return zip_with(
        tokens,
        next_tokens,
        lambda token, next_token: concat(token, lit(" "), next_token),
    )


def _extract_known_ngrams(tokens: Column, vocabulary: Sequence[str]) -> Column:
    """Return the distinct unigrams and bigrams that are in the vocabulary."""
    return array_distinct(
        F.filter(concat(tokens, _bigrams(tokens)), lambda ngram: ngram.isin(vocabulary))
    )


def _json_literal(value: object, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)

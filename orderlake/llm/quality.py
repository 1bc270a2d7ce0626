"""Quality filtering: keep documents that are long enough, not repetitive, and close to a language's distribution.

Each document's character-class and common-word histograms are compared with per-language references using the
Jensen-Shannon distance, which ranges from 0 for identical distributions to 1 for disjoint ones. The first histogram
detects symbol spam, all-caps text and numeric tables; the second detects keyword lists and gibberish.
"""

from __future__ import annotations

import string
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from orderlake.llm.arrays import code_points, factorize, parent_indices
from orderlake.llm.corpus import MAX_LANGUAGES, labelled_languages, sanitize_text
from orderlake.llm.tasks import Columns, add_columns, map_slices
from orderlake.llm.words import TokenizedWords

CLASSES = LETTER, CAPITAL, DIGIT, SPACE, PUNCTUATION, SYMBOL, OTHER = range(7)
SYMBOLS = "#*$%&|<>"
SHARE_BINS = 1000
_WORD_STRIP_CHARS = string.punctuation + "«»„“”‘’¡¿…"
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"
_VERDICT_SCHEMA = (
    "kept boolean, reference_lang string, char_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. The maximum distances apply to long documents.

    Short documents have more sampling noise, so they are allowed an extra ``noise_allowance`` times the expected
    divergence of a same-sized sample of characters or words from the reference. Valid prose may contain dates and
    figures, so digits count as letters up to ``free_digit_share`` of a text.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.17
    max_word_distance: float = 0.28
    noise_allowance: float = 1.0
    free_digit_share: float = 0.2
    common_words: int = 24


@dataclass(frozen=True)
class LanguageReference:
    """Reference distributions for a language. The last entry of ``word_shares`` covers all words not in ``words``."""

    lang: str | None
    class_shares: np.ndarray
    words: tuple[str, ...]
    word_shares: np.ndarray


def learn_references(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    max_languages: int = MAX_LANGUAGES,
) -> list[LanguageReference]:
    """Build a reference for each ``lang`` from exact counts over all documents that pass the base rules.

    Each character class uses its median share across documents, which is robust to low-quality outliers. Unlabelled
    documents are excluded, unless all are unlabelled, in which case they form a single reference. Raises
    ``TrainingDataError`` if there are more than ``max_languages`` languages.
    """
    languages = labelled_languages(docs, max_languages) or [None]

    def compute_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from _count_by_language(
                _TextProfile(batch["text"], rules),
                pc.index_in(batch["lang"], pa.array(languages, "string")),
            )

    texts = docs.select("lang", sanitize_text().alias("text"))
    partial_counts = map_slices(
        texts,
        compute_partial_counts,
        "language int, kind int, word string, cell int, n long",
    )
    totals = partial_counts.groupBy("language", "kind", "word", "cell").agg(
        F.sum("n").alias("n")
    )
    # Each task keeps only its local top words before the shuffle. Take one extra, since a word may be all punctuation.
    rank = row_number().over(
        Window.partitionBy("language", "kind", "cell").orderBy(desc("n"), "word")
    )
    table = (
        totals.withColumn("rank", rank)
        .filter(col("rank") <= rules.common_words + 1)
        .toArrow()
        .sort_by("rank")
    )
    lang_ids = sorted(table["language"].unique().to_pylist())
    return [
        _build_reference(
            languages[lang_id], table.filter(pc.field("language") == lang_id), rules
        )
        for lang_id in lang_ids
    ]


def assess_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag for each ``text``. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once;
    - ``base_failed``: too few words (including null or empty text) or too many repeated words;
    - ``reference_lang``, ``char_distance`` and ``word_distance``: the nearest reference by word distance, regardless
      of ``lang``, and the distances to it. If there are no words or no references, these are null and only the
      base rules apply.
    """
    references_broadcast = docs.sparkSession.sparkContext.broadcast(list(references))

    def assess_batch(texts: pa.Array) -> Columns:
        profile = _TextProfile(texts, rules)
        word_chars = profile.classes.sum(axis=1) - profile.classes[:, SPACE]
        counts = (
            profile.words.counts,
            word_chars,
            profile.classes[:, SYMBOL],
            _count_duplicate_lines(texts),
        )
        return (
            *counts,
            profile.repeat_words,
            profile.base_failed,
            *_evaluate_profile(profile, references_broadcast.value),
        )

    return add_columns(
        docs, assess_batch, f"{_METRICS_SCHEMA}, {_VERDICT_SCHEMA}", sanitize_text()
    )


def jensen_shannon_distance(
    counts: np.ndarray, reference_probs: np.ndarray
) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance between each row of ``counts`` and a reference distribution."""
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(
        np.maximum(
            _entropy((probs + reference_probs) / 2)
            - (_entropy(probs) + _entropy(reference_probs)) / 2,
            0,
        )
    )


class _TextProfile:
    """Statistics for a batch of texts, used both to learn references and to assess quality."""

    def __init__(self, texts: pa.Array, rules: QualityRules):
        self.rules = rules
        self.words = TokenizedWords.of(texts)
        char_codes, offsets = code_points(texts)
        self.classes = _histograms(
            parent_indices(offsets),
            _character_classes()[char_codes],
            len(texts),
            len(CLASSES),
        )
        exempt_digits = np.minimum(
            self.classes[:, DIGIT], rules.free_digit_share * np.diff(offsets)
        ).astype(np.int64)
        self.classes[:, DIGIT] -= exempt_digits
        self.classes[:, LETTER] += exempt_digits
        self.terms = pc.utf8_lower(
            pc.utf8_trim(self.words.vocabulary, _WORD_STRIP_CHARS)
        )

    @cached_property
    def repeat_words(self) -> np.ndarray:
        words = self.words
        vocab_size = len(self.words.vocabulary)
        starts = words.window_starts(3)
        trigram_keys = words.text[starts]
        for shift in range(3):
            if int(trigram_keys.max(initial=0)) * vocab_size >= 1 << 62:
                trigram_keys = factorize(trigram_keys)
            trigram_keys = trigram_keys * vocab_size + words.codes[starts + shift]
        trigram_keys = factorize(trigram_keys)
        is_repeated = np.zeros(len(words.codes), bool)
        is_repeated[
            starts[np.bincount(trigram_keys)[trigram_keys] > 1, None] + np.arange(3)
        ] = True
        return np.bincount(words.text[is_repeated], minlength=len(words.counts))

    @cached_property
    def base_failed(self) -> np.ndarray:
        counts = self.words.counts
        return (counts < self.rules.min_words) | (
            100 * self.repeat_words > self.rules.max_repeat_percent * counts
        )


_WORD, _ALL_WORDS, _CLASS_SHARE = range(3)


def _count_by_language(profile: _TextProfile, lang_ids: pa.Array) -> Iterator[Columns]:
    """Yield per-language term counts, total word counts, and document counts by character class and share bin."""
    masked_lang_ids = np.where(
        profile.base_failed, -1, lang_ids.fill_null(-1).to_numpy()
    )
    terms = profile.terms.dictionary_encode()
    term_ids = terms.indices.to_numpy()[profile.words.codes]
    share_bins = np.rint(
        SHARE_BINS
        * profile.classes
        / np.maximum(profile.classes.sum(axis=1, keepdims=True), 1)
    )
    cells = share_bins.astype(np.int32) + (SHARE_BINS + 1) * np.array(CLASSES)
    for lang_id in np.unique(masked_lang_ids[masked_lang_ids >= 0]):
        in_language = masked_lang_ids == lang_id
        term_counts = np.bincount(
            term_ids[np.repeat(in_language, profile.words.counts)]
        )
        seen_ids = np.flatnonzero(term_counts)
        cell_histogram = np.unique_counts(cells[in_language])
        for kind, word, cell, n in (
            (
                _WORD,
                terms.dictionary.take(seen_ids),
                pa.nulls(len(seen_ids)),
                term_counts[seen_ids],
            ),
            (_ALL_WORDS, [None], [None], [term_counts.sum()]),
            (
                _CLASS_SHARE,
                pa.nulls(len(cell_histogram.values)),
                cell_histogram.values,
                cell_histogram.counts,
            ),
        ):
            yield np.full(len(n), lang_id), np.full(len(n), kind), word, cell, n


def _build_reference(
    lang: str | None, stats: pa.Table, rules: QualityRules
) -> LanguageReference:
    words, total, shares = (
        stats.filter(pc.field("kind") == kind)
        for kind in (_WORD, _ALL_WORDS, _CLASS_SHARE)
    )
    doc_counts = np.bincount(
        shares["cell"], shares["n"], len(CLASSES) * (SHARE_BINS + 1)
    ).reshape(len(CLASSES), -1)
    medians = np.argmax(
        2 * doc_counts.cumsum(axis=1) >= doc_counts.sum(axis=1, keepdims=True), axis=1
    )
    top_words = words.filter(pc.field("word") != "")[: rules.common_words]
    counts = np.append(
        top_words["n"].to_numpy(),
        total["n"][0].as_py() - top_words["n"].to_numpy().sum(),
    )
    return LanguageReference(
        lang,
        _normalize_counts(medians),
        tuple(top_words["word"].to_pylist()),
        _normalize_counts(counts),
    )


def _evaluate_profile(
    profile: _TextProfile, references: Sequence[LanguageReference]
) -> Columns:
    words, rules = profile.words, profile.rules
    n_texts = len(words.counts)
    if not references:
        return ~profile.base_failed, *[pa.nulls(n_texts)] * 3

    vocab = {
        word: idx
        for idx, word in enumerate({word for ref in references for word in ref.words})
    }
    term_ids = (
        pc.index_in(profile.terms, pa.array(list(vocab), profile.terms.type))
        .fill_null(len(vocab))
        .to_numpy()
    )
    term_counts = _histograms(
        words.text, term_ids[words.codes], n_texts, len(vocab) + 1
    )
    distances = np.zeros((2, len(references), n_texts))
    for idx, reference in enumerate(references):
        common_counts = term_counts[:, [vocab[word] for word in reference.words]]
        word_counts = np.column_stack(
            [common_counts, words.counts - common_counts.sum(axis=1)]
        )
        distances[0, idx] = jensen_shannon_distance(
            profile.classes, reference.class_shares
        )
        distances[1, idx] = jensen_shannon_distance(word_counts, reference.word_shares)
    nearest = distances[1].argmin(axis=0)
    char_distance, word_distance = distances[:, nearest, np.arange(n_texts)]

    def adjust_threshold(
        threshold: float, n_bins: int, n_samples: np.ndarray
    ) -> np.ndarray:
        return np.sqrt(
            threshold**2
            + rules.noise_allowance
            * (n_bins - 1)
            / (8 * np.log(2) * np.maximum(n_samples, 1))
        )

    within_threshold = char_distance <= adjust_threshold(
        rules.max_char_distance, len(CLASSES), profile.classes.sum(axis=1)
    )
    within_threshold &= word_distance <= adjust_threshold(
        rules.max_word_distance, rules.common_words + 1, words.counts
    )
    langs = np.array([reference.lang for reference in references], object)[nearest]
    details = (
        pa.array(values, mask=words.counts == 0)
        for values in (langs, char_distance, word_distance)
    )
    return within_threshold & ~profile.base_failed, *details


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = pc.not_equal(pc.ascii_ltrim_whitespace(lines), "").to_numpy(
        zero_copy_only=False
    )
    text_idx = pc.list_parent_indices(lines_per_text).to_numpy()[has_word]
    distinct_keys = np.unique(
        text_idx << 32 | lines.dictionary_encode().indices.to_numpy()[has_word]
    )
    return np.bincount(text_idx, minlength=len(texts)) - np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


@cache
def _character_classes() -> np.ndarray:
    """Return a lookup table from code point to character class."""
    categories = np.fromiter(
        map(unicodedata.category, map(chr, range(sys.maxunicode + 1))), "U2"
    )
    classes = np.full(len(categories), OTHER, np.uint8)
    for prefix, class_id in (
        ("L", LETTER),
        ("M", LETTER),
        ("Lu", CAPITAL),
        ("N", DIGIT),
        ("P", PUNCTUATION),
    ):
        classes[np.strings.startswith(categories, prefix)] = class_id
    classes[list(string.whitespace.encode())] = SPACE
    classes[list(SYMBOLS.encode())] = SYMBOL
    return classes


def _histograms(
    text_idx: np.ndarray, bin_idx: np.ndarray, n_texts: int, n_bins: int
) -> np.ndarray:
    return np.bincount(text_idx * n_bins + bin_idx, minlength=n_texts * n_bins).reshape(
        n_texts, n_bins
    )


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / max(counts.sum(), 1)


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

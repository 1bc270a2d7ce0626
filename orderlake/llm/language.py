"""Word-level language identification with support for code-switching.

Each word's script determines its candidate languages, which are scored on its character n-grams. Viterbi decoding
then assigns the best language to every word, with a penalty for each language switch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderlake.llm.arrays import (
    code_points,
    list_array,
    lengths_to_offsets,
    parent_indices,
    local_indices,
    struct_array,
)
from orderlake.llm.corpus import MAX_LANGUAGES, labelled_languages, sanitize_text
from orderlake.llm.scripts import SCRIPTS, script_table
from orderlake.llm.tasks import SLICE_BYTES, Columns, add_columns, map_slices
from orderlake.llm.words import TokenizedWords

UNDETERMINED = "und"
SWITCH_PENALTY = 10.0
FEATURE_BITS = 16
NGRAM_SIZES = 3
# A language is considered to use a script if it accounts for at least this fraction of the language's letters.
MIN_SCRIPT_SHARE = 0.01
# Cap on the log-likelihood penalty that a single word, such as a name, can apply to a language.
MAX_WORD_EVIDENCE = 6.0
_SMOOTHING = 0.01
_IMPOSSIBLE_LOG_PROB = -1e4
_NUM_FEATURES = 1 << FEATURE_BITS


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log probabilities of hashed n-grams, and a mask of the scripts each language uses."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    uses_script: np.ndarray


def learn_languages(
    docs: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Train a model from the n-gram and script counts of every ``text`` with a ``lang`` label.

    The model takes 256 KB per language. Raises ``TrainingDataError`` if there are more than ``max_languages``.
    """
    languages = [
        lang for lang in labelled_languages(docs, max_languages) if lang != UNDETERMINED
    ]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = defaultdict(int)
        for batch in batches:
            for lang in batch["lang"].unique():
                totals[languages.index(lang.as_py())] += _count_features(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                )
        for lang_idx, counts in totals.items():
            feature_ids = np.flatnonzero(counts)
            yield np.full(len(feature_ids), lang_idx), feature_ids, counts[feature_ids]

    labelled_df = docs.filter(col("lang").isin(languages)).select(
        "lang", sanitize_text().alias("text")
    )
    partial_counts = map_slices(
        labelled_df,
        count_partition,
        "language int, feature int, n long",
        2 * SLICE_BYTES,
    )
    aggregated = (
        partial_counts.groupBy("language", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), _NUM_FEATURES + len(SCRIPTS)))
    counts[aggregated["language"].to_numpy(), aggregated["feature"].to_numpy()] = (
        aggregated["n"].to_numpy()
    )
    observed = np.flatnonzero(counts.any(axis=1))
    ngrams, scripts = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts[observed], [_NUM_FEATURES])
    )
    log_probabilities = np.log(
        (1 - _SMOOTHING) * ngrams + _SMOOTHING / _NUM_FEATURES
    ).astype(np.float32)
    return LanguageModel(
        tuple(languages[i] for i in observed),
        log_probabilities,
        scripts >= MIN_SCRIPT_SHARE,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans``, predicted from the full ``text`` only.

    ``spans`` holds the ``lang`` of each word range [``first_word``, ``end_word``), or ``und`` if no known language
    uses its script. ``lang_pred`` is the known language with the most letters across those spans; ties go to the
    one with more training documents. ``score`` is its share of all letters times its probability on the words
    assigned to it. Null texts and texts without letters get ``und``, 0 and no spans, as do all texts if the model
    is empty.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(
        docs,
        lambda texts: _identify_batch(texts, broadcast_model.value, switch_penalty),
        "lang_pred string, score double, spans array<struct<lang: string, first_word: int, end_word: int>>",
        sanitize_text(),
        slice_bytes=16 * SLICE_BYTES // max(len(model.languages), 8),
    )


def viterbi(
    scores: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return one state per row of ``scores``, maximizing each sequence's total score minus its switch penalties.

    Decoding is vectorized across sequences. They are ordered longest first, so each step covers a contiguous slice.
    """
    lengths = np.diff(offsets)
    step = local_indices(offsets)
    bounds = lengths_to_offsets(np.bincount(step))
    packed_idx = (
        bounds[step]
        + np.argsort(np.argsort(-lengths, kind="stable"))[parent_indices(offsets)]
    )
    steps = list(zip(bounds.tolist(), bounds[1:].tolist()))

    trellis = np.empty(scores.shape[::-1], scores.dtype)
    trellis[:, packed_idx] = scores.T
    prev_scores = np.zeros((scores.shape[1], len(lengths)), scores.dtype)
    for start, end in steps:
        current = trellis[:, start:end]
        current += prev_scores[:, : end - start]
        current -= current.max(axis=0)
        prev_scores = np.maximum(current, -switch_penalty)

    path = trellis.argmax(axis=0)
    for (start, _), (next_start, end) in zip(steps[-2::-1], steps[::-1]):
        next_states = path[next_start:end]
        keep_state = (
            trellis[next_states, np.arange(start, start + len(next_states))]
            >= -switch_penalty
        )
        np.copyto(path[start : start + len(next_states)], next_states, where=keep_state)
    return path[packed_idx]


class _EncodedWords:
    """The lowercased letters of distinct words as a flat code point array, with a space after each word."""

    def __init__(self, vocabulary: pa.Array):
        separator = pa.scalar(" ", vocabulary.type)
        joined = pc.binary_join(
            list_array(vocabulary, np.array([0, len(vocabulary)])), separator
        )
        points = np.append(code_points(pc.utf8_lower(joined))[0], np.uint32(ord(" ")))
        scripts = script_table()[points]
        keep_mask = ((scripts > 0) | (points == ord(" "))) & (len(vocabulary) > 0)
        self.points = points[keep_mask]
        self.scripts = scripts[keep_mask]
        self.offsets = np.append(0, np.flatnonzero(self.scripts == 0) + 1)
        self.letters = np.diff(self.offsets) - 1

    def features(self) -> Iterator[np.ndarray]:
        """For each n-gram size, yield the hash of the n-gram ending at each position. Words are left-padded."""
        hashes = np.zeros_like(self.points)
        lagged_points = self.points
        in_word = np.ones(len(hashes), bool)
        for size in range(1, NGRAM_SIZES + 1):
            hashes = (hashes ^ (hashes >> 15) ^ lagged_points) * np.uint32(
                0x9E3779B1
            ) + np.uint32(size)
            yield (hashes >> (32 - FEATURE_BITS)).astype(np.intp)
            in_word &= np.roll(self.scripts, size) > 0
            lagged_points = np.roll(self.points, size) * in_word


def _count_features(texts: pa.Array) -> np.ndarray:
    words = TokenizedWords.of(texts)
    encoded = _EncodedWords(words.vocabulary)
    weights = np.repeat(
        np.bincount(words.codes) * (encoded.letters > 0), encoded.letters + 1
    ).astype(float)
    ngrams = sum(
        np.bincount(features, weights, _NUM_FEATURES) for features in encoded.features()
    )
    scripts = np.bincount(
        encoded.scripts, weights * (encoded.scripts > 0), len(SCRIPTS)
    )
    return np.concatenate([ngrams, scripts]).astype(np.int64)


def _score_words(encoded: _EncodedWords, model: LanguageModel) -> np.ndarray:
    """Score each word per language (``und`` last), relative to the best candidate. Words without letters score 0."""
    features = list(encoded.features())
    starts = encoded.offsets[:-1]
    scores = np.zeros((len(model.languages) + 1, len(starts)), np.float32)
    for lang_idx, log_probs in enumerate(model.log_probabilities):
        scores[lang_idx] = (
            np.add.reduceat(sum(log_probs[hashes] for hashes in features), starts)
            / NGRAM_SIZES
        )
    candidates = np.vstack([model.uses_script, ~model.uses_script.any(axis=0)])[
        :, encoded.scripts[starts]
    ]
    log_ratios = scores - np.where(candidates, scores, -np.inf).max(axis=0)
    return (
        np.where(
            candidates, np.maximum(log_ratios, -MAX_WORD_EVIDENCE), _IMPOSSIBLE_LOG_PROB
        )
        * (encoded.letters > 0)
    ).T


def _identify_batch(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> Columns:
    words = TokenizedWords.of(texts)
    encoded = _EncodedWords(words.vocabulary)
    scores = np.ascontiguousarray(_score_words(encoded, model)).take(
        words.codes, axis=0
    )
    path = viterbi(scores, words.offsets, switch_penalty)

    labels = pa.array([*model.languages, UNDETERMINED])
    n_texts = len(texts)
    n_languages = len(model.languages)
    text_lang_keys = words.text * len(labels) + path
    letter_counts = np.bincount(
        text_lang_keys, encoded.letters[words.codes], n_texts * len(labels)
    ).reshape(n_texts, -1)
    has_prediction = letter_counts.any(axis=1) & (n_languages > 0)
    predicted = np.where(
        has_prediction,
        letter_counts[:, : max(n_languages, 1)].argmax(axis=1),
        n_languages,
    )

    in_predicted_lang = path == predicted[words.text]
    log_likelihood = np.array(
        [
            np.bincount(words.text, column * in_predicted_lang, n_texts)
            for column in scores.T
        ],
        float,
    )
    likelihood = np.exp(log_likelihood - log_likelihood.max(axis=0))
    probability = likelihood[predicted, np.arange(n_texts)] / likelihood.sum(axis=0)
    share = letter_counts[np.arange(n_texts), predicted] / np.maximum(
        letter_counts.sum(axis=1), 1
    )

    bounds = np.append(
        np.flatnonzero(np.diff(text_lang_keys, prepend=-1)), len(text_lang_keys)
    )
    span_mask = has_prediction[words.text[bounds[:-1]]]
    starts = bounds[:-1][span_mask]
    ends = bounds[1:][span_mask]
    text_start = words.offsets[words.text[starts]]
    spans = struct_array(
        lang=labels.take(path[starts]),
        first_word=starts - text_start,
        end_word=ends - text_start,
    )
    return (
        labels.take(predicted),
        share * probability * has_prediction,
        list_array(spans, np.searchsorted(starts, words.offsets)),
    )

"""Language identification for mixed-language text: span labels and each document's dominant language.

Each word's script determines its candidate languages, which are scored using character n-grams.
The Viterbi algorithm then finds the best language sequence, with a penalty for each switch.
Training and inference each take one pass over the texts, which are never shuffled.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from lastro.llm.batches import (
    limit_arrow_batch_size,
    apply_text_udf,
    iter_slices,
    sanitize_text,
)
from lastro.llm.words import Words, build_character_classes, split_words

UNDETERMINED = "und"

# Recognized Unicode scripts. Letters from all other scripts share one fallback category.
_SCRIPTS = """Latin Greek Cyrillic Armenian Hebrew Arabic Devanagari Bengali Gurmukhi Gujarati Oriya
    Tamil Telugu Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic Khmer
    Hiragana Katakana Han""".split()
_SCRIPT_COUNT = len(_SCRIPTS) + 2
# A language is a candidate for a script if at least this fraction of its words use that script.
_MIN_SCRIPT_SHARE = 0.02
_EXCLUDED_SCORE = -1e6

_MAX_NGRAM_LENGTH = 4
_SMOOTHING = 0.1
# Size limits for the n-gram feature hashing table, per language and in total.
_MAX_BUCKETS = 1 << 18
_MAX_CELLS = 1 << 23
# Decoding a slice takes one step per word of its longest text, so fewer, larger slices are faster.
_LABEL_SLICE_BYTES = 3 << 20

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64(), "lang": pa.string()})
_LABELS_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "spans": pa.list_(_SPAN_TYPE)}
)


class LanguageModel(NamedTuple):
    """A trained language identification model. Its size is bounded regardless of corpus size."""

    languages: list[str]
    """Languages in descending order of frequency, which is also the tie-breaking order."""
    scripts: np.ndarray
    """Script id of each code point, or 0 for non-letters."""
    written_in: np.ndarray
    """For each language and script, whether the language is a candidate."""
    weights: np.ndarray
    """For each language, the log probability of each n-gram bucket."""

    @classmethod
    def fit(cls, documents: DataFrame) -> "LanguageModel":
        """Fit a model to the n-gram and script counts of rows (lang, text) with a non-null ``lang``."""
        limit_arrow_batch_size(documents.sparkSession)
        examples = documents.filter(col("lang").isNotNull()).select(
            "lang", sanitize_text()
        )
        frequencies = examples.groupBy("lang").count().collect()
        languages = [
            lang for lang, _ in sorted(frequencies, key=lambda row: (-row[1], row[0]))
        ]
        scripts = build_character_classes(
            r"\p{L}",
            *(rf"[\p{{Script={name}}}&&[\p{{L}}\p{{M}}]]" for name in _SCRIPTS),
        )
        num_buckets = min(_MAX_BUCKETS, _MAX_CELLS // max(len(languages), 1))
        counts = _count_features(examples, languages, scripts, num_buckets)
        ngram_counts = counts[:, :num_buckets]
        script_counts = counts[:, num_buckets + 1 :]
        seen = ngram_counts.any(axis=0)
        totals = ngram_counts.sum(axis=1, keepdims=True) + _SMOOTHING * (seen.sum() + 1)
        # Unseen n-grams and the padding bucket get zero weight so they do not favor any language.
        weights = np.pad(
            np.log((ngram_counts + _SMOOTHING) / totals) * seen, ((0, 0), (0, 1))
        )
        written_in = script_counts >= np.maximum(
            _MIN_SCRIPT_SHARE * script_counts.sum(axis=1, keepdims=True), 1
        )
        return cls(languages, scripts, written_in, weights.astype(np.float32))

    def label(self, documents: DataFrame, *, switch_penalty: float = 15.0) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` (start, end, lang) for each row.

        Spans use zero-based, end-exclusive code point offsets. ``lang_pred`` is the language whose
        spans contain the most letters in its own scripts, and ``score`` is their fraction of all
        letters. Text in a script that no language uses gets the most frequent language and score 0.

        Null texts and texts without letters are labeled ``und`` with score 0 and no spans, as are
        all texts if the model is empty. Duplicate rows and rows with a null id each get a result,
        other columns are ignored, and empty input produces empty output.
        """
        limit_arrow_batch_size(documents.sparkSession)
        labels = apply_text_udf(
            lambda texts: _predict_labels(self, texts, switch_penalty),
            _LABELS_TYPE,
            _LABEL_SLICE_BYTES,
        )
        # Vowel signs are word characters, but do not count as letters on their own.
        text_with_letters = when(col("text").rlike(r"\p{L}"), col("text")).alias("text")
        predictions = documents.select("doc_id", text_with_letters).select(
            "doc_id", labels.alias("labels")
        )
        return predictions.select("doc_id", "labels.*")


def viterbi_decode(
    scores: np.ndarray, word_ids: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return each word's language on the Viterbi path, vectorized across texts.

    Word ``i`` has emission scores ``scores[word_ids[i]]``, and ``offsets`` marks text boundaries.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths)
    starts = offsets[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max())
    ).tolist()
    path = np.empty(len(word_ids), np.int64)
    is_self_transition = np.empty((len(word_ids), scores.shape[1]), bool)
    relative_scores = np.zeros((len(lengths), scores.shape[1]))
    for step, count in enumerate(active_counts):
        positions = starts[:count] + step
        relative_scores = relative_scores[:count]
        is_self_transition[positions] = relative_scores >= -switch_penalty
        path_scores = (
            np.maximum(relative_scores, -switch_penalty) + scores[word_ids[positions]]
        )
        path[positions] = path_scores.argmax(axis=1)
        relative_scores = path_scores - path_scores.max(axis=1, keepdims=True)
    for step in range(len(active_counts) - 1, 0, -1):
        positions = starts[: active_counts[step]] + step
        same_lang_positions = positions[is_self_transition[positions, path[positions]]]
        path[same_lang_positions - 1] = path[same_lang_positions]
    return path


def _count_features(
    examples: DataFrame, languages: list[str], scripts: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Return a row of counts per language: n-gram buckets, the padding bucket, then words per script."""
    shape = len(languages), num_buckets + 1 + _SCRIPT_COUNT

    def count_partition_features(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for rows in iter_slices(texts):
                    words = split_words(texts[rows], scripts)
                    counts[languages.index(lang.as_py())] += _extract_features(
                        words, scripts, num_buckets
                    )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "uses": counts.ravel()[cells]})

    partial_counts = examples.mapInArrow(
        count_partition_features, "cell bigint, uses double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(shape)
    counts.ravel()[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _extract_features(
    words: Words, scripts: np.ndarray, num_buckets: int
) -> np.ndarray:
    code_points, offsets = words.spellings()
    word_counts = np.bincount(words.ids, minlength=len(words.vocabulary)).astype(float)
    weights = np.repeat(word_counts, np.diff(offsets) + 1)
    ngram_counts = sum(
        np.bincount(buckets, weights, num_buckets + 1)
        for buckets in _iter_ngram_buckets(words, num_buckets)
    )
    return np.concatenate(
        [
            ngram_counts,
            np.bincount(scripts[code_points[offsets[:-1]]], word_counts, _SCRIPT_COUNT),
        ]
    )


def _iter_ngram_buckets(words: Words, num_buckets: int) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the hash bucket at every position of every distinct word.

    Words are padded with a boundary marker on each side, and n-grams start at the leading marker
    and at each letter. N-grams that overrun the padded word go to the padding bucket, ``num_buckets``.
    """
    code_points, offsets = words.spellings()
    padded = np.append(
        np.insert(code_points, offsets, 1), np.ones(_MAX_NGRAM_LENGTH, np.uint32)
    )
    position_counts = np.diff(offsets) + 1
    remaining = np.repeat(np.cumsum(position_counts), position_counts) - np.arange(
        position_counts.sum()
    )
    hashes = np.zeros(len(remaining), np.uint32)
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes + padded[shift : shift + len(remaining)]) * np.uint32(
            0x9E3779B1
        )
        yield np.where(
            remaining >= shift, hashes.astype(np.int64) * num_buckets >> 32, num_buckets
        )


def _score_words(model: LanguageModel, words: Words) -> np.ndarray:
    """Return each distinct word's log-likelihood per language, averaged over n-gram lengths."""
    code_points, offsets = words.spellings()
    candidates = model.written_in[:, model.scripts[code_points[offsets[:-1]]]]
    ngram_buckets = list(_iter_ngram_buckets(words, model.weights.shape[1] - 1))
    starts = offsets[:-1] + np.arange(len(offsets) - 1)
    scores = np.full(candidates.T.shape, _EXCLUDED_SCORE, np.float32)
    for language in np.flatnonzero(candidates.any(axis=1)):
        position_scores = sum(
            model.weights[language].take(buckets) for buckets in ngram_buckets
        ) / len(ngram_buckets)
        word_scores = np.add.reduceat(position_scores, starts)
        np.copyto(scores[:, language], word_scores, where=candidates[language])
    return scores


def _predict_labels(
    model: LanguageModel, texts: pa.Array, switch_penalty: float
) -> pa.Array:
    if not model.languages:
        return pa.array([(UNDETERMINED, 0.0, [])] * len(texts), _LABELS_TYPE)
    words = split_words(texts, model.scripts)
    scores = _score_words(model, words)
    path = viterbi_decode(scores, words.ids, words.bounds, switch_penalty)
    labels = pa.array([*model.languages, UNDETERMINED])

    lengths = np.diff(words.spellings()[1])[words.ids]
    doc_indices = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    doc_lang_keys = doc_indices * len(labels) + path
    in_script_lengths = lengths * (scores[words.ids, path] > _EXCLUDED_SCORE)
    letter_counts = np.bincount(
        doc_lang_keys, in_script_lengths, len(texts) * len(labels)
    ).reshape(len(texts), -1)
    total_letters = np.bincount(doc_indices, lengths, len(texts))
    dominant_lang = np.where(
        total_letters > 0, letter_counts.argmax(axis=1), len(model.languages)
    )

    first_indices = np.flatnonzero(np.diff(doc_lang_keys, prepend=-1))
    last_indices = np.flatnonzero(np.diff(doc_lang_keys, append=-1))
    spans = pa.StructArray.from_arrays(
        [
            words.starts[first_indices],
            words.starts[last_indices] + lengths[last_indices],
            labels.take(path[first_indices]),
        ],
        fields=list(_SPAN_TYPE),
    )
    return pa.StructArray.from_arrays(
        [
            labels.take(dominant_lang),
            letter_counts.max(axis=1) / np.maximum(total_letters, 1),
            pa.ListArray.from_arrays(
                np.searchsorted(first_indices, words.bounds), spans
            ),
        ],
        fields=list(_LABELS_TYPE),
    )

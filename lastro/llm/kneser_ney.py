"""Two Kneser-Ney word-bigram models, one per class, with a shared backoff distribution.

Independently trained models differ in every estimate due to sampling noise, which masks the few
discriminative n-grams. Each class therefore keeps its own discounted count only for unigrams and
bigrams whose rates differ significantly between classes. All others back off to shared continuation
counts, as in a pruned model. Each model remains normalized.

Bigrams, like unigrams, use continuation counts (the number of distinct preceding words), so a
repeated or duplicated phrase is counted only once. Long words are split into stem and suffix
tokens so that rare forms of a word share statistics.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    explode,
    lit,
    sequence,
    size,
)

from lastro.llm.batches import limit_arrow_batch_size, apply_text_udf
from lastro.llm.words import build_character_classes, hash_binary_values, split_words
from lastro.storage import temporary_materialization

DISCOUNT = 0.75
STEM_LETTERS = 5
# An n-gram is discriminative if its rate in one class is over twice the other's (G-test, p = 0.001).
_MIN_RATE_RATIO = 2.0
_G_TEST_CRITICAL_VALUE = 10.83
# Sentinel word hash that marks the start and end of a text.
_BOUNDARY_TOKEN = 0


class BigramModels(NamedTuple):
    """Both models in backoff form. Tables are in log space, with one column per class.

    A word's id is its index in ``words``. Out-of-vocabulary words have the id ``len(words)``.
    """

    classes: np.ndarray
    words: np.ndarray
    """Sorted word hashes."""
    word_table: np.ndarray
    backoff_table: np.ndarray
    pairs: np.ndarray
    """Sorted keys of the discriminative bigrams."""
    pair_table: np.ndarray

    def log_probabilities(
        self, previous_ids: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Return log P(word | previous) for each pair of word ids."""
        log_probs = self.backoff_table.take(
            previous_ids, axis=0
        ) + self.word_table.take(word_ids, axis=0)
        bigram_indices = _lookup_indices(self.pairs, previous_ids << 32 | word_ids)
        is_known = bigram_indices < len(self.pairs)
        log_probs[is_known] = self.pair_table[bigram_indices[is_known]]
        return log_probs

    def mean_log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return each text's per-token log-likelihood under each model, including the end token."""
        hashes, ids, offsets = _split_stems_and_suffixes(texts, self.classes)
        word_ids = _lookup_indices(self.words, hashes)[ids]
        word_ids = np.insert(
            word_ids,
            offsets[1:],
            _lookup_indices(self.words, np.int64([_BOUNDARY_TOKEN])),
        )
        log_probs = self.log_probabilities(np.roll(word_ids, 1), word_ids)
        totals = np.add.reduceat(log_probs, offsets[:-1] + np.arange(len(texts)))
        return totals / (np.diff(offsets) + 1)[:, None]


def fit_bigram_models(examples: DataFrame) -> BigramModels:
    """Fit both models to rows (label, text), where the label is 0 or 1.

    Counts are aggregated in Spark. The models have at most two entries per word of training text.
    """
    limit_arrow_batch_size(examples.sparkSession)
    char_classes = build_character_classes(r"[\p{L}\p{M}\p{N}]")
    with temporary_materialization(
        _count_bigram_continuations(examples, char_classes), "pair-counts"
    ) as bigram_counts:
        unigrams = (
            _aggregate_bigram_counts(bigram_counts, "word").toArrow().sort_by("word")
        )
        totals = _stack_class_columns(unigrams, "uses").sum(axis=0)
        # Avoid collecting bigrams too rare to be discriminative even if they occur in only one class.
        frequent = bigram_counts.filter(
            col("count0") + col("count1") >= _min_discriminative_count(totals)
        )
        bigrams = frequent.join(
            _aggregate_bigram_counts(bigram_counts, "previous"), "previous"
        ).toArrow()
    bigrams = bigrams.filter(
        _is_discriminative(_stack_class_columns(bigrams, "count"), totals)
    )
    bigrams = bigrams.sort_by([("previous", "ascending"), ("word", "ascending")])

    hashes = unigrams["word"].to_numpy()
    previous_ids, word_ids = (
        _lookup_indices(hashes, bigrams[name].to_numpy())
        for name in ("previous", "word")
    )
    unigram_probs = _word_probabilities(
        _stack_class_columns(unigrams, "kinds"), _stack_class_columns(unigrams, "uses")
    )
    bigram_probs = _interpolate_kneser_ney(
        _stack_class_columns(bigrams, "count"),
        _stack_class_columns(bigrams, "uses"),
        _stack_class_columns(bigrams, "kinds"),
        unigram_probs[word_ids],
    )
    remaining_mass = np.ones_like(unigram_probs)
    backoff_mass = np.ones_like(unigram_probs)
    np.subtract.at(remaining_mass, previous_ids, bigram_probs)
    np.subtract.at(backoff_mass, previous_ids, unigram_probs[word_ids])
    return BigramModels(
        classes=char_classes,
        words=hashes,
        word_table=np.log(unigram_probs),
        backoff_table=np.log(remaining_mass / backoff_mass),
        pairs=previous_ids << 32 | word_ids,
        pair_table=np.log(bigram_probs),
    )


def _split_stems_and_suffixes(
    texts: pa.Array, char_classes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted stem and suffix hashes, each token's index into them, and the text offsets."""
    words = split_words(texts, char_classes)
    has_suffix = np.diff(words.spellings()[1]) > STEM_LETTERS
    stem_bytes = 4 * STEM_LETTERS
    stems = (
        hash_binary_values(pc.binary_slice(words.vocabulary, 0, stem_bytes))
        + has_suffix
    )
    suffixes = (
        hash_binary_values(
            pc.binary_replace_slice(
                words.vocabulary.filter(has_suffix), 0, stem_bytes, b""
            )
        )
        + 2
    )
    hashes, inverse = np.unique(
        np.concatenate([stems, suffixes]).view(np.int64), return_inverse=True
    )
    suffix_ids = np.cumsum(has_suffix) - 1 + len(stems)
    split_positions = np.flatnonzero(has_suffix[words.ids])
    ids = np.insert(
        words.ids, split_positions + 1, suffix_ids[words.ids[split_positions]]
    )
    return (
        hashes,
        inverse[ids],
        words.bounds + np.searchsorted(split_positions, words.bounds),
    )


def _count_bigram_continuations(
    examples: DataFrame, char_classes: np.ndarray
) -> DataFrame:
    """Count the distinct words preceding each bigram (previous, word), per class."""

    def hash_tokens(texts: pa.Array) -> pa.Array:
        hashes, ids, offsets = _split_stems_and_suffixes(texts, char_classes)
        return pa.ListArray.from_arrays(offsets, hashes[ids])

    boundary = array(lit(_BOUNDARY_TOKEN).cast("bigint"))
    words = col("words")
    position = col("place")
    padded = concat(
        boundary, boundary, apply_text_udf(hash_tokens, pa.list_(pa.int64())), boundary
    )
    trigram = (
        words[position + n].alias(name)
        for n, name in enumerate(("first", "previous", "word"))
    )
    return (
        examples.select("label", padded.alias("words"))
        .withColumn("place", explode(sequence(lit(0), size(words) - 3)))
        .select("label", *trigram)
        .distinct()
        .groupBy("previous", "word")
        .agg(
            *(
                count_if(col("label") == label).alias(f"count{label}")
                for label in (0, 1)
            )
        )
    )


def _aggregate_bigram_counts(bigram_counts: DataFrame, group_key: str) -> DataFrame:
    """Compute each class's total (``uses``) and distinct (``kinds``) bigram counts by ``group_key``."""
    return bigram_counts.groupBy(group_key).agg(
        *(F.sum(f"count{label}").alias(f"uses{label}") for label in (0, 1)),
        *(
            count_if(col(f"count{label}") > 0).alias(f"kinds{label}")
            for label in (0, 1)
        ),
    )


def _word_probabilities(
    continuation_counts: np.ndarray, frequencies: np.ndarray
) -> np.ndarray:
    """Return each class's unigram distribution. The last row is for out-of-vocabulary words."""
    pooled_counts = continuation_counts.sum(axis=1)
    shared_probs = np.append(
        pooled_counts - DISCOUNT, DISCOUNT * len(pooled_counts) + 1
    )[:, None] / (pooled_counts.sum() + 1)
    counts = np.vstack([continuation_counts, [0, 0]])
    totals = counts.sum(axis=0)
    class_probs = _interpolate_kneser_ney(
        counts, totals, np.count_nonzero(counts, axis=0), shared_probs
    )
    # Continuation counts saturate for common words, which biases them toward the smaller class.
    discriminative = _is_discriminative(counts, totals) & np.append(
        _is_discriminative(frequencies, frequencies.sum(axis=0)), False
    )
    rescaled = (
        shared_probs
        * (1 - class_probs[discriminative].sum(axis=0))
        / (1 - shared_probs[discriminative].sum())
    )
    return np.where(discriminative[:, None], class_probs, rescaled)


def _interpolate_kneser_ney(
    counts: np.ndarray,
    totals: np.ndarray,
    distinct_counts: np.ndarray,
    lower_order: np.ndarray,
) -> np.ndarray:
    """Return the interpolated Kneser-Ney estimate, or ``lower_order`` where the total is zero."""
    mass = np.maximum(counts - DISCOUNT, 0) + DISCOUNT * distinct_counts * lower_order
    return np.where(totals > 0, mass / np.maximum(totals, 1), lower_order)


def _is_discriminative(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Flag rows whose rate ratio between classes significantly exceeds ``_MIN_RATE_RATIO``."""
    row_totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    observed = np.clip(counts / row_totals, 1e-12, 1 - 1e-12)
    expected = _expected_shares(totals)
    divergence = observed * np.log(observed / expected)
    divergence += (1 - observed) * np.log((1 - observed) / (1 - expected))
    return (
        (observed > expected) & (2 * row_totals * divergence >= _G_TEST_CRITICAL_VALUE)
    ).any(axis=1)


def _min_discriminative_count(totals: np.ndarray) -> float:
    return float(_G_TEST_CRITICAL_VALUE / (-2 * np.log(_expected_shares(totals).min())))


def _expected_shares(totals: np.ndarray) -> np.ndarray:
    """Return each class's expected share of an n-gram's count at exactly ``_MIN_RATE_RATIO``."""
    weights = _MIN_RATE_RATIO * (totals + 1)
    return weights / (weights + totals[::-1] + 1)


def _stack_class_columns(table: pa.Table, prefix: str) -> np.ndarray:
    return np.column_stack([table[f"{prefix}{label}"].to_numpy() for label in (0, 1)])


def _lookup_indices(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's index in ``sorted_keys``, or ``len(sorted_keys)`` if it is not found."""
    indices = np.searchsorted(sorted_keys, keys)
    if len(sorted_keys):
        indices[sorted_keys.take(indices, mode="clip") != keys] = len(sorted_keys)
    return indices

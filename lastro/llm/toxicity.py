"""Score toxicity by the log-likelihood ratio between a toxic and a non-toxic language model.

The per-word log-likelihood ratio is calibrated to a probability with Platt scaling (Platt, 1999).
Scoring takes a single pass over the texts, without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    exp,
    octet_length,
    struct,
    xxhash64,
)

from lastro.llm.batches import limit_arrow_batch_size, apply_text_udf, sanitize_text
from lastro.llm.kneser_ney import BigramModels, fit_bigram_models
from lastro.storage import temporary_materialization

THRESHOLD = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """Toxic and non-toxic language models, with Platt scaling of their log-likelihood ratio."""

    language_models: BigramModels
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        max_rows_per_class: int = 4000,
        max_bytes_per_class: int = 16 << 20,
    ) -> "ToxicityModel":
        """Train on the documents labeled 0 or 1 in ``labels`` (doc_id, toxic).

        Each class is sampled by a hash of the id, with limits on row count and text bytes. The byte
        limit bounds the size of the model, which is sent to every executor.

        Null labels and ids are dropped, and an id with both labels counts in both classes. With
        fewer than two classes the model cannot discriminate, so every text's score is the smoothed
        fraction of toxic labels, or 0.5 if there are no labels.
        """
        labels = labels.select(
            "doc_id", col("toxic").cast("int").alias("label")
        ).dropna()
        label_counts = labels.agg(
            *(count_if(col("label") == label) for label in (0, 1))
        ).first()
        sample = _sample_examples(
            documents, labels, max_rows_per_class, max_bytes_per_class
        )
        with temporary_materialization(sample, "examples") as examples:
            models = fit_bigram_models(examples)
            scored = examples.select("label", _likelihoods(models).alias("likelihoods"))
            margins = scored.select(
                "label", _log_likelihood_ratio(col("likelihoods"))
            ).toArrow()
        return cls(
            models,
            *_fit_logistic_calibration(
                *(column.to_numpy() for column in margins), label_counts
            ),
        )

    def score(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return each row's ``doc_id``, ``score``, ``predicted`` and both per-word log-likelihoods.

        A null text is treated as empty and, like any text without informative words, scores low.
        Scores at or above ``threshold`` are predicted toxic. Duplicate rows and rows with a null id
        are each scored. Other columns are ignored. Empty input returns an empty result.
        """
        limit_arrow_batch_size(documents.sparkSession)
        score = self._probability(col("likelihoods"))
        likelihoods = _likelihoods(self.language_models).alias("likelihoods")
        return documents.select("doc_id", likelihoods).select(
            "doc_id",
            score.alias("score"),
            (score >= threshold).cast("int").alias("predicted"),
            col("likelihoods.toxic").alias("toxic_log_likelihood"),
            col("likelihoods.ordinary").alias("ordinary_log_likelihood"),
        )

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Filter out the rows that :meth:`score` predicts to be toxic, preserving all columns."""
        limit_arrow_batch_size(documents.sparkSession)
        likelihoods = _likelihoods(self.language_models).alias("likelihoods")
        return (
            documents.select(struct("*").alias("row"), likelihoods)
            .filter(self._probability(col("likelihoods")) < threshold)
            .select("row.*")
        )

    def _probability(self, likelihoods: Column) -> Column:
        return 1 / (
            1 + exp(-(self.slope * _log_likelihood_ratio(likelihoods) + self.intercept))
        )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample (label, text) rows from each class and repartition them to use all cores."""
    id_hash = xxhash64("doc_id")
    non_toxic, toxic = (
        labels.filter(col("label") == label).orderBy(id_hash).limit(max_rows)
        for label in (0, 1)
    )
    size_bytes = octet_length("text")
    label_window = Window.partitionBy("label").orderBy(id_hash, "text")
    return (
        documents.select("doc_id", sanitize_text())
        .join(broadcast(non_toxic.union(toxic)), "doc_id")
        .filter(size_bytes <= max_bytes)
        .distinct()
        .withColumn("bytes_so_far", F.sum(size_bytes).over(label_window))
        .filter(col("bytes_so_far") <= max_bytes)
        .select("label", "text")
        .repartition(documents.sparkSession.sparkContext.defaultParallelism)
    )


def _likelihoods(models: BigramModels) -> Column:
    def compute_log_likelihoods(texts: pa.Array) -> pa.Array:
        columns = models.mean_log_likelihoods(texts).T
        return pa.StructArray.from_arrays(
            list(map(pa.array, columns)), ["ordinary", "toxic"]
        )

    return apply_text_udf(
        compute_log_likelihoods,
        pa.struct({"ordinary": pa.float64(), "toxic": pa.float64()}),
    )


def _log_likelihood_ratio(likelihoods: Column) -> Column:
    return likelihoods["toxic"] - likelihoods["ordinary"]


def _fit_logistic_calibration(
    labels: np.ndarray, margins: np.ndarray, label_counts: tuple[int, int]
) -> tuple[float, float]:
    """Fit a logistic regression's slope and intercept using Newton's method with step halving.

    Examples are reweighted to match the class distribution of the full label set. Platt's smoothed
    targets keep the slope finite when the margin separates the classes perfectly.
    """
    sample_counts = np.bincount(labels, minlength=2)
    if not sample_counts.all():
        return 0.0, float(np.log((sample_counts[1] + 1) / (sample_counts[0] + 1)))
    weights = (np.array(label_counts) / sample_counts)[labels]
    targets = np.array([1 / (sample_counts[0] + 2), 1 - 1 / (sample_counts[1] + 2)])[
        labels
    ]
    features = np.column_stack([margins, np.ones(len(margins))])

    def compute_loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = np.exp(-np.logaddexp(0, -features @ coefficients))
        gradient = features.T @ (weights * (probabilities - targets))
        hessian = (
            features.T * (weights * probabilities * (1 - probabilities)) @ features
        )
        step = np.linalg.solve(hessian + 1e-9 * np.eye(2), gradient)
        while compute_loss(coefficients - step) > compute_loss(coefficients):
            step /= 2
        coefficients -= step
        if np.abs(step).max() < 1e-9:
            break
    return float(coefficients[0]), float(coefficients[1])

"""Predict a fund's regulatory category from its holdings, to impute and audit registry labels."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    exp,
    lit,
    log,
    sqrt,
    struct,
    substring,
    when,
)

from lastro.functions.text import null_if_empty
from lastro.models.profiles import STABLE_DECIMAL_PLACES, compute_asset_type_weights
from lastro.operators.skew import join_lookup, with_group_aggregates
from lastro.storage import materialize, scratch_space

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

# Smoothing term added to every variance, so a rare asset type cannot dominate the prediction.
_VARIANCE_FLOOR = 0.005


def classify_funds(holdings: DataFrame, funds: DataFrame) -> DataFrame:
    """Predict the category of each fund with holdings by Gaussian naive Bayes on asset-type weights.

    The model is stored as a table, so it scales to any number of asset types and labels. It is fit
    on the training fold only. A fund's candidate labels are those seen in training with any of its
    asset types. With no candidates, it gets the most frequent label with confidence 0. With no
    training data, the prediction is null.
    """
    labels = funds.select("cnpj", _train_test_fold().alias("fold"), "categoria_cvm")
    # The square-root transform keeps large positions from dominating small but informative ones.
    weights = compute_asset_type_weights(holdings).withColumn(
        "weight", _round_stable(sqrt("weight"))
    )
    with scratch_space() as materialize_temp:
        examples = materialize_temp(join_lookup(weights, labels, ["cnpj"]), "examples")
        train = examples.filter(col("fold") == TRAIN).withColumnRenamed(
            "categoria_cvm", "label"
        )
        label_counts = materialize_temp(
            train.groupBy("label").agg(count_distinct("cnpj").alias("funds")), "labels"
        )
        majority_label_expr = F.min(struct(-col("funds"), "label"))["label"]
        train_count, majority_label = label_counts.agg(
            F.sum("funds"), majority_label_expr
        ).first()
        predicted_labels = _predict_labels(
            examples, _fit_discriminants(train, label_counts, train_count or 1)
        )
        funds_with_holdings = examples.select(*labels.columns).distinct()
        predictions = funds_with_holdings.join(predicted_labels, "cnpj", "left").select(
            *labels.columns,
            coalesce("label", lit(majority_label)).alias("predicted"),
            coalesce("confidence", lit(0.0 if train_count else None)).alias(
                "confidence"
            ),
        )
        return materialize(predictions, "predictions")


def compute_held_out_accuracy(predictions: DataFrame) -> Row:
    """Return the number of ``funds`` in the test fold and the model's ``accuracy`` on them."""
    is_correct = (col("predicted") == col("categoria_cvm")).cast("double")
    test_predictions = predictions.filter(col("fold") == TEST)
    return test_predictions.agg(
        count("*").alias("funds"), avg(is_correct).alias("accuracy")
    ).first()


def _fit_discriminants(
    train: DataFrame, label_counts: DataFrame, train_count: int
) -> DataFrame:
    """Fit each label's linear discriminant: a ``slope`` per observed asset type and an ``offset``.

    Each asset type's variance is pooled across labels, so types that a fund does not hold only
    contribute to the offset.
    """
    weight = col("weight")
    mean = col("sum") / col("funds")
    sums = train.groupBy("label", "tipo_ativo").agg(
        F.sum(weight).alias("sum"), F.sum(weight * weight).alias("squares")
    )
    pooled_variance = (
        F.sum(col("squares") - mean * col("sum")) / train_count + _VARIANCE_FLOOR
    )
    slopes = with_group_aggregates(
        join_lookup(sums, label_counts, ["label"]),
        ["tipo_ativo"],
        variance=pooled_variance,
    ).withColumn("slope", mean / col("variance"))
    offset = log(F.max("funds")) - F.sum(col("slope") * mean) / 2
    return with_group_aggregates(slopes, ["label"], offset=offset).select(
        "label", "tipo_ativo", "slope", "offset"
    )


def _predict_labels(examples: DataFrame, discriminants: DataFrame) -> DataFrame:
    score = _round_stable(F.sum(col("weight") * col("slope")) + F.max("offset"))
    scores = (
        join_lookup(examples, discriminants, ["tipo_ativo"])
        .groupBy("cnpj", "label")
        .agg(score.alias("score"))
    )
    return (
        with_group_aggregates(scores, ["cnpj"], best=F.max("score"))
        .groupBy("cnpj")
        .agg(
            F.min(struct(-col("score"), "label"))["label"].alias("label"),
            F.round(1 / F.sum(exp(col("score") - col("best"))), 6).alias("confidence"),
        )
    )


def _round_stable(value: Column) -> Column:
    return F.round(value, STABLE_DECIMAL_PLACES)


def _train_test_fold() -> Column:
    """Hold out about 20% of labelled funds, using a digit of the ID for a deterministic split."""
    return (
        when(null_if_empty("categoria_cvm").isNull(), UNLABELLED)
        .when(substring("cnpj", 8, 1).isin("0", "5"), TEST)
        .otherwise(TRAIN)
    )

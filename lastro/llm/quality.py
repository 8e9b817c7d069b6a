"""Reject documents whose text statistics are outliers for their language and source.

Only DataFrame functions are used. The texts are read once and never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    flatten,
    greatest,
    length,
    lit,
    log,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from lastro.llm.robust_covariance import chi_square_quantile, fit_mcd, squared_distance
from lastro.operators.skew import join_lookup
from lastro.storage import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"


def compute_text_statistics(
    documents: DataFrame, *passthrough_columns: Column | str
) -> DataFrame:
    """Compute the per-row counts used by the quality rules, treating null text as empty.

    ``n_words`` counts words separated by ASCII whitespace, and ``word_chars`` their code points.
    ``n_symbols`` counts markup characters. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line. ``n_repeat_words`` counts the words in any trigram that occurs more than once.
    """
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    tokenized_docs = documents.select(
        struct("doc_id", *passthrough_columns).alias("row"),
        regexp_extract_all(text, lit(_WORD_PATTERN), 0).alias("words"),
        regexp_count(text, lit(_SYMBOL_PATTERN)).alias("symbols"),
        lines.alias("lines"),
    ).withColumn("windows", _sorted_trigrams(col("words")))
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": col("symbols"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeated_trigrams(col("windows")),
    }
    return tokenized_docs.select(
        "row.*", *(n.cast("bigint").alias(name) for name, n in counts.items())
    )


def evaluate_quality(
    documents: DataFrame,
    group_columns: Sequence[str] = ("lang", "source"),
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    confidence: float = 0.9999,
) -> DataFrame:
    """Return :func:`compute_text_statistics` with ``base_failed``, ``kept`` and ``distance`` added.

    Documents that are null, empty, too short or too repetitive are marked ``base_failed``, have a
    null distance and are excluded from the fit. Any other document is kept unless its squared robust
    Mahalanobis distance within its group exceeds the chi-square quantile at ``confidence``.

    Null is a valid group key, and a group of one or two documents has no outliers. Duplicate rows
    each get a result, and extra columns are ignored. Empty input produces empty output.
    """
    statistics = compute_text_statistics(
        documents, struct(*group_columns).alias("group")
    )
    base_failed = (col("n_words") < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )
    statistics = materialize(
        statistics.withColumn("base_failed", base_failed), "text-statistics"
    )
    features, min_scales = zip(*_quality_features())
    points = statistics.withColumn("point", when(~col("base_failed"), array(*features)))
    group_models = fit_mcd(points.filter(~col("base_failed")), min_scales)
    cutoff = chi_square_quantile(confidence, len(features)) ** 0.5
    return (
        join_lookup(points, group_models, ["group"], "left")
        .withColumn("distance", sqrt(squared_distance(len(features))))
        .withColumn("kept", ~col("base_failed") & (col("distance") <= cutoff))
        .select(*statistics.drop("group").columns, "kept", "distance")
    )


def _quality_features() -> list[tuple[Column, float]]:
    """Return (feature, minimum scale) pairs, with features transformed to be roughly symmetric."""
    word_count = col("n_words")
    return [
        (log(word_count), 1.5),
        (log(try_divide("word_chars", word_count)), 0.07),
        (sqrt(try_divide("n_symbols", word_count)), 0.08),
        (sqrt(try_divide("n_dup_lines", word_count)), 0.05),
        (sqrt(try_divide("n_repeat_words", word_count)), 0.2),
    ]


def _sorted_trigrams(words: Column) -> Column:
    """Return trigram structs (fields 0-2: words; 3: position), sorted so duplicates are adjacent."""
    num_trigrams = greatest(size(words) - 2, lit(0))
    positions = F.slice(sequence(lit(0), num_trigrams), 1, num_trigrams)
    return sort_array(
        arrays_zip(*(F.slice(words, n, num_trigrams) for n in (1, 2, 3)), positions)
    )


def _count_words_in_repeated_trigrams(trigrams: Column) -> Column:
    def are_equal(pair: Column) -> Column:
        left, right = pair["0"], pair["1"]
        return (
            (left["2"] == right["2"])
            & (left["1"] == right["1"])
            & (left["0"] == right["0"])
        )

    def word_positions(pair: Column) -> Column:
        return array(
            *(pair[side]["3"] + offset for side in "01" for offset in range(3))
        )

    adjacent_pairs = arrays_zip(*(F.slice(trigrams, n, size(trigrams)) for n in (1, 2)))
    return size(
        array_distinct(
            flatten(transform(F.filter(adjacent_pairs, are_equal), word_positions))
        )
    )

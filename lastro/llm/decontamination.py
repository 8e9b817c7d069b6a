"""Benchmark contamination detection by winnowing, using only built-in DataFrame functions.

Winnowing selects the minimum of every w consecutive k-gram hashes as a fingerprint (Schleimer et
al., 2003). Two texts that share w + k - 1 consecutive words are guaranteed to share a fingerprint
in that span, although only about a quarter of the k-grams are joined. Each fingerprint stores its
context, and matches are extended through it word by word, so hash collisions cannot affect the
result.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    least,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    reverse,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from lastro.llm.joins import anti_join_ids
from lastro.storage import materialize

# Matches runs of digits, lowercase letters and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Size threshold for broadcasting the benchmark fingerprint index.
MAX_BROADCAST_BYTES = 128 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Measure each document's overlap with the items in ``benchmark`` (item_id, text).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    A document word is a hit if it falls within a match of any window. The result has ``doc_id``,
    ``n_words``, ``n_hit``, the sorted matching ``item_ids``, the zero-based, end-exclusive ``spans``
    (start, end) of hits, and ``contaminated``: whether at least ``min_hit_percent`` of words are hits.

    Null or empty documents and items have no words, and items with a null id are ignored. Duplicate
    rows produce one result, a null ``doc_id`` is treated as a regular id, and other columns are
    ignored. Empty ``documents`` produce no rows, and an empty ``benchmark`` produces no hits.
    """
    items = benchmark.filter(col("item_id").isNotNull()).select(
        "item_id", _extract_words().alias("words")
    )
    index, thresholds = _build_fingerprint_index(items, window_words)
    tokenized = documents.select(
        "doc_id", xxhash64("text").alias("version"), _extract_words().alias("words")
    )
    fingerprints = _compute_fingerprints(
        tokenized.withColumn("n_words", size("words")), thresholds, window_words
    )
    # Keep each document's first fingerprint even if unmatched, so one scan covers all documents.
    hits = (
        fingerprints.join(index, ["fingerprint", "gram_words"], "left")
        .filter(col("item_id").isNotNull() | (coalesce("number", lit(0)) == 0))
        .select(
            "doc_id", "version", "n_words", "item_id", _extend_match().alias("span")
        )
    )
    hit_positions = transform(
        collect_set("span"), lambda s: sequence(s["start"], s["end"] - 1)
    )
    n_words = col("n_words").cast("bigint")
    n_hit = size("places").cast("bigint")
    return (
        hits.groupBy("doc_id", "version", "n_words")
        .agg(
            sort_array(array_distinct(flatten(hit_positions))).alias("places"),
            collect_set(when(col("span").isNotNull(), col("item_id"))).alias(
                "item_ids"
            ),
        )
        .select(
            "doc_id",
            n_words.alias("n_words"),
            n_hit.alias("n_hit"),
            sort_array("item_ids").alias("item_ids"),
            _group_consecutive_runs(col("places")).alias("spans"),
            ((n_hit > 0) & (100 * n_hit >= min_hit_percent * n_words)).alias(
                "contaminated"
            ),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop rows whose ``doc_id`` is flagged by :func:`find_contamination`, keeping all columns."""
    contaminated = find_contamination(documents, benchmark, **options).filter(
        "contaminated"
    )
    return anti_join_ids(
        documents, materialize(contaminated.select("doc_id"), "contaminated")
    )


def _extract_words() -> Column:
    lowercased = translate(
        coalesce("text", lit("")), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


def _build_fingerprint_index(
    items: DataFrame, window_words: int
) -> tuple[DataFrame, list[int]]:
    """Return the benchmark fingerprint index and the guarantee thresholds used to build it.

    A guarantee threshold is the shortest match length that winnowing always detects. Short items
    need lower thresholds, and each threshold requires winnowing the documents again, so their
    lengths are rounded down to a power of two.
    """
    length = size("words")
    power_of_two = F.pow(2, F.length(F.bin(length)) - 1).cast("int")
    items = items.withColumns(
        {
            "needed": least(length, lit(window_words)),
            "guarantee": when(length < window_words, power_of_two).otherwise(
                window_words
            ),
        }
    )
    items = materialize(items, "items").filter(col("needed") > 0)
    thresholds = sorted(items.agg(collect_set("guarantee")).first()[0]) or [
        window_words
    ]
    fingerprints = (
        _compute_fingerprints(
            items.filter(col("guarantee") == threshold), [threshold], window_words
        )
        for threshold in thresholds
    )
    index = materialize(
        reduce(DataFrame.union, fingerprints)
        .select("fingerprint", "gram_words", "item_id", "needed", "before", "onward")
        .withColumnsRenamed({"before": "item_before", "onward": "item_onward"})
        .distinct(),
        "item-fingerprints",
    )
    context = concat("item_before", "item_onward")
    row_bytes = octet_length(array_join(context, "")) + 16 * size(context) + 128
    can_broadcast = (index.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES
    return broadcast(index) if can_broadcast else index, thresholds


def _compute_fingerprints(
    df: DataFrame, thresholds: list[int], window_words: int
) -> DataFrame:
    """Explode ``words`` into one row per fingerprint, or a single row of nulls if there are none.

    Each row has the fingerprint's index (``number``), word position (``place``), preceding words
    (``before``) and words starting at that position (``onward``). This context covers every window
    that contains the k-gram.
    """
    words = col("words")
    gram_words = col("gram_words")
    position = col("place")
    fingerprint_arrays = []
    for threshold in thresholds:
        k = threshold // 2 + 1
        df = df.withColumn(f"marks{threshold}", _packed_kgram_hashes(words, k))
        minima = _distinct_window_minima(col(f"marks{threshold}"), threshold - k + 1)
        fingerprint_arrays.append(_unpack_fingerprints(minima, k))
    lookback = least(position, window_words - gram_words)
    return (
        df.withColumn("picks", concat(*fingerprint_arrays))
        .select("*", posexplode_outer("picks").alias("number", "pick"))
        .select("*", "pick.*")
        .withColumns(
            {
                "fingerprint": xxhash64(F.slice(words, position + 1, gram_words)),
                "before": F.slice(words, position + 1 - lookback, lookback),
                "onward": F.slice(words, position + 1, window_words),
            }
        )
    )


def _map_sliding_windows(values: Column, width: int, func) -> Column:
    """Apply ``func(window, position)`` to each sliding window of ``width`` values."""
    positions = when(size(values) >= width, sequence(lit(0), size(values) - width))
    positions = coalesce(positions, array().cast("array<int>"))
    return transform(
        positions, lambda position: func(F.slice(values, position + 1, width), position)
    )


def _packed_kgram_hashes(words: Column, k: int) -> Column:
    """Pack each k-gram's hash (high bits) and position (low bits), so ties go to the leftmost."""
    return _map_sliding_windows(
        words, k, lambda kgram, position: shiftleft(xxhash64(kgram), 32) + position
    )


def _distinct_window_minima(packed_hashes: Column, width: int) -> Column:
    return array_distinct(
        _map_sliding_windows(packed_hashes, width, lambda window, _: array_min(window))
    )


def _unpack_fingerprints(packed_hashes: Column, k: int) -> Column:
    def unpack(packed_hash: Column) -> Column:
        position = packed_hash.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(lit(k).alias("gram_words"), position.alias("place"))

    return transform(packed_hashes, unpack)


def _extend_match() -> Column:
    """Extend a fingerprint match both ways into a span (start, end); null if shorter than a window."""

    def common_prefix_length(doc_words: Column, item_words: Column) -> Column:
        matches = zip_with(doc_words, item_words, lambda x, y: x.eqNullSafe(y))
        return (array_position(array_append(matches, False), False) - 1).cast("int")

    start = col("place") - common_prefix_length(
        reverse("before"), reverse("item_before")
    )
    end = col("place") + common_prefix_length(col("onward"), col("item_onward"))
    return when(
        end - start >= col("needed"), struct(start.alias("start"), end.alias("end"))
    )


def _group_consecutive_runs(positions: Column) -> Column:
    """Group sorted, distinct positions into end-exclusive (start, end) runs of consecutive values."""
    next_positions = transform(positions, lambda position: position + 1)
    runs = arrays_zip(
        array_except(positions, next_positions), array_except(next_positions, positions)
    )
    return runs.cast("array<struct<start: int, end: int>>")

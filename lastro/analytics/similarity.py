"""Find funds with similar holdings on the same date, without an all-pairs comparison.

1. Deduplicate funds with identical assets into one asset *set*.
2. Prune assets that appear in only one set, then sets with too few remaining assets.
3. Generate candidate pairs with MinHash LSH banding, the only step that can miss a pair. Most
   buckets contain a single set and are dropped before any join.
4. Filter out most false positives with small bitmaps, then count the remaining overlaps exactly.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from lastro.operators.skew import join_in_blocks, join_lookup, with_group_aggregates
from lastro.schemas import PORTFOLIO_KEY
from lastro.storage import materialize

# LSH false negative rate for a pair exactly at the threshold. It drops quickly as similarity rises.
BAND_MISS_RATE = 0.0001

_DATE_COLUMN = "data_referencia"
_SET_KEYS = (_DATE_COLUMN, "set")
_BITMAP_WORDS = 4


def find_similar_portfolios(
    positions: DataFrame, threshold: float = 0.7, min_assets: int = 10
) -> DataFrame:
    """Find portfolio pairs whose asset codes have a Jaccard similarity of at least ``threshold``.

    Every returned pair is verified exactly. Identical portfolios are always found. For other pairs,
    the false negative rate is at most ``BAND_MISS_RATE``, regardless of input size.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1.")
    min_jaccard = Fraction(threshold).limit_denominator()
    assets = materialize(
        positions.select(*PORTFOLIO_KEY, "isin").dropna().distinct(), "assets"
    )
    portfolios = materialize(_assign_set_ids(assets, min_assets), "sets")
    sets = portfolios.filter(col("cnpj") == col("set"))
    set_assets = materialize(
        join_lookup(assets, sets, PORTFOLIO_KEY).select(*_SET_KEYS, "size", "isin"),
        "items",
    )

    blocking_keys = _build_blocking_keys(_filter_shared_assets(set_assets), min_jaccard)
    candidates = materialize(
        _generate_candidate_pairs(blocking_keys, sets, min_jaccard), "candidates"
    )
    similar_pairs = _count_shared_assets(candidates, set_assets).filter(
        _meets_threshold(col("shared"), min_jaccard)
    )
    identical_pairs = sets.filter(col("copies") > 1).select(
        _DATE_COLUMN, "set", "size", "set", "size", "size"
    )
    return _expand_to_fund_pairs(similar_pairs.union(identical_pairs), portfolios)


def _assign_set_ids(assets: DataFrame, min_assets: int) -> DataFrame:
    """Assign each portfolio a ``set`` id: the smallest fund id with the same assets that day."""
    fingerprint = struct(*(bit_xor(xxhash64(lit(seed), "isin")) for seed in (1, 2)))
    # Each asset flips one bit, so the Hamming distance between two bitmaps is a lower bound on the
    # size of their sets' symmetric difference.
    word_index = pmod(xxhash64("isin"), _BITMAP_WORDS)
    bit_mask = expr("shiftleft(1L, hash(isin) & 63)")
    bitmap_words = (
        bit_xor(when(word_index == i, bit_mask).otherwise(0))
        for i in range(_BITMAP_WORDS)
    )
    portfolios = (
        assets.groupBy(*PORTFOLIO_KEY)
        .agg(
            count("*").alias("size"),
            fingerprint.alias("fingerprint"),
            array(*bitmap_words).alias("bitmap"),
        )
        .filter(col("size") >= min_assets)
    )
    return with_group_aggregates(
        portfolios,
        [_DATE_COLUMN, "size", "fingerprint"],
        set=F.min("cnpj"),
        copies=count("*"),
    ).drop("fingerprint")


def _filter_shared_assets(set_assets: DataFrame) -> DataFrame:
    """Keep assets that appear in more than one set on the same date."""
    with_counts = with_group_aggregates(
        set_assets, [_DATE_COLUMN, "isin"], holders=count("*")
    )
    return with_counts.filter(col("holders") > 1).drop("holders")


def _build_blocking_keys(set_assets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Compute each set's LSH band hashes, keeping those that collide with another set's.

    ``point`` is the band hash and ``left`` is the set's asset count after pruning.
    """
    # Choose rows per band for a collision probability of about 1/6 at the threshold.
    rows_per_band = min(max(round(math.log(1 / 6, min_jaccard)), 1), 8)
    num_bands = math.ceil(math.log(BAND_MISS_RATE, 1 - min_jaccard**rows_per_band))
    bands = {f"band_{band}": lit(band) for band in range(1, num_bands + 1)}
    minhashes = (
        F.min(xxhash64("asset", band, "row")).alias(name)
        for name, band in bands.items()
    )
    # A set's assets take less space than its MinHash signature, so compute it after the shuffle.
    blocking_keys = (
        set_assets.select(*_SET_KEYS, "size", xxhash64("isin").alias("asset"))
        .repartition(*_SET_KEYS)
        .withColumn("row", explode(lit(list(range(rows_per_band)))))
        .groupBy(*_SET_KEYS, "size", "row")
        .agg(count("*").alias("left"), *minhashes)
        .groupBy(*_SET_KEYS, "size", "left")
        .agg(array(*map(bit_xor, bands)).alias("points"))
        .filter(
            col("left") * min_jaccard.denominator >= col("size") * min_jaccard.numerator
        )
        .select(*_SET_KEYS, "size", "left", explode("points").alias("point"))
        .withColumn("met", count("*").over(Window.partitionBy("point", _DATE_COLUMN)))
    )
    return materialize(blocking_keys.filter(col("met") > 1).drop("met"), "points")


def _generate_candidate_pairs(
    blocking_keys: DataFrame, sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Pair sets that share a blocking key and can still reach the threshold, smaller set first."""
    larger_side = join_lookup(
        blocking_keys, sets.select(*_SET_KEYS, "bitmap"), _SET_KEYS, "left"
    )
    # The smaller set in a pair must share a larger fraction of its assets.
    numerator = min_jaccard.numerator
    denominator = min_jaccard.denominator
    smaller_side = larger_side.filter(
        col("left") * (denominator + numerator) >= col("size") * 2 * numerator
    )
    hamming_distance = sum(
        bit_count(col("bitmap_a")[i].bitwiseXOR(col("bitmap_b")[i]))
        for i in range(_BITMAP_WORDS)
    )
    max_overlap = least(
        "left_a", "left_b", (col("size_a") + col("size_b") - hamming_distance) / 2
    )
    return (
        join_in_blocks(
            _with_side_suffix(larger_side, "b"),
            _with_side_suffix(smaller_side, "a"),
            [_DATE_COLUMN, "point"],
        )
        .filter(_meets_threshold(max_overlap, min_jaccard))
        .filter(struct("size_a", "set_a") < struct("size_b", "set_b"))
        .select(_DATE_COLUMN, "set_a", "size_a", "set_b", "size_b")
        .distinct()
    )


def _count_shared_assets(candidates: DataFrame, set_assets: DataFrame) -> DataFrame:
    candidate_sets = candidates.select(
        _DATE_COLUMN, explode(array("set_a", "set_b")).alias("set")
    ).distinct()
    candidate_assets = materialize(
        join_lookup(set_assets.drop("size"), candidate_sets, _SET_KEYS, "left_semi"),
        "compared",
    )
    assets_a, assets_b = (
        _with_side_suffix(candidate_assets, side).hint("merge") for side in "ab"
    )
    pair_assets = join_lookup(candidates, assets_a, [_DATE_COLUMN, "set_a"])
    shared_assets = join_lookup(pair_assets, assets_b, [_DATE_COLUMN, "set_b", "isin"])
    return shared_assets.groupBy(*candidates.columns).agg(count("*").alias("shared"))


def _expand_to_fund_pairs(set_pairs: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Expand set pairs into pairs of their member funds."""
    funds_a, funds_b = (
        _with_side_suffix(portfolios.select(*_SET_KEYS, "cnpj"), side) for side in "ab"
    )
    return (
        join_in_blocks(
            join_lookup(set_pairs, funds_a, [_DATE_COLUMN, "set_a"]),
            funds_b,
            [_DATE_COLUMN, "set_b"],
        )
        .filter((col("set_a") != col("set_b")) | (col("cnpj_a") < col("cnpj_b")))
        .select(
            _DATE_COLUMN,
            least("cnpj_a", "cnpj_b").alias("cnpj_a"),
            greatest("cnpj_a", "cnpj_b").alias("cnpj_b"),
            col("shared").alias("shared_assets"),
            (col("shared") / _union_size(col("shared"))).alias("similarity"),
        )
    )


def _with_side_suffix(df: DataFrame, side: str) -> DataFrame:
    """Add the ``side`` suffix to every column except the join keys."""
    non_key_cols = df.drop(_DATE_COLUMN, "isin", "point").columns
    return df.withColumnsRenamed({name: f"{name}_{side}" for name in non_key_cols})


def _union_size(overlap: Column) -> Column:
    return col("size_a") + col("size_b") - overlap


def _meets_threshold(overlap: Column, min_jaccard: Fraction) -> Column:
    """Check whether the overlap meets the threshold, cross-multiplying to avoid rounding error."""
    return (
        overlap * min_jaccard.denominator
        >= _union_size(overlap) * min_jaccard.numerator
    )

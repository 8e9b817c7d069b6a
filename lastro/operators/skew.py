"""Joins and row numbering that stay parallel on heavily skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lag,
    lit,
    max_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from lastro.functions.columns import ColumnOrName
from lastro.storage import materialize

# Maximum number of rows per group to sort in a single task.
MAX_GROUP_ROWS = 50_000


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table with one or a few rows per key.

    No broadcast is forced: Spark broadcasts ``lookup`` if it is under the session's size threshold,
    and otherwise shuffles and splits the skewed partitions of ``df``. This skew-join optimization
    applies only if the join has its own shuffle on both sides and no downstream step relies on its
    partitioning. Packing the keys into a single struct join key guarantees both, even when
    ``lookup`` was just grouped by those keys. It also makes the join null-safe.
    """
    join_key = struct(*keys)
    keyed_lookup = lookup.withColumn("_key", join_key).drop(*keys)
    return df.join(keyed_lookup, join_key == col("_key"), how).drop("_key")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row with a join, avoiding a window's single task per group."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    # Every row has a match. The left join only prevents Spark from broadcasting ``df``.
    return join_lookup(df, df.groupBy(*keys).agg(*agg_exprs), keys, "left")


def join_in_blocks(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int = 256
) -> DataFrame:
    """Perform a salted inner join for keys that may have many rows on both sides.

    Spark detects skew only in a join's input, but here the skew is in the output. Each key's rows
    in ``right`` are salted into blocks of about ``block_rows``, and ``left`` is replicated per block.
    """
    block_counts = right.groupBy(*keys).agg(
        ceil(count("*") / block_rows).alias("_blocks")
    )
    salt = pmod(xxhash64(*right.columns), "_blocks")
    all_salts = explode(sequence(lit(0), col("_blocks") - 1))
    salted = join_lookup(right, block_counts, keys).withColumn("_block", salt)
    replicated = join_lookup(left, block_counts, keys).withColumn("_block", all_salts)
    return join_lookup(replicated, salted, [*keys, "_block"]).drop("_blocks", "_block")


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    top_n: int,
    output_column: str,
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, numbered from 1 in ``output_column``.

    Spark applies the limit within each partition before the shuffle, so skewed groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_column, row_number).filter(col(output_column) <= top_n)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_column: str,
    *,
    previous: Mapping[str, str] | None = None,
    max_group_rows: int = MAX_GROUP_ROWS,
    is_stored: bool = False,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based bigint row number per group, sorted by ``order_by`` ascending, nulls first.

    The number is written to ``output_column``. ``previous`` maps additional output columns to the
    source columns to lag by one row. If ``keys`` is empty, the whole table is one group.

    Group sizes are counted first. Groups of up to ``max_group_rows`` use a regular window, and
    larger ones are range-partitioned and numbered in parallel. Because ``df`` is read twice, it is
    materialized to scratch space unless ``is_stored`` indicates that it is cheap to read. Pass
    precomputed group ``sizes`` (the ``keys`` columns and ``count``) to skip the first read.
    """
    previous = previous or {}
    if not keys:
        return _number_rows_by_range_partition(
            df, keys, order_by, output_column, previous
        )
    df = df if is_stored else materialize(df, "to-number")
    sizes = df.groupBy(*keys).count() if sizes is None else sizes
    skewed_keys = sizes.filter(col("count") > max_group_rows).select(*keys)
    if skewed_keys.isEmpty():
        return _number_rows_by_window(df, keys, order_by, output_column, previous)
    regular_df, skewed_df = (
        join_lookup(df, skewed_keys, keys, how) for how in ("left_anti", "left_semi")
    )
    return _number_rows_by_window(
        regular_df, keys, order_by, output_column, previous
    ).unionByName(
        _number_rows_by_range_partition(
            skewed_df, keys, order_by, output_column, previous
        )
    )


def _number_rows_by_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_column: str,
    previous: Mapping[str, str],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    lag_columns = {
        target: lag(source).over(window) for target, source in previous.items()
    }
    return df.withColumns(
        {output_column: F.row_number().over(window).cast("bigint"), **lag_columns}
    )


def _number_rows_by_range_partition(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_column: str,
    previous: Mapping[str, str],
) -> DataFrame:
    """Number rows within each range partition, then add the group's row count in earlier ranges."""
    # The source partition id breaks ties, so even large runs of identical rows are split. Range
    # bounds are resampled on every action, so each row's range id is materialized.
    partitioned = materialize(
        df.withColumn("_range", spark_partition_id())
        .repartitionByRange(*keys, *order_by, "_range")
        .withColumn("_range", spark_partition_id()),
        "ranges",
    )
    chunk_keys = [*keys, "_range"]
    chunk_stats = partitioned.groupBy(*chunk_keys).agg(
        count("*").alias("_rows"),
        *(
            max_by(source, struct(*order_by)).alias(target)
            for target, source in previous.items()
        ),
    )
    # This window processes only one summary row per range, regardless of group size.
    chunk_window = Window.partitionBy(*keys).orderBy("_range")
    offset_and_lags = struct(
        (F.sum("_rows").over(chunk_window) - col("_rows")).alias(output_column),
        *(lag(target).over(chunk_window).alias(target) for target in previous),
    )
    lag_columns = {
        target: when(col(output_column) == 1, col("_earlier")[target]).otherwise(
            col(target)
        )
        for target in previous
    }
    # A chunk (one group's rows in one range) is never skewed, so the window and the join use the
    # same key and share one shuffle.
    join_key = struct(*chunk_keys).alias("_piece")
    numbered = _number_rows_by_window(
        partitioned.select("*", join_key), ["_piece"], order_by, output_column, previous
    )
    return (
        numbered.join(
            chunk_stats.select(join_key, offset_and_lags.alias("_earlier")), "_piece"
        )
        .withColumns(
            {
                output_column: col(output_column) + col("_earlier")[output_column],
                **lag_columns,
            }
        )
        .drop("_piece", "_range", "_earlier")
    )

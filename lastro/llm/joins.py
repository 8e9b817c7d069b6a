"""Join helpers that avoid shuffling document text and handle skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, broadcast, col

# Row threshold for broadcasting ids or digests, equivalent to tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small enough. Triggers a count."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def semi_join_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep rows whose ``doc_id`` is in ``ids``, using a null-safe join. Evaluates ``ids`` twice."""
    return _filter_by_ids(df, ids, "left_semi")


def anti_join_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is in ``ids``, using a null-safe join. Evaluates ``ids`` twice."""
    return _filter_by_ids(df, ids, "left_anti")


def join_skewed(
    df: DataFrame, lookup: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table with one row per integer ``join_key``.

    Joining on the key's bitwise complement gives each side a dedicated shuffle that no downstream
    step depends on, which Spark requires to split skewed partitions. Unlike a struct key, the
    complement is still fast to sort.
    """
    complement = bitwise_not(join_key)
    keyed_lookup = lookup.withColumn("_key", complement).drop(join_key)
    return df.join(keyed_lookup, complement == col("_key"), how).drop("_key")


def _filter_by_ids(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    filter_ids = broadcast_if_small(ids.select(col("doc_id").alias("listed_id")))
    return df.join(filter_ids, col("doc_id").eqNullSafe(filter_ids["listed_id"]), how)

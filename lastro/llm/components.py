"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from lastro.llm.joins import join_skewed
from lastro.storage import Materializer


def find_component_roots(pairs: DataFrame, materializer: Materializer) -> DataFrame:
    """Given pairs (doc_id, other), map each ``doc_id`` to its component's smallest id, ``root``.

    Root nodes are omitted from the result. The number of iterations is logarithmic in path length.
    """
    edges = pairs.filter(col("doc_id") != col("other")).select(
        greatest("doc_id", "other").alias("high"), least("doc_id", "other").alias("low")
    )
    while True:
        edges = materializer(_small_star(_large_star(edges)), "edges")
        if _is_star_forest(edges):
            return edges.select(col("high").alias("doc_id"), col("low").alias("root"))


def _find_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbors to its smallest neighbor."""
    with_parents = join_skewed(edges, _find_parents(edges, "low"), "low", "left")
    return with_parents.select("high", coalesce("parent", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbors to the smallest of them."""
    child = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    with_parents = join_skewed(edges, _find_parents(edges, "high"), "high")
    return with_parents.select(
        child.alias("high"), col("parent").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbor has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    not_converged = (F.max("is_high") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .count()
        == 0
    )

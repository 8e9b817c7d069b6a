"""Fund-of-funds analytics: look-through allocation and master-feeder families.

``holdings`` contains typed portfolio rows that retain the raw ``cnpj_fundo_classe_cota`` column,
which identifies the held fund.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
    when,
)

from lastro.functions.text import asset_type_label, extract_digits
from lastro.operators.conform import filter_without_pushdown
from lastro.operators.facts import filter_long_positions
from lastro.operators.skew import join_lookup, with_group_aggregates
from lastro.schemas import PORTFOLIO_KEY
from lastro.storage import materialize

HELD_FUND_COLUMN = "cnpj_fundo_classe_cota"

_ALLOCATION_COLUMNS = (*PORTFOLIO_KEY, "tipo_ativo", "weight")
_HELD_PORTFOLIO_KEYS = ("held", "data_referencia")


def compute_look_through_allocation(
    holdings: DataFrame, max_depth: int = 8
) -> DataFrame:
    """Compute portfolio weights by asset type, resolving fund shares to their underlying assets.

    Shares are resolved up to ``max_depth`` levels deep, on the same date. Any unresolved shares
    keep their own asset type, so cycles terminate. Each iteration propagates allocations up one
    edge, so the state is one row per portfolio and asset type regardless of the number of paths.
    """
    positions = materialize(_aggregate_position_weights(holdings), "positions")
    if max_depth < 1:
        return _sum_allocations(positions)
    edges = positions.filter(col("held").isNotNull())
    direct_positions = positions.filter(col("held").isNull())

    # Contributions from leaf funds (those holding no funds) are the same in every iteration.
    non_leaf_keys = edges.select(
        col("cnpj").alias("held"), "data_referencia"
    ).distinct()
    leaf_edges = join_lookup(edges, non_leaf_keys, _HELD_PORTFOLIO_KEYS, "left_anti")
    resolved = materialize(
        _sum_allocations(
            direct_positions, _propagate_allocation(leaf_edges, direct_positions)
        ),
        "settled",
    )
    non_leaf_edges = materialize(
        join_lookup(edges, non_leaf_keys, _HELD_PORTFOLIO_KEYS, "left_semi"), "chained"
    )

    # Only intermediate portfolios, which both hold funds and are held, need to be iterated.
    intermediate_keys = non_leaf_edges.select(
        col("held").alias("cnpj"), "data_referencia"
    ).distinct()
    intermediate_resolved, intermediate_edges, allocation = (
        materialize(
            join_lookup(df, intermediate_keys, PORTFOLIO_KEY, "left_semi"), "middle"
        )
        for df in (resolved, non_leaf_edges, _sum_allocations(positions))
    )
    for _ in range(max_depth - 1):
        allocation = _sum_allocations(
            intermediate_resolved, _propagate_allocation(intermediate_edges, allocation)
        )
    return _sum_allocations(resolved, _propagate_allocation(non_leaf_edges, allocation))


def find_fund_families(holdings: DataFrame) -> DataFrame:
    """Return the family id and size for every fund that holds or is held by a fund.

    A family is a connected component, identified by its smallest fund id. Uses the large-star and
    small-star operations from Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), which converge in few iterations even for long chains.
    """
    fund_holdings = holdings.filter(col(HELD_FUND_COLUMN) != "").withColumn(
        "held", extract_digits(HELD_FUND_COLUMN)
    )
    is_valid_edge = (
        (col("cnpj") != "") & (col("held") != "") & (col("valor_mercado") > 0)
    )
    initial_edges = materialize(
        filter_without_pushdown(fund_holdings, is_valid_edge)
        .select(
            greatest("cnpj", "held").alias("high"), least("cnpj", "held").alias("low")
        )
        .distinct(),
        "links",
    )
    edges = initial_edges.filter(col("high") != col("low"))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "stars")

    members = (
        edges.union(initial_edges.filter(col("high") == col("low")))
        .select(explode(array("high", "low")).alias("cnpj"), "low")
        .groupBy("cnpj")
        .agg(F.min("low").alias("family_id"))
    )
    return with_group_aggregates(members, ["family_id"], family_size=count("*"))


def _aggregate_position_weights(holdings: DataFrame) -> DataFrame:
    """Aggregate long position weights by portfolio, asset type and held fund.

    ``held`` is null unless the held fund has a portfolio on the same date.
    """
    market_values = (
        filter_long_positions(holdings)
        .groupBy(
            *PORTFOLIO_KEY, asset_type_label().alias("tipo_ativo"), HELD_FUND_COLUMN
        )
        .agg(F.sum("valor_mercado").alias("value"))
        .withColumn("held", extract_digits(HELD_FUND_COLUMN))
    )
    totals = market_values.groupBy(*PORTFOLIO_KEY).agg(F.sum("value").alias("total"))
    held_totals = totals.toDF(*_HELD_PORTFOLIO_KEYS, "held_total")
    return (
        join_lookup(
            join_lookup(market_values, totals, PORTFOLIO_KEY),
            held_totals,
            _HELD_PORTFOLIO_KEYS,
            "left",
        )
        .withColumn("held", when(col("held_total").isNotNull(), col("held")))
        .groupBy(*PORTFOLIO_KEY, "tipo_ativo", "held")
        .agg(F.sum(col("value") / col("total")).alias("weight"))
    )


def _propagate_allocation(edges: DataFrame, allocation: DataFrame) -> DataFrame:
    """Propagate each held portfolio's allocation to its holders, scaled by position weight."""
    held_allocation = allocation.select(*_ALLOCATION_COLUMNS).toDF(
        *_HELD_PORTFOLIO_KEYS, "tipo_ativo", "held_weight"
    )
    return join_lookup(
        edges.drop("tipo_ativo"), held_allocation, _HELD_PORTFOLIO_KEYS
    ).withColumn("weight", col("weight") * col("held_weight"))


def _sum_allocations(first: DataFrame, *others: DataFrame) -> DataFrame:
    combined = first.select(*_ALLOCATION_COLUMNS)
    for other in others:
        combined = combined.union(other.select(*_ALLOCATION_COLUMNS))
    return combined.groupBy(*PORTFOLIO_KEY, "tipo_ativo").agg(
        F.sum("weight").alias("weight")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` vertex with that vertex's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy(col("high").alias("id")).agg(
        F.min("low").alias("lowest")
    )
    return (
        join_lookup(
            edges, min_neighbours.withColumnRenamed("id", "low"), ["low"], "left"
        )
        .select("high", coalesce("lowest", "low").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the smallest of them."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        with_group_aggregates(edges, ["high"], lowest=F.min("low"))
        .select(new_high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every ``high`` vertex appears in exactly one edge."""
    return (
        edges.select(posexplode(array("low", "high")).alias("is_high", "id"))
        .groupBy("id")
        .agg(count("*").alias("edges"), F.max("is_high").alias("is_high"))
        .filter((col("is_high") == 1) & (col("edges") > 1))
        .isEmpty()
    )

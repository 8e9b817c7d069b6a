"""The fund dimension, which is also the watchlist, and the dimensions derived from it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, when

from lastro.functions.text import extract_digits, is_well_formed_id
from lastro.operators.skew import join_lookup, with_row_number, with_group_aggregates
from lastro.schemas import FUND_ATTRIBUTES, SEGMENT_DIMENSIONS


def deduplicate_registry(registry: DataFrame) -> DataFrame:
    """Deduplicate by normalized ID, keeping the first entry's attributes and ``entry_no``."""
    first_entry = min_by(struct(*FUND_ATTRIBUTES, "entry_no"), "entry_no")
    return (
        registry.withColumn("cnpj", extract_digits("cnpj"))
        .filter(col("cnpj") != "")
        .groupBy("cnpj")
        .agg(first_entry.alias("entry"))
        .select("cnpj", "entry.*")
    )


def find_registry_issues(registry: DataFrame) -> DataFrame:
    """Return registry entries that need manual review, each with a ``reason``.

    Entries flagged ``no_id`` or ``duplicate_id`` are rejected. Those flagged ``malformed_id`` stay
    registered, although they will rarely match a filing.
    """
    entries = registry.select(
        "entry_no",
        col("cnpj").alias("raw_cnpj"),
        extract_digits("cnpj").alias("cnpj"),
        "nome",
    )
    reason = (
        when(col("cnpj") == "", "no_id")
        .when(col("entry_no") > col("first_entry_no"), "duplicate_id")
        .when(~is_well_formed_id("cnpj"), "malformed_id")
    )
    return (
        with_group_aggregates(entries, ["cnpj"], first_entry_no=F.min("entry_no"))
        .select(*entries.columns, reason.alias("reason"))
        .filter(col("reason").isNotNull())
        .withColumn("rejected", col("reason") != "malformed_id")
    )


def filter_registered_funds(df: DataFrame, funds: DataFrame | None) -> DataFrame:
    """Filter rows to the ``funds`` watchlist, which must be unique on ``cnpj``.

    If ``funds`` is None, all rows are kept. If it is empty, no rows are kept.
    """
    if funds is None:
        return df
    # Spark would push a semi join below the parsing step and normalize every ID twice.
    return join_lookup(df, funds.select("cnpj"), ["cnpj"])


def with_fund_attributes(
    df: DataFrame, funds: DataFrame | None, *attributes: str, how: str = "left"
) -> DataFrame:
    """Join fund attributes. Unregistered funds get nulls, or are dropped if ``how`` is inner.

    Pass None for ``funds`` if ``df`` already has the attributes.
    """
    if funds is None:
        return df
    return join_lookup(df, funds.select("cnpj", *attributes), ["cnpj"], how)


def build_segment_dimension(funds: DataFrame, attribute: str) -> DataFrame:
    """Return the sorted distinct values of a fund attribute, excluding nulls and empty strings."""
    return (
        funds.select(attribute)
        .filter(col(attribute) != "")
        .distinct()
        .orderBy(attribute)
    )


def build_numbered_segments(funds: DataFrame) -> DataFrame:
    """Return the values of all segment dimensions, numbered in sort order within each dimension."""
    segments = (
        funds.select(
            *(col(name).alias(table) for table, name in SEGMENT_DIMENSIONS.items())
        )
        .unpivot([], list(SEGMENT_DIMENSIONS), "table_name", "segment")
        .filter(col("segment") != "")
        .distinct()
    )
    return with_row_number(segments, ["table_name"], ["segment"], "sort_no")

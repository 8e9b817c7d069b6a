"""Detect licences by the digest of their canonical text, using only DataFrame functions.

The canonical form follows the SPDX matching guidelines: case, punctuation, layout, copyright lines
and spelling variants are ignored, while all other words must match exactly.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    from_json,
    inline,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    when,
)

from lastro.llm.joins import broadcast_if_small
from lastro.llm.license_texts import KNOWN_DIGESTS, iter_known_texts

# Equivalent spellings, mostly suffixes. The replacements apply to both catalogue and scanned
# texts, so it is harmless that they also alter unrelated words.
_SPELLING_REPLACEMENTS = {
    "&": "and",
    "https": "http",
    "licenc": "licens",
    "isation": "ization",
    "ise": "ize",
    "yse": "yze",
    "our": "or",
    "centre": "center",
    "logue": "log",
    "dgement": "dgment",
    "fulfill": "fulfil",
    "wilful": "willful",
    "programme": "program",
    "whilst": "while",
    "owner": "holder",
}

# Match a copyright line and an optional "all rights reserved" line after it. Requiring a symbol,
# year or placeholder avoids matching prose that happens to start with "copyright".
_LINE_PREFIX_PATTERN = r"[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT_LINE_PATTERN = (
    rf"(?md)^{_LINE_PREFIX_PATTERN}(?:copyright[ \t:]*+(?:\(c\)|[©\[<{{]|\d{{4}})|©|\(c\)[ \t]*+\d{{4}}).*+"
    rf"(?:\n{_LINE_PREFIX_PATTERN}all rights reserved{_LINE_PREFIX_PATTERN}$)?"
)


def build_catalogue(texts: DataFrame) -> DataFrame:
    """Build a (license, digest) catalogue from (license, text), skipping empty canonical texts."""
    digests = texts.select("license", _digest(_canonical_lines()).alias("digest"))
    return digests.filter(col("digest") != _digest(lit("")))


def build_default_catalogue(spark: SparkSession) -> DataFrame:
    """Build the catalogue of built-in licences, their headers and their one-line notices."""
    digest_rows = [
        (name, digest) for name, digests in KNOWN_DIGESTS.items() for digest in digests
    ]
    text_catalogue = build_catalogue(
        _create_license_df(spark, "text", iter_known_texts())
    )
    return text_catalogue.union(_create_license_df(spark, "digest", digest_rows))


def read_catalogue(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalogue from a directory containing one ``<license>.txt`` file per licence."""
    license_name = regexp_replace("_metadata.file_name", r"\.txt$", "")
    files = spark.read.text(directory, wholetext=True)
    return build_catalogue(
        files.select(license_name.alias("license"), col("value").alias("text"))
    )


def scan_licenses(
    documents: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Match documents against a (license, digest) catalogue, by default the built-in one.

    Each document gets ``canonical_sha256``, the digest of its full text; ``text_license``, the
    licence matching the full text, if any; and ``licenses``, a sorted array that also includes
    paragraph and line matches. Only the required digests are shuffled, never the text.

    Null and empty texts get the digest of the empty string and no licence. If two licences have the
    same text, both are listed and the first by name is ``text_license``. Duplicate rows produce one
    result, a null id is treated like any other, and extra columns are ignored. Empty input produces
    empty output.
    """
    known_licenses = (
        build_default_catalogue(documents.sparkSession)
        if catalogue is None
        else catalogue
    )
    lines = col("lines")
    segments = concat(array(lines), split(lines, "\n\n"), split(lines, "\n"))
    is_full_text = col("place") == 0
    return (
        documents.select("doc_id", _canonical_lines().alias("lines"))
        .withColumn("canonical_sha256", _digest(lines))
        .select("*", posexplode_outer(array_distinct(segments)).alias("place", "part"))
        .select(
            "doc_id", "canonical_sha256", "place", _digest(col("part")).alias("digest")
        )
        .join(broadcast_if_small(known_licenses), "digest", "left")
        .filter(is_full_text | col("license").isNotNull())
        .groupBy("doc_id", "canonical_sha256")
        .agg(
            F.min(when(is_full_text, col("license"))).alias("text_license"),
            sort_array(collect_set("license")).alias("licenses"),
        )
    )


def _create_license_df(
    spark: SparkSession, column: str, pairs: Iterable[tuple[str, str]]
) -> DataFrame:
    """Create a (license, ``column``) DataFrame from a JSON literal to avoid a Python worker."""
    rows_json = json.dumps([{"license": name, column: value} for name, value in pairs])
    parsed = from_json(
        lit(rows_json), f"array<struct<license: string, {column}: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))


def _canonical_lines() -> Column:
    """Normalize ``text`` to lower-case letters and digits in standard spelling, keeping newlines."""
    text = regexp_replace(lower(coalesce("text", lit(""))), _COPYRIGHT_LINE_PATTERN, "")
    for variant, standard in _SPELLING_REPLACEMENTS.items():
        text = replace(text, lit(variant), lit(standard))
    return regexp_replace(text, r"[^\p{L}\p{N}\n]++", "")


def _digest(canonical_lines: Column) -> Column:
    return sha2(replace(canonical_lines, lit("\n"), lit("")), 256)

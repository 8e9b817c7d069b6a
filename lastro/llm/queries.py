"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic) and
``benchmark`` (item_id, text). Tokenizer files are loaded from the directory set in the
``TOKENIZER_DIR`` environment variable. Large outputs are replaced with checksums in the results.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    md5,
    sha2,
    size,
    sort_array,
    unhex,
)

from lastro.llm.decontamination import find_contamination
from lastro.llm.languages import LanguageModel
from lastro.llm.licenses import scan_licenses
from lastro.llm.near_duplicates import find_near_duplicate_classes
from lastro.llm.packing import pack_pieces
from lastro.llm.quality import evaluate_quality
from lastro.llm.sharding import assign_shards, build_group_links
from lastro.llm.surrogates import replace_personal_data
from lastro.llm.tokenizing import tokenize_into_pieces
from lastro.llm.toxicity import ToxicityModel
from lastro.storage import temporary_materialization

NUM_SHARDS = 40
ROW_OVERHEAD_BYTES = 16
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

# Spark config that holds the surrogate secret, and a public fallback key for demo runs.
SURROGATE_KEY_SETTING = "spark.lastro.surrogates.secret"
_DEMO_SURROGATE_KEY = "not a secret"

TEXT_STATISTICS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word, lead(word, 1) OVER own AS second, lead(word, 2) OVER own AS third
    FROM places WINDOW own AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM repeated, range(3) AS steps(step) GROUP BY doc_id
), counted AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(text, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           coalesce(n, 0) AS n_repeat_words
    FROM texts LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM counted
"""


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics per document and flag outliers within each language and source."""
    return evaluate_quality(read_table(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a class of exact and near duplicates."""
    return find_near_duplicate_classes(read_table(spark, data_dir))


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the known licenses and license notices that each document matches or contains."""
    return scan_licenses(read_table(spark, data_dir))


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates, using the key from the session config."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, _DEMO_SURROGATE_KEY)
    return replace_personal_data(
        read_table(spark, data_dir).select("doc_id", "text"), key.encode()
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. One third of the labels is ``held_out`` for evaluation."""
    documents = read_table(spark, data_dir)
    held_out = _cross_validation_fold(3) == 1
    model = ToxicityModel.fit(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _with_held_out(model.score(documents), held_out)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating exact duplicates."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    document_sizes = read_table(spark, data_dir).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        unhex(md5(text_bytes)).alias("digest"),
    )
    with temporary_materialization(document_sizes, "sizes") as documents:
        # Unique documents are assigned last, so shards have capacity for moves even with no slack.
        links = build_group_links(documents, "digest")
        sharded = assign_shards(documents.drop("digest"), links, NUM_SHARDS, slack=0)
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_plan(read_table(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matched item ids."""
    contamination = find_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("bigint").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's language and spans. One fifth is ``held_out`` for evaluation."""
    documents = read_table(spark, data_dir)
    held_out = _cross_validation_fold(5) == 0
    return _with_held_out(
        LanguageModel.fit(documents.filter(~held_out)).label(documents), held_out
    )


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents with the production tokenizer, keeping a checksum of each piece's ids."""
    tokenizer_path = _tokenizer_file(tokenizer_dir, "byte_bpe_50k.json")
    pieces = tokenize_into_pieces(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _tokenizer_file(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _cross_validation_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def _with_held_out(results: DataFrame, held_out: Column) -> DataFrame:
    return results.select("doc_id", held_out.alias("held_out"), *results.columns[1:])

"""Helpers for building small test corpora of synthetic text generated from random syllables."""

import os
import random

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    """row words lines group point count score likelihoods labels sketch digest
    tokens class_id listed_id _key kind place spans secrets kept n_words item_id before range tier
    lane a.b""".split()
)


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_words(
    seed: int | str, num_words: int, alphabet: str = "bdfgklmnprst aeiou"
) -> list[str]:
    """Generate random words of two or three syllables from the given consonants and vowels."""
    rng, (consonants, vowels) = random.Random(seed), alphabet.split()
    return [
        "".join(
            rng.choice(consonants) + rng.choice(vowels) for _ in range(num_syllables)
        )
        for num_syllables in rng.choices((2, 3), k=num_words)
    ]


def generate_text(seed: int | str, num_words: int, *alphabet: str) -> str:
    return " ".join(generate_words(seed, num_words, *alphabet))


def make_corpus_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a corpus from (doc_id, text, lang, source) rows and add ``CONFLICTING_COLUMNS``."""
    documents = table(
        spark, "doc_id bigint, text string, lang string, source string", *rows
    )
    return documents.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    ).coalesce(3)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty, blank and very long text, a duplicate and a null id."""
    duplicate_row = 9004, generate_text("repeated", 60)
    return [
        (9000, None),
        (9001, ""),
        (9002, " \n\t"),
        (9003, generate_text("long", 60_000)),
        duplicate_row,
        duplicate_row,
        (None, generate_text("anonymous", 60)),
    ]


def collect_by_doc_id(df: DataFrame) -> dict[int | None, Row]:
    return {row.doc_id: row for row in df.collect()}

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from lastro.llm import queries
from tests.llm.support import (
    make_corpus_df,
    generate_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, table

# The toxic term and the password are synthetic test values.
INSULT = "zorblat"
ASSIGNMENT = "password = n0t-a-real-passw0rd"


def generate_toxic_text(seed: int) -> str:
    words = generate_words(seed, 80) + [INSULT] * 4
    return " ".join(random.Random(seed).sample(words, len(words)))


@pytest.fixture
def folder_with(spark, tmp_path):
    def write_input_tables(*rows: tuple) -> str:
        labels_df = table(
            spark, "doc_id bigint, toxic int", *((n, int(n >= 40)) for n in range(60))
        )
        labels_df.write.parquet(f"{tmp_path}/labels.parquet")
        benchmark_df = table(
            spark, "item_id bigint, text string", (1, generate_text("item", 30))
        )
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        make_corpus_df(spark, *rows).write.parquet(f"{tmp_path}/documents.parquet")
        return str(tmp_path)

    return write_input_tables


def test_pipeline_applies_all_stages(spark, folder_with):
    clean_rows = [(n, generate_text(n, 80)) for n in range(40)]
    toxic_rows = [(n, generate_toxic_text(n)) for n in range(40, 70)]
    duplicate_rows = [
        (100, generate_text(1, 80)),
        (101, generate_text(2, 80) + " and more"),
    ]
    contaminated_rows = [(102, f"{generate_text(102, 80)} {generate_text('item', 30)}")]
    secret_rows = [(103, f"{generate_text(103, 80)} {ASSIGNMENT}")]
    data_dir = folder_with(
        *clean_rows,
        *toxic_rows,
        *duplicate_rows,
        *contaminated_rows,
        *secret_rows,
        *make_edge_case_rows(),
    )

    edge_case_rows = [
        row for row in dict(make_edge_case_rows()).items() if row[0] not in (9001, 9002)
    ]
    expected_df = make_corpus_df(
        spark,
        *clean_rows,
        (103, f"{generate_text(103, 80)} password = [REDACTED]"),
        *edge_case_rows,
    )
    assert_same_rows(
        corpus_pipeline.run(spark, data_dir), queries.build_packing_plan(expected_df)
    )


def test_redaction_recomputes_character_count(spark):
    documents_df = make_corpus_df(spark, (1, ASSIGNMENT)).withColumn(
        "n_chars", lit(0).cast("bigint")
    )
    redacted_df = corpus_pipeline.redact_secrets(spark, documents_df, "")
    assert redacted_df.dtypes == documents_df.dtypes
    assert redacted_df.first().n_chars == len("password = [REDACTED]")


def test_empty_corpus_produces_no_sequences(spark, folder_with):
    assert corpus_pipeline.run(spark, folder_with()).isEmpty()

import hashlib
import random
import re

import pytest

from lastro.llm import queries
from lastro.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    collect_by_doc_id,
    make_corpus_df,
    generate_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    get_data_folder,
    get_executed_plan,
    table,
    values,
)

ITEM_SCHEMA = "item_id bigint, text string, words string"


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(
    documents: list[tuple], items: list[tuple]
) -> list[tuple]:
    """Return (doc_id, n_words, n_hit, item_ids) rows by checking every n-gram at every position."""
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_ngram.setdefault(words[start : start + 13], set()).add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    rows = []
    for doc_id, text in documents:
        words = tokenize_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if ngram_item_ids := item_ids_by_ngram.get(
                    words[start : start + length]
                ):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= ngram_item_ids
        rows.append(
            (doc_id, len(words), len(matched_positions), sorted(matched_item_ids))
        )
    return rows


@pytest.mark.parametrize("broadcast", [True, False])
def test_finds_all_matches_in_repetitive_text(spark, configure, monkeypatch, broadcast):
    if not broadcast:
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        monkeypatch.setattr("lastro.llm.decontamination.MAX_BROADCAST_BYTES", 0)
    rng = random.Random(broadcast)

    def generate_repetitive_text(length: int) -> str:
        return " ".join(
            rng.choices(["a", "A,", "b", "é", "É"], [9, 9, 12, 1, 1], k=length)
        )

    lengths = [0, 5, 7, 8, 9, 11, 12, 12, 13, 13, 14, 20, 40, 60, 60]
    items = [
        *enumerate(map(generate_repetitive_text, lengths)),
        (20, "É"),
        (21, "é é"),
        (22, "a " * 30),
        (23, None),
    ]
    documents = [(n, generate_repetitive_text(n)) for n in range(250)] + [
        (300 + n, text) for n, text in items
    ]
    contamination_df = find_contamination(
        make_corpus_df(spark, *documents), table(spark, ITEM_SCHEMA, *items)
    )
    assert_same_rows(
        contamination_df.drop("spans", "contaminated"),
        brute_force_contamination(documents, items),
    )
    plan = get_executed_plan(contamination_df)
    assert ("Broadcast" in plan) == broadcast and "Python" not in plan


def test_contamination_thresholds_and_edge_cases(spark):
    item_words = generate_words("item", 30)
    matching_ngram = " ".join(item_words[5:18])
    rows = [
        (1, f"{generate_text(1, 247)} {matching_ngram}"),
        (2, f"{generate_text(1, 248)} {matching_ngram}"),
        (3, " ".join(item_words[5:17])),
        (4, f"{' '.join(item_words)} {generate_text(4, 60_000)} {matching_ngram}"),
        *make_edge_case_rows(),
    ]
    items = (
        (7, " ".join(item_words)),
        (7, " ".join(item_words)),
        (8, ""),
        (None, generate_text("repeated", 60)),
    )
    documents_df = make_corpus_df(spark, *rows)
    benchmark_df = table(spark, ITEM_SCHEMA, *items)
    results = collect_by_doc_id(find_contamination(documents_df, benchmark_df))
    assert [results[n][1:3] for n in (1, 2, 3, 9000)] == [
        (260, 13),
        (261, 13),
        (12, 0),
        (0, 0),
    ]
    assert results[4].spans == [(0, 30), (60_030, 60_043)] and results[4].item_ids == [
        7
    ]
    decontaminated_df = drop_contaminated(documents_df, benchmark_df)
    assert decontaminated_df.columns == documents_df.columns
    assert values(decontaminated_df, "doc_id") == [
        None,
        2,
        3,
        4,
        9000,
        9001,
        9002,
        9003,
        9004,
        9004,
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(
        make_corpus_df(spark), table(spark, ITEM_SCHEMA, (1, "a b"))
    ).isEmpty()
    contamination_df = find_contamination(
        make_corpus_df(spark, (1, "a b")), table(spark, ITEM_SCHEMA)
    )
    assert contamination_df.collect() == [(1, 2, 0, [], [], False)]


def test_sample_corpus_results_match_brute_force(spark):
    data_dir = get_data_folder("sf0.01")
    documents = queries.read_table(spark, data_dir).select("doc_id", "text").collect()
    items = queries.read_table(spark, data_dir, "benchmark").collect()

    def build_report_row(
        doc_id: int, n_words: int, n_hit: int, item_ids: list[int]
    ) -> tuple:
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        return (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            digest,
            n_hit > 0 and 20 * n_hit >= n_words,
        )

    expected = [
        build_report_row(*row) for row in brute_force_contamination(documents, items)
    ]
    assert_same_rows(queries.benchmark_contamination(spark, data_dir), expected)
    assert any(row[-1] for row in expected)

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from lastro.llm.bag_minhash import compute_signatures
from lastro.llm.components import find_component_roots
from lastro.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_classes
from lastro.storage import scratch_space
from tests.llm.support import (
    collect_by_doc_id,
    make_corpus_df,
    generate_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import table, values


def make_weighted_set(weights: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    return np.array(list(weights), np.uint64), np.array(
        list(weights.values()), np.int64
    )


def weighted_jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def brute_force_clusters(texts: list[str]) -> list[tuple[int, int]]:
    shingle_counts = [
        Counter(zip(*(text.lower().split()[n:] for n in range(5)))) for text in texts
    ]
    cluster_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if (
            cluster_ids[i] != cluster_ids[j]
            and weighted_jaccard(shingle_counts[i], shingle_counts[j]) >= 0.8
        ):
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return list(enumerate(cluster_ids))


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize(
    "one, other",
    [
        ({1: 1, 2: 1}, {2: 1, 3: 1}),
        ({1: 3}, {1: 4}),
        ({1: 5, 2: 1}, {1: 7, 2: 6}),
        ({1: 100_000, 2: 3}, {1: 70_001, 3: 9000}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1)),
        ({n: n % 7 + 1 for n in range(300)}, {n: n % 11 + 1 for n in range(300)}),
    ],
)
def test_minhash_match_rate_approximates_weighted_jaccard(one, other):
    left_signature, right_signature = compute_signatures(
        [make_weighted_set(one), make_weighted_set(other)], 16_384
    )
    expected = weighted_jaccard(Counter(one), Counter(other))
    assert np.mean(left_signature == right_signature) == pytest.approx(
        expected, abs=0.015
    )


def test_signatures_are_independent_of_batching():
    weighted_sets = [
        make_weighted_set({n * 1000 + k: k % 5 + 1 for k in range(n * 7)})
        for n in range(80)
    ]
    assert (
        compute_signatures(weighted_sets, 240)
        == [
            compute_signatures([weighted_set], 240)[0] for weighted_set in weighted_sets
        ]
    ).all()


def test_clusters_match_brute_force(spark, many_partitions):
    variants = [
        apply_random_edits(generate_text("crowd", 150), n % 6, n) for n in range(120)
    ]
    boilerplate = [
        f"{generate_text('footer', 100)} {generate_text(n, 3 + n)}" for n in range(80)
    ]
    sliding_windows = [
        " ".join(generate_words("chain", 500)[9 * n : 9 * n + 110]) for n in range(40)
    ]
    pairs = [
        apply_random_edits(generate_text(n // 2, 120), n % 4, n) for n in range(60)
    ]
    texts = variants + boilerplate + sliding_windows + pairs
    random.Random(0).shuffle(texts)
    clusters_df = find_near_duplicate_classes(make_corpus_df(spark, *enumerate(texts)))
    assert values(clusters_df, "doc_id", "class_id") == brute_force_clusters(texts)


def test_finds_pairs_missed_by_pivots_in_large_lsh_buckets(spark):
    # With band_size=1, the shared passage puts most texts in buckets whose pivot is unrelated.
    texts = [
        f"{generate_text('passage', 150)} {apply_random_edits(generate_text(n // 2, 40), 1, n)}"
        for n in range(80)
    ]
    clusters_df = find_near_duplicate_classes(
        make_corpus_df(spark, *enumerate(texts)), bands=6, band_size=1
    )
    assert values(clusters_df, "doc_id", "class_id") == brute_force_clusters(texts)


def test_shingle_weights_similarity_threshold_and_edge_cases(spark):
    passage = generate_text("verse", 20)
    words = generate_words("limit", 104)
    rows = [
        (1, f"{passage} {passage}"),
        (2, f"{passage} {passage} {passage} {passage}"),
        (3, " ".join(words)),
        (4, " ".join(words[:84])),
        (5, " ".join(words[21:])),
        (6, "Two Words"),
        (7, "two\nwords"),
        (8, "words two"),
        (9010, generate_text("long", 60_000)[5000:]),
        *make_edge_case_rows(),
    ]
    clusters_df = find_near_duplicate_classes(make_corpus_df(spark, *rows))
    results = collect_by_doc_id(clusters_df)
    assert clusters_df.count() == len(rows)
    duplicates = {
        doc_id: row.class_id for doc_id, row in results.items() if row.is_duplicate
    }
    assert duplicates == {4: 3, 7: 6, 9001: 9000, 9002: 9000, 9010: 9003}
    assert results[None].class_id is None


def test_keeps_one_document_per_cluster_with_broadcast_disabled(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("lastro.llm.joins.MAX_BROADCAST_ROWS", 0)
    text = generate_text("original", 200)
    documents_df = make_corpus_df(
        spark,
        (3, text),
        (2, apply_random_edits(text, 1, 0)),
        (5, text),
        *make_edge_case_rows(),
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert values(deduplicated_df, "doc_id") == [None, 2, 9000, 9003, 9004]


def test_empty_corpus_produces_no_rows(spark):
    assert drop_near_duplicates(make_corpus_df(spark)).isEmpty()


def test_long_chain_forms_one_connected_component(spark):
    nodes = random.Random(0).sample(range(-50, 250), 300)
    edges_df = table(
        spark, "doc_id bigint, other bigint", *zip(nodes, nodes[1:]), (900, 901), (7, 7)
    )
    with scratch_space() as store:
        roots = values(find_component_roots(edges_df, store))
    assert roots == [(node, -50) for node in range(-49, 250)] + [(901, 900)]

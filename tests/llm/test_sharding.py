import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql.functions import length, lit

from lastro.llm import queries
from lastro.llm.sharding import assign_shards, build_group_links
from tests.llm.support import (
    collect_by_doc_id,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, table

NODES = "doc_id bigint, size bigint, family int"
LINKS = "doc_id bigint, neighbour bigint"


def get_shard_sizes(rows: list) -> Counter:
    """Return the total size of each shard, asserting that its slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size or 0
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_label_propagation_colocates_communities_within_quotas(spark):
    rng = random.Random(0)
    communities = [range(start, start + 8) for start in range(0, 320, 8)]
    edges = [
        edge
        for community in communities
        for edge in combinations(community, 2)
        if rng.random() < 0.7
    ]
    nodes_df = table(spark, NODES, *((n, 10) for n in range(320)))
    edges_df = table(spark, LINKS, *edges, (1, 1), (2, 9999), (None, 3))

    def compute_edge_cut_ratio(max_steps: int) -> float:
        assignments = collect_by_doc_id(
            assign_shards(nodes_df, edges_df, 4, slack=0.2, max_steps=max_steps)
        )
        assert max(get_shard_sizes(assignments.values()).values()) <= 800 * 1.2
        return sum(
            assignments[src].shard != assignments[dst].shard for src, dst in edges
        ) / len(edges)

    assert compute_edge_cut_ratio(0) > 0.7 and compute_edge_cut_ratio(5) < 0.25


def test_splits_oversized_group_and_colocates_small_groups(spark):
    oversized_group = [(n, 10, 0) for n in range(400)]
    pairs = [(n, 10, n // 2) for n in range(400, 500)]
    singletons = [(n, 1 + n % 20, n) for n in range(500, 1200)]
    nodes_df = table(spark, NODES, *oversized_group, *pairs, *singletons)
    sharded_df = assign_shards(
        nodes_df, build_group_links(nodes_df, "family"), 8, slack=0
    )
    assignments = collect_by_doc_id(sharded_df)
    sizes = get_shard_sizes(assignments.values())
    assert len(assignments) == 1200 and max(sizes.values()) - min(sizes.values()) <= 20
    assert all(
        assignments[n].shard == assignments[n + 1].shard for n in range(400, 500, 2)
    )
    assert Counter(assignments[n].shard for n in range(400)).most_common(1)[0][1] > 130

    repartitioned_df = nodes_df.repartition(5)
    assert_same_rows(
        assign_shards(
            repartitioned_df, build_group_links(repartitioned_df, "family"), 8, slack=0
        ),
        sharded_df,
    )


def test_swaps_documents_between_full_shards_to_colocate_pairs(spark):
    nodes_df = table(spark, NODES, *((n, 10, n // 2) for n in range(2000)))
    assignments = collect_by_doc_id(
        assign_shards(
            nodes_df, build_group_links(nodes_df, "family"), 4, slack=0, max_steps=2
        )
    )
    assert set(get_shard_sizes(assignments.values()).values()) == {5000}
    assert (
        sum(assignments[n].shard != assignments[n + 1].shard for n in range(0, 2000, 2))
        < 50
    )


def test_swapping_documents_of_different_sizes_respects_quotas(spark):
    sizes = [int(random.Random(n // 2).lognormvariate(5, 1)) for n in range(4000)]
    nodes_df = table(spark, NODES, *((n, size, n // 2) for n, size in enumerate(sizes)))
    assignments = collect_by_doc_id(
        assign_shards(
            nodes_df, build_group_links(nodes_df, "family"), 4, slack=0.02, max_steps=2
        )
    )
    assert max(get_shard_sizes(assignments.values()).values()) <= sum(sizes) / 4 * 1.02
    assert (
        sum(assignments[n].shard != assignments[n + 1].shard for n in range(0, 4000, 2))
        < 300
    )


def test_handles_edge_cases_and_empty_input(spark):
    documents_df = make_corpus_df(spark, *make_edge_case_rows(), (1, "")).withColumn(
        "size", length("text")
    )
    edges_df = build_group_links(documents_df, "text")
    sharded_df = assign_shards(
        documents_df.withColumn("shard", lit("old")), edges_df, 3
    )
    assert sharded_df.columns == [*documents_df.columns, "shard", "slot"]
    assert_same_rows(sharded_df.drop("shard", "slot"), documents_df)
    assert set(get_shard_sizes(sharded_df.collect())) <= {0, 1, 2}
    assert assign_shards(table(spark, NODES), table(spark, LINKS), 3).isEmpty()


def test_builds_forty_balanced_shards_and_colocates_duplicates(spark, tmp_path):
    texts = [
        None,
        *(f"é {generate_text(n % 1800, 5 + n % 1800 % 30)}" for n in range(2000)),
    ]
    make_corpus_df(spark, *enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assignments = collect_by_doc_id(queries.balanced_shards(spark, str(tmp_path)))
    sizes = get_shard_sizes(assignments.values())
    assert sorted(sizes) == list(range(40)) and max(sizes.values()) < 1.05 * min(
        sizes.values()
    )
    assert all(
        assignments[n].shard == assignments[n + 1800].shard for n in range(1, 201)
    )
    for doc_id, text in enumerate(texts):
        text_bytes = (text or "").encode()
        assert assignments[doc_id][1:4] == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
            "bytes",
        )

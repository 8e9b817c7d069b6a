"""Size-balanced sharding that co-locates linked documents, using balanced label propagation.

Linked documents start evenly distributed, then move to the shard that holds most of their
neighbours, subject to its free capacity (Ugander and Backstrom, 2013). Two documents that target
each other's shard are swapped, which only needs capacity for their size difference. Unlinked
documents are assigned last to balance the shards. Only ids and sizes are shuffled, and only one
total per shard is collected to the driver.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    floor,
    from_json,
    greatest,
    inline,
    least,
    lit,
    log2,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from lastro.llm.joins import join_skewed
from lastro.operators.skew import with_row_number, with_group_aggregates
from lastro.storage import Materializer, materialize, use_materializer, scratch_space

# Prefix sums are computed within each of 2 ** _RANGE_BITS hash ranges, then across the ranges.
_RANGE_BITS = 12
_LINKED, _LARGE, _SMALL = range(3)
# Swapped documents differ in size by a factor of less than sqrt(2).
_SIZE_CLASSES_PER_DOUBLING = 2
_MOVE_COLUMNS = "size", "doc_id", "shard", "target"


def build_group_links(documents: DataFrame, group_col: str) -> DataFrame:
    """Build (doc_id, neighbour) links to each group's smallest id, instead of between all pairs."""
    members = documents.select("doc_id", group_col)
    linked = with_group_aggregates(members, [group_col], neighbour=F.min("doc_id"))
    return linked.filter(col("doc_id") != col("neighbour")).select(
        "doc_id", "neighbour"
    )


def assign_shards(
    documents: DataFrame,
    links: DataFrame,
    num_shards: int,
    *,
    slack: float = 0.02,
    max_steps: int = 10
) -> DataFrame:
    """Add ``shard`` and ``slot`` (0-based position within the shard) to (doc_id, size, ...) rows.

    ``links`` (doc_id, neighbour) are undirected. No move grows a shard beyond ``1 + slack`` times
    the mean shard size, so a group larger than a shard is split. Every step reduces the number of
    cross-shard links. ``documents`` is read twice.

    A null size is treated as 0. Duplicate rows each get a slot. Rows with a null id have no links,
    and links to missing documents are ignored. Ties are broken by a hash of the id, so the result
    does not depend on partitioning. Other columns are preserved, but an existing ``shard`` or
    ``slot`` is overwritten. Empty input returns an empty result.
    """
    nodes = documents.drop("shard", "slot").select(
        "doc_id", coalesce("size", lit(0)).alias("size"), struct("*").alias("row")
    )
    with scratch_space() as store:
        edges = store(_symmetrize_edges(links), "edges")
        queue = store(_build_assignment_queue(nodes, edges), "queue")
        tier_sizes = _sum_sizes_by(queue, "tier", 3)
        linked, large, small = (
            queue.filter(col("tier") == tier) for tier in (_LINKED, _LARGE, _SMALL)
        )

        linked_by_id = _partition_queue(
            linked, tier_sizes[_LINKED], np.zeros(num_shards)
        ).groupBy("doc_id")
        initial_assignments = linked_by_id.agg(
            F.sum("size").alias("size"), F.min("shard").alias("shard")
        )
        capacity = tier_sizes.sum() / num_shards * (1 + slack)
        assignments, loads = _propagate_labels(
            initial_assignments, edges, np.full(num_shards, capacity), max_steps, store
        )

        # Assign small documents last to correct the imbalance left by the large ones.
        large = _partition_queue(large, tier_sizes[_LARGE], loads)
        small = _partition_queue(
            small, tier_sizes[_SMALL], loads + _sum_sizes_by(large, "shard", num_shards)
        )
        sharded = (
            linked.join(assignments.drop("size"), "doc_id")
            .unionByName(large)
            .unionByName(small)
        )
        with_slots = _with_exclusive_prefix_sum(
            sharded.drop("before"), ["shard"], lit(1), "slot"
        )
        return materialize(with_slots.select("row.*", "shard", "slot"), "shards")


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    reverse_edge = struct(
        col("neighbour").alias("doc_id"), col("doc_id").alias("neighbour")
    )
    both_directions = array(struct("doc_id", "neighbour"), reverse_edge)
    without_self_loops = links.filter(col("doc_id") != col("neighbour"))
    return without_self_loops.select(inline(both_directions)).distinct()


def _build_assignment_queue(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each document's tier (linked, large or small) and offset within it (``before``)."""
    mean_size = nodes.agg(avg("size")).first()[0]
    size_tier = when(col("size") > lit(mean_size), _LARGE).otherwise(_SMALL)
    linked = edges.select("doc_id", lit(_LINKED).alias("tier")).distinct()
    tiered = join_skewed(nodes, linked, "doc_id", "left").withColumn(
        "tier", coalesce("tier", size_tier)
    )
    return _with_exclusive_prefix_sum(tiered, ["tier"], col("size"), "before")


def _partition_queue(
    queue: DataFrame, total_size: float, loads: np.ndarray
) -> DataFrame:
    """Split the queue into one contiguous range per shard, sized to balance the shard loads."""
    target_load = (
        (np.cumsum(np.sort(loads)) + total_size) / np.arange(1, len(loads) + 1)
    ).min()
    boundaries = _array_literal(np.cumsum(np.maximum(target_load - loads, 0))[:-1])
    midpoint = col("before") + col("size") / 2
    return queue.withColumn(
        "shard", size(F.filter(boundaries, lambda boundary: boundary <= midpoint))
    )


def _propagate_labels(
    assignments: DataFrame,
    edges: DataFrame,
    capacities: np.ndarray,
    max_steps: int,
    store: Materializer,
) -> tuple[DataFrame, np.ndarray]:
    """Return (doc_id, size, shard) rows and shard loads after convergence or ``max_steps``."""
    assignments = store(assignments, "placed")
    free_capacity = capacities - _sum_sizes_by(assignments, "shard", len(capacities))
    for step in range(max_steps):
        with scratch_space() as step_store, use_materializer(step_store):
            proposals = step_store(
                _propose_moves(assignments, edges, free_capacity, step), "wishes"
            )
            if proposals.filter(
                "urgency.is_open"
            ).isEmpty() and not _has_swap_candidates(proposals):
                break
            candidates = step_store(
                _resolve_move_conflicts(proposals, edges).select(*_MOVE_COLUMNS),
                "movers",
            )
            moves, free_capacity = _select_moves_within_quota(
                candidates, free_capacity, step_store
            )
            if moves.isEmpty():
                break
            new_shard = coalesce("target", "shard").alias("shard")
            with_targets = assignments.join(
                moves.select("doc_id", "target"), "doc_id", "left"
            )
            assignments = store(
                with_targets.select("doc_id", "size", new_shard), "placed"
            )
    return assignments, capacities - free_capacity


def _select_moves_within_quota(
    candidates: DataFrame, free_capacity: np.ndarray, store: Materializer
) -> tuple[DataFrame, np.ndarray]:
    """Return the moves that fit the shard quotas, and the remaining free capacity.

    Documents are swapped only between shards that lack capacity for all their incoming moves.
    """
    num_shards = len(free_capacity)
    oversubscribed = np.flatnonzero(
        _sum_sizes_by(candidates, "target", num_shards) > np.maximum(free_capacity, 0)
    ).tolist()
    if not oversubscribed:
        return candidates, free_capacity - _compute_size_deltas(candidates, num_shards)
    swap_candidates = candidates.filter(
        col("shard").isin(oversubscribed) & col("target").isin(oversubscribed)
    )
    swaps = candidates.limit(0)
    if len(oversubscribed) > 1 and _has_swap_candidates(swap_candidates):
        swaps = store(_match_swaps(swap_candidates, free_capacity), "exchanges")
        free_capacity = free_capacity - _compute_size_deltas(swaps, num_shards)
    one_way_moves = store(
        _filter_by_capacity(
            candidates.join(swaps, "doc_id", "left_anti"), free_capacity
        ),
        "moves",
    )
    return one_way_moves.unionByName(swaps), free_capacity - _compute_size_deltas(
        one_way_moves, num_shards
    )


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, free_capacity: np.ndarray, step: int
) -> DataFrame:
    """Propose moves for documents with more neighbours in a ``target`` shard than in their own.

    A target with free capacity is preferred over a full one, which requires a swap.
    """
    neighbours = assignments.select(
        col("doc_id").alias("neighbour"), col("shard").alias("target")
    )
    neighbour_counts = (
        join_skewed(edges, neighbours, "neighbour").groupBy("doc_id", "target").count()
    )
    is_current_shard = col("target") == col("shard")
    has_capacity = col("size") <= _array_literal(free_capacity)[col("target")]
    candidate = when(~is_current_shard, struct("count", "target"))
    is_open = coalesce(col("best_open.count") > col("at_home"), lit(False))
    best = when(is_open, col("best_open")).otherwise(col("best"))
    gain = (best["count"] - col("at_home")) / col("degree")
    tiebreaker = xxhash64("doc_id", lit(step))
    priority = struct(
        is_open.alias("is_open"), gain.alias("gain"), tiebreaker.alias("lot")
    )
    return (
        neighbour_counts.join(assignments, "doc_id")
        .groupBy("doc_id", "size", "shard")
        .agg(
            F.max(candidate).alias("best"),
            F.max(when(has_capacity, candidate)).alias("best_open"),
            F.sum(when(is_current_shard, col("count")).otherwise(0)).alias("at_home"),
            F.sum("count").alias("degree"),
        )
        .filter(gain > 0)
        .select(
            "doc_id",
            "size",
            "shard",
            best["target"].alias("target"),
            priority.alias("urgency"),
        )
    )


def _size_class() -> Column:
    return floor(log2(col("size") + 1) * _SIZE_CLASSES_PER_DOUBLING)


def _has_swap_candidates(moves: DataFrame) -> bool:
    """Return whether any two documents in the same size class target each other's shard."""
    shard_pair = least("shard", "target"), greatest("shard", "target")
    grouped_moves = moves.groupBy(*shard_pair, _size_class())
    is_bidirectional = (F.min("target") != F.max("target")).alias("two_way")
    return grouped_moves.agg(is_bidirectional).filter("two_way").count() > 0


def _match_swaps(moves: DataFrame, free_capacity: np.ndarray) -> DataFrame:
    """Pair opposite moves by size rank within each size class, and return the swaps that fit."""
    with_size_class = moves.withColumn("class", _size_class())
    partition_cols = ["shard", "target", "class"]
    ranked = with_row_number(
        with_size_class, partition_cols, ["size", "doc_id"], "rank", is_stored=True
    )
    move = struct(*_MOVE_COLUMNS)
    size_delta = (col("larger.size") - col("smaller.size")).alias("size")
    pairs = (
        ranked.groupBy(
            least("shard", "target"), greatest("shard", "target"), "class", "rank"
        )
        .agg(F.max(move).alias("larger"), F.min(move).alias("smaller"))
        .filter(col("larger") != col("smaller"))
        .select("larger.doc_id", "larger.target", size_delta, "larger", "smaller")
    )
    return _filter_by_capacity(pairs, free_capacity).select(
        inline(array("larger", "smaller"))
    )


def _filter_by_capacity(moves: DataFrame, free_capacity: np.ndarray) -> DataFrame:
    """Keep the (doc_id, size, target) moves that fit the target's free capacity or have size 0."""
    has_capacity = (
        col("before") + col("size") <= _array_literal(free_capacity)[col("target")]
    )
    is_zero_size = col("size") == 0
    feasible = moves.withColumn("before", lit(0)).filter(has_capacity | is_zero_size)
    with_offsets = _with_exclusive_prefix_sum(
        feasible, ["target"], col("size"), "before"
    )
    return with_offsets.filter(has_capacity | is_zero_size).select(*moves.columns)


def _compute_size_deltas(moves: DataFrame, num_shards: int) -> np.ndarray:
    """Return the net change in each shard's size caused by ``moves``."""
    outgoing = struct(col("shard").alias("target"), (-col("size")).alias("size"))
    deltas = moves.select(inline(array(struct("target", "size"), outgoing)))
    return _sum_sizes_by(deltas, "target", num_shards)


def _resolve_move_conflicts(proposals: DataFrame, edges: DataFrame) -> DataFrame:
    """Keep moves that outrank all neighbours' moves, so neighbours do not swap shards forever."""
    neighbour_priorities = proposals.select(
        col("doc_id").alias("neighbour"), col("urgency").alias("rival")
    )
    conflicts = join_skewed(edges, neighbour_priorities, "neighbour")
    max_priorities = conflicts.groupBy("doc_id").agg(F.max("rival").alias("rival"))
    return proposals.join(max_priorities, "doc_id", "left").filter(
        col("rival").isNull() | (col("rival") < col("urgency"))
    )


def _with_exclusive_prefix_sum(
    df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Sum ``value`` over the preceding rows of each group, ordered by a hash of ``doc_id``."""
    id_hash = xxhash64("doc_id")
    df = df.withColumn("range", shiftright(id_hash, 64 - _RANGE_BITS))
    range_totals = df.groupBy(*keys, "range").agg(F.sum(value).alias("total"))
    range_offset = F.sum("total").over(
        Window.partitionBy(*keys).orderBy("range")
    ) - col("total")
    range_window = Window.partitionBy(*keys, "range").orderBy(id_hash)
    running_total = F.sum(value).over(
        range_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.join(
            range_totals.select(*keys, "range", range_offset.alias("earlier")),
            [*keys, "range"],
        )
        .withColumn(output_col, col("earlier") + running_total - value)
        .drop("range", "earlier")
    )


def _sum_sizes_by(df: DataFrame, group_col: str, num_groups: int) -> np.ndarray:
    """Return the total size for each ``group_col`` value in ``range(num_groups)``."""
    sizes = dict(df.groupBy(group_col).agg(F.sum("size")).collect())
    return np.array([sizes.get(i, 0) for i in range(num_groups)], float)


def _array_literal(values: np.ndarray) -> Column:
    return from_json(lit(str(values.tolist())), "array<double>")

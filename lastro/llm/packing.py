"""Pack document pieces into training sequences by sum-of-squares bin packing (Csirik et al., 2006).

Let N(g) be the number of open sequences with room for exactly g more tokens. Each piece is placed
to minimize the sum of N(g)² over all gaps, which keeps every gap size available for an exact fit.
The algorithm is sequential, so pieces are hash-partitioned into lanes of bounded size, and each
lane is packed independently within a single task.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from lastro.storage import materialize


def pack_pieces(
    pieces: DataFrame, capacity: int, *, lane_pieces: int = 25_000
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to (doc_id, piece, length, ...) rows.

    Each lane has about ``lane_pieces`` rows, which one task holds in memory. Length ties are broken
    by id, so the result does not depend on input partitioning. Duplicate rows and rows with a null
    id are all packed. Extra columns are preserved, but an existing ``sequence_id`` or ``offset`` is
    replaced. Empty input produces empty output. A length outside 1 to ``capacity`` fails the job.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    num_lanes = max(math.ceil(pieces.count() / lane_pieces), 1)

    def pack_lane(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        rows = pa.Table.from_struct_array(table["row"]).sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        sequences, offsets = pack_by_sum_of_squares(
            rows["length"].to_pylist(), capacity
        )
        sequence_ids = pa.array(sequences * num_lanes + key[0].as_py())
        return rows.append_column("sequence_id", sequence_ids).append_column(
            "offset", [offsets]
        )

    # Use a synthetic key for null ids, which would otherwise skew a few lanes.
    partition_key = coalesce("doc_id", monotonically_increasing_id())
    lane_id = pmod(xxhash64(partition_key, "piece"), num_lanes)
    output_schema = (
        StructType(pieces.schema.fields[:])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        pieces.select(lane_id.alias("lane"), struct("*").alias("row"))
        # An explicit count stops Spark from coalescing partitions that are small but slow to pack.
        .repartition(num_lanes, "lane")
        .groupBy("lane")
        .applyInArrow(pack_lane, output_schema)
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def pack_by_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return each one's sequence index and offset.

    Ties are broken by the tightest fit. A new sequence is opened only when a piece fits in no open
    sequence, because with the longest pieces first, extra sequences would stay half empty.
    """
    gap_counts = np.zeros(capacity + 1, np.int64)
    sequences_by_gap: list[list[int]] = [[] for _ in gap_counts]
    placements, num_sequences = [], 0
    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(
                f"A piece of {length} tokens fits no sequence of {capacity}."
            )
        # Change in the sum of squares for each gap large enough to hold this piece.
        cost_delta = np.where(
            gap_counts[length:] > 0, 1 - 2 * gap_counts[length:], np.inf
        )
        cost_delta[1:] += 2 * gap_counts[1 : capacity - length + 1] + 1
        gap = length + int(cost_delta.argmin())
        if sequences_by_gap[gap]:
            sequence = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        else:
            sequence = num_sequences
            gap = capacity
            num_sequences = num_sequences + 1
        if gap > length:
            sequences_by_gap[gap - length].append(sequence)
            gap_counts[gap - length] += 1
        placements.append((sequence, capacity - gap))
    sequences, offsets = np.array(placements, np.int64).reshape(-1, 2).T
    return sequences, offsets

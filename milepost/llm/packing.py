"""Pack document pieces into sequences using minimum-slack bin packing.

Pieces of the same length are interchangeable, so bins are planned from the length histogram, which has
at most `capacity` entries regardless of corpus size. Each piece is then assigned a slot in that plan
based on its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from milepost.llm.frames import unique_column_name, store

# Pieces of each length are ranked in several salted groups; this caps the number of groups across all lengths.
RANK_GROUPS = 1 << 18
PLAN_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add `sequence_id` and `offset` to (doc_id, piece, length, ...) rows; pieces in a sequence are contiguous.

    The input is materialized once, so drop unneeded wide columns first. Duplicate rows and null ids are
    packed like any other row, and pieces of equal length are assigned in hash order. A length that is
    null or outside 1 to `capacity` raises ValueError. Empty input produces empty output. Other columns
    are passed through, but existing `sequence_id` and `offset` columns are overwritten.
    """
    if not 1 <= capacity <= RANK_GROUPS:
        raise ValueError(
            f"capacity must be between 1 and {RANK_GROUPS}, not {capacity}"
        )
    length = col("length")
    materialized = store(
        pieces, "pieces", fitting=count_if(length.between(1, capacity))
    )
    if materialized.metrics["fitting"] != materialized.rows:
        raise ValueError(f"every piece must have a length between 1 and {capacity}")
    histogram = dict(materialized.frame.groupBy("length").count().collect())
    plan = pieces.sparkSession.createDataFrame(_build_packing_plan(histogram, capacity))

    temp_columns = unique_column_name(pieces, "rank"), unique_column_name(
        pieces, "place"
    )
    rank, plan_entry = map(col, temp_columns)
    joined_df = _rank_within_length(
        materialized.frame, temp_columns[0], RANK_GROUPS // capacity
    ).join(
        broadcast(plan.select(struct("*").alias(temp_columns[1]))),
        (length == plan_entry["length"])
        & (rank >= plan_entry["first_rank"])
        & (rank < plan_entry["end_rank"]),
    )
    relative_rank = rank - plan_entry["first_rank"]
    columns = {
        "sequence_id": plan_entry["first_sequence"]
        + call_function("div", relative_rank, plan_entry["per_sequence"]),
        "offset": plan_entry["first_offset"]
        + relative_rank % plan_entry["per_sequence"] * length,
    }
    return joined_df.withColumns(columns).drop(*temp_columns)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Build (sequence_id, doc_ids, offsets, ids) rows from packed pieces, which must include `ids`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    sequences = packed_df.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
        ids.alias("ids"),
    )


def minimum_slack_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (length counts in a bin, number of such bins) until every piece in the histogram is packed.

    Each bin starts with the longest remaining piece and adds the combination of others that leaves the
    least slack. That pattern stays optimal while enough pieces remain, so it is reused without a new search.
    """
    remaining = Counter(
        {length: histogram[length] for length in sorted(histogram, reverse=True)}
    )
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = _max_subset_sum(remaining, capacity - longest)
        remaining[longest] += 1
        pattern[longest] += 1
        n_bins = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * n_bins
            if not remaining[length]:
                del remaining[length]
        yield pattern, n_bins


def _max_subset_sum(available: Mapping[int, int], capacity: int) -> Counter:
    """Solve subset sum up to `capacity` with a bitset, where bit s is set if some pieces sum to s.

    Long pieces are tried first and an exact fit ends the search, which saves short pieces for later bins.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    steps = []
    for length, count in available.items():
        if reachable >> capacity:
            break
        usable = min(count, capacity // length)
        batch_size = 1
        while usable:
            batch_size = min(batch_size, usable)
            steps.append((reachable, length, batch_size))
            reachable |= (reachable << length * batch_size) & mask
            usable = usable - batch_size
            batch_size = 2 * batch_size

    total = reachable.bit_length() - 1
    selected = Counter()
    for prev_reachable, length, batch_size in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += batch_size
            total -= length * batch_size
    return selected


def _build_packing_plan(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Return one row per bin pattern and length, mapping a range of ranks to sequences and offsets."""
    rows, next_rank, next_sequence = [], Counter(), 0
    for pattern, n_bins in minimum_slack_bins(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * n_bins,
                    next_sequence,
                    count,
                    offset,
                )
            )
            next_rank[length] += count * n_bins
            offset += count * length
        next_sequence += n_bins
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], pa.int64())
            for i, name in enumerate(PLAN_COLUMNS)
        }
    )


def _rank_within_length(
    pieces: DataFrame, rank_column: str, n_groups: int
) -> DataFrame:
    """Rank the pieces of each length from 0, salting each length into `n_groups` groups to avoid skew."""
    group_column = unique_column_name(pieces, "group")
    piece_hash = xxhash64("doc_id", "piece")
    salted_df = pieces.withColumn(
        group_column, col("length") * n_groups + pmod(piece_hash, lit(n_groups))
    )
    group_sizes = salted_df.groupBy("length", group_column).count()
    offset = F.sum("count").over(
        Window.partitionBy("length").orderBy(group_column)
    ) - col("count")
    joined_df = salted_df.join(
        broadcast(group_sizes.select(group_column, offset.alias(rank_column))),
        group_column,
    )
    rank = (
        col(rank_column)
        + row_number().over(Window.partitionBy(group_column).orderBy(piece_hash))
        - 1
    )
    return joined_df.withColumn(rank_column, rank).drop(group_column)

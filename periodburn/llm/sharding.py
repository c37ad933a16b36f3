"""Partition a corpus into contiguous shards, minimizing the size of the largest shard.

Identical texts form an atomic group. Groups are ordered by hash and assigned byte offsets with a distributed
prefix sum. A binary search finds the smallest capacity at which a greedy pass fits within the requested number
of shards, and that pass's cut points become the shard boundaries.

The search needs only the groups near its cuts. It assumes it can cut anywhere in ranges not yet fetched, which
can only underestimate the capacity, then fetches the groups around the chosen cuts and searches again. Once
every cut falls on a real group boundary, the capacity is feasible and therefore optimal. The data fetched
scales with the number of shards, not documents: kilobytes for 16 shards, about 100 MB for 4096.
"""

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, xxhash64

from periodburn.llm.frames import unique_column_name, text_or_empty
from periodburn.llm.ranges import bisect_right_column, with_prefix_sum
from periodburn.sources.folders import materialize, scratch_space

# Initial and maximum fetch radius around a cut, in multiples of the median group size.
FIRST_REACH, MAX_REACH = 32, 1024


def document_size() -> Column:
    """Return the text's size in UTF-8 bytes, plus one for the end-of-document marker."""
    return octet_length(text_or_empty()).cast("long") + 1


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's gapless index within its shard in hash order.

    Identical texts share a shard, and a null text counts as empty. A group that exceeds the capacity gets its
    own shard, and the other groups are still balanced across the rest. With few groups, the last shards may be
    empty. Null and duplicate ids are allowed; rows with the same id and text get adjacent slots in arbitrary order.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    group_col, sort_col, shard_col, slot_col = (
        unique_column_name(docs, stem) for stem in ("group", "draw", "bin", "place")
    )
    hash_keys = {
        group_col: xxhash64(lit(seed), text_or_empty()),
        sort_col: xxhash64(lit(seed + 1), col("doc_id").cast("long"), text_or_empty()),
    }
    keyed_docs = docs.withColumns(hash_keys)
    sizes = materialize(
        keyed_docs.select(group_col, sort_col, document_size().alias("size"))
    )
    boundaries = _find_shard_boundaries(
        sizes.select(col(group_col).alias("group"), "size"), num_shards
    )

    shard_id = bisect_right_column(boundaries, col(group_col))
    assigned = with_prefix_sum(
        keyed_docs.withColumn(shard_col, shard_id),
        slot_col,
        lit(1),
        sort_col,
        within=[shard_col],
        then_by=[group_col],
        totals_from=sizes.withColumn(shard_col, shard_id),
    )
    return assigned.withColumns({"shard": col(shard_col), "slot": col(slot_col)}).drop(
        group_col, sort_col, shard_col, slot_col
    )


def write_shards(docs: DataFrame, num_shards: int, path: str, seed: int = 0) -> None:
    """Write a new Parquet dataset partitioned by shard, with each shard's rows in slot order."""
    with scratch_space(docs.sparkSession):
        sorted_docs = assign_shards(docs, num_shards, seed).orderBy("shard", "slot")
        sorted_docs.write.partitionBy("shard").parquet(path)


def _find_shard_boundaries(sizes: DataFrame, num_shards: int) -> list[int]:
    """Return the hash of the first group in every shard except the first."""
    groups = sizes.groupBy("group").agg(F.sum("size").alias("size"))
    group_offsets = with_prefix_sum(
        groups, "start", col("size"), "group", totals_from=sizes
    )
    group_offsets = materialize(
        group_offsets.selectExpr("start", "start + size AS end", "group")
    )
    total_bytes, median_size = group_offsets.selectExpr(
        "max(end)", "percentile_approx(end - start, 0.5, 100)"
    ).first()

    fetched_groups = _FetchedGroups(total_bytes or 0)
    radius = FIRST_REACH
    while True:
        cuts = fetched_groups.minimax_cuts(num_shards)
        boundaries = [fetched_groups.starting_at(cut) for cut in cuts]
        unresolved_cuts = [cut for cut, group in zip(cuts, boundaries) if group is None]
        if not unresolved_cuts:
            return boundaries
        margin = radius * median_size
        is_near_cut = bisect_right_column(
            unresolved_cuts, col("end") + margin
        ) > bisect_right_column(unresolved_cuts, col("start") - margin)
        fetched_groups.add(group_offsets.filter(is_near_cut).toArrow())
        radius = min(2 * radius, MAX_REACH)


class _FetchedGroups:
    """Byte ranges of the groups fetched so far. Any offset within ``total_bytes`` outside them is a valid cut."""

    def __init__(self, total_bytes: int):
        self._total = total_bytes
        # Sentinel group ending at offset 0, so that every position has a preceding group.
        self._starts, self._ends, self._groups = np.array([[-1], [0], [0]])

    def add(self, new_groups: pa.Table) -> None:
        self._starts, unique_indices = np.unique(
            np.append(self._starts, new_groups["start"]), return_index=True
        )
        self._ends = np.append(self._ends, new_groups["end"])[unique_indices]
        self._groups = np.append(self._groups, new_groups["group"])[unique_indices]

    def starting_at(self, position: int) -> int | None:
        index = self._starts.searchsorted(position, "right") - 1
        return self._groups.item(index) if self._starts[index] == position else None

    def minimax_cuts(self, num_shards: int) -> list[int]:
        def is_feasible(capacity: int) -> bool:
            return len(self._greedy_cuts(capacity, num_shards)) < num_shards

        return self._greedy_cuts(
            bisect_left(range(self._total + 1), True, lo=1, key=is_feasible), num_shards
        )

    def _greedy_cuts(self, capacity: int, max_cuts: int) -> list[int]:
        cuts, start = [], 0
        while (
            len(cuts) < max_cuts
            and (start := self._shard_end(start, capacity)) < self._total
        ):
            cuts.append(start)
        return cuts

    def _shard_end(self, start: int, capacity: int) -> int:
        limit = start + capacity
        index = self._starts.searchsorted(limit, "right") - 1
        group_start = self._starts.item(index)
        group_end = self._ends.item(index)
        if group_end <= limit:
            return limit
        return group_start if group_start > start else group_end

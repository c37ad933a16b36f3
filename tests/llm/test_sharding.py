"""Test shard boundaries against the optimal contiguous partitioning."""

from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from periodburn.llm import queries, sharding
from periodburn.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_by_doc_id


def reference_min_capacity(sizes, num_shards):
    """Minimize the largest shard size over all contiguous partitions, using dynamic programming."""
    prefix_sums = np.cumsum([0, *sizes])
    min_capacities = prefix_sums
    for _ in range(num_shards - 1):
        min_capacities = np.array(
            [
                np.maximum(min_capacities[: n + 1], end - prefix_sums[: n + 1]).min()
                for n, end in enumerate(prefix_sums)
            ]
        )
    return min_capacities[-1]


def get_shard_sizes(rows) -> Counter:
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += len((row.text or "").encode()) + 1
    return sizes


@pytest.mark.parametrize(("count", "shards"), [(3, 16), (40, 1), (300, 7), (1500, 40)])
def test_max_shard_size_matches_optimal_contiguous_partitioning(
    spark, monkeypatch, count, shards
):
    monkeypatch.setattr(sharding, "FIRST_REACH", 1)
    rng = Random(count)
    texts = [f"{i}" + "é" * int(rng.lognormvariate(3, 1.3)) for i in range(count)]
    texts += rng.choices(texts, k=count // 3) + EDGE_CASE_TEXTS
    sort_key = expr("xxhash64(0, coalesce(text, '')) AS position")
    sharded_df = assign_shards(documents(spark, texts), shards)
    rows = sorted(sharded_df.select(sort_key, "shard", "slot", "text").collect())

    group_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        group_sizes[row.position, row.shard] += len((row.text or "").encode()) + 1
        slots_by_shard[row.shard].append(row.slot)
    assert len(rows) == len(texts) and len(group_sizes) == len(
        {text or "" for text in texts}
    )
    assert [row.shard for row in rows] == sorted(row.shard for row in rows)
    assert set(slots_by_shard) <= set(range(shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert max(get_shard_sizes(rows).values()) == reference_min_capacity(
        group_sizes.values(), shards
    )


def test_skewed_group_fills_one_shard_and_balancing_the_rest_fetches_few_groups(
    spark, monkeypatch
):
    fetched_groups = []
    original_add = sharding._FetchedGroups.add

    def add_spy(self, groups):
        fetched_groups.extend(groups["group"])
        original_add(self, groups)

    monkeypatch.setattr(sharding._FetchedGroups, "add", add_spy)
    docs_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'same!', string(id)) AS text"
    )
    *other_sizes, max_size = sorted(
        get_shard_sizes(assign_shards(docs_df, 8).collect()).values()
    )
    assert (
        max_size == 20_000 * 6
        and len(other_sizes) == 7
        and other_sizes[1] > 0.7 * other_sizes[-1]
    )
    assert len(fetched_groups) < 4000


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        documents(spark, [f"text {i:03}" for i in range(300)]), 3, f"{tmp_path}/out"
    )
    for shard in range(3):
        assert pq.read_table(f"{tmp_path}/out/shard={shard}")[
            "slot"
        ].to_pylist() == list(range(100))


def test_report_has_sizes_and_checksums_and_is_independent_of_partitioning(
    spark, small_dir, configure
):
    texts = [
        text.encode()
        for text in collect_by_doc_id(
            queries.read(spark, small_dir, "documents"), "text"
        )
    ]
    report_df = queries.balanced_shards(spark, small_dir)
    assert collect_by_doc_id(report_df, "size", "text_crc32") == [
        (len(text) + 1, crc32(text)) for text in texts
    ]
    configure({"spark.sql.shuffle.partitions": "19"})
    rerun_df = queries.balanced_shards(spark, small_dir)
    assert collect_by_doc_id(rerun_df, "shard", "slot") == collect_by_doc_id(
        report_df, "shard", "slot"
    )

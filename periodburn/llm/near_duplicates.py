"""Cluster near duplicates with b-bit MinHash, verifying every edge against the full shingle sets.

1. Each text is sketched once. Texts with identical shingle sets are linked to a single representative.
2. Representatives that match in an LSH band share a bucket.
3. Bucket members are filtered by the similarity estimated from their packed signatures.
4. Only the texts that pass are shuffled and compared exactly. The edges yield connected components.

Pairs are never materialized as rows. Steps 3 and 4 work on tiles: two blocks of bounded size, compared in one
task that returns at most one row per document. Buckets are not capped; a large one just has more tiles. To
avoid comparing every tile when there are many near duplicates, large buckets are first linked within random
blocks, and documents already known to be connected are not compared again.
"""

from collections import namedtuple
from collections.abc import Callable, Iterator
from itertools import batched, groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from periodburn.llm.frames import (
    batch_udf,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from periodburn.llm.minhash import MinHash
from periodburn.llm.texts import batch_by_bytes
from periodburn.operators.components import connected_components
from periodburn.operators.joins import (
    broadcast_join_if_small,
    skew_join_lookup,
    filter_by_keys,
)
from periodburn.sources.folders import materialize

BLOCK_DOCS = 512
SHINGLES_PER_BLOCK_DOC = (
    1024  # longer texts count as multiple documents when sizing blocks
)
RUN_BYTES = 1 << 19

_SKETCH = pa.struct(
    {
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "bands": pa.list_(pa.int64()),
        "signature": pa.binary(),
    }
)


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_docs: int = BLOCK_DOCS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` per row.

    A null or blank text has no shingles and matches nothing. A row with a null id also matches nothing and
    gets a null component; both are kept. Rows that share an id are treated as one document with the edges of
    all their texts. ``block_docs`` bounds the work per task and does not affect the result.
    """
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    sketches = materialize(
        with_struct_fields(texts, _compute_sketch(minhash)).drop("text")
    )
    representatives, exact_edges = _collapse_exact_duplicates(
        sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    )

    members = _bucket_members(representatives)
    candidates = materialize(
        members.groupBy("doc_id")
        .agg(
            F.min("anchor").alias("family"),
            F.min(when(col("size") > block_docs, col("anchor"))).alias("crowd"),
        )
        .join(representatives.select("doc_id", "n_shingles", "signature"), "doc_id")
    )
    initial_components = _link_large_buckets(candidates, texts, minhash, block_docs)
    labelled = candidates.join(
        initial_components.toDF("doc_id", "label"), "doc_id", "left"
    ).withColumns(
        {
            "family": xxhash64("family", isnull("label")),
            "label": coalesce("label", "doc_id"),
        }
    )
    block_assignments = materialize(
        _with_block_count(labelled, block_docs).withColumn("shelf", _block_id(seed=0))
    )
    edges = _confirm(
        _select_candidate_tiles(members, block_assignments, minhash, block_docs),
        texts,
        minhash,
    )

    components = connected_components(
        edges.union(initial_components).union(exact_edges)
    )
    return (
        sketches.select("doc_id", "n_shingles")
        .join(components.toDF("doc_id", "component_id"), "doc_id", "left")
        .withColumn("component_id", coalesce("component_id", "doc_id"))
        .withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their columns."""
    join_key = unique_column_name(docs, "key")
    duplicates = (
        find_near_duplicates(docs, minhash)
        .where("NOT kept")
        .select(col("doc_id").alias(join_key))
    )
    return broadcast_join_if_small(
        docs.withColumn(join_key, col("doc_id")), duplicates, join_key, "left_anti"
    ).drop(join_key)


def _compute_sketch(minhash: MinHash) -> Column:
    def sketch_batch(texts):
        rows = []
        for chunk in batch_by_bytes(texts, RUN_BYTES):
            shingle_sets = minhash.shingle_sets(chunk)
            min_hashes = minhash.minima_of(shingle_sets)
            digests = map(xxhash.xxh3_128_digest, shingle_sets)
            rows += zip(
                map(len, shingle_sets),
                digests,
                minhash.band_keys(min_hashes),
                minhash.signatures(min_hashes),
            )
        return pa.array(rows, _SKETCH)

    return batch_udf(sketch_batch, _SKETCH)("text")


def _collapse_exact_duplicates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per distinct shingle set, keyed by its smallest id, and edges from duplicates to that id."""
    sketch_aggs = (
        first(name).alias(name) for name in ("n_shingles", "bands", "signature")
    )
    representatives = materialize(
        sketches.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies"), *sketch_aggs
        )
    )
    duplicated = representatives.where("copies > 1").selectExpr(
        "digest", "doc_id AS other"
    )
    edges = skew_join_lookup(
        sketches.selectExpr("digest", "doc_id AS node"), duplicated, "digest", "inner"
    )
    return representatives, edges.drop("digest")


def _bucket_members(representatives: DataFrame) -> DataFrame:
    """Return a row per ``doc_id`` and shared ``bucket``, with the bucket's ``size`` and smallest id (``anchor``)."""
    entries = representatives.select(
        "doc_id", "digest", explode("bands").alias("bucket")
    )
    bucket_stats = entries.groupBy("bucket").agg(
        count("*").alias("size"),
        F.min("doc_id").alias("anchor"),
        bit_xor(xxhash64("digest")).alias("membership"),
    )
    # Near duplicates match in most bands, so deduplicate buckets that have identical members.
    buckets = (
        bucket_stats.where("size > 1")
        .groupBy("size", "anchor", "membership")
        .agg(F.min("bucket"))
    )
    buckets = buckets.drop("membership").toDF("size", "anchor", "bucket")
    return materialize(
        broadcast_join_if_small(entries.drop("digest"), buckets, "bucket", "inner")
    )


def _with_block_count(candidates: DataFrame, block_docs: int) -> DataFrame:
    """Add ``shelves``, the number of blocks needed to hold the texts of each ``family``.

    Similar texts usually share a ``family``, so a text's likely matches are concentrated in a few blocks.
    """
    doc_weight = greatest(col("n_shingles") / SHINGLES_PER_BLOCK_DOC, lit(1.0))
    block_counts = candidates.groupBy("family").agg(
        ceil(F.sum(doc_weight) / block_docs).alias("shelves")
    )
    return skew_join_lookup(candidates, block_counts, "family")


def _block_id(seed: int) -> Column:
    return xxhash64("family", pmod(xxhash64(lit(seed), "doc_id"), "shelves"))


def _link_large_buckets(
    candidates: DataFrame, texts: DataFrame, minhash: MinHash, block_docs: int
) -> DataFrame:
    """Compute initial components within large buckets. Each text is hashed to two blocks to connect them."""
    large_bucket_docs = candidates.where("crowd IS NOT NULL").withColumn(
        "family", col("crowd")
    )
    if large_bucket_docs.isEmpty():
        return large_bucket_docs.selectExpr("doc_id AS node", "doc_id AS root").limit(0)
    tile = explode(array_distinct(array(_block_id(seed=1), _block_id(seed=2))))
    tile_rows = _with_block_count(large_bucket_docs, block_docs).withColumn(
        "tile", tile
    )
    tile_rows = tile_rows.selectExpr(
        "tile", "false AS second", "doc_id", "doc_id AS label", "signature"
    )
    return connected_components(_confirm(tile_rows, texts, minhash))


def _select_candidate_tiles(
    members: DataFrame, block_assignments: DataFrame, minhash: MinHash, block_docs: int
) -> DataFrame:
    """Assign each text to the tiles that pair its block (``shelf``) with the blocks of its candidate matches."""

    def find_candidate_blocks(
        left: list, right: list
    ) -> Iterator[tuple[int, list[int]]]:
        candidate_mask = _is_candidate_pair(left, right or left, minhash)
        for docs, other_docs, mask in (
            (left, right or left, candidate_mask),
            (right, left, candidate_mask.T),
        ):
            block_ids = np.array([other.shelf for other in other_docs])
            for doc, row_mask in zip(docs, mask):
                if row_mask.any():
                    yield doc.doc_id, list(set(block_ids[row_mask].tolist()))

    doc_metadata = block_assignments.select("doc_id", "label", "signature", "shelf")
    tiles = _bucket_tiles(
        materialize(members.select("bucket", "doc_id").join(doc_metadata, "doc_id")),
        block_docs,
    )
    blocks_per_tile = _apply_per_tile(
        tiles, find_candidate_blocks, doc_id=pa.int64(), wanted=pa.list_(pa.int64())
    )
    blocks_per_doc = blocks_per_tile.groupBy("doc_id").agg(
        expr("array_distinct(flatten(collect_set(wanted))) AS wanted")
    )
    block_pairs = blocks_per_doc.join(doc_metadata, "doc_id").withColumn(
        "other_shelf", explode("wanted")
    )
    return block_pairs.selectExpr(
        "xxhash64(least(shelf, other_shelf), greatest(shelf, other_shelf)) AS tile",
        "shelf > other_shelf AS second",
        "doc_id",
        "label",
        "signature",
    )


def _bucket_tiles(members: DataFrame, block_docs: int) -> DataFrame:
    """Replicate members into tiles covering each pair in a bucket, unless both have its most frequent label."""
    label_counts = members.groupBy("bucket", "label").count().groupBy("bucket")
    layouts = (
        label_counts.agg(
            F.sum("count").alias("size"),
            F.max(struct("count", "label")).alias("commonest"),
        )
        .where("size > commonest.count")
        .selectExpr(
            "bucket",
            f"if(size > {block_docs}, commonest.label, NULL) AS major_label",
            f"if(size > {block_docs}, ceil(commonest.count / {block_docs}), 0) AS major_blocks",
            f"ceil((size - commonest.count) / {block_docs}) AS minor_blocks",
        )
    )
    block_pairs = skew_join_lookup(members, layouts, "bucket", "inner").selectExpr(
        *members.columns,
        "if(label = major_label, minor_blocks + pmod(shelf, major_blocks), pmod(shelf, minor_blocks)) AS own",
        "explode(sequence(0, minor_blocks + if(label = major_label, 0, major_blocks) - 1)) AS other",
    )
    return block_pairs.selectExpr(
        "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
        "own > other AS second",
        *members.drop("bucket").columns,
    )


def _confirm(visits: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Verify candidates on full shingle sets and return spanning edges, at most one per label and tile."""

    def find_spanning_edges(left: list, right: list) -> Iterator[tuple[int, int]]:
        docs = left + right
        candidate_mask = _is_candidate_pair(left, right or left, minhash)
        intersections = _ShingleIntersections(
            minhash.shingle_sets([doc.text for doc in docs]), minhash
        )
        roots = np.array([doc.label for doc in docs])
        for row_idx, row_mask in enumerate(
            candidate_mask if right else np.tril(candidate_mask)
        ):
            candidates = np.flatnonzero(row_mask) + (len(left) if right else 0)
            batch_size = 1
            # Start with a small batch: one match lets us skip all other candidates in the same component.
            while len(candidates := candidates[roots[candidates] != roots[row_idx]]):
                roots_to_merge = np.append(
                    roots[intersections.linked(row_idx, candidates[:batch_size])],
                    roots[row_idx],
                )
                if len(roots_to_merge) > 1:
                    roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
                candidates = candidates[batch_size:]
                batch_size = 8 * batch_size
        return iter(
            {
                (doc.label, root)
                for doc, root in zip(docs, roots.tolist())
                if doc.label != root
            }
        )

    encoded_texts = texts.withColumn("text", col("text").cast("binary"))
    visits = materialize(visits)
    candidate_texts = filter_by_keys(encoded_texts, visits, "doc_id")
    return _apply_per_tile(
        visits.join(candidate_texts, "doc_id"),
        find_spanning_edges,
        node=pa.int64(),
        other=pa.int64(),
    )


def _is_candidate_pair(docs: list, other_docs: list, minhash: MinHash) -> np.ndarray:
    estimates = minhash.estimates(
        [doc.signature for doc in docs], [doc.signature for doc in other_docs]
    )
    labels_differ = np.not_equal.outer(
        [doc.label for doc in docs], [doc.label for doc in other_docs]
    )
    return labels_differ & (estimates >= minhash.least_estimate)


class _ShingleIntersections:
    """Computes exact intersections between a tile's shingle sets, skipping shingles unique to one set."""

    def __init__(self, shingle_sets: list[np.ndarray], minhash: MinHash):
        _, shingle_ids, doc_freqs = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._shared = [
            ids[doc_freqs[ids] > 1]
            for ids in np.split(shingle_ids, self._sizes.cumsum()[:-1])
        ]
        self._shared_sizes = np.array([len(ids) for ids in self._shared])
        self._marks = np.zeros(len(doc_freqs), bool)
        self._is_link = minhash.is_link

    def linked(self, row_idx: int, candidates: np.ndarray) -> np.ndarray:
        max_overlaps = np.minimum(
            self._shared_sizes[candidates], self._shared_sizes[row_idx]
        )
        candidates = candidates[
            self._is_link(max_overlaps, self._sizes[candidates] + self._sizes[row_idx])
        ]
        if not len(candidates):
            return candidates
        self._marks[self._shared[row_idx]] = True
        hits = self._marks.take(
            np.concatenate([self._shared[candidate] for candidate in candidates])
        )
        self._marks[self._shared[row_idx]] = False
        lengths = self._shared_sizes[candidates]
        overlaps = np.add.reduceat(hits, lengths.cumsum() - lengths, dtype=np.int64)
        return candidates[
            self._is_link(overlaps, self._sizes[candidates] + self._sizes[row_idx])
        ]


def _apply_per_tile(
    df: DataFrame,
    compare: Callable[[list, list], Iterator[tuple]],
    **result_fields: pa.DataType,
) -> DataFrame:
    """Apply ``compare`` to the two blocks of each ``tile``. A single-block tile has no ``second`` rows."""
    column_names = df.columns
    result_type = pa.struct(result_fields)

    def process_partition(batches):
        row_type = namedtuple("TileRow", column_names)
        column_batches = (
            [column.to_pylist() for column in batch.columns] for batch in batches
        )
        tiles = groupby(
            (row for batch in column_batches for row in map(row_type, *batch)),
            attrgetter("tile"),
        )

        def compare_tiles():
            for _, tile in tiles:
                blocks = [], []
                for row in tile:
                    blocks[row.second].append(row)
                if blocks[0]:
                    yield from compare(*blocks)

        for results in batched(compare_tiles(), 10_000):
            yield pa.RecordBatch.from_struct_array(pa.array(results, result_type))

    partitioned = df.repartition("tile").sortWithinPartitions("tile")
    return partitioned.mapInArrow(process_partition, from_arrow_type(result_type))

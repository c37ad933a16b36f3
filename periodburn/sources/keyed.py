"""Merge-on-read keyed tables: each load writes only its changes, and reads resolve the versions of each key."""

import re
from collections.abc import Callable
from functools import reduce
from itertools import batched
from math import ceil
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, spark_partition_id, struct
from pyspark.sql.types import StructType

from periodburn.operators.joins import filter_by_keys
from periodburn.sources.folders import HadoopDirectory
from periodburn.sources.schemas import LONG, make_schema
from periodburn.sources.tables import create_empty_df

# Reduces all stored versions of a set of keys, each tagged with its ``part`` number, to their current rows.
Resolver = Callable[[DataFrame], DataFrame]

COMPACTION_THRESHOLD = 100
NUM_LOOKUP_RANGES = 16

_PART_NAME_PATTERN = re.compile(r"(\d{9})-(changes|whole)")
_COMPLETE = "_COMPLETE"


def make_latest_resolver(key: str, *order_columns: str) -> Resolver:
    """Return a resolver that keeps the latest row per key by ``order_columns``, then by write order."""

    def resolve(versions_df: DataFrame) -> DataFrame:
        latest = max_by(
            struct(versions_df.drop(key).columns), struct(*order_columns, "part")
        ).alias("latest")
        return versions_df.groupBy(key).agg(latest).select(key, "latest.*")

    return resolve


class KeyedTable:
    """A directory of numbered Parquet parts, each sorted by key and visible only once committed.

    Parts are immutable, so a failed load does not affect the table and readers are never blocked. ``resolver``
    must return the same rows if a load is added twice. Every ``compact_after`` loads, the table is compacted
    into a single ``whole`` part; earlier parts are no longer read and can be deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        resolver: Resolver | None = None,
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._key = key
        self._resolve = resolver or make_latest_resolver(key)
        self._compact_after = compact_after
        self._folder = HadoopDirectory(spark, path)

    def exists(self) -> bool:
        return bool(self._live_parts())

    def add(self, changes_df: DataFrame) -> None:
        """Append already resolved rows as a new part, compacting the table if needed."""
        self._write(changes_df.sortWithinPartitions(self._key), "changes")
        if len(self._live_parts()) > self._compact_after:
            self.compact()

    def compact(self) -> None:
        self._write(self.read().orderBy(self._key), "whole")

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self.resolved(self.versions())

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the given keys, using a few key range filters to skip Parquet pages."""
        key_col = col(self._key)
        num_partitions = max(
            NUM_LOOKUP_RANGES, int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        partitioned_df = (
            keys_df.select(key_col)
            .dropna()
            .distinct()
            .repartitionByRange(num_partitions, key_col)
        )
        by_partition = partitioned_df.groupBy(spark_partition_id())
        bounds = sorted(
            by_partition.agg(
                F.min(key_col), F.max(key_col), count(key_col).alias("key_count")
            ).collect()
        )
        range_filters = (
            key_col.between(batch[0][1], batch[-1][2])
            for batch in batched(bounds, ceil(num_partitions / NUM_LOOKUP_RANGES))
        )
        in_any_range = reduce(or_, range_filters, lit(False))
        key_count = sum(row.key_count for row in bounds)
        return self.resolved(
            filter_by_keys(
                self.versions().filter(in_any_range), keys_df, self._key, key_count
            )
        )

    def versions(self) -> DataFrame:
        """Return a point-in-time view of the unresolved row versions; later loads are not visible in it."""
        part_schema = StructType([*self.schema, *make_schema(part=LONG)])
        paths = [f"{self.path}/{name}" for name in self._live_parts()]
        return (
            self.spark.read.schema(part_schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, part_schema)
        )

    def resolved(self, versions_df: DataFrame) -> DataFrame:
        return self._resolve(versions_df).select(self.schema.names)

    def _live_parts(self) -> list[str]:
        live_parts = []
        for name in reversed(self._folder.names()):
            if _PART_NAME_PATTERN.fullmatch(name) and self._folder.has(
                f"{name}/{_COMPLETE}"
            ):
                live_parts.append(name)
                if name.endswith("whole"):
                    break
        return live_parts

    def _write(self, df: DataFrame, part_type: str) -> None:
        part_matches = filter(
            None, map(_PART_NAME_PATTERN.fullmatch, self._folder.names())
        )
        part_number = max((int(match[1]) for match in part_matches), default=0) + 1
        part_name = f"{part_number:09}-{part_type}"
        part_df = df.select(
            *self.schema.names, lit(part_number).cast("long").alias("part")
        )
        part_df.write.parquet(f"{self.path}/{part_name}")
        self._folder.touch(f"{part_name}/{_COMPLETE}")

"""Distributed prefix sums and sorted lookups that avoid sorting all rows in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    get,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    split,
    when,
)

from periodburn.llm.frames import let, unique_column_name
from periodburn.sources.folders import materialize

RANGES_PER_PARTITION = 8


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    key: str,
    within: Sequence[str] = (),
    then_by: Sequence[str] = (),
    totals_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``value`` in each ``within`` group.

    Rows are ordered by ``key``, a 64-bit hash, and then by ``then_by``. The hash's leading bits split each
    group into even ranges without sampling, so a group of any size is sorted in parallel; only its per-range
    totals go through a single task. ``totals_from`` optionally supplies a cheaper copy of the rows to compute
    those totals from. The group columns must not be null.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_col = unique_column_name(df, "range")
    offset_col = unique_column_name(df, "offset")
    leading_bits = shiftright(
        key, 64 - (RANGES_PER_PARTITION * num_partitions).bit_length()
    )

    grouped = (df if totals_from is None else totals_from).groupBy(
        *within, leading_bits.alias(range_col)
    )
    range_offset = F.sum(offset_col).over(
        Window.partitionBy(*within).orderBy(range_col)
    ) - col(offset_col)
    offsets = grouped.agg(F.sum(value).alias(offset_col)).withColumn(
        offset_col, range_offset
    )

    range_window = Window.partitionBy(*within, range_col).orderBy(key, *then_by)
    running_sum = F.sum(value).over(
        range_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = df.withColumn(range_col, leading_bits).join(offsets, [*within, range_col])
    return joined.withColumn(output_col, col(offset_col) + running_sum - value).drop(
        range_col, offset_col
    )


def with_global_index(df: DataFrame, output_col: str, order: Column) -> DataFrame:
    """Add ``output_col``, each row's zero-based index when sorted by ``order``. Ties get consecutive indices.

    Range partitioning picks its boundaries by sampling, so the partitions are materialized before counting.
    """
    range_col = unique_column_name(df, "range")
    offset_col = unique_column_name(df, "offset")
    partitioned = materialize(
        df.repartitionByRange(order).withColumn(range_col, spark_partition_id())
    )
    range_offset = F.sum(offset_col).over(Window.orderBy(range_col)) - col(offset_col)
    offsets = (
        partitioned.groupBy(range_col)
        .agg(F.count("*").alias(offset_col))
        .withColumn(offset_col, range_offset)
    )
    local_index = row_number().over(Window.partitionBy(range_col).orderBy(order)) - 1
    return (
        partitioned.join(offsets, range_col)
        .withColumn(output_col, col(offset_col) + local_index)
        .drop(range_col, offset_col)
    )


def bisect_right_column(bounds: Sequence[int], value: Column) -> Column:
    """Count the ascending ``bounds`` that are at most ``value``, using binary search on an array literal."""
    if not bounds:
        return lit(0)
    bounds_array = split(lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    strides = lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

    def search(target: Column) -> Column:
        def advance(count: Column, stride: Column) -> Column:
            return when(
                get(bounds_array, count + stride - 1) <= target, count + stride
            ).otherwise(count)

        return aggregate(strides, lit(0), advance)

    # Bind the value with let: inside a lambda, Spark 4.1 can mistake one of a session's first columns for a
    # lambda variable. Making the result non-nullable keeps the search from being copied into a join's filter.
    return coalesce(let(value, search), lit(0))

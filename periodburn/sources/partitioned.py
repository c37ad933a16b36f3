"""Parquet tables with partition-level updates.

Updates use Spark's dynamic partition overwrite: new partitions are written to a staging directory
and committed only after the whole write succeeds, so a table can be read and updated in one
plan and a failed job leaves it unchanged. Each table supports a single writer at a time.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import trunc
from pyspark.sql.types import StructType

from periodburn.sources.folders import HadoopDirectory, materialize, scratch_space
from periodburn.sources.tables import create_empty_df

# Takes the existing rows of the affected partitions and the changes; returns those partitions' new rows.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# Directories left under the table path by a killed dynamic overwrite and a killed append, respectively.
_STAGING_PREFIX = ".spark-staging-"
_UNCOMMITTED_DIR = "_temporary"


def make_upsert_merge(*keys: str) -> MergeFunction:
    """Return a merge function that upserts changes, replacing existing rows with the same keys."""
    return lambda existing_df, changes_df: existing_df.join(
        changes_df, list(keys), "left_anti"
    ).unionByName(changes_df)


class PartitionedTable:
    """A Parquet table partitioned by a derived column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_column: str,
        value: Column,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._name = partition_column
        self._value = value.cast("string")
        self._folder = HadoopDirectory(spark, path)

    @classmethod
    def by_month(
        cls, spark: SparkSession, path: str, schema: StructType, date_column: str
    ) -> "PartitionedTable":
        """Create a table partitioned by the month of a date or timestamp column."""
        return cls(spark, path, schema, "month", trunc(date_column, "month"))

    def partitions(self) -> list[str]:
        """Return the existing partition values, sorted lexicographically."""
        prefix = f"{self._name}="
        return [
            name[len(prefix) :]
            for name in self._folder.names()
            if name.startswith(prefix)
        ]

    def has_rows(self, partition: str) -> bool:
        """Return whether a partition has rows. Listing files suffices: partitioned writes create no empty files."""
        return bool(self._files_of(partition))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Returns an empty DataFrame if none exist."""
        if partitions is None:
            existing_partitions = self.partitions()
        else:
            existing_partitions = [
                value
                for value in partitions
                if self._folder.has(f"{self._name}={value}")
            ]
        if not existing_partitions:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *map(self._path_of, existing_partitions)
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, which must not read from this table."""
        self._overwrite(df, self.path, "static")

    def append(self, df: DataFrame) -> None:
        """Append rows, normally without rewriting existing files."""
        self.recover()
        if self._folder.has(_UNCOMMITTED_DIR):
            # A plain append would also commit the files left behind by a killed append.
            self.merge(df.select(self.schema.names), DataFrame.unionByName)
        else:
            self._placed(df).write.partitionBy(self._name).parquet(
                self.path, mode="append"
            )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self._overwrite(df, self.path, "dynamic")

    def replace_where(
        self, condition: Column, partitions: Sequence[str], df: DataFrame
    ) -> None:
        """Replace the rows matching ``condition`` in the given partitions with ``df``."""
        self.recover()
        old_files = {value: self._files_of(value) for value in partitions}
        self.replace_partitions(
            self.read(partitions).filter(~condition).unionByName(df)
        )
        # Dynamic overwrite skips partitions that receive no rows, so truncate those explicitly.
        for value, files in old_files.items():
            if files and files == self._files_of(value):
                self._overwrite(
                    create_empty_df(self.spark, self.schema),
                    self._path_of(value),
                    "static",
                )

    def merge(self, changes_df: DataFrame, merge_fn: MergeFunction) -> None:
        """Rewrite only the partitions affected by ``changes_df``, which is evaluated more than once."""
        self.recover()
        affected_partitions = []
        if self.partitions():
            affected_partitions = [
                row[0] for row in changes_df.select(self._value).distinct().collect()
            ]
        self.replace_partitions(merge_fn(self.read(affected_partitions), changes_df))

    def upsert(self, changes_df: DataFrame, merge_fn: MergeFunction) -> None:
        """Like ``merge``, but materialize the changes first to avoid expensive recomputation."""
        self.recover()
        with scratch_space(self.spark):
            self.merge(
                materialize(changes_df) if self.partitions() else changes_df, merge_fn
            )

    def recover(self) -> None:
        """Restore staged partitions from a write that was killed mid-commit.

        Spark deletes the old partition before moving the new one into place. A job killed between
        the two steps leaves the only copy in its staging directory.
        """
        for staging_dir, partition_dir in _list_staged_partitions(
            self.spark, self.path
        ):
            if not self._folder.has(partition_dir):
                self._folder.move(f"{staging_dir}/{partition_dir}", partition_dir)

    def _path_of(self, value: str) -> str:
        return f"{self.path}/{self._name}={value}"

    def _files_of(self, value: str) -> list[str]:
        names = HadoopDirectory(self.spark, self._path_of(value)).names()
        return [name for name in names if name.endswith(".parquet")]

    def _placed(self, df: DataFrame) -> DataFrame:
        # Rebalancing writes one file per small partition and splits large partitions across tasks.
        output_df = df.selectExpr(*self.schema.names).withColumn(
            self._name, self._value
        )
        return output_df.hint("rebalance", self._name)

    def _overwrite(self, df: DataFrame, path: str, overwrite_mode: str) -> None:
        writer = self._placed(df).write.partitionBy(self._name)
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(
            path, mode="overwrite"
        )


def _list_staged_partitions(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """List (staging directory, partition directory) pairs for completed but uncommitted writes, newest first."""
    table_dir = HadoopDirectory(spark, path)
    completed_dirs = [
        name
        for name in table_dir.names()
        if name.startswith(_STAGING_PREFIX) and table_dir.has(f"{name}/_SUCCESS")
    ]
    return [
        (staging_dir, name)
        for staging_dir in sorted(completed_dirs, key=table_dir.modified, reverse=True)
        for name in HadoopDirectory(spark, f"{path}/{staging_dir}").names()
        if "=" in name
    ]

"""Shared base for checkpointed streaming jobs that read landed files and write to a table.

No job uses a watermark, because postings and polls must be processed however late they arrive. Spark
retries a micro-batch if the job stopped before committing it, so every ``apply`` must be idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from periodburn.session import set_defaults
from periodburn.sources.folders import scratch_space
from periodburn.sources.schemas import INPUT_SCHEMAS
from periodburn.sources.tables import (
    empty_strings_to_null,
    create_empty_df,
    read_table,
    table_exists,
)

# Use RocksDB for per-contract or per-payment state, which may not fit in the JVM heap.
ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default, Spark ignores files modified more than a week before the newest file.
_MAX_FILE_AGE = "36500d"


class StreamJob(ABC):
    """Reads Parquet files from ``<landing>/<input table>/`` and writes its tables under ``folder``."""

    settings: Mapping[str, str] = {}

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        folder: str,
        files_per_batch: int | None = None,
    ):
        self.spark = spark
        self.landing = landing
        self.folder = folder
        self.table_path = f"{folder}/table"
        self.files_per_batch = files_per_batch

    @abstractmethod
    def changes(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def landed(self, table_name: str) -> DataFrame:
        """Stream an input table's files with its declared schema, converting empty strings to null."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[table_name])
        reader.options(recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE)
        if self.files_per_batch:
            reader.option("maxFilesPerTrigger", self.files_per_batch)
        return empty_strings_to_null(reader.parquet(f"{self.landing}/{table_name}"))

    def start(self, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, triggering at an interval such as ``"5 minutes"`` or only once."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.changes().writeStream.outputMode("update").trigger(**trigger)
        # The query copies the session config on startup, so these settings can be unset afterwards.
        applied_keys = set_defaults(self.spark, self.settings)
        try:
            return writer.foreachBatch(self._apply).start(
                checkpointLocation=f"{self.folder}/progress"
            )
        finally:
            for key in applied_keys:
                self.spark.conf.unset(key)

    def catch_up(self) -> None:
        """Process all available files, then stop."""
        self.start().awaitTermination()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Adaptive query execution is disabled in a stateful query's session. A union uses the session
        # of its left side, so this rebinds the micro-batch to the job's session.
        rebound_df = create_empty_df(self.spark, batch_df.schema).union(batch_df)
        with scratch_space(self.spark):
            self.apply(rebound_df, batch_id)


class BatchLog:
    """A table partitioned by batch ID. A retried batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return a DataFrame that reads the written files."""
        path = f"{self.path}/batch={batch_id}"
        df.select(self.schema.names).write.parquet(path, mode="overwrite")
        return read_table(self.spark, path, self.schema)

    def read(self) -> DataFrame:
        """Return the rows of all batches written so far."""
        if not table_exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        return read_table(self.spark, self.path, self.schema)

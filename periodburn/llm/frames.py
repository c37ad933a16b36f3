"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from periodburn.session import set_defaults

# Whitespace characters for use inside a character class in Spark regular expressions.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

# Keep batches small: the JVM, Arrow and Python all hold a batch of texts at once, outside the executor heap.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` iterates over an array."""
    return transform(array(value), body)[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once per row regardless of downstream filters."""
    temp_col = unique_column_name(df, "result")
    struct_df = df.select("*", explode(array(struct)).alias(temp_col))
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {name: col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def batch_udf(
    function: Callable[..., pa.Array], result_type: pa.DataType
) -> Callable[..., Column]:
    """Create a UDF from a function that maps Arrow arrays to one Arrow array of the same length.

    Applies ``SMALL_ARROW_BATCH_CONF`` to the active session unless the Arrow batch size is already configured.
    """
    set_defaults(SparkSession.active(), SMALL_ARROW_BATCH_CONF)

    def process_batch(*columns: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        return function(*columns)

    return arrow_udf(process_batch, from_arrow_type(result_type))


def text_udf(function: Callable, result_type: pa.DataType) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``function`` to the text values of each row.

    Nulls are passed as empty strings, and invalid UTF-8 bytes as replacement characters.
    """

    def process_batch(*columns):
        rows = zip(
            *(column.cast(pa.large_binary()).fill_null(b"") for column in columns)
        )
        results = [
            function(*(value.as_py().decode(errors="replace") for value in row))
            for row in rows
        ]
        return pa.array(results, result_type)

    return batch_udf(process_batch, result_type)

"""Helpers for reading and writing whole tables.

A location containing a slash is a Parquet file or directory. Anything else is a catalog table name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from periodburn.sources.folders import HadoopDirectory, materialize, scratch_space

# Maps a declared type to the stored types that can be widened to it losslessly.
_WIDENING_SOURCE_TYPES = {"bigint": {"tinyint", "smallint", "int"}, "double": {"float"}}


class SchemaMismatchError(ValueError):
    """Raised when an expected column is missing from a table or has an incompatible type."""


def is_path(location: str) -> bool:
    return "/" in location


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any plan."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Validate, cast and reorder columns to match ``schema``, dropping any extra columns."""
    actual_types = dict(df.dtypes)
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    errors = [
        (
            f"{name} is {actual_types[name]}, not {dtype}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, dtype in expected_types.items()
        if actual_types.get(name) not in {dtype, *_WIDENING_SOURCE_TYPES.get(dtype, ())}
    ]
    if errors:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(errors)}")
    return df.selectExpr(
        [f"CAST({name} AS {dtype}) AS {name}" for name, dtype in expected_types.items()]
    )


def empty_strings_to_null(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Convert empty strings to null, as the source database does, in all columns except ``keep``."""
    return df.selectExpr(
        *(
            (
                f"nullif(`{field.name}`, '') AS `{field.name}`"
                if isinstance(field.dataType, StringType) and field.name not in keep
                else f"`{field.name}`"
            )
            for field in df.schema
        )
    )


def read_validated_table(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Read a table and validate its stored schema against the declared one."""
    df = spark.read.parquet(location) if is_path(location) else spark.table(location)
    return conform_to_schema(df, schema, location)


def read_table(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a table with its declared schema, skipping schema inference."""
    if is_path(location):
        return spark.read.schema(schema).parquet(location).selectExpr(*schema.names)
    return read_validated_table(spark, location, schema)


def table_exists(spark: SparkSession, location: str) -> bool:
    return (
        HadoopDirectory(spark, location).exists()
        if is_path(location)
        else spark.catalog.tableExists(location)
    )


def replace_table(df: DataFrame, location: str) -> DataFrame:
    """Overwrite a table's data and schema, and return its new contents.

    An existing table is overwritten only after the new rows have been materialized successfully.
    """
    spark = df.sparkSession
    with scratch_space(spark):
        writer = (materialize(df) if table_exists(spark, location) else df).write
        if is_path(location):
            writer.parquet(location, mode="overwrite")
        else:
            writer.saveAsTable(location, mode="overwrite")
    return read_table(spark, location, df.schema)


def create_table(spark: SparkSession, name: str, schema: StructType, path: str) -> None:
    """Register a new, empty Parquet table at ``path`` in the catalog."""
    create_empty_df(spark, schema).write.saveAsTable(name, format="parquet", path=path)


def insert_rows(df: DataFrame, table_name: str, empty_first: bool = False) -> DataFrame:
    """Insert by column name into an existing catalog table and return its updated contents.

    The table's columns, column order and types are preserved; columns missing from ``df`` are null.
    The schema is stored in the catalog, so it survives an interrupted overwrite.
    """
    spark = df.sparkSession
    target_types = dict(spark.table(table_name).dtypes)
    unknown_columns = [column for column in df.columns if column not in target_types]
    if unknown_columns:
        raise SchemaMismatchError(
            f"{table_name} has no column {', '.join(unknown_columns)}"
        )
    select_exprs = [
        (
            f"`{column}`"
            if column in df.columns
            else f"CAST(NULL AS {dtype}) AS `{column}`"
        )
        for column, dtype in target_types.items()
    ]
    df.selectExpr(*select_exprs).write.insertInto(table_name, overwrite=empty_first)
    return spark.table(table_name)


def reload_table(df: DataFrame, table_name: str) -> DataFrame:
    """Truncate and reload a catalog table, materializing ``df`` first as it may read from that table."""
    with scratch_space(df.sparkSession):
        return insert_rows(materialize(df), table_name, empty_first=True)

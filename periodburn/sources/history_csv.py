"""Read and write the snapshot history as CSV: eleven fields, a header and ``NA`` for null.

Files exported by this module are parsed strictly. Archived files from earlier runs were appended
to for months and contain malformed lines, so they are read and validated line by line.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    to_date,
    when,
)

from periodburn.functions.numbers import parse_count, parse_number
from periodburn.functions.times import parse_wall_clock
from periodburn.sources.folders import HadoopDirectory
from periodburn.sources.schemas import HISTORY_SCHEMA
from periodburn.sources.tables import empty_strings_to_null

CSV_NULL_VALUE = "NA"

# Multiline CSV is not splittable, so each file must be small enough for a single task.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "nullValue": CSV_NULL_VALUE,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_EXPORT_MARKER = "_EXPORTED"
_FIELD_PATTERN = r'(?:"[^"]*+"|[^,"]*+)'
_VALID_LINE_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(HISTORY_SCHEMA) - 1}}}\z"
)
_HEADER_PATTERN = r'\A("?)snapshot_at\1(,|\z)'


def write_history_csv(history: DataFrame, folder: str, append: bool = False) -> str:
    """Overwrite or append to the CSV export directory.

    Files are staged in a hidden subdirectory that is then renamed, so an interrupted write leaves
    either all of the new rows or none of them. Returns the path of the new subdirectory.
    """
    export_df = empty_strings_to_null(history.selectExpr(*HISTORY_SCHEMA.names))
    export_df = export_df.withColumn("snapshot_at", col("snapshot_at").cast("string"))
    export_dir = HadoopDirectory(history.sparkSession, folder)
    subdir = f"export-{uuid.uuid4().hex}"
    if not append:
        # An empty partitioned write clears the directory without creating a data file.
        export_df.limit(0).write.partitionBy("snapshot_at").csv(
            folder, mode="overwrite"
        )
    export_dir.touch(_EXPORT_MARKER)
    export_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
        f"{folder}/_{subdir}"
    )
    export_dir.move(f"_{subdir}", subdir)
    return f"{folder}/{subdir}"


def is_export_dir(spark: SparkSession, path: str) -> bool:
    """Return whether ``write_history_csv`` has written to the directory."""
    return HadoopDirectory(spark, path).has(_EXPORT_MARKER)


def read_exported_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory written by ``write_history_csv``, failing on missing columns or malformed rows."""
    reader = spark.read.schema(HISTORY_SCHEMA).options(
        **_CSV_OPTIONS, multiLine=True, recursiveFileLookup=True
    )
    return reader.csv(path, mode="FAILFAST", enforceSchema=False)


def restore_files(lines_df: DataFrame, path: str) -> None:
    """Write archived lines back to text files, partitioned by original file name."""
    lines_df.select("file_name", "line_text").write.partitionBy("file_name").text(path)


def split_lines(lines_df: DataFrame) -> DataFrame:
    """Split archived lines on embedded line breaks, as reading them from a text file would."""
    return lines_df.withColumn("line_text", explode(split("line_text", r"[\r\n]")))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the text files in a directory into ``file_name`` and ``line_text`` columns."""
    lines_df = spark.read.text(path, recursiveFileLookup=True)
    return lines_df.selectExpr("_metadata.file_path AS file_name", "value AS line_text")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into typed history columns and add a ``well_formed`` flag.

    Empty lines and headers are dropped. A well-formed line has eleven fields, each either unquoted
    or fully quoted; all history columns are null for malformed lines. Values that cannot be parsed
    as their column's type are also null.
    """
    line = col("line_text")
    split_fields = split(replace(line, lit('"')), ",")
    # Only the rare lines with a comma inside quotes need the slower regex extraction.
    regex_fields = regexp_extract_all(
        concat(line, lit(",")), lit(r'"?+((?<=")[^"]*+|[^,"]*+)"?+,')
    )
    fields = when(size(split_fields) == len(HISTORY_SCHEMA), split_fields).otherwise(
        regex_fields
    )
    flagged_df = (
        lines_df.filter((line != "") & ~line.rlike(_HEADER_PATTERN))
        .withColumn("well_formed", line.rlike(_VALID_LINE_PATTERN))
        .withColumn("fields", when(col("well_formed"), fields))
    )
    field_exprs = [
        f"CASE WHEN fields[{index}] NOT IN ('', '{CSV_NULL_VALUE}') THEN fields[{index}] END AS {name}"
        for index, name in enumerate(HISTORY_SCHEMA.names)
    ]
    return flagged_df.selectExpr(
        *lines_df.columns, "well_formed", *field_exprs
    ).withColumns(
        {
            "snapshot_at": parse_wall_clock("snapshot_at"),
            "arrival_period": to_date(parse_wall_clock("arrival_period")),
            "closing_period": to_date(parse_wall_clock("closing_period")),
            "proposal_count": parse_count("proposal_count"),
            "avg_turnaround_days": parse_number("avg_turnaround_days"),
        }
    )

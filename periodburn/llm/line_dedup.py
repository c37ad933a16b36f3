"""Deduplicate lines across documents using only native Spark expressions.

Only line hashes and positions are aggregated and joined. The texts are shuffled once, by document, to join
them with the line positions to drop.
"""

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from periodburn.llm.frames import (
    let,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from periodburn.operators.joins import skew_join_lookup
from periodburn.sources.folders import materialize


def drop_shared_lines(
    docs: DataFrame,
    min_documents: int = 2,
    min_chars: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Remove shared lines from ``text``, and add ``n_lines`` (the original line count) and ``n_dropped``.

    A line's deduplication key is the line with whitespace trimmed and A-Z lower-cased. A line is dropped if
    its key has at least ``min_chars`` code points and occurs in at least ``min_documents`` documents. With
    ``keep_first``, it is kept in the document with the smallest id. Keys are compared by a 128-bit hash.

    Null or empty text counts as one empty line and is returned as an empty string. Rows with the same id
    count as one document, but all are returned. Rows with a null id also count as one document, which is
    never treated as the first.
    """
    row_key_col = unique_column_name(docs, "row")
    dropped_col = unique_column_name(docs, "dropped")
    keyed_df = docs.withColumn(
        row_key_col, struct("doc_id", xxhash64(text_or_empty()).alias("text_hash"))
    )
    lines_df = materialize(
        keyed_df.select(
            col(row_key_col).alias("row"),
            posexplode(_split_lines()).alias("position", "line"),
        )
        .withColumn("line", btrim("line", lit(whitespace)))
        .filter(length("line") >= min_chars)
        .select("row", "position", unhex(md5(_lower_ascii(col("line")))).alias("hash"))
    )
    docs_by_hash = lines_df.select("hash", "row.doc_id").distinct().groupBy("hash")
    shared_df = docs_by_hash.agg(
        count("*").alias("documents"), F.min("doc_id").alias("first")
    )
    # Materialize so that AQE can split skewed join partitions for lines that are frequent but not yet salted.
    shared_df = materialize(shared_df.filter(col("documents") >= min_documents))
    duplicates_df = skew_join_lookup(lines_df, shared_df, "hash", "inner")
    if keep_first:
        duplicates_df = duplicates_df.filter("row.doc_id IS DISTINCT FROM first")
    positions_df = duplicates_df.groupBy(col("row").alias(row_key_col)).agg(
        collect_set("position").alias(dropped_col)
    )

    dropped_positions = coalesce(dropped_col, array().cast("array<int>"))
    rebuilt = let(_split_lines(), lambda lines: _rebuild_text(lines, dropped_positions))
    return with_struct_fields(
        keyed_df.join(positions_df, row_key_col, "left"), rebuilt
    ).drop(row_key_col, dropped_col)


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _lower_ascii(line: Column) -> Column:
    # ``lower`` is much faster than ``translate`` but also changes letters outside A-Z, so use it only for ASCII.
    is_ascii = octet_length(line) == length(line)
    return when(is_ascii, lower(line)).otherwise(
        translate(line, ascii_uppercase, ascii_lowercase)
    )


def _rebuild_text(lines: Column, dropped_positions: Column) -> Column:
    kept_positions = array_except(sequence(lit(0), size(lines) - 1), dropped_positions)
    return struct(
        array_join(
            transform(kept_positions, lambda position: lines[position]), "\n"
        ).alias("text"),
        size(lines).cast("long").alias("n_lines"),
        size(dropped_positions).cast("long").alias("n_dropped"),
    )

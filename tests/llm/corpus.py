"""Builders for small synthetic corpora."""

from random import Random

import pyarrow as pa

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "a\0b",
    "İstanbul ǅ ß ÉÉ 🙂 字",
    "tab\tand\vfeed\r\nend\n",
]


def documents(spark, texts, ids=None, sources=None, num_partitions=3):
    """Build a documents DataFrame, defaulting to sequential IDs from 0 and a single source."""
    table = pa.table(
        {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "source": pa.array(sources or ["web"] * len(texts), pa.string()),
        }
    )
    return spark.createDataFrame(table).coalesce(num_partitions)


def benchmark(spark, texts, ids=None):
    return documents(spark, texts, ids).selectExpr("doc_id AS item_id", "text")


def labels(spark, toxic_labels, ids=None):
    texts = [None if label is None else str(int(label)) for label in toxic_labels]
    return documents(spark, texts, ids).selectExpr("doc_id", "int(text) AS toxic")


def random_words(rng: Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def collect_by_doc_id(df, *columns) -> list:
    """Collect values ordered by ``doc_id``: scalars for one column, tuples for several."""
    sorted_rows = sorted(
        df.select("doc_id", *columns).collect(), key=lambda row: row[0]
    )
    return [row[1] if len(columns) == 1 else row[1:] for row in sorted_rows]

"""Predefined queries that run the corpus operators on a directory of Parquet tables, one row per document.

Where a result can be expressed in DuckDB SQL, a ``*_SQL`` constant next to the function provides the
reference query for the tests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from periodburn.llm.decontamination import find_contamination
from periodburn.llm.frames import text_or_empty
from periodburn.llm.line_dedup import drop_shared_lines
from periodburn.llm.minhash import MinHash
from periodburn.llm.mixing import MixConfig
from periodburn.llm.near_duplicates import find_near_duplicates
from periodburn.llm.ranges import with_global_index
from periodburn.llm.secret_scan import (
    IDENTIFIER_WORDS,
    SECRET_PATTERNS,
    common_identifier_words,
    find_secrets,
)
from periodburn.llm.sharding import assign_shards, document_size
from periodburn.llm.surrogates import replace_personal_data
from periodburn.llm.toxicity import TOXIC_FROM, train_toxicity

SHARDS = 16
SURROGATE_KEY_SETTING = "spark.periodburn.surrogates.secret"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: matched word count, items and spans."""
    contamination = find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        _format_spans(col("spans"), "start", "end").alias("spans"),
    )


BENCHMARK_CONTAMINATION_SQL = r"""
    WITH texts AS (
        SELECT *, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
    ), windows AS (
        SELECT item_id::VARCHAR AS item, least(len(words), 10) AS width,
               unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
        FROM texts WHERE item_id IS NOT NULL AND len(words) > 0
    ), runs AS (
        SELECT doc_id, unnest(range(1, len(words) + 1)) AS start,
               unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) + 1)]) AS run
        FROM texts, (SELECT DISTINCT width FROM windows) WHERE doc_id IS NOT NULL
    ), hits AS (
        SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
        FROM (SELECT doc_id, item, unnest(range(start, start + width)) AS word
              FROM runs JOIN windows USING (run))
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
           sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
           items IS NOT NULL AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""


def rotating_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, ... to the sources in ascending order, nulls last."""
    sources = with_global_index(
        docs.select("source").distinct(), "place", asc_nulls_last("source")
    )
    return sources.select("source", (col("place") % 3 + 1).alias("weight"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document for a corpus-sized mix, capped at three epochs."""
    docs = read(spark, data_dir, "documents")
    allocations = MixConfig(rotating_weights(docs)).allot(docs)
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster, using word bigrams and a similarity threshold of 0.8."""
    return find_near_duplicates(
        read(spark, data_dir, "documents"), MinHash(shingle_words=2)
    )


def is_held_out() -> Column:
    """Return a predicate for the third of ids whose labels are held out to evaluate the classifier."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained without the held-out labels."""
    docs = read(spark, data_dir, "documents")
    model = train_toxicity(docs, read(spark, data_dir, "labels").filter(~is_held_out()))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score(docs.text).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= TOXIC_FROM).cast("int"))


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its personal data replaced by surrogates.

    The key is read from the session's ``SURROGATE_KEY_SETTING``. If unset, it defaults to a digest of all
    the original texts, so reruns are reproducible and deriving the key requires the whole corpus.
    """
    docs = read(spark, data_dir, "documents")
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        text_hashes = (
            xxhash64(lit(salt), "text").cast("decimal(28, 0)") for salt in range(2)
        )
        key = repr(tuple(docs.agg(*map(F.sum, text_hashes)).first()))
    return replace_personal_data(docs, key.encode()).select(
        "doc_id",
        "text",
        size("entities").cast("long").alias("n_entities"),
        _format_spans(col("entities"), "kind", "start", "end").alias("entities"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot, co-locating identical texts and balancing shards by bytes."""
    sized_docs = read(spark, data_dir, "documents").withColumns(
        {"size": document_size(), "text_crc32": crc32(text_or_empty().cast("binary"))}
    )
    return assign_shards(sized_docs, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest for the known patterns, plus all spans.

    A span covers the full match, so an assignment's span runs from its keyword to the end of its value.
    """
    docs = read(spark, data_dir, "documents")
    scanned = find_secrets(docs, [*common_identifier_words(docs), *IDENTIFIER_WORDS])

    def to_match_span(secret: Column, index: Column) -> Column:
        other_fields = (secret[name].alias(name) for name in ("kind", "end"))
        return struct(
            secret["match_start"].alias("start"), index.alias("place"), *other_fields
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("matches", lambda match: match["kind"].isin(*kinds))

    return scanned.withColumn(
        "matches", sort_array(transform("secrets", to_match_span))
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(
            _format_spans(filter_by_kind(*SECRET_PATTERNS), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(col("matches"), "kind", "start", "end").alias("spans"),
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many lines are dropped as duplicates of an earlier document, and a digest of the rest."""
    deduplicated = drop_shared_lines(read(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


SHARED_LINE_REMOVAL_SQL = r"""
    WITH lines AS (
        SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
    ), keyed AS (
        SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
        FROM lines
    ), judged AS (
        SELECT *, length(line_key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY line_key) AS dropped
        FROM keyed
    )
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
    FROM judged GROUP BY doc_id
"""


def _format_spans(spans: Column, *fields: str) -> Column:
    """Serialize an array of structs to a string, joining fields with colons and entries with commas."""
    entries = transform(
        spans, lambda span: concat_ws(":", *(span[f].cast("string") for f in fields))
    )
    return array_join(entries, ",")

"""Test every operator and pipeline stage on empty, null, duplicate and long input and column name collisions."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial
from random import Random

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from periodburn.llm.decontamination import find_contamination
from periodburn.llm.fingerprints import fingerprint_documents
from periodburn.llm.line_dedup import drop_shared_lines
from periodburn.llm.mixing import MixConfig
from periodburn.llm.near_duplicates import find_near_duplicates
from periodburn.llm.queries import rotating_weights
from periodburn.llm.secret_scan import common_identifier_words, find_secrets
from periodburn.llm.surrogates import replace_personal_data
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words

# These operators return one row per input row. The others are covered by their pipeline stages.
OPERATORS = {
    "contamination": lambda docs_df: find_contamination(
        docs_df, docs_df.withColumn("item_id", col("doc_id"))
    ),
    "allotment": lambda docs_df: MixConfig(rotating_weights(docs_df)).allot(docs_df),
    "components": find_near_duplicates,
    "surrogates": lambda docs_df: replace_personal_data(
        docs_df, b"made up for the test"
    ),
    "fingerprints": lambda docs_df: fingerprint_documents(docs_df, "source"),
    "secrets": lambda docs_df: find_secrets(docs_df, common_identifier_words(docs_df)),
    "lines": drop_shared_lines,
}
STAGES = dict(corpus_pipeline.STAGES)
INTERMEDIATE_COLUMN_NAMES = """
    _salt before bin changed count cut digest draw dropped earlier first group hash key label line offset pass
    place position RANGE result Row source_key tile toxic weight
""".split()
OUTPUT_COLUMN_NAMES = """
    clean_text comparisons component_id entities epoch fingerprint item_ids kept n_dropped n_hit n_lines
    n_shingles n_words redacted_text score secrets shard size slot spans taken target
""".split()


def edge_case_documents(spark):
    long_text = " ".join(random_words(Random(1), 150_000))
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        "x" * 300_000,
        "no id",
        "no id",
        "twice",
        "twice",
        "same id",
    ]
    ids = [*range(len(EDGE_CASE_TEXTS) + 2), None, None, 50, 50, 50]
    return documents(
        spark, texts, ids, [(None, "", "web")[i % 3] for i in range(len(texts))]
    )


def check(spark, data_dir, name):
    transform = OPERATORS.get(name) or partial(STAGES[name], spark, sf_dir=data_dir)
    docs_df = edge_case_documents(spark)
    baseline_df = transform(docs_df)
    rows = baseline_df.collect()
    assert (
        len(rows) == docs_df.count()
        if name in (*OPERATORS, "sharding")
        else baseline_df.columns == docs_df.columns
    )

    empty_df = transform(docs_df.limit(0))
    assert empty_df.dtypes == baseline_df.dtypes and empty_df.collect() == []

    collision_df = transform(
        docs_df.withColumns(
            dict.fromkeys(INTERMEDIATE_COLUMN_NAMES + OUTPUT_COLUMN_NAMES, lit("mine"))
        )
    )
    extra_columns = [
        column for column in collision_df.columns if column not in baseline_df.columns
    ]
    assert name in ("allotment", "components") or set(INTERMEDIATE_COLUMN_NAMES) <= set(
        extra_columns
    )
    expected = [(*row, *["mine"] * len(extra_columns)) for row in rows]
    assert_same_rows(
        collision_df.select(*baseline_df.columns, *extra_columns), expected
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, small_dir):
    """Run the selected cases concurrently, since each one mostly waits on small Spark jobs."""
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(check, spark, small_dir, name) for name in selected_names
        }


@pytest.mark.parametrize("name", [*OPERATORS, *STAGES])
def test_handles_edge_case_input(outcomes, name):
    outcomes[name].result()

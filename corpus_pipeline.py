"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the ``labels``
and ``benchmark`` tables. Every stage except the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from periodburn.llm.decontamination import drop_contaminated
from periodburn.llm.mixing import MixConfig
from periodburn.llm.near_duplicates import drop_near_duplicates
from periodburn.llm.queries import SHARDS, is_held_out, read, rotating_weights
from periodburn.llm.sharding import assign_shards
from periodburn.llm.toxicity import drop_toxic, train_toxicity
from periodburn.session import get_or_create_session
from periodburn.sources.folders import generate_output_path, scratch_space


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Held-out labels are excluded from training for evaluation."""
    return drop_toxic(
        docs, train_toxicity(docs, read(spark, sf_dir, "labels").filter(~is_held_out()))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop whole documents that overlap the benchmark, since an answer may appear next to the match."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights; one per source may be truncated."""
    mixed_df = MixConfig(rotating_weights(docs)).draw(docs, epoch_column=None)
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``shard`` and ``slot`` columns."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and write the result to a new ``target`` or the shared directory.

    Intermediate results are written to the shared directory and deleted at the end. Null and empty texts
    pass through the filters as documented by each operator and are dropped by the mixing stage, which only
    samples texts that contain words. An empty input produces an empty result.
    """
    docs = read(spark, sf_dir, "documents")
    with scratch_space(spark) as staging_dir:
        paths = [
            *(f"{staging_dir}/{name}" for name, _ in STAGES[:-1]),
            target or generate_output_path(spark, "corpus"),
        ]
        for (_, stage), path in zip(STAGES, paths):
            with scratch_space(spark):
                stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--sources",
        required=True,
        help="folder that holds <table>.parquet for each input",
    )
    parser.add_argument(
        "--target", required=True, help="new folder for the sharded corpus"
    )
    options = parser.parse_args()
    run(get_or_create_session("corpus pipeline"), options.sources, options.target)


if __name__ == "__main__":
    main()

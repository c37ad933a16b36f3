"""End-to-end test that every stage of the corpus pipeline is reflected in its output."""

from collections import Counter
from random import Random

from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import benchmark, documents, labels, random_words


def test_pipeline_drops_bad_documents_then_mixes_and_shards_the_rest(spark, tmp_path):
    rng = Random(1)
    clean_texts = [" ".join(random_words(rng, 100, vocabulary=300)) for _ in range(240)]
    # Synthetic test data: a nonsense word stands in for an insult.
    toxic_texts = [
        " ".join(random_words(rng, 95, vocabulary=300) + ["grobnik"] * 5)
        for _ in range(60)
    ]
    question = " ".join(random_words(rng, 15))
    contaminated_text = " ".join([*random_words(rng, 50), question.upper()])
    bad_texts = [
        clean_texts[0],
        clean_texts[1] + " appended",
        contaminated_text,
        None,
        "",
    ]
    texts = clean_texts + toxic_texts + bad_texts
    docs_df = documents(
        spark, texts, sources=["books" if n % 2 else "web" for n in range(len(texts))]
    )
    docs_df.withColumn("n_chars", length("text")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels(spark, [0] * 240 + [1] * 50).write.parquet(f"{tmp_path}/labels.parquet")
    benchmark(spark, [question]).write.parquet(f"{tmp_path}/benchmark.parquet")

    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    word_counts = Counter()
    for row in rows:
        assert row.doc_id < len(clean_texts) and row.n_chars == len(row.text)
        word_counts[row.source] += len(row.text.split())
    assert word_counts == {"books": 8000, "web": 16_000}
    assert {row.doc_id for row in rows if row.source == "web"} == set(range(0, 240, 2))
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)
    assert {row.shard for row in rows} == set(range(16))

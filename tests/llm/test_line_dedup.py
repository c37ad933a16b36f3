"""Test line-level deduplication against hand-written cases and the reference SQL."""

from random import Random

from periodburn.llm import queries
from periodburn.llm.line_dedup import drop_shared_lines
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_by_doc_id

FOOTER = "Shared footer é"


def test_keeps_shared_line_only_in_first_document(spark):
    texts = [f"{FOOTER}\nshort\n{FOOTER}", f"\tSHARED FOOTER é\r\nshort\n\n{FOOTER}"]
    texts += ["SHARED FOOTER É", FOOTER, None]
    assert collect_by_doc_id(
        drop_shared_lines(documents(spark, texts)), "text", "n_lines", "n_dropped"
    ) == [
        (texts[0], 3, 0),
        ("short\n", 4, 2),
        (texts[2], 1, 0),
        ("", 1, 1),
        ("", 1, 0),
    ]


def test_threshold_counts_distinct_documents_and_keep_first_can_be_disabled(spark):
    texts = [f"{FOOTER}\ntwice in the corpus\ntwice in the corpus"] * 2 + [FOOTER]
    deduplicated_df = drop_shared_lines(
        documents(spark, texts), min_documents=3, keep_first=False
    )
    assert collect_by_doc_id(deduplicated_df, "n_dropped") == [1, 1, 1]


def test_rows_with_same_or_null_id_count_as_one_document(spark):
    texts = [
        FOOTER,
        f"{FOOTER}\nonly under one id",
        f"only under one id\n{FOOTER}",
        FOOTER,
        FOOTER,
    ]
    assert_same_rows(
        drop_shared_lines(documents(spark, texts, ids=[1, 2, 2, None, None])).select(
            "doc_id", "text"
        ),
        [(1, FOOTER), *[(2, "only under one id"), (None, "")] * 2],
    )


def test_report_matches_sql_when_hot_keys_are_salted(
    spark, small_dir, tmp_path, as_if_large, capsys
):
    rng = Random(1)
    lines = [
        FOOTER,
        FOOTER.upper(),
        f" {FOOTER}\v",
        f"\xa0{FOOTER}",
        "🙂" * 9,
        "🙂" * 10,
        "",
        "x" * 5000,
    ]
    lines += [f"Line number {i}" for i in range(300)]
    texts = [
        "\n".join(rng.choices(lines, [20] * 8 + [1] * 300, k=6)) for _ in range(150)
    ] + EDGE_CASE_TEXTS
    documents(spark, texts).coalesce(1).write.parquet(f"{tmp_path}/written")
    next(tmp_path.glob("written/*.parquet")).rename(tmp_path / "documents.parquet")
    for data_dir in (small_dir, str(tmp_path)):
        report_df = queries.shared_line_removal(spark, data_dir)
        assert_matches_sql(report_df, queries.SHARED_LINE_REMOVAL_SQL, data_dir)
    report_df.explain()
    assert "Python" not in capsys.readouterr().out

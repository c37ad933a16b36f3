"""Round-trip tests for conversation formatting. All turns are synthetic."""

from random import Random

import pytest
from pyspark.sql.functions import asc_nulls_last, col, lit

from periodburn.llm.chat import ChatTemplate, format_conversations
from periodburn.sources.schemas import STRING, LONG, make_schema
from tests.building import make_df

TURNS_SCHEMA = make_schema(conv_id=LONG, turn=LONG, role=STRING, text=STRING)


def render_and_parse(spark, rows, template=ChatTemplate(), **options):
    """Format and parse the rows, returning the turns and loss-masked texts by conversation ID."""
    formatted = col("formatted")
    segments_df = format_conversations(
        make_df(spark, TURNS_SCHEMA, rows), template, **options
    )
    parsed_df = segments_df.orderBy(asc_nulls_last("segment")).select(
        "conv_id",
        template.read_turns(formatted),
        template.read_masked(formatted, col("loss_spans")),
    )
    conversations = {}
    for conv_id, turns, masked_texts in parsed_df.collect():
        previous_turns, previous_masked_texts = conversations.get(conv_id, ([], []))
        conversations[conv_id] = (
            previous_turns + turns,
            previous_masked_texts + masked_texts,
        )
    return conversations


def test_merges_consecutive_same_role_turns_and_masks_only_their_text(spark):
    rows = [
        (1, 2, "assistant", "</turn>"),
        (1, 0, "user", "a<b> \\ 🙂"),
        (1, 1, "assistant", "hi"),
    ]
    (row,) = format_conversations(
        make_df(spark, TURNS_SCHEMA, rows).withColumn("turns", lit(0))
    ).collect()
    assert (
        row.formatted
        == r"<turn>user<text>a<b> \ 🙂</turn><turn>assistant<text>hi<next><\/turn></turn>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "hi",
        r"<\/turn>",
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<.>", "<a b>", "<$1>")]
)
def test_round_trips_texts_and_roles_containing_control_strings(spark, template):
    rng = Random(4)
    control_strings = [template.begin, template.body, template.between, template.end]
    fragments = [
        *control_strings,
        *(control[1:] for control in control_strings),
        "<",
        "<",
        "\\",
        "\\",
        "\n",
        "🙂",
        "$0",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(1 + conv_id % 9)
        ]
        for conv_id in range(150)
    }
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    assert render_and_parse(spark, rows, template, segment_turns=4) == {
        conv_id: (turns, [text for role, text in turns if role == "assistant"])
        for conv_id, turns in conversations.items()
    }


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "<" + "\\" * 200_000 + "turn>"
    rows = [
        (None, None, "user", "last"),
        (None, 5, None, None),
        (None, -1, "assistant", long_text),
    ]
    rows += [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 0, "assistant", None),
    ]
    assert render_and_parse(spark, rows) == {
        None: ([("assistant", long_text), ("", ""), ("user", "last")], [long_text]),
        1: ([("assistant", ""), ("user", "a"), ("user", "a"), ("user", "b")], [""]),
    }
    assert render_and_parse(spark, []) == {}


def test_splits_long_conversation_into_bounded_segments_without_python_udfs(
    spark, capsys
):
    turns_df = spark.range(10_000).selectExpr(
        "1 AS conv_id", "id AS turn", "'user' AS role", "'x' AS text"
    )
    segments_df = format_conversations(turns_df)
    segments_df.explain()
    assert "Python" not in capsys.readouterr().out
    assert sorted(row.formatted.count(">x<") for row in segments_df.collect()) == [
        784,
        *[1024] * 9,
    ]


def test_rejects_ambiguous_control_strings():
    for end in ("<turn>", "END", "<a<b>"):
        with pytest.raises(ValueError, match="control strings"):
            ChatTemplate(end=end)


@pytest.mark.parametrize("answers", [0, 32, 33, 300])
def test_long_conversation_round_trips_and_loss_mask_covers_all_assistant_turns(
    spark, answers
):
    # Synthetic data: numbered turns, some empty, including consecutive turns with the same role.
    roles = ["user"]
    for i in range(answers):
        roles += ["user"] * (i % 3) + ["assistant"]
    expected_turns = [
        (role, f"🙂 {index} </turn>" * (index % 4)) for index, role in enumerate(roles)
    ]
    rows = [(1, index, *turn) for index, turn in enumerate(expected_turns)]
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn int, role string, text string"
    )
    template = ChatTemplate()
    formatted = col("formatted")
    parsed_columns = template.read_turns(formatted), template.read_masked(
        formatted, col("loss_spans")
    )
    ((parsed_turns, masked_texts),) = (
        format_conversations(turns_df).select(*parsed_columns).collect()
    )
    assert [tuple(turn) for turn in parsed_turns] == expected_turns
    assert masked_texts == [
        text for role, text in expected_turns if role == "assistant"
    ]

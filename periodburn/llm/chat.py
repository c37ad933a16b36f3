"""Format conversation turns as training texts with a loss mask, using only native Spark expressions."""

import re
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    get,
    isnotnull,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from periodburn.llm.frames import let, text_or_empty, with_struct_fields

SPANS_PER_CHUNK = 32


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings around a speaker's block: ``<turn>role<text>first<next>second</turn>``.

    All four start with ``<``, end with ``>`` and have neither, nor a backslash, in between. Inside a role or
    text, a control string gains a backslash after its ``<``, and so does one that already has some there.
    Nothing else is changed, and removing one such backslash restores the original.
    """

    begin: str = "<turn>"
    body: str = "<text>"
    between: str = "<next>"
    end: str = "</turn>"

    def __post_init__(self):
        tokens = astuple(self)
        if len(set(tokens)) < 4 or not all(
            re.fullmatch(r"<[^<>\\]+>", token) for token in tokens
        ):
            raise ValueError(
                f"control strings must be distinct and look like <name>: {tokens}"
            )

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, rf"<(?=\\*+(?:{self._tails()}))", r"<\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, rf"<\\(?=\\*+(?:{self._tails()}))", "<")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted text back into its turns, as an array of ``role`` and ``text`` structs."""

        def parse_block(block: Column) -> Column:
            header = substring_index(block, self.body, 1)
            role = self.unescape(substring_index(header, self.begin, -1)).alias("role")
            texts = split(
                substring_index(block, self.body, -1), re.escape(self.between)
            )
            return transform(
                texts, lambda text: struct(role, self.unescape(text).alias("text"))
            )

        blocks = array_remove(split(formatted, re.escape(self.end)), "")
        return flatten(transform(blocks, parse_block))

    def read_masked(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped texts covered by the loss mask, as an array.

        Spark locates a code point by scanning from the start of the string, so spans are processed in chunks,
        first extracting one substring that covers the whole chunk.
        """

        def extract_chunk(spans: Column) -> Column:
            chunk_start = spans[0]["start"]
            chunk_end = element_at(spans, -1)["end"]

            def extract_span(chunk: Column, span: Column) -> Column:
                return self.unescape(
                    chunk.substr(
                        span["start"] - chunk_start + 1, span["end"] - span["start"]
                    )
                )

            chunk = formatted.substr(chunk_start + 1, chunk_end - chunk_start)
            return let(
                chunk,
                lambda text: transform(spans, lambda span: extract_span(text, span)),
            )

        def extract_chunk_at(_: Column, index: Column) -> Column:
            texts = let(F.slice(loss_spans, index + 1, SPANS_PER_CHUNK), extract_chunk)
            return when(index % SPANS_PER_CHUNK == 0, texts).otherwise(array())

        return flatten(transform(loss_spans, extract_chunk_at))

    def _tails(self) -> str:
        return "|".join(re.escape(token[1:]) for token in astuple(self))


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    segment_turns: int = 1024,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    The result has ``conv_id``, ``segment``, ``formatted`` and ``loss_spans``: the ``start`` and exclusive
    ``end`` offsets, in code points, of each text from ``trained_role``. Consecutive turns with the same role
    are merged into one block, with a separator between them.

    Each conversation yields one row per ``segment_turns`` turn numbers, so a very long one is distributed
    across many tasks. Concatenating its segments in order gives a text that parses as the full conversation.

    A null role or text is treated as empty. Rows with a null id form a single conversation. Rows with a null
    turn number form a final segment whose number is null. Rows that share a turn number, including exact
    duplicates, are all kept and ordered by role and text.
    """
    role = coalesce(col("role").cast("string"), lit(""))
    turn_number = col("turn").cast("long")
    segment = call_function("div", turn_number, lit(segment_turns)).alias("segment")
    turn = struct(
        turn_number.alias("turn"), role.alias("role"), text_or_empty().alias("text")
    )
    segments_df = turns_df.groupBy("conv_id", segment).agg(
        sort_array(collect_list(turn)).alias("turns")
    )

    def format_block(block: Column) -> Column:
        return _block_to_pieces(block, template, trained_role)

    pieces = flatten(transform(_merge_same_role(col("turns")), format_block))
    return with_struct_fields(segments_df, let(pieces, _concatenate_pieces)).drop(
        "turns"
    )


def _merge_same_role(turns: Column) -> Column:
    """Merge consecutive same-role turns of a sorted array into blocks of ``role`` and ``texts``.

    Spark copies the accumulator at every step, so it holds only the start index of each block.
    """

    def append_block_start(block_starts: Column, index: Column) -> Column:
        is_same_role = get(turns, index - 1)["role"] == turns[index]["role"]
        return when(is_same_role, block_starts).otherwise(
            concat(block_starts, array(index))
        )

    def split_into_blocks(block_starts: Column) -> Column:
        def build_block(start: Column, block_index: Column) -> Column:
            end = coalesce(get(block_starts, block_index + 1), size(turns))
            texts = transform(
                sequence(start, end - 1), lambda index: turns[index]["text"]
            )
            return struct(turns[start]["role"].alias("role"), texts.alias("texts"))

        return transform(block_starts, build_block)

    indices = sequence(lit(0), size(turns) - 1)
    return aggregate(
        indices, array().cast("array<int>"), append_block_start, split_into_blocks
    )


def _block_to_pieces(
    block: Column, template: ChatTemplate, trained_role: str
) -> Column:
    """Return each escaped text in a block with the markup that goes ``before`` and ``after`` it."""
    header = concat(
        lit(template.begin), template.escape(block["role"]), lit(template.body)
    )
    return transform(
        block["texts"],
        lambda text, index: struct(
            when(index == 0, header).otherwise(template.between).alias("before"),
            template.escape(text).alias("text"),
            when(index == size(block["texts"]) - 1, template.end)
            .otherwise("")
            .alias("after"),
            (block["role"] == trained_role).alias("trained"),
        ),
    )


def _concatenate_pieces(pieces: Column) -> Column:
    def append_offset(offsets: Column, piece: Column) -> Column:
        length = (
            F.length(piece["before"])
            + F.length(piece["text"])
            + F.length(piece["after"])
        )
        return concat(offsets, array(element_at(offsets, -1) + length))

    def build_loss_spans(offsets: Column) -> Column:
        def build_span(piece: Column, index: Column) -> Column:
            start = offsets[index] + F.length(piece["before"])
            end = offsets[index + 1] - F.length(piece["after"])
            return when(
                piece["trained"], struct(start.alias("start"), end.alias("end"))
            )

        return F.filter(transform(pieces, build_span), isnotnull)

    spans = aggregate(pieces, array(lit(0)), append_offset, build_loss_spans)
    rendered = transform(
        pieces, lambda piece: concat(piece["before"], piece["text"], piece["after"])
    )
    return struct(
        array_join(rendered, "").alias("formatted"), spans.alias("loss_spans")
    )

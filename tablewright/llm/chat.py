"""Chat template formatting using only native Spark expressions.

Consecutive turns with the same role are merged into one block, separated by a marker::

    <|turn|>user<|text|>Hello<|part|>Anyone there?<|end|>
    <|turn|>assistant<|text|>Yes.<|end|>

Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
character of each control string. This prevents marker injection and makes formatting reversible.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import ColumnOrName, col
from tablewright.llm.text import sanitize_text
from tablewright.operators.joins import broadcast_if_small, join_groups
from tablewright.operators.ordering import number_rows, running_totals
from tablewright.sources.scratch import materialize

TURN = "<|turn|>"
TEXT = "<|text|>"
PART = "<|part|>"
END = "<|end|>\n"
# The prefix of the markers above, plus strings that common tokenizers treat as control tokens.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]")
TURNS_PER_SEGMENT = 512


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training examples.

    Returns ``conv_id``, ``segment``, ``n_segments``, the ``formatted`` text and ``loss_spans``:
    the zero-based start and length, in code points, of each text whose role is in ``loss_roles``.
    Conversations with more than ``turns_per_segment`` rows are split into independently formatted
    segments, which bounds the number of turns collected per group.

    Null texts and roles become empty strings, and long texts are not truncated. Null turns sort
    last, ties are broken by role and text, and duplicate rows are kept. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored.
    """
    entries = turns.select(
        "conv_id",
        F.struct(
            F.col("turn").isNull().alias("unplaced"),
            "turn",
            sanitize_text("role").alias("role"),
            sanitize_text("text").alias("text"),
        ).alias("entry"),
    )
    pieces = F.col("pieces")
    return (
        _assign_segments(entries, turns_per_segment)
        .groupBy("conv_id", "segment", "n_segments")
        .agg(F.sort_array(F.collect_list("entry")).alias("turns"))
        .withColumn("pieces", _pieces(_merge_same_roles(F.col("turns")), loss_roles))
        .withColumn("formatted", F.array_join(pieces["text"], ""))
        .withColumn("loss_spans", _loss_spans(pieces))
        .drop("turns", "pieces")
    )


def fingerprint_conversations(segments: DataFrame) -> DataFrame:
    """Parse formatted segments and hash each conversation's turns and loss text.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline. SHA-256
    digests cannot be combined across segments, so unlike formatting, this audit concatenates all
    segments of a conversation and requires them to fit in a single string.
    """
    turns, newline = F.col("turns"), F.lit("\n")
    lines = F.transform(
        turns, lambda turn: F.concat(turn["role"], newline, turn["text"], newline)
    )
    parsed = segments.withColumn("turns", parse_turns("formatted")).select(
        "conv_id",
        "segment",
        "n_segments",
        F.size(turns).cast("long").alias("n_turns"),
        F.array_join(lines, "").alias("transcript"),
        extract_loss_text("formatted", "loss_spans").alias("loss_text"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

    def concat_segments(name: str) -> Column:
        parts = F.sort_array(F.collect_list(F.struct("segment", name)))
        return F.array_join(parts[name], "").alias(name)

    sums = [F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")]
    merged = (
        parsed.filter(F.col("n_segments") > 1)
        .groupBy("conv_id")
        .agg(concat_segments("transcript"), concat_segments("loss_text"), *sums)
    )
    return merged.union(
        parsed.filter(F.col("n_segments") == 1).select(*merged.columns)
    ).select(
        "conv_id",
        "n_turns",
        F.sha2("transcript", 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def parse_turns(formatted: ColumnOrName) -> Column:
    """Parse formatted text into each turn's ``role`` and ``text``, undoing merging and escaping."""

    def parse_block(block: Column) -> Column:
        role = unescape(F.substring_index(block, TEXT, 1)).alias("role")
        texts = F.split(F.substring_index(block, TEXT, -1), re.escape(PART))
        return F.transform(
            texts, lambda text: F.struct(role, unescape(text).alias("text"))
        )

    block_pattern = F.lit(f"(?s){re.escape(TURN)}(.*?){re.escape(END)}")
    return F.flatten(
        F.transform(F.regexp_extract_all(col(formatted), block_pattern), parse_block)
    )


def extract_loss_text(formatted: ColumnOrName, loss_spans: ColumnOrName) -> Column:
    """Concatenate the unescaped text of all loss spans, without a separator."""

    def extract_span(span: Column) -> Column:
        return unescape(F.substring(col(formatted), span["start"] + 1, span["length"]))

    return F.array_join(F.transform(col(loss_spans), extract_span), "")


def escape(text: Column) -> Column:
    """Double backslashes and insert one after the first character of each control string."""
    patterns = [
        f"{re.escape(token[0])}(?={re.escape(token[1:])})" for token in CONTROL_STRINGS
    ]
    return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _assign_segments(df: DataFrame, segment_size: int) -> DataFrame:
    """Add ``segment`` and ``n_segments``, sorting only conversations that need to be split."""
    turn_counts = df.groupBy("conv_id").agg(F.count("*").alias("n_rows"))
    oversized = materialize(turn_counts.filter(F.col("n_rows") > segment_size))
    defaults = {"segment": F.lit(0).cast("long"), "n_segments": F.lit(1).cast("long")}
    if oversized.isEmpty():
        return df.withColumns(defaults)
    oversized = materialize(running_totals(oversized, ["conv_id"], {"end": "n_rows"}))
    oversized = broadcast_if_small(
        oversized, F.octet_length(F.concat_ws("", "conv_id")) + 48
    )
    turns_to_split = join_groups(df, oversized, ["conv_id"], "inner")
    segmented = number_rows(turns_to_split, ["conv_id", "entry"], "place").rows.select(
        *df.columns,
        F.expr(f"(place - (end - n_rows)) div {segment_size}").alias("segment"),
        F.expr(f"(n_rows + {segment_size - 1}) div {segment_size}").alias("n_segments"),
    )
    return (
        join_groups(df, oversized, ["conv_id"], "left_anti")
        .withColumns(defaults)
        .union(segmented)
    )


def _merge_same_roles(turns: Column) -> Column:
    """Group consecutive turns with the same role into blocks of ``role`` and ``texts``."""

    def add_turn(blocks: Column, turn: Column) -> Column:
        def append_block(preceding: Column, texts: Column) -> Column:
            block = F.struct(turn["role"].alias("role"), texts.alias("texts"))
            return F.concat(preceding, F.array(block))

        last = F.try_element_at(blocks, F.lit(-1))
        new_texts = F.array(turn["text"])
        merged = append_block(
            F.slice(blocks, 1, F.size(blocks) - 1), F.concat(last["texts"], new_texts)
        )
        return F.when(last["role"] == turn["role"], merged).otherwise(
            append_block(blocks, new_texts)
        )

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role:string,texts:array<string>>>"),
        add_turn,
    )


def _pieces(blocks: Column, loss_roles: Sequence[str]) -> Column:
    """Flatten blocks into ordered markers and escaped texts, each with an ``in_loss`` flag."""

    def make_piece(text: Column, in_loss: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(in_loss).alias("in_loss"))

    def format_block(block: Column) -> Column:
        header = F.concat(F.lit(TURN), escape(block["role"]), F.lit(TEXT))

        def format_text(text: Column, index: Column) -> Column:
            marker = make_piece(F.when(index == 0, header).otherwise(PART))
            return F.array(
                marker, make_piece(escape(text), block["role"].isin(list(loss_roles)))
            )

        return F.concat(
            F.flatten(F.transform(block["texts"], format_text)),
            F.array(make_piece(F.lit(END))),
        )

    return F.flatten(F.transform(blocks, format_block))


def _loss_spans(pieces: Column) -> Column:
    def add_piece(acc: Column, piece: Column) -> Column:
        length = F.length(piece["text"])
        span = F.array(F.struct(acc["end"].alias("start"), length.alias("length")))
        spans = F.when(piece["in_loss"], F.concat(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return F.struct((acc["end"] + length).alias("end"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start:int,length:int>>").alias("spans")
    return F.aggregate(pieces, F.struct(F.lit(0).alias("end"), empty_spans), add_piece)[
        "spans"
    ]

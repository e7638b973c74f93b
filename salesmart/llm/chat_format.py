"""Formatting conversations as training texts with a loss mask, and reading them back, with built-in functions.

A turn is written as `<|role|>`, a line break, the text, `</s>` and a line break. Where a role or text holds a
control string, its first character becomes a numeric reference such as `&#60;`, so no message can forge a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    regexp_extract,
    replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from salesmart.llm.expressions import let
from salesmart.llm.reply_trees import select_best_branches

_ROLE_START = "<|"
_ROLE_END = "|>\n"
_TURN_END = "</s>\n"
# The start of a reference comes first, so that the references made for the others aren't escaped again. Then
# this template's markers, and those that tokenizers and other common chat templates give a meaning.
CONTROL_STRINGS = (
    "&#",
    "<|",
    "|>",
    "<s>",
    "</s>",
    "<unk>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)


def format_reply_trees(
    messages: DataFrame, branches: int = 1, trained_role: str = "assistant"
) -> DataFrame:
    """Each tree's best paths as one conversation each: `conv_id`, `branch`, `score`, `formatted` and `loss_spans`.

    `loss_spans` is the loss mask: the `start` (from 0) and `length`, in UTF-8 bytes of `formatted`, of every text
    of the `trained_role`. An empty text has an empty span, and long texts are kept whole. `best_branches` tells
    what `messages` holds and what becomes of nulls, ties, repeated rows and empty tables.
    """
    turns = select_best_branches(messages, branches).select(
        "conv_id",
        "branch",
        "score",
        "turn",
        (col("role") == trained_role).alias("trained"),
        concat(lit(_ROLE_START), escape(col("role")), lit(_ROLE_END)).alias("header"),
        escape(col("text")).alias("body"),
    )
    written = concat("header", "body", lit(_TURN_END))
    so_far = (
        Window.partitionBy("conv_id", "branch")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    length = octet_length("body")
    start = F.sum(octet_length(written)).over(so_far) - len(_TURN_END) - length
    span = when(
        col("trained"), struct(start.cast("int").alias("start"), length.alias("length"))
    )
    placed = turns.withColumn(
        "part", struct("turn", written.alias("written"), span.alias("span"))
    )
    whole = placed.groupBy("conv_id", "branch", "score").agg(
        sort_array(collect_list("part")).alias("parts")
    )
    return whole.withColumns(
        {
            "formatted": array_join("parts.written", ""),
            "loss_spans": array_compact("parts.span"),
        }
    ).drop("parts")


def parse_turns(formatted: Column) -> Column:
    """The `role` and `text` of each turn of a formatted conversation, as they were before formatting."""

    def parse(turn: Column) -> Column:
        role, text = (
            regexp_extract(turn, r"(?s)^<\|(.*?)\|>\n(.*)", group) for group in (1, 2)
        )
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(array_remove(split(formatted, _TURN_END), ""), parse)


def extract_masked_texts(formatted: Column, loss_spans: Column) -> Column:
    """The original texts under the loss mask, in order."""

    def cut(encoded: Column) -> Column:
        pieces = transform(
            loss_spans,
            lambda span: substring(encoded, span["start"] + 1, span["length"]),
        )
        return transform(pieces, lambda piece: unescape(piece.cast("string")))

    return let(formatted.cast("binary"), cut)


def escape(text: Column) -> Column:
    """The text without any control string but the references that stand for them. `unescape` undoes it."""
    for control in CONTROL_STRINGS:
        text = replace(
            text, lit(control), lit(_to_char_reference(control[0]) + control[1:])
        )
    return text


def unescape(text: Column) -> Column:
    for character in reversed(dict.fromkeys(control[0] for control in CONTROL_STRINGS)):
        text = replace(text, lit(_to_char_reference(character)), lit(character))
    return text


def _to_char_reference(character: str) -> str:
    return f"&#{ord(character)};"

"""Chat formatting: conversations become training strings with a loss mask, reversibly.

A formatted conversation is a row of messages

    <|start|>ROLE<|text|>TEXT<|next|>TEXT<|end|>\\n

where adjacent turns of one role share a message and ``<|next|>`` keeps them
apart.  Control strings inside roles and texts are broken up by an escape
character, so a text can neither open nor close a message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>\n"
ESCAPE = "⁠"  # word joiner: invisible and rare, so ordinary texts stay as they are

# Strings that this or another common chat template gives a meaning to.
CONTROL_STRINGS = ("<|", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


def escape(text: Column) -> Column:
    """Break up control strings after their first character; ``unescape`` undoes it."""
    text = F.replace(text, F.lit(ESCAPE), F.lit(ESCAPE * 2))
    for control in CONTROL_STRINGS:
        text = F.replace(text, F.lit(control), F.lit(control[0] + ESCAPE + control[1:]))
    return text


def unescape(text: Column) -> Column:
    """Drop single escape characters and halve doubled ones."""
    return F.regexp_replace(text, f"{ESCAPE}({ESCAPE}?)", "$1")


def _merge(messages: Column, turn: Column) -> Column:
    """Add a turn to the last message when the role is the same, else open a message."""
    last = F.element_at(messages, -1)
    longer = F.struct(last["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts"))
    opened = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
    same = (F.size(messages) > 0) & (F.try_element_at(messages, F.lit(-1))["role"] == turn["role"])
    return F.when(same, F.concat(F.slice(messages, 1, F.size(messages) - 1), F.array(longer))).otherwise(
        F.concat(messages, F.array(opened))
    )


def _piece(text: Column, trained: Column) -> Column:
    return F.struct(text.alias("text"), trained.alias("trained"))


def _pieces(message: Column) -> Column:
    """A message as pieces of output, each marked as trained on or not."""
    off = F.lit(False)
    opening = F.concat(F.lit(START), escape(message["role"]), F.lit(TEXT))
    texts = F.transform(
        message["texts"],
        lambda text, i: F.array(
            _piece(F.when(i == 0, F.lit("")).otherwise(F.lit(NEXT)), off),
            _piece(escape(text), message["role"] == "assistant"),
        ),
    )
    return F.concat(F.array(_piece(opening, off)), F.flatten(texts), F.array(_piece(F.lit(END), off)))


def _add_span(state: Column, piece: Column) -> Column:
    end = state["at"] + F.length(piece["text"])
    span = F.array(F.struct(state["at"].alias("start"), end.alias("end")))
    spans = F.when(piece["trained"], F.concat(state["spans"], span)).otherwise(state["spans"])
    return F.struct(end.alias("at"), spans.alias("spans"))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans (start and end in characters).

    ``turns`` holds conv_id, turn, role and text; other columns are ignored.
    Turns are ordered by turn, then role and text, so ties have a fixed order
    and repeated rows stay repeated.  Null roles and texts count as empty, rows
    without a conv_id form one conversation of their own, and an empty table
    gives an empty result.  The loss covers the texts of role ``assistant`` only.
    """
    turn = F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    no_messages = F.array().cast("array<struct<role:string,texts:array<string>>>")
    no_spans = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select("conv_id", F.aggregate("turns", no_messages, _merge).alias("messages"))
        .select("conv_id", F.flatten(F.transform("messages", _pieces)).alias("pieces"))
        .select(
            "conv_id",
            F.array_join("pieces.text", "").alias("formatted"),
            F.aggregate("pieces", no_spans, _add_span, lambda s: s["spans"]).alias("loss_spans"),
        )
    )


def parse_chats(chats: DataFrame) -> DataFrame:
    """Read formatted conversations back: conv_id, turns (role and text), loss_text."""
    no_limit = -1

    def turns_of(message: Column) -> Column:
        body = F.substring_index(message, TEXT, -1)
        texts = F.split(F.left(body, F.length(body) - len(END)), r"<\|next\|>", no_limit)
        role = unescape(F.substring_index(message, TEXT, 1))
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    messages = F.filter(F.split("formatted", r"<\|start\|>", no_limit), lambda m: m != "")
    trained = F.transform(
        "loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"]))
    )
    return chats.select(
        "conv_id", F.flatten(F.transform(messages, turns_of)).alias("turns"), F.array_join(trained, "").alias("loss_text")
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and return checksums of what was read.

    Columns: conv_id, n_turns, turns_sha256 (role, line feed, text, line feed
    per turn), loss_chars, loss_sha256 (all text under the loss mask) and
    formatted_chars.
    """
    chats = format_chats(turns)
    # Both halves stay in one row: what is read back comes from the formatted string alone.
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    parsed = parse_chats(chats.select(F.struct("conv_id", F.length("formatted").alias("size")).alias("conv_id"), "formatted", "loss_spans"))
    return parsed.select(
        F.col("conv_id.conv_id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.col("conv_id.size").cast("long").alias("formatted_chars"),
    )

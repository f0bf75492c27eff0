"""Conversations as training text, and back.

A formatted conversation is a row of segments. Joined, they give the text;
the segments with ``trained`` set are what a model learns to write. Marks:

    <|im_start|>user<|im_sep|>first<|im_next|>second<|im_end|><|im_start|>assistant<|im_sep|>...<|im_end|>

Turns of one role in a row share a message. ``<|`` inside a text or role is
written ``<\\|``, and one more backslash is added where some stand there
already, so no text can pass for a mark and every text can be restored.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import unused

START, ROLE_END, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    """``text`` without anything that looks like a mark."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _messages(turns: Column) -> Column:
    """Sorted turns with neighbours of one role merged: ``role`` and ``texts``."""
    role = lambda i: F.get(turns, i)["role"]
    firsts = F.filter(F.sequence(F.lit(0), F.size(turns) - 1), lambda i: (i == 0) | (role(i) != role(i - 1)))

    def merged(firsts: Column) -> Column:
        def message(first: Column, at: Column) -> Column:
            after = F.coalesce(F.get(firsts, at + 1), F.size(turns))
            texts = F.transform(F.slice(turns, first + 1, after - first), lambda t: t["text"])
            return F.struct(role(first).alias("role"), texts.alias("texts"))

        return F.transform(firsts, message)

    return _bound(firsts, merged)


def _segments(message: Column, trained_role: str) -> Column:
    segment = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    opening = F.concat(F.lit(START), message["role"], F.lit(ROLE_END))
    texts = F.transform(
        message["texts"],
        lambda text, i: F.array(segment(F.when(i == 0, opening).otherwise(NEXT), F.lit(False)), segment(text, message["role"] == trained_role)),
    )
    return F.concat(F.flatten(texts), F.array(segment(F.lit(END), F.lit(False))))


def format_chats(
    df: DataFrame, trained_role: str = "assistant", id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Format every conversation.

    One row per value of the id column, null included: that column and
    ``segments``, an array of ``text`` and ``trained``. Turns stand in the
    order of the turn column, nulls first; ties are ordered by role and text,
    and repeated rows stay. Null roles and texts count as empty. Other columns
    are ignored, and an empty table gives no rows. A conversation is one value
    of a row, so it must fit Spark's two gigabytes.
    """
    part = lambda name: escaped(F.coalesce(F.col(name).cast("string"), F.lit("")))
    turn = F.struct(F.col(turn_col).alias("turn"), part(role_col).alias("role"), part(text_col).alias("text"))
    turns = df.groupBy(id_col).agg(F.sort_array(F.collect_list(turn)).alias(name := unused(df, "turns")))
    segments = _bound(F.col(name), lambda t: F.flatten(F.transform(_messages(t), lambda m: _segments(m, trained_role))))
    return turns.select(id_col, segments.alias("segments"))


def formatted_text(segments: Column) -> Column:
    """The text that a model reads."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column) -> Column:
    """What a model learns to write, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescaped(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns in a formatted text: an array of ``role`` and ``text``."""

    def turns(message: Column) -> Column:
        role, body = (F.split_part(message, F.lit(ROLE_END), F.lit(part)) for part in (1, 2))
        texts = F.split(F.regexp_replace(body, r"<\|im_end\|>$", ""), r"<\|im_next\|>")
        return F.transform(texts, lambda t: F.struct(unescaped(role).alias("role"), unescaped(t).alias("text")))

    messages = F.split(text, r"<\|im_start\|>")
    return F.flatten(F.transform(F.filter(messages, lambda m: m != ""), turns))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, read back from them."""
    read = chats.select(chats.columns[0], formatted_text(F.col("segments")).alias("formatted"), trained_text(F.col("segments")).alias("trained"))
    read = read.select("*", read_turns(F.col("formatted")).alias("turns"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    digest = lambda text: F.sha2(F.encode(text, "UTF-8"), 256)
    return read.select(
        chats.columns[0],
        F.size("turns").cast("long").alias("n_turns"),
        digest(F.array_join(lines, "")).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        digest(F.col("trained")).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )

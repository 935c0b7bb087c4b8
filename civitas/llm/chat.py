"""Chat training texts from conversation turns, with Spark expressions only.

A conversation becomes ``<|im_start|>role``, a line break, the texts, ``<|im_end|>`` and a
line break for each message. Neighbouring turns of one role share a message and are told
apart by ``<|turn|>``. Control strings inside texts are escaped, so turns can be read back
exactly and no text can pose as another turn. ``loss_spans`` lists the stretches that a
model should learn to write: the assistant's texts, without any mark-up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TURN, END = "<|im_start|>", "<|turn|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Double every backslash, and break up ``<|`` with one; see ``unescape``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("<\\n>"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<\\n>"), F.lit("\n")))


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row a conversation from ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``formatted`` and ``loss_spans`` (``start`` from 1 and ``length`` in
    characters of ``formatted``). Turns are ordered by number, equal numbers by role and
    text; repeated rows stay. Null roles and texts are empty. Rows without ``conv_id`` form
    one conversation. A conversation is collected in one row, as its text is in the end.
    """
    piece = F.struct("turn", _escape_role(F.coalesce("role", F.lit(""))).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(piece)).alias("turns"))
    opened = talks.select(
        "conv_id",
        F.expr(
            f"""transform(turns, (t, i) -> struct(
                if(i > 0 and turns[i - 1].role = t.role, '{TURN}', concat('{START}', t.role, '\\n')) as before,
                t.text as text,
                if(i + 1 < size(turns) and turns[i + 1].role = t.role, '', '{END}\\n') as after,
                t.role = '{learned_role}' as learned))"""
        ).alias("pieces"),
    )
    spans = F.expr(
        """aggregate(
            pieces,
            struct(1 as at, cast(array() as array<struct<start: int, length: int>>) as spans),
            (s, p) -> struct(
                s.at + length(p.before) + length(p.text) + length(p.after) as at,
                if(p.learned, concat(s.spans, array(struct(s.at + length(p.before) as start, length(p.text) as length))), s.spans) as spans),
            s -> s.spans)"""
    )
    text = F.array_join(F.transform("pieces", lambda p: F.concat(p["before"], p["text"], p["after"])), "")
    return opened.select("conv_id", text.alias("formatted"), spans.alias("loss_spans"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read turns and learned texts back from the output of ``format_conversations``.

    Returns ``conv_id``, ``formatted``, ``turns`` (array of ``role`` and ``text``) and ``learned`` (array of
    texts under ``loss_spans``), both unescaped.
    """
    # Nothing stands before the first message, so the first piece is always the empty one.
    messages = F.array_remove(F.split("formatted", rf"\Q{START}\E"), "")
    split = formatted.select("conv_id", "formatted", "loss_spans", messages.alias("messages"))

    def texts(message: Column) -> Column:
        role = F.substring_index(message, "\n", 1)
        body = F.substring(message, F.length(role) + 2, F.length(message) - F.length(role) - 2 - len(END))
        return F.transform(F.split(body, rf"\Q{TURN}\E"), lambda text: F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text")))

    learned = F.transform("loss_spans", lambda span: unescape(F.substring(F.col("formatted"), span["start"], span["length"])))
    return split.select("conv_id", "formatted", F.flatten(F.transform("messages", texts)).alias("turns"), learned.alias("learned"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and sum up both.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text of each turn, each
    followed by a line break), ``loss_chars``, ``loss_sha256`` and ``formatted_chars``.
    """
    formatted = format_conversations(turns)
    read = read_conversations(formatted)
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

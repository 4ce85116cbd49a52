"""Chat conversations as training text, with a grammar that reads the turns back.

A conversation is a row of turns, each ``<|start|>`` role ``<|text|>`` text ``<|end|>``.  Every turn is rendered,
parsed again and compared with its source.  Where the two differ, the text conflicts with the grammar (it holds
control strings or escapes of its own), so it is escaped; the whole conversation is then checked in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    """Text without any control string: ``\\`` before each backslash and inside each ``<|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """Inverse of :func:`escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit(TEXT), text, F.lit(END))


def parse_chat(formatted: Column) -> Column:
    """Turns of a rendered conversation as an array of ``role, text``."""
    pieces = F.filter(F.split(formatted, r"\Q" + END + r"\E"), lambda p: p.startswith(START))

    def turn(piece: Column) -> Column:
        role = F.substring_index(F.substring(piece, len(START) + 1, 1 << 30), TEXT, 1)
        text = F.substring(piece, F.length(role) + len(START) + len(TEXT) + 1, F.length(piece))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(pieces, turn)


def _written(turn: Column, always: bool) -> Column:
    """The turn's role and text as they are written, escaped where they would not be read back."""
    plain = F.struct(turn["role"].alias("role"), turn["text"].alias("text"))
    escaped = F.struct(escape(turn["role"]).alias("role"), escape(turn["text"]).alias("text"))
    return escaped if always else F.when(parse_chat(_render(turn["role"], turn["text"])) == F.array(plain), plain).otherwise(escaped)


def format_chats(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, formatted, segments, identical``.

    ``segments`` cuts ``formatted`` into pieces ``text, in_loss``; the texts of ``learn_role`` are under the loss
    mask.  ``identical`` says that parsing ``formatted`` gives back all turns.  Turns are in the order of
    ``turn_col``, nulls first, ties by role and text; null roles and texts are empty; repeated rows are turns of
    their own; turns with a null id form one conversation.  A conversation has to fit into memory as one text.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    chats = turns.groupBy(F.col(id_col).alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))

    def whole(written: str) -> Column:
        return F.array_join(F.transform(written, lambda w: _render(w["role"], w["text"])), "")

    chats = chats.withColumn("source", source).withColumn("written", F.transform("turns", lambda t: _written(t, always=False)))
    chats = chats.withColumn("written", F.when(parse_chat(whole("written")) == F.col("source"), F.col("written")).otherwise(F.transform("turns", lambda t: _written(t, always=True))))

    def segments(turn: Column, i: Column) -> Column:
        part = lambda text, learnt: F.struct(text.alias("text"), learnt.alias("in_loss"))
        return F.array(
            part(F.concat(F.lit(START), turn["role"], F.lit(TEXT)), F.lit(False)),
            part(turn["text"], F.get("source", i)["role"] == learn_role),
            part(F.lit(END), F.lit(False)),
        )

    return chats.select("conv_id", "source", F.flatten(F.transform("written", segments)).alias("segments")).select(
        "conv_id", F.array_join("segments.text", "").alias("formatted"), "segments", (parse_chat(F.array_join("segments.text", "")) == F.col("source")).alias("identical")
    )

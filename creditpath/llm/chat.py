"""Format conversations for training, with Spark expressions only.

A conversation is ``<|role|>text<|/|>`` for each speaker's turn. Neighbouring turns of one
role form one block, ``<|role|>first<|&|>second<|/|>``. Role names are percent-encoded. In
texts, a backslash is doubled, and one is put into everything that reads like a control
string, here or in the other common template ([INST], </s>), so no text can end its own
turn and all of it can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEXT, END = "<|&|>", "<|/|>"
LEARNED = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), r"(<(?=\||/s>)|\[(?=/?INST\]))", r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|/I])", "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation: conv_id, formatted, and ``segments``.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored. The segments
    joined are the formatted text; training counts loss on those marked ``loss``, the
    texts of assistant turns. Turns go by number, then role and text; those without a
    number come first. Null texts and roles are empty, repeated rows are repeated turns,
    and turns without a conversation form one. An empty table gives an empty one.
    A conversation is one row, so it must fit into memory.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(own: Column, place: Column) -> Column:
        before = F.try_element_at("turns", F.when(place > 0, place).otherwise(F.lit(None).cast("int")))["role"]
        start = F.concat(F.lit("<|"), F.url_encode(own["role"]), F.lit("|>"))
        mark = F.when(before.isNull(), start).when(before == own["role"], F.lit(NEXT)).otherwise(F.concat(F.lit(END), start))
        return F.array(F.struct(mark.alias("text"), F.lit(False).alias("loss")), F.struct(escaped(own["text"]).alias("text"), (own["role"] == LEARNED).alias("loss")))

    end = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    rows = rows.select("conv_id", F.concat(F.flatten(F.transform("turns", segments)), end).alias("segments"))
    return rows.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    blocks = F.split(formatted, r"<\|/\|>")

    def turns(block: Column) -> Column:
        role = F.url_decode(F.substr(F.substring_index(block, "|>", 1), F.lit(3)))
        texts = F.split(F.substr(block, F.instr(block, "|>") + 2), r"<\|&\|>")
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescaped(text).alias("text")))

    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns))


def conversation_digest(turns: DataFrame) -> DataFrame:
    """What a reader gets back from each formatted conversation, as counts and hashes."""
    rows = format_conversations(turns).withColumn("turns", read_turns(F.col("formatted")))
    learned = unescaped(F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"]), ""))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

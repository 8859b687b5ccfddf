"""Format conversations as training examples, one for each assistant turn.

An example holds all turns up to its target, and only the target's text is trained on.
The template's control strings never occur inside a text: a backslash is put into any
that a text contains, as well as into those of other common chat formats, and
`unescape` takes it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
ASSISTANT = "assistant"
#: What follows `<` or `[` in a control string of this or another common chat format.
_CONTROL = r"(?=\||/?s>|</?SYS>>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2")


def chat_examples(conversations: DataFrame) -> DataFrame:
    """(conv_id, example, formatted, loss_start, loss_chars) from rows by turn.

    `example` counts from 0 in each conversation. `formatted` is the text of all turns
    up to the target. `loss_start` (from 0) and `loss_chars` are the code points of it
    to train on: the target's text as written there, escapes included. Turns after the
    last assistant turn, or a conversation without one, come as a last example with
    nothing to train on, so the last example always holds the whole conversation.

    Turns go by `turn`, nulls first, ties by role and text; repeated rows are repeated
    turns. A null role or text is an empty one. Rows with a null conv_id form one
    conversation. Other columns are ignored. The examples of a conversation repeat its
    beginning, so their size grows with the square of its length; a single conversation
    must fit into a task's memory.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    written = F.transform(
        F.array_sort("turns"),
        lambda t: F.struct(
            t["role"].alias("role"),
            F.concat(F.lit(TURN), escape(t["role"]), F.lit(SAYS), escape(t["text"]), F.lit(END)).alias("piece"),
            F.length(escape(t["text"])).alias("chars"),
        ),
    )
    size = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), size), lambda i: (F.get("turns", i - 1)["role"] == ASSISTANT) | (i == size))
    whole = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("end")), lambda t: t["piece"]), "")
    target = F.get("turns", F.col("end") - 1)
    return (
        conversations.groupBy("conv_id")
        .agg(F.collect_list(turn).alias("turns"))
        .select("conv_id", written.alias("turns"))
        .select("conv_id", "turns", F.posexplode(ends).alias("example", "end"))
        .select("conv_id", "example", whole.alias("formatted"), target.alias("target"))
        .select(
            "conv_id",
            "example",
            "formatted",
            F.when(F.col("target.role") == ASSISTANT, F.length("formatted") - len(END) - F.col("target.chars"))
            .otherwise(F.length("formatted"))
            .alias("loss_start"),
            F.when(F.col("target.role") == ASSISTANT, F.col("target.chars")).otherwise(0).alias("loss_chars"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of (role, text)."""
    pieces = F.split(formatted, r"<\|end\|>")
    return F.transform(
        F.slice(pieces, F.lit(1), F.size(pieces) - 1),
        lambda piece: F.struct(
            unescape(F.substring_index(F.substring(piece, len(TURN) + 1, 2**31 - 1), SAYS, 1)).alias("role"),
            unescape(F.substring_index(piece, SAYS, -1)).alias("text"),
        ),
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """One row per conversation that sums up its examples, read back from their text.

    turns_sha256 covers role and text of every turn, each followed by a line feed;
    loss_sha256 covers the unescaped text under the loss masks, in order;
    formatted_chars counts the code points of all examples.
    """
    reply = unescape(F.col("formatted").substr(F.col("loss_start") + 1, F.col("loss_chars")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join(F.transform(F.array_sort("replies"), lambda r: r["reply"]), "")
    return (
        examples.groupBy("conv_id")
        .agg(
            F.max(F.struct("example", "formatted"))["formatted"].alias("formatted"),
            F.collect_list(F.struct("example", reply.alias("reply"))).alias("replies"),
            F.sum(F.length("formatted").cast("long")).alias("formatted_chars"),
            F.count("*").alias("n_examples"),
        )
        .select("conv_id", read_turns(F.col("formatted")).alias("turns"), loss.alias("loss"), "formatted_chars", "n_examples")
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            "formatted_chars",
            "n_examples",
        )
    )

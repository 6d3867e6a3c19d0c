"""Chat training examples by prefix and target, with DataFrame operations only.

Every assistant turn becomes an example of its own: all turns before it are context, and
only its reply is under the loss mask. Turns stand between markers; a marker spelt out in a
text is escaped so that it can't open or close a turn, and escaping can be undone exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Put a backslash after each ``<`` that stands before ``|`` or a backslash."""
    return F.regexp_replace(text, r"<([|\\])", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\([|\\])", r"<$1")


def header(role: Column) -> Column:
    """The marker and the role on one line; a line break in a role is written ``<\\`` and ``n``."""
    return F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit("<\\n")), F.lit("\n"))


def training_examples(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per assistant turn: ``formatted`` text and the span of its reply under the loss mask.

    ``turns`` has a conversation id, ``turn``, ``role`` and ``text``. Turns are ordered by
    ``turn``, equal ones by role and text, null first; a null text or role counts as empty.
    ``loss_start`` and ``loss_end`` are code point positions, end exclusive. Turns after the last
    assistant turn would appear in no example, so they come in one more, whose mask is empty
    (``loss_start`` is null). ``target`` is the reply's place in the conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"))
    talks = turns.groupBy(conversation).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    places = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (F.get("turns", i - 1)["role"] == "assistant") | (i == F.size("turns")))
    # A row per target comes first: only then is its context written out, so no row holds them all.
    rows = talks.select(conversation, "turns", F.explode(places).alias("target"))
    last = F.get("turns", F.col("target") - 1)
    replies = last["role"] == "assistant"
    written = F.transform(F.slice("turns", 1, F.col("target") - 1), lambda t: F.concat(header(t["role"]), t["text"], F.lit(END)))
    context = F.concat(F.array_join(written, ""), header(last["role"]))
    return (rows.select(conversation, "target", last["text"].alias("reply"), replies.alias("replies"), context.alias("context"))
            .select(conversation, "target", F.concat("context", "reply", F.lit(END)).alias("formatted"),
                    F.when(F.col("replies"), F.length("context")).alias("loss_start"),
                    F.when(F.col("replies"), F.length("context") + F.length("reply")).alias("loss_end")))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns that a formatted text holds, as an array."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda p: p != "")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(END))
        return F.struct(unescape(F.replace(role, F.lit("<\\n"), F.lit("\n"))).alias("role"), unescape(body).alias("text"))

    return F.transform(parts, turn)


def conversation_digests(examples: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Per conversation, what can be read back from its examples: turns, trainable text and size."""
    reply = F.when(F.col("loss_start").isNotNull(), unescape(
        F.substring("formatted", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))))
    found = examples.groupBy(conversation).agg(
        F.max_by("formatted", "target").alias("whole"),
        F.array_sort(F.collect_list(F.when(reply.isNotNull(), F.struct("target", reply.alias("text"))))).alias("replies"),
        F.sum(F.length("formatted")).alias("formatted_chars"))
    found = found.select(conversation, read_turns(F.col("whole")).alias("turns"),
                         F.array_join("replies.text", "").alias("loss"), "formatted_chars")
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return found.select(conversation, F.size("turns").cast("bigint").alias("n_turns"),
                        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                        "formatted_chars")

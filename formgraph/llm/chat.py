"""Turn conversations into training examples and read them back.

Every assistant turn becomes an example of its own: all turns before it are the
context, and only the reply counts for the loss. A conversation that doesn't end
with a reply gives one more example, which holds all of its turns and nothing
to learn, so that no turn is lost.

A turn is written as ``<turn ROLE>TEXT</turn>`` and a line break. Texts may hold
anything, these marks included: backslashes are doubled and a backslash is put
behind the ``<`` of each mark, which undoes itself without doubt.

As the method repeats the context in every example, the output of one
conversation grows with the square of its turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
CLOSING = "</turn>\n"


def escape(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(doubled, F.lit("<turn"), F.lit("<\\turn")), F.lit("</turn"), F.lit("<\\/turn"))


def unescape(text: Column) -> Column:
    opened = F.replace(F.replace(text, F.lit("<\\turn"), F.lit("<turn")), F.lit("<\\/turn"), F.lit("</turn"))
    return F.replace(opened, F.lit("\\\\"), F.lit("\\"))


def escape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit(">"), F.lit("%3E"))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%3E"), F.lit(">")), F.lit("%25"), F.lit("%"))


def training_examples(conversations: DataFrame) -> DataFrame:
    """One row per example: conv_id, example (from 1), text, loss_start and loss_end.

    ``conversations`` has conv_id, turn, role and text; other columns are
    ignored. Turns are ordered by number, those without one first; repeated
    rows and turns with equal numbers all stay, ordered by role and text. Null
    roles and texts are empty. The loss covers the code points from loss_start
    up to loss_end, which are equal where nothing is to be learnt.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), text.alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    # array_sort puts whole structs in order, nulls first.
    written = turns.select("conv_id", F.transform("turns", lambda t: F.struct(
        (t["role"] == ASSISTANT).alias("reply"),
        F.concat(F.lit("<turn "), escape_role(t["role"]), F.lit(">")).alias("head"),
        escape(t["text"]).alias("body"))).alias("turns"))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: F.get("turns", i - 1)["reply"] | (i == F.size("turns")))
    examples = written.select("conv_id", "turns", F.posexplode(ends).alias("example", "until"))
    target = F.get("turns", F.col("until") - 1)
    before = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("until") - 1), lambda t: F.concat(t["head"], t["body"], F.lit(CLOSING))), "")
    examples = examples.select("conv_id", (F.col("example") + 1).alias("example"), target.alias("target"), F.concat(before, target["head"]).alias("context"))
    start = F.char_length("context")
    return examples.select(
        "conv_id", "example", F.concat("context", "target.body", F.lit(CLOSING)).alias("text"), start.alias("loss_start"),
        (start + F.when(F.col("target.reply"), F.char_length("target.body")).otherwise(0)).alias("loss_end"))


def read_turns(text: Column) -> Column:
    """The turns of an example as an array of (role, text)."""
    parts = F.filter(F.split(text, CLOSING), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescape_role(F.substr(p, F.lit(7), F.locate(">", p) - 7)).alias("role"),
        unescape(F.substr(p, F.locate(">", p) + 1)).alias("text")))


def loss_text(examples: DataFrame) -> Column:
    """The text that an example teaches."""
    return unescape(F.substr(examples["text"], examples["loss_start"] + 1, examples["loss_end"] - examples["loss_start"]))

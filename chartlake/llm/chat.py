"""Format conversations for training with Spark's own expressions.

A conversation's turns are sorted, neighbouring turns of one role are merged into a block,
and the blocks are written as

    <|turn|>role<|says|>text<|and|>text of the next merged turn<|end|>

Control strings inside roles and texts, those of this template and of other common ones,
get a backslash after their first character; one that has backslashes already gets one
more, so the escape can be undone exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, SAYS, AND, END = "<|turn|>", "<|says|>", "<|and|>", "<|end|>"
#: What follows the first character of a control string: this template's, </s>, <s>, [INST], [/INST].
_REST = r"(\||/?s>|/?INST\])"


def escape(text):
    """A text without live control strings; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), rf"([<\[])(\\*){_REST}", r"$1\\$2$3")


def unescape(text):
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_REST}", "$1$2$3")


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation with its formatted text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are in the order of ``turn``, then role and text, nulls first; repeated rows are
    repeated turns.  Null roles and texts are empty.  A row without a conversation id is a
    conversation of its own kind of turn, so such rows never gather in one place.

    Output: ``conv_id``, ``formatted`` (the whole text) and ``segments``, the same text cut
    where the loss mask changes: an array of ``text`` and ``learned``, which is true for the
    texts of ``learned_role`` and false for all else.
    """
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text"))
    one = turns.select("conv_id", alone.alias("alone"), F.struct("turn", "role", "text").alias("t"))
    sorted_turns = one.groupBy("conv_id", "alone").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    # Cut between neighbours of different roles; every turn knows whether it opens or closes a block.
    def piece(turns):
        def of(turn, i):
            role = lambda at: F.coalesce(F.get(turns, at)["role"], F.lit(""))
            opens = (i == 0) | (role(i - 1) != role(i))
            closes = (i == F.size(turns) - 1) | (role(i + 1) != role(i))
            learned = role(i) == learned_role
            return F.array(
                F.struct(F.when(opens, F.concat(F.lit(TURN), escape(turn["role"]), F.lit(SAYS))).otherwise(AND).alias("text"),
                         F.lit(False).alias("learned")),
                F.struct(escape(turn["text"]).alias("text"), learned.alias("learned")),
                F.struct(F.when(closes, END).otherwise("").alias("text"), F.lit(False).alias("learned")))
        return F.flatten(F.transform(turns, of))

    cut = sorted_turns.select("conv_id", piece(F.col("turns")).alias("segments"))
    return cut.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def read_turns(formatted):
    """The roles and texts in a formatted conversation, as an array of structs, one per turn."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>"), lambda b: b != "")

    def turns(block):
        head = F.split(block, r"<\|says\|>", 2)
        role = unescape(F.substring(F.get(head, 0), len(TURN) + 1, 1 << 30))
        return F.transform(F.split(F.get(head, 1), r"<\|and\|>"),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))
    return F.flatten(F.transform(blocks, turns))

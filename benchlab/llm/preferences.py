"""Format pairs of conversations for preference training, with DataFrame functions only.

A chosen and a rejected conversation usually share their first turns. These are
rendered once, as the prompt; what follows becomes two completions. Each
completion comes with a mask: the spans of characters that the model is to
learn, which are the assistant's texts and their end marks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def conversations(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation: (key, turns), an array of (turn, role, text) in order.

    Exact copies of a turn count once. Turns without a role and text are left
    out, as are rows with a null key; a missing role is ``user``, a missing text empty.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (turns.where(F.col(key).isNotNull() & (F.col("role").isNotNull() | F.col("text").isNotNull()))
            .groupBy(key).agg(F.sort_array(F.collect_set(row)).alias("turns")))


def _opening(turn: Column) -> Column:
    return F.concat(F.lit(START), turn["role"], F.lit("\n"))


def _content(turn: Column) -> Column:
    """A turn's text and end mark; marks inside the text lose their bars."""
    return F.concat(F.regexp_replace(turn["text"], r"<\|(im_start|im_end)\|>", "<$1>"), F.lit(END))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_opening(t), _content(t), F.lit("\n"))), "")


def _mask(turns: Column) -> Column:
    """Spans (start, length) of the learned characters in the rendered turns."""
    lengths = F.transform(turns, lambda t: F.struct(
        F.char_length(_opening(t)).alias("before"), F.char_length(_content(t)).alias("size"),
        (t["role"] == LEARNED_ROLE).alias("learned")))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(state: Column, x: Column) -> Column:
        span = F.struct((state["at"] + x["before"]).alias("start"), x["size"].alias("length"))
        return F.struct((state["at"] + x["before"] + x["size"] + 1).alias("at"),
                        F.when(x["learned"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))
    return F.aggregate(lengths, empty, add, lambda state: state["spans"])


def preference_pairs(chosen: DataFrame, rejected: DataFrame, key: str = "conv_id") -> DataFrame:
    """Pair up chosen and rejected conversations that have the same key.

    Both tables hold one row per turn: (key, turn, role, text). Returns (key,
    n_common, prompt, chosen, chosen_mask, rejected, rejected_mask). Turns are
    common if role and text agree from the first turn on; turn numbers only give
    the order. If one conversation is the other's beginning, its completion is
    empty. Keys found on one side only give no row, and neither do pairs that
    don't differ, since they express no preference. Other columns are ignored.
    """
    both = conversations(chosen, key).withColumnRenamed("turns", "a").join(
        conversations(rejected, key).withColumnRenamed("turns", "b"), key)
    same = F.zip_with("a", "b", lambda x, y: F.coalesce((x["role"] == y["role"]) & (x["text"] == y["text"]), F.lit(False)))
    # The first turn that differs ends the prefix; without one, the arrays have the same turns.
    first = F.array_position(same, F.lit(False))
    counted = both.withColumn("n_common", F.when(first == 0, F.size("a")).otherwise(first - 1).cast("int")).where(first > 0)

    def rest(side: str) -> Column:
        return F.slice(side, F.col("n_common") + 1, F.greatest(F.lit(0), F.size(side) - F.col("n_common")))

    return counted.select(key, "n_common", _rendered(F.slice("a", F.lit(1), F.col("n_common"))).alias("prompt"),
                          _rendered(rest("a")).alias("chosen"), _mask(rest("a")).alias("chosen_mask"),
                          _rendered(rest("b")).alias("rejected"), _mask(rest("b")).alias("rejected_mask"))

"""Chat logs that were saved turn by turn, reduced to whole conversations and written out as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.text import saved

START, END = "<|im_start|>", "<|im_end|>"


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``(conv_id, place, n_turns, h1, h2)``: for each turn a 128-bit hash of the conversation up to it.

    The hash rolls on by exclusive-or with that of the next turn's place, role and text, so it is one
    running window over each conversation. Exact repeats of a turn's row count once.
    """
    log = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    row = F.struct("turn", "role", "text")
    rows = turns.select("conv_id", "turn", "role", "text").withColumn("repeated", F.coalesce(F.lag(row).over(log).eqNullSafe(row), F.lit(False)))
    rows = rows.where("not repeated").withColumn("place", F.row_number().over(log))
    parts = ["place", F.col("role").isNull(), "role", F.col("text").isNull(), "text"]
    running = log.rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(
        "conv_id",
        "place",
        F.lead("place").over(log).isNull().alias("last"),
        F.bit_xor(F.xxhash64(*parts)).over(running).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit("second"), *parts)).over(running).alias("h2"),
    )


def whole_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, n_turns)`` of the conversations that no other one continues.

    A conversation goes if it is the beginning of a longer one; of equal ones that with the smallest id stays.
    """
    hashes = saved(prefix_hashes(turns), "turn-hashes")
    ends = hashes.where("last").groupBy("h1", "h2").agg(F.min("conv_id").alias("conv_id"), F.first("place").alias("n_turns"))
    continued = hashes.where("not last").select("h1", "h2").distinct()
    return ends.join(continued, ["h1", "h2"], "left_anti").select("conv_id", "n_turns")


def rendered(turn: Column) -> Column:
    """A turn between its markers; markers inside its role or text, and line ends inside its role, are
    broken up so that they can't pass for real ones."""
    role, text = (
        F.replace(F.coalesce(turn[name], F.lit(empty)), F.lit("<|im_"), F.lit("<| im_")) for name, empty in (("role", "unknown"), ("text", ""))
    )
    return F.concat(F.lit(START), F.replace(role, F.lit("\n"), F.lit(" ")), F.lit("\n"), text, F.lit(END + "\n"))


def format_chats(turns: DataFrame) -> DataFrame:
    """Return ``(conv_id, n_turns, text)``: every whole conversation as one training text.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``, a row for each turn. Logs
    written after every turn hold each conversation many times, each time a little longer; only the last
    state stays (see ``whole_conversations``). Turns are ordered by number, then role and text, nulls first;
    exact repeats of a row count once. A null role reads "unknown", a null text is empty.
    Rows without a conversation id form one conversation.
    """
    kept = saved(whole_conversations(turns), "whole-conversations")
    ids = kept.select(F.col("conv_id").alias("kept_id"), "n_turns")
    rows = turns.select("conv_id", F.struct("turn", "role", "text").alias("said"))
    rows = rows.join(ids, F.col("conv_id").eqNullSafe(F.col("kept_id")))
    said = F.sort_array(F.collect_set("said"))
    return rows.groupBy("conv_id", "n_turns").agg(F.array_join(F.transform(said, rendered), "").alias("text"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every whole conversation of the chat log as one training text."""
    return format_chats(spark.read.parquet(f"{data_dir}/conversations.parquet"))

"""Chat formatting: collapse logged snapshots of growing conversations, then render what is left.

A chat log often holds a conversation again after every turn. A rolling hash over the turns
names each beginning of a conversation, so one that equals the beginning of a longer one is
found by a join of hashes and left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def plain_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) of every distinct turn; a null role is `unknown` and a null text empty."""
    return conversations.filter("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).distinct()


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns) of the conversations that no other one continues; of equal ones the smallest id.

    `turns` come from `plain_turns`. They count by their order, not their number.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "said")
    said = turns.select("conv_id", "turn", F.xxhash64("role", "text").alias("said"), F.hash("text", "role").alias("check"))
    placed = said.withColumn("n_turns", F.row_number().over(in_order))
    rolling = [F.bit_xor(F.xxhash64("n_turns", part)).over(in_order).alias(name)
               for part, name in (("said", "start"), ("check", "start_check"))]
    starts = placed.select("conv_id", "n_turns", *rolling, (F.count("*").over(Window.partitionBy("conv_id")) == F.col("n_turns")).alias("whole"))
    key = ["n_turns", "start", "start_check"]
    whole = starts.filter("whole").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    continued = starts.filter("not whole").select(*key).distinct()
    return whole.join(continued, key, "left_anti").select("conv_id", "n_turns")


def render(role: Column, text: Column) -> Column:
    """One turn as a training text shows it."""
    return F.concat(F.lit("<|"), role, F.lit("|>\n"), text, F.lit("\n"))


def format_chats(conversations: DataFrame) -> DataFrame:
    """(conv_id, n_turns, text) of every maximal conversation, its turns rendered in order.

    Repeated rows count once. Rows without a conversation id are left out. A null role is shown
    as `unknown`, a null text as an empty one, and turns without a number come first.
    """
    turns = plain_turns(conversations)
    order = F.struct("turn", F.xxhash64("role", "text").alias("said"), render(F.col("role"), F.col("text")).alias("shown"))
    return (turns.join(maximal_conversations(turns), "conv_id").groupBy("conv_id", "n_turns")
            .agg(F.array_join(F.sort_array(F.collect_list(order)).getField("shown"), "").alias("text")))


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The logged conversations that no longer one repeats, as training texts."""
    return format_chats(spark.read.parquet(f"{tables_dir}/conversations.parquet"))

"""Help-desk chats: assemble turns into ordered conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def conversations(chats: DataFrame) -> DataFrame:
    """One row per chat: its messages in order, their count and the last role.

    Exact repeated rows count once. Turns are ordered by turn number, then
    send time, then content with nulls first; roles are lower-cased. A chat
    is waiting for a reply when its last message is from the user.
    """
    rows = chats.select("chat_id", "turn", "role", "content", "sent_at").dropDuplicates()
    key = F.struct(F.col("turn").alias("t"), F.col("sent_at").alias("s"),
                   F.col("content").isNotNull().alias("c0"), F.col("content").alias("c"),
                   F.lower("role").alias("role"))
    grouped = (rows.groupBy("chat_id")
               .agg(F.array_sort(F.collect_list(key)).alias("__m")))
    messages = F.transform("__m", lambda m: F.struct(m["role"].alias("role"), m["c"].alias("content")))
    out = grouped.select("chat_id", messages.alias("messages"))
    last = F.element_at("messages", -1)["role"]
    return out.select("chat_id", "messages", F.size("messages").cast("int").alias("n_turns"),
                      last.alias("last_role"), (last == "user").alias("needs_reply"))

"""Communities of people who share group chats, by labels passed between chats and members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.session import new_run_dir, scratch_dir, written

SHARES = 16
"""Tasks that the members of one chat are dealt to when they hear its label."""


def communities(members: DataFrame, rounds: int = 10) -> DataFrame:
    """The community of every user, their number of chats and the community's size.

    Everybody starts in a community of their own. In each round every chat
    takes the community that most of its members are in, the smallest of
    several; then every user takes the one that most of their chats took, of
    several that of the chat with the fewest members, then the smallest. It
    ends when nobody moves, or after ``rounds``.

    Users never meet in pairs, so a chat costs its number of members. Each
    round is written down, which keeps plans short and survives lost executors.
    """
    spark = members.sparkSession
    with scratch_dir(spark, "communities") as folder:
        joined = members.select("user_id", "chat_id", F.pmod(F.xxhash64("user_id"), F.lit(SHARES)).alias("share")).distinct()
        joined = written(joined, f"{folder}/members")
        people = written(joined.groupBy("user_id").agg(F.count(F.lit(1)).alias("chats"), F.col("user_id").alias("community")), f"{folder}/0")
        for n in range(1, rounds + 1):
            moved = written(_round(joined, people), f"{folder}/{n}")
            people = moved.drop("moved")
            if moved.where("moved").isEmpty():
                break
        sizes = people.groupBy("community").agg(F.count(F.lit(1)).alias("members"))
        return written(people.join(sizes, "community").select("user_id", "community", "chats", "members"), new_run_dir(spark, "communities"))


def _round(joined: DataFrame, people: DataFrame) -> DataFrame:
    votes = joined.join(people, "user_id").groupBy("chat_id", "community").agg(F.count(F.lit(1)).alias("n"))
    taken = votes.groupBy("chat_id").agg(F.min_by("community", F.struct(-F.col("n"), "community")).alias("taken"), F.sum("n").alias("size"))
    heard = joined.join(taken.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long")))), ["chat_id", "share"])
    choices = heard.groupBy("user_id", "taken").agg(F.count(F.lit(1)).alias("n"), F.min("size").alias("size"))
    chosen = choices.groupBy("user_id").agg(F.min_by("taken", F.struct(-F.col("n"), "size", "taken")).alias("next"))
    return people.join(chosen, "user_id").select("user_id", "chats", F.col("next").alias("community"), (F.col("next") != F.col("community")).alias("moved"))

"""Conversations from messages that quote each other.

Quoted lines (``>``, ``> >`` and so on) are told from a message's own by their level. The whole
quoted block is looked up, by a hash of its normalised text, among earlier messages with their own
quotes, then without them; the latest match is the message replied to. If there is none, single
lines are looked up, and rare lines count more. Deeper levels serve where the first finds nothing.
Conversations are the connected messages in order, without their quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkelt.llm.common import stored
from sparkelt.llm.components import components

_MARKS = r"^((?:[ \t]*>)+)"


def quote_levels(text: Column) -> Column:
    """An array of ``level`` (0: own) and ``line`` without quote marks for every line."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), "[^>]", "")).alias("level"),
        F.regexp_replace(line, _MARKS + " ?", "").alias("line")))


def _introduces(line: Column) -> Column:
    return line.rlike(r"(?i)^(on\b.*)?\bwrote:\s*$")


def own_text(lines: Column) -> Column:
    """A message without quotes and without the lines that introduce them."""
    own = F.filter(lines, lambda item: (item["level"] == 0) & ~_introduces(item["line"]))
    return F.trim(F.array_join(F.transform(own, lambda item: item["line"]), "\n"))


def _plain(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(line), r"[\s\p{Punct}]+", " "))


def _block(passages: Column, first: Column, last: Column) -> Column:
    """A hash of the lines from one level to another, with their levels counted from the first."""
    some = F.filter(passages, lambda item: item["level"].between(first, last))
    return F.xxhash64(F.transform(some, lambda item: F.struct((item["level"] - first).alias("level"), item["passage"])))


def _latest(asked: DataFrame, originals: DataFrame, key: str) -> DataFrame:
    """``asked`` with ``original``: the latest earlier message of the mailbox with the same key.
    Every row is read once, however many messages share a key."""
    both = asked.withColumn("original", F.lit(None).cast(originals.schema["original"].dataType)).unionByName(originals, allowMissingColumns=True)
    earlier = Window.partitionBy("mailbox", key).orderBy("sent").rangeBetween(Window.unboundedPreceding, -1)
    return both.withColumn("found", F.max("original").over(earlier)).where("id is not null and found is not null").drop("original").withColumnRenamed("found", "original")


def _replies(parsed: DataFrame, common: int) -> DataFrame:
    """``id`` of each reply and ``first``, the message it answers."""
    dated = parsed.where("mailbox is not null and sent is not null")
    original = F.struct("sent", "role", "message", "id").alias("original")
    deepest = F.coalesce(F.array_max(F.transform("passages", lambda item: item["level"])), F.lit(0))
    blocks = F.transform(F.sequence(F.lit(0), deepest), lambda last: _block(F.col("passages"), F.lit(0), last))
    originals = dated.where(F.size("passages") > 0).select("mailbox", "sent", original, F.explode(F.array_distinct(blocks)).alias("block"))
    levels = F.filter(F.sequence(F.lit(1), deepest), lambda level: F.exists("passages", lambda item: item["level"] >= level))
    whole = F.transform(levels, lambda level: F.struct(level.alias("level"), F.lit(0).alias("way"), _block(F.col("passages"), level, deepest).alias("block")))
    filled = F.filter(levels, lambda level: (level < deepest) & F.exists("passages", lambda item: item["level"] == level))
    alone = F.transform(filled, lambda level: F.struct(level.alias("level"), F.lit(1).alias("way"), _block(F.col("passages"), level, level).alias("block")))
    asked = dated.where(deepest > 0).select("id", "mailbox", "sent", F.inline(F.concat(whole, alone)))
    columns = ["id", "level", "way", "score", "original"]
    matches = stored(_latest(asked, originals, "block").withColumn("score", F.lit(0).cast("long")).select(columns), "conversations")

    open_replies = dated.where(deepest > 0).join(matches.where("level = 1").select("id").distinct(), "id", "left_anti")
    lines = open_replies.select("id", "mailbox", "sent", F.inline("passages")).where("level > 0")
    wanted = lines.select("mailbox", "passage").distinct()
    own = (dated.select("mailbox", "sent", original, F.explode(F.array_distinct(F.transform(
        F.filter("passages", lambda item: item["level"] == 0), lambda item: item["passage"]))).alias("passage"))
        .join(wanted, ["mailbox", "passage"], "left_semi"))
    spread = stored(own.groupBy("mailbox", "passage").agg(F.count("*").alias("n")), "conversations")
    asked = stored(lines.join(spread, ["mailbox", "passage"]), "conversations")
    rare = own.join(spread.where(F.col("n") <= common).drop("n"), ["mailbox", "passage"], "left_semi").withColumnRenamed("sent", "written")
    votes = (asked.where(F.col("n") <= common).join(rare, ["mailbox", "passage"]).where("written < sent").drop("written")
             .unionByName(_latest(asked.where(F.col("n") > common), own.join(spread.where(F.col("n") > common).drop("n"), ["mailbox", "passage"], "left_semi"), "passage")))
    scored = votes.groupBy("id", "level", "original").agg(F.sum(F.floor(F.col("size") * 1000000 / F.col("n"))).alias("score")).withColumn("way", F.lit(2))
    best = F.max(F.struct((-F.col("level")).alias("level"), (-F.col("way")).alias("way"), "score", "original"))
    return matches.unionByName(scored.select(columns)).groupBy("id").agg(best.alias("best")).select("id", F.col("best.original").alias("first"))


def build_conversations(messages: DataFrame, common: int = 100) -> DataFrame:
    """One row for each message, with ``mailbox``, ``conversation`` (the ``sent`` value of its first
    message), ``position`` in it (from 0; a reply always follows what it answers), ``reply_to`` (the
    ``sent`` value of the message replied to, or null), ``role``, and ``text`` without quotes.
    As several messages can have one ``sent`` value, hashes name them without doubt: ``message``,
    ``first_message`` (of the conversation) and ``replied_message``.

    ``messages`` has ``mailbox`` (links stay within one), ``sent`` (a long that orders the messages
    of a mailbox; role and hash order those with equal values), ``role`` and ``text``. A single
    line that more than ``common`` messages of a mailbox have speaks for the latest earlier one of
    them only, any other line for all earlier ones. Null texts count as empty; messages without a
    known quote, mailbox or ``sent`` start a conversation; only rows that are equal in all four
    columns are taken once.
    """
    lines = quote_levels(F.col("text"))
    name = F.xxhash64("mailbox", "sent", "role", F.coalesce("text", F.lit("")), F.col("mailbox").isNull(), F.col("sent").isNull())
    shown = F.filter(lines, lambda item: (F.trim(item["line"]) != "") & ~_introduces(item["line"]))
    passages = F.transform(shown, lambda item: F.struct(
        item["level"].alias("level"), F.xxhash64(_plain(item["line"])).alias("passage"), F.length(item["line"]).alias("size")))
    parsed = stored(messages.select("mailbox", "sent", "role", "text").distinct().select(
        F.monotonically_increasing_id().alias("id"), name.alias("message"), "mailbox", "sent", "role",
        own_text(lines).alias("text"), passages.alias("passages")), "conversations")
    replies = stored(_replies(parsed, common), "conversations")
    threads = components(replies.select(F.col("id").alias("a"), F.col("first.id").alias("b")))
    placed = (parsed.drop("passages")
              .join(threads, "id", "left").join(replies, "id", "left").withColumn("thread", F.coalesce("root", "id")))
    order = Window.partitionBy("thread").orderBy("sent", "role", "message")
    return placed.select("mailbox", F.first("sent").over(order).alias("conversation"), (F.row_number().over(order) - 1).alias("position"),
                         "sent", F.col("first.sent").alias("reply_to"), "role", "text", "message",
                         F.first("message").over(order).alias("first_message"), F.col("first.message").alias("replied_message"))

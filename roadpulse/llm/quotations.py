"""Conversations from messages that quote each other.

Messages carry no reply links, only quotes: lines that begin with one `>` for
each level. Each message's own passages (lines between blank or quoted lines)
are hashed in a normal form, and so are the passages it quotes, which its sender
took from the message being answered. Joining the two links a reply to its
original. Deeper levels repeat older links; they tell messages with the same
words apart, and keep a conversation together where the answered message is
missing or empty.

Everything is DataFrame expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.session import reuse


def quote_lines(text: Column) -> Column:
    """Lines as (level, line): how many `>` a line begins with, and what follows them."""
    marks = lambda line: F.regexp_extract(line, r"^((?:\s*>)*)", 1)
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n"), lambda line: F.struct((F.length(marks(line)) - F.length(F.translate(marks(line), ">", ""))).alias("level"), F.trim(F.regexp_replace(line, r"^(?:\s*>)*", "")).alias("line")))


def passages(lines: Column, level: Column) -> Column:
    """Hashes of the passages at a level in their order: runs of its lines that aren't empty.

    Case and white space don't count.
    """
    marked = F.array_join(F.transform(lines, lambda x: F.when(x["level"] == level, x["line"]).otherwise("")), "\n")
    plain = F.transform(F.split(marked, "\n\n+"), lambda p: F.trim(F.regexp_replace(F.lower(p), r"\s+", " ")))
    return F.transform(F.filter(plain, lambda p: p != ""), lambda p: F.xxhash64(p))


def search_keys(block: Column, below: Column) -> Column:
    """What to look a text up by: its passages with those it quotes, all passages, each two in a row, and each one."""
    pairs = F.zip_with(F.slice(block, 1, F.size(block) - 1), F.slice(block, 2, F.size(block)), lambda a, b: F.xxhash64(a, b))
    whole = F.array(F.xxhash64(F.lit("thread"), block, below), F.xxhash64(F.lit("whole"), block))
    return F.when(F.size(block) > 0, F.array_distinct(F.concat(whole, F.when(F.size(block) > 1, pairs).otherwise(F.array().cast("array<long>")), block)))


def latest_holders(keys: DataFrame) -> DataFrame:
    """For each quoted key, the latest earlier message that has it as its own: message_id, place, holder.

    keys: key, message_id and place, which is 0 for a message's own keys. Rows are
    dealt out in ranges of key and message, so a greeting that stands in very many
    messages takes several tasks; each range then learns what the ones before it had.
    """
    own = F.when(F.col("place") == 0, F.col("message_id"))
    ranges = reuse(keys.repartitionByRange("key", "message_id").withColumn("range", F.spark_partition_id()))
    # Only the last key of a range can go on in the next one.
    ends = ranges.groupBy("range").agg(F.max(F.struct("key", own.alias("holder"))).alias("end")).select("range", "end.*")
    before = ends.groupBy("key").agg(F.collect_list(F.struct("range", "holder")).alias("before"))
    # Of one message, quoted keys come first: it doesn't answer itself.
    so_far = Window.partitionBy("range", "key").orderBy("message_id", F.col("place") == 0)
    found = ranges.withColumn("here", F.max(own).over(so_far)).where("place > 0").join(F.broadcast(before), "key", "left")
    earlier = F.array_max(F.transform(F.filter("before", lambda x: x["range"] < F.col("range")), lambda x: x["holder"]))
    return found.select("message_id", "place", F.coalesce("here", earlier).alias("holder")).where("holder is not null").distinct()


def reply_links(messages: DataFrame) -> DataFrame:
    """The original of each message that quotes one: message_id, parent_id.

    messages: message_id (long, unique, rising in time) and text. For the whole
    quote, each two passages in a row and each passage, the latest earlier message
    that has it as its own is compared with the quote. The one with most of the
    quoted passages is answered; of equals one that says nothing else, then one that
    quotes what is quoted a level deeper, then the latest. A deeper level counts only
    if no passage of those above has an original.
    """
    lines = messages.select("message_id", quote_lines(F.col("text")).alias("lines"))
    levels = F.array_sort(F.array_distinct(F.concat(F.array(F.lit(0)), F.transform("lines", lambda x: x["level"]))))
    blocks = F.transform(levels, lambda level: F.struct(level.alias("level"), passages(F.col("lines"), level).alias("has")))
    # The message's own passages, then those of each level that has some.
    kept = F.transform(F.filter(blocks, lambda b: (b["level"] == 0) | (F.size(b["has"]) > 0)), lambda b: b["has"])
    parts = reuse(lines.select("message_id", kept.alias("parts")))
    none = F.array().cast("array<long>")
    part = lambda name, at: F.coalesce(F.get(name, at), none)
    by_place = parts.select("message_id", "parts", F.posexplode("parts").alias("place", "block"))
    keys = by_place.select("message_id", "place", F.explode(search_keys(F.col("block"), part("parts", F.col("place") + 1))).alias("key"))
    holders = latest_holders(keys)
    quotes = holders.join(parts, "message_id").select("message_id", "place", "holder", part("parts", F.col("place")).alias("quoted"), part("parts", F.col("place") + 1).alias("deeper"))
    held = parts.select(F.col("message_id").alias("holder"), part("parts", F.lit(0)).alias("own"), part("parts", F.lit(1)).alias("answered"))
    rank = F.struct(-F.col("place"), F.size(F.array_intersect("quoted", "own")), F.col("quoted") == F.col("own"), F.col("deeper") == F.col("answered"), F.col("holder").alias("parent_id"))
    return quotes.join(held, "holder").groupBy("message_id").agg(F.max(rank)["parent_id"].alias("parent_id"))


def conversations(messages: DataFrame) -> DataFrame:
    """Messages without quotes, each with its conversation and place in it.

    Adds parent_id (null if nothing is answered), conversation_id (the message it all
    began with) and depth (answers since then); `text` loses all quoted lines. Order
    by conversation_id, depth, message_id for replies after what they answer. Links
    double in length each round, so a chain of n messages takes log n rounds, and no
    conversation has to fit into one task. Null and empty texts begin conversations.
    """
    moving = reuse(reply_links(messages)).select("message_id", "parent_id", F.col("parent_id").alias("top"), F.lit(1).alias("depth"))
    placed = moving.limit(0)
    while not moving.isEmpty():
        # Each unplaced message goes on to where its top has got; a top that answers nothing is a beginning.
        tops = placed.withColumn("placed", F.lit(True)).union(moving.withColumn("placed", F.lit(False)))
        above = tops.select(F.col("message_id").alias("top"), F.col("top").alias("higher"), F.col("depth").alias("more"), "placed")
        gone_on = [F.coalesce("higher", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")]
        step = reuse(moving.join(above, "top", "left").select("message_id", "parent_id", *gone_on, F.coalesce("placed", F.lit(True)).alias("placed")))
        placed = placed.union(step.where("placed").drop("placed"))
        moving = step.where("not placed").drop("placed")
    own = F.array_join(F.transform(F.filter(quote_lines(F.col("text")), lambda x: x["level"] == 0), lambda x: x["line"]), "\n")
    kept = messages.drop("parent_id", "conversation_id", "depth").withColumn("text", F.regexp_replace(own, r"^\s+|\s+$", ""))
    found = kept.join(placed.withColumnRenamed("top", "conversation_id"), "message_id", "left")
    return found.withColumns({"conversation_id": F.coalesce("conversation_id", "message_id"), "depth": F.coalesce("depth", F.lit(0))})

"""Topic-level operations: partition load, hot keys, retry dedupe and consumer offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.text import utf8_text
from ..plans.sequences import numbered

ENVELOPE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def partition_load(*topics: DataFrame) -> DataFrame:
    """Per topic and partition: messages, NULL/empty keys, NULL values, offset and time
    ranges, and the partition's share of its topic's messages."""
    msgs = topics[0].select(*ENVELOPE_COLUMNS)
    for t in topics[1:]:
        msgs = msgs.unionByName(t.select(*ENVELOPE_COLUMNS))
    per = msgs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
        F.count(F.when(F.length("key") == 0, 1)).alias("empty_keys"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
    )
    # One row per partition here, so a window per topic over this table is small.
    share = F.col("messages") / F.sum("messages").over(Window.partitionBy("topic"))
    return per.withColumn("share", share.cast("double"))


def hot_keys(messages: DataFrame, k: int = 10) -> DataFrame:
    """The `k` non-NULL keys with the most messages; ties go to the smaller key bytes."""
    total = messages.select(F.count(F.lit(1))).scalar()
    counts = messages.where(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("messages"))
    top = counts.orderBy(F.desc("messages"), F.asc("key")).limit(k)
    # At most k rows remain, so ranking them in one partition is cheap.
    w = Window.orderBy(F.desc("messages"), F.asc("key"))
    return top.select(
        F.row_number().over(w).alias("rank"), "key", "messages", (F.col("messages") / total).alias("share")
    )


def dedupe_redelivered(messages: DataFrame) -> DataFrame:
    """One message per set of copies equal in key, value and timestamp (NULL equals NULL):
    the copy with the smallest partition, then offset, unchanged.

    `min` over a struct is a partial aggregate, so many copies of one message are combined
    before the shuffle.
    """
    firsts = messages.groupBy("key", "value", "timestamp").agg(
        F.min(F.struct("partition", "offset", "topic", "timestampType")).alias("first")
    )
    return firsts.select(
        "key", "value", "first.topic", "first.partition", "first.offset", "timestamp", "first.timestampType"
    )


def committed_offsets(offsets: DataFrame, group_id: str, topic: str) -> DataFrame:
    """partition, committed_offset of one consumer group on one topic."""
    return (
        offsets.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
        .groupBy("partition")
        .agg(F.max("committed_offset").alias("committed_offset"))
    )


def pending_messages(messages: DataFrame, offsets: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Messages at or after their partition's committed offset (all, where none is committed).

    The committed offsets have at most one row per topic partition, a bound set by the
    topic's configuration rather than by the data, so they are broadcast: the messages are
    never shuffled by partition, which would put a hot partition into one task.
    """
    c = F.broadcast(committed_offsets(offsets, group_id, topic))
    joined = messages.join(c, "partition", "left")
    keep = F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset"))
    return joined.where(keep).drop("committed_offset")


def consumer_lag(topics: dict[tuple[str, str], DataFrame], offsets: DataFrame) -> DataFrame:
    """Per group and partition: committed offset, end offset and messages still pending.

    `topics` maps (group_id, topic) to that topic's envelopes.
    """
    parts = []
    for (group_id, topic), msgs in topics.items():
        c = committed_offsets(offsets, group_id, topic)
        # Broadcast for the reason given in `pending_messages`.
        per = msgs.select("partition", "offset").join(F.broadcast(c), "partition", "left").groupBy("partition").agg(
            (F.max("offset") + 1).alias("end_offset"),
            F.count(
                F.when(F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset")), 1)
            ).alias("pending_messages"),
        )
        rows = per.join(c, "partition", "full_outer").select(
            F.lit(group_id).alias("group_id"),
            F.lit(topic).alias("topic"),
            "partition",
            "committed_offset",
            "end_offset",
            F.coalesce("pending_messages", F.lit(0)).cast("bigint").alias("pending_messages"),
        )
        parts.append(rows)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Offsets of a partition that one block spans.
OFFSET_BLOCK_BITS = 20


def missing_offsets(messages: DataFrame) -> DataFrame:
    """Unbroken ranges of offsets that no message of a topic partition has, between its first and last.

    Columns: topic, partition, first_missing, last_missing, missing, and the times of the messages on both
    sides. A partition is read in blocks of offsets; a gap between two blocks is found from their edges.
    """
    key = ["topic", "partition"]
    here = F.struct("offset", "timestamp")
    rows = messages.select(*key, F.shiftright("offset", OFFSET_BLOCK_BITS).alias("block"), here.alias("after"))
    inside = rows.withColumn("before", F.lag("after").over(Window.partitionBy(*key, "block").orderBy("after")))
    edges = rows.groupBy(*key, "block").agg(F.min("after").alias("after"), F.max("after").alias("last"))
    # One row for each block, so a partition's edges are few.
    between = edges.withColumn("before", F.lag("last").over(Window.partitionBy(*key).orderBy("block")))
    pairs = inside.select(*key, "before", "after").union(between.select(*key, "before", "after"))
    first, last = F.col("before.offset") + 1, F.col("after.offset") - 1
    return pairs.where(first <= last).select(
        *key, first.alias("first_missing"), last.alias("last_missing"), (last - first + 1).alias("missing"),
        F.col("before.timestamp").alias("time_before"), F.col("after.timestamp").alias("time_after"),
    )


#: Fields that may name the user of a payload, the first non-empty text wins.
USER_FIELDS = ("user_id", "identifiant_utilisateur", "uid")


def rekeyed(messages: DataFrame, partitions: int = 6, fields: tuple[str, ...] = USER_FIELDS) -> DataFrame:
    """The topic with each message keyed by the user in its payload, in new partitions and offsets.

    Columns: key, value, partition, offset, timestamp, source_partition and source_offset. Payloads that are
    no JSON object or name no user keep their key. A message without any key stays in its partition, all
    others go by the key's CRC-32. Offsets follow time, then the old partition and offset.
    """
    users = J.members(J.parse_single_json(utf8_text(F.col("value"))), list(fields))
    text = lambda name: F.expr(f"CASE WHEN schema_of_variant(_user.`{name}`) = 'STRING' THEN nullif(try_variant_get(_user.`{name}`, '$', 'string'), '') END")
    named = messages.select(
        "key", "value", "timestamp", F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), users.alias("_user")
    )
    keyed = named.withColumn("key", F.coalesce(F.coalesce(*map(text, fields)).cast("binary"), F.col("key"))).drop("_user")
    dealt = F.when(F.length("key") > 0, F.crc32("key") % partitions).otherwise(F.col("source_partition")).cast("int")
    placed = keyed.withColumn("partition", dealt)
    out = numbered(placed, "partition", "timestamp", ["timestamp", "source_partition", "source_offset"], "offset")
    return out.select("key", "value", "partition", "offset", "timestamp", "source_partition", "source_offset")

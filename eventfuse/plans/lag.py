"""How far a consumer group was behind on each partition, hour by hour.

At the end of an hour, a message is pending if it was there already and its offset is not below the
position committed by then. That is a count over two orders at once, time and offset. One pass over the
messages puts each into a cell: its hour, and the highest of the partition's committed positions that it
reaches. Only cells meet the hours, so that work grows with the hours covered and not with the messages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import utc_hour_start
from .events import materialized


def hourly_positions(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """partition, hour, committed_offset and end_offset at the end of every hour of the topic.

    `commits` are those of one group on this topic; the latest one holds, by committed_at and then commit_id.
    """
    filled = messages.groupBy("partition", utc_hour_start(F.col("timestamp")).alias("hour")).agg((F.max("offset") + 1).alias("end_offset"))
    partitions = filled.groupBy("partition").agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    # One row for each partition: all of them share the topic's first and last hour.
    topic = Window.partitionBy(F.lit(0))
    hours = F.sequence(F.min("first").over(topic), F.max("last").over(topic), F.expr("interval 1 hour"))
    grid = partitions.select("partition", F.min("first").over(topic).alias("start"), hours.alias("hours"))
    starts = grid.select("partition", "start")
    grid = grid.select("partition", F.explode("hours").alias("hour"))
    latest = F.max(F.struct("committed_at", "commit_id", "committed_offset")).alias("commit")
    # Commits from before the first hour hold in that hour too.
    hour = F.greatest(utc_hour_start(F.col("committed_at")), F.col("start")).alias("hour")
    changed = commits.join(starts, "partition").groupBy("partition", hour).agg(latest)
    so_far = Window.partitionBy("partition").orderBy("hour")
    return (
        grid.join(changed, ["partition", "hour"], "left")
        .join(filled, ["partition", "hour"], "left")
        .select(
            "partition", "hour",
            F.last("commit.committed_offset", ignorenulls=True).over(so_far).alias("committed_offset"),
            F.max("end_offset").over(so_far).alias("end_offset"),
        )
    )


def _message_cells(messages: DataFrame, positions: dict[int, np.ndarray]) -> DataFrame:
    """Messages by partition, hour and `reached`: the highest of the partition's `positions` not above the offset."""

    def count(batches):
        for batch in batches:
            partition, offset = (batch.column(c).to_numpy() for c in ("partition", "offset"))
            reached = np.full(len(offset), -1, np.int64)
            for p in np.unique(partition):
                own, known = partition == p, positions.get(int(p), np.zeros(0, np.int64))
                reached[own] = np.append(known, -1)[np.searchsorted(known, offset[own], side="right") - 1]
            table = pa.table([batch.column("partition"), batch.column("hour"), pa.array(reached)], ["partition", "hour", "reached"])
            cells = table.group_by(["partition", "hour", "reached"]).aggregate([([], "count_all")]).rename_columns(["partition", "hour", "reached", "n"])
            yield from cells.combine_chunks().to_batches()

    slim = messages.select("partition", "offset", utc_hour_start(F.col("timestamp")).alias("hour"))
    cells = slim.mapInArrow(count, "partition int, hour timestamp, reached long, n long")
    return cells.groupBy("partition", "hour", "reached").agg(F.sum("n").alias("n"))


def lag_over_time(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """partition, hour, committed_offset, end_offset and pending_messages at the end of every hour.

    Hours run from the topic's first message to its last, for each partition that has messages. Without
    a commit so far, committed_offset is NULL and every message is pending.
    """
    state = materialized(hourly_positions(messages, commits))
    # At most one position for each partition and hour.
    rows = state.where("committed_offset is not null").groupBy("partition").agg(F.sort_array(F.collect_set("committed_offset")).alias("known")).collect()
    cells = _message_cells(messages, {r["partition"]: np.array(r["known"], np.int64) for r in rows})
    s, c = state.alias("s"), cells.alias("c")
    pending = F.col("s.committed_offset").isNull() | (F.col("c.reached") >= F.col("s.committed_offset"))
    there = (F.col("s.partition") == F.col("c.partition")) & (F.col("c.hour") <= F.col("s.hour"))
    counted = s.join(c, there & pending, "left").groupBy("s.partition", "s.hour", "committed_offset", "end_offset")
    return counted.agg(F.coalesce(F.sum("c.n"), F.lit(0)).alias("pending_messages"))


def consumer_lag_over_time(topics: dict[tuple[str, str], DataFrame], commits: DataFrame) -> DataFrame:
    """`lag_over_time` of every (group_id, topic), given each one's messages."""
    parts = [
        lag_over_time(messages, commits.where((F.col("group_id") == group) & (F.col("topic") == topic))).select(
            F.lit(group).alias("group_id"), F.lit(topic).alias("topic"), "partition", "hour", "committed_offset", "end_offset", "pending_messages"
        )
        for (group, topic), messages in topics.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out

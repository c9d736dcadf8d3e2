"""Feed connection health: reconnects, the silence before them and what was replayed after.

Each feed's lines are put in capture order without sending a whole feed to one task: the
sequence helpers partition by feed *and* time slot and stitch the slots together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_unicode_space, utf8_text
from ..operators.ingest import replayed_lines
from .sequences import running_max_time, with_previous

# The comment line an event-stream feed sends after its connection was re-established.
RECONNECT_MARKER = ": reconnected"


def reconnect_gaps(lines: DataFrame, marker: str = RECONNECT_MARKER) -> DataFrame:
    """One row per reconnect line: feed, reconnect_line_id, reconnected_at, gap_ms (capture
    time since the feed's previous line; NULL for a feed's first line) and replayed_lines
    (event lines captured from this reconnect up to the next that repeat an earlier line)."""
    base = lines.select(
        "line_id", "feed", "captured_at",
        (strip_unicode_space(utf8_text(F.col("line"))) == marker).alias("_reconnect"),
    )
    paired = with_previous(base, "feed", "captured_at", ["captured_at", "line_id"], ["captured_at"])
    gap_us = F.unix_micros("captured_at") - F.unix_micros("prev_captured_at")
    reconnects = paired.where(F.coalesce(F.col("_reconnect"), F.lit(False))).select(
        "feed",
        F.col("line_id").alias("reconnect_line_id"),
        F.col("captured_at").alias("reconnected_at"),
        ((gap_us - F.pmod(gap_us, F.lit(1000))) / 1000).cast("bigint").alias("gap_ms"),
    )
    replays = replayed_lines(lines).join(lines.select("line_id", "captured_at"), "line_id").select(
        "feed", "captured_at", F.lit(None).cast("bigint").alias("_mark")
    )
    marks = base.where(F.coalesce(F.col("_reconnect"), F.lit(False))).select(
        "feed", "captured_at", F.col("line_id").alias("_mark")
    )
    tagged = running_max_time(
        marks.withColumn("_is_replay", F.lit(False)).unionByName(replays.withColumn("_is_replay", F.lit(True))),
        "feed", "captured_at", "_mark", "reconnect_line_id",
    )
    counts = (
        tagged.where(F.col("_is_replay") & F.col("reconnect_line_id").isNotNull())
        .groupBy("feed", "reconnect_line_id")
        .agg(F.count(F.lit(1)).alias("replayed_lines"))
    )
    return reconnects.join(counts, ["feed", "reconnect_line_id"], "left").select(
        "feed", "reconnect_line_id", "reconnected_at", "gap_ms",
        F.coalesce(F.col("replayed_lines"), F.lit(0)).cast("bigint").alias("replayed_lines"),
    )

"""The whole chain, from captured feed lines to CSV records, with every hop materialized.

feed lines -> keyed JSON messages (raw topic folder) -> normalized rows -> contract check ->
registry-framed Avro messages (normalized topic folder) -> decode -> CSV export.

Each hop writes its output (and its rejects, with reasons) under one base folder and the
next hop reads that output back, exactly as separate producer, normalizer and exporter jobs
would. No hop shuffles: every step is a per-row transform of the previous folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import avro, contract, export, ingest
from ..operators.decode import classify_messages
from ..operators.normalize import normalize_routed, route_dialects
from ..schemas import NORMALIZED_TOPIC, RAW_TOPIC
from ..sources.tables import read_topic, write_topic


def publish_feed_lines(
    lines: DataFrame, raw_topic_dir: str, rejects_dir: str, partitions: int = ingest.RAW_PARTITIONS,
    kafka: dict[str, str] | None = None,
) -> None:
    """Write the messages of feed lines to a raw topic folder (or, with `kafka` producer
    options including `topic`, to Kafka) and the rejected event lines with reasons to
    `rejects_dir`. In a folder, record time is the line's capture time, the partition
    follows the key's hash and the offset the capture sequence."""
    c = ingest.classify_lines(lines, keep=("captured_at",)).persist()
    try:
        msgs = c.where(F.col("outcome") == "message")
        write_topic(ingest.topic_envelopes(msgs, partitions), raw_topic_dir, kafka=kafka)
        c.where(F.col("outcome").isin("invalid_utf8", "invalid_json", "not_object")).select(
            "line_id", "feed", F.col("outcome").alias("reason"), "line"
        ).write.mode("append").parquet(rejects_dir)
    finally:
        c.unpersist()


def set_aside(classified: DataFrame, rejects_dir: str) -> None:
    """Append the malformed and unrouted messages of `classified` to `rejects_dir`, with reasons."""
    classified.where(F.col("reason").isNotNull() | ~F.col("routed")).select(
        "partition", "offset", "key", "value",
        F.coalesce(F.col("reason"), F.lit("unrouted")).alias("reason"),
    ).write.mode("append").parquet(rejects_dir)


def publish_normalized(
    raw_topic: DataFrame, registry: DataFrame, normalized_topic_dir: str, rejects_dir: str,
    kafka: dict[str, str] | None = None,
) -> None:
    """Normalize a raw topic, publish the rows meeting the contract as registry-framed Avro
    messages (to a topic folder, or to Kafka with `kafka` producer options), and set aside
    malformed, unrouted and contract-violating input with reasons."""
    schema_id, text = avro.latest_schema_id(registry)
    c = classify_messages(raw_topic, keep=("key", "value", "timestamp")).persist()
    try:
        set_aside(c, os.path.join(rejects_dir, "messages"))
        decoded = c.where(F.col("reason").isNull()).withColumnRenamed("timestamp", "record_time")
        routed = route_dialects(decoded, keep=("partition", "offset", "record_time"))
        normalized = normalize_routed(routed, keep=("partition", "offset")).persist()
        contract.violating(normalized).write.mode("append").parquet(os.path.join(rejects_dir, "contract"))
        enc = avro.encode_contract(
            contract.conforming(normalized, keep=("partition",)), text, schema_id,
            keep=("partition", "normalization_timestamp"),
        )
        envelopes = enc.select(
            F.lit(None).cast("binary").alias("key"),
            "value",
            F.lit(NORMALIZED_TOPIC).alias("topic"),
            "partition",
            F.monotonically_increasing_id().alias("offset"),
            F.timestamp_millis("normalization_timestamp").alias("timestamp"),
            F.lit(0).alias("timestampType"),
        )
        write_topic(envelopes, normalized_topic_dir, kafka=kafka)
        normalized.unpersist()
    finally:
        c.unpersist()


def export_topic_csv(normalized_topic: DataFrame, registry: DataFrame, csv_dir: str, rejects_dir: str) -> None:
    """Decode a normalized topic, export the events as CSV and set aside undecodable messages."""
    c = avro.classify_avro(normalized_topic, registry, keep=("partition", "offset")).persist()
    try:
        c.where(F.col("reason").isNotNull()).select("partition", "offset", "reason").write.mode("append").parquet(
            os.path.join(rejects_dir, "avro")
        )
        export.write_csv(c.where(F.col("reason").isNull()), csv_dir, mode="append")
    finally:
        c.unpersist()


def feed_to_csv(lines: DataFrame, registry: DataFrame, base_dir: str) -> DataFrame:
    """Run every hop under `base_dir` and return the CSV export read back with contract types."""
    spark = lines.sparkSession
    raw_dir = os.path.join(base_dir, "topics", "raw")
    norm_dir = os.path.join(base_dir, "topics", "normalized")
    csv_dir = os.path.join(base_dir, "csv")
    rejects = os.path.join(base_dir, "rejects")
    publish_feed_lines(lines, raw_dir, os.path.join(rejects, "feed_lines"))
    publish_normalized(read_topic(spark, raw_dir), registry, norm_dir, rejects)
    export_topic_csv(read_topic(spark, norm_dir), registry, csv_dir, rejects)
    return export.read_csv(spark, csv_dir)


def _commit_offsets(processed: DataFrame, offsets: DataFrame, group_id: str, topic: str, offsets_dir: str) -> None:
    """Append the next offset to read of every known partition: its largest processed offset
    plus 1, or where it stood before if it had nothing to process."""
    before = offsets.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
    after = processed.select("partition", (F.col("offset") + 1).alias("committed_offset"))
    known = before.select("partition", "committed_offset").unionByName(after)
    known.groupBy("partition").agg(F.max("committed_offset").alias("committed_offset")).select(
        F.lit(group_id).alias("group_id"),
        F.lit(topic).alias("topic"),
        "partition",
        "committed_offset",
        F.current_timestamp().alias("committed_at"),
    ).write.mode("append").parquet(offsets_dir)


def resume_normalizer(
    raw_topic: DataFrame, offsets: DataFrame, out_dir: str, offsets_dir: str, group_id: str = "event-normalizer"
) -> None:
    """Normalize only the raw messages at or after the group's committed offsets (each
    partition from its committed offset, else the earliest), append the rows with their
    source partition and offset to `out_dir`, then commit the new offsets to `offsets_dir`.

    The offsets are committed only after the output is written, so a failure in between
    repeats work rather than losing it.
    """
    from ..operators.normalize import normalize_messages
    from ..operators.topics import pending_messages

    pending = pending_messages(raw_topic, offsets, group_id, RAW_TOPIC).persist()
    try:
        normalize_messages(pending, with_source=True).write.mode("append").parquet(out_dir)
        _commit_offsets(pending, offsets, group_id, RAW_TOPIC, offsets_dir)
    finally:
        pending.unpersist()


def resume_exporter(
    normalized_topic: DataFrame, registry: DataFrame, offsets: DataFrame, csv_dir: str, rejects_dir: str,
    offsets_dir: str, group_id: str = "csv-exporter",
) -> None:
    """Export only the normalized messages at or after the group's committed offsets, append
    them to the CSV export, then commit the new offsets."""
    from ..operators.topics import pending_messages

    pending = pending_messages(normalized_topic, offsets, group_id, NORMALIZED_TOPIC).persist()
    try:
        export_topic_csv(pending, registry, csv_dir, rejects_dir)
        _commit_offsets(pending, offsets, group_id, NORMALIZED_TOPIC, offsets_dir)
    finally:
        pending.unpersist()

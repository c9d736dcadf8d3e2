"""Continuous versions of the jobs, on Structured Streaming.

Each job reads a topic (or a feed capture folder) from its earliest offsets, applies the same
DataFrame transforms as the batch job, and writes an append-only sink whose progress is
committed in a checkpoint folder, so a stopped job resumes after its last committed batch.
Sinks that need side outputs or replay-safe files use `foreachBatch` and write one folder
per batch id, replacing only that folder when a batch is replayed.

`run_available` runs any of them over the input present now (trigger availableNow) and waits
for it, which is how bounded reprocessing and tests use them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.times import parse_iso_time, utc_date
from ..operators import avro, contract, ingest, topics
from ..operators.export import batch_exporter
from ..operators.decode import classify_messages
from ..operators.normalize import normalize_messages
from ..plans.events import is_failure
from ..schemas import DIALECTS, NORMALIZED_TOPIC
from ..sources.tables import path_exists, read_topic_stream, write_batch


def run_available(writer, name: str | None = None) -> StreamingQuery:
    """Start a configured DataStreamWriter over all input available now and wait for it."""
    w = writer.trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    q = w.start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return q


# --- normalization -------------------------------------------------------------------------

def normalize_stream(raw: DataFrame, out_dir: str, checkpoint_dir: str, view_prefix: str | None = "") -> "DataStreamWriter":
    """Writer of the merged normalized stream (with source partition and offset) to Parquet.

    The sink is partitioned by `source_producer`, so each dialect's branch is its own folder
    of the one append-only sink: other applications read the merged stream, or one branch
    with partition pruning, with `readStream` on the sink folder. Within this session the
    temporary views `<prefix>normalized_events` and one per dialect (for example
    `<prefix>french_events`) expose the same streams.
    """
    merged = normalize_messages(raw, with_source=True)
    if view_prefix is not None:
        merged.createOrReplaceTempView(f"{view_prefix}normalized_events")
        for d in DIALECTS:
            merged.where(F.col("source_producer") == d.source_producer).createOrReplaceTempView(
                f"{view_prefix}{d.name}_events"
            )
    return (
        merged.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("source_producer")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
    )


def normalize_rejects_stream(raw: DataFrame, out_dir: str, checkpoint_dir: str) -> "DataStreamWriter":
    """Writer of the side output of `normalize_stream`: raw messages that give no normalized
    row, with the reason (a rejection reason, or 'unrouted' when no dialect's id is set).
    Run it beside the normalizer on the same source with its own checkpoint."""
    c = classify_messages(raw, keep=("key",))
    rejects = c.where(F.col("reason").isNotNull() | ~F.col("routed")).select(
        "partition", "offset", "key", F.coalesce(F.col("reason"), F.lit("unrouted")).alias("reason")
    )
    return (
        rejects.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
    )


def read_normalized_sink(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows of a `normalize_stream` sink in canonical column order."""
    from ..schemas import NORMALIZED_COLUMNS

    return spark.read.parquet(out_dir).select("partition", "offset", *NORMALIZED_COLUMNS)


# --- feed ingest ----------------------------------------------------------------------------

def _appended(rows: DataFrame, out_dir: str | None, checkpoint_dir: str, kafka: dict[str, str] | None = None) -> "DataStreamWriter":
    """Writer that appends to a folder or, with `kafka` producer options including `topic`, to Kafka.

    The folder keeps a log of its committed files. Readers that follow it, batch or stream, see the
    files of an interrupted batch once, however often it is replayed.
    """
    if kafka:
        rows = rows.select("key", "value")
        return rows.writeStream.format("kafka").options(**kafka).option("checkpointLocation", checkpoint_dir)
    return (
        rows.writeStream.format("parquet").outputMode("append")
        .option("path", out_dir).option("checkpointLocation", checkpoint_dir)
    )


def ingest_stream(lines: DataFrame, out_dir: str | None, checkpoint_dir: str, kafka: dict[str, str] | None = None) -> "DataStreamWriter":
    """Writer that turns feed lines into raw-topic messages, which the normalizer can follow.

    In a folder, the envelope columns come with the `line_id` and `feed` of the line.
    """
    messages = ingest.classify_lines(lines, keep=("captured_at",)).where(F.col("outcome") == "message")
    return _appended(ingest.topic_envelopes(messages, keep=("line_id", "feed")), out_dir, checkpoint_dir, kafka)


def ingest_rejects_stream(lines: DataFrame, out_dir: str, checkpoint_dir: str) -> "DataStreamWriter":
    """Writer of the side output of `ingest_stream`: event lines without a usable payload, with
    the reason. Run it beside the ingest on the same source with its own checkpoint."""
    return _appended(ingest.rejected_event_lines(lines), out_dir, checkpoint_dir)


# --- Avro publishing ------------------------------------------------------------------------

def publish_stream(
    raw: DataFrame, registry: DataFrame, out_dir: str | None, checkpoint_dir: str, kafka: dict[str, str] | None = None
) -> "DataStreamWriter":
    """Writer that normalizes the raw topic and appends each row meeting the contract to the
    normalized topic, as an Avro message framed with the latest schema.

    In a folder, a message has the partition and offset of its source message and comes with its
    `source_producer`, which tells the two rows of one source message apart.
    """
    schema_id, text = avro.latest_schema_id(registry)
    rows = contract.conforming(normalize_messages(raw, with_source=True), keep=("partition", "offset"))
    keep = ("partition", "offset", "source_producer", "normalization_timestamp")
    messages = avro.encode_contract(rows, text, schema_id, keep=keep).select(
        F.lit(None).cast("binary").alias("key"),
        "value",
        F.lit(NORMALIZED_TOPIC).alias("topic"),
        "partition",
        "offset",
        F.timestamp_millis("normalization_timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
        "source_producer",
    )
    return _appended(messages, out_dir, checkpoint_dir, kafka)


def violations_stream(raw: DataFrame, out_dir: str, checkpoint_dir: str) -> "DataStreamWriter":
    """Writer of the normalized rows that `publish_stream` leaves out, with their missing fields.
    `normalize_rejects_stream` holds the messages that give no row at all."""
    return _appended(contract.violating(normalize_messages(raw, with_source=True)), out_dir, checkpoint_dir)


def publish_available(raw: DataFrame, registry: DataFrame, base_dir: str) -> str:
    """Publish what the raw topic holds now, with both side outputs, each resuming from its own
    checkpoint under `base_dir`. Returns the folder of the normalized topic."""
    at = lambda name: (os.path.join(base_dir, name), os.path.join(base_dir, "checkpoints", name))
    run_available(publish_stream(raw, registry, *at("normalized")))
    run_available(violations_stream(raw, *at("contract-rejects")))
    run_available(normalize_rejects_stream(raw, *at("message-rejects")))
    return at("normalized")[0]


def feed_to_csv_available(lines: DataFrame, registry: DataFrame, base_dir: str) -> str:
    """Take the feed lines there now through ingest, publishing and CSV export.

    Every stage is a stream of its own over what the one before it has written, and resumes from its
    checkpoint under `base_dir`, so the next call adds only what is new. Returns the CSV folder.
    """
    spark = lines.sparkSession
    at = lambda name: (os.path.join(base_dir, name), os.path.join(base_dir, "checkpoints", name))
    run_available(ingest_stream(lines, *at("raw")))
    run_available(ingest_rejects_stream(lines, *at("line-rejects")))
    normalized = publish_available(read_topic_stream(spark, at("raw")[0]), registry, base_dir)
    rejects = os.path.join(base_dir, "avro-rejects")
    run_available(export_stream(read_topic_stream(spark, normalized), registry, *at("csv"), rejects_dir=rejects))
    return at("csv")[0]


# --- CSV export -----------------------------------------------------------------------------

def export_stream(
    messages: DataFrame, registry: DataFrame, out_dir: str, checkpoint_dir: str, keep: str = "all",
    rejects_dir: str | None = None,
) -> "DataStreamWriter":
    """Writer that decodes the normalized topic and exports each micro-batch as CSV.

    With `rejects_dir`, each batch's undecodable messages are set aside there with their
    reason (in a folder per batch id, like the export).
    """
    classified = avro.classify_avro(messages, registry, keep=("partition", "offset"))
    export_batch = batch_exporter(out_dir, keep)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            export_batch(batch.where(F.col("reason").isNull()).drop("partition", "offset", "schema_id", "reason"), batch_id)
            if rejects_dir is not None:
                rejects = batch.where(F.col("reason").isNotNull()).select("partition", "offset", "reason")
                write_batch(os.path.join(rejects_dir, f"batch_id={batch_id}"),
                                 lambda path, mode: rejects.write.mode(mode).parquet(path))
        finally:
            batch.unpersist()

    return classified.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)


# --- retry dedupe ---------------------------------------------------------------------------

def dedupe_stream(messages: DataFrame, out_dir: str, checkpoint_dir: str) -> "DataStreamWriter":
    """Writer that drops producer retries (messages equal in key, value and timestamp),
    keeping the copy with the smallest (partition, offset) even when it arrives late.

    The sink is an append-only changelog: `rows/` holds first copies and `retracted/` the
    (partition, offset) of earlier rows that a smaller copy arriving later superseded;
    `read_deduped` subtracts the second from the first. Each batch keeps its own smallest
    copy per message, compares it with the current rows of earlier batches restricted to the
    batch's record days (the `day` partitioning prunes the lookup), and writes both parts
    under its batch id. The sink is therefore also
    the checkpointed state of the messages seen so far. A replayed batch
    replaces the folders that an earlier attempt wrote.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        firsts = topics.dedupe_redelivered(batch).withColumn("day", utc_date(F.col("timestamp"))).persist()
        try:
            rows_dir, gone_dir = os.path.join(out_dir, "rows"), os.path.join(out_dir, "retracted")
            fresh, retract = firsts, None
            if path_exists(spark, rows_dir):
                # Only the sink's partitions for this batch's days are read: the semi-join on
                # the `day` partition column prunes the rest at run time.
                current = _current_rows(spark, out_dir, exclude_batch=batch_id).join(
                    firsts.select("day").distinct(), "day", "left_semi"
                )
                seen = current.select(
                    F.col("key").alias("s_key"), F.col("value").alias("s_value"), F.col("timestamp").alias("s_ts"),
                    F.struct("partition", "offset").alias("s_pos"), F.col("day").alias("s_day"),
                )
                cond = (
                    firsts["key"].eqNullSafe(seen["s_key"])
                    & firsts["value"].eqNullSafe(seen["s_value"])
                    & firsts["timestamp"].eqNullSafe(seen["s_ts"])
                )
                joined = firsts.join(seen, cond, "left")
                earlier = F.struct("partition", "offset") < F.col("s_pos")
                fresh = joined.where(F.col("s_pos").isNull() | earlier).select(*firsts.columns)
                retract = joined.where(F.col("s_pos").isNotNull() & earlier).select(
                    F.col("s_pos.partition").alias("partition"), F.col("s_pos.offset").alias("offset")
                )
            if retract is None:
                retract = spark.createDataFrame([], "`partition` int, `offset` bigint")
            # Retractions first: if a replay finds the rows committed, both parts are complete.
            write_batch(os.path.join(gone_dir, f"batch_id={batch_id}"),
                             lambda path, mode: retract.write.mode(mode).parquet(path))
            write_batch(os.path.join(rows_dir, f"batch_id={batch_id}"),
                             lambda path, mode: fresh.write.mode(mode).partitionBy("day").parquet(path))
        finally:
            firsts.unpersist()

    return messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)


_DEDUPE_ROWS_SCHEMA = (
    "key binary, value binary, topic string, `partition` int, `offset` bigint, `timestamp` timestamp, "
    "timestampType int, batch_id int, day date"
)
_DEDUPE_RETRACTED_SCHEMA = "`partition` int, `offset` bigint, batch_id int"


def _current_rows(spark: SparkSession, out_dir: str, exclude_batch: int | None = None) -> DataFrame:
    rows_dir, gone_dir = os.path.join(out_dir, "rows"), os.path.join(out_dir, "retracted")
    rows = spark.read.schema(_DEDUPE_ROWS_SCHEMA).option("basePath", rows_dir).parquet(rows_dir)
    if not path_exists(spark, gone_dir):
        gone = spark.createDataFrame([], _DEDUPE_RETRACTED_SCHEMA)
    else:
        gone = spark.read.schema(_DEDUPE_RETRACTED_SCHEMA).option("basePath", gone_dir).parquet(gone_dir)
    if exclude_batch is not None:
        rows = rows.where(F.col("batch_id") != exclude_batch)
        gone = gone.where(F.col("batch_id") != exclude_batch)
    return rows.join(gone.select("partition", "offset"), ["partition", "offset"], "left_anti")


def read_deduped(spark: SparkSession, out_dir: str) -> DataFrame:
    """The deduplicated messages of a `dedupe_stream` sink: rows minus retractions."""
    return _current_rows(spark, out_dir).select(*topics.ENVELOPE_COLUMNS)


# --- event-time aggregates ------------------------------------------------------------------

def _events(messages: DataFrame, registry: DataFrame, watermark: str) -> DataFrame:
    """Decoded events with event time `t` under `watermark`; a value re-sent within the
    watermark delay counts once, as in the batch reports."""
    keyed = messages.withColumn("_value_hash", F.sha2(F.col("value"), 256))
    decoded = avro.decode_normalized(keyed, registry, keep=("partition", "offset", "_value_hash"))
    ev = decoded.withColumn("t", parse_iso_time(F.col("timestamp"))).where(F.col("t").isNotNull())
    return ev.withWatermark("t", watermark).dropDuplicatesWithinWatermark(["_value_hash"])


def event_counts_watermarked(
    messages: DataFrame, registry: DataFrame, out_dir: str, checkpoint_dir: str,
    window: str = "10 minutes", watermark: str = "1 hour",
) -> "DataStreamWriter":
    """Writer of event counts per type and tumbling window; a window is emitted once the
    watermark passes its end, and events later than the watermark are dropped."""
    ev = _events(messages, registry, watermark)
    counts = ev.groupBy(F.window("t", window).alias("w"), "event_type").agg(F.count(F.lit(1)).alias("events"))
    out = counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "event_type", "events"
    )
    return (
        out.writeStream.format("parquet").outputMode("append")
        .option("path", out_dir).option("checkpointLocation", checkpoint_dir)
    )


def failed_login_alerts(
    messages: DataFrame, registry: DataFrame, out_dir: str, checkpoint_dir: str,
    window: str = "10 minutes", watermark: str = "1 hour", min_failures: int = 5,
) -> "DataStreamWriter":
    """Writer of burst alerts: users with at least `min_failures` failed logins in one
    tumbling window, emitted when the watermark closes the window."""
    ev = _events(messages, registry, watermark).where(is_failure() & F.col("user_id").isNotNull())
    agg = ev.groupBy(F.window("t", window).alias("w"), "user_id").agg(
        F.count(F.lit(1)).alias("failures"),
        # Exact: the set is bounded by one user's addresses within one window.
        F.size(F.collect_set("ip_address")).cast("bigint").alias("distinct_ips"),
    )
    alerts = agg.where(F.col("failures") >= min_failures).select(
        "user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "failures", "distinct_ips"
    )
    return (
        alerts.writeStream.format("parquet").outputMode("append")
        .option("path", out_dir).option("checkpointLocation", checkpoint_dir)
    )

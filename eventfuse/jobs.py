"""Ready-to-run jobs over a data folder holding one `<table>.parquet` per table.

Each function takes a SparkSession and the data folder and returns a DataFrame; nothing is
collected. The building blocks they compose live in `eventfuse.operators`,
`eventfuse.plans` and `eventfuse.streaming` and work on any DataFrame of the right shape.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import audit, avro, contract, decode, export, feed_mapping, ingest, normalize, profile, recover, republish, topics
from .plans import activity, anonymity, approx, behaviour, campaigns, concurrency, events, feeds, flows, graph, lag, risk, security, unified
from .schemas import CONTRACT_COLUMNS, DIALECTS, NORMALIZED_TOPIC, RAW_TOPIC
from .session import run_dir
from .sources.tables import read_feed_lines_stream, read_table, read_topic_stream
from .streaming import jobs as streams


def _par(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_messages")


# --- raw topic: decode, reject, route, normalize ---------------------------------------

def decode_raw_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw payloads decoded into the typed 32-field superset of both feeds."""
    return decode.decode_raw(_raw(spark, data_dir))


def reject_malformed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages that cannot be decoded, with the first reason that applies."""
    return decode.reject_malformed(_raw(spark, data_dir))


def unrouted_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded raw messages that carry no dialect's id field."""
    return decode.unrouted(_raw(spark, data_dir))


def _written(df: DataFrame, path: str) -> DataFrame:
    """`df` written to `path` and read back."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _decoded_once(raw: DataFrame, path: str) -> DataFrame:
    """The classified messages of a raw topic, decoded once and written to `path` for all outputs that follow.

    Key and value are kept for messages that give no row, since those alone are set aside whole."""
    c = decode.classify_messages(raw, keep=("key", "value", "timestamp"))
    lost = F.col("reason").isNotNull() | ~F.col("routed")
    return _written(c.withColumns({x: F.when(lost, F.col(x)) for x in ("key", "value")}), path)


def normalize_raw_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixed raw topic normalized into the 19-column canonical event table.

    Appends the rows to a normalized table, sets the other messages aside with a reason, and
    returns the table read back.
    """
    base = run_dir(spark, "normalize")
    decoded = _decoded_once(_raw(spark, data_dir), os.path.join(base, "decoded"))
    flows.set_aside(decoded, os.path.join(base, "rejects"))
    return _written(normalize.normalize_classified(decoded), os.path.join(base, "table"))


def recover_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages left out for the case of a field name or a value of a wrong type, repaired and normalized.

    Appends the rows to the normalized table and keeps the messages that still give none, with a reason.
    """
    base = run_dir(spark, "recover")
    rows, lost = recover.recover_messages(_raw(spark, data_dir))
    lost.write.parquet(os.path.join(base, "lost"))
    return _written(rows, os.path.join(base, "table"))


def map_unknown_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each field of both feeds, the contract field that holds the same kind of data, judged by values alone.

    Each feed is treated as new: it is compared with known events of the other feed only.
    """
    decoded = decode.classify_messages(_raw(spark, data_dir), keep=("value",)).where(F.col("reason").isNull())
    french, english = (F.col(d.id_field).isNotNull() for d in DIALECTS)
    feed = F.when(french & ~english, DIALECTS[0].name).when(english & ~french, DIALECTS[1].name)
    messages = decoded.select(feed.alias("feed"), "value").where(F.col("feed").isNotNull())
    other = F.when(F.col("source_producer") == DIALECTS[1].source_producer, DIALECTS[0].name).when(
        F.col("source_producer") == DIALECTS[0].source_producer, DIALECTS[1].name
    )
    events = avro_decode_normalized(spark, data_dir).withColumn("feed", other).where(F.col("feed").isNotNull())
    columns = [c for c in CONTRACT_COLUMNS if c not in ("source_producer", "normalization_timestamp")]
    # Written, so that the messages are parsed once for all comparisons that follow.
    base = run_dir(spark, "feed-mapping")
    unknown = _written(feed_mapping.value_counts(feed_mapping.payload_values(messages)), os.path.join(base, "unknown"))
    known = _written(feed_mapping.value_counts(feed_mapping.column_values(events, columns)), os.path.join(base, "known"))
    return feed_mapping.propose_mapping(unknown, known, len(columns))


def normalize_without_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalization with missing device, system and auth method left NULL."""
    return normalize.normalize_messages(_raw(spark, data_dir), defaults=None)


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time text of each normalized row parsed with the default ISO 8601 forms."""
    n = normalize.normalize_messages(_raw(spark, data_dir), with_source=True)
    return n.select("partition", "offset", "source_producer", "event_timestamp_raw", "event_timestamp")


def parse_event_time_whole_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time text parsed with the feeds' whole-second pattern only."""
    n = normalize.normalize_messages(_raw(spark, data_dir), with_source=True, time_format="whole_seconds")
    return n.select("partition", "offset", "source_producer", "event_timestamp_raw", "event_timestamp")


def normalization_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw message accounted for as routed, unrouted or rejected with its reason."""
    return normalize.outcome_counts(_raw(spark, data_dir))


def conform_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized rows meeting the Avro contract, projected onto its 18 fields."""
    return contract.conforming(normalize.normalize_messages(_raw(spark, data_dir)))


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized rows that break the contract, naming every missing required field."""
    n = normalize.normalize_messages(_raw(spark, data_dir), with_source=True)
    return contract.violating(n)



# --- contract, Avro publish and decode ------------------------------------------------------

def _registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "schema_registry", balance=False)


def _normalized_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "normalized_messages")


def avro_encode_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each conforming normalized row as an unframed Avro record of contract schema 1."""
    schemas = avro.registry_schemas(_registry(spark, data_dir))
    n = normalize.normalize_messages(_raw(spark, data_dir), with_source=True)
    rows = contract.conforming(n, keep=("partition", "offset"))
    return avro.encode_contract(rows, schemas[1], keep=("partition", "offset", "source_producer"))


def publish_normalized_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry-framed Avro messages for the normalized topic, one per conforming row.

    Writes the messages to a topic folder and returns them read back. Rows that break the
    contract and messages that cannot be normalized are set aside beside it, with reasons.
    """
    schema_id, text = avro.latest_schema_id(_registry(spark, data_dir))
    base = run_dir(spark, "publish")
    decoded = _decoded_once(_raw(spark, data_dir), os.path.join(base, "decoded"))
    flows.set_aside(decoded, os.path.join(base, "rejects", "messages"))
    n = normalize.normalize_classified(decoded, with_source=True)
    contract.violating(n).write.parquet(os.path.join(base, "rejects", "contract"))
    rows = contract.conforming(n, keep=("partition", "offset"))
    enc = avro.encode_contract(rows, text, schema_id, keep=("partition", "offset", "source_producer"))
    messages = enc.select("partition", "offset", "source_producer", F.lit(None).cast("binary").alias("key"), "value")
    return _written(messages, os.path.join(base, "topic"))


def avro_decode_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized-topic values decoded into the 18 contract fields via their writer schema."""
    return avro.decode_normalized(_normalized_topic(spark, data_dir), _registry(spark, data_dir))


def avro_undecodable_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized-topic messages that do not decode, with the reason."""
    return avro.undecodable(_normalized_topic(spark, data_dir), _registry(spark, data_dir))


def schema_id_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized-topic messages per framing schema id, with subject, version and decodable count."""
    return avro.schema_usage(_normalized_topic(spark, data_dir), _registry(spark, data_dir))


def republish_under_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalized topic's history with every value in the latest contract schema.

    The topic is decoded once. Its messages go to a new topic folder; undecodable ones and those that
    break the contract are set aside beside it.
    """
    registry, base = _registry(spark, data_dir), run_dir(spark, "republish")
    schema_id, text = avro.latest_schema_id(registry)
    decoded = _written(republish.classify_for_schema(_normalized_topic(spark, data_dir), registry, schema_id), os.path.join(base, "decoded"))
    decoded.where("reason is not null").select("partition", "offset", "reason").write.parquet(os.path.join(base, "rejects", "avro"))
    republish.violations(decoded).write.parquet(os.path.join(base, "rejects", "contract"))
    return _written(republish.republished(decoded, text, schema_id), os.path.join(base, "topic")).select("partition", "offset", "key", "value")


def load_unified_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalized topic as one analysis table by day, without re-sent copies and in one vocabulary."""
    base = run_dir(spark, "unified-events")
    decoded = _written(unified.classified_by_value(_normalized_topic(spark, data_dir), _registry(spark, data_dir)), os.path.join(base, "decoded"))
    decoded.where("reason is not null").select("partition", "offset", "reason").write.parquet(os.path.join(base, "rejects"))
    unified.load_events(unified.unified_events(decoded), os.path.join(base, "table"))
    return unified.read_events(spark, os.path.join(base, "table"))


def release_anonymized_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events without personal identifiers, no account recognisable by a rare combination of values.

    Pseudonyms depend on a secret drawn for this release, which is written nowhere.
    """
    return _written(anonymity.released_events(load_unified_event_table(spark, data_dir), secrets.token_hex(32)), os.path.join(run_dir(spark, "release"), "events"))


# --- CSV export -----------------------------------------------------------------------------

def export_normalized_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the normalized topic, write it as CSV in contract order (undecodable messages
    set aside with their reason), and read the export back."""
    base = run_dir(spark, "export-csv")
    csv_dir = os.path.join(base, "csv")
    flows.export_topic_csv(_normalized_topic(spark, data_dir), _registry(spark, data_dir), csv_dir, os.path.join(base, "rejects"))
    return export.read_csv(spark, csv_dir)


def stream_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CSV export as a checkpointed stream over the normalized topic, read back."""
    base = run_dir(spark, "stream-export-csv")
    src = read_topic_stream(spark, os.path.join(data_dir, "normalized_messages.parquet"), min_partitions=_par(spark))
    writer = streams.export_stream(
        src, _registry(spark, data_dir), os.path.join(base, "csv"), os.path.join(base, "checkpoint"),
        rejects_dir=os.path.join(base, "rejects"),
    )
    streams.run_available(writer)
    return export.read_csv(spark, os.path.join(base, "csv"))


def export_csv_latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export mode that keeps only the last micro-batch's CSV, read back."""
    base = run_dir(spark, "export-csv-latest")
    src = read_topic_stream(spark, os.path.join(data_dir, "normalized_messages.parquet"), min_partitions=_par(spark))
    writer = streams.export_stream(
        src, _registry(spark, data_dir), os.path.join(base, "csv"), os.path.join(base, "checkpoint"), keep="latest"
    )
    streams.run_available(writer)
    return export.read_csv(spark, os.path.join(base, "csv"))


def resume_exporter_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the CSV exporter from its committed offsets: the pending normalized messages
    are appended to the export and the new offsets committed. Returns the decoded pending
    rows with their partition and offset."""
    base = run_dir(spark, "resume-exporter")
    offsets = read_table(spark, data_dir, "consumer_offsets", balance=False)
    flows.resume_exporter(
        _normalized_topic(spark, data_dir), _registry(spark, data_dir), offsets,
        os.path.join(base, "csv"), os.path.join(base, "rejects"), os.path.join(base, "offsets"),
    )
    pending = topics.pending_messages(_normalized_topic(spark, data_dir), offsets, "csv-exporter", NORMALIZED_TOPIC)
    d = avro.decode_normalized(pending, _registry(spark, data_dir))
    return d.select("partition", "offset", *CONTRACT_COLUMNS)


def resume_normalizer_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the normalizer from its committed offsets: the rows of the pending raw
    messages are written, then the new offsets committed. Returns the written rows."""
    base = run_dir(spark, "resume-normalizer")
    out = os.path.join(base, "normalized")
    flows.resume_normalizer(
        _raw(spark, data_dir), read_table(spark, data_dir, "consumer_offsets", balance=False), out,
        os.path.join(base, "offsets"),
    )
    return spark.read.parquet(out)


# --- feed ingest and delivery audit ---------------------------------------------------------

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def feed_line_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every captured feed line classified: empty, other, a rejection reason, or message."""
    return ingest.line_outcomes(_lines(spark, data_dir))


def ingest_feed_to_raw_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured feed lines turned into keyed JSON messages for the raw topic.

    Writes the messages and, beside them, every rejected event line with its reason; returns
    the messages read back.
    """
    base = run_dir(spark, "ingest")
    outcomes = _written(ingest.classify_lines(_lines(spark, data_dir)), os.path.join(base, "lines"))
    ingest.rejected_lines(outcomes).write.parquet(os.path.join(base, "rejects"))
    return _written(outcomes.where("outcome = 'message'").select("line_id", "feed", "key", "value"), os.path.join(base, "messages"))


def replayed_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event lines a feed sent again after a reconnect, with their first capture."""
    return ingest.replayed_lines(_lines(spark, data_dir))


def stream_ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed ingest as a checkpointed stream over captured lines; the messages read back."""
    base = run_dir(spark, "stream-ingest")
    src = read_feed_lines_stream(spark, os.path.join(data_dir, "feed_lines.parquet"), min_partitions=_par(spark))
    out = os.path.join(base, "messages")
    streams.run_available(streams.ingest_stream(src, out, os.path.join(base, "checkpoints", "messages")))
    rejects = streams.ingest_rejects_stream(src, os.path.join(base, "rejects"), os.path.join(base, "checkpoints", "rejects"))
    streams.run_available(rejects)
    return spark.read.parquet(out).select("line_id", "feed", "key", "value")


def audit_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery report of the raw topic with the first feed's candidate id fields."""
    return audit.audit_deliveries(_raw(spark, data_dir), *audit.FEED1_CANDIDATES)


def audit_deliveries_feed2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery report of the raw topic with the second feed's candidate id fields."""
    return audit.audit_deliveries(_raw(spark, data_dir), *audit.FEED2_CANDIDATES)


# --- topic health ---------------------------------------------------------------------------

def dedupe_redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw topic without producer retries (equal key, value and timestamp)."""
    return topics.dedupe_redelivered(_raw(spark, data_dir))


def stream_dedupe_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry dedupe as a checkpointed stream over the raw topic; the output read back."""
    base = run_dir(spark, "stream-dedupe")
    src = read_topic_stream(spark, os.path.join(data_dir, "raw_messages.parquet"), min_partitions=_par(spark))
    streams.run_available(streams.dedupe_stream(src, os.path.join(base, "out"), os.path.join(base, "checkpoint")))
    return streams.read_deduped(spark, os.path.join(base, "out"))


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and skew per topic partition of the raw and normalized topics."""
    return topics.partition_load(_raw(spark, data_dir), _normalized_topic(spark, data_dir))


def hot_keys_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten raw-topic keys with the most messages."""
    return topics.hot_keys(_raw(spark, data_dir), 10)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages left after each consumer group's committed offset, per partition."""
    return topics.consumer_lag(
        {
            ("event-normalizer", RAW_TOPIC): _raw(spark, data_dir),
            ("csv-exporter", NORMALIZED_TOPIC): _normalized_topic(spark, data_dir),
        },
        read_table(spark, data_dir, "consumer_offsets", balance=False),
    )


def missing_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges of offsets missing from the partitions of both topics."""
    return topics.missing_offsets(_raw(spark, data_dir).unionByName(_normalized_topic(spark, data_dir)))


def rekey_raw_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw topic copied into one keyed by user, so that a user's messages share a partition in order."""
    return _written(topics.rekeyed(_raw(spark, data_dir)), os.path.join(run_dir(spark, "rekey"), "topic"))


def consumer_lag_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each consumer group was behind on every partition at the end of every hour."""
    return lag.consumer_lag_over_time(
        {
            ("event-normalizer", RAW_TOPIC): _raw(spark, data_dir),
            ("csv-exporter", NORMALIZED_TOPIC): _normalized_topic(spark, data_dir),
        },
        read_table(spark, data_dir, "offset_commits", balance=False),
    )


# --- normalized-table profiles --------------------------------------------------------------

def dedupe_normalized_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One normalized row per source and event id, the earliest recorded, kept as a keyed table."""
    table = os.path.join(run_dir(spark, "events"), "table")
    profile.append_new_events(normalize.normalize_messages(_raw(spark, data_dir), with_source=True), table)
    return spark.read.parquet(table)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized events recorded more than an hour after their event time."""
    return profile.late_arrivals(normalize.normalize_messages(_raw(spark, data_dir), with_source=True))


def field_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per source and normalized column, before defaults are filled."""
    return profile.field_null_profile(normalize.normalize_messages(_raw(spark, data_dir), defaults=None))


def value_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct categorical value each source sends, with counts."""
    return profile.value_vocabulary(normalize.normalize_messages(_raw(spark, data_dir)))


# --- security and activity reports over login events ---------------------------------------

def _events(spark: SparkSession, data_dir: str, reused: bool = False) -> DataFrame:
    """Login events; `reused` materializes them once for reports that read them in several
    branches."""
    ev = events.login_events(_normalized_topic(spark, data_dir), _registry(spark, data_dir))
    return events.materialized(ev) if reused else ev


def top_failed_login_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty source addresses with the most failed logins."""
    return security.top_failed_login_ips(_events(spark, data_dir), 20)


def failure_rate_by_auth_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login failure rate per source and authentication method."""
    return security.failure_rate_by_auth_method(_events(spark, data_dir))


def failed_login_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with at least five failed logins in one ten-minute window."""
    return security.failed_login_bursts(_events(spark, data_dir))


def brute_force_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with at least 20 failures from at least 5 addresses in a day."""
    return security.brute_force_targets(_events(spark, data_dir))


def compromise_after_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful logins after at least three failures in the previous ten minutes."""
    return security.compromise_after_failures(_events(spark, data_dir))


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive events of a user too far apart for the time between them."""
    return security.impossible_travel(_events(spark, data_dir, reused=True))


def sessionize_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user sessions split after thirty idle minutes."""
    return security.sessionize_by_gap(_events(spark, data_dir, reused=True))


def new_device_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """First appearance of each additional device fingerprint of a user."""
    return security.new_device_logins(_events(spark, data_dir, reused=True))


def shared_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device fingerprints used by more than one account."""
    return security.shared_fingerprints(_events(spark, data_dir))


def login_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of every login from the account's earlier events alone."""
    return risk.login_risk_features(_events(spark, data_dir, reused=True))


def attack_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed logins grouped into campaigns across accounts and addresses."""
    return campaigns.attack_campaigns(_events(spark, data_dir, reused=True))


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts grouped transitively through shared device fingerprints."""
    return graph.linked_account_groups(_events(spark, data_dir, reused=True))


def session_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, events, time span and addresses per login session."""
    return activity.session_activity_summary(_events(spark, data_dir))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's largest number of login sessions open at once."""
    return concurrency.peak_concurrent_sessions(activity.session_activity_summary(_events(spark, data_dir)))


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user activity, failures, addresses, countries and VPN use."""
    return activity.user_activity_profile(_events(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users per UTC day and source."""
    return activity.daily_active_users(_events(spark, data_dir))


def hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per UTC hour, source and event type."""
    return activity.hourly_event_counts(_events(spark, data_dir))


def latency_summary_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact request latency statistics per country and source."""
    return activity.latency_summary_by_country(_events(spark, data_dir))


def vpn_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of events over VPN per country and source."""
    return activity.vpn_share_by_country(_events(spark, data_dir))


def approx_distinct_users_by_country_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per UTC day and country, exact below 100."""
    return approx.approx_distinct_users_by_country_day(_events(spark, data_dir, reused=True))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile latency per source and event type."""
    return approx.approx_latency_quantiles(_events(spark, data_dir))


def heavy_hitter_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users producing at least one percent of all events."""
    return approx.heavy_hitter_users(_events(spark, data_dir, reused=True))


# --- continuous normalization and event-time streams ----------------------------------------

def stream_normalize_raw_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalization as a checkpointed append-only stream from the earliest offsets; the
    merged sink read back with source partition and offset."""
    base = run_dir(spark, "stream-normalize")
    src = read_topic_stream(spark, os.path.join(data_dir, "raw_messages.parquet"), min_partitions=_par(spark))
    out = os.path.join(base, "normalized")
    streams.run_available(streams.normalize_stream(src, out, os.path.join(base, "checkpoint")))
    return streams.read_normalized_sink(spark, out)


def stream_publish_normalized_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalization and Avro publishing as a checkpointed stream over the raw topic, with
    everything left out set aside; the published messages read back."""
    src = read_topic_stream(spark, os.path.join(data_dir, "raw_messages.parquet"), min_partitions=_par(spark))
    out = streams.publish_available(src, _registry(spark, data_dir), run_dir(spark, "stream-publish"))
    return spark.read.parquet(out).select("partition", "offset", "source_producer", "key", "value")


def stream_feed_to_csv_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines through ingest, Avro publishing and CSV export, each a continuous job that
    follows the one before it; the CSV records read back."""
    src = read_feed_lines_stream(spark, os.path.join(data_dir, "feed_lines.parquet"), min_partitions=_par(spark))
    out = streams.feed_to_csv_available(src, _registry(spark, data_dir), run_dir(spark, "stream-feed-to-csv"))
    return export.read_csv(spark, out)


def stream_event_counts_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-minute event counts per type on the normalized stream under a one-hour watermark."""
    base = run_dir(spark, "stream-event-counts")
    src = read_topic_stream(spark, os.path.join(data_dir, "normalized_messages.parquet"), min_partitions=_par(spark))
    out = os.path.join(base, "counts")
    streams.run_available(
        streams.event_counts_watermarked(src, _registry(spark, data_dir), out, os.path.join(base, "checkpoint"))
    )
    return spark.read.schema("window_start timestamp, window_end timestamp, event_type string, events bigint").parquet(out)


def stream_failed_login_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed-login burst alerts emitted from the normalized stream as windows close."""
    base = run_dir(spark, "stream-alerts")
    src = read_topic_stream(spark, os.path.join(data_dir, "normalized_messages.parquet"), min_partitions=_par(spark))
    out = os.path.join(base, "alerts")
    streams.run_available(
        streams.failed_login_alerts(src, _registry(spark, data_dir), out, os.path.join(base, "checkpoint"))
    )
    return spark.read.schema(
        "user_id string, window_start timestamp, window_end timestamp, failures bigint, distinct_ips bigint"
    ).parquet(out)


# --- chained flow and behaviour models ------------------------------------------------------

def feed_to_csv_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured feed lines through raw topic, normalization, contract, Avro publish, decode
    and CSV export, each hop written to its own folder; the CSV records read back."""
    base = run_dir(spark, "feed-to-csv")
    return flows.feed_to_csv(_lines(spark, data_dir), _registry(spark, data_dir), base)


def login_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each login scored by how unusual its address, device, country, hour and latency are for its user."""
    return behaviour.login_anomaly_scores(_events(spark, data_dir, reused=True))


def login_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users clustered by failure rate, VPN share, devices, countries, addresses and latency."""
    return behaviour.login_behaviour_clusters(_events(spark, data_dir, reused=True))


# --- operational summaries ------------------------------------------------------------------

def contract_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract violations per source, missing field and UTC day of record time."""
    return contract.violation_counts(normalize.normalize_messages(_raw(spark, data_dir)))


def dialect_mix_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages per UTC hour by routing outcome (French, English, both, neither, rejected)."""
    return normalize.dialect_mix_by_hour(_raw(spark, data_dir))


def feed_reconnect_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed reconnect: capture gap before it and event lines replayed after it."""
    return feeds.reconnect_gaps(_lines(spark, data_dir))

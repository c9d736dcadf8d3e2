"""Streaming jobs equal their batch form, and survive restarts on the same checkpoint."""

import os

import pyarrow.parquet as pq
import pytest

from helpers import spark_multiset

from eventfuse import jobs
from eventfuse.sources.tables import read_feed_lines_stream, read_table, read_topic_stream
from eventfuse.streaming import jobs as streams


def split_table(src_dir, table, dst, parts):
    """Write a table as `parts` files, in offset (or line) order, into `dst`; returns the paths
    so a test can drop them in one at a time."""
    t = pq.read_table(f"{src_dir}/{table}.parquet")
    order = "offset" if "offset" in t.column_names else "line_id"
    t = t.sort_by([(order, "ascending")])
    n = t.num_rows
    paths = []
    for i in range(parts):
        chunk = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        p = os.path.join(dst, f"part-{i:03d}.parquet")
        paths.append((p, chunk))
    return paths


def drop_in(paths):
    for p, chunk in paths:
        pq.write_table(chunk, p)


@pytest.fixture
def work(tmp_path):
    return str(tmp_path)


def test_normalize_stream_resumes_without_loss_or_repeat(spark, sf_small, work):
    inbox = os.path.join(work, "raw")
    os.makedirs(inbox)
    files = split_table(sf_small, "raw_messages", inbox, 4)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    drop_in(files[:2])
    streams.run_available(streams.normalize_stream(read_topic_stream(spark, inbox, max_files_per_trigger=1), out, ckpt))
    first = spark.read.parquet(out).count()
    drop_in(files[2:])
    streams.run_available(streams.normalize_stream(read_topic_stream(spark, inbox, max_files_per_trigger=1), out, ckpt))
    streams.run_available(streams.normalize_stream(read_topic_stream(spark, inbox), out, ckpt))
    got = streams.read_normalized_sink(spark, out)
    batch = jobs.normalize.normalize_messages(read_table(spark, sf_small, "raw_messages"), with_source=True)
    assert 0 < first < got.count()
    assert spark_multiset(got) == spark_multiset(batch)
    assert spark.sql("select count(*) from french_events").isStreaming
    # Another job can follow one branch of the sink as a stream.
    french = spark.readStream.schema(spark.read.parquet(out).schema).parquet(out).where("source_producer = 'producer1'")
    assert french.isStreaming
    assert sorted(os.listdir(out))[-2:] == ["source_producer=producer1", "source_producer=producer2"]


def test_ingest_stream_matches_batch(spark, sf_small, work):
    inbox = os.path.join(work, "lines")
    os.makedirs(inbox)
    files = split_table(sf_small, "feed_lines", inbox, 3)
    out, ckpt = os.path.join(work, "out", "messages"), os.path.join(work, "ckpt")
    drop_in(files[:1])
    streams.run_available(streams.ingest_stream(read_feed_lines_stream(spark, inbox, 1), out, ckpt))
    drop_in(files[1:])
    streams.run_available(streams.ingest_stream(read_feed_lines_stream(spark, inbox, 1), out, ckpt))
    streams.run_available(streams.ingest_stream(read_feed_lines_stream(spark, inbox, 1), out, ckpt))
    got = spark.read.parquet(out).select("line_id", "feed", "key", "value")
    assert spark_multiset(got) == spark_multiset(jobs.ingest_feed_to_raw_topic(spark, sf_small))
    aside = os.path.join(work, "out", "rejects")
    streams.run_available(streams.ingest_rejects_stream(read_feed_lines_stream(spark, inbox, 1), aside, ckpt + "-rejects"))
    assert spark.read.parquet(aside).count() == jobs.ingest.rejected_event_lines(read_table(spark, sf_small, "feed_lines")).count() > 0


def test_continuous_publishing_equals_batch_publishing(spark, odd_dir):
    got = jobs.stream_publish_normalized_avro(spark, odd_dir)
    assert spark_multiset(got) == spark_multiset(jobs.publish_normalized_avro(spark, odd_dir))


def test_dedupe_stream_equals_batch(spark, sf_small, work):
    inbox = os.path.join(work, "raw")
    os.makedirs(inbox)
    files = split_table(sf_small, "raw_messages", inbox, 4)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    drop_in(files[:2])
    streams.run_available(streams.dedupe_stream(read_topic_stream(spark, inbox, max_files_per_trigger=1), out, ckpt))
    drop_in(files[2:])
    streams.run_available(streams.dedupe_stream(read_topic_stream(spark, inbox, max_files_per_trigger=1), out, ckpt))
    streams.run_available(streams.dedupe_stream(read_topic_stream(spark, inbox), out, ckpt))
    got = streams.read_deduped(spark, out)
    assert spark_multiset(got) == spark_multiset(jobs.dedupe_redelivered_messages(spark, sf_small))


def test_registered_stream_queries_equal_batch(spark, sf_small):
    s = jobs.stream_normalize_raw_topic(spark, sf_small)
    b = jobs.normalize.normalize_messages(read_table(spark, sf_small, "raw_messages"), with_source=True)
    assert spark_multiset(s) == spark_multiset(b.select(*s.columns))
    assert spark_multiset(jobs.stream_export_csv(spark, sf_small)) == spark_multiset(jobs.export_normalized_csv(spark, sf_small))
    assert spark_multiset(jobs.stream_ingest_feed(spark, sf_small)) == spark_multiset(jobs.ingest_feed_to_raw_topic(spark, sf_small))


def test_normalizer_side_output_matches_batch_rejects(spark, sf_small, work):
    inbox = os.path.join(work, "raw")
    os.makedirs(inbox)
    drop_in(split_table(sf_small, "raw_messages", inbox, 3))
    out, ckpt = os.path.join(work, "rejects"), os.path.join(work, "ckpt")
    streams.run_available(streams.normalize_rejects_stream(read_topic_stream(spark, inbox, max_files_per_trigger=1), out, ckpt))
    got = spark.read.parquet(out)
    from pyspark.sql import functions as F

    rejected = jobs.reject_malformed_messages(spark, sf_small)
    unrouted = jobs.unrouted_messages(spark, sf_small).select("partition", "offset", "key", F.lit("unrouted").alias("reason"))
    assert spark_multiset(got) == spark_multiset(rejected.unionByName(unrouted))

"""Readers and writers for topics, feed captures and metadata tables.

A topic is either a Kafka topic (read with Spark's Kafka source) or a folder of Parquet
files with the Kafka source's columns. Every transform takes the resulting envelope
DataFrame and does not care which one supplied it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import ENVELOPE_SCHEMA, FEED_LINE_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` in a data folder holding one `<name>.parquet` per table."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, balance: bool = True) -> DataFrame:
    """A table of the data folder. With `balance`, see `balanced`."""
    df = spark.read.parquet(table_path(data_dir, name))
    return balanced(df) if balance else df


def balanced(df: DataFrame) -> DataFrame:
    """`df` spread over at least the cluster's default parallelism.

    Parquet splits only at row-group boundaries, so a small or single-row-group file scans
    in one or two tasks and leaves the rest of the cluster idle during CPU-heavy decoding.
    Such scans get a round-robin repartition; a large input already has enough splits and
    is returned as it is, with no shuffle added.
    """
    if df.isStreaming:
        return df
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # No RDD view (for example a Spark Connect session): use the input as it is.
        return df
    return df if splits >= target else df.repartition(target)


def read_topic(spark: SparkSession, path: str, kafka: dict[str, str] | None = None) -> DataFrame:
    """Batch read of a whole topic, from the earliest offset of every partition."""
    if kafka:
        opts = {"startingOffsets": "earliest", "endingOffsets": "latest", **kafka}
        return spark.read.format("kafka").options(**opts).load()
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def _stream_reader(spark: SparkSession, schema, path: str, max_files_per_trigger: int | None):
    """A file stream reader for `path`; a single file is watched through its folder, with
    a name filter, since a file stream source watches folders."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_topic_stream(
    spark: SparkSession,
    path: str,
    kafka: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Streaming read of a topic from its earliest offsets; new files or records follow.

    `min_partitions` spreads each micro-batch over at least that many tasks: Kafka splits
    offset ranges itself, a folder of files is repartitioned.
    """
    if kafka:
        opts = {"startingOffsets": "earliest", **kafka}
        if min_partitions:
            opts.setdefault("minPartitions", str(min_partitions))
        return spark.readStream.format("kafka").options(**opts).load()
    df = _stream_reader(spark, ENVELOPE_SCHEMA, path, max_files_per_trigger)
    return df.repartition(min_partitions) if min_partitions else df


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FEED_LINE_SCHEMA).parquet(path)


def read_feed_lines_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, min_partitions: int | None = None
) -> DataFrame:
    df = _stream_reader(spark, FEED_LINE_SCHEMA, path, max_files_per_trigger)
    return df.repartition(min_partitions) if min_partitions else df


def read_text_feed(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Feed lines from plain text capture files, one event-stream line per text line."""
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.lit(feed).alias("feed"),
        F.current_timestamp().alias("captured_at"),
        F.col("value").cast("binary").alias("line"),
    )


def write_topic(df: DataFrame, path: str, kafka: dict[str, str] | None = None, mode: str = "append") -> None:
    """Publish key/value rows to a Kafka topic or append them to a topic folder."""
    if kafka:
        df.select("key", "value").write.format("kafka").options(**kafka).save()
    else:
        df.write.mode(mode).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def write_batch(path: str, write) -> None:
    """Run `write(path, mode)` for one micro-batch's own folder.

    A replayed batch covers the same input, so it replaces whatever an earlier attempt left in
    the folder, finished or not.
    """
    write(path, "overwrite")

"""Data-quality profiles and idempotent tables over normalized events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import NORMALIZED_COLUMNS
from ..sources.tables import path_exists

VOCABULARY_COLUMNS = ("country_code", "device_type", "operating_system", "event_type", "auth_method")


def _unpivot_sql(pairs: list[tuple[str, str]]) -> str:
    parts = ", ".join(f"'{name}', {expr}" for name, expr in pairs)
    return f"stack({len(pairs)}, {parts})"


def field_null_profile(normalized: DataFrame) -> DataFrame:
    """Per source and column: rows of the source and rows where that column is NULL."""
    agg = normalized.groupBy("source_producer").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"n_{c}") for c in NORMALIZED_COLUMNS],
    )
    stacked = F.expr(_unpivot_sql([(c, f"`n_{c}`") for c in NORMALIZED_COLUMNS]) + " AS (column_name, nulls)")
    return agg.select("source_producer", stacked, "rows").select("source_producer", "column_name", "rows", "nulls")


def value_vocabulary(normalized: DataFrame, columns: tuple[str, ...] = VOCABULARY_COLUMNS) -> DataFrame:
    """Every distinct value (NULL included) per source and categorical column, with counts."""
    stacked = F.expr(_unpivot_sql([(c, f"`{c}`") for c in columns]) + " AS (column_name, value)")
    return (
        normalized.select("source_producer", stacked)
        .groupBy("source_producer", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def late_arrivals(normalized: DataFrame, threshold_ms: int = 3_600_000) -> DataFrame:
    """Rows recorded more than `threshold_ms` after their own event time.

    lateness_ms is the difference in milliseconds, rounded down.
    """
    diff_us = F.col("normalization_timestamp") * 1000 - F.unix_micros("event_timestamp")
    lateness = ((diff_us - F.pmod(diff_us, F.lit(1000))) / 1000).cast("bigint")
    return (
        normalized.where(F.col("event_timestamp").isNotNull())
        .withColumn("lateness_ms", lateness)
        .where(F.col("lateness_ms") > threshold_ms)
        .select("partition", "offset", "source_producer", "event_id", "event_timestamp", "lateness_ms")
    )


def dedupe_events(normalized: DataFrame) -> DataFrame:
    """One row per (source_producer, event_id): the earliest recorded, then smallest
    partition and offset. A partial `min` over a struct keeps hot ids cheap."""
    rest = [c for c in normalized.columns if c not in ("normalization_timestamp", "partition", "offset")]
    firsts = normalized.groupBy("source_producer", "event_id").agg(
        F.min(F.struct("normalization_timestamp", "partition", "offset", *[F.col(c).alias(f"_{c}") for c in rest])).alias("m")
    )
    cols = ["partition", "offset", *NORMALIZED_COLUMNS]
    return firsts.select(
        *[
            F.col(f"m.{c}").alias(c) if c in ("normalization_timestamp", "partition", "offset") else F.col(f"m._{c}").alias(c)
            for c in cols
        ]
    )


def append_new_events(normalized: DataFrame, table_dir: str) -> None:
    """Keep `table_dir` as a table keyed by (source_producer, event_id): append the earliest
    row of every key not yet in it. Rerunning on the same input adds no rows; a key already
    present keeps the row recorded first. Nothing in the table is rewritten or deleted.
    """
    spark = normalized.sparkSession
    firsts = dedupe_events(normalized)
    if path_exists(spark, table_dir):
        existing = spark.read.parquet(table_dir).select("source_producer", "event_id")
        firsts = firsts.join(existing, ["source_producer", "event_id"], "left_anti")
    firsts.write.mode("append").parquet(table_dir)

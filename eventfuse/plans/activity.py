"""Activity and traffic reports over login events (exact aggregates)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import utc_hour_start
from .events import is_failure, is_success, utc_day


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct non-NULL users and events per UTC day and source."""
    return events.groupBy(utc_day(F.col("t")).alias("day"), "source_producer").agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("events")
    )


def hourly_event_counts(events: DataFrame) -> DataFrame:
    """Events per UTC hour, source and event type (NULL type is its own group)."""
    return events.groupBy(utc_hour_start(F.col("t")).alias("hour"), "source_producer", "event_type").agg(
        F.count(F.lit(1)).alias("events")
    )


def latency_summary_by_country(events: DataFrame) -> DataFrame:
    """Count, min, max and mean latency per country and source; NULL stats when no latency."""
    return events.groupBy("country_code", "source_producer").agg(
        F.count("request_latency_ms").alias("n"),
        F.min("request_latency_ms").alias("min_ms"),
        F.max("request_latency_ms").alias("max_ms"),
        F.avg("request_latency_ms").alias("avg_ms"),
    )


def vpn_share_by_country(events: DataFrame) -> DataFrame:
    """Events, events with a known VPN flag, VPN events and their share per country and source."""
    agg = events.groupBy("country_code", "source_producer").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("uses_vpn").alias("vpn_known"),
        F.count(F.when(F.col("uses_vpn"), 1)).alias("vpn_events"),
    )
    return agg.withColumn(
        "vpn_share", F.when(F.col("vpn_known") > 0, F.col("vpn_events") / F.col("vpn_known"))
    )


def session_activity_summary(events: DataFrame) -> DataFrame:
    """Users, events, first and last time and addresses per source and session id."""
    e = events.where(F.col("session_id").isNotNull())
    return e.groupBy("source_producer", "session_id").agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("events"),
        F.min("t").alias("first_time"),
        F.max("t").alias("last_time"),
        F.count_distinct("ip_address").alias("distinct_ips"),
    )


def user_activity_profile(events: DataFrame) -> DataFrame:
    """Per user: events, failures, successes, addresses, countries, VPN events, time span."""
    e = events.where(F.col("user_id").isNotNull())
    return e.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(is_failure(), 1)).alias("failures"),
        F.count(F.when(is_success(), 1)).alias("successes"),
        F.count_distinct("ip_address").alias("distinct_ips"),
        F.count_distinct("country_code").alias("distinct_countries"),
        F.count(F.when(F.col("uses_vpn"), 1)).alias("vpn_events"),
        F.min("t").alias("first_time"),
        F.max("t").alias("last_time"),
    )

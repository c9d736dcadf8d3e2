"""Account-security reports over login events.

All reports take the event table of `plans.events.login_events`. Aggregations are keyed by
user *and* a time window or day wherever the question allows it, so a heavily attacked
account is spread over many tasks rather than landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .events import is_failure, is_success, utc_day
from .sequences import running_max_time, time_bucket, with_previous

TEN_MINUTES = 600


def failed_login_bursts(events: DataFrame, min_failures: int = 5, window_seconds: int = TEN_MINUTES) -> DataFrame:
    """Users with at least `min_failures` failures in one fixed window [k*w, (k+1)*w)."""
    f = events.where(is_failure() & F.col("user_id").isNotNull())
    start = F.timestamp_seconds(F.floor(F.unix_seconds("t") / window_seconds) * window_seconds)
    return (
        f.groupBy("user_id", start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("failures"), F.count_distinct("ip_address").alias("distinct_ips"))
        .where(F.col("failures") >= min_failures)
    )


def brute_force_targets(events: DataFrame, min_failures: int = 20, min_ips: int = 5) -> DataFrame:
    """Accounts with at least `min_failures` failures from at least `min_ips` addresses in a UTC day."""
    e = events.where(F.col("user_id").isNotNull() & (is_failure() | is_success()))
    daily = e.groupBy("user_id", utc_day(F.col("t")).alias("day")).agg(
        F.count(F.when(is_failure(), 1)).alias("failures"),
        F.count_distinct(F.when(is_failure(), F.col("ip_address"))).alias("distinct_ips"),
        F.count(F.when(is_success(), 1)).alias("successes"),
    )
    return daily.where((F.col("failures") >= min_failures) & (F.col("distinct_ips") >= min_ips))


def compromise_after_failures(events: DataFrame, min_failures: int = 3, lookback_seconds: int = TEN_MINUTES) -> DataFrame:
    """Successful logins preceded by at least `min_failures` failures of the same user in
    the `lookback_seconds` before them (the success instant itself excluded).

    Events are bucketed by lookback-sized time slots; each failure is also copied into the
    next slot, so a success sees every failure of its lookback inside its own (user, slot)
    partition and no user's history is ever handled by one task.

    Both counts are running sums. A failure adds 1 at its time and takes it back when the lookback has
    passed; for addresses, at the next failure from the same address if that is sooner.
    """
    e = events.where(F.col("user_id").isNotNull() & (is_failure() | is_success()))
    slot, us = time_bucket(F.col("t"), lookback_seconds), F.unix_micros("t")
    slots = F.when(is_failure(), F.array(slot, slot + 1)).otherwise(F.array(slot))
    rows = e.select("user_id", "t", us.alias("_at"), "ip_address", is_failure().alias("_fail"), "partition", "offset", F.explode(slots).alias("_slot"))
    # One shuffle serves both windows.
    rows = rows.repartition("user_id", "_slot")
    again = F.lead("_at").over(Window.partitionBy("user_id", "_slot", "_fail", "ip_address").orderBy("_at"))
    end = F.col("_at") + lookback_seconds * 1_000_000
    known = F.col("ip_address").isNotNull().cast("int")

    def step(at, failures, ips):
        return F.struct(at.alias("at"), F.lit(failures).alias("failures"), ips.alias("ips"))

    steps = F.array(step(F.col("_at"), 1, known), step(end, -1, F.lit(0)), step(F.least(end, F.col("_again")), 0, -known))
    moves = rows.withColumn("_again", again).withColumn(
        "_step", F.explode(F.when(F.col("_fail"), steps).otherwise(F.array(step(F.col("_at"), 0, F.lit(0)))))
    )
    # A success is read before the steps of the same instant.
    so_far = Window.partitionBy("user_id", "_slot").orderBy("_step.at", "_fail").rowsBetween(Window.unboundedPreceding, 0)
    scored = moves.withColumns({"failures": F.sum("_step.failures").over(so_far), "distinct_ips": F.sum("_step.ips").over(so_far)})
    return scored.where(~F.col("_fail") & (F.col("failures") >= min_failures)).select(
        "user_id", F.col("t").alias("success_time"), "failures", "distinct_ips", "ip_address", "partition", "offset"
    )


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = 6371.0):
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * radius_km * F.asin(F.sqrt(a))


def impossible_travel(events: DataFrame, min_km: float = 100.0, max_kmh: float = 900.0) -> DataFrame:
    """Consecutive located events of a user too far apart for the time between them."""
    located = events.where(
        F.col("user_id").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select("user_id", "t", "partition", "offset", "latitude", "longitude", "country_code")
    paired = with_previous(
        located, "user_id", "t", ["t", "partition", "offset"], ["t", "latitude", "longitude", "country_code"]
    )
    hours = (F.unix_micros("t") - F.unix_micros("prev_t")) / F.lit(3_600_000_000.0)
    dist = haversine_km(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"))
    out = paired.where(F.col("prev_t").isNotNull()).select(
        "user_id",
        F.col("prev_t").alias("prev_time"),
        F.col("t").alias("time"),
        F.col("prev_country_code").alias("prev_country"),
        F.col("country_code").alias("country"),
        dist.alias("distance_km"),
        F.when(hours > 0, dist / hours).alias("speed_kmh"),
        hours.alias("_hours"),
        "partition",
        "offset",
    )
    flagged = (F.col("distance_km") > min_km) & ((F.col("_hours") == 0) | (F.col("speed_kmh") > max_kmh))
    return out.where(flagged).drop("_hours")


def sessionize_by_gap(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per-user sessions that end after `gap_seconds` without events."""
    e = events.where(F.col("user_id").isNotNull()).select("user_id", "t", "partition", "offset", "event_type")
    paired = with_previous(e, "user_id", "t", ["t", "partition", "offset"], ["t"])
    gap = F.unix_micros("t") - F.unix_micros("prev_t")
    starts = paired.withColumn(
        "_start", F.when(F.col("prev_t").isNull() | (gap > gap_seconds * 1_000_000), F.col("t"))
    )
    labelled = running_max_time(starts, "user_id", "t", "_start", "session_start")
    return labelled.groupBy("user_id", "session_start").agg(
        F.max("t").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(is_failure(), 1)).alias("failures"),
    )


def new_device_logins(events: DataFrame) -> DataFrame:
    """First appearance of each fingerprint of a user, other than the user's first one."""
    e = events.where(
        F.col("user_id").isNotNull() & F.col("device_fingerprint").isNotNull() & (F.col("device_fingerprint") != "")
    )
    firsts = e.groupBy("user_id", "device_fingerprint").agg(
        F.min(F.struct("t", "partition", "offset", "event_type")).alias("first")
    )
    user_first = firsts.groupBy("user_id").agg(F.min(F.struct("first", "device_fingerprint")).alias("uf"))
    joined = firsts.join(user_first, "user_id")
    return joined.where(F.col("device_fingerprint") != F.col("uf.device_fingerprint")).select(
        "user_id",
        "device_fingerprint",
        F.col("first.t").alias("first_time"),
        F.col("first.event_type").alias("event_type"),
        F.col("first.partition").alias("partition"),
        F.col("first.offset").alias("offset"),
    )


def shared_fingerprints(events: DataFrame, min_users: int = 2) -> DataFrame:
    """Fingerprints seen with at least `min_users` distinct accounts."""
    e = events.where(F.col("device_fingerprint").isNotNull() & (F.col("device_fingerprint") != ""))
    return (
        e.groupBy("device_fingerprint")
        .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("events"))
        .where(F.col("users") >= min_users)
    )


def top_failed_login_ips(events: DataFrame, k: int = 20) -> DataFrame:
    """The `k` addresses with the most failed logins; ties go to the smaller address."""
    per_ip = (
        events.where(is_failure() & F.col("ip_address").isNotNull())
        .groupBy("ip_address")
        .agg(F.count(F.lit(1)).alias("failures"), F.count_distinct("user_id").alias("users"))
    )
    top = per_ip.orderBy(F.desc("failures"), F.asc("ip_address")).limit(k)
    # `top` holds at most k rows, so ranking it in a single partition is cheap.
    w = Window.orderBy(F.desc("failures"), F.asc("ip_address"))
    return top.select(F.row_number().over(w).alias("rank"), "ip_address", "failures", "users")


def failure_rate_by_auth_method(events: DataFrame) -> DataFrame:
    """Login attempts, failures and failure rate per source and authentication method."""
    e = events.where(is_failure() | is_success())
    return e.groupBy("source_producer", "auth_method").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(is_failure(), 1)).alias("failures"),
    ).withColumn("failure_rate", F.col("failures") / F.col("attempts"))

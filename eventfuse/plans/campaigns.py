"""Attack campaigns: failed logins connected through shared accounts and addresses.

Two failures of one account, or from one address, belong together if at most a minute lies between
them. Sorted by time, such failures form runs, so links need only be drawn between neighbours. Each
failure then joins a run of its account with a run of its address, and a campaign is a connected
component of runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .events import is_failure, is_success, materialized
from .graph import component_labels
from .sequences import running_max_time, time_bucket, with_previous

HOUR = 3600


def _with_run(failures: DataFrame, key: str, gap_seconds: int, out: str) -> DataFrame:
    """Adds `out`, a text equal for failures in one run of the same `key`; without a key, a failure is a run alone."""
    known = with_previous(failures.where(F.col(key).isNotNull()), key, "t", ["t", "partition", "offset"], ["t"])
    gap = F.unix_micros("t") - F.unix_micros("prev_t")
    starts = known.withColumn("_start", F.when(F.col("prev_t").isNull() | (gap > gap_seconds * 1_000_000), F.col("t")))
    runs = running_max_time(starts, key, "t", "_start", "_run")
    named = runs.select(*failures.columns, F.concat_ws(":", F.lit(key), F.unix_micros("_run").cast("string"), key).alias(out))
    alone = failures.where(F.col(key).isNull()).withColumn(out, F.concat_ws(":", F.lit("alone"), F.col("partition").cast("string"), F.col("offset").cast("string")))
    return named.unionByName(alone)


def attack_campaigns(events: DataFrame, min_failures: int = 5, gap_seconds: int = 60, entry_seconds: int = 600) -> DataFrame:
    """One row for each campaign of at least `min_failures` failures.

    Its first failure (by time, partition, offset) names it. entered_users counts the attacked accounts
    with a successful login from its start until `entry_seconds` after its end.
    """
    failures = events.where(is_failure()).select("partition", "offset", "t", "user_id", "ip_address")
    runs = materialized(_with_run(_with_run(failures, "user_id", gap_seconds, "a"), "ip_address", gap_seconds, "b"))
    members = materialized(runs.join(component_labels(runs), "a"))
    campaigns = members.groupBy("label").agg(
        F.min(F.struct("t", "partition", "offset")).alias("first"),
        F.max("t").alias("end_time"),
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("ip_address").alias("ip_addresses"),
    ).where(F.col("failures") >= min_failures)
    until = F.col("end_time") + F.make_dt_interval(secs=F.lit(entry_seconds))
    attacked = members.where("user_id is not null").select("label", "user_id").distinct().join(campaigns, "label")
    # Successes meet campaigns by account and hour, so one account's history is spread over many tasks.
    hours = F.sequence(time_bucket(F.col("first.t"), HOUR), time_bucket(until, HOUR))
    watched = attacked.select("label", "user_id", F.col("first.t").alias("start"), until.alias("until"), F.explode(hours).alias("hour"))
    successes = events.where(is_success() & F.col("user_id").isNotNull()).select("user_id", "t", time_bucket(F.col("t"), HOUR).alias("hour"))
    entered = watched.join(successes, ["user_id", "hour"]).where(F.col("t").between(F.col("start"), F.col("until")))
    counts = entered.groupBy("label").agg(F.count_distinct("user_id").alias("entered"))
    return campaigns.join(counts, "label", "left").select(
        F.col("first.partition").alias("first_partition"), F.col("first.offset").alias("first_offset"), F.col("first.t").alias("start_time"),
        "end_time", "failures", "users", "ip_addresses", F.coalesce("entered", F.lit(0)).alias("entered_users"),
    )

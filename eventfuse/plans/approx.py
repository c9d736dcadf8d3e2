"""Sketch-based reports with stated error bounds.

* Distinct users per day and country use HyperLogLog++ (`approx_count_distinct`) with a 1%
  relative standard deviation, so a 5% error is a five-sigma event. Groups whose estimate is
  small are recounted exactly on just their own rows, which makes every count below 100
  exact at the cost of a shuffle proportional to those small groups only.
* Latency quantiles use Spark's Greenwald-Khanna summary (`percentile_approx`) with an
  accuracy of 10,000, a rank error of at most n/10,000.
* Heavy hitters use mergeable Misra-Gries summaries: each input partition keeps at most k
  counters (a pandas `value_counts` in `mapInPandas`), the summaries are summed with one
  small group-by, and only users whose summed estimate could reach the threshold are then
  counted exactly. Misra-Gries undercounts by at most N/(k+1), so no heavy hitter is missed,
  and the candidates number at most 1/(share - 1/(k+1)), a bound that makes broadcasting
  them safe. No per-user count of all users is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .events import utc_day

EXACT_BELOW = 200


def approx_distinct_users_by_country_day(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per UTC day and country; exact when the count is small."""
    keyed = events.select(utc_day(F.col("t")).alias("day"), "country_code", "user_id")
    est = keyed.groupBy("day", "country_code").agg(F.approx_count_distinct("user_id", rsd).alias("estimate"))
    small = est.where(F.col("estimate") < EXACT_BELOW).select("day", "country_code")
    # Null-safe join keys: a NULL country is its own group.
    cond = (keyed["day"] == small["day"]) & keyed["country_code"].eqNullSafe(small["country_code"])
    exact = (
        keyed.join(small, cond, "left_semi")
        .groupBy("day", "country_code")
        .agg(F.count_distinct("user_id").alias("exact"))
    )
    cond2 = (est["day"] == exact["day"]) & est["country_code"].eqNullSafe(exact["country_code"])
    return est.join(exact, cond2, "left").select(
        est["day"], est["country_code"], F.coalesce(exact["exact"], est["estimate"]).alias("users")
    )


def approx_latency_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 95th and 99th percentile latency per source and event type."""
    e = events.where(F.col("request_latency_ms").isNotNull())
    q = F.percentile_approx("request_latency_ms", [0.5, 0.95, 0.99], accuracy)
    agg = e.groupBy("source_producer", "event_type").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "source_producer", "event_type", "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p95"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def _misra_gries(k: int):
    """Per-partition summary: the k largest counts, each lowered by the (k+1)-th largest."""

    def summarize(frames):
        import pandas as pd

        counts = None
        for frame in frames:
            c = frame["user_id"].dropna().value_counts()
            counts = c if counts is None else counts.add(c, fill_value=0)
        if counts is None or counts.empty:
            return
        counts = counts.sort_values(ascending=False)
        if len(counts) > k:
            counts = counts.iloc[:k] - counts.iloc[k]
            counts = counts[counts > 0]
        yield pd.DataFrame({"user_id": counts.index.astype(str), "estimate": counts.values.astype("int64")})

    return summarize


def heavy_hitter_users(events: DataFrame, share: float = 0.01, counters: int = 1000) -> DataFrame:
    """Users with at least `share` of all events, with their exact counts."""
    if not 1 / (counters + 1) < share:
        raise ValueError("counters must exceed 1/share")
    total = events.select(F.count(F.lit(1))).scalar()
    summaries = events.select("user_id").mapInPandas(_misra_gries(counters), "user_id string, estimate bigint")
    merged = summaries.groupBy("user_id").agg(F.sum("estimate").alias("estimate"))
    # Misra-Gries undercounts by at most total/(counters+1): keep every user that could reach
    # the threshold. At most 1/(share - 1/(counters+1)) users qualify, so broadcasting is safe.
    floor = F.lit(share) * total - total / F.lit(counters + 1)
    candidates = merged.where(F.col("estimate") >= floor).select("user_id")
    exact = (
        events.join(F.broadcast(candidates), "user_id", "left_semi")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    return exact.where(F.col("events") >= F.lit(share) * total)

"""The largest number of login sessions open at one instant of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import utc_date
from .sequences import sums_before

DAY_MICROS = 86_400_000_000


def peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """One row for each UTC day on which a session starts: day, sessions (starting that day), peak and peak_at.

    `sessions` has first_time and last_time, at both of which the session is open. The number of open
    sessions is a running sum: one more at each start, one less right after each end. Every such day
    also gets a step of 0 at midnight, where sessions of earlier days may already make the peak.
    """
    start, end = F.unix_micros("first_time"), F.unix_micros("last_time")
    midnight = F.floor(start / DAY_MICROS) * DAY_MICROS
    step = lambda at, opened, started: F.struct(at.alias("at"), F.lit(opened).alias("opened"), F.lit(started).alias("started"))
    steps = sessions.select(F.explode(F.array(step(midnight, 0, 0), step(start, 1, 1), step(end + 1, -1, 0))).alias("step")).select("step.*")
    # Steps of one instant are one row, so a moment with many logins is summed before it is ordered.
    instants = steps.groupBy("at").agg(F.sum("opened").alias("opened"), F.sum("started").alias("started")).withColumn("all", F.lit(0))
    running = sums_before(instants, "all", "at", sums={"before": "opened"}, latest={})
    day = utc_date(F.timestamp_micros("at")).alias("day")
    peak = F.max(F.struct((F.col("before") + F.col("opened")).alias("open"), (-F.col("at")).alias("earliest"))).alias("peak")
    return (
        running.groupBy(day)
        .agg(F.sum("started").alias("sessions"), peak)
        .where("sessions > 0")
        .select("day", "sessions", F.col("peak.open").alias("peak"), F.timestamp_micros(-F.col("peak.earliest")).alias("peak_at"))
    )

"""Features of login attempts from the account's own past, for a login risk model.

Every feature of a login looks at events with a strictly earlier time, so training rows hold what was
known at that moment and later events never change them. An account's counts are running sums over
time slots. Whether a value was seen before is a comparison with the first time it was seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .events import is_failure, is_success
from .sequences import sums_before

DAY_MICROS = 86_400_000_000
#: Feature -> event column whose value may be known or new for the account.
KNOWN_VALUES = {"known_ip": "ip_address", "known_device": "device_fingerprint", "known_country": "country_code"}


def login_risk_features(events: DataFrame) -> DataFrame:
    """One row for each login of a known account (successful or failed), with features of its past.

    prior_events counts the account's earlier events, failures_24h its failed logins of the last 24
    hours. known_* tell whether the login's address, device or country occurred before; they are NULL
    if the login has none. seconds_since_previous is NULL for an account's first events.
    """
    own = events.where(F.col("user_id").isNotNull()).withColumns({"at": F.unix_micros("t"), "failed": is_failure(), "login": is_failure() | is_success()})

    def step(at, event, failures, seen_at):
        return F.struct(at.alias("at"), F.lit(event).alias("event"), failures.alias("failures"), seen_at.alias("seen_at"))

    # A failed login counts from its own time on and is taken back a day later.
    happens = step(F.col("at"), 1, F.col("failed").cast("int"), F.col("at"))
    expires = step(F.col("at") + DAY_MICROS, 0, F.lit(-1), F.lit(None).cast("long"))
    moves = own.select(
        "user_id", "partition", "offset", "t", "login", "failed", *KNOWN_VALUES.values(),
        F.explode(F.when(F.col("failed"), F.array(happens, expires)).otherwise(F.array(happens))).alias("step"),
    ).select("*", "step.*")
    counted = sums_before(moves, "user_id", "at", sums={"prior_events": "event", "failures_24h": "failures"}, latest={"previous": "seen_at"})
    logins = counted.where(F.col("login") & (F.col("event") == 1))
    for column in KNOWN_VALUES.values():
        firsts = own.where(F.col(column).isNotNull()).groupBy("user_id", column).agg(F.min("t").alias(f"first_{column}"))
        logins = logins.join(firsts, ["user_id", column], "left")
    known = [(F.col(f"first_{column}") < F.col("t")).alias(name) for name, column in KNOWN_VALUES.items()]
    return logins.select(
        "partition", "offset", "user_id", F.col("t").alias("login_time"), (~F.col("failed")).alias("succeeded"),
        "prior_events", "failures_24h", *known,
        ((F.col("at") - F.col("previous")) / F.lit(1_000_000.0)).alias("seconds_since_previous"),
    )

"""Events prepared for sharing: pseudonyms for accounts, and no rare combination of their traits.

Every account shows one combination of country, device and system. A combination is released only if
enough accounts share it. The others lose their system, then their device, then their country, until
they are many enough together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .events import materialized

TRAITS = ["country_code", "device_type", "operating_system"]


def pseudonym(user_id: Column, secret: str) -> Column:
    """A name for an account that cannot be computed without the secret."""
    inner = F.sha2(F.concat(F.lit(f"{secret}:inner:"), user_id).cast("binary"), 256)
    return F.sha2(F.concat(F.lit(f"{secret}:outer:"), inner).cast("binary"), 256)


def own_traits(events: DataFrame) -> DataFrame:
    """Each account's most frequent value of every trait; of equally frequent ones the smallest, NULL if it has none."""
    given = events.select("user_id", F.explode(F.array(*(F.struct(F.lit(t).alias("trait"), F.col(t).alias("value")) for t in TRAITS))).alias("x"))
    counts = given.groupBy("user_id", "x").agg(F.count(F.lit(1)).alias("n")).select("user_id", "x.*", "n")
    most = counts.groupBy("user_id", "trait").agg(F.min(F.when(F.col("value").isNotNull(), F.struct(-F.col("n"), "value"))).alias("best"))
    return most.groupBy("user_id").agg(*(F.max(F.when(F.col("trait") == t, F.col("best.value"))).alias(t) for t in TRAITS))


def shared_traits(accounts: DataFrame, least: int) -> DataFrame:
    """`accounts` (user_id and traits) with traits removed until every combination belongs to at least `least` of them.

    Accounts whose own combination is shared widely enough keep it. If all others are fewer than `least`, they are left out.
    """
    combination = F.struct(*TRAITS)
    size = lambda df: df.groupBy("c").agg(F.count(F.lit(1)).alias("n"))
    current = materialized(accounts.select("user_id", combination.alias("c")))
    groups = size(current)
    kept = current.join(groups.where(F.col("n") >= least), "c", "left_semi")
    rest = materialized(current.join(groups.where(F.col("n") < least), "c", "left_semi"))
    done = []
    for known in range(len(TRAITS) - 1, -1, -1):
        fewer = F.struct(*((F.col(f"c.{t}") if i < known else F.lit(None).cast("string")).alias(t) for i, t in enumerate(TRAITS)))
        rest = rest.withColumn("c", fewer)
        large = size(rest).where(F.col("n") >= least)
        done.append(rest.join(large, "c", "left_semi"))
        rest = materialized(rest.join(large, "c", "left_anti"))
    reduced = done[0]
    for more in done[1:]:
        reduced = reduced.union(more)
    if not rest.isEmpty():
        # Too few are left without any trait: the smallest reduced group joins them. Without such a group, they are left out.
        smallest = size(reduced).orderBy("n", "c").limit(1)
        none = F.struct(*(F.lit(None).cast("string").alias(t) for t in TRAITS))
        joined = reduced.join(smallest, "c", "left_semi").union(rest).withColumn("c", none)
        enough = joined.groupBy().count().where(F.col("count") >= least)
        reduced = reduced.join(smallest, "c", "left_anti")
        if not enough.isEmpty():
            reduced = reduced.union(joined)
    return kept.union(reduced).select("user_id", "c.*")


def released_events(events: DataFrame, secret: str, least: int = 10) -> DataFrame:
    """account, traits, event_day, event_type and uses_vpn of every event of a released account.

    Events without an account or a day are not released. Every combination of traits in the result
    belongs to at least `least` accounts.
    """
    own = events.where(F.col("user_id").isNotNull() & F.col("event_day").isNotNull())
    accounts = shared_traits(own_traits(own), least)
    rows = own.select("user_id", "event_day", "event_type", "uses_vpn").join(accounts, "user_id")
    return rows.select(pseudonym(F.col("user_id"), secret).alias("account"), *TRAITS, "event_day", "event_type", "uses_vpn")

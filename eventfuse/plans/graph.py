"""Connected groups of accounts linked through shared device fingerprints.

The graph is bipartite (accounts and fingerprints). Labels start as each account's own id
and spread by minimum: a fingerprint takes the smallest label among its accounts, an account
the smallest label among its fingerprints. Each round is two partially aggregated group-bys
over the distinct (account, fingerprint) edges, so a fingerprint shared by a huge number of
accounts is combined map-side. Each round also lets an account jump to its label's label, so a
long chain of accounts collapses in a logarithmic number of rounds. Rounds repeat until no
label changes; after each round the labels are checkpointed to the shared checkpoint
folder, so the lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir


def component_labels(edges: DataFrame) -> DataFrame:
    """The smallest `a` of each `a`'s connected component, as `label`. `edges` links `a` to `b`; neither is NULL."""
    shared_dir(edges.sparkSession)
    edges = edges.select("a", "b").distinct().checkpoint()
    labels = edges.select("a").distinct().withColumn("label", F.col("a"))
    while True:
        of_b = edges.join(labels, "a").groupBy("b").agg(F.min("label").alias("label"))
        new = (
            edges.join(of_b, "b")
            .groupBy("a")
            .agg(F.min("label").alias("cand"))
            .join(labels, "a")
            .select("a", F.least("label", "cand").alias("label"), (F.col("cand") < F.col("label")).alias("moved"))
        )
        # Pointer jumping: a label also takes its own label. Labels are members of the same
        # component, so this stays exact and shortens long chains geometrically. Many members
        # share one label, which makes that label a hot join key on one side only; adaptive
        # skew handling splits it.
        other = F.coalesce(F.col("y.label"), F.col("x.label"))
        new = new.alias("x").join(new.alias("y"), F.col("x.label") == F.col("y.a"), "left").select(
            F.col("x.a").alias("a"),
            F.least(F.col("x.label"), other).alias("label"),
            (F.col("x.moved") | (other < F.col("x.label"))).alias("moved"),
        )
        # A reliable checkpoint per round: the label table is one row per member, and
        # cutting the lineage keeps a lost executor from replaying every earlier round.
        new = new.checkpoint()
        labels = new.select("a", "label")
        if new.where("moved").isEmpty():
            return labels


def linked_account_groups(events: DataFrame, min_size: int = 2) -> DataFrame:
    """Accounts in components of at least `min_size` linked by shared fingerprints, with the
    component's smallest account id as group id and its size."""
    known = F.col("user_id").isNotNull() & F.col("device_fingerprint").isNotNull() & (F.col("device_fingerprint") != "")
    labels = component_labels(events.where(known).select(F.col("user_id").alias("a"), F.col("device_fingerprint").alias("b")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").where(F.col("group_size") >= min_size).select(F.col("a").alias("user_id"), F.col("label").alias("group_id"), "group_size")

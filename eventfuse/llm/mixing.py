"""Mix sources to target weights by weighted fair queueing.

Every document is a packet of its source's queue, in shuffled order. Its virtual finish time is
the number of words its source has sent so far, this document included, divided by the source's
target. Reading all documents in order of finish time serves every source in proportion to its
target at any moment, and the mix ends where the total budget is reached. A source whose target
exceeds its size is sent again, up to `max_repeats` times in all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import WORD, prefix_scan, stored

BINS = 1000


def cycled_weights(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Give the sources (`source`, one row each) the `weights` in turn, by code point, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    return sizes.withColumn("_place", place).withColumn("weight", F.get(cycle, F.col("_place") % len(weights)))


def capped_targets(sources: DataFrame, budget: int, max_repeats: int = 3) -> DataFrame:
    """Share `budget` by `weight`; no target exceeds `max_repeats` times `source_size`.

    What capped sources leave is shared again by weight until no target is above its cap. The
    search keeps one number, the words per unit of weight, so it takes one small aggregation
    over the sources for each step.
    """
    cap, weight = F.col("source_size") * max_repeats, F.col("weight")
    rate = 0.0
    while True:
        over = weight * F.lit(rate) > cap
        full, rest = sources.agg(F.sum(F.when(over, cap).otherwise(0)), F.sum(F.when(over, 0.0).otherwise(weight))).first()
        new = (budget - (full or 0)) / rest if rest else rate
        if new <= rate:
            return sources.withColumn("target", F.least(cap.cast("double"), weight * F.lit(rate)))
        rate = new


def _last_finish(sent: DataFrame, budget: int) -> float:
    """The finish time at which `sent` (`finish`, `size`), read in order of it, fills `budget`.

    Narrows a histogram until the time where the budget runs out stands alone; the driver
    holds at most `BINS` + 1 bins.
    """
    span = sent.agg(F.min("finish"), F.max("finish")).first()
    below, cut = 0, float("-inf")
    while span[0] is not None:
        low, high = span
        width = (high - low) or 1.0
        inside = sent.where(F.col("finish").between(low, high))
        bins = inside.groupBy(F.floor((F.col("finish") - low) / width * BINS).alias("bin")).agg(
            F.min("finish"), F.max("finish"), F.sum("size")
        )
        span = (None, None)
        for _, first, last, size in sorted(map(tuple, bins.collect())):
            if below + size > budget:
                span = (first, last) if first < last else span
                break
            below, cut = below + size, last
    return cut


def schedule_mix(documents: DataFrame, weights=cycled_weights, max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """One row per document, globally sorted by virtual finish time.

    Returns doc_id, size (words), source_size, target (words of the document's source in the
    mix), finish (virtual time of the first copy) and copies (how often the mix takes it).
    `weights` adds a `weight` column to the table of sources (`source`, `source_size`). The
    budget is the number of words of all documents. A NULL source is a source of its own; a
    document without words is never taken; an empty table gives an empty result. Other columns
    of `documents` are ignored. Equal input gives an equal mix.
    """
    rows = stored(
        documents.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64("doc_id", F.lit(seed)).alias("_key"),
        ),
        "mix-sizes",
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    sources = weights(stored(sizes, "mix-sources"))
    budget, n_rows = sources.agg(F.sum("source_size"), F.sum("_rows")).first()
    budget = budget or 0
    targets = capped_targets(sources, budget, max_repeats).select(
        F.col("source").alias("_source"), F.xxhash64("source").alias("_queue"), "source_size", "_rows", "target"
    )
    # A queue is scanned in blocks of about the square root of all rows.
    blocks = F.ceil(F.col("_rows") / max(1.0, (n_rows or 0) ** 0.5))
    queued = rows.join(targets, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "_block", F.floor(F.shiftrightunsigned("_key", 11) / F.lit(2.0**53) * blocks)
    )
    sent = prefix_scan(queued, ["_queue"], "_block", ["_key", "doc_id"], {"_sent": ("sum", "size")})
    timed = stored(
        sent.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.when(F.col("size") > 0, (F.col("_sent") + F.col("size")) / F.col("target")).alias("finish"),
            F.try_divide("source_size", "target").alias("_lap"),
        ),
        "mix-times",
    )
    laps = F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))
    copies = timed.where("size > 0").select("size", "finish", "_lap", laps.alias("_n"))
    end = _last_finish(copies.select("size", (F.col("finish") + F.col("_n") * F.col("_lap")).alias("finish")), budget)
    taken = sum(
        (F.when(F.col("finish") + F.lit(n) * F.col("_lap") <= F.lit(end), 1).otherwise(0) for n in range(max_repeats)),
        F.lit(0),
    )
    return (
        timed.withColumn("copies", taken)
        .drop("_lap")
        .repartitionByRange(F.col("finish").asc_nulls_last(), F.col("doc_id"))
        .sortWithinPartitions(F.col("finish").asc_nulls_last(), "doc_id")
    )


def mixed_documents(documents: DataFrame, schedule: DataFrame) -> DataFrame:
    """The mix itself: every document as often as `schedule` takes it, in order of finish time.

    Keeps the columns of `documents`; doc_id must be unique there.
    """
    laps = schedule.where("copies > 0").select(
        F.col("doc_id").alias("_id"),
        F.posexplode(F.sequence(F.lit(1), F.col("copies"))).alias("_lap", "_copy"),
        F.try_divide("source_size", "target").alias("_length"),
        "finish",
    )
    due = laps.select("_id", (F.col("finish") + F.col("_lap") * F.col("_length")).alias("_due"))
    return (
        documents.join(due, F.col("doc_id") == F.col("_id"))
        .repartitionByRange("_due", "_id")
        .sortWithinPartitions("_due", "_id")
        .select(*(documents[c] for c in documents.columns))
    )

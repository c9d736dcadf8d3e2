"""Quality rules for documents and for the hosts that publish them.

Two text rules judge each document alone. Their failures are then counted by host, and each
host's failure rate is shrunk towards the corpus rate with a beta prior fitted to all hosts, so
that a host with few documents is not condemned by one of them. A host whose shrunk rate is too
high takes its remaining documents down with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import SPACE, stored

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def _repeated_words(words: Column, windows: Column) -> Column:
    """Words that lie in a 3-word window whose three words occur again in the text.

    `windows` holds one sorted number per window: a hash of its words with the low bits
    replaced by its position. Equal windows are therefore neighbours.
    """
    bits = F.ceil(F.log2(F.size(words) + F.lit(1.0))).cast("int")
    at = lambda x: (x - F.call_function("shiftleft", F.call_function("shiftright", x, bits), bits)).cast("int")

    def same(x: Column, y: Column) -> Column:
        equal_words = F.lit(True)
        for k in range(3):
            equal_words = equal_words & (F.get(words, at(x) + k) == F.get(words, at(y) + k))
        return F.coalesce(
            (F.call_function("shiftright", x, bits) == F.call_function("shiftright", y, bits)) & equal_words, F.lit(False)
        )

    found = F.filter(windows, lambda x, i: same(x, F.get(windows, i + 1)) | same(x, F.get(windows, i - 1)))
    places = F.sort_array(F.transform(found, at))
    # Overlapping windows share words: each adds only those before the next one starts.
    step = F.aggregate(
        places,
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda acc, p: F.struct((acc["n"] + F.least(F.lit(3), p - acc["last"])).alias("n"), p.alias("last")),
        lambda acc: acc["n"],
    )
    return F.coalesce(step, F.lit(0)).cast("long")


def text_rules(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, source, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words and base_failed (fewer than 50 words, or over half of them in repeated
    3-word windows). A NULL text has no words. Other columns of `documents` are ignored."""
    text = F.coalesce("text", F.lit(""))
    split = documents.select(
        "doc_id",
        "source",
        F.array_remove(F.split(text, SPACE + "+"), "").alias("_words"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
    )
    words = F.col("_words")
    bits = F.ceil(F.log2(F.size(words) + F.lit(1.0))).cast("int")
    window = lambda w, i: (
        F.call_function(
            "shiftleft",
            F.call_function("shiftright", F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)), bits),
            bits,
        )
        + i
    )
    counted = split.select(
        "doc_id",
        "source",
        "n_symbols",
        "_words",
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(F.slice(F.transform(words, window), 1, F.greatest(F.size(words) - 2, F.lit(0)))).alias("_windows"),
    ).withColumn("n_repeat_words", _repeated_words(words, F.col("_windows")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.select(
        "doc_id",
        "source",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
    )


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Parameters (failures, passes) of the beta prior that explains how rates differ by host.

    Fitted by moments to `hosts` (`n`, `failures`): the spread of the observed rates beyond
    what chance gives hosts of their sizes. Hosts that differ no more than by chance get an
    unbounded prior (both infinite), an empty table none (both zero).
    """
    n, k, squares, hosts_n = hosts.agg(F.sum("n"), F.sum("failures"), F.sum(F.col("n").cast("double") ** 2), F.count("n")).first()
    if not n:
        return 0.0, 0.0
    rate = k / n
    spread = hosts.agg(F.sum(F.col("n") * (F.col("failures") / F.col("n") - rate) ** 2)).first()[0]
    chance = rate * (1 - rate)
    room = chance * (n - squares / n - (hosts_n - 1))
    share = (spread - chance * (hosts_n - 1)) / room if room > 0 else 0.0
    if share <= 0:
        return float("inf"), float("inf")
    strength = max(0.0, 1 / share - 1)
    return rate * strength, (1 - rate) * strength


def host_rules(documents: DataFrame, max_host_rate: float = 0.5) -> DataFrame:
    """The text rules of every document, its host's shrunk failure rate and the verdict `kept`.

    `source` names the host; documents without one share a host. A document is kept if it
    passes the text rules and its host's shrunk rate is at most `max_host_rate`. Returns the
    columns of `text_rules`, host_rate and kept; an empty table gives an empty result.
    """
    rules = stored(text_rules(documents), "text-rules")
    hosts = rules.groupBy("source").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failures"))
    hosts = stored(hosts, "host-failures")
    fail, ok = beta_prior(hosts)
    if fail == float("inf"):
        overall = hosts.agg(F.sum("failures") / F.sum("n")).first()[0]
        rate = F.lit(float(overall))
    else:
        rate = (F.col("failures") + F.lit(fail)) / (F.col("n") + F.lit(fail + ok))
    verdicts = hosts.select(F.col("source").alias("_host"), rate.alias("host_rate"))
    return (
        rules.join(verdicts, F.col("source").eqNullSafe(F.col("_host")))
        .drop("_host")
        .withColumn("kept", ~F.col("base_failed") & (F.col("host_rate") <= max_host_rate))
    )

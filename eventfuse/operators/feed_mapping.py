"""Proposals which contract field each field of a newly connected feed holds, judged by its values alone.

Every field, of the new feed and of known events, is described by a profile: how its values are spread over
a few traits (type, punctuation, numbers of words and digits, size, the spelling of frequent values, and how
often values repeat). Spelling is compared by three letters at a time, as feeds in related languages share many stems.
A profile has a bounded number of entries, however many values the field has. Two fields are as alike as their
profiles overlap, and each contract field goes to at most one field of the feed, the most alike pairs first.
Names and order of the fields have no part in it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.text import utf8_text

#: A value is frequent if it makes up this share of its field or more (a power of two).
FREQUENT = 2.0**-10
TRAITS = ("kind", "marks", "words", "digits", "size", "repeats", "spelling")
#: Share of the traits that must overlap for a proposal.
LEAST = 0.5


def payload_values(messages: DataFrame) -> DataFrame:
    """One row per message and top-level key of its JSON payload: feed, field, kind, text.

    `messages` has `feed` and `value`. A JSON null has neither kind nor text; of a payload that is no single
    object there is no row.
    """
    members = F.try_variant_get(J.parse_single_json(utf8_text(F.col("value"))), "$", "map<string, variant>")
    kind, v = J.json_kind(F.col("v")), F.col("v")
    named = (
        F.when(kind == "VOID", None)
        .when(kind.isin("STRING", "BOOLEAN"), F.lower(kind))
        .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), "nested")
        .otherwise("number")
    )
    text = F.when(named == "nested", F.to_json(v)).otherwise(F.try_variant_get(v, "$", "string"))
    return messages.select("feed", F.explode(members).alias("field", "v")).select("feed", "field", named.alias("kind"), text.alias("text"))


def column_values(events: DataFrame, columns: list[str]) -> DataFrame:
    """The typed `columns` of `events`, which has `feed`, in the form of `payload_values`."""
    kinds = {"string": "string", "boolean": "boolean"}
    types = dict(events.dtypes)
    entry = lambda c: F.struct(F.lit(c).alias("field"), F.lit(kinds.get(types[c], "number")).alias("kind"), F.col(c).cast("string").alias("text"))
    return events.select("feed", F.inline(F.array(*map(entry, columns)))).where(F.col("text").isNotNull())


def value_counts(values: DataFrame) -> DataFrame:
    """How often each field has each value (`n`); this is all that the comparison needs of the messages."""
    return values.groupBy("feed", "field", "kind", "text").agg(F.count("*").alias("n"))


def _traits() -> Column:
    number = F.col("kind") == "number"
    size = F.expr("try_cast(text AS double)")
    scale = F.signum(size) * F.floor(4 * F.log2(1 + F.abs(size)))
    share = F.col("n") / F.col("total")
    frequent = share >= FREQUENT
    tokens = {
        "kind": F.col("kind"),
        # Each run of one mark counts once, however many groups it parts.
        "marks": F.left(F.regexp_replace(F.regexp_replace("text", r"[\p{L}\p{N}_\s]+", ""), r"(.)\1+", "$1"), F.lit(8)),
        "words": F.least(F.regexp_count("text", F.lit(r"\p{L}+")), F.lit(8)),
        # Fractions may be written with any number of digits.
        "digits": F.when(number, F.contains("text", F.lit(".")).cast("int")).otherwise(F.least(F.length(F.regexp_replace("text", "[^0-9]+", "")), F.lit(32))),
        "size": F.when(number, scale).otherwise(F.floor(F.log2(1 + F.length("text")))),
        "repeats": F.when(frequent, F.floor(-F.log2(share))).otherwise(F.lit(-1)),
    }
    entry = lambda trait, token, weight: F.struct(
        F.lit(trait).alias("trait"), F.coalesce(token.cast("string"), F.lit("")).alias("token"), weight.cast("double").alias("weight")
    )
    whole = F.concat(F.lit("^"), F.lower("text"), F.lit("$"))
    last = F.greatest(F.length(whole) - 2, F.lit(1))
    spelling = F.transform(F.sequence(F.lit(1), last), lambda i: entry("spelling", F.substring(whole, i, F.lit(3)), 1 / last))
    rare = F.array(entry("spelling", F.lit("rare"), F.lit(1)))
    return F.concat(F.array(*[entry(t, token, F.lit(1)) for t, token in tokens.items()]), F.when(frequent, spelling).otherwise(rare))


def profiles(counts: DataFrame) -> DataFrame:
    """feed, field, trait, token, and the share of the field's values that have it."""
    counts = counts.where(F.col("kind").isNotNull())
    totals = counts.groupBy("feed", "field").agg(F.sum("n").alias("total"))
    spread = counts.join(totals, ["feed", "field"]).select("feed", "field", "n", "total", F.inline(_traits()))
    return spread.groupBy("feed", "field", "trait", "token").agg((F.sum(F.col("n") * F.col("weight")) / F.first("total")).alias("share"))


def _one_to_one(pairs: pd.DataFrame) -> pd.DataFrame:
    """The most alike pair first; its field and its column are then taken."""
    fields, columns, kept = set(), set(), []
    for row in pairs.sort_values(["score", "column_name"], ascending=[False, True]).itertuples(index=False):
        if row.field not in fields and row.column_name not in columns:
            fields.add(row.field)
            columns.add(row.column_name)
            kept.append((row.feed, row.field, row.column_name))
    return pd.DataFrame(kept, columns=["feed", "field", "column_name"])


def propose_mapping(unknown: DataFrame, known: DataFrame, columns: int) -> DataFrame:
    """feed, field and column_name (NULL: nothing fits) for every field of `unknown`.

    Both inputs are `value_counts`; a feed is compared with the `known` rows of the same feed
    name, which hold at most `columns` different fields. Fields that fit a column equally well cannot be told
    apart, so none of them is proposed for it. A field with nulls alone fits nothing.
    """
    a = profiles(unknown)
    b = profiles(known).withColumnRenamed("field", "column_name").withColumnRenamed("share", "known_share")
    overlap = F.sum(F.least("share", "known_share")) / len(TRAITS)
    # Rounded, as sums of fractions depend on their order in the last digits.
    scores = a.join(b, ["feed", "trait", "token"]).groupBy("feed", "field", "column_name").agg(F.round(overlap, 9).alias("score"))
    # Other columns take fewer than `columns` fields, so each column finds its own among its best ones.
    best = (
        scores.where(F.col("score") >= LEAST)
        .groupBy("feed", "column_name", "score")
        .agg(F.min("field").alias("field"), F.count("*").alias("equal"))
        .where("equal = 1")
        .withColumn("place", F.row_number().over(Window.partitionBy("feed", "column_name").orderBy(F.desc("score"))))
        .where(F.col("place") <= columns)
    )
    chosen = best.groupBy("feed").applyInPandas(_one_to_one, "feed string, field string, column_name string")
    return unknown.select("feed", "field").distinct().join(chosen, ["feed", "field"], "left")

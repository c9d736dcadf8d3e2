"""Mine phrases that occur often, level by level, from sorted relations of their occurrences.

An occurrence relation of length k holds, for every occurrence of a frequent phrase of k words, its
place (as the step from the one before) and the phrase's number, sorted by place. Places leave a gap
between pieces of text, which no phrase may cross. Joining a relation with itself on neighbouring
places gives all occurrences of phrases one word longer. These are counted, and only those of frequent phrases are kept and stored
for the next length: a phrase is never more frequent than what it contains.

One row of a stored relation holds the occurrences of a slice of text, so a join is a merge of two
sorted arrays inside the row and nothing but counts is ever shuffled. The frequent phrases reach the
tasks as a bitmap of fixed size. If it lets a rare phrase pass, the exact counts of the next length
drop it again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .hashing import mix, slice_hashes, small_slices, text_bytes
from .tables import rows_at_once, share, stored

LEAST, LONGEST = 100, 5
#: Bytes of text whose occurrences are one row of a relation.
SLICE = 1 << 18
#: Documents, and rows of a relation, that a task reads at once. So its memory does not depend on the size of the files.
TEXT_ROWS, RELATION_ROWS = 1000, 4
#: Bits of the bitmap of frequent phrases, and how many one row of it holds.
FILTER_BITS, ROW_BITS = 1 << 25, 1 << 15
UNKNOWN = "und"
STEP = np.uint64(0x9E3779B97F4A7C15)

#: What ends a piece of text, and what separates its words.
ENDS_PIECE = np.zeros(256, bool)
ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
ENDS_WORD = ENDS_PIECE.copy()
ENDS_WORD[[0x20, 0x09]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def word_slices(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lower-cased bytes of the texts, and of every word its start, end and place."""
    data, at = text_bytes(texts)
    data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~ENDS_WORD[data]
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    # The edge of a text ends a word and a piece.
    edges = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]
    first[edges] = inside[1:-1][edges]
    last[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    breaks = np.zeros(len(data) + 1, np.int64)
    breaks[:-1] = ENDS_PIECE[data]
    breaks[edges] += 1
    piece = np.cumsum(breaks)[starts]
    new = np.zeros(len(starts), np.int64)
    new[1:] = piece[1:] != piece[:-1]
    return data, starts, ends, np.arange(len(starts)) + np.cumsum(new)


def by_language(batch: pa.RecordBatch):
    """Slices of the texts of each language in a batch, with the language."""
    langs = batch.column("lang").fill_null(UNKNOWN)
    for lang in langs.unique():
        for texts in small_slices(batch.column("text").filter(pc.equal(langs, lang)), SLICE):
            yield lang.as_py(), texts


def word_numbers(lang: str, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit number for every word, different in each language."""
    seed = slice_hashes(np.frombuffer(lang.encode() + b"\0", np.uint8), np.array([0]), np.array([len(lang.encode()) + 1]))
    return mix(slice_hashes(data, starts, ends) ^ seed)


def count_words(batches):
    """Occurrences of every word in each language, and of all words together (`phrase` is NULL)."""
    for batch in batches:
        for lang, texts in by_language(batch):
            data, starts, ends, _ = word_slices(texts)
            if not len(starts):
                continue
            numbers, at, n = np.unique(word_numbers(lang, data, starts, ends), return_index=True, return_counts=True)
            sizes = (ends - starts)[at]
            stops = np.cumsum(sizes)
            letters = data[np.repeat(starts[at] - stops + sizes, sizes) + np.arange(stops[-1])]
            offsets = np.concatenate([[0], stops]).astype(np.int64)
            words = pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(at) + 1)), pa.concat_arrays([words, pa.nulls(1, pa.string())]),
                 pa.array(np.append(numbers.view(np.int64), 0)), pa.array(np.append(n, len(starts)))],
                ["lang", "phrase", "number", "n"],
            )


class FrequentPhrases:
    """A bitmap of phrase numbers; it holds all frequent ones and may hold a few others."""

    def __init__(self, bits: np.ndarray) -> None:
        self.bits = bits

    def __call__(self, numbers: np.ndarray) -> np.ndarray:
        at = numbers & np.uint64(FILTER_BITS - 1)
        return (self.bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def frequent_filter(phrases: DataFrame) -> FrequentPhrases:
    """The bitmap of the `number` of each row. Spark builds it in pieces; their total size is fixed."""
    place = F.col("number").bitwiseAND(FILTER_BITS - 1)
    row, bit = F.shiftright(place, ROW_BITS.bit_length() - 1), (place % ROW_BITS).cast("long")
    pieces = phrases.groupBy(row.alias("row")).agg(F.bitmap_construct_agg(bit).alias("bits")).collect()
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for r in pieces:
        bits[r["row"] * ROW_BITS // 8 :][: ROW_BITS // 8] = np.frombuffer(r["bits"], np.uint8)
    return FrequentPhrases(bits)


RELATION = "steps array<int>, numbers array<long>"


def relation_row(places: np.ndarray, numbers: np.ndarray) -> pa.RecordBatch:
    as_list = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x))
    steps = np.diff(places, prepend=0).astype(np.int32)
    return pa.RecordBatch.from_arrays([as_list(steps), as_list(numbers.view(np.int64))], ["steps", "numbers"])


def occurrences(batch: pa.RecordBatch):
    """Places and phrase numbers of each row of a relation."""
    for i in range(batch.num_rows):
        steps, numbers = (batch.column(c)[i].values.to_numpy() for c in ("steps", "numbers"))
        yield np.cumsum(steps, dtype=np.int64), numbers.view(np.uint64)


def neighbours(places: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences that start one word apart: place of the first, and the numbers of both."""
    joined = np.flatnonzero(np.diff(places) == 1)
    return places[joined], numbers[joined], numbers[joined + 1]


def pair_number(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The number of the phrase made of two that overlap in all but one word."""
    return mix(left * STEP + mix(right))


def word_relation(documents: DataFrame, frequent) -> DataFrame:
    """The occurrence relation of frequent words."""

    def run(batches):
        for batch in batches:
            for lang, texts in by_language(batch):
                data, starts, ends, places = word_slices(texts)
                numbers = word_numbers(lang, data, starts, ends)
                kept = frequent()(numbers)
                yield relation_row(places[kept], numbers[kept])

    return documents.mapInArrow(run, RELATION)


def count_pairs(batches):
    """Occurrences of every phrase one word longer than those of the relation."""
    for batch in batches:
        for places, numbers in occurrences(batch):
            _, left, right = neighbours(places, numbers)
            if len(left):
                _, at, n = np.unique(pair_number(left, right), return_index=True, return_counts=True)
                columns = [left[at].view(np.int64), right[at].view(np.int64), n]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["left", "right", "n"])


def with_number(batches):
    """Adds the number of the phrase made of `left` and `right`."""
    for batch in batches:
        left, right = (batch.column(c).to_numpy().view(np.uint64) for c in ("left", "right"))
        yield batch.append_column("number", pa.array(pair_number(left, right).view(np.int64)))


def longer_relation(relation: DataFrame, frequent) -> DataFrame:
    """The occurrence relation of the frequent phrases one word longer."""

    def run(batches):
        for batch in batches:
            for places, numbers in occurrences(batch):
                places, left, right = neighbours(places, numbers)
                numbers = pair_number(left, right)
                kept = frequent()(numbers)
                yield relation_row(places[kept], numbers[kept])

    return relation.mapInArrow(run, RELATION)


def frequent_phrases(documents: DataFrame, least: int = LEAST, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """The frequent phrases of 1 to `longest` words (lang, length, phrase, a), and all words by language (lang, n)."""
    spark = documents.sparkSession
    texts = documents.select("text", F.col("lang").cast("string").alias("lang"))
    counted = texts.mapInArrow(count_words, "lang string, phrase string, number long, n long")
    # The row of a language's total has no phrase and always stays.
    words = counted.groupBy("lang", "phrase", "number").agg(F.sum("n").alias("a")).where((F.col("a") >= least) | F.col("phrase").isNull())
    with rows_at_once(spark, TEXT_ROWS):
        words = stored(words, "frequent-words")
    totals = words.where("phrase is null").select("lang", F.col("a").alias("n"))
    level = words.where("phrase is not null")
    found = [level.select("lang", F.lit(1).alias("length"), "phrase", "a")]
    relation = None
    for length in range(2, longest + 1):
        frequent = share(spark, frequent_filter(level))
        with rows_at_once(spark, TEXT_ROWS if relation is None else RELATION_ROWS):
            relation = stored(word_relation(texts, frequent) if relation is None else longer_relation(relation, frequent), "occurrences")
        with rows_at_once(spark, RELATION_ROWS):
            pairs = relation.mapInArrow(count_pairs, "left long, right long, n long")
            counts = stored(pairs.groupBy("left", "right").agg(F.sum("n").alias("a")).where(F.col("a") >= least), "phrase-counts")
        counts = counts.mapInArrow(with_number, "left long, right long, a long, number long")
        left = level.select(F.col("number").alias("left"), "lang", "phrase")
        right = level.select(F.col("number").alias("right"), F.substring_index("phrase", " ", -1).alias("last"))
        named = counts.join(left, "left").join(right, "right")
        level = stored(named.select("lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "number", "a"), "frequent-phrases")
        found.append(level.select("lang", F.lit(length).alias("length"), "phrase", "a"))
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.union(more)
    return phrases, totals


def _part(first: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice("words", first, count), " ")


def collocations(documents: DataFrame, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """Phrases whose words keep together: lang, phrase, a, l, r, n and score.

    `documents` has `text` and `lang`; NULL texts are empty, a NULL language is `und`. Phrases have 2
    to `longest` words, occur `a` >= `least` times in a language, and are not always part of the same
    longer phrase. A cut divides a phrase into two parts that occur `l` and `r` times; with n words in the
    language the score is a * n / (l * r) in thousandths, rounded down, at the cut where that is lowest (the
    first such cut).
    """
    phrases, totals = frequent_phrases(documents, least, longest)
    counts = phrases.select("lang", F.col("phrase").alias("part"), F.col("a").alias("f"))
    longer = phrases.where("length > 1").withColumn("words", F.split("phrase", " "))
    # A phrase is dropped if a phrase one word longer occurs as often: any longer one that does contains such a one.
    within = longer.where("length > 2").select(
        "lang", F.explode(F.array(_part(1, F.col("length") - 1), _part(2, F.col("length") - 1))).alias("phrase"), "a"
    )
    kept = longer.join(within.distinct(), ["lang", "phrase", "a"], "left_anti")
    cuts = kept.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1))).select(
        "*", _part(F.lit(1), F.col("cut")).alias("first"), _part(F.col("cut") + 1, F.col("length") - F.col("cut")).alias("rest")
    )
    of = lambda part, name: counts.select("lang", F.col("part").alias(part), F.col("f").alias(name))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    valued = cuts.join(of("first", "l"), ["lang", "first"]).join(of("rest", "r"), ["lang", "rest"]).join(totals, "lang")
    valued = valued.withColumns({"_above": exact("a") * exact("n") * 1000, "_below": exact("l") * exact("r")})
    lowest = F.min(F.struct(F.expr("_above div _below").alias("score"), "cut", "l", "r")).alias("best")
    return valued.groupBy("lang", "phrase", "a", "n").agg(lowest).select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")


def top_collocations(documents: DataFrame, top: int, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """The `top` collocations of each language with their `rank`: by score, then `a`, then phrase."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = collocations(documents, least, longest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

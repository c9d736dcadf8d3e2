"""Remove lines that nearly repeat an earlier line of the corpus, by an exact set-similarity join.

A line is the set of its words. Two lines are alike if their Jaccard similarity reaches 0.8. With
words ordered from rare to frequent, alike lines must share a word among the first few of each
(their prefixes), so only lines that meet in a rare word are compared at all. A pair then has to pass
the length filter, the positional filter (enough words must be left behind the shared one) and a
bitmap filter (a bound on the words in which the two differ) before its words are compared.

Equal lines are one entry in the join, however often they occur.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ArrowUDFType, arrow_udf

from .hashing import BASE, mix, small_slices, text_bytes, words
from .tables import stored

#: Jaccard similarity from which lines are alike, as a fraction: filters then need whole numbers only.
ALIKE, OF = 4, 5
#: Word frequencies are kept by hash in this many counters, cut into this many rows.
COUNTERS, PIECES = 1 << 20, 256
#: Min-hashes of a line's words; lines that share one are first compared with the earliest such line.
MARKS = 3
NEWLINE = 10


def split_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of the texts, the bounds of their lines, and the number of lines in each text.

    Lines end at a newline; the newline belongs to the line, where it counts as white space.
    """
    data, at = text_bytes(texts)
    cuts = np.flatnonzero(data == NEWLINE) + 1
    bounds = np.sort(np.concatenate([at, cuts]), kind="stable")
    counts = np.searchsorted(cuts, at[1:], side="right") - np.searchsorted(cuts, at[:-1], side="right")
    # A newline that ends its text opens one more, empty line; `at` already holds that place.
    return data, bounds, counts + 1


def word_frequencies(texts: DataFrame) -> np.ndarray:
    """Occurrences in the whole corpus (`text`), by word hash modulo `COUNTERS`."""

    def count(batches):
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in small_slices(batch.column("text")):
                hashed, _ = words(*text_bytes(part))
                total += np.bincount((hashed % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        rows = [r.tobytes() for r in total.reshape(PIECES, -1)]
        group = TaskContext.get().partitionId() % PIECES
        yield pa.RecordBatch.from_pydict({"piece": np.arange(PIECES), "part": [group] * PIECES, "counts": rows})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, np.int64) for c in table.column("counts").to_pylist())
        return table.slice(0, 1).set_column(2, "counts", pa.array([total.tobytes()], pa.binary()))

    schema = "piece long, part long, counts binary"
    # Summed in two steps, so that no task reads a row from every partition of a large corpus.
    partial = texts.select("text").mapInArrow(count, schema).groupBy("piece", "part").applyInArrow(add, schema)
    pieces = dict(partial.groupBy("piece").applyInArrow(add, schema).select("piece", "counts").collect())
    return np.concatenate([np.frombuffer(pieces[i], np.int64) for i in range(PIECES)]) if pieces else np.zeros(COUNTERS, np.int64)


def frequency_classes(frequency: np.ndarray) -> np.ndarray:
    """Each counter's frequency in steps of a quarter of a doubling, as one byte; powers of two start a step."""
    return np.floor(4 * np.log2(np.maximum(frequency, 1))).astype(np.uint8)


def word_sets(data: np.ndarray, bounds: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of each line from rare to frequent, as hashes, their bounds by line, and their classes."""
    hashed, at = words(data, bounds)
    line = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(at))
    rank = classes[(hashed % np.uint64(COUNTERS)).astype(np.int64)]
    # One sortable number: line, then frequency class, then as much of the hash as fits.
    room = np.uint64(56 - len(bounds).bit_length())
    key = (((line << np.uint64(8)) | rank) << room) | (hashed >> (np.uint64(64) - room))
    order = np.argsort(key)
    key, sorted_hashes = key[order], hashed[order]
    new = np.ones(len(hashed), bool)
    new[1:] = key[1:] != key[:-1]
    if np.any(~new[1:] & (sorted_hashes[1:] != sorted_hashes[:-1])):
        # Two words agree in all that fits: sort by the whole hash.
        order = np.lexsort((hashed, rank, line))
        sorted_hashes = hashed[order]
        new[1:] = (sorted_hashes[1:] != sorted_hashes[:-1]) | (line[order][1:] != line[order][:-1])
    kept = order[new]
    return sorted_hashes[new], np.searchsorted(line[kept], np.arange(len(bounds), dtype=np.uint64)), rank[kept]


def prefix_length(n: np.ndarray) -> np.ndarray:
    """How many rarest words of a set of `n` hold one shared with any similar set."""
    return np.where(n > 0, n - -(-ALIKE * n // OF) + 1, 0)


def line_table(documents: DataFrame, frequency: np.ndarray) -> DataFrame:
    """One row per line with words: doc_id, line, set (hash of its words), n, low, high, marks and prefix.

    `low` and `high` are the halves of a 128-bit map in which each word flips one bit. `marks` are min-hashes.
    """
    shared = documents.sparkSession.sparkContext.broadcast(frequency_classes(frequency))
    one = np.uint64(1)

    def run(batches):
        for batch in batches:
            at = 0
            for texts in small_slices(batch.column("text")):
                data, bounds, counts = split_lines(texts)
                tokens, ends, _ = word_sets(data, bounds, shared.value)
                n = np.diff(ends)
                full = np.flatnonzero(n)
                starts = ends[:-1][full]
                many = prefix_length(n[full])
                stops = np.cumsum(many)
                inner = np.repeat(starts - stops + many, many) + np.arange(many.sum())
                prefix = tokens[inner]
                sets, low, high = np.zeros((3, len(full)), np.uint64)
                marks = np.zeros((len(full), MARKS), np.uint64)
                if len(full):
                    mixed = mix(tokens ^ np.uint64(BASE))
                    sets = mix(np.add.reduceat(mixed, starts))
                    upper, bit = tokens >> np.uint64(63), one << ((tokens >> np.uint64(57)) & np.uint64(63))
                    low = np.bitwise_xor.reduceat(bit * (one - upper), starts)
                    high = np.bitwise_xor.reduceat(bit * upper, starts)
                    for k in range(MARKS):
                        marks[:, k] = np.minimum.reduceat(mixed * np.uint64(pow(BASE, k + 1, 2**64)), starts)
                text = np.repeat(np.arange(len(texts)), counts)
                line = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(at, len(texts)).take(pa.array(text[full])),
                        pa.array(line[full].astype(np.int32)),
                        pa.array(sets.view(np.int64)),
                        pa.array(n[full].astype(np.int32)),
                        pa.array(low.view(np.int64)),
                        pa.array(high.view(np.int64)),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(0, marks.size + 1, MARKS, np.int32)), pa.array(mix(marks.ravel()).view(np.int64))
                        ),
                        pa.ListArray.from_arrays(
                            pa.array(np.concatenate([[0], stops]).astype(np.int32)), pa.array(prefix.astype(np.uint32).view(np.int32))
                        ),
                    ],
                    ["doc_id", "line", "set", "n", "low", "high", "marks", "prefix"],
                )
                at += len(texts)

    schema = "doc_id long, line int, set long, n int, low long, high long, marks array<long>, prefix array<int>"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def _place(side: str) -> Column:
    return F.struct(F.col(f"{side}.doc_id").alias("doc_id"), F.col(f"{side}.line").alias("line"))


def _earlier() -> Column:
    """Whether `a` comes before `b`."""
    return (F.col("a.doc_id") < F.col("b.doc_id")) | ((F.col("a.doc_id") == F.col("b.doc_id")) & (F.col("a.line") < F.col("b.line")))


def _near_length() -> Column:
    return (OF * F.col("a.n") >= ALIKE * F.col("b.n")) & (OF * F.col("b.n") >= ALIKE * F.col("a.n"))


def _few_differences() -> Column:
    """The bitmap filter: alike sets differ in at most this share of their words, and each flips one bit."""
    flipped = sum(F.bit_count(F.col(f"a.{half}").bitwiseXOR(F.col(f"b.{half}"))) for half in ("low", "high"))
    return flipped * (OF + ALIKE) <= (F.col("a.n") + F.col("b.n")) * (OF - ALIKE)


def head_pairs(sets: DataFrame) -> DataFrame:
    """Candidate pairs (`a` before `b`) of each line with the earliest line that shares a min-hash.

    Lines of very different lengths are never alike, so each range of lengths has its own earliest line.
    """
    entry = ["doc_id", "line", "n", "low", "high"]
    span = F.floor(F.log(F.col("n")) / F.log(F.lit(OF / ALIKE))).alias("span")
    entries = sets.select(F.explode("marks").alias("mark"), span, *entry)
    heads = entries.groupBy("mark", "span").agg(F.min(F.struct(*entry)).alias("head"), F.count("*").alias("lines"))
    a, b = heads.where("lines > 1").select("mark", "span", "head.*").alias("a"), entries.alias("b")
    met = (F.col("a.mark") == F.col("b.mark")) & (F.col("a.span") == F.col("b.span"))
    return a.join(b, met & _near_length() & _few_differences() & _earlier()).select(_place("a").alias("a"), _place("b").alias("b")).distinct()


def candidate_pairs(sets: DataFrame) -> DataFrame:
    """Pairs of different word sets (`a` before `b`) that pass all filters, for each `b` not yet `settled`."""
    words = sets.select("*", F.posexplode("prefix").alias("pos", "word"))
    # Words from the shared one on. A minus sign marks settled lines: both sides of the join then have the
    # same columns, so that the entries are shuffled once.
    left = F.when(F.col("settled"), F.col("pos") - F.col("n")).otherwise(F.col("n") - F.col("pos"))
    entries = words.select("doc_id", "line", "n", "low", "high", left.alias("left"), "word")
    a, b = entries.alias("a"), entries.alias("b")
    # The positional filter: alike sets share at least `need / (OF + ALIKE)` words.
    need = (F.col("a.n") + F.col("b.n")) * ALIKE
    enough = (F.col("b.left") * (OF + ALIKE) >= need) & (F.abs("a.left") * (OF + ALIKE) >= need)
    met = (F.col("a.word") == F.col("b.word")) & _near_length() & enough & _few_differences() & _earlier()
    return a.join(b, met).select(_place("a").alias("a"), _place("b").alias("b")).distinct()


def _line_words(batches):
    classes = np.zeros(COUNTERS, np.uint8)
    for batch in batches:
        at = 0
        for texts in small_slices(batch.column("text")):
            data, bounds, counts = split_lines(texts)
            wanted = batch.column("lines").slice(at, len(texts))
            text = np.repeat(np.arange(len(texts)), wanted.value_lengths().to_numpy())
            line = wanted.flatten()
            row = (np.cumsum(counts) - counts)[text] + line.to_numpy()
            # The wanted lines alone, one after another.
            sizes = bounds[row + 1] - bounds[row]
            stops = np.cumsum(sizes)
            data = data[np.repeat(bounds[row] - stops + sizes, sizes) + np.arange(sizes.sum())]
            tokens, ends, _ = word_sets(data, np.concatenate([[0], stops]), classes)
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(tokens.view(np.int64)))
            ids = batch.column("doc_id").slice(at, len(texts)).take(pa.array(text))
            yield pa.RecordBatch.from_arrays([ids, line, lists], ["doc_id", "line", "words"])
            at += len(texts)


def lines_with_match(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """`doc_id` and `line` of every `b` of `pairs` that really is like its `a`, by the words of both texts."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("end")).select("end.*")
    # Stored, so that the planner knows its size and moves the texts only where it is large.
    places = stored(ends.groupBy("doc_id").agg(F.collect_set("line").alias("lines")), "line-places")
    words = stored(
        documents.select("doc_id", "text").join(places, "doc_id").select("doc_id", "text", "lines").mapInArrow(_line_words, "doc_id long, line int, words array<long>"),
        "line-words",
    )
    of = lambda end: words.select(F.struct("doc_id", "line").alias(end), F.col("words").alias(f"_{end}"))
    both = F.size(F.array_intersect("_a", "_b"))
    alike = both * (OF + ALIKE) >= (F.size("_a") + F.size("_b")) * ALIKE
    return pairs.join(of("a"), "a").join(of("b"), "b").where(alike).select("b.*").distinct()


def repeated_lines(documents: DataFrame) -> DataFrame:
    """The lines to remove: doc_id and line (0, 1, ...), one row for each.

    A line goes if any line before it, by doc_id and then by place, is alike. Lines without words
    are never alike. doc_id is unique; NULL and empty texts have no lines to remove.

    One earlier match is enough, so lines that share a min-hash are first compared with the earliest
    of them alone. That settles nearly all of a large group of like lines; only the others are
    compared with every candidate.
    """
    lines = stored(line_table(documents, word_frequencies(documents)), "lines")
    first = F.min(F.struct("doc_id", "line", "n", "low", "high", "marks", "prefix")).alias("first")
    sets = stored(lines.groupBy("set").agg(first, F.count("*").alias("copies")).select("set", "copies", "first.*"), "line-sets")
    place = ["doc_id", "line"]
    settled = stored(lines_with_match(stored(head_pairs(sets), "line-heads"), documents), "settled-lines")
    marked = sets.join(settled.withColumn("settled", F.lit(True)), place, "left").withColumn("settled", F.coalesce("settled", F.lit(False)))
    others = lines_with_match(stored(candidate_pairs(marked), "line-pairs"), documents)
    # Those two hold first lines of their set only; every later copy goes as well.
    firsts = sets.where("copies > 1").select("set", F.struct(*place).alias("first"))
    copies = lines.select(*place, "set").join(firsts, "set").where(F.struct(*place) > F.col("first"))
    return settled.union(others).union(copies.select(*place))


def removed_by_document(documents: DataFrame) -> DataFrame:
    """`doc_id` and `removed`, the sorted places of its repeated lines, for documents that have any."""
    return repeated_lines(documents).groupBy("doc_id").agg(F.sort_array(F.collect_list("line")).alias("removed"))


def _drop_lines(texts: pa.Array, removed: pa.Array) -> pa.Array:
    out = []
    for text, places in zip(texts.to_pylist(), removed.to_pylist(), strict=True):
        if text is not None and places:
            gone = set(places)
            text = "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)
        out.append(text)
    return pa.array(out, pa.string())


#: Column function: a text and the places of its removed lines to the rest; NULL places remove nothing.
without_lines = lambda text, removed: arrow_udf(_drop_lines, "string", ArrowUDFType.SCALAR)(text, removed)

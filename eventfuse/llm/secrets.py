"""Find secrets in texts: known shapes, and strings too random to be writing.

Known shapes are assignments to a secret's name, access-key ids and long hexadecimal strings.
Any other long run of code characters is tested for randomness under the encoding its characters
suggest. Three tests ask whether it could be random: chi-squared uniformity over the encoding's
alphabet, runs above and below the alphabet's middle, and the serial correlation of neighbours.
Fisher's method joins their p-values. Random strings spread evenly over the joint p-value and
writing piles up near 0, so for each encoding and length the upper half tells how many strings are
random, and the cut is the lowest that keeps the expected share of false finds within bounds.
Strings without digits, or without letters, are counted apart from the others for this.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

ASSIGNED = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
#: kind: pattern, the group whose length counts, its least length
SHAPES = {
    "assign": (ASSIGNED, 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}+", 0, 16),
}
RANDOM = "random"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}+={0,2}"
KINDS = (*SHAPES, RANDOM)

#: encoding: the strings it may have written, its alphabet in order
ENCODINGS = {
    "hex": (r"^[0-9a-f]+$", "0123456789abcdef"),
    "HEX": (r"^[0-9A-F]+$", "0123456789ABCDEF"),
    "base32": (r"^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    "base64url": (r"^[A-Za-z0-9_-]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
    "base64": (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
}
FALSE_SHARE = 0.05
GRID = 100


def _found(text: Column, kind: str, pattern: str, group: int) -> Column:
    """All matches in order: characters since the last match, characters in it, its tested part."""
    hit = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("chars"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"),
    )
    rows = F.transform(
        hit,
        lambda m, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("i"), m["gap"].alias("gap"), m["chars"].alias("chars"), m["part"].alias("part")
        ),
    )
    none = F.array().cast("array<struct<kind:string,i:int,gap:int,chars:int,part:string>>")
    return F.when(text.rlike(pattern), rows).otherwise(none)


def _upper(z: Column) -> Column:
    """P(Z > z) of a standard normal, by its logistic approximation."""
    z = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def randomness(strings: DataFrame) -> DataFrame:
    """Add encoding and p_random to `strings` (`part`, 2 characters or more): the joint p-value
    of the three tests of randomness; near 0 for writing, even over 0 to 1 for random strings."""
    code = reduce(
        lambda rest, e: F.when(F.col("part").rlike(ENCODINGS[e][0]), e).otherwise(rest),
        [e for e in reversed(ENCODINGS) if e != "base64"],
        F.lit("base64"),
    )
    alphabets = F.create_map(*(F.lit(x) for e, (_, letters) in ENCODINGS.items() for x in (e, letters)))
    coded = (
        strings.withColumn("encoding", code)
        .withColumn("_abc", F.try_element_at(alphabets, F.col("encoding")))
        .withColumn("_s", F.regexp_replace("part", "=+$", ""))
        .withColumns({"_n": F.length("_s").cast("double"), "_k": F.length("_abc").cast("double")})
        .withColumn("_x", F.expr("transform(filter(split(_s, ''), c -> c <> ''), c -> cast(instr(_abc, c) as double))"))
    )
    tested = (
        coded.withColumn("_sq", F.expr("aggregate(filter(split(_abc, ''), a -> a <> ''), 0D, (t, a) -> t + power(_n - length(replace(_s, a, '')), 2))"))
        .withColumn("_mean", F.expr("aggregate(_x, 0D, (t, x) -> t + x) / _n"))
        .withColumn("_high", F.expr("cast(size(filter(_x, x -> x > _k / 2)) as double)"))
        .withColumn("_runs", F.expr("1D + size(filter(_x, (x, i) -> i > 0 and (x > _k / 2) <> (get(_x, i - 1) > _k / 2)))"))
        .withColumn("_var", F.expr("aggregate(_x, 0D, (t, x) -> t + power(x - _mean, 2))"))
        .withColumn("_lag", F.expr("aggregate(transform(_x, (x, i) -> (x - _mean) * (coalesce(get(_x, i + 1), _mean) - _mean)), 0D, (t, x) -> t + x)"))
    )
    n, k = F.col("_n"), F.col("_k")
    uniform = _upper((k / n * F.col("_sq") - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n))
    runs = 2 * F.col("_high") * (n - F.col("_high")) / n + 1
    spread = (runs - 1) * (runs - 2) / (n - 1)
    even = F.when(spread > 0, 2 * _upper(F.abs(F.col("_runs") - runs) / F.sqrt(spread))).otherwise(F.pow(F.lit(2.0), 1 - n))
    free = F.when(F.col("_var") > 0, 2 * _upper(F.abs(F.col("_lag") / F.col("_var") + 1 / n) * F.sqrt(n))).otherwise(F.pow(F.lit(2.0), 1 - n))
    half = -sum(F.log(F.greatest(p, F.lit(1e-300))) for p in (uniform, even, free))
    joint = tested.withColumn("_half", half).withColumn("p_random", F.exp(-F.col("_half")) * (1 + F.col("_half") + F.col("_half") ** 2 / 2))
    return joint.select(*strings.columns, "encoding", "p_random")


def _missing(part: Column) -> Column:
    """What a string lacks, digits or letters, or NULL. Most writing lacks digits, so such strings get cuts of their own."""
    return F.when(~part.rlike("[0-9]"), "without digits").when(~part.rlike("[A-Za-z]"), "without letters")


def random_cuts(tested: DataFrame, false_share: float = FALSE_SHARE) -> dict[tuple[str, int], float]:
    """For each encoding and length class (powers of two) the lowest p_random to accept.

    Of the strings above a cut, those expected to be random are twice the strings above 0.5,
    times the part of the range that lies above the cut. Classes without such a cut are left out.
    """
    bins = F.least(F.floor(F.col("p_random") * GRID), F.lit(GRID - 1)).cast("int")
    counts: dict[tuple[str, int], list[int]] = {}
    for encoding, size, b, n in tested.groupBy("encoding", "length_class", bins.alias("bin")).count().collect():
        counts.setdefault((encoding, size), [0] * GRID)[b] = n
    cuts = {}
    for key, c in counts.items():
        upper = sum(c[GRID // 2 :])
        random = 2 * (upper + (upper + 1) ** 0.5)  # one standard error more, for classes of few strings
        for b in range(1, GRID // 2 + 1):
            if (above := sum(c[b:])) and 1 - min(above, random * (1 - b / GRID)) / above <= false_share:
                cuts[key] = b / GRID
                break
    return cuts


def find_secrets(documents: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """One row per document with the spans of its secrets.

    Returns doc_id and spans, an array of (start, rank, kind, end) sorted by start and then by
    kind in the order of `KINDS`; places are code points, the end is exclusive. Matches of one
    kind never overlap; those of two kinds may. A NULL text has no spans, repeated rows get a
    row each, an empty table an empty result, and other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    patterns = {k: (p, g) for k, (p, g, _) in SHAPES.items()} | {RANDOM: (CANDIDATE, 0)}
    found = (
        documents.select("doc_id", F.monotonically_increasing_id().alias("_row"), text.alias("_text"))
        .select("doc_id", "_row", F.concat(*(_found(F.col("_text"), k, p, g) for k, (p, g) in patterns.items())).alias("_all"))
        .select("doc_id", "_row", F.inline_outer("_all"))
    )
    # A rare document may hold many matches; all its rows meet in one task, but never its text.
    found = stored(found, "secret-matches").repartition("_row")
    upto = Window.partitionBy("_row", "kind").orderBy("i")
    placed = found.withColumn("end", F.sum(F.col("gap") + F.coalesce("chars", F.lit(0))).over(upto)).withColumn(
        "start", F.col("end") - F.col("chars")
    )
    tested = stored(
        randomness(found.where((F.col("kind") == RANDOM) & F.col("part").isNotNull()))
        .withColumn("encoding", F.concat_ws(" ", "encoding", _missing(F.col("part"))))
        .withColumn("length_class", F.floor(F.log2(F.length("part"))).cast("int"))
        .select("_row", "i", "encoding", "length_class", "p_random"),
        "secret-tests",
    )
    cuts = random_cuts(tested, false_share)
    accepted = reduce(
        lambda a, b: a | b,
        (
            (F.col("encoding") == e) & (F.col("length_class") == size) & (F.col("p_random") >= cut)
            for (e, size), cut in sorted(cuts.items())
        ),
        F.lit(False),
    )
    passed = tested.where(accepted).select("_row", "i", F.lit(RANDOM).alias("kind"), F.lit(True).alias("_random"))
    shaped = reduce(
        lambda a, b: a | b, ((F.col("kind") == k) & (F.length("part") >= least) for k, (_, _, least) in SHAPES.items())
    )
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    span = F.struct(F.col("start"), rank.alias("rank"), F.col("kind"), F.col("end"))
    keep = F.col("chars").isNotNull() & (shaped | F.coalesce("_random", F.lit(False)))
    return (
        placed.join(passed, ["_row", "i", "kind"], "left")
        .groupBy("_row")
        .agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(F.when(keep, span))).alias("spans"))
        .drop("_row")
    )

"""Near-duplicate documents by DartMinHash signatures, with an exact check of every link.

Each element of a weighted set owns a region as wide as its weight. Hashed darts fall on all
regions alike, in order of rank, and each dart names one coordinate of the signature; a coordinate
keeps its earliest dart. Two sets agree on a coordinate with the probability of their weighted
Jaccard similarity. Only darts of low rank are thrown, just enough to fill the signature, so a long
text costs little more than reading it.

Signatures are cut into bands. In every band, documents of equal band link to the first and the last
of them, never to each other, so a group of any size adds links in proportion to its members. Bands are also
joined in pairs, which splits large mixed groups into closer ones. Every link is checked against
the two texts before it counts.

The first and the last of a band may be too far from a document that is near to another member, as in a
family that shares a template. So wherever a band's members still lie in different classes, all
pairs across these classes are compared: a bitmap of each text's shingles rules most of them out for
certain, and the texts decide the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .hashing import BASE, mix, shingles, small_slices, text_bytes
from .tables import stored

WORDS, SIMILARITY = 5, 0.8
BANDS, ROWS = 21, 6
EMPTY = np.uint64(2**64 - 1)
#: Bits in the bitmap of a text's shingles, as a power of two.
BITMAP = 12
#: Members of a band on one side of a block of comparisons.
SIDE = 512


def dart_signatures(
    elements: np.ndarray, bounds: np.ndarray, coordinates: int, weights: np.ndarray | None = None
) -> np.ndarray:
    """One signature (row of `coordinates` 32-bit dart ids) for each set `elements[bounds[i]:bounds[i + 1]]`.

    `elements` are 64-bit hashes and `weights` their weights, 1 if left out; an element given
    twice with weight 1 counts once. An empty set has an empty signature (all bits set).
    """
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    if weights is None:
        weights = np.ones(len(elements))
    # Region number u of an element spans the weights from u to u + 1.
    regions = np.ceil(weights).astype(np.int64)
    unit = np.arange(regions.sum()) - np.repeat(np.cumsum(regions) - regions, regions)
    width = np.repeat(weights, regions) - unit
    seed = mix(np.repeat(elements, regions) + unit.astype(np.uint64) * np.uint64(BASE))
    owner = np.repeat(owner, regions)
    total = np.bincount(owner, np.minimum(width, 1), minlength=n)
    best = np.full(n * coordinates, EMPTY)
    lines = coordinates * (np.log(coordinates) + 2) / np.maximum(total, 1e-9)
    todo = total > 0
    while todo.any():
        at = np.flatnonzero(todo[owner])
        rank, dart = np.zeros(len(at)), 0
        while len(at):
            dart += 1
            throw = mix(seed[at] + np.uint64(dart * 0xD1342543DE82EF95 % 2**64))
            rank = rank - np.log(((throw >> np.uint64(11)).astype(float) + 0.5) / 2.0**53)
            low = rank <= lines[owner[at]]
            at, rank = at[low], rank[low]
            hit = mix(throw[low] ^ np.uint64(BASE))
            inside = (hit >> np.uint64(40)).astype(float) / 2.0**24 < width[at]
            # Ranks order as the bits of a float do, so one number holds rank and dart.
            packed = (rank.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (hit & np.uint64(0xFFFFFFFF))
            place = owner[at] * coordinates + (mix(hit) % np.uint64(coordinates)).astype(np.int64)
            np.minimum.at(best, place[inside], packed[inside])
        todo &= (best.reshape(n, coordinates) == EMPTY).any(axis=1)
        lines = lines * 2
    return (best & np.uint64(0xFFFFFFFF)).astype(np.uint32).reshape(n, coordinates)


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """A 64-bit key for each band of each signature, then one for each band joined to the next."""
    cut = signatures.reshape(len(signatures), bands, -1).astype(np.uint64)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), cut.shape[:2])
    for column in np.moveaxis(cut, 2, 0):
        keys = mix(keys * np.uint64(BASE) + column)
    return np.concatenate([keys, mix(keys * np.uint64(BASE) + np.roll(keys, 1, axis=1))], axis=1)


def _keys(batches):
    for batch in batches:
        at = 0
        for texts in small_slices(batch.column("text")):
            elements, bounds = shingles(*text_bytes(texts), WORDS)
            full = np.flatnonzero(np.diff(bounds))
            keys = band_keys(dart_signatures(elements, np.concatenate([bounds[full], bounds[-1:]]), BANDS * ROWS), BANDS)
            offsets = np.zeros(len(texts) + 1, np.int32)
            offsets[full + 1] = keys.shape[1]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(at, len(texts)),
                    batch.column("digest").slice(at, len(texts)),
                    pa.ListArray.from_arrays(pa.array(np.cumsum(offsets, dtype=np.int32)), pa.array(keys.ravel().view(np.int64))),
                ],
                ["doc_id", "digest", "keys"],
            )
            at += len(texts)


def _similar(batches):
    for batch in batches:
        at = 0
        for left in small_slices(batch.column("left")):
            right = batch.column("right").slice(at, len(left))
            a, b = (shingles(*text_bytes(t), WORDS) for t in (left, right))
            keep = []
            for i in range(len(left)):
                x, y = (np.unique(s[bounds[i] : bounds[i + 1]]) for s, bounds in (a, b))
                both = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                keep.append(both >= SIMILARITY * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).slice(at, len(left)).filter(pa.array(keep)) for c in ("a", "b")], ["a", "b"]
            )
            at += len(left)


def _checked(links: DataFrame, documents: DataFrame) -> DataFrame:
    """The `links` (`a`, `b`) whose texts share enough shingles."""
    texts = documents.select("doc_id", "text")
    left = links.join(texts, links["a"] == texts["doc_id"]).select("a", "b", F.col("text").alias("left"))
    both = left.join(texts, F.col("b") == texts["doc_id"]).select("a", "b", "left", F.col("text").alias("right"))
    return both.mapInArrow(_similar, "a long, b long")


def _bitmaps(batches):
    for batch in batches:
        at = 0
        for texts in small_slices(batch.column("text")):
            elements, bounds = shingles(*text_bytes(texts), WORDS)
            sizes, bits = [], []
            for i in range(len(texts)):
                own = np.unique(elements[bounds[i] : bounds[i + 1]])
                places = (own >> np.uint64(64 - BITMAP)).astype(np.int64)
                sizes.append(len(own))
                bits.append(np.packbits(np.bincount(places, minlength=1 << BITMAP) & 1).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(at, len(texts)), pa.array(sizes, pa.int64()), pa.array(bits, pa.binary())], ["doc_id", "size", "bits"]
            )
            at += len(texts)


def _maybe_near(block: pa.Table) -> pa.Table:
    """The pairs of `low` with `high` members, of different classes, whose bitmaps leave it open that they are near.

    A bit tells whether an odd number of shingles fell on it, so two bitmaps never differ in more
    bits than their texts do in shingles.
    """
    doc, own, size, part, low, high = (block.column(c).to_numpy() for c in ("doc_id", "own", "size", "part", "low", "high"))
    bits = np.frombuffer(b"".join(block.column("bits").to_pylist()), np.uint64).reshape(len(doc), -1)
    right = np.flatnonzero(part == high)
    found = [np.zeros((5, 0), np.int64)]
    for i in np.flatnonzero(part == low):
        j = right[own[right] != own[i]]
        if low[0] == high[0]:
            j = j[j > i]
        most = (size[i] + size[j]) * (1 - SIMILARITY) / (1 + SIMILARITY) + 1e-6
        near = np.abs(size[i] - size[j]) <= most
        j, most = j[near], most[near]
        apart = np.bitwise_count(bits[i] ^ bits[j]).sum(axis=1, dtype=np.int64)
        j, apart = j[apart <= most], apart[apart <= most]
        swap = doc[j] > doc[i]
        pair = lambda x: (np.where(swap, x[j], x[i]), np.where(swap, x[i], x[j]))
        found.append(np.stack([*pair(doc), *pair(own), 1000 * apart // (size[i] + size[j])]))
    return pa.table(dict(zip(("a", "b", "own_a", "own_b", "apart"), np.concatenate(found, axis=1), strict=True)))


def _open_pairs(bands: DataFrame, found: DataFrame, documents: DataFrame) -> DataFrame:
    """All pairs (`a`, `b`) that share one of the `bands` but no class and may be near, with their classes and distance."""
    members = bands.join(found, F.col("doc_id") == F.col("node"), "left").select("key", "doc_id", F.coalesce("component", "doc_id").alias("own"))
    members = stored(members, "band-members")
    counts = members.groupBy("key", "own").agg(F.count(F.lit(1)).alias("n"))
    mixed = (
        counts.groupBy("key").agg(F.max(F.struct("n", "own")).alias("most"), F.sum("n").alias("all")).where("most.n < all")
        .select("key", F.col("most.own").alias("largest"), F.ceil((F.col("all") - F.col("most.n")) / SIDE).alias("others"), F.ceil(F.col("most.n") / SIDE).alias("parts"))
    )
    # Members of a band's largest class never meet each other, only the parts that hold the other members.
    inside, spread = F.col("own") == F.col("largest"), F.xxhash64("doc_id")
    placed = stored(
        members.join(mixed, "key").select(
            "key", "doc_id", "own", F.when(inside, F.col("others") + F.pmod(spread, "parts")).otherwise(F.pmod(spread, "others")).alias("part"),
            F.when(inside, F.col("others")).otherwise(F.col("others") + F.col("parts")).alias("meets"),
        ),
        "mixed-bands",
    )
    texts = documents.select("doc_id", "text").join(placed.select("doc_id").distinct(), "doc_id")
    bitmaps = stored(texts.mapInArrow(_bitmaps, "doc_id long, size long, bits binary"), "shingle-bitmaps")
    blocks = placed.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("meets") - 1)).alias("other")).select(
        "key", "doc_id", "own", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    )
    pairs = blocks.join(bitmaps, "doc_id").groupBy("key", "low", "high").applyInArrow(_maybe_near, "a long, b long, own_a long, own_b long, apart long")
    return stored(pairs.distinct(), "open-pairs")


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """One row per document with its class: doc_id, class_id (smallest doc_id in it), class_size.

    Documents share a class if a chain of links joins them, each between texts that share at
    least 0.8 of their distinct five-word shingles (a shorter text is one shingle), or if their
    texts are equal. A NULL text is a class of its own. doc_id is unique; other columns are
    ignored; an empty table gives an empty result.
    """
    digest = F.coalesce(F.md5("text"), F.concat(F.lit("id "), F.col("doc_id").cast("string")))
    signed = stored(
        documents.select("doc_id", digest.alias("digest"), "text").mapInArrow(_keys, "doc_id long, digest string, keys array<long>"),
        "dart-keys",
    )
    copies = signed.groupBy("digest").agg(F.min("doc_id").alias("first"))
    keys = signed.join(copies.select("first"), F.col("doc_id") == F.col("first"), "left_semi").select("doc_id", F.posexplode("keys").alias("band", "key"))
    heads = keys.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    grouped = stored(keys.join(heads, "key"), "dart-groups")
    met = grouped.select("doc_id", F.explode(F.array("low", "high")).alias("head")).where("doc_id <> head")
    links = met.groupBy(F.greatest("doc_id", "head").alias("a"), F.least("doc_id", "head").alias("b")).agg(F.count(F.lit(1)).alias("shared"))
    # The closest head first: it settles most documents, and links inside a class need no check.
    best = links.groupBy("a").agg(F.max(F.struct("shared", (-F.col("b")).alias("b"))).alias("best")).select("a", (-F.col("best.b")).alias("b"))
    sure = stored(_checked(best, documents), "near-links")
    found = connected_components(sure)
    # Joined bands only split the single ones, which hold every pair that meets at all.
    pairs = _open_pairs(grouped.where(F.col("band") < BANDS).select("key", "doc_id"), found, documents)
    # Again the closest pair of any two classes first; the others count only where that leaves the two apart.
    closest = pairs.groupBy("own_a", "own_b").agg(F.min(F.struct("apart", "a", "b")).alias("best")).select("best.a", "best.b")
    closest = stored(closest, "closest-pairs")
    more = stored(_checked(closest, documents), "near-links")
    if not more.isEmpty():
        sure = sure.unionByName(more)
        found = connected_components(sure)
    of = lambda end: found.select(F.col("node").alias(end), F.col("component").alias(f"_{end}"))
    rest = (
        pairs.join(closest, ["a", "b"], "left_anti").join(of("a"), "a", "left").join(of("b"), "b", "left")
        .where(F.coalesce("_a", "a") != F.coalesce("_b", "b"))
    )
    last = stored(_checked(rest.select("a", "b"), documents), "near-links")
    if not last.isEmpty():
        found = connected_components(sure.unionByName(last))
    classes = (
        signed.select("doc_id", "digest").join(copies, "digest").join(found, F.col("first") == F.col("node"), "left")
        .select("doc_id", F.coalesce("component", "first").alias("class_id"))
    )
    sizes = classes.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size"))
    return classes.join(sizes, "class_id").select("doc_id", "class_id", "class_size")

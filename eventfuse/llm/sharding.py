"""Cut a corpus into contiguous shards of nearly equal bytes that never split a text's copies.

Documents are ordered by a hash of their text, so equal texts form one atomic group and every
shard is a mix of the corpus. The best cut has the smallest capacity into which the ordered
groups fit when each shard is filled greedily. That capacity is found by binary search on the
driver over a histogram of the hash order. Wherever the histogram is too coarse to decide, its
bins are split again by one aggregation over the corpus, so the answer is exact while the driver
only ever holds a few thousand bins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import prefix_scan, stored

FIRST_BITS, MORE_BITS = 12, 8


@dataclass(frozen=True)
class ShardPlan:
    """`cuts`: the last key of each shard but the final one; `capacity`: bytes of the fullest shard allowed."""

    n_shards: int
    capacity: int
    cuts: tuple[int, ...]

    def shard_of(self, key: Column) -> Column:
        """Shard number of a group key: how many cuts lie before it."""
        if not self.cuts:
            return F.lit(0)
        cuts = F.array(*(F.lit(c).cast("long") for c in self.cuts))
        return F.size(F.filter(cuts, lambda c: c < key))


def _fill(ends: np.ndarray, whole: np.ndarray, n: int, capacity: int, split: bool) -> list[int]:
    """Where each of `n` shards ends, in bytes, when filled greedily up to `capacity`.

    `ends[i]` are the bytes up to and including bin i. With `split`, a bin of several groups
    may be cut anywhere (no real filling gets further); without, bins stay together (a real
    filling gets at least as far).
    """
    at, out = 0, []
    for _ in range(n):
        i = int(np.searchsorted(ends, at + capacity, side="right"))
        full = int(ends[i - 1]) if i else 0
        if split and i < len(ends) and not whole[i]:
            full = at + capacity
        at = max(at, full)
        out.append(at)
    return out


def _least(low: int, high: int, fits) -> int:
    while low < high:
        mid = (low + high) // 2
        low, high = (low, mid) if fits(mid) else (mid + 1, high)
    return low


def plan_shards(groups: DataFrame, n_shards: int) -> ShardPlan:
    """The minimax cut of `groups` (`key` long, `size` long; rows with one key stay together)."""
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")

    def bins(rows: DataFrame, shift: int) -> list[tuple]:
        found = rows.groupBy(F.shiftright("key", shift).alias("bin")).agg(F.min("key"), F.max("key"), F.sum("size"))
        return [(r[1], r[2], r[3], shift, r[0]) for r in found.collect()]

    table = sorted(bins(groups, 64 - FIRST_BITS))
    while table:
        ends = np.cumsum([b[2] for b in table])
        whole = np.array([b[0] == b[1] for b in table])
        total = int(ends[-1])
        reaches = lambda split: lambda c: _fill(ends, whole, n_shards, c, split)[-1] >= total
        floor = -(-total // n_shards)
        low = _least(floor, total, reaches(True))
        high = _least(low, total, reaches(False))
        if low == high:
            at = _fill(ends, whole, n_shards, high, False)
            cuts = [table[int(np.searchsorted(ends, x))][1] for x in at[:-1] if x < total]
            return ShardPlan(n_shards, high, tuple(cuts))
        # A cut of any capacity still in question lies between these two fillings.
        near, far = _fill(ends, whole, n_shards, low, False), _fill(ends, whole, n_shards, high, True)
        starts = ends - [b[2] for b in table]
        open_ = ~whole & np.any([(starts <= f) & (ends >= n) for n, f in zip(near, far, strict=True)], axis=0)
        finer: dict[int, list[int]] = {}
        for b, o in zip(table, open_, strict=True):
            if o:
                finer.setdefault(b[3], []).append(b[4])
        table = [b for b, o in zip(table, open_, strict=True) if not o]
        for shift, ids in finer.items():
            inside = F.array_contains(F.lit(ids).cast("array<long>"), F.shiftright("key", shift))
            table += bins(groups.where(inside), max(0, shift - MORE_BITS))
        table.sort()
    return ShardPlan(n_shards, 0, ())


def shard_documents(documents: DataFrame, n_shards: int = 16) -> DataFrame:
    """One row per document with its shard and its place in the shard.

    Returns doc_id, size (UTF-8 bytes of the text plus 1; a NULL text has size 1), text_crc32
    (NULL for a NULL text), key, shard (0 to n_shards - 1) and slot (0, 1, ... within the
    shard, without gaps). All documents of equal text share a shard, and so do all NULL texts.
    If one text outweighs an even share, its shard holds that text alone or nearly so. Other
    columns of `documents` are ignored; an empty table gives an empty result.
    """
    rows = stored(
        documents.select(
            "doc_id",
            (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
            F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
            F.xxhash64("text").alias("key"),
        ),
        "shard-sizes",
    )
    plan = plan_shards(rows, n_shards)
    # Numbering runs over blocks of about the square root of a shard's rows.
    blocks = max(1, int((rows.count() / n_shards) ** 0.5))
    placed = rows.withColumns(
        {"shard": plan.shard_of(F.col("key")), "_block": F.pmod(F.xxhash64("doc_id"), F.lit(blocks)), "_one": F.lit(1)}
    )
    return prefix_scan(placed, ["shard"], "_block", ["doc_id", "key"], {"slot": ("sum", "_one")}).select(
        "doc_id", "size", "text_crc32", "key", "shard", F.col("slot").cast("long").alias("slot")
    )

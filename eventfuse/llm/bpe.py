"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is split into pre-tokens. A minimal perfect hash over the vocabulary resolves every
pre-token that is a token itself, for a whole batch at once. Only the others are merged byte by
byte: their parts form a linked list, and a heap yields the best-ranked neighbouring pair.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import SparkSession
from pyspark.sql.functions import ArrowUDFType, arrow_udf

from .hashing import mix, slice_hashes, small_slices, text_bytes
from .tables import share

#: The split pattern of the rank files this module reads.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Merged pre-tokens that a worker process remembers before it starts afresh.
REMEMBERED = 200_000
#: Bytes of text encoded at once: the distinct pre-tokens among them are looked up once.
SLICE = 4 << 20
#: What may continue white space that began with a space.
BLANK_START = r"^(?:[\s\pZ\x0b\x1c-\x1f\x{85}]|$)"


@dataclass
class PerfectHash:
    """Maps each of n known keys to its own slot from 0 to n - 1; other keys to any slot.

    Keys fall into small buckets. A bucket's pilot is the first number that sends all its keys
    to free slots; a bucket of one key stores the slot itself, as -1 - slot.
    """

    pilots: np.ndarray
    n: int

    @classmethod
    def build(cls, keys: np.ndarray) -> tuple[PerfectHash, np.ndarray]:
        """The hash for distinct 64-bit `keys`, and the slot of each."""
        n, n_buckets = len(keys), len(keys) // 2 + 1
        self = cls(np.zeros(n_buckets, np.int64), n)
        bucket = (keys % np.uint64(n_buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        sizes = np.bincount(bucket, minlength=n_buckets)
        starts = np.cumsum(sizes) - sizes
        free, slots = np.ones(n, bool), np.zeros(n, np.int64)
        for b in np.argsort(-sizes, kind="stable"):
            own = order[starts[b] : starts[b] + sizes[b]]
            if len(own) < 2:
                break
            first = 0
            while True:
                tried = self._slots(keys[own], np.arange(first, first + 64)[:, None])
                ordered = np.sort(tried, axis=1)
                good = free[tried].all(axis=1) & (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
                if good.any():
                    at = int(good.argmax())
                    break
                first += 64
            self.pilots[b] = first + at
            slots[own] = tried[at]
            free[tried[at]] = False
        alone = order[starts[sizes == 1]]
        slots[alone] = np.flatnonzero(free)
        self.pilots[bucket[alone]] = -1 - slots[alone]
        return self, slots

    def _slots(self, keys: np.ndarray, pilots: np.ndarray) -> np.ndarray:
        return (mix(keys ^ mix(pilots.astype(np.uint64) + np.uint64(1))) % np.uint64(self.n)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        pilots = self.pilots[(keys % np.uint64(len(self.pilots))).astype(np.int64)]
        return np.where(pilots < 0, -1 - pilots, self._slots(keys, np.maximum(pilots, 0)))


def merge_bytes(piece: bytes, ranks: dict[bytes, int], pairs: list[list[int]]) -> list[int]:
    """Token ids of `piece`: joins the neighbouring parts of lowest rank, leftmost first.

    `pairs[a][b]` is the rank of the bytes a and b joined, or -1."""
    n, no_pair = len(piece), -1
    # A part runs from its start to `after` it; `pair` is the rank of a part joined to the next one.
    after, before = list(range(1, n + 2)), list(range(-1, n))
    rank = ranks.get
    pair = [pairs[a][b] for a, b in zip(piece, piece[1:], strict=False)] + [no_pair]
    heap = [r * n + i for i, r in enumerate(pair) if r >= 0]
    heapq.heapify(heap)
    pop, push = heapq.heappop, heapq.heappush
    while heap:
        r, left = divmod(pop(heap), n)
        if pair[left] != r:
            continue  # one of the two parts has been joined to another since
        right = after[left]
        end = after[left] = after[right]
        pair[right] = no_pair
        if end < n:
            before[end] = left
            r = pair[left] = rank(piece[left : after[end]], no_pair)
            if r >= 0:
                push(heap, r * n + left)
        else:
            pair[left] = no_pair
        if left:
            first = before[left]
            r = pair[first] = rank(piece[first:end], no_pair)
            if r >= 0:
                push(heap, r * n + first)
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : after[at]]])
        at = after[at]
    return ids


def encode_by_word(texts: pa.Array, encode_each) -> pa.Array:
    """Token ids of each text, from `encode_each`, which encodes an Arrow array of short texts.

    A pre-token always starts at a space that stands before a visible character, so a text
    falls into words that can be encoded on their own, each different one once. Texts with
    longer white space are encoded whole.
    """
    cut = pc.split_pattern(texts.fill_null("").cast(pa.large_string()), " ")
    at = cut.offsets.to_numpy()
    coded = cut.flatten().dictionary_encode()
    words, place = coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)
    first = np.zeros(len(place), bool)
    first[at[:-1] - at[0]] = True
    joins = pc.match_substring_regex(words, BLANK_START).to_numpy(zero_copy_only=False)
    whole = np.logical_or.reduceat(joins[place] & ~first, at[:-1] - at[0]) if len(place) else np.zeros(len(texts), bool)
    if whole.any():
        plain, odd = np.flatnonzero(~whole), np.flatnonzero(whole)
        parts = [encode_each(texts.take(pa.array(odd)))]
        if len(plain):
            parts.append(encode_by_word(texts.take(pa.array(plain)), encode_each))
        return pa.concat_arrays(parts).take(pa.array(np.argsort(np.concatenate([odd, plain]))))
    spaced = pc.binary_join_element_wise(pa.scalar(" ", words.type), words, pa.scalar("", words.type))
    place = place + len(words) * ~first
    used = np.flatnonzero(np.bincount(place, minlength=2 * len(words)))
    of_used = np.zeros(2 * len(words), np.int64)
    of_used[used] = np.arange(len(used))
    place = of_used[place]
    ids = encode_each(pa.concat_arrays([words, spaced]).take(pa.array(used))).take(pa.array(place))
    return pa.ListArray.from_arrays(pa.array(ids.offsets.to_numpy()[at - at[0]], pa.int32()), ids.values)


class ByteBpe:
    """A vocabulary of byte strings, loaded from lines of base64 token and rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        self.ranks, self.pattern = ranks, pattern
        #: Pre-tokens merged before. Each worker process fills its own from task to task.
        self.merged: dict[bytes, bytes] = {}
        tokens = pa.array(list(ranks), pa.large_binary())
        self.hash, slots = PerfectHash.build(self._keys(tokens))
        order = np.argsort(slots)
        self.slot_token = tokens.take(pa.array(order))
        self.slot_id = np.fromiter(ranks.values(), np.int32, len(ranks))[order]
        self.slot_of_id = np.zeros(max(ranks.values()) + 1, np.int32)
        self.slot_of_id[self.slot_id] = np.arange(len(ranks))
        self.pairs = [[ranks.get(bytes((a, b)), -1) for b in range(256)] for a in range(256)]

    def __getstate__(self):
        return self.__dict__ | {"merged": {}}

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ByteBpe:
        """Read a rank file from any store that Spark reads, or from the local disk."""
        if "://" in path:
            lines = [r[0].encode() for r in spark.read.text(path).collect()]
        else:
            with open(path, "rb") as f:
                lines = f.read().splitlines()
        return cls({base64.b64decode(t): int(r) for t, r in (x.split() for x in lines if x)})

    @staticmethod
    def _keys(tokens: pa.Array) -> np.ndarray:
        data, at = text_bytes(tokens)
        return slice_hashes(data, at[:-1], at[1:])

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        known, out = self.merged, []
        for piece in pieces:
            if (ids := known.get(piece)) is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                ids = known[piece] = array("i", merge_bytes(piece, self.ranks, self.pairs)).tobytes()
            out.append(ids)
        return out

    def encode(self, texts: pa.Array, split) -> pa.Array:
        """Token ids of each text; `split` finds the pre-tokens."""
        return encode_by_word(texts, lambda part: self._encode_each(part, split))

    def _encode_each(self, texts: pa.Array, split) -> pa.Array:
        pieces: list[str] = []
        counts = []
        for text in texts.to_pylist():
            found = split(text or "")
            pieces += found
            counts.append(len(found))
        coded = pa.array(pieces, pa.large_string()).dictionary_encode()
        words, place = coded.dictionary.cast(pa.large_binary()), coded.indices.to_numpy(zero_copy_only=False)
        slots = self.hash(self._keys(words))
        whole = pc.equal(self.slot_token.take(pa.array(slots)), words).to_numpy(zero_copy_only=False)
        lengths = np.ones(len(words), np.int64)
        merged = self._merge(words.filter(pa.array(~whole)).to_pylist())
        lengths[~whole] = np.fromiter(map(len, merged), np.int64, len(merged)) // 4
        starts = np.cumsum(lengths) - lengths
        ids = np.empty(int(lengths.sum()), np.int32)
        ids[starts[whole]] = self.slot_id[slots[whole]]
        if merged:
            of_merged = np.ones(len(ids), bool)
            of_merged[starts[whole]] = False
            ids[of_merged] = np.frombuffer(b"".join(merged), np.int32)
        # Lay out the ids of every pre-token in reading order.
        each = lengths[place]
        ends = np.cumsum(each)
        flat = ids[np.arange(int(each.sum())) + np.repeat(starts[place] - (ends - each), each)]
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)]
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat, pa.int32()))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes that each list of token ids stands for."""
        slots = self.slot_of_id[ids.flatten().to_numpy()]
        joined = pa.ListArray.from_arrays(pa.array(ids.offsets.to_numpy() - ids.offsets[0].as_py(), pa.int32()), self.slot_token.take(pa.array(slots)))
        return pc.binary_join(joined, pa.scalar(b"", pa.large_binary())).cast(pa.binary())

    def coder(self, spark: SparkSession):
        """A column function: text to its `ids` and, as `decoded`, the bytes that these stand for.

        NULL counts as the empty text.
        """
        shared = share(spark, self)
        kind = pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.binary())])

        def run(batches):
            bpe = shared()
            split = regex.compile(bpe.pattern).findall
            for texts in batches:
                out = []
                for part in small_slices(texts, SLICE):
                    ids = bpe.encode(part, split)
                    out.append(pa.StructArray.from_arrays([ids, bpe.decode(ids)], fields=list(kind)))
                yield pa.concat_arrays(out) if out else pa.array([], kind)

        return arrow_udf(run, "ids array<int>, decoded binary", ArrowUDFType.SCALAR_ITER)

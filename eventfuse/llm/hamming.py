"""Exact nearest neighbours among binary codes by incremental multi-index hashing.

A code is cut into segments of 16 bits, each with an index of its own. If two codes differ in few
bits, some segment differs in fewer still. So the search looks up, segment by segment, all values
within radius 0 of the query's, then 1, 2, ... and measures the codes it finds. It stops for a
query as soon as its k-th distance is one that the radii reached so far cannot have missed.

Rows are dealt into blocks and every block is searched for every query; the best of all blocks are
the answer. Equal codes are searched once.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ArrowUDFType, arrow_udf

SEGMENT = 16
BLOCK_ROWS, QUERY_ROWS = 16_384, 1_024
PROBES = 1 << 20
BITS = np.array([i.bit_count() for i in range(1 << SEGMENT)], np.uint8)


def _sign_codes(vectors: pa.Array) -> pa.Array:
    rows = [None if v is None else np.packbits(np.array(v, float) > 0).tobytes() for v in vectors.to_pylist()]
    return pa.array([None if r is None else r + b"\0" * (len(r) % 2) for r in rows], pa.binary())


#: Column function: a vector to one bit for each number, set if it is above 0; NULL stays NULL.
sign_codes = lambda column: arrow_udf(_sign_codes, "binary", ArrowUDFType.SCALAR)(column)


def nearest_codes(codes: np.ndarray, copies: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query, code and distance of all `codes` as near as each query's k-th nearest row.

    `codes` and `queries` are rows of 16-bit segments; `copies` says how many rows share a code.
    """
    n, segments = codes.shape
    reach = segments * SEGMENT
    order = np.argsort(codes, axis=0, kind="stable")
    ordered = np.take_along_axis(codes, order, axis=0)
    found = np.zeros((len(queries), n), bool)
    counts = np.zeros((len(queries), reach + 1), np.int64)
    active = np.arange(len(queries))
    near: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    kth = np.full(len(queries), reach)
    for radius in range(SEGMENT + 1):
        flips = np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT), radius)], np.uint16)
        for s in range(segments):
            step = max(1, PROBES // len(flips))
            for some in (active[i : i + step] for i in range(0, len(active), step)):
                values = (queries[some, s][:, None] ^ flips).ravel()
                first = np.searchsorted(ordered[:, s], values, side="left")
                many = np.searchsorted(ordered[:, s], values, side="right") - first
                hit = np.flatnonzero(many)
                sizes = many[hit]
                inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                code = order[np.repeat(first[hit], sizes) + inner, s]
                query = np.repeat(some[hit // len(flips)], sizes)
                new = ~found[query, code]  # a value is probed once, so no pair occurs twice here
                query, code = query[new], code[new]
                found[query, code] = True
                distance = BITS[queries[query] ^ codes[code]].sum(axis=1, dtype=np.int64)
                np.add.at(counts, (query, distance), copies[code])
                near.append((query, code, distance))
            # A code nearer than this differs by at most `radius` in a segment searched so far,
            # or by less than `radius` in one still to come.
            covered = radius * segments + s
            enough = np.cumsum(counts[active], axis=1) >= k
            kth[active] = np.where(enough.any(axis=1), enough.argmax(axis=1), reach)
            active = active[kth[active] > covered]
            if not len(active):
                query, code, distance = (np.concatenate(x) for x in zip(*near, strict=True))
                keep = distance <= kth[query]
                return query[keep], code[keep], distance[keep]
    query, code, distance = (np.concatenate(x) for x in zip(*near, strict=True))
    return query, code, distance


def top_k(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The `k` nearest rows of each query by Hamming distance: query_id, id, distance, rank.

    Both tables hold `id` and `code` (binary, an even number of bytes). Equal distances rank by
    id, and a query never finds the row of its own id. Rows without a code are neither found nor
    searched for; codes of another length are not comparable and are not found. The blocks a
    query visits grow with the table, the work in each does not.
    """
    rows, queries = rows.where("code is not null").select("id", "code"), queries.where("code is not null").select("id", "code")
    n_blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    n_groups = max(1, -(-queries.count() // QUERY_ROWS))
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = rows.select("id", "code", deal(n_blocks).alias("block"), all_of(n_groups).alias("part"))
    right = queries.select("id", "code", deal(n_groups).alias("part"), all_of(n_blocks).alias("block"))

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64)] * 3
        lengths = np.array([len(c) for c in queries.column("code").to_pylist()])
        row_lengths = np.array([len(c) for c in rows.column("code").to_pylist()])
        for length in set(lengths[lengths > 0]) & set(row_lengths):
            own, asked = rows.filter(pa.array(row_lengths == length)), queries.filter(pa.array(lengths == length))
            own = own.sort_by("id")
            as_codes = lambda t: np.frombuffer(b"".join(t.column("code").to_pylist()), np.uint16).reshape(len(t), -1)
            codes, of, copies = np.unique(as_codes(own), axis=0, return_inverse=True, return_counts=True)
            wanted, of_query = np.unique(as_codes(asked), axis=0, return_inverse=True)
            query, code, distance = nearest_codes(codes, copies, wanted, k + 1)
            # Of each code the first k + 1 ids suffice, and of each query's rows the first k + 1.
            ids, members = own.column("id").to_numpy(), np.argsort(of.ravel(), kind="stable")
            starts, sizes = np.cumsum(copies) - copies, np.minimum(copies, k + 1)[code]
            inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            query, distance = np.repeat(query, sizes), np.repeat(distance, sizes)
            row = ids[members[np.repeat(starts[code], sizes) + inner]]
            best = np.lexsort((row, distance, query))
            query, distance, row = query[best], distance[best], row[best]
            bounds = np.searchsorted(query, np.arange(len(wanted) + 1))
            place = np.arange(len(query)) - bounds[query]
            query, distance, row = query[place <= k], distance[place <= k], row[place <= k]
            bounds = np.searchsorted(query, np.arange(len(wanted) + 1))
            # Hand the result to every query that asked for this code.
            of_query = of_query.ravel()
            each = np.diff(bounds)[of_query]
            inner = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
            at = np.repeat(bounds[of_query], each) + inner
            found = (np.repeat(asked.column("id").to_numpy(), each), row[at], distance[at])
            out = [np.concatenate(x) for x in zip(out, found, strict=True)]
        return pa.table(dict(zip(("query_id", "id", "distance"), out, strict=True)))

    found = (
        left.groupBy("block", "part")
        .cogroup(right.groupBy("block", "part"))
        .applyInArrow(search, "query_id long, id long, distance long")
        .where("query_id <> id")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)

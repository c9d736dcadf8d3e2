"""Count the tokens of every document in flat token files that have no index.

A flat token file is a stream of token ids in which a separator ends each document. It is read in
blocks at known offsets. A vectorised search finds the separators of each block on its own; a
prefix scan over the blocks then tells every block where the document it starts in began and how
many documents ended before, so a document may span any number of blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ArrowUDFType, arrow_udf

from .hashing import text_bytes
from .tables import prefix_scan, stored


def separator_places(separator: int, dtype: str):
    """A column function: the bytes of a block to its number of tokens and the places of `separator`."""
    kind = pa.struct([("tokens", pa.int64()), ("ends", pa.list_(pa.int64()))])

    def run(blocks: pa.Array) -> pa.Array:
        data, at = text_bytes(blocks)
        width = np.dtype(dtype).itemsize
        places = np.flatnonzero(np.frombuffer(data.tobytes(), dtype) == separator)
        starts = at // width
        bounds = np.searchsorted(places, starts)
        ends = places - np.repeat(starts[:-1], np.diff(bounds))
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ends, pa.int64()))
        return pa.StructArray.from_arrays([pa.array(np.diff(starts)), lists], fields=list(kind))

    return arrow_udf(run, "tokens long, ends array<long>", ArrowUDFType.SCALAR)


def count_tokens(blocks: DataFrame, separator: int, dtype: str = "<u2") -> DataFrame:
    """One row per document: file, document (0, 1, ... in the file), start and n_tokens.

    `blocks` holds the files in any order: file, offset (of the block's first token in its file)
    and data (whole token ids of type `dtype`; NULL or empty is no token). Two separators in a row
    enclose an empty document. Tokens after a file's last separator are a document too. Blocks of
    a file must not overlap; other columns are ignored.
    """
    found = stored(
        blocks.select("file", "offset", separator_places(separator, dtype)("data").alias("found")).select(
            "file",
            "offset",
            (F.col("offset") + F.col("found.tokens")).alias("stop"),
            F.transform("found.ends", lambda e: e + F.col("offset")).alias("ends"),
        ),
        "token-separators",
    )
    length, n_blocks = found.agg(F.max("stop"), F.count(F.lit(1))).first()
    span = max(1, int((length or 0) / max(1, n_blocks) ** 0.5))
    summary = found.withColumns(
        {
            "_part": F.floor(F.col("offset") / span),
            "_last": F.try_element_at("ends", F.lit(-1)),
            "_n": F.size("ends").cast("long"),
        }
    )
    scanned = prefix_scan(summary, ["file"], "_part", ["offset"], {"_open": ("max", "_last"), "_done": ("sum", "_n")})
    inside = scanned.select(
        "file",
        F.posexplode(
            F.transform(
                "ends",
                lambda end, i: F.struct(
                    end.alias("end"), F.when(i == 0, F.col("_open")).otherwise(F.get("ends", i - 1)).alias("last")
                ),
            )
        ),
        "_done",
    ).select("file", (F.col("_done") + F.col("pos")).alias("document"), F.col("col.last").alias("last"), F.col("col.end").alias("end"))
    tails = found.groupBy("file").agg(
        F.sum(F.size("ends")).alias("document"), F.max(F.try_element_at("ends", F.lit(-1))).alias("last"), F.max("stop").alias("end")
    )
    start = F.coalesce(F.col("last") + 1, F.lit(0))
    return (
        inside.unionByName(tails.where(F.col("end") > start))
        .select("file", "document", start.alias("start"), (F.col("end") - start).alias("n_tokens"))
    )

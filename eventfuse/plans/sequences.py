"""Per-user ordered sequences without sending a user's whole history to one task.

A window partitioned by user alone puts every event of a hot user (a brute-force target can
hold a large share of all events) into a single task. These helpers partition by user *and*
a time bucket instead, and stitch the buckets together through a small table with one row
per (user, bucket):

* `with_previous` gives every row its predecessor in the user's order. Inside a bucket that is
  `lag`; the first row of a bucket takes the last row of the user's closest earlier non-empty
  bucket.
* `running_max_time` carries a running maximum of a time column the same way.

The stitching table has at most one row per user and bucket, so its per-user window is small
even for the hottest user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600


def time_bucket(t: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(t) / F.lit(seconds * 1_000_000)).cast("bigint")


def with_previous(
    df: DataFrame,
    key: str,
    time_col: str,
    order: list[str],
    carry: list[str],
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    prefix: str = "prev_",
) -> DataFrame:
    """Adds `prefix + c` for each column in `carry`: the value on the previous row of the
    same `key` in the order given by `order` (whose first column is `time_col`).
    NULL for the key's first row."""
    b = "_bucket"
    rows = df.withColumn(b, time_bucket(F.col(time_col), bucket_seconds))
    w = Window.partitionBy(key, b).orderBy(*order)
    whole = Window.partitionBy(key, b)
    rows = rows.withColumns({
        "_rn": F.row_number().over(w),
        "_cnt": F.count(F.lit(1)).over(whole),
        **{f"_lag_{c}": F.lag(c).over(w) for c in carry},
    })
    # The bucket's last row comes from the same windowed rows, so the exchange (and all
    # work below it) is shared with the main branch instead of recomputed.
    last = rows.where(F.col("_rn") == F.col("_cnt")).select(key, b, F.struct(*carry).alias("_last"))
    wb = Window.partitionBy(key).orderBy(b)
    bridge = last.select(key, b, F.lag("_last").over(wb).alias("_prev_bucket_last"))
    out = rows.join(bridge, [key, b], "left")
    return out.select(
        *df.columns,
        *[
            F.when(F.col("_rn") == 1, F.col(f"_prev_bucket_last.{c}")).otherwise(F.col(f"_lag_{c}")).alias(prefix + c)
            for c in carry
        ],
    )


def running_max_time(
    df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    out_col: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Adds `out_col`: the maximum of `value_col` over rows of the same key with
    `time_col` at or before this row's (ties included)."""
    b = "_bucket"
    rows = df.withColumn(b, time_bucket(F.col(time_col), bucket_seconds))
    w = Window.partitionBy(key, b).orderBy(time_col).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(key, b)
    rows = rows.withColumns({
        "_in_bucket": F.max(value_col).over(w),
        "_bucket_max": F.max(value_col).over(whole),
        "_rn": F.row_number().over(Window.partitionBy(key, b).orderBy(time_col)),
    })
    per_bucket = rows.where(F.col("_rn") == 1).select(key, b, "_bucket_max")
    wb = Window.partitionBy(key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    bridge = per_bucket.select(key, b, F.max("_bucket_max").over(wb).alias("_before"))
    out = rows.join(bridge, [key, b], "left")
    return out.select(*df.columns, F.greatest("_in_bucket", "_before").alias(out_col))


def sums_before(
    df: DataFrame, key: str, at: str, sums: dict[str, str], latest: dict[str, str], bucket_micros: int = DEFAULT_BUCKET_SECONDS * 1_000_000
) -> DataFrame:
    """Adds running values over the rows of the same `key` with a strictly smaller `at` (microseconds).

    `sums` maps a new column to the column it adds up (0 if no row is earlier), `latest` to the one whose
    maximum it takes (NULL if none is). Rows of one instant do not see each other.
    """
    b, whole = "_bucket", {**{n: F.sum(c) for n, c in sums.items()}, **{n: F.max(c) for n, c in latest.items()}}
    rows = df.withColumn(b, F.floor(F.col(at) / bucket_micros))
    earlier = Window.partitionBy(key, b).orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(key, b).agg(*(total.alias(n) for n, total in whole.items()))
    combined = {n: F.sum if n in sums else F.max for n in whole}
    bridge = totals.select(key, b, *(combined[n](n).over(before).alias(f"_before_{n}") for n in whole))
    out = rows.withColumns({f"_in_{n}": total.over(earlier) for n, total in whole.items()}).join(bridge, [key, b])
    zero = F.lit(0)
    return out.select(
        *df.columns,
        *((F.coalesce(f"_in_{n}", zero) + F.coalesce(f"_before_{n}", zero)).alias(n) for n in sums),
        *(F.greatest(f"_in_{n}", f"_before_{n}").alias(n) for n in latest),
    )


def numbered(df: DataFrame, key: str, time_col: str, order: list[str], out_col: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Adds `out_col`: 0, 1, 2, ... without gaps within each `key`, in the order of `order`, whose first column
    is `time_col`. No `key` is NULL."""
    b = "_bucket"
    rows = df.withColumn(b, time_bucket(F.col(time_col), bucket_seconds))
    before = Window.partitionBy(key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    bridge = rows.groupBy(key, b).agg(F.count(F.lit(1)).alias("_n")).select(key, b, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(key, b).orderBy(*order)) - 1
    return rows.withColumn("_place", place).join(bridge, [key, b]).select(*df.columns, (F.col("_start") + F.col("_place")).alias(out_col))

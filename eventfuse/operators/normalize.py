"""Routing and normalization of decoded messages into the canonical event table.

Both dialects are normalized in a single pass: every decoded row is expanded with `stack`
into one candidate row per dialect, and a candidate survives when its dialect's id field is
set. That keeps one scan and one JSON parse per message, keeps both rows of a message that
carries both id sets, and drops messages that carry neither. There is no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.times import TIME_PARSERS, utc_hour_start
from ..schemas import CANONICAL_FIELDS, DEFAULTS, DIALECTS, NORMALIZED_COLUMNS, Dialect
from .decode import classify_messages


def _sql_ident(name: str) -> str:
    return f"`{name}`"


def route_dialects(decoded: DataFrame, dialects: tuple[Dialect, ...] = DIALECTS, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (message, dialect) whose id field is set ('' counts as set).

    Columns: the `keep` columns, `source_producer` and the 16 canonical columns with values
    unchanged.
    """
    canon = [n for n, _ in CANONICAL_FIELDS]
    parts = []
    for d in dialects:
        parts.append(f"'{d.source_producer}'")
        parts.extend(_sql_ident(src) for src in d.fields)
    names = ", ".join(["source_producer", *canon])
    stacked = F.expr(f"stack({len(dialects)}, {', '.join(parts)}) AS ({names})")
    return decoded.select(*keep, stacked).where(F.col("event_id").isNotNull())


def fill_defaults(df: DataFrame, defaults: dict[str, str] = DEFAULTS) -> DataFrame:
    """Replace NULL (only NULL) in the defaulted columns; '' and other values stay."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def record_time_millis(ts: Column) -> Column:
    """Epoch milliseconds of the message record time, rounded down."""
    return F.unix_millis(ts)


def normalize_routed(
    routed: DataFrame,
    *,
    time_format: str = "iso",
    defaults: dict[str, str] | None = DEFAULTS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Canonical 19 columns from routed rows that carry a `record_time` column."""
    parse = TIME_PARSERS[time_format]
    out = routed.withColumns({
        "event_timestamp": parse(F.col("event_timestamp_raw")),
        "normalization_timestamp": record_time_millis(F.col("record_time")),
    })
    if defaults:
        out = fill_defaults(out, defaults)
    return out.select(*keep, *NORMALIZED_COLUMNS)


def normalize_messages(
    messages: DataFrame,
    *,
    dialects: tuple[Dialect, ...] = DIALECTS,
    time_format: str = "iso",
    defaults: dict[str, str] | None = DEFAULTS,
    with_source: bool = False,
) -> DataFrame:
    """Raw envelopes -> normalized events (19 columns).

    Malformed, mistyped and unrouted messages give no row. With `with_source`, the
    partition and offset of the source message lead the columns. Works unchanged on a
    streaming DataFrame.
    """
    c = classify_messages(messages, dialects, keep=("timestamp",))
    return normalize_classified(c, dialects=dialects, time_format=time_format, defaults=defaults, with_source=with_source)


def normalize_classified(
    classified: DataFrame,
    *,
    dialects: tuple[Dialect, ...] = DIALECTS,
    time_format: str = "iso",
    defaults: dict[str, str] | None = DEFAULTS,
    with_source: bool = False,
) -> DataFrame:
    """`normalize_messages` of messages that `classify_messages` has decoded, with their `timestamp` kept."""
    decoded = classified.where(F.col("reason").isNull()).withColumnRenamed("timestamp", "record_time")
    keep = ("partition", "offset") if with_source else ()
    routed = route_dialects(decoded, dialects, keep=(*keep, "record_time"))
    return normalize_routed(routed, time_format=time_format, defaults=defaults, keep=keep)


def normalize_dialect(
    messages: DataFrame,
    dialect: Dialect,
    *,
    dialects: tuple[Dialect, ...] = DIALECTS,
    time_format: str = "iso",
    defaults: dict[str, str] | None = DEFAULTS,
    with_source: bool = False,
) -> DataFrame:
    """One dialect's branch: the messages whose `dialect` id field is set, renamed to the
    canonical columns and tagged with that dialect's `source_producer`."""
    c = classify_messages(messages, dialects, keep=("timestamp",))
    decoded = c.where(F.col("reason").isNull() & F.col(dialect.id_field).isNotNull())
    keep = ("partition", "offset") if with_source else ()
    renamed = decoded.select(
        *keep,
        F.col("timestamp").alias("record_time"),
        F.lit(dialect.source_producer).alias("source_producer"),
        *[F.col(src).alias(dst) for src, dst, _ in dialect.mapping()],
    )
    return normalize_routed(renamed, time_format=time_format, defaults=defaults, keep=keep)


def normalize_by_union(
    messages: DataFrame, *, dialects: tuple[Dialect, ...] = DIALECTS, with_source: bool = False, **kwargs
) -> DataFrame:
    """The same rows as `normalize_messages`, built as one branch per dialect appended with
    `unionByName` (union all: duplicates stay). It scans and parses the input once per
    dialect, so it serves as a readable baseline for tests rather than the production path."""
    branches = [normalize_dialect(messages, d, dialects=dialects, with_source=with_source, **kwargs) for d in dialects]
    out = branches[0]
    for b in branches[1:]:
        out = out.unionByName(b)
    return out


def outcome_counts(messages: DataFrame, dialects: tuple[Dialect, ...] = DIALECTS) -> DataFrame:
    """Account for every message: outcome, reason, messages, normalized_rows.

    outcome is routed, unrouted or rejected; normalized_rows counts the rows the routed
    messages give (one per dialect whose id is set).
    """
    c = classify_messages(messages, dialects)
    rows_per_message = sum(F.col(d.id_field).isNotNull().cast("int") for d in dialects)
    outcome = (
        F.when(F.col("reason").isNotNull(), "rejected")
        .when(F.col("routed"), "routed")
        .otherwise("unrouted")
    )
    return (
        c.select(
            outcome.alias("outcome"),
            F.col("reason"),
            F.when(F.col("reason").isNull(), rows_per_message).otherwise(0).alias("n"),
        )
        .groupBy("outcome", "reason")
        .agg(F.count(F.lit(1)).alias("messages"), F.sum("n").cast("bigint").alias("normalized_rows"))
    )


def dialect_mix_by_hour(messages: DataFrame, dialects: tuple[Dialect, ...] = DIALECTS) -> DataFrame:
    """Messages per UTC hour of record time by routing: each single dialect's name, 'both'
    (more than one id set), 'neither' (decoded, no id) or 'rejected'.

    A producer that switches field names shows up as a shift between the columns.
    """
    c = classify_messages(messages, dialects, keep=("timestamp",))
    set_ids = [F.when(F.col(d.id_field).isNotNull(), F.lit(d.name)) for d in dialects]
    ids = F.filter(F.array(*set_ids), lambda x: x.isNotNull())
    route = (
        F.when(F.col("reason").isNotNull(), "rejected")
        .when(F.size(ids) == 0, "neither")
        .when(F.size(ids) == 1, ids[0])
        .otherwise("both")
    )
    return (
        c.select(utc_hour_start(F.col("timestamp")).alias("hour"), route.alias("route"))
        .groupBy("hour", "route")
        .agg(F.count(F.lit(1)).alias("messages"))
    )

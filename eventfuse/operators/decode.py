"""Typed decode of raw topic payloads, with the rejects set aside.

One pass over the envelopes classifies each message and extracts the typed superset of every
dialect's fields. The classification is a column, so accepted, rejected and unrouted rows are
plain filters on the same plan and nothing is parsed twice per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.text import utf8_text
from ..schemas import DIALECTS, Dialect, raw_fields

REJECT_REASONS = ("null_value", "invalid_utf8", "invalid_json", "not_object", "mistyped")


def classify_messages(
    messages: DataFrame, dialects: tuple[Dialect, ...] = DIALECTS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Decode every message of an envelope DataFrame.

    Returns `partition`, `offset`, the columns in `keep`, `reason` (NULL when the message
    decodes, else the first of null_value, invalid_utf8, invalid_json, not_object,
    mistyped), `routed` (whether any dialect's id field is set) and one typed column per
    declared field. Works unchanged on a streaming DataFrame.
    """
    fields = raw_fields(dialects)
    names = [name for name, _ in fields]
    # Staged projections: each costly value (the parse, the member struct, each member's
    # kind) is computed once and referenced by name, so the optimizer cannot inline it twice.
    base = messages.select(
        "partition", "offset", *keep,
        F.col("value").isNull().alias("_null"),
        utf8_text(F.col("value")).alias("_text"),
    ).withColumn("_json", J.parse_single_json(F.col("_text")))
    shaped = base.select(
        "partition", "offset", *keep, "_null", "_text",
        F.col("_json").isNull().alias("_bad_json"),
        J.members(F.col("_json"), names).alias("_obj"),
    )
    lead = ["partition", "offset", *[f"`{k}`" for k in keep]]
    kinds = shaped.selectExpr(
        *lead, "_null", "_text", "_bad_json", "_obj IS NULL AS _not_object",
        *[f"_obj.`{n}` AS `_m_{n}`" for n in names],
        *[f"schema_of_variant(_obj.`{n}`) AS `_k_{n}`" for n in names],
    )
    typed_ok = " AND ".join(J.well_typed_sql(f"`_m_{n}`", f"`_k_{n}`", typ) for n, typ in fields)
    reason = (
        "CASE WHEN _null THEN 'null_value' WHEN _text IS NULL THEN 'invalid_utf8' "
        "WHEN _bad_json THEN 'invalid_json' WHEN _not_object THEN 'not_object' "
        f"WHEN NOT ({typed_ok}) THEN 'mistyped' END"
    )
    values = ", ".join(f"try_variant_get(`_m_{n}`, '$', '{typ}') AS `{n}`" for n, typ in fields)
    # The decoded row comes out of a one-element `inline`, so later filters on `reason` or
    # on field values stay above it instead of being rewritten into copies of the parse.
    out = kinds.selectExpr(*lead, f"inline(array(struct({reason} AS reason, {values})))")
    routed = reduce(lambda a, b: a | b, [F.col(d.id_field).isNotNull() for d in dialects])
    return out.withColumn("routed", F.col("reason").isNull() & routed)


def decoded_columns(dialects: tuple[Dialect, ...] = DIALECTS) -> list[str]:
    return [name for name, _ in raw_fields(dialects)]


def decode_raw(messages: DataFrame, dialects: tuple[Dialect, ...] = DIALECTS) -> DataFrame:
    """Well formed, well typed messages: partition, offset and the typed field superset."""
    c = classify_messages(messages, dialects)
    return c.where(F.col("reason").isNull()).select("partition", "offset", *decoded_columns(dialects))


def reject_malformed(messages: DataFrame, dialects: tuple[Dialect, ...] = DIALECTS) -> DataFrame:
    """Messages that cannot be decoded: partition, offset, key and the reason."""
    c = classify_messages(messages, dialects, keep=("key",))
    return c.where(F.col("reason").isNotNull()).select("partition", "offset", "key", "reason")


def unrouted(messages: DataFrame, dialects: tuple[Dialect, ...] = DIALECTS) -> DataFrame:
    """Decoded messages whose id fields are all missing or null: partition, offset, key, value."""
    c = classify_messages(messages, dialects, keep=("key", "value"))
    return c.where(F.col("reason").isNull() & ~F.col("routed")).select(
        "partition", "offset", "key", "value"
    )

"""Repair of messages that the normalizer had to leave out, and their late normalization.

Two faults can be repaired without guessing: a field name whose letters differ only in case, and a
number or boolean written as text. Everything else that does not fit its field is left empty.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.text import utf8_text
from ..schemas import DIALECTS, Dialect, raw_fields
from .decode import classify_messages
from .normalize import normalize_routed, route_dialects

#: What a number or boolean must look like in JSON, for each field type.
LITERALS = {
    "int": r"^-?(0|[1-9][0-9]*)$",
    "double": r"^-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?$",
    "boolean": r"^(true|false)$",
}


def recoverable(messages: DataFrame, dialects: tuple[Dialect, ...] = DIALECTS) -> DataFrame:
    """Messages that are JSON objects but give no normalized row: mistyped ones and those without an id."""
    c = classify_messages(messages, dialects, keep=("key", "value", "timestamp"))
    lost = (F.col("reason") == "mistyped") | (F.col("reason").isNull() & ~F.col("routed"))
    return c.where(lost).select("partition", "offset", "key", "value", "timestamp")


def repair_fields(messages: DataFrame, dialects: tuple[Dialect, ...] = DIALECTS) -> DataFrame:
    """`messages`, whose values are JSON objects, with one repaired and typed column for each declared field.

    A field that is absent takes the value of the one key that equals it but for the case of ASCII letters; of
    several such keys none is taken. Text that is a JSON literal of the field's type counts as that literal,
    and any other value of a wrong type is NULL.
    """
    fields = raw_fields(dialects)
    own = messages.columns
    entries = messages.withColumn("_map", F.try_variant_get(J.parse_single_json(utf8_text(F.col("value"))), "$", "map<string, variant>"))
    lower = f"translate(e.key, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    folded = entries.withColumn("_folded", F.expr(f"transform(map_entries(_map), e -> struct({lower} AS key, e.value AS value))"))
    # Each step is computed once and then used by name.
    found = folded.select(
        *own,
        *[
            F.expr(
                f"CASE WHEN map_contains_key(_map, '{n}') THEN _map['{n}'] "
                f"WHEN size(filter(_folded, e -> e.key = '{n}')) = 1 THEN filter(_folded, e -> e.key = '{n}')[0].value END"
            ).alias(f"_v_{n}")
            for n, _ in fields
        ],
    )

    def literal(n: str, typ: str) -> str:
        if typ not in LITERALS:
            return f"`_v_{n}`"
        text = f"try_variant_get(`_v_{n}`, '$', 'string')"
        written = f"schema_of_variant(`_v_{n}`) = 'STRING' AND {text} RLIKE '{LITERALS[typ]}'"
        return f"CASE WHEN {written} THEN try_parse_json({text}) ELSE `_v_{n}` END"

    read = found.selectExpr(*[f"`{c}`" for c in own], *[f"{literal(n, typ)} AS `_m_{n}`" for n, typ in fields])
    kinds = read.selectExpr("*", *[f"schema_of_variant(`_m_{n}`) AS `_k_{n}`" for n, _ in fields])
    typed = [
        f"CASE WHEN {J.well_typed_sql(f'`_m_{n}`', f'`_k_{n}`', typ)} THEN try_variant_get(`_m_{n}`, '$', '{typ}') END AS `{n}`" for n, typ in fields
    ]
    return kinds.selectExpr(*[f"`{c}`" for c in own], *typed)


def recover_messages(messages: DataFrame, dialects: tuple[Dialect, ...] = DIALECTS) -> tuple[DataFrame, DataFrame]:
    """The normalized rows, with partition and offset, of all messages that can be repaired, and the others
    (partition, offset, key, value, reason)."""
    repaired = repair_fields(recoverable(messages, dialects), dialects)
    decoded = repaired.withColumnRenamed("timestamp", "record_time")
    routed = route_dialects(decoded, dialects, keep=("partition", "offset", "record_time"))
    no_id = F.coalesce(*[F.col(d.id_field) for d in dialects]).isNull()
    lost = repaired.where(no_id).select("partition", "offset", "key", "value", F.lit("no_event_id").alias("reason"))
    return normalize_routed(routed, keep=("partition", "offset")), lost

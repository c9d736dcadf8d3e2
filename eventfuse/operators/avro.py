"""Avro jobs on topic envelopes: registry framing, body decode and encode.

The framing (a zero byte and a 4-byte schema id) is checked with built-in expressions, so a
NULL value, a bad header or an unregistered id is classified without leaving the JVM. Only
well-framed bodies of registered schemas go through the Arrow-batched codec in
`mapInArrow`, which works on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import suppress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ..functions import avro_binary
from ..functions.avro_binary import compile_schema, decode_columns, encode_columns, registry_header
from ..functions.text import big_endian_int
from ..schemas import CONTRACT_COLUMNS, CONTRACT_SUBJECT, contract_struct

#: A zero byte and the schema id come before the record.
HEADER_SIZE = 5
AVRO_REJECT_REASONS = ("null_value", "bad_header", "unknown_schema", "undecodable")

# The codec travels with the task closures, so executors need no installed copy of this
# package to run the Arrow-batched encode and decode.
cloudpickle.register_pickle_by_value(avro_binary)


def registry_schemas(registry: DataFrame) -> dict[int, str]:
    """schema_id -> schema text of every AVRO schema in a registry table (small metadata)."""
    rows = registry.where(F.upper("schema_type") == "AVRO").select("schema_id", "schema_text").collect()
    return {int(r["schema_id"]): r["schema_text"] for r in rows}


def readable_schemas(registry: DataFrame) -> tuple[dict[int, tuple], list[int]]:
    """schema_id -> field plan of every schema the codec can read, and the ids of all registered schemas.

    A schema of another type or with nested fields has no plan. Only its own messages are undecodable then.
    """
    plans, ids = {}, []
    for r in registry.select("schema_id", "schema_type", "schema_text").collect():
        ids.append(int(r["schema_id"]))
        if (r["schema_type"] or "").upper() == "AVRO":
            with suppress(ValueError, KeyError, TypeError):
                plans[ids[-1]] = compile_schema(r["schema_text"])
    return plans, sorted(ids)


def latest_schema_id(registry: DataFrame, subject: str = CONTRACT_SUBJECT) -> tuple[int, str]:
    """(id, text) of the latest version of `subject`."""
    versions = registry.where(F.col("subject") == subject).orderBy(F.desc("version"))
    rows = versions.select("schema_id", "schema_text").limit(1).collect()
    if not rows:
        raise ValueError(f"subject {subject!r} is not registered")
    return int(rows[0]["schema_id"]), rows[0]["schema_text"]


def frame_columns(value: F.Column, known_ids: list[int]) -> dict[str, F.Column]:
    """schema_id and the framing reason (NULL when the body is ready to decode)."""
    raw_id = big_endian_int(value, 2, 4)
    schema_id = F.when(raw_id >= 2**31, raw_id - 2**32).otherwise(raw_id).cast("int")
    good_header = (F.length(value) >= 5) & (F.substring(value, 1, 1) == F.unhex(F.lit("00")))
    return {
        "schema_id": F.when(value.isNotNull() & good_header, schema_id),
        "reason": F.when(value.isNull(), "null_value")
        .when(~good_header, "bad_header")
        .when(~schema_id.isin(known_ids) if known_ids else F.lit(True), "unknown_schema"),
    }


def _decoder(plans: dict, keep: list[str], out_schema: T.StructType):
    """The per-partition function of `mapInArrow`: decode each Arrow batch's bodies, schema by schema."""
    arrow = to_arrow_schema(out_schema)
    types = {c: arrow.field(c).type for c in CONTRACT_COLUMNS}
    sources = {}
    for sid, plan in plans.items():
        names = {f.name for f in plan}
        sources[sid] = {c: c for c in CONTRACT_COLUMNS if c in names}
        if "timestamp" not in names and "event_timestamp_raw" in names:
            sources[sid]["timestamp"] = "event_timestamp_raw"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ready = pc.is_null(batch.column("reason"))
            yield built(batch.filter(pc.invert(ready)), {})
            for sid in pc.unique(batch.column("schema_id").filter(ready)).to_pylist():
                part = batch.filter(pc.and_(ready, pc.equal(batch.column("schema_id"), sid)))
                if sid not in plans:
                    yield built(part, {"reason": pa.array(["undecodable"] * part.num_rows, pa.string())})
                    continue
                wanted = {source: types[c] for c, source in sources[sid].items()}
                fields, ok = decode_columns(part.column("value"), plans[sid], wanted, HEADER_SIZE)
                columns = {c: fields[source] for c, source in sources[sid].items()}
                yield built(part, columns | {"reason": pa.array(np.where(ok, None, "undecodable"), pa.string())})

    def built(part: pa.RecordBatch, columns: dict) -> pa.RecordBatch:
        given = {name: part.column(name) for name in (*keep, "schema_id", "reason")} | columns
        arrays = [given[f.name].cast(f.type) if f.name in given else pa.nulls(part.num_rows, f.type) for f in arrow]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return run


def classify_avro(messages: DataFrame, registry: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Every message with `schema_id`, `reason` (NULL if it decodes) and the 18 contract fields.

    A value decodes if it is non-NULL, starts with byte 0, names a registered schema in bytes
    2-5 and the rest is exactly one record of that schema. Contract fields are taken from the
    writer's fields of the same name; a writer without `timestamp` supplies it from
    `event_timestamp_raw`.
    """
    plans, known = readable_schemas(registry)
    framed = messages.select(*keep, "value").withColumns(frame_columns(F.col("value"), known))
    # Only bodies that still need decoding travel to the Python side.
    framed = framed.withColumn("value", F.when(F.col("reason").isNull(), F.col("value")))
    in_fields = {f.name: f for f in framed.schema.fields}
    out_schema = T.StructType(
        [in_fields[k] for k in keep]
        + [T.StructField("schema_id", T.IntegerType()), T.StructField("reason", T.StringType())]
        + list(contract_struct().fields)
    )
    return framed.mapInArrow(_decoder(plans, list(keep), out_schema), out_schema)


def decode_normalized(messages: DataFrame, registry: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Decodable messages: keep columns, schema_id and the 18 contract fields."""
    c = classify_avro(messages, registry, keep)
    return c.where(F.col("reason").isNull()).drop("reason")


def undecodable(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Messages that do not decode: partition, offset and the first reason that applies."""
    c = classify_avro(messages, registry)
    return c.where(F.col("reason").isNotNull()).select("partition", "offset", "reason")


def schema_usage(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Messages per framing schema id with subject, version and how many decode."""
    c = classify_avro(messages, registry, keep=())
    counts = c.groupBy("schema_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("decodable"),
    )
    reg = registry.select("schema_id", "subject", "version")
    return counts.join(reg, "schema_id", "left").select("schema_id", "subject", "version", "messages", "decodable")


def _encoder(plan, header: bytes, keep: list[str], out_schema_arrow: pa.Schema):
    """The per-partition function of `mapInArrow`: encode each Arrow batch's rows."""
    source = {f.name: ("timestamp" if f.name == "event_timestamp_raw" else f.name) for f in plan}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = {name: batch.column(s) for name, s in source.items() if s in batch.schema.names}
            values = encode_columns(fields, batch.num_rows, plan, header).cast(out_schema_arrow.field("value").type)
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), values], schema=out_schema_arrow)

    return run


def encode_contract(rows: DataFrame, schema_text: str, schema_id: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Avro binary body of each contract row, framed with `schema_id` when one is given.

    `rows` carries the contract columns and the `keep` columns; the result has the keep
    columns and `value`.
    """
    plan = compile_schema(schema_text)
    header = registry_header(schema_id) if schema_id is not None else b""
    cols = list(dict.fromkeys([*keep, *[c for c in CONTRACT_COLUMNS if c in rows.columns]]))
    src = rows.select(*cols)
    in_fields = {f.name: f for f in src.schema.fields}
    out_schema = T.StructType([in_fields[k] for k in keep] + [T.StructField("value", T.BinaryType())])
    return src.mapInArrow(_encoder(plan, header, list(keep), to_arrow_schema(out_schema)), out_schema)

"""Rewrite a topic's history under one registered schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import big_endian_int
from ..schemas import CONTRACT_COLUMNS, ENVELOPE_SCHEMA
from . import avro, contract


def classify_for_schema(messages: DataFrame, registry: DataFrame, schema_id: int) -> DataFrame:
    """`classify_avro` of whole envelopes; `current` holds the values that already are in the target schema."""
    own = (F.substring("value", 1, 1) == F.unhex(F.lit("00"))) & (big_endian_int(F.col("value"), 2) == schema_id)
    kept = messages.select(
        "partition", "offset", "topic", "timestampType", F.col("timestamp").alias("record_time"), F.when(own, F.col("value")).alias("current"), "value"
    )
    return avro.classify_avro(kept, registry, keep=("partition", "offset", "topic", "timestampType", "record_time", "current"))


def violations(classified: DataFrame) -> DataFrame:
    """Decoded messages that lack required fields: partition, offset, source_producer, event_id and violations."""
    decoded = classified.where("reason is null").withColumnRenamed("timestamp", "event_timestamp_raw")
    return contract.violating(decoded)


def republished(classified: DataFrame, schema_text: str, schema_id: int) -> DataFrame:
    """Envelopes of all messages that meet the contract, each value framed with `schema_id`.

    Values that already are keep every byte, so running this on its own output changes nothing.
    """
    envelope = ("partition", "offset", "topic", "timestampType", "record_time")
    decoded = classified.where("reason is null").withColumnRenamed("timestamp", "event_timestamp_raw")
    rows = contract.conforming(decoded, keep=(*envelope, "current"))
    older = avro.encode_contract(rows.where("current is null").select(*envelope, *CONTRACT_COLUMNS), schema_text, schema_id, keep=envelope)
    values = rows.where("current is not null").select(*envelope, F.col("current").alias("value")).union(older)
    return values.select(F.lit(None).cast("binary").alias("key"), "*").withColumnRenamed("record_time", "timestamp").select(*ENVELOPE_SCHEMA.names)

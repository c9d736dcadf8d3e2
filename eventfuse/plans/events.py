"""The login event table that the security and activity reports read.

Events come from the normalized Avro topic. A value that was published more than once counts
once, as the copy with the smallest partition, then offset. The dedupe groups on the message
value with a partially aggregated `min`, so a value repeated many times is combined on the
map side before the shuffle. Only the surviving copies are decoded, and the event time is
the contract's time text parsed as ISO 8601; events without a valid time are left out.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.times import parse_iso_time, utc_date
from ..operators.avro import decode_normalized
from ..session import shared_dir
from ..schemas import FAILURE_TYPES, SUCCESS_TYPES


# (partition, offset) packed into one decimal so that the smallest position is a plain `min`,
# which hash-aggregates (a struct buffer would force a sort-based aggregate over the values).
_OFFSET_SPAN = Decimal(10**19)  # larger than any 64-bit offset


def first_copies(messages: DataFrame) -> DataFrame:
    """One envelope (partition, offset, value) per distinct non-NULL value: its first copy."""
    span = F.lit(_OFFSET_SPAN).cast("decimal(38,0)")
    pos = (F.col("partition").cast("decimal(38,0)") * span + F.col("offset")).cast("decimal(38,0)")
    firsts = messages.where(F.col("value").isNotNull()).groupBy("value").agg(F.min(pos).alias("pos"))
    return firsts.select(
        F.floor(F.col("pos") / span).cast("int").alias("partition"),
        F.pmod(F.col("pos"), span).cast("bigint").alias("offset"),
        "value",
    )


def login_events(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """partition, offset, the 18 contract fields, and `t` (event time, never NULL)."""
    decoded = decode_normalized(first_copies(messages), registry)
    return decoded.withColumn("t", parse_iso_time(F.col("timestamp"))).where(F.col("t").isNotNull())


def materialized(df: DataFrame) -> DataFrame:
    """`df` computed once and checkpointed to the shared checkpoint folder.

    Reports that read the events in several branches (self-joins, stitched windows) would
    otherwise decode the topic once per branch: the Python decode in each branch is a
    distinct plan node, so Spark cannot reuse one branch's shuffle for another.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def is_failure() -> Column:
    return F.col("event_type").isin(*FAILURE_TYPES)


def is_success() -> Column:
    return F.col("event_type").isin(*SUCCESS_TYPES)


def utc_day(ts: Column) -> Column:
    return utc_date(ts)

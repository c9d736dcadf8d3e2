"""Conformance of normalized rows to the 18-field Avro contract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import CONTRACT_COLUMNS, CONTRACT_SOURCE, REQUIRED_CONTRACT_FIELDS
from ..functions.times import utc_date


def _violations():
    missing = [
        F.when(F.col(CONTRACT_SOURCE[name]).isNull(), F.lit(name)) for name in REQUIRED_CONTRACT_FIELDS
    ]
    return F.filter(F.array(*missing), lambda x: x.isNotNull())


def with_violations(normalized: DataFrame) -> DataFrame:
    """Adds `violations`: contract names of the NULL required fields, in contract order."""
    return normalized.withColumn("violations", _violations())


def project_contract(normalized: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 18 contract fields (event_timestamp_raw renamed to timestamp), values unchanged."""
    return normalized.select(*keep, *[F.col(CONTRACT_SOURCE[n]).alias(n) for n in CONTRACT_COLUMNS])


def conforming(normalized: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows whose required fields are all non-NULL, projected onto the contract."""
    ok = F.lit(True)
    for name in REQUIRED_CONTRACT_FIELDS:
        ok = ok & F.col(CONTRACT_SOURCE[name]).isNotNull()
    return project_contract(normalized.where(ok), keep)


def violating(normalized: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Rows that break the contract: keep columns, source_producer, event_id, violations."""
    v = with_violations(normalized)
    return v.where(F.size("violations") > 0).select(*keep, "source_producer", "event_id", "violations")


def violation_counts(normalized: DataFrame) -> DataFrame:
    """Contract violations per source, missing field and UTC day of the record time.

    One row per (source_producer, day, field) with at least one violation: rows whose
    `field` is NULL among the required ones. Tracks which producer breaks the contract.
    """
    v = with_violations(normalized).where(F.size("violations") > 0)
    day = utc_date(F.timestamp_millis("normalization_timestamp"))
    return (
        v.select("source_producer", day.alias("day"), F.explode("violations").alias("field"))
        .groupBy("source_producer", "day", "field")
        .agg(F.count(F.lit(1)).alias("violations"))
    )

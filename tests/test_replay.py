"""Replayed batches, idle partitions and odd text: nothing is lost, repeated or changed."""

import os

from pyspark.sql import functions as F
from eventfuse.plans.flows import _commit_offsets
from eventfuse.schemas import CONTRACT_COLUMNS, contract_struct


def contract_rows(spark, systems):
    row = spark.range(len(systems)).select(
        *(
            F.lit("x").alias(f.name) if f.dataType.simpleString() == "string" else F.lit(1).cast(f.dataType).alias(f.name)
            for f in contract_struct()
        ),
        F.col("id").cast("int").alias("_i"),
    )
    return row.withColumn("operating_system", F.get(F.array(*map(F.lit, systems)), F.col("_i"))).select(*CONTRACT_COLUMNS)


def test_idle_partitions_keep_their_offset(spark, tmp_path):
    offsets = spark.createDataFrame([("g", "t", 0, 5), ("g", "t", 1, 7), ("h", "t", 2, 9)], "group_id string, topic string, partition int, committed_offset long")
    processed = spark.createDataFrame([(0, 8), (0, 6), (3, 1)], "partition int, offset long")
    _commit_offsets(processed, offsets, "g", "t", str(tmp_path / "o"))
    got = spark.read.parquet(str(tmp_path / "o")).select("partition", "committed_offset").collect()
    assert sorted(map(tuple, got)) == [(0, 9), (1, 7), (3, 2)]

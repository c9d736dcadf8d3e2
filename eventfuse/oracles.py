"""DuckDB SQL that states the result of some jobs independently of Spark.

Each entry runs over the data folder's tables registered as views under their own names. Only
jobs whose result plain SQL can state exactly have an entry; jobs that depend on strict JSON
or Avro decoding are checked against brute-force models in the tests instead.
"""

from .operators.topics_sql import (
    CONSUMER_LAG_SQL,
    DEDUPE_REDELIVERED_SQL,
    HOT_KEYS_SQL,
    LAG_OVER_TIME_SQL,
    MISSING_OFFSETS_SQL,
    PARTITION_LOAD_SQL,
)

ORACLE_SQL: dict[str, str] = {
    "partition_load": PARTITION_LOAD_SQL,
    "hot_keys_topk": HOT_KEYS_SQL,
    "dedupe_redelivered_messages": DEDUPE_REDELIVERED_SQL,
    "consumer_lag": CONSUMER_LAG_SQL,
    "consumer_lag_over_time": LAG_OVER_TIME_SQL,
    "missing_offset_ranges": MISSING_OFFSETS_SQL,
}

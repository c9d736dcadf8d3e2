"""Expected results in SQL (DuckDB dialect) for the topic-level jobs in `topics.py`, used as test oracles."""

PARTITION_LOAD_SQL = """
WITH m AS (
  SELECT * FROM raw_messages UNION ALL SELECT * FROM normalized_messages
), p AS (
  SELECT topic, "partition", count(*) AS messages,
         count(*) FILTER (WHERE "key" IS NULL) AS null_keys,
         count(*) FILTER (WHERE octet_length("key") = 0) AS empty_keys,
         count(*) FILTER (WHERE "value" IS NULL) AS null_values,
         min("offset") AS min_offset, max("offset") AS max_offset,
         min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp
  FROM m GROUP BY topic, "partition"
)
SELECT *, messages / sum(messages) OVER (PARTITION BY topic) AS share FROM p
"""

HOT_KEYS_SQL = """
WITH c AS (
  SELECT "key", count(*) AS messages FROM raw_messages WHERE "key" IS NOT NULL GROUP BY "key"
)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, "key" ASC) AS INTEGER) AS rank, "key", messages,
       messages / (SELECT count(*) FROM raw_messages) AS share
FROM c ORDER BY messages DESC, "key" ASC LIMIT 10
"""

DEDUPE_REDELIVERED_SQL = """
SELECT "key", "value", topic, "partition", "offset", "timestamp", timestampType FROM (
  SELECT *, row_number() OVER (PARTITION BY "key", "value", "timestamp" ORDER BY "partition", "offset") AS rn
  FROM raw_messages
) WHERE rn = 1
"""

CONSUMER_LAG_SQL = """
WITH topics AS (
  SELECT 'event-normalizer' AS group_id, 'data.stream.raw' AS topic, "partition", "offset" FROM raw_messages
  UNION ALL
  SELECT 'csv-exporter', 'data.stream.normalized', "partition", "offset" FROM normalized_messages
), c AS (
  SELECT group_id, topic, "partition", max(committed_offset) AS committed_offset FROM consumer_offsets
  WHERE (group_id, topic) IN (('event-normalizer', 'data.stream.raw'), ('csv-exporter', 'data.stream.normalized'))
  GROUP BY ALL
), m AS (
  SELECT t.group_id, t.topic, t."partition", max(t."offset") + 1 AS end_offset,
         count(*) FILTER (WHERE c.committed_offset IS NULL OR t."offset" >= c.committed_offset) AS pending_messages
  FROM topics t LEFT JOIN c USING (group_id, topic, "partition") GROUP BY ALL
)
SELECT coalesce(m.group_id, c.group_id) AS group_id, coalesce(m.topic, c.topic) AS topic,
       coalesce(m."partition", c."partition") AS "partition", c.committed_offset, m.end_offset,
       coalesce(m.pending_messages, 0) AS pending_messages
FROM m FULL OUTER JOIN c ON m.group_id = c.group_id AND m."partition" = c."partition"
"""

MISSING_OFFSETS_SQL = """
SELECT topic, "partition", before + 1 AS first_missing, "offset" - 1 AS last_missing, "offset" - before - 1 AS missing,
       time_before, "timestamp" AS time_after
FROM (
  SELECT *, lag("offset") OVER w AS before, lag("timestamp") OVER w AS time_before
  FROM (SELECT * FROM raw_messages UNION ALL SELECT * FROM normalized_messages)
  WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")
)
WHERE "offset" > before + 1
"""

LAG_OVER_TIME_SQL = """
WITH m AS (
  SELECT 'event-normalizer' AS group_id, topic, "partition", "offset", "timestamp" FROM raw_messages
  UNION ALL
  SELECT 'csv-exporter', topic, "partition", "offset", "timestamp" FROM normalized_messages
), span AS (
  SELECT group_id, date_trunc('hour', min("timestamp")) AS first, date_trunc('hour', max("timestamp")) AS last FROM m GROUP BY group_id
), grid AS (
  SELECT group_id, topic, "partition", unnest(generate_series(first, last, INTERVAL 1 HOUR)) AS hour
  FROM (SELECT DISTINCT group_id, topic, "partition" FROM m) JOIN span USING (group_id)
), state AS (
  SELECT g.group_id, g.topic, g."partition", g.hour, arg_max(c.committed_offset, (c.committed_at, c.commit_id)) AS committed_offset
  FROM grid g LEFT JOIN offset_commits c
    ON c.group_id = g.group_id AND c.topic = g.topic AND c."partition" = g."partition" AND c.committed_at < g.hour + INTERVAL 1 HOUR
  GROUP BY ALL
)
SELECT s.group_id, s.topic, s."partition", s.hour, s.committed_offset, max(m."offset") + 1 AS end_offset,
       count(m."offset") FILTER (WHERE s.committed_offset IS NULL OR m."offset" >= s.committed_offset) AS pending_messages
FROM state s LEFT JOIN m
  ON m.group_id = s.group_id AND m.topic = s.topic AND m."partition" = s."partition" AND m."timestamp" < s.hour + INTERVAL 1 HOUR
GROUP BY ALL
"""

import datetime as dt
from collections import Counter

import duckdb
from pyspark.sql import functions as F
import pytest

import brute
from helpers import arrow_rows, as_multiset, diff, spark_multiset

from eventfuse import jobs
from eventfuse.operators.topics_sql import (
    CONSUMER_LAG_SQL,
    DEDUPE_REDELIVERED_SQL,
    HOT_KEYS_SQL,
    LAG_OVER_TIME_SQL,
    MISSING_OFFSETS_SQL,
    PARTITION_LOAD_SQL,
)

TABLES = ["raw_messages", "normalized_messages", "consumer_offsets", "offset_commits", "schema_registry", "feed_lines"]


@pytest.fixture(params=["sf_small", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


@pytest.mark.parametrize("name,sql", [
    ("partition_load", PARTITION_LOAD_SQL), ("hot_keys_topk", HOT_KEYS_SQL),
    ("dedupe_redelivered_messages", DEDUPE_REDELIVERED_SQL), ("consumer_lag", CONSUMER_LAG_SQL),
    ("consumer_lag_over_time", LAG_OVER_TIME_SQL), ("missing_offset_ranges", MISSING_OFFSETS_SQL),
])
def test_topic_jobs_match_sql(spark, data_dir, name, sql):
    df = getattr(jobs, name)(spark, data_dir)
    want = as_multiset(duck(data_dir, sql), df.columns)
    got = spark_multiset(df)
    assert got == want, diff(got, want)


def _raw(d):
    return [(r["partition"], r["offset"], r["value"], r["timestamp"])
            for r in arrow_rows(d, "raw_messages", ["partition", "offset", "value", "timestamp"])]


def test_profiles(spark, data_dir):
    rows = brute.normalize(_raw(data_dir), defaults=False)
    cols = ["event_id", "event_timestamp_raw", "event_timestamp", "user_id", "ip_address", "country_code",
            "device_type", "operating_system", "event_type", "session_id", "latitude", "longitude",
            "request_latency_ms", "auth_method", "account_age_days", "uses_vpn", "device_fingerprint",
            "source_producer", "normalization_timestamp"]
    prof = []
    for src in {r["source_producer"] for r in rows}:
        mine = [r for r in rows if r["source_producer"] == src]
        for c in cols:
            prof.append({"source_producer": src, "column_name": c, "rows": len(mine),
                         "nulls": sum(r[c] is None for r in mine)})
    got = spark_multiset(jobs.field_null_profile(spark, data_dir))
    assert got == as_multiset(prof, ["source_producer", "column_name", "rows", "nulls"])

    filled = brute.normalize(_raw(data_dir))
    voc = Counter()
    for r in filled:
        for c in ("country_code", "device_type", "operating_system", "event_type", "auth_method"):
            voc[(r["source_producer"], c, r[c])] += 1
    got = spark_multiset(jobs.value_vocabulary(spark, data_dir))
    want = as_multiset([{"source_producer": a, "column_name": b, "value": c, "rows": n} for (a, b, c), n in voc.items()],
                       ["source_producer", "column_name", "value", "rows"])
    assert got == want, diff(got, want)


def test_late_and_dedupe(spark, data_dir):
    rows = brute.normalize(_raw(data_dir))
    late = []
    for r in rows:
        if r["event_timestamp"] is None:
            continue
        ev_us = (r["event_timestamp"] - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
        lateness = (r["normalization_timestamp"] * 1000 - ev_us) // 1000
        if lateness > 3_600_000:
            late.append({**r, "lateness_ms": lateness})
    cols = ["partition", "offset", "source_producer", "event_id", "event_timestamp", "lateness_ms"]
    got = spark_multiset(jobs.late_arrivals(spark, data_dir), cols)
    assert got == as_multiset(late, cols)

    best = {}
    for r in rows:
        k = (r["source_producer"], r["event_id"])
        o = (r["normalization_timestamp"], r["partition"], r["offset"])
        if k not in best or o < best[k][0]:
            best[k] = (o, r)
    df = jobs.dedupe_normalized_events(spark, data_dir)
    got = spark_multiset(df)
    want = as_multiset([r for _, r in best.values()], df.columns)
    assert got == want, diff(got, want)


def test_resume_normalizer(spark, data_dir):
    committed = {r["partition"]: r["committed_offset"] for r in arrow_rows(data_dir, "consumer_offsets")
                 if r["group_id"] == "event-normalizer" and r["topic"] == "data.stream.raw"}
    raw = [x for x in _raw(data_dir) if x[0] not in committed or x[1] >= committed[x[0]]]
    df = jobs.resume_normalizer_from_offsets(spark, data_dir)
    got = spark_multiset(df)
    want = as_multiset(brute.normalize(raw), df.columns)
    assert got == want, diff(got, want)


def test_unrouted(spark, data_dir):
    want = []
    for r in arrow_rows(data_dir, "raw_messages", ["partition", "offset", "key", "value"]):
        reason, dec = brute.classify(r["value"])
        if reason is None and dec["id_evenement"] is None and dec["evt_id"] is None:
            want.append(r)
    cols = ["partition", "offset", "key", "value"]
    assert spark_multiset(jobs.unrouted_messages(spark, data_dir)) == as_multiset(want, cols)


def test_operational_summaries(spark, data_dir):
    import datetime as dt

    rows = brute.normalize(_raw(data_dir))
    req = [("event_id", "event_id"), ("timestamp", "event_timestamp_raw"), ("user_id", "user_id"),
           ("ip_address", "ip_address"), ("country_code", "country_code"), ("event_type", "event_type"),
           ("normalization_timestamp", "normalization_timestamp")]
    counts = Counter()
    for r in rows:
        day = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=r["normalization_timestamp"])).date()
        for name, col in req:
            if r[col] is None:
                counts[(r["source_producer"], day, name)] += 1
    want = as_multiset([{"source_producer": a, "day": b, "field": c, "violations": n} for (a, b, c), n in counts.items()],
                       ["source_producer", "day", "field", "violations"])
    assert spark_multiset(jobs.contract_violation_counts(spark, data_dir)) == want

    mix = Counter()
    for r in arrow_rows(data_dir, "raw_messages", ["value", "timestamp"]):
        reason, dec = brute.classify(r["value"])
        hour = r["timestamp"].astimezone(dt.timezone.utc).replace(minute=0, second=0, microsecond=0, tzinfo=None)
        if reason:
            route = "rejected"
        else:
            ids = [n for n, f in (("french", "id_evenement"), ("english", "evt_id")) if dec[f] is not None]
            route = "neither" if not ids else ids[0] if len(ids) == 1 else "both"
        mix[(hour, route)] += 1
    want = as_multiset([{"hour": h, "route": r, "messages": n} for (h, r), n in mix.items()], ["hour", "route", "messages"])
    assert spark_multiset(jobs.dialect_mix_by_hour(spark, data_dir)) == want


def test_resume_commits_offsets_after_output(spark, sf_small, tmp_path):
    from eventfuse.plans import flows
    from eventfuse.sources.tables import read_table

    raw = read_table(spark, sf_small, "raw_messages")
    offsets = read_table(spark, sf_small, "consumer_offsets")
    out, committed = str(tmp_path / "out"), str(tmp_path / "offsets")
    flows.resume_normalizer(raw, offsets, out, committed)
    first = spark.read.parquet(out).count()
    new = spark.read.parquet(committed)
    # A second restart from the newly committed offsets finds nothing pending.
    flows.resume_normalizer(raw, new, out, str(tmp_path / "offsets2"))
    assert spark.read.parquet(out).count() == first > 0
    ends = {r["partition"]: r["end"] for r in raw.groupBy("partition").agg((F.max("offset") + 1).alias("end")).collect()}
    assert {r["partition"]: r["committed_offset"] for r in new.collect()} == ends


def test_deduped_event_table_is_idempotent(spark, sf_small, tmp_path):
    from eventfuse.operators.normalize import normalize_messages
    from eventfuse.operators.profile import append_new_events
    from eventfuse.sources.tables import read_table

    normalized = normalize_messages(read_table(spark, sf_small, "raw_messages"), with_source=True)
    table = str(tmp_path / "events")
    append_new_events(normalized, table)
    first = spark.read.parquet(table)
    n = first.count()
    append_new_events(normalized, table)
    again = spark.read.parquet(table)
    assert again.count() == n
    assert spark_multiset(again) == spark_multiset(jobs.dedupe_normalized_events(spark, sf_small).select(*again.columns))

"""Event-time streams and behaviour models, checked against their stated purpose."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from eventfuse.operators import avro
from eventfuse.schemas import CONTRACT_COLUMNS, contract_struct
from eventfuse.sources.tables import read_table, read_topic_stream
from eventfuse.streaming import jobs as streams

BASE = dt.datetime(2026, 5, 4, 10, 0)


def _event(i, minutes, event_type="login_failure", user="U1", ip="10.0.0.1"):
    # Made-up login events for the test.
    r = {c: None for c in CONTRACT_COLUMNS}
    t = BASE + dt.timedelta(minutes=minutes)
    r.update(event_id=f"E{i}", timestamp=t.strftime("%Y-%m-%dT%H:%M:%S.000001Z"), user_id=user, ip_address=ip,
             country_code="FR", event_type=event_type, source_producer="producer2",
             normalization_timestamp=int((t - dt.datetime(1970, 1, 1)).total_seconds() * 1000))
    return r


def _write_topic_file(spark, registry, events, path, first_offset):
    sid, text = avro.latest_schema_id(registry)
    rows = spark.createDataFrame([tuple(e[c] for c in CONTRACT_COLUMNS) for e in events], contract_struct())
    values = [bytes(r["value"]) for r in avro.encode_contract(rows, text, sid).collect()]
    n = len(values)
    table = pa.table({
        "key": pa.array([None] * n, pa.binary()), "value": pa.array(values, pa.binary()),
        "topic": ["data.stream.normalized"] * n, "partition": pa.array([0] * n, pa.int32()),
        "offset": pa.array(range(first_offset, first_offset + n), pa.int64()),
        "timestamp": pa.array([BASE] * n, pa.timestamp("us", tz="UTC")), "timestampType": pa.array([0] * n, pa.int32()),
    })
    pq.write_table(table, path)


def test_watermarked_counts_drop_late_events(spark, sf_small, tmp_path):
    registry = read_table(spark, sf_small, "schema_registry")
    inbox = str(tmp_path / "topic")
    os.makedirs(inbox)
    first = [_event(i, m) for i, m in enumerate([1, 2, 3, 12])] + [_event(9, 180)]
    _write_topic_file(spark, registry, first, os.path.join(inbox, "a.parquet"), 0)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    src = lambda: read_topic_stream(spark, inbox, max_files_per_trigger=1)
    streams.run_available(streams.event_counts_watermarked(src(), registry, out, ckpt))
    # The second file carries an event two hours behind the watermark and one new event.
    _write_topic_file(spark, registry, [_event(20, 5), _event(21, 185)], os.path.join(inbox, "b.parquet"), 100)
    streams.run_available(streams.event_counts_watermarked(src(), registry, out, ckpt))
    got = {(r["window_start"], r["event_type"]): r["events"] for r in spark.read.parquet(out).collect()}
    assert got[(BASE, "login_failure")] == 3
    assert got[(BASE + dt.timedelta(minutes=10), "login_failure")] == 1
    assert (BASE + dt.timedelta(minutes=180), "login_failure") not in got


def test_failed_login_alerts_emit_closed_windows(spark, sf_small, tmp_path):
    registry = read_table(spark, sf_small, "schema_registry")
    inbox = str(tmp_path / "topic")
    os.makedirs(inbox)
    burst = [_event(i, 1 + i % 8, ip=f"10.0.0.{i}") for i in range(6)]
    calm = [_event(10 + i, 20 + i, user="U2") for i in range(2)]
    _write_topic_file(spark, registry, burst + calm + [_event(99, 200, user="U3")], os.path.join(inbox, "a.parquet"), 0)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    streams.run_available(streams.failed_login_alerts(read_topic_stream(spark, inbox), registry, out, ckpt))
    rows = spark.read.parquet(out).collect()
    assert [(r["user_id"], r["failures"], r["distinct_ips"]) for r in rows] == [("U1", 6, 6)]


def test_resent_value_counts_once_in_stream(spark, sf_small, tmp_path):
    registry = read_table(spark, sf_small, "schema_registry")
    inbox = str(tmp_path / "topic")
    os.makedirs(inbox)
    events = [_event(i, i) for i in range(3)] + [_event(9, 180)]
    _write_topic_file(spark, registry, events, os.path.join(inbox, "a.parquet"), 0)
    # The same values published again at later offsets (a producer re-send), made up for the test.
    _write_topic_file(spark, registry, events[:2], os.path.join(inbox, "b.parquet"), 100)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    streams.run_available(streams.event_counts_watermarked(read_topic_stream(spark, inbox), registry, out, ckpt))
    got = {(r["window_start"], r["event_type"]): r["events"] for r in spark.read.parquet(out).collect()}
    assert got[(BASE, "login_failure")] == 3

import pytest

import brute
from helpers import arrow_rows, as_multiset, diff, spark_multiset

from eventfuse import jobs

NORM_COLS = ["partition", "offset", "source_producer", "event_id", "event_timestamp_raw",
             "event_timestamp", "user_id", "ip_address", "country_code", "device_type",
             "operating_system", "event_type", "session_id", "latitude", "longitude",
             "request_latency_ms", "auth_method", "account_age_days", "uses_vpn",
             "device_fingerprint", "normalization_timestamp"]


def _raw(d):
    return [(r["partition"], r["offset"], r["value"], r["timestamp"])
            for r in arrow_rows(d, "raw_messages", ["partition", "offset", "value", "timestamp"])]


@pytest.fixture(params=["sf_small", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_reject_reasons_match_brute_force(spark, data_dir):
    expected = []
    for r in arrow_rows(data_dir, "raw_messages", ["partition", "offset", "key", "value"]):
        reason, _ = brute.classify(r["value"])
        if reason:
            expected.append({**r, "reason": reason})
    cols = ["partition", "offset", "key", "reason"]
    got = spark_multiset(jobs.reject_malformed_messages(spark, data_dir), cols)
    assert got == as_multiset(expected, cols), diff(got, as_multiset(expected, cols))


def test_decode_covers_the_rest(spark, data_dir):
    raw = _raw(data_dir)
    decoded = jobs.decode_raw_json(spark, data_dir)
    assert decoded.columns[:4] == ["partition", "offset", "id_evenement", "horodatage"]
    assert len(decoded.columns) == 34
    rejected = jobs.reject_malformed_messages(spark, data_dir).count()
    assert decoded.count() + rejected == len(raw)


def test_decoded_values_match_brute_force(spark, data_dir):
    expected = []
    for p, o, v, _ in _raw(data_dir):
        reason, dec = brute.classify(v)
        if reason is None:
            expected.append({"partition": p, "offset": o, **dec})
    df = jobs.decode_raw_json(spark, data_dir)
    got = spark_multiset(df)
    want = as_multiset(expected, df.columns)
    assert got == want, diff(got, want)


def test_normalize_matches_brute_force(spark, data_dir):
    from eventfuse.operators.normalize import normalize_messages
    from eventfuse.sources.tables import read_table

    df = normalize_messages(read_table(spark, data_dir, "raw_messages"), with_source=True)
    got = spark_multiset(df, NORM_COLS)
    want = as_multiset(brute.normalize(_raw(data_dir)), NORM_COLS)
    assert got == want, diff(got, want)


def test_whole_second_parse_matches_brute_force(spark, data_dir):
    cols = ["partition", "offset", "source_producer", "event_timestamp_raw", "event_timestamp"]
    got = spark_multiset(jobs.parse_event_time_whole_seconds(spark, data_dir), cols)
    want = as_multiset(brute.normalize(_raw(data_dir), whole_seconds=True), cols)
    assert got == want, diff(got, want)


def test_without_defaults_law(spark, sf_small):
    with_defaults = jobs.normalize_raw_topic(spark, sf_small)
    without = jobs.normalize_without_defaults(spark, sf_small)
    from pyspark.sql import functions as F
    filled = without.fillna("unknown", subset=["device_type", "operating_system", "auth_method"])
    assert spark_multiset(filled) == spark_multiset(with_defaults)
    assert without.where(F.col("device_type").isNull()).count() > 0


def test_outcome_counts_conserve_messages(spark, data_dir):
    counts = {(r["outcome"], r["reason"]): (r["messages"], r["normalized_rows"])
              for r in jobs.normalization_outcome_counts(spark, data_dir).collect()}
    raw = _raw(data_dir)
    assert sum(m for m, _ in counts.values()) == len(raw)
    assert sum(n for _, n in counts.values()) == len(brute.normalize(raw))


def test_contract_split_covers_every_row(spark, data_dir):
    n = jobs.normalize_raw_topic(spark, data_dir).count()
    ok = jobs.conform_contract(spark, data_dir)
    bad = jobs.contract_violations(spark, data_dir)
    assert ok.count() + bad.count() == n
    assert ok.columns[1] == "timestamp" and len(ok.columns) == 18
    for r in bad.collect():
        assert r["violations"], r


def test_single_pass_equals_union_of_branches(spark, data_dir):
    from eventfuse.operators.normalize import normalize_by_union, normalize_dialect, normalize_messages
    from eventfuse.schemas import ENGLISH
    from eventfuse.sources.tables import read_table

    raw = read_table(spark, data_dir, "raw_messages")
    single = normalize_messages(raw, with_source=True)
    union = normalize_by_union(raw, with_source=True)
    assert spark_multiset(single) == spark_multiset(union.select(*single.columns))
    english = normalize_dialect(raw, ENGLISH)
    assert {r[0] for r in english.select("source_producer").distinct().collect()} == {"producer2"}


def test_dialect_edge_cases_made_up_for_the_test(spark):
    from eventfuse.operators.normalize import normalize_messages

    # Made-up payloads: both id sets, none, an empty id, upper-case key, an undeclared field,
    # mistyped numbers, and time texts with offsets, fractions and no zone.
    payloads = [
        '{"id_evenement":"a","evt_id":"b"}', '{}', '{"evt_id":null}', '{"EVT_ID":"a"}', '{"evt_id":""}',
        '{"evt_id":"a","pays":"FR","extra":1}', '{"evt_id":"a","delay_ms":"12"}', '{"evt_id":"a","delay_ms":1.7}',
        '{"evt_id":"a","delay_ms":3000000000}', '{"evt_id":"t1","ts":"2024-03-01T10:00:00.123456Z"}',
        '{"evt_id":"t2","ts":"2024-03-01T10:00:00+02:00"}', '{"evt_id":"t3","ts":"2024-03-01T10:00:00+02"}',
        '{"evt_id":"t4","ts":"2024-03-01T10:00:00"}', '{"evt_id":"t5","ts":"junk","platform":""}',
        '{"evt_id":"a","platform":"Unknown"}', '{"evt_id":"a","lat":"51.2"}', '{"evt_id":"a","via_vpn":"true"}',
    ]
    import datetime as dt
    rows = [(None, p.encode(), "t", 0, i, dt.datetime(2024, 3, 1), 0) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    got = spark_multiset(normalize_messages(df, with_source=True), NORM_COLS)
    want = as_multiset(brute.normalize([(0, i, p.encode(), dt.datetime(2024, 3, 1)) for i, p in enumerate(payloads)]), NORM_COLS)
    assert got == want, diff(got, want)
    out = {r["offset"]: r for r in normalize_messages(df, with_source=True).collect()}
    assert out[10]["event_timestamp"] == dt.datetime(2024, 3, 1, 8, 0) and out[11]["event_timestamp"] == dt.datetime(2024, 3, 1, 8, 0)
    assert out[12]["event_timestamp"] is None and out[13]["operating_system"] == "" and out[14]["operating_system"] == "Unknown"
    assert 6 not in out and 7 not in out and 8 not in out and 15 not in out and 16 not in out
    assert 1 not in out and 2 not in out and 3 not in out and out[4]["event_id"] == ""

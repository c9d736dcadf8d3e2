import pytest

import brute
from helpers import arrow_rows, as_multiset, diff, spark_multiset

from eventfuse import jobs
from eventfuse.operators import audit


@pytest.fixture(params=["sf_small", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_line_outcomes_and_messages(spark, data_dir):
    lines = arrow_rows(data_dir, "feed_lines", ["line_id", "feed", "line"])
    outcomes, messages = [], []
    for r in lines:
        outcome, key, value = brute.classify_line(r["line"])
        outcomes.append({"line_id": r["line_id"], "feed": r["feed"], "outcome": outcome})
        if outcome == "message":
            messages.append({"line_id": r["line_id"], "feed": r["feed"], "key": key, "value": value})
    got = spark_multiset(jobs.feed_line_outcomes(spark, data_dir))
    want = as_multiset(outcomes, ["line_id", "feed", "outcome"])
    assert got == want, diff(got, want)
    got = spark_multiset(jobs.ingest_feed_to_raw_topic(spark, data_dir))
    want = as_multiset(messages, ["line_id", "feed", "key", "value"])
    assert got == want, diff(got, want)


def test_replayed_lines(spark, data_dir):
    first = {}
    expected = []
    for r in sorted(arrow_rows(data_dir, "feed_lines", ["line_id", "feed", "line"]), key=lambda r: r["line_id"]):
        if brute.classify_line(r["line"])[0] != "message":
            continue
        k = (r["feed"], r["line"])
        if k in first:
            expected.append({"line_id": r["line_id"], "feed": r["feed"], "first_line_id": first[k]})
        else:
            first[k] = r["line_id"]
    got = spark_multiset(jobs.replayed_feed_lines(spark, data_dir))
    assert got == as_multiset(expected, ["line_id", "feed", "first_line_id"])


@pytest.mark.parametrize("variant", ["feed1", "feed2"])
def test_audit_matches_brute_force(spark, data_dir, variant):
    fields = audit.FEED1_CANDIDATES if variant == "feed1" else audit.FEED2_CANDIDATES
    fn = jobs.audit_deliveries if variant == "feed1" else jobs.audit_deliveries_feed2
    expected = []
    for r in arrow_rows(data_dir, "raw_messages", ["partition", "offset", "key", "value"]):
        e, u = brute.audit(r["key"], r["value"], *fields)
        expected.append({"partition": r["partition"], "offset": r["offset"], "event_id": e, "user_id": u})
    cols = ["partition", "offset", "event_id", "user_id"]
    got = spark_multiset(fn(spark, data_dir))
    want = as_multiset(expected, cols)
    assert got == want, diff(got, want)


def test_audit_edge_payloads_made_up_for_the_test(spark):
    # Made-up messages: falsy candidates, a broken payload with a key, a NULL value.
    rows = [(b"k0", b'{"evt_id":"","id":"k"}'), (b"u1", b"{bad"), (None, None), (None, b'{"evt_id":0,"event_id":false,"id":[],"eventId":7}'),
            (b"u2", b"[1]"), (None, b'{"uid":{"a":1}}')]
    df = spark.createDataFrame([(k, v, i) for i, (k, v) in enumerate(rows)], "key binary, value binary, offset bigint")
    df = df.selectExpr("key", "value", "0 as partition", "offset")
    got = {r["offset"]: (r["event_id"], r["user_id"]) for r in audit.audit_deliveries(df).collect()}
    for i, (k, v) in enumerate(rows):
        assert got[i] == brute.audit(k, v, *audit.FEED1_CANDIDATES), (i, got[i])


def test_audit_keeps_numbers_and_objects_as_written(spark):
    # Made-up ids of unusual types.
    df = spark.createDataFrame([(b'{"evt_id":1.50,"uid":{"b":1.0,"a":2}}',), (b'{"x":{"evt_id":5},"evt_id" : 1.0,"uid":[2,1]}',)], "value binary")
    got = audit.audit_deliveries(df.selectExpr("0 as partition", "0L as offset", "binary('k') as key", "value")).collect()
    assert sorted((r["event_id"], r["user_id"]) for r in got) == [("1.0", "[2,1]"), ("1.50", '{"b":1.0,"a":2}')]


def test_reconnect_gaps_match_brute_force(spark, data_dir):
    import datetime as dt

    lines = sorted(arrow_rows(data_dir, "feed_lines"), key=lambda r: (r["feed"], r["captured_at"], r["line_id"]))
    replayed = {r["line_id"] for r in jobs.replayed_feed_lines(spark, data_dir).collect()}
    expected, prev, current = {}, {}, {}
    for r in lines:
        f = r["feed"]
        try:
            text = r["line"].decode("utf-8").strip()
        except UnicodeDecodeError:
            text = None
        if text == ": reconnected":
            gap = None
            if f in prev:
                gap = (r["captured_at"] - prev[f]) // dt.timedelta(milliseconds=1)
            expected[(f, r["line_id"])] = {"feed": f, "reconnect_line_id": r["line_id"], "reconnected_at": r["captured_at"],
                                           "gap_ms": gap, "replayed_lines": 0}
            current[f] = r["line_id"]
        if r["line_id"] in replayed and f in current:
            expected[(f, current[f])]["replayed_lines"] += 1
        prev[f] = r["captured_at"]
    got = spark_multiset(jobs.feed_reconnect_gaps(spark, data_dir))
    want = as_multiset(list(expected.values()), ["feed", "reconnect_line_id", "reconnected_at", "gap_ms", "replayed_lines"])
    assert want and got == want, diff(got, want)


def test_numeric_ids_keep_their_digits(spark):
    from eventfuse.functions.json import truthy_text_sql

    texts = ['{"a": 1.50}', '{"b": {"a": 2.0}, "a": 1.50}', '{"a": 12345678901234567890.10, "c": [{"a": 7}]}', '{"a": 0.0}', '{"c": {"a": 3}}']
    df = spark.createDataFrame([(t,) for t in texts], "t string").selectExpr("t", "try_variant_get(try_parse_json(t), '$.a', 'variant') AS m")
    assert [r[0] for r in df.selectExpr(truthy_text_sql("m", "a", "t")).collect()] == ["1.50", "1.50", "12345678901234567890.10", None, None]

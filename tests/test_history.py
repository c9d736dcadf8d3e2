"""Jobs over whole histories (risk features, lag, repair, rekeying, the event table) against plain Python models."""

import bisect
import datetime as dt
import json
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest

import brute
from conftest import data_root
from helpers import arrow_rows, as_multiset, diff, spark_multiset
from test_reports import  check

from eventfuse import jobs
from eventfuse.operators import avro
from eventfuse.plans import risk

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf_mid(request):
    return os.path.join(data_root(), request.param)


def plain(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


def test_later_events_change_no_features(spark):
    # Made-up logins, several at the same instant and exactly a day apart.
    at = lambda h: dt.datetime(2024, 3, 1) + dt.timedelta(hours=h)
    rows = [(0, i, "u", at(h), kind, "1.1.1.1", None, "FR") for i, (h, kind) in enumerate([(0, "login_failure"), (0, "login_success"), (24, "login_failure"), (24.5, "logout"), (48, "login_success")])]
    schema = "`partition` int, `offset` long, user_id string, t timestamp, event_type string, ip_address string, device_fingerprint string, country_code string"
    features = lambda n: {r["offset"]: tuple(r) for r in risk.login_risk_features(spark.createDataFrame(rows[:n], schema)).collect()}
    before, after = features(3), features(5)
    assert before == {k: after[k] for k in before}
    assert [after[i][5:7] for i in (0, 1, 2, 4)] == [(0, 0), (0, 0), (2, 1), (4, 1)]


def test_consumer_lag_over_time(spark, sf_mid):
    commits = arrow_rows(sf_mid, "offset_commits")
    want = []
    for group, table in (("event-normalizer", "raw_messages"), ("csv-exporter", "normalized_messages")):
        messages = [(r["topic"], r["partition"], r["offset"], plain(r["timestamp"])) for r in arrow_rows(sf_mid, table, ["topic", "partition", "offset", "timestamp"])]
        floor = lambda t: t.replace(minute=0, second=0, microsecond=0)
        first, last = floor(min(m[3] for m in messages)), floor(max(m[3] for m in messages))
        for topic, partition in {m[:2] for m in messages}:
            own = [m[2:] for m in messages if m[:2] == (topic, partition)]
            log = sorted((plain(c["committed_at"]), c["commit_id"], c["committed_offset"]) for c in commits if (c["group_id"], c["topic"], c["partition"]) == (group, topic, partition))
            hour = first
            while hour <= last:
                end = hour + HOUR
                done = bisect.bisect_left(log, (end,))
                position = log[done - 1][2] if done else None
                there = [o for o, t in own if t < end]
                want.append({
                    "group_id": group, "topic": topic, "partition": partition, "hour": hour, "committed_offset": position,
                    "end_offset": max(there) + 1 if there else None, "pending_messages": sum(position is None or o >= position for o in there),
                })
                hour = end
    check(jobs.consumer_lag_over_time(spark, sf_mid), want)


def repaired(value: bytes) -> bytes:
    """A payload with its field names and literals repaired, and NULL for what still does not fit."""
    ok, obj = brute.strict_json(value.decode())
    assert ok
    fold = lambda k: re.sub("[A-Z]", lambda m: m[0].lower(), k)
    out = {}
    for field, kind in zip(brute.FRENCH + brute.ENGLISH, brute.TYPES * 2, strict=True):
        alike = [k for k in obj if fold(k) == field]
        v = obj[field] if field in obj else obj[alike[0]] if len(alike) == 1 else None
        if kind != "s" and isinstance(v, str) and v == v.strip():
            read, inner = brute.strict_json(v)
            v = inner if read and not isinstance(inner, str) else v
        out[field] = v if brute._typed_ok(v, kind) else None
    return json.dumps(out).encode()


def test_recover_rejected_messages(spark, sf_mid):
    lost = []
    for r in arrow_rows(sf_mid, "raw_messages"):
        reason, decoded = brute.classify(r["value"])
        if reason == "mistyped" or (reason is None and decoded["id_evenement"] is None and decoded["evt_id"] is None):
            lost.append((r["partition"], r["offset"], repaired(r["value"]), r["timestamp"]))
    want = brute.normalize(lost)
    assert want
    check(jobs.recover_rejected_messages(spark, sf_mid), want)


def test_ambiguous_names_and_text_that_is_no_literal(spark):
    payloads = [
        '{"EVT_ID": "a", "Evt_Id": "b", "ID_EVENEMENT": "c"}', '{"evt_id": null, "EVT_ID": "x"}', '{"Evt_id": "d", "delay_ms": " 12", "lat": "1e2", "via_vpn": "true"}',
        '{"evt_id": "e", "delay_ms": "3000000000", "account_days": "-7", "lng": "01", "via_vpn": "True"}', '{"evt_id": 5, "id_evenement": "f"}',
    ]
    schema = "key binary, value binary, topic string, `partition` int, `offset` long, `timestamp` timestamp, timestampType int"
    rows = [(None, bytearray(p.encode()), "t", 0, i, dt.datetime(2024, 3, 1), 0) for i, p in enumerate(payloads)]
    from eventfuse.operators.recover import recover_messages

    found, lost = recover_messages(spark.createDataFrame(rows, schema))
    want = brute.normalize([(0, i, repaired(p.encode()), dt.datetime(2024, 3, 1)) for i, p in enumerate(payloads)])
    assert spark_multiset(found) == as_multiset(want, found.columns)
    assert [r["offset"] for r in lost.collect()] == [1]


def test_missing_offsets(spark, sf_mid):
    want = []
    for table in ("raw_messages", "normalized_messages"):
        times = defaultdict(dict)
        for r in arrow_rows(sf_mid, table, ["topic", "partition", "offset", "timestamp"]):
            times[r["topic"], r["partition"]][r["offset"]] = r["timestamp"]
        for (topic, partition), own in times.items():
            offsets = sorted(own)
            want += [
                {"topic": topic, "partition": partition, "first_missing": a + 1, "last_missing": b - 1, "missing": b - a - 1, "time_before": own[a], "time_after": own[b]}
                for a, b in zip(offsets, offsets[1:], strict=False) if b > a + 1
            ]
    check(jobs.missing_offset_ranges(spark, sf_mid), want)


def test_missing_offsets_across_blocks(spark):
    from eventfuse.operators.topics import missing_offsets

    rows = [("t", 0, o, dt.datetime(2024, 1, 1)) for o in (5, 6, (1 << 20) - 1, 1 << 20, 1 << 22, (1 << 22) + 1)]
    got = missing_offsets(spark.createDataFrame(rows, "topic string, `partition` int, `offset` long, `timestamp` timestamp"))
    assert sorted((r["first_missing"], r["last_missing"]) for r in got.collect()) == [(7, (1 << 20) - 2), ((1 << 20) + 1, (1 << 22) - 1)]


def test_rekeyed_topic(spark, sf_mid):
    placed = defaultdict(list)
    for r in arrow_rows(sf_mid, "raw_messages"):
        key, value = r["key"], r["value"]
        try:
            ok, obj = brute.strict_json(value.decode()) if value is not None else (False, None)
        except UnicodeDecodeError:
            ok = False
        if ok and isinstance(obj, dict):
            names = [obj[f] for f in ("user_id", "identifiant_utilisateur", "uid") if isinstance(obj.get(f), str) and obj[f]]
            key = names[0].encode() if names else key
        partition = zlib.crc32(key) % 6 if key else r["partition"]
        placed[partition].append((r["timestamp"], r["partition"], r["offset"], key, value))
    want = [
        {"key": key, "value": value, "partition": p, "offset": i, "timestamp": t, "source_partition": sp, "source_offset": so}
        for p, own in placed.items() for i, (t, sp, so, key, value) in enumerate(sorted(own, key=lambda m: m[:3]))
    ]
    check(jobs.rekey_raw_topic(spark, sf_mid), want)


FRENCH_TO_ENGLISH = {
    "connexion_reussie": "login_success", "connexion_echouee": "login_failure", "consultation_ressource": "resource_view", "deconnexion": "logout",
    "smartphone": "mobile", "ordinateur": "desktop", "tablette": "tablet", "motdepasse": "password", "biometrique": "biometric", "doublfacteur": "2fa", "Unknown": "unknown",
}


TRAITS = ("country_code", "device_type", "operating_system")


def test_released_events(spark, sf_mid):
    table = [r for r in jobs.load_unified_event_table(spark, sf_mid).collect() if r["user_id"] is not None and r["event_day"] is not None]
    released = jobs.release_anonymized_events(spark, sf_mid).collect()
    accounts = {r["account"]: tuple(r[t] for t in TRAITS) for r in released}
    assert len({(r["account"], *(r[t] for t in TRAITS)) for r in released}) == len(accounts)
    assert min(Counter(accounts.values()).values()) >= 10
    # Combinations that ten accounts share by themselves are released as they are.
    values = defaultdict(lambda: [Counter() for _ in TRAITS])
    for r in table:
        for c, t in zip(values[r["user_id"]], TRAITS, strict=True):
            c.update([r[t]] if r[t] is not None else [])
    own = {u: tuple(min(c, key=lambda v: (-c[v], v.encode())) if c else None for c in cs) for u, cs in values.items()}
    shared = {c: n for c, n in Counter(own.values()).items() if n >= 10}
    got = Counter(accounts.values())
    assert all(got[c] >= n for c, n in shared.items())
    rare = len(own) - sum(shared.values())
    assert len(accounts) == len(own) - (rare if rare < 10 else 0)
    assert sum((Counter((r["event_day"], r["event_type"], r["uses_vpn"]) for r in released) - Counter((r["event_day"], r["event_type"], r["uses_vpn"]) for r in table)).values()) == 0


@pytest.mark.parametrize("sizes, left", [([12, 9], [12]), ([12, 9, 9], [12, 18]), ([12, 4, 4, 4], [12, 12]), ([15, 3], [15])])
def test_rare_combinations_merge_or_leave(spark, sizes, left):
    from eventfuse.plans.anonymity import shared_traits

    # Made-up accounts; each group has a country of its own.
    rows = [(f"{g}-{i}", f"C{g}", "mobile", None) for g, n in enumerate(sizes) for i in range(n)]
    got = shared_traits(spark.createDataFrame(rows, "user_id string, country_code string, device_type string, operating_system string"), 10).collect()
    assert sorted(Counter(tuple(r[1:]) for r in got).values()) == sorted(left)

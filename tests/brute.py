"""Brute-force, row-at-a-time models of the jobs, written independently of the library.

Tests compare Spark's results with these on small inputs. They use only the standard library
and pandas-free Python, so they share no parsing logic with the engine.
"""

from __future__ import annotations

import datetime as dt
import json
import re

FRENCH = ["id_evenement", "horodatage", "identifiant_utilisateur", "adresse_ip", "pays",
          "type_appareil", "systeme_exploitation", "type_evenement", "id_session", "latitude",
          "longitude", "latence_requete_ms", "methode_authentification", "age_compte_jours",
          "utilise_vpn", "empreinte_appareil"]
ENGLISH = ["evt_id", "ts", "uid", "source_ip", "region", "device_class", "platform", "action",
           "sess_id", "lat", "lng", "delay_ms", "auth_type", "account_days", "via_vpn", "device_hash"]
TYPES = ["s", "s", "s", "s", "s", "s", "s", "s", "s", "d", "d", "i", "s", "i", "b", "s"]
CANON = ["event_id", "event_timestamp_raw", "user_id", "ip_address", "country_code", "device_type",
         "operating_system", "event_type", "session_id", "latitude", "longitude",
         "request_latency_ms", "auth_method", "account_age_days", "uses_vpn", "device_fingerprint"]


class _Dup(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(pairs)


def _no_constants(name):
    raise ValueError(name)


def strict_json(text: str):
    """(ok, value): exactly one RFC 8259 value, JSON white space around it only."""
    try:
        return True, json.loads(text, object_pairs_hook=_pairs, parse_constant=_no_constants)
    except (ValueError, _Dup, RecursionError):
        return False, None


def _typed_ok(v, t):
    if v is None:
        return True
    if t == "s":
        return isinstance(v, str)
    if t == "b":
        return isinstance(v, bool)
    if t == "i":
        return isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31
    if t == "d":
        return isinstance(v, (int, float)) and not isinstance(v, bool)
    raise AssertionError(t)


def classify(value: bytes | None):
    """(reason or None, decoded dict or None)."""
    if value is None:
        return "null_value", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", None
    ok, obj = strict_json(text)
    if not ok:
        return "invalid_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    fields = FRENCH + ENGLISH
    types = TYPES + TYPES
    for f, t in zip(fields, types):
        if not _typed_ok(obj.get(f), t):
            return "mistyped", None
    out = {}
    for f, t in zip(fields, types):
        v = obj.get(f)
        out[f] = float(v) if (t == "d" and v is not None) else v
    return None, out


_ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}(:?\d{2})?)$")
_WHOLE = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})()(Z|[+-]\d{2}(\d{2})?)$")


def parse_time(text, whole_seconds=False):
    if text is None:
        return None
    m = (_WHOLE if whole_seconds else _ISO).match(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(x) for x in m.groups()[:6])
    frac = m.group(7) or ""
    us = int((frac[1:] + "000000")[:6]) if frac else 0
    zone = m.group(8)
    try:
        base = dt.datetime(y, mo, d, h, mi, s, us, tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    if zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        digits = zone[1:].replace(":", "")
        oh, om = int(digits[:2]), int(digits[2:4] or 0)
        if oh > 18 or om > 59:
            return None
        base = base - sign * dt.timedelta(hours=oh, minutes=om)
    return base.replace(tzinfo=None)


def normalize(rows, defaults=True, whole_seconds=False):
    """rows: iterable of (partition, offset, value, record_time) -> normalized dicts."""
    out = []
    for partition, offset, value, record_time in rows:
        reason, dec = classify(value)
        if reason:
            continue
        for src, fields in (("producer1", FRENCH), ("producer2", ENGLISH)):
            if dec[fields[0]] is None:
                continue
            r = {c: dec[f] for c, f in zip(CANON, fields)}
            r["event_timestamp"] = parse_time(r["event_timestamp_raw"], whole_seconds)
            if defaults:
                for c in ("device_type", "operating_system", "auth_method"):
                    if r[c] is None:
                        r[c] = "unknown"
            r["source_producer"] = src
            epoch = dt.datetime(1970, 1, 1)
            rt = record_time.replace(tzinfo=None) if record_time.tzinfo else record_time
            r["normalization_timestamp"] = (rt - epoch) // dt.timedelta(milliseconds=1)
            r["partition"], r["offset"] = partition, offset
            out.append(r)
    return out


# --- feed lines and audit --------------------------------------------------------------------

def classify_line(line: bytes):
    """(outcome, key, value) of one captured feed line."""
    if len(line) == 0:
        return "empty", None, None
    try:
        text = line.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", None, None
    s = text.strip()
    if not s.startswith("data: "):
        return "other", None, None
    payload = s[len("data: "):]
    ok, obj = strict_json(payload)
    if not ok:
        return "invalid_json", None, None
    if not isinstance(obj, dict):
        return "not_object", None, None
    key = b""
    for f in ("user_id", "identifiant_utilisateur", "uid"):
        v = obj.get(f)
        if isinstance(v, str) and v != "":
            key = v.encode("utf-8")
            break
    return "message", key, payload.encode("utf-8")


def audit(key, value, event_fields, user_fields):
    if value is None:
        return "", ""
    try:
        ok, obj = strict_json(value.decode("utf-8"))
    except UnicodeDecodeError:
        ok, obj = False, None
    if not ok or not isinstance(obj, dict):
        return "", (key.decode("utf-8", "replace") if key is not None else "")

    def first(fields):
        for f in fields:
            v = obj.get(f)
            if v:
                return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))
        return ""

    return first(event_fields), first(user_fields)

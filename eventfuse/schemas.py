"""Data model: the two feed dialects, the canonical event table and the Avro contract.

A dialect is plain data (a name, a provenance tag and a field mapping), so the raw
decode schema and the per-dialect projections are generated from the list below and a
third feed needs no new code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Canonical columns of a normalized event, in output order, with their Spark types.
# Each dialect maps one of its own field names onto each of these 16 columns.
CANONICAL_FIELDS: list[tuple[str, str]] = [
    ("event_id", "string"),
    ("event_timestamp_raw", "string"),
    ("user_id", "string"),
    ("ip_address", "string"),
    ("country_code", "string"),
    ("device_type", "string"),
    ("operating_system", "string"),
    ("event_type", "string"),
    ("session_id", "string"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("request_latency_ms", "int"),
    ("auth_method", "string"),
    ("account_age_days", "int"),
    ("uses_vpn", "boolean"),
    ("device_fingerprint", "string"),
]


@dataclass(frozen=True)
class Dialect:
    """One feed's JSON shape: source fields in canonical order, and its provenance tag."""

    name: str
    source_producer: str
    fields: tuple[str, ...]

    @property
    def id_field(self) -> str:
        return self.fields[0]

    def mapping(self) -> list[tuple[str, str, str]]:
        """(source field, canonical column, type) triples in canonical order."""
        return [(src, dst, typ) for src, (dst, typ) in zip(self.fields, CANONICAL_FIELDS)]


# Source field names of each feed, in the canonical order above. These names are the
# wire format of the two feeds and must match them exactly.
FRENCH = Dialect(
    name="french",
    source_producer="producer1",
    fields=(
        "id_evenement", "horodatage", "identifiant_utilisateur", "adresse_ip", "pays",
        "type_appareil", "systeme_exploitation", "type_evenement", "id_session",
        "latitude", "longitude", "latence_requete_ms", "methode_authentification",
        "age_compte_jours", "utilise_vpn", "empreinte_appareil",
    ),
)
ENGLISH = Dialect(
    name="english",
    source_producer="producer2",
    fields=(
        "evt_id", "ts", "uid", "source_ip", "region", "device_class", "platform", "action",
        "sess_id", "lat", "lng", "delay_ms", "auth_type", "account_days", "via_vpn",
        "device_hash",
    ),
)
DIALECTS: tuple[Dialect, ...] = (FRENCH, ENGLISH)

# Columns that get a default when NULL, and the default value.
DEFAULTS: dict[str, str] = {
    "device_type": "unknown",
    "operating_system": "unknown",
    "auth_method": "unknown",
}

_SPARK_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
}


def raw_fields(dialects: tuple[Dialect, ...] = DIALECTS) -> list[tuple[str, str]]:
    """The typed superset of all dialects' fields: first dialect's fields, then the next."""
    out: list[tuple[str, str]] = []
    for d in dialects:
        out.extend((src, typ) for src, _, typ in d.mapping())
    return out


# The 19 columns of the normalized table.
NORMALIZED_FIELDS: list[tuple[str, str]] = (
    CANONICAL_FIELDS[:2]
    + [("event_timestamp", "timestamp")]
    + CANONICAL_FIELDS[2:]
    + [("source_producer", "string"), ("normalization_timestamp", "bigint")]
)
NORMALIZED_COLUMNS = [n for n, _ in NORMALIZED_FIELDS]

# The 18-field Avro contract, in contract order: (name, type, required). The contract
# calls the raw event time text `timestamp` and has no parsed time.
CONTRACT_FIELDS: list[tuple[str, str, bool]] = [
    ("event_id", "string", True),
    ("timestamp", "string", True),
    ("user_id", "string", True),
    ("ip_address", "string", True),
    ("country_code", "string", True),
    ("device_type", "string", False),
    ("operating_system", "string", False),
    ("event_type", "string", True),
    ("session_id", "string", False),
    ("latitude", "double", False),
    ("longitude", "double", False),
    ("request_latency_ms", "int", False),
    ("auth_method", "string", False),
    ("account_age_days", "int", False),
    ("uses_vpn", "boolean", False),
    ("device_fingerprint", "string", False),
    ("source_producer", "string", False),
    ("normalization_timestamp", "bigint", True),
]
CONTRACT_COLUMNS = [n for n, _, _ in CONTRACT_FIELDS]
REQUIRED_CONTRACT_FIELDS = [n for n, _, req in CONTRACT_FIELDS if req]
# Contract field -> normalized column it is taken from.
CONTRACT_SOURCE = {n: ("event_timestamp_raw" if n == "timestamp" else n) for n in CONTRACT_COLUMNS}

# Columns of Spark's Kafka source, which is also the layout of a topic stored as files.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

FEED_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("line", T.BinaryType()),
])

RAW_TOPIC = "data.stream.raw"
NORMALIZED_TOPIC = "data.stream.normalized"
CONTRACT_SUBJECT = "event_normalized-value"

# Event types that count as login outcomes, in both feeds' vocabularies.
FAILURE_TYPES = ("connexion_echouee", "login_failure")
SUCCESS_TYPES = ("connexion_reussie", "login_success")


def spark_type(name: str) -> T.DataType:
    return _SPARK_TYPES[name]


def struct_of(fields: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(n, spark_type(t)) for n, t in fields])


def contract_struct() -> T.StructType:
    return struct_of([(n, t) for n, t, _ in CONTRACT_FIELDS])


def normalized_struct() -> T.StructType:
    return struct_of(NORMALIZED_FIELDS)

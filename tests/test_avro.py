import json
import pyarrow as pa
import pytest

from helpers import  diff, spark_multiset

from eventfuse import jobs
from eventfuse.operators import avro
from eventfuse.schemas import CONTRACT_COLUMNS

SMALL = '{"type":"record","name":"R","fields":[{"name":"s","type":"string"},{"name":"i","type":["null","int"]},{"name":"d","type":["null","double"]}]}'


def _java_decode(spark, schema_text, body: bytes):
    jvm = spark.sparkContext._jvm
    schema = jvm.org.apache.avro.Schema.Parser().parse(schema_text)
    reader = jvm.org.apache.avro.generic.GenericDatumReader(schema)
    decoder = jvm.org.apache.avro.io.DecoderFactory.get().binaryDecoder(bytearray(body), None)
    rec = reader.read(None, decoder)
    out = {}
    for f in schema.getFields():
        v = rec.get(f.name())
        out[f.name()] = None if v is None else (v.toString() if hasattr(v, "toString") and not isinstance(v, (int, float, bool)) else v)
    return out


def test_encoder_agrees_with_apache_avro(spark, sf_small):
    enc = jobs.avro_encode_contract(spark, sf_small)
    schema_text = avro.registry_schemas(jobs._registry(spark, sf_small))[1]
    rows = {(r["partition"], r["offset"], r["source_producer"]): bytes(r["value"]) for r in enc.limit(200).collect()}
    conf = jobs.normalize.normalize_messages(jobs._raw(spark, sf_small), with_source=True)
    want = {
        (r["partition"], r["offset"], r["source_producer"]): r
        for r in jobs.contract.conforming(conf, keep=("partition", "offset")).collect()
    }
    assert rows
    for key, body in rows.items():
        got = _java_decode(spark, schema_text, body)
        exp = want[key]
        for c in CONTRACT_COLUMNS:
            g, e = got[c], exp[c]
            if isinstance(e, float):
                assert abs(float(g) - e) < 1e-12, (c, g, e)
            else:
                assert g == e or str(g) == str(e), (c, g, e)


def test_decode_inverts_publish(spark, sf_small):
    pub = jobs.publish_normalized_avro(spark, sf_small).withColumnRenamed("source_producer", "src")
    decoded = avro.decode_normalized(pub, jobs._registry(spark, sf_small), keep=("partition", "offset", "src"))
    conf = jobs.contract.conforming(
        jobs.normalize.normalize_messages(jobs._raw(spark, sf_small), with_source=True), keep=("partition", "offset")
    )
    cols = ["partition", "offset", *CONTRACT_COLUMNS]
    assert spark_multiset(decoded, cols) == spark_multiset(conf, cols)


@pytest.fixture(params=["sf_small", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)

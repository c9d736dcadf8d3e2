"""Column helpers checked row by row against the brute-force models."""

import pytest

import brute

from eventfuse.functions.json import parse_single_json
from eventfuse.functions.text import strip_unicode_space
from eventfuse.functions.times import parse_iso_time, parse_whole_second_time

# Made-up time texts for the test, valid and invalid.
TIMES = [
    "2024-02-29T23:59:59Z", "2023-02-29T10:00:00Z", "2024-03-01T24:00:00Z", "2024-03-01T10:60:00Z",
    "2024-03-01T10:00:00.5+02:00", "2024-03-01T10:00:00.123+0530", "2024-03-01T10:00:00-07",
    "2024-03-01t10:00:00z", "2024-03-01T10:00:00.1234567Z", "2024-03-01 10:00:00Z", " 2024-03-01T10:00:00Z",
    "2024-03-01T10:00:00Z ", "2024-03-01T10:00:00", "01/03/2024T10:00:00Z", "1709287200", "", "n/a",
    "2024-03-01T10:00:00.Z", "2024-03-01T10:00:00+2:00", "2024-03-01T10:00:00+02:0", None,
]


@pytest.mark.parametrize("whole", [False, True])
def test_time_parsers_match_model(spark, whole):
    df = spark.createDataFrame([(t,) for t in TIMES], "s string")
    fn = parse_whole_second_time if whole else parse_iso_time
    got = [r[0] for r in df.select(fn(df["s"])).collect()]
    want = [brute.parse_time(t, whole_seconds=whole) for t in TIMES]
    assert got == want, [(t, g, w) for t, g, w in zip(TIMES, got, want) if g != w]


# Made-up payload texts for the test.
JSON_TEXTS = [
    '{"a":1}', ' {"a":1}\r\n', '{"a":1}}', '{"a":1}]', '{"a":1},0]', '{"a":1} x', '{"a":1}{"b":2}', '[1]', '7',
    'null', '', '  ', '{"a":NaN}', '{"a":1,"a":2}', "{'a':1}", '{"a":"]"}', '{"a":[1,{"b":"]"}]}', '{"a":01}',
    '\f{"a":1}', '{"a":"x\\u00e9"}', '"s"', '{"a":1e999}', '{"a":tru}', '{"a":1}\n\n',
]


def test_single_json_value_matches_model(spark):
    df = spark.createDataFrame([(t,) for t in JSON_TEXTS], "s string")
    got = [r[0] for r in df.select(parse_single_json(df["s"]).isNotNull()).collect()]
    want = [brute.strict_json(t)[0] for t in JSON_TEXTS]
    assert got == want, [(t, g, w) for t, g, w in zip(JSON_TEXTS, got, want) if g != w]


def test_strip_matches_python_strip(spark):
    # Made-up lines wrapped in assorted white space for the test.
    texts = ["\t data: x \r", " data: y　", "\x1cdata: z\x1f", "data: a ", "​data: b", "  "]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(strip_unicode_space(df["s"])).collect()]
    assert got == [t.strip() for t in texts]

"""Message encoding and decoding."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from windvane.functions import decode_payload, encode_payload, json_string_literal, reading_text

# Made-up message texts covering the parser's edge cases.
DECODE_CASES = [
    ('"Rhône,282.65"', "Rhône", 282.65, "ok"),
    ("Rhône,282.65", "Rhône", 282.65, "ok"),
    ('"Rhône,nan"', "Rhône", 0.0, "ok"),
    ('"nan,1.0"', "nan", 1.0, "ok"),
    ('" A , 1.5 "', " A ", 1.5, "ok"),
    ('",1.0"', "", 1.0, "ok"),
    ('"A,1e3"', "A", 1000.0, "ok"),
    ('"A,12,5"', "A", 12.0, "ok"),
    ('"A\\"B,1.0"', "A\\B", 1.0, "ok"),
    ('"A,inf"', "A", float("inf"), "ok"),
    ('"A,-Infinity"', "A", float("-inf"), "ok"),
    ('"A,B,1.0"', None, None, "malformed"),
    ('"A,"', None, None, "malformed"),
    ('"A"', None, None, "malformed"),
    ('"A,1.0d"', None, None, "malformed"),
    ('"A,0x1p3"', None, None, "malformed"),
    ('"A,' + "x9" * 3000 + '"', None, None, "malformed"),
    (None, None, None, "malformed"),
]


def _decode(spark, texts):
    df = spark.createDataFrame([(i, None if t is None else t.encode("utf-8")) for i, t in enumerate(texts)], "i INT, value BINARY")
    return {r.i: r for r in decode_payload(df).collect()}


def test_decode_cases(spark):
    rows = _decode(spark, [c[0] for c in DECODE_CASES])
    for i, (_, dep, temp, status) in enumerate(DECODE_CASES):
        row = rows[i]
        assert row.status == status, DECODE_CASES[i]
        assert row.dep == dep, DECODE_CASES[i]
        assert row.temp == temp, DECODE_CASES[i]


def test_decode_not_a_number(spark):
    row = _decode(spark, ['"A,NaN"'])[0]
    assert row.status == "ok" and row.temp != row.temp


def test_missing_reading_left_out(spark):
    df = spark.createDataFrame([(b'"Rh\xc3\xb4ne,nan"',), (b'"A,2.0"',)], "value BINARY")
    rows = decode_payload(df, missing_as_zero=False).orderBy("dep").collect()
    assert [(r.dep, r.temp, r.status, r.missing) for r in rows] == [("A", 2.0, "ok", False), ("Rhône", None, "ok", True)]


def test_encode_feeder_examples(spark):
    df = spark.createDataFrame([("Rhône", 282.65), ("Rhône", None), (None, 290.0), ("Tab\there", float("nan"))], "dep STRING, t DOUBLE")
    got = [r.v for r in df.select(encode_payload(F.col("dep"), reading_text(F.col("t"))).alias("v")).collect()]
    assert got == ['"Rhône,282.65"', '"Rhône,nan"', '"nan,290.0"', '"Tab\\there,nan"']


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=60))
def test_json_literal_matches_json_encoder(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r.q for r in df.select(json_string_literal(F.col("t")).alias("q")).collect()]
    assert got == [json.dumps(t, ensure_ascii=False) for t in texts]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.floats(min_value=1e-4, max_value=1e15, allow_nan=False), min_size=1, max_size=200))
def test_shortest_decimal_matches_repr(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x DOUBLE")
    got = [r.s for r in df.select(reading_text(F.col("x")).alias("s")).collect()]
    assert got == [repr(v) for v in values]


@pytest.mark.parametrize("value, text", [(290.0, "290.0"), (0.001, "0.001"), (1e-5, "1.0E-5"), (0.0, "0.0")])
def test_shortest_decimal_edges(spark, value, text):
    df = spark.createDataFrame([(value,)], "x DOUBLE")
    assert df.select(reading_text(F.col("x"))).first()[0] == text


names = st.text(alphabet=st.characters(blacklist_characters=',"\\', blacklist_categories=("Cc", "Cs")), max_size=15)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(names, st.floats(min_value=-400, max_value=400, allow_nan=False)), min_size=1, max_size=100))
def test_decode_undoes_encode(spark, rows):
    df = spark.createDataFrame(rows, "name STRING, t DOUBLE")
    encoded = df.select("name", "t", encode_payload(F.col("name"), reading_text(F.col("t"))).cast("binary").alias("value"))
    for r in decode_payload(encoded).collect():
        assert r.status == "ok" and r.dep == r.name and r.temp == r.t


def test_typed_escape_sequences_stay_as_typed(spark):
    text = "\x0b typed \\u000B and \\\\u000B \x0b\x0b"
    row = spark.createDataFrame([(text,)], "t STRING").select(json_string_literal(F.col("t")).alias("v")).first()
    assert row.v == json.dumps(text, ensure_ascii=False)

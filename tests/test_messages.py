"""Decoding, quarantine and typing of topic messages against plain Python."""

import pyarrow.parquet as pq
import pytest

from skyledger.operators.flights import typed_flights
from skyledger.sources import messages as M
from skyledger.sources.tables import read_table, table_path
from tests import brute

MESSAGE_COLUMNS = ["DayOfWeek", "FlightDate", "UniqueCarrier", "Origin", "Dest", "CRSDepTime", "DepTime",
                   "DepDelay", "CRSArrTime", "ArrTime", "ArrDelay", "FlightNum"]


def _python_side(path):
    t = pq.read_table(path, columns=["partition", "offset", "value"]).to_pylist()
    return {(r["partition"], r["offset"]): brute.decode(r["value"]) for r in t}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_matches_python(spark, tables, scale):
    expected = _python_side(table_path(tables[scale], "flight_messages"))
    msgs = read_table(spark, tables[scale], "flight_messages")
    got = M.decode_messages(msgs).collect()
    assert len(got) == sum(1 for v in expected.values() if v[0] != "null_value")
    for r in got:
        reason, _, fields = expected[(r["partition"], r["offset"])]
        assert {f: r[f] for f in MESSAGE_COLUMNS} == fields, (r["partition"], r["offset"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rejects_match_python(spark, tables, scale):
    expected = _python_side(table_path(tables[scale], "flight_messages"))
    got = M.message_rejects(read_table(spark, tables[scale], "flight_messages")).collect()
    want = {k: (v[0], v[1]) for k, v in expected.items() if v[0] is not None}
    assert {(r["partition"], r["offset"]): (r["reason"], r["value_text"]) for r in got} == want
    assert {r["reason"] for r in got} >= {"null_value", "bad_json", "missing_field"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_typed_matches_python(spark, tables, scale):
    expected = _python_side(table_path(tables[scale], "flight_messages"))
    got = typed_flights(M.decode_messages(read_table(spark, tables[scale], "flight_messages"))).collect()
    for r in got:
        want = brute.typed(expected[(r["partition"], r["offset"])][2])
        have = {k: r[k] for k in want}
        assert have == want, (r["partition"], r["offset"])


def test_decode_edge_cases(spark):
    # Made-up messages covering the decoding rules.
    cases = [
        b'{"DayOfWeek": 5, "ArrDelay": -5.0, "Origin": "BOS", "Remarks": "x"}',
        b'{"origin": "BOS", "Dest": null}',
        b'{"DayOfWeek": "4", "FlightDate": "2008-',
        b"{'Origin': 'BOS'}",
        b'[{"Origin": "BOS"}]',
        b'{"Origin": "B\xffS"}',
        None,
    ]
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(cases)], "partition int, offset bigint, value binary")
    rows = {r["offset"]: r for r in M.decode_messages(df).collect()}
    assert rows[0]["DayOfWeek"] == "5" and rows[0]["ArrDelay"] == "-5.0" and rows[0]["Origin"] == "BOS"
    assert rows[1]["Origin"] is None and rows[1]["Dest"] is None
    assert all(rows[i][f] is None for i in (2, 3, 4) for f in MESSAGE_COLUMNS)
    assert rows[5]["Origin"] == "B�S"
    assert 6 not in rows
    reasons = {r["offset"]: r["reason"] for r in M.message_rejects(df).collect()}
    assert reasons == {0: "missing_field", 1: "missing_field", 2: "bad_json", 3: "bad_json", 4: "bad_json",
                       5: "bad_utf8", 6: "null_value"}


def test_numbers_keep_their_text(spark):
    # Made-up messages whose numbers a parser would write anew, and strings that look like numbers.
    digits = "0.12345678901234567890123456789"
    cases = [
        (f'{{"DepDelay": 5.00, "ArrDelay":1e2,"ArrTime" : {digits}, "DepTime":-0,"Origin":"x"}}', ["5.00", "1e2", digits, "-0", "x"]),
        (r'{"DepDelay":":5,","ArrDelay":"a\":7.00, \"b\\","ArrTime":"12:30","DepTime":1.50,"Origin":true}', [":5,", 'a":7.00, "b\\', "12:30", "1.50", "true"]),
        ('{"DepDelay":[1,"2"],"ArrDelay":{"a":3},"ArrTime":"[1.00","DepTime":7.0,"Origin":null}', ['[1,"2"]', '{"a":3}', "[1.00", "7.0", None]),
        ('{"DepDelay":05,"ArrDelay":1}', [None] * 5),
        ('{"DepDelay":"%s","ArrTime":2.0}' % (r"\u00e9\"1" * 5000), ['é"1' * 5000, None, "2.0", None, None]),
    ]
    df = spark.createDataFrame([(0, i, text.encode()) for i, (text, _) in enumerate(cases)], "partition int, offset bigint, value binary")
    for r in M.decode_messages(df).collect():
        assert [r[f] for f in ("DepDelay", "ArrDelay", "ArrTime", "DepTime", "Origin")] == cases[r["offset"]][1]


def test_typing_edge_cases(spark):
    rows = [
        ("4", "2008-04-03", "", "-5.00", "NA"),
        ("x", "2008-02-30", "1200", "12", ""),
        (" 3", "2008-04-03", "2400", "NaN", "Infinity"),
        ("7", "2008-4-03", "5", "1e3", "-0"),
        ("1", "2008-12-31", "12345", " 7 ", "5.5"),
        ("2", "2008-01-01", "960", "+3", "3."),
    ]
    cols = ["DayOfWeek", "FlightDate", "CRSDepTime", "DepDelay", "ArrDelay"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    for c in ["UniqueCarrier", "FlightNum", "Origin", "Dest", "DepTime", "CRSArrTime", "ArrTime"]:
        df = df.withColumn(c, df["DayOfWeek"])
    df = df.withColumn("partition", df["DayOfWeek"]).withColumn("offset", df["FlightDate"])
    got = typed_flights(df).collect()
    for src, r in zip(rows, got):
        fields = dict(zip(cols, src))
        fields.update({c: src[0] for c in ["UniqueCarrier", "FlightNum", "Origin", "Dest", "DepTime",
                                          "CRSArrTime", "ArrTime"]})
        want = brute.typed(fields)
        assert {k: r[k] for k in want} == want, src


def test_only_one_whole_object_is_a_message(spark):
    import json

    from skyledger.schema import MESSAGE_FIELDS
    from skyledger.sources.messages import classify_messages

    # Made-up messages: a good one with white space around it, then ones with something after the object.
    good = json.dumps({f: "1" for f in MESSAGE_FIELDS})
    texts = [f" {good}\n", f"{good} xyz", good + good, f"{good},{good}", good + "}", good + "]", good[:-1], f"[{good}]", "", "1"]
    rows = spark.createDataFrame([(0, i, t.encode()) for i, t in enumerate(texts)], "partition int, offset long, value binary")
    got = {r.offset: (r.reason, r.Origin) for r in classify_messages(rows).collect()}
    assert got == {0: (None, "1")} | {i: ("bad_json", None) for i in range(1, len(texts))}


def test_numbers_out_of_range_are_null(spark):
    from pyspark.sql import functions as F

    from skyledger.functions.numbers import decimal_number

    rows = spark.createDataFrame([("1e999",), ("-1e999",), ("1e3",), ("Infinity",)], "t string")
    assert [r[0] for r in rows.select(decimal_number(F.col("t"))).collect()] == [None, None, 1000.0, None]

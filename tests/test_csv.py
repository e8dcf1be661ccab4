"""CSV line naming, quarantine and message encoding."""

import json
import os

import pyarrow.parquet as pq
import pytest

from skyledger.operators.sequence import number_lines
from skyledger.plans import messages as P
from skyledger.sinks.topic import read_progress, reporting
from skyledger.sources import csv_lines as C
from skyledger.sources.tables import read_table, table_path
from skyledger.streaming.stores import append_missing, report_progress
from tests import brute


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_split_and_rejects_match_python(spark, tables, scale):
    lines = pq.read_table(table_path(tables[scale], "flight_csv_lines")).to_pylist()
    expected = {r["line_id"]: brute.csv_split(r["line"]) for r in lines}
    got = C.read_flight_csv(read_table(spark, tables[scale], "flight_csv_lines")).collect()
    assert len(got) == len(lines)
    for r in got:
        count, _, fields = expected[r["line_id"]]
        assert r["field_count"] == count
        assert {f: r[f] for f in brute.CSV_FIELDS} == fields
    rejects = C.csv_rejects(read_table(spark, tables[scale], "flight_csv_lines")).collect()
    assert {r["line_id"]: r["reason"] for r in rejects} == \
        {k: v[1] for k, v in expected.items() if v[1] is not None}


def test_reject_edge_cases(spark):
    # Made-up CSV lines, one per rule.
    lines = [
        (1, "f", 1, "DayOfWeek,FlightDate,UniqueCarrier,FlightNum,Origin,Dest,CRSDepTime,DepTime,DepDelay,CRSArrTime,ArrTime,ArrDelay"),
        (2, "f", 2, ""), (3, "f", 3, "  \r"), (4, "f", 4, "1,2,3"),
        (5, "f", 5, "4,2008-04-03,DL,101,BOS,ATL,600,555,-5.00,840,833,-7.00,extra"),
        (6, "f", 6, "4,2008-04-03,DL,101,BOS,ATL,600,555,-5.00,840,833,-7.00\r"),
        (7, "f", 7, '4,2008-04-03,DL,"1,01",BOS,ATL,600,555,-5.00,840,833,-7.00'),
    ]
    df = spark.createDataFrame(lines, "line_id bigint, file_name string, line_no int, line string")
    reasons = {r["line_id"]: r["reason"] for r in C.csv_rejects(df).collect()}
    assert reasons == {1: "header", 2: "blank", 3: "blank", 4: "short", 5: "long", 7: "long"}
    row6 = [r for r in C.read_flight_csv(df).collect() if r["line_id"] == 6][0]
    assert row6["ArrDelay"] == "-7.00" and row6["field_count"] == 12


def test_messages_roundtrip_and_sequence(spark, tables):
    d = tables["sf0.01"]
    lines = pq.read_table(table_path(d, "flight_csv_lines")).to_pylist()
    accepted = sorted((r for r in lines if brute.csv_split(r["line"])[1] is None),
                      key=lambda r: (r["file_name"], r["line_no"], r["line_id"]))
    got = {r["line_id"]: r for r in P.encode_messages(spark, d).collect()}
    assert len(got) == len(accepted)
    for seq, r in enumerate(accepted, start=1):
        m = got[r["line_id"]]
        assert m["seq"] == seq
        assert json.loads(m["value"]) == brute.csv_split(r["line"])[2]
    rt = {r["line_id"]: r.asDict() for r in P.json_roundtrip(spark, d).collect()}
    for r in accepted:
        row = rt[r["line_id"]]
        assert {f: row[f] for f in brute.CSV_FIELDS} == brute.csv_split(r["line"])[2]


def test_ingest_publishes_encoded_messages(spark, tables):
    d = tables["sf0.001"]
    published = P.ingest_flight_csv(spark, d).collect()
    encoded = P.encode_messages(spark, d).collect()
    assert sorted(map(tuple, published)) == sorted(map(tuple, encoded))


def test_read_csv_files_numbers_lines(spark, tmp_path):
    # Made-up CSV files: a header, a CRLF line, a blank line and a final newline.
    (tmp_path / "a.csv").write_text(
        "DayOfWeek,FlightDate,UniqueCarrier,FlightNum,Origin,Dest,CRSDepTime,DepTime,DepDelay,CRSArrTime,ArrTime,ArrDelay\n"
        "4,2008-04-03,DL,101,BOS,ATL,600,555,-5.00,840,833,-7.00\r\n"
        "\n"
        "4,2008-04-03,FL,102,BOS,ATL,1200,1200,0.00,1440,1433,-7.00\n")
    (tmp_path / "b.csv").write_text("1,2,3")
    lines = C.read_csv_files(spark, str(tmp_path))
    got = sorted((r["file_name"].rsplit("/", 1)[-1], r["line_no"], r["line"]) for r in lines.collect())
    assert [g[:2] for g in got] == [("a.csv", 1), ("a.csv", 2), ("a.csv", 3), ("a.csv", 4), ("b.csv", 1)]
    fields = C.accepted_csv_fields(lines).collect()
    assert sorted(r["FlightNum"] for r in fields) == ["101", "102"]
    assert {r["ArrDelay"] for r in fields} == {"-7.00"}
    reasons = sorted(r["reason"] for r in C.csv_rejects(lines).collect())
    assert reasons == ["blank", "header", "short"]


def test_line_numbers_across_many_file_blocks(spark, tmp_path):
    # Made-up file large enough to be read as many parallel blocks.
    lines = [f"{i},row {i}" + ("\r" if i % 7 == 0 else "") for i in range(1, 30001)]
    lines[500] = ""
    with open(tmp_path / "big.csv", "w", newline="") as f:
        f.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = {r["line_no"]: r["line"] for r in C.read_csv_files(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == {i: line for i, line in enumerate(lines, start=1)}


def test_numbers_run_over_blocks_and_files(spark):
    # Made-up places: two files, a gap, and a line number that stands twice.
    places = [("b", n, n) for n in range(1, 40)] + [("a", n, 100 - n) for n in (3, 3, 25, 7, 70)] + [("c", 1, 500)]
    lines = spark.createDataFrame([(f, n, i * 1000 + j) for j, (f, n, i) in enumerate(places)], "file_name string, line_no int, line_id long").repartition(6)
    got = number_lines(lines, block=10).orderBy("seq").collect()
    assert [r.seq for r in got] == list(range(1, len(places) + 1))
    assert [tuple(r)[:3] for r in got] == sorted(map(tuple, lines.collect()))


def test_producer_reports_while_it_sends(spark, tables, tmp_path):
    lines = read_table(spark, tables["sf0.001"], "flight_csv_lines")
    sent = P.encoded_messages(lines)
    reporting(sent, str(tmp_path / "progress"), every=100).write.parquet(str(tmp_path / "topic"))
    got = read_progress(spark, str(tmp_path / "progress")).orderBy("sent").collect()
    assert list(map(tuple, got)) == list(map(tuple, sent.where("seq % 100 = 0").select("seq", "line_id", "file_name", "line_no").orderBy("seq").collect()))
    assert len(got) == sent.count() // 100 > 0


def test_a_report_is_there_before_the_job_has_ended(spark, tmp_path):
    folder = str(tmp_path / "progress")
    first = reporting(spark.range(1, 6).selectExpr("id as seq", "id as line_id", "'f' as file_name", "1 as line_no").coalesce(1), folder, every=5)

    def later(batches):
        for batch in batches:
            yield batch
        # The task upstream has ended its input by now, though nothing is committed yet.
        assert os.listdir(folder) == ["5.parquet"]

    first.mapInArrow(later, first.schema).write.parquet(str(tmp_path / "topic"))
    assert read_progress(spark, str(tmp_path / "none")).count() == 0


def test_half_written_epoch_is_completed(spark, tmp_path):
    # Made-up leftovers of a micro-batch that stopped: one of three rows, and no _SUCCESS.
    rows = spark.createDataFrame([("f", n, f"line {n}") for n in range(3)], "file_name string, line_no int, line string")
    rows.where("line_no = 1").coalesce(1).write.parquet(str(tmp_path / "epoch=4"))
    os.remove(tmp_path / "epoch=4" / "_SUCCESS")
    for _ in range(2):
        append_missing(rows, str(tmp_path), 4, ["file_name", "line_no"])
        assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "epoch=4")).collect())) == sorted(map(tuple, rows.collect()))


def test_progress_counts_on_after_a_restart(spark, tmp_path):
    root = str(tmp_path / "reports")
    for epoch, count in [(0, 7), (1, 5), (1, 5), (2, 0)]:
        report_progress(spark, root, epoch, count)
    got = spark.read.parquet(root).orderBy("epoch", "published").select("epoch", "published").collect()
    assert list(map(tuple, got)) == [(0, 7), (1, 12), (2, 12)]

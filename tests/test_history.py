"""Reports and repairs over all flights, against plain Python."""

import json
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from skyledger.plans import itineraries, messages, rankings
from skyledger.schema import CSV_FIELDS
from skyledger.sources.tables import table_path
from tests import brute


def _lines(folder):
    """Accepted lines as (file_name, line_no, line_id, fields) in order."""
    rows = pq.read_table(table_path(folder, "flight_csv_lines")).to_pylist()
    split = [(r["file_name"], r["line_no"], r["line_id"], *brute.csv_split(r["line"])[1:]) for r in rows]
    return sorted(((*r[:3], r[4]) for r in split if r[3] is None), key=lambda r: r[:3])


def _flight(fields):
    return tuple(fields[f] for f in CSV_FIELDS)


def _messages(folder):
    return [brute.decode(v) for v in pq.read_table(table_path(folder, "flight_messages")).column("value").to_pylist()]


def test_history_and_backfill(spark, tables, tmp_path):
    d, topic = tables["odd"], str(tmp_path / "topic")
    lines = _lines(d)
    sent = Counter(_flight(fields) for reason, _, fields in _messages(d) if reason is None)
    written = Counter(_flight(r[3]) for r in lines)
    history = {_flight(r.asDict()): (r.csv_lines, r.messages) for r in messages.merge_flight_history(spark, d).collect()}
    assert history == {f: (written[f], sent[f]) for f in written | sent}
    want, seen = {}, Counter()
    for _, _, line_id, fields in lines:
        seen[_flight(fields)] += 1
        if seen[_flight(fields)] > sent[_flight(fields)]:
            want[line_id] = fields
    got = messages.backfill_topic(spark, d, topic).collect()
    assert len(got) == len(want) > 0 and {r.line_id: json.loads(r.value) for r in got} == want
    assert messages.backfill_topic(spark, d, topic).count() == 0


def test_typed_lines_equal_plain_typing(spark, tables):
    d = tables["odd"]
    want = {line_id: brute.typed(fields) for _, _, line_id, fields in _lines(d)}
    got = messages.typed_flights_from_csv(spark, d).collect()
    assert {r.line_id: {k: r[k] for k in want[r.line_id]} for r in got} == want


def _typed(folder):
    return [brute.typed(fields) for reason, _, fields in _messages(folder) if reason != "null_value"]


def test_delay_report_and_traffic(spark, tables):
    d = tables["odd"]
    groups, traffic = defaultdict(list), defaultdict(lambda: [0, 0])
    for f in _typed(d):
        month = f["flight_date"] and f["flight_date"].replace(day=1)
        for key in (("month_carrier", month, f["carrier"]), ("month", month, None), ("carrier", None, f["carrier"]), ("all", None, None)):
            groups[key].append(f["arr_delay"])
        for end, place in (("origin", 0), ("dest", 1)):
            if f[end] is not None:
                traffic[f[end]][place] += 1
    got = rankings.delay_report(spark, d).collect()
    assert len(got) == len(groups)
    for r in got:
        delays = groups[r.level, r.month, r.carrier]
        known = sorted(x for x in delays if x is not None)
        assert (r.flights, r.no_arrival) == (len(delays), len(delays) - len(known))
        assert (r.median_delay, r.p90_delay) == (tuple(known[math.ceil(len(known) * p / 10) - 1] for p in (5, 9)) if known else (None, None))
        assert r.avg_delay is None if not known else math.isclose(r.avg_delay, sum(known) / len(known), abs_tol=1e-9)
    ranked = rankings.airport_traffic(spark, d).orderBy("rank").collect()
    order = sorted(traffic, key=lambda a: (-sum(traffic[a]), a.encode()))
    assert [(r.airport, r.departures, r.arrivals) for r in ranked] == [(a, *traffic[a]) for a in order]


def test_least_delay_of_each_half_route_and_day(spark, tables):
    d, want = tables["odd"], {}
    for f in _typed(d):
        if f["flight_date"] and f["flight_date"].year == 2008 and f["sched_dep"]:
            minute = f["sched_dep"].hour * 60 + f["sched_dep"].minute
            for half, fits in (("first", minute <= 720), ("second", minute >= 720)):
                if fits:
                    want.setdefault((half, f["origin"], f["dest"], f["flight_date"]), []).append(f["arr_delay"])
    got = itineraries.min_delay(spark, d).collect()
    assert {(r.half, r.origin, r.dest, r.flight_date): r.min_arr_delay for r in got} == {
        k: min((x for x in v if x is not None), default=None) for k, v in want.items()}

"""Itinerary rules on hand-written flights."""

import datetime as dt


from skyledger.operators import items as IT
from skyledger.operators import itineraries as I
from skyledger.operators import rankings as R
from skyledger.operators.flights import typed_flights
from skyledger.schema import CSV_FIELDS

# Made-up flights in CSV order; each row exercises one rule.
FLIGHTS = """\
4,2008-04-03,DL,101,BOS,ATL,600,555,-5.00,840,833,-7.00
4,2008-04-03,FL,102,BOS,ATL,1200,1200,0.00,1440,1433,-7.00
4,2008-04-03,DL,103,BOS,ATL,900,910,10.00,1140,1152,12.00
4,2008-04-03,US,104,BOS,ATL,700,,,940,,
4,2008-04-03,AA,105,BOS,ATL,1201,1150,-11.00,1441,1411,-30.00
6,2008-04-05,DL,201,ATL,LAX,1200,1158,-2.00,1400,1357,-3.00
6,2008-04-05,DL,202,ATL,LAX,1159,1150,-9.00,1359,1339,-20.00
6,2008-04-05,FL,203,ATL,LAX,2400,2350,-10.00,200,120,-40.00
5,2008-04-04,DL,204,ATL,LAX,1500,1450,-10.00,1700,1610,-50.00
6,2008-04-05,DL,205,ATL,BOS,1800,1804,4.00,2030,2035,5.00
2,2008-12-30,AA,301,DFW,STL,800,800,0.00,940,941,1.00
4,2009-01-01,AA,302,STL,ORD,1400,1400,0.00,1510,1512,2.00
3,2008-02-27,NW,401,MSP,OKC,,5,5.00,200,204,4.00
5,2008-02-29,AA,402,OKC,DFW,2359,2359,0.00,55,55,0.00"""


def fixture_flights(spark):
    rows = []
    for i, line in enumerate(FLIGHTS.splitlines()):
        parts = line.split(",")
        rows.append([0, i] + [p for p in parts])
    schema = "partition int, offset bigint, " + ", ".join(f"{f} string" for f in CSV_FIELDS)
    return typed_flights(spark.createDataFrame(rows, schema))


def test_best_itineraries_fixture(spark):
    got = I.best_itineraries(fixture_flights(spark)).collect()
    trips = sorted((r["trip_key"], r["flight_1"], r["flight_2"], r["total_arr_delay"]) for r in got)
    assert trips == [
        ("BOS-ATL-BOS-03-04-2008", "DL 101", "DL 205", -2.0),
        ("BOS-ATL-BOS-03-04-2008", "FL 102", "DL 205", -2.0),
        ("BOS-ATL-LAX-03-04-2008", "DL 101", "DL 201", -10.0),
        ("BOS-ATL-LAX-03-04-2008", "FL 102", "DL 201", -10.0),
        ("MSP-OKC-DFW-27-02-2008", "NW 401", "AA 402", 4.0),
    ]
    leg = [r for r in got if r["flight_1"] == "NW 401"][0]
    assert leg["sched_depart_1"] == "00:00 27/02/2008" and leg["sched_depart_2"] == "23:59 29/02/2008"


def test_find_trip_equals_filtered_itineraries(spark):
    flights = fixture_flights(spark)
    found = I.find_trip(flights, "BOS", "ATL", "LAX", dt.date(2008, 4, 3)).collect()
    full = I.best_itineraries(flights).where("trip_key = 'BOS-ATL-LAX-03-04-2008'").collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, full)) and len(found) == 2


def test_noon_in_both_halves_and_2400_in_neither(spark):
    flights = fixture_flights(spark)
    first = {r["flight_num"] for r in I.first_legs(flights).collect()}
    second = {r["flight_num"] for r in I.second_legs(flights).collect()}
    assert "102" in first and "102" in second and "201" in first and "201" in second
    assert "203" not in first | second and "401" in first
    assert "302" not in first | second


def test_route_ranking_fixture(spark):
    got = R.top_carriers_by_route(fixture_flights(spark)).where("origin = 'BOS' AND dest = 'ATL'").collect()
    assert [(r["carrier"], r["avg_delay"], r["rank"]) for r in got] == \
        [("US", None, 1), ("AA", -30.0, 2), ("FL", -7.0, 3), ("DL", 2.5, 4)]


def test_items_rendering(spark):
    ranking = spark.createDataFrame(
        [("A-B", "C", 1.5e-4, 2), ("A", "B-C", -7.0, 1), (None, "X", None, 1), ("LGA", "BOS", 27.263157894736842, 1)],
        "origin string, dest string, avg_delay double, rank int")
    items = {r["item_key"]: r["value"] for r in IT.origin_dest_items(ranking).collect()}
    assert items == {"A-B-C": "-7.0", "None-X": "None", "LGA-BOS": "27.263157894736842"}
    assert IT.origin_dest_items(ranking.where("rank = 2")).collect()[0]["value"] == "0.00015"


def test_request_legs_split_every_way(spark):
    # Made-up request keys: plain, a code holding a dash, an impossible date,
    # a key in year-first order and empty airport codes.
    keys = spark.createDataFrame([("BOS-ATL-LAX-03-04-2008",), ("X-Y-Z-W-01-01-2008",), ("A-B-C-30-02-2008",),
                                  ("BOS-ATL-LAX-2008-04-03",), ("---01-02-2008",)], "trip_key string")
    got = {(r["half"], r["route"], r["flight_date"].isoformat()) for r in I.request_legs(keys).collect()}
    assert got == {
        ("first", "BOS-ATL", "2008-04-03"), ("second", "ATL-LAX", "2008-04-05"),
        ("first", "X-Y", "2008-01-01"), ("second", "Y-Z-W", "2008-01-03"),
        ("first", "X-Y-Z", "2008-01-01"), ("second", "Z-W", "2008-01-03"),
        ("first", "-", "2008-02-01"), ("second", "-", "2008-02-03"),
    }


def test_a_key_of_many_dashes_gives_two_groups_a_dash(spark):
    keys = spark.createDataFrame([("-" * 2000 + "-01-01-2008",)], "trip_key string")
    assert I.request_legs(keys).count() == 2 * 1999


def test_answers_say_why_a_request_has_no_trip(spark):
    found = spark.createDataFrame([("A-B-C-01-01-2008", 5.0), ("A-B-C-01-01-2008", 3.0)], "trip_key string, total_arr_delay double")
    keys = ["A-B-C-01-01-2008", "A-B-D-01-01-2008", "A-B-C-30-02-2008", "A-B-C-01-01-2008 "]
    requests = spark.createDataFrame(list(enumerate(keys)), "request_id long, trip_key string")
    got = {r.request_id: (r.status, r.itineraries, r.total_arr_delay) for r in I.answer_requests(found, requests).collect()}
    assert got == {0: ("found", 2, 3.0), 1: ("no_trip", 0, None), 2: ("bad_key", 0, None), 3: ("bad_key", 0, None)}


def test_requests_pushdown_equals_filtering_all_itineraries(spark, tables):
    from skyledger.plans.inputs import flights_from_topic
    from skyledger.sources.tables import read_table
    for scale in ("sf0.01", "odd"):
        flights = flights_from_topic(spark, tables[scale])
        requests = read_table(spark, tables[scale], "trip_requests")
        pushed = I.itineraries_for_requests(flights, requests).collect()
        full = I.requested_itineraries(I.best_itineraries(flights), requests).collect()
        assert sorted(map(tuple, pushed)) == sorted(map(tuple, full)) and pushed

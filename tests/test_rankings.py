"""Ranking and item rules on made-up groups."""

from skyledger.operators import items as IT
from skyledger.operators import rankings as R

FLIGHT_DDL = "origin string, dest string, carrier string, day_of_week int, dep_delay double, arr_delay double"


def test_null_means_rank_first_and_limits_cut_by_key(spark):
    rows = [("A", "B", c, 1, 1.0, float(i % 3)) for i, c in enumerate("MLKJIHGFEDCBA")]
    rows += [("A", "B", "ZZ", 2, None, None), ("A", "B", None, None, 5.0, 0.0)]
    flights = spark.createDataFrame(rows, FLIGHT_DDL)
    top = [(r["carrier"], r["avg_delay"], r["rank"]) for r in R.carrier_ranking(flights).orderBy("rank").collect()]
    assert top[0] == ("ZZ", None, 1)
    assert len(top) == 11
    # Equal means are ordered by carrier code with the null carrier first.
    zeros = [c for c, d, _ in top if d == 0.0]
    assert zeros == [None, "A", "D", "G", "J", "M"]
    non_null = R.carrier_ranking(flights, drop_null=True).collect()
    assert len(non_null) == 11 and all(r["avg_delay"] is not None for r in non_null)
    days = [(r["day_of_week"], r["rank"]) for r in R.weekday_ranking(flights).orderBy("rank").collect()]
    assert days == [(2, 1), (None, 2), (1, 3)]


def test_item_key_clash_keeps_smaller_rank_then_origin(spark):
    ranking = spark.createDataFrame(
        [("A-B", "C", "D", 1.0, 2), ("A", "B-C", "D", 9.0, 1),
         ("X-Y", "Z", "W", 1.0, 1), ("X", "Y-Z", "W", 2.0, 1),
         (None, "Q", "R", None, 3)],
        "origin string, dest string, carrier string, avg_delay double, rank int")
    items = {r["item_key"]: r["value"] for r in IT.route_carrier_items(ranking).collect()}
    assert items == {"A-B-C-D": "9.0", "X-Y-Z-W": "2.0", "None-Q-R": "None"}

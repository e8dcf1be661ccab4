"""Keyed tables: upsert, stale items, and the full refresh of all five tables."""

import tempfile

from pyspark.sql import functions as F

from skyledger.operators import items as IT
from skyledger.plans import items as P
from skyledger.plans.itineraries import itinerary_items
from skyledger.sinks.snapshots import SnapshotTable, put_over
from skyledger.sources.tables import read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_snapshots_are_replaced_whole(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "item_key string, value string")
    assert table.read().count() == 0
    for number in range(4):
        changes = spark.createDataFrame([(f"k{number}", "new"), ("k0", str(number))], table.schema)
        table.write(put_over(table.read(number), changes.dropDuplicates(["item_key"]), ["item_key"]), number)
    want = [("k0", "3"), ("k1", "new"), ("k2", "new"), ("k3", "new")]
    assert _rows(table.read()) == want and _rows(table.read(before=3)) == [("k0", "2"), *want[1:3]]
    # The last one is made again after a failure that left an unfinished snapshot behind.
    (tmp_path / "000000000003-zzzzzzzz").mkdir()
    table.write(put_over(table.read(3), changes, ["item_key"]), 3)
    assert _rows(table.read()) == want


def test_put_over_lets_newer_rows_win(spark):
    schema = "item_key string, value string, at int"
    held = spark.createDataFrame([("a", "old", 1), ("b", "held", 5), ("c", "tie", 2)], schema)
    changes = spark.createDataFrame([("a", "new", 2), ("b", "late", 4), ("c", "change", 2), (None, "x", None)], schema)
    got = put_over(held, changes, ["item_key"], newest=("at",))
    assert _rows(got.select("item_key", "value")) == [("a", "new"), ("b", "held"), ("c", "change"), (None, "x")]


def test_upsert_is_idempotent(spark, tables):
    d = tables["sf0.01"]
    existing = IT.existing_items(read_table(spark, d, "keyed_items"))
    new = P.route_carrier_items(spark, d)
    once = IT.upsert(existing, new)
    twice = IT.upsert(once.select("table_name", "item_key", "value"), new)
    assert _rows(once.select("table_name", "item_key", "value")) == _rows(twice.select("table_name", "item_key", "value"))
    assert once.where("source = 'new'").count() == new.count()


def test_publish_all_rankings_composition_and_rerun(spark, tables):
    d = tables["sf0.01"]
    root = tempfile.mkdtemp(prefix="keyed-")
    first = _rows(P.publish_all_rankings(spark, d, root))
    again = _rows(P.publish_all_rankings(spark, d, root))
    assert first == again
    got = {}
    for t, k, v in first:
        got.setdefault(t, {})[k] = v
    for table, fn in [("q2.1.0", P.origin_carrier_items), ("q2.2.0", P.origin_dest_items),
                      ("q2.3.0", P.route_carrier_items)]:
        assert got[table] == {r["item_key"]: r["value"] for r in fn(spark, d).collect()}
    keyed = IT.existing_items(read_table(spark, d, "keyed_items"))
    trips = {r["item_key"]: r["value"] for r in keyed.where("table_name = 'q3.2'").collect()}
    trips.update({r["item_key"]: r["value"] for r in itinerary_items(spark, d).collect()})
    assert got["q3.2"] == trips
    assert got["stream-items"] == {r["item_key"]: r["value"] for r in P.publish_token_items(spark, d).collect()}


def test_stale_items_are_the_left_ranking_keys(spark, tables):
    d = tables["sf0.01"]
    stale = P.stale_ranking_items(spark, d)
    current = P.ranking_items(spark, d)
    assert stale.join(current, ["table_name", "item_key"]).count() == 0
    keyed = IT.existing_items(read_table(spark, d, "keyed_items"), ["q2.1.0", "q2.2.0", "q2.3.0"])
    kept = keyed.join(current, ["table_name", "item_key"], "left_semi").count()
    assert kept + stale.count() == keyed.count()
    assert stale.where(~F.col("table_name").isin("q2.1.0", "q2.2.0", "q2.3.0")).count() == 0


def test_ranking_items_equal_the_three_item_queries(spark, tables):
    d = tables["odd"]
    separate = P.origin_carrier_items(spark, d).unionByName(P.origin_dest_items(spark, d)) \
        .unionByName(P.route_carrier_items(spark, d))
    assert _rows(P.ranking_items(spark, d)) == _rows(separate)

"""Laws that tie the queries together."""

import datetime as dt

from pyspark.sql import functions as F

from skyledger.operators import items as IT
from skyledger.operators import rankings as R
from skyledger.plans import items as PI
from skyledger.plans import rankings as PR
from skyledger.plans import tokens as PT
from skyledger.plans.inputs import flights_from_topic
from skyledger.schema import WATCHED_ORIGINS, WATCHED_ROUTES
from skyledger.sources.tables import read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_publish_token_items_precedence(spark, tables):
    d = tables["sf0.01"]
    existing = {r["item_key"]: r["value"] for r in IT.existing_items(read_table(spark, d, "keyed_items"))
                .where("table_name = 'stream-items'").collect()}
    tokens = {r["id"]: r["payload"] for r in PT.token_items(spark, d).collect()}
    archive = {r["id"]: r["payload"] for r in PT.archive_payloads(spark, d).collect()}
    want = {}
    for key in set(existing) | set(tokens) | set(archive):
        if key in archive:
            want[key] = (archive[key], "new")
        elif key in tokens:
            want[key] = (tokens[key], "new")
        else:
            want[key] = (existing[key], "kept")
    got = {r["item_key"]: (r["value"], r["source"]) for r in PI.publish_token_items(spark, d).collect()}
    assert got == want


def test_records_after_start_is_strict(spark, tables):
    d = tables["sf0.01"]
    payloads = PT.decode_shard_payloads(spark, d)
    start = payloads.agg(F.max("approximate_arrival")).collect()[0][0]
    assert PT.records_after_start(spark, d, start).count() == 0
    mid = dt.datetime(2021, 7, 12, 8, 30, tzinfo=dt.timezone.utc)
    after = PT.records_after_start(spark, d, mid)
    assert after.count() == payloads.where(F.col("approximate_arrival") > F.lit(mid)).count() > 0
    assert 0 < PT.records_after_start(spark, d).count() < PT.decode_shard_payloads(spark, d).count()


def test_watched_rankings_are_filtered_full_rankings(spark, tables):
    d = tables["odd"]
    flights = flights_from_topic(spark, d)
    routes = R.route_filter(WATCHED_ROUTES)
    assert _rows(PR.watched_route_rankings(spark, d)) == _rows(R.top_carriers_by_route(flights).where(routes))
    watched = PR.watched_origin_rankings(spark, d)
    carriers = R.top_carriers_by_origin(flights).where(F.col("origin").isin(WATCHED_ORIGINS))
    assert _rows(watched.where("kind = 'carrier'").drop("kind")) == _rows(carriers)


def test_token_totals_are_sums_of_window_counts(spark, tables):
    d = tables["odd"]
    totals = PT.token_count_totals(spark, d)
    counts = PT.token_counts(spark, d).groupBy("token").agg(
        F.sum("count").cast("bigint").alias("total"), F.count(F.lit(1)).alias("windows"))
    assert _rows(totals) == _rows(counts.select("token", "total", "windows"))
    split = PT.split_tokens(spark, d).groupBy("token").count()
    assert _rows(totals.select("token", "total")) == _rows(split)


def test_route_carrier_means_roll_up(spark, tables):
    d = tables["sf0.01"]
    flights = flights_from_topic(spark, d)
    state = R.route_carrier_state(flights)
    rolled = R.rollup_mean(state, ["origin", "carrier"], "dep")
    direct = R.mean_delay(flights, ["origin", "carrier"], "dep_delay")
    assert _rows(rolled) == _rows(direct)


def test_find_trip_and_connect_legs_agree_with_itineraries(spark, tables):
    from skyledger.plans import itineraries as PIt

    d = tables["sf0.01"]
    full = PIt.best_itineraries(spark, d)
    found = PIt.find_trip(spark, d)
    assert _rows(found) == _rows(full.where("trip_key = 'BOS-ATL-LAX-03-04-2008'"))
    other = PIt.find_trip(spark, d, "LAX", "MIA", "LAX", dt.date(2008, 5, 16))
    assert _rows(other) == _rows(full.where("trip_key = 'LAX-MIA-LAX-16-05-2008'"))
    ids = ["partition_1", "offset_1", "partition_2", "offset_2"]
    assert _rows(PIt.connect_legs(spark, d).select(*ids)) == _rows(full.select(*ids))

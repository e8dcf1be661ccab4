"""Results do not depend on the session time zone."""

from skyledger.operators import itineraries as I
from skyledger.operators import tokens as TK
from skyledger.operators.flights import typed_flights
from skyledger.sources.messages import decode_messages
from skyledger.sources.shards import decode_shard_payloads
from skyledger.sources.tables import read_table


def _collect(spark, tables, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        d = tables["sf0.001"]
        flights = typed_flights(decode_messages(read_table(spark, d, "flight_messages")))
        trips = sorted(map(tuple, I.best_itineraries(flights).collect()))
        deps = sorted((r["partition"], r["offset"], r["sched_dep"]) for r in flights.collect())
        counts = TK.token_counts(TK.split_tokens(decode_shard_payloads(read_table(spark, d, "shard_records"))))
        windows = sorted((r["window_start"].timestamp(), r["token"], r["count"]) for r in counts.collect())
        return trips, deps, windows
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_same_answer_in_new_york_and_utc(spark, tables):
    assert _collect(spark, tables, "America/New_York") == _collect(spark, tables, "UTC")

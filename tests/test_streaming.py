"""Streams give the batch answer, whatever the batching, and resume from checkpoints."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from skyledger.operators import items as IT
from skyledger.operators import itineraries as I
from skyledger.operators import rankings as R
from skyledger.operators import tokens as TK
from skyledger.operators.flights import typed_flights
from skyledger.schema import CSV_FIELDS, ROUTE_CARRIER_TABLE
from skyledger.sources.messages import decode_messages, message_value
from skyledger.sources.shards import decode_shard_payloads
from skyledger.sources.streams import read_shard_streams, read_topic_stream
from skyledger.sources.tables import read_table
from skyledger.streaming import itineraries as SI
from skyledger.streaming import rankings as SR
from skyledger.streaming import tokens as ST
from tests.test_itineraries import FLIGHTS


def _tmp():
    return tempfile.mkdtemp(prefix="skyledger-stream-test-")


def split_into_files(df, folder, parts, order_col):
    """Write the rows as ``parts`` files, in shuffled order of arrival."""
    keyed = df.withColumn("_part", F.abs(F.hash(order_col)) % parts)
    for i in reversed(range(parts)):
        keyed.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def topic_files(spark, tables):
    folder = _tmp()
    split_into_files(read_table(spark, tables["sf0.001"], "flight_messages"), folder, 4, "offset")
    return folder


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_route_rankings_stream_equals_batch(spark, tables, topic_files):
    msgs = read_topic_stream(spark, topic_files, options={"maxFilesPerTrigger": "1"})
    store = SR.run_ranking_items(spark, msgs, ROUTE_CARRIER_TABLE, _tmp(), _tmp())
    assert int(store.newest().split("-")[0]) >= 3
    got = store.read()
    flights = typed_flights(decode_messages(read_table(spark, tables["sf0.001"], "flight_messages")))
    assert _rows(got) == _rows(IT.route_carrier_items(R.top_carriers_by_route(flights)))


def test_whole_ranking_stream_equals_batch(spark, tables, topic_files):
    msgs = read_topic_stream(spark, topic_files, options={"maxFilesPerTrigger": "2"})
    got = SR.run_whole_ranking(spark, msgs, "carrier", _tmp(), _tmp(), show=False)
    flights = typed_flights(decode_messages(read_table(spark, tables["sf0.001"], "flight_messages")))
    assert _rows(got.select("carrier", "avg_delay", "rank")) == _rows(R.carrier_ranking(flights))


def test_requested_itineraries_stream_equals_batch(spark, tables, topic_files):
    requests = read_table(spark, tables["sf0.001"], "trip_requests")
    msgs = read_topic_stream(spark, topic_files, options={"maxFilesPerTrigger": "1"})
    got = SI.run_requested_itineraries(spark, msgs, requests, _tmp(), _tmp(), _tmp()).read()
    flights = typed_flights(decode_messages(read_table(spark, tables["sf0.001"], "flight_messages")))
    want = I.requested_itineraries(I.best_itineraries(flights), requests)
    assert _rows(got.select(*I.ITINERARY_COLUMNS)) == _rows(want.select(*I.ITINERARY_COLUMNS))


def _fixture_messages(spark, lines, offsets):
    rows = [[0, o] + line.split(",") for o, line in zip(offsets, lines)]
    schema = "partition int, offset bigint, " + ", ".join(f"{f} string" for f in CSV_FIELDS)
    df = spark.createDataFrame(rows, schema)
    return df.select("partition", "offset", F.lit("flights").alias("topic"),
                     F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestamp_type"),
                     F.lit(None).cast("binary").alias("key"), message_value(df).cast("binary").alias("value"))


def test_late_better_leg_replaces_trip(spark):
    lines = FLIGHTS.splitlines()
    early = [2, 5]   # flights 103 and 201 arrive first
    folder = _tmp()
    _fixture_messages(spark, [lines[i] for i in early], early).coalesce(1).write.mode("append").parquet(folder)
    rest = [i for i in range(len(lines)) if i not in early]
    _fixture_messages(spark, [lines[i] for i in rest], rest).coalesce(1).write.mode("append").parquet(folder)
    trips = [("BOS", "ATL", "LAX", "2008-04-03"), ("BOS", "ATL", "BOS", "2008-04-03")]
    work, store_root, ckpt = _tmp(), _tmp(), _tmp()
    msgs = read_topic_stream(spark, folder, options={"maxFilesPerTrigger": "1"})
    store = SI.run_requested_items(spark, msgs, trips, store_root, work, ckpt)
    assert store.newest().startswith("000000000001-")
    first = {r["item_key"] for r in store.read(before=1).collect()}
    assert first == {"BOS-ATL-LAX-09:00 03/04/2008-12:00 05/04/2008"}
    final = {r["item_key"]: r["value"] for r in store.read().collect()}
    assert final == {
        "BOS-ATL-LAX-06:00 03/04/2008-12:00 05/04/2008": "-7.0,-3.0",
        "BOS-ATL-LAX-12:00 03/04/2008-12:00 05/04/2008": "-7.0,-3.0",
        "BOS-ATL-BOS-06:00 03/04/2008-18:00 05/04/2008": "-7.0,5.0",
        "BOS-ATL-BOS-12:00 03/04/2008-18:00 05/04/2008": "-7.0,5.0",
    }


def test_token_streams_resume_and_equal_batch(spark, tables):
    records = read_table(spark, tables["sf0.001"], "shard_records")
    folder = _tmp()
    half = records.where(F.col("shard_id") <= "shardId-000000000001")
    other = records.where(~(F.col("shard_id") <= "shardId-000000000001"))
    half.coalesce(1).write.mode("append").parquet(folder)
    store_root, ckpt, counts_root, counts_ckpt = _tmp(), _tmp(), _tmp(), _tmp()
    ST.run_token_items(spark, read_shard_streams(spark, [folder]), store_root, ckpt)
    ST.run_window_counts(spark, read_shard_streams(spark, [folder]), counts_root, counts_ckpt)
    other.coalesce(1).write.mode("append").parquet(folder)
    # Restart from the same checkpoints: only the new file is read.
    store = ST.run_token_items(spark, read_shard_streams(spark, [folder]), store_root, ckpt)
    windows = ST.run_window_counts(spark, read_shard_streams(spark, [folder]), counts_root, counts_ckpt).read()
    counts = TK.token_counts(TK.split_tokens(decode_shard_payloads(records)))
    assert _rows(store.read()) == _rows(TK.token_items(counts))
    assert _rows(windows) == _rows(counts)


def test_ranking_stream_resumes_without_double_count(spark, tables):
    msgs = read_table(spark, tables["sf0.001"], "flight_messages")
    folder = _tmp()
    msgs.where(F.col("partition") < 6).coalesce(1).write.mode("append").parquet(folder)
    store_root, ckpt = _tmp(), _tmp()
    SR.run_ranking_items(spark, read_topic_stream(spark, folder), ROUTE_CARRIER_TABLE, store_root, ckpt)
    msgs.where(F.col("partition") >= 6).coalesce(1).write.mode("append").parquet(folder)
    store = SR.run_ranking_items(spark, read_topic_stream(spark, folder), ROUTE_CARRIER_TABLE, store_root, ckpt)
    got = store.read()
    flights = typed_flights(decode_messages(msgs))
    assert _rows(got) == _rows(IT.route_carrier_items(R.top_carriers_by_route(flights)))


def test_store_flights_exactly_once_across_restart(spark, tables):
    from skyledger.sources.messages import classify_messages
    from skyledger.streaming.stores import read_flights, read_rejects, run_store_flights

    msgs = read_table(spark, tables["odd"], "flight_messages")
    folder, table_root, ckpt = _tmp(), _tmp(), _tmp()
    msgs.where(F.col("partition") < 4).coalesce(1).write.mode("append").parquet(folder)
    run_store_flights(spark, read_topic_stream(spark, folder), table_root, ckpt)
    msgs.where(F.col("partition") >= 4).coalesce(1).write.mode("append").parquet(folder)
    run_store_flights(spark, read_topic_stream(spark, folder), table_root, ckpt)
    stored = read_flights(spark, table_root)
    reasons = classify_messages(msgs)
    assert stored.count() == reasons.where("reason IS NULL").count()
    assert stored.select("partition", "offset").distinct().count() == stored.count()
    rejected = reasons.where("reason IS NOT NULL").select("partition", "offset", "reason", "value_text")
    assert _rows(read_rejects(spark, table_root)) == _rows(rejected)
    assert {r[0] for r in stored.select("flight_year").distinct().collect()} >= {2008}


def test_payload_archive_stream_equals_batch(spark, tables):
    records = read_table(spark, tables["sf0.01"], "shard_records")
    folder = _tmp()
    split_into_files(records, folder, 3, "sequence_number")
    store = ST.run_payload_archive(spark, read_shard_streams(spark, [folder], options={"maxFilesPerTrigger": "1"}),
                                   _tmp(), _tmp())
    got = store.read()
    want = TK.archive_payloads(decode_shard_payloads(records))
    assert _rows(got) == _rows(want)


def test_token_items_on_a_processing_time_trigger(spark, tables):
    records = read_table(spark, tables["sf0.001"], "shard_records")
    folder = _tmp()
    records.coalesce(1).write.mode("append").parquet(folder)
    store = ST.run_token_items(spark, read_shard_streams(spark, [folder]), _tmp(), _tmp(),
                               trigger={"processingTime": "2 seconds"}, timeout_s=8)
    counts = TK.token_counts(TK.split_tokens(decode_shard_payloads(records)))
    assert _rows(store.read()) == _rows(TK.token_items(counts))
    assert not any(q.isActive for q in spark.streams.active)


def test_window_counts_over_many_batches(spark, tables):
    records = read_table(spark, tables["sf0.001"], "shard_records")
    folder = _tmp()
    split_into_files(records, folder, 5, "sequence_number")
    out = _tmp()
    got = ST.run_window_counts(spark, read_shard_streams(spark, [folder], options={"maxFilesPerTrigger": "1"}), out, _tmp()).read()
    # Older snapshots are gone.
    assert len(os.listdir(out)) == 2
    want = TK.token_counts(TK.split_tokens(decode_shard_payloads(records)))
    assert _rows(got) == _rows(want)


def test_watched_origin_stream_equals_batch(spark, tables, topic_files):
    from skyledger.schema import ORIGIN_DEST_TABLE, WATCHED_ORIGINS

    msgs = read_topic_stream(spark, topic_files, options={"maxFilesPerTrigger": "2"})
    store = SR.run_ranking_items(spark, msgs, ORIGIN_DEST_TABLE, _tmp(), _tmp(), origins=WATCHED_ORIGINS)
    got = store.read()
    flights = typed_flights(decode_messages(read_table(spark, tables["sf0.001"], "flight_messages")))
    want = IT.origin_dest_items(R.top_dests_by_origin(flights).where(F.col("origin").isin(WATCHED_ORIGINS)))
    assert _rows(got) == _rows(want) and got.count() > 0


def test_restarted_job_reads_a_shard_that_appeared_later(spark, tables):
    import pyarrow.parquet as pq

    from skyledger.plans.tokens import archive_payloads
    from skyledger.sources.tables import read_table
    from skyledger.streaming.jobs import stream_payload_archive

    records, folder, state = read_table(spark, tables["sf0.001"], "shard_records"), _tmp(), _tmp()
    old = F.col("shard_id") == records.agg(F.min("shard_id")).first()[0]
    for name, part in (("a", records.where(old)), ("b", records.where(~old))):
        os.makedirs(f"{folder}/{name}")
        pq.write_table(part.toArrow(), f"{folder}/{name}/shard_records.parquet")
        got = stream_payload_archive(spark, folder, state_dir=state)
    assert got.count() == archive_payloads(spark, tables["sf0.001"]).count()


def test_store_flights_job_reads_a_table_of_many_files(spark, tables):
    from skyledger.streaming.jobs import stream_store_flights

    folder = _tmp()
    split_into_files(read_table(spark, tables["sf0.001"], "flight_messages"), f"{folder}/flight_messages.parquet", 3, "offset")
    got = stream_store_flights(spark, folder)
    assert got.count() > 0
    assert _rows(got) == _rows(stream_store_flights(spark, tables["sf0.001"]))


def test_watermarked_counts_job_reads_tables_of_many_files(spark, tables):
    from skyledger.streaming.jobs import stream_token_counts_watermarked

    records, folder = read_table(spark, tables["sf0.001"], "shard_records"), _tmp()
    old = F.col("shard_id") == records.agg(F.min("shard_id")).first()[0]
    split_into_files(records.where(old), f"{folder}/shard_records.parquet", 3, "sequence_number")
    split_into_files(records.where(~old), f"{folder}/a/b/shard_records.parquet", 2, "sequence_number")
    got = stream_token_counts_watermarked(spark, folder)
    assert got.count() > 0
    assert _rows(got) == _rows(stream_token_counts_watermarked(spark, tables["sf0.001"]))

"""An external store is kept current by a stream, also when it refuses writes for a while."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from skyledger.operators import items as IT
from skyledger.operators import rankings as R
from skyledger.operators.flights import typed_flights
from skyledger.schema import CSV_FIELDS, RANKING_TABLES
from skyledger.sinks.external import FolderStore, preview
from skyledger.sources.messages import decode_messages, message_value
from skyledger.sources.streams import read_topic_stream
from skyledger.sources.tables import read_table
from skyledger.streaming.jobs import stream_sync_ranking_store
from skyledger.streaming.rankings import run_store_sync


def messages(spark, flights, first):
    """Made-up messages of (carrier, arrival delay) flights from BOS to ATL."""
    rows = [(0, first + i, "4", "2008-04-03", carrier, "1", "BOS", "ATL", "600", "600", "0", "800", "800", delay) for i, (carrier, delay) in enumerate(flights)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, " + ", ".join(f"{f} string" for f in CSV_FIELDS))
    return df.select("partition", "offset", F.lit("flights").alias("topic"), F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestamp_type"),
                     F.lit(None).cast("binary").alias("key"), message_value(df).cast("binary").alias("value")).coalesce(1)


class RefusingStore(FolderStore):
    """Takes puts but no deletes."""

    def delete_items(self, items):
        return items


def test_item_leaves_the_top_ten_and_is_deleted_after_a_refusal(spark, tmp_path):
    topic, store, sent, checkpoint = (f"file://{tmp_path}/{x}" for x in ("topic", "store", "sent", "checkpoint"))
    held = spark.createDataFrame([("q2.3.0", "OLD-KEY-XX", "1.0")], IT.ITEM_SCHEMA)
    FolderStore(store).put_items([r.asDict() for r in held.collect()])

    def sync(client):
        run_store_sync(spark, read_topic_stream(spark, topic), lambda: client(store), held, sent, checkpoint)
        return {r.item_key: r.value for r in FolderStore(store).read(spark).where("table_name = 'q2.3.0'").collect()}

    messages(spark, [(f"C{i}", str(i)) for i in range(10)], 0).write.parquet(topic)
    assert sync(FolderStore) == {f"BOS-ATL-C{i}": f"{i}.0" for i in range(10)}
    messages(spark, [("ZZ", "-5")], 10).write.mode("append").parquet(topic)
    with pytest.raises(StreamingQueryException, match="refused 1 of 1 items"):
        sync(RefusingStore)
    # The same micro-batch runs again and sends all its changes.
    want = {"BOS-ATL-ZZ": "-5.0"} | {f"BOS-ATL-C{i}": f"{i}.0" for i in range(9)}
    assert sync(FolderStore) == want
    assert sync(FolderStore) == want


def test_store_ends_with_the_items_of_all_messages(spark, tables):
    d = tables["odd"]
    got = {(r.table_name, r.item_key): (r.status, r.value) for r in stream_sync_ranking_store(spark, d).collect()}
    flights = typed_flights(decode_messages(read_table(spark, d, "flight_messages")))
    want = {(r.table_name, r.item_key): ("stored", r.value) for r in IT.all_ranking_items(R.route_carrier_state(flights)).collect()}
    for r in IT.existing_items(read_table(spark, d, "keyed_items"), RANKING_TABLES).collect():
        want.setdefault((r.table_name, r.item_key), ("deleted", None))
    assert got == want


def test_preview_prints_a_few_whole_rows(spark, capfd):
    preview(spark.range(100).select(F.lpad(F.col("id").cast("string"), 60, "x").alias("long")), rows=3)
    shown = capfd.readouterr().out
    assert "x" * 59 + "2" in shown and "x" * 59 + "3" not in shown

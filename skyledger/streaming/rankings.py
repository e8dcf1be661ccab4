"""Streaming rankings.

The running mean of every group is Spark's own streaming aggregate in
complete mode: its state holds one row per group, every message is counted
once across restarts, and each trigger hands the whole aggregate to
``foreachBatch``.  There the groups are ranked (per-group top-k needs a
window, which only a batch frame allows) and the result is written as a new
snapshot, or sent to an external store as puts and deletes.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import items as IT
from skyledger.operators import rankings as R
from skyledger.operators.flights import typed_flights
from skyledger.schema import ORIGIN_CARRIER_TABLE, ORIGIN_DEST_TABLE, ROUTE_CARRIER_TABLE
from skyledger.sinks.external import item_changes, preview, send_changes
from skyledger.sinks.snapshots import SnapshotTable
from skyledger.sources.messages import decode_messages
from skyledger.streaming.runner import drain, start


def flight_stream(messages: DataFrame) -> DataFrame:
    """Typed flights of a message stream, decoded once with the message schema."""
    return typed_flights(decode_messages(messages))


def _running_mean(flights: DataFrame, keys: list[str], measure: str) -> DataFrame:
    return flights.groupBy(*keys).agg(F.avg(measure).alias("avg_delay"))


RANKINGS = {
    # table: (group keys, tie key, measure, item renderer)
    ROUTE_CARRIER_TABLE: (["origin", "dest"], "carrier", "arr_delay", IT.route_carrier_items),
    ORIGIN_CARRIER_TABLE: (["origin"], "carrier", "dep_delay", IT.origin_carrier_items),
    ORIGIN_DEST_TABLE: (["origin"], "dest", "dep_delay", IT.origin_dest_items),
}


def run_ranking_items(spark: SparkSession, messages: DataFrame, table: str, store_root: str, checkpoint: str,
                      k: int = 10, routes=None, origins=None, trigger: dict | None = None, timeout_s=None) -> SnapshotTable:
    """Keep the items of the top-k ranking of ``table`` current as messages arrive.

    ``routes`` or ``origins`` restrict the ranking to watched groups; the
    filter runs before the aggregate, so other groups keep no state.
    """
    group, tie, measure, render = RANKINGS[table]
    flights = flight_stream(messages)
    if routes is not None:
        flights = flights.where(R.route_filter(routes))
    if origins is not None:
        flights = flights.where(F.col("origin").isin(list(origins)))
    agg = _running_mean(flights, group + [tie], measure)
    store = SnapshotTable(spark, store_root, IT.ITEM_SCHEMA)

    def publish(batch: DataFrame, epoch: int) -> None:
        store.write(render(R.rank_within(batch, group, [tie], k)), epoch)

    q = start(agg, checkpoint, output_mode="complete", foreach_batch=publish, trigger=trigger)
    drain(q, timeout_s)
    return store


def run_store_sync(spark: SparkSession, messages: DataFrame, make_client: Callable[[], object], held: DataFrame,
                   sent_root: str, checkpoint: str, k: int = 10, trigger: dict | None = None, timeout_s=None) -> None:
    """Keep the three ranking tables of an external store current as messages arrive.

    Each trigger ranks all groups seen so far and sends only what changed: items that
    are new or have a new value are put, items that left a ranking are deleted.  Before
    anything is sent, the ranked items are kept as a snapshot, and changes are taken
    against the snapshot of the trigger before.  A trigger that runs again after a
    failure thus sends the same changes again.  ``held`` are the store's ranking items
    before the first start.  A refused write ends the run with an error.
    """
    sent = SnapshotTable(spark, sent_root, IT.ITEM_SCHEMA)

    def publish(batch: DataFrame, epoch: int) -> None:
        before = held if sent.newest(epoch) is None else sent.read(epoch)
        sent.write(IT.all_ranking_items(batch, k), epoch)
        send_changes(item_changes(before, sent.read(epoch + 1)), make_client)

    q = start(R.route_carrier_state(flight_stream(messages)), checkpoint, output_mode="complete", foreach_batch=publish, trigger=trigger)
    drain(q, timeout_s)


def run_whole_ranking(spark: SparkSession, messages: DataFrame, kind: str, out_root: str, checkpoint: str,
                      show: bool = True, trigger: dict | None = None, timeout_s=None) -> DataFrame:
    """Keep a whole ranking (``weekday`` or ``carrier``) re-emitted on every trigger.

    Each trigger's complete ranking is written as a snapshot and, when ``show`` is
    set, its first rows are printed.  Returns the last complete output.
    """
    flights = flight_stream(messages)
    key, kind_of_key, k = ("day_of_week", "int", None) if kind == "weekday" else ("carrier", "string", 11)
    agg = _running_mean(flights, [key], "arr_delay")
    out = SnapshotTable(spark, out_root, f"{key} {kind_of_key}, avg_delay double, rank int")

    def emit(batch: DataFrame, epoch: int) -> None:
        out.write(R.rank_within(batch, [], [key], k), epoch)
        if show:
            preview(out.read(epoch + 1).orderBy("rank"))

    q = start(agg, checkpoint, output_mode="complete", foreach_batch=emit, trigger=trigger)
    drain(q, timeout_s)
    return out.read()

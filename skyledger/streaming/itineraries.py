"""Streaming itineraries over all flights seen so far.

A flight that loses to another flight of its own micro-batch can never be a
best leg overall, so each micro-batch is reduced to its best legs (ties kept)
and merged with the best legs of all earlier batches.  The merged best legs
are written as a new snapshot, and the next batch reads only that, so the work per batch is bounded by the
number of best legs (the tied minima of each half-day, route and day), not
by the number of batches or flights seen.  From them the itineraries of the
start dates a batch touched are rebuilt, so a late flight that beats an
earlier best leg replaces every trip built on that leg, whatever the batch
order.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import itineraries as I
from skyledger.operators.items import ITEM_SCHEMA, itinerary_items
from skyledger.sinks.snapshots import SnapshotTable
from skyledger.streaming.rankings import flight_stream
from skyledger.streaming.runner import drain, start

LEG_DDL = ("half string, partition int, offset bigint, origin string, dest string, flight_date date, carrier string, "
           "flight_num string, sched_dep timestamp_ntz, arr_delay double")


def _touched_start_dates(batch_best: DataFrame, gap_days: int) -> DataFrame:
    """Start dates whose trips a batch's best legs can change."""
    first = batch_best.where(F.col("half") == "first").select(F.col("flight_date").alias("start_date"))
    second = batch_best.where(F.col("half") == "second") \
        .select(F.date_sub(F.col("flight_date"), gap_days).alias("start_date"))
    return first.unionByName(second).distinct()


def _for_start_dates(best: DataFrame, dates: DataFrame, gap_days: int) -> DataFrame:
    first = best.where(F.col("half") == "first") \
        .join(dates.select(F.col("start_date").alias("flight_date")), "flight_date", "left_semi")
    second = best.where(F.col("half") == "second").join(
        dates.select(F.date_add(F.col("start_date"), gap_days).alias("flight_date")), "flight_date", "left_semi")
    return first.unionByName(second)


def run_itineraries(spark: SparkSession, messages: DataFrame, work_root: str, checkpoint: str,
                    on_update, trips=None, year: int = 2008, gap_days: int = 2,
                    trigger: dict | None = None, timeout_s=None, allowed_legs: DataFrame | None = None) -> None:
    """Maintain the best legs of all history; call ``on_update(best, start_dates, epoch)``.

    ``best`` are the best legs of all flights so far, ``start_dates`` the days
    whose trips the batch can have changed.  ``trips`` (a list of (x, y, z, day))
    or ``allowed_legs`` (rows of half, route, flight_date) keeps only
    legs that can serve the wanted trips, which also keeps the snapshot small.
    """
    flights = flight_stream(messages)
    kept = SnapshotTable(spark, f"{work_root}/best-legs", LEG_DDL)

    def step(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        legs = I.trips_filter_legs(batch, trips, year, gap_days) if trips is not None else I.halves(batch, year)
        if allowed_legs is not None:
            legs = I.legs_for_requests(legs, allowed_legs)
        batch_best = I.best_legs(legs).select("half", *I.LEG_COLUMNS).persist()
        kept.write(I.best_legs(kept.read(epoch).unionByName(batch_best)), epoch)
        dates = _touched_start_dates(batch_best, gap_days).persist()
        on_update(kept.read(epoch + 1), dates, epoch)
        for df in (dates, batch_best, batch):
            df.unpersist()

    q = start(flights, checkpoint, foreach_batch=step, trigger=trigger)
    drain(q, timeout_s)


def _day(d) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def run_requested_items(spark: SparkSession, messages: DataFrame, trips, store_root: str, work_root: str,
                        checkpoint: str, trigger: dict | None = None, timeout_s=None) -> SnapshotTable:
    """Keep the items of the best itineraries of a few requested trips.

    Only legs that can serve the trips are kept.  Each trigger makes all items anew
    from the best legs so far, so items of trips built on a leg that a late flight
    beat are gone.
    """
    store = SnapshotTable(spark, store_root, ITEM_SCHEMA)
    keys = [f"{x}-{y}-{z}-" + _day(d).strftime("%d-%m-%Y") for x, y, z, d in trips]

    def publish(best: DataFrame, dates: DataFrame, epoch: int) -> None:
        every = I.format_itineraries(I.connect_pairs(best))
        store.write(itinerary_items(every.where(F.col("trip_key").isin(keys))), epoch)

    run_itineraries(spark, messages, work_root, checkpoint, publish, trips=trips,
                    trigger=trigger, timeout_s=timeout_s)
    return store


def run_requested_itineraries(spark: SparkSession, messages: DataFrame, requests: DataFrame, out_root: str,
                              work_root: str, checkpoint: str, trigger: dict | None = None,
                              timeout_s=None) -> SnapshotTable:
    """Keep the best itineraries of every requested trip key.

    Each trigger makes the itineraries of the start dates it touched anew and keeps
    those of all other dates as they were.
    """
    keys = requests.select("trip_key").distinct()
    table = SnapshotTable(spark, out_root, f"{I.ITINERARY_DDL}, start_date date")

    def publish(best: DataFrame, dates: DataFrame, epoch: int) -> None:
        trips = I.format_itineraries(I.connect_pairs(_for_start_dates(best, dates, 2)))
        wanted = I.requested_itineraries(trips, keys) \
            .withColumn("start_date", F.to_date(F.substring("sched_depart_1", 7, 10), "dd/MM/yyyy"))
        table.write(table.read(epoch).join(dates, "start_date", "left_anti").unionByName(wanted), epoch)

    run_itineraries(spark, messages, work_root, checkpoint, publish, trigger=trigger, timeout_s=timeout_s,
                    allowed_legs=I.request_legs(requests))
    return table

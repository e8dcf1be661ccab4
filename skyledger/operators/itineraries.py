"""Best two-leg itineraries X -> Y -> Z.

A first leg leaves in the morning (00:00 to 12:00 inclusive) and a second leg
in the afternoon (12:00 or later) exactly ``gap_days`` calendar days later from
the first leg's destination.  For each route and day only the flights tying
for the lowest arrival delay are kept, so the best trip minimises each leg
independently.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import depart_text, minute_of_day

LEG_COLUMNS = ["partition", "offset", "origin", "dest", "flight_date", "carrier", "flight_num",
               "sched_dep", "arr_delay"]
NOON = 12 * 60


def _leg_fields(flights: DataFrame) -> DataFrame:
    # The leg columns come out of a generator, so the filters below read them
    # as columns; otherwise Spark would inline the date and time parsing into
    # every predicate that mentions them.
    return flights.select(F.inline(F.array(F.struct(*LEG_COLUMNS))))


def _in_year(flights: DataFrame, year: int) -> DataFrame:
    return _leg_fields(flights).where(
        F.col("flight_date").between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31)))
        & F.col("sched_dep").isNotNull()
    )


def first_legs(flights: DataFrame, year: int = 2008, cutoff: int = NOON) -> DataFrame:
    """Flights of the year scheduled to leave from 00:00 to the cutoff, both inclusive."""
    return _in_year(flights, year).where(minute_of_day(F.col("sched_dep")) <= cutoff).select(*LEG_COLUMNS)


def second_legs(flights: DataFrame, year: int = 2008, cutoff: int = NOON) -> DataFrame:
    """Flights of the year scheduled to leave at the cutoff or later."""
    return _in_year(flights, year).where(minute_of_day(F.col("sched_dep")) >= cutoff).select(*LEG_COLUMNS)


def halves(flights: DataFrame, year: int = 2008, cutoff: int = NOON) -> DataFrame:
    """First and second legs in one table, tagged by ``half``; a noon flight is in both.

    One pass over the flights: each flight of the year is exploded into the
    halves it belongs to.
    """
    minute = minute_of_day(F.col("sched_dep"))
    tags = F.filter(
        F.array(F.when(minute <= cutoff, F.lit("first")), F.when(minute >= cutoff, F.lit("second"))),
        lambda t: t.isNotNull(),
    )
    return _in_year(flights, year).select(*LEG_COLUMNS, F.explode(tags).alias("half"))


def min_delay(legs: DataFrame) -> DataFrame:
    """Smallest non-null arrival delay per half, route and day."""
    return legs.groupBy("half", "origin", "dest", "flight_date") \
        .agg(F.min("arr_delay").alias("min_arr_delay"))


GROUP_KEYS = ["half", "origin", "dest", "flight_date"]


def best_legs(legs: DataFrame) -> DataFrame:
    """Legs tying for the lowest arrival delay of their half, route and day.

    The minimum per group is an aggregate, combined map-side, so a route-day
    holding a large share of the rows costs one row per task before the
    shuffle.  The legs are then kept by a semi-join on the group and the
    minimum.  Every tie survives, copies included.  The minima are one row
    per group, so Spark broadcasts them when their measured size allows,
    and otherwise its skew join splits a hot group over several tasks.  A
    window would instead gather a route-day whose flights all tie into
    one task.
    """
    usable = legs.where(F.col("origin").isNotNull() & F.col("dest").isNotNull() & F.col("arr_delay").isNotNull())
    # One shuffle keyed by message id (never skewed) feeds both the minima and
    # the semi-join, so Spark reuses it and the messages are decoded once.  The
    # generator after it keeps the optimiser from moving the semi-join below
    # the shuffle, which would split the two uses apart again.
    shuffled = usable.repartition("partition", "offset")
    spread = shuffled.select(F.inline(F.array(F.struct(*shuffled.columns))))
    minima = spread.groupBy(*GROUP_KEYS).agg(F.min("arr_delay").alias("arr_delay"))
    return spread.join(minima, GROUP_KEYS + ["arr_delay"], "left_semi")


def _side(best: DataFrame, n: int) -> DataFrame:
    side = best.withColumn("half_code", F.when(F.col("half") == "first", 0).otherwise(1)).drop("half")
    return side.select(*[F.col(c).alias(f"{c}_{n}") for c in side.columns])


def connect_pairs(best: DataFrame, gap_days: int = 2) -> DataFrame:
    """Every best first leg with every best second leg leaving its destination
    ``gap_days`` later.

    The hub, the date and the half are all equi-join keys, so the join
    shuffles on (hub, day) and never tests pairs of other days.  Keeping the
    half in the key (first = second - 1) rather than filtering each side
    leaves both sides the same plan, so Spark computes the best legs, and
    decodes their messages, once for both.  Ties multiply.
    """
    a = _side(best, 1)
    b = _side(best, 2)
    pairs = a.join(
        b,
        (F.col("dest_1") == F.col("origin_2"))
        & (F.date_add(F.col("flight_date_1"), gap_days) == F.col("flight_date_2"))
        & ((F.col("half_code_1") + 1) == F.col("half_code_2")),
        "inner",
    )
    return pairs.drop("half_code_1", "half_code_2")


def connect_legs(best: DataFrame, gap_days: int = 2) -> DataFrame:
    """Leg pairs as ids: the two legs, the hub and both dates."""
    return connect_pairs(best, gap_days).select(
        "partition_1", "offset_1", "partition_2", "offset_2",
        F.col("dest_1").alias("hub"),
        F.col("flight_date_1").alias("date_1"),
        F.col("flight_date_2").alias("date_2"),
    )


def trip_key(origin_1, dest_1, dest_2, date_1):
    """'X-Y-Z-dd-MM-yyyy' from the airports and the first leg's date."""
    return F.concat_ws("-", origin_1, dest_1, dest_2, F.date_format(date_1, "dd-MM-yyyy"))


ITINERARY_COLUMNS = [
    "trip_key",
    "partition_1", "offset_1", "origin_1", "dest_1", "flight_1", "sched_depart_1", "arr_delay_1",
    "partition_2", "offset_2", "origin_2", "dest_2", "flight_2", "sched_depart_2", "arr_delay_2",
    "total_arr_delay",
]


ITINERARY_DDL = (
    "trip_key string, partition_1 int, offset_1 bigint, origin_1 string, dest_1 string, flight_1 string, "
    "sched_depart_1 string, arr_delay_1 double, partition_2 int, offset_2 bigint, origin_2 string, "
    "dest_2 string, flight_2 string, sched_depart_2 string, arr_delay_2 double, total_arr_delay double"
)


def format_itineraries(pairs: DataFrame) -> DataFrame:
    """Report columns for connected leg pairs, plus the trip key and total delay."""
    cols = [trip_key(F.col("origin_1"), F.col("dest_1"), F.col("dest_2"), F.col("flight_date_1")).alias("trip_key")]
    for n in (1, 2):
        cols += [
            F.col(f"partition_{n}"), F.col(f"offset_{n}"), F.col(f"origin_{n}"), F.col(f"dest_{n}"),
            F.concat(F.col(f"carrier_{n}"), F.lit(" "), F.col(f"flight_num_{n}")).alias(f"flight_{n}"),
            depart_text(F.col(f"sched_dep_{n}")).alias(f"sched_depart_{n}"),
            F.col(f"arr_delay_{n}"),
        ]
    cols.append((F.col("arr_delay_1") + F.col("arr_delay_2")).alias("total_arr_delay"))
    return pairs.select(*cols)


def best_itineraries(flights: DataFrame, year: int = 2008, gap_days: int = 2, cutoff: int = NOON,
                     requests: DataFrame | None = None) -> DataFrame:
    """Best X -> Y -> Z trips for every start date and airport triple of the year.

    ``cutoff`` is the minute of the day splitting morning first legs from
    afternoon second legs (both inclusive); ``requests``, a table with a
    ``trip_key`` column, keeps only the requested trips.
    """
    best = best_legs(halves(flights, year, cutoff))
    out = format_itineraries(connect_pairs(best, gap_days))
    return out if requests is None else requested_itineraries(out, requests)


def trips_filter_legs(flights: DataFrame, trips, year: int = 2008, gap_days: int = 2) -> DataFrame:
    """Only the legs that can serve the given (x, y, z, day) trips.

    The filters are on the route and day, which are the keys the best legs are
    chosen by, so the best legs of the kept groups are unchanged.
    """
    first_cond = F.lit(False)
    second_cond = F.lit(False)
    for x, y, z, day in trips:
        d = dt.date.fromisoformat(day) if isinstance(day, str) else day
        first_cond = first_cond | ((F.col("origin") == x) & (F.col("dest") == y) & (F.col("flight_date") == F.lit(d)))
        second_cond = second_cond | ((F.col("origin") == y) & (F.col("dest") == z)
                                     & (F.col("flight_date") == F.lit(d + dt.timedelta(days=gap_days))))
    legs = halves(flights, year)
    return legs.where(((F.col("half") == "first") & first_cond) | ((F.col("half") == "second") & second_cond))


def itineraries_for_trips(flights: DataFrame, trips, year: int = 2008, gap_days: int = 2) -> DataFrame:
    """Best itineraries of a few given trips, computed from their legs only."""
    best = best_legs(trips_filter_legs(flights, trips, year, gap_days))
    out = format_itineraries(connect_pairs(best, gap_days))
    keys = [f"{x}-{y}-{z}-" + (dt.date.fromisoformat(d) if isinstance(d, str) else d).strftime("%d-%m-%Y")
            for x, y, z, d in trips]
    return out.where(F.col("trip_key").isin(keys))


def request_legs(requests: DataFrame, gap_days: int = 2) -> DataFrame:
    """The (half, route, flight_date) groups that requested trips can use; route is 'origin-dest'.

    A key is 'X-Y-Z-dd-MM-yyyy'.  The date is the last ten characters and must
    read back exactly.  Before it, the first leg's route is a beginning of the key
    and the second leg's an ending, each cut at one of the dashes, so a code that
    itself holds a dash still finds its legs and a key gives two groups a dash at
    most.  Keys that cannot be a trip key give no rows.
    """
    key = F.col("trip_key")
    day_text = F.substring(key, -10, 10)
    day = F.when(day_text.rlike(r"\A[0-9]{2}-[0-9]{2}-[0-9]{4}\z"), F.try_to_date(day_text, "dd-MM-yyyy"))
    day = F.when(day.isNotNull() & (F.date_format(day, "dd-MM-yyyy") == day_text), day)
    parts = F.split(F.expr("substring(trip_key, 1, length(trip_key) - 11)"), "-", -1)
    k = F.size(parts) - 1

    def leg(half: str, first, count, date):
        return F.struct(F.lit(half).alias("half"), F.array_join(F.slice(parts, first, count), "-").alias("route"), date.alias("flight_date"))

    legs = F.flatten(F.transform(F.sequence(F.lit(2), k), lambda i: F.array(
        leg("first", F.lit(1), i, day), leg("second", i, k + 2 - i, F.date_add(day, gap_days)))))
    valid = (F.length(key) >= 13) & (F.substring(key, -11, 1) == "-") & day.isNotNull() & (k >= 2)
    return requests.select(F.inline(F.when(valid, legs))).distinct()


def legs_for_requests(legs: DataFrame, groups: DataFrame) -> DataFrame:
    """The legs whose (half, route, flight_date) group a request can use."""
    keyed = legs.withColumn("route", F.concat(F.col("origin"), F.lit("-"), F.col("dest")))
    return keyed.join(groups, ["half", "route", "flight_date"], "left_semi").drop("route")


def itineraries_for_requests(flights: DataFrame, requests: DataFrame, year: int = 2008, gap_days: int = 2,
                             cutoff: int = NOON) -> DataFrame:
    """Best itineraries of the requested trip keys, ranking only the legs they can use.

    The legs are first cut to the requested (half, route, day) groups; those
    are the keys the best legs are chosen by, so the best legs of the kept
    groups are unchanged.  The exact key match comes last.
    """
    legs = legs_for_requests(halves(flights, year, cutoff), request_legs(requests, gap_days))
    out = format_itineraries(connect_pairs(best_legs(legs), gap_days))
    return requested_itineraries(out, requests)


def requested_itineraries(itineraries: DataFrame, requests: DataFrame) -> DataFrame:
    """Itineraries whose trip key equals a requested key exactly; each once."""
    keys = requests.select("trip_key").distinct()
    return itineraries.join(keys, "trip_key", "left_semi")


def find_trip(flights: DataFrame, x: str, y: str, z: str, day, year: int = 2008, gap_days: int = 2) -> DataFrame:
    """Best itineraries of one trip: start airport, connection, end airport and start day."""
    return itineraries_for_trips(flights, [(x, y, z, day)], year, gap_days)


def answer_requests(itineraries: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per request: how many best itineraries its key has, and the lowest total delay.

    ``status`` is found, no_trip for a well-formed key without itineraries, or
    bad_key.  A well-formed key is three codes without dashes and a real date.
    """
    found = itineraries.groupBy("trip_key").agg(F.count(F.lit(1)).alias("itineraries"), F.min("total_arr_delay").alias("total_arr_delay"))
    date = F.substring(F.col("trip_key"), -10, 10)
    good = F.col("trip_key").rlike(r"\A[^-]+-[^-]+-[^-]+-[0-9]{2}-[0-9]{2}-[0-9]{4}\z") & (F.date_format(F.try_to_date(date, "dd-MM-yyyy"), "dd-MM-yyyy") == date)
    status = F.when(F.col("itineraries") > 0, "found").when(good, "no_trip").otherwise("bad_key")
    return requests.join(found, "trip_key", "left").select(
        "request_id", "trip_key", status.alias("status"), F.coalesce("itineraries", F.lit(0)).cast("bigint").alias("itineraries"), "total_arr_delay")

"""Typed flight rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import decimal_number, integer_number
from skyledger.functions.times import hhmm_on_date

_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def typed_flights(fields: DataFrame, id_columns=("partition", "offset")) -> DataFrame:
    """Type the twelve flight text fields.

    Text columns are kept exactly as given.  ``flight_date`` is strict
    yyyy-MM-dd; ``sched_dep`` is CRSDepTime on that date as a wall-clock time;
    delays are decimal numbers (empty, NA, NaN or other text give null); the
    other clock fields are integers.
    """
    date = F.when(F.col("FlightDate").rlike(_DATE), F.try_to_date(F.col("FlightDate"), "yyyy-MM-dd"))
    return fields.select(
        *id_columns,
        integer_number(F.col("DayOfWeek")).alias("day_of_week"),
        date.alias("flight_date"),
        F.col("UniqueCarrier").alias("carrier"),
        F.col("FlightNum").alias("flight_num"),
        F.col("Origin").alias("origin"),
        F.col("Dest").alias("dest"),
        hhmm_on_date(date, F.col("CRSDepTime")).alias("sched_dep"),
        integer_number(F.col("DepTime")).alias("dep_hhmm"),
        decimal_number(F.col("DepDelay")).alias("dep_delay"),
        integer_number(F.col("CRSArrTime")).alias("sched_arr_hhmm"),
        integer_number(F.col("ArrTime")).alias("arr_hhmm"),
        decimal_number(F.col("ArrDelay")).alias("arr_delay"),
    )

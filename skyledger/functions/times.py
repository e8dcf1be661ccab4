"""Clock-time parsing and formatting on wall-clock (zone-free) timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hhmm_on_date(date: Column, hhmm: Column) -> Column:
    """Scheduled time ``HHmm`` on a date as a ``timestamp_ntz``.

    The text is left-padded with zeros to four characters (the empty text gives
    0000, longer text gives null).  Hours run 00-23 and minutes 00-59, so 2400 is
    null.  The result is a wall-clock time, never shifted by a time zone.
    """
    padded = F.lpad(hhmm, 4, "0")
    hour = F.substring(padded, 1, 2).cast("int")
    minute = F.substring(padded, 3, 2).cast("int")
    valid = (
        date.isNotNull()
        & (F.length(hhmm) <= 4)
        & padded.rlike(r"\A[0-9]{4}\z")
        & (hour < 24)
        & (minute < 60)
    )
    return F.when(
        valid,
        F.make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date), hour, minute, F.lit(0)),
    )


def minute_of_day(ts: Column) -> Column:
    """Minutes since midnight of a wall-clock timestamp."""
    return F.hour(ts) * 60 + F.minute(ts)


def depart_text(ts: Column) -> Column:
    """A wall-clock departure as 'HH:mm dd/MM/yyyy'."""
    return F.when(
        ts.isNotNull(),
        F.concat(
            F.lpad(F.hour(ts).cast("string"), 2, "0"), F.lit(":"),
            F.lpad(F.minute(ts).cast("string"), 2, "0"), F.lit(" "),
            F.date_format(F.to_date(ts), "dd/MM/yyyy"),
        ),
    )

"""Field lists and schemas shared by every reader and query."""

from pyspark.sql import types as T

# Flight fields in the order of the on-time CSV files.
CSV_FIELDS = [
    "DayOfWeek", "FlightDate", "UniqueCarrier", "FlightNum", "Origin", "Dest",
    "CRSDepTime", "DepTime", "DepDelay", "CRSArrTime", "ArrTime", "ArrDelay",
]

# Flight fields in the order of the topic message schema; FlightNum comes last.
MESSAGE_FIELDS = [
    "DayOfWeek", "FlightDate", "UniqueCarrier", "Origin", "Dest", "CRSDepTime",
    "DepTime", "DepDelay", "CRSArrTime", "ArrTime", "ArrDelay", "FlightNum",
]

MESSAGE_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in MESSAGE_FIELDS])

# Strict JSON: no single quotes, unquoted names, leading zeros or NaN tokens.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowComments": "false",
}

# Columns of a record read from a Kafka-style topic.
TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestamp_type", T.IntegerType(), True),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
])

# Columns of a record read from a sharded byte stream.
SHARD_SCHEMA = T.StructType([
    T.StructField("shard_id", T.StringType(), True),
    T.StructField("sequence_number", T.StringType(), True),
    T.StructField("approximate_arrival", T.TimestampType(), True),
    T.StructField("partition_key", T.StringType(), True),
    T.StructField("data", T.BinaryType(), True),
])

CSV_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("line", T.StringType(), True),
])

# Typed flight columns produced from either input.
TYPED_FLIGHT_COLUMNS = [
    "day_of_week", "flight_date", "carrier", "flight_num", "origin", "dest",
    "sched_dep", "dep_hhmm", "dep_delay", "sched_arr_hhmm", "arr_hhmm", "arr_delay",
]

# Routes, origins and trips the original live job watches.
WATCHED_ROUTES = [("LGA", "BOS"), ("BOS", "LGA"), ("OKC", "DFW"), ("MSP", "ATL")]
WATCHED_ORIGINS = ["SRQ", "CMH", "JFK", "SEA", "BOS"]
WATCHED_TRIPS = [
    ("BOS", "ATL", "LAX", "2008-04-03"),
    ("PHX", "JFK", "MSP", "2008-09-07"),
    ("DFW", "STL", "ORD", "2008-01-24"),
    ("LAX", "MIA", "LAX", "2008-05-16"),
]

# Names of the keyed result tables.
ORIGIN_CARRIER_TABLE = "q2.1.0"
ORIGIN_DEST_TABLE = "q2.2.0"
ROUTE_CARRIER_TABLE = "q2.3.0"
ITINERARY_TABLE = "q3.2"
STREAM_ITEMS_TABLE = "stream-items"
RANKING_TABLES = [ORIGIN_CARRIER_TABLE, ORIGIN_DEST_TABLE, ROUTE_CARRIER_TABLE]

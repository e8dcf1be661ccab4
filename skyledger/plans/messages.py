"""Jobs over the flight topic and the flight CSV files."""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.operators.flights import typed_flights as type_fields
from skyledger.operators.sequence import number_lines
from skyledger.plans.inputs import flights_from_csv
from skyledger.schema import CSV_FIELDS, MESSAGE_SCHEMA, JSON_OPTIONS
from skyledger.sinks.topic import publish_messages, read_progress, read_published, reporting
from skyledger.sources import csv_lines, messages
from skyledger.sources.tables import read_table
from skyledger.storage import fresh_dir, path_exists


def read_flight_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every CSV line with its twelve named fields, headers and bad lines included."""
    return csv_lines.read_flight_csv(read_table(spark, tables_dir, "flight_csv_lines"))


def flight_csv_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV lines quarantined as blank, header, short or long."""
    return csv_lines.csv_rejects(read_table(spark, tables_dir, "flight_csv_lines"))


def encoded_messages(lines: DataFrame) -> DataFrame:
    """Accepted lines as JSON message text; ``seq`` counts the messages by file name, then line number."""
    fields = csv_lines.accepted_csv_fields(lines)
    return number_lines(fields.select("line_id", "file_name", "line_no", messages.message_value(fields).alias("value")))


def encode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message the producer sends for every accepted CSV line."""
    return encoded_messages(read_table(spark, tables_dir, "flight_csv_lines")).select("line_id", "seq", "value")


def json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lines encoded as messages and decoded again by field name."""
    fields = csv_lines.accepted_csv_fields(read_table(spark, tables_dir, "flight_csv_lines"))
    text = messages.message_value(fields)
    decoded = fields.select("line_id", F.from_json(text, MESSAGE_SCHEMA, JSON_OPTIONS).alias("m"))
    return decoded.select("line_id", *[F.col("m")[f].alias(f) for f in CSV_FIELDS])


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic message as the twelve nullable string fields."""
    return messages.decode_messages(read_table(spark, tables_dir, "flight_messages"))


def typed_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed flight rows of every decoded topic message."""
    return type_fields(messages.decode_messages(read_table(spark, tables_dir, "flight_messages")))


def typed_flights_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed flight rows of every accepted CSV line."""
    return flights_from_csv(spark, tables_dir)


def merge_flight_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct flight of the CSV files and the topic once, with how often either holds it."""
    lines = csv_lines.accepted_csv_fields(read_table(spark, tables_dir, "flight_csv_lines"))
    sent = messages.accepted_messages(read_table(spark, tables_dir, "flight_messages"))
    both = lines.select(*CSV_FIELDS, F.lit(1).alias("line"), F.lit(0).alias("message")).unionByName(
        sent.select(*CSV_FIELDS, F.lit(0).alias("line"), F.lit(1).alias("message")))
    return both.groupBy(*CSV_FIELDS).agg(F.sum("line").alias("csv_lines"), F.sum("message").alias("messages"))


def message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic messages that give no usable flight, with the reason."""
    return messages.message_rejects(read_table(spark, tables_dir, "flight_messages"))


def ingest_flight_csv(spark: SparkSession, tables_dir: str, topic_dir: str | None = None,
                      quarantine_dir: str | None = None, progress_dir: str | None = None) -> DataFrame:
    """Producer job: quarantine bad lines and publish one message per accepted line.

    Messages go, without a key, to the topic folder; rejected lines with their
    reason go to the quarantine folder.  While the job sends, it reports every
    10,000th message in the progress folder.  Returns the published messages.
    """
    lines = read_table(spark, tables_dir, "flight_csv_lines")
    topic_dir = topic_dir or fresh_dir(spark, "flight-topic")
    quarantine_dir = quarantine_dir or fresh_dir(spark, "flight-csv-quarantine")
    csv_lines.csv_rejects(lines).write.mode("append").parquet(quarantine_dir)
    publish_messages(reporting(encoded_messages(lines), progress_dir or fresh_dir(spark, "ingest-progress")), topic_dir)
    return read_published(spark, topic_dir).select("line_id", "seq", "value")


def missing_messages(lines: DataFrame, msgs: DataFrame) -> DataFrame:
    """(line_id, value): the messages of accepted lines that the topic lacks.

    A flight of which the topic holds n messages lacks those of all its lines but the
    first n, because lines are sent in the order of their files.
    """
    held = messages.accepted_messages(msgs).groupBy(*CSV_FIELDS).agg(F.count("*").alias("held"))
    fields = csv_lines.accepted_csv_fields(lines)
    order = Window.partitionBy(*CSV_FIELDS).orderBy("file_name", "line_no", "line_id")
    placed = fields.withColumn("place", F.row_number().over(order)).join(held, CSV_FIELDS, "left")
    lacking = placed.where(F.col("place") > F.coalesce("held", F.lit(0)))
    return lacking.select("line_id", messages.message_value(lacking).alias("value"))


def backfill_topic(spark: SparkSession, tables_dir: str, topic_dir: str | None = None) -> DataFrame:
    """After messages were lost: publish the flights of the CSV files that the topic still lacks.

    What an earlier run has put in ``topic_dir`` counts as sent.  Returns the messages of this run.
    """
    topic_dir = topic_dir or fresh_dir(spark, "backfill-topic")
    msgs = read_table(spark, tables_dir, "flight_messages").select("partition", "offset", "value")
    if path_exists(spark, topic_dir):
        sent = read_published(spark, topic_dir).select(F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"), F.col("value").cast("binary"))
        msgs = msgs.unionByName(sent)
    run = uuid.uuid4().hex
    publish_messages(missing_messages(read_table(spark, tables_dir, "flight_csv_lines"), msgs).withColumn("run", F.lit(run)), topic_dir)
    return read_published(spark, topic_dir).where(F.col("run") == run).select("line_id", "value")


def ingest_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports of the producer job: the count, file and line of every 10,000th message."""
    progress_dir = fresh_dir(spark, "ingest-progress")
    ingest_flight_csv(spark, tables_dir, progress_dir=progress_dir)
    return read_progress(spark, progress_dir)


def _csv_fields_sql() -> str:
    from skyledger.schema import CSV_FIELDS as names
    return ", ".join(f"p[{i + 1}] AS {n}" for i, n in enumerate(names))


# DuckDB statement of read_flight_csv over the view flight_csv_lines.
READ_FLIGHT_CSV_SQL = f"""
WITH s AS (
  SELECT line_id, file_name, line_no,
         string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',') AS p
  FROM flight_csv_lines)
SELECT line_id, file_name, line_no, CAST(len(p) AS INTEGER) AS field_count, {_csv_fields_sql()}
FROM s
"""

# DuckDB statement of flight_csv_rejects over the view flight_csv_lines.
FLIGHT_CSV_REJECTS_SQL = """
WITH s AS (
  SELECT line_id, file_name, line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS body
  FROM flight_csv_lines), r AS (
  SELECT *, string_split(body, ',') AS p FROM s)
SELECT line_id, file_name, line_no,
       CASE WHEN regexp_full_match(body, '[ \\t\\n\\r\\f\\v]*') THEN 'blank'
            WHEN p[1] = 'DayOfWeek' THEN 'header'
            WHEN len(p) < 12 THEN 'short'
            ELSE 'long' END AS reason,
       line
FROM r
WHERE regexp_full_match(body, '[ \\t\\n\\r\\f\\v]*') OR p[1] = 'DayOfWeek' OR len(p) <> 12
"""

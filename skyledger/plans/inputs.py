"""Shared first steps of the jobs: the typed flights of the topic, the named
fields of the CSV lines and the decoded shard payloads."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.flights import typed_flights
from skyledger.sources.csv_lines import accepted_csv_fields
from skyledger.sources.messages import decode_messages
from skyledger.sources.shards import decode_shard_payloads
from skyledger.sources.tables import read_table


def flights_from_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed flights of every decoded message of ``flight_messages``."""
    return typed_flights(decode_messages(read_table(spark, tables_dir, "flight_messages")))


def flights_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed flights of the accepted lines of ``flight_csv_lines``, keyed by line id."""
    fields = accepted_csv_fields(read_table(spark, tables_dir, "flight_csv_lines"))
    return typed_flights(fields, id_columns=("line_id",))


def shard_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of ``shard_records`` with its payload decoded as text."""
    return decode_shard_payloads(read_table(spark, tables_dir, "shard_records"))

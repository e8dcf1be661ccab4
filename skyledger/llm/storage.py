"""Intermediate tables of a job, written where every executor can read them."""

from pyspark.sql import DataFrame

from skyledger.storage import fresh_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """The same rows from a Parquet table in the shared work folder: computed once, columns read as needed."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

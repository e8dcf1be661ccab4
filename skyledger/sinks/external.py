"""Keeping the items of an external key-value store current from the executors.

The store's client is made once per partition by a factory that runs on the
executor, and rows go out in batches; nothing is collected on the driver.  A
request that raises, or that returns items the store has refused, fails the
task and in the end the job.  Items are put and deleted by key, so a partition
that is sent again leaves the store as it was.
"""

import json
import time
import uuid
from collections.abc import Callable, Iterable
from itertools import groupby, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _send(rows: Iterable, make_client: Callable[[], object], batch_size: int) -> None:
    client = make_client()
    try:
        for deleted, run in groupby(rows, key=lambda row: "op" in row and row["op"] == "delete"):
            while batch := [{k: v for k, v in row.asDict().items() if k != "op"} for row in islice(run, batch_size)]:
                refused = (client.delete_items if deleted else client.put_items)(batch)
                if refused:
                    raise RuntimeError(f"the store refused {len(refused)} of {len(batch)} items, {refused[0]} among them")
    finally:
        close = getattr(client, "close", None)
        if close is not None:
            close()


def put_partitions(items: DataFrame, make_client: Callable[[], object], batch_size: int = 25) -> None:
    """Send ``items`` rows to ``make_client().put_items(list_of_dicts)`` per partition."""
    items.foreachPartition(lambda rows: _send(rows, make_client, batch_size))


def item_changes(held: DataFrame, current: DataFrame) -> DataFrame:
    """What turns the items ``held`` into ``current``: (table_name, item_key, value, op), op being put or delete."""
    keys = ["table_name", "item_key"]
    old = held.select(*keys, F.col("value").alias("_old"), F.lit(True).alias("_held"))
    new = current.select(*keys, "value", F.lit(True).alias("_current"))
    changed = F.col("_held").isNull() | F.col("_current").isNull() | ~F.col("value").eqNullSafe(F.col("_old"))
    return old.join(new, keys, "full_outer").where(changed).select(*keys, "value", F.when(F.col("_current"), "put").otherwise("delete").alias("op"))


def send_changes(changes: DataFrame, make_client: Callable[[], object], batch_size: int = 25) -> None:
    """Send each row of ``item_changes`` to the client's ``put_items`` or ``delete_items``, deletions last in a partition."""
    changes.sortWithinPartitions(F.desc("op")).foreachPartition(lambda rows: _send(rows, make_client, batch_size))


class FolderStore:
    """An item store in a folder that all executors share, for runs without a network.

    Each request adds one file of JSON lines; the last request for an item decides what
    the store holds.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def _add(self, op: str, items: list[dict]) -> None:
        from pyarrow.fs import FileSystem

        fs, path = FileSystem.from_uri(self.folder)
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{uuid.uuid4().hex}.json") as out:
            out.write("".join(json.dumps({**item, "op": op, "at": time.time_ns()}) + "\n" for item in items).encode())

    def put_items(self, items: list[dict]) -> None:
        self._add("put", items)

    def delete_items(self, items: list[dict]) -> None:
        self._add("delete", items)

    def read(self, spark: SparkSession) -> DataFrame:
        """The items held: (table_name, item_key, value)."""
        requests = spark.read.schema("table_name string, item_key string, value string, op string, at bigint").json(self.folder)
        last = requests.groupBy("table_name", "item_key").agg(F.max_by(F.struct("value", "op"), "at").alias("last"))
        return last.where("last.op = 'put'").select("table_name", "item_key", "last.value")


def preview(df: DataFrame, rows: int = 20) -> None:
    """Print rows untruncated on the driver (a bounded peek, for inspection)."""
    df.show(n=rows, truncate=False)

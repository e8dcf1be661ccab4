"""Result tables that are written whole, again and again.

Each micro-batch, or each run of a batch job, puts its changes over the last
snapshot with plain joins and writes the outcome as a new one.  Readers take
the newest snapshot that Spark has finished.  A micro-batch that runs again
after a failure starts from the snapshot before it, so it gives the same table.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.storage import folder_names, path_exists, remove_own


class SnapshotTable:
    """The snapshots of one table, whose columns are given as DDL, under one folder."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self._made: dict[str, int] = {}

    def newest(self, before: int | None = None) -> str | None:
        """Name of the newest finished snapshot, of those numbered below ``before`` if given."""
        for name in reversed(folder_names(self.spark, self.root)):
            if (before is None or int(name.split("-")[0]) < before) and path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                return name
        return None

    def read(self, before: int | None = None) -> DataFrame:
        """The newest snapshot; no rows if there is none."""
        name = self.newest(before)
        if name is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/{name}")

    def write(self, rows: DataFrame, number: int | None = None) -> None:
        """Write the whole table as snapshot ``number``, by default the next one.

        Of the snapshots that this object has written, only those of the last two
        numbers stay: the newest, and the one it can be made from again.
        """
        if number is None:
            last = self.newest()
            number = int(last.split("-")[0]) + 1 if last else 0
        name = f"{number:012d}-{uuid.uuid4().hex[:8]}"
        rows.select(*self.spark.createDataFrame([], self.schema).columns).write.parquet(f"{self.root}/{name}")
        self._made[name] = number
        for old in [n for n, i in self._made.items() if i < number - 1]:
            remove_own(self.spark, f"{self.root}/{old}")
            del self._made[old]


def put_over(held: DataFrame, changes: DataFrame, keys: list[str], newest: tuple[str, ...] = ()) -> DataFrame:
    """``held`` with ``changes`` put over it: one row a key.

    The row with the greatest ``newest`` columns wins, and a change wins a tie.
    """
    both = held.withColumn("_change", F.lit(0)).unionByName(changes.select(*held.columns).withColumn("_change", F.lit(1)))
    winner = F.max_by(F.struct(*held.columns), F.struct(*newest, "_change"))
    return both.groupBy(*keys).agg(winner.alias("_row")).select("_row.*")

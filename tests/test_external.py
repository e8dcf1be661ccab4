"""Writing items to an external store from the executors."""

import json
import os
import uuid

from skyledger.sinks.external import put_partitions


class FolderClient:
    """A stand-in key-value store client that writes each batch to a file."""

    def __init__(self, folder):
        self.folder = folder

    def put_items(self, items):
        with open(os.path.join(self.folder, uuid.uuid4().hex + ".json"), "w") as f:
            json.dump(items, f)


def test_put_partitions_sends_every_item_in_batches(spark, tmp_path):
    folder = str(tmp_path)
    items = spark.range(0, 103).selectExpr("cast(id as string) as item_key", "cast(id * 2 as string) as value") \
        .repartition(4)
    put_partitions(items, lambda: FolderClient(folder), batch_size=10)
    sent = []
    for name in os.listdir(folder):
        with open(os.path.join(folder, name)) as f:
            batch = json.load(f)
        assert len(batch) <= 10
        sent.extend(batch)
    assert sorted(int(i["item_key"]) for i in sent) == list(range(103))
    assert all(int(i["value"]) == 2 * int(i["item_key"]) for i in sent)

"""Consistent placement of documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized table, and the shards take
turns claiming their next free slot. All end up with almost equally many slots, and when a shard goes or
comes, few slots of the others change hands. Placing a row is one hash and one lookup in the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklift.config import fresh_path

# A prime, and at least a hundred times the number of shards for a balance within one percent.
TABLE_SIZE = 65_537
SHARDS = tuple(f"shard-{k:03d}" for k in range(256))


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot the place in ``shards`` of the shard that claimed it."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct names, at least one and at most one for each slot")
    if size < 2 or any(size % k == 0 for k in range(2, int(size**0.5) + 1)):
        raise ValueError("the table's size must be prime, or some shards can't reach every slot")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    slot = [int.from_bytes(d[:8], "big") % size for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (size - 1) + 1 for d in digests]
    table, free = [-1] * size, size
    while True:
        for k in range(len(shards)):
            while table[slot[k]] >= 0:
                slot[k] = (slot[k] + step[k]) % size
            table[slot[k]] = k
            free -= 1
            if not free:
                return table


def assign_shards(docs: DataFrame, shards: Sequence[str] = SHARDS, id_col: str = "doc_id", text_col: str = "text", size: int = TABLE_SIZE) -> DataFrame:
    """``docs`` with two more columns, ``slot`` and ``shard``, which replace columns of these names.

    Rows with the same id go to the same shard. Rows without an id are placed by their text, so that
    they spread out too. An empty table gives an empty result.
    """
    table = [(slot, shards[k]) for slot, k in enumerate(fill_table(shards, size))]
    table = docs.sparkSession.createDataFrame(table, "slot int, shard string")
    key = F.xxhash64(docs[id_col].cast("string"), F.when(docs[id_col].isNull(), docs[text_col]))
    placed = docs.drop("shard").withColumn("slot", F.pmod(key, F.lit(size)).cast("int"))
    return placed.join(F.broadcast(table), "slot").select(*(c for c in placed.columns if c != "slot"), "slot", "shard")


def write_shards(placed: DataFrame, path: str | None = None) -> str:
    """Write placed documents as one folder for each shard, and return the path; large shards get several files."""
    path = path or fresh_path(placed.sparkSession, "shards")
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return path


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every row of ``documents``."""
    return assign_shards(spark.read.parquet(f"{tables_dir}/documents.parquet")).select("doc_id", "slot", "shard")

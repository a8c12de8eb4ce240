"""An append-only, day-partitioned event table that stores each keyed event once.

Plain Parquet has no MERGE, and a streaming ``foreachBatch`` may run a micro-batch twice after a
failure. The table therefore has two partition levels, ``event_date`` and ``batch_id``: a batch's
rows are written with dynamic partition overwrite into its own ``batch_id`` folders, so a replay
replaces exactly what the failed attempt wrote and nothing else. Each row carries the columns that
rank competing rows of one key (for example publish time and message id).

Before writing, a batch is reduced to its best row per key and compared with the rows already
stored for those keys on the dates the batch touches (partition pruning keeps that scan to those
days). A row that does not beat a stored row is not written, so the stored table normally holds
one row per key. Different versions of a key can still land on different dates; readers therefore
read through ``read``, which keeps the best row per key and makes the result exact whatever the
arrival order or batch boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from .tables import replace_batch

BATCH_COL = "batch_id"
DATE_COL = "event_date"


def _best(rows: DataFrame, key: str, order: list[str], keep: str) -> DataFrame:
    """The best row per non-NULL key: smallest ``order`` for ``first``, greatest for ``latest``."""
    others = [c for c in rows.columns if c not in order and c != key]
    agg = F.min if keep == "first" else F.max
    best = rows.where(F.col(key).isNotNull()).groupBy(key).agg(agg(F.struct(*order, *others)).alias("_r"))
    return best.select(key, *[F.col(f"_r.{c}").alias(c) for c in order + others]).select(*rows.columns)


@dataclass
class KeyedEventTable:
    """A stored event table keyed by ``key``; competing rows ranked by ``order``.

    ``keep='first'`` keeps the smallest ``order``; ``keep='latest'`` the greatest. Rows whose key
    is NULL are all kept.
    """

    path: str
    key: str
    order: list[str]
    keep: str = "first"
    partition_col: str = DATE_COL

    def _stored(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.parquet(self.path)
        except AnalysisException:
            return None

    def merge_batch(self, rows: DataFrame, batch_id: str) -> None:
        """Store one batch of rows (with the partition column); safe to run again for the same
        batch tag."""
        spark = rows.sparkSession
        keyed = rows.where(F.col(self.key).isNotNull())
        keyless = rows.where(F.col(self.key).isNull())
        best = _best(keyed, self.key, self.order, self.keep)
        stored = self._stored(spark)
        if stored is not None:
            part = self.partition_col
            dates = [r[0] for r in keyed.select(part).distinct().collect()]
            ranked = F.struct(*[F.col(c) for c in self.order])
            existing = (
                stored.where(F.col(part).isin(dates) & (F.col(BATCH_COL) != F.lit(batch_id)))
                .select(self.key, ranked.alias("_stored_rank"))
                .groupBy(self.key)
                .agg((F.min if self.keep == "first" else F.max)("_stored_rank").alias("_stored_rank"))
            )
            new_rank = F.struct(*[F.col(c) for c in self.order])
            beats = new_rank < F.col("_stored_rank") if self.keep == "first" else new_rank > F.col("_stored_rank")
            best = (
                best.join(existing, self.key, "left")
                .where(F.col("_stored_rank").isNull() | beats)
                .drop("_stored_rank")
            )
        replace_batch(best.unionByName(keyless), self.path, batch_id, self.partition_col)

    def stored_keys(self, spark: SparkSession, exclude_batch: str | None = None) -> DataFrame | None:
        """The distinct keys stored so far, optionally leaving out one batch's rows."""
        stored = self._stored(spark)
        if stored is None:
            return None
        if exclude_batch is not None:
            stored = stored.where(F.col(BATCH_COL) != F.lit(exclude_batch))
        return stored.select(self.key).where(F.col(self.key).isNotNull()).distinct()

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The stored rows, exactly one per key (the best) plus every keyless row."""
        stored = self._stored(spark)
        if stored is None:
            return None
        stored = stored.drop(BATCH_COL)
        keyed = _best(stored.where(F.col(self.key).isNotNull()), self.key, self.order, self.keep)
        return keyed.unionByName(stored.where(F.col(self.key).isNull()))

"""Order-independent fingerprints of a model's input, for lineage and caching.

Each row is encoded with explicit lengths and a NULL marker (so ``('a', NULL)`` and
``(NULL, 'a')`` differ, and NULL differs from empty text), hashed with SHA-256, and the hashes
are summed per group in four 60-bit slices as exact decimals. Sums do not depend on row order or
partitioning and are combined map-side, while repeating, adding, dropping or changing a row
changes them. The group's fingerprint is the SHA-256 of its row count and the four sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _field(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        text = F.unix_micros(c).cast("string")
    else:
        text = c.cast("string")
    return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("~"))


def row_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """SHA-256 hex of one row's length-prefixed encoding."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [_field(F.col(c), types[c]) for c in columns]
    return F.sha2(F.concat_ws("|", *parts), 256)


def group_fingerprint(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Per group: ``row_count`` and a 64-hex-digit fingerprint of the multiset of its rows."""
    by = list(by)
    digest = row_digest(df, columns)
    slices = [
        F.conv(F.substring(digest, 1 + 15 * i, 15), 16, 10).cast("decimal(20,0)").alias(f"_h{i}")
        for i in range(4)
    ]
    hashed = df.select(*by, *slices)
    summed = hashed.groupBy(*by).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.sum(f"_h{i}").cast("decimal(38,0)").alias(f"_s{i}") for i in range(4)],
    )
    return summed.select(
        *by,
        "row_count",
        F.sha2(
            F.concat_ws(":", F.col("row_count").cast("string"), *[F.col(f"_s{i}").cast("string") for i in range(4)]),
            256,
        ).alias("fingerprint"),
    )

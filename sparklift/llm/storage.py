"""Intermediate tables in the shared folder, and bounded Arrow batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklift.config import fresh_path

# Texts differ in length by factors of thousands, so batches are cut by bytes, not only by rows.
BATCH_BYTES = 8 << 20


def bounded_batches(df: DataFrame) -> DataFrame:
    """``df``, with the session told to hand rows to Python in batches of about 8 MB."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder, and read from there.

    Several passes then read the same rows, and a lost executor costs a re-read, not a recomputation.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame, id_col: str, text_col: str, **more: Column) -> DataFrame:
    """Only what an operator reads, under the names ``id`` and ``text``: other columns can't clash."""
    columns = {"id": docs[id_col], "text": F.coalesce(docs[text_col].cast("string"), F.lit("")), **more}
    return bounded_batches(docs.select(*(column.alias(name) for name, column in columns.items())))

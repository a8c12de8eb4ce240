"""Places and running totals within ordered groups of any size.

Rows are sorted once over all tasks, so a group with a third of all rows lies in many tasks, in order.
What a group holds in one task is a run. Totals are taken within runs, and only the few groups that
are cut between tasks add what their earlier runs hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparklift.config import broadcast_if_small
from sparklift.llm.storage import stored


def sortable(column: Column, nulls_last: bool = False) -> Column:
    """Text that is never null, and in the order of ``column`` with its nulls at one end."""
    return F.coalesce(F.concat(F.lit("1"), column.cast("string")), F.lit("2" if nulls_last else "0"))


def in_order(rows: DataFrame, key: str, *order: Column | str) -> DataFrame:
    """``rows`` stored by ``key`` and ``order``, with ``place`` (from 0) in the key's rows, and their number, ``size``.

    ``row``, ``run`` and ``is_cut`` are for ``running``. ``key`` has no nulls.
    """
    rows = stored(rows, "unordered")  # a sort over many tasks reads its input twice
    rows = stored(rows.orderBy(key, *order).withColumn("row", F.monotonically_increasing_id()), "ordered")
    rows = rows.withColumn("run", F.shiftrightunsigned("row", 33))
    whole = Window.partitionBy(key)
    earlier = F.sum("n").over(whole.orderBy("run").rowsBetween(Window.unboundedPreceding, -1))
    runs = rows.groupBy(key, "run").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    runs = runs.withColumns({"earlier": F.coalesce(earlier, F.lit(0)), "size": F.sum("n").over(whole)})
    runs = runs.select(key, "run", (F.col("first") - F.col("earlier")).alias("start"), "size", (F.col("n") < F.col("size")).alias("is_cut"))
    rows = rows.join(broadcast_if_small(runs), [key, "run"])
    return rows.withColumn("place", F.col("row") - F.col("start")).drop("start")


def running(rows: DataFrame, key: str, totals: dict[str, Column], combine=F.sum, backwards: bool = False) -> DataFrame:
    """``rows`` with each of ``totals`` summed from the start of the key (or back from its end) up to the row itself.

    ``combine`` is ``F.sum`` or ``F.bit_xor``. ``rows`` come from ``in_order``; some may be missing.
    """
    turn = F.desc if backwards else F.asc
    so_far = Window.partitionBy(key, "run").orderBy(turn("row")).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(key).orderBy(turn("run")).rowsBetween(Window.unboundedPreceding, -1)
    # a task's border cuts one group at most, so there are fewer such runs than two for each task of the sort
    runs = rows.where("is_cut").groupBy(key, "run").agg(*(combine(value).alias(name) for name, value in totals.items()))
    runs = runs.select(key, "run", *(combine(name).over(before).alias(f"{name}_before") for name in totals))
    rows = rows.withColumns({name: combine(value).over(so_far) for name, value in totals.items()})
    rows = rows.join(F.broadcast(runs), [key, "run"], "left")
    add = Column.bitwiseXOR if combine is F.bit_xor else Column.__add__
    both = {name: add(F.col(name), F.coalesce(f"{name}_before", F.lit(0))) for name in totals}
    return rows.withColumns(both).drop(*(f"{name}_before" for name in totals))

"""The prefix trie of conversations: which openings are shared, by how many, and what sharing them saves.

A node stands for a distinct sequence of first turns. Each turn is reduced to hashes where it is read, and a
prefix is the exclusive or of the hashes of its turns, each taken with its place, so prefixes of conversations
of any length come from running totals.

Most prefixes belong to one conversation only. A count-min sketch of all prefixes proves it for nearly all of
these: an estimate of one is never too low. Their nodes are complete as they stand and are emitted where they are.
Only prefixes that may be shared are grouped exactly. Then, of the members of each node, all but the smallest
save its tokens; summed from the end of every conversation, these savings add up to those of each subtree.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparklift.config import cut_lineage
from sparklift.llm.ordered import in_order, running
from sparklift.llm.storage import bounded_batches, stored

# Counters for each prefix, and the most in one of the sketch's two rows: 32 MB each. A fuller sketch proves less,
# so that more prefixes are grouped exactly; the result is the same.
COUNTERS_PER_PREFIX, MOST_COUNTERS = 8, 1 << 25
SECTION = 1 << 20
# Nodes with more than this share of all rows are joined by broadcast: there can't be more than 10,000 of them.
MOST_BUSY_NODES = 10_000
ENDS_IN_CHUNK_BITS = 16
NOTHING = hashlib.sha256(b"").hexdigest()
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def places(x: np.ndarray, counters: int) -> tuple[np.ndarray, np.ndarray]:
    """A prefix's counter in each row of the sketch; ``counters`` is a power of two."""
    x = x.view(np.uint64)
    return (x & np.uint64(counters - 1)).astype(np.int64), ((x >> np.uint64(32)) % np.uint64(counters - 1)).astype(np.int64)


def count_prefixes(batches: Iterator[pa.RecordBatch], counters: int) -> Iterator[pa.RecordBatch]:
    """One task's sketch in compressed sections. Counters stop at two: more is not told apart."""
    sketch = np.zeros((2, counters), np.uint8)
    for batch in batches:
        for row, at in zip(sketch, places(batch["x"].to_numpy(), counters), strict=True):
            at, times = np.unique(at, return_counts=True)
            row[at] = np.minimum(row[at] + np.minimum(times, 2), 2)
    yield from _sections({k: part for k, part in enumerate(sketch.reshape(-1, min(SECTION, counters))) if part.any()})


def add_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for section, counts in zip(batch["section"].to_pylist(), batch["counts"].to_pylist(), strict=True):
            part = np.frombuffer(zlib.decompress(counts), np.uint8)
            total[section] = np.minimum(total[section] + part, 2) if section in total else part
    yield from _sections(total)


def _sections(parts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for section, part in parts.items():
        yield pa.RecordBatch.from_pydict({"section": [section], "counts": [zlib.compress(part.tobytes(), 1)]})


def screen(batches: Iterator[pa.RecordBatch], sketch: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Whether each prefix, the one before it, and the conversation's first turn are proven to be of one conversation."""
    names = {"x": "is_single", "before_x": "before_is_single", "opening": "is_alone"}
    for batch in batches:
        flags = {}
        for column, name in names.items():
            known = batch[column].is_valid().to_numpy(zero_copy_only=False)
            first, second = places(batch[column].fill_null(0).to_numpy(), sketch.shape[1])
            flags[name] = known & (np.minimum(sketch[0][first], sketch[1][second]) == 1)
        flags["is_single"] |= flags["is_alone"]
        flags["before_is_single"] |= flags["is_alone"]
        for name, values in flags.items():
            batch = batch.append_column(name, pa.array(values))
        yield batch


def screened(prefixes: DataFrame) -> DataFrame:
    """``prefixes`` with the verdicts of a sketch of them all."""
    most = min(MOST_COUNTERS, 1 << (COUNTERS_PER_PREFIX * prefixes.count() | 1023).bit_length())
    parts = prefixes.select("x").mapInArrow(partial(count_prefixes, counters=most), "section long, counts binary")
    parts = bounded_batches(parts).repartition("section").mapInArrow(add_sketches, "section long, counts binary")
    sketch = np.zeros((2 * most // min(SECTION, most), min(SECTION, most)), np.uint8)
    for row in parts.collect():  # at most 64 sections of 1 MB
        sketch[row.section] = np.frombuffer(zlib.decompress(row.counts), np.uint8)
    flags = "is_single boolean, before_is_single boolean, is_alone boolean"
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in prefixes.schema)
    return stored(prefixes.mapInArrow(partial(screen, sketch=sketch.reshape(2, most)), f"{columns}, {flags}"), "screened-prefixes")


def hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, whose chunks arrive in order; the chunks of one node are never held together."""
    node, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"x": [node[0]], "y": [node[1]], "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        for x, y, ids in zip(*(batch[name].to_pylist() for name in ("x", "y", "ids")), strict=True):
            if (x, y) == node:
                digest.update(b",")
            else:
                if node:
                    yield done()
                node, digest = (x, y), hashlib.sha256()
            digest.update(ids.encode())
    if node:
        yield done()


def ends_digests(members: DataFrame) -> DataFrame:
    """The digest of the ascending, comma-joined ``conv`` ids of each node ``x``, ``y``, however many there are."""
    chunk = F.shiftright("conv", ENDS_IN_CHUNK_BITS)
    chunks = members.groupBy("x", "y", chunk.alias("chunk")).agg(F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))
    ordered = bounded_batches(chunks).repartition("x", "y").sortWithinPartitions("x", "y", "chunk")
    return ordered.mapInArrow(hash_ends, "x long, y long, ends_sha256 string")


def with_nodes(rows: DataFrame, nodes: DataFrame, n_rows: int) -> DataFrame:
    """``rows`` joined with their node by ``x`` and ``y``; no task gets all rows of a node that holds many."""
    busy = F.col("n_convs") * MOST_BUSY_NODES > n_rows
    few, key = F.broadcast(nodes.where(busy)), ["x", "y"]
    rest = rows.join(F.broadcast(nodes.where(busy).select(key)), key, "left_anti")
    return rows.join(few, key).unionByName(rest.join(nodes.where(~busy), key))


def prefixes_of(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """A row for each conversation and number of first turns, with the two halves of the prefix's hash, ``x`` and ``y``."""
    role, text = (F.coalesce(turns[name].cast("string"), F.lit("")) for name in (role_col, text_col))
    rows = turns.where(turns[conv_col].isNotNull()).select(
        turns[conv_col].cast("long").alias("conv"),
        turns[turn_col].alias("turn"),
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(text, role, F.lit(1)).alias("b"),
        F.length(text).cast("long").alias("chars"),
    )
    rows = in_order(rows, "conv", F.asc_nulls_first("turn"), "a", "b").withColumn("depth", F.col("place") + 1)
    own = {"x": F.xxhash64("a", "depth"), "y": F.xxhash64("b", "depth")}
    rows = running(rows.withColumns({f"own_{k}": v for k, v in own.items()}), "conv", {k: F.col(f"own_{k}") for k in own}, F.bit_xor)
    opening = F.first(F.when(F.col("depth") == 1, F.col("x"))).over(Window.partitionBy("conv", "run").orderBy("row"))
    return rows.select(
        "conv",
        "row",
        "run",
        "is_cut",
        "depth",
        "chars",
        "x",
        "y",
        F.col("x").bitwiseXOR(F.col("own_x")).alias("before_x"),
        F.col("y").bitwiseXOR(F.col("own_y")).alias("before_y"),
        (F.col("depth") == F.col("size")).alias("is_last"),
        opening.alias("opening"),
    )


def conversation_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """A row for each distinct sequence of first turns, from the root, which has none.

    Columns: ``conv_id``, the node's smallest member; ``depth``, its number of turns; ``parent_conv_id``, the parent's
    smallest member; ``n_convs``, its members; ``n_children``; ``n_leaves``, the nodes without children in its subtree,
    itself included; ``saved_tokens``, the code points that its subtree saves if equal openings are read once; and
    ``ends_sha256``, a digest of the ids of the conversations that end here.

    Ids are integers. Turns are taken in the order of ``turn_col``, nulls first. Turns at the same place are all read, in
    an order that depends on their role and text only. A null role or text counts as empty, and turns without a conversation id
    are left out. ``conversations`` may list all ids, in a column named ``conv_col``, to count those without turns.
    Other columns are ignored. Without any conversation, there is no node.
    """
    rows = screened(stored(prefixes_of(turns, conv_col, turn_col, role_col, text_col), "prefixes"))
    rows = rows.withColumns({"before_is_root": F.col("depth") == 1})
    everyone = rows.where("before_is_root").select("conv")
    silent = None
    if conversations is not None:
        silent = conversations.select(conversations[conv_col].cast("long").alias("conv")).where("conv IS NOT NULL").distinct()
        silent = cut_lineage(silent.join(everyone, "conv", "left_anti"))
        everyone = everyone.unionByName(silent)
    first, n_convs = everyone.agg(F.min("conv"), F.count("*")).first()

    single = rows.where("is_single")
    shared = rows.where("NOT is_single")
    of_node = {"conv_id": F.min("conv"), "n_convs": F.count("*"), "n_ends": F.count_if("is_last"), "depth": F.min("depth"), "token_chars": F.min("chars")}
    kept = ("before_x", "before_y", "before_is_root", "before_is_single")
    nodes = cut_lineage(shared.groupBy("x", "y").agg(*(v.alias(k) for k, v in of_node.items()), *(F.max(k).alias(k) for k in kept)))
    n_rows = nodes.agg(F.coalesce(F.sum("n_convs"), F.lit(0))).first()[0]

    # every leaf is counted by its smallest member, and every other member of a node saves the node's last turn
    weighed = with_nodes(shared, nodes.select("x", "y", "conv_id", "n_convs", "n_ends"), n_rows)
    is_first = F.col("conv") == F.col("conv_id")
    leaf, saved = (is_first & (F.col("n_ends") == F.col("n_convs"))).cast("long"), F.when(is_first, 0).otherwise(F.col("chars"))
    columns = ["conv", "row", "run", "is_cut", "x", "y", "is_single"]
    weighed = weighed.select(*columns, leaf.alias("leaf"), saved.alias("saved"))
    tails = single.where("is_last AND NOT is_alone").select(*columns, F.lit(1).cast("long").alias("leaf"), F.lit(0).cast("long").alias("saved"))
    summed = running(weighed.unionByName(tails), "conv", {"n_leaves": F.col("leaf"), "saved_tokens": F.col("saved")}, backwards=True)
    summed = summed.where("NOT is_single").groupBy("x", "y").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))

    hanging = "NOT before_is_root AND NOT before_is_single"
    parent = [F.col("before_x").alias("x"), F.col("before_y").alias("y")]
    children = nodes.where(hanging).select(*parent).unionByName(single.where(hanging).select(*parent)).groupBy("x", "y").agg(F.count("*").alias("n_shared_children"))
    ends = ends_digests(shared.where("is_last").select("x", "y", "conv"))
    known = nodes.join(summed, ["x", "y"]).join(children, ["x", "y"], "left").join(ends, ["x", "y"], "left")
    known = known.select(
        "conv_id",
        "depth",
        *kept,
        "n_convs",
        F.coalesce("n_shared_children", F.lit(0)).alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"),
    )
    alone = single.select(
        F.col("conv").alias("conv_id"),
        "depth",
        *kept,
        F.lit(1).cast("long").alias("n_convs"),
        (~F.col("is_last")).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"),
        F.when(F.col("is_last"), F.sha2(F.col("conv").cast("string"), 256)).otherwise(F.lit(NOTHING)).alias("ends_sha256"),
    )
    below = known.unionByName(alone)
    parents = nodes.select("x", "y", F.col("conv_id").alias("parent_conv_id"), "n_convs")
    to_parent = below.where(hanging).withColumns({"x": F.col("before_x"), "y": F.col("before_y"), "n": F.col("n_convs")}).drop("n_convs")
    found = with_nodes(to_parent, parents, n_rows).drop("n_convs").withColumnRenamed("n", "n_convs")
    plain = below.where(f"NOT ({hanging})").withColumn("parent_conv_id", F.when(F.col("before_is_root"), first).otherwise(F.col("conv_id")))
    below = stored(plain.select(COLUMNS).unionByName(found.select(COLUMNS)), "trie-nodes")

    tops = below.where("depth = 1").agg(F.count("*"), F.sum("n_leaves"), F.sum("saved_tokens")).first()
    ends = ends_digests(silent.select(F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"), "conv")).first() if silent else None
    root = (first, 0, None, n_convs, tops[0], tops[1] or 1, tops[2] or 0, ends.ends_sha256 if ends else NOTHING)
    return below.unionByName(turns.sparkSession.createDataFrame([root] if n_convs else [], below.schema))

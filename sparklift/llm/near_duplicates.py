"""Near-duplicate documents by b-bit MinHash.

A document is its set of distinct five-word shingles, and two documents are linked when their sets
have a Jaccard similarity of 0.75 or more. The work runs in narrowing steps:

1. *Sketch.* Each document gets 128 minima. Four neighbouring minima make a band key (32 bands);
   the lowest two bits of every minimum are packed into four 64-bit integers. Documents with equal
   sets collapse into one representative.
2. *Candidates.* Representatives with an equal band key are compared by the packed bits alone. As
   unequal minima agree in two bits a quarter of the time, a similarity of s shows as a share
   1/4 + 3/4 s of equal bit pairs. Pairs within 4.5 standard deviations of 0.75 count as
   candidates; connected candidates form a group.
3. *Confirmation.* Inside each group the full shingle sets are intersected, all at once as a matrix
   product, and only confirmed links remain. Their connected components are the result.

A pair at exactly 0.75 shares no band with a probability of 5 in a million. Steps 2 and 3 emit a
spanning forest of the links in a group, never its pairs, and a group of any size is dealt out
in slices so that no task holds more than two slices.

Slices of a large group would all have to meet each other, which moves every text as often as there
are slices. So each slice is confirmed by itself first, then one text of each set found so far is
compared with the others of its group. Only texts of sets that are still apart then meet. A large
group of near copies is one set by that time, and its texts have moved once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklift.config import broadcast_if_small, cut_lineage
from sparklift.llm.storage import bounded_batches, id_and_text, stored
from sparklift.llm.words import distinct, hashed_words, mix, shingles
from sparklift.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS, ROWS = 32, 4
MINIMA = BANDS * ROWS
_RNG = np.random.default_rng(75)
_FLIP = _RNG.integers(0, 1 << 32, MINIMA, dtype=np.uint32)
_FACTOR = _RNG.integers(0, 1 << 31, MINIMA).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_BAND_SALT = _RNG.integers(0, 1 << 63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PAIR_LOW_BITS = np.uint64(0x5555555555555555)
_SHARE = 0.25 + 0.75 * SIMILARITY_PERCENT / 100
LEAST_EQUAL = int(MINIMA * (_SHARE - 4.5 * (_SHARE * (1 - _SHARE) / MINIMA) ** 0.5))

SKETCHES_IN_SLICE = 4096
TEXTS_IN_SLICE, SHINGLES_IN_SLICE = 256, 250_000


def minima(sets: np.ndarray, at: np.ndarray, functions: int = MINIMA) -> np.ndarray:
    """The smallest value of each set under each hash function, one row per set (ones if empty)."""
    out = np.full((len(at) - 1, functions), 0xFFFFFFFF, np.uint32)
    high, low = (sets >> np.uint64(32)).astype(np.uint32), 0
    while low < len(at) - 1:
        end = max(low + 1, int(np.searchsorted(at, at[low] + 50_000, "right")) - 1)
        part, filled = high[at[low] : at[end]], np.diff(at[low : end + 1]) > 0
        if filled.any():
            starts = (at[low:end] - at[low])[filled]
            for k in range(functions):
                out[low:end, k][filled] = np.minimum.reduceat((part ^ _FLIP[k]) * _FACTOR[k], starts)
        low = end
    return out


def pack_low_bits(least: np.ndarray) -> np.ndarray:
    """The lowest two bits of each minimum, 32 of them to a 64-bit integer."""
    bits = (least & np.uint32(3)).astype(np.uint64).reshape(len(least), MINIMA // 32, 32)
    return (bits << (np.arange(32, dtype=np.uint64) * np.uint64(2))).sum(axis=2, dtype=np.uint64)


def equal_pairs(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """How many of the packed bit pairs of ``one`` are equal in each row of ``many``."""
    differ = one ^ many
    differ = (differ | (differ >> np.uint64(1))) & _PAIR_LOW_BITS
    return MINIMA - np.bitwise_count(differ).sum(axis=-1, dtype=np.int64)


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets, at = distinct(*shingles(*hashed_words(batch["text"]), SHINGLE_WORDS))
        least = minima(sets, at)
        bands = mix((least.reshape(-1, BANDS, ROWS).astype(np.uint64) * _BAND_SALT).sum(axis=2, dtype=np.uint64))
        sums = [np.append(0, np.cumsum(mix(sets ^ np.uint64(salt)), dtype=np.uint64)) for salt in (1, 2)]
        columns = {
            "id": batch["id"],
            "n_shingles": np.diff(at),
            "set_a": (sums[0][at[1:]] - sums[0][at[:-1]]).view(np.int64),
            "set_b": (sums[1][at[1:]] - sums[1][at[:-1]]).view(np.int64),
            "bits": _lists(pack_low_bits(least)),
            "bands": _lists(bands),
        }
        yield pa.RecordBatch.from_pydict(columns)


def _lists(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.view(np.int64).ravel()))


def forest(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The first item from which each of ``n`` items can be reached; ``near`` picks an item's neighbours."""
    root, left = np.arange(n), np.arange(n)
    while len(left):
        start, queue, left = left[0], [left[0]], left[1:]
        while queue and len(left):
            close = near(queue.pop(), left)
            found, left = left[close], left[~close]
            root[found] = start
            queue.extend(found)
    return root


def _edges(ids: pa.Array, root: np.ndarray) -> pa.RecordBatch:
    tied = np.flatnonzero(root != np.arange(len(root)))
    return pa.RecordBatch.from_pydict({"a": ids.take(pa.array(tied)), "b": ids.take(pa.array(root[tied]))})


def link_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A spanning forest of the candidate pairs among the members of each row."""
    for batch in batches:
        for members in batch["members"]:
            members = members.values
            bits = members.field("bits").flatten().to_numpy().view(np.uint64).reshape(len(members), -1)
            yield _edges(members.field("id"), forest(len(bits), lambda i, left: equal_pairs(bits[i], bits[left]) >= LEAST_EQUAL))


def similar_sets(sets: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which of the sets are similar: their exact intersections are a product of 0/1 matrices."""
    sizes, owner = np.diff(at), np.repeat(np.arange(len(at) - 1), np.diff(at))
    _, column, holders = np.unique(sets, return_inverse=True, return_counts=True)
    shared = holders[column] > 1
    column = np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[shared][order]
    common = np.zeros((len(sizes), len(sizes)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        low, high = np.searchsorted(column, (first, first + 4096))
        table = np.zeros((len(sizes), 4096), np.float32)
        table[owner[low:high], column[low:high] - first] = 1
        common += table @ table.T
    return (100 + SIMILARITY_PERCENT) * common.astype(np.int64) >= SIMILARITY_PERCENT * np.maximum(1, sizes[:, None] + sizes)


def link_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A spanning forest of the confirmed links among the members of each row."""
    for batch in batches:
        for members in batch["members"]:
            members = members.values
            linked = similar_sets(*distinct(*shingles(*hashed_words(members.field("text")), SHINGLE_WORDS)))
            yield _edges(members.field("id"), forest(len(linked), lambda i, left: linked[i][left]))


def in_cells(rows: DataFrame, group: str, slices: Column) -> DataFrame:
    """Gather the rows of each group so that every two of them meet in at least one row of the result.

    A group is dealt into ``slices`` parts by id, and each pair of parts is gathered in a cell of its own.
    """
    part = F.pmod(F.xxhash64("id"), F.col("_slices"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_slices") - 1))
    rows = rows.withColumn("_slices", slices.cast("long")).withColumn("_other", other)
    members = F.struct(*(name for name in rows.columns if name not in (group, "_slices", "_other")))
    return (
        rows.withColumns({"_low": F.least(part, "_other"), "_high": F.greatest(part, "_other")})
        .groupBy(group, "_low", "_high")
        .agg(F.collect_list(members).alias("members"))
        .where(F.size("members") > 1)
    )


def by_id(cells: DataFrame) -> DataFrame:
    """Only ``members``, smallest id first: cells that share a set then tie it to the same document."""
    return cells.select(F.sort_array("members").alias("members"))


def count_slices(texts: DataFrame, *by: str) -> DataFrame:
    """How many slices the texts of each group fill, as ``slices``."""
    filled = F.greatest(F.count("*") / TEXTS_IN_SLICE, F.sum("n_shingles") / SHINGLES_IN_SLICE)
    return texts.groupBy(*by).agg(F.ceil(filled).alias("slices"))


def confirmed(cells: DataFrame, edge: str) -> DataFrame:
    """The confirmed links within each row's ``members``, stored."""
    return cut_lineage(by_id(bounded_batches(cells)).mapInArrow(link_texts, edge))


def in_sets(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes`` with the set that links have put each in so far, as ``set``."""
    sets = connected_components(edges).select(F.col("node").alias("id"), F.col("root").alias("set"))
    return nodes.join(sets, "id", "left").withColumn("set", F.coalesce("set", "id"))


def in_cells_between_sets(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Gather texts so that every two of a group that are in different sets meet in a row of the result.

    A set of more than one slice has slices of its own, which needn't meet each other. Smaller sets
    share the remaining slices. A group that is a single large set gives no row.
    """
    large = count_slices(nodes, "root", "set").where("slices > 1").select("root", "set", F.col("set").alias("owner"))
    nodes = nodes.join(large, ["root", "set"], "left")
    slices = count_slices(nodes, "root", "owner")
    every = slices.groupBy("root").agg(F.collect_list(F.struct("owner", "slices")).alias("owners"))
    every = every.where("size(owners) > 1 OR owners[0].owner IS NULL")
    nodes = nodes.join(every, "root").select("id", "owner", "owners")

    def slices_of(owner: Column) -> Column:
        return F.transform(F.sequence(F.lit(1).cast("long"), owner.slices), lambda k: F.struct(owner.owner.alias("owner"), k.alias("slice")))

    own = F.filter("owners", lambda x: x.owner.eqNullSafe(F.col("owner")))[0]
    others = F.filter("owners", lambda x: x.owner.isNull() | ~x.owner.eqNullSafe(F.col("owner")))
    mine = F.struct("owner", (F.pmod(F.xxhash64("id"), own.slices) + 1).alias("slice"))
    met = texts.join(broadcast_if_small(nodes), "id").select(
        "root", "id", "text", mine.alias("mine"), F.explode(F.flatten(F.transform(others, slices_of))).alias("other")
    )
    return (
        met.groupBy("root", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"))
        .agg(F.collect_list(F.struct("id", "text")).alias("members"))
        .where(F.size("members") > 1)
    )


def confirm_links(nodes: DataFrame, rows: DataFrame, edge: str) -> DataFrame:
    """Links that connect all similar texts of each candidate group.

    ``nodes`` has the ``id``, group (``root``) and ``n_shingles`` of every candidate.
    """
    nodes = cut_lineage(nodes.join(count_slices(nodes, "root"), "root"))
    texts = stored(rows.join(broadcast_if_small(nodes.drop("n_shingles")), "id").select("root", "id", "text", "slices"), "candidate-texts")
    slices = texts.groupBy("root", F.pmod(F.xxhash64("id"), F.col("slices"))).agg(F.collect_list(F.struct("id", "text")).alias("members"))
    edges = confirmed(slices.where(F.size("members") > 1), edge)

    nodes, texts = nodes.where("slices > 1").drop("slices"), texts.where("slices > 1").drop("slices")
    if nodes.isEmpty():
        return edges
    firsts = in_sets(nodes, edges).where("id = set")
    firsts = firsts.join(count_slices(firsts, "root"), "root").select("id", "slices")
    firsts = in_cells(texts.join(broadcast_if_small(firsts), "id"), "root", F.col("slices"))
    edges = edges.unionByName(confirmed(firsts, edge))
    return edges.unionByName(confirmed(in_cells_between_sets(cut_lineage(in_sets(nodes, edges)), texts), edge))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's group of near duplicates: columns ``id_col``, ``n_shingles``, ``component_id``, ``kept``.

    ``component_id`` is the smallest id reachable over links, and ``kept`` marks the document that has
    it. A null or empty text, or one of white space only, has no shingles and no links. Rows that
    repeat an id are one document with several texts. A row without an id is returned unlinked, with
    a null component, and kept. Other columns are ignored; an empty table gives an empty result.
    """
    rows = id_and_text(docs, id_col, text_col)
    id_type = rows.schema["id"].dataType.simpleString()
    edge = f"a {id_type}, b {id_type}"
    sketches = stored(
        rows.mapInArrow(
            sketch, f"id {id_type}, n_shingles long, set_a long, set_b long, bits array<long>, bands array<long>"
        ),
        "sketches",
    )
    same = ["n_shingles", "set_a", "set_b"]
    named = sketches.where("id IS NOT NULL AND n_shingles > 0")
    firsts = cut_lineage(named.groupBy(*same).agg(F.min("id").alias("first"), F.min_by("bits", "id").alias("bits"), F.min_by("bands", "id").alias("bands")))

    banded = firsts.select(F.col("first").alias("id"), F.posexplode("bands").alias("band", "key"))
    keys = banded.select("id", F.xxhash64("band", "key").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    candidates = keys.join(shared, "key").join(firsts.select(F.col("first").alias("id"), "bits"), "id")
    cells = in_cells(candidates.select("key", "id", "bits", "size"), "key", F.ceil(F.col("size") / SKETCHES_IN_SLICE))
    groups = connected_components(by_id(cells).mapInArrow(link_sketches, edge))

    lengths = firsts.groupBy(F.col("first").alias("id")).agg(F.sum("n_shingles").alias("n_shingles"))
    nodes = groups.select(F.col("node").alias("id"), "root").join(lengths, "id")
    linked = connected_components(confirm_links(nodes, rows, edge))

    roots = firsts.join(linked, F.col("first") == F.col("node"), "left")
    roots = roots.select(*same, F.coalesce("root", "first").alias("component_id"))
    out = sketches.select("id", *same).join(roots, same, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    component = F.when(F.col("id").isNotNull(), component)
    return out.select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))

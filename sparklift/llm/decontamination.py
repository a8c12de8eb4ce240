"""Find the documents that contain benchmark items, however long the documents are.

A document contains an item when it has at least 75 % of the item's distinct five-word shingles, or, for an
item of fewer words, the item's words in a row. A MinHash sketch of a whole long document says nothing about a
short passage in it, so sizes are matched first. Items are parted into size classes (up to 8 shingles, up to 16,
and so on), and for each class but the first the documents are searched in overlapping windows of twice that size,
so that any passage as long as an item lies whole in one window. Item and window then have a Jaccard similarity of at
least 0.17, and share one of 64 minima but for 6 cases in a million. Minima say too little about the few shingles of the
first class, so these are looked up as they are. Each document and item that meet are compared by their exact
shingle sets.

Minima of small windows are combined into those of larger ones, so every shingle is hashed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklift.llm.mixture import word_count
from sparklift.llm.near_duplicates import minima
from sparklift.llm.storage import id_and_text
from sparklift.llm.words import distinct, hashed_words, runs, shingles

SHINGLE_WORDS = 5
CONTAINED_PERCENT = 75
FUNCTIONS = 64
SMALLEST_CLASS = 8
# The items sent to every task at a time; a larger benchmark takes several passes over the documents.
ITEMS_IN_PASS, BYTES_IN_PASS = 20_000, 32 << 20


class Items:
    """Benchmark items as shingle sets, with the minima of each size class ready for lookup."""

    def __init__(self, texts: list[str]):
        words, word_at = hashed_words(pa.array(texts, pa.string()))
        n_words = np.diff(word_at)
        sets, at = distinct(*shingles(words, word_at, SHINGLE_WORDS))
        self.sets = np.split(sets, at[1:-1])
        least, sizes = minima(sets, at, FUNCTIONS), np.diff(at)
        # an item of fewer words is one shingle, the hash of its words in a row
        self.phrases = {n: self._by_hash(np.flatnonzero(n_words == n)) for n in range(1, SHINGLE_WORDS) if (n_words == n).any()}
        self.short = self._by_hash(np.flatnonzero((n_words >= SHINGLE_WORDS) & (sizes <= SMALLEST_CLASS)))
        self.classes = []
        low, high = SMALLEST_CLASS, 2 * SMALLEST_CLASS
        while low < sizes.max(initial=0):
            items = np.flatnonzero((sizes > low) & (sizes <= high))
            order = np.argsort(least[items], axis=0)
            self.classes.append((items[order], np.take_along_axis(least[items], order, axis=0)))
            low, high = high, 2 * high

    def _by_hash(self, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shingles in order, and their items: of each item so many that a document which contains it has one of them."""
        spare = [len(self.sets[k]) * (100 - CONTAINED_PERCENT) // 100 for k in items]
        hashes = np.concatenate([np.zeros(0, np.uint64), *(self.sets[k][: n + 1] for k, n in zip(items, spare, strict=True))])
        order = np.argsort(hashes)
        return hashes[order], np.repeat(items, np.array(spare, np.int64) + 1)[order]


def lookup(values: np.ndarray, hashes: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``values`` of each of the sorted ``hashes``, and the items that those belong to."""
    common = np.zeros(1 << 16, bool)
    common[hashes >> np.uint64(48)] = True
    maybe = np.flatnonzero(common[values >> np.uint64(48)])
    first, end = (np.searchsorted(hashes, values[maybe], side) for side in ("left", "right"))
    times = end - first
    offset = np.repeat(first - np.append(0, np.cumsum(times))[:-1], times)
    return np.repeat(maybe, times), items[offset + np.arange(len(offset))]


def meetings(windows: np.ndarray, items: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The windows and items that share a minimum, as two columns of numbers."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    common = np.zeros(1 << 16, bool)
    for k in range(FUNCTIONS if len(items) else 0):
        common[:] = False
        common[least[:, k] >> np.uint32(16)] = True
        maybe = np.flatnonzero(common[windows[:, k] >> np.uint32(16)])
        first, end = (np.searchsorted(least[:, k], windows[maybe, k], side) for side in ("left", "right"))
        times = end - first
        offset = np.repeat(first - np.append(0, np.cumsum(times))[:-1], times)
        found.append((np.repeat(maybe, times), items[offset + np.arange(len(offset)), k]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def search(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    """Each document with the places of the items that it contains."""
    for batch in batches:
        words, word_at = hashed_words(batch["text"])
        values, at = shingles(words, word_at, SHINGLE_WORDS)
        phrases = [np.zeros(0, np.int64)]
        for size, known in items.phrases.items():
            place, item = lookup(runs(words, size), *known)
            doc = np.searchsorted(word_at, place, "right") - 1
            whole = place + size <= word_at[doc + 1]
            phrases.append((doc * len(items.sets) + item)[whole])
        place, item = lookup(values, *items.short)
        candidates = [(np.searchsorted(at, place, "right") - 1) * len(items.sets) + item]
        least, starts = None, at
        for members, known in items.classes:
            # the blocks of each document, made from two of the last size
            step = 2 * SMALLEST_CLASS if least is None else 2
            counts = -(-np.diff(starts) // step)
            ends = np.append(0, np.cumsum(counts))
            owner = np.repeat(np.arange(len(counts)), counts)
            cuts = starts[owner] + step * (np.arange(ends[-1]) - ends[owner])
            if least is None:
                least = minima(values, np.append(cuts, len(values)), FUNCTIONS)
            elif len(cuts):
                least = np.minimum.reduceat(least, cuts, axis=0)
            starts = ends
            windows = least.copy()
            neighbours = np.flatnonzero(owner[:-1] == owner[1:])
            windows[neighbours] = np.minimum(least[neighbours], least[neighbours + 1])
            window, item = meetings(windows, members, known)
            candidates.append(owner[window] * len(items.sets) + item)
        pairs = np.unique(np.concatenate(candidates))
        docs, places = np.divmod(pairs, max(1, len(items.sets)))
        shared = np.zeros(len(pairs), np.int64)
        last, whole = -1, None
        for k, (doc, place) in enumerate(zip(docs.tolist(), places.tolist(), strict=True)):
            if doc != last:
                last, whole = doc, np.unique(values[at[doc] : at[doc + 1]])
            shared[k] = np.isin(items.sets[place], whole, assume_unique=True).sum()
        sizes = np.array([len(items.sets[place]) for place in places], np.int64)
        contained = 100 * shared >= CONTAINED_PERCENT * sizes
        phrase_docs, phrase_places = np.divmod(np.unique(np.concatenate(phrases)), max(1, len(items.sets)))
        ones = np.ones(len(phrase_docs), np.int64)
        yield pa.RecordBatch.from_pydict(
            {
                "id": batch["id"].take(pa.array(np.append(docs[contained], phrase_docs))),
                "place": np.append(places[contained], phrase_places),
                "n_shared": np.append(shared[contained], ones),
                "n_shingles": np.append(sizes[contained], ones),
            }
        )


def contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    least_words: int = 1,
) -> DataFrame:
    """One row for each document and benchmark item that it contains.

    Returns ``id_col``, ``item_id_col``, ``n_shared`` and ``n_shingles`` (of the item), and ``containment``,
    their ratio. An item of one to four words counts as one shingle and is found wherever these words stand in a row;
    ``least_words`` leaves out shorter items, which can be everyday phrases. Null and empty texts contain nothing and are nowhere. Repeated rows on either side are
    reported each time. Other columns are ignored; an empty table on either side gives an empty result.
    """
    rows = id_and_text(docs, id_col, text_col)
    items = id_and_text(benchmark, item_id_col, item_text_col).where(word_count(F.col("text")) >= least_words)
    count, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    passes = max(1, -(-count // ITEMS_IN_PASS), -(-size // BYTES_IN_PASS))
    types = {name: frame.schema["id"].dataType.simpleString() for name, frame in (("doc", rows), ("item", items))}
    found = []
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k).collect()
        names = rows.sparkSession.createDataFrame([(place, row["id"]) for place, row in enumerate(part)], f"place long, item {types['item']}")
        matches = rows.mapInArrow(
            partial(search, items=Items([row["text"] for row in part])),
            f"id {types['doc']}, place long, n_shared long, n_shingles long",
        )
        found.append(matches.join(F.broadcast(names), "place"))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result.select(
        F.col("id").alias(id_col),
        F.col("item").alias(item_id_col),
        "n_shared",
        "n_shingles",
        (F.col("n_shared") / F.col("n_shingles")).alias("containment"),
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ``documents`` contain which ``benchmark`` items, over both whole tables."""
    tables = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return contained_items(*tables)

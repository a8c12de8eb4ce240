"""A text-quality classifier: logistic regression over hashed word n-grams, learned by FTRL-proximal.

Features are single tokens and pairs of neighbours, hashed to 2**20 places; a token is a run of letters
and digits or of one punctuation mark, and a token that repeats the one before counts as a repeat mark,
whatever it says. A text's features add up to one, so its length doesn't matter. Follow-the-regularised-leader
updates keep a sum of gradients and of their squares for each feature, and hold weak features at
exactly zero.

The model is fitted in one task on a bounded sample of labelled texts (``SAMPLE``); scoring is a sparse
dot product with the weights, which every task receives (4 MB).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklift.llm.storage import bounded_batches, id_and_text
from sparklift.llm.words import CASED, WORDS_AND_MARKS, hashed_words, mix

PLACES_BITS = 20
REPEAT, PAIRING = np.uint64(0x524550454154), np.uint64(0xD1342543DE82EF95)
SAMPLE = 8_000
EPOCHS, ALPHA, BETA, L1, L2 = 3, 2.0, 1.0, 0.002, 0.0
SCALE = 30.0  # features add up to this, so that weights stay near one
THRESHOLD = 0.3


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The places of all n-grams of each text, repeats included, and where each text's start.

    Each text also has one n-gram that all share, which stands for the intercept.
    """
    tokens, at = hashed_words(texts, WORDS_AND_MARKS, CASED)
    is_first = np.zeros(len(tokens) + 1, bool)
    is_first[at] = True
    again = np.append(False, tokens[1:] == tokens[:-1])[: len(tokens)] & ~is_first[:-1]
    marked = np.where(again, REPEAT, tokens)
    before = np.where(is_first[:-1], np.uint64(0), np.append(np.uint64(0), marked[:-1])[: len(tokens)])
    grams = np.column_stack([mix(marked), mix(before * PAIRING + marked)]).ravel()
    return (grams >> np.uint64(64 - PLACES_BITS)).astype(np.int64), 2 * at


def chance(logit: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -35, 35)))


def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The weights that are not zero, and the intercept at place -1."""
    examples = []
    for batch in batches:
        places, at = features(batch["text"])
        for k, label in enumerate(batch["label"].to_pylist()):
            used, times = np.unique(places[at[k] : at[k + 1]], return_counts=True)
            used = np.append(used, 1 << PLACES_BITS)
            examples.append((used, np.append(times * (SCALE / max(1, times.sum())), 1.0), float(label)))
    pull, squares = np.zeros((2, (1 << PLACES_BITS) + 1))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        strength = np.maximum(np.abs(pull[at]) - L1, 0)
        return -np.sign(pull[at]) * strength / ((BETA + np.sqrt(squares[at])) / ALPHA + L2)

    order = np.random.default_rng(3)
    for _ in range(EPOCHS):
        for k in order.permutation(len(examples)):
            used, values, label = examples[k]
            held = weights(used)
            gradient = (chance(held @ values) - label) * values
            grown = squares[used] + gradient**2
            pull[used] += gradient - (np.sqrt(grown) - np.sqrt(squares[used])) / ALPHA * held
            squares[used] = grown
    final = weights(slice(None))
    places = np.flatnonzero(final)
    yield pa.RecordBatch.from_pydict({"place": places, "weight": final[places]})


def score(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places, at = features(batch["text"])
        sums = np.append(0, np.cumsum(weights[places], dtype=np.float64))
        logit = weights[-1] + SCALE * (sums[at[1:]] - sums[at[:-1]]) / np.maximum(1, np.diff(at))
        yield pa.RecordBatch.from_pydict({**{name: batch[name] for name in batch.schema.names if name != "text"}, "score": chance(logit)})


def keep_good(batches: Iterator[pa.RecordBatch], weights: np.ndarray, text_col: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scored = next(score(iter([pa.RecordBatch.from_pydict({"text": batch[text_col]})]), weights))
        yield batch.filter(pa.array(np.asarray(scored["score"]) >= THRESHOLD))


def fit(labelled: DataFrame, id_col: str, text_col: str, label_col: str, sample: int = SAMPLE) -> np.ndarray:
    """Weights learned from up to ``sample`` labelled texts, picked by a hash of the id; the last is the intercept.

    Rows without a label are ignored. Without any labelled row all weights are zero, and every score is 0.5.
    """
    rows = id_and_text(labelled, id_col, text_col, label=labelled[label_col].cast("int")).where("label IS NOT NULL")
    chosen = rows.orderBy(F.xxhash64("id", "text"), "id").limit(sample)
    weights = np.zeros((1 << PLACES_BITS) + 1, np.float32)
    for place, weight in chosen.coalesce(1).mapInArrow(learn, "place long, weight double").collect():
        weights[place] = weight
    return weights


def score_quality(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text", **more: Column) -> DataFrame:
    """``id_col``, the columns of ``more``, ``score`` (0 to 1) and ``predicted`` (1 at 0.3 or more) for every row.

    A null or empty text gets the intercept's score. Other columns are ignored.
    """
    rows = id_and_text(docs, id_col, text_col, **more)
    types = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in rows.schema if field.name != "text")
    scored = rows.mapInArrow(partial(score, weights=weights), f"{types}, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")).withColumnRenamed("id", id_col)


def predicted_good(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is predicted to be good."""
    return bounded_batches(docs).mapInArrow(partial(keep_good, weights=weights, text_col=text_col), docs.schema)


def labelled_texts(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """The texts of up to ``sample`` labelled documents; ids are picked first, so that few texts move."""
    chosen = labels.where("quality IS NOT NULL").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the documents, by checksum of the id, from which no label is learned."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def quality_scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table, learned from ``labels``."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    weights = fit(labelled_texts(docs, labels.where(~held_out())), "doc_id", "text", "quality")
    return score_quality(docs, weights, held_out=held_out())

"""Token counts under a unigram vocabulary, with shared prefixes scored once.

The best split of a word into vocabulary pieces is the one with the highest sum of log probabilities.
It is found from left to right: the best score of a prefix is the best over its last piece. As many
words start alike, each task puts its distinct words into a trie and scores every prefix
once, one level of the trie at a time; the place where a word ends holds its number of tokens.

The vocabulary is a rank file. Its pieces are in order of frequency, so the probability of a piece is
taken from Zipf's law, in proportion to 1 / (rank + 1).
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklift.llm.byte_pairs import RANKS_FILE, by_distinct_words, read_ranks
from sparklift.llm.storage import id_and_text


def log_probabilities(size: int) -> np.ndarray:
    """The natural logarithm of each rank's probability by Zipf's law."""
    weight = 1 / np.arange(1, size + 1)
    return np.log(weight / weight.sum())


class Pieces:
    """The vocabulary as a trie: which state follows a state on a byte, and which piece ends there."""

    def __init__(self, tokens: list[bytes]):
        states, self.piece, steps = {b"": 0}, [-1], []
        for rank, token in enumerate(tokens):
            for end in range(1, len(token) + 1):
                if token[:end] not in states:
                    states[token[:end]] = len(states)
                    self.piece.append(-1)
                    steps.append((states[token[: end - 1]] * 256 + token[end - 1], states[token[:end]]))
            self.piece[states[token]] = rank
        self.piece = np.array(self.piece)
        self.steps, self.next = np.array([*sorted(steps), (len(states) * 256, -1)], np.int64).T.copy()
        self.score = log_probabilities(len(tokens))

    def follow(self, state: np.ndarray, byte: np.ndarray) -> np.ndarray:
        step = state * 256 + byte
        at = np.searchsorted(self.steps, step)
        return np.where(self.steps[at] == step, self.next[at], -1)


def count_tokens(words: list[bytes], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """How many pieces the best split of each word has, the fewest if several are equally good."""
    data = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.append(0, np.cumsum(lengths))
    counts = np.zeros(len(words), np.int64)
    score, tokens = np.zeros(len(data) + 1), np.zeros(len(data) + 1, np.int64)  # of every prefix, by level
    node, size, left = np.zeros(len(words), np.int64), 1, np.flatnonzero(lengths)
    # pieces that have begun and may go on: the prefix they are in, the one before them, and their state
    inside, before, state = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    depth = 0
    while len(left):
        grown, first, place = np.unique(node[left] * 256 + data[starts[left] + depth], return_index=True, return_inverse=True)
        parent, byte = np.divmod(grown, 256)
        # each new prefix continues the pieces open in its parent, and one more that starts after the parent
        open_from = np.searchsorted(inside, parent, "left")
        open_count = np.searchsorted(inside, parent, "right") - open_from
        child = np.repeat(np.arange(len(grown)), open_count)
        carried = np.arange(len(child)) - np.repeat(np.cumsum(open_count) - open_count - open_from, open_count)
        child = np.concatenate([child, np.arange(len(grown))])
        before = np.concatenate([before[carried], parent])
        state = pieces.follow(np.concatenate([state[carried], np.zeros(len(grown), np.int64)]), byte[child])
        alive = np.flatnonzero(state >= 0)
        alive = alive[np.argsort(child[alive], kind="stable")]
        child, before, state = child[alive], before[alive], state[alive]

        ended = pieces.piece[state] >= 0
        reached = score[before[ended]] + pieces.score[pieces.piece[state[ended]]]
        used = tokens[before[ended]] + 1
        order = np.lexsort((used, -reached, child[ended]))
        best = order[np.unique(child[ended][order], return_index=True)[1]]
        score[size : size + len(grown)] = reached[best]
        tokens[size : size + len(grown)] = used[best]

        inside, node[left] = child + size, place + size
        size, depth = size + len(grown), depth + 1
        done = lengths[left] == depth
        counts[left[done]] = tokens[node[left[done]]]
        left = left[~done]
    return counts, np.arange(len(words) + 1)


def count(batches: Iterator[pa.RecordBatch], pieces: Pieces) -> Iterator[pa.RecordBatch]:
    for ids, counts, starts in by_distinct_words(batches, partial(count_tokens, pieces=pieces)):
        sums = np.append(0, np.cumsum(counts))
        yield pa.RecordBatch.from_pydict({"id": ids, "n_words": np.diff(starts), "n_tokens": np.diff(sums[starts])})


def token_counts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words`` (pieces of the split pattern) and ``n_tokens`` of every whole text.

    A null or empty text has none of either. Repeated rows are counted each time; other columns are
    ignored; an empty table gives an empty result.
    """
    rows = id_and_text(docs, id_col, text_col)
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_words long, n_tokens long"
    return rows.mapInArrow(partial(count, pieces=Pieces(read_ranks(ranks_path))), schema).select(F.col("id").alias(id_col), "n_words", "n_tokens")


def token_counted_documents(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts of the whole ``documents`` table; the vocabulary's folder defaults to TOKENIZER_DIR."""
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return token_counts(spark.read.parquet(f"{tables_dir}/documents.parquet"), ranks_path)

"""Byte-level BPE encoding and decoding by replaying the merges over a whole corpus of words.

Texts are cut into pieces by a split pattern, and every piece is encoded on its own. The same
pieces occur again and again, so each task gathers its distinct pieces and encodes them together:
an index from mergeable pair to the positions that hold it yields the positions of the lowest rank,
all are merged at once, and only the pairs with the neighbours of a merged pair are looked up anew.
After the last merge, the texts are put together from the encoded pieces.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklift.llm.storage import bounded_batches, id_and_text

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# A task encodes what it has gathered once it holds this many words, which bounds its memory.
GATHERED_CHUNKS = 6_000_000
# Text without spaces has few chunks, but long ones, so the characters of different chunks count too.
GATHERED_CHARACTERS = 32 << 20
WIDE_GAPS = [gap for space in regex.findall(r"\s", "".join(map(chr, range(0x3001)))) for gap in (" " + space, space + " ")]
NEVER = np.iinfo(np.int32).max


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (a base64 token and its rank on each line), in rank order."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [token for _, token in ranked]


class Merges:
    """Which neighbouring tokens merge, and into what."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        rank = {token: k for k, token in enumerate(tokens)}
        self.first = np.array([rank[bytes([b])] for b in range(256)], np.int64)
        pairs = [
            (rank[token[:cut]] * len(tokens) + rank[token[cut:]], k)
            for k, token in enumerate(tokens)
            for cut in range(1, len(token))
            if token[:cut] in rank and token[cut:] in rank
        ]
        self.pairs, self.merged = np.array([*sorted(pairs), (len(tokens) ** 2, NEVER)], np.int64).T.copy()

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges into, which is also the merge's rank; ``NEVER`` if none."""
        pair = np.where((left < 0) | (right < 0), -1, left * len(self.tokens) + right)
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.merged[at], NEVER)


def apart(places: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of overlapping places to merge, as in ``aaa``, keep the leftmost, then the next that is free."""
    if not (after[places[:-1]] == places[1:]).any():
        return places
    free, kept = -1, []
    for place in places.tolist():
        if place != free:
            kept.append(place)
            free = after[place]
    return np.array(kept)


def replay(words: list[bytes], merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all words on end, and where each word's tokens start."""
    data = np.frombuffer(b"\0".join([b"", *words, b""]), np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.append(0, np.cumsum(lengths + 1)) + 1  # a gap parts neighbouring words
    token = merges.first[data]
    token[starts - 1] = -1
    before, after = np.arange(-1, len(token) - 1), np.arange(1, len(token) + 1)
    rank = np.append(merges.rank(token[:-1], token[1:]), NEVER)

    where = defaultdict(list)  # the inverted index: from a merge to the places that may need it
    order = np.argsort(rank, kind="stable")
    order = order[: np.searchsorted(rank[order], NEVER)]
    ranks, cuts = np.unique(rank[order], return_index=True)
    for k, places in zip(ranks.tolist(), np.split(order, cuts[1:]), strict=False):
        where[k].append(places)
    waiting = sorted(where)
    while waiting:
        k = heapq.heappop(waiting)
        found = where.pop(k)
        places = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
        places = apart(places[rank[places] == k], after)
        if not len(places):
            continue
        gone = after[places]
        token[places], token[gone], rank[gone] = k, -2, NEVER
        after[places] = after[gone]
        before[after[gone]] = places
        touched = np.concatenate([places, before[places]])
        fresh = merges.rank(token[touched], token[after[touched]])
        rank[touched] = fresh
        some = fresh < NEVER
        touched, fresh = touched[some], fresh[some]
        if len(fresh):
            order = np.argsort(fresh, kind="stable")
            touched, fresh = touched[order], fresh[order]
            cuts = np.flatnonzero(np.diff(fresh)) + 1
            for rank_, part in zip(fresh[np.append(0, cuts)].tolist(), np.split(touched, cuts), strict=True):
                if rank_ not in where:
                    heapq.heappush(waiting, rank_)
                where[rank_].append(part)
    alive = token >= 0
    return token[alive], np.append(0, np.cumsum(alive))[starts]


def strung(values: np.ndarray, starts: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of the ``used`` lists on end, and where each list starts."""
    lengths = np.diff(starts)[used]
    offsets = np.append(0, np.cumsum(lengths))
    return values[np.repeat(starts[used] - offsets[:-1], lengths) + np.arange(offsets[-1])], offsets


def numbering() -> defaultdict:
    """A dictionary that numbers its keys in the order in which they are first asked for."""
    numbers = defaultdict()
    numbers.default_factory = numbers.__len__
    return numbers


def numbered(lists: Iterable[Iterable], numbers: defaultdict) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all keys on end, and where each list starts."""
    flat, starts = array("q"), array("q", [0])
    for keys in lists:
        flat.extend(map(numbers.__getitem__, keys))
        starts.append(len(flat))
    return np.array(flat, np.int64), np.array(starts, np.int64)


def by_distinct_words(
    batches: Iterator[pa.RecordBatch], evaluate: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Split texts into pieces and evaluate each distinct piece once.

    ``evaluate`` gets the pieces and returns their values on end and where each piece's start. For each
    batch this yields the ids, the values of all its texts on end, and where each text's start.
    """
    pieces = regex.compile(SPLIT_PATTERN).findall

    def chunks(text: str) -> Iterable:
        """Parts that can be split on their own: a single space always belongs to what follows it.

        Such a part is named by what follows its space; one that starts without, by a tuple.
        """
        if any(gap in text for gap in WIDE_GAPS) or text[:1] == " " or text[-1:] == " ":
            return ((piece,) for piece in pieces(text))
        first, *rest = text.split(" ")
        return [(first,), *rest] if text else []

    def put_together(held: list, known: defaultdict) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        words = numbering()
        split = (pieces(chunk[0] if isinstance(chunk, tuple) else " " + chunk) for chunk in known)
        in_chunks, first = numbered(split, words)
        values, starts = strung(*evaluate([word.encode() for word in words]), in_chunks)
        for ids, used, ends in held:
            flat, offsets = strung(values, starts[first], used)
            yield ids, flat, offsets[ends]

    held, known, characters = [], numbering(), 0
    for batch in batches:
        before = len(known)
        held.append((batch["id"], *numbered((chunks(text.as_py()) for text in batch["text"]), known)))
        characters += sum(len(chunk[0]) if isinstance(chunk, tuple) else len(chunk) for chunk in islice(known, before, None))
        if sum(len(used) for _, used, _ in held) > GATHERED_CHUNKS or characters > GATHERED_CHARACTERS:
            yield from put_together(held, known)
            held, known, characters = [], numbering(), 0
    if held:
        yield from put_together(held, known)


def encode(batches: Iterator[pa.RecordBatch], merges: Merges) -> Iterator[pa.RecordBatch]:
    """The token ids of each text."""
    for ids, tokens, starts in by_distinct_words(batches, partial(replay, merges=merges)):
        lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(tokens.astype(np.int32)))
        yield pa.RecordBatch.from_pydict({"id": ids, "tokens": lists})


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the token ids of the whole text, ``tokens``, for every row of ``docs``.

    ``ranks_path`` names a rank file on the machine that starts the job. A null or empty text has no
    tokens. Special tokens are ordinary text. Repeated rows are encoded each time; other columns are
    ignored; an empty table gives an empty result.
    """
    rows = id_and_text(docs, id_col, text_col)
    id_type = rows.schema["id"].dataType.simpleString()
    encoded = rows.mapInArrow(partial(encode, merges=Merges(read_ranks(ranks_path))), f"id {id_type}, tokens array<int>")
    return encoded.withColumnRenamed("id", id_col)


def digest(batches: Iterator[pa.RecordBatch], vocabulary: list[bytes]) -> Iterator[pa.RecordBatch]:
    """Decode each row's tokens, and take checksums of the ids and of the decoded bytes."""
    for batch in batches:
        ids = [np.asarray(row.values, "<u4") for row in batch["tokens"]]
        decoded = [b"".join(map(vocabulary.__getitem__, row.tolist())) for row in ids]
        columns = {
            "id": batch["id"],
            "n_tokens": pa.array(map(len, ids), pa.int64()),
            "ids_sha256": [hashlib.sha256(row.tobytes()).hexdigest() for row in ids],
            "decoded_sha256": [hashlib.sha256(text).hexdigest() for text in decoded],
        }
        yield pa.RecordBatch.from_pydict(columns)


def decode(batches: Iterator[pa.RecordBatch], vocabulary: list[bytes]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [b"".join(map(vocabulary.__getitem__, row.values.to_pylist())) for row in batch["tokens"]]
        yield pa.RecordBatch.from_pydict({"id": batch["id"], "text": pa.array(texts, pa.binary())})


def decode_tokens(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id") -> DataFrame:
    """The bytes that the ``tokens`` of each row stand for, as ``text``; null tokens stand for none."""
    rows = bounded_batches(encoded).select(F.col(id_col).alias("id"), F.coalesce("tokens", F.array().cast("array<int>")).alias("tokens"))
    id_type = rows.schema["id"].dataType.simpleString()
    decoded = rows.mapInArrow(partial(decode, vocabulary=read_ranks(ranks_path)), f"id {id_type}, text binary")
    return decoded.withColumnRenamed("id", id_col)


def token_digests(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id") -> DataFrame:
    """Checksums of each row's token ids (as little-endian 32-bit integers) and of the text they decode to.

    Null tokens count as none. Repeated rows are returned each time; an empty table gives an empty result.
    """
    rows = encoded.select(F.col(id_col).alias("id"), F.coalesce("tokens", F.array().cast("array<int>")).alias("tokens"))
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(partial(digest, vocabulary=read_ranks(ranks_path)), schema).withColumnRenamed("id", id_col)


def encoded_documents(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode the whole ``documents`` table; the vocabulary's folder defaults to TOKENIZER_DIR."""
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return token_digests(encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), ranks_path), ranks_path)

"""Words, word hashes and shingles of whole Arrow columns of texts.

A word is a longest run of characters other than white space (space and the control characters
tab to carriage return); A to Z count as a to z. Work is done on the UTF-8 bytes of a whole column
at once, since white space and A to Z are single bytes in UTF-8 and never part of another character.
Hashes have 64 bits: among a billion different words, about one pair in forty corpora collides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RNG = np.random.default_rng(20240229)
# The kind of each byte: white space is 0, and a word is a longest run of bytes of one other kind.
WORDS = np.ones(256, np.uint8)
WORDS[[0x20, *range(0x09, 0x0E)]] = 0
# Words for which each punctuation mark is a kind of its own, as in ``stop``, ``!!``.
WORDS_AND_MARKS = np.where([chr(b).isascii() and not chr(b).isalnum() for b in range(256)], np.arange(256), 1).astype(np.uint8) * WORDS
CASED = _RNG.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
CASELESS = CASED.copy()
CASELESS[ord("A") : ord("Z") + 1] = CASED[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15 | 5
_PLACE = _RNG.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PIECE = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """1, ``base``, ``base**2`` and so on, modulo 2**64."""
    return np.cumprod(np.append(np.uint64(1), np.full(n, base, np.uint64)))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts on end, and the place where each text starts (and the last one ends)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def hashed_words(texts: pa.Array, kinds: np.ndarray = WORDS, codes: np.ndarray = CASELESS) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text, and the index of each text's first word (and the end)."""
    data, at = utf8(texts)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[at] = True
    hashes, places, low = [], [], 0
    power, inverse = (_powers(base, min(len(data), _PIECE)) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
    while low < len(data):
        high = min(low + _PIECE, len(data))
        while high < len(data):  # end the piece between words, in a longer one if a word fills it
            gaps = np.flatnonzero((kinds[data[low:high]] == 0) | is_start[low + 1 : high + 1])
            if len(gaps):
                high = low + int(gaps[-1]) + 1
                break
            high = min(high + (high - low), len(data))
        piece = data[low:high]
        kind = kinds[piece]
        change = (kind[1:] != kind[:-1]) | is_start[low + 1 : high]
        first, last = np.append(True, change) & (kind > 0), np.append(change, True) & (kind > 0)
        first, last = np.flatnonzero(first), np.flatnonzero(last)
        if len(piece) >= len(power):
            power, inverse = (_powers(int(table[1]), len(piece)) for table in (power, inverse))
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(codes[piece] * power[: len(piece)], out=total[1:])
        hashes.append(mix((total[last + 1] - total[first]) * inverse[first]))
        places.append(first + low)
        low = high
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), at)


def runs(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of each run of ``n`` neighbouring hashes, whatever text they belong to."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    total = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        total += words[k : len(words) - n + 1 + k] * _PLACE[k]
    return mix(total)


def shingles(words: np.ndarray, at: np.ndarray, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``n`` words in each text, repeats included, and where each text's start.

    A text with fewer words, but at least one, has one shingle: its whole sequence.
    """
    lengths = np.diff(at)
    counts = np.where(lengths >= n, lengths - n + 1, lengths > 0)
    starts = np.append(0, np.cumsum(counts))
    out = np.zeros(starts[-1], np.uint64)
    long = lengths >= n
    if long.any():
        every = runs(words, n)
        inside = np.zeros(len(every) + 1, np.int32)
        np.add.at(inside, at[:-1][long], 1)
        np.add.at(inside, at[1:][long] - n + 1, -1)
        target = np.ones(len(out), bool)
        target[starts[:-1][(lengths > 0) & ~long]] = False
        out[target] = every[np.cumsum(inside[:-1]) > 0]
    for size in range(1, n):
        of = np.flatnonzero(lengths == size)
        if len(of):
            rows = words[at[of][:, None] + np.arange(size)]
            out[starts[of]] = mix(np.uint64(size) + (rows * _PLACE[:size]).sum(axis=1, dtype=np.uint64))
    return out, starts


def distinct(values: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of each text, and where each text's start."""
    sets = [np.unique(values[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.append(0, np.cumsum(sizes))

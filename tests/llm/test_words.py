import re

import numpy as np
import pyarrow as pa

from sparklift.llm import words


def plain_words(text):
    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))


def test_equal_words_have_equal_hashes_and_others_not(odd_texts):
    hashes, at = words.hashed_words(pa.array(odd_texts))
    expected = [plain_words(text) for text in odd_texts]
    assert np.diff(at).tolist() == [len(x) for x in expected]
    flat = [word for text in expected for word in text]
    assert len(set(zip(flat, hashes.tolist(), strict=True))) == len(set(flat)) == len(set(hashes.tolist()))


def test_pieces_of_any_size_give_the_same_hashes(odd_texts, monkeypatch):
    whole = words.hashed_words(pa.array(odd_texts))
    for size in (1, 7, 1000):
        monkeypatch.setattr(words, "_PIECE", size)
        pieces = words.hashed_words(pa.array(odd_texts))
        assert all((a == b).all() for a, b in zip(whole, pieces, strict=True))


def test_shingles_are_runs_of_words_or_the_whole_short_text(odd_texts):
    hashes, at = words.shingles(*words.hashed_words(pa.array(odd_texts)), 5)
    expected = []
    for text in odd_texts:
        found = plain_words(text)
        expected.append([tuple(found[k : k + 5]) for k in range(len(found) - 4)] or [tuple(found)] * bool(found))
    assert np.diff(at).tolist() == [len(x) for x in expected]
    flat = [run for text in expected for run in text]
    assert len(set(zip(flat, hashes.tolist(), strict=True))) == len(set(flat)) == len(set(hashes.tolist()))


def test_no_texts():
    assert len(words.hashed_words(pa.array([], pa.string()))[0]) == 0

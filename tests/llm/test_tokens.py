import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from conftest import as_docs
from pyspark.sql import functions as F

from sparklift.llm import byte_pairs, token_counts


@pytest.fixture(scope="session")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE)


@pytest.fixture(scope="session")
def texts(odd_texts):
    rng = random.Random(3)
    made = ["".join(rng.choice("aab bc\n\n  éß漢字🙂'st0129!!-　 ") for _ in range(rng.randint(0, 60))) for _ in range(400)]
    return [*odd_texts, *made, "a" * 3000, " " * 500, "<|endoftext|>"]


def test_encodes_as_the_reference_encoder_and_decodes_to_the_text(spark, texts, ranks_path):
    ranks = {token: k for k, token in enumerate(byte_pairs.read_ranks(ranks_path))}
    reference = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_pairs.encode_texts(as_docs(spark, texts).repartition(2), ranks_path)
    rows = {row.doc_id: row.tokens for row in encoded.collect()}
    assert rows == {k: reference.encode_ordinary(text or "") for k, text in enumerate(texts)}
    decoded = {row.doc_id: bytes(row.text) for row in byte_pairs.decode_tokens(encoded, ranks_path).collect()}
    assert decoded == {k: (text or "").encode() for k, text in enumerate(texts)}
    for row in byte_pairs.token_digests(encoded, ranks_path).collect():
        ids = b"".join(k.to_bytes(4, "little") for k in rows[row.doc_id])
        assert (row.n_tokens, row.ids_sha256) == (len(rows[row.doc_id]), hashlib.sha256(ids).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()


def test_small_gatherings_and_missing_tokens(spark, texts, ranks_path, monkeypatch):
    docs = as_docs(spark, texts)
    expected = {row.doc_id: row.tokens for row in byte_pairs.encode_texts(docs, ranks_path).collect()}
    monkeypatch.setattr(byte_pairs, "GATHERED_CHUNKS", 5)
    assert {row.doc_id: row.tokens for row in byte_pairs.encode_texts(docs, ranks_path).collect()} == expected
    nothing = docs.limit(1).select("doc_id", F.lit(None).cast("array<int>").alias("tokens"))
    assert bytes(byte_pairs.decode_tokens(nothing, ranks_path).first().text) == b""
    assert byte_pairs.encode_texts(docs.limit(0), ranks_path).count() == 0


def test_counts_match_the_best_split_of_each_word(spark, texts, ranks_path):
    tokens = byte_pairs.read_ranks(ranks_path)
    ranks, chance, longest = {t: k for k, t in enumerate(tokens)}, token_counts.log_probabilities(len(tokens)), max(map(len, tokens))

    def best(word):
        ways = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            last = [(word[start:end], ways[start]) for start in range(max(0, end - longest), end) if word[start:end] in ranks]
            ways.append(min((cost - chance[ranks[piece]], n + 1) for piece, (cost, n) in last))
        return ways[-1][1]

    for row in token_counts.token_counts(as_docs(spark, texts), ranks_path).collect():
        words = regex.findall(byte_pairs.SPLIT_PATTERN, texts[row.doc_id] or "")
        assert (row.n_words, row.n_tokens) == (len(words), sum(best(word.encode()) for word in words))


@pytest.mark.parametrize("gap", ["", " "])
def test_texts_are_released_by_size_with_and_without_spaces(monkeypatch, gap):
    # made-up Chinese text, in ever new words
    monkeypatch.setattr(byte_pairs, "GATHERED_CHARACTERS", 20_000)
    rng, read = random.Random(1), []

    def batches():
        for k in range(60):
            read.append(k)
            text = gap.join("".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(4)) for _ in range(500))
            yield pa.RecordBatch.from_pydict({"id": [k], "text": [text]})

    def one_each(words):
        return np.ones(len(words), np.int64), np.arange(len(words) + 1)

    waiting = [len(read) - int(ids[0].as_py()) for ids, *_ in byte_pairs.by_distinct_words(batches(), one_each)]
    assert len(waiting) == 60 and max(waiting) <= 11

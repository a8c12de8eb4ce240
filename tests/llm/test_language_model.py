import math
from collections import Counter

import numpy as np
import pytest
from conftest import as_docs, prose
from pyspark.sql import functions as F
from test_words import plain_words

from sparklift.llm import language_model


def test_counts_and_base_score_match_a_plain_count(spark, odd_texts, odd_docs):
    held_out = F.col("doc_id") % 4 == 0
    rows = {row.doc_id: row for row in language_model.score_texts(odd_docs, held_out).collect()}
    tokens = {k: [*plain_words(text), None] for k, text in enumerate(odd_texts)}
    counts = Counter(token for k, text in tokens.items() if k % 4 for token in text)
    total, vocabulary = sum(counts.values()), len(counts)
    assert rows.keys() == tokens.keys()
    for k, text in tokens.items():
        row = rows[k]
        base = sum(math.log10((counts[token] + 0.1) / (total + 0.1 * (vocabulary + 1))) for token in text)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (k % 4 == 0, len(text), sum(counts[t] > 0 for t in text), total)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_word_order_is_learned(spark):
    # made-up texts in which each word decides the next
    texts = [" ".join(f"w{(k + i) % 50}" for i in range(60)) for k in range(200)]
    rows = language_model.score_texts(as_docs(spark, texts), F.col("doc_id") % 10 == 0).where("held_out").collect()
    assert all(row.score > 0.3 * row.base_score for row in rows)


def test_probabilities_after_a_context_add_up_to_one():
    # three words seen 5, 3 and 2 times; after a context seen 4 times, they follow 2, 1 and 1 times
    weights = language_model.learn_weights([(3, 4, 8, 10), (3, 400, 8, 2)], vocabulary=3)
    a, b, c = weights[:, 3]
    assert np.isclose(a * (2 + 1 + 1) / 4 + b * (5 + 3 + 2) / 10 + c * 4 / 4, 1)


def test_empty_tables_and_nothing_to_learn_from(spark):
    docs = as_docs(spark, [prose(1, 9), None])
    assert language_model.score_texts(docs.limit(0), F.lit(False)).count() == 0
    rows = language_model.score_texts(docs, F.lit(True)).collect()
    assert [(row.train_tokens, row.n_known) for row in rows] == [(0, 0)] * 2 and all(math.isfinite(row.score) for row in rows)


def test_scores_match_a_plain_mixture_of_estimates(spark, odd_texts, odd_docs, monkeypatch):
    weights = np.random.default_rng(5).dirichlet([1, 1, 1], language_model.LEVELS).T
    monkeypatch.setattr(language_model, "learn_weights", lambda events, vocabulary: weights)
    held_out = F.col("doc_id") % 4 == 0
    rows = {row.doc_id: row for row in language_model.score_texts(odd_docs, held_out).collect()}
    # one end closes a text and one start, which occurs once for each text, opens it
    tokens = {k: ["<start>", *plain_words(text), None] for k, text in enumerate(odd_texts)}
    learned = [text for k, text in tokens.items() if k % 4]
    single = Counter(token for text in learned for token in text)
    pairs = Counter(pair for text in learned for pair in zip(text, text[1:]))
    total, vocabulary = sum(single.values()) - len(learned), len(single) - 1
    for k, text in tokens.items():
        score = 0.0
        for before, token in zip(text, text[1:]):
            seen = single[before]
            a, b, c = weights[:, seen.bit_length()]
            mixed = b * single[token] / total + c / (vocabulary + 1)
            score += math.log10(a * pairs[before, token] / seen + mixed if seen else mixed / (1 - a))
        assert rows[k].score == pytest.approx(score)

import re
from collections import Counter

import numpy as np
from conftest import as_docs, prose
from test_words import plain_words

from sparklift.llm import decontamination, licence_scan, quality_classifier, quality_rules


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {k + i for k, window in enumerate(windows) if times[window] > 1 for i in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_match_a_plain_count(spark, odd_texts):
    texts = [*odd_texts, "a b c a b c a b", "x y\nx y\n \n \nz", "# a | b <c> && 5%", "b a a a a b"]
    for row in quality_rules.quality_ledger(as_docs(spark, texts)).collect():
        expected = plain_measures(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        n, _, _, _, repeated = expected
        assert bool(row.failed & quality_rules.rule_bits(["too_few_words"])) == (n < 50)
        assert bool(row.failed & quality_rules.rule_bits(["repeated_passages"])) == (100 * repeated > 50 * n)


def test_policies_and_ablation_read_the_same_bits(spark, odd_texts):
    docs = as_docs(spark, [*odd_texts, "word " * 80, "THE LOUD " + prose(5, 60).upper()])
    ledger = quality_rules.quality_ledger(docs)
    kept = {row.doc_id for row in ledger.where(quality_rules.passes("web-1")).collect()}
    passing = quality_rules.passing(docs, "web-1")
    assert {row.doc_id for row in passing.collect()} == kept and passing.columns == docs.columns
    failed = [row.failed for row in ledger.collect()]
    for row in quality_rules.ablation(ledger, "web-1").collect():
        bit = quality_rules.rule_bits([row.rule])
        assert (row.fail, row.fail_only_this) == (sum(f & bit > 0 for f in failed), sum(f == bit for f in failed))


def test_finds_every_contained_item(spark):
    items = [prose(900 + k, 5 + 9 * k, 3000) for k in range(16)] + ["only three words", None, ""]
    long = prose(50, 4000, 3000).split()
    texts, expected = [None, "", "only THREE words", "not only three words", "only three", "words only three"], {(2, 16), (3, 16)}
    for k, item in enumerate(items[:16]):
        words, start = item.split(), 37 * k
        if k % 2:
            words[0] = "changed"
        expected |= {(len(texts), k)} if k != 1 else set()  # a change spoils more than a quarter of a short item
        texts.append(" ".join([*long[:start], *words, *long[start:]]).upper())
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")

    def shingles(text):
        words = plain_words(text)
        return {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or {tuple(words)} - {()}

    def contains(text, item):
        words, item_words = plain_words(text), plain_words(item)
        if len(item_words) < 5:
            return item_words and any(words[k : k + len(item_words)] == item_words for k in range(len(words)))
        return 100 * len(shingles(item) & shingles(text)) >= 75 * len(shingles(item))

    brute = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items) if contains(t, item)}
    docs = as_docs(spark, texts)
    found = {(row.doc_id, row.item_id) for row in decontamination.contained_items(docs, benchmark).collect()}
    assert found == brute and len(found & expected) >= 14
    decontamination_items, decontamination.ITEMS_IN_PASS = decontamination.ITEMS_IN_PASS, 4
    try:
        assert {(row.doc_id, row.item_id) for row in decontamination.contained_items(docs, benchmark).collect()} == brute
    finally:
        decontamination.ITEMS_IN_PASS = decontamination_items
    assert decontamination.contained_items(docs, benchmark.limit(0)).count() == 0
    assert decontamination.contained_items(docs.limit(0), benchmark).count() == 0


def test_finds_every_short_item_inside_longer_texts(spark):
    items = [prose(10_000 + k, 1 + k % 8, 50_000) for k in range(10_000)]
    texts = [" ".join(f"{prose(k * 200 + n, 6, 90)} {item}" for n, item in enumerate(items[k * 200 : k * 200 + 200])) for k in range(50)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(row.doc_id, row.item_id) for row in decontamination.contained_items(as_docs(spark, texts), benchmark).collect()}
    assert {(k // 200, k) for k in range(10_000)} <= found
    long_enough = decontamination.contained_items(as_docs(spark, texts[:2]), benchmark, least_words=5)
    assert {row.item_id for row in long_enough.collect()} == {k for k in range(400) if k % 8 >= 4}


def test_licence_notices_match_comparing_every_passage(spark, odd_texts):
    notices = ["Released under the MIT license", "released, under the MIT  License!!", "Licensed under CC BY-NC 4.0.", "All rights reserved"]
    texts = [*odd_texts, *(f"{prose(k, 30)}\n{notice}\n{notice}\r\n" for k, notice in enumerate(notices)), "Permission is hereby\ngranted"]
    long = licence_scan.LICENCES["MIT"][2]
    texts.append("Some title\n\n" + long.replace(", ", ",\n") + "\n\nrest")

    def bigrams(text):
        words = re.findall("[a-z0-9]+", text.lower())
        return set(zip(["^", *words], words, strict=False))

    expected = {}
    for k, text in enumerate(texts):
        for passage in {*re.split(r"\r?\n", text or ""), *re.split(r"\r?\n[ \t]*\r?\n", text or "")}:
            for licence, templates in licence_scan.LICENCES.items():
                for template in templates:
                    a, b = bigrams(passage), bigrams(template)
                    dice = 2 * len(a & b) / (len(a) + len(b))
                    if dice >= licence_scan.LEAST_DICE:
                        expected[k, passage] = min(expected.get((k, passage), (0, "")), (-dice, licence))
    rows = licence_scan.licence_notices(as_docs(spark, texts)).collect()
    assert {(row.doc_id, row.passage): (-row.dice, row.licence) for row in rows} == expected and len(rows) == len(expected) >= 5


def test_every_template_is_reported_once_under_its_own_licence(spark):
    notices = [(licence, text) for licence, texts in licence_scan.LICENCES.items() for text in texts]
    docs = as_docs(spark, [f"{prose(k, 30)}\n{text}\n{prose(k + 99, 30)}" for k, (_, text) in enumerate(notices)])
    got = [(row.doc_id, row.licence) for row in licence_scan.licence_notices(docs).collect()]
    assert sorted(got) == [(k, licence) for k, (licence, _) in enumerate(notices)]


def test_licence_notices_inside_longer_passages(spark):
    # made-up texts around real notices
    long = licence_scan.LICENCES["MIT"][2]
    words = long.split()
    lines = [" ".join(words[k : k + 9]) for k in range(0, len(words), 9)]
    cases = [
        ("Copyright (c) 2020 Acme Inc. All rights reserved.", {("all-rights-reserved", "All rights reserved")}),
        ("This project is released under the MIT License, see LICENSE for details.", {("MIT", "released under the MIT License")}),
        ("/*\n * Tool\n *\n" + "".join(f" * {line}\n" for line in lines) + " *\n * More words here\n */", {("MIT", None)}),
        (f"{prose(1, 50)} {long} {prose(2, 50)}\n{prose(3, 9)}", {("MIT", long.rstrip(":"))}),
        (f"{prose(1, 9)} {' '.join(words[:30])}\n\n{' '.join(words[30:])} {prose(2, 9)}", {("MIT", None)}),
        (f"{prose(1, 9)} all rights\nreserved {prose(2, 9)} licensed under CC BY 4.0 {prose(3, 9)}", {("all-rights-reserved", "all rights\nreserved"), ("CC-BY-4.0", "licensed under CC BY 4.0")}),
        ("We reserved a table under the roof and have all the rights to the license plate", set()),
    ]
    got = {k: [] for k in range(len(cases))}
    for row in licence_scan.licence_notices(as_docs(spark, [text for text, _ in cases])).collect():
        got[row.doc_id].append((row.licence, row.passage))
    for k, (_, expected) in enumerate(cases):
        assert len(got[k]) == len(expected), got[k]
        assert {(licence, passage if (licence, None) not in expected else None) for licence, passage in got[k]} == expected


def test_classifier_learns_marks_and_repeats(spark):
    # made-up good and bad texts: prose against shouting, and against words said over and over
    good = [prose(k, 60, 5000) for k in range(150)]
    bad = [" ".join(f"{w}!!" for w in prose(k, 60, 5000).split()) if k % 2 else " ".join(w for w in prose(k, 8, 5000).split() for _ in range(8)) for k in range(150)]
    labelled = as_docs(spark, [*good, *bad, "no label"]).selectExpr("*", "CASE WHEN doc_id < 150 THEN 1 WHEN doc_id < 300 THEN 0 END AS quality")
    weights = quality_classifier.fit(labelled.where("doc_id % 3 > 0"), "doc_id", "text", "quality")
    scored = quality_classifier.score_quality(labelled.where("doc_id % 3 = 0 AND doc_id < 300"), weights).collect()
    assert np.mean([row.predicted == (row.doc_id < 150) for row in scored]) > 0.95
    odd = as_docs(spark, [None, "", " "])
    assert len({row.score for row in quality_classifier.score_quality(odd, weights).collect()}) == 1
    kept = quality_classifier.predicted_good(labelled, weights)
    assert kept.columns == labelled.columns and kept.where("doc_id BETWEEN 150 AND 299").count() < 10
    assert quality_classifier.score_quality(odd.limit(0), weights).count() == 0
    untaught = quality_classifier.fit(labelled.limit(0), "doc_id", "text", "quality")
    assert {row.score for row in quality_classifier.score_quality(odd, untaught).collect()} == {0.5}

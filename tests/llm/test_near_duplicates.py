import random

from conftest import as_docs, prose
from test_words import plain_words

from sparklift.llm import near_duplicates


def brute_force(rows):
    """Every pair compared on full shingle sets; the smallest id that each document reaches."""
    sets = {}
    for doc_id, text in rows:
        found = plain_words(text)
        sets[doc_id] = {tuple(found[k : k + 5]) for k in range(len(found) - 4)} or ({tuple(found)} if found else set())
    root = {k: k for k in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return {k: (len(sets[k]), root[k], root[k] == k) for k in sets}


def edited(text, edits, seed):
    words, rng = text.split(), random.Random(seed)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def result(docs):
    return {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in near_duplicates.near_duplicates(docs).collect()}


def test_matches_comparing_every_pair(spark, odd_texts, monkeypatch):
    base, other = prose(100, 200), prose(101, 120)
    texts = [*odd_texts, *(edited(base, k % 14, k) for k in range(60)), *(edited(other, k % 5, k) for k in range(15))]
    expected = brute_force(list(enumerate(texts)))
    assert result(as_docs(spark, texts)) == expected
    # the same when groups are dealt out in many slices
    for name, size in (("SKETCHES_IN_SLICE", 10), ("TEXTS_IN_SLICE", 7)):
        monkeypatch.setattr(near_duplicates, name, size)
    assert result(as_docs(spark, texts)) == expected


def test_rows_without_an_id_stay_and_an_empty_table_is_empty(spark):
    docs = as_docs(spark, ["a b c d e f"] * 3)
    nameless = docs.selectExpr("CASE WHEN doc_id > 0 THEN doc_id END AS doc_id", "text")
    rows = {row.doc_id: (row.component_id, row.kept) for row in near_duplicates.near_duplicates(nameless).collect()}
    assert rows == {None: (None, True), 1: (1, True), 2: (1, False)}
    assert result(docs.limit(0)) == {}


def test_only_texts_of_different_sets_meet(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TEXTS_IN_SLICE", 5)
    # group 0 is one large set; group 1 has two large sets and three small ones
    sets = {0: [40], 1: [22, 13, 3, 1, 1]}
    rows, k = [], 0
    for root, sizes in sets.items():
        for size in sizes:
            rows += [(k + i, root, 10, k, f"text {k + i}") for i in range(size)]
            k += size
    table = spark.createDataFrame(rows, "id long, root long, n_shingles long, set long, text string")
    cells = near_duplicates.in_cells_between_sets(table.drop("text"), table.select("root", "id", "text")).collect()
    met = {(a.id, b.id) for cell in cells for a in cell.members for b in cell.members}
    own = {row[0]: (row[1], row[3]) for row in rows}
    assert {cell.root for cell in cells} == {1} and max(len(cell.members) for cell in cells) < 40
    assert all((a, b) in met for a in own for b in own if own[a][0] == own[b][0] == 1 and own[a] != own[b])


def test_groups_that_share_a_set_tie_it_to_the_same_document(spark):
    text = prose(5, 40)
    cells = spark.createDataFrame([([(i, text) for i in ids],) for ids in ([3, 1, 2], [2, 3, 1])], "members array<struct<id long, text string>>")
    links = near_duplicates.confirmed(cells, "a long, b long").distinct().collect()
    assert sorted(map(tuple, links)) == [(2, 1), (3, 1)]

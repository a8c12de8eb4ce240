import hashlib
import re
from collections import Counter, defaultdict

import pytest
from conftest import as_docs, prose
from pyspark.sql import functions as F

from sparklift.llm import conversation_trie, merkle, mixture


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([sha(*last[k : k + 2]) for k in range(0, len(last), 2)])
    return levels


def plain_leaf(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def test_manifest_matches_trees_built_in_lists(spark, odd_texts):
    texts = [*odd_texts, *(f"é {k}" for k in range(700))]
    rows = [(None if k in (3, 4) else k // 2 if k < 8 else k, text, (None, "", "de", "é")[min(3, k % 40)], k) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, root long").repartition(5)
    groups = defaultdict(list)
    for doc_id, text, lang, _ in rows:
        groups[lang].append((doc_id is not None, doc_id or 0, plain_leaf(doc_id, lang, text)))
    trees = {lang: plain_tree([leaf for *_, leaf in sorted(groups[lang])]) for lang in (None, "", "de", "é")}
    root = plain_tree([tree[-1][0] for tree in trees.values()])[-1][0]
    manifest = merkle.merkle_manifest(docs, ["doc_id", "lang", "text"], keep={"tree": F.col("lang")})
    manifest = manifest.withColumns({"folded": merkle.folded(F.col("leaf"), F.col("proof")), "forged": merkle.folded(F.lit(sha("x")), F.col("proof"))})
    got = manifest.collect()
    assert Counter((r.doc_id, r.tree, r.leaf, r.subroot) for r in got) == Counter(
        (d if known else None, lang, leaf, trees[lang][-1][0]) for lang, leaves in groups.items() for known, d, leaf in leaves
    )
    assert all(r.root == r.folded == root != r.forged for r in got) and {len(r.proof) for r in got} == {len(t) + 1 for t in trees.values()}
    one = merkle.merkle_manifest(docs.limit(1), ["text"]).first()
    assert one.leaf == one.subroot == one.root and one.proof == []
    assert merkle.merkle_manifest(docs.limit(0), ["text"]).count() == 0


def plain_trie(conversations):
    """Nodes of a trie of (role, text) sequences by id, built by listing every prefix."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(str(conv))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[child] for child in below) or 1
        saved[node] = sum(saved[child] for child in below) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    return {
        (ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children[node]), leaves[node], saved[node], sha(",".join(ends[node])))
        for node, ids in members.items()
    }


# made-up chats: shared openings, exact copies, an empty turn, a long one, and one that ends where others go on
CHATS = {
    **{k: [("user", "hello"), ("bot", f"answer {k % 3}"), ("user", f"more {k % 7}"), ("bot", f"{k}")][: 1 + k % 4] for k in range(-5, 60)},
    **{100 + k: [("user", "the same 漢字"), ("bot", "copy")] for k in range(30)},
    200: [("", "")],
    201: [("user", ""), ("", "user")],
    202: [("user", f"turn {k}") for k in range(1500)],
    203: [("user", f"turn {k}") for k in range(1400)],
    204: [],
    70_000_000_000: [],
}


@pytest.mark.parametrize("counters", [1 << 25, 16])
def test_trie_matches_listing_every_prefix(spark, monkeypatch, counters):
    monkeypatch.setattr(conversation_trie, "MOST_COUNTERS", counters)  # with 16, the sketch proves nothing
    rows = [(conv, None if k == 0 else k, role or None, text or None, 1) for conv, chat in CHATS.items() for k, (role, text) in enumerate(chat)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", 1)], "conv_id long, turn long, role string, text string, depth long").repartition(4)
    ids = spark.createDataFrame([(conv, "") for conv in [*CHATS, 204, None]], "conv_id long, x string")
    got = conversation_trie.conversation_trie(turns, ids).collect()
    expected = plain_trie(CHATS)
    assert set(map(tuple, got)) == expected and len(got) == len(expected)
    with_turns = conversation_trie.conversation_trie(turns).where("depth = 0").first()
    assert with_turns.n_convs == len(CHATS) - 2 and with_turns.ends_sha256 == sha("")
    assert conversation_trie.conversation_trie(turns.limit(0)).count() == 0
    assert conversation_trie.conversation_trie(turns.limit(0), ids).first().n_convs == len(CHATS)


def test_mixture_meets_its_targets(spark, odd_texts):
    texts = [*odd_texts, *(prose(k, 5 + k % 90) for k in range(900))]
    docs = as_docs(spark, texts).withColumn("source", F.expr("CASE WHEN doc_id % 50 = 0 THEN NULL WHEN doc_id % 9 = 0 THEN 'b' WHEN doc_id % 17 = 0 THEN 'none' ELSE 'a' END"))
    docs = docs.withColumn("doc_id", F.expr("IF(doc_id % 10 = 1, NULL, doc_id)")).repartition(3)
    weights = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("not there", 9)], "source string, weight long")
    rows = mixture.mixture(docs, weights).collect()
    assert Counter(r["size"] for r in rows) == Counter(len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for text in texts)
    taken, total = Counter(), sum(r["size"] for r in rows)
    for r in rows:
        taken[r.source_size, r.target] += r.copies * r["size"]
        assert 0 <= r.copies <= 3
    assert abs(sum(target for _, target in taken) - total) < 1e-6
    assert all(abs(words - target) <= 5 for (_, target), words in taken.items())
    by_target = sorted(taken)
    assert sum(target == 3 * size for size, target in by_target) >= 1 and sum(target == 0 for _, target in by_target) == 1
    assert sorted(map(str, mixture.mixture(docs, weights).collect())) == sorted(map(str, rows))
    assert mixture.mixture(docs.limit(0), weights).count() == 0


def test_documents_repeat_alike_whatever_their_length(spark):
    docs = as_docs(spark, [prose(k, 20 if k % 2 else 200) for k in range(2000)]).withColumn("source", F.expr("IF(doc_id < 1000, 'a', 'b')"))
    weights = spark.createDataFrame([("a", 3), ("b", 1)], "source string, weight long")
    shares = mixture.mixture(docs, weights).where("target > source_size").groupBy("size").agg(F.avg("copies").alias("copies"))
    assert all(abs(r.copies - 1.5) < 0.1 for r in shares.collect())

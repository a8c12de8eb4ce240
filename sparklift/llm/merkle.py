"""A Merkle manifest of a dataset: one root digest for all rows, and for each row the proof that it is in.

Every row is a leaf. The leaves of a group (such as a language), in order of their ids, are hashed in pairs,
the results in pairs again, up to the group's root; the roots of the groups are hashed in the same way up to
the root of the dataset. An odd one at the end of a level is hashed alone.

The leaves are dealt into aligned blocks of 256. A block holds each of its levels as one string of hex
digests on end, so parents are hashes of fixed-width pieces of it, and the siblings that prove a leaf are the
pieces beside its own. The tops of the blocks are the leaves of a tree 256 times smaller, which is built in the
same way. Texts are hashed where they are read; only digests are sorted and grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklift.config import broadcast_if_small
from sparklift.llm.ordered import in_order, sortable
from sparklift.llm.storage import stored

BLOCK_LEVELS = 8
BLOCK = 1 << BLOCK_LEVELS
# A block's proof takes about 2 KB, so this many are 40 MB.
PROOFS_TO_BROADCAST = 20_000

PARENTS = """CAST(array_join(transform(
    sequence(0, (octet_length({level}) - 1) DIV 128),
    pair -> sha2(substring({level}, pair * 128 + 1, 128), 256)), '') AS BINARY)"""
LEVELS = f"""aggregate(
    slice(sequence(1, {BLOCK_LEVELS}), 1, IF(size = 1, 0, least({BLOCK_LEVELS}, length(bin(size - 1))))),
    array(CAST(array_join(members.digest, '') AS BINARY)),
    (levels, k) -> concat(levels, array({PARENTS.format(level="element_at(levels, -1)")})))"""
# The node above a leaf at level k has the number place / 2**k; of its pair, one piece lies before or after it.
AT = f"CAST(member.place % {BLOCK} AS INT)"
SIBLINGS = f"""transform(levels, (level, k) -> named_struct(
    'before', CAST(substring(level, (shiftright({AT}, k) - 1) * 64 + 1, shiftright({AT}, k) % 2 * 64) AS STRING),
    'after', CAST(substring(level, (shiftright({AT}, k) + 1) * 64 + 1, (1 - shiftright({AT}, k) % 2) * 64) AS STRING)))"""


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of a row's columns, each as its length in bytes, a colon and its text, or ``-`` for a null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all sibling digests of a proof, in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; it equals the dataset's only if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def _proven(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Proofs and roots of trees, given their nodes as ``tree``, ``size``, ``place``, ``digest`` and ``row``.

    Returns the nodes with ``proof``, and the trees with ``root``.
    """
    member = F.struct("place", "digest", "row")
    blocks = nodes.groupBy("tree", "size", F.expr(f"place DIV {BLOCK}").alias("block"))
    blocks = blocks.agg(F.sort_array(F.collect_list(member)).alias("members")).withColumn("levels", F.expr(LEVELS))
    top = F.expr("CAST(element_at(levels, -1) AS STRING)").alias("digest")
    blocks = stored(blocks.select("tree", "size", "block", "members", F.expr("slice(levels, 1, size(levels) - 1)").alias("levels"), top), "merkle-blocks")
    tops = blocks.select("tree", F.col("block").alias("place"), "digest", "size")
    member = F.explode(F.expr(f"transform(members, member -> named_struct('node', member, 'proof', {SIBLINGS}))"))
    if tops.where(f"size > {BLOCK}").isEmpty():
        roots = tops.select("tree", F.col("digest").alias("root"))
        return blocks.select("tree", member.alias("m")).select("tree", "m.node.*", "m.proof"), roots
    tops = tops.withColumns({"size": F.expr(f"(size + {BLOCK - 1}) DIV {BLOCK}"), "row": F.lit(0)})
    above, roots = _proven(tops)
    above = above.select("tree", F.col("place").alias("block"), F.col("proof").alias("above"))
    blocks = blocks.join(broadcast_if_small(above, PROOFS_TO_BROADCAST), ["tree", "block"])
    proven = blocks.select("tree", "above", member.alias("m"))
    return proven.select("tree", "m.node.*", F.concat("m.proof", "above").alias("proof")), roots


def merkle_manifest(
    docs: DataFrame, columns: list[str], id_col: str = "doc_id", group_col: str = "lang", keep: dict[str, Column] | None = None
) -> DataFrame:
    """Every row's ``leaf``, the ``subroot`` of its group, the ``root`` of all rows, and the ``proof`` from leaf to root.

    Returns ``id_col`` and the columns of ``keep``, which are computed from ``docs``, besides. ``columns`` are those that the
    leaves cover. A proof lists, level by level, the digests ``before`` and ``after`` the row's own (one is empty, or both).
    Nulls count as values of their own: rows without a group form one, the first, and rows without an id
    come first in theirs. Rows that repeat an id are leaves each, in order of their digests. Other columns are
    ignored; an empty table gives an empty manifest.
    """
    kept = F.struct(docs[id_col].alias("id"), *(value.alias(name) for name, value in (keep or {}).items()))
    leaves = docs.select(sortable(docs[group_col]).alias("tree"), leaf_digest(*(docs[c] for c in columns)).alias("digest"), kept.alias("kept"))
    leaves = in_order(leaves, "tree", F.asc_nulls_first("kept.id"), "digest")
    proven, subroots = _proven(leaves.select("tree", "size", "place", "digest", F.col("kept").alias("row")))
    groups = in_order(subroots.select(F.lit("").alias("all"), "tree", "root"), "all", "tree")
    tops, roots = _proven(groups.select(F.col("all").alias("tree"), "size", "place", F.col("root").alias("digest"), F.col("tree").alias("row")))
    tops = tops.select(F.col("row").alias("tree"), F.col("digest").alias("subroot"), F.col("proof").alias("above"))
    root = roots.agg(F.first("root")).first()[0]
    return proven.join(broadcast_if_small(tops, PROOFS_TO_BROADCAST), "tree").select(
        F.col("row.id").alias(id_col),
        *(F.col(f"row.{name}").alias(name) for name in keep or {}),
        F.col("digest").alias("leaf"),
        "subroot",
        F.lit(root).cast("string").alias("root"),
        F.concat("proof", "above").alias("proof"),
    )

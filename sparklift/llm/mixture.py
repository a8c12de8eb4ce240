"""Mix sources to target weights, by repeating or dropping whole documents.

Every source gets a target number of words. The whole part of target by size says how often each of its
documents is taken for certain. The words that remain are filled by Pareto order sampling: each document draws a
random number, its odds are divided by the odds of its inclusion, and documents are taken from the lowest
up until the words are full. Long documents have lower odds, so none of them uses up what a small source has left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklift.config import broadcast_if_small, cut_lineage
from sparklift.llm.ordered import in_order, running, sortable
from sparklift.llm.storage import stored

MOST_COPIES = 3
# Where the next document in order no longer fits, this many more of its source are tried for the last words.
LAST_TRIED = 1000
WHITE_SPACE = " \t\n\x0b\f\r"

# Of the documents tried, in order, all that fit; then the one, if any, that comes nearer to the target than none.
FILLED = """aggregate(tried, named_struct('room', room - used, 'taken', CAST(array() AS ARRAY<BIGINT>), 'missed', slice(tried, 1, 0)),
    (sum, doc) -> IF(doc.words <= sum.room,
        named_struct('room', sum.room - doc.words, 'taken', array_append(sum.taken, doc.row), 'missed', sum.missed),
        named_struct('room', sum.room, 'taken', sum.taken, 'missed', array_append(sum.missed, doc))))"""
NEAREST = """array_min(transform(
    filter(filled.missed, doc -> doc.words < 2 * filled.room),
    doc -> named_struct('off', abs(doc.words - filled.room), 'row', doc.row))).row"""


def word_count(text: Column) -> Column:
    """The number of words of a text, parted by white space; none in a null."""
    words = F.split(F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE)), " ")
    return F.coalesce(F.size(F.array_remove(words, "")), F.lit(0)).cast("long")


def with_targets(sources: DataFrame) -> DataFrame:
    """``sources`` (``source_size``, ``weight``) with ``target``, which add up to all sizes.

    Targets are in proportion to weights. None exceeds ``MOST_COPIES`` times its source; what is over goes to the others
    by weight, which can fill further ones, until none is above. Only sums leave the cluster.
    """
    most = F.col("source_size") * MOST_COPIES
    total = sources.agg(F.sum("source_size")).first()[0]
    full, share = None, 0.0
    while True:
        is_full = most <= F.lit(share) * F.col("weight")
        count, used, weight = sources.agg(F.count_if(is_full), F.sum(F.when(is_full, most)), F.sum(F.when(~is_full, F.col("weight")))).first()
        if count == full or not weight:
            return sources.withColumn("target", F.when(is_full, most).otherwise(F.lit(share) * F.col("weight")).cast("double"))
        full, share = count, (total - (used or 0)) / weight


def mixture(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often a mixture takes each document: ``id_col``, ``size``, ``source_size``, ``target`` and ``copies``.

    ``weights`` has a row for each source, with columns ``source_col`` and ``weight``; a null is a source like others, and sources
    without a weight get none of the mixture. Sizes count words. A source's words come within half of a small document of
    its target, and the same rows always give the same mixture. A null or empty text has no words and isn't repeated;
    rows that repeat an id are documents of their own. Other columns are ignored; an empty table gives an empty result.
    """
    chance = (F.shiftrightunsigned(F.xxhash64(docs[id_col], docs[text_col]), 12) + 0.5) / float(1 << 52)
    rows = docs.select(docs[id_col].alias("id"), sortable(docs[source_col]).alias("source"), word_count(docs[text_col]).alias("words"), chance.alias("chance"))
    rows = stored(rows, "sized-documents")
    weights = weights.select(sortable(weights[source_col]).alias("source"), weights["weight"].cast("double").alias("weight"))
    sources = rows.groupBy("source").agg(F.sum("words").alias("source_size")).join(weights, "source", "left").fillna(0.0, ["weight"])
    sources = with_targets(cut_lineage(sources)).withColumn("whole", F.floor(F.try_divide("target", "source_size")))
    sources = sources.fillna(0, ["whole"]).withColumn("room", F.col("target") - F.col("whole") * F.col("source_size"))
    rows = rows.join(broadcast_if_small(sources.drop("weight")), "source")

    words, room, chance = F.col("words"), F.col("room"), F.col("chance")
    inclusion = room / F.col("source_size") / (1 + words / room)
    odds = F.when((room > 0) & (words > 0), (chance / (1 - chance)) / (inclusion / (1 - inclusion)))
    drawn = in_order(rows.withColumn("odds", odds).drop("chance"), "source", F.asc_nulls_last("odds"), "id", "words")
    drawn = stored(running(drawn, "source", {"upto": words}).withColumn("fits", F.coalesce(F.col("odds").isNotNull() & (F.col("upto") <= room), F.lit(False))), "drawn-documents")

    is_open = "odds IS NOT NULL AND NOT fits"
    edges = drawn.where("odds IS NOT NULL").groupBy("source").agg(
        F.min(F.when(~F.col("fits"), F.col("place"))).alias("next"), F.coalesce(F.max(F.when(F.col("fits"), F.col("upto"))), F.lit(0)).alias("used")
    )
    tried = drawn.where(is_open).join(broadcast_if_small(edges), "source").where(F.col("place") < F.col("next") + LAST_TRIED)
    tried = tried.groupBy("source", "room", "used").agg(F.sort_array(F.collect_list(F.struct("place", "words", "row"))).alias("tried"))
    last = tried.select(F.expr(FILLED).alias("filled")).select(F.explode(F.array_append("filled.taken", F.expr(NEAREST))).alias("row"))
    last = broadcast_if_small(last.where("row IS NOT NULL").withColumn("is_last", F.lit(True)))
    is_extra = F.col("fits") | F.coalesce("is_last", F.lit(False))
    return drawn.join(last, "row", "left").select(
        F.col("id").alias(id_col), words.alias("size"), "source_size", "target", (F.col("whole") + is_extra.cast("long")).alias("copies")
    )

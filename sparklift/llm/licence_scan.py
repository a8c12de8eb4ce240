"""Find licence notices in texts by the Dice coefficient over word bigrams.

Passages are the lines of a text, its blocks between blank lines, and the text itself. A line or block is compared
with licence templates as a set of word bigrams, in lower case and without punctuation: twice the number
of shared bigrams over the sum of both sizes. If it isn't similar as a whole, windows of each template's
length are compared at every place where they can be, so notices inside longer passages are found too.

A coefficient of t needs t / (2 - t) of a template's bigrams. So a few words of each template are enough
to cover more bigrams than may be missing, and a passage with none of these words is never compared.

Everything runs in Spark's own functions, row by row; texts are not shuffled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklift.llm.licence_texts import LICENCES

LEAST_DICE = 0.8

# Lines of punctuation only, as between the paragraphs of a source comment, are blank too.
BLANK_LINES = r"\r?\n(?:[^\p{L}\p{N}\n]*\n)+"
# Each word with what follows it, so that a run of them is a piece of the text.
PIECES = "regexp_extract_all(passage, '[A-Za-z0-9]+[^A-Za-z0-9]*', 0)"
WORDS = "transform(pieces, piece -> lower(regexp_extract(piece, '^[A-Za-z0-9]+', 0)))"
PAIRS = "transform(words, (word, k) -> concat(coalesce(get(words, k - 1), '^'), ' ', word))"
# A start mark makes a bigram of the first word too, so that a lone word isn't an empty set.
BIGRAMS = "array_distinct(concat(array(concat('^ ', get(words, {start}))), slice(pairs, {start} + 2, {n} - 1)))"
DICE = f"transform(array({BIGRAMS}), found -> 2 * size(array_intersect(found, t.expected)) / (size(found) + size(t.expected)))[0]"

# What a notice must span so that it isn't found in a smaller passage.
GAP = f"CASE WHEN passage RLIKE r'{BLANK_LINES}' THEN r'{BLANK_LINES}' WHEN contains(passage, '\n') THEN '\n' ELSE '' END"
# Of a text with several blocks, only windows count: a block with a few words around it is similar too.
WHOLE = f"""CASE WHEN length(gap) < 2 THEN array_min(filter(
    transform(templates, t -> named_struct('far', -{DICE.format(start="0", n="size(words)")}, 'licence', t.licence)), x -> -x.far >= {{least}})) END"""
# Windows around the telling words of templates that share enough bigrams with the passage, without the words at
# their ends that aren't the template's.
WINDOWS = f"""flatten(transform(
    transform(
        filter(templates, t -> size(words) > 0 AND size(array_intersect(pairs, t.expected)) >= t.needed - 1),
        t -> named_struct('licence', t.licence, 'expected', t.expected, 'telling', t.telling, 'n_words', least(t.n_words, size(words)))),
    t -> array_distinct(transform(
        transform(
            filter(
                array_distinct(flatten(transform(
                    filter(sequence(0, size(words) - 1), k -> array_contains(t.telling, get(words, k))),
                    k -> sequence(greatest(k - t.n_words + 1, 0), least(k, size(words) - t.n_words))))),
                a -> {DICE.format(start="a", n="t.n_words")} >= {{least}}),
            a -> transform(
                array(filter(sequence(a, a + t.n_words - 1), k ->
                    (k > a AND array_contains(t.expected, get(pairs, k)))
                    OR (k < a + t.n_words - 1 AND array_contains(t.expected, get(pairs, k + 1))))),
                own -> named_struct('start', coalesce(array_min(own), a), 'stop', coalesce(array_max(own), a) + 1))[0]),
        x -> named_struct('far', -{DICE.format(start="x.start", n="(x.stop - x.start)")}, 'size', x.start - x.stop,
            'licence', t.licence, 'start', x.start, 'stop', x.stop)))))"""
# The most similar windows that don't overlap; a window inside one line or block is found there.
NOTICES = """CASE
    WHEN whole IS NOT NULL THEN array(named_struct('passage', passage, 'far', whole.far, 'licence', whole.licence))
    ELSE filter(
        transform(
            aggregate(array_sort(windows), slice(windows, 1, 0), (best, x) ->
                if(exists(best, y -> x.start < y.stop AND y.start < x.stop), best, array_append(best, x))),
            x -> named_struct('passage', regexp_replace(array_join(slice(pieces, x.start + 1, x.stop - x.start), ''), '[^A-Za-z0-9]+$', ''),
                'far', x.far, 'licence', x.licence)),
        x -> x.passage RLIKE gap)
    END"""


def comparable(licence: str, template: str, least: float) -> tuple[str, list[str], int, int, list[str]]:
    """A template's bigrams, its length, how many bigrams a similar passage shares, and words of which it has one at least."""
    words = re.findall("[a-z0-9]+", template.lower())
    expected = set(zip(["^", *words], words, strict=False))
    needed = math.ceil(len(expected) * least / (2 - least) - 1e-9)
    telling, covered = [], set()
    for word in sorted(set(words), key=lambda word: (-len(word), word)):  # long words are rare
        if len(covered) > len(expected) - needed:
            break
        telling.append(word)
        covered |= {pair for pair in expected if word in pair}
    return licence, sorted(map(" ".join, expected)), len(words), needed, telling


def licence_notices(
    docs: DataFrame, licences: Mapping[str, Sequence[str]] = LICENCES, least: float = LEAST_DICE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every licence notice in ``docs``: ``id_col``, ``passage`` (its text), ``licence`` and ``dice``.

    A passage that is similar to several templates counts for the most similar one, and for the first
    licence by name among equals. A passage that a document repeats is reported once, also where rows
    repeat an id. Null and empty texts have no notices. Other columns are ignored; an empty table gives
    an empty result.
    """
    templates = [comparable(licence, text, least) for licence, texts in licences.items() for text in texts]
    telling = sorted({word for *_, words in templates for word in words})

    def may_have_notice(text: Column) -> Column:
        # An array of one, so that the text is put in lower case once and not for every word.
        return F.exists(F.array(F.lower(text)), lambda lower: reduce(or_, (F.contains(lower, F.lit(word)) for word in telling), F.lit(False)))

    schema = "templates array<struct<licence string, expected array<string>, n_words int, needed int, telling array<string>>>"
    known = F.broadcast(docs.sparkSession.createDataFrame([(templates,)], schema))
    text = docs[text_col]
    # Outer explodes, since filters that Spark derives from inner ones would compute their arrays again.
    passages = F.array_distinct(F.concat(F.split(text, r"\r?\n"), F.split(text, BLANK_LINES), F.array(text)))
    rows = docs.where(may_have_notice(text)).select(docs[id_col].alias("id"), F.explode_outer(passages).alias("passage"))
    rows = rows.where(may_have_notice(F.col("passage"))).crossJoin(known)
    for name, expression in {"pieces": PIECES, "words": WORDS, "pairs": PAIRS, "gap": GAP, "whole": WHOLE.format(least=least)}.items():
        rows = rows.withColumn(name, F.expr(expression))
    rows = rows.withColumn("windows", F.when(F.col("whole").isNull(), F.expr(WINDOWS.format(least=least))))
    found = rows.select("id", F.explode_outer(F.expr(NOTICES)).alias("notice")).where("notice IS NOT NULL").select("id", "notice.*")
    best = found.groupBy("id", "passage").agg(F.min(F.struct("far", "licence")).alias("best"))
    return best.select(F.col("id").alias(id_col), "passage", "best.licence", (-F.col("best.far")).alias("dice"))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices in the whole ``documents`` table."""
    return licence_notices(spark.read.parquet(f"{tables_dir}/documents.parquet"))

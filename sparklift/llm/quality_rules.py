"""Quality rules kept in a ledger: measure and judge every text once, decide as often as needed.

The ledger holds a text's measurements and one bit for each rule that it fails. A policy is a set of
rules, so applying one, comparing two, or asking what a policy would reject without one of its rules
needs only bit operations on the ledger, and never the texts again.

Everything is computed inside each row with Spark's own functions; no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklift.functions.columns import seal

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Each rule holds where a text fails it. A rule's bit is its place here, so new rules go to the end.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_passages": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "symbols": "100 * n_symbols > 10 * n_words",
    "capitals": "100 * n_capitals > 40 * word_chars",
    "word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
}
# A published policy never changes; a new one gets a new name.
POLICIES = {
    "base-1": ("too_few_words", "repeated_passages"),
    "web-1": tuple(RULES),
}


def rule_bits(rules: Iterable[str]) -> int:
    """The bits of the named rules."""
    places = list(RULES)
    return sum(1 << places.index(rule) for rule in rules)


# Measurements in the order in which they build on each other. Equal three-word windows are found by
# sorting numbers that hold a window's hash above its place; each repeated window then counts three words,
# less its overlap with the one before.
STEPS = [
    {
        "words": f"array_remove(split(translate(text, '{WHITE_SPACE}', '      '), ' '), '')",
        "lines": f"filter(split(text, '\\n'), line -> translate(line, '{WHITE_SPACE}', '') <> '')",
        "word_chars": f"CAST(length(translate(text, '{WHITE_SPACE}', '')) AS BIGINT)",
        "n_symbols": f"CAST(length(text) - length(translate(text, '{SYMBOLS}', '')) AS BIGINT)",
        "n_capitals": f"CAST(length(text) - length(translate(text, '{CAPITALS}', '')) AS BIGINT)",
    },
    {
        "n_words": "CAST(size(words) AS BIGINT)",
        "n_lines": "CAST(size(lines) AS BIGINT)",
        "n_dup_lines": "CAST(size(lines) - size(array_distinct(lines)) AS BIGINT)",
        "windows": """sort_array(transform(
            slice(words, 1, greatest(size(words) - 2, 0)),
            (word, place) -> shiftrightunsigned(xxhash64(word, get(words, place + 1), get(words, place + 2)), 1)
                DIV size(words) * size(words) + place))""",
    },
    {
        "repeated": """sort_array(transform(
            filter(windows, (window, k) -> window DIV n_words = get(windows, k - 1) DIV n_words
                OR window DIV n_words = get(windows, k + 1) DIV n_words),
            window -> window % n_words))""",
    },
    {
        "n_repeat_words": """aggregate(repeated, named_struct('n', 0L, 'last', -3L),
            (sum, place) -> named_struct('n', sum.n + least(3L, place - sum.last), 'last', place), sum -> sum.n)""",
    },
]
MEASURES = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")


def _judged(rows: DataFrame) -> DataFrame:
    """``rows`` with the measurements of their ``text`` and the bits of the rules that it fails.

    The result is sealed: a filter on it must not repeat the measurements element by element.
    """
    for step in STEPS:
        rows = rows.withColumns({name: F.expr(sql) for name, sql in step.items()})
    failed = [F.when(F.expr(rule), 1 << k).otherwise(0).cast("long") for k, rule in enumerate(RULES.values())]
    kept = [name for name in rows.columns if name in ("id", "row") or name in MEASURES]
    return seal(rows.select(*kept, sum(failed[1:], failed[0]).alias("failed")))


def quality_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, the measurements of the whole text, and ``failed``, the bits of the rules that it fails.

    A null or empty text has no words, so it fails the least number of words. Repeated rows stand in the
    ledger each time. Other columns are ignored; an empty table gives an empty ledger.
    """
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    return _judged(docs.select(docs[id_col].alias("id"), text.alias("text"))).select(F.col("id").alias(id_col), *MEASURES, "failed")


def passing(docs: DataFrame, policy: str, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text fails no rule of the policy."""
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    rows = docs.select(F.struct(*(docs[name] for name in docs.columns)).alias("row"), text.alias("text"))
    return _judged(rows).where(passes(policy)).select("row.*")


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(rule_bits(POLICIES[policy])).cast("long")) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy, how many texts fail it, and how many it alone rejects.

    One pass over the ledger: rows are first counted by their failure bits, of which there are few.
    """
    bits = F.col("failed").bitwiseAND(F.lit(rule_bits(POLICIES[policy])).cast("long"))
    counts = ledger.groupBy(bits.alias("bits")).agg(F.count("*").alias("texts"))
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(rule_bits([r])).cast("long").alias("bit")) for r in POLICIES[policy])))
    return (
        counts.select("bits", "texts", rules.alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("texts")).otherwise(0)).alias("fail"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("texts")).otherwise(0)).alias("fail_only_this"),
        )
    )


def quality_ruled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table with its measurements and the verdict of the current policy."""
    ledger = quality_ledger(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return ledger.withColumns({"base_failed": ~passes("base-1"), "kept": passes("web-1")})

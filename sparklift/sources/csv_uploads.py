"""Uploaded CSV files to canonical events, mapped by header name.

Each upload row holds one whole file. Records are cut out of the content with one linear regular
expression that treats quoted fields as atomic (so quoted commas, doubled quotes and quoted
newlines survive, CRLF equals LF and blank lines vanish); each record is split at the commas that
lie outside quotes, and quoted fields are unquoted. Fields are then picked by the position of each
canonical name in the file's own header, so files with reordered or extra columns load correctly.
All of it runs as built-in expressions, file by file, in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import filter_computed, float_text_to_double, parse_event_time, parse_json, seal
from ..tables import CANONICAL_COLUMNS

# One CSV record: quoted fields (with doubled quotes and newlines inside) or any other characters
# up to an unquoted line break.
RECORD_PATTERN = r'((?:"(?:[^"]++|"")*+"|[^"\r\n]++)++)'
# One field after its comma; quotes count where they open the field. The parts are possessive, so fields are
# read once from left to right, in constant stack space however many quotes they hold.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'


def _records(content: Column) -> Column:
    return F.regexp_extract_all(content, F.lit(RECORD_PATTERN), F.lit(1))


def _unquote(field: Column) -> Column:
    """A quoted field without its quotes and with doubled quotes undone; empty cells are NULL."""
    quoted = F.startswith(field, F.lit('"')) & F.endswith(field, F.lit('"')) & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - F.lit(2)), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(quoted, inner).otherwise(field), F.lit(""))


def _fields(record: Column) -> Column:
    """A record's fields as an array of strings."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), F.lit(1)), _unquote)


def _header_names(content: Column) -> Column:
    """The first record's names, exactly as written (case, blanks and a byte-order mark count)."""
    return _fields(F.try_element_at(_records(content), F.lit(1)))


def audit_headers(uploads: DataFrame) -> DataFrame:
    """Per file: ``ok`` when all ten canonical names are in its header, any order, extras allowed;
    ``missing`` lists the absent ones in canonical order."""
    names = _header_names(F.col("content"))
    staged = uploads.select("object_path", names.alias("_names"))
    missing = F.filter(F.array(*[F.lit(c) for c in CANONICAL_COLUMNS]), lambda c: ~F.array_contains("_names", c))
    return staged.select("object_path", (F.size(missing) == 0).alias("ok"), missing.alias("missing"))


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Rows of every file whose header is complete, with the ten canonical columns (as text) and
    ``object_path``. Files failing the header audit give no rows."""
    staged = uploads.select("object_path", _records(F.col("content")).alias("_records"))
    staged = staged.select(
        "object_path", "_records", _fields(F.try_element_at("_records", F.lit(1))).alias("_names")
    )
    ok = F.forall(F.array(*[F.lit(c) for c in CANONICAL_COLUMNS]), lambda c: F.array_contains("_names", c))
    accepted = filter_computed(staged, ok)
    rows = accepted.select(
        "object_path", "_names", F.posexplode("_records").alias("_pos", "_record")
    ).where(F.col("_pos") > 0)
    parsed = rows.select("object_path", "_names", "_pos", _fields(F.col("_record")).alias("_f"))
    return seal(parsed.select(
        "object_path",
        "_pos",
        *[
            F.nullif(F.try_element_at("_f", F.array_position("_names", F.lit(c)).cast("int")), F.lit("")).alias(c)
            for c in CANONICAL_COLUMNS
        ],
    ))


def coerce_fields(rows: DataFrame) -> DataFrame:
    """Type the text cells: timestamps as event times, revenue as a number (NULL when it does not
    parse; NaN and Infinity parse), properties kept when JSON and replaced by ``{}`` otherwise."""
    props = F.col("properties")
    return rows.withColumns(
        {
            "_ts_text": F.col("timestamp"),
            "timestamp": parse_event_time("timestamp"),
            "revenue_usd": float_text_to_double("revenue_usd"),
            "properties": F.when(props.isNull(), props)
            .when(parse_json(props).isNull(), F.lit("{}"))
            .otherwise(props),
        }
    )


def split_loaded(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Loaded rows and dead letters: rows lacking event_id, timestamp, event_type or
    source_platform, or with an unparseable timestamp, are dead letters (with ``reason``)."""
    reason = (
        F.when(
            F.col("event_id").isNull()
            | F.col("_ts_text").isNull()
            | F.col("event_type").isNull()
            | F.col("source_platform").isNull(),
            F.lit("missing field"),
        ).when(F.col("timestamp").isNull(), F.lit("bad timestamp"))
    )
    staged = typed.withColumn("reason", reason)
    good = filter_computed(staged, F.col("reason").isNull()).drop("reason", "_ts_text")
    bad = filter_computed(staged, F.col("reason").isNotNull()).drop("_ts_text")
    return good, bad

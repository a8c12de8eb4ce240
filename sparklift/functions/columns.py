"""Column expressions shared by the jobs. All are built-in Spark expressions, so they run inside
whole-stage code generation and never call back into Python."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Event time text: date, 'T' or a space, time with an optional fraction, then 'Z', an offset or
# nothing (meaning UTC).
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
# A decimal number written as text: sign, digits, point, exponent.
DECIMAL_TEXT_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Text a general-purpose float parser accepts: surrounding blanks, digit groups separated by single
# underscores, nan, inf and infinity in any case.
_DIGITS = r"\d(?:_?\d)*"
FLOAT_TEXT_PATTERN = (
    r"(?i)^\s*[+-]?(?:(?:" + _DIGITS + r"(?:\.(?:" + _DIGITS + r")?)?|\." + _DIGITS + r")"
    r"(?:e[+-]?" + _DIGITS + r")?|nan|inf|infinity)\s*$"
)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(col_(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def parse_event_time(text: str | Column) -> Column:
    """Parse event time text; NULL when it does not follow the accepted forms.

    Offsets are applied; text without a zone is UTC.
    """
    t = col_(text)
    normalized = F.regexp_replace(t, " ", "T")
    zoned = F.when(F.regexp(t, F.lit(r"(Z|[+-]\d{2}:\d{2})$")), normalized).otherwise(
        F.concat(normalized, F.lit("Z"))
    )
    parsed = F.try_to_timestamp(zoned, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"))
    return F.when(F.regexp(t, F.lit(EVENT_TIME_PATTERN)), parsed)


def decimal_text_to_double(text: str | Column) -> Column:
    """A decimal number in text form as a double; NULL for anything else."""
    t = col_(text)
    return F.when(F.regexp(t, F.lit(DECIMAL_TEXT_PATTERN)), t.try_cast("double"))


def float_text_to_double(text: str | Column) -> Column:
    """Text parsed the way a general-purpose float parser does; NULL when it is not a number."""
    t = col_(text)
    cleaned = F.trim(F.regexp_replace(t, "_", ""))
    lowered = F.lower(F.regexp_replace(cleaned, r"^[+-]", ""))
    sign = F.when(F.startswith(cleaned, F.lit("-")), F.lit(-1.0)).otherwise(F.lit(1.0))
    special = (
        F.when(lowered == "nan", F.lit(float("nan")))
        .when(lowered.isin("inf", "infinity"), sign * F.lit(float("inf")))
    )
    return F.when(
        F.regexp(t, F.lit(FLOAT_TEXT_PATTERN)), F.coalesce(special, cleaned.try_cast("double"))
    )


def has_text(c: str | Column) -> Column:
    """True when the value holds at least one non-white-space character (Unicode white space
    included); NULL stays NULL."""
    return F.regexp(col_(c), F.lit(r"(?U)\S"))


def is_present(c: str | Column) -> Column:
    """Non-NULL and not the empty string (white space counts as present)."""
    c = col_(c)
    return c.isNotNull() & (c != F.lit(""))


def revenue_value(c: str | Column = "revenue_usd") -> Column:
    """Revenue with NULL and NaN counted as zero; negative values (refunds) are kept."""
    c = col_(c)
    return F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0))


def to_utc_timestamp_literal(value) -> Column:
    """A split or bound given as a date, a datetime or text; zone-less values are UTC."""
    import datetime as dt

    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return F.to_timestamp(
            F.lit(value.strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
        )
    if isinstance(value, dt.date):
        return F.to_timestamp(F.lit(value.isoformat() + "T00:00:00Z"), "yyyy-MM-dd'T'HH:mm:ssXXX")
    return parse_split_text(F.lit(str(value)))


def parse_split_text(text: str | Column) -> Column:
    """A split given as text: a date (midnight UTC) or a date-time, zone-less meaning UTC."""
    t = F.trim(col_(text))
    as_date = F.when(F.regexp(t, F.lit(r"^\d{4}-\d{2}-\d{2}$")), F.concat(t, F.lit("T00:00:00Z")))
    return F.coalesce(parse_event_time(as_date), parse_event_time(t))


def iso_utc_micros_text(ts: str | Column, zone_suffix: str = "+00:00") -> Column:
    """ISO-8601 UTC text with six fraction digits, e.g. 2025-10-03T14:05:09.000000+00:00."""
    c = col_(ts)
    micros = F.unix_micros(c)
    secs = F.floor(micros / F.lit(1_000_000))
    frac = micros - secs * F.lit(1_000_000)
    base = F.date_format(F.timestamp_seconds(secs), "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(
        c.isNotNull(), F.concat(base, F.lit("."), F.lpad(frac.cast("string"), 6, "0"), F.lit(zone_suffix))
    )


def filter_computed(df, condition: Column):
    """Filter on columns computed by earlier projections without re-deriving them in the scan.

    Catalyst pushes a filter below the projections that compute its columns, substituting their
    definitions; for long parse-and-validate chains that puts the whole chain into the filter and
    evaluates it twice. Filters never move below a projection holding a non-deterministic column,
    so a partition-id column (tested by an always-true condition) keeps the filter above the
    projections and each row is parsed once.
    """
    fenced = df.withColumn("_partition", F.spark_partition_id())
    return fenced.where(condition & (F.col("_partition") >= F.lit(0))).drop("_partition")


def parse_json(text) -> Column:
    """JSON text as a VARIANT; NULL unless the whole text is one JSON value.

    The built-in parser stops after the first value. Inside an array and before an end mark, anything
    that follows the value either breaks the array or moves the mark. The mark is the text's own digest, so no
    text can hold it.
    """
    mark = F.sha2(text, 256)
    wrapped = F.struct(F.try_parse_json(F.concat(F.lit("["), text, F.lit(', "'), mark, F.lit('"]'))).alias("value"), mark.alias("mark"))

    def first_if_only(parsed: Column) -> Column:
        value = parsed["value"]
        ends_there = (F.try_variant_get(value, "$[1]", "string") == parsed["mark"]) & F.try_variant_get(value, "$[2]", "variant").isNull()
        return F.when(ends_there, F.try_variant_get(value, "$[0]", "variant"))

    # As an element, the parsed value is computed once, although three places read it.
    return F.get(F.transform(F.array(wrapped), first_if_only), F.lit(0))


def seal(df):
    """The same rows and columns behind a barrier that filters added later do not cross.

    Catalyst pushes a filter below the projections that compute its columns by substituting
    their definitions. Through a long parse-and-validate chain, whose columns are each used
    several times by the next step, that substitution multiplies the expression at every step
    and can make planning explode. Filters never move below a projection holding a
    non-deterministic expression, so the output row is built once inside such a projection (an
    always-true partition-id test) and unpacked above it.
    """
    cols = df.columns
    boxed = df.select(F.when(F.spark_partition_id() >= F.lit(0), F.struct(*[F.col(c) for c in cols])).alias("_row"))
    return boxed.select(*[F.col("_row")[c].alias(c) for c in cols])

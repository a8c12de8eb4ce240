"""Multi-touch credit of conversions to marketing channels.

A conversion's touches are the same user's events on one of the marketing channels within the
lookback window before it (both ends inclusive; the conversion itself is a touch when its channel
qualifies). Touches are ordered by time, then channel, then event id.

Every rule here needs only a few aggregates of a conversion's touches: how many per channel, the
first and last touch, and decay-weighted sums per channel. All of them combine across disjoint
pieces (sums add, firsts and lasts are minima and maxima). Time is cut into buckets as long as the
lookback, so a lookback always is the end of one bucket and the start of the next, and nothing ever
pairs a conversion with its touches:

* the conversion's own bucket: a running window over the user's touches in it;
* the bucket where the lookback starts: a window that runs backwards to a row placed at the start.

Both windows only keep running values, and Spark spills their rows if a user has very many. Decay
weights are kept relative to the bucket's start, so no exponent leaves a small range. Credits are
then summed per channel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import cut_lineage
from ..functions.columns import revenue_value

# The marketing channels that count as touches, matched exactly.
TOUCH_CHANNELS = ["paid_search", "social", "email", "display", "affiliate", "referral"]
DAY_MICROS = 86_400_000_000
RESULT_COLUMNS = ["marketing_channel", "conversions", "revenue"]
# Conversion paths of one user are written out by several tasks beyond this many entries.
PATH_ENTRIES_IN_PART = 5_000_000


def _touch_aggs(frame, touch, channels, weight) -> dict:
    order_key = F.struct(F.col("t"), F.col("channel"), F.col("event_id"))
    recent_key = F.struct((-F.col("t")).alias("t"), F.col("channel"), F.col("event_id"))
    aggs = {
        "k": F.sum(touch.cast("long")).over(frame),
        "first": F.min(F.when(touch, order_key)).over(frame),
        "last": F.max(F.when(touch, order_key)).over(frame),
        "recent": F.min(F.when(touch, recent_key)).over(frame),
    }
    for ch in channels:
        is_ch = touch & (F.col("channel") == F.lit(ch))
        aggs[f"n_{ch}"] = F.sum(is_ch.cast("long")).over(frame)
        aggs[f"w_{ch}"] = F.sum(F.when(is_ch, weight).otherwise(F.lit(0.0))).over(frame)
    return aggs


def conversion_windows(
    events: DataFrame,
    window_days: int = 30,
    half_life_days: float = 7.0,
    conversion_event: str = "conversion",
    channels: list[str] = TOUCH_CHANNELS,
) -> DataFrame:
    """One row per conversion with the aggregates of its touches.

    Columns: ``user``, ``revenue``, ``k`` (touches), ``n_<channel>`` (touches per channel),
    ``first`` and ``last`` (structs of time, channel, event id in touch order), ``recent`` (the
    touch with the greatest time, then smallest channel and event id), ``w_<channel>``
    (time-decay weights per channel, halving every ``half_life_days``).
    """
    span = window_days * DAY_MICROS
    half_life = half_life_days * DAY_MICROS
    base = events.where(F.col("user_anonymous_id").isNotNull()).select(
        F.col("user_anonymous_id").alias("user"),
        F.unix_micros("timestamp").alias("t"),
        "event_id",
        "marketing_channel",
        "event_type",
        "revenue_usd",
    )
    touches = base.where(F.col("marketing_channel").isin(*channels)).select(
        "user", "t", "event_id", F.col("marketing_channel").alias("channel"), F.lit("touch").alias("kind")
    )
    conversions = base.where(F.col("event_type") == F.lit(conversion_event)).select("user", "t", revenue_value("revenue_usd").alias("revenue"))
    # Conversions of a user at one instant have the same touches, so they share the rows that mark both edges.
    instants = conversions.select("user", "t").distinct()
    edges = instants.select("user", F.inline(F.array(
        F.struct(F.col("t"), F.lit("end").alias("kind")), F.struct((F.col("t") - span).alias("t"), F.lit("start").alias("kind"))
    )))
    rows = touches.unionByName(edges, allowMissingColumns=True).withColumn("b", F.floor(F.col("t") / F.lit(span)))
    weight = F.pow(F.lit(2.0), (F.col("t") - F.col("b") * F.lit(span)) / F.lit(half_life))

    def running(order: Column, edge: str, prefix: str) -> DataFrame:
        """The aggregates of the touches that come before each such edge in its bucket, in this order."""
        frame = Window.partitionBy("user", "b").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        aggs = _touch_aggs(frame, F.col("kind") == "touch", channels, weight)
        return rows.select("user", "t", "b", "kind", *[agg.alias(prefix + name) for name, agg in aggs.items()]).where(F.col("kind") == edge)

    right = running(F.asc("t"), "end", "r_").drop("kind")
    # Read backwards, a frame grows and is updated at each row, while one that shrinks would be computed anew.
    left = running(F.desc("t"), "start", "l_").drop("kind", "b").withColumn("t", F.col("t") + span)

    def decayed(weights: str, b: Column) -> Column:
        return F.col(weights) * F.pow(F.lit(2.0), (b * F.lit(span) - F.col("t")) / F.lit(half_life))

    return conversions.join(right.join(left, ["user", "t"]), ["user", "t"]).select(
        "user",
        "t",
        "revenue",
        (F.col("l_k") + F.col("r_k")).alias("k"),
        F.least("l_first", "r_first").alias("first"),
        F.greatest("l_last", "r_last").alias("last"),
        F.least("l_recent", "r_recent").alias("recent"),
        *[(F.col(f"l_n_{ch}") + F.col(f"r_n_{ch}")).alias(f"n_{ch}") for ch in channels],
        *[(decayed(f"l_w_{ch}", F.col("b") - 1) + decayed(f"r_w_{ch}", F.col("b"))).alias(f"w_{ch}") for ch in channels],
    )


def _credits_by_channel(credited: DataFrame) -> DataFrame:
    """Sum (channel, credit) pairs of every conversion per channel."""
    nonzero = F.filter("credits", lambda c: c["credit"] != F.lit(0.0))
    return (
        credited.select("revenue", F.explode(nonzero).alias("c"))
        .groupBy(F.col("c.channel").alias("marketing_channel"))
        .agg(
            F.sum("c.credit").alias("conversions"),
            F.sum(F.col("c.credit") * F.col("revenue")).alias("revenue"),
        )
    )


def _credit(channel: Column, credit: Column) -> Column:
    return F.struct(channel.cast("string").alias("channel"), credit.cast("double").alias("credit"))


def _no_touch() -> Column:
    return F.array(_credit(F.lit(None), F.lit(1.0)))


def first_touch_credit(windows: DataFrame) -> DataFrame:
    credits = F.when(F.col("k") > 0, F.array(_credit(F.col("first.channel"), F.lit(1.0)))).otherwise(_no_touch())
    return _credits_by_channel(windows.withColumn("credits", credits))


def last_touch_credit(windows: DataFrame) -> DataFrame:
    credits = F.when(F.col("k") > 0, F.array(_credit(F.col("recent.channel"), F.lit(1.0)))).otherwise(_no_touch())
    return _credits_by_channel(windows.withColumn("credits", credits))


def linear_credit(windows: DataFrame, channels: list[str] = TOUCH_CHANNELS) -> DataFrame:
    shares = F.array(*[_credit(F.lit(ch), F.col(f"n_{ch}") / F.col("k")) for ch in channels])
    credits = F.when(F.col("k") > 0, shares).otherwise(_no_touch())
    return _credits_by_channel(windows.withColumn("credits", credits))


def position_credit(
    windows: DataFrame, channels: list[str] = TOUCH_CHANNELS, ends: float = 0.4
) -> DataFrame:
    """One touch gets 1; two get half each; otherwise the first and last get ``ends`` each and
    the middle touches share the rest equally."""
    k = F.col("k")
    first_ch = F.col("first.channel")
    last_ch = F.col("last.channel")
    middle_share = F.lit(1.0 - 2 * ends)
    many = F.array(
        _credit(first_ch, F.lit(ends)),
        _credit(last_ch, F.lit(ends)),
        *[
            _credit(
                F.lit(ch),
                middle_share
                * (
                    F.col(f"n_{ch}")
                    - (first_ch == F.lit(ch)).cast("long")
                    - (last_ch == F.lit(ch)).cast("long")
                )
                / (k - F.lit(2)),
            )
            for ch in channels
        ],
    )
    credits = (
        F.when(k == 1, F.array(_credit(first_ch, F.lit(1.0))))
        .when(k == 2, F.array(_credit(first_ch, F.lit(0.5)), _credit(last_ch, F.lit(0.5))))
        .when(k > 2, many)
        .otherwise(_no_touch())
    )
    return _credits_by_channel(windows.withColumn("credits", credits))


def time_decay_credit(windows: DataFrame, channels: list[str] = TOUCH_CHANNELS) -> DataFrame:
    total = sum((F.col(f"w_{ch}") for ch in channels), F.lit(0.0))
    shares = F.array(*[_credit(F.lit(ch), F.col(f"w_{ch}") / total) for ch in channels])
    credits = F.when(F.col("k") > 0, shares).otherwise(_no_touch())
    return _credits_by_channel(windows.withColumn("credits", credits))


def _letters(channels: list[str]) -> dict[str, str]:
    """One letter for each channel, in the order of their names."""
    return {name: chr(ord("A") + i) for i, name in enumerate(sorted(channels))}


def conversion_channel_paths(
    events: DataFrame, window_days: int = 30, conversion_event: str = "conversion", channels: list[str] = TOUCH_CHANNELS
) -> DataFrame:
    """The channel paths of all conversions, one row per converting user.

    ``letters`` has one letter for each run of touches on one channel, over all the user's time. The path of a
    conversion is a piece of it, so ``conversions`` only holds where each starts and how many runs it has:
    ``start`` (from 1), ``length``, ``n`` (conversions at that instant) and their ``revenue``. Paths of a busy user
    overlap almost wholly; written out, they would grow with the square of the user's activity. ``entries`` is
    the length of them all.
    """
    base = events.where(F.col("user_anonymous_id").isNotNull()).withColumns({"user": F.col("user_anonymous_id"), "t": F.unix_micros("timestamp")})
    letter = F.create_map(*(F.lit(x) for pair in _letters(channels).items() for x in pair))[F.col("marketing_channel")]
    touches = base.where(F.col("marketing_channel").isin(*channels)).select("user", "t", F.lit(1).alias("kind"), letter.alias("letter"))
    conversions = base.where(F.col("event_type") == conversion_event)
    conversions = conversions.select("user", "t", F.lit(2).alias("kind"), F.col("t").alias("at"), revenue_value().alias("revenue"))
    starts = conversions.select("user", (F.col("t") - window_days * DAY_MICROS).alias("t"), F.lit(0).alias("kind"), "at")
    rows = touches.unionByName(conversions, allowMissingColumns=True).unionByName(starts, allowMissingColumns=True)

    # At one instant a lookback starts before the touches, and a conversion comes after them.
    ordered = Window.partitionBy("user").orderBy("t", "kind", "letter")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.last("letter", ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("changed", F.col("letter").isNotNull() & ~F.col("letter").eqNullSafe(before))
    rows = rows.withColumns({"run": F.count_if("changed").over(so_far), "seen": F.count("letter").over(so_far)})
    following = "lead(IF(letter IS NULL, NULL, run)) IGNORE NULLS OVER (PARTITION BY user ORDER BY t, kind, letter)"
    rows = rows.withColumn("next", F.expr(following))

    is_start, is_conversion = F.col("kind") == 0, F.col("kind") == 2
    start, end = F.max(F.when(is_start, F.col("next"))), F.max(F.when(is_conversion, F.col("run")))
    any_touch = F.max(F.when(is_conversion, F.col("seen"))) > F.max(F.when(is_start, F.col("seen")))
    instants = rows.groupBy("user", "at").agg(
        F.collect_list(F.when(F.col("changed"), F.struct("run", "letter"))).alias("runs"),
        F.coalesce(start, F.lit(1)).alias("start"),
        F.when(any_touch, end - start + 1).otherwise(0).alias("length"),
        F.count_if(is_conversion).alias("n"),
        F.sum("revenue").alias("revenue"),
    )
    users = instants.groupBy("user").agg(
        F.array_sort(F.flatten(F.collect_list("runs"))).alias("runs"),
        F.collect_list(F.when(F.col("at").isNotNull(), F.struct("start", "length", "n", "revenue"))).alias("conversions"),
        F.sum("length").alias("entries"),
    )
    letters = F.array_join(F.transform("runs", lambda run: run["letter"]), "")
    return users.where(F.size("conversions") > 0).select("user", letters.alias("letters"), "conversions", "entries")


def conversion_paths(users: DataFrame, channels: list[str] = TOUCH_CHANNELS) -> DataFrame:
    """Per distinct channel path: conversions, their revenue and the distinct converting users.

    ``users`` comes from ``conversion_channel_paths``. Paths are compared by their SHA-256, and each distinct one is
    written out once, from the letters of one user who has it. A user with very long paths is dealt out in parts.
    """
    users = cut_lineage(users.withColumn("parts", F.floor(F.col("entries") / PATH_ENTRIES_IN_PART) + 1))
    piece = F.col("letters").substr(F.col("start").cast("int"), F.col("length").cast("int"))
    found = users.select("user", "parts", "letters", F.inline("conversions"))
    found = found.select(F.sha2(piece, 256).alias("id"), "n", "revenue", "user", F.struct("user", "parts", "start", "length").alias("place"))
    paths = found.groupBy("id").agg(
        F.sum("n").alias("conversions"), F.sum("revenue").alias("revenue"), F.count_distinct("user").alias("users"), F.min("place").alias("place")
    )
    paths = paths.select("place.*", F.pmod(F.xxhash64("id"), F.col("place.parts")).alias("part"), "conversions", "revenue", "users")
    letters = users.select("user", "letters", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    names = F.create_map(*(F.lit(x) for name, letter in _letters(channels).items() for x in (letter, name)))
    path = F.transform(F.filter(F.split(piece, ""), lambda letter: letter != ""), lambda letter: names[letter])
    return paths.join(letters, ["user", "part"]).select(path.alias("path"), "conversions", "revenue", "users")


def credit_by_lookback(events: DataFrame, lookbacks: tuple[int, ...] = (7, 14, 30, 90)) -> DataFrame:
    """First-touch, last-touch and linear credit per channel under several lookbacks side by side, in days.

    The touches of each lookback are summed once and serve all three rules.
    """
    rules = {"first": first_touch_credit, "last": last_touch_credit, "linear": linear_credit}
    needed = ["revenue", "k", "first", "recent", *(f"n_{ch}" for ch in TOUCH_CHANNELS)]
    credits = None
    for days in lookbacks:
        touches = cut_lineage(conversion_windows(events, days).select(needed))
        for rule, credit in rules.items():
            part = credit(touches).select(F.lit(rule).alias("rule"), F.lit(days).alias("days"), *RESULT_COLUMNS)
            credits = part if credits is None else credits.unionByName(part)
    sums = [F.sum(F.when(F.col("days") == days, F.col(c)).otherwise(0.0)).alias(f"{c}_{days}d") for c in ("conversions", "revenue") for days in lookbacks]
    return credits.groupBy("rule", "marketing_channel").agg(*sums)

"""Difference-in-differences (DiD) lift estimation over many groups in one pass.

Each event falls into one of four cells: treated or control, before or after the split. The
effect is the change in the treated cells' mean outcome minus the change in the control cells'
mean outcome, ``(m11 - m10) - (m01 - m00)``, indexed treated-then-post. This is the interaction
coefficient of a least-squares fit of the outcome on intercept, treatment, post and their
product, so inference comes from the event-level fit: with N events and four fitted means the
residual variance is ``sum(SS) / (N - 4)`` and the interaction's standard error is
``sqrt(sum(SS) / (N - 4) * sum(1 / n))``. These errors assume independent, equal-variance events.

All groups are estimated in one aggregation: every cell's count, outcome sum and centred sum of
squares are conditional aggregates of one ``groupBy(by)``, combined map-side before the shuffle,
so a group holding a third of all events costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import path_exists
from ..functions.columns import revenue_value, to_utc_timestamp_literal
from ..functions.stats import t_quantile, t_two_sided_p

INSUFFICIENT_CELLS = "insufficient data for DID (need treatment/control x pre/post)"
NO_DATA = "no data"

# Cell suffixes, treated then post.
CELLS = ("00", "01", "10", "11")

EFFECT_COLUMNS = [
    "effect_size",
    "standard_error",
    "p_value",
    "confidence_interval_lower",
    "confidence_interval_upper",
    "r_squared",
    "treatment_pre_mean",
    "control_pre_mean",
    "n_observations",
    "n_events",
    "error",
]


def treatment_flag(channel: str | Column = "paid_search") -> Column:
    """Treated when the marketing channel equals the treatment channel exactly; NULL is control."""
    ch = channel if isinstance(channel, Column) else F.lit(channel)
    return F.coalesce(F.col("marketing_channel") == ch, F.lit(False))


def post_flag(split) -> Column:
    """Post when the event time is at or after the split; the boundary is post."""
    return F.coalesce(F.col("timestamp") >= to_utc_timestamp_literal(split), F.lit(False))


def outcome_value(metric: str | Column = "conversion", conversion_event: str = "conversion") -> Column:
    """The outcome of one event.

    ``conversion``: 1 when the event type is exactly the conversion event, else 0.
    ``revenue``: revenue with NULL and NaN as 0. Any other metric: the constant 1.
    A column argument chooses the metric per row.
    """
    conv = F.coalesce((F.col("event_type") == F.lit(conversion_event)).cast("double"), F.lit(0.0))
    rev = revenue_value("revenue_usd")
    if isinstance(metric, Column):
        return F.when(metric == "conversion", conv).when(metric == "revenue", rev).otherwise(F.lit(1.0))
    if metric == "conversion":
        return conv
    if metric == "revenue":
        return rev
    return F.lit(1.0)


def with_did_flags(
    events: DataFrame,
    split,
    treatment_channel: str | Column = "paid_search",
    outcome_metric: str | Column = "conversion",
) -> DataFrame:
    return events.withColumns(
        {
            "is_treatment": treatment_flag(treatment_channel),
            "is_post": post_flag(split),
            "outcome": outcome_value(outcome_metric),
        }
    )


def in_groups(events: DataFrame, by: Sequence[str]) -> DataFrame:
    """The events that belong to a group; all of them where there is nothing to group by."""
    return events.where(F.col(by[0]).isNotNull()) if by else events


def did_cells(
    events: DataFrame,
    split,
    treatment_channel: str = "paid_search",
    outcome_metric: str = "conversion",
    by: Sequence[str] = ("campaign_id",),
) -> DataFrame:
    """One row per (group, is_treatment, is_post) with rows: counts, outcome sum, distinct users,
    the per-event rate and the sum of squared deviations from it.

    The distinct-user count is planned by Spark as an aggregate on (group, cell, user) first, so
    a hot group is spread over its users before the final count.
    """
    by = list(by)
    flagged = with_did_flags(
        events.where(F.col(by[0]).isNotNull()), split, treatment_channel, outcome_metric
    )
    keys = by + ["is_treatment", "is_post"]
    return (
        flagged.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.sum("outcome").alias("outcome_sum"),
            F.count_distinct("user_anonymous_id").alias("unique_users"),
            F.var_pop("outcome").alias("_var"),
        )
        .select(
            *keys,
            "event_count",
            "outcome_sum",
            "unique_users",
            (F.col("outcome_sum") / F.col("event_count")).alias("rate"),
            (F.col("_var") * F.col("event_count")).alias("ss"),
        )
    )


def cell_moments(flagged: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group: n, sum and centred sum of squares of the outcome for each of the four cells.

    Input needs ``is_treatment``, ``is_post`` and ``outcome``. One aggregation, partial before the
    shuffle.
    """
    aggs = []
    for cell in CELLS:
        t, p = cell[0] == "1", cell[1] == "1"
        in_cell = (F.col("is_treatment") == F.lit(t)) & (F.col("is_post") == F.lit(p))
        y = F.when(in_cell, F.col("outcome"))
        aggs += [
            F.count(y).alias(f"n{cell}"),
            F.sum(y).alias(f"s{cell}"),
            (F.var_pop(y) * F.count(y)).alias(f"ss{cell}"),
        ]
    return flagged.groupBy(*by).agg(*aggs)


def effect_from_moments(moments: DataFrame, by: Sequence[str], alpha: float = 0.05) -> DataFrame:
    """The DiD estimate and its inference from per-cell moments ``n``, ``s`` and ``ss``.

    Groups with fewer than four non-empty cells get NULL statistics and an error; with exactly
    four events the inference is NULL; the p-value is NULL when the standard error is 0.
    """
    by = list(by)
    n = {c: F.coalesce(F.col(f"n{c}"), F.lit(0)).cast("long") for c in CELLS}
    s = {c: F.coalesce(F.col(f"s{c}"), F.lit(0.0)) for c in CELLS}
    ss = {c: F.coalesce(F.col(f"ss{c}"), F.lit(0.0)) for c in CELLS}
    m = {c: F.when(n[c] > 0, s[c] / n[c]) for c in CELLS}
    total_n = n["00"] + n["01"] + n["10"] + n["11"]
    total_s = s["00"] + s["01"] + s["10"] + s["11"]
    full = (n["00"] > 0) & (n["01"] > 0) & (n["10"] > 0) & (n["11"] > 0)
    within = ss["00"] + ss["01"] + ss["10"] + ss["11"]
    inv_n = sum((F.lit(1.0) / n[c] for c in CELLS), F.lit(0.0))
    grand = total_s / total_n
    between = sum((n[c] * F.pow(m[c] - grand, 2) for c in CELLS), F.lit(0.0))
    dof = total_n - F.lit(4)
    effect = (m["11"] - m["10"]) - (m["01"] - m["00"])
    inferable = full & (total_n > 4)
    se = F.when(inferable, F.sqrt(within / dof * inv_n))

    staged = moments.select(
        *by,
        F.when(full, effect).alias("effect_size"),
        se.alias("standard_error"),
        F.when(inferable, dof).alias("_dof"),
        F.when(inferable & ((within + between) != 0), F.lit(1.0) - within / (within + between)).alias(
            "r_squared"
        ),
        F.when(full, m["10"]).alias("treatment_pre_mean"),
        F.when(full, m["00"]).alias("control_pre_mean"),
        F.when(full, F.lit(4).cast("long")).alias("n_observations"),
        total_n.alias("n_events"),
        F.when(~full, F.lit(INSUFFICIENT_CELLS)).alias("error"),
    )
    t_stat = F.when(F.col("standard_error") > 0, F.col("effect_size") / F.col("standard_error"))
    staged = staged.withColumns(
        {
            "p_value": F.when(t_stat.isNotNull(), t_two_sided_p(t_stat, F.col("_dof"))),
            "_tq": F.when(F.col("_dof").isNotNull(), t_quantile(F.lit(1.0 - alpha / 2.0), F.col("_dof"))),
        }
    )
    half = F.col("_tq") * F.col("standard_error")
    return staged.select(
        *by,
        "effect_size",
        "standard_error",
        "p_value",
        (F.col("effect_size") - half).alias("confidence_interval_lower"),
        (F.col("effect_size") + half).alias("confidence_interval_upper"),
        "r_squared",
        "treatment_pre_mean",
        "control_pre_mean",
        "n_observations",
        "n_events",
        "error",
    )


def did_effect(
    events: DataFrame,
    split,
    treatment_channel: str | Column = "paid_search",
    outcome_metric: str | Column = "conversion",
    by: Sequence[str] = ("campaign_id",),
    alpha: float = 0.05,
) -> DataFrame:
    """DiD lift for every group with a non-NULL first key, in one aggregation.

    ``split`` is a literal (date, datetime or text) or a column holding each row's split.
    """
    by = list(by)
    flagged = with_did_flags(
        in_groups(events, by), split, treatment_channel, outcome_metric
    ).select(*by, "is_treatment", "is_post", "outcome")
    return effect_from_moments(cell_moments(flagged, by), by, alpha)


def coefficient_table(moments: DataFrame, by: Sequence[str]) -> DataFrame:
    """The fit's four coefficients per group with all four cells, one row per term."""
    by = list(by)
    m = {c: F.col(f"s{c}") / F.col(f"n{c}") for c in CELLS}
    full = F.lit(True)
    for c in CELLS:
        full = full & (F.coalesce(F.col(f"n{c}"), F.lit(0)) > 0)
    terms = F.array(
        F.struct(F.lit("intercept").alias("term"), m["00"].alias("coefficient")),
        F.struct(F.lit("treatment").alias("term"), (m["10"] - m["00"]).alias("coefficient")),
        F.struct(F.lit("post").alias("term"), (m["01"] - m["00"]).alias("coefficient")),
        F.struct(
            F.lit("interaction").alias("term"),
            ((m["11"] - m["10"]) - (m["01"] - m["00"])).alias("coefficient"),
        ),
    )
    return (
        moments.where(full)
        .select(*by, F.inline(terms))
        .select(*by, "term", "coefficient")
    )


def did_channel_sweep(
    events: DataFrame,
    split,
    channels: Sequence[str],
    outcome_metric: str = "conversion",
    by: Sequence[str] = ("campaign_id",),
    alpha: float = 0.05,
) -> DataFrame:
    """DiD of each listed channel in turn against all other traffic, for every group.

    Events are aggregated once per (group, channel, period); each channel's control cells are
    then that period's totals minus the channel, with sums of squares combined exactly by the
    parallel-variance rule. The events are read and shuffled once, however many channels.
    """
    by = list(by)
    base = events.where(F.col(by[0]).isNotNull()).withColumns(
        {"is_post": post_flag(split), "outcome": outcome_value(outcome_metric)}
    )
    per_channel = base.groupBy(*by, "marketing_channel", "is_post").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("outcome").alias("s"),
        (F.var_pop("outcome") * F.count(F.lit(1))).alias("ss"),
    )
    # Period totals from the per-channel rows: n and s add; the sum of squares is the sum within
    # channels plus the between-channel term sum(s_g^2 / n_g) - s^2 / n.
    totals = (
        per_channel.groupBy(*by, "is_post")
        .agg(
            F.sum("n").alias("tn"),
            F.sum("s").alias("ts"),
            F.sum("ss").alias("_within"),
            F.sum(F.col("s") * F.col("s") / F.col("n")).alias("_sq"),
        )
        .withColumn(
            "tss",
            F.col("_within") + F.greatest(F.col("_sq") - F.col("ts") * F.col("ts") / F.col("tn"), F.lit(0.0)),
        )
        .select(*by, "is_post", "tn", "ts", "tss")
    )
    chans = F.array(*[F.lit(c) for c in channels])
    grid = totals.select(*by, "is_post", "tn", "ts", "tss", F.explode(chans).alias("treatment_channel"))
    joined = grid.join(
        per_channel.withColumnRenamed("marketing_channel", "treatment_channel"),
        on=by + ["is_post", "treatment_channel"],
        how="left",
    )
    nt = F.coalesce(F.col("n"), F.lit(0))
    st = F.coalesce(F.col("s"), F.lit(0.0))
    sst = F.coalesce(F.col("ss"), F.lit(0.0))
    nc = F.col("tn") - nt
    sc = F.col("ts") - st
    mean_t = st / nt
    mean_c = sc / nc
    ssc = F.when(nt == 0, F.col("tss")).otherwise(
        F.col("tss") - sst - F.when(nc > 0, (nt * nc / F.col("tn")) * F.pow(mean_t - mean_c, 2)).otherwise(0.0)
    )
    cells = joined.select(
        *by, "treatment_channel", "is_post", nt.alias("nt"), st.alias("st"), sst.alias("sst"),
        nc.alias("nc"), sc.alias("sc"), F.greatest(ssc, F.lit(0.0)).alias("ssc"),
    )
    keys = by + ["treatment_channel"]
    moments = cells.groupBy(*keys).agg(
        *[
            F.max(F.when(F.col("is_post") == F.lit(c[1] == "1"), F.col(src))).alias(f"{kind}{c}")
            for c in CELLS
            for kind, src in (
                ("n", "nt" if c[0] == "1" else "nc"),
                ("s", "st" if c[0] == "1" else "sc"),
                ("ss", "sst" if c[0] == "1" else "ssc"),
            )
        ]
    )
    return effect_from_moments(moments, keys, alpha)


def parallel_trends(events: DataFrame, split, window_days: int = 30, channel: str = "paid_search", outcome: str = "conversion") -> DataFrame:
    """Whether treated and control outcomes moved in parallel before the split.

    Fits a line of the outcome over time in each arm, on the ``window_days`` before the split, and tests
    the difference of the slopes. Every campaign gets a row. All of it comes from sums of one
    aggregation; times count from the start of the window, so that the sums stay accurate.
    """
    end = to_utc_timestamp_literal(split)
    span = window_days * 86_400_000_000
    since = F.unix_micros("timestamp") - F.unix_micros(end) + F.lit(span)
    rows = with_did_flags(events.where(F.col("campaign_id").isNotNull()), split, channel, outcome)
    inside = (since >= 0) & (since < span)
    rows = rows.select("campaign_id", "is_treatment", F.when(inside, since / 86_400_000_000).alias("x"), F.when(inside, F.col("outcome")).alias("y"))
    sums = []
    for arm, chosen in (("t", F.col("is_treatment")), ("c", ~F.col("is_treatment"))):
        x, y = F.when(chosen, F.col("x")), F.when(chosen, F.col("y"))
        sums += [
            F.count(y).alias(f"n_{arm}"),
            F.regr_sxx(y, x).alias(f"xx_{arm}"),
            F.regr_sxy(y, x).alias(f"xy_{arm}"),
            F.regr_syy(y, x).alias(f"yy_{arm}"),
        ]
    fits = rows.groupBy("campaign_id").agg(*sums)
    fits = fits.withColumns({f"b_{arm}": F.when(F.col(f"xx_{arm}") > 0, F.col(f"xy_{arm}") / F.col(f"xx_{arm}")) for arm in "tc"})
    left = sum((F.col(f"yy_{arm}") - F.col(f"b_{arm}") * F.col(f"xy_{arm}") for arm in "tc"), F.lit(0.0))
    free = F.col("n_t") + F.col("n_c") - 4
    fits = fits.withColumn("rss", F.when(left < 1e-9 * (F.col("yy_t") + F.col("yy_c")), 0.0).otherwise(F.greatest(left, F.lit(0.0))))
    error = F.when(free > 0, F.sqrt(F.col("rss") / free * (1 / F.col("xx_t") + 1 / F.col("xx_c"))))
    fits = fits.withColumns({"gap": F.col("b_t") - F.col("b_c"), "standard_error": F.when(F.col("b_t").isNotNull() & F.col("b_c").isNotNull(), error)})
    p_value = F.when(F.col("standard_error") > 0, t_two_sided_p(F.try_divide("gap", "standard_error"), free.cast("double")))
    return fits.withColumn("p_value", p_value).select(
        "campaign_id",
        F.col("n_t").alias("treated_events"),
        F.col("n_c").alias("control_events"),
        F.col("b_t").alias("treated_trend"),
        F.col("b_c").alias("control_trend"),
        F.col("gap").alias("trend_gap"),
        "standard_error",
        "p_value",
        (F.col("p_value") >= 0.05).alias("parallel"),
    )


def cuped_did_effect(events: DataFrame, split, window_days: int = 30, channel: str = "paid_search") -> DataFrame:
    """DiD lift on conversions with each event's outcome adjusted by its user's earlier conversions (CUPED).

    Events count from ``window_days`` before the split to as many after it. The covariate is the number
    of conversions that the user had before that window, in any campaign; events without a user have 0.
    ``theta`` is its slope within the four cells, so the adjustment can't raise the residual variance.
    Every campaign gets a row; without events in all four cells its statistics are NULL.

    The covariate is the same for all events of a user, so events are first added up per user and
    cell: the join by user then moves a few rows for even the busiest one. The sums are whole numbers,
    and their products are exact.
    """
    at, span = to_utc_timestamp_literal(split), F.make_dt_interval(F.lit(window_days))
    history = events.where((F.col("event_type") == "conversion") & (F.col("timestamp") < at - span))
    history = history.where("user_anonymous_id IS NOT NULL").groupBy("user_anonymous_id").agg(F.count("*").alias("x"))

    inside = F.coalesce(F.col("timestamp").between(at - span, at + span), F.lit(False))
    cell = F.concat(F.col("is_treatment").cast("int"), F.col("is_post").cast("int"))
    per_user = (
        with_did_flags(in_groups(events, ["campaign_id"]), split, channel)
        .select("campaign_id", F.when(inside, F.col("user_anonymous_id")).alias("user_anonymous_id"), cell.alias("cell"), inside.alias("inside"), "outcome")
        .groupBy("campaign_id", "cell", "inside", "user_anonymous_id")
        .agg(F.count("*").alias("n"), F.sum("outcome").cast("long").alias("y"))
    )
    x, y, n = F.coalesce("x", F.lit(0)), F.col("y"), F.col("n")
    sums = {"n": n, "x": n * x, "y": y, "xx": n * x * x, "xy": x * y}
    moments = per_user.join(history, "user_anonymous_id", "left").groupBy("campaign_id").agg(
        *(F.coalesce(F.sum(F.when(F.col("inside") & (F.col("cell") == c), value)), F.lit(0)).alias(name + c) for c in CELLS for name, value in sums.items())
    )

    def deviations(product: str, one: str, other: str, c: str) -> Column:
        whole = [F.col(name + c).cast("decimal(19,0)") for name in ("n", product, one, other)]
        return F.coalesce(F.try_divide((whole[0] * whole[1] - whole[2] * whole[3]).cast("double"), F.col(f"n{c}")), F.lit(0.0))

    # An outcome of 0 or 1 is its own square.
    moments = moments.select(
        "*", *(deviations(p, a, b, c).alias(f"d{a}{b}{c}") for c in CELLS for p, a, b in (("xx", "x", "x"), ("xy", "x", "y"), ("y", "y", "y")))
    )
    xx, xy, yy = (sum((F.col(name + c) for c in CELLS), F.lit(0.0)) for name in ("dxx", "dxy", "dyy"))
    moments = moments.withColumns({"theta": F.coalesce(F.try_divide(xy, xx), F.lit(0.0)), "spread": yy})
    left = F.greatest(F.col("spread") - F.col("theta") * xy, F.lit(0.0))
    moments = moments.withColumn("left", F.when(left < 1e-9 * F.col("spread"), 0.0).otherwise(left))

    kept = ["campaign_id", "theta", "spread", "left", *(name + c for c in CELLS for name in "nxy")]
    plain = moments.select(*kept, *(F.col(f"y{c}").cast("double").alias(f"s{c}") for c in CELLS), *(F.col(f"dyy{c}").alias(f"ss{c}") for c in CELLS))
    plain = effect_from_moments(plain, kept).select(
        *kept, F.col("effect_size").alias("unadjusted_effect"), F.col("standard_error").alias("unadjusted_standard_error")
    )
    # Only the total of the squared deviations matters, so it stands in one cell.
    adjusted = plain.select(
        "*",
        *((F.col(f"y{c}") - F.col("theta") * F.col(f"x{c}")).alias(f"s{c}") for c in CELLS),
        *((F.col("left") if c == CELLS[0] else F.lit(0.0)).alias(f"ss{c}") for c in CELLS),
    )
    kept = ["campaign_id", "unadjusted_effect", "unadjusted_standard_error", "theta", "spread", "left"]
    full = F.col("effect_size").isNotNull()
    return effect_from_moments(adjusted, kept).select(
        "campaign_id", "effect_size", "standard_error", "p_value", "confidence_interval_lower", "confidence_interval_upper",
        "unadjusted_effect", "unadjusted_standard_error",
        F.when(full, F.col("theta")).alias("theta"),
        F.when(full, 1 - F.try_divide("left", "spread")).alias("variance_reduction"),
        "n_events", "error",
    )


def did_prepared(prepared: DataFrame, by: Sequence[str] = ("campaign_id",)) -> DataFrame:
    """The interaction lift of a prepared table of outcome ``conversions`` and 0/1 flags.

    The least-squares interaction coefficient of a saturated 2x2 design equals the DiD of the four
    cell means. Flags other than 0 and 1 are reported as an error.
    """
    by = list(by)
    bad_flags = ~(F.col("is_treatment").isin(0, 1) & F.col("is_post").isin(0, 1))
    flagged = prepared.select(
        *by,
        (F.col("is_treatment") == 1).alias("is_treatment"),
        (F.col("is_post") == 1).alias("is_post"),
        F.col("conversions").cast("double").alias("outcome"),
        F.coalesce(bad_flags, F.lit(True)).alias("_bad"),
    )
    moments = cell_moments(flagged, by).join(
        flagged.groupBy(*by).agg(F.max(F.col("_bad").cast("int")).alias("_bad")), by
    )
    est = effect_from_moments(moments.drop("_bad"), by).join(moments.select(*by, "_bad"), by)
    return est.select(
        *by,
        F.when(F.col("_bad") == 0, F.col("effect_size")).alias("lift"),
        F.when(F.col("_bad") == 1, F.lit("treatment and post flags must be 0 or 1"))
        .otherwise(F.col("error"))
        .alias("error"),
    )


def did_guard_requested(requested: DataFrame, estimates: DataFrame, by: Sequence[str]) -> DataFrame:
    """Give every requested group a row: groups with no events get the ``no data`` error."""
    by = list(by)
    out = requested.select(*by).join(estimates, by, "left")
    return out.withColumns(
        {
            "n_events": F.coalesce(F.col("n_events"), F.lit(0).cast("long")),
            "error": F.when(F.col("n_events").isNull(), F.lit(NO_DATA)).otherwise(F.col("error")),
        }
    )



def read_prepared(spark, table_path: str | None, fallback_csv: str | None = None) -> DataFrame | None:
    """The prepared DiD table (campaign_id, conversions, is_treatment, is_post); when it is
    missing or empty, the CSV of the same columns. None when neither yields rows."""
    from pyspark.sql.utils import AnalysisException

    schema = "campaign_id string, conversions double, is_treatment int, is_post int"
    frames = []
    if table_path:
        try:
            frames.append(spark.read.parquet(table_path).select("campaign_id", "conversions", "is_treatment", "is_post"))
        except AnalysisException:
            pass
    if fallback_csv and path_exists(spark, fallback_csv):
        frames.append(spark.read.schema(schema).option("header", True).csv(fallback_csv))
    for frame in frames:
        if not frame.isEmpty():
            return frame
    return None


def prepared_analysis(spark, table_path: str | None, fallback_csv: str | None = None) -> DataFrame:
    """The legacy lift endpoint: interaction lift per campaign, or one ``no data`` row."""
    prepared = read_prepared(spark, table_path, fallback_csv)
    if prepared is None:
        return spark.createDataFrame([(None, None, NO_DATA)], "campaign_id string, lift double, error string")
    return did_prepared(prepared)

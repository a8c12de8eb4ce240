"""Named channel-credit jobs: conversions credited to marketing channels within a lookback window.
Each is a function of ``(spark, tables_dir)``."""

from __future__ import annotations

from ..operators import channel_credit as A
from .estimation import events_table


def _windows(spark, tables_dir, window_days=30):
    return A.conversion_windows(events_table(spark, tables_dir), window_days)


def first_touch_channel_credit_job(spark, tables_dir, window_days=30):
    """Each conversion credited to the first marketing touch of its user in the lookback."""
    return A.first_touch_credit(_windows(spark, tables_dir, window_days)).select(*A.RESULT_COLUMNS)


def last_touch_channel_credit_job(spark, tables_dir, window_days=30):
    """Each conversion credited to the last marketing touch of its user in the lookback."""
    return A.last_touch_credit(_windows(spark, tables_dir, window_days)).select(*A.RESULT_COLUMNS)


def linear_channel_credit_job(spark, tables_dir, window_days=30):
    """Each conversion's credit split equally over its touches."""
    return A.linear_credit(_windows(spark, tables_dir, window_days)).select(*A.RESULT_COLUMNS)


def position_based_channel_credit_job(spark, tables_dir, window_days=30):
    """40% to the first and last touches, 20% shared by the middle ones."""
    return A.position_credit(_windows(spark, tables_dir, window_days)).select(*A.RESULT_COLUMNS)


def time_decay_channel_credit_job(spark, tables_dir, window_days=30):
    """Credit weighted by touch age, halving every seven days."""
    return A.time_decay_credit(_windows(spark, tables_dir, window_days)).select(*A.RESULT_COLUMNS)


def credit_window_sweep_job(spark, tables_dir):
    """How channel credit moves with the choice of lookback: 7, 14, 30 and 90 days side by side."""
    return A.credit_by_lookback(events_table(spark, tables_dir))


def conversion_paths_job(spark, tables_dir, window_days=30):
    """The ordered channel paths that lead to conversions, with how often each converts."""
    return A.conversion_paths(A.conversion_channel_paths(events_table(spark, tables_dir), window_days))


# Reference SQL (DuckDB, over tables registered under their names) stating what the jobs above
# return, for testing them. It joins every conversion with its touches, which a test table allows.
_PAIRS = """
WITH c AS (
  SELECT row_number() OVER () AS cid, user_anonymous_id AS u, timestamp AS ts,
         CASE WHEN revenue_usd IS NULL OR isnan(revenue_usd) THEN 0.0 ELSE revenue_usd END AS rev
  FROM event_log WHERE event_type = 'conversion' AND user_anonymous_id IS NOT NULL
), t AS (
  SELECT user_anonymous_id AS u, timestamp AS ts, marketing_channel AS ch, event_id
  FROM event_log
  WHERE user_anonymous_id IS NOT NULL
    AND marketing_channel IN ('paid_search', 'social', 'email', 'display', 'affiliate', 'referral')
), p AS (
  SELECT c.cid, c.u, c.rev, c.ts AS cts, t.ts, t.ch, t.event_id,
         count(t.ts) OVER (PARTITION BY c.cid) AS k,
         row_number() OVER (PARTITION BY c.cid ORDER BY t.ts, t.ch, t.event_id) AS pos
  FROM c LEFT JOIN t ON t.u = c.u AND t.ts BETWEEN c.ts - INTERVAL 30 DAY AND c.ts
)
"""

FIRST_TOUCH_SQL = _PAIRS + """
SELECT ch AS marketing_channel, count(*)::DOUBLE AS conversions, sum(rev) AS revenue
FROM p WHERE pos = 1 GROUP BY ch
"""

LAST_TOUCH_SQL = _PAIRS + """
, l AS (
  SELECT cid, rev, arg_min({'c': ch}, (-epoch_us(ts), ch, event_id)).c AS ch FROM p GROUP BY cid, rev
)
SELECT ch AS marketing_channel, count(*)::DOUBLE AS conversions, sum(rev) AS revenue FROM l GROUP BY ch
"""

LINEAR_SQL = _PAIRS + """
SELECT ch AS marketing_channel, sum(CASE WHEN k = 0 THEN 1.0 ELSE 1.0 / k END) AS conversions,
       sum(CASE WHEN k = 0 THEN 1.0 ELSE 1.0 / k END * rev) AS revenue
FROM p GROUP BY ch
"""

POSITION_SQL = _PAIRS + """
, w AS (
  SELECT ch, rev, CASE WHEN k = 0 THEN 1.0 WHEN k = 1 THEN 1.0 WHEN k = 2 THEN 0.5
                       WHEN pos = 1 OR pos = k THEN 0.4 ELSE 0.2 / (k - 2) END AS credit
  FROM p
)
SELECT ch AS marketing_channel, sum(credit) AS conversions, sum(credit * rev) AS revenue FROM w GROUP BY ch
"""

TIME_DECAY_SQL = _PAIRS + """
, w AS (
  SELECT cid, ch, rev, k, pow(2.0, -(epoch_us(cts) - epoch_us(ts)) / (7 * 86400e6)) AS wt FROM p
), n AS (
  SELECT ch, rev, CASE WHEN k = 0 THEN 1.0 ELSE wt / sum(wt) OVER (PARTITION BY cid) END AS credit FROM w
)
SELECT ch AS marketing_channel, sum(credit) AS conversions, sum(credit * rev) AS revenue FROM n GROUP BY ch
"""

CONVERSION_PATHS_SQL = _PAIRS + """
, l AS (
  SELECT cid, u, rev, coalesce(list(ch ORDER BY ts, ch, event_id) FILTER (WHERE ch IS NOT NULL), []) AS raw
  FROM p GROUP BY cid, u, rev
), m AS (
  SELECT u, rev, list_filter(raw, lambda x, i: i = 1 OR x != raw[i - 1]) AS path FROM l
)
SELECT path, count(*)::BIGINT AS conversions, sum(rev) AS revenue, count(DISTINCT u)::BIGINT AS users
FROM m GROUP BY path
"""

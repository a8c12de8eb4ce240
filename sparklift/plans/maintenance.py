"""Named jobs on the stored tables: deduplication, duplicate audit, export, sessions, funnels and
the state of analysis runs. Each is a function of ``(spark, tables_dir)``."""

from __future__ import annotations

from ..config import fresh_path, use_utc
from ..operators import dedupe, profiles, repair, runs, sessions
from ..sinks.tables import read_back, with_event_date, write_events
from ..tables import CANONICAL_COLUMNS, read_table
from .estimation import events_table

EXPORT_COLUMNS = [
    "event_id",
    "user_hash",
    "user_id_hash",
    "timestamp",
    "event_type",
    "source_platform",
    "marketing_channel",
    "campaign_id",
    "revenue_usd",
]
# The client whose run history the run-list page shows by default.
DEFAULT_CLIENT = "Qm7TzR2vK9pXc4LwH8sD1fJbN3eY"


def event_log_latest_job(spark, tables_dir):
    """The event table reduced to the latest version of each event_id."""
    return dedupe.latest_versions(events_table(spark, tables_dir))


def event_duplicate_audit_job(spark, tables_dir):
    """Repeated event ids per day: exact redeliveries versus conflicting versions."""
    return dedupe.duplicate_audit(events_table(spark, tables_dir))


def anonymized_event_export_job(spark, tables_dir, salt="lift-export-2025:", export_path=None):
    """The event table with salted user hashes and no properties, written by event date."""
    out = with_event_date(dedupe.anonymize_events(events_table(spark, tables_dir)))
    path = export_path or fresh_path(spark, "event_export")
    out.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(path)
    return read_back(spark, path, EXPORT_COLUMNS)


def event_table_repair_job(spark, tables_dir, work_dir=None):
    """The event table rebuilt clean by event date; unusable rows are stored beside it with their reasons."""
    root = work_dir or fresh_path(spark, "repaired")
    clean, unusable = repair.repair_events(events_table(spark, tables_dir))
    unusable.write.parquet(f"{root}/quarantine")
    write_events(clean, f"{root}/events")
    return read_back(spark, f"{root}/events", CANONICAL_COLUMNS)


def customer_profiles_job(spark, tables_dir):
    """One profile per person, across all anonymous and signed-in ids the person used."""
    return profiles.customer_profiles(events_table(spark, tables_dir))


def sessionize_events_job(spark, tables_dir, gap_minutes=30):
    """Each user's events grouped into sessions split by inactivity."""
    return sessions.sessionize(events_table(spark, tables_dir), gap_minutes)


def funnel_conversion_job(spark, tables_dir):
    """Per campaign, users moving from page view to add-to-cart to conversion."""
    return sessions.funnel(events_table(spark, tables_dir))


def job_updates_table(spark, tables_dir):
    use_utc(spark)
    return read_table(spark, tables_dir, "job_updates")


def run_state_job(spark, tables_dir):
    """Current state of every analysis run from the append-only status log."""
    return runs.run_state(job_updates_table(spark, tables_dir))


def run_sla_report_job(spark, tables_dir):
    """Service levels of analysis runs per day and model."""
    return runs.service_levels(job_updates_table(spark, tables_dir))


def run_status_lookup_job(spark, tables_dir):
    """Status of every run requested in the job queue, visible only to its own client."""
    state = runs.run_state(job_updates_table(spark, tables_dir))
    lookups = read_table(spark, tables_dir, "job_requests")
    return runs.lookup_runs(state, lookups)


def client_run_list_job(spark, tables_dir, client_id=DEFAULT_CLIENT, status=None, limit=50):
    """One client's most recent runs, newest first."""
    state = runs.run_state(job_updates_table(spark, tables_dir))
    return runs.list_runs(state, client_id, status, limit)


# Reference SQL (DuckDB, over tables registered under their names) stating what the jobs above
# return, for testing them.
EVENT_LOG_LATEST_SQL = """
SELECT event_id, user_anonymous_id, user_id, timestamp, event_type, source_platform, marketing_channel,
       campaign_id, revenue_usd, properties
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY event_id
    ORDER BY timestamp DESC, user_anonymous_id DESC NULLS LAST, user_id DESC NULLS LAST,
             event_type DESC NULLS LAST, source_platform DESC NULLS LAST, marketing_channel DESC NULLS LAST,
             campaign_id DESC NULLS LAST, revenue_usd DESC NULLS LAST, properties DESC NULLS LAST) AS rn
  FROM event_log
) WHERE rn = 1
"""

_BLANK = r"[\s\v\x{85}\p{Z}]"
_SPELLINGS = """{c}_spellings AS (
  SELECT {c} AS given, first_value({c}) OVER (
    PARTITION BY regexp_replace(lower({c}), '({blank}|[_-])+', '', 'g') ORDER BY count(*) DESC, {c}) AS {c}
  FROM usable WHERE {c} IS NOT NULL GROUP BY {c}
)"""
EVENT_TABLE_REPAIR_SQL = (
    f"""
WITH usable AS (
  SELECT * REPLACE (
    CASE WHEN regexp_replace(marketing_channel, '{_BLANK}+', '', 'g') <> '' THEN marketing_channel END AS marketing_channel,
    CASE WHEN NOT isnan(revenue_usd) THEN revenue_usd END AS revenue_usd)
  FROM event_log
  WHERE event_id <> '' AND regexp_replace(event_type, '{_BLANK}+', '', 'g') <> ''
    AND regexp_replace(source_platform, '{_BLANK}+', '', 'g') <> ''
), """
    + ", ".join(_SPELLINGS.format(c=c, blank=_BLANK) for c in repair.RESPELLED)
    + """, repaired AS (
  SELECT u.* REPLACE (t.event_type AS event_type, p.source_platform AS source_platform, c.marketing_channel AS marketing_channel)
  FROM usable u JOIN event_type_spellings t ON u.event_type = t.given
  JOIN source_platform_spellings p ON u.source_platform = p.given
  LEFT JOIN marketing_channel_spellings c ON u.marketing_channel = c.given
)"""
    + EVENT_LOG_LATEST_SQL.replace("FROM event_log", "FROM repaired")
)

EVENT_DUPLICATE_AUDIT_SQL = """
WITH w AS (
  SELECT event_id, user_anonymous_id, user_id, timestamp, event_type, source_platform, marketing_channel,
         campaign_id, revenue_usd, properties, count(*) AS copies
  FROM event_log GROUP BY ALL
), i AS (
  SELECT event_id, sum(copies) AS rows_, count(*) AS versions, min(timestamp) AS first_ts FROM w GROUP BY event_id
)
SELECT CAST(timezone('UTC', first_ts) AS DATE) AS event_date, count(*)::BIGINT AS ids,
       count(*) FILTER (WHERE rows_ > 1)::BIGINT AS repeated_ids,
       sum(rows_ - versions)::BIGINT AS exact_repeats,
       count(*) FILTER (WHERE versions >= 2)::BIGINT AS version_conflicts
FROM i GROUP BY ALL
"""

ANONYMIZED_EVENT_EXPORT_SQL = """
SELECT event_id, sha256('lift-export-2025:' || user_anonymous_id) AS user_hash,
       sha256('lift-export-2025:' || user_id) AS user_id_hash, timestamp, event_type, source_platform,
       marketing_channel, campaign_id, revenue_usd
FROM event_log
"""

SESSIONIZE_EVENTS_SQL = """
WITH o AS (
  SELECT user_anonymous_id, timestamp, event_id, marketing_channel, event_type,
         lag(timestamp) OVER (PARTITION BY user_anonymous_id ORDER BY timestamp) AS prev_ts
  FROM event_log WHERE user_anonymous_id IS NOT NULL
), f AS (
  SELECT *, CASE WHEN prev_ts IS NULL OR timestamp - prev_ts > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_s FROM o
), g AS (
  SELECT *, sum(new_s) OVER (PARTITION BY user_anonymous_id ORDER BY timestamp
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM f
)
SELECT user_anonymous_id, min(timestamp) AS session_start, max(timestamp) AS session_end,
       count(*)::BIGINT AS event_count,
       arg_min({'c': marketing_channel}, (timestamp, event_id, marketing_channel IS NOT NULL, marketing_channel)).c
         AS first_channel,
       count(*) FILTER (WHERE event_type = 'conversion')::BIGINT AS conversions
FROM g GROUP BY user_anonymous_id, sid
"""

FUNNEL_CONVERSION_SQL = """
WITH r AS (SELECT * FROM event_log WHERE campaign_id IS NOT NULL AND user_anonymous_id IS NOT NULL),
s1 AS (SELECT campaign_id, user_anonymous_id, min(timestamp) AS t1 FROM r WHERE event_type = 'page_view' GROUP BY ALL),
s2 AS (
  SELECT s1.campaign_id, s1.user_anonymous_id, min(r.timestamp) AS t2
  FROM s1 JOIN r ON r.campaign_id = s1.campaign_id AND r.user_anonymous_id = s1.user_anonymous_id
   AND r.event_type = 'add_to_cart' AND r.timestamp >= s1.t1
  GROUP BY ALL
),
s3 AS (
  SELECT DISTINCT s2.campaign_id, s2.user_anonymous_id
  FROM s2 JOIN r ON r.campaign_id = s2.campaign_id AND r.user_anonymous_id = s2.user_anonymous_id
   AND r.event_type = 'conversion' AND r.timestamp >= s2.t2
),
c AS (SELECT DISTINCT campaign_id FROM event_log WHERE campaign_id IS NOT NULL),
k AS (
  SELECT c.campaign_id,
         (SELECT count(*) FROM s1 WHERE s1.campaign_id = c.campaign_id)::BIGINT AS step1_users,
         (SELECT count(*) FROM s2 WHERE s2.campaign_id = c.campaign_id)::BIGINT AS step2_users,
         (SELECT count(*) FROM s3 WHERE s3.campaign_id = c.campaign_id)::BIGINT AS step3_users
  FROM c
)
SELECT *, CASE WHEN step1_users > 0 THEN step2_users / step1_users END AS step2_rate,
          CASE WHEN step2_users > 0 THEN step3_users / step2_users END AS step3_rate
FROM k
"""

_LAST_SET = "arg_max({c}, (updated_at, update_id)) FILTER (WHERE {c} IS NOT NULL) AS {c}"

RUN_STATE_SQL = (
    "SELECT job_id, arg_max(status, (updated_at, update_id)) AS status, "
    + ", ".join(
        _LAST_SET.format(c=c)
        for c in [
            "client_id", "model_name", "priority", "parameters", "created_at", "started_at",
            "completed_at", "failed_at", "error", "analysis_id", "result_rows",
        ]
    )
    + " FROM job_updates GROUP BY job_id"
)

RUN_STATUS_LOOKUP_SQL = f"""
WITH s AS ({RUN_STATE_SQL}),
l AS (SELECT DISTINCT job_id, client_id FROM job_requests WHERE job_id IS NOT NULL AND client_id IS NOT NULL)
SELECT s.job_id, s.status, s.created_at, s.started_at, s.completed_at, s.failed_at, s.error, s.analysis_id, s.result_rows
FROM s JOIN l ON s.job_id = l.job_id AND s.client_id = l.client_id
"""

_ISO = "strftime(timezone('UTC', {c}), '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS {c}"

CLIENT_RUN_LIST_SQL = f"""
WITH s AS ({RUN_STATE_SQL})
SELECT job_id, model_name, status, error, analysis_id,
       {_ISO.format(c='created_at')}, {_ISO.format(c='started_at')},
       {_ISO.format(c='completed_at')}, {_ISO.format(c='failed_at')}
FROM s WHERE client_id = 'Qm7TzR2vK9pXc4LwH8sD1fJbN3eY'
ORDER BY s.created_at DESC NULLS LAST, job_id ASC
LIMIT 50
"""

RUN_SLA_REPORT_SQL = f"""
WITH s AS ({RUN_STATE_SQL}),
f AS (SELECT job_id, min(started_at) AS first_start FROM job_updates GROUP BY job_id),
t AS (
    SELECT CAST(timezone('UTC', created_at) AS DATE) AS queued_date, model_name, coalesce(status, '') AS status,
           (epoch_us(first_start) - epoch_us(created_at)) / 1000000 AS wait,
           (epoch_us(CASE status WHEN 'completed' THEN completed_at WHEN 'failed' THEN failed_at END) - epoch_us(created_at)) / 1000000 AS turnaround
    FROM s JOIN f ON s.job_id IS NOT DISTINCT FROM f.job_id
)
SELECT queued_date, model_name, count(*)::BIGINT AS jobs,
       count(*) FILTER (WHERE status = 'completed')::BIGINT AS completed,
       count(*) FILTER (WHERE status = 'failed')::BIGINT AS failed,
       count(*) FILTER (WHERE status NOT IN ('completed', 'failed'))::BIGINT AS unfinished,
       count(*) FILTER (WHERE status = 'failed') / nullif(count(*) FILTER (WHERE status IN ('completed', 'failed')), 0) AS failure_rate,
       quantile_disc(wait, 0.5) AS wait_p50, quantile_disc(wait, 0.95) AS wait_p95,
       quantile_disc(turnaround, 0.5) AS turnaround_p50, quantile_disc(turnaround, 0.95) AS turnaround_p95
FROM t GROUP BY queued_date, model_name
"""

"""Named ingestion jobs: topic messages, HTTP batches, CSV uploads and shop orders into the stored
event table. Each is a function of ``(spark, tables_dir)``; output folders default to fresh
folders under the shared folder (``spark.checkpoint.dir``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import cut_lineage, fresh_path, path_exists, use_utc
from ..functions.columns import filter_computed, parse_json, utc_date
from ..operators import ingest
from ..sinks.keyed import KeyedEventTable
from ..sinks.tables import content_tag, read_back, replace_batch, with_event_date
from ..sources import api, csv_uploads, messages, orders
from ..streaming.runner import batch_tag, run_until_caught_up, stream_source_path, table_stream
from ..tables import CANONICAL_COLUMNS, read_table

DATED_COLUMNS = CANONICAL_COLUMNS + ["event_date"]


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "message_stream")


def decode_envelopes_job(spark, tables_dir):
    """Each raw topic message as event JSON text plus its insert id, or a rejection reason."""
    return messages.decode_envelopes(_messages(spark, tables_dir))


def canonical_events_job(spark, tables_dir):
    """Decoded event JSON projected onto the ten typed canonical columns, with validity."""
    decoded = messages.decode_envelopes(_messages(spark, tables_dir), with_variant=True)
    return messages.canonicalize(decoded, keep=["message_id"])


def event_dead_letters_job(spark, tables_dir, dead_letter_path=None):
    """Every message that fails decoding, projection or validation, written to the side output
    (one folder per batch) and read back."""
    path = dead_letter_path or fresh_path(spark, "dead_letters")
    msgs = _messages(spark, tables_dir)
    routed = ingest.route_messages(msgs)
    replace_batch(ingest.dead_letters(routed), path, content_tag(msgs, "message_id", "publish_time"))
    return read_back(spark, path, ingest.DEAD_LETTER_COLUMNS)


def stream_event_ingest(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    dead_letter_path: str | None = None,
    max_files: int | None = None,
) -> None:
    """Ingest a folder (or glob) of message files as a stream until caught up."""
    use_utc(spark)
    stream = table_stream(spark, source, "message_stream", max_files)
    run_until_caught_up(
        stream,
        lambda df, batch_id: ingest.ingest_batch(df, batch_tag(checkpoint, batch_id), table_path, dead_letter_path),
        checkpoint,
    )


def stream_event_ingest_job(spark, tables_dir, work_dir=None):
    """The raw event topic streamed into the day-partitioned event table, each keyed event once."""
    root = work_dir or fresh_path(spark, "stream_ingest")
    stream_event_ingest(
        spark,
        stream_source_path(tables_dir, "message_stream"),
        f"{root}/events",
        f"{root}/checkpoint",
        f"{root}/dead_letters",
    )
    return ingest.read_stored(spark, f"{root}/events")


# Latest-version mode: versions compare by time, then the other columns in table order.
LATEST_ORDER = ["timestamp"] + [c for c in CANONICAL_COLUMNS if c not in ("event_id", "timestamp")]


def latest_table(path: str) -> KeyedEventTable:
    return KeyedEventTable(path=path, key="event_id", order=LATEST_ORDER, keep="latest")


def _latest_batch(df: DataFrame, batch_id: str, table_path: str, dead_letter_path: str | None) -> None:
    routed = ingest.route_messages(df).persist()
    try:
        if dead_letter_path:
            replace_batch(ingest.dead_letters(routed), dead_letter_path, batch_id)
        valid = filter_computed(routed, F.col("is_valid")).select(
            *CANONICAL_COLUMNS, utc_date("timestamp").alias("event_date")
        )
        latest_table(table_path).merge_batch(valid, batch_id)
    finally:
        routed.unpersist()


def stream_event_ingest_latest(spark, source, table_path, checkpoint, dead_letter_path=None, max_files=None):
    """Stream messages into a table that keeps the latest version of each event_id."""
    use_utc(spark)
    stream = table_stream(spark, source, "message_stream", max_files)
    run_until_caught_up(
        stream,
        lambda df, batch_id: _latest_batch(df, batch_tag(checkpoint, batch_id), table_path, dead_letter_path),
        checkpoint,
    )


def read_latest(spark, table_path: str) -> DataFrame:
    return latest_table(table_path).read(spark).select(*DATED_COLUMNS)


def stream_event_ingest_latest_job(spark, tables_dir, work_dir=None):
    """The raw event topic streamed into a keep-latest-version-per-event_id table."""
    root = work_dir or fresh_path(spark, "stream_latest")
    stream_event_ingest_latest(
        spark,
        stream_source_path(tables_dir, "message_stream"),
        f"{root}/events",
        f"{root}/checkpoint",
        f"{root}/dead_letters",
    )
    return read_latest(spark, f"{root}/events")


# ---- push delivery -------------------------------------------------------------------------


def push_routed(msgs: DataFrame) -> DataFrame:
    """Push-delivered messages (payload objects with a ``message`` key) with their outcome:
    ``stored`` candidates, client errors (decoding) and ``insert error`` (rows the table refuses).
    Projection is not filtered by the validity rule: empty and blank values are stored."""
    text = F.col("payload").cast("string")
    has_message = F.coalesce(
        F.try_variant_get(parse_json(F.when(F.is_valid_utf8(text), text)), "$.message", "variant").isNotNull(),
        F.lit(False),
    )
    push = filter_computed(msgs.withColumn("_push", has_message), F.col("_push")).drop("_push")
    decoded = messages.decode_envelopes(push)
    routed = messages.canonicalize(
        decoded, keep=["message_id", "publish_time"], include_rejected=True
    )
    refused = (
        F.col("event_id").isNull()
        | F.col("timestamp").isNull()
        | F.col("event_type").isNull()
        | F.col("source_platform").isNull()
        | F.col("bad_revenue")
    )
    client_error = F.col("reason").isin(*DECODE_REASONS)
    outcome = F.when(client_error, F.lit("client error")).when(refused, F.lit("insert error")).otherwise(F.lit("stored"))
    return routed.withColumn("outcome", outcome)


def push_responses(routed: DataFrame) -> DataFrame:
    """The answer to each push: 400 for a message that cannot be decoded, 500 when the table
    refuses the row, otherwise 200 (a repeated event_id is acknowledged without a second row)."""
    return routed.select(
        "message_id",
        F.when(F.col("outcome") == "client error", F.lit(400))
        .when(F.col("outcome") == "insert error", F.lit(500))
        .otherwise(F.lit(200))
        .alias("status"),
        "reason",
    )


PUSH_ORDER = ["_publish_time", "_message_id"]
# Reasons for which a push is answered as a client error: it is not base64 of UTF-8 JSON.
DECODE_REASONS = ["invalid utf-8", "malformed json", "missing message", "missing data", "bad base64"]


def push_table(path: str) -> KeyedEventTable:
    return KeyedEventTable(path=path, key="_push_key", order=PUSH_ORDER, keep="first")


def push_event_ingest(msgs: DataFrame, table_path: str, batch_id: str | None = None) -> DataFrame:
    """Store pushed events once per non-empty event_id (first publish wins); returns responses.

    A batch is named by its messages unless it comes with a name; storing it again adds nothing.
    """
    routed = push_routed(msgs).persist()
    rows = filter_computed(routed, F.col("outcome") == "stored").select(
        *CANONICAL_COLUMNS,
        utc_date("timestamp").alias("event_date"),
        F.nullif(F.col("event_id"), F.lit("")).alias("_push_key"),
        F.col("publish_time").alias("_publish_time"),
        F.col("message_id").alias("_message_id"),
    )
    push_table(table_path).merge_batch(rows, batch_id or content_tag(msgs, "message_id", "publish_time"))
    return push_responses(routed)


def push_event_ingest_job(spark, tables_dir, table_path=None):
    """Push-delivered envelopes stored one event per message, each non-empty event_id once."""
    path = table_path or fresh_path(spark, "push_events")
    push_event_ingest(_messages(spark, tables_dir), path)
    return push_table(path).read(spark).select(*DATED_COLUMNS)


# ---- idempotent merge -----------------------------------------------------------------------


def idempotent_append(existing_ids: DataFrame, batch: DataFrame, table_path: str, batch_id: str | None = None) -> DataFrame:
    """Append the batch rows whose key is not stored yet, one per key (first publish wins); rows
    without a key are always appended. ``existing_ids`` holds keys stored elsewhere (column ``key``); the
    keys that earlier batches appended here count too. Existing rows never change. A batch is
    named by its messages unless it comes with a name, and running it again replaces its own rows."""
    batch_id = batch_id or content_tag(batch, *ingest.ARRIVAL_ORDER)
    keyed = batch.where(F.col("ingest_key").isNotNull())
    keyless = batch.where(F.col("ingest_key").isNull())
    first = keyed.groupBy("ingest_key").agg(
        F.min(F.struct(*ingest.ARRIVAL_ORDER, *[c for c in batch.columns if c not in ingest.ARRIVAL_ORDER + ["ingest_key"]])).alias("_r")
    ).select("ingest_key", "_r.*").select(*batch.columns)
    stored = existing_ids.select(F.col("key").alias("ingest_key"))
    appended = ingest.message_table(table_path).stored_keys(batch.sparkSession, exclude_batch=batch_id)
    if appended is not None:
        stored = stored.unionByName(appended)
    fresh = first.join(stored.distinct(), "ingest_key", "left_anti")
    replace_batch(fresh.unionByName(keyless), table_path, batch_id, "event_date")
    written = batch.sparkSession.read.parquet(table_path).where(F.col("batch_id") == F.lit(batch_id))
    return written.select(*batch.columns)


def event_idempotent_merge_job(spark, tables_dir, table_path=None):
    """Valid topic events appended to the stored table so that stored or repeated events are
    stored once; returns the appended rows."""
    path = table_path or fresh_path(spark, "merged_events")
    events = read_table(spark, tables_dir, "event_log")
    # Materialised once: the batch is read by the key check and by the write.
    routed = ingest.route_messages(_messages(spark, tables_dir)).persist()
    batch = ingest.stored_rows(routed)
    appended = idempotent_append(events.select(F.col("event_id").alias("key")), batch, path)
    return appended.select(*CANONICAL_COLUMNS, "ingest_key")


# ---- HTTP batches ---------------------------------------------------------------------------

API_COLUMNS = ["request_id", "position", "event_id", "event_type", "source_platform", "insert_id", "payload"]


def api_event_ingest_job(spark, tables_dir):
    """HTTP batches checked against the front-door contract; one message per accepted event."""
    use_utc(spark)
    checked = api.check_batches(read_table(spark, tables_dir, "api_batches"))
    return api.publish_messages(checked).select(*API_COLUMNS)


def api_ingest_end_to_end_job(spark, tables_dir, work_dir=None):
    """HTTP batches through validation, publishing and stream ingestion into the event table."""
    use_utc(spark)
    root = work_dir or fresh_path(spark, "api_ingest")
    checked = api.check_batches(read_table(spark, tables_dir, "api_batches"))
    topic = f"{root}/topic"
    api.as_topic_messages(api.publish_messages(checked)).write.mode("append").parquet(topic)
    stream_event_ingest(spark, topic, f"{root}/events", f"{root}/checkpoint", f"{root}/dead_letters")
    return ingest.read_stored(spark, f"{root}/events")


# ---- CSV uploads ----------------------------------------------------------------------------


def csv_header_audit_job(spark, tables_dir):
    """For every uploaded file, whether its header holds all ten canonical names."""
    use_utc(spark)
    return csv_uploads.audit_headers(read_table(spark, tables_dir, "csv_uploads"))


def load_csv_uploads(uploads: DataFrame, root: str, batch_id: str | None = None) -> None:
    """Load a set of uploads: rejected files reported, invalid rows dead-lettered, loaded rows
    written into this batch's partitions of the day-partitioned table. A batch is named by its files
    unless it comes with a name; loading it again replaces its own rows and no others."""
    batch_id = batch_id or content_tag(uploads, "object_path", "uploaded_at", "content")
    audit = csv_uploads.audit_headers(uploads)
    replace_batch(audit.where(~F.col("ok")), f"{root}/rejected_files", batch_id)
    typed = csv_uploads.coerce_fields(csv_uploads.parse_uploads(uploads)).persist()
    try:
        good, bad = csv_uploads.split_loaded(typed)
        replace_batch(bad, f"{root}/dead_letters", batch_id)
        replace_batch(good.withColumn("event_date", utc_date("timestamp")), f"{root}/events", batch_id, "event_date")
    finally:
        typed.unpersist()


def read_csv_events(spark, root: str, with_path: bool = False) -> DataFrame:
    cols = DATED_COLUMNS + (["object_path"] if with_path else [])
    return spark.read.parquet(f"{root}/events").select(*cols)


def csv_upload_ingest_job(spark, tables_dir, work_dir=None):
    """Uploaded CSV files loaded by header name into the day-partitioned event table."""
    use_utc(spark)
    root = work_dir or fresh_path(spark, "csv_ingest")
    load_csv_uploads(read_table(spark, tables_dir, "csv_uploads"), root)
    return read_csv_events(spark, root)


def csv_arrival_stream_ingest(spark, source: str, root: str, max_files: int | None = None) -> None:
    """Ingest newly arrived uploads as a stream, each file once, with the batch load's rules."""
    use_utc(spark)
    stream = table_stream(spark, source, "csv_uploads", max_files)
    checkpoint = f"{root}/checkpoint"
    run_until_caught_up(
        stream, lambda df, batch_id: load_csv_uploads(df, root, batch_tag(checkpoint, batch_id)), checkpoint
    )


def csv_arrival_stream_ingest_job(spark, tables_dir, work_dir=None):
    """CSV uploads ingested as a stream of arriving files, surviving restarts."""
    root = work_dir or fresh_path(spark, "csv_stream")
    csv_arrival_stream_ingest(spark, stream_source_path(tables_dir, "csv_uploads"), root)
    return read_csv_events(spark, root, with_path=True)


# ---- shop orders ----------------------------------------------------------------------------

SHOP_COLUMNS = CANONICAL_COLUMNS + ["shop_domain"]


def shop_order_sync(spark, pages: DataFrame, cursors: DataFrame, root: str) -> DataFrame:
    """Append purchase events for orders after each shop's cursor, then save the advanced cursors.

    The events are written into partitions named for the cursor state they were computed from,
    so a rerun after a stop before the cursors were saved replaces them instead of adding them
    twice; a rerun after the save finds no new orders.
    """
    events, advanced = orders.sync_orders(pages, cursors)
    run_tag = content_tag(cursors, "shop_domain", "since_id")
    replace_batch(events.withColumn("event_date", utc_date("timestamp")), f"{root}/events", run_tag, "event_date")
    replace_batch(advanced, f"{root}/cursors", run_tag)
    return advanced


def saved_cursors(spark, root: str, initial: DataFrame) -> DataFrame:
    """Each shop's cursor as the last run under ``root`` saved it, or as in ``initial`` before any run.

    Every run saves its cursors beside the earlier ones; a cursor only moves forward, so the greatest counts.
    """
    columns = ["shop_domain", "connector", "since_id"]
    cursors = initial.select(*columns)
    if path_exists(spark, f"{root}/cursors"):
        cursors = cursors.unionByName(spark.read.parquet(f"{root}/cursors").select(*columns))
    return cut_lineage(cursors.groupBy("shop_domain").agg(F.min("connector").alias("connector"), F.max("since_id").alias("since_id")))


def shop_order_sync_job(spark, tables_dir, work_dir=None):
    """Shop order pages after each shop's saved cursor turned into purchase events.

    A later run with the same ``work_dir`` resumes from the cursors that this one saves.
    """
    use_utc(spark)
    root = work_dir or fresh_path(spark, "shop_sync")
    pages = read_table(spark, tables_dir, "order_pages")
    cursors = saved_cursors(spark, root, read_table(spark, tables_dir, "connector_state"))
    shop_order_sync(spark, pages, cursors, root)
    return spark.read.parquet(f"{root}/events").select(*SHOP_COLUMNS)


def scheduled_shop_sync_job(spark, tables_dir, work_dir=None):
    """The daily shop sync for every date that is due, with what each run added per shop.

    Events are stored before the cursors, and a later call with the same ``work_dir`` goes on from the saved ones.
    """
    use_utc(spark)
    root = work_dir or fresh_path(spark, "scheduled_sync")
    cursors = saved_cursors(spark, root, read_table(spark, tables_dir, "connector_state"))
    events, runs = orders.sync_daily_runs(read_table(spark, tables_dir, "order_pages"), cursors)
    runs = cut_lineage(runs)
    tag = content_tag(cursors, "shop_domain", "since_id")
    replace_batch(events.select(*SHOP_COLUMNS, utc_date("timestamp").alias("event_date")), f"{root}/events", tag, "event_date")
    newest = runs.groupBy("shop_domain").agg(F.max("cursor_after").alias("since_id"))
    replace_batch(newest.withColumn("connector", F.lit("shopify")), f"{root}/cursors", tag)
    return runs


# ---- one table, three writers ---------------------------------------------------------------

def store_source(rows: DataFrame, table_path: str, source: str) -> None:
    """Write one source's rows into its own partitions of the unified event table, conformed by column name.

    ``rows`` are all that the source has stored, so a later run replaces what an earlier one wrote.
    """
    replace_batch(rows.select(*CANONICAL_COLUMNS, "event_date"), table_path, source, "event_date")


def unified_event_table_job(spark, tables_dir, work_dir=None):
    """The one canonical event table that the stream, upload and shop-order writers append to."""
    root = work_dir or fresh_path(spark, "unified")
    table = f"{root}/events"
    store_source(stream_event_ingest_job(spark, tables_dir, f"{root}/stream"), table, "stream")
    store_source(csv_upload_ingest_job(spark, tables_dir, f"{root}/csv"), table, "csv")
    shop = shop_order_sync_job(spark, tables_dir, f"{root}/shop")
    store_source(with_event_date(shop), table, "shop")
    return spark.read.parquet(table).select(*DATED_COLUMNS, F.col("batch_id").alias("source"))


"""The unified event table holds what its three writers stored, once, however often the job runs."""

from collections import Counter

from sparklift.plans import ingestion


def test_a_second_run_adds_nothing(spark, sf001, tmp_path):
    root = str(tmp_path)
    expected = Counter()
    for source, job in {"stream": ingestion.stream_event_ingest_job, "csv": ingestion.csv_upload_ingest_job, "shop": ingestion.shop_order_sync_job}.items():
        expected.update((*row, source) for row in map(tuple, job(spark, sf001).select(ingestion.CANONICAL_COLUMNS).collect()))
    for _ in range(2):
        rows = ingestion.unified_event_table_job(spark, sf001, root).select(*ingestion.CANONICAL_COLUMNS, "source").collect()
        assert Counter(map(str, map(tuple, rows))) == Counter({str(row): n for row, n in expected.items()})

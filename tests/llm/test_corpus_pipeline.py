from conftest import prose

import corpus_pipeline


def test_stages_narrow_the_documents_and_the_last_encodes_them(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    left, columns = docs, docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, left, sf001).checkpoint()
        assert kept.columns == columns, name
        assert kept.count() == kept.join(left, "doc_id", "left_semi").count() <= left.count()
        left = kept
    encoded = corpus_pipeline.STAGES[-1][1](spark, left, sf001)
    assert encoded.count() == left.count() > 0.5 * docs.count()


def test_empty_documents_pass_through(spark, sf001):
    nothing = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, sf001).count() == 0


def test_rows_with_null_or_repeated_ids_are_removed_one_by_one(spark, sf001):
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").first()["text"]
    copy, other, leak = prose(1, 80), prose(2, 80), f"{prose(3, 40)} {item} {prose(4, 40)}"
    rows = [(None, copy), (5, copy), (5, copy), (3, copy), (5, other), (None, leak), (7, leak), (7, prose(5, 80)), (None, None)]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, row_key string").repartition(3)
    unique = corpus_pipeline.drop_near_duplicates(spark, docs, sf001)
    expected = [(3, copy), (5, other), (7, leak), (7, prose(5, 80)), (None, None)]
    assert unique.columns == docs.columns
    assert sorted(((row.doc_id, row.text) for row in unique.collect()), key=str) == sorted(expected, key=str)
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, sf001)
    assert sorted(((row.doc_id, row.text) for row in clean.collect()), key=str) == sorted((row for row in rows if row[1] != leak), key=str)

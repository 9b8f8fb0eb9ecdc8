"""The whole pipeline on small tables: what must go goes, and nothing else."""

import os

import corpus_pipeline
from netscope.llm import queries, tables


def test_stages_keep_clean_documents_once(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/odd"
    docs = tables.read(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = tables.written(spark, stage(spark, docs, folder), "test")
        assert kept.dtypes == docs.dtypes
        assert kept.exceptAll(docs).isEmpty()
        assert 0.5 * docs.count() < kept.count() <= docs.count()
        docs = kept
    assert docs.count() == docs.select("text").distinct().count()
    pieces = corpus_pipeline.packed(spark, docs, folder)
    assert pieces.select("key").distinct().count() == docs.count()


def test_documents_without_id_are_not_near_copies(spark, documents):
    texts = ["the first of two texts that have nothing in common", "here stands something else about other things"]
    docs = documents(texts, ids=[None, 3])
    assert corpus_pipeline.without_near_copies(spark, docs, "").count() == 2


def test_run_ends_in_packed_pieces(spark):
    out = corpus_pipeline.run(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001")
    assert {"key", "sequence_id", "ids"} <= set(out.columns) and out.count() > 0


def test_queries_cover_every_document(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    ids = tables.read(spark, folder, "documents").count()
    for query in (queries.document_quality, queries.exact_copies, queries.near_duplicate_groups,
                  queries.benchmark_contamination, queries.packed_sequences):
        assert query(spark, folder).select("doc_id").distinct().count() == ids

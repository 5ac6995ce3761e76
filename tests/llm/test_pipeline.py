from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import documents


def test_stages_keep_the_columns_and_clean_documents(spark, tables):
    clashing = ["n_words", "kept", "base_failed", "n_removed", "row_key", "bits", "script", "component", "document_key", "column_1", "a.b"]
    given = docs = documents(spark).withColumns({c: F.concat(F.lit(c), F.col("doc_id")) for c in clashing})
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs.persist(), stage(spark, docs, tables)
        if name != "packing":
            assert docs.dtypes == given.dtypes
            assert docs.count() <= before.count()
            assert all(r[c] == f"{c}{r.doc_id}" for r in docs.filter("doc_id IS NOT NULL").collect() for c in clashing)
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    # Exact copies, empty texts and filler are gone; plain prose stays.
    assert {0, 1, 3, 12} <= kept and not kept & {13, 17, 18, 19, 20, 21, 22}

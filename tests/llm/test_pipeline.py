"""The pipeline from documents to packed sequences, on tables that carry more columns."""

from pyspark.sql import functions as F

import corpus_pipeline
from rivulet.sources.tables import read_table

#: Names that stages use for columns of their own.
EXTRA = ["toxicity", "quality", "tokens", "rate", "_text", "_row", "_time", "offending", "memberships", "group"]


def test_stages_keep_other_columns_and_clean_documents(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    documents = read_table(spark, folder, "documents")
    documents = documents.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in EXTRA})
    given = {r.doc_id: r for r in documents.collect()}
    labels = {r.doc_id: r for r in read_table(spark, folder, "labels").collect()}
    before = set(given)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents = stage(spark, documents, folder)
        documents.write.parquet(f"{scratch}/{name}")
        documents = spark.read.parquet(f"{scratch}/{name}")
        rows = documents.collect()
        assert documents.columns == [*next(iter(given.values())).asDict()] and all(r == given[r.doc_id] for r in rows)
        kept = {r.doc_id for r in rows}
        dropped = before - kept
        if name == "toxicity":
            wrong = [d for d in dropped if d in labels and labels[d].toxic == 0]
            assert dropped and len(wrong) <= len(dropped) // 10
        if name == "near duplicates":
            texts = [given[d].text for d in kept if given[d].text]
            assert len(set(texts)) == len(texts)
        if name == "mixing":
            assert not dropped and len(rows) >= len(kept)
        before = kept

    pieces = corpus_pipeline.STAGES[-1][1](spark, documents, folder).collect()
    sizes = [len(r.ids) // 4 for r in pieces]
    assert {r.doc_id for r in pieces} == before and max(sizes) <= 4096
    assert sum(sizes) == sum(r.doc_tokens for r in pieces if r.start == 0)

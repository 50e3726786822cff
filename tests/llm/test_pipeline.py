import corpus_pipeline
from riskframe.llm.common import read_table


def test_stages_follow_each_other(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns, name
    done = corpus_pipeline.run(spark, sf0001)
    assert 0 < done.select("doc_id").distinct().count() < before
    assert done.where("not restored or n_pieces = 0").count() == 0


def test_stages_accept_an_empty_table(spark, sf0001):
    docs = read_table(spark, sf0001, "documents").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf0001)
        assert docs.count() == 0
        docs = docs if "text" in docs.columns else None

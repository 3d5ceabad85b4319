"""The corpus pipeline, stage by stage, on odd rows made up for the test."""

import tempfile

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_on_odd_rows(spark):
    long = " ".join(f"word{i % 97} and{i % 89}" for i in range(400))
    texts = [long, long.replace(" ", "  "), long + " more", None, "", "kind words here", "kind words here", "awful nasty words", "x " * 3000]
    rows = [(i, t, "en", None if i == 2 else "web", len(t or "")) for i, t in enumerate(texts)]
    rows += [(100 + i, f"{'awful nasty' if i % 5 == 0 else 'kind gentle'} text number{i} of{i} many{i}", "en", "forum", 30) for i in range(300)]
    root = tempfile.mkdtemp(prefix="run-pipeline-")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(100 + i, 1, int(i % 5 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    docs, left = spark.read.parquet(f"{root}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, root)
        assert out.columns[:5] == docs.columns
        out.write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
        left[name] = {r.doc_id for r in docs.collect()}
    toxic, exact, near, *_ = left.values()
    assert toxic == {0, 1, 2, 3, 4, 5, 6, 8} | {100 + i for i in range(300) if i % 5}
    assert exact == toxic - {1, 4, 6}
    assert near == exact - {2}
    assert docs.columns[-1] != "n_chars" and docs.count() > 0
    empty = corpus_pipeline.documents(spark, root).filter("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, root).count() == 0

import corpus_pipeline
from tests.llm.helpers import prose


def test_each_step_takes_effect(spark, scratch):
    good = [prose(i, 120) for i in range(300)]
    item = prose(999, 30)
    near = good[0].split(" ")
    near[-2] = "other"
    texts = [*good, good[1].replace(" ", "  "), " ".join(near), good[2] + " " + item, None]
    texts += [f"{prose(2000 + i, 1).strip()}$$$ " * 60 for i in range(100)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/corpus/documents.parquet")
    spark.createDataFrame([(i, int(i < 304)) for i in range(len(texts))], "doc_id long, quality int").write.parquet(f"{scratch}/corpus/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/corpus/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, f"{scratch}/corpus").collect()}
    assert not {300, 302, *range(304, 404)} & set(found)
    assert len(set(range(300)) - set(found)) <= 3
    assert all(r.decoded == r.text and r.n_pieces == len(r.piece_ids) for i, r in found.items() if r.text is not None)
    assert len(corpus_pipeline.STAGES) == 5

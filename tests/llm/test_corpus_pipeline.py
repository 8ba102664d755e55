import random

import corpus_pipeline
from tests.llm.helpers import ODD_TEXTS, documents


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    """All texts, the credential included, are made up for this test."""
    dice = random.Random(9)
    draw = lambda n: " ".join(f"w{dice.randrange(5000)}" for _ in range(n))
    passage = draw(30)
    texts = ODD_TEXTS + [draw(100) for _ in range(40)]
    copied, quoting, leaking = texts[20] + " end", f"{draw(60)} {passage}", f"{draw(70)} password=abcd12345678"
    docs = documents(spark, [*texts, copied, quoting, leaking])
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
    rows = {r.doc_id // 10: r for r in docs.collect()}
    n = len(texts)
    assert set(rows) == {*range(len(ODD_TEXTS), n), n + 2}
    assert rows[n + 2].text == leaking.replace("password=abcd12345678", "[assign]")
    assert rows[n + 2].n_chars == len(rows[n + 2].text)
    assert rows[20].text == texts[20]


def test_whole_run(spark, data_dir):
    result = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert 0 < result.count() < 200 and result.columns == ["doc_id", "ids", "starts"]

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import ODD, frame, passages


def test_stages_keep_clean_documents_and_catch_the_rest(spark, tmp_path):
    """The key in document 101 is made up."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    item, *texts = passages(31, 8, 80)
    rows = [*enumerate(ODD), (100, texts[0]), (101, "api_key=abcdefgh12 " + texts[1]), (102, texts[0] + " end"), (103, f"{texts[2]} {item}"), (None, texts[3])]
    docs = frame(spark, rows).select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.dtypes == docs.dtypes
    kept = {r.doc_id: r for r in kept.collect()}
    assert set(kept) == {None, 100, 101, *(i for i in range(len(ODD)) if i not in (4, 6))}
    assert kept[101].text == "[secret] " + texts[1] and kept[101].n_chars == len(kept[101].text)
    assert corpus_pipeline.run(spark, str(tmp_path)).where(F.col("ids").isNotNull()).count() == len(kept)

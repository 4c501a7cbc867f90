"""A text's result depends on that text, not on its neighbours in the table."""

import numpy as np

from lapse.llm.hashing import byte_runs
from lapse.llm.languages import learn_languages, predict_languages
from lapse.llm.quality import score_quality


def test_runs_stay_inside_their_text():
    offsets = np.array([0, 0, 1, 3, 3, 6])
    alone = [byte_runs(np.frombuffer(t, np.uint8), np.array([0, len(t)])).tolist() for t in (b"", b"a", b"bc", b"", b"def")]
    assert byte_runs(np.frombuffer(b"abcdef", np.uint8), offsets).tolist() == sum(alone, [])
    assert alone[4] == [100, 101 + (100 << 8), 102 + (101 << 8) + (100 << 16)]


def test_order_and_partitions_change_no_score(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang").where("doc_id < 300")
    docs = docs.unionByName(spark.createDataFrame([(-k, t, None) for k, t in enumerate(["a", "b", "é", "of"], 1)], docs.schema))
    langs, logs = learn_languages(docs)
    tables = docs.orderBy("doc_id").coalesce(1), docs.orderBy("text").repartition(5)
    found = [{r["doc_id"]: (r["lang_pred"], round(r["score"], 9)) for r in predict_languages(t, langs, logs).collect()} for t in tables]
    assert found[0] == found[1]
    quality = [{r["doc_id"]: round(r["quality"], 6) for r in score_quality(t).collect()} for t in tables]
    assert quality[0] == quality[1]

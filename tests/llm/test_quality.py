"""Quality learnt without labels, held against labelled documents."""

import random
from itertools import product

from lapse.llm.quality import document_quality, good_documents, score_quality


def test_labelled_documents_are_told_apart(spark, sf001):
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = [(labels[r["doc_id"]], r["keep"]) for r in document_quality(spark, sf001).collect() if r["doc_id"] in labels]
    good, bad = [keep for label, keep in rows if label], [keep for label, keep in rows if not label]
    assert sum(good) >= 0.99 * len(good) and sum(bad) <= 0.1 * len(bad)


def test_odd_rows_and_columns_of_the_same_name(spark):
    rows = [(1, None, "q"), (2, "", "q"), (3, "one", "q"), (None, "two words", None), (3, "one", "q"), (4, "# " * 50_000, "q")]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    scored = score_quality(df)
    assert scored.columns == df.columns and {r["quality"] for r in scored.where("text is null or text = ''").collect()} == {0.0}
    assert scored.count() == 6 and good_documents(df).schema == df.schema
    assert good_documents(df).where("quality = 'q'").count() <= 6
    assert score_quality(df.limit(0)).count() == 0


def test_clean_text_in_a_rare_language_is_kept(spark, sf001):
    # Made up for the test: Polish function words between invented nouns and verbs.
    draw = random.Random(5)
    common = "w i na z się nie do to że jest o od po jak".split()
    parts = (("kro", "pta", "szy", "mle", "dro"), ("wi", "cza", "ko", "ga"), ("ra", "lo", "dzi", "pu", "me", "ty"), ("ek", "nia", "ły", "ść", "mi"))
    content = ["".join(p) for p in product(*parts)]
    sentence = lambda: " ".join(draw.choice(common if draw.random() < 0.4 else content) for _ in range(12)).capitalize() + "."
    polish = [(-k, " ".join(sentence() for _ in range(20))) for k in range(1, 31)]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    kept = good_documents(docs.unionByName(spark.createDataFrame(polish, docs.schema)))
    assert kept.where("doc_id < 0").count() == len(polish)

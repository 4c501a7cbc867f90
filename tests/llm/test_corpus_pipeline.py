"""The whole corpus pipeline on a small table folder."""

import pyarrow as pa

from corpus_pipeline import STAGES, keep_good_documents, keep_one_of_each_group, mix_to_weights, run


def test_stages_keep_the_columns_and_pack_what_is_left(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for _, stage in STAGES[:-1]:
        assert stage(spark, docs, sf001).schema.simpleString() == docs.schema.simpleString()
    packed = run(spark, sf001)
    room = packed.groupBy("sequence_id").sum("length").collect()
    assert max(r[1] for r in room) <= 4096 and packed.where("length <= 0").count() == 0


def test_texts_without_an_id_of_their_own_are_kept_once(spark):
    text = lambda name: " ".join(f"{name}{k}" for k in range(300))
    rows = [(None, text("a")), (None, text("b")), (1, text("c")), (1, text("d")), (2, text("e")), (2, text("e")), (3, text("e")), (None, text("e"))]
    docs = spark.createDataFrame([(k, t, "en", "web", len(t)) for k, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = keep_one_of_each_group(spark, docs, "").localCheckpoint()
    once = {(None, text("a")), (None, text("b")), (1, text("c")), (1, text("d")), (2, text("e"))}
    assert kept.count() == len(once) and {(r["doc_id"], r["text"]) for r in kept.collect()} == once
    words = {(r["doc_id"], w) for r in mix_to_weights(spark, kept, "").collect() for w in r["text"].split()}
    assert words == {(k, w) for k, t in once for w in t.split()}


def test_workers_get_long_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], names=["size"])

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.range(0, 60, 1, 1).selectExpr("id doc_id", "repeat('word ', 50000) text", "'a' source", "'en' lang", "250000L n_chars")
    keep_good_documents(spark, docs, "")
    assert max(r["size"] for r in docs.mapInArrow(sizes, "size long").collect()) < 6_000_000

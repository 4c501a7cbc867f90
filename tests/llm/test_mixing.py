"""Mixed sources come near their targets, and texts are cut where words are."""

import numpy as np
import pytest

from lapse.llm.mixing import documents_in_mix, mix_sources, mixed_documents, permuted, source_targets


def test_targets_share_out_by_weight_and_stop_at_twice_the_size():
    targets = source_targets({"a": 10, "b": 1000, "c": 1000, None: 0}, 1.5, (5.0, 2.0, 1.0), 2.0)
    assert targets["a"] == 20 and targets[None] == 0
    assert targets["b"] == pytest.approx(2 * targets["c"]) and sum(targets.values()) == pytest.approx(3015)


def test_permutation_reaches_every_index_once():
    for n in (1, 2, 5, 64, 1000):
        assert sorted(permuted(np.arange(n), n, 7)) == list(range(n))


def test_documents_table_meets_targets_and_reruns_agree(spark, sf001):
    df = documents_in_mix(spark, sf001)
    rows = df.collect()
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").rdd.map(tuple).collect())
    sources = {}
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").encode().split()) and r["taken"] <= 2 * r["size"]
        sources.setdefault((r["source_size"], r["target"]), []).append(r)
    for (size, target), docs in sources.items():
        assert sum(r["size"] for r in docs) == size and abs(sum(r["taken"] for r in docs) - target) <= 64
    assert sorted(map(tuple, rows)) == sorted(map(tuple, documents_in_mix(spark, sf001).collect()))


def test_odd_rows(spark):
    rows = [(1, "a b c", None, 5), (2, None, "s", 5), (3, "", "s", 5), (4, "x " * 1000, "s", 5), (4, "x " * 1000, "s", 5), (5, "y  z", "", 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    docs, spans = mix_sources(df)
    assert docs.count() == 6 and spans.where("n_words <= 0").count() == 0
    mixed = mixed_documents(df)
    assert mixed.columns == df.columns and {r["doc_id"] for r in mixed.collect()} <= {1, 4, 5}
    assert mixed_documents(df.limit(0)).count() == 0


def test_cut_texts_hold_the_words_taken(spark):
    text = "".join(f"w{k}{' ' if k % 7 else chr(10)}" for k in range(5000))
    df = spark.createDataFrame([(1, text, "a"), (2, text, "b"), (3, "one\n two ", "c")], "doc_id long, text string, source string")
    options = {"share": 0.5, "block_words": 100}
    _, spans = mix_sources(df, **options)
    want = {}
    for r in spans.collect():
        want.setdefault((r["id"], r["epoch"]), []).extend(range(r["start"], r["start"] + r["n_words"]))
    got = sorted((r["doc_id"], r["text"].split()) for r in mixed_documents(df, **options).collect())
    assert got == sorted((k, [text.split()[i] for i in sorted(words)] if k < 3 else ["one", "two"]) for (k, _), words in want.items())

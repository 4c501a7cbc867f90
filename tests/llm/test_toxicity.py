"""Toxicity: the fuzzy lexicon against plain edit distances, and held-out labels."""

import random

import numpy as np
import pyarrow as pa

from lapse.llm.toxicity import TOXIC_FROM, FuzzyLexicon, document_toxicity, edits_allowed, finds, learn_toxicity, score_toxicity


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_finds_what_plain_edit_distances_find():
    draw = random.Random(2)
    word = lambda low, high: "".join(draw.choice("abcé") for _ in range(draw.randint(low, high)))
    terms = tuple(sorted({word(2, 10) for _ in range(40)}))
    words = [word(1, 12) for _ in range(3000)] + list(terms)
    whole = " ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    points = np.frombuffer(whole.encode("utf-32-le"), dtype=np.uint32)
    found = {w: (t, e) for w, t, e in zip(*(x.tolist() for x in FuzzyLexicon(terms).match(points, ends - [len(w) for w in words], ends)))}
    for k, w in enumerate(words):
        near = min(((d, t) for t, term in enumerate(terms) if (d := distance(w, term)) <= edits_allowed(term)), default=None)
        assert found.get(k) == (near and near[::-1]), w


def test_held_out_documents(spark, sf001):
    folder = sf001.replace("sf0.01", "sf0.1")
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in document_toxicity(spark, folder).collect() if r["held_out"] and r["doc_id"] in labels]
    toxic, clean = ([r["predicted"] for r in rows if labels[r["doc_id"]] == label] for label in (1, 0))
    assert sum(toxic) > 0.85 * len(toxic) and sum(clean) < 0.03 * len(clean)


def test_quotation_is_told_from_abuse_and_misspellings_are_caught(spark):
    # Sentences made up for the test; "blorgnak" is an invented insult.
    draw = random.Random(1)
    noun = lambda: "".join(draw.choice(["ra", "mu", "ti", "lo", "ke", "sa", "vi", "du", "po", "ne"]) for _ in range(3))
    fill = lambda: f"the {noun()} near a {noun()} and {noun()} by {noun()} with {noun()}"
    rows = [(f"{fill()} {noun()} blorgnak {noun()} {fill()}", 1) for _ in range(60)]
    rows += [(f'{fill()} {noun()} "blorgnak" {noun()} {fill()}', 0) for _ in range(6)] + [(f"{fill()} {fill()}", 0) for _ in range(200)]
    model = learn_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert model.terms == ("blorgnak",)
    texts = ["you blorgnak there", "you BLORGNAX there", "you blognak there", 'they wrote "blorgnak" there', "you blossom there", "", None]
    scored = score_toxicity(spark.createDataFrame([(t, "x") for t in texts], "text string, toxicity string"), model)
    assert scored.columns == ["text", "toxicity"]
    assert [r["toxicity"] >= TOXIC_FROM for r in scored.collect()] == [True, True, True, False, False, False, False]


def test_odd_rows(spark):
    long = "word " * 200_000 + "idiotic"
    found = list(finds(pa.array([None, "", long, "IDIOTIC!", "idi0tic"]), ("idiotic",)))
    assert [(f[0], f[3]) for f in found] == [(2, 0), (3, 0), (4, 1)]
    examples = spark.createDataFrame([("a b", None), (None, 1), ("", 0)], "text string, toxic int")
    model = learn_toxicity(examples)
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, text string")
    assert model.terms == () and score_toxicity(docs, model).count() == 3
    assert score_toxicity(docs.limit(0), learn_toxicity(examples.limit(0))).count() == 0

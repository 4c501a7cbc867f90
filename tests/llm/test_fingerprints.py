"""Edited texts against plain slicing, and what fingerprints make of them."""

import hashlib
from itertools import combinations

from pyspark.sql import functions as F

from lapse.llm.fingerprints import DIGITS, document_fingerprints, fingerprint, likeness, similar_documents


def test_documents_table(spark, sf001):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    ids = sorted(texts, reverse=True)
    following = dict(zip(ids, [*ids[1:], ids[0]]))
    rows, prints = document_fingerprints(spark, sf001).collect(), {}
    assert len(rows) == len(texts)
    for r in rows:
        text, after = texts[r["doc_id"]], texts[following[r["doc_id"]]]
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert prints.setdefault(text, r["fingerprint"]) == r["fingerprint"]
        assert 0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1
    assert sum(r["near_edited"] > r["near_next"] for r in rows) > 0.95 * len(rows)


def signatures(print_: str) -> set[str]:
    return {print_[k : k + DIGITS] for k in range(0, len(print_), DIGITS)}


def test_long_texts_are_compared_by_all_their_signatures(spark):
    words = [f"w{k}" for k in range(4000)]
    texts = [words] + [words[:k] + [f"new{k + j}" for j in range(60)] + words[k + 60 :] for k in range(0, 4000, 400)] + [words[:80]]
    df = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "id long, text string")
    df = df.select("id", fingerprint(F.col("text")).alias("print")).localCheckpoint()
    first = df.where("id = 0").select(F.col("print").alias("first"))
    rows = df.where("id > 0").crossJoin(first).select("print", "first", likeness(F.col("print"), F.col("first")).alias("like")).collect()
    assert len(rows) == len(texts) - 1
    for r in rows:
        a, b = signatures(r["print"]), signatures(r["first"])
        assert len(b) > 400 and 0 < r["like"] < 1 and r["like"] == len(a & b) / len(a | b)


def test_search_finds_the_pairs_that_comparing_all_finds(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    same = {}
    for r in docs.select("doc_id", fingerprint(F.col("text")).alias("print")).collect():
        same.setdefault(r["print"], []).append(r["doc_id"])
    sets = sorted((min(ids), signatures(p)) for p, ids in same.items())
    for num, den in ((3, 4), (2, 5)):
        want = {(min(ids), k): 1.0 for ids in same.values() for k in ids if k != min(ids)}
        for (a, x), (b, y) in combinations(sets, 2):
            if (num + den) * (n := len(x & y)) >= num * (len(x) + len(y)):
                want[a, b] = n / len(x | y)
        found = similar_documents(docs, threshold=(num, den)).collect()
        assert len(found) == len(want) and {(r["a"], r["b"]): r["likeness"] for r in found} == want
        assert any(like < 1 for like in want.values())

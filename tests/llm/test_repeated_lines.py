"""Dropped lines against a plain pass over all lines."""

import random
from collections import defaultdict

import numpy as np

from lapse.llm.perfect_hash import PerfectHash, hash_bits
from lapse.llm.repeated_lines import documents_without_repeated_lines, drop_repeated_lines

SPACE = " \t\n\x0b\x0c\r"


def plain(texts: dict, min_docs: int = 5, min_chars: int = 40) -> dict:
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))
    holders = defaultdict(set)
    for doc, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = {}
    for doc, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs or doc == max(holders[key(x)])]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def odd_texts() -> dict:
    # Invented lines, some shared by many texts in other case and spacing.
    rng = random.Random(3)
    shared = ["Shared line %d é " % k + "y" * rng.choice([20, 40, 60]) for k in range(30)]
    texts = {k: "\n".join(rng.choice([x, x.upper(), f"\t {x} \r"]) for x in rng.choices(shared, k=rng.choice([0, 1, 6]))) for k in range(0, 200, 2)}
    return texts | {1: None, 3: "", 5: "\n", 7: "\n\n" + shared[0] + "\n", 9: " \t", 11: "z" * 200_000, 13: shared[1] + "\n" + shared[1]}


def test_lines_match_a_plain_pass_in_one_round_and_in_many(spark, monkeypatch):
    texts = odd_texts()
    df = spark.createDataFrame([(k, v, 1) for k, v in texts.items()], "doc_id long, text string, n_lines int").repartition(4)
    monkeypatch.setattr("lapse.llm.repeated_lines.SHARD_LINES", 5)
    for round_bytes in (1 << 20, 1):
        rows = drop_repeated_lines(df, round_bytes=round_bytes).collect()
        assert {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"] or "") for r in rows} == plain(texts)


def test_documents_table_matches_a_plain_pass(spark, sf001):
    import hashlib

    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    want = {k: (a, b, hashlib.sha256(t.encode()).hexdigest()) for k, (a, b, t) in plain(texts).items()}
    assert {r[0]: tuple(r)[1:] for r in documents_without_repeated_lines(spark, sf001).collect()} == want


def test_empty_table_and_rows_without_an_id(spark):
    schema = "doc_id long, text string"
    assert drop_repeated_lines(spark.createDataFrame([], schema)).count() == 0
    rows = drop_repeated_lines(spark.createDataFrame([(None, "q" * 50)] * 4 + [(1, "q" * 50)], schema)).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in rows) == [(0, "")] * 4 + [(1, "q" * 50)]


def test_perfect_hash_fills_every_slot():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64))
    assert sorted(PerfectHash(*hash_bits(keys)).slots(keys)) == list(range(len(keys)))
    assert len(PerfectHash(*hash_bits(keys[:0])).slots(keys)) == len(keys)

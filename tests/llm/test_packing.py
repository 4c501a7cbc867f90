"""Packed pieces give back every document's own token ids."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from lapse.llm.packing import first_fit_decreasing, pack_documents, tokenizer_file


def check(rows, texts: list, length: int) -> float:
    """Share of padding, after checking that pieces cover documents and sequences."""
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs, sequences = {}, {}
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"]
        docs.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert set(docs) == {k for k, _ in texts}
    for key, text in texts:
        pieces = sorted(docs[key], key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(bytes(r["ids"]) for r in pieces), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert {r["doc_tokens"] for r in pieces} == {len(ids)}
    for places in sequences.values():
        at = 0
        for offset, n in sorted(places):
            assert offset == at
            at += n
        assert at <= length
    return 1 - sum(r["length"] for r in rows) / (length * len(sequences))


def test_odd_texts_come_back_whole(spark):
    # Invented texts with punctuation runs, accents, other scripts and special-token strings.
    rng = random.Random(2)
    parts = ["the", "The,", "don't", "a..", "É", "ét", "İx", "ΑΣ", "x y", " ", "<|endoftext|>", "12,5", "漢字", "#!?", "\n", "ab.cd", "🙂", "ñandú."]
    texts = [(k, " ".join(rng.choices(parts, k=rng.choice([0, 3, 50, 400])))) for k in range(80)] + [(80, None), (81, ""), (82, "word " * 9000)]
    df = spark.createDataFrame([(k, t, "x") for k, t in texts], "doc_id long, text string, ids string").repartition(3)
    check(pack_documents(df, tokenizer_file(), length=256).collect(), texts, 256)


def test_documents_are_packed_with_little_padding(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    assert check(pack_documents(docs, tokenizer_file()).collect(), texts, 4096) < 0.01


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file()).count() == 0


def test_first_fit_matches_a_plain_search():
    lengths = np.random.default_rng(0).integers(1, 101, 300)
    bins, _ = first_fit_decreasing(lengths, 100)
    room = []
    for item in np.argsort(-lengths, kind="stable"):
        spot = next((b for b, r in enumerate(room) if r >= lengths[item]), len(room))
        room += [100] * (spot == len(room))
        room[spot] -= lengths[item]
        assert bins[item] == spot

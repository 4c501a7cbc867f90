"""Counts after edits against encoding the new text as a whole."""

import os
import random
from pathlib import Path

from lapse.llm.token_counts import LEAF, PERSONAL, REPLACEMENT, TokenTree, apply_edits, count_tokens, load_encoding, token_counts_after_redaction

RANKS = lambda: Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()


def test_random_edits_give_the_count_of_the_new_text():
    encoding, rng = load_encoding(RANKS()), random.Random(4)
    count = lambda text: len(encoding.encode_ordinary(text)) if text else 0
    letters = ["word", " ", "  ", "\n", "don't", "12", "é", "#!", " a", "\x1c", "漢", "'s"]
    for _ in range(60):
        text = "".join(rng.choices(letters, [9, 9, 1, 1, 1, 1, 1, 1, 9, 1, 1, 1], k=rng.choice([0, 5, 3000])))
        tree = TokenTree.build(text, count)
        for _ in range(4):
            cuts = sorted(rng.sample(range(len(text) + 1), min(4, len(text) + 1) // 2 * 2))
            edits = [(a, b - a if rng.random() < 0.3 else min(3, b - a), "".join(rng.choices(letters, k=rng.choice([0, 1, 4])))) for a, b in zip(cuts[::2], cuts[1::2])]
            text, _ = tree.edit(text, edits, count)
            tree = TokenTree.unpack(tree.pack())
            assert tree.total == count(text)


def test_a_growing_text_is_cut_into_new_leaves():
    encoding = load_encoding(RANKS())
    count = lambda text: len(encoding.encode_ordinary(text)) if text else 0
    text, encoded, tree = "Start.", 0, TokenTree.build("Start.", count)
    for k in range(400):
        text, n = tree.edit(text, [(len(text), 0, f" Sentence number {k} was put at the end.")], count)
        encoded = max(encoded, n)
    assert tree.total == count(text) and len(text) > 15_000
    assert encoded < 4 * LEAF and len(tree.starts) > len(text) / (4 * LEAF)
    # Taking most of it out again joins what is left.
    cuts = [(start, 400, "") for start in range(0, len(text) - 450, 450)]
    text, _ = tree.edit(text, cuts, count)
    assert tree.total == count(text) and len(tree.starts) <= 1 + len(text) // LEAF


def test_counts_of_the_documents_table(spark, sf001):
    encoding = load_encoding(RANKS())
    count = lambda text: len(encoding.encode_ordinary(text or ""))
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = token_counts_after_redaction(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]]
        assert (r["n_tokens_before"], r["n_tokens"]) == (count(text), count(PERSONAL.sub(REPLACEMENT, text or "")))


def test_redacted_documents(spark):
    # Invented addresses and numbers.
    rows = [(1, "Write to ann@example.org or +1 (555) 555-0100 now. " * 40, 7), (2, None, 7), (3, "", 7), (3, "", 7), (4, "plain text", 7)]
    df = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_edits int"), RANKS())
    out = apply_edits(df, RANKS()).orderBy("doc_id").collect()
    encoding = load_encoding(RANKS())
    assert [r["n_edits"] for r in out] == [80, 0, 0, 0, 0] and "@" not in out[0]["text"]
    assert [r["n_tokens"] for r in out] == [len(encoding.encode_ordinary(r["text"] or "")) for r in out]
    assert apply_edits(df.limit(0), RANKS()).count() == 0

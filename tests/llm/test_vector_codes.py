"""Codes and codebooks against a plain version that compares every part with every entry."""

import hashlib

import numpy as np
import pytest

from lapse.llm import vector_codes
from lapse.llm.vector_codes import compress_vectors, compressed_embeddings


def plain_codes(ids, vectors, parts, entries, rounds):
    cut = vectors.reshape(len(vectors), parts, -1)
    books = cut[np.argsort(ids, kind="stable")[:entries]].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        distance = ((cut[:, :, None] - books[None]) ** 2).sum(axis=3)
        nearest = distance.argmin(axis=2)
        for p in range(parts if step < rounds else 0):
            for e in set(nearest[:, p]):
                members = cut[nearest[:, p] == e, p]
                books[p, e] = members.sum(axis=0) // len(members)
    return nearest, distance.min(axis=2).sum(axis=1), books


@pytest.mark.parametrize("chunk,block", [(16384, 64), (100, 8)])
def test_matches_plain_version(spark, monkeypatch, chunk, block):
    monkeypatch.setattr(vector_codes, "CHUNK", chunk)
    monkeypatch.setattr(vector_codes, "BLOCK", block)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(9, 12))
    vectors = np.round(centres[rng.integers(0, 9, 700)] + 0.1 * rng.normal(size=(700, 12)), 1)  # with many ties
    ids = rng.permutation(700)
    df = spark.createDataFrame([(int(i), v.tolist(), int(i) % 3) for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>, label int")
    codes, books = compress_vectors(df.repartition(3), parts=4, entries=20, rounds=2)
    nearest, error, plain_books = plain_codes(ids, np.floor(vectors * 256).astype(int), 4, 20, 2)
    assert (books == plain_books).all()
    want = {int(i): (bytes(n.tolist()).hex(), int(e)) for i, n, e in zip(ids, nearest, error)}
    assert {r["id"]: (r["code"], r["error"]) for r in codes.collect()} == want


def test_query_matches_plain_version(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").toPandas()
    nearest, error, books = plain_codes(table["vec_id"].to_numpy(), np.floor(np.stack(table["embedding"]).astype(float) * 256).astype(int), 16, 64, 2)
    rows = {r["vec_id"]: r for r in compressed_embeddings(spark, sf001).collect()}
    label_error = {k: int(error[table["label"] == k].sum()) for k in set(table["label"])}
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    assert len(rows) == len(table)
    for i, label, n, e in zip(table["vec_id"], table["label"], nearest, error):
        assert tuple(rows[i]) == (i, bytes(n.tolist()).hex(), e, label_error[label], digest)


def test_odd_rows(spark):
    rows = [(1, [0.5, 1.0], None, "x"), (1, [0.5, 1.0], None, "x"), (None, [3.0], 2, "y"), (4, None, 2, "y"), (5, [float("nan"), 1.0], 2, "y"), (6, [], 7, "z")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string")
    codes, books = compress_vectors(df, parts=2, entries=3)
    got = sorted(((r["id"] or 0, r["label"], r["error"]) for r in codes.collect()), key=str)
    assert got == [(0, 2, 0), (1, None, 0), (1, None, 0), (6, 7, 0)]
    assert books.shape == (2, 3, 1)
    total = vector_codes.with_group_totals(codes, "label", "error", "sum")
    assert total.count() == 4 and total.where("label is null").count() == 2
    none, books = compress_vectors(df.limit(0), parts=2)
    assert none.count() == 0 and books.size == 0

"""Top inner products against all pairs."""

import numpy as np

from lapse.llm.vector_search import top_inner_products


def test_matches_all_pairs_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = {k: [float(x) for x in rng.integers(-3, 4, 8) / 4] for k in range(300)}
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (903, [float("inf")] * 8)]
    df = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    rows = top_inner_products(df, df.where("vec_id % 20 = 0"), k=5).collect()
    got = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    whole = {k: np.floor(64 * np.array(v)).astype(int) for k, v in vectors.items()}
    for q in range(0, 300, 20):
        best = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:5]
        assert got.pop(q) == [(k, -s) for s, k in best]
    assert not got


def test_blocks_are_never_broadcast(spark):
    df = spark.range(200).selectExpr("id as vec_id", "array(id % 7 / 7, id % 5 / 5) as embedding")
    found = top_inner_products(df, df.where("vec_id % 20 = 0"), k=5)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()

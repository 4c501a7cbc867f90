"""Near-duplicate groups against all pairs compared one by one."""

import random
import re

from lapse.llm.near_duplicates import near_duplicate_documents, similar_groups


def brute_force(texts: dict) -> dict:
    sets = {}
    for key, text in texts.items():
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {key: key for key in texts}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    keys = sorted(k for k in texts if sets[k])
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if 4 * small >= 3 * large and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: (len(sets[k]), find(k)) for k in texts}


def found(df) -> dict:
    return {r[0]: (r["n_shingles"], r["component_id"]) for r in df.collect()}


def test_groups_of_edited_copies_match_all_pairs(spark):
    # Invented words: families of copies with growing edits, and a passage that many texts share.
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeé", k=3))
    passage = [word() for _ in range(40)]
    texts, n = {}, 0
    for _ in range(25):
        base = [word() for _ in range(rng.choice([4, 7, 30, 90]))]
        for _ in range(rng.choice([1, 3, 12])):
            copy = [word() if rng.random() < 0.03 else w for w in base]
            copy += passage if rng.random() < 0.3 else []
            texts[n], n = " ".join(copy), n + 3
    texts |= {1: None, 4: "", 7: " \t\n", 10: "One two", 13: "one TWO", 16: "É b c d e f", 19: "é b c d e f", 22: "x " * 30000}
    df = spark.createDataFrame([(k, v, "a", 1.0) for k, v in texts.items()], "doc_id long, text string, id string, size double")
    assert found(similar_groups(df.repartition(5))) == brute_force(texts)


def test_documents_table_matches_all_pairs(spark, sf001):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    assert found(near_duplicate_documents(spark, sf001)) == brute_force(texts)


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert similar_groups(spark.createDataFrame([], schema)).count() == 0
    rows = similar_groups(spark.createDataFrame([(2, "a b c"), (2, "a b c"), (None, "a b c")], schema)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in rows) == [(0, 2), (2, 2), (2, 2)]

"""Languages of held-out documents, of mixed texts and of odd ones."""

from pyspark.sql import functions as F

from lapse.llm.languages import document_languages, learn_languages, predict_languages


def test_held_out_documents_get_their_language(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").where("lang is not null")
    held = document_languages(spark, sf001).where("held_out").join(labels, "doc_id")
    right, n, low, high = held.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*"), F.min("score"), F.max("score")).first()
    assert right >= 0.97 * n and 0 <= low and high <= 1


def test_mixed_and_odd_texts(spark):
    one, two = "the cat sat on the mat with the hat " * 30, "der hund und die katze sind nicht im haus " * 30
    examples = spark.createDataFrame([(one, "en"), (two, "de"), (None, "de"), ("", None)], "text string, lang string")
    langs, logs = learn_languages(examples)
    assert langs == ["de", "en"]
    texts = [(1, one + two[: len(one) // 3]), (2, two), (3, None), (4, ""), (5, "12 #!"), (6, "x"), (2, two)]
    df = spark.createDataFrame([(k, t, "kept") for k, t in texts], "doc_id long, text string, score string")
    out = predict_languages(df, langs, logs).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in out][:6] == ["en", "de", "de", "und", "und", "und"]
    assert 0.6 < out[0]["score"] < 0.9 and out[1]["score"] > 0.99
    assert learn_languages(examples.limit(0))[0] == [] and predict_languages(df.limit(0), langs, logs).count() == 0


def test_all_languages_of_a_text_are_found_with_their_shares(spark):
    # Made up for the test: six languages, each with letters of its own.
    letters = {"a": "abcd", "b": "efgh", "c": "ijkl", "d": "mnop", "e": "qrst", "f": "uvwx"}
    text = {lang: " ".join(x + y + z for x in s for y in s for z in s) * 8 for lang, s in letters.items()}
    langs, logs = learn_languages(spark.createDataFrame([(t, lang) for lang, t in text.items()], "text string, lang string"))
    df = spark.createDataFrame([(1, "".join(text.values())), (2, text["a"] * 2 + text["b"]), (3, text["c"]), (4, "12")], "doc_id long, text string")
    six, two, one, none = ({x["lang"]: x["share"] for x in r["languages"]} for r in predict_languages(df, langs, logs).orderBy("doc_id").collect())
    assert set(six) == set(letters) and all(abs(share - 1 / 6) < 0.02 for share in six.values())
    assert list(two) == ["a", "b"] and abs(two["a"] - 2 / 3) < 0.02 and list(one) == ["c"] and none == {}

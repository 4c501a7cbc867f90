"""Languages of documents, as mixtures.

Each language is known by how often its texts hold each hashed run of three
bytes. A document is read in short stretches, each with a likelihood under
every language, and expectation-maximisation finds the shares of the languages
that explain them best. A language more must raise the likelihood by a penalty,
so that texts in one language are given one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from lapse.llm.arrays import summed_array
from lapse.llm.hashing import LOWER, byte_runs, slices
from lapse.sources.sinks import read_table

#: Hashed byte runs, and bytes in a stretch.
GRAMS = 1 << 15
STRETCH = 48
#: Log-likelihood that a further language must add, per doubling of the text.
PENALTY = 6.0


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return ((byte_runs(LOWER[data], offsets) * np.uint32(2654435761)) >> np.uint32(17)).astype(np.int64)


def learn_languages(examples: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages of labelled texts, and the log-chance of each byte run in each.

    All rows with a language are used. The model has a fixed size per language.
    """
    examples = examples.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where("lang is not null")
    langs = sorted(r["lang"] for r in examples.select("lang").distinct().collect())

    def count(batch: pa.RecordBatch, total: np.ndarray) -> None:
        number = pc.index_in(batch["lang"], pa.array(langs, pa.string())).to_numpy(zero_copy_only=False).astype(np.int64)
        for first, data, offsets in slices(batch["text"]):
            of_byte = np.repeat(number[first : first + len(offsets) - 1], np.diff(offsets))
            np.add.at(total, of_byte * GRAMS + _grams(data, offsets), 1)

    counts = summed_array(examples, count, max(1, len(langs)) * GRAMS).reshape(-1, GRAMS) + 0.5
    return langs, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _shares(chances: np.ndarray, first: np.ndarray, allowed: np.ndarray, steps: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text, and the log-likelihood.

    ``chances``: per stretch and language, relative to the stretch's best.
    """
    lengths = np.diff(np.append(first, len(chances)))
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(steps):
        weights = chances * np.repeat(shares, lengths, axis=0)
        weights /= weights.sum(axis=1, keepdims=True) + 1e-300
        shares = np.add.reduceat(weights, first, axis=0) / lengths[:, None]
    fit = np.log((chances * np.repeat(shares, lengths, axis=0)).sum(axis=1) + 1e-300)
    return shares, np.add.reduceat(fit, first)


def mixtures(data: np.ndarray, offsets: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """Share of each language in each text; every text has at least one byte."""
    starts = [np.arange(a, b, STRETCH) for a, b in zip(offsets[:-1], offsets[1:])]
    first = np.concatenate([[0], np.cumsum([len(x) for x in starts])[:-1]])
    scores = np.add.reduceat(logs.T[_grams(data, offsets)], np.concatenate(starts), axis=0, dtype=np.float64)
    chances = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -50))
    every = np.ones((len(first), len(logs)))
    best, _ = _shares(chances, first, every)
    rank = np.argsort(np.argsort(-best, axis=1, kind="stable"), axis=1)
    penalty = PENALTY * np.log2(1 + np.diff(offsets))
    chosen, value = None, None
    for n in range(1, len(logs) + 1):
        # No likelihood is above 1, so from here on the penalty outweighs any gain.
        if value is not None and (value >= -penalty * (n - 1)).all():
            break
        shares, fit = _shares(chances, first, (rank < n).astype(float))
        fit = fit - penalty * (n - 1)
        better = np.ones(len(first), bool) if value is None else fit > value
        chosen = shares if chosen is None else np.where(better[:, None], shares, chosen)
        value = fit if value is None else np.where(better, fit, value)
    return chosen


def _predict(langs: list[str], logs: np.ndarray):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch["__text"]
            spelt = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False) & bool(langs)
            numbers, parts, held = [np.zeros(0, np.int64)], [np.zeros(0)], np.zeros(batch.num_rows + 1, np.int32)
            places = np.flatnonzero(spelt)
            for first, data, offsets in slices(text.filter(pa.array(spelt))):
                shares, at = mixtures(data, offsets, logs), places[first : first + len(offsets) - 1]
                order = np.argsort(-shares, axis=1, kind="stable")
                shares = np.take_along_axis(shares, order, axis=1)
                held[at + 1] = (shares > 0).sum(axis=1)
                numbers.append(order[shares > 0])
                parts.append(np.clip(shares[shares > 0], 0, 1))
            found = pa.array(langs, pa.string()).take(pa.array(np.concatenate(numbers)))
            found = pa.StructArray.from_arrays([found, pa.array(np.concatenate(parts))], names=["lang", "share"])
            found = pa.ListArray.from_arrays(pa.array(np.cumsum(held, dtype=np.int32)), found)
            yield pa.record_batch([*batch.columns, found], names=[*batch.schema.names, "__languages"])

    return predict


def predict_languages(docs: DataFrame, langs: list[str], logs: np.ndarray, text_col: str = "text") -> DataFrame:
    """``docs`` with languages, all languages of the text and their shares (lang,
    share), largest first; lang_pred, the first of them; and score, its share.

    Null texts and texts without a letter have no languages, the lang_pred
    ``und`` and score 0. Columns of ``docs`` with these names are replaced.
    """
    names = [c for c in docs.columns if c not in ("languages", "lang_pred", "score")]
    work = docs.select(*names, F.col(text_col).alias("__text"))
    share = StructType([StructField("lang", StringType()), StructField("share", DoubleType())])
    schema = StructType([*work.schema, StructField("__languages", ArrayType(share))])
    first = F.get("__languages", F.lit(0))
    return work.mapInArrow(_predict(langs, logs), schema).select(
        *names, F.col("__languages").alias("languages"),
        F.coalesce(first["lang"], F.lit("und")).alias("lang_pred"), F.coalesce(first["share"], F.lit(0.0)).alias("score"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them.

    Documents whose id has a CRC-32 of 2 modulo 4 are held out of the learning.
    """
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    langs, logs = learn_languages(docs.where("not held_out"))
    return predict_languages(docs.select("doc_id", "held_out", "text"), langs, logs).select("doc_id", "held_out", "lang_pred", "score")
